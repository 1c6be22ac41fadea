"""Encode texts as token ids using a `tokenizers` file, which only needs to exist on the driver."""

import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from halfstar.llm.arrays import counts_to_offsets, ranges
from halfstar.llm.text import TextBuffer, is_space

# Per-worker cache of token ids for short words. Frequent words appear early and are never evicted.
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_WORD_BYTES = 32

# Punctuation that is split from a preceding letter, so that each word is cached only once.
PUNCTUATION = b".,;:!?#$%&*)"

# Cache misses are encoded in batches. If whitespace is insignificant, a rare word delimits them.
WORDS_PER_CALL = 128
WORD_SEPARATOR = "~"

# Word-by-word encoding is used only if it gives the same ids as encoding this text in one piece.
PROBE_TEXT = (
    " It's  a Test,\tisn't\r\nit? 12 3 'S é ́x ΟΔΟΣ Σ 日本 語 -- so... \x0b\x0c end "
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding special tokens. Broadcast it so that workers reuse its cache.

    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._plain_specials = plain_specials
        self._remembered: dict[bytes, bytes] = {}
        tokenizer = self._load()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [PROBE_TEXT, *added_tokens, *(f"it's{chr(byte)}x" for byte in PUNCTUATION)]
        )
        expected_ids, self._divider = _encode_in_batches(
            tokenizer, [probe, WORD_SEPARATOR]
        )

        def can_encode_by_word(keep_spaces: bool) -> bool:
            words = _split_words(TextBuffer([probe.encode()]), keep_spaces)[0].cast(
                pa.large_string()
            )
            return expected_ids == list(
                chain(*_encode_in_batches(tokenizer, words.to_pylist()))
            )

        self._keep_spaces = len(self._divider) != 1 or not can_encode_by_word(
            keep_spaces=False
        )
        self._by_word = can_encode_by_word(self._keep_spaces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        if not self._by_word:
            id_lists = _encode_in_batches(
                self._tokenizer, texts.fill_null("").to_pylist()
            )
            return np.fromiter(chain(*id_lists), self.id_type), counts_to_offsets(
                list(map(len, id_lists))
            )
        words, word_offsets = _split_words(TextBuffer(texts), self._keep_spaces)
        dict_encoded = words.dictionary_encode()
        packed = self._recall(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.frombuffer(b"".join(packed), self.id_type)
        codes = dict_encoded.indices.to_numpy()
        offsets = (
            counts_to_offsets(np.fromiter(map(len, packed), np.int64))
            // self.id_type.itemsize
        )
        counts = np.diff(offsets)[codes]
        return (
            ids[ranges(offsets[codes], counts)],
            counts_to_offsets(counts)[word_offsets],
        )

    def spellings(self) -> dict[str, int]:
        """Return the vocabulary as a mapping from token string to id."""
        return self._load().get_vocab()

    def _recall(self, words: list[bytes]) -> list[bytes]:
        cache = self._remembered
        packed = list(map(cache.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            batch = [words[index] for index in indices]
            has_capacity = len(cache) < MAX_CACHE_ENTRIES
            for index, word, ids in zip(indices, batch, self._encode_words(batch)):
                packed[index] = ids
                if has_capacity and len(word) <= MAX_CACHED_WORD_BYTES:
                    cache[word] = ids
        return packed

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        if not self._keep_spaces:
            [joined_ids] = _encode_in_batches(
                self._tokenizer, [f" {WORD_SEPARATOR} ".join(texts)]
            )
            ids = np.array(joined_ids, self.id_type)
            ends = np.flatnonzero(ids == self._divider[0])
            raw = ids.tobytes()
            size = ids.itemsize
            if len(ends) == len(words) - 1:
                bounds = [-size, *(ends * size).tolist(), len(raw)]
                return [
                    raw[prev_end + size : end] for prev_end, end in pairwise(bounds)
                ]
        ids_per_word = _encode_in_batches(self._tokenizer, texts)
        return [np.array(ids, self.id_type).tobytes() for ids in ids_per_word]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so extra threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_in_batches(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for start in range(0, len(texts), WORDS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + WORDS_PER_CALL], add_special_tokens=False
        )
    ]


def _split_words(texts: TextBuffer, keep_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the index of each text's first word.

    Words are also split between a letter and any `PUNCTUATION` that follows it. With `keep_spaces`,
    no bytes are dropped, and a word starts at a space that follows a visible ASCII character.
    """
    data = np.frombuffer(texts.raw, np.uint8)
    is_punctuation = np.frombuffer(
        texts.raw.translate(bytes(byte in PUNCTUATION for byte in range(256))), bool
    )
    is_boundary = is_punctuation[1:] & ((data[:-1] | 0x20) - ord("a") < 26)
    if keep_spaces:
        keep_mask = np.ones(len(data), bool)
        keep_mask[texts.offsets[1:] - 1] = False
        is_boundary |= (data[1:] == ord(" ")) & (
            data[:-1] - ord("!") <= ord("~") - ord("!")
        )
    else:
        keep_mask = ~is_space(data)
    is_word_start = keep_mask.copy()
    is_word_start[1:] &= ~keep_mask[:-1] | is_boundary
    content = data[keep_mask]
    offsets = np.append(np.flatnonzero(is_word_start[keep_mask]), len(content))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)
