"""Language identification for texts that may mix languages.

A word's script determines its candidate languages, and character trigrams score the word under each
candidate. The Viterbi algorithm then finds the best label sequence, applying a penalty for every
language switch. Consecutive words with the same label form a span.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    counts_to_offsets,
    is_run_start,
    counts_to_group_ids,
    ranges,
    build_struct_lists,
    rebatch_by_text_bytes,
)
from halfstar.llm.sharing import share
from halfstar.llm.tables import select_id_and_text

UNDETERMINED = "und"

# Unicode blocks of the major scripts. All other letters are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# A language is a candidate for the scripts that account for at least this fraction of its words.
MIN_SCRIPT_FRACTION = 0.02

# Trigrams are hashed into a fixed-size table, which bounds the model at 256 KB per language.
SLOT_BITS = 16
N_SLOTS = 1 << SLOT_BITS
MAX_LANGUAGES = 1000
SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language trigram slot scores, and a mask of the scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the trigram and script counts of `text`, grouped by `lang`.

    Rows with a null language are ignored, duplicate rows are all counted, and languages whose texts
    contain no letters are omitted. Each task pre-aggregates its counts into fixed-size tables.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    distinct_langs = (
        docs.select(F.col("lang").cast("string"))
        .dropna()
        .distinct()
        .limit(MAX_LANGUAGES + 1)
    )
    languages = sorted(row.lang for row in distinct_langs.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    codepoint_table = _build_codepoint_table()
    n_features = N_SLOTS + N_SCRIPTS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for batch in rebatch_by_text_bytes(batches):
            for lang in batch["lang"].unique().to_pylist():
                words = _Words(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), codepoint_table
                )
                feature_ids = np.concatenate([words.slots, N_SLOTS + words.scripts])
                histograms[lang] = histograms.get(lang, 0) + np.bincount(
                    feature_ids, minlength=n_features
                )
        for lang, histogram in histograms.items():
            nonzero = np.flatnonzero(histogram)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * n_features + nonzero,
                    "n": histogram[nonzero],
                }
            )

    totals = (
        labelled_docs.mapInArrow(count_features, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_features))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    trained_idx = np.flatnonzero(counts.any(axis=1))
    trigram_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[trained_idx], [N_SLOTS])
    )
    # Each letter appears in three trigrams, so divide the log-likelihood by 3 to count it once.
    scores = np.log((1 - SMOOTHING) * trigram_probs + SMOOTHING / N_SLOTS) / 3
    return LanguageModel(
        [languages[i] for i in trained_idx],
        scores.astype(np.float32),
        script_probs >= MIN_SCRIPT_FRACTION,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict the language of each text and of the spans within it.

    Returns one row per input row: `doc_id`; `lang_pred`, the language covering the most letters,
    with ties broken by name; `score`, its fraction of the letters times its probability relative to
    the other languages on those letters; and `spans` of `start`, `end` (in characters) and `lang`.

    A text that is null or has no letters gets `und`, with score 0 and no spans, as does every text
    if the model is empty. Words in a script that no language uses score equally for all languages.
    Texts are never truncated, null ids and duplicate rows are passed through, and other columns are
    ignored. Empty input returns an empty result.
    """
    shared_model = share(docs.sparkSession, (model, _build_codepoint_table()))
    batch_bytes = (16 << 20) // max(len(model.languages), 8)

    def identify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            yield _identify_batch(batch, *shared_model.value, switch_penalty)

    spans_field = "spans array<struct<start: long, end: long, lang: string>>"
    return select_id_and_text(docs).mapInArrow(
        identify_partition,
        f"doc_id long, lang_pred string, score double, {spans_field}",
    )


def viterbi_decode(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's Viterbi label, given one score row per label and each text's word count.

    Decoding is vectorized across texts: words are laid out by position, longest text first.
    """
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    positions = ranges(0, word_counts)
    offsets = counts_to_offsets(np.bincount(positions))
    word_columns = offsets[positions] + np.repeat(length_rank, word_counts)
    steps = range(len(offsets) - 2)

    def get_step_slices(position: int) -> tuple[slice, slice]:
        prev_start, start, end = offsets[position : position + 3].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty_like(scores)
    path_scores[:, word_columns] = scores
    for prev, curr in map(get_step_slices, steps):
        path_scores[:, prev] -= path_scores[:, prev].max(axis=0)
        path_scores[:, curr] += np.maximum(path_scores[:, prev], -switch_penalty)

    labels = path_scores.argmax(axis=0)
    columns = np.arange(len(word_columns))
    keep_label = path_scores >= -switch_penalty
    for prev, curr in map(get_step_slices, reversed(steps)):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[labels[curr], columns[prev]]
        )
    return labels[word_columns]


@cache
def _build_codepoint_table() -> np.ndarray:
    """Build a lookup table that packs each code point's script, letter flag and lowercase form.

    The script starts at bit 24 and the letter flag is bit 23. Non-word characters map to 0.
    """
    size = max(high for blocks in SCRIPT_RANGES.values() for _, high in blocks) + 1
    scripts = np.full(size, N_SCRIPTS - 1)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for low, high in blocks:
            scripts[low : high + 1] = script_id
    # The last entry is a sentinel for all higher code points.
    table = np.zeros(size + 1, np.uint32)
    for codepoint, script in enumerate(scripts.tolist()):
        category = unicodedata.category(chr(codepoint))[0]
        if category == "L" or category == "M" and script < N_SCRIPTS - 1:
            table[codepoint] = (
                script << 24 | (category == "L") << 23 | ord(chr(codepoint).lower()[0])
            )
    return table


class _Words:
    """A batch of texts split into words (same-script letter runs), with a trigram slot per letter."""

    def __init__(self, column: pa.Array, codepoint_table: np.ndarray):
        texts = [
            (raw or b"").decode(errors="replace")
            for raw in column.cast("binary").to_pylist()
        ]
        self.origins = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        codepoints = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        codes = codepoint_table.take(codepoints, mode="clip")
        self.has_letter = (
            np.bitwise_or.reduceat(codes, self.origins[:-1]) & (1 << 23) > 0
        )

        scripts = (codes >> 24).astype(np.uint8)
        run_starts = np.flatnonzero(is_run_start(scripts))
        word_runs = np.flatnonzero(scripts[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.scripts = scripts[self.starts].astype(np.int64)
        self.counts = np.diff(np.searchsorted(self.starts, self.origins))

        trigram_hashes = (codes[:-2] * 0x9E3779B1 + codes[1:-1]) * 0x85EBCA77 + codes[
            2:
        ]
        trigram_hashes ^= trigram_hashes >> 15
        slots = trigram_hashes * 0xC2B2AE3D >> (32 - SLOT_BITS)
        self.slots = slots[scripts[1:-1] > 0].astype(np.int64)


def _identify_batch(
    batch: pa.RecordBatch,
    model: LanguageModel,
    codepoint_table: np.ndarray,
    switch_penalty: float,
) -> pa.RecordBatch:
    texts = batch["text"] if model.languages else pa.nulls(len(batch), pa.string())
    words = _Words(texts, codepoint_table)
    n_languages = max(len(model.languages), 1)
    lengths = words.ends - words.starts
    row_ids = counts_to_group_ids(words.counts)

    scores = np.zeros((n_languages, len(row_ids)), np.float32)
    word_offsets = counts_to_offsets(lengths)[:-1]
    for lang_scores, slot_scores, script_mask in zip(
        scores, model.scores, model.scripts
    ):
        is_candidate = script_mask[words.scripts]
        if is_candidate.any():
            lang_scores[:] = np.add.reduceat(
                slot_scores.take(words.slots), word_offsets
            )
        lang_scores[~is_candidate] = -np.inf
    scores[:, ~model.scripts.any(axis=0)[words.scripts]] = 0
    labels = viterbi_decode(scores, words.counts, switch_penalty)

    letter_counts = np.bincount(
        row_ids * n_languages + labels, lengths, len(batch) * n_languages
    )
    letter_counts = letter_counts.reshape(len(batch), n_languages)
    doc_labels = letter_counts.argmax(axis=1)
    in_doc_lang = labels == doc_labels[row_ids]
    log_likelihoods = np.array(
        [
            np.bincount(row_ids, np.where(in_doc_lang, lang_scores, 0), len(batch))
            for lang_scores in scores
        ]
    )
    log_ratios = log_likelihoods - log_likelihoods[doc_labels, np.arange(len(batch))]
    probability = np.exp(-np.logaddexp.reduce(log_ratios, axis=0))
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    is_span_start = is_run_start(labels, row_ids)
    doc_has_letter = words.has_letter[row_ids]
    first_words = np.flatnonzero(is_span_start & doc_has_letter)
    last_words = np.flatnonzero(np.roll(is_span_start, -1) & doc_has_letter)
    doc_offsets = words.origins[row_ids[first_words]]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": lang_names.take(
                np.where(words.has_letter, doc_labels, len(lang_names) - 1)
            ),
            "score": letter_fraction * probability * words.has_letter,
            "spans": build_struct_lists(
                row_ids[first_words],
                len(batch),
                start=words.starts[first_words] - doc_offsets,
                end=words.ends[last_words] - doc_offsets,
                lang=lang_names.take(labels[first_words]),
            ),
        }
    )
