"""Sequence packing tests: exact tokenizer round trips, and cut points checked by brute force."""

import random
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Prepend

from halfstar.llm import jobs
from halfstar.llm.packing import find_optimal_cuts, pack_documents
from halfstar.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import make_corpus_with_duplicates, documents

PATH = get_tokenizer_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
TOKENIZER_ENCODER_PAIRS = [
    (Tokenizer.from_file(path), Encoder(path))
    for path in (PATH, get_tokenizer_path("byte_bpe_50k.json"))
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0̸́=.~,'sSΣİ1é日🙂",
    "<|endoftext|>",
    "'ll",
    "word",
]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    for tokenizer, encoder in TOKENIZER_ENCODER_PAIRS:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.normalizer = Prepend("so ")
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    ids, offsets = Encoder(f"{tmp_path}/tokenizer.json").encode(
        pa.array([None, "a b. c"])
    )
    assert (ids.tolist(), offsets.tolist()) == (
        TOKENIZER.encode("so a b. c").ids,
        [0, 0, 5],
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9),
    st.integers(0, 6),
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps, short_penalty):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    padding_cost = {
        n: min(6 - n, short_penalty) if n in (1, 2, 4) else 6 - n for n in range(1, 7)
    }

    def total_cost(cuts):
        return sum(
            padding_cost.get(b - a, np.inf) + penalties[b] for a, b in pairwise(cuts)
        )

    interior = positions[1:-1]
    subsets = (
        subset for n in range(len(interior) + 1) for subset in combinations(interior, n)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 6, short_penalty)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert total_cost(cuts) == min(
        total_cost([0, *subset, positions[-1]]) for subset in subsets
    )


@pytest.mark.parametrize(
    "name, capacity", [("word_bpe_49k.json", 512), ("byte_bpe_50k.json", 21)]
)
def test_packs_every_token_exactly_once_in_order(spark, name, capacity):
    path = get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *make_corpus_with_duplicates(3, 20),
        (5, "twice. and"),
        (5, "twice. and"),
        (None, "no id"),
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    encoded.sort(key=lambda row: (row[0] is not None, row[0], len(row[1])))
    chunks, repartitioned_chunks = (
        pack_documents(
            docs_df, path, 2, capacity, shard_bytes=9000, max_sections=max_sections
        )
        .orderBy("sequence_id", "offset")
        .collect()
        for docs_df, max_sections in (
            (documents(spark, rows, 1), 999),
            (documents(spark, rows, 5), 3),
        )
    )
    assert chunks == repartitioned_chunks
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 1
    packed = [
        (c.doc_id, c.doc_tokens, *entry)
        for c in chunks
        for entry in enumerate(c.ids, c.start)
    ]
    assert packed == [
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded
        for pos, token in enumerate(ids)
    ]
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk.sequence_id):
        n_tokens = 0
        for chunk in sequence_chunks:
            assert (chunk.offset, chunk.length) == (n_tokens, len(chunk.ids))
            assert chunk.ids_crc32 == zlib.crc32(np.array(chunk.ids, "<u4"))
            n_tokens += chunk.length
        assert n_tokens <= capacity
        assert chunk.padding == (
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        )


def test_splits_at_sentence_boundaries_with_low_padding(spark):
    rng = random.Random(0)
    sentences = ["the cat " * n + "sat." for n in range(1, 6)]
    rows = [(i, " ".join(rng.choices(sentences, k=40))) for i in range(200)]
    chunks = pack_documents(documents(spark, rows), PATH, 2, 1024).collect()
    assert {chunk.ids[-1] for chunk in chunks} == {2, TOKENIZER.token_to_id(".</w>")}
    assert sum(c.length for c in chunks) > 0.98 * 1024 * len(
        {c.sequence_id for c in chunks}
    )


def test_shards_are_balanced_with_skewed_doc_ids(spark, many_partitions):
    doc_ids = (
        [None] * 300
        + [7] * 300
        + [2**power for power in range(3, 63)]
        + [*range(-340, 0)]
    )
    rows = [(doc_id, f"text {i % 200:03}.") for i, doc_id in enumerate(doc_ids)]
    chunks = pack_documents(documents(spark, rows), PATH, 2, shard_bytes=7300).collect()
    docs_per_shard = Counter(
        chunk.sequence_id >> 32 for chunk in chunks if chunk.start == 0
    )
    assert docs_per_shard == dict.fromkeys(range(10), 100)


def test_job_packs_all_sample_tokens_with_low_padding(spark, medium_dir):
    chunks = (
        jobs.packed_sequences(spark, medium_dir).orderBy("doc_id", "start").collect()
    )
    texts = dict(
        spark.read.parquet(f"{medium_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id):
        encoded = TOKENIZER.encode(texts.pop(doc_id), add_special_tokens=False)
        ids = np.array([*encoded.ids, 2], "<u4")
        end = 0
        for chunk in doc_chunks:
            start, end = end, end + chunk.length
            assert (chunk.start, chunk.ids_crc32) == (start, zlib.crc32(ids[start:end]))
        assert end == chunk.doc_tokens == len(ids)
    lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert not texts and max(lengths.values()) <= 4096
    assert (
        sum(4096 - n for n in lengths.values() if n.bit_count() > 1)
        < 0.005 * lengths.total()
    )
    assert sum(n < 3000 for n in lengths.values()) <= len(
        {seq_id >> 32 for seq_id in lengths}
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), PATH, 2).collect() == []
