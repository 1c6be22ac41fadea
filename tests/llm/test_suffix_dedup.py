"""Test byte-level deduplication against brute force, and the BWT merge against sorted suffixes."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import bwt, suffix_dedup
from halfstar.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import make_corpus_with_duplicates, documents, random_text

SHARD_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(
    bytes
)


def reference_suffix_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            is_duplicate[start : start + length] |= data[start : start + length] in seen
            seen.add(data[start : start + length])
        bounds = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        yield doc_id, deduplicated, len(data), is_duplicate.sum(), tuple(
            zip(bounds[::2], bounds[1::2])
        )


@settings(database=None, deadline=None)
@given(SHARD_STRATEGY)
def test_bwt_matches_last_column_of_sorted_rotations(shard):
    rotations = sorted(shard[start:] + shard[:start] for start in range(len(shard)))
    assert bwt.transform(shard).symbols.tolist() == [
        rotation[-1] for rotation in rotations
    ]


@settings(database=None, deadline=None)
@given(st.lists(SHARD_STRATEGY, min_size=1, max_size=4), st.integers(1, 13))
def test_bwt_merge_intervals_match_full_sort(shards, length):
    text, starts = b"", []
    for shard in shards:
        starts += range(len(text), len(text) + len(shard) - length + 1)
        text += shard
    substrings = sorted((text[start : start + length], start) for start in starts)
    groups = [
        [start for _, start in matches]
        for _, matches in groupby(substrings, lambda pair: pair[0])
    ]

    starts = np.array(starts, np.int64)
    match_indices, is_group_start = bwt.find_repeated_intervals(
        list(map(bwt.transform, shards)), starts, length
    )
    actual = [
        sorted(part)
        for part in np.split(starts[match_indices], np.flatnonzero(is_group_start))[1:]
    ]
    assert actual == [group for group in groups if len(group) > 1]


@pytest.mark.parametrize(
    "length, block_bytes, crowd", [(100, 9000, 2048), (100, 10**6, 3), (13, 2000, 20)]
)
def test_matches_brute_force_reference(spark, length, block_bytes, crowd):
    duplicate = random_text(random.Random(0), 50)
    rows = [
        *make_corpus_with_duplicates(length),
        (7000, duplicate),
        (7000, duplicate),
        (None, f"{duplicate} more"),
    ]
    result = remove_repeated_bytes(
        documents(spark, rows), length, block_bytes, crowd
    ).collect()
    actual = [(*row[:4], tuple(map(tuple, row.spans))) for row in result]
    assert Counter(actual) == Counter(reference_suffix_dedup(rows, length))


def test_merge_size_stays_bounded_with_duplicates_across_many_blocks(monkeypatch):
    merge_sizes = []
    original_merge = suffix_dedup._merge
    monkeypatch.setattr(
        suffix_dedup,
        "_merge",
        lambda rows, length: merge_sizes.append(len(rows))
        or original_merge(rows, length),
    )
    blocks = np.arange(50_000)[::-1]
    segment = {"anchor": 1, "start": 0, "end": 120, "bytes": bytes(range(120))}
    columns = {name: [value] * len(blocks) for name, value in segment.items()}
    batches = pa.table({"doc_id": blocks, "block": blocks, **columns}).to_batches(5000)
    spans = pa.Table.from_batches(suffix_dedup._find_repeated_spans(iter(batches), 100))
    assert sorted(spans["block"].to_pylist()) == list(range(1, len(blocks)))
    assert max(merge_sizes) == 1


def test_template_with_one_varying_field_does_not_cause_anchor_skew():
    template = random_text(random.Random(3), 60).encode()
    texts = [template[:300] + b"%06d" % i + template[300:] for i in range(3000)]
    docs = pa.table(
        {"doc_id": range(len(texts)), "block": [0] * len(texts), "text": texts}
    )
    extractor = suffix_dedup._SegmentExtractor(length=100, crowd=16, range_bits=0)
    segments = extractor.segments(docs, answers=extractor.ask(docs))
    split_segments = pa.Table.from_batches(
        suffix_dedup._split_skewed_segments(segments.to_batches(), 100)
    )
    assert max(Counter(split_segments["anchor"].to_pylist()).values()) < 200


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
