"""Substring deduplication tests against a brute-force count of all word windows."""

import random
from collections import Counter

import pytest

from halfstar.llm.substring_dedup import remove_repeated_windows, window_lengths
from tests.llm.support import (
    make_corpus_with_duplicates,
    documents,
    random_text,
    split_words,
)


def reference_substring_dedup(rows, window):
    texts = [split_words(text) for _, text in rows]
    windows = [
        [tuple(ws[i : i + window]) for i in range(len(ws) - window + 1)] for ws in texts
    ]
    counts = Counter(key for doc_windows in windows for key in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, texts, windows):
        removed_indices = {
            i + j
            for i, key in enumerate(doc_windows)
            if counts[key] > 1
            for j in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), remaining_words, frozenset(
            removed_indices
        )


def outcome(row):
    removed_indices = frozenset(i for span in row.spans for i in range(*span))
    return (
        row.doc_id,
        row.n_words,
        row.n_removed,
        tuple(split_words(row.text)),
        removed_indices,
    )


@pytest.mark.parametrize(
    "window, shortest, block_bytes", [(35, 8, 9000), (6, 1, 10**6), (3, 8, 1)]
)
def test_matches_brute_force_reference(spark, window, shortest, block_bytes):
    duplicate = random_text(random.Random(0), 50)
    rows = [
        *make_corpus_with_duplicates(window, 30),
        (7, duplicate),
        (7, duplicate),
        (None, duplicate),
    ]
    result_df = remove_repeated_windows(
        documents(spark, rows), window, shortest, (), block_bytes
    )
    assert Counter(map(outcome, result_df.collect())) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_preserves_whitespace_nulls_and_passthrough_columns(spark):
    rows = [(1, "a\tb  x y z\nc\n"), (2, "x y z"), (3, " d\n\ne "), (4, None)]
    result_df = remove_repeated_windows(
        documents(spark, rows), 3, carry=["block", "n_words"]
    )
    assert sorted(result_df.select("doc_id", "text", "n_words", "block").collect()) == [
        (1, "a\tb  c\n", 6, "junk"),
        (2, "", 3, "junk"),
        (3, " d\n\ne ", 2, "junk"),
        (4, None, 0, "junk"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, random_text(random.Random(1), 80))]])
def test_text_without_duplicates_is_unchanged_and_not_shuffled(spark, rows):
    result_df = remove_repeated_windows(documents(spark, rows))
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert result_df.select("doc_id", "text").collect() == rows


def test_lengths_double_up_to_window_size():
    assert window_lengths(35, 8) == [9, 18, 35]
    assert window_lengths(8, 1) == [1, 2, 4, 8]
