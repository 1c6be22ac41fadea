"""Test benchmark contamination detection against brute-force containment of all item-document pairs."""

import random
from collections import Counter

import pytest

from halfstar.llm.bloom import bloom_prefilter
from halfstar.llm.decontamination import (
    contamination_report,
    find_benchmark_items,
    find_residual_matches,
)
from halfstar.llm.sharing import share
from halfstar.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
    shingle_set,
    split_words,
)


def benchmark(spark, rows):
    return create_local_table(spark, rows, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def brute_force_contamination(rows, items, threshold):
    shingled_items = [
        (item_id, shingle_set(text), len(split_words(text)[:5]))
        for item_id, text in set(items)
    ]
    for doc_id, text in rows:
        doc_shingles = {
            size: shingle_set(text, size)
            for size in {size for *_, size in shingled_items}
        }
        for item_id, shingles, size in shingled_items:
            if (
                shingles
                and (containment := len(shingles & doc_shingles[size]) / len(shingles))
                >= threshold
            ):
                yield doc_id, item_id, len(shingles & doc_shingles[size]), len(
                    shingles
                ), containment


@pytest.mark.parametrize("threshold, index_bytes", [(0.8, 1 << 20), (0.4, 5000)])
def test_matches_brute_force(spark, threshold, index_bytes):
    rng = random.Random(2)
    texts = [
        random_text(rng, n_words)
        for n_words in (3, 5, 8, 12, 13, 14, 20, 21, 40, 70, 150, 600)
    ]
    items = [*enumerate(texts), (3, texts[3]), (50, texts[6]), (None, texts[8])]
    items += [(51, None), (52, "")]
    doc_texts = [
        *texts,
        f"{random_text(rng, 40_000)} {texts[5]} {random_text(rng, 9_000)}",
    ]
    for text in texts:
        words = split_words(text)
        halves = " ".join(words[len(words) // 2 :]), " ".join(words[: len(words) // 2])
        doc_texts += [
            f"{random_text(rng, 50)}\n{replace_random_words(rng, text, n)} {random_text(rng, 7)}"
            for n in range(4)
        ]
        doc_texts += [
            f" {random_text(rng, 900)} ".join(halves),
            text.replace("w", "W"),
            " ".join(words[2:]),
        ]
    rows = [
        *enumerate(doc_texts),
        (7, doc_texts[7]),
        (None, doc_texts[9]),
        *EDGE_CASE_ROWS,
    ]
    matches = find_benchmark_items(
        documents(spark, rows),
        benchmark(spark, items),
        threshold,
        index_bytes=index_bytes,
    )
    assert Counter(map(tuple, matches.collect())) == Counter(
        brute_force_contamination(rows, items, threshold)
    )


def test_finds_items_of_one_to_four_words_in_long_texts(spark):
    filler = random_text(random.Random(3), 20_000)
    items = list(
        enumerate(["Ishmael", "white whale", "call me later", "who wrote moby dick"], 1)
    )
    rows = [(item_id, f"{filler} {text.upper()}\n{filler}") for item_id, text in items]
    rows += [
        (5, f"{filler} who wrote moby"),
        (6, f"dick {filler} white whale"),
        (7, "whale white"),
    ]
    matches = find_benchmark_items(
        documents(spark, rows, 1), benchmark(spark, items)
    ).collect()
    assert sorted(row[:2] for row in matches) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (6, 2),
    ]


def test_residual_search_checks_only_previously_matched_documents(spark):
    items = benchmark(spark, [(1, "a b c d e f g h"), (None, "x y"), (None, None)])
    original_docs = documents(
        spark, [(doc_id, "a b c d e f g h x y") for doc_id in (1, 2, 3, 4, None)]
    )
    cleaned_rows = [
        (1, "so C d e f g h"),
        (2, "e f g h x y"),
        (3, "a b c d x"),
        (4, None),
    ]
    cleaned_rows += [(5, "a b c d e"), (None, "a b c d e")]
    matches = find_residual_matches(
        documents(spark, cleaned_rows),
        items,
        find_benchmark_items(original_docs, items),
    )
    assert sorted(matches.collect()) == [(1, 1, 2), (2, None, 1)]


def test_broadcast_index_is_destroyed_after_each_pass(spark, monkeypatch):
    broadcasts = []

    def share_spy(session, index):
        assert not any(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        broadcasts.append(share(session, index))
        return broadcasts[-1]

    monkeypatch.setattr("halfstar.llm.decontamination.share", share_spy)
    rows = [(doc_id, random_text(random.Random(doc_id), 20)) for doc_id in range(4)]
    matches = find_benchmark_items(
        documents(spark, rows), benchmark(spark, rows), index_bytes=800
    )
    assert len(broadcasts) > 1 and not broadcasts[-1]._jbroadcast.isValid()
    assert sorted(row[:2] for row in matches.collect()) == [
        (doc_id, doc_id) for doc_id, _ in rows
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id AS doc_id", "'text' AS key")
    candidates = bloom_prefilter(df, df.filter("doc_id % 10 = 0"), "doc_id").collect()
    assert {(doc_id, "text") for doc_id in range(0, 50_000, 10)} <= set(
        candidates
    ) and len(candidates) < 5_500


def test_report_has_one_row_per_document(spark):
    docs = documents(
        spark, [(1, "so a b c d e f g h"), (2, "a b c d e"), (3, None), (3, None)]
    )
    items = benchmark(spark, [(1, "a b c d e f g h i"), (2, "B C D E F")])
    assert sorted(
        contamination_report(docs, find_benchmark_items(docs, items)).collect()
    ) == [
        (1, True, 2, 1.0),
        (2, False, 0, 0.0),
        (3, False, 0, 0.0),
        (3, False, 0, 0.0),
    ]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e")]), (EDGE_CASE_ROWS, [])]
)
def test_empty_tables(spark, rows, items):
    assert (
        find_benchmark_items(documents(spark, rows), benchmark(spark, items)).collect()
        == []
    )


def test_batch_without_words_returns_no_matches(spark):
    items = benchmark(spark, [(1, random_text(random.Random(0), 50)), (2, "a b")])
    assert (
        find_benchmark_items(documents(spark, [(1, None), (2, " ")]), items).collect()
        == []
    )
