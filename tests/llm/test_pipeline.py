"""Corpus pipeline tests: individual stages, edge-case rows and an end-to-end run."""

import random
from collections import Counter

import pandas as pd

import corpus_pipeline
from halfstar.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from halfstar.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
)

EDGE_CASE_DOCS = [
    *EDGE_CASE_ROWS[:4],
    (None, "no id"),
    (20, random_text(random.Random(9), 30_000)),
]


def apply(stage, spark, rows, data_dir):
    metadata_cols = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs_df = documents(spark, rows).selectExpr("*", *metadata_cols, "1 AS repeat")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    output_rows = result_df.collect()
    for row in output_rows:
        assert row[2:] == (None, "web", None if row.text is None else len(row.text))
    return Counter(row[:2] for row in output_rows)


def test_quality_filter_drops_only_low_quality_documents(spark, medium_dir):
    tables = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled = pd.merge(*tables)
    good, bad = (
        list(enumerate(labelled.text[labelled.quality == q], 100)) for q in (1, 0)
    )
    good += [good[0], (None, good[1][1])]
    actual = apply(
        corpus_pipeline.drop_low_quality, spark, good + bad + EDGE_CASE_DOCS, medium_dir
    )
    assert actual - Counter(EDGE_CASE_DOCS) == Counter(good)


def test_keeps_one_document_per_near_duplicate_cluster(spark, small_dir):
    rng = random.Random(0)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    rows = [
        (3, text),
        (1, replace_random_words(rng, text, 1)),
        (2, text),
        (4, other_text),
        (4, other_text),
        *EDGE_CASE_DOCS,
    ]
    actual = apply(corpus_pipeline.drop_near_duplicates, spark, rows, small_dir)
    assert actual == Counter([rows[1], rows[3], *EDGE_CASE_DOCS])


def test_removes_repeated_passages(spark, small_dir):
    passage = random_text(random.Random(0), 51)
    rows = [
        (1, f"a\n{passage} b"),
        (2, f"{passage} c"),
        (3, passage),
        *EDGE_CASE_DOCS,
        EDGE_CASE_DOCS[3],
    ]
    actual = apply(corpus_pipeline.cut_repeated_passages, spark, rows, small_dir)
    assert actual == Counter(
        [(1, "a\nb"), (2, "c"), *EDGE_CASE_DOCS, EDGE_CASE_DOCS[3]]
    )


def test_drops_documents_containing_benchmark_items(spark, small_dir):
    item = pd.read_parquet(f"{small_dir}/benchmark.parquet").text[0]
    rows = [
        (1, f"before {item} after"),
        (1, f"before {item} after"),
        *EDGE_CASE_DOCS,
        EDGE_CASE_DOCS[3],
    ]
    assert apply(corpus_pipeline.drop_contaminated, spark, rows, small_dir) == Counter(
        rows[2:]
    )


def test_drops_document_with_partial_benchmark_item_after_passage_dedup(
    spark, tmp_path
):
    item_a, item_b = ([f"{letter}{i}" for i in range(59)] for letter in "qr")
    texts = [
        ["one", *item_a, "end"],
        ["two", *item_a[:35]],
        ["three", *item_b],
        ["four", *item_b],
    ]
    rows = list(enumerate(map(" ".join, texts), 1))
    pd.DataFrame(rows, columns=["doc_id", "text"]).to_parquet(
        tmp_path / "documents.parquet"
    )
    items = pd.DataFrame(
        {"item_id": [1, 2], "text": [" ".join(item_a), " ".join(item_b)]}
    )
    items.to_parquet(tmp_path / "benchmark.parquet")
    deduplicated = apply(
        corpus_pipeline.cut_repeated_passages, spark, rows, str(tmp_path)
    )
    assert (1, " ".join(["one", *item_a[35:], "end"])) in deduplicated
    actual = apply(
        corpus_pipeline.drop_contaminated, spark, list(deduplicated), str(tmp_path)
    )
    assert actual == Counter([(2, "two "), (3, "three "), (4, "four ")])


def test_near_dedup_does_not_shuffle_text_when_ids_are_unique(spark, small_dir, capsys):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    corpus_pipeline.drop_near_duplicates(spark, docs_df, small_dir).explain()
    assert "partitioning" not in capsys.readouterr().out


def test_packs_all_edge_case_rows(spark, small_dir):
    rows = [(None, "the"), (1, None), (2, ""), (3, "the"), (3, "the"), (3, "the the")]
    docs_df = documents(spark, [*rows, (4, "the " * 9000)]).selectExpr(
        "*", "NULL AS lang", "0 offset"
    )
    chunks = (
        corpus_pipeline.pack(spark, docs_df, small_dir)
        .sort("sequence_id", "offset")
        .collect()
    )
    token_id = chunks[0].ids[0]
    expected = [
        (doc_id, [token_id] * (text or "").count("the") + [2]) for doc_id, text in rows
    ]
    assert [(chunk.doc_id, chunk.ids) for chunk in chunks[:6]] == expected
    assert [token for chunk in chunks[6:] for token in chunk.ids] == [
        token_id
    ] * 9000 + [2]


def test_all_stages_handle_empty_input(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert docs_df.count() == 0


def test_pipeline_packs_most_documents_and_drops_low_quality_and_duplicates(
    spark, medium_dir
):
    chunks = corpus_pipeline.run_pipeline(spark, medium_dir).toPandas()
    docs, labels = (
        pd.read_parquet(f"{medium_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    packed_docs = docs[docs.doc_id.isin(chunks.doc_id)]
    assert len(packed_docs) > 0.65 * len(docs) and packed_docs.text.is_unique
    assert set(packed_docs.merge(labels).quality) == {1}
    by_doc = chunks.groupby("doc_id")
    assert by_doc.length.sum().equals(by_doc.doc_tokens.first())
    assert chunks.groupby("sequence_id").length.sum().max() <= 4096
