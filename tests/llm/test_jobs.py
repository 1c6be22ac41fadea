"""Test the corpus jobs on the sample tables using SQL and Python references or held-out accuracy."""

import hashlib
import zlib

import pandas as pd
import pytest

from halfstar.llm import jobs, jobs_sql, substring_dedup
from halfstar.llm.blocks import BLOCK_BYTES_CONF_KEY
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_inner_product import brute_force_top_k
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [name.lower() for name in vars(jobs_sql) if name.isupper()]

# Each case is (job, holdout as (fold, n_folds), label table, label column, prediction column).
MODEL_JOB_CASES = [
    (jobs.quality_scores, (2, 4), "labels", "quality", "predicted"),
    (jobs.toxicity_scores, (0, 5), "labels", "toxic", "predicted"),
    (jobs.document_languages, (2, 4), "documents", "lang", "lang_pred"),
]


def in_fold(ids, fold, n_folds):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(jobs_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(jobs, name)(spark, medium_dir), expected)


def read_rows(data_dir, table):
    return [
        tuple(row[:2]) for row in pd.read_parquet(f"{data_dir}/{table}.parquet").values
    ]


def test_contamination_matches_brute_force(spark, medium_dir):
    pairs = brute_force_contamination(
        *(read_rows(medium_dir, table) for table in ("documents", "benchmark")), 0.8
    )
    contaminated_rows = (
        jobs.benchmark_contamination(spark, medium_dir).where("contaminated").collect()
    )
    assert (
        {row.doc_id for row in contaminated_rows}
        == {pair[0] for pair in pairs}
        != set()
    )


def test_nearest_embeddings_match_brute_force(spark, medium_dir):
    vectors = [
        (vec_id, vector.tolist())
        for vec_id, vector in read_rows(medium_dir, "embeddings")
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 100 == 0], vectors, 10
    )
    assert sorted(jobs.nearest_embeddings(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_byte_removal_matches_reference(spark, small_dir):
    deduplicated = reference_suffix_dedup(read_rows(small_dir, "documents"), 100)
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, n_bytes, n_removed, spans in deduplicated
    ]
    assert sorted(jobs.repeated_byte_removal(spark, small_dir).collect()) == expected


def test_window_removal_matches_reference_at_two_block_sizes(
    spark, small_dir, monkeypatch
):
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, n_removed, retained_words, _ in reference_substring_dedup(
            read_rows(small_dir, "documents"), 35
        )
    ]
    block_sizes = []
    original_store_blocks = substring_dedup.store_blocks
    monkeypatch.setattr(
        substring_dedup,
        "store_blocks",
        lambda docs, size: block_sizes.append(size)
        or original_store_blocks(docs, size),
    )
    try:
        for size in (20_000, 1 << 26):
            spark.conf.set(BLOCK_BYTES_CONF_KEY, size)
            actual = jobs.repeated_window_removal(spark, small_dir).collect()
            assert sorted(actual) == sorted(expected)
    finally:
        spark.conf.unset(BLOCK_BYTES_CONF_KEY)
    assert block_sizes == [20_000, 1 << 26]


@pytest.mark.parametrize("job, holdout, table, truth, guess", MODEL_JOB_CASES)
def test_held_out_recall_is_high_for_every_class(
    spark, large_dir, job, holdout, table, truth, guess
):
    predictions = job(spark, large_dir).toPandas()
    assert predictions.doc_id.is_unique and predictions.score.between(0, 1).all()
    assert predictions.held_out.equals(in_fold(predictions.doc_id, *holdout))
    eval_df = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{large_dir}/{table}.parquet")
    )
    if truth == "toxic":
        recall = (eval_df[guess] == eval_df[truth]).groupby(eval_df[truth]).mean()
        assert recall[0] > 0.97 and recall[1] > 0.93
        # Some low-quality texts are labelled toxic but lost their toxic words, so only prose gets the stricter check.
        eval_df = eval_df[eval_df.quality == 1]
    assert (eval_df[guess] == eval_df[truth]).groupby(
        eval_df[truth]
    ).mean().min() > 0.97


@pytest.mark.parametrize(
    "job, holdout, table, truth", [entry[:4] for entry in MODEL_JOB_CASES]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, job, holdout, table, truth
):
    for name in ("documents", "labels"):
        df = pd.read_parquet(f"{small_dir}/{name}.parquet")
        if name == table:
            df.loc[in_fold(df.doc_id, *holdout), truth] = (
                df[truth].value_counts().idxmin()
            )
        df[::-1].to_parquet(tmp_path / f"{name}.parquet", index=False)
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_dir))
