"""Read corpus tables and sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize_with_metrics

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid collisions with internal columns."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. False for null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by id hash, returning `doc_id`, `text` and a 0/1 `label`.

    Null ids and labels other than 0 and 1 are ignored. An id with multiple labels gets the majority
    label (1 on a tie), and an id with multiple texts gets the first in sort order.
    """
    doc_labels, metrics = materialize_with_metrics(
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        n_rows="count(*)",
    )
    # Downsample first to keep the final top-k small, however many partitions the labels span.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    candidates = doc_labels.filter(
        sample_key < (2 * max_rows + 100) / max(metrics["n_rows"], 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    sampled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
