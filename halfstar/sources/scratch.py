"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table outlives any executor and cuts the lineage behind it. Unlike an RDD checkpoint it
is columnar, so later steps read only what they need, and Spark knows its real size when it
chooses how to join it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.session import apply_defaults, is_local, get_shuffle_partitions
from halfstar.sources.files import resolve_hadoop_path

_RUN_FOLDER = f"halfstar-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode has a default."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside this run's scratch folder."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{name}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch folder. Call only when the results are no longer needed."""
    file_system, run_folder = resolve_hadoop_path(
        spark, f"{get_shared_folder(spark)}/{_RUN_FOLDER}"
    )
    file_system.delete(run_folder, True)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to a scratch table with the given writer options and read it back."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    # Disabling dictionary encoding writes ids faster and keeps file size close to the data size.
    rows.write.option("parquet.enable.dictionary", "false").options(**options).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files as soon as each query finishes."""
    applied_keys = apply_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"})
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def resolve_bucket_count(spark: SparkSession, n_buckets: int | None = None) -> int:
    """Return the bucket count for `write_bucketed`, defaulting to one per shuffle partition."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(n_buckets or get_shuffle_partitions(spark), max_buckets)


def write_bucketed(
    rows: DataFrame, key: str, path: str, n_buckets: int | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a new path, bucketed so joins and aggregations on `key` avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"halfstar_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(resolve_bucket_count(spark, n_buckets), key)
    writer.saveAsTable(table_name, "parquet", path=path, **options)
    bucketed = spark.table(table_name)
    # The DataFrame retains the files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def observe_metrics(
    rows: DataFrame, **totals: str | Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` with named aggregates attached, and the `Observation` populated on write."""
    observation = Observation()
    aggregates = (
        F.expr(f"{metric} AS {name}") if isinstance(metric, str) else metric.alias(name)
        for name, metric in totals.items()
    )
    return rows.observe(observation, *aggregates), observation


def materialize_with_metrics(
    rows: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute named SQL aggregates in the same pass."""
    observed, observation = observe_metrics(rows, **totals)
    return materialize(observed), observation.get
