"""Spark session setup and helpers for partitioning and concurrency."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

MIN_PARTITIONS = 8

# Target input file bytes per task of a `spread` shuffle: about a million ratings in Parquet.
TASK_BYTES = 8 << 20
TASK_BYTES_SETTING = "spark.halfstar.taskBytes"
MAX_TASKS = 100_000

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def session_builder(app_name: str = "halfstar") -> SparkSession.Builder:
    """Return a builder with the recommended static settings, which cannot be changed at runtime.

    The jobs do not require these settings and run in any session.
    """
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Jobs with many stages generate more than the 100 classes Spark caches by default.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Capturing the Python call site of every column expression makes wide plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def build_session(app_name: str = "halfstar") -> SparkSession:
    """Build a session for the CLI; the master and resource settings come from `spark-submit`."""
    spark = session_builder(app_name).getOrCreate()
    defaults = {"spark.sql.autoBroadcastJoinThreshold": "32m"}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    apply_defaults(spark, defaults)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only.

    With a byte limit, Spark measures the whole batch after every row. For rows with only a few
    numeric columns, this costs more than the rest of the transfer to Python.
    """
    applied_keys = apply_defaults(spark, {ARROW_BATCH_BYTES_KEY: str(2**31 - 1)})
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks the session can run concurrently."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_input_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the size of the DataFrame's largest source table."""
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    jvm_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(jvm_leaves.apply, range(jvm_leaves.size()))
    tables = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    sizes = [
        size for table in tables if (size := table.stats().sizeInBytes()) < unknown_size
    ]
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    return min(math.ceil(max(sizes, default=0) / task_bytes), MAX_TASKS)


def estimate_shuffle_tasks(df: DataFrame) -> int | None:
    """Estimate the number of tasks needed to shuffle `df`, using `estimate_input_partitions`.

    Spark never exceeds the configured shuffle partition count, and it coalesces partitions by
    compressed size, which is a tenth of what narrow rows occupy in a sort or hash table. Return
    None if the session's default partitions are already small enough.
    """
    n_tasks = estimate_input_partitions(df)
    return n_tasks if n_tasks > get_shuffle_parallelism(df.sparkSession) else None


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by `keys` if needed, so join and aggregation tasks do not grow with the input.

    This replaces the downstream operation's own shuffle. No partial aggregation happens before
    the shuffle, so it is best suited to high-cardinality keys.
    """
    n_tasks = estimate_shuffle_tasks(df)
    return df.repartition(n_tasks, *keys) if n_tasks else df


def partition_count_for_size(size: float, partition_size: int) -> int:
    """Return the number of partitions for a workload of known size.

    The count is independent of the session, so partition-dependent results are reproducible.
    """
    return max(math.ceil(size / partition_size), MIN_PARTITIONS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Writing small reports sequentially leaves most of a cluster idle.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
