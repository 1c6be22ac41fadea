"""Read the rating feed as a stream and run streaming jobs on it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from halfstar.session import apply_defaults
from halfstar.sources.files import path_exists
from halfstar.sources.tables import SCHEMAS, create_local_table

# Use RocksDB: event ids stay in state indefinitely and would outgrow the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 4 * 2**30


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader for new files of any age; by default Spark skips those over a week behind."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_feed(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """`<data_dir>/rating_feed.parquet` as a stream: one file, or a folder that gains files."""
    reader = file_stream_reader(spark).schema(SCHEMAS["rating_feed"])
    reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # Spark treats a plain path as a folder; a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{rating_feed.parquet}}")


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Deduplicate a stream by `key`, assuming that rows with the same key are identical.

    There is no watermark. A redelivered event keeps its original timestamps and can arrive at any
    time, so a watermark would either drop late events or double-count old ones.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them map-side. It tracks the earliest and latest batch timestamps for each key, and a
    key is new while the two are equal. Requires the update output mode.
    """
    first_values = (
        F.first(name).alias(name) for name in stream.columns if name not in key
    )
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(*first_values, F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .select(stream.columns)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch writer and a reader for the stored result.

    Checkpoints and state are stored under `folder`. A job recreated with the same folder resumes
    from the last checkpoint.
    """

    rows: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, e.g. `processingTime="1 minute"`."""
        update_writer = self.rows.writeStream.outputMode("update")
        writer = update_writer.foreachBatch(self._handle_batch).trigger(**trigger)
        # The query copies the session's settings on start, so they can be unset afterwards.
        applied_keys = apply_defaults(self.rows.sparkSession, STATE_STORE_SETTINGS)
        try:
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()
        finally:
            for key in applied_keys:
                self.rows.sparkSession.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result, even if there was no input."""
        self.start(availableNow=True).awaitTermination()
        spark = self.rows.sparkSession
        if not path_exists(spark, f"{self.folder}/progress/commits/[0-9]*"):
            self.store_batch(create_local_table(spark, [], self.rows.schema), -1)
        return self.result()

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Persist the batch, or every action on it would update the state store again.
        batch.persist()
        try:
            self.store_batch(batch, batch_id)
        finally:
            batch.unpersist()
