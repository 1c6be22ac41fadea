"""Incremental, exactly-once ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.ingest import classify_rating_lines
from halfstar.sources.delimited import read_lines
from halfstar.streaming.feed import file_stream_reader

FILES_PER_BATCH = 1_000


def load_new_rating_files(
    spark: SparkSession,
    rating_files: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the files that have not been loaded yet, and return all lines stored so far.

    Rows are produced by `classify_rating_lines`. Spark's file source tracks processed files in the
    checkpoint at `<output_dir>/progress`. The file sink exposes only committed batches, so a
    partially loaded file leaves no visible rows and is reloaded on the next run.
    """
    reader = file_stream_reader(spark).option("maxFilesPerTrigger", files_per_batch)
    lines = classify_rating_lines(read_lines(spark, rating_files, reader))
    table_path = f"{output_dir}/rating_lines"
    (
        lines.writeStream.partitionBy("status")
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start(table_path, format="parquet")
        .awaitTermination()
    )
    return spark.read.schema(lines.schema).parquet(table_path)
