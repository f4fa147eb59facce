"""Streaming file sources and ``foreachBatch`` sinks for updating tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from titlebook.storage.tables import SnapshotTable

CHECKPOINT = "_checkpoint"

# By default, Spark skips files last modified over a week before the newest file it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream rows from Parquet files in a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**(FILE_SOURCE_OPTIONS | options))
        .parquet(path)
    )


def read_text_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream lines from text files in a directory and its subdirectories."""
    return (
        spark.readStream.options(**(FILE_SOURCE_OPTIONS | options))
        .text(path)
        .toDF("line")
    )


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_fn``.

    ``batch_fn`` writes under ``path``. On restart, Spark replays the unfinished micro-batch with
    the same ID and the tables skip committed IDs, giving exactly-once semantics. The checkpoint
    is stored under ``path`` because batch IDs are only meaningful for that checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(batch_fn)
        .outputMode("update")
        .option("checkpointLocation", f"{path}/{CHECKPOINT}")
        .trigger(**trigger)
        .start()
    )


def merge_stream_into(
    stream: DataFrame,
    table: SnapshotTable,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that transforms each micro-batch and merges the result into a table."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A stateful query commits its state only when the micro-batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_id, transform(batch_df))

    return start_foreach_batch(stream, table.location.path, merge_batch, interval)
