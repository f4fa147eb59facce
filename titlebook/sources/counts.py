"""Read counts from count sink output folders and from externally delivered files.

Delivered files are stored as ``(file_id, file_name, content)`` rows. Files matching ``*.txt`` use
the named layout; all others use the numbered layout.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from titlebook.functions.keys import parse_count, split_key
from titlebook.rules import NAMED, NUMBERED, CountLayout

# External sites produce 32-bit counts, while these jobs write 64-bit counts.
MAX_DELIVERED_DIGITS = 10
MAX_WRITTEN_DIGITS = 19
RECORDS_PER_CHUNK = 10_000


def _dispatch_by_layout(
    file_name: Column, build_expr: Callable[[CountLayout], Column]
) -> Column:
    """Apply ``build_expr`` with the layout indicated by a delivered file's name."""
    return when(file_name.endswith(".txt"), build_expr(NAMED)).otherwise(
        build_expr(NUMBERED)
    )


def _split_records(file_name: Column, content: Column) -> Column:
    """Split a delivered file into non-empty records, without their terminators."""
    records = _dispatch_by_layout(
        file_name, lambda layout: split(content, layout.terminator)
    )
    return array_remove(records, "")


def parse_count_record(file_name: Column, record: Column) -> Column:
    """Parse a delivered record into ``struct<key, count>``, or null if it is malformed."""
    return _dispatch_by_layout(
        file_name,
        lambda layout: parse_count(record, layout.separator, MAX_DELIVERED_DIGITS),
    )


def _as_counts(
    records_df: DataFrame, parsed: Column, *passthrough_columns: str
) -> DataFrame:
    key = split_key(col("key"))
    return records_df.select(*passthrough_columns, inline(array(parsed))).select(
        *passthrough_columns,
        key["entity"].alias("champion"),
        key["tag"].alias("conference"),
        col("count").alias("titles"),
    )


def chunk_records(
    files_df: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Split delivered files into chunks of ``records``, with each start offset in ``before``.

    A single shuffle deduplicates the chunks of redelivered files and distributes the chunks of
    large files across tasks. An empty file produces one empty chunk.
    """
    records = col("records")
    chunks = transform(
        sequence(lit(0), size(records), lit(chunk_size)),
        lambda start: struct(
            start.alias("before"),
            F.slice(records, start + 1, chunk_size).alias("records"),
        ),
    )
    return (
        files_df.withColumn("records", _split_records(col("file_name"), col("content")))
        .select("file_id", "file_name", inline(chunks))
        .dropDuplicates(["file_id", "before"])
    )


def scan_count_files(
    files_df: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Read the valid records from delivered files, deduplicating redelivered files.

    ``record_no`` is the 1-based position among a file's non-empty records, malformed ones included.
    """
    file_name = col("file_name")
    records_df = (
        chunk_records(files_df, chunk_size)
        .select(
            "file_id",
            file_name,
            "before",
            posexplode("records").alias("offset", "record"),
        )
        .withColumn("record_no", col("before").cast("long") + col("offset") + 1)
    )
    counts_df = _as_counts(
        records_df, parse_count_record(file_name, col("record")), "file_id", "record_no"
    )
    return counts_df.filter(col("titles").isNotNull())


def scan_counts(spark: SparkSession, path: str, layout: CountLayout) -> DataFrame:
    """Read a count folder as ``champion, conference, titles``, the route and the raw ``line``."""
    route_column = layout.routes.column
    route_type = layout.routes.data_type
    raw_df = spark.read.text(path, lineSep=layout.terminator)
    # An empty output has no partition folders from which to infer the route column.
    route = col(route_column) if route_column in raw_df.columns else lit(None)
    records_df = raw_df.select(
        col("value").alias("line"), route.cast(route_type).alias(route_column)
    )
    parsed = parse_count(col("line"), layout.separator, MAX_WRITTEN_DIGITS)
    return _as_counts(records_df, parsed, route_column, "line").select(
        "champion", "conference", "titles", route_column, "line"
    )
