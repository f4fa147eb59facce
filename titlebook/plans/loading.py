"""Idempotent, incremental loads of raw lines into tables. Replaying a batch is a no-op."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from titlebook.operators.cleanse import clean
from titlebook.operators.counts import COUNT_KEYS, partial_titles
from titlebook.operators.lookup import HotKeys
from titlebook.rules import Rules
from titlebook.schemas import INT, LONG, RAW_LINE, RESULT_FIELDS, STRING, table_schema
from titlebook.session import shuffle_partitions
from titlebook.sources.text import OnError, parse_lines
from titlebook.storage.tables import BatchTable, LayeredTable, SnapshotTable
from titlebook.storage.workspace import Scratch

CLEANED_TABLE = table_schema(
    line_id=LONG, batch_no=INT, **RESULT_FIELDS, conference=STRING
)
COUNT_TABLE = table_schema(
    champion=STRING, conference=STRING, titles=LONG, last_batch=INT
)


def find_pending_batches(df: DataFrame, table: BatchTable | SnapshotTable) -> list[int]:
    """Return the ``batch_no`` values not yet committed to the table, in ascending order."""
    incoming = df.select("batch_no").distinct().collect()
    return sorted(row.batch_no for row in incoming if not table.has(row.batch_no))


def open_cleaned_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the cleaned results table, partitioned by batch and season."""
    return BatchTable(spark, path, CLEANED_TABLE, "batch_no", partition_by=["season"])


def load_cleaned_table(
    lines: DataFrame, rules: Rules, path: str, on_error: OnError = "fail"
) -> list[int]:
    """Clean and append pending batches of ``(line_id, batch_no, line)`` rows.

    Rows are deduplicated by ``line_id`` within each batch. Returns the loaded batch numbers.
    """
    spark = lines.sparkSession
    table = open_cleaned_table(spark, path)
    if pending := find_pending_batches(lines, table):
        results = parse_lines(
            lines.filter(col("batch_no").isin(pending)), RAW_LINE, on_error
        )
        deduplicated = results.dropDuplicates(["batch_no", "line_id"])
        cleaned = clean(deduplicated, rules, HotKeys(results, rules.names))
        # Range partitioning limits the directories per task and splits large seasons across tasks.
        table.append(
            cleaned.repartitionByRange(
                shuffle_partitions(spark), "batch_no", "season", "line_id"
            )
        )
    return pending


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEYS).agg(
        F.sum("titles").alias("titles"), F.max("last_batch").alias("last_batch")
    )


def open_count_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the title counts table, which also tracks the last batch to update each key."""
    return LayeredTable(spark, path, COUNT_TABLE, _sum_counts)


def upsert_title_counts(
    lines: DataFrame, rules: Rules, path: str, on_error: OnError = "fail"
) -> list[int]:
    """Add pending batches of ``(batch_no, line)`` rows to the stored counts.

    Pending batches are aggregated in one pass and then merged one at a time. Committed batches
    are never recounted. Returns the merged batch numbers.
    """
    table = open_count_table(lines.sparkSession, path)
    if pending := find_pending_batches(lines, table):
        results = parse_lines(
            lines.filter(col("batch_no").isin(pending)), RAW_LINE, on_error
        )
        partial_counts = partial_titles(results, rules, by=["batch_no"])
        with Scratch(lines.sparkSession) as scratch:
            batch_counts = scratch.save(
                partial_counts.withColumnRenamed("batch_no", "last_batch")
            )
            for batch_no in pending:
                table.merge(
                    batch_no, batch_counts.filter(col("last_batch") == batch_no)
                )
    return pending
