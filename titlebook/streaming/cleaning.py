"""Streaming validation and cleaning of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from titlebook.operators.cleanse import clean, prepare
from titlebook.rules import Rules
from titlebook.schemas import LONG, RAW_LINE, RESULT_FIELDS, STRING, table_schema
from titlebook.sources.text import validate_lines
from titlebook.storage.tables import BatchTable
from titlebook.storage.workspace import cached
from titlebook.streaming.deliveries import start_foreach_batch

CLEANED_ROWS = table_schema(
    line_id=LONG, **RESULT_FIELDS, conference=STRING, delivery=LONG
)
QUARANTINED_ROWS = table_schema(line_id=LONG, line=STRING, reason=STRING, delivery=LONG)


def open_cleaned(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/cleaned", CLEANED_ROWS, "delivery")


def open_quarantine(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/quarantine", QUARANTINED_ROWS, "delivery")


def stream_clean_results(
    lines: DataFrame, rules: Rules, path: str, interval: str | None = None
) -> StreamingQuery:
    """Clean and append a stream of ``(line_id, line)`` rows, quarantining malformed lines."""
    cleaned_table = open_cleaned(lines.sparkSession, path)
    quarantine_table = open_quarantine(lines.sparkSession, path)
    rules = prepare(rules)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = validate_lines(batch_df, RAW_LINE).withColumn(
            "delivery", lit(batch_id)
        )
        with cached(parsed_df) as cached_df:
            # Write quarantine first to populate the cache; cleaning would need an extra stage.
            quarantine_table.append(cached_df.filter(col("reason").isNotNull()))
            cleaned_table.append(clean(cached_df.filter(col("reason").isNull()), rules))

    return start_foreach_batch(
        lines.select("line_id", "line"), path, write_batch, interval
    )
