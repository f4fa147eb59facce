"""Cleaning jobs that replace outdated team names and tag the champion's conference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, substring_index
from pyspark.sql.types import StructType

from titlebook.functions.fields import DELIMITER
from titlebook.operators.cleanse import clean
from titlebook.rules import BUCKETS, Routes, Rules
from titlebook.schemas import CLEANED_LINE, RAW_LINE
from titlebook.sinks.lines import sink_lines, serialization_error
from titlebook.sinks.records import sink_routed
from titlebook.sources.text import OnError, parse_lines, scan_lines
from titlebook.sources.typed import scan_routed
from titlebook.storage.folders import Location, publish, require_paths_absent
from titlebook.storage.workspace import Scratch, materialize

# Rewritten lines preserve the original season text, such as "+1970".
_RAW_TEXT_FIELDS = ["season_text", *RAW_LINE.names[1:]]


def _parse_for_rewriting(
    lines: DataFrame, schema: StructType, on_error: OnError
) -> DataFrame:
    with_season_text = lines.withColumn(
        "season_text", substring_index("line", DELIMITER, 1)
    )
    return parse_lines(with_season_text, schema, on_error)


def clean_results(
    spark: SparkSession,
    source: str,
    target: str,
    rules: Rules,
    on_error: OnError = "fail",
) -> DataFrame:
    """Clean the raw lines in ``source``, write them to a new directory, and return the output."""
    require_paths_absent(spark, target)
    results = _parse_for_rewriting(scan_lines(spark, source), RAW_LINE, on_error)
    sink_lines(clean(results, rules), target, rules, _RAW_TEXT_FIELDS)
    return scan_lines(spark, target)


def export_cleaned_lines(
    results: DataFrame, rules: Rules, target: str, quarantine_path: str
) -> DataFrame:
    """Clean typed results, export them as text for the counting jobs, and return the lines.

    Rows that cannot be serialized go to ``quarantine_path`` unchanged, as Parquet with a
    ``reason``. Neither output is published until both are written, so a failed job can be retried.
    """
    spark = results.sparkSession
    require_paths_absent(spark, target, quarantine_path)
    validated = results.withColumn("reason", serialization_error())

    def write_outputs(staging_path: str) -> None:
        validated.filter(col("reason").isNotNull()).write.parquet(staging_path)
        sink_lines(
            clean(validated.filter(col("reason").isNull()), rules), target, rules
        )

    publish(Location(spark, quarantine_path), write_outputs)
    return scan_lines(spark, target)


def route_records(
    results: DataFrame, rules: Rules, target: str, routes: Routes = BUCKETS
) -> DataFrame:
    """Clean typed results, route each record to an output by tag, and return the written rows."""
    cleaned = clean(results, rules)
    sink_routed(cleaned, target, routes, rules.tag)
    return scan_routed(results.sparkSession, target, cleaned.schema, routes)


def retag_archive(
    lines: DataFrame, rules: Rules, target: str, on_error: OnError = "fail"
) -> DataFrame:
    """Reprocess cleaned ``(line_id, line)`` rows after the dictionaries have changed.

    All records are written to the new directory ``target``; existing tags are ignored. Returns
    the records in which a name or the tag changed, with both old and new values.
    """
    require_paths_absent(lines.sparkSession, target)
    tracked = [*rules.names, rules.tag]
    archived = _parse_for_rewriting(lines, CLEANED_LINE, on_error)
    recleaned = clean(
        archived.withColumns({f"old_{name}": col(name) for name in tracked}), rules
    )
    has_changed = array(*tracked) != array(*[f"old_{name}" for name in tracked])
    diff_cols = [column for name in tracked for column in (f"old_{name}", name)]
    with Scratch(lines.sparkSession) as scratch:
        recleaned = scratch.save(recleaned)
        sink_lines(recleaned, target, rules, _RAW_TEXT_FIELDS)
        return materialize(recleaned.filter(has_changed).select("line_id", *diff_cols))
