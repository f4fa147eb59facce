"""Queries that process a data folder's raw lines, write to a sink and read the output back."""

from pyspark.sql import DataFrame, SparkSession

from titlebook.operators.cleanse import clean
from titlebook.operators.counts import count_titles
from titlebook.rules import NAMED, NUMBERED
from titlebook.schemas import RAW_LINE
from titlebook.sinks import counts, lines
from titlebook.sources.counts import scan_counts
from titlebook.sources.tables import Tables
from titlebook.sources.text import parse_lines, scan_lines
from titlebook.storage.workspace import new_scratch_path


def _results(tables: Tables) -> DataFrame:
    return parse_lines(tables["result_lines"], RAW_LINE, "drop")


def sink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned results as text, with seasons formatted as plain decimal integers."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "cleaned")
    rules = tables.rules()
    lines.sink_lines(clean(_results(tables), rules), output_path, rules)
    return scan_lines(spark, output_path)


def sink_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw lines into the numbered outputs in one job, without staging cleaned lines."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "numbered")
    counts.sink_bucketed(count_titles(_results(tables), tables.rules()), output_path)
    return scan_counts(spark, output_path, NUMBERED)


def sink_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw lines into the named outputs in one job, without staging cleaned lines."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "named")
    counts.sink_named(count_titles(_results(tables), tables.rules()), output_path)
    return scan_counts(spark, output_path, NAMED)
