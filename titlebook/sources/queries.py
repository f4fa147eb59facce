"""Queries that run a reader on the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from titlebook.schemas import FINALS
from titlebook.sources import counts
from titlebook.sources.tables import Tables
from titlebook.sources.typed import scan_since


def scan_since_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the typed results at or after the cutoff."""
    return scan_since(spark, Tables(spark, data_dir).path("finals"), "parquet", FINALS)


def scan_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the delivered count files."""
    return counts.scan_count_files(Tables(spark, data_dir)["count_files"])
