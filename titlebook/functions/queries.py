"""Example queries that apply each column expression to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode, size, substring_index

from titlebook.functions import fields, keys
from titlebook.operators.cleanse import clean
from titlebook.operators.counts import count_by
from titlebook.rules import NAMED, NUMBERED
from titlebook.schemas import CLEANED_LINE
from titlebook.sinks.lines import cleaned_line
from titlebook.sources.counts import parse_count_record, chunk_records
from titlebook.sources.tables import Tables
from titlebook.sources.text import parse_lines


def _split(lines_df: DataFrame) -> DataFrame:
    return lines_df.select("line_id", fields.split_fields(col("line")).alias("fields"))


def split_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract field count, season, champion and tag from each archived line, even if malformed."""
    fields_col = col("fields")
    return _split(Tables(spark, data_dir)["tagged_lines"]).select(
        "line_id",
        size(fields_col).alias("field_count"),
        fields.parse_int(fields.field_at(fields_col, 0)).alias("season"),
        fields.field_at(fields_col, 2).alias("champion"),
        fields.field_at(fields_col, 6, arity=7).alias("tag"),
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each archived line into one row per field, with its position."""
    return _split(Tables(spark, data_dir)["tagged_lines"]).select(
        "line_id", posexplode("fields").alias("position", "field")
    )


def field_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the teams from each raw line, and the MVP from lines with six fields."""
    fields_col = col("fields")
    return _split(Tables(spark, data_dir)["result_lines"]).select(
        "line_id",
        fields.field_at(fields_col, 2).alias("champion"),
        fields.field_at(fields_col, 4).alias("runner_up"),
        fields.field_at(fields_col, 5, arity=6).alias("mvp"),
    )


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw season string with its line count and parsed value."""
    raw_seasons_df = Tables(spark, data_dir)["result_lines"].select(
        substring_index("line", fields.DELIMITER, 1).alias("spelling")
    )
    return count_by(raw_seasons_df, ["spelling"], "lines").withColumn(
        "season", fields.parse_int(col("spelling"))
    )


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each typed result as a cleaned line."""
    tables = Tables(spark, data_dir)
    rules = tables.rules()
    return clean(tables["finals"], rules).select(
        "result_id", cleaned_line(rules).alias("line")
    )


def compose_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the composite count key for each valid archived line."""
    records_df = parse_lines(
        Tables(spark, data_dir)["tagged_lines"], CLEANED_LINE, "drop"
    )
    key = keys.compose_key(col("champion"), col("conference"))
    return records_df.select("line_id", key.alias("count_key"))


def split_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct key in the count files into its entity and tag."""
    file_name = col("file_name")
    return (
        chunk_records(Tables(spark, data_dir)["count_files"])
        .select(file_name, explode("records").alias("record"))
        .select(parse_count_record(file_name, col("record"))["key"].alias("count_key"))
        .dropna()
        .distinct()
        .withColumn("parts", keys.split_key(col("count_key")))
        .select("count_key", "parts.*")
    )


def format_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format title counts from the archived lines in both the numbered and named layouts."""
    key, titles = col("count_key"), col("titles")
    return count_by(compose_key(spark, data_dir), ["count_key"]).select(
        key,
        keys.format_count(key, titles, NUMBERED.separator).alias("numbered"),
        keys.format_count(key, titles, NAMED.separator).alias("named"),
    )
