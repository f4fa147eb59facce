"""Parse headerless comma-separated text by position against a declared schema.

Lines have a variable number of fields and quotes are literal characters. Spark's CSV reader cannot
handle this: it either rejects short lines or truncates long ones, and silently skips blank lines.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    explode,
    format_string,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from titlebook.functions.fields import field_at, parse_int, split_fields
from titlebook.schemas import CLEANED_LINE, INT, RAW_LINE, STRING

OnError = Literal["fail", "drop"]

_FIELDS = "_fields"


def check_on_error(on_error: str) -> None:
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )


def scan_lines(
    spark: SparkSession, path: str, with_file_name: bool = False
) -> DataFrame:
    """Read a folder of plain or compressed UTF-8 files into one row per ``line``.

    Lines end at LF, CRLF or CR, and a byte-order mark at the start of a file is dropped.
    """
    metadata_columns = ["_metadata.file_name"] if with_file_name else []
    return spark.read.text(path).select(*metadata_columns, col("value").alias("line"))


def _parse_field(position: int, field: StructField) -> Column:
    text = field_at(col(_FIELDS), position)
    if field.dataType == INT:
        return parse_int(text)
    if field.dataType != STRING:
        return text.try_cast(field.dataType)
    return when(text != "", text) if field.nullable else text


def _malformed_reason(schema: StructType) -> Column:
    field_count = size(_FIELDS)
    reason = (
        when(col("line").isNull() | (col("line") == ""), "blank")
        .when(
            field_count < sum(not field.nullable for field in schema), "too_few_fields"
        )
        .when(field_count > len(schema), "too_many_fields")
    )
    for position, field in enumerate(schema):
        if field.dataType != STRING:
            parse_failed = _parse_field(position, field).isNull()
            if field.nullable:
                parse_failed &= field_at(col(_FIELDS), position) != ""
            reason = reason.when(parse_failed, f"bad_{field.name}")
    return reason


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed schema fields and a ``reason`` column that is null only for valid lines.

    The reasons, in order of precedence, are ``blank``, ``too_few_fields``, ``too_many_fields`` and
    ``bad_<field>``. An optional field is null when it is absent or empty.
    """
    # Exploding a one-element array forces the split to be evaluated once per line. As a plain
    # column, it would be inlined into every predicate of a downstream filter.
    split_once = explode(array(split_fields(col("line"))))
    parsed_fields = [
        _parse_field(i, field).alias(field.name) for i, field in enumerate(schema)
    ]
    return lines_df.withColumn(_FIELDS, split_once).select(
        *lines_df.columns, *parsed_fields, _malformed_reason(schema).alias("reason")
    )


def enforce_valid_rows(
    df: DataFrame, is_valid: Column, message: Column, on_error: OnError
) -> DataFrame:
    """Fail on invalid rows or drop them, depending on ``on_error``.

    The check is a filter, so column pruning cannot remove it.
    """
    check_on_error(on_error)
    return df.filter(
        assert_true(is_valid, message).isNull() if on_error == "fail" else is_valid
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, on_error: OnError = "fail"
) -> DataFrame:
    """Replace the ``line`` column by the schema's fields. A malformed line fails or is dropped."""
    message = format_string("malformed line (%s): %s", "reason", "line")
    validated_df = validate_lines(lines_df, schema)
    return enforce_valid_rows(
        validated_df, col("reason").isNull(), message, on_error
    ).drop("line", "reason")


def scan_results(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_LINE,
    on_error: OnError = "fail",
) -> DataFrame:
    """Read a folder of raw result lines into typed columns."""
    return parse_lines(scan_lines(spark, path), schema, on_error)


def scan_cleaned(
    spark: SparkSession,
    path: str,
    schema: StructType = CLEANED_LINE,
    on_error: OnError = "fail",
) -> DataFrame:
    """Read a folder of cleaned lines into typed columns.

    Only the seventh field, if present, is treated as the tag.
    """
    return parse_lines(scan_lines(spark, path), schema, on_error)
