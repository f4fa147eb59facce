"""Write cleaned records as unquoted comma-separated lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from titlebook.functions.fields import needs_quoting, format_record
from titlebook.rules import Rules
from titlebook.schemas import RAW_LINE, STRING
from titlebook.storage.folders import Location, publish


def cleaned_line(rules: Rules, fields: Sequence[str] = RAW_LINE.names) -> Column:
    """Serialize a cleaned row, appending a tag field for rows at or after the cutoff."""
    values = array(*[col(name).cast("string") for name in fields])
    return format_record(values, col(rules.tag), rules.eligible)


def serialization_error(schema: StructType = RAW_LINE) -> Column:
    """Return the reason a row cannot round-trip through the line format, or null if it can.

    Required non-string fields must not be empty. The same applies to the last required field,
    because trailing empty fields are ignored on read.
    """
    required_fields = [field for field in schema if not field.nullable]
    string_columns = [field.name for field in schema if field.dataType == STRING]
    reasons = [
        when(concat_ws("", field.name) == "", f"missing_{field.name}")
        for field in required_fields
        if field.dataType != STRING or field is required_fields[-1]
    ]
    return coalesce(
        *reasons,
        when(needs_quoting(concat_ws("", *string_columns)), "delimiter_in_value"),
    )


def sink_lines(
    cleaned_df: DataFrame,
    path: str,
    rules: Rules,
    fields: Sequence[str] = RAW_LINE.names,
) -> None:
    """Write cleaned rows to a new UTF-8 text folder, one file per task and without a shuffle.

    A value containing a comma or line break fails the job, since it would corrupt the record.
    The folder is published atomically.
    """
    line = cleaned_line(rules, fields)
    error = raise_error(format_string("a value would break the line '%s'", line))
    has_delimiter = needs_quoting(concat_ws("", *fields, rules.tag))
    lines_df = cleaned_df.select(when(has_delimiter, error).otherwise(line))
    publish(Location(cleaned_df.sparkSession, path), lines_df.write.text)
