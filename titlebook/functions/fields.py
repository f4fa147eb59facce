"""Split and join comma-separated lines, without quoting or whitespace trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    right,
    rtrim,
    size,
    split,
    when,
)

DELIMITER = ","


def _strip_trailing_delimiters(line: Column) -> Column:
    return rtrim(line, lit(DELIMITER))


def split_fields(line: Column) -> Column:
    """Split a line into fields, dropping trailing empty fields but keeping other empty ones."""
    trimmed = _strip_trailing_delimiters(line)
    return (
        when((line != "") & ~line.endswith(DELIMITER), split(line, DELIMITER))
        .when(trimmed == "", array())
        .otherwise(split(trimmed, DELIMITER))
    )


def field_at(fields: Column, index: int, arity: int | None = None) -> Column:
    """Return the field at a zero-based index, or null if the index is out of range.

    If ``arity`` is set, return null unless the line has exactly that many fields.
    """
    value = get(fields, index)
    return value if arity is None else when(size(fields) == arity, value)


def parse_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, or return null if invalid.

    The cast is strict except for surrounding whitespace, so only the first and last characters
    need checking. This runs on every line and is much cheaper than a regex. Decimals are also
    rejected before the cast because they are common and failed casts are slow.
    """
    has_valid_start = (text >= "+") & (text < ":")
    ends_with_digit = right(text, lit(1)).between("0", "9")
    return when(
        has_valid_start & ends_with_digit & ~text.contains("."), text.try_cast("int")
    )


def format_record(fields: Column, tag: Column, is_taggable: Column) -> Column:
    """Join an array of fields into a cleaned line, with nulls as empty fields.

    Taggable records keep all fields and always end with a tag field, even an empty one, so the
    tag cannot shift into a missing field's position. Other records drop trailing empty fields.
    """
    joined = array_join(fields, DELIMITER, null_replacement="")
    tagged = concat(joined, lit(DELIMITER), coalesce(tag, lit("")))
    return when(is_taggable, tagged).otherwise(_strip_trailing_delimiters(joined))


def needs_quoting(text: Column) -> Column:
    """Check whether a value contains a delimiter or line break and so requires quoting."""
    return text.contains(DELIMITER) | text.contains("\n") | text.contains("\r")
