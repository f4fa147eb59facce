"""Format and parse composite count keys and their text records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    split_part,
    struct,
    substring_index,
    when,
)

from titlebook.functions.fields import DELIMITER


def compose_key(entity: Column, tag: Column) -> Column:
    """Build the composite key ``entity,tag``, or just ``entity`` if the tag is null."""
    return concat_ws(DELIMITER, entity, tag)


def split_key(key: Column) -> Column:
    """Split a composite key into ``struct<entity, tag>``. A missing or empty tag becomes null."""
    tag = split_part(key, lit(DELIMITER), lit(2))
    return struct(
        substring_index(key, DELIMITER, 1).alias("entity"),
        when(tag != "", tag).alias("tag"),
    )


def format_count(key: Column, count: Column, separator: str) -> Column:
    """Format a record as key, separator and base-10 count, without a record terminator."""
    return concat(key, lit(separator), count.cast("string"))


def parse_count(record: Column, separator: str, max_digits: int) -> Column:
    """Parse a count record into ``struct<key, count>``, or return null if it is malformed.

    The record is split on the last separator, so the key may itself contain separators.
    """
    digits = substring_index(record, separator, -1)
    key = left(record, length(record) - length(digits) - len(separator))
    is_valid = (digits != record) & digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")
    return when(
        is_valid, struct(key.alias("key"), digits.try_cast("long").alias("count"))
    )
