"""Write counts as sorted text, with one partition folder per non-empty route."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
    when,
)

from titlebook.functions.fields import DELIMITER
from titlebook.functions.keys import compose_key, format_count
from titlebook.operators.counts import COUNT_KEYS, route_bucket
from titlebook.operators.ordering import sort_in_bucket
from titlebook.rules import NAMED, NUMBERED, CountLayout
from titlebook.storage.folders import Location, publish


def fits_layout(layout: CountLayout, key_columns: Sequence[str] = COUNT_KEYS) -> Column:
    """Check whether a count's entity and tag can be serialized unambiguously in ``layout``."""
    entity, tag = (col(name) for name in key_columns)
    record_prefix = concat(compose_key(entity, tag), lit(layout.separator))
    return (
        entity.isNotNull()
        & ~concat_ws("", entity, tag).contains(DELIMITER)
        & ~record_prefix.contains(layout.terminator)
    )


def sink_counts(
    counts_df: DataFrame,
    path: str,
    layout: CountLayout,
    key_columns: Sequence[str] = COUNT_KEYS,
    measure: str = "titles",
) -> None:
    """Write counts to a new folder, failing on any key that the layout cannot represent.

    A route may have several files. When they are read in file name order, the records are sorted
    ascending by the UTF-8 bytes of the composite key.
    """
    entity, tag = key_columns
    route_column = layout.routes.column
    keyed_df = route_bucket(counts_df, layout.routes, tag).withColumn(
        "_key", compose_key(col(entity), col(tag))
    )
    record = format_count(col("_key"), col(measure), layout.separator)
    error = raise_error(format_string("a count file cannot carry the key '%s'", "_key"))
    records_df = sort_in_bucket(keyed_df, route_column, "_key").select(
        route_column,
        when(fits_layout(layout, key_columns), record).otherwise(error).alias("line"),
    )
    writer = records_df.write.partitionBy(route_column).option(
        "lineSep", layout.terminator
    )
    publish(Location(counts_df.sparkSession, path), writer.text)


def sink_bucketed(counts_df: DataFrame, path: str) -> None:
    """Write tab-separated counts to ``bucket=0`` (east), ``bucket=1`` (west) and ``bucket=2``."""
    sink_counts(counts_df, path, NUMBERED)


def sink_named(counts_df: DataFrame, path: str) -> None:
    """Write counts to ``area=areaEast``, ``area=areaWest`` and ``area=noArea``."""
    sink_counts(counts_df, path, NAMED)
