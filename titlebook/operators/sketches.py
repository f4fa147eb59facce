"""Bounded-memory sketches for approximate aggregation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    spark_partition_id,
)

# Partial sketches are first merged in this many groups, so that no task has to read them all.
MERGE_GROUPS = 64


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find the values estimated to make up at least ``share`` of a column's N non-null values.

    Returns the column and ``occurrences``, which is accurate to within ``error * N``. Runs in a
    single pass, and memory usage depends only on ``error``.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    # Split the error budget evenly between the sketch and each group's top-k truncation.
    k = math.ceil(2 / error)
    max_tracked = math.ceil(6 / error)
    top_k = call_function("approx_top_k", col(column), lit(k), lit(max_tracked))
    summaries = (
        df.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % MERGE_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(top_k.alias("top"), count("*").alias("cells"))
        .agg(flatten(collect_list("top")).alias("top"), F.sum("cells").alias("cells"))
    )
    return (
        summaries.select(inline("top"), "cells")
        .groupBy("item", "cells")
        .agg(F.sum("count").alias("occurrences"))
        .filter(col("occurrences") >= share * col("cells"))
        .select(col("item").alias(column), "occurrences")
    )
