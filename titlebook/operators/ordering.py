"""Sort and number rows within output buckets without forcing a bucket into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from titlebook.storage.workspace import materialize


def sort_in_bucket(df: DataFrame, bucket_col: str, sort_key: str) -> DataFrame:
    """Sort rows by bucket and then by the UTF-8 bytes of the sort key.

    The sort uses range partitioning, so a large bucket spans many consecutive partitions.
    """
    return df.orderBy(bucket_col, sort_key)


def number_in_bucket(df: DataFrame, bucket_col: str, sort_key: str) -> DataFrame:
    """Add ``position``, the 1-based row number per bucket in :func:`sort_in_bucket` order.

    Rows are numbered within each sorted partition, then offset by the number of rows from the
    same bucket in preceding partitions.
    """
    numbered = materialize(
        sort_in_bucket(df, bucket_col, sort_key).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    running_total = F.sum("size").over(Window.partitionBy(bucket_col).orderBy("_slice"))
    # One row per partition, plus one for each bucket boundary inside a partition.
    offsets = (
        numbered.groupBy(bucket_col, "_slice")
        .agg(count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(
            bucket_col, "_slice", (running_total - col("last_serial")).alias("_shift")
        )
    )
    position = col("_serial") + col("_shift")
    return numbered.join(materialize(offsets), [bucket_col, "_slice"]).select(
        *df.columns, position.alias("position")
    )
