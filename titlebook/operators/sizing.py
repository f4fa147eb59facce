"""Size-based join and partitioning heuristics. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

from titlebook.session import shuffle_partitions

PARQUET_ROW_GROUP_BYTES = 128 << 20
# Per-task hash table limit, in compressed bytes. The in-memory size is several times larger.
TASK_HASH_TABLE_BYTES = 10 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate. Unknown sizes are treated as very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_hash_join_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if each partition fits in memory, to avoid sorting the other side.

    The join keys must be unique, so that the partitions are evenly sized.
    """
    partition_bytes = estimate_size_bytes(df) // shuffle_partitions(df.sparkSession)
    return df.hint("shuffle_hash") if partition_bytes <= TASK_HASH_TABLE_BYTES else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so expensive work does not run in one task.

    Larger inputs are already read as multiple splits and are not shuffled.
    """
    if estimate_size_bytes(df) > PARQUET_ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
