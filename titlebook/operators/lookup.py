"""Skew-tolerant left joins against lookup tables of any size with one row per key.

A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast to avoid a shuffle.
Larger tables use a shuffle join, in which rows with a hot key are salted across all tasks and the
matching lookup row is replicated for every salt value.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from titlebook.operators.sizing import fits_broadcast, hint_hash_join_if_small
from titlebook.operators.sketches import frequent_values
from titlebook.session import shuffle_partitions

# The smallest fraction of rows that a sketch with a million counters can resolve.
MIN_HOT_KEY_SHARE = 1.25e-5
_KEY = "_lookup_key"
_SALT = "_lookup_salt"
_COPY = "_lookup_copy"


def hot_key_threshold(spark: SparkSession) -> float:
    """Return the fraction of rows at which a key is salted: half an average shuffle partition."""
    return max(0.5 / shuffle_partitions(spark), MIN_HOT_KEY_SHARE)


class HotKeys:
    """The high-frequency values, including null, that skew the given columns.

    Detection is lazy, so broadcast joins never trigger it. Keys are stored as at most
    ``2 / hot_key_threshold`` hashes and affect only partitioning, never the join result.
    Streaming DataFrames cannot be scanned in advance and are joined without salting.
    """

    def __init__(self, df: DataFrame | None = None, columns: Sequence[str] = ()):
        self._rows = df
        self._columns = columns

    @cached_property
    def hashes(self) -> list[int]:
        if not self._columns or self._rows.isStreaming:
            return []
        key_hashes = array(*[xxhash64(column) for column in self._columns])
        hashed = self._rows.select(explode(key_hashes).alias("hash"))
        threshold = hot_key_threshold(hashed.sparkSession)
        return [
            row.hash
            for row in frequent_values(
                hashed, "hash", threshold, threshold / 2
            ).collect()
        ]

    def contains(self, column: str) -> Column:
        return xxhash64(column).isin(self.hashes)


# Skips hot key detection for pre-aggregated input, where each key appears at most a few times.
NO_HOT_KEYS = HotKeys()


def _align_key_type(lookup_df: DataFrame, df: DataFrame, join_key: str) -> DataFrame:
    """Cast the lookup key to the type of ``df``'s join key so that equal keys have equal hashes."""
    key_col, *value_cols = lookup_df.columns
    return lookup_df.select(
        col(key_col).try_cast(df.schema[join_key].dataType).alias(_KEY), *value_cols
    )


def _plain_join(df: DataFrame, join_key: str, lookup_df: DataFrame) -> DataFrame:
    return df.join(
        _align_key_type(lookup_df, df, join_key), col(join_key) == col(_KEY), "left"
    ).drop(_KEY)


def _add_salt(df: DataFrame, join_key: str, hot: HotKeys, num_salts: int) -> DataFrame:
    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salt = when(hot.contains(join_key), spark_partition_id() % num_salts).otherwise(0)
    return df.withColumn(_SALT, salt)


def _salted_join(
    salted_df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    hot: HotKeys,
    num_salts: int,
) -> DataFrame:
    max_salt = when(hot.contains(_KEY), num_salts - 1).otherwise(0)
    replicated_df = _align_key_type(lookup_df, salted_df, join_key).withColumn(
        _COPY, explode(sequence(lit(0), max_salt))
    )
    join_condition = (col(join_key) == col(_KEY)) & (col(_SALT) == col(_COPY))
    return salted_df.join(replicated_df, join_condition, "left").drop(
        _KEY, _SALT, _COPY
    )


def lookup(
    df: DataFrame, join_key: str, lookup_df: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, matching ``join_key`` to the lookup's first column.

    That column must be unique. Unmatched rows get nulls. Pass ``hot`` to reuse hot key detection
    across lookups, or pass ``NO_HOT_KEYS`` to skip it.
    """
    if fits_broadcast(lookup_df):
        return _plain_join(df, join_key, broadcast(lookup_df))
    hot = hot or HotKeys(df, [join_key])
    lookup_df = hint_hash_join_if_small(lookup_df)
    if not hot.hashes:
        return _plain_join(df, join_key, lookup_df)
    num_salts = shuffle_partitions(df.sparkSession)
    return _salted_join(
        _add_salt(df, join_key, hot, num_salts), join_key, lookup_df, hot, num_salts
    )


class RepeatedLookup:
    """A :func:`lookup` of one DataFrame against successive tables, as in an iterative job.

    When the lookup tables are too large to broadcast, the input is repartitioned once and cached
    until the ``with`` block exits, so each iteration shuffles only its lookup table. ``tasks``
    sets the partition count and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        df: DataFrame,
        join_key: str,
        hot: HotKeys | None = None,
        tasks: int | None = None,
    ):
        self._rows = df
        self._column = join_key
        self._hot = hot or HotKeys(df, [join_key])
        self._salts = tasks or shuffle_partitions(df.sparkSession)
        self._arranged: DataFrame | None = None

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *error: object) -> None:
        if self._arranged is not None:
            self._arranged.unpersist()

    def into(self, lookup_df: DataFrame) -> DataFrame:
        if fits_broadcast(lookup_df):
            return _plain_join(self._rows, self._column, broadcast(lookup_df))
        return self.into_shuffled(lookup_df)

    def into_shuffled(self, lookup_df: DataFrame) -> DataFrame:
        """Join the cached, pre-partitioned input to ``lookup_df``, regardless of the lookup's size."""
        if self._arranged is None:
            df, keys = self._rows, [self._column]
            # The optimizer would constant-fold a fixed salt and then reshuffle on every join.
            if self._hot.hashes:
                df = _add_salt(df, self._column, self._hot, self._salts)
                keys = [*keys, _SALT]
            self._arranged = (
                df.repartition(self._salts, *keys).sortWithinPartitions(*keys).persist()
            )
            # The optimizer only sees the cache's partitioning and ordering once it is materialized.
            self._arranged.count()
        if not self._hot.hashes:
            return _plain_join(self._arranged, self._column, lookup_df)
        return _salted_join(
            self._arranged, self._column, lookup_df, self._hot, self._salts
        )
