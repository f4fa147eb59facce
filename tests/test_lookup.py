import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import as_multiset, make_df, physical_plan
from titlebook.operators.lookup import HotKeys, RepeatedLookup, lookup
from titlebook.operators.sizing import (
    fits_broadcast,
    estimate_size_bytes,
    repartition_if_small,
)
from titlebook.session import temporary_settings

NUM_ROWS = 48_000


def make_skewed_df(spark, hot_key):
    """Build a DataFrame in which a third of the rows are duplicates with key `hot_key`."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id").cast("string"))
    return spark.range(NUM_ROWS, numPartitions=32).select(key.alias("key"))


def test_lookup_returns_matched_value_or_null(either_join):
    df = make_df("key string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = make_df("name string, value int", [("a", 1), ("c", 3), (None, 4)])
    assert as_multiset(lookup(df, "key", lookup_df)) == as_multiset(
        [("a", 1), ("a", 1), ("b", None), (None, None)]
    )


def test_join_keys_of_different_integer_types_match(spark, either_join):
    df = spark.range(100, numPartitions=8).select(lit(7).alias("key"))
    lookup_df = make_df("id bigint, value string", [(7, "seven"), (2**32 + 7, "large")])
    assert as_multiset(lookup(df, "key", lookup_df)) == {(7, "seven"): 100}


def test_lookup_table_is_broadcast_only_within_threshold(spark, small):
    aliases_df = small["team_aliases"]
    champions_df = small["finals"].select("champion")
    for threshold, expect_broadcast in [
        (estimate_size_bytes(aliases_df), True),
        (estimate_size_bytes(aliases_df) // 2, False),
    ]:
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
        ):
            assert fits_broadcast(aliases_df) is expect_broadcast
            plan = physical_plan(lookup(champions_df, "champion", aliases_df))
            assert ("BroadcastExchange" in plan) is expect_broadcast


@pytest.mark.parametrize(
    ("entries", "join"), [(10**6, "ShuffledHash"), (10**9, "SortMerge")]
)
def test_uses_shuffled_hash_join_only_if_partition_fits_in_memory(
    spark, no_broadcast, entries, join
):
    lookup_df = spark.range(entries).withColumn("value", col("id"))
    assert f"{join}Join" in physical_plan(lookup(spark.range(5), "id", lookup_df))


def test_only_skewed_keys_are_detected_as_hot(spark):
    df = make_skewed_df(spark, "hot")
    assert as_multiset(df.filter(HotKeys(df, ["key"]).contains("key"))) == {
        ("hot",): NUM_ROWS // 3
    }


@pytest.mark.parametrize(("tasks", "hot_keys"), [(8, 0), (2000, 1)])
def test_hot_key_threshold_depends_on_shuffle_partition_count(spark, tasks, hot_keys):
    key = when(col("id") % 1000 == 0, 0).otherwise(col("id"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        assert (
            len(HotKeys(spark.range(NUM_ROWS).select(key.alias("key")), ["key"]).hashes)
            == hot_keys
        )


@pytest.mark.parametrize("dominant", ["hot", None])
def test_hot_key_is_distributed_across_partitions(
    spark, no_broadcast, many_tasks, dominant
):
    lookup_df = make_df("name string, value int", [("hot", 1), ("1", 1)])
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup(make_skewed_df(spark, dominant), "key", lookup_df)
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), count("value").alias("matched"))
            .collect()
        )
    assert sum(stats.rows for stats in partition_stats) == NUM_ROWS
    assert (
        sum(stats.matched for stats in partition_stats)
        == (NUM_ROWS // 3 if dominant else 0) + 1
    )
    assert max(stats.rows for stats in partition_stats) < NUM_ROWS / 10


def test_repeated_lookup_does_not_reshuffle_input(spark, no_broadcast):
    with RepeatedLookup(make_skewed_df(spark, "hot"), "key") as repeated_lookup:
        for value in (1, 2):
            joined_df = repeated_lookup.into(
                make_df("name string, value int", [("hot", value)])
            )
            assert physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
            assert joined_df.agg(F.sum("value")).first()[0] == value * NUM_ROWS // 3


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in physical_plan(
        repartition_if_small(spark.range(10, numPartitions=1))
    )
    assert "Exchange" not in physical_plan(repartition_if_small(spark.range(10**9)))
