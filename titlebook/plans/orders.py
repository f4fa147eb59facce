"""The rename, tag, count and route pipeline on another schema: orders per customer nation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from titlebook.operators.counts import count_titles, merge_counts, route_bucket
from titlebook.rules import BUCKETS, Routes, Rules


def count_orders_by_rules(
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    rules: Rules,
    routes: Routes = BUCKETS,
) -> DataFrame:
    """Count orders per renamed nation and tag. Orders without a nation are excluded.

    ``rules.period`` is a column of ``orders``, and the nation name is aliased to ``rules.entity``.
    Counts are pre-aggregated before each join, so a skewed customer or nation has at most two rows.
    """
    per_customer = orders.groupBy("o_custkey", rules.era).agg(
        count("*").alias("orders")
    )
    per_nation = merge_counts(
        per_customer.join(customers, col("o_custkey") == col("c_custkey")),
        ["c_nationkey", rules.period],
        "orders",
    )
    with_nation_name = (
        per_nation.join(nations, col("c_nationkey") == col("n_nationkey"))
        .filter(col("n_name").isNotNull())
        .select(col("n_name").alias(rules.entity), rules.period, "orders")
    )
    return route_bucket(
        count_titles(with_nation_name, rules, weight="orders"), routes, rules.tag
    )
