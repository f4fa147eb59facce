"""Count rows per entity and tag, and route counts to buckets. Null tags form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, split

from titlebook.operators.cleanse import clean
from titlebook.operators.lookup import NO_HOT_KEYS
from titlebook.operators.sizing import repartition_if_small
from titlebook.rules import BUCKETS, Routes, Rules

COUNT_KEYS = ("champion", "conference")


def project_key(
    rows: DataFrame, keys: Sequence[str] = COUNT_KEYS, measure: str = "titles"
) -> DataFrame:
    """Project each record to its keys and a count of 1, for merging with partial counts."""
    return rows.select(*keys, lit(1).cast("long").alias(measure))


def count_by(
    rows: DataFrame, keys: Sequence[str] = COUNT_KEYS, measure: str = "titles"
) -> DataFrame:
    """Count rows per key."""
    return rows.groupBy(*keys).agg(count("*").alias(measure))


def merge_counts(
    partials: DataFrame, keys: Sequence[str] = COUNT_KEYS, measure: str = "titles"
) -> DataFrame:
    """Sum partial counts per key as 64-bit integers."""
    return partials.groupBy(*keys).agg(F.sum(measure).alias(measure))


def net_counts(
    partials: DataFrame, keys: Sequence[str] = COUNT_KEYS, measure: str = "titles"
) -> DataFrame:
    """Sum counts and signed deltas per key, dropping keys that net to zero."""
    return merge_counts(partials, keys, measure).filter(col(measure) != 0)


def route_bucket(
    rows: DataFrame, routes: Routes = BUCKETS, tag: str = "conference"
) -> DataFrame:
    """Add a column with each row's output bucket, based on its tag."""
    return rows.withColumn(routes.column, routes.of(col(tag)))


def partial_titles(
    rows: DataFrame, rules: Rules, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate raw rows into cleaned partial title counts for :func:`merge_counts`.

    Rows are pre-aggregated by raw name and only the aggregates are cleaned, which avoids joining
    the input rows. If ``weight`` is given, that column is summed instead of counting rows.
    ``by`` lists additional low-cardinality grouping columns, such as a batch number.
    """
    agg_expr = F.sum(weight) if weight else count("*")
    subtotals = rows.groupBy(rules.entity, rules.era, *by).agg(
        agg_expr.alias(rules.measure)
    )
    cleaned = clean(subtotals, rules.entity_only(), NO_HOT_KEYS)
    return cleaned.select(rules.entity, rules.tag, *by, rules.measure)


def count_titles(rows: DataFrame, rules: Rules, weight: str | None = None) -> DataFrame:
    """Count raw rows per renamed entity and tag, as if every row had been cleaned first."""
    partials = partial_titles(rows, rules, weight)
    return merge_counts(partials, [rules.entity, rules.tag], rules.measure)


def count_words(rows: DataFrame, column: str) -> DataFrame:
    """Count word occurrences, splitting on ASCII spaces, tabs, line breaks and form feeds."""
    word = explode(split(column, r"[ \t\n\r\f]")).alias("word")
    words = repartition_if_small(rows).select(word).filter(col("word") != "")
    return count_by(words, ["word"], "occurrences")
