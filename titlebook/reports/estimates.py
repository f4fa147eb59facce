"""Approximate metrics computed from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from titlebook.functions.series import decade_of
from titlebook.operators.cleanse import rename
from titlebook.operators.counts import count_by
from titlebook.operators.lookup import NO_HOT_KEYS
from titlebook.operators.results import filter_not_null
from titlebook.operators.sketches import frequent_values
from titlebook.reports.standings import titles_per_area
from titlebook.rules import Aliases, Rules
from titlebook.storage.folders import Location, publish

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def season_summaries(results: DataFrame, aliases: Aliases) -> DataFrame:
    """Return each season's exact ``titles`` count and an HLL sketch of its distinct ``winners``."""
    title_counts = count_by(
        filter_not_null(results, "season", "champion"), ["season", "champion"]
    )
    # Names are hashed first because the sketch would ignore the empty string.
    winners_sketch = hll_sketch_agg(xxhash64("champion"), HLL_LG_CONFIG_K)
    return (
        rename(title_counts, ["champion"], aliases, NO_HOT_KEYS)
        .groupBy("season")
        .agg(F.sum("titles").alias("titles"), winners_sketch.alias("winners"))
    )


def estimate_distinct_winners(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`season_summaries` to the ``season``, ``decade`` and ``all`` levels.

    A season may have several summaries, for example one from each load.
    """
    metrics = [
        zeroifnull(F.sum("titles")).alias("titles"),
        hll_sketch_estimate(hll_union_agg("winners")).alias("champions"),
    ]
    by_season, by_decade = (
        summaries.groupBy(lit(level).alias("level"), period.alias("period")).agg(
            *metrics
        )
        for level, period in [
            ("season", col("season")),
            ("decade", decade_of(col("season"))),
        ]
    )
    return by_season.union(by_decade).union(
        summaries.select(lit("all"), lit(0), *metrics)
    )


def approx_distinct_winners(
    results: DataFrame, aliases: Aliases, path: str
) -> DataFrame:
    """Write one summary per season to ``path`` and estimate distinct winner counts from them."""
    summaries = season_summaries(results, aliases)
    publish(Location(results.sparkSession, path), summaries.write.parquet)
    return estimate_distinct_winners(
        results.sparkSession.read.schema(summaries.schema).parquet(path)
    )


def approx_frequent_champions(
    results: DataFrame,
    aliases: Aliases,
    include_share: float = 0.002,
    exclude_share: float = 0.001,
) -> DataFrame:
    """Find the most frequent champions (heavy hitters) without counting every name.

    A champion is always reported if it holds at least ``include_share`` of all titles, and never if
    it holds less than ``exclude_share``. The error in its title count, as a fraction of all titles,
    is at most half the difference between those thresholds.
    """
    champions = rename(
        filter_not_null(results, "champion").select("champion"), ["champion"], aliases
    )
    heavy_hitters = frequent_values(
        champions,
        "champion",
        share=(include_share + exclude_share) / 2,
        error=(include_share - exclude_share) / 2,
    )
    return heavy_hitters.withColumnRenamed("occurrences", "titles")


def approx_title_quantiles(
    results: DataFrame, rules: Rules, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of titles per team in each area."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        titles_per_area(results, rules)
        .groupBy("area")
        .agg(
            count("*").alias("teams"),
            percentile_approx("titles", fractions, PERCENTILE_ACCURACY).alias("titles"),
        )
        .withColumn("percent", lit(list(percentiles)))
        .select("area", "teams", inline(arrays_zip("percent", "titles")))
        .select("area", "percent", "teams", "titles")
    )
