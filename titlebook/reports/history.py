"""Trends in titles and finals across seasons.

Every window partition is first reduced to one row per season, so its size is bounded by the number
of seasons, regardless of how many results a team or league has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, try_divide, when

from titlebook.functions.series import (
    WINS_NEEDED,
    days_spanned,
    decade_of,
    games_played,
)
from titlebook.operators.cleanse import clean, rename
from titlebook.operators.counts import count_by, merge_counts
from titlebook.operators.lookup import NO_HOT_KEYS, HotKeys
from titlebook.operators.results import filter_not_null, get_latest_reports
from titlebook.rules import EAST, WEST, Aliases, Rules


def _seasons_since_previous(partition_col: str) -> Column:
    """Count the seasons strictly between a row and the previous row in its window partition."""
    season = col("season").cast("long")
    return (
        season
        - lag(season).over(Window.partitionBy(partition_col).orderBy("season"))
        - 1
    )


def conference_balance_by_season(results: DataFrame, rules: Rules) -> DataFrame:
    """Count east, west and unlisted titles for each season at or after the cutoff.

    Also reports the east's share of conference titles and its cumulative lead.
    """
    eligible_counts = count_by(
        filter_not_null(results, "champion").filter(rules.eligible),
        ["champion", "season"],
    )
    conference_totals = [
        F.sum(
            when(col("conference").eqNullSafe(tag), col("titles")).otherwise(0)
        ).alias(name)
        for name, tag in {"east": EAST, "west": WEST, "unlisted": None}.items()
    ]
    east, west = col("east"), col("west")
    return (
        clean(eligible_counts, rules.entity_only(), NO_HOT_KEYS)
        .groupBy("season")
        .agg(*conference_totals)
        .withColumn("east_share", try_divide(east, east + west))
        .withColumn("east_lead", F.sum(east - west).over(Window.orderBy("season")))
    )


def title_timeline(results: DataFrame, aliases: Aliases) -> DataFrame:
    """Return each team's winning seasons with its running title count and preceding drought."""
    keys = ["champion", "season"]
    team_window = Window.partitionBy("champion").orderBy("season")
    raw_counts = count_by(filter_not_null(results, *keys), keys)
    return merge_counts(
        rename(raw_counts, ["champion"], aliases, NO_HOT_KEYS), keys
    ).withColumns(
        {
            "titles_to_date": F.sum("titles").over(team_window),
            "drought": _seasons_since_previous("champion"),
        }
    )


def title_streaks(
    results: DataFrame, aliases: Aliases, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive titles in each league. A team rename does not end a streak."""
    titles = rename(
        get_latest_reports(results),
        ["champion"],
        aliases,
        HotKeys(results, ["champion"]),
    )
    title_number = row_number().over(
        Window.partitionBy("league_id", "champion").orderBy("season")
    )
    # Gaps and islands: season minus title number is constant within a streak, so it identifies it.
    return (
        titles.withColumn("run", col("season").cast("long") - title_number)
        .groupBy("league_id", "champion", "run")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count("*").alias("titles"),
        )
        .filter(col("titles") >= min_length)
        .select("league_id", "first_season", "last_season", "champion", "titles")
    )


def missing_seasons(results: DataFrame) -> DataFrame:
    """Find the ranges of seasons with no result between each league's first and last season."""
    return (
        filter_not_null(results, "season")
        .select("league_id", "season")
        .distinct()
        .withColumn("missing", _seasons_since_previous("league_id"))
        .filter(col("missing") > 0)
        .select(
            "league_id",
            (col("season") - col("missing")).cast("int").alias("gap_start"),
            (col("season") - 1).alias("gap_end"),
            "missing",
        )
    )


def _mean_per_result(value_col: str) -> Column:
    weight = when(col(value_col).isNotNull(), col("count"))
    return F.sum(weight * col(value_col)) / F.sum(weight)


def series_length_by_decade(results: DataFrame) -> DataFrame:
    """Summarize series length by decade, excluding unparseable scores and dates from the means.

    Scores and date ranges have low cardinality, so they are aggregated first and parsed per group.
    """
    sweep_count = when(col("games") == WINS_NEEDED, col("count")).otherwise(0)
    return (
        filter_not_null(results, "season")
        .groupBy(decade_of(col("season")).alias("decade"), "score", "dates")
        .count()
        .withColumns(
            {"games": games_played(col("score")), "days": days_spanned(col("dates"))}
        )
        .groupBy("decade")
        .agg(
            F.sum("count").alias("results"),
            F.sum(sweep_count).alias("sweeps"),
            _mean_per_result("games").alias("mean_games"),
            _mean_per_result("days").alias("mean_days"),
        )
    )
