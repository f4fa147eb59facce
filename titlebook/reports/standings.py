"""Title counts, rankings, win-loss records and MVP awards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    grouping,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from titlebook.operators.cleanse import rename
from titlebook.operators.counts import (
    count_titles,
    merge_counts,
    partial_titles,
    route_bucket,
)
from titlebook.operators.lookup import NO_HOT_KEYS
from titlebook.operators.results import (
    appearances,
    add_team_pair,
    filter_not_null,
    get_latest_reports,
    meetings,
)
from titlebook.rules import AREAS, Aliases, Rules
from titlebook.storage.workspace import materialize


def titles_per_area(results: DataFrame, rules: Rules) -> DataFrame:
    """Return ``(area, champion, titles)`` for the results with a non-null champion."""
    partial_counts = partial_titles(filter_not_null(results, "champion"), rules)
    return merge_counts(route_bucket(partial_counts, AREAS), ["area", "champion"])


def titles_deduplicated(results: DataFrame, rules: Rules) -> DataFrame:
    """Count titles after deduplicating to the latest report for each league season."""
    return count_titles(get_latest_reports(results), rules)


def titles_rollup(results: DataFrame, rules: Rules) -> DataFrame:
    """Roll up titles to the ``team``, ``area`` and ``all`` levels, with shares of the total."""
    level = when(grouping("champion") == 0, "team").otherwise("area")
    counts = materialize(titles_per_area(results, rules))
    subtotals = counts.groupingSets(
        [("area", "champion"), ("area",)], "area", "champion"
    ).agg(level.alias("level"), F.sum("titles").alias("titles"))
    total = counts.agg(zeroifnull(F.sum("titles")).alias("titles"))
    rollup = subtotals.unionByName(
        total.withColumn("level", lit("all")), allowMissingColumns=True
    )
    share = try_divide("titles", total.scalar())
    return rollup.select("level", "area", "champion", "titles", share.alias("share"))


def top_champions(results: DataFrame, rules: Rules, places: int = 10) -> DataFrame:
    """Return each area's champions ranked in the top ``places``. Ties share a rank and are kept.

    Ranks are computed over distinct title counts, of which there are fewer than sqrt(2N) for N
    titles, so no task has to sort all the teams in an area.
    """
    counts = titles_per_area(results, rules)
    cumulative_teams = F.sum("count").over(
        Window.partitionBy("area").orderBy(desc("titles"))
    )
    rank = (cumulative_teams - col("count") + 1).cast("int")
    top_ranks = (
        counts.groupBy("area", "titles")
        .count()
        .select("area", "titles", rank.alias("place"))
        .filter(col("place") <= places)
    )
    # Safe to broadcast: `top_ranks` has at most `places` rows for each of the three areas.
    return counts.join(broadcast(top_ranks), ["area", "titles"]).select(
        "area", "champion", "titles", "place"
    )


def team_finals_record(results: DataFrame, rules: Rules) -> DataFrame:
    """Return each team's win-loss record in finals, with its titles before and since the cutoff."""
    won = col("won")
    conditions = {
        "titles": won,
        "losses": ~won,
        "titles_before": won & ~rules.eligible,
        "titles_since": won & rules.eligible,
    }
    raw_counts = (
        appearances(results, "season")
        .groupBy("team")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return (
        rename(raw_counts, ["team"], rules.aliases, NO_HOT_KEYS)
        .groupBy("team")
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumn("win_rate", col("titles") / (col("titles") + col("losses")))
    )


def head_to_head(results: DataFrame, aliases: Aliases) -> DataFrame:
    """Return the head-to-head record of every pair of teams that met in a final."""
    return (
        add_team_pair(meetings(results, aliases, "season"))
        .groupBy("team_a", "team_b")
        .agg(
            count("*").alias("meetings"),
            count_if("a_won").alias("wins_a"),
            count_if(~col("a_won")).alias("wins_b"),
            F.max("season").alias("last_season"),
        )
    )


def mvp_awards(results: DataFrame, aliases: Aliases) -> DataFrame:
    """Return each MVP's award count, distinct team count and the team they won most awards with."""
    awards = results.filter(col("mvp") != "").select("mvp", "champion")
    team_sort_key = when(col("champion").isNotNull(), struct(-col("count"), "champion"))
    return (
        rename(awards, ["champion"], aliases)
        .groupBy("mvp", "champion")
        .count()
        .groupBy("mvp")
        .agg(
            F.sum("count").alias("awards"),
            count("champion").alias("teams"),
            F.min(team_sort_key)["champion"].alias("main_team"),
        )
    )
