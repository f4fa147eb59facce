"""Transformations of the finals table shared by several reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, max_by, stack

from titlebook.operators.cleanse import rename
from titlebook.rules import Aliases

SIDES = ["champion", "runner_up"]


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def appearances(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each final into one ``(team, won)`` row per non-null team, plus ``extra_cols``."""
    sides = stack(lit(2), col("champion"), lit(True), col("runner_up"), lit(False))
    return filter_not_null(
        results.select(sides.alias("team", "won"), *extra_cols), "team"
    )


def meetings(results: DataFrame, aliases: Aliases, *extra_cols: str) -> DataFrame:
    """Apply team aliases and return the finals between two different teams."""
    renamed = rename(
        filter_not_null(results, *SIDES).select(*SIDES, *extra_cols), SIDES, aliases
    )
    return renamed.filter(col("champion") != col("runner_up"))


def add_team_pair(finals: DataFrame) -> DataFrame:
    """Add ``team_a`` and ``team_b`` (the two teams in byte order) and an ``a_won`` flag."""
    return finals.withColumns(
        {
            "team_a": least(*SIDES),
            "team_b": greatest(*SIDES),
            "a_won": col("champion") < col("runner_up"),
        }
    )


def get_latest_reports(results: DataFrame) -> DataFrame:
    """Return the latest non-null champion, by ``result_id``, for each league and season."""
    return (
        filter_not_null(results, "season", "champion")
        .groupBy("league_id", "season")
        .agg(max_by("champion", "result_id").alias("champion"))
    )


def head_to_head_records(finals: DataFrame) -> DataFrame:
    """Return ``(team, opponent, games, wins)`` for both teams in every matchup."""
    sides = stack(lit(2), *SIDES, lit(1), *reversed(SIDES), lit(0))
    return (
        finals.select(sides.alias("team", "opponent", "won"))
        .groupBy("team", "opponent")
        .agg(count("*").alias("games"), F.sum("won").alias("wins"))
    )
