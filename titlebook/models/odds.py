"""Predict win probabilities for finals with a Bradley-Terry model of team strength.

The win probability is the logistic function of the difference in team strengths. Strengths have
a zero-mean normal prior, so a team with few finals stays near the average and an unseen team is
exactly average. There is one parameter per team, so the model is a table and is fitted with joins.

Fitting takes dozens of iterations, so each keeps shuffling low. Teams get integer ids, and each
matchup is one row, cached by its higher-degree team and shuffled once per step by the other team.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    struct,
    zeroifnull,
)

from titlebook.operators.counts import count_by
from titlebook.operators.lookup import NO_HOT_KEYS, HotKeys, RepeatedLookup, lookup
from titlebook.operators.results import SIDES, add_team_pair, filter_not_null, meetings
from titlebook.operators.sizing import hint_hash_join_if_small
from titlebook.rules import Aliases
from titlebook.storage.workspace import Scratch, materialize

PRIOR_PRECISION = 1.0
# Momentum makes the overall strength of a league converge in far fewer iterations.
MOMENTUM = 0.5
MAX_STEP_SIZE = 1.5
# Keep predicted probabilities strictly between 0 and 1.
MIN_PROBABILITY = 1e-6
SUM_RESOLUTION = 1e-6
PAIRS_PER_TASK = 500_000
TEAM_PAIR_COLUMNS = ["team_a", "team_b"]


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, because a floating-point sum would depend on row order."""
    return F.sum(rint(value / SUM_RESOLUTION).cast("long")) * SUM_RESOLUTION


def win_probability(strength: Column, opponent_strength: Column) -> Column:
    return _clamp(
        1 / (1 + exp(opponent_strength - strength)),
        MIN_PROBABILITY,
        1 - MIN_PROBABILITY,
    )


def _with_strengths(
    df: DataFrame, columns: list[str], strengths: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``<column>_strength`` for each column of team names."""
    for column in columns:
        df = lookup(df, column, strengths.select("team", "strength"), hot_keys)
        df = df.withColumn(f"{column}_strength", zeroifnull("strength")).drop(
            "strength"
        )
    return df


def _aggregate_head_to_head(finals: DataFrame) -> DataFrame:
    """Count the ``games`` of each team pair and the ``wins`` of its ``team_a``."""
    return (
        add_team_pair(filter_not_null(finals, *SIDES))
        .groupBy(*TEAM_PAIR_COLUMNS)
        .agg(count("*").alias("games"), count_if("a_won").alias("wins"))
    )


def _index_teams(matchups: DataFrame) -> DataFrame:
    """Count each team's ``opponents`` and assign an integer ``id`` as a compact join key."""
    teams = matchups.select(explode(array(*TEAM_PAIR_COLUMNS)).alias("team"))
    return count_by(teams, ["team"], "opponents").withColumn(
        "id", monotonically_increasing_id()
    )


def _index_pairs(matchups: DataFrame, teams: DataFrame) -> DataFrame:
    """Return ``(id, opponent, games, wins)`` per pair, keyed by the team with fewer opponents.

    This limits skew: no ``id`` appears in more than sqrt(2n) of n rows.
    """
    hot_keys = HotKeys(matchups, TEAM_PAIR_COLUMNS)
    ranks = teams.select("team", struct("opponents", "id").alias("rank"))
    for column in TEAM_PAIR_COLUMNS:
        matchups = (
            lookup(matchups, column, ranks, hot_keys)
            .withColumn(column, col("rank"))
            .drop("rank")
        )
    return matchups.select(
        least(*TEAM_PAIR_COLUMNS)["id"].alias("id"),
        greatest(*TEAM_PAIR_COLUMNS)["id"].alias("opponent"),
        "games",
        expr("if(team_a < team_b, wins, games - wins)").alias("wins"),
    )


def _newton_step(pairs: RepeatedLookup, estimates: DataFrame) -> DataFrame:
    """Apply one Newton step with momentum to each team, holding its opponents' strengths fixed."""
    strengths = hint_hash_join_if_small(estimates.select("id", "strength"))
    pair_strengths = pairs.into_shuffled(strengths.toDF("id", "other")).join(
        strengths, "id"
    )
    team_matchups = pair_strengths.selectExpr(
        "stack(2, id, strength, other, wins, opponent, other, strength, games - wins) "
        "AS (id, strength, other, wins)",
        "games",
    )
    strength = col("strength")
    probability = win_probability(strength, col("other"))
    expected_wins = col("games") * probability
    totals = team_matchups.groupBy("id").agg(
        _deterministic_sum(col("wins") - expected_wins).alias("surprise"),
        _deterministic_sum(expected_wins * (1 - probability)).alias("variance"),
    )
    gradient = col("surprise") - PRIOR_PRECISION * strength
    curvature = col("variance") + PRIOR_PRECISION
    delta = _clamp(
        gradient / curvature + MOMENTUM * col("move"), -MAX_STEP_SIZE, MAX_STEP_SIZE
    )
    return totals.join(hint_hash_join_if_small(estimates), "id").select(
        "id", (strength + delta).alias("strength"), delta.alias("move")
    )


def fit_strengths(
    finals: DataFrame, tolerance: float = 0.01, max_steps: int = 1000
) -> DataFrame:
    """Fit ``(team, strength)`` from ``(champion, runner_up)`` rows.

    Stop once no strength changes by more than ``tolerance``, or raise after ``max_steps``.
    """
    spark = finals.sparkSession
    with Scratch(spark) as scratch:
        matchups = scratch.save(_aggregate_head_to_head(finals))
        teams = scratch.save(_index_teams(matchups))
        indexed_pairs, num_pairs = scratch.save_and_measure(
            _index_pairs(matchups, teams), count("*")
        )
        num_tasks = max(
            num_pairs // PAIRS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        estimates = teams.select(
            "id", lit(0.0).alias("strength"), lit(0.0).alias("move")
        )
        with RepeatedLookup(indexed_pairs, "opponent", tasks=num_tasks) as pairs:
            for _ in range(max_steps):
                next_estimates = _newton_step(pairs, estimates)
                estimates, max_delta = scratch.save_and_measure(
                    next_estimates, F.max(F.abs("move"))
                )
                if (max_delta or 0) <= tolerance:
                    team_strengths = lookup(teams, "id", estimates, NO_HOT_KEYS)
                    return materialize(team_strengths.select("team", "strength"))
    raise RuntimeError(f"the strengths have not settled after {max_steps} steps")


def predict_final_winner(
    results: DataFrame,
    aliases: Aliases,
    first_season: int = 2010,
    tolerance: float = 0.01,
) -> DataFrame:
    """Train on finals before ``first_season``; predict ``team_a``'s win probability in the rest."""
    season = col("season")
    strengths = fit_strengths(
        meetings(results.filter(season < first_season), aliases), tolerance
    )
    test_finals = materialize(
        add_team_pair(
            meetings(results.filter(season >= first_season), aliases, "result_id")
        ).select("result_id", "team_a", "team_b", "a_won")
    )
    probability = win_probability(col("team_a_strength"), col("team_b_strength"))
    return _with_strengths(
        test_finals,
        TEAM_PAIR_COLUMNS,
        strengths,
        HotKeys(test_finals, TEAM_PAIR_COLUMNS),
    ).select(*test_finals.columns, probability.alias("probability_a"))
