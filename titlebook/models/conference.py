"""Infer a team's conference from its opponents in finals.

Finals tend to pair east with west, or in some competitions to stay within a conference. The model
learns which pattern applies from finals between listed teams, then takes a weighted vote of each
team's opponents. An unlisted opponent's vote is inferred from its other opponents.

A team's own label is excluded from every input to its prediction (leave-one-out), so the listed
teams can be used to evaluate the model without label leakage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from titlebook.operators.cleanse import tag_rows
from titlebook.operators.lookup import HotKeys, lookup
from titlebook.operators.results import head_to_head_records, meetings
from titlebook.rules import EAST, WEST, Rules
from titlebook.storage.workspace import Scratch, materialize

# Votes are scaled to integers so that their sum does not depend on the order of addition.
VOTE_SCALE = 1000
# The margin, in finals, at which an unlisted opponent's vote has half weight.
HALF_CONFIDENCE_MARGIN = 2


def _conference_sign(column: str) -> Column:
    """Encode a conference as +1 for east, -1 for west and 0 for an unlisted team."""
    return when(col(column) == EAST, 1).when(col(column) == WEST, -1).otherwise(0)


def infer_conference(results: DataFrame, rules: Rules) -> DataFrame:
    """Return ``(team, appearances, listed, predicted)`` for each finalist from the cutoff on."""
    games = col("games")
    team_sign = _conference_sign("listed")
    opponent_sign = _conference_sign("opponent_listed")
    with Scratch(results.sparkSession) as scratch:
        pairs = scratch.save(
            head_to_head_records(
                meetings(results.filter(rules.eligible), rules.aliases)
            )
        )
        hot_keys = HotKeys(pairs, ["team"])
        pairs = tag_rows(pairs, "team", rules.rosters, "listed", hot_keys)
        pairs = scratch.save(
            tag_rows(pairs, "opponent", rules.rosters, "opponent_listed", hot_keys)
        )

        # `lead` is a team's finals against the east minus those against the west. `affinity` is
        # intra-conference finals minus inter-conference finals, each counted once per team.
        margins, affinity = scratch.save_and_measure(
            pairs.groupBy("team", "listed").agg(
                F.sum(games * opponent_sign).alias("lead")
            ),
            zeroifnull(F.sum(team_sign * col("lead"))),
        )

        opponent_margin = col("lead") - games * team_sign
        indirect_vote = (
            VOTE_SCALE
            * opponent_margin
            / (F.abs(opponent_margin) + HALF_CONFIDENCE_MARGIN)
        ).cast("long")
        votes = (
            lookup(pairs, "opponent", margins.select("team", "lead"), hot_keys)
            .groupBy("team", "listed")
            .agg(
                F.sum(games).alias("appearances"),
                F.sum(games * opponent_sign).alias("direct"),
                F.sum(
                    when(opponent_sign == 0, games * indirect_vote).otherwise(0)
                ).alias("indirect"),
            )
        )
        # Opponents of opponents share the team's conference under either pairing pattern.
        pairing_sign = when(affinity - 2 * team_sign * col("direct") > 0, 1).otherwise(
            -1
        )
        score = pairing_sign * VOTE_SCALE * col("direct") + col("indirect")
        predicted = when(score >= 0, EAST).otherwise(WEST)
        return materialize(
            votes.select("team", "appearances", "listed", predicted.alias("predicted"))
        )
