"""Suggest team renames that are missing from the alias table.

When a team is renamed, its old name stops appearing and a new name soon appears with the same
leagues, opponents and players. Candidate pairs are generated by blocking on this shared context.
Each blocking key (the ``witness`` column) votes for its earliest names to start after the old
name's last season. Keys are scoped to a league: the league itself, plus each opponent, player and
nickname within it. A league has only a few names per season, so all ties can be kept without a
team that plays in many leagues causing a cross join of all its opponents.

A logistic regression then scores every pair that received a vote. It is trained on names with a
known outcome: those with an alias were renamed, and those on a roster were not.
"""

from itertools import permutations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    log,
    log1p,
    max_by,
    right,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from titlebook.operators.cleanse import validate_unique_aliases
from titlebook.operators.counts import count_by
from titlebook.operators.lookup import NO_HOT_KEYS, HotKeys, lookup
from titlebook.operators.results import SIDES, appearances, filter_not_null
from titlebook.operators.sizing import hint_hash_join_if_small, repartition_if_small
from titlebook.schemas import INT, LONG, STRING, table_schema
from titlebook.storage.tables import empty_table
from titlebook.storage.workspace import Scratch, materialize

SUGGESTIONS_SCHEMA = table_schema(
    old_name=STRING,
    new_name=STRING,
    cleaned_name=STRING,
    probability=DoubleType(),
    last_season=INT,
    first_season=INT,
    shared_leagues=LONG,
    shared_opponents=LONG,
    shared_players=LONG,
)

CONTEXT_FEATURES = ("leagues", "opponents", "players")
LEAGUE, OPPONENT, PLAYER = range(len(CONTEXT_FEATURES))
# Relocated teams tend to keep their nickname, the name's suffix in both Latin and Chinese script.
NICKNAME_SUFFIX_LENGTH = 3
PLAUSIBLE_SEASONS = (1850, 2100)


def _nickname_suffix(name: str | Column) -> Column:
    return right(name, lit(NICKNAME_SUFFIX_LENGTH))


def _summarize_name_activity(
    results: DataFrame, aliases: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each name's finals count and season range, joined with its alias and roster data."""
    activity = (
        appearances(results, "season")
        .groupBy("team")
        .agg(
            count("*").alias("finals"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    for lookup_df in (
        validate_unique_aliases(aliases).withColumnRenamed("new_name", "successor"),
        count_by(aliases, ["new_name"], "predecessors"),
        count_by(members, ["team"], "listings"),
    ):
        activity = lookup(activity, "team", lookup_df, NO_HOT_KEYS)
    has_known_outcome = col("successor").isNotNull() | col("listings").isNotNull()
    return activity.withColumns({"id": xxhash64("team"), "known": has_known_outcome})


def _extract_cooccurrences(results: DataFrame) -> DataFrame:
    """Return each name's distinct co-occurrences as hashed ``(id, league, kind, other)`` rows.

    A name has one row of kind ``LEAGUE`` per league, in which ``other`` is its hashed nickname.
    """

    def build_cooccurrence(team: str, kind: int, other: str | Column) -> Column:
        return struct(
            when(col(team).isNotNull(), xxhash64(team)).alias("id"),
            xxhash64("league_id").alias("league"),
            lit(kind).alias("kind"),
            xxhash64(other).alias("other"),
        )

    structs = [when(col("mvp") != "", build_cooccurrence("champion", PLAYER, "mvp"))]
    for team, opponent in permutations(SIDES):
        structs += [
            build_cooccurrence(team, LEAGUE, _nickname_suffix(team)),
            when(
                col(opponent).isNotNull(), build_cooccurrence(team, OPPONENT, opponent)
            ),
        ]
    return filter_not_null(results.select(inline(array(*structs))), "id").distinct()


def _filter_sequential_names(
    names: DataFrame, group_col: str, scratch: Scratch
) -> DataFrame:
    """Keep names that end before another in their group starts, or start after another ends.

    Only these can form a candidate pair in the group. Most names overlap in time with all the
    others in their group and are pruned.
    """
    group_bounds = (
        names.groupBy(group_col)
        .agg(
            F.min("last_season").alias("first_end"),
            F.max("first_season").alias("last_start"),
        )
        .filter("first_end < last_start")
    )
    return scratch.save(
        names.join(hint_hash_join_if_small(scratch.save(group_bounds)), group_col)
        .filter("last_season < last_start OR first_season > first_end")
        .select(*names.columns)
    )


def _find_voters(
    cooccurrences: DataFrame, activity: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the blocking keys that yield a pair, with the ``id`` and seasons of their names."""
    is_league = col("kind") == LEAGUE
    season_cols = ["first_season", "last_season"]
    spans = hint_hash_join_if_small(
        filter_not_null(activity, "first_season").select("id", *season_cols)
    )
    league_spans = scratch.save(
        cooccurrences.filter(is_league).select("id", "league").join(spans, "id")
    )
    candidates = hint_hash_join_if_small(
        _filter_sequential_names(league_spans, "league", scratch)
    )
    blocking_keys = array(
        xxhash64("kind", "league", "other"), when(is_league, col("league"))
    )
    blocks = cooccurrences.join(candidates, ["id", "league"]).select(
        "id", explode(blocking_keys).alias("witness"), *season_cols
    )
    return _filter_sequential_names(
        scratch.save(filter_not_null(blocks, "witness")), "witness", scratch
    )


def _count_votes(voters: DataFrame) -> DataFrame:
    """Return ``(old_id, new_id, votes)``, summing the votes of all blocking keys.

    A key votes for the first name to start after the old name ends. Names that start in the same
    season split the vote. A key's timeline has one row per season, however many names it covers.
    """
    events = stack(lit(2), "first_season", lit(1), "last_season", lit(0))
    timeline = (
        voters.select("witness", events.alias("season", "newcomer"))
        .groupBy("witness", "season")
        .agg(F.sum("newcomer").alias("newcomers"))
    )
    descending_window = Window.partitionBy("witness").orderBy(desc("season"))
    later_seasons = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    start_event = when(col("newcomers") > 0, struct("season", "newcomers"))
    next_starts = timeline.select(
        "witness",
        col("season").alias("last_season"),
        last(start_event, ignorenulls=True).over(later_seasons).alias("next"),
    )
    old_names = voters.selectExpr("id AS old_id", "witness", "last_season")
    new_names = voters.selectExpr("id AS new_id", "witness", "first_season AS season")
    return (
        old_names.join(filter_not_null(next_starts, "next"), ["witness", "last_season"])
        .select("old_id", "witness", "next.*")
        .join(new_names, ["witness", "season"])
        .groupBy("old_id", "new_id")
        .agg(F.sum(1 / col("newcomers")).alias("votes"))
    )


def _max_votes_per_name(votes: DataFrame) -> DataFrame:
    """Return each candidate name's maximum vote total as an old name and as a new name."""
    unpivoted = stack(
        lit(2), "old_id", "votes", lit(None), "new_id", lit(None), "votes"
    )
    return (
        votes.select(unpivoted.alias("id", "as_old", "as_new"))
        .groupBy("id")
        .agg(
            F.max("as_old").alias("votes_as_old"), F.max("as_new").alias("votes_as_new")
        )
    )


def _distinct_neighbors(cooccurrences: DataFrame, max_votes: DataFrame) -> DataFrame:
    """Return each candidate name's distinct neighbors of each ``kind``, across all leagues."""
    neighbor = when(col("kind") == LEAGUE, col("league")).otherwise(col("other"))
    return (
        cooccurrences.join(
            hint_hash_join_if_small(max_votes.select("id")), "id", "semi"
        )
        .select("id", "kind", xxhash64("kind", neighbor).alias("witness"))
        .distinct()
    )


def _build_name_profiles(
    activity: DataFrame, neighbors: DataFrame, max_votes: DataFrame
) -> DataFrame:
    """Join each candidate name's activity summary, neighbor counts and maximum votes."""
    counts = [
        count_if(col("kind") == kind).alias(name)
        for kind, name in enumerate(CONTEXT_FEATURES)
    ]
    return (
        neighbors.groupBy("id").agg(*counts).join(max_votes, "id").join(activity, "id")
    )


def _build_candidate_pairs(votes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each pair's votes with the profiles of its ``old`` and ``new`` names."""
    hot = HotKeys(votes, ["old_id", "new_id"])
    for side in ("old", "new"):
        votes = lookup(
            votes, f"{side}_id", profiles.select("id", struct("*").alias(side)), hot
        )
    # Votes are joined on hashes, so a collision could pair two names that overlap in time.
    return votes.filter("old.last_season < new.first_season")


def _count_common_neighbors(pairs: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return the exact number of common neighbors of each kind for each pair.

    The join expands the name with fewer neighbors and probes the other, so the cost of a pair is
    bounded by its smaller side, even if the other has a high degree.
    """
    shared_counts = [
        count_if(col("kind") == kind).alias(f"shared_{name}")
        for kind, name in enumerate(CONTEXT_FEATURES)
    ]
    old, new = (
        struct(
            sum(col(side)[kind] for kind in CONTEXT_FEATURES).alias("size"),
            f"{side}.id",
        )
        for side in ("old", "new")
    )
    low_degree_id = least(old, new)["id"]
    high_degree_id = greatest(old, new)["id"]
    return (
        pairs.select(
            "old_id",
            "new_id",
            low_degree_id.alias("id"),
            high_degree_id.alias("other_id"),
        )
        .join(neighbors, "id")
        .join(
            neighbors.selectExpr("id AS other_id", "witness"),
            ["other_id", "witness"],
            "semi",
        )
        .groupBy("old_id", "new_id")
        .agg(*shared_counts)
    )


def _build_features(old: Column, new: Column) -> Column:
    """Build a candidate pair's feature array from the profiles of its two names."""
    old_finals_rate, new_finals_rate = (
        side["finals"] / (side["last_season"] - side["first_season"] + 1)
        for side in (old, new)
    )
    season_gap = new["first_season"] - old["last_season"] - 1
    # Exclude the pair's own alias, if any, from the features to prevent label leakage.
    own_alias = old["successor"].eqNullSafe(new["team"]).cast("int")
    overlap_ratios = [
        col(f"shared_{kind}") / (side[kind] + 1)
        for kind in CONTEXT_FEATURES
        for side in (old, new)
    ]
    features = [
        log("votes"),
        col("votes") / old["votes_as_old"],
        col("votes") / new["votes_as_new"],
        log(old["finals"]),
        log(new["finals"]),
        log1p(season_gap),
        log1p(season_gap * least(old_finals_rate, new_finals_rate)),
        F.abs(log(old_finals_rate / new_finals_rate)),
        _nickname_suffix(old["team"]) == _nickname_suffix(new["team"]),
        new["known"],
        zeroifnull(new["predecessors"]) > own_alias,
        *[log1p(f"shared_{kind}") for kind in CONTEXT_FEATURES],
        *overlap_ratios,
    ]
    return array(*[feature.cast("double") for feature in features])


def _build_pair_examples(pairs: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return each pair's statistics, ``features`` and ``label`` (null if the outcome is unknown)."""
    old, new = col("old"), col("new")
    shared_cols = [f"shared_{kind}" for kind in CONTEXT_FEATURES]
    pairs_with_counts = pairs.join(
        _count_common_neighbors(pairs, neighbors), ["old_id", "new_id"], "left"
    )
    # An alias may map to the immediate successor or directly to the team's current name.
    is_same_team = coalesce(
        old["successor"].isin(new["team"], new["successor"]), lit(False)
    )
    label = when(old["known"], is_same_team.cast("double"))
    return pairs_with_counts.fillna(0, shared_cols).select(
        old["team"].alias("old_name"),
        new["team"].alias("new_name"),
        coalesce(new["successor"], new["team"]).alias("cleaned_name"),
        "old.last_season",
        "new.first_season",
        *shared_cols,
        _build_features(old, new).alias("features"),
        label.alias("label"),
    )


def find_rename_candidates(
    results: DataFrame,
    aliases: DataFrame,
    members: DataFrame,
    scratch: Scratch,
    plausible_seasons: tuple[int, int] = PLAUSIBLE_SEASONS,
) -> DataFrame:
    """Return every pair of old and new names that received a vote, with its features and label.

    Seasons outside ``plausible_seasons`` are ignored, since one typo could stretch a name's season
    range over centuries. The league, opponent and player of such a result still count.
    """
    season = when(col("season").between(*plausible_seasons), col("season"))
    activity = scratch.save(
        _summarize_name_activity(results.withColumn("season", season), aliases, members)
    )
    cooccurrences = scratch.save(_extract_cooccurrences(repartition_if_small(results)))
    votes = scratch.save(_count_votes(_find_voters(cooccurrences, activity, scratch)))
    max_votes = scratch.save(_max_votes_per_name(votes))
    neighbors = scratch.save(_distinct_neighbors(cooccurrences, max_votes))
    profiles = scratch.save(_build_name_profiles(activity, neighbors, max_votes))
    return _build_pair_examples(
        scratch.save(_build_candidate_pairs(votes, profiles)), neighbors
    )


def _fit_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``."""
    training_df = examples.select(
        "label", array_to_vector(col("features")).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, maxIter=1000, tol=1e-5).fit(training_df)
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def suggest_missing_aliases(
    results: DataFrame,
    aliases: DataFrame,
    members: DataFrame,
    min_probability: float = 0.5,
    plausible_seasons: tuple[int, int] = PLAUSIBLE_SEASONS,
) -> DataFrame:
    """Return the most likely new name for each inactive team with no alias or roster entry.

    Suggestions are meant for manual review. Each includes ``cleaned_name`` (the new name after
    applying aliases), the old name's last season, the new name's first season, and the numbers of
    leagues, opponents and players they share.
    """
    spark = results.sparkSession
    with Scratch(spark) as scratch:
        candidates, has_both_classes = scratch.save_and_measure(
            find_rename_candidates(
                results, aliases, members, scratch, plausible_seasons
            ),
            F.min("label") < F.max("label"),
        )
        if not has_both_classes:
            return empty_table(spark, SUGGESTIONS_SCHEMA)

        probability = _fit_probability(filter_not_null(candidates, "label"))
        scored = candidates.filter(col("label").isNull()).withColumn(
            "probability", probability
        )
        best_match = max_by(
            struct(*SUGGESTIONS_SCHEMA.names), struct("probability", "new_name")
        )
        return materialize(
            scored.filter(col("probability") >= min_probability)
            .groupBy("old_name")
            .agg(best_match.alias("best"))
            .select("best.*")
        )
