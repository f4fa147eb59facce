"""Consistency and coverage reports for the alias dictionary and the rosters."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    min_by,
    regexp_replace,
    stack,
    struct,
    when,
    zeroifnull,
)

from titlebook.operators.cleanse import clean
from titlebook.operators.counts import count_by
from titlebook.operators.lookup import lookup
from titlebook.operators.results import appearances, filter_not_null
from titlebook.operators.similarity import find_one_edit_pairs
from titlebook.rules import Rules
from titlebook.storage.workspace import materialize


def alias_usage(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count each alias's champion and runner-up matches, with its first and last season."""
    usage = (
        appearances(results, "season")
        .groupBy(col("team").alias("old_name"))
        .agg(
            count_if("won").alias("as_champion"),
            count_if(~col("won")).alias("as_runner_up"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    return aliases.join(usage, "old_name", "left").fillna(
        0, ["as_champion", "as_runner_up"]
    )


def _summarize_dictionary_names(aliases: DataFrame, members: DataFrame) -> DataFrame:
    """Count the aliases, rosters and roster entries for every name in either dictionary."""
    unpivoted_names = stack(lit(2), "old_name", lit(1), "new_name", lit(0)).alias(
        "name", "aliased"
    )
    roster_counts = members.groupBy(col("team").alias("name"), "conference").count()
    return (
        aliases.select(unpivoted_names)
        .unionByName(roster_counts, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            zeroifnull(F.sum("aliased")).alias("aliases"),
            count("conference").alias("rosters"),
            zeroifnull(F.sum("count")).alias("listings"),
        )
    )


def _explode_issues(
    df: DataFrame, name_col: str, checks: Mapping[str, Column]
) -> DataFrame:
    issues = array_compact(
        array(*[when(condition, issue) for issue, condition in checks.items()])
    )
    return df.select(explode(issues).alias("issue"), col(name_col).alias("name"))


def audit_dictionaries(aliases: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(issue, name)`` for every dictionary entry that is likely to mislabel results."""
    name_stats = _summarize_dictionary_names(aliases, members)
    is_renamed = col("old_name") != col("new_name")
    alias_checks = {
        "self_alias": ~is_renamed,
        "chained_alias": is_renamed & (col("aliases") > 0),
        "target_unlisted": col("rosters") == 0,
    }
    name = col("name")
    name_checks = {
        "both_rosters": col("rosters") > 1,
        "repeated_member": col("listings") > col("rosters"),
        "odd_spacing": name.startswith(" ") | name.endswith(" ") | name.contains("  "),
    }
    aliases_on_roster = aliases.join(
        name_stats.filter("rosters > 0"), col("old_name") == name, "left_semi"
    )
    return (
        _explode_issues(
            lookup(aliases, "new_name", name_stats), "old_name", alias_checks
        )
        .union(
            _explode_issues(
                aliases_on_roster, "old_name", {"outdated_member": is_renamed}
            )
        )
        .union(_explode_issues(name_stats, "name", name_checks))
    )


def unlisted_champions(results: DataFrame, rules: Rules) -> DataFrame:
    """Return champions at or after the cutoff that match no roster and so have no conference."""
    eligible_results = filter_not_null(results, "champion").filter(rules.eligible)
    return (
        clean(
            eligible_results.select("league_id", "season", "champion"),
            rules.entity_only(),
        )
        .filter(col("conference").isNull())
        .groupBy("champion")
        .agg(
            count("*").alias("titles"),
            count_distinct("league_id").alias("leagues"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )


def _known_names(aliases: DataFrame, members: DataFrame) -> DataFrame:
    alias_names = aliases.select(explode(array("old_name", "new_name")).alias("name"))
    return alias_names.union(members.select("team")).distinct()


def _unknown_names(results: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the team names missing from ``known_names``, with their ``mentions`` counts."""
    mention_counts = count_by(appearances(results), ["team"], "mentions")
    return mention_counts.withColumnRenamed("team", "name").join(
        known_names, "name", "left_anti"
    )


def near_miss_names(
    results: DataFrame, aliases: DataFrame, members: DataFrame
) -> DataFrame:
    """Match unknown names in the results to dictionary names at an edit distance of 1."""
    known_names = _known_names(aliases, members)
    unknown_names = materialize(_unknown_names(results, known_names))
    return find_one_edit_pairs(unknown_names.select("name"), known_names).join(
        unknown_names, "name"
    )


def spelling_variants(
    results: DataFrame, aliases: DataFrame, members: DataFrame
) -> DataFrame:
    """Match unknown names to known ones, ignoring case, whitespace, quotes and Unicode form.

    ``lookalikes`` counts the matching known names. If there are several, ``known_name`` is the
    shortest, with ties broken by sort order, and the match needs manual review.
    """
    match_key = collate(regexp_replace("name", r"(?U)[\s\"']", ""), "UNICODE_CI").alias(
        "form"
    )
    known_names = _known_names(aliases, members)
    candidates = known_names.groupBy(match_key).agg(
        min_by("name", struct(length("name"), "name")).alias("known_name"),
        count("*").alias("lookalikes"),
    )
    return (
        _unknown_names(results, known_names)
        .select("*", match_key)
        .join(candidates, "form")
        .select("name", "known_name", "lookalikes", "mentions")
    )
