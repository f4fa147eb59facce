"""Queries that run reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from titlebook.reports import (
    dictionaries,
    estimates,
    history,
    network,
    quality,
    standings,
)
from titlebook.rules import Rules
from titlebook.sources.tables import Tables
from titlebook.storage.workspace import new_scratch_path


def titles_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles using only the latest report for each league season."""
    tables = Tables(spark, data_dir)
    return standings.titles_deduplicated(tables["finals"], tables.rules())


def titles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up titles per team, per area and overall, with shares of the total."""
    tables = Tables(spark, data_dir)
    return standings.titles_rollup(tables["finals"], tables.rules())


def top_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten champions in each area by title count."""
    tables = Tables(spark, data_dir)
    return standings.top_champions(tables["finals"], tables.rules())


def team_finals_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record in finals."""
    tables = Tables(spark, data_dir)
    return standings.team_finals_record(tables["finals"], tables.rules())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of teams that met in a final."""
    tables = Tables(spark, data_dir)
    return standings.head_to_head(tables["finals"], tables["team_aliases"])


def mvp_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's MVP awards and the teams they won them with."""
    tables = Tables(spark, data_dir)
    return standings.mvp_awards(tables["finals"], tables["team_aliases"])


def conference_balance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare east and west title counts by season."""
    tables = Tables(spark, data_dir)
    return history.conference_balance_by_season(tables["finals"], tables.rules())


def title_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's running title count and title droughts."""
    tables = Tables(spark, data_dir)
    return history.title_timeline(tables["finals"], tables["team_aliases"])


def title_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive titles in each league."""
    tables = Tables(spark, data_dir)
    return history.title_streaks(tables["finals"], tables["team_aliases"])


def missing_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each league's history."""
    return history.missing_seasons(Tables(spark, data_dir)["finals"])


def series_length_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize series length in games and days for each decade."""
    return history.series_length_by_decade(Tables(spark, data_dir)["finals"])


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every alias chain to its final name and flag cycles."""
    return network.resolve_alias_chains(Tables(spark, data_dir)["team_aliases"])


def titles_by_current_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by each champion's current name, resolving aliases transitively."""
    tables = Tables(spark, data_dir)
    return network.titles_by_current_name(tables["finals"], tables.rules())


def titles_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per franchise, across all of its names."""
    tables = Tables(spark, data_dir)
    return network.titles_by_franchise(tables["finals"], tables["team_aliases"])


def opponent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the finals matchup graph."""
    tables = Tables(spark, data_dir)
    return network.opponent_groups(tables["finals"], tables["team_aliases"])


def team_rank_by_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams with PageRank, so that beating a strong opponent counts for more."""
    tables = Tables(spark, data_dir)
    return network.team_rank_by_wins(tables["finals"], tables["team_aliases"])


def approx_distinct_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct winners per season, per decade and overall."""
    tables = Tables(spark, data_dir)
    return estimates.approx_distinct_winners(
        tables["finals"],
        tables["team_aliases"],
        new_scratch_path(spark, "season-summaries"),
    )


def approx_frequent_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent champions using a sketch."""
    tables = Tables(spark, data_dir)
    return estimates.approx_frequent_champions(tables["finals"], tables["team_aliases"])


def approx_title_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of titles per team in each area."""
    tables = Tables(spark, data_dir)
    return estimates.approx_title_quantiles(tables["finals"], tables.rules())


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each alias matches a name in the results."""
    tables = Tables(spark, data_dir)
    return dictionaries.alias_usage(tables["finals"], tables["team_aliases"])


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dictionary entries that would mislabel results."""
    tables = Tables(spark, data_dir)
    return dictionaries.audit_dictionaries(
        tables["team_aliases"], tables["conference_members"]
    )


def unlisted_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the champions at or after the cutoff that are not on any roster."""
    tables = Tables(spark, data_dir)
    all_roster_rules = Rules(tables["team_aliases"], tables["conference_members"])
    return dictionaries.unlisted_champions(tables["finals"], all_roster_rules)


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown names at an edit distance of 1 from a dictionary entry."""
    tables = Tables(spark, data_dir)
    return dictionaries.near_miss_names(
        tables["finals"], tables["team_aliases"], tables["conference_members"]
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ from a known name only in case, whitespace, quotes or Unicode form."""
    tables = Tables(spark, data_dir)
    return dictionaries.spelling_variants(
        tables["finals"], tables["team_aliases"], tables["conference_members"]
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for each feed's raw lines."""
    tables = Tables(spark, data_dir)
    return quality.feed_quality_report(tables["result_lines"], tables.rules())


def conflicting_finals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the league seasons whose reports disagree on the champion."""
    tables = Tables(spark, data_dir)
    return quality.conflicting_finals(tables["finals"], tables["team_aliases"])


def audit_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the input count files are well formed, correctly routed and sorted."""
    return quality.audit_count_files(Tables(spark, data_dir)["count_files"])


def titles_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles across the typed results, the raw lines and the archive."""
    tables = Tables(spark, data_dir)
    return quality.titles_from_all_sources(
        tables["finals"], tables["result_lines"], tables["tagged_lines"], tables.rules()
    )
