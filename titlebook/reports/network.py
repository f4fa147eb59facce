"""Graph reports with teams as nodes and aliases or finals matchups as edges."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from titlebook.operators.cleanse import validate_unique_aliases
from titlebook.operators.counts import count_by, count_titles, merge_counts
from titlebook.operators.graph import connected_groups, follow_pointers, page_rank
from titlebook.operators.lookup import NO_HOT_KEYS, lookup
from titlebook.operators.results import filter_not_null, meetings
from titlebook.rules import Aliases, Rules


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each old name to the end of its alias chain, flagging chains that reach a cycle."""
    return follow_pointers(
        validate_unique_aliases(aliases).toDF("node", "target")
    ).select(
        col("node").alias("old_name"),
        col("target").alias("current_name"),
        col("hops").cast("int"),
        (~col("ended")).alias("cyclic"),
    )


def titles_by_current_name(results: DataFrame, rules: Rules) -> DataFrame:
    """Count titles by current name, resolving aliases transitively instead of by a single hop.

    A name whose chain reaches a cycle cannot be resolved and is left unchanged.
    """
    resolved_aliases = resolve_alias_chains(rules.aliases).withColumnRenamed(
        "current_name", "new_name"
    )
    resolved_rules = replace(
        rules, aliases=filter_not_null(resolved_aliases, "new_name")
    )
    return count_titles(filter_not_null(results, "champion"), resolved_rules)


def titles_by_franchise(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count titles per franchise: a connected component of aliases, labeled by its first name."""
    franchises = connected_groups(aliases.select("old_name", "new_name"))
    raw_counts = count_by(filter_not_null(results, "champion"), ["champion"])
    franchise_counts = lookup(raw_counts, "champion", franchises, NO_HOT_KEYS).select(
        coalesce("group_name", "champion").alias("franchise"),
        coalesce("group_size", lit(1)).alias("names"),
        "titles",
    )
    return merge_counts(franchise_counts, ["franchise", "names"])


def opponent_groups(results: DataFrame, aliases: Aliases) -> DataFrame:
    """Find the connected components of the finals matchup graph.

    Win-loss records are comparable only within a component.
    """
    return connected_groups(meetings(results, aliases)).withColumnRenamed(
        "node", "team"
    )


def team_rank_by_wins(
    results: DataFrame, aliases: Aliases, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rate teams with PageRank, treating each final as an edge from the loser to the winner."""
    edges = meetings(results, aliases).select("runner_up", "champion")
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "team")
