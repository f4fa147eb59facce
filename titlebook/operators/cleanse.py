"""Replacing outdated names and tagging rows by roster.

Names match exactly: case, white space and Unicode form all matter. Renaming takes one step, even
where the new name has an alias of its own. Only :func:`filter_since` changes the number of rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from titlebook.operators.lookup import HotKeys, lookup
from titlebook.operators.sizing import fits_broadcast
from titlebook.rules import Aliases, Rosters, Rules
from titlebook.storage.workspace import materialize

_NEW_NAME = "_new_name"
_TAG = "_tag"


def validate_unique_aliases(aliases: DataFrame) -> DataFrame:
    """The alias table, after a check that no old name is listed twice.

    A repeated key would multiply the rows that it matches, and with them their titles.
    """
    keyed = aliases.filter(col("old_name").isNotNull()).select("old_name", "new_name")
    repeated = (
        keyed.groupBy("old_name").count().filter("count > 1").agg(F.min("old_name"))
    )
    if (name := repeated.first()[0]) is not None:
        raise ValueError(f"the alias dictionary repeats the old name {name}")
    return keyed


def deduplicate_members(members: DataFrame) -> DataFrame:
    """One ``(team, conference)`` per team: its lowest priority, then the first conference."""
    search_order = struct("priority", "conference")
    return members.groupBy("team").agg(
        F.min(search_order)["conference"].alias("conference")
    )


def _build_alias_lookup(aliases: DataFrame) -> DataFrame:
    return validate_unique_aliases(aliases).toDF("team", _NEW_NAME)


def _apply_new_name(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, coalesce(_NEW_NAME, column)).drop(_NEW_NAME)


def _look_up_new_names(
    rows: DataFrame, columns: Sequence[str], new_names: DataFrame, hot: HotKeys
) -> DataFrame:
    for column in columns:
        rows = _apply_new_name(lookup(rows, column, new_names, hot), column)
    return rows


def rename_values(
    rows: DataFrame, columns: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Replace whole values in some columns from a small mapping. Other values stay."""
    return (
        rows.replace(dict(aliases), subset=list(columns))
        if aliases and columns
        else rows
    )


def rename_by_lookup(
    rows: DataFrame,
    columns: Sequence[str],
    aliases: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace whole values in some columns from a table ``(old_name, new_name)``."""
    return _look_up_new_names(
        rows, columns, _build_alias_lookup(aliases), hot or HotKeys(rows, columns)
    )


def rename(
    rows: DataFrame,
    columns: Sequence[str],
    aliases: Aliases,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace outdated names from a dictionary in either form."""
    if isinstance(aliases, DataFrame):
        return rename_by_lookup(rows, columns, aliases, hot)
    return rename_values(rows, columns, aliases)


def tag_membership(
    rows: DataFrame,
    column: str,
    rosters: Mapping[str, Sequence[str]],
    tag: str = "conference",
) -> DataFrame:
    """Tag each row with the first of some small rosters that lists its name, or with null."""
    listings = [
        when(col(column).isin(list(names)), label) for label, names in rosters.items()
    ]
    return rows.withColumn(tag, coalesce(*listings, lit(None).cast("string")))


def tag_by_lookup(
    rows: DataFrame,
    column: str,
    members: DataFrame,
    tag: str = "conference",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Tag each row from a table ``(team, conference, priority)`` that may list a team often."""
    table = deduplicate_members(members).withColumnRenamed("conference", _TAG)
    return lookup(rows, column, table, hot).withColumn(tag, col(_TAG)).drop(_TAG)


def tag_rows(
    rows: DataFrame,
    column: str,
    rosters: Rosters,
    tag: str = "conference",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Tag each row from rosters in either form."""
    if isinstance(rosters, DataFrame):
        return tag_by_lookup(rows, column, rosters, tag, hot)
    return tag_membership(rows, column, rosters, tag)


def tag_since(rows: DataFrame, rules: Rules) -> DataFrame:
    """Tag the rows from the cut-off on. Earlier rows are kept, with a null tag."""
    tagged = tag_rows(rows, rules.entity, rules.rosters, rules.tag)
    return tagged.withColumn(rules.tag, when(rules.eligible, col(rules.tag)))


def filter_since(rows: DataFrame, column: str, cutoff: int | date) -> DataFrame:
    """Keep the rows from the cut-off on, whether or not they carry a tag."""
    return rows.filter(col(column) >= lit(cutoff))


def _build_combined_lookup(new_names: DataFrame, members: DataFrame) -> DataFrame:
    """Both dictionaries in one: a name as written, its new name, and the tag after renaming."""
    listings = deduplicate_members(members)
    renamed = lookup(
        new_names, _NEW_NAME, listings.withColumnRenamed("conference", _TAG)
    )
    tag = when(col(_NEW_NAME).isNull(), col("conference")).otherwise(col(_TAG))
    return renamed.join(listings, "team", "full").select(
        "team", _NEW_NAME, tag.alias(_TAG)
    )


def _uses_two_tables(rules: Rules) -> bool:
    return isinstance(rules.aliases, DataFrame) and isinstance(rules.rosters, DataFrame)


@dataclass(frozen=True, kw_only=True)
class PreparedRules(Rules):
    """Rules whose dictionaries have been checked, joined and stored by :func:`prepare`."""

    new_names: DataFrame
    directory: DataFrame


def prepare(rules: Rules) -> Rules:
    """Do the work on the dictionaries once, for a job that cleans batch after batch."""
    if isinstance(rules, PreparedRules) or not _uses_two_tables(rules):
        return rules
    new_names = materialize(_build_alias_lookup(rules.aliases))
    # Only one of the directory's two joins would infer this filter. With it, they share a scan.
    members = rules.rosters.filter(col("team").isNotNull())
    directory = materialize(_build_combined_lookup(new_names, members))
    return PreparedRules(**vars(rules), new_names=new_names, directory=directory)


def clean(rows: DataFrame, rules: Rules, hot: HotKeys | None = None) -> DataFrame:
    """Rename the names, then tag the renamed entity from the cut-off on.

    The rows may be a stream, and nothing is written. Rosters too large to broadcast are joined
    with the aliases first, which saves the rows one shuffle.
    """
    hot = hot or HotKeys(rows, rules.names)
    if isinstance(rules, PreparedRules):
        new_names = rules.new_names
        directory = rules.directory
    elif _uses_two_tables(rules) and not fits_broadcast(rules.rosters):
        new_names = _build_alias_lookup(rules.aliases)
        directory = _build_combined_lookup(new_names, rules.rosters)
    else:
        return tag_since(rename(rows, rules.names, rules.aliases, hot), rules)

    found = _apply_new_name(lookup(rows, rules.entity, directory, hot), rules.entity)
    tagged = found.withColumn(rules.tag, when(rules.eligible, col(_TAG))).drop(_TAG)
    return _look_up_new_names(tagged, rules.other_names, new_names, hot)
