"""Queries that each run one operator on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from titlebook.functions.keys import compose_key
from titlebook.operators import cleanse, counts, ordering
from titlebook.rules import EAST, FIRST_CONFERENCE_SEASON, WEST, Rules
from titlebook.schemas import CLEANED_LINE
from titlebook.sources.counts import scan_count_files
from titlebook.sources.tables import Tables
from titlebook.sources.text import parse_lines

# Mappings small enough to be passed as parameters instead of lookup tables.
FEATURED_ALIASES = {
    "Tessmoor Herons": "Orvane Herons",
    "Quillby Herons": "Orvane Herons",
    "Ulmsk Otters": "Dravik Otters",
    "Dravik Otters": "Velmoor Otters",
    "芜泽灯塔队": "岚汐灯塔队",
}
FEATURED_ROSTERS = {
    EAST: ["Orvane Herons", "Orvane Herons II", "岚汐灯塔队"],
    WEST: ["Velmoor Otters", "Pellith Masons", "岚汐灯塔队"],
}


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(Tables(spark, data_dir)["tagged_lines"], CLEANED_LINE, "drop")


def rename_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename both teams in each result using an in-memory alias mapping."""
    teams = Tables(spark, data_dir)["finals"].select(
        "result_id", "champion", "runner_up"
    )
    return cleanse.rename_values(teams, ["champion", "runner_up"], FEATURED_ALIASES)


def rename_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename both teams in each result using the alias table."""
    tables = Tables(spark, data_dir)
    teams = tables["finals"].select("result_id", "champion", "runner_up")
    return cleanse.rename_by_lookup(
        teams, ["champion", "runner_up"], tables["team_aliases"]
    )


def tag_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each result using in-memory rosters, both with and without the cutoff."""
    finals = Tables(spark, data_dir)["finals"]
    with_membership = cleanse.tag_membership(
        finals, "champion", FEATURED_ROSTERS, tag="membership"
    )
    tagged = cleanse.tag_since(with_membership, Rules(rosters=FEATURED_ROSTERS))
    return tagged.select("result_id", "membership", "conference")


def tag_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each result by looking up its raw champion name in the roster table."""
    tables = Tables(spark, data_dir)
    champions = tables["finals"].select("result_id", "champion")
    return cleanse.tag_by_lookup(champions, "champion", tables["conference_members"])


def tag_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag champions at or after the cutoff using the roster table. Earlier rows stay untagged."""
    tables = Tables(spark, data_dir)
    champions = tables["finals"].select("result_id", "season", "champion")
    return cleanse.tag_since(champions, tables.rules())


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep archived records at or after the cutoff, whether or not they are tagged."""
    return cleanse.filter_since(
        _archive(spark, data_dir), "season", FIRST_CONFERENCE_SEASON
    )


def project_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each archived record to its champion, its conference and a count of 1."""
    return counts.project_key(_archive(spark, data_dir))


def route_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived record its output bucket number."""
    return counts.route_bucket(
        _archive(spark, data_dir).select("line_id", "conference")
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived records per champion and conference."""
    return counts.count_by(_archive(spark, data_dir))


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive's counts with partial counts from other sites."""
    archive_counts = count_by(spark, data_dir)
    external_counts = scan_count_files(Tables(spark, data_dir)["count_files"])
    return counts.merge_counts(
        archive_counts.union(external_counts.select(archive_counts.columns))
    )


def sort_in_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archive count its row number within its sorted output bucket."""
    keyed = counts.route_bucket(count_by(spark, data_dir)).select(
        compose_key(col("champion"), col("conference")).alias("count_key"),
        "bucket",
        "titles",
    )
    numbered = ordering.number_in_bucket(keyed, "bucket", "count_key")
    return numbered.select("count_key", "bucket", "position", "titles")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across all documents."""
    return counts.count_words(Tables(spark, data_dir)["documents"], "text")
