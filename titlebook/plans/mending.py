"""Entity resolution: build a dictionary that maps each name directly to its canonical team.

Cleaning applies aliases once and matches exactly, so titles are missed because of alias chains,
extra whitespace and typos. Here an *entry* is an old name in the alias dictionary or a team in the
rosters. An old name maps to its new name, and an unknown name maps to its fuzzy-matched entry if
there is exactly one. These mappings are then resolved transitively.
"""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, when

from titlebook.operators.cleanse import tag_by_lookup, validate_unique_aliases
from titlebook.operators.graph import follow_pointers
from titlebook.operators.lookup import NO_HOT_KEYS, lookup
from titlebook.operators.results import appearances
from titlebook.operators.similarity import find_one_edit_pairs
from titlebook.rules import Rules
from titlebook.storage.folders import Location, publish, require_paths_absent
from titlebook.storage.workspace import Scratch

# The characters with Unicode's White_Space property, then straight and curly quotes.
IGNORED_NAME_CHARS = re.compile(
    "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\"'‘’“”]"
)


def normalize_name(column: str) -> Column:
    """Apply NFKC normalization and case folding to a column, and remove whitespace and quotes.

    Uses a Python UDF because Spark has no built-in for normalization or full case folding.
    """

    @arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        folded = (
            unicodedata.normalize("NFKC", s or "").casefold() for s in names.to_pylist()
        )
        return pa.array([IGNORED_NAME_CHARS.sub("", s) for s in folded], pa.string())

    # Mark as nondeterministic so a join on the result does not rerun the UDF in its null filter.
    return normalize.asNondeterministic()(column)


def _summarize_candidates(matches: DataFrame, key: str) -> DataFrame:
    return matches.groupBy(key).agg(
        count("*").alias("candidates"), F.min("entry").alias("entry")
    )


def _find_likely_typos(
    names: DataFrame, entries: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Return ``(name, entry)`` one edit apart, if they share a league or the entry never played."""
    pairs = find_one_edit_pairs(names, entries).toDF("name", "entry")
    # Join on the misspelling first: it appears in few leagues, while its entry may be in many.
    same_league = pairs.join(leagues, "name").join(
        leagues.withColumnRenamed("name", "entry"), ["entry", "league_id"], "semi"
    )
    never_played = pairs.join(
        leagues.selectExpr("name AS entry").distinct(), "entry", "anti"
    )
    return same_league.select("name", "entry").distinct().unionByName(never_played)


def _find_candidate_matches(
    leagues: DataFrame, aliases: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``candidates`` count and one ``entry`` for each unknown name with a match."""
    entries = (
        aliases.selectExpr("old_name AS entry").union(members.select("team")).distinct()
    )
    unknown = leagues.select("name").union(aliases.select("new_name")).subtract(entries)
    index = _summarize_candidates(
        entries.withColumn("form", normalize_name("entry")), "form"
    )
    normalized_matches = scratch.save(
        unknown.withColumn("form", normalize_name("name"))
        .join(index, "form", "left")
        .drop("form")
    )
    unmatched = normalized_matches.filter(col("entry").isNull()).select("name")
    fuzzy_matches = _summarize_candidates(
        _find_likely_typos(unmatched, entries, leagues), "name"
    )
    return scratch.save(
        normalized_matches.filter(col("entry").isNotNull()).union(fuzzy_matches)
    )


def _resolve_names(
    results: DataFrame, rules: Rules, members: DataFrame, scratch: Scratch
) -> DataFrame:
    aliases = validate_unique_aliases(rules.aliases)
    league_titles = scratch.save(
        appearances(results, "league_id")
        .groupBy(col("team").alias("name"), "league_id")
        .agg(count_if("won").alias("titles"))
    )
    candidates = _find_candidate_matches(
        league_titles.drop("titles"), aliases, members, scratch
    )
    edges = aliases.union(candidates.filter("candidates = 1").select("name", "entry"))
    resolved_targets = follow_pointers(edges.toDF("node", "target"), scratch.save)

    names = league_titles.groupBy("name").agg(F.sum("titles").alias("titles"))
    for table in (resolved_targets, aliases):
        names = lookup(names, "name", table, NO_HOT_KEYS)
    names = names.withColumn("current_name", coalesce("target", "name"))
    status = (
        when(~col("ended"), "cyclic")
        .when(col("candidates") > 1, "ambiguous")
        .when(col("current_name") != coalesce("new_name", "name"), "mended")
        .otherwise("unchanged")
    )
    with_candidates = lookup(names, "current_name", candidates, NO_HOT_KEYS)
    return tag_by_lookup(
        with_candidates, "current_name", rules.rosters, hot=NO_HOT_KEYS
    ).select("name", "current_name", status.alias("status"), "conference", "titles")


def repair_dictionary(
    results: DataFrame, rules: Rules, members: DataFrame, path: str
) -> DataFrame:
    """Return the ``current_name``, ``status``, conference and titles of every name in the results.

    ``rules`` holds both dictionaries as DataFrames, and ``members`` lists every known ``team``. A
    name is ``cyclic``, and left unchanged, if its alias chain enters a cycle; ``ambiguous`` if the
    chain ends at a name with multiple candidates; and ``mended`` if the resolved name differs
    from the result of a single alias lookup.

    Writes four tables to the new directory ``path``: ``team_aliases`` and ``conference_members``,
    which can be used as cleaning dictionaries, ``review`` with the cyclic and ambiguous names,
    and ``names`` with the full result.
    """
    spark = results.sparkSession
    require_paths_absent(spark, path)
    with Scratch(spark) as scratch:
        resolved = _resolve_names(results, rules, members, scratch)
        reader = spark.read.schema(resolved.schema)

        def write_outputs(staging_path: str) -> None:
            resolved.write.parquet(f"{staging_path}/names.parquet")
            names = reader.parquet(f"{staging_path}/names.parquet")
            renamed = names.filter("name != current_name").select(
                "name", "current_name"
            )
            for table_name, df in {
                "team_aliases": renamed.toDF("old_name", "new_name"),
                "conference_members": members,
                "review": names.filter(col("status").isin("cyclic", "ambiguous")),
            }.items():
                df.write.parquet(f"{staging_path}/{table_name}.parquet")

        publish(Location(spark, path), write_outputs)
    return reader.parquet(f"{path}/names.parquet")
