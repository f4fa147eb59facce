"""Data quality reports for the input sources."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count,
    count_if,
    get,
    last,
    lit,
    lpad,
    max_by,
    min_by,
    row_number,
    size,
    transform,
    when,
)

from titlebook.functions.keys import split_key
from titlebook.operators.cleanse import clean, rename
from titlebook.operators.counts import COUNT_KEYS, partial_titles, project_key
from titlebook.operators.results import filter_not_null
from titlebook.rules import AREAS, BUCKETS, EAST, WEST, Aliases, Rules
from titlebook.schemas import CLEANED_LINE, RAW_LINE
from titlebook.session import temporary_settings
from titlebook.sources.counts import (
    RECORDS_PER_CHUNK,
    parse_count_record,
    chunk_records,
)
from titlebook.sources.text import validate_lines, parse_lines
from titlebook.storage.workspace import materialize

# League seasons with at least this many reports use partial aggregation instead of a single task.
HOT_SEASON_THRESHOLD = 100
# Narrow rows compress well, so coalescing partitions by size would give each task more to sort.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def feed_quality_report(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count each feed's raw lines by outcome: malformed, before the cutoff, east, west or unlisted.

    ``renamed`` counts the valid lines, of any season, whose champion had an outdated name.
    """
    is_valid = col("reason").isNull()
    champions = validate_lines(lines, RAW_LINE).select(
        "feed_id",
        when(is_valid, col("season")).alias("season"),
        when(is_valid, col("champion")).alias("champion"),
    )
    conference = col("conference")
    return (
        clean(champions.withColumn("as_written", col("champion")), rules.entity_only())
        .groupBy("feed_id")
        .agg(
            count("*").alias("lines"),
            count_if(col("season").isNull()).alias("malformed"),
            count_if(~rules.eligible).alias("early"),
            count_if(conference == EAST).alias("east"),
            count_if(conference == WEST).alias("west"),
            count_if(rules.eligible & conference.isNull()).alias("unlisted"),
            count_if(col("champion") != col("as_written")).alias("renamed"),
        )
    )


def _as_subtotals(reports: DataFrame) -> DataFrame:
    result_id = col("result_id")
    return reports.withColumns(
        {"reports": lit(1), "first_report": result_id, "last_report": result_id}
    )


def _aggregate_by_champion(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("league_id", "season", "champion").agg(
        F.sum("reports").alias("reports"),
        F.min("first_report").alias("first_report"),
        F.max("last_report").alias("last_report"),
    )


def _find_conflicts_and_hot_seasons(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reports of non-hot league seasons with conflicting champions, and the hot keys.

    Spark also applies the filter on ``place`` before the shuffle, so no single task receives all
    rows of a hot season.
    """
    season_window = Window.partitionBy("league_id", "season")
    row_num, is_hot = col("place"), col("crowded")
    flags = {
        "crowded": F.max(row_num).over(season_window) == HOT_SEASON_THRESHOLD,
        "disputed": F.min("champion").over(season_window)
        != F.max("champion").over(season_window),
    }
    candidates = (
        reports.withColumn(
            "place", row_number().over(season_window.orderBy("result_id"))
        )
        .filter(row_num <= HOT_SEASON_THRESHOLD)
        .withColumns(flags)
        .filter(when(is_hot, row_num == 1).otherwise(col("disputed")))
    )
    with temporary_settings(reports.sparkSession, NO_COALESCE_SETTINGS):
        materialized = materialize(candidates)
    return (
        materialized.filter(~is_hot).select(reports.columns),
        materialized.filter(is_hot).select("league_id", "season"),
    )


def _find_candidate_conflicts(results: DataFrame) -> DataFrame:
    """Return report subtotals for league seasons that have multiple champion names or are hot."""
    reports = filter_not_null(results, "season", "champion").select(
        "league_id", "season", "champion", "result_id"
    )
    conflicts, hot_seasons = _find_conflicts_and_hot_seasons(reports)
    if hot_seasons.isEmpty():
        return _as_subtotals(conflicts)
    # Materialize the keys separately so Spark has accurate size statistics to pick a join strategy.
    hot_keys = materialize(hot_seasons)
    join_condition = [
        reports[key].eqNullSafe(hot_keys[key]) for key in hot_keys.columns
    ]
    hot_reports = reports.join(hot_keys, join_condition, "semi")
    return materialize(
        _aggregate_by_champion(_as_subtotals(conflicts.union(hot_reports)))
    )


def conflicting_finals(results: DataFrame, aliases: Aliases) -> DataFrame:
    """Find league seasons whose reports disagree on the champion even after applying aliases.

    Most seasons have a single raw champion name, so one shuffle filters those out before the alias
    lookup. The results are scanned a second time only if there are hot seasons to aggregate.
    """
    return (
        _aggregate_by_champion(
            rename(_find_candidate_conflicts(results), ["champion"], aliases)
        )
        .groupBy("league_id", "season")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("champions"),
            min_by("champion", "first_report").alias("first_champion"),
            max_by("champion", "last_report").alias("last_champion"),
        )
        .filter(col("champions") > 1)
    )


def _key_matches_file(file_name: Column, key: Column) -> Column:
    tag = split_key(key)["tag"]
    return file_name.isin(
        concat(lit("part-r-"), lpad(BUCKETS.of(tag).cast("string"), 5, "0")),
        concat(AREAS.of(tag), lit(".txt")),
    )


def audit_count_files(
    files: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Count the valid, malformed, misrouted and out-of-order records in each count file.

    Each chunk of a file is validated independently. Only the sort order check spans chunk
    boundaries, and it needs just the first and last key of each chunk.
    """
    file_name = col("file_name")
    keys = col("keys")
    parsed_keys = transform(
        "records", lambda record: parse_count_record(file_name, record)["key"]
    )
    metrics = {
        "records": size(keys),
        "malformed": size("records") - size(keys),
        "misrouted": size(
            F.filter(keys, lambda key: ~_key_matches_file(file_name, key))
        ),
        "out_of_order": size(F.filter(keys, lambda key, i: key <= get(keys, i - 1))),
    }
    file_window = Window.partitionBy("file_id").orderBy("before")
    preceding_chunks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    is_boundary_unsorted = col("first_key") <= last("last_key", ignorenulls=True).over(
        preceding_chunks
    )
    return (
        chunk_records(files, chunk_size)
        .withColumn("keys", array_compact(parsed_keys))
        .select(
            "file_id",
            "before",
            get(keys, 0).alias("first_key"),
            get(keys, size(keys) - 1).alias("last_key"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
        .withColumn(
            "out_of_order",
            col("out_of_order") + when(is_boundary_unsorted, 1).otherwise(0),
        )
        .groupBy("file_id")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def titles_from_all_sources(
    results: DataFrame, raw_lines: DataFrame, cleaned_lines: DataFrame, rules: Rules
) -> DataFrame:
    """Count titles across typed results, raw lines and a cleaned archive, with per-source totals.

    Malformed lines are dropped, and archive records keep their existing names and tags.
    """
    sources = {
        "from_finals": partial_titles(filter_not_null(results, "champion"), rules),
        "from_raw": partial_titles(parse_lines(raw_lines, RAW_LINE, "drop"), rules),
        "from_archive": project_key(parse_lines(cleaned_lines, CLEANED_LINE, "drop")),
    }
    labeled_counts = [
        counts.withColumn("source", lit(name)) for name, counts in sources.items()
    ]
    source_totals = [
        F.sum(when(col("source") == name, col("titles")).otherwise(0)).alias(name)
        for name in sources
    ]
    return (
        reduce(DataFrame.unionByName, labeled_counts)
        .groupBy(*COUNT_KEYS)
        .agg(*source_totals, F.sum("titles").alias("titles"))
    )
