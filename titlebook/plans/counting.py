"""Jobs that count titles per champion and conference and write one output per route.

Each job fails if its output directory exists. To replace an output, write it through a
:class:`~titlebook.storage.folders.VersionedOutput`, as :func:`publish_counts` does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlebook.operators.counts import (
    count_by,
    count_titles,
    merge_counts,
    route_bucket,
)
from titlebook.operators.results import filter_not_null
from titlebook.rules import FIRST_CONFERENCE_SEASON, NAMED, NUMBERED, CountLayout, Rules
from titlebook.schemas import CLEANED_LINE, TITLE_COUNTS
from titlebook.sinks.counts import fits_layout, sink_bucketed, sink_counts, sink_named
from titlebook.sinks.records import sink_routed
from titlebook.sources.counts import scan_count_files, scan_counts
from titlebook.sources.text import OnError, scan_cleaned
from titlebook.sources.typed import scan_routed, scan_since
from titlebook.storage.folders import (
    VersionedOutput,
    resolve_published_folder,
    require_paths_absent,
)
from titlebook.storage.workspace import materialize


def titles_by_conference(
    spark: SparkSession, source: str, target: str, on_error: OnError = "fail"
) -> DataFrame:
    """Count titles in cleaned lines, write numbered outputs, and return the written records."""
    sink_bucketed(count_by(scan_cleaned(spark, source, on_error=on_error)), target)
    return scan_counts(spark, target, NUMBERED)


def titles_named(
    spark: SparkSession, source: str, target: str, on_error: OnError = "fail"
) -> DataFrame:
    """Count titles in cleaned lines, write named outputs, and return the written records."""
    sink_named(count_by(scan_cleaned(spark, source, on_error=on_error)), target)
    return scan_counts(spark, target, NAMED)


def titles_since(
    spark: SparkSession,
    source: str,
    target: str,
    cutoff: int = FIRST_CONFERENCE_SEASON,
    layout: CountLayout = NUMBERED,
    on_error: OnError = "fail",
) -> DataFrame:
    """Count titles from season ``cutoff`` on, tagged or not, and return the written records."""
    recent = scan_since(
        spark, source, "lines", CLEANED_LINE, cutoff=cutoff, on_error=on_error
    )
    sink_counts(count_by(recent), target, layout)
    return scan_counts(spark, target, layout)


def publish_counts(
    results: DataFrame,
    rules: Rules,
    place: VersionedOutput,
    tagged_only: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Count titles in typed results, publish one Parquet output per bucket, and return the counts.

    Existing counts are replaced only if ``overwrite`` is set. An overwrite replaces the entire
    output, including buckets that are now empty.
    """
    counts = count_titles(filter_not_null(results, rules.entity), rules)
    if tagged_only:
        counts = filter_not_null(counts, rules.tag)
    place.publish(lambda path: sink_routed(counts, path, tag=rules.tag), overwrite)
    return read_published_counts(
        results.sparkSession, place.location.path, counts.schema
    )


def read_published_counts(
    spark: SparkSession, path: str, schema: StructType = TITLE_COUNTS
) -> DataFrame:
    """Read the latest counts published at ``path`` by any run, including each row's bucket."""
    return scan_routed(spark, resolve_published_folder(spark, path), schema)


def merge_count_files(files: DataFrame, target: str, quarantine_path: str) -> DataFrame:
    """Sum input count files of either layout into numbered outputs, and return the totals.

    Keys in the named layout may contain line breaks, which the numbered layout does not support.
    Those totals are still returned, but are written to ``quarantine_path`` as Parquet.
    """
    require_paths_absent(files.sparkSession, target, quarantine_path)
    totals = materialize(merge_counts(scan_count_files(files)))
    sink_bucketed(totals.filter(fits_layout(NUMBERED)), target)
    totals.filter(~fits_layout(NUMBERED)).write.parquet(quarantine_path)
    return route_bucket(totals)
