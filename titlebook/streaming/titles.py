"""Streaming title counts that match the batch counts regardless of arrival order or restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from titlebook.operators.cleanse import filter_since, prepare
from titlebook.operators.counts import (
    COUNT_KEYS,
    merge_counts,
    partial_titles,
    project_key,
)
from titlebook.plans.corrections import CorrectedCounts
from titlebook.rules import FIRST_CONFERENCE_SEASON, NAMED, Rules
from titlebook.schemas import (
    CLEANED_LINE,
    LONG,
    RAW_LINE,
    STRING,
    TITLE_COUNTS,
    table_schema,
)
from titlebook.session import shuffle_partitions, temporary_settings
from titlebook.sinks.counts import sink_named
from titlebook.sources.counts import scan_counts
from titlebook.sources.text import OnError, parse_lines
from titlebook.storage.folders import Location
from titlebook.storage.tables import LayeredTable, SnapshotTable
from titlebook.streaming.deliveries import merge_stream_into, start_foreach_batch

NAMED_RECORDS = table_schema(
    champion=STRING, conference=STRING, titles=LONG, area=STRING, line=STRING
)

# Unbounded state needs a disk-backed state store and incremental (changelog) checkpointing.
DISK_BACKED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_title_counts(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(spark, path, TITLE_COUNTS, merge_counts)


class NamedOutputs(SnapshotTable):
    """A title count table that writes each version as a full set of sorted, named text outputs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, NAMED_RECORDS, merge_counts)

    def _read_parts(self, paths: list[str]) -> DataFrame:
        return scan_counts(self.location.spark, *paths, NAMED)

    def _write_parts(self, content: DataFrame, folder: Location) -> list[str]:
        sink_named(content, folder.path)
        return [""]


def stream_title_counts(
    lines: DataFrame,
    rules: Rules,
    path: str,
    on_error: OnError = "fail",
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the :func:`open_title_counts` table from a stream of raw lines."""
    results = parse_lines(lines, RAW_LINE, on_error).select(rules.period, rules.entity)
    table = open_title_counts(lines.sparkSession, path)
    return merge_stream_into(
        results, table, partial(partial_titles, rules=prepare(rules)), interval
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late duplicates arrive.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. The state tracks each row's first and last micro-batch timestamps,
    which Spark preserves across retries. A row is new when the two are equal.
    """
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def stream_deduplicated_titles(
    lines: DataFrame,
    rules: Rules,
    path: str,
    on_error: OnError = "fail",
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Like :func:`stream_title_counts`, but deduplicate on ``(feed_id, line)`` first.

    Duplicates can arrive at any time, so there is no watermark and state is never evicted.
    The state store uses ``state_partitions`` partitions, defaulting to the session's shuffle
    partition count. Spark fixes this number on the first run, so size it for future growth.
    """
    spark = lines.sparkSession
    conf = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or shuffle_partitions(spark)
        )
    }
    deduplicated_df = deduplicate_stream(lines.select("feed_id", "line"))
    rules = prepare(rules)
    with temporary_settings(spark, DISK_BACKED_STATE | conf):
        return stream_title_counts(deduplicated_df, rules, path, on_error, interval)


def stream_titles_since_named(
    lines: DataFrame,
    path: str,
    cutoff: int = FIRST_CONFERENCE_SEASON,
    on_error: OnError = "fail",
    interval: str | None = None,
) -> StreamingQuery:
    """Update :class:`NamedOutputs` from a stream of cleaned lines with ``season >= cutoff``."""
    recent_df = filter_since(
        parse_lines(lines, CLEANED_LINE, on_error), "season", cutoff
    )
    outputs = NamedOutputs(lines.sparkSession, path)
    return merge_stream_into(
        recent_df.select(*COUNT_KEYS), outputs, project_key, interval
    )


def stream_corrected_titles(
    corrections: DataFrame,
    results: DataFrame,
    rules: Rules,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply a stream of corrections to the :class:`CorrectedCounts` for ``results``."""
    counts = CorrectedCounts(results, prepare(rules), path)
    counts.initialise()
    return start_foreach_batch(
        corrections,
        path,
        lambda batch_df, batch_id: counts.merge(batch_id, batch_df),
        interval,
    )
