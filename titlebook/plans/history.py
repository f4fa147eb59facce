"""SCD Type 2 history of results, with validity intervals for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from titlebook.plans.loading import find_pending_batches
from titlebook.schemas import (
    BOOLEAN,
    FINALS,
    LONG,
    RESULT_FIELDS,
    TIMESTAMP,
    table_schema,
)
from titlebook.storage.buckets import BucketedLayers, BucketedTable
from titlebook.storage.workspace import Scratch

HISTORY = table_schema(
    result_id=LONG,
    version=LONG,
    correction_id=LONG,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    withdrawn=BOOLEAN,
    league_id=LONG,
    **RESULT_FIELDS,
)
# Versions are never removed, so the highest version count identifies a result's latest timeline.
TIMELINES = table_schema(
    **{column.name: column.dataType for column in HISTORY}, versions=LONG
)
CONTENT = FINALS.names[1:]


def _get_latest_timelines(timelines: DataFrame) -> DataFrame:
    latest = max_by(struct(*TIMELINES.names), "versions").alias("latest")
    return timelines.groupBy("result_id", "version").agg(latest).select("latest.*")


def _build_initial_versions(results: DataFrame) -> DataFrame:
    return results.withColumns({"version": lit(1), "withdrawn": lit(False)}).to(HISTORY)


def _build_correction_versions(corrections: DataFrame) -> DataFrame:
    content = {name: when(~col("withdrawn"), col(name)) for name in CONTENT}
    return (
        corrections.withColumns(content)
        .withColumnRenamed("issued_at", "valid_from")
        .to(HISTORY)
    )


def _timelines(versions: DataFrame) -> DataFrame:
    """Deduplicate and number each result's versions, closing each at the next ``valid_from``."""
    result_window = Window.partitionBy("result_id")
    ordered_window = result_window.orderBy("valid_from", "correction_id")
    return versions.dropDuplicates(["result_id", "correction_id"]).withColumns(
        {
            "version": row_number().over(ordered_window).cast("long"),
            "valid_to": lead("valid_from").over(ordered_window),
            "versions": count("*").over(result_window),
        }
    )


class ResultHistory:
    """A history table made up of the original results and a timeline per corrected result.

    Each batch rewrites only the timelines of the results it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._originals = BucketedTable(spark, f"{path}/originals", FINALS, "result_id")
        self._timelines = BucketedLayers(
            spark,
            f"{path}/timelines",
            TIMELINES,
            _get_latest_timelines,
            key="result_id",
        )

    def initialise(self, results: DataFrame) -> None:
        """Write the original results if the history does not exist yet."""
        self._originals.initialise(results)

    def add(self, corrections: DataFrame) -> None:
        """Merge pending batches in ascending order, placing late corrections by their issue time.

        The original results are looked up once for all pending batches. Intermediate data is
        staged by batch, so that each batch can skip the rows of the others.
        """
        pending = find_pending_batches(corrections, self._timelines)
        if not pending:
            return
        batch_col = col("batch_no")
        with Scratch(corrections.sparkSession) as scratch:
            updates = scratch.save_partitioned(
                corrections.filter(batch_col.isin(pending)), "batch_no"
            )
            ids = updates.select("result_id", "batch_no").distinct()
            staged_ids = scratch.save(ids.sortWithinPartitions("batch_no"))
            matched = self._originals.fetch(staged_ids, per=["batch_no"])
            originals = scratch.save_partitioned(matched, "batch_no")
            for batch_no in pending:
                in_batch = batch_col == batch_no
                versions = (
                    _build_initial_versions(originals.filter(in_batch))
                    .union(
                        self._timelines.fetch(staged_ids.filter(in_batch)).drop(
                            "versions"
                        )
                    )
                    .union(_build_correction_versions(updates.filter(in_batch)))
                )
                self._timelines.merge(batch_no, _timelines(versions))

    def read(self) -> DataFrame:
        """Return one row per version, valid over ``[valid_from, valid_to)``; null is unbounded."""
        corrected = self._timelines.layers().filter(col("version") == 1)
        uncorrected = self._originals.read(without=corrected)
        return _build_initial_versions(uncorrected).union(
            self._timelines.read().drop("versions")
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the results as of a UTC timestamp, ready for counting."""
        as_of_ts = lit(timestamp.isoformat()).cast(TIMESTAMP)
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
        not_ended = col("valid_to").isNull() | (as_of_ts < col("valid_to"))
        return (
            self.read()
            .filter(has_started & not_ended & ~col("withdrawn"))
            .select(FINALS.names)
        )


def result_history(results: DataFrame, corrections: DataFrame, path: str) -> DataFrame:
    """Add corrections to the history at ``path``, seeded from ``results``, and return it."""
    history = ResultHistory(results.sparkSession, path)
    history.initialise(results)
    history.add(corrections)
    return history.read()
