"""Jobs that apply corrections incrementally to stored results and counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, zeroifnull

from titlebook.operators.corrections import (
    CHANGE,
    apply_corrections,
    compute_deltas,
    winning_corrections,
)
from titlebook.operators.counts import COUNT_KEYS, net_counts, partial_titles
from titlebook.operators.results import filter_not_null
from titlebook.plans.loading import find_pending_batches
from titlebook.rules import Rules
from titlebook.schemas import FINALS, RESULT_CORRECTIONS, TITLE_COUNTS
from titlebook.storage.buckets import BucketedLayers, BucketedTable
from titlebook.storage.folders import Location, VersionedOutput
from titlebook.storage.tables import Batch, LayeredTable, Manifest
from titlebook.storage.workspace import Scratch

UNCORRECTED = "uncorrected"


def _open_changes(spark: SparkSession, path: str) -> BucketedLayers:
    """Open the change table, which holds the effective correction for each corrected result."""
    return BucketedLayers(
        spark,
        f"{path}/changes",
        RESULT_CORRECTIONS,
        winning_corrections,
        key="result_id",
    )


class ResultsTable:
    """A merge-on-read results table that supports updates, inserts and deletes.

    The table has two parts: ``base``, the latest full snapshot, and ``changes``, which holds
    every updated, inserted or deleted row. A merge only appends to the changes, so its cost is
    independent of the table size. Reads join the two until :meth:`compact` brings the base up
    to date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._bases = VersionedOutput(spark, f"{path}/base", keep=2)
        self._changes = _open_changes(spark, path)

    def _publish_base(self, results: DataFrame, manifest: Manifest) -> None:
        def write_snapshot(path: str) -> None:
            results.to(FINALS).write.parquet(path)
            Manifest(manifest.runs).write(Location(results.sparkSession, path))

        self._bases.publish(write_snapshot, overwrite=True)

    def initialise(self, results: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist yet."""
        if self._bases.current() is None:
            self._publish_base(results, Manifest())

    def merge(self, corrections: DataFrame) -> None:
        """Merge each pending batch of corrections, in ascending order."""
        for batch_no in find_pending_batches(corrections, self._changes):
            self._changes.merge(
                batch_no, corrections.filter(col("batch_no") == batch_no)
            )

    def compact(self) -> None:
        """Rewrite the base snapshot. Changes are kept to supersede older, late-arriving ones."""
        self._publish_base(self.read(), self._changes.manifest())

    def read(self) -> DataFrame:
        base = self._bases.current()
        if base is None:
            raise FileNotFoundError(
                f"no results are stored in {self._bases.location.path}"
            )
        results = base.spark.read.schema(FINALS).parquet(base.path)
        compacted_ranges = Manifest.read(base).runs
        if compacted_ranges == self._changes.manifest().runs:
            return results
        changes = self._changes.read()
        for first, last in compacted_ranges:
            changes = changes.filter(~col("batch_no").between(first, last))
        return apply_corrections(results, changes)


class CorrectedCounts:
    """Stored title counts, maintained incrementally by applying deltas from corrections.

    The three result columns needed for counting are stored once, bucketed and sorted by id, as
    are previous corrections. Each batch is shuffled to match those buckets, and reads only the
    range between its minimum and maximum id.
    """

    def __init__(self, results: DataFrame, rules: Rules, path: str):
        spark = results.sparkSession
        self._results = results.select("result_id", rules.period, rules.entity)
        self._originals = BucketedTable(
            spark, f"{path}/originals", self._results.schema, "result_id"
        )
        self._rules = rules
        self._counts = LayeredTable(spark, f"{path}/counts", TITLE_COUNTS, net_counts)
        self._changes = _open_changes(spark, path)

    def _count(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        return partial_titles(
            filter_not_null(df, self._rules.entity), self._rules, weight
        )

    def initialise(self) -> None:
        """Write the uncorrected results and their counts if they are not stored yet."""
        self._originals.initialise(self._results)
        if not self._counts.has(UNCORRECTED):
            self._counts.merge(UNCORRECTED, self._count(self._originals.read()))

    def merge(self, batch: Batch, corrections: DataFrame) -> None:
        """Decrement counts for the rows a batch supersedes and increment them for its new rows."""
        counts_log = self._counts.manifest()
        changes_log = self._changes.manifest()
        if counts_log.last not in (UNCORRECTED, batch, changes_log.last):
            raise RuntimeError(
                f"batch {counts_log.last} was left unfinished; offer it again"
            )
        if batch in changes_log:
            return
        with Scratch(corrections.sparkSession) as scratch:
            latest, id_range = scratch.save_and_measure(
                winning_corrections(corrections),
                array(F.min("result_id"), F.max("result_id")),
            )
            if batch not in counts_log:
                results, prior_changes = (
                    table.fetch(latest).filter(col("result_id").between(*id_range))
                    for table in (self._originals, self._changes)
                )
                deltas = compute_deltas(results, prior_changes, latest)
                self._counts.merge(batch, self._count(deltas, weight=CHANGE))
            # Commit the changes last, because the deltas depend on their state before this batch.
            self._changes.merge(batch, latest)

    def read(self) -> DataFrame:
        return self._counts.read()


def apply_result_corrections(
    results: DataFrame, corrections: DataFrame, path: str
) -> DataFrame:
    """Merge corrections into the table at ``path``, seeded from ``results``, and return it."""
    table = ResultsTable(results.sparkSession, path)
    table.initialise(results)
    table.merge(corrections)
    return table.read()


def diff_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose title counts differ between two tables. Missing keys count as 0."""
    combined = before.withColumnRenamed("titles", "titles_before").unionByName(
        after.withColumnRenamed("titles", "titles_after"), allowMissingColumns=True
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("titles_before", "titles_after")
    ]
    return (
        combined.groupBy(*COUNT_KEYS)
        .agg(*totals)
        .withColumn("delta", col("titles_after") - col("titles_before"))
        .filter(col("delta") != 0)
    )


def adjust_counts_for_corrections(
    results: DataFrame, corrections: DataFrame, rules: Rules, path: str, batch: Batch
) -> DataFrame:
    """Apply corrections to the stored counts of ``results``, and return the counts that changed.

    ``batch`` identifies this set of corrections, so replaying it is a no-op.
    """
    counts = CorrectedCounts(results, rules, path)
    counts.initialise()
    before = counts.read()
    counts.merge(batch, corrections)
    return diff_counts(before, counts.read())
