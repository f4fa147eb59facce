"""Apply corrections to results as upserts and deletes.

A correction either contains a full replacement row or withdraws the result. For each result, the
correction with the latest ``issued_at`` applies, with ties broken by the highest ``correction_id``.
Out-of-order and duplicate deliveries therefore do not affect the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, stack, struct, when

CHANGE = "change"


def _correction_order() -> Column:
    return struct("issued_at", "correction_id")


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each result.

    Withdrawals are kept as tombstones so that they supersede older corrections that arrive late.
    """
    value_cols = [name for name in corrections.columns if name != "result_id"]
    latest = max_by(struct(*value_cols), _correction_order()).alias("winner")
    return corrections.groupBy("result_id").agg(latest).select("result_id", "winner.*")


def apply_corrections(results: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Upsert or delete results using the output of :func:`winning_corrections`."""
    unchanged = results.join(latest_corrections, "result_id", "left_anti").select(
        results.columns
    )
    return unchanged.union(
        latest_corrections.filter(~col("withdrawn")).select(results.columns)
    )


def compute_deltas(
    results: DataFrame, prior_corrections: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the signed row deltas from applying ``corrections`` on top of ``prior_corrections``.

    For each result, the previous version has ``change`` -1 and the current version +1. The two
    cancel out unless a new correction takes precedence, so only the results referenced by the new
    corrections need to be passed in.
    """
    # Treat each original row as a correction with a null timestamp, so any real one supersedes it.
    originals = results.withColumn("withdrawn", lit(False))
    history = originals.unionByName(prior_corrections, allowMissingColumns=True)
    versions = history.withColumn("_known", lit(True)).unionByName(
        corrections, allowMissingColumns=True
    )
    row = struct(*originals.columns)
    before_and_after = stack(lit(2), "before", lit(-1), "after", lit(1))
    return (
        versions.groupBy("result_id")
        .agg(
            max_by(row, when(col("_known"), _correction_order())).alias("before"),
            max_by(row, _correction_order()).alias("after"),
        )
        .select(before_and_after.alias("row", CHANGE))
        .filter(~col("row.withdrawn"))
        .select("row.*", CHANGE)
        .drop("withdrawn")
    )
