"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, outlives any executor, and gives the optimizer its true size, which
it needs to choose joins in the next step of an iterative job.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from titlebook.storage.folders import Location, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="titlebook-"))
    return Location(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory."""
    return OwnFolder.under(shared_folder(spark), label).path


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to avoid recomputation."""
    return _write_and_reopen(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnFolder.under(shared_folder(spark), "scratch")
        self._saved = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        self._saved += 1
        return _write_and_reopen(rows, f"{self._folder.path}/{self._saved}")

    def save_partitioned(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Save rows partitioned by a column, enabling partition pruning for filters on it."""
        self._saved += 1
        path = f"{self._folder.path}/{self._saved}"
        rows.write.partitionBy(partition_column).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_and_measure(
        self, rows: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Save rows and compute an aggregate metric in the same pass."""
        observation = Observation()
        saved_df = self.save(rows.observe(observation, agg_expr.alias("value")))
        return saved_df, observation.get["value"]
