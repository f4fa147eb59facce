"""Parquet tables with exactly-once batch writes.

Every table type commits by publishing a complete directory, so a failed job never exposes a
partial batch. Each table assumes a single writer.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from titlebook.storage.folders import (
    VERSION_PREFIX,
    VersionFolders,
    Location,
    OwnFolder,
    attempt_in,
    publish,
)
from titlebook.storage.workspace import cached

MANIFEST = "_manifest.json"
# Prefix for incremental versions, so they are not mistaken for full snapshots.
INCREMENT_PREFIX = "increment-"
# Number of parts in one tier that are compacted into a single part in the next tier.
PARTS_PER_TIER = 8

Batch = int | str


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    columns = [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(0).select(*columns).filter(lit(False))


@dataclass(frozen=True)
class Manifest:
    """Metadata listing a table's committed batches and data directories.

    Numeric batch IDs are stored in ``runs`` as inclusive ranges. Streaming batch IDs are
    consecutive, so a stream effectively stores only its high-water mark.
    """

    runs: list[list[int]] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    last: Batch | None = None
    parts: list[str] = field(default_factory=list)

    @classmethod
    def read(cls, folder: Location | None) -> "Manifest":
        return cls(**json.loads((folder / MANIFEST).read_text())) if folder else cls()

    def write(self, folder: Location) -> None:
        (folder / MANIFEST).write_text(json.dumps(asdict(self)))

    def __contains__(self, batch: Batch) -> bool:
        if isinstance(batch, str):
            return batch in self.names
        return any(start <= batch <= end for start, end in self.runs)

    def batch_count(self) -> int:
        return len(self.names) + sum(end - start + 1 for start, end in self.runs)

    def including(self, batch: Batch) -> "Manifest":
        if isinstance(batch, str):
            return replace(self, names=[*self.names, batch], last=batch)
        ranges: list[list[int]] = []
        for start, end in sorted([*self.runs, [batch, batch]]):
            is_contiguous = ranges and ranges[-1][1] + 1 == start
            ranges.append([ranges.pop()[0] if is_contiguous else start, end])
        return replace(self, runs=ranges, last=batch)


class BatchTable:
    """An append-only table with one partition directory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        batch_column: str,
        partition_by: Sequence[str] = (),
    ):
        self.location = Location(spark, path)
        self.schema = schema
        self._batch_column = batch_column
        self._partition_by = partition_by

    def has(self, batch: int) -> bool:
        return (self.location / f"{self._batch_column}={batch}").exists()

    def append(self, df: DataFrame) -> None:
        """Append any number of complete batches in one pass, skipping those already committed."""
        writer = df.to(self.schema).write.partitionBy(
            self._batch_column, *self._partition_by
        )
        with attempt_in(self.location) as staging_dir:
            writer.parquet(staging_dir.path)
            for name in staging_dir.children():
                target = self.location / name
                if name.startswith(f"{self._batch_column}=") and not target.exists():
                    (staging_dir / name).move_to(target)

    def read(self) -> DataFrame:
        spark = self.location.spark
        if not self.location.exists():
            return empty_table(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .parquet(self.location.path)
            .select(self.schema.names)
        )


class SnapshotTable:
    """A table with one row per key that is fully rewritten on each merge.

    ``combine`` takes the union of existing and incoming rows and returns one row per key.
    Each merge publishes a version together with its :class:`Manifest`, keeping the data and the
    committed batch IDs consistent. The last ``keep`` snapshots are retained for in-flight
    readers. Versions written by earlier runs are superseded but not deleted.
    """

    _prefix = VERSION_PREFIX

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        keep: int = 3,
    ):
        self.location = Location(spark, path)
        self.schema = schema
        self._combine = combine
        self._editions = VersionFolders(self.location, self._prefix)
        self._recent: deque[set[str]] = deque(maxlen=keep)
        self._own_editions: dict[str, OwnFolder] = {}

    def current(self) -> Location | None:
        """Return the directory of the latest version, if any."""
        return self._editions.latest()

    def manifest(self) -> Manifest:
        return Manifest.read(self.current())

    def has(self, batch: Batch) -> bool:
        return batch in self.manifest()

    def read(self) -> DataFrame:
        return self._rows_of(self.manifest().parts)

    def merge(self, batch: Batch, df: DataFrame) -> bool:
        """Merge a batch unless it is already committed. Return whether the table changed."""
        old_manifest = self.manifest()
        if batch in old_manifest:
            return False
        new_manifest = old_manifest.including(batch)
        version = self._editions.next()
        stale_parts = self._parts_to_rewrite(new_manifest, df)
        unchanged_parts = [
            part for part in old_manifest.parts if part not in stale_parts
        ]
        merged_df = self._combine(
            self._rows_of(stale_parts).select(df.columns).unionByName(df)
        )

        def write_version(path: str) -> None:
            folder = Location(self.location.spark, path)
            new_parts = [
                f"{version.name}/{part}"
                for part in self._write_parts(merged_df, folder)
            ]
            replace(new_manifest, parts=unchanged_parts + new_parts).write(folder)

        self._own_editions[version.name] = publish(version, write_version)
        self._recent.append(
            {version.name, *(part.partition("/")[0] for part in unchanged_parts)}
        )
        for name in self._own_editions.keys() - set().union(*self._recent):
            self._own_editions.pop(name).remove()
        return True

    def _rows_of(self, parts: list[str]) -> DataFrame:
        if not parts:
            return empty_table(self.location.spark, self.schema)
        return self._read_parts([(self.location / part).path for part in parts])

    def _parts_to_rewrite(self, manifest: Manifest, df: DataFrame) -> list[str]:
        return manifest.parts

    def _read_parts(self, paths: list[str]) -> DataFrame:
        return self.location.spark.read.schema(self.schema).parquet(*paths)

    def _write_parts(self, content: DataFrame, folder: Location) -> list[str]:
        """Write rows to a version directory and return the new part paths relative to it."""
        content.to(self.schema).write.parquet(folder.path)
        return [""]


class PartitionedTable(SnapshotTable):
    """A table partitioned by a non-null date or numeric key column.

    A merge rewrites only the partitions present in the incoming batch.
    """

    _prefix = INCREMENT_PREFIX

    def __init__(self, *args, partition_by: str, **kwargs):
        super().__init__(*args, **kwargs)
        self._part = col(partition_by).cast("string").alias("part")

    def merge(self, batch: Batch, df: DataFrame) -> bool:
        with cached(self._combine(df)) as aggregated_df:
            return super().merge(batch, aggregated_df)

    def _parts_to_rewrite(self, manifest: Manifest, df: DataFrame) -> list[str]:
        affected_partitions = {
            row.part for row in df.select(self._part).distinct().collect()
        }
        return [
            part
            for part in manifest.parts
            if part.partition("=")[2] in affected_partitions
        ]

    def _write_parts(self, content: DataFrame, folder: Location) -> list[str]:
        output_df = content.to(self.schema).select("*", self._part)
        output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            folder.path
        )
        return [name for name in folder.children() if name.startswith("part=")]


class LayeredTable(SnapshotTable):
    """A merge-on-read table that writes each batch as a new part.

    With tiered compaction, after n batches there are O(log n) parts and each row has been
    rewritten O(log n) times. ``combine`` must return the same result regardless of how the rows
    are split across parts.
    """

    _prefix = INCREMENT_PREFIX

    def layers(self) -> DataFrame:
        """Return the rows of all parts without applying ``combine``."""
        return super().read()

    def read(self) -> DataFrame:
        return self._combine(self.layers()).select(self.schema.names)

    def _parts_to_rewrite(self, manifest: Manifest, df: DataFrame) -> list[str]:
        count, num_to_compact = manifest.batch_count(), 0
        while count % PARTS_PER_TIER == 0:
            count = count // PARTS_PER_TIER
            num_to_compact = num_to_compact + PARTS_PER_TIER - 1
        return manifest.parts[len(manifest.parts) - num_to_compact :]
