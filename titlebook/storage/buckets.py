"""Bucketed tables that are shuffled once on write to support repeated lookups by key."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlebook.operators.sizing import (
    TASK_HASH_TABLE_BYTES,
    fits_broadcast,
    estimate_size_bytes,
)
from titlebook.session import shuffle_partitions
from titlebook.storage.folders import Location, publish
from titlebook.storage.tables import LayeredTable, empty_table

BUCKET_BYTES = 16 << 20
BUCKET_COUNT = "_buckets"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"titlebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedTable:
    """A write-once Parquet table, bucketed and sorted by a unique key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.location = Location(spark, path)
        self._schema = schema
        self._key = key

    def initialise(self, df: DataFrame) -> None:
        """Write the table if it does not exist, using at most one bucket per shuffle partition."""
        spark = self.location.spark
        num_buckets = min(
            estimate_size_bytes(df) // BUCKET_BYTES + 1, shuffle_partitions(spark)
        )

        def write_buckets(path: str) -> None:
            folder = Location(spark, path)
            writer = (
                df.select(self._schema.names).repartition(num_buckets, self._key).write
            )
            with _temporary_table_name(spark) as table_name:
                writer.bucketBy(num_buckets, self._key).sortBy(self._key).saveAsTable(
                    table_name, "parquet", path=folder.qualified()
                )
            (folder / BUCKET_COUNT).write_text(str(num_buckets))

        if not self.location.exists():
            publish(self.location, write_buckets)

    @cached_property
    def _buckets(self) -> int:
        return int((self.location / BUCKET_COUNT).read_text())

    @cached_property
    def _in_buckets(self) -> DataFrame:
        spark = self.location.spark
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self._schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self._buckets} BUCKETS "
                "LOCATION {folder}",
                folder=self.location.qualified(),
            )
            return spark.table(table_name)

    def _join(self, keys: DataFrame, how: str) -> DataFrame:
        """Join by shuffling only ``keys``, unless the per-bucket hash tables would be too large."""
        if estimate_size_bytes(keys) > self._buckets * TASK_HASH_TABLE_BYTES:
            return self.read().join(keys, self._key, how)
        return self._in_buckets.join(keys.hint("shuffle_hash"), self._key, how)

    def read(self, without: DataFrame | None = None) -> DataFrame:
        """Read the table, excluding rows whose key is in ``without``.

        Each key is expected to appear at most a few times in ``without``.
        """
        df = self.location.spark.read.schema(self._schema).parquet(self.location.path)
        if without is None:
            return df
        excluded_keys_df = without.select(self._key)
        if fits_broadcast(excluded_keys_df):
            return df.join(excluded_keys_df, self._key, "anti")
        return self._join(excluded_keys_df, "anti")

    def fetch(self, keys_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Look up the rows matching ``keys_df``, which must have one row per key.

        The ``per`` columns group ``keys_df`` into separate lookups that share a single scan. A row
        is then returned once for each group that contains its key, along with the ``per`` columns.
        """
        return self._join(keys_df.select(self._key, *per), "inner" if per else "semi")


class BucketedLayers(LayeredTable):
    """A layered table that stores each part as a :class:`BucketedTable`."""

    def __init__(self, *args, key: str, **kwargs):
        super().__init__(*args, **kwargs)
        self._key = key

    def _part(self, folder: Location) -> BucketedTable:
        return BucketedTable(folder.spark, folder.path, self.schema, self._key)

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up the keys in every part and union the matching rows without merging them."""
        part_dfs = [
            self._part(self.location / part).fetch(keys_df)
            for part in self.manifest().parts
        ]
        return reduce(
            DataFrame.unionByName,
            part_dfs,
            empty_table(self.location.spark, self.schema),
        )

    def _write_parts(self, content: DataFrame, folder: Location) -> list[str]:
        self._part(folder).initialise(content.to(self.schema))
        return [""]
