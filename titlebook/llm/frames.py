"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from titlebook.session import temporary_settings
from titlebook.storage.workspace import Scratch

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def lean_scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch workspace that deletes shuffle files as soon as each table is written."""
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF), Scratch(spark) as scratch:
        yield scratch


def text_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("binary"), lit(b""))


def row_key(doc_id: str, text: str) -> Column:
    """Build a composite join key from the document id and a hash of the text.

    The hash distinguishes rows with null or duplicate ids; the id avoids skew from duplicate texts.
    """
    return struct(col(doc_id).alias("id"), xxhash64(text_bytes(text)).alias("content"))


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = _temp_column_name()
    temp_df = df.withColumn(temp_col, struct_col)
    return (
        temp_df.drop(*temp_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def left_join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` on its unique ``key`` column, as a struct to avoid name collisions.

    Returns the joined DataFrame and the name of the struct column that holds the matching row.
    """
    key_col = _temp_column_name()
    struct_col = _temp_column_name()
    nested_df = lookup_df.select(
        col("key").alias(key_col), struct("*").alias(struct_col)
    )
    return (
        df.withColumn(key_col, key).join(nested_df, key_col, "left").drop(key_col),
        struct_col,
    )


def filter_and_deduplicate(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep one row per matching ``key`` in ``keys_df``, shuffling ``df`` only once."""
    key_col = _temp_column_name()
    keys = keys_df.select(col("key").alias(key_col))
    return (
        df.withColumn(key_col, key)
        .join(keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct, untruncated rows with at most ``max_bytes`` of ``text``.

    Rows are selected by content hash, so the sample does not depend on partitioning.
    """
    row_hash = xxhash64(*df.columns)
    sizes = df.select(row_hash.alias("lot"), octet_length("text")).distinct()
    hash_literals, remaining_bytes = [], max_bytes
    for hash_value, size in sizes.orderBy("lot").take(max_rows):
        if size <= remaining_bytes:
            hash_literals.append(f"{hash_value}L")
            remaining_bytes -= size
    # Parsing one SQL expression is much faster than making a JVM call for each literal.
    predicate = f"lot IN ({','.join(hash_literals)})" if hash_literals else "false"
    return (
        df.withColumn("lot", row_hash)
        .filter(predicate)
        .dropDuplicates(["lot"])
        .drop("lot")
    )
