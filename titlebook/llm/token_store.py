"""Store token IDs in ORC files sorted by document ID.

A store is a directory of shards, each a single file covering a ``doc_id`` range, plus an index of
each shard's starting token offset. ORC's integer run-length encoding bit-packs the token IDs.
Readers split files by stripe, and skip stripes and row groups using the min/max statistics and
Bloom filter on ``doc_id``.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, from_json, get, lit

from titlebook.llm.frames import text_bytes
from titlebook.llm.tokens import TOKEN_ID, Vocabulary, encode
from titlebook.llm.workers import ship_package, iter_text_slices
from titlebook.storage.folders import Location, publish

SHARD_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
INDEX_FILE = "_index.json"
BLOOM_FALSE_POSITIVES = 0.01


def _write_index(spark: SparkSession, store_dir: str) -> None:
    """Write each shard's token offset. Scans only two small columns and collects one sum per shard."""
    shards_df = spark.read.schema(SHARD_SCHEMA).orc(store_dir)
    shard_sizes = dict(shards_df.groupBy("shard").sum("n_tokens").collect())
    ordered_sizes = (
        shard_sizes.get(shard_id, 0)
        for shard_id in range(max(shard_sizes, default=-1) + 1)
    )
    shard_offsets = list(accumulate(ordered_sizes, initial=0))
    (Location(spark, store_dir) / INDEX_FILE).write_text(json.dumps(shard_offsets))


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token IDs sorted by ``id_col``.

    ``path`` must not exist and is published only once the write completes. Null or empty text is
    stored as just ``end_id``. Every row is treated as a document: null IDs sort first, and duplicate
    IDs are ordered by text. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch, texts in iter_text_slices(batches):
            token_ids, offsets = encode(vocabulary, texts, end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(texts), shard_id, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, token_ids.view("<i4")),
                }
            )
            tokens_written += len(token_ids)

    # Sort before tokenizing, since the texts are smaller than their token IDs.
    shards_df = (
        documents.select(
            col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text")
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_shard, SHARD_SCHEMA)
    )
    options = {
        # Format 0.12 uses integer run-length encoding v2 (RLEv2).
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": BLOOM_FALSE_POSITIVES,
        "compression": "zstd",
    }

    def write_store(store_dir: str) -> None:
        shards_df.write.options(**options).orc(store_dir)
        _write_index(spark, store_dir)

    publish(Location(spark, path), write_store)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to the ORC file metadata.
    """
    ship_package(spark)
    shard_offsets = from_json(
        lit((Location(spark, path) / INDEX_FILE).read_text()), "array<long>"
    )
    global_offset = get(shard_offsets, col("shard")) + col("shard_start")
    shards_df = spark.read.schema(SHARD_SCHEMA).orc(path)
    return shards_df.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")


def ids_checksum(ids_col: str) -> Column:
    """Return the CRC-32 of each row's token IDs, encoded as little-endian uint32."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        token_ids = id_lists.values.to_numpy().view(TOKEN_ID)
        row_spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(token_ids[start:end]) for start, end in row_spans], pa.int64()
        )

    return checksum(ids_col)
