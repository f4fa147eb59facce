"""Pack documents into full training sequences with balanced compute cost.

With per-document attention masking, a piece of n tokens costs ``linear * n + quadratic * n ** 2``.
Sequences of equal length can therefore differ in cost, and the slowest one delays its whole batch.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from titlebook.llm.arrays import to_binary_array, offsets_from_lengths, spans
from titlebook.llm.frames import text_bytes
from titlebook.llm.tokens import TOKEN_ID, Vocabulary, encode
from titlebook.llm.workers import ship_package, iter_sorted_groups, iter_text_slices

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)
# A sequence id stores the index within its pool in this many low bits, and the pool id above them.
SEQUENCE_BITS = 32


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for a piece, in units of the dense-layer cost of one token."""

    linear: float = 1.0
    # Per layer of width d, dense matmuls take 24 d^2 FLOPs per token and attention 4 d per pair.
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, num_tokens):
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Placement(NamedTuple):
    """Maps a document's token range ``[start, start + length)`` to ``offset`` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_by_cost(
    lengths: list[int], capacity: int, cost: AttentionCost
) -> list[Placement]:
    """Assign each document, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences for the total token count. A document that does not fit in
    any sequence is split: it fills the one with the most free space and the remainder is requeued.
    """
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapify(pending)
    # Lengths are non-increasing, so a sequence eligible for one document is eligible for the next.
    eligible_heap: list[tuple[float, int, int]] = []
    free_space_heap = [
        (-capacity, 0.0, i) for i in range(math.ceil(sum(lengths) / capacity))
    ]
    placements = []
    while pending:
        neg_length, doc_index, start = heappop(pending)
        remaining = -neg_length
        while free_space_heap and (
            -free_space_heap[0][0] >= remaining or not eligible_heap
        ):
            neg_free_space, seq_cost, seq_index = heappop(free_space_heap)
            heappush(eligible_heap, (seq_cost, seq_index, -neg_free_space))
        seq_cost, seq_index, free_space = heappop(eligible_heap)
        piece_len = min(remaining, free_space)
        placements.append(
            Placement(seq_index, capacity - free_space, doc_index, start, piece_len)
        )
        if piece_len < free_space:
            heappush(
                free_space_heap,
                (piece_len - free_space, seq_cost + cost(piece_len), seq_index),
            )
        if piece_len < remaining:
            heappush(pending, (piece_len - remaining, doc_index, start + piece_len))
    return placements


def _encode_pool_chunks(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    max_tokens: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield a pool's document ids, token ids and lengths, chunking pools inflated by duplicates."""
    chunk, num_tokens = [], 0
    for batch, texts in iter_text_slices(batches):
        if num_tokens > max_tokens:
            yield chunk
            chunk, num_tokens = [], 0
        token_ids, offsets = encode(vocabulary, texts, end_id)
        chunk.append((batch["doc_id"], token_ids, np.diff(offsets)))
        num_tokens += len(token_ids)
    yield chunk


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack every token into exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, its ``cost``, and its
    token ``ids`` as little-endian unsigned 32-bit integers. Pieces in a sequence are contiguous.

    Documents are hash-partitioned into pools of about ``pool_bytes``, and each pool is packed by
    :func:`pack_by_cost` with less than one sequence of padding. The result does not depend on how
    the input is partitioned. Sequence ids are unique but not consecutive.

    Null or empty text is encoded as just ``end_id``. Every row is packed as a document, even if its
    id is null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    ship_package(documents.sparkSession)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_sorted_groups(batches, "pool"):
            base_sequence_id = pool_id << SEQUENCE_BITS
            for chunk in _encode_pool_chunks(
                pool_batches, vocabulary, end_id, max_tokens=2 * pool_bytes
            ):
                doc_ids, token_ids, doc_lengths = zip(*chunk)
                token_ids = np.concatenate(token_ids)
                doc_lengths = np.concatenate(doc_lengths)
                placements = sorted(pack_by_cost(doc_lengths.tolist(), capacity, cost))
                seq_index, offset, doc_index, start, length = np.array(placements).T
                packed_ids = token_ids[
                    spans(offsets_from_lengths(doc_lengths)[doc_index] + start, length)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": pa.concat_arrays(doc_ids).take(doc_index),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_index],
                        "sequence_id": base_sequence_id + seq_index,
                        "offset": offset,
                        "cost": cost(length.astype(float)),
                        "ids": to_binary_array(
                            packed_ids, offsets_from_lengths(length)
                        ),
                    }
                )
                base_sequence_id += placements[-1].sequence + 1

    texts = documents.select(
        col(doc_id).cast("long").alias("doc_id"), text_bytes(text).alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    pool_id = pmod(xxhash64("doc_id", "text"), lit(math.ceil(total_bytes / pool_bytes)))
    return (
        texts.withColumn("pool", pool_id)
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_pools, PIECE_SCHEMA)
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, piece ``lengths``, ``cost`` and ``ids``.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("filled"),
        F.sum("cost").alias("cost"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("filled") == 1, col("filled")).otherwise(capacity)
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("lengths"),
        "cost",
        rpad(token_ids, (padded_length * TOKEN_ID.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )
