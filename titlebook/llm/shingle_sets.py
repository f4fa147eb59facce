"""Build a shingle set for each distinct text, using one global ordering from rare to common.

Shuffling one row per shingle would move many times the corpus size. Instead, texts are
hash-partitioned into blocks. Each block sends its shingle counts, as arrays of compact keys, to
reducers that each aggregate one key range, and gets back the frequencies of shingles that occur in
more than one text. A shingle present in every text therefore costs only one entry per block.

Beyond a few hundred gigabytes, the block-to-range messages would be tiny and the fan-in per range
too high. Counts are then routed through relays, each of which pre-aggregates a subset of ranges
for a subset of blocks. The totals are the same either way.

Compact keys can collide. A collision overestimates the frequency of the shingles involved, which
makes pruning slightly less effective but does not affect results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    left,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from titlebook.llm.arrays import (
    to_binary_array,
    offsets_from_lengths,
    from_binary_array,
    run_offsets,
    segment_sums,
    spans,
    tally,
)
from titlebook.llm.words import WHITESPACE_SPLIT_TABLE, Words
from titlebook.llm.workers import ship_package

# Target bytes of input text per block (shingling task) and per key range (aggregation task).
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
MAX_DIRECT_RANGES = 1 << 14
# Shingling is fastest when its working arrays fit in the CPU cache.
CACHED_TEXT_BYTES = 512 << 10

# A shingle's rank is a long: its log2 frequency bucket, followed by this many bits of its hash.
HASH_BITS = 57
LOW_32_BITS_MASK = 0xFFFFFFFF
# Each frequency bucket is split into 2 ** FRAGMENT_BITS fragments.
FRAGMENT_BITS = 1
PARITY_BITS_PER_SHINGLE = 4

MESSAGE_SCHEMA = "sender long, receiver long, keys binary, values binary"
SHINGLE_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "first_id": pa.int64(),
        "size": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "n_shared": pa.int64(),
        "typicality": pa.float64(),
        "cuts": pa.list_(pa.int32()),
        "parity": pa.list_(pa.int64()),
    }
)


def text_digest(text: Column) -> Column:
    """Return a 128-bit content hash of the text (truncated SHA-256)."""
    return unhex(left(sha2(text, 256), lit(32)))


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def shingle(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
    tokenized = Words(texts, WHITESPACE_SPLIT_TABLE)
    counts = np.maximum(tokenized.counts - words + 1, 0)
    short_idx = np.flatnonzero((counts == 0) & (tokenized.counts > 0))
    hashes = np.insert(
        tokenized.grams(words)[1],
        offsets_from_lengths(counts)[short_idx],
        tokenized.whole(short_idx),
    )
    counts[short_idx] = 1
    offsets = offsets_from_lengths(counts)
    _sort_segments(hashes, offsets)
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_offsets(hashes)] = is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first)
    return hashes[distinct_idx[:-1]], np.searchsorted(distinct_idx, offsets)


def _shingle_block(block: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`shingle` to all texts in a block, in cache-sized batches."""
    texts = block["text"].to_pylist()
    batch_offsets = run_offsets(
        offsets_from_lengths(list(map(len, texts)))[1:] // CACHED_TEXT_BYTES
    )
    hashes, offsets = zip(
        *[shingle(texts[start:end], words) for start, end in pairwise(batch_offsets)]
    )
    return np.concatenate(hashes), offsets_from_lengths(
        np.concatenate(list(map(np.diff, offsets)))
    )


def _fragment_offsets(ranks: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the start offset of each fragment within each set's ranks."""
    starts = np.union1d(run_offsets(ranks >> HASH_BITS - FRAGMENT_BITS), offsets)[:-1]
    list_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(list_offsets))
    return pa.ListArray.from_arrays(list_offsets, relative_starts.astype(np.int32))


def _parity_bitmaps(
    ranks: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> pa.ListArray:
    """Build a bitmap per set, a power-of-two number of longs in which each rank toggles one bit."""
    lengths = np.diff(offsets)
    log2_longs = np.ceil(np.log2(np.maximum(sizes * PARITY_BITS_PER_SHINGLE / 64, 1)))
    n_longs = np.where(lengths > 0, 1 << log2_longs.astype(np.int64), 0)
    list_offsets = offsets_from_lengths(n_longs)
    long_idx = np.repeat(list_offsets[:-1], lengths) + (
        ranks >> 6 & np.repeat(n_longs - 1, lengths)
    )
    bitmaps = np.zeros(list_offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, long_idx, 1 << (ranks & 63))
    return pa.ListArray.from_arrays(list_offsets, bitmaps)


def _compact_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Pack each hash's range ID into the high 32 bits and its key within that range into the low 32."""
    return ((hashes >> 32) * n_ranges >> 32 << 32) | (hashes & LOW_32_BITS_MASK)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by digest so that a heavily duplicated text does not skew its block."""
    for batch in batches:
        sort_idx = pc.sort_indices(
            batch, [("digest", "ascending"), ("doc_id", "ascending")]
        )
        digest_codes = (
            batch["digest"].take(sort_idx).dictionary_encode().indices.to_numpy()
        )
        yield batch.take(sort_idx.take(run_offsets(digest_codes)[:-1]))


@dataclass(frozen=True)
class _MessageRouter:
    """Encodes and decodes messages between senders and receivers of ``2 ** range_bits`` ranges each.

    A request holds the sender's local count for each key. The response holds the frequency bucket,
    ``floor(log2(document frequency))``, of each key that occurs in more than one text.
    """

    range_bits: int = 0

    @property
    def _key_type(self) -> type:
        """Serialized key dtype. With one range per receiver, the receiver ID implies the high 32 bits."""
        return np.uint64 if self.range_bits else np.uint32

    def keys(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets = from_binary_array(messages["keys"].to_pylist(), self._key_type)
        high_bits = (
            messages["receiver"].to_numpy().astype(np.uint64) << 32 + self.range_bits
        )
        return np.repeat(high_bits, np.diff(offsets)) | keys, offsets

    def ask(
        self, sender: pa.Scalar, sorted_keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        receivers = sorted_keys >> 32 + self.range_bits
        offsets = run_offsets(receivers)
        return pa.table(
            {
                "sender": pa.repeat(sender, len(offsets) - 1),
                "receiver": receivers[offsets[:-1]].view(np.int64),
                "keys": to_binary_array(sorted_keys.astype(self._key_type), offsets),
                "values": to_binary_array(
                    counts.clip(max=LOW_32_BITS_MASK).astype(np.uint32), offsets
                ),
            }
        )

    def answer(self, asked: pa.Table, freq_buckets: np.ndarray) -> pa.Table:
        keys, offsets = from_binary_array(asked["keys"].to_pylist(), self._key_type)
        shared_idx = np.flatnonzero(freq_buckets)
        response_offsets = np.searchsorted(shared_idx, offsets)
        return pa.table(
            {
                "sender": asked["sender"],
                "receiver": asked["receiver"],
                "keys": to_binary_array(keys[shared_idx], response_offsets),
                "values": to_binary_array(freq_buckets[shared_idx], response_offsets),
            }
        )

    def octaves(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        freq_buckets, _ = from_binary_array(responses["values"].to_pylist(), np.uint8)
        match_idx = pc.index_in(keys, value_set=pa.array(self.keys(responses)[0]))
        return pa.array(freq_buckets).take(match_idx).fill_null(0).to_numpy()


def _counts(asked: pa.Table) -> np.ndarray:
    return from_binary_array(asked["values"].to_pylist(), np.uint32)[0].astype(np.int64)


def _aggregate_range_counts(asked: pa.Table) -> pa.Table:
    keys = _MessageRouter().keys(asked)[0]
    counts = _counts(asked)
    # Sorting keys packed with their indices is several times faster than an argsort.
    packed_keys = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    # Most keys come from a single sender, so their local count is already the total.
    matches_prev = np.zeros(len(keys) + 1, bool)
    matches_prev[1:-1] = (packed_keys[1:] ^ packed_keys[:-1]) <= LOW_32_BITS_MASK
    packed_keys = packed_keys[matches_prev[1:] | matches_prev[:-1]]
    sort_idx = (packed_keys & LOW_32_BITS_MASK).view(np.int64)
    group_offsets = run_offsets(packed_keys >> 32)
    totals = segment_sums(counts[sort_idx], group_offsets)
    freq_buckets = np.log2(counts).astype(np.uint8)
    freq_buckets[sort_idx] = np.repeat(
        np.log2(totals).astype(np.uint8), np.diff(group_offsets)
    )
    return _MessageRouter().answer(asked, freq_buckets)


def _exchange_counts(
    requests_df: DataFrame, router: _MessageRouter, n_ranges: int
) -> DataFrame:
    if not router.range_bits:
        return requests_df.groupBy("receiver").applyInArrow(
            _aggregate_range_counts, MESSAGE_SCHEMA
        )

    def merge_requests(asked: pa.Table) -> pa.Table:
        keys, inverse_idx = np.unique(router.keys(asked)[0], return_inverse=True)
        return _MessageRouter().ask(
            asked["relay"][0], keys, np.bincount(inverse_idx, _counts(asked))
        )

    def route_responses(asked: pa.Table, responses: pa.Table) -> pa.Table:
        return router.answer(
            asked, _MessageRouter().octaves(router.keys(asked)[0], responses)
        )

    # Each relay serves as many senders as there are receivers, so it holds about one block's keys.
    n_receivers = (n_ranges >> router.range_bits) + 1
    relay_id = col("sender") - col("sender") % n_receivers + col("receiver")
    relay_groups = requests_df.withColumn("relay", relay_id).groupBy("relay")
    responses_df = _exchange_counts(
        relay_groups.applyInArrow(merge_requests, MESSAGE_SCHEMA),
        _MessageRouter(),
        n_ranges,
    )
    return relay_groups.cogroup(responses_df.groupBy("sender")).applyInArrow(
        route_responses, MESSAGE_SCHEMA
    )


def build_ranked_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Build one ranked shingle set per distinct ``digest`` from ``(doc_id, digest, text)`` rows.

    Each row has a unique ``node`` ID, the minimum ``doc_id`` as ``first_id``, and the set ``size``.
    ``shared`` holds the ascending ranks of shingles that also occur in other texts. It is empty if
    they make up less than ``percent`` of the set, since no other text can then reach that similarity.

    ``n_shared`` is the number of these ranks, ``cuts`` their fragment offsets and ``parity`` their
    parity bitmap. ``typicality`` is the sum of their frequency buckets divided by the set size.
    """
    ship_package(texts.sparkSession)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks, n_ranges = (
        math.ceil(total_bytes / target_bytes)
        for target_bytes in (BLOCK_BYTES, RANGE_BYTES)
    )
    router = _MessageRouter(
        n_ranges.bit_length() // 2 if n_ranges > MAX_DIRECT_RANGES else 0
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        hashes, _ = _shingle_block(block, words)
        return router.ask(block["block"][0], *tally(_compact_keys(hashes, n_ranges)))

    def rank_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        hashes, offsets = _shingle_block(block, words)
        freq_buckets = router.octaves(_compact_keys(hashes, n_ranges), responses)
        shared_idx = np.flatnonzero(freq_buckets)
        shared_offsets = np.searchsorted(shared_idx, offsets)
        sizes = np.diff(offsets)
        n_shared = np.diff(shared_offsets)
        n_shared[100 * n_shared < percent * sizes] = 0
        selected_idx = shared_idx[spans(shared_offsets[:-1], n_shared)]
        rank_offsets = offsets_from_lengths(n_shared)
        ranks = freq_buckets[selected_idx].astype(np.uint64) << HASH_BITS | hashes[
            selected_idx
        ] >> (64 - HASH_BITS)
        ranks = ranks.view(np.int64)
        _sort_segments(ranks, rank_offsets)
        columns = {
            "digest": block["digest"],
            "node": block["block"][0].as_py() + n_blocks * np.arange(len(block)),
            "first_id": block["first_id"],
            "size": sizes,
            "shared": pa.ListArray.from_arrays(rank_offsets, ranks),
            "n_shared": n_shared,
            "typicality": segment_sums(ranks >> HASH_BITS, rank_offsets)
            / np.maximum(sizes, 1),
            "cuts": _fragment_offsets(ranks, rank_offsets),
            "parity": _parity_bitmaps(ranks, rank_offsets, sizes),
        }
        return pa.table(columns, SHINGLE_SET_SCHEMA)

    # Both consumers of this DataFrame reuse the same shuffle output.
    distinct_df = (
        texts.mapInArrow(_deduplicate_batches, texts.schema)
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "digest")
        .agg(F.min("doc_id").alias("first_id"), first("text").alias("text"))
    )
    requests_df = distinct_df.groupBy("block").applyInArrow(
        count_shingles, MESSAGE_SCHEMA
    )
    return (
        distinct_df.groupBy("block")
        .cogroup(_exchange_counts(requests_df, router, n_ranges).groupBy("sender"))
        .applyInArrow(rank_shingles, from_arrow_schema(SHINGLE_SET_SCHEMA))
    )
