"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of short word shingles. A document that contains the window
contains all of its shingles, so the prefix filter needs only the one that is rarest in the corpus
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).
Documents are joined on these prefixes only. The offset of the prefix within its window gives the
candidate start position, and candidates without room for the full window are dropped. The rest are
verified word by word, so hash collisions cannot cause false positives.

The benchmark table can be any size. Only a size-bounded Bloom filter is sent to every task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
)

from titlebook.llm.arrays import tally
from titlebook.llm.frames import (
    left_join_as_struct,
    row_key,
    text_bytes,
    with_struct_fields,
)
from titlebook.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from titlebook.llm.workers import with_text_metrics, ship_package, iter_text_slices
from titlebook.storage.workspace import Scratch, materialize

SHINGLE_WORDS = 3
FILTER_BITS_PER_SHINGLE = 256
MAX_FILTER_BITS = 1 << 28
# Each shingle sets three bits in one 64-bit filter cell, read from its hash at these bit offsets.
FILTER_HASH_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class ShingleFilter:
    """A blocked Bloom filter over shingles of the given lengths, measured in words."""

    cells: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        count, lengths = shingles.agg(
            F.count("*"), collect_set("shingle_words")
        ).first()
        num_bits = min(FILTER_BITS_PER_SHINGLE << count.bit_length(), MAX_FILTER_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))"
            for shift in FILTER_HASH_SHIFTS
        )
        cell_masks = (
            shingles.groupBy(col("shingle").bitwiseAND(num_bits // 64 - 1))
            .agg(bit_or(expr(mask_sql)))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[cell_masks.column(0).to_numpy()] = cell_masks.column(1).to_numpy()
        return cls(cells.view(np.uint64), sorted(lengths))

    def matches(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and hashes of shingles that pass the filter, per shingle length."""
        for length in self.lengths:
            positions, hashes = words.grams(length)
            cells = self.cells.take((hashes & (len(self.cells) - 1)).view(np.int64))
            hits = np.flatnonzero(cells)
            for shift in FILTER_HASH_SHIFTS:
                hits = hits[cells[hits] >> (hashes[hits] >> shift & 63) & 1 == 1]
            yield positions[hits], hashes[hits].view(np.int64)


def _window_shingles(items: DataFrame, window: int) -> DataFrame:
    """Return one row per ``shingle`` of each item window, with its offset in ``place``."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            for item, text in zip(batch["item"], texts):
                words = Words([text], PUNCTUATION_SPLIT_TABLE)
                if length := min(window, int(words.counts[0])):
                    yield _build_window_batch(item, words, length)

    schema = (
        "item string, words binary, length int, shingle_words int, shingles array<long>"
    )
    windows = items.mapInArrow(generate_windows, schema)
    return windows.select("*", posexplode("shingles").alias("place", "shingle")).drop(
        "shingles"
    )


def _build_window_batch(item: pa.Scalar, words: Words, length: int) -> pa.RecordBatch:
    shingle_words = min(length, SHINGLE_WORDS)
    hashes = words.grams(shingle_words)[1].view(np.int64)
    starts = range(words.counts[0] - length + 1)
    return pa.record_batch(
        {
            "item": pa.repeat(item, len(starts)),
            "words": [
                b" ".join(words.spelled(start, start + length)) for start in starts
            ],
            "length": np.full(len(starts), length, np.int32),
            "shingle_words": np.full(len(starts), shingle_words, np.int32),
            "shingles": [
                hashes[start : start + length - shingle_words + 1] for start in starts
            ],
        }
    )


def _corpus_frequencies(texts: DataFrame, shingle_filter: ShingleFilter) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch_texts in iter_text_slices(batches):
            for _, hashes in shingle_filter.matches(
                Words(batch_texts, PUNCTUATION_SPLIT_TABLE)
            ):
                yield pa.record_batch(list(tally(hashes)), ["shingle", "frequency"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefixes(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select the rarest shingle of each distinct window, dropping any absent from the corpus."""
    sort_key = struct(zeroifnull("frequency").alias("frequency"), "shingle", "place")
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("words", "length", "shingle_words")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.frequency > 0")
        .select("words", "length", "shingle_words", "rarest.shingle", "rarest.place")
    )


def _build_probes(
    texts: DataFrame, prefix_filter: ShingleFilter, window: int
) -> DataFrame:
    """Return each candidate prefix occurrence with enough context to verify a full window."""
    lookback = max(window - SHINGLE_WORDS, 0)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            words = Words(batch_texts, PUNCTUATION_SPLIT_TABLE)
            for positions, hashes in prefix_filter.matches(words):
                row_indices = words.owners(positions)
                starts = np.maximum(positions - lookback, words.bounds[row_indices])
                ends = np.minimum(positions + window, words.bounds[row_indices + 1])
                context = [
                    b" ".join(words.spelled(*span)) for span in zip(starts, ends)
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_indices),
                        "shingle": hashes,
                        "position": positions - words.bounds[row_indices],
                        "before": positions - starts,
                        "after": ends - positions,
                        "context": pa.array(context, pa.binary()),
                    }
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        generate_probes,
        f"key {key_type}, shingle long, position long, before long, after long, context binary",
    )


def _match_windows(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the row key and word span of every exact match of each distinct window."""
    candidate_words = expr(
        "slice(split(string(context), ' '), int(before - place + 1), length)"
    )
    return (
        probes.join(prefixes, "shingle")
        .filter("place <= before AND length - place <= after")
        .filter(candidate_words == split(col("words").cast("string"), " "))
        .selectExpr(
            "key",
            "words",
            "position - place AS start",
            "position - place + length AS end",
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent word spans and return them in ascending order."""
    covered = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    starts = array_except(
        spans["start"], transform(covered, lambda position: position + 1)
    )
    ends = array_except(spans["end"], covered)
    return arrays_zip(sort_array(starts).alias("start"), sort_array(ends).alias("end"))


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int, doc_id: str, text: str
) -> DataFrame:
    """Return the matched ``spans`` and benchmark ``items`` for each contaminated row ``key``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    ship_package(documents.sparkSession)
    texts = documents.select(
        row_key(doc_id, text).alias("key"), text_bytes(text).alias("text")
    )
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), text_bytes("text").alias("text")
    )
    with Scratch(documents.sparkSession) as scratch:
        shingles = scratch.save(_window_shingles(items, window))
        frequencies = scratch.save(
            _corpus_frequencies(texts, ShingleFilter.of(shingles))
        )
        prefixes = scratch.save(_select_prefixes(shingles, frequencies))
        matches = _match_windows(
            _build_probes(texts, ShingleFilter.of(prefixes), window), prefixes
        )
        matches_by_key = (
            matches.join(
                shingles.filter("place = 0").select("words", "item").distinct(), "words"
            )
            .groupBy("key")
            .agg(
                collect_set(struct("start", "end")).alias("spans"),
                sort_array(collect_set("item")).alias("items"),
            )
        )
        return materialize(
            matches_by_key.withColumn("spans", _merge_spans(col("spans")))
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each row with its overlap with a benchmark table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds the columns
    ``n_words``; ``spans``, the word ranges covered by matching windows (``start`` inclusive,
    ``end`` exclusive); ``n_hit``, their total length; and ``items``, the sorted matching item ids.

    Null text in either table has zero words, and long texts are not truncated. An item with a null
    id produces hits but is not listed, and duplicate items are listed once. Rows with null or
    duplicate ids are each checked based on their own text. Other columns pass through unless they
    share a name with an output column, which replaces them. Either table may be empty.
    """
    matches = _find_contaminated_spans(documents, benchmark, window, doc_id, text)
    with_word_counts = with_text_metrics(
        documents,
        text,
        lambda texts: zip(Words(texts, PUNCTUATION_SPLIT_TABLE).counts.tolist()),
        "n_words long",
    )
    joined, match_col = left_join_as_struct(
        with_word_counts, row_key(doc_id, text), matches
    )
    spans, items = (
        coalesce(col(match_col)[name], array()) for name in ("spans", "items")
    )
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    annotations = struct(
        n_hit.alias("n_hit"), spans.alias("spans"), items.alias("items")
    )
    return with_struct_fields(joined, annotations).drop(match_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination` and return the rest unchanged."""
    matches = _find_contaminated_spans(documents, benchmark, window, doc_id, text)
    joined, match_col = left_join_as_struct(
        documents, row_key(doc_id, text), matches.select("key")
    )
    return joined.filter(col(match_col).isNull()).drop(match_col)
