"""Fuzzy matching of names at edit distance 1, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

_NO_GAP = -1


def _signature(gap_position: Column, text: Column) -> Column:
    """Hash a wildcard position together with the remaining characters of a name."""
    return xxhash64(gap_position, text)


def _explode_positions(names: DataFrame) -> DataFrame:
    """Explode each name into one row per position, from 0 to its length inclusive."""
    return names.withColumn("at", explode(sequence(lit(0), length("text"))))


def find_one_edit_pairs(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return all ``(name, known_name)`` pairs at a Levenshtein distance of one code point.

    Each argument is a single column of distinct names. A known name is indexed by its full text
    and by each variant with one character replaced by a wildcard. A name probes that index with
    every wildcard substitution, wildcard insertion and deletion. Only matching names share a
    signature, so the join scales with the output size. It shuffles hashes only; the names are
    joined back afterwards and verified to guard against hash collisions.
    """
    text, position = col("text"), col("at")
    in_bounds = position < length(text)
    shortened = overlay(text, lit(""), position + 1, 1)
    left, right = (
        df.toDF("text").withColumn("id", xxhash64("text"))
        for df in (names, known_names)
    )

    wildcard_key = _signature(position, shortened)
    index_key = when(in_bounds, wildcard_key).otherwise(_signature(lit(_NO_GAP), text))
    index = _explode_positions(right).select(
        col("id").alias("known_id"), index_key.alias("signature")
    )
    inserted = array(_signature(position, text))
    replaced_or_deleted = array(wildcard_key, _signature(lit(_NO_GAP), shortened))
    probe_keys = when(in_bounds, concat(inserted, replaced_or_deleted)).otherwise(
        inserted
    )
    probes = _explode_positions(left).select(
        "id", explode(probe_keys).alias("signature")
    )

    # Force a sort-merge join: the optimizer underestimates the exploded size and might broadcast.
    matches = (
        probes.join(index.hint("merge"), "signature")
        .select("id", "known_id")
        .distinct()
    )
    return (
        matches.join(left.toDF("name", "id"), "id")
        .join(right.toDF("known_name", "known_id"), "known_id")
        .filter(levenshtein("name", "known_name", threshold=1) == 1)
        .select("name", "known_name")
    )
