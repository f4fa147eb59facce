"""Remove boilerplate lines that appear on many sites, such as banners, menus and legal notices.

A line repeated a million times on a single site may be real content, so lines are scored by their
distinct site count. HyperLogLog sketches estimate that count in fixed space and support partial
aggregation, so even a very common line costs only one sketch per task. Exact counts are computed
only for lines whose estimate is close to the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from titlebook.llm.frames import left_join_as_struct, row_key, with_struct_fields
from titlebook.session import temporary_settings
from titlebook.storage.workspace import Scratch, materialize

WHITESPACE = " \t\n\x0b\x0c\r"
# The relative standard error of a sketch is HLL_ERROR / sqrt(number of registers).
HLL_ERROR = 1.04
HLL_MARGIN_STD_ERRORS = 6
# Unless forced, Spark does not split a skewed join key when an aggregation on that key follows.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def _split(text: str) -> Column:
    return split(text, "\n")


def _lines(documents: DataFrame, text: str, *extra_cols: Column) -> DataFrame:
    """Return the ``number`` and 128-bit ``line_hash`` of each trimmed, non-blank line."""
    # Select the extra columns before exploding so they are evaluated per document, not per line.
    texts = documents.select(*extra_cols, _split(text).alias("lines"))
    lines = texts.select("*", posexplode_outer("lines").alias("number", "line"))
    trimmed = btrim("line", lit(WHITESPACE))
    return (
        lines.filter(col("line").rlike(f"[^{WHITESPACE}]"))
        .withColumn("line_hash", coalesce(unhex(md5(trimmed)), lit(b"")))
        .drop("lines", "line")
    )


def find_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = 5,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``(line_hash, sites, exact, first_id)`` for lines on at least ``min_sites`` sites.

    If the estimate is within six standard errors of the threshold, ``sites`` is an exact count
    and ``exact`` is true.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = max(
        1, min_sites * HLL_MARGIN_STD_ERRORS * HLL_ERROR / math.sqrt(2**sketch_bits)
    )
    lines = _lines(
        documents, text, col(doc_id).alias("id"), col(site).cast("string").alias("site")
    )
    # Hash the sites first because HLL sketches ignore empty strings.
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    estimates = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg(site_hash, sketch_bits)).alias("sites"),
        F.min("id").alias("first_id"),
    )
    spark = documents.sparkSession
    with temporary_settings(spark, SKEW_JOIN_CONF), Scratch(spark) as scratch:
        candidates = scratch.save(estimates.filter(col("sites") >= min_sites - margin))
        is_borderline = col("sites") <= min_sites + margin
        exact_counts = (
            lines.join(candidates.filter(is_borderline), "line_hash")
            .groupBy("line_hash", "first_id")
            .agg(count_distinct("site").alias("sites"))
            .filter(col("sites") >= min_sites)
        )
        return materialize(
            exact_counts.select(
                "line_hash", "sites", lit(True).alias("exact"), "first_id"
            ).union(
                candidates.filter(~is_borderline).select(
                    "line_hash", "sites", lit(False), "first_id"
                )
            )
        )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    keep_first: bool = False,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from every document.

    Lines are split on LF and compared after trimming ASCII whitespace. Blank lines are preserved.
    With ``keep_first``, a line is kept in the document with the smallest id that contains it, so
    one copy of a widely syndicated article is retained.

    Returns every row with its cleaned text, its original line count ``n_lines`` and ``n_removed``.
    Null text stays null and has zero lines; a text with all lines removed becomes empty. Null
    sites do not count toward the threshold, but their texts are still cleaned. Rows with null or
    duplicate ids are each cleaned based on their own text. Other columns pass through unless they
    share a name with an output column, which replaces them. Empty input produces empty output.
    """
    boilerplate = find_boilerplate_lines(
        documents,
        min_sites,
        doc_id=doc_id,
        text=text,
        site=site,
        sketch_bits=sketch_bits,
    )
    key = row_key(doc_id, text)
    lines_to_remove = _lines(documents, text, key.alias("key")).join(
        boilerplate, "line_hash"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            ~col("key.id").eqNullSafe(col("first_id"))
        )
    removals = lines_to_remove.groupBy("key").agg(
        collect_set("number").alias("numbers")
    )

    joined, removal_col = left_join_as_struct(documents, key, removals)
    removed_indices = col(removal_col)["numbers"]

    def remove_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    # Bind the lines to a lambda argument so the split runs once per document, not once per line.
    cleaned_text = transform(array(_split(text)), remove_lines)[0]
    return with_struct_fields(
        joined,
        struct(
            when(removed_indices.isNull(), col(text))
            .otherwise(cleaned_text)
            .alias(text),
            zeroifnull(array_size(_split(text))).cast("long").alias("n_lines"),
            zeroifnull(array_size(removed_indices)).cast("long").alias("n_removed"),
        ),
    ).drop(removal_col)
