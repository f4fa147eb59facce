"""Data skew tests: no single task may receive all rows of a hot key. All text is synthetic."""

from collections.abc import Iterator

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, work_done
from titlebook.llm.boilerplate import remove_boilerplate
from titlebook.llm.decontamination import find_contamination
from titlebook.llm.jaccard import near_duplicate_groups
from titlebook.session import temporary_settings
from titlebook.storage.workspace import materialize

NUM_ROWS = 60_000
PASSAGE = "which of the four rivers runs through the old town"


@pytest.fixture(autouse=True)
def small_tasks(spark, no_broadcast) -> Iterator[None]:
    """Scale AQE partition sizes and the skew threshold down to fit the test data."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with temporary_settings(spark, overrides):
        yield


def copies(spark, num_sites=1):
    return spark.range(NUM_ROWS, numPartitions=16).select(
        col("id").alias("doc_id"),
        lit(PASSAGE).alias("text"),
        (col("id") % num_sites).cast("string").alias("source"),
    )


def run_and_assert_no_skew(operator, docs_df):
    materialized_df = materialize(docs_df)
    with work_done() as metrics:
        result_df = materialize(operator(materialized_df))
    assert 0 < metrics["busiest"] < NUM_ROWS / 3
    return result_df


@pytest.mark.parametrize("sites", [5, 500], ids=["recounted", "estimated"])
def test_no_skew_when_all_documents_share_a_line(spark, sites):
    # The banner's site count is at the threshold, which forces an exact recount in both cases.
    banners = [(-site, "Accept all cookies", str(site)) for site in range(1, 6)]
    docs_df = copies(spark, sites).union(
        make_df("doc_id long, text string, source string", banners)
    )
    cleaned_df = run_and_assert_no_skew(remove_boilerplate, docs_df)
    assert cleaned_df.filter("n_removed = 1 AND text = ''").count() == NUM_ROWS + len(
        banners
    )


def test_no_skew_when_all_documents_share_a_benchmark_passage(spark):
    benchmark_df = make_df("item_id long, text string", [(1, PASSAGE)])
    contamination_df = run_and_assert_no_skew(
        lambda df: find_contamination(df, benchmark_df), copies(spark)
    )
    assert contamination_df.filter("n_hit = 10").count() == NUM_ROWS


def test_no_skew_when_all_documents_are_duplicates(spark):
    groups_df = run_and_assert_no_skew(near_duplicate_groups, copies(spark))
    assert groups_df.filter("component_id = 0").count() == NUM_ROWS
