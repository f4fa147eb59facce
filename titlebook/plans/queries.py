"""Queries that run batch jobs on the tables in a data directory and write to shared storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from titlebook.plans import (
    cleaning,
    corrections,
    counting,
    history,
    intake,
    mending,
    orders,
)
from titlebook.rules import EAST, WEST, Rules
from titlebook.sources.tables import Tables
from titlebook.storage.workspace import new_scratch_path

# Nations with a key of 20 or higher have been renamed and are not on any roster.
FIRST_RENAMED_NATION = 20
NATION_ALIASES = {
    "NATION_20": "NATION_0",
    "NATION_21": "NATION_0",
    "NATION_22": "NATION_23",
    "NATION_23": "NATION_2",
    "NATION_24": "NATION_4",
}


def export_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed results and export them as text."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    return cleaning.export_cleaned_lines(
        tables["finals"],
        tables.rules(),
        f"{output_dir}/cleaned",
        f"{output_dir}/quarantine",
    )


def route_records_by_conference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed results and route each record to the east, west or untagged output."""
    tables = Tables(spark, data_dir)
    return cleaning.route_records(
        tables["finals"], tables.rules(), new_scratch_path(spark, "routed")
    )


def retag_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the archive with the current dictionaries and return the changed records."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "retagged")
    return cleaning.retag_archive(
        tables["tagged_lines"], tables.rules(), output_path, on_error="drop"
    )


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the input count files into one set of numbered outputs."""
    files = Tables(spark, data_dir)["count_files"]
    output_dir = new_scratch_path(spark, "merged")
    return counting.merge_count_files(
        files, f"{output_dir}/numbered", f"{output_dir}/quarantine"
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed raw lines with their rejection reasons."""
    lines = Tables(spark, data_dir)["result_lines"]
    quarantined = intake.quarantine_malformed_lines(
        lines, new_scratch_path(spark, "intake")
    )
    return quarantined.select("line_id", "feed_id", "line", "reason")


def strict_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept the uploads without a malformed line and reject the others whole."""
    uploads = Tables(spark, data_dir)["result_files"]
    output_dir = new_scratch_path(spark, "gate")
    return intake.ingest_valid_files(
        uploads, f"{output_dir}/accepted", f"{output_dir}/report"
    )


def apply_result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed results and merge in their corrections, batch by batch."""
    tables = Tables(spark, data_dir)
    return corrections.apply_result_corrections(
        tables["finals"],
        tables["result_corrections"],
        new_scratch_path(spark, "results"),
    )


def adjust_counts_for_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title counts, apply the corrections as deltas and report the changes."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "corrected")
    return corrections.adjust_counts_for_corrections(
        tables["finals"],
        tables["result_corrections"],
        tables.rules(),
        output_path,
        batch="all",
    )


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each result with its validity interval (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    return history.result_history(
        tables["finals"],
        tables["result_corrections"],
        new_scratch_path(spark, "history"),
    )


def mend_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flattened dictionary that resolves alias chains and misspellings in one lookup."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "mended")
    return mending.repair_dictionary(
        tables["finals"], tables.rules(), tables["conference_members"], output_path
    )


def _build_nation_rosters(nations: DataFrame) -> DataFrame:
    """Assign regions 0 and 1 to the east roster, and regions 2 and 3 plus NATION_1 to the west."""
    region = col("n_regionkey")
    name = col("n_name")
    east = (lit(EAST), lit(0), region.isin(0, 1))
    west = (lit(WEST), lit(1), region.isin(2, 3) | (name == "NATION_1"))
    return (
        nations.filter(col("n_nationkey") < FIRST_RENAMED_NATION)
        .select(
            name.alias("team"),
            stack(lit(2), *east, *west).alias("conference", "priority", "listed"),
        )
        .filter("listed")
    )


def count_orders_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, tag, count and route the orders per nation, with a cutoff at the start of 1997."""
    tables = Tables(spark, data_dir)
    nations = tables["nation"]
    rules = Rules(
        aliases=NATION_ALIASES,
        rosters=_build_nation_rosters(nations),
        cutoff=date(1997, 1, 1),
        entity="entity",
        other_names=(),
        period="o_orderdate",
        tag="tag",
        measure="records",
    )
    return orders.count_orders_by_rules(
        tables["orders"], tables["customer"], nations, rules
    )
