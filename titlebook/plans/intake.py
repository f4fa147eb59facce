"""Ingestion checks that accept valid input and quarantine or reject the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from titlebook.schemas import RAW_LINE
from titlebook.sources.text import validate_lines
from titlebook.sources.uploads import explode_block_lines, decode_upload_blocks
from titlebook.storage.folders import Location, publish, require_paths_absent
from titlebook.storage.workspace import Scratch


def quarantine_malformed_lines(
    lines: DataFrame, target: str, schema: StructType = RAW_LINE
) -> DataFrame:
    """Validate each ``line``, write two Parquet partitions in one pass, and return invalid rows.

    Valid rows go to ``target/status=valid``. Invalid rows go to ``target/status=quarantined``,
    with a failure ``reason``.
    """
    status = when(col("reason").isNull(), "valid").otherwise("quarantined")
    validated = validate_lines(lines, schema).select(
        *lines.columns, "reason", status.alias("status")
    )
    publish(
        Location(lines.sparkSession, target),
        validated.write.partitionBy("status").parquet,
    )
    stored = lines.sparkSession.read.schema(validated.schema).parquet(target)
    return stored.filter(col("status") == "quarantined").drop("status")


def validate_files(blocks: DataFrame, schema: StructType = RAW_LINE) -> DataFrame:
    """Return one validation result per decoded upload, accepting it if no line is malformed."""
    bad_line_no = when(col("reason").isNotNull(), col("line_no"))
    return (
        validate_lines(explode_block_lines(blocks), schema)
        .groupBy("file_id")
        .agg(
            count("line_no").alias("lines"),
            count(bad_line_no).alias("malformed"),
            F.min(bad_line_no).alias("first_bad_line"),
        )
        .withColumn("accepted", col("malformed") == 0)
    )


def ingest_valid_files(
    uploads: DataFrame, target: str, report_path: str, schema: StructType = RAW_LINE
) -> DataFrame:
    """Accept or reject each upload as a whole, and return the validation report.

    The report is written to ``report_path``. Only lines from accepted files are written to
    ``target``, as text ready for cleaning. Neither output is published until both are written,
    so a failed job can be retried.
    """
    spark = uploads.sparkSession
    require_paths_absent(spark, target, report_path)
    with Scratch(spark) as scratch:
        blocks = scratch.save(decode_upload_blocks(uploads))
        report = validate_files(blocks, schema)
        read_report = spark.read.schema(report.schema).parquet

        def write_outputs(staging_path: str) -> None:
            report.write.parquet(staging_path)
            rejected = read_report(staging_path).filter(~col("accepted"))
            valid_blocks = blocks.join(rejected, "file_id", "left_anti")
            publish(
                Location(spark, target),
                valid_blocks.select("block").dropna().write.text,
            )

        publish(Location(spark, report_path), write_outputs)
    return read_report(report_path)
