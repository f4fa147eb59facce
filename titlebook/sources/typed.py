"""Read files with a known schema, either filtered by a cutoff or partitioned by route."""

import codecs
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json, when
from pyspark.sql.types import StructType

from titlebook.operators.cleanse import filter_since
from titlebook.rules import BUCKETS, FIRST_CONFERENCE_SEASON, Routes
from titlebook.sources.text import (
    OnError,
    check_on_error,
    enforce_valid_rows,
    scan_results,
)
from titlebook.storage.folders import Location

FileFormat = Literal["parquet", "csv", "lines"]

# Quoted CSV that preserves arbitrary text: nothing is trimmed and quotes are escaped by doubling.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FIELD = rb'(?:(?:"[^"]*+")++[^,\n"]*+|(?!")[^,\n]*+)'
_CSV_RECORD = re.compile(rb"%s(?:,%s)*+\n" % (_CSV_FIELD, _CSV_FIELD))
SNIFFED_BYTES = (4 << 10, 16 << 20)
SNIFFING_THREADS = 16
_UNPARSED = "_unparsed_record"

# Spark reads a quoted empty string as null unless nullValue is set to something else. This sentinel
# consists of Unicode noncharacters. An unquoted empty field is still read as null.
_NULL_SENTINEL = "\ufdd0\ufdd1\ufdd2"


def _detect_line_separator(spark: SparkSession, uri: str) -> str:
    """Detect a CSV file's line separator from its first record, defaulting to LF."""
    for size in SNIFFED_BYTES:
        sample = (
            Location(spark, unquote(uri)).read_start(size).removeprefix(codecs.BOM_UTF8)
        )
        if record := _CSV_RECORD.match(sample):
            return "\r\n" if record[0].endswith(b"\r\n") else "\n"
    return "\n"


def _read_by_line_separator(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> DataFrame:
    """Read each file with its detected line separator.

    Spark's parser accepts only one separator, and its auto-detection also rewrites line endings
    inside quoted values.
    """
    files = reader.csv(path).inputFiles()
    with ThreadPoolExecutor(SNIFFING_THREADS) as pool:
        separators = pool.map(partial(_detect_line_separator, spark), files)
    crlf_files = [
        file for file, separator in zip(files, separators) if separator == "\r\n"
    ]
    if len(crlf_files) in (0, len(files)):
        return reader.csv(path, lineSep="\r\n" if crlf_files else "\n")
    # The metadata column uses a single slash for URIs without a host.
    is_crlf = col("_metadata.file_path").isin(
        [uri.replace(":///", ":/") for uri in crlf_files]
    )
    crlf_df, lf_df = (
        reader.csv(path, lineSep=separator) for separator in ("\r\n", "\n")
    )
    return crlf_df.filter(is_crlf).union(lf_df.filter(~is_crlf))


def _scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    on_error: OnError,
    options: dict[str, str],
) -> DataFrame:
    options = {
        "multiLine": "true",
        "nullValue": _NULL_SENTINEL,
        **CSV_DIALECT,
        **options,
    }
    options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNPARSED}
    reader = spark.read.schema(
        StructType(list(schema)).add(_UNPARSED, "string")
    ).options(**options)
    detect_separator = (
        str(options["multiLine"]).lower() == "true" and "lineSep" not in options
    )
    df = (
        _read_by_line_separator(spark, reader, path)
        if detect_separator
        else reader.csv(path)
    )
    # Spark validates only the fields that a query uses, so reference all of them in the error.
    corrupt_record = when(col(_UNPARSED).isNotNull(), to_json(struct(*df.columns)))
    message = concat(lit("malformed record: "), corrupt_record)
    return enforce_valid_rows(df, corrupt_record.isNull(), message, on_error).drop(
        _UNPARSED
    )


def scan_since(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType,
    column: str = "season",
    cutoff: int | date = FIRST_CONFERENCE_SEASON,
    on_error: OnError = "fail",
    **csv_options: str,
) -> DataFrame:
    """Read the rows in a folder where ``column`` is at least ``cutoff``.

    With predicate pushdown, Parquet prunes row groups and partitions, and CSV stops converting a
    row once it fails the filter. The ``lines`` format is validated and then filtered in one pass.

    CSV values may contain line breaks, so each file is read by one task. If none do, pass
    ``multiLine="false"`` to let Spark split large files. Each file may use either LF or CRLF;
    passing ``lineSep`` skips per-file detection. All fields of a record are validated, regardless
    of which columns are selected downstream.
    """
    check_on_error(on_error)
    if file_format == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif file_format == "csv":
        df = _scan_csv(spark, path, schema, on_error, csv_options)
    elif file_format == "lines":
        df = scan_results(spark, path, schema, on_error)
    else:
        raise ValueError(f"unknown file format {file_format!r}")
    return filter_since(df, column, cutoff)


def scan_routed(
    spark: SparkSession, path: str, schema: StructType, routes: Routes = BUCKETS
) -> DataFrame:
    """Read a Parquet folder partitioned by route, including the route column."""
    schema_with_route = StructType(list(schema)).add(routes.column, routes.data_type)
    return spark.read.schema(schema_with_route).parquet(path)
