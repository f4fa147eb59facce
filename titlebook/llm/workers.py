"""Helpers for shipping this package to Python workers and processing text batches on them."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from titlebook.llm.arrays import run_offsets
from titlebook.llm.frames import text_bytes, with_struct_fields
from titlebook.storage.folders import Location
from titlebook.storage.workspace import new_scratch_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-workers.zip"
# Keep slices small: intermediate arrays are about 20 times the size of the input text.
SLICE_BYTES = 2 << 20


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    if any(path.endswith(ARCHIVE_NAME) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, new_scratch_path(spark, "code")) / ARCHIVE_NAME
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.uri())


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // SLICE_BYTES)):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, batch_slice["text"].to_pylist()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition sorted by an integer column, without materializing them."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_offsets(batch[column].to_numpy()))
    )
    return groupby(runs, key=lambda run: run[column][0].as_py())


def with_text_metrics(
    documents: DataFrame,
    text_column: str,
    metrics_fn: Callable[[list[bytes]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using ``metrics_fn``, which returns one tuple per input text.

    Only the text column is sent to Python, as UTF-8 with nulls as empty. No shuffle is needed.
    """
    ship_package(documents.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.array(
            [row for _, slice_texts in slices for row in metrics_fn(slice_texts)],
            arrow_type,
        )

    # Mark the UDF nondeterministic so that a filter on a new column does not evaluate it twice.
    return with_struct_fields(
        documents, compute_metrics.asNondeterministic()(text_bytes(text_column))
    )
