"""Read uploaded text files stored as ``(file_id, file_name, content)`` rows."""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, split, zeroifnull

BLOCK_CHARACTERS = 1 << 20


def decode_upload_blocks(
    uploads_df: DataFrame, block_size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Decode uploads into ``(file_id, first_line, block)`` rows of complete, LF-joined lines.

    Uploads are UTF-8, gzipped if their name ends in ``.gz``, and their lines end at LF, CRLF or CR.
    The unreadable remainder of a corrupt archive becomes a null block. Each file also emits a
    marker row with only ``file_id`` set, so that empty files still appear in the output.

    This runs in Python because Spark has no built-in function to decompress a value. It reads block
    by block, avoiding both whole-file decompression and per-line processing. The helpers are nested
    so that they are serialized with the job and run on executors without this package installed.
    """

    def iter_blocks(
        file_name: str, content: pa.Buffer
    ) -> Iterator[tuple[int | None, str | None]]:
        raw_stream = pa.BufferReader(content)
        stream = (
            gzip.GzipFile(fileobj=raw_stream)
            if file_name.endswith(".gz")
            else raw_stream
        )
        reader = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace")
        line_no = 1
        try:
            while block := reader.read(block_size) + reader.readline():
                yield line_no, block.removesuffix("\n")
                line_no += block.count("\n")
        except (gzip.BadGzipFile, EOFError, zlib.error):
            yield line_no, None
        yield None, None

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file_id": pa.int64(), "first_line": pa.int64(), "block": pa.string()}
        )
        buffer, buffered_chars = [], 0
        for batch in batches:
            for file_id, file_name, content in zip(*batch.columns):
                for first_line, block in iter_blocks(
                    file_name.as_py(), content.as_buffer()
                ):
                    buffer.append(
                        dict(zip(schema.names, (file_id.as_py(), first_line, block)))
                    )
                    buffered_chars += len(block or "") + 1
                    if buffered_chars >= block_size:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return uploads_df.select("file_id", "file_name", "content").mapInArrow(
        decode_batches, "file_id bigint, first_line bigint, block string"
    )


def explode_block_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`decode_upload_blocks` into ``(file_id, line_no, line)`` rows.

    Line numbers start at 1, and each null block produces one null line. Blocks are repartitioned
    before they are split, so a very large file is distributed across many tasks.
    """
    lines = posexplode_outer(split("block", "\n")).alias("offset", "line")
    line_no = col("first_line") + zeroifnull("offset")
    return (
        blocks_df.repartition("file_id", "first_line")
        .select("file_id", "first_line", lines)
        .select("file_id", line_no.alias("line_no"), "line")
    )
