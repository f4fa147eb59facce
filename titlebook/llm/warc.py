"""Read and write web pages as WARC 1.1 archives, with byte-identical output on every run.

An archive is a folder of ``.warc.gz`` files, with one gzip member per record, and a manifest.
Reading the files in name order yields the pages in id order.

Each task writes to a temporary file and renames it on completion. Retries are idempotent: they
produce the same names and bytes. The manifest lists the files of successful tasks, the folder is
renamed into place last, and readers rely only on the manifest. Executors access the folder through
PyArrow, so it may be on any shared file system that PyArrow supports.
"""

import hashlib
import json
import math
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from titlebook.llm.frames import text_bytes
from titlebook.llm.workers import ship_package, iter_sorted_groups, iter_text_slices
from titlebook.storage.folders import Location, publish
from titlebook.storage.workspace import Scratch

MANIFEST = "manifest"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation allowed in a URI without percent-encoding.
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
GZIP_FORMAT = 16 + zlib.MAX_WBITS
HEADER_BYTES = 512
MAX_SHARDS = 20_000
SAMPLES_PER_SHARD = 32
READ_BYTES = 16 << 10
RECORDS_PER_BATCH = 128


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _target_uri(page: dict) -> str:
    return quote(page["url"], URI_PUNCTUATION) or "about:blank"


def _record_id(page: dict, digest: str, duplicate_index: int = 0) -> str:
    name = f"{page['page_id']} {page['url'].hex()} {digest} {duplicate_index}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_record(
    page: dict, duplicate_index: int, original: dict | None, date: str
) -> bytes:
    """Build a response record, or a revisit record for ``original``, with deterministic headers."""
    payload = page["text"]
    digest = _digest(page["text"])
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _iter_records(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[bytes]:
    """Yield records for sorted pages. A marker row directly before a page names its original."""
    rows = (row for batch, _ in iter_text_slices(batches) for row in batch.to_pylist())
    for _, group in groupby(
        rows, key=lambda row: (row["page_id"], row["url"], row["digest"])
    ):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            is_original = (
                original and not duplicate_index and original.items() <= row.items()
            )
            yield _build_record(
                row, duplicate_index, None if is_original else original, date
            )
            duplicate_index += 1


def _write_shard(
    folder: str, shard: int, members: Iterator[bytes], file_bytes: int
) -> Iterator[dict]:
    """Write a shard, rolling over at ``file_bytes``, and yield a manifest entry for each file."""
    fs, root = FileSystem.from_uri(folder)
    for file_index, first_member in enumerate(members):
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = posixpath.join(root, f".{name}.{uuid.uuid4().hex}.open")
        checksum = hashlib.sha256()
        record_count = 0
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                checksum.update(member)
                record_count, size = record_count + 1, size + len(member)
                if size >= file_bytes:
                    break
        fs.move(temp_path, posixpath.join(root, name))
        yield {
            "file": name,
            "records": record_count,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }


def _shard_bounds(
    page_index: DataFrame, total_bytes: int, shard_bytes: int
) -> list[int]:
    """Return page id boundaries that split the pages into ranges of roughly equal byte size.

    Spark's range partitioning samples differently on each run. This sample is hash-based, so it is
    deterministic, and is weighted by page size.
    """
    bytes_per_sample = math.ceil(
        max(shard_bytes, total_bytes / MAX_SHARDS) / SAMPLES_PER_SHARD
    )
    is_sampled = (
        pmod(xxhash64("page_id", "digest"), lit(bytes_per_sample))
        < col("size") + HEADER_BYTES
    )
    sample = (
        page_index.where(is_sampled).select("page_id").dropna().distinct().toArrow()
    )
    return sorted(sample["page_id"].to_pylist())[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def _assign_shard(page_id: Column, bounds: list[int]) -> Column:
    """Return the shard index, the number of bounds at or below the id, using binary search."""
    bounds_array = from_json(lit(json.dumps(bounds)), "array<long>")
    strides = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def advance(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return when(get(bounds_array, candidate - 1) <= page_id, candidate).otherwise(
            position
        )

    return aggregate(lit(strides), lit(0), advance)


def _find_revisit_originals(
    page_index: DataFrame, min_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return a marker row with the ``original`` of each page whose payload is duplicated."""
    precedence = struct(isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = (
        page_index.where(col("size") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.min(precedence).dropFields("unnamed").alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    return page_index.join(scratch.save(originals), "digest").select(
        "page_id", "url", "digest", lit(b"").alias("text"), "original"
    )


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    shard_bytes: int = 16 << 20,
) -> None:
    """Write one WARC record per row to a new folder, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    the response and the rest are revisits. Each task writes an id range of about ``shard_bytes``,
    or more to stay near ``MAX_SHARDS``, and starts a new file once ``file_bytes`` are written.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``. Every row gets its own record: null ids sort first but have the lowest
    priority as originals, and exactly one of any tied rows is the response. Other columns are
    ignored. Empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    contents = pages.select(
        col(page_id).cast("long").alias("page_id"),
        text_bytes(url).alias("url"),
        unhex(sha2(text_bytes(html), 256)).alias("digest"),
        text_bytes(html).alias("text"),
    )

    def write_archive(folder: str) -> None:
        location = Location(spark, folder)
        location.make_folder()
        folder_uri = location.uri()

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, group in iter_sorted_groups(batches, "shard"):
                members = (
                    zlib.compress(record, wbits=GZIP_FORMAT)
                    for record in _iter_records(group, date)
                )
                entries = list(_write_shard(folder_uri, shard, members, file_bytes))
                yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)

        with Scratch(spark) as scratch:
            page_index, total_bytes = scratch.save_and_measure(
                contents.withColumn("size", octet_length("text").cast("long")).drop(
                    "text"
                ),
                zeroifnull(F.sum(col("size") + HEADER_BYTES)),
            )
            bounds = _shard_bounds(page_index, total_bytes, shard_bytes)
            # Union and sort the markers with the pages to avoid shuffling payloads for a join.
            markers = _find_revisit_originals(page_index, min_revisit_bytes, scratch)
            (
                contents.unionByName(markers, allowMissingColumns=True)
                .withColumn("shard", _assign_shard(col("page_id"), bounds))
                .repartitionById(len(bounds) + 1, "shard")
                .sortWithinPartitions(
                    "shard", "page_id", "url", "digest", isnull("original")
                )
                .mapInArrow(write_shards, from_arrow_schema(MANIFEST_SCHEMA))
                .write.json(f"{folder}/{MANIFEST}")
            )

    publish(Location(spark, path), write_archive)


def _read_members(folder: str, entry: dict) -> Iterator[bytes]:
    """Yield a file's decompressed records, then verify its checksum against the manifest."""
    fs, root = FileSystem.from_uri(folder)
    checksum = hashlib.sha256()
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    parts = []
    with fs.open_input_stream(
        posixpath.join(root, entry["file"]), None, 1 << 20
    ) as stream:
        while chunk := stream.read(READ_BYTES):
            checksum.update(chunk)
            while chunk:
                parts.append(decompressor.decompress(chunk))
                chunk = decompressor.unused_data
                if decompressor.eof:
                    yield b"".join(parts)
                    decompressor, parts = zlib.decompressobj(GZIP_FORMAT), []
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match the manifest")


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    block = body[: int(fields["Content-Length"])]
    if _digest(block) != fields["WARC-Block-Digest"]:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    http_headers, payload = _split_headers(block)
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records, streaming one file per task. A corrupt file fails the job.

    A revisit record has the size and digest of the full payload, but a null ``payload``.
    """
    ship_package(spark)
    folder_uri = Location(spark, path).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            records = map(_parse_record, _read_members(folder_uri, entry))
            while rows := list(islice(records, RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    manifest = spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{path}/{MANIFEST}"
    )
    num_partitions = max(manifest.count(), 1)
    return manifest.repartitionByRange(num_partitions, "file").mapInArrow(
        read_files, from_arrow_schema(RECORD_SCHEMA)
    )
