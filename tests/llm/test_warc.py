"""Tests for reading and writing WARC archives. The pages and URLs are synthetic test data."""

import gzip
import hashlib
import re

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import as_multiset, make_df
from titlebook.llm import queries, warc
from titlebook.llm.warc import read_warc, write_warc

COMMON, TINY = "é" * 50, "x" * 99
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
MANY_PAGES = [
    (page_id, f"http://example.org/{page_id}", generate_text(page_id % 150, 80))
    for page_id in range(200)
]


def pages(rows):
    return with_conflicting_columns(
        make_df("page_id long, url string, html string", rows)
    )


def payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), hashlib.sha256(payload).hexdigest()


def read_archive_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_every_row_round_trips_as_response_or_revisit(spark, tmp_path, small_batches):
    responses = [
        (3, "http://example.org/b", COMMON),
        (4, None, TINY),
        (5, "", TINY),
        (5, "", TINY),
        (6, "http://example.org/ä b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
        (None, None, None),
        (-1, "http://example.org/long", generate_text(1, 300_000)),
    ]
    revisits = [(9, "http://example.org/a", COMMON), (None, None, COMMON), responses[0]]
    path = str(tmp_path / "an archive")
    write_warc(pages(revisits + responses), path)
    records = read_warc(spark, path).collect()

    assert as_multiset(
        (row.page_id, row.record_type, *row[4:]) for row in records
    ) == as_multiset(
        [
            (
                page_id,
                "response",
                None,
                *payload_size_and_digest(html),
                (html or "").encode(),
            )
            for page_id, _, html in responses
        ]
        + [
            (page_id, "revisit", 3, *payload_size_and_digest(html), None)
            for page_id, _, html in revisits
        ]
    )
    assert len({row.record_id for row in records}) == len(records)
    assert {"about:blank", "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20x"} <= {
        row.url for row in records
    }


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(tmp_path):
    for name, pages_df in [
        ("one", pages(MANY_PAGES).coalesce(1)),
        ("two", pages(MANY_PAGES[::-1]).repartition(7)),
    ]:
        write_warc(
            pages_df, str(tmp_path / name), file_bytes=10_000, shard_bytes=60_000
        )
    files = read_archive_files(tmp_path / "one")
    assert files == read_archive_files(tmp_path / "two")
    assert {"pages-00000-00001.warc.gz", "pages-00001-00000.warc.gz"} <= files.keys()
    assert max(map(len, files.values())) < 11_000
    assert {path.name for path in (tmp_path / "one").iterdir()} == {*files, "manifest"}

    content = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\r\nPage-ID: (\d+)", content) == [
        str(page_id) for page_id in range(200)
    ]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", content)
    assert re.findall(r"WARC-Refers-To: (\S+)", content) == record_ids[:50]


def test_interrupted_task_leaves_no_visible_file_and_retries_are_idempotent(tmp_path):
    def failing_records():
        yield b"first"
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(warc._write_shard(tmp_path.as_uri(), 0, failing_records(), 100))
    assert read_archive_files(tmp_path) == {}
    for _ in range(2):
        list(warc._write_shard(tmp_path.as_uri(), 0, iter([b"first", b"second"]), 100))
    assert read_archive_files(tmp_path) == {"pages-00000-00000.warc.gz": b"firstsecond"}


def test_reader_ignores_unlisted_files_and_rejects_manifest_mismatch(spark, tmp_path):
    path = tmp_path / "archive"
    write_warc(pages(MANY_PAGES[:5]), str(path))
    (warc_file,) = path.glob("*.warc.gz")
    (path / "stray.warc.gz").write_bytes(warc_file.read_bytes())
    assert read_warc(spark, str(path)).count() == 5
    warc_file.write_bytes(warc_file.read_bytes()[:-30])
    with pytest.raises(Exception, match="does not match the manifest"):
        read_warc(spark, str(path)).count()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_warc(pages([]), path)
    assert read_warc(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(pages(MANY_PAGES), path)


def test_query_returns_metadata_for_every_page(spark, small):
    expected, first_id_by_digest = [], {}
    for page_id, _, html in sorted(small["pages"].collect()):
        size, digest = payload_size_and_digest(html)
        original_id = (
            first_id_by_digest.setdefault(digest, page_id) if size >= 100 else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, size, digest, *type_and_reference))
    assert as_multiset(queries.archived_pages(spark, small.folder)) == as_multiset(
        expected
    )
