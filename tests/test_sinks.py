import pytest

from tests.support import as_multiset, make_df, read_outputs, read_output_text
from titlebook import NAMED, NUMBERED
from titlebook.operators.ordering import number_in_bucket
from titlebook.schemas import TITLE_COUNTS
from titlebook.session import temporary_settings
from titlebook.sinks.counts import sink_bucketed, sink_counts, sink_named
from titlebook.sources.counts import scan_counts

COUNTS = [("a", "E", 1), ("\U00020bb7", "E", 2), ("Ｚ", "E", 3), ("a b", "E", 4)]
OTHER_COUNTS = [("a", "X", 5), (" a", None, 2**40), ("", None, 7)]


def test_numbered_outputs_are_sorted_by_full_key_in_byte_order(tmp_path):
    sink_bucketed(make_df(TITLE_COUNTS, COUNTS + OTHER_COUNTS), str(tmp_path / "out"))
    assert read_outputs(tmp_path / "out") == {
        "bucket=0": "a b,E\t4\na,E\t1\nＺ,E\t3\n\U00020bb7,E\t2\n",
        "bucket=2": f"\t7\n a\t{2**40}\na,X\t5\n",
    }


def test_named_records_end_with_newline_and_space(tmp_path):
    sink_named(
        make_df(TITLE_COUNTS, [("b", "W", 1), *OTHER_COUNTS]), str(tmp_path / "out")
    )
    assert read_outputs(tmp_path / "out") == {
        "area=areaWest": "b,W  1\n ",
        "area=noArea": f"  7\n  a  {2**40}\n a,X  5\n ",
    }


def test_large_bucket_is_written_in_parallel_and_stays_sorted(tmp_path, many_tasks):
    names = [f"team {i * 7919 % 1000}" for i in range(1000)]
    sink_bucketed(
        make_df(TITLE_COUNTS, [(name, "E", 1) for name in names]), str(tmp_path / "out")
    )
    bucket_dir = tmp_path / "out/bucket=0"
    assert len(list(bucket_dir.glob("part-*"))) == 8
    assert read_output_text(bucket_dir).splitlines() == sorted(
        f"{name},E\t1" for name in names
    )


@pytest.mark.parametrize("layout", [NUMBERED, NAMED])
@pytest.mark.parametrize(
    "counts", [COUNTS + OTHER_COUNTS + [("a\t1  2\r", "W", 3)], []]
)
def test_counts_round_trip_regardless_of_input_splits(spark, tmp_path, layout, counts):
    sink_counts(make_df(TITLE_COUNTS, counts), str(tmp_path / "out"), layout)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        actual_df = scan_counts(spark, str(tmp_path / "out"), layout)
        assert as_multiset(actual_df.select(TITLE_COUNTS.names)) == as_multiset(counts)


@pytest.mark.parametrize("champion", ["a,b", "a\nb", None])
def test_rejects_unserializable_key(tmp_path, champion):
    with pytest.raises(Exception, match="cannot carry the key"):
        sink_bucketed(
            make_df(TITLE_COUNTS, [(champion, "E", 1)]), str(tmp_path / "out")
        )


def test_rejects_existing_output(tmp_path):
    with pytest.raises(FileExistsError):
        sink_named(make_df(TITLE_COUNTS, COUNTS), str(tmp_path))


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = [(i % 7 // 5, f"key {i * 7919 % 1000}") for i in range(1000)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_in_bucket(
            make_df("bucket int, key string", rows), "bucket", "key"
        )
    assert as_multiset(numbered_df) == as_multiset(
        (*row, position)
        for bucket in (0, 1)
        for position, row in enumerate(
            sorted(row for row in rows if row[0] == bucket), start=1
        )
    )
