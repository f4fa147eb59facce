"""Streaming tests. The harness starts a new query per batch, so each batch also tests a restart."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests import test_corrections as corrected
from tests.support import (
    make_aliases_df,
    make_arrow_table,
    as_multiset,
    finals,
    make_members_df,
    write_text_files,
    work_done,
    read_outputs,
)
from titlebook import Rules
from titlebook.plans.corrections import CorrectedCounts
from titlebook.schemas import FINALS, RESULT_CORRECTIONS, RESULT_LINES
from titlebook.storage.folders import Location
from titlebook.storage.workspace import materialize
from titlebook.streaming import cleaning, monitors, titles
from titlebook.streaming.deliveries import read_text_stream, read_parquet_stream

RULES = Rules({"Old": "A"}, {"E": ["A"]})


class FileStreamHarness:
    """Writes batches to a source directory and runs the streaming query that reads it."""

    def __init__(self, folder, schema, start):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.start = start

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.schema, rows), self.folder / f"{file_index}.parquet"
        )
        self.work_off()

    def work_off(self):
        stream_df = read_parquet_stream(
            SparkSession.active(), str(self.folder), self.schema
        )
        assert self.start(stream_df).awaitTermination(120)


def line(text, line_id=1, feed_id=1, sent_at=None):
    return line_id, feed_id, 1, sent_at, text


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(params=["before publishing", "after publishing"])
def deliver_and_crash(request, monkeypatch):
    """Return a helper that writes a batch, fails the query at its first commit and restarts it."""
    original_move_to = Location.move_to

    def failing_move_to(source, target):
        if request.param == "after publishing":
            original_move_to(source, target)
        raise RuntimeError("power cut")

    def crash_and_restart(harness, *rows):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", failing_move_to)
            with pytest.raises(StreamingQueryException, match="power cut"):
                harness.deliver(*rows)
        harness.work_off()

    return crash_and_restart


def test_cleaned_and_quarantined_rows_are_written_exactly_once(
    spark, tmp_path, out, deliver_and_crash
):
    start = partial(cleaning.stream_clean_results, rules=RULES, path=out)
    harness = FileStreamHarness(tmp_path / "in", RESULT_LINES, start)
    harness.deliver(line("1970,d,Old,s,B"))
    deliver_and_crash(harness, line("1970,d,Old,s,B"), line("", line_id=2))

    cleaned_df = cleaning.open_cleaned(spark, out).read().drop("delivery")
    assert as_multiset(cleaned_df) == {(1, 1970, "d", "A", "s", "B", None, "E"): 2}
    assert as_multiset(cleaning.open_quarantine(spark, out).read()) == as_multiset(
        [(2, "", "blank", 1)]
    )


def test_rosters_are_scanned_once_at_startup_and_once_per_batch(
    tmp_path, out, no_broadcast
):
    members_df = materialize(make_members_df({"E": [f"team {i}" for i in range(5000)]}))
    rules = Rules(make_aliases_df({"Old": "team 1"}), members_df)
    start = partial(cleaning.stream_clean_results, rules=rules, path=out)
    with work_done() as metrics:
        FileStreamHarness(tmp_path / "in", RESULT_LINES, start).deliver(
            line("1970,d,Old,s,Old")
        )
    assert 5000 < metrics["scanned"] < 10_100


def test_cleans_edge_case_lines_with_incomplete_lookup_tables(
    spark, tmp_path, out, either_join
):
    aliases_df = make_aliases_df({"Older": "Old", "Old": "A", "B": None, None: "A"})
    rules = Rules(aliases_df, make_members_df({"E": ["A", "A", None], "W": ["A", "B"]}))
    start = partial(cleaning.stream_clean_results, rules=rules, path=out)
    # The malformed lines are synthetic test data.
    FileStreamHarness(tmp_path / "in", RESULT_LINES, start).deliver(
        *[line("1970,d,Old,s,Older")] * 2,
        line("1970,,,,B", line_id=2),
        line("1970,d,B,s,,m", line_id=None),
        line(None, line_id=3),
        line("x,d,A,s,B", line_id=4),
    )
    assert as_multiset(cleaning.open_cleaned(spark, out).read().drop("delivery")) == {
        (1, 1970, "d", "A", "s", "Old", None, "E"): 2,
        (2, 1970, "", "", "", "B", None, None): 1,
        (None, 1970, "d", "B", "s", "", "m", "W"): 1,
    }
    assert as_multiset(cleaning.open_quarantine(spark, out).read()) == as_multiset(
        [(3, None, "blank", 0), (4, "x,d,A,s,B", "bad_season", 0)]
    )


def test_counts_are_updated_after_each_batch(spark, tmp_path, out, deliver_and_crash):
    rules = Rules(make_aliases_df(RULES.aliases), make_members_df(RULES.rosters))
    start = partial(titles.stream_title_counts, rules=rules, path=out)
    harness = FileStreamHarness(tmp_path / "in", RESULT_LINES, start)
    counts_table = titles.open_title_counts(spark, out)
    harness.deliver(line("1970,d,Old,s,B"), line("1969,d,A,s,B"))
    assert as_multiset(counts_table.read()) == as_multiset(
        [("A", "E", 1), ("A", None, 1)]
    )
    deliver_and_crash(harness, line("1969,d,A,s,B"))
    assert as_multiset(counts_table.read()) == as_multiset(
        [("A", "E", 1), ("A", None, 2)]
    )


def test_malformed_line_fails_count_query_by_default(tmp_path, out):
    start = partial(titles.stream_title_counts, rules=RULES, path=out)
    with pytest.raises(StreamingQueryException, match="malformed line"):
        FileStreamHarness(tmp_path / "in", RESULT_LINES, start).deliver(line(""))


def test_lines_are_deduplicated_per_feed_across_restarts(
    spark, tmp_path, out, deliver_and_crash
):
    start = partial(titles.stream_deduplicated_titles, rules=RULES, path=out)
    harness = FileStreamHarness(tmp_path / "in", RESULT_LINES, start)
    text = "1970,d,A,s,B"
    harness.deliver(line(text), line(text, line_id=2))
    deliver_and_crash(
        harness, line(text, line_id=3), line(text, feed_id=2), line(f"{text},")
    )
    harness.deliver(line(text), line(text, feed_id=2))
    assert as_multiset(titles.open_title_counts(spark, out).read()) == as_multiset(
        [("A", "E", 3)]
    )


def test_named_outputs_are_replaced_after_each_batch(spark, tmp_path, out):
    def run_batch(batch_name, *lines):
        write_text_files(tmp_path / "in" / batch_name, lines)
        stream_df = read_text_stream(spark, str(tmp_path / "in"))
        assert titles.stream_titles_since_named(stream_df, out).awaitTermination(120)
        return read_outputs(Path(titles.NamedOutputs(spark, out).current().path))

    assert run_batch("monday", "1969,d,A,s,B,m,E") == {}
    assert run_batch("tuesday", "1970,d,A,s,B,m,E") == {"area=areaEast": "A,E  1\n "}
    assert run_batch(
        "friday", "1971,d,A,s,B,m,E", "1971,d, A,s,B,m,E", "1971,d,Z,s,B"
    ) == {
        "area=areaEast": " A,E  1\n A,E  2\n ",
        "area=noArea": "Z  1\n ",
    }


def test_named_outputs_reader_keeps_its_snapshot_after_next_batch(spark, tmp_path, out):
    write_text_files(tmp_path / "in/monday", ["1970,d,A,s,B,m,E"])
    stream_df = read_text_stream(spark, str(tmp_path / "in"))
    query = titles.stream_titles_since_named(stream_df, out, interval="0 seconds")
    try:
        query.processAllAvailable()
        snapshot_df = titles.NamedOutputs(spark, out).read()
        Path(write_text_files(tmp_path / "next", ["1971,d,A,s,B,m,E"])).rename(
            tmp_path / "in/tuesday"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert snapshot_df.first().titles == 1
    assert titles.NamedOutputs(spark, out).read().first().titles == 2


def test_file_is_processed_regardless_of_modification_time(spark, tmp_path, out):
    def run_count_query():
        stream_df = read_text_stream(spark, str(tmp_path / "in"))
        assert titles.stream_title_counts(stream_df, RULES, out).awaitTermination(120)
        return titles.open_title_counts(spark, out).read().first().titles

    write_text_files(tmp_path / "in/fresh", ["1970,d,A,s,B"])
    assert run_count_query() == 1
    write_text_files(tmp_path / "in/from the attic", ["1971,d,A,s,B"])
    os.utime(tmp_path / "in/from the attic/0.csv", (1, 1))
    assert run_count_query() == 2


def test_titles_are_retracted_as_corrections_arrive(tmp_path, out):
    counts_args = (finals(corrected.RESULTS), corrected.RULES, out)
    harness = FileStreamHarness(
        tmp_path / "in",
        RESULT_CORRECTIONS,
        lambda corrections_df: titles.stream_corrected_titles(
            corrections_df, *counts_args
        ),
    )
    for batch in (
        corrected.SECOND_BATCH,
        corrected.FIRST_BATCH,
        corrected.SECOND_BATCH,
    ):
        harness.deliver(*batch)
    assert as_multiset(CorrectedCounts(*counts_args).read()) == as_multiset(
        corrected.CORRECTED_COUNTS
    )


def test_late_rows_update_metrics_for_their_event_date(spark, tmp_path, out):
    start = partial(monitors.stream_daily_feed_health, path=out)
    harness = FileStreamHarness(tmp_path / "in", RESULT_LINES, start)
    harness.deliver(
        line("1970,d,A,s,B", sent_at=datetime(2020, 3, 1, 23, 59, 59)),
        line("1969,d,A,s,B", sent_at=datetime(2025, 3, 2)),
    )
    harness.deliver(
        line("1970,d,A", sent_at=datetime(2020, 3, 1)), line("1970,d,A,s,B")
    )
    assert as_multiset(monitors.open_feed_health(spark, out).read()) == as_multiset(
        [(1, date(2020, 3, 1), 2, 1, 1), (1, date(2025, 3, 2), 1, 0, 0)]
    )


def test_batch_rewrites_only_affected_date_partitions(
    spark, tmp_path, out, deliver_and_crash
):
    start = partial(monitors.stream_daily_feed_health, path=out)
    harness = FileStreamHarness(tmp_path / "in", RESULT_LINES, start)
    table = monitors.open_feed_health(spark, out)
    harness.deliver(*[line("", sent_at=datetime(2025, 3, day)) for day in (1, 2, 3)])
    files_before = set(table.read().inputFiles())
    deliver_and_crash(harness, line("", sent_at=datetime(2025, 3, 2)))
    changed_files = files_before ^ set(table.read().inputFiles())
    assert {Path(file).parent.name for file in changed_files} == {"part=2025-03-02"}
    assert [row.lines for row in sorted(table.read().collect())] == [1, 2, 1]
    assert table.manifest().runs == [[0, 1]]


def test_reigning_champion_updates_only_for_later_season_or_report(
    spark, tmp_path, out
):
    start = partial(monitors.stream_reigning_champions, rules=RULES, path=out)
    harness = FileStreamHarness(tmp_path / "in", FINALS, start)

    def run_batch(*reports):
        rows = [
            (result_id, 1, season, "d", team, "s", "Z", "m")
            for result_id, season, team in reports
        ]
        harness.deliver(*rows)
        return as_multiset(monitors.open_reigning_champions(spark, out).read())

    assert run_batch((5, 1980, "B"), (9, 1999, None)) == as_multiset(
        [(1, 5, 1980, "B", None)]
    )
    assert run_batch((8, 1979, "C"), (4, 1980, "D")) == as_multiset(
        [(1, 5, 1980, "B", None)]
    )
    assert run_batch((6, 1980, "Old")) == as_multiset([(1, 6, 1980, "A", "E")])
