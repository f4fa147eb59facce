"""Tests for batch jobs and their output files. All malformed input is synthetic."""

import gzip
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from tests import plain_python
from tests.support import (
    make_aliases_df,
    as_multiset,
    finals,
    make_df,
    physical_plan,
    write_text_files,
    read_outputs,
    read_output_text,
)
from titlebook import Rules
from titlebook.plans import cleaning, counting, full_run, intake
from titlebook.schemas import COUNT_FILES, RESULT_FILES, TAGGED_LINES
from titlebook.sources.text import scan_cleaned, scan_lines
from titlebook.storage.folders import VersionedOutput

RULES = Rules({"Older": "Old", "Old": "A"}, {"E": ["A", "Both"], "W": ["B", "Both"]})

CLEANING_CASES = {
    "1969,d,A,s,B,m": "1969,d,A,s,B,m",
    "1970,d,A,s,B,m": "1970,d,A,s,B,m,E",
    "+01980,d,Old,s,Old,m": "+01980,d,A,s,A,m,E",
    "1980,d,Both,s,B,m": "1980,d,Both,s,B,m,E",
    "1980,,B,s,A,m": "1980,,B,s,A,m,W",
    "1950,d,A,s,B,": "1950,d,A,s,B",
    "1980,d,A,s,B,": "1980,d,A,s,B,,E",
    "1980,d, A,s,B,m": "1980,d, A,s,B,m,",
    "1950,d,Older,s,B,m": "1950,d,Old,s,B,m",
}
NUMBERED = {
    "bucket=0": "A,E\t3\nBoth,E\t1\n",
    "bucket=1": "B,W\t1\n",
    "bucket=2": " A\t1\nA\t2\nOld\t1\n",
}


def modification_times(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_cleaning_transforms_lines_and_rejects_existing_output(spark, tmp_path):
    job_args = (
        spark,
        write_text_files(tmp_path / "in", CLEANING_CASES),
        str(tmp_path / "out"),
        RULES,
    )
    assert as_multiset(cleaning.clean_results(*job_args)) == as_multiset(
        (line,) for line in CLEANING_CASES.values()
    )
    with pytest.raises(FileExistsError):
        cleaning.clean_results(*job_args)


def test_failed_cleaning_leaves_no_output_and_can_be_retried(spark, tmp_path):
    source = write_text_files(tmp_path / "in", CLEANING_CASES, ["cut,short"])
    target = tmp_path / "out"
    with pytest.raises(Exception, match="malformed line"):
        cleaning.clean_results(spark, source, str(target), RULES)
    assert not target.exists()
    (tmp_path / "in/1.csv").write_text("1950,d,A,s,B\n")
    assert (
        cleaning.clean_results(spark, source, str(target), RULES).count()
        == len(CLEANING_CASES) + 1
    )


def test_cleaning_fails_when_alias_target_contains_delimiter(spark, tmp_path):
    source = write_text_files(tmp_path / "in", ["1950,d,Old,s,B"])
    with pytest.raises(Exception, match="would break the line"):
        cleaning.clean_results(
            spark, source, str(tmp_path / "out"), Rules({"Old": "A, Inc."})
        )


@pytest.mark.parametrize(
    "job", [counting.titles_by_conference, counting.titles_named, counting.titles_since]
)
def test_counting_applies_error_policy_to_blank_line(spark, tmp_path, job):
    source = write_text_files(
        tmp_path / "in", ["1970,d,A,s,B,m,E", "", "1971,d,A,s,B,m,E"]
    )
    with pytest.raises(Exception, match="malformed line"):
        job(spark, source, str(tmp_path / "failed"))
    assert (
        job(spark, source, str(tmp_path / "out"), on_error="drop").first().titles == 2
    )


def test_titles_since_filters_by_season_not_tag(spark, tmp_path):
    source = write_text_files(tmp_path / "in", ["1969,d,A,s,B,m,E", "1970,d,Z,s,B,m,"])
    counts_df = counting.titles_since(spark, source, str(tmp_path / "out"))
    assert as_multiset(counts_df) == as_multiset([("Z", None, 1, 2, "Z\t1")])


def test_failed_stage_aborts_run_without_publishing(spark, tmp_path):
    source = write_text_files(tmp_path / "in", [*CLEANING_CASES, "cut,short"])
    run_dir = tmp_path / "run"
    with pytest.raises(Exception, match="malformed line"):
        full_run.clean_then_count_all(spark, source, str(run_dir), RULES)
    assert list(run_dir.glob("[!_]*")) == []


def test_resume_skips_completed_stages_and_reruns_interrupted_stage(spark, tmp_path):
    run_dir = tmp_path / "run"
    job_args = (
        spark,
        write_text_files(tmp_path / "in", CLEANING_CASES),
        str(run_dir),
        RULES,
        ["numbered"],
    )
    stages = full_run.plan_stages(*job_args)
    inputs = full_run.describe(*job_args[:2], RULES, "fail")

    def interrupt_after_write(path):
        stages["numbered"](path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        full_run.run_stages(
            spark, str(run_dir), stages | {"numbered": interrupt_after_write}, inputs
        )
    assert not (run_dir / "numbered").exists()
    with pytest.raises(FileExistsError):
        full_run.clean_then_count_all(*job_args)

    cleaned_mtimes = modification_times(run_dir / "cleaned")
    full_run.clean_then_count_all(*job_args, resume=True)
    assert read_outputs(run_dir / "numbered") == NUMBERED
    assert modification_times(run_dir / "cleaned") == cleaned_mtimes

    completed_mtimes = modification_times(run_dir)
    full_run.clean_then_count_all(*job_args, resume=True)
    assert modification_times(run_dir) == completed_mtimes


def test_resume_rejects_changed_inputs(spark, tmp_path):
    rules = replace(RULES, aliases=make_aliases_df(RULES.aliases))
    base_kwargs = {
        "source": write_text_files(tmp_path / "in", CLEANING_CASES),
        "rules": rules,
        "on_error": "fail",
    }

    def run(**overrides):
        target = str(tmp_path / "run")
        full_run.clean_then_count_all(
            spark, target=target, resume=True, **base_kwargs | overrides
        )

    run()
    run(rules=replace(rules, aliases=rules.aliases.orderBy("new_name")))
    for changed_input, overrides in {
        "source": {"source": write_text_files(tmp_path / "other", CLEANING_CASES)},
        "error policy": {"on_error": "drop"},
        "cut-off": {"rules": replace(rules, cutoff=1950)},
        "aliases": {
            "rules": replace(
                rules, aliases=make_aliases_df({"Older": "A", "Old": "Old"})
            )
        },
        "rosters": {
            "rules": replace(rules, rosters=dict(reversed(RULES.rosters.items())))
        },
    }.items():
        with pytest.raises(ValueError, match=f"changed since: {changed_input}$"):
            run(**overrides)
    (tmp_path / "in/late.csv").write_text("1950,d,A,s,B\n")
    with pytest.raises(ValueError, match="changed since: source$"):
        run()


def test_resume_rejects_and_preserves_untracked_output_directory(spark, tmp_path):
    write_text_files(tmp_path / "run/cleaned", ["1970,d,Stranger,s,B,m,E"])
    source = write_text_files(tmp_path / "in", CLEANING_CASES)
    with pytest.raises(FileExistsError, match="cleaned"):
        full_run.clean_then_count_all(
            spark, source, str(tmp_path / "run"), RULES, resume=True
        )
    assert (tmp_path / "run/cleaned/0.csv").exists()


def test_export_quarantines_rows_not_serializable_as_text(spark, tmp_path):
    unserializable_rows = [
        (None, "Old", "B"),
        (1980, "A", ""),
        (1980, "A", None),
        (1980, "A,E", "B\r"),
    ]
    results_df = finals([(1980, "Old", "B"), (1950, None, "Old"), *unserializable_rows])
    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "quarantine")
    lines_df = cleaning.export_cleaned_lines(
        results_df, RULES, output_path, quarantine_path
    )
    assert as_multiset(lines_df) == as_multiset(
        [("1980,6.1-6.9,A,4-2,B,,E",), ("1950,6.1-6.9,,4-2,A",)]
    )
    assert scan_cleaned(spark, output_path).count() == 2
    assert as_multiset(
        spark.read.parquet(quarantine_path).select("result_id", "champion", "reason")
    ) == as_multiset(
        [
            (3, "Old", "missing_season"),
            (4, "A", "missing_runner_up"),
            (5, "A", "missing_runner_up"),
            (6, "A,E", "delimiter_in_value"),
        ]
    )


def export(*outputs):
    results_df = finals([(1980, "A", "B"), (None, "A", "B")])
    return cleaning.export_cleaned_lines(results_df, RULES, *outputs)


def gate(*outputs):
    return intake.ingest_valid_files(
        make_df(RESULT_FILES, [(1, "a.csv", b"1980,d,A,s,B")]), *outputs
    )


@pytest.mark.parametrize("job", [export, gate])
@pytest.mark.parametrize("failing_format", ["text", "parquet"])
def test_job_rolls_back_both_outputs_if_either_write_fails(
    tmp_path, monkeypatch, job, failing_format
):
    outputs = [tmp_path / "lines", tmp_path / "findings"]
    original_write = getattr(DataFrameWriter, failing_format)

    def simulate_disk_full(writer, path):
        if str(tmp_path) in path:
            raise OSError("disk full")
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DataFrameWriter, failing_format, simulate_disk_full)
        job(*map(str, outputs))
    assert not any(tmp_path.iterdir())
    assert job(*map(str, outputs)).count() == 1
    assert sorted(tmp_path.iterdir()) == sorted(outputs)


def test_retagging_writes_all_records_and_returns_changes(tmp_path):
    archive = [
        "+1970,d,A,s,B,,E",
        "1960,d,A,s,B,m,E",
        "1980,d,Old,s,B,E",
        "1950,d,Z,s,B",
    ]
    lines_df = make_df(TAGGED_LINES, enumerate(archive))
    rules = replace(RULES, aliases=make_aliases_df(RULES.aliases))
    changes_df = cleaning.retag_archive(lines_df, rules, str(tmp_path / "out"))
    assert as_multiset(changes_df) == as_multiset(
        [(1, "A", "A", "B", "B", "E", None), (2, "Old", "A", "B", "B", None, "E")]
    )
    assert "Join" not in physical_plan(changes_df)
    expected_lines = [archive[0], "1960,d,A,s,B,m", "1980,d,A,s,B,E,E", archive[3]]
    assert sorted(read_output_text(tmp_path / "out").splitlines()) == sorted(
        expected_lines
    )


def test_republishing_requires_overwrite_and_removes_stale_buckets(spark, tmp_path):
    results_df = finals([(1980, "A", "B"), (1950, "A,\n", "B"), (1980, None, "B")])
    job_args = (results_df, RULES, VersionedOutput(spark, str(tmp_path), keep=1))
    assert as_multiset(counting.publish_counts(*job_args)) == as_multiset(
        [("A", "E", 1, 0), ("A,\n", None, 1, 2)]
    )

    initial_mtimes = modification_times(tmp_path)
    with pytest.raises(FileExistsError):
        counting.publish_counts(*job_args, tagged_only=True)
    assert modification_times(tmp_path) == initial_mtimes

    republished_df = counting.publish_counts(
        *job_args, tagged_only=True, overwrite=True
    )
    assert as_multiset(republished_df) == as_multiset([("A", "E", 1, 0)])
    assert [bucket.name for bucket in tmp_path.rglob("bucket=*")] == ["bucket=0"]


def test_overwrite_publishes_new_version_and_retains_previous(spark, tmp_path):
    def publish(season, **options):
        output = VersionedOutput(spark, str(tmp_path))
        return counting.publish_counts(
            finals([(season, "A", "B")]), RULES, output, **options
        )

    previous_df = publish(1950)
    with pytest.raises(FileExistsError):
        publish(1980)
    assert as_multiset(publish(1980, overwrite=True)) == as_multiset([("A", "E", 1, 0)])
    assert as_multiset(previous_df) == as_multiset([("A", None, 1, 2)])
    assert as_multiset(
        counting.read_published_counts(spark, str(tmp_path))
    ) == as_multiset([("A", "E", 1, 0)])


def test_merge_count_files_quarantines_unserializable_totals(spark, tmp_path):
    files = [
        (1, 1, "noArea.txt", "A,E  2\n cut\nA  5\n "),
        (2, 1, "part-r-00000", "A,E\t3"),
    ]
    output_path = str(tmp_path / "out")
    quarantine_path = str(tmp_path / "quarantine")
    totals_df = counting.merge_count_files(
        make_df(COUNT_FILES, files), output_path, quarantine_path
    )
    assert as_multiset(totals_df) == as_multiset(
        [("A", "E", 5, 0), ("cut\nA", None, 5, 2)]
    )
    assert read_outputs(tmp_path / "out") == {"bucket=0": "A,E\t5\n"}
    assert as_multiset(spark.read.parquet(quarantine_path)) == as_multiset(
        [("cut\nA", None, 5)]
    )


def test_valid_and_quarantined_lines_reconcile_with_input(spark, awkward, tmp_path):
    lines_df = awkward["result_lines"]
    quarantined_df = intake.quarantine_malformed_lines(lines_df, str(tmp_path / "out"))
    valid_rows = as_multiset(
        spark.read.parquet(str(tmp_path / "out/status=valid")).select(lines_df.columns)
    )
    assert valid_rows == as_multiset(
        row for row in lines_df.collect() if plain_python.is_valid_raw(row.line)
    )
    assert valid_rows + as_multiset(
        quarantined_df.select(lines_df.columns)
    ) == as_multiset(lines_df)


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_ingest_accepts_only_files_without_malformed_lines(
    spark, request, tmp_path, data
):
    uploads_df = request.getfixturevalue(data)["result_files"]
    expected_report, expected_lines = [], []
    for file_id, name, content in uploads_df.collect():
        lines = plain_python.file_lines(name, content)
        bad_line_nums = [
            i
            for i, line in enumerate(lines, start=1)
            if not plain_python.is_valid_raw(line)
        ]
        expected_report.append(
            (
                file_id,
                len(lines),
                len(bad_line_nums),
                min(bad_line_nums, default=None),
                not bad_line_nums,
            )
        )
        expected_lines += [] if bad_line_nums else [(line,) for line in lines]

    accepted_path = str(tmp_path / "accepted")
    report_path = str(tmp_path / "report")
    assert as_multiset(
        intake.ingest_valid_files(uploads_df, accepted_path, report_path)
    ) == as_multiset(expected_report)
    assert as_multiset(scan_lines(spark, accepted_path)) == as_multiset(expected_lines)


def test_ingest_rejects_corrupt_gzip_files_and_continues(tmp_path):
    valid_gzip = gzip.compress(b"1970,d,A,s,B\n")
    files = [
        (1, "cut.gz", valid_gzip[:-6]),
        (2, "plain.gz", b"text"),
        (3, "sound.gz", valid_gzip),
    ]
    uploads_df = make_df(RESULT_FILES, files)
    report_df = intake.ingest_valid_files(
        uploads_df, str(tmp_path / "ok"), str(tmp_path / "report")
    )
    assert dict(report_df.select("file_id", "accepted").collect()) == {
        1: False,
        2: False,
        3: True,
    }
    assert read_output_text(tmp_path / "ok") == "1970,d,A,s,B\n"
