import pytest

from tests.support import as_multiset, write_text_files, read_output_text
from titlebook.catalog import all_queries
from titlebook.cli import main
from titlebook.reports.queries import missing_seasons
from titlebook.storage.folders import VersionedOutput


def test_clean_accepts_dictionaries_cutoff_and_error_policy(awkward, tmp_path):
    source = write_text_files(tmp_path / "in", ["1960,d,Old,s,Older", "not a result"])
    options = [
        "--dictionaries",
        awkward.folder,
        "--cutoff",
        "1960",
        "--on-error",
        "drop",
    ]
    main(["clean", source, str(tmp_path / "out"), *options])
    assert read_output_text(tmp_path / "out") == "1960,d,a,s,Old,,E\n"


def test_query_prints_results_or_writes_parquet(spark, small, tmp_path, capsys):
    main(["query", "missing_seasons", small.folder])
    assert "gap_start" in capsys.readouterr().out

    output_path = str(tmp_path / "gaps")
    main(["query", "missing_seasons", small.folder, "--out", output_path])
    assert as_multiset(spark.read.parquet(output_path)) == as_multiset(
        missing_seasons(spark, small.folder)
    )


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_current_prints_path_of_latest_published_version(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="nothing is published"):
        main(["current", str(tmp_path)])
    for row_count in (5, 2):
        VersionedOutput(spark, str(tmp_path)).publish(
            spark.range(row_count).write.parquet, overwrite=True
        )
    main(["current", str(tmp_path)])
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2


def test_unknown_query_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "."])


@pytest.mark.parametrize("command", ["clean", "count", "run"])
def test_exits_with_error_message_on_malformed_input_or_existing_output(
    tmp_path, command
):
    source = write_text_files(tmp_path / "in", ["season,dates"])
    with pytest.raises(SystemExit, match="malformed line"):
        main([command, source, str(tmp_path / "out")])
    with pytest.raises(SystemExit, match="exists"):
        main([command, source, str(tmp_path)])
