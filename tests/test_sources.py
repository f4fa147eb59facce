"""Tests for the source readers. All malformed lines and files are synthetic."""

import gzip

import pytest

from tests import plain_python
from tests.support import (
    as_multiset,
    make_string_df,
    make_df,
    physical_plan,
    write_text_files,
)
from titlebook.schemas import (
    CLEANED_LINE,
    COUNT_FILES,
    DATE,
    FINALS,
    INT,
    RAW_LINE,
    STRING,
    line_schema,
    table_schema,
)
from titlebook.sources.counts import scan_count_files
from titlebook.sources.text import (
    validate_lines,
    scan_cleaned,
    scan_lines,
    scan_results,
)
from titlebook.sources.typed import CSV_DIALECT, scan_since
from titlebook.sources.uploads import explode_block_lines, decode_upload_blocks

SHORT_CSV_SCHEMA = table_schema(number=INT, season=INT, mvp=STRING)
MALFORMED_LINES = {
    "": "blank",
    ",,,,,": "too_few_fields",
    "1980,d,A,s,": "too_few_fields",
    "1980,d,A,s,B,m,x": "too_many_fields",
    "season,dates,champion,score,runner_up,mvp": "bad_season",
    " 1980,d,A,s,B,m": "bad_season",
}


def test_scan_lines_handles_line_endings_bom_and_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeff1\r\n\r\n2\r3\n队".encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\ufeff4\r\n".encode()))
    (tmp_path / "c.csv").write_bytes(b"")
    expected = [
        *[("a.csv", line) for line in ["1", "", "2", "3", "队"]],
        ("b.csv.gz", "4"),
    ]
    assert as_multiset(
        scan_lines(spark, str(tmp_path), with_file_name=True)
    ) == as_multiset(expected)


def test_results_are_parsed_by_position_without_quoting(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", ['+1970,,"A ,s,B,'], ["01950,d,,s,B,m,,"]
    )
    expected = [(1970, "", '"A ', "s", "B", None), (1950, "d", "", "s", "B", "m")]
    assert as_multiset(scan_results(spark, input_dir)) == as_multiset(expected)


def test_tag_is_parsed_only_from_seventh_field(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", ["1980,d,A,s,B,E", "1980,d,A,s,B,,E", "1950,d,A,s,B,m,X"]
    )
    tags_df = scan_cleaned(spark, input_dir).select("mvp", "conference")
    assert as_multiset(tags_df) == as_multiset([("E", None), (None, "E"), ("m", "X")])


def test_validate_lines_reports_reason_for_each_malformed_line():
    validated_df = validate_lines(
        make_string_df("line", [*MALFORMED_LINES, "1980,d,A,s,B"]), RAW_LINE
    )
    assert dict(validated_df.select("line", "reason").collect()) == MALFORMED_LINES | {
        "1980,d,A,s,B": None
    }


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_malformed_line_raises_unless_on_error_is_drop(spark, tmp_path, line):
    input_dir = write_text_files(
        tmp_path / "in", ["1980,d,A,s,B", line, "1981,d,C,s,B"]
    )
    with pytest.raises(Exception, match=MALFORMED_LINES[line]):
        scan_results(spark, input_dir).select("champion").collect()
    with pytest.raises(Exception, match=MALFORMED_LINES[line]):
        scan_since(spark, input_dir, "lines", RAW_LINE, cutoff=3000).count()
    assert scan_results(spark, input_dir, on_error="drop").count() == 2


def test_validate_lines_supports_custom_schema():
    schema = line_schema(2, shop=STRING, day=DATE, sales=INT)
    lines_df = make_string_df(
        "line", ["a,2020-01-31,5", "a,2020-01-31", "a,2020-02-31", "a,2020-01-31,x"]
    )
    assert [
        tuple(row)
        for row in validate_lines(lines_df, schema)["sales", "reason"].collect()
    ] == [
        (5, None),
        (None, None),
        (None, "bad_day"),
        (None, "bad_sales"),
    ]


def test_rejects_unknown_error_policy_and_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="on_error"):
        scan_results(spark, str(tmp_path), on_error="ignore")
    with pytest.raises(ValueError, match="file format"):
        scan_since(spark, str(tmp_path), "xml", FINALS)


def test_filtered_lines_are_independent_of_input_splits(spark, tmp_path, many_tasks):
    lines = [f"{1969 + i % 2},d,team {i},s,B" for i in range(100)]
    filtered_df = scan_since(
        spark, write_text_files(tmp_path / "in", lines), "lines", CLEANED_LINE
    )
    assert as_multiset(filtered_df.select("champion")) == as_multiset(
        (f"team {i}",) for i in range(1, 100, 2)
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_typed_scan_pushes_down_filter_without_data_loss(
    spark, awkward, tmp_path, file_format
):
    input_dir = str(tmp_path / "typed")
    awkward["finals"].repartition(3).write.save(input_dir, file_format, **CSV_DIALECT)
    filtered_df = scan_since(spark, input_dir, file_format, FINALS, cutoff=1971)
    assert "GreaterThanOrEqual(season,1971)" in physical_plan(filtered_df)
    assert as_multiset(filtered_df) == as_multiset(
        awkward["finals"].filter("season >= 1971")
    )


@pytest.mark.parametrize("multi_line", ["true", "false"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_supports_lf_and_crlf_line_endings(spark, tmp_path, ending, multi_line):
    cases = {"m": "m", "": None, '""': "", '"a,""b"""': 'a,"b"', " m ": " m "}
    if multi_line == "true":
        cases |= {
            f'"{text}"': text for text in ["a\nb", "a\r\nb", "a\rb", "m\r", "\r\n"]
        }
    (tmp_path / "0.csv").write_bytes(
        "".join(f"1,1980,{text}{ending}" for text in cases).encode()
    )
    df = scan_since(spark, str(tmp_path), "csv", SHORT_CSV_SCHEMA, multiLine=multi_line)
    assert as_multiset(df) == as_multiset((1, 1980, value) for value in cases.values())


def test_csv_line_ending_is_detected_per_file_ignoring_quoted_newlines(spark, tmp_path):
    (tmp_path / "a b.csv.gz").write_bytes(
        gzip.compress(b'1,1980,"x\ny"\r\n2,1980,\r\n')
    )
    (tmp_path / "c.csv").write_bytes(b'3,1980,"%s\r\n"\n4,1980,m' % (b"z" * 5000))
    df = scan_since(spark, str(tmp_path), "csv", SHORT_CSV_SCHEMA).select(
        "number", "mvp"
    )
    assert dict(df.collect()) == {1: "x\ny", 2: None, 3: "z" * 5000 + "\r\n", 4: "m"}


@pytest.mark.parametrize("multi_line", ["true", "false"])
@pytest.mark.parametrize("malformed", ["x,1980,m", "1,1980", "1,1980,m,extra"])
def test_malformed_csv_is_detected_despite_column_pruning(
    spark, tmp_path, malformed, multi_line
):
    scan_args = (
        spark,
        write_text_files(tmp_path / "in", ["1,1980,m", malformed]),
        "csv",
        SHORT_CSV_SCHEMA,
    )
    strict_df, lenient_df = (
        scan_since(*scan_args, on_error=policy, multiLine=multi_line)
        for policy in ("fail", "drop")
    )
    for action in (strict_df.count, strict_df.select("mvp").collect, strict_df.collect):
        with pytest.raises(Exception, match="malformed record"):
            action()
    assert (
        lenient_df.count()
        == len(lenient_df.select("mvp").collect())
        == len(lenient_df.collect())
        == 1
    )


@pytest.mark.parametrize("block_size", [1, 50, 10**6])
def test_uploads_decode_to_numbered_lines_at_any_block_size(awkward, block_size):
    uploads_df = awkward["result_files"]
    expected = [
        (file_id, *numbered_line)
        for file_id, file_name, content in uploads_df.collect()
        for numbered_line in [
            (None, None),
            *enumerate(plain_python.file_lines(file_name, content), start=1),
        ]
    ]
    assert as_multiset(
        explode_block_lines(decode_upload_blocks(uploads_df, block_size))
    ) == as_multiset(expected)


@pytest.mark.parametrize("chunk_size", [1, 3, 100])
def test_scan_count_files_parses_both_layouts_and_deduplicates_files(chunk_size):
    named_file = (1, 1, "areaEast.txt", "A,E  2\n  B,W  3\n \n cut\n A,E  2")
    numbered_file = (2, 1, "part-r-00002", "a  b\t9999999999\n\t0\nC\t-1\n")
    assert as_multiset(
        scan_count_files(
            make_df(COUNT_FILES, [named_file, numbered_file, named_file]), chunk_size
        )
    ) == as_multiset(
        [
            (1, 1, "A", "E", 2),
            (1, 2, " B", "W", 3),
            (1, 4, "A", "E", 2),
            (2, 1, "a  b", None, 9999999999),
            (2, 2, "", None, 0),
        ]
    )
