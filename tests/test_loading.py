import pytest

from tests.support import as_multiset, make_df, physical_plan
from titlebook import Rules
from titlebook.plans import loading

RULES = Rules({"Old": "A"}, {"E": ["A"]})
LINES_SCHEMA = "line_id bigint, batch_no int, line string"

FIRST_BATCH = [
    (1, 1, "1970,d,Old,s,B"),
    (1, 1, "1970,d,Old,s,B"),
    (2, 1, "-1,,A,s,Old,m"),
]
SECOND_BATCH = [(3, 2, "1970,d,A,s,B"), (4, 2, "1950,d,C,s,B")]


def test_load_appends_only_new_batches_and_deduplicates_lines(spark, tmp_path):
    path = str(tmp_path / "table")
    inputs = [FIRST_BATCH, FIRST_BATCH + SECOND_BATCH, SECOND_BATCH]
    loaded_batches = [
        loading.load_cleaned_table(make_df(LINES_SCHEMA, rows), RULES, path)
        for rows in inputs
    ]
    assert loaded_batches == [[1], [2], []]

    cleaned_df = loading.open_cleaned_table(spark, path).read()
    assert as_multiset(cleaned_df) == as_multiset(
        [
            (1, 1, 1970, "d", "A", "s", "B", None, "E"),
            (2, 1, -1, "", "A", "s", "A", "m", None),
            (3, 2, 1970, "d", "A", "s", "B", None, "E"),
            (4, 2, 1950, "d", "C", "s", "B", None, None),
        ]
    )
    assert "PartitionFilters: [isnotnull(season" in physical_plan(
        cleaned_df.filter("season >= 1970")
    )
    assert spark.read.parquet(path).count() == 4


@pytest.mark.parametrize(
    "job", [loading.load_cleaned_table, loading.upsert_title_counts]
)
def test_batch_can_be_retried_after_removing_malformed_line(tmp_path, job):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="malformed line"):
        job(make_df(LINES_SCHEMA, [*SECOND_BATCH, (5, 2, "")]), RULES, path)
    assert job(make_df(LINES_SCHEMA, SECOND_BATCH), RULES, path) == [2]


def test_upsert_applies_out_of_order_batches_exactly_once(spark, tmp_path):
    path = str(tmp_path / "table")
    inputs = [SECOND_BATCH, FIRST_BATCH + SECOND_BATCH, FIRST_BATCH]
    merged_batches = [
        loading.upsert_title_counts(make_df(LINES_SCHEMA, rows), RULES, path)
        for rows in inputs
    ]
    assert merged_batches == [[2], [1], []]
    assert as_multiset(loading.open_count_table(spark, path).read()) == as_multiset(
        [("A", "E", 3, 2), ("A", None, 1, 1), ("C", None, 1, 2)]
    )
