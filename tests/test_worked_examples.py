"""Test queries on a small synthetic dataset against hand-computed results."""

from datetime import datetime

import pytest

from tests.awkward_tables import write_tables
from tests.support import as_multiset
from titlebook.catalog import all_queries

NEW_YEAR = datetime(1997, 1, 1)
EVE = datetime(1996, 12, 31, 23, 59)
INPUT_TABLES = {
    "finals": [
        (1, 1, 1969, "6.1-6.9", "Old", "4-0", "B", "Kim"),
        (2, 1, 1970, "12.30-1.2", "A", "4-3", "B", "Lee"),
        (3, 1, 1971, "2.29-3.1", "B", "4-2", "Old", "Kim"),
        (4, 2, None, None, "Old", None, "A", ""),
        (5, 2, 1975, "", "", "4-4", None, None),
        (6, 3, 1979, "6.1-6.2", "", "4-0", "b", "Lee"),
        (7, 3, -1, None, None, None, "B", "Park"),
        (8, 3, None, None, "b", None, "B", None),
    ],
    "team_aliases": [("Old", "A"), ("Older", "Old"), ("B", "B")],
    "conference_members": [("A", "E", 0), ("A", "W", 1), ("B", "W", 1), ("B", "W", 1)],
    "result_lines": [
        (1, 1, 1, None, "1969,d,Old,s,B"),
        (2, 1, 1, None, "1970,d,Old,s,B,m"),
        (2, 1, 1, None, "1970,d,Old,s,B,m"),
        (3, 1, 1, None, "1970,d,B,s,A"),
        (4, 1, 1, None, "1970,d,Older,s,A"),
        (5, 1, 1, None, "1970,d,Old"),
        (6, 2, 1, None, ""),
    ],
    "tagged_lines": [
        (1, "1950,d,A,s,B,m,E"),
        (2, "1980,d,Old,s,B,E"),
        (3, "season,d,A,s,B,m,E"),
    ],
    "count_files": [
        (1, 1, "part-r-00000", "A,E\t1\nA,E\t2\ncut\n\nB,W\t3\nA\t4"),
        (2, 1, "noArea.txt", "A  1\n B,X  2\n C  -1\n "),
        (2, 1, "noArea.txt", "A  1\n B,X  2\n C  -1\n "),
        (3, 1, "areaWest.txt", ""),
    ],
    "documents": [(1, "a A\ta,\r\n7"), (2, " a\f"), (3, None), (4, "")],
    "nation": [(0, "NATION_0", 0), (1, "NATION_1", 1), (2, "NATION_2", 2)]
    + [(20, "NATION_20", 3), (22, "NATION_22", 2), (23, "NATION_23", 3)],
    "customer": [(0, 0), (1, 1), (20, 20), (22, 22), (23, 23), (30, None)],
    "orders": [
        (0, EVE),
        (0, None),
        *[(key, NEW_YEAR) for key in (0, 1, 20, 22, 23, 30, 31, None)],
    ],
}
EXPECTED_RESULTS = {
    "titles_rollup": [
        ("team", "areaEast", "A", 1, 1 / 7),
        ("team", "areaWest", "B", 1, 1 / 7),
        ("team", "noArea", "A", 2, 2 / 7),
        ("team", "noArea", "", 2, 2 / 7),
        ("team", "noArea", "b", 1, 1 / 7),
        ("area", "areaEast", None, 1, 1 / 7),
        ("area", "areaWest", None, 1, 1 / 7),
        ("area", "noArea", None, 5, 5 / 7),
        ("all", None, None, 7, 1.0),
    ],
    "team_finals_record": [
        ("A", 3, 2, 1, 1, 0.6),
        ("B", 1, 4, 0, 1, 0.2),
        ("", 2, 0, 0, 2, 1.0),
        ("b", 1, 1, 0, 0, 0.5),
    ],
    "head_to_head": [
        ("A", "B", 3, 2, 1, 1971),
        ("", "b", 1, 1, 0, 1979),
        ("B", "b", 1, 0, 1, None),
    ],
    "mvp_awards": [("Kim", 2, 2, "A"), ("Lee", 2, 2, ""), ("Park", 1, 0, None)],
    "series_length_by_decade": [
        (-10, 1, 0, None, None),
        (1960, 1, 1, 4.0, 9.0),
        (1970, 4, 1, 17 / 3, 3.0),
    ],
    "alias_usage": [
        ("Old", "A", 2, 1, 1969, 1971),
        ("Older", "Old", 0, 0, None, None),
        ("B", "B", 1, 4, -1, 1971),
    ],
    "unlisted_champions": [("", 2, 2, 1975, 1979)],
    "feed_quality_report": [(1, 6, 1, 1, 2, 1, 1, 4), (2, 1, 1, 0, 0, 0, 0, 0)],
    "audit_count_files": [(1, 4, 1, 2, 2), (2, 2, 1, 0, 0), (3, 0, 0, 0, 0)],
    "titles_from_all_sources": [
        ("A", "E", 1, 2, 1, 4),
        ("A", None, 2, 1, 0, 3),
        ("B", "W", 1, 1, 0, 2),
        ("Old", None, 0, 1, 1, 2),
        ("", None, 2, 0, 0, 2),
        ("b", None, 1, 0, 0, 1),
    ],
    "titles_by_current_name": [
        ("A", "E", 1),
        ("A", None, 2),
        ("B", "W", 1),
        ("", None, 2),
        ("b", None, 1),
    ],
    "word_count": [("a", 2), ("A", 1), ("a,", 1), ("7", 1)],
    "count_orders_by_rules": [
        ("NATION_0", None, 2, 2),
        ("NATION_0", "E", 2, 0),
        ("NATION_1", "E", 1, 0),
        ("NATION_23", None, 1, 2),
        ("NATION_2", "W", 1, 1),
    ],
    "route_records_by_conference": [
        (1, 1, 1969, "6.1-6.9", "A", "4-0", "B", "Kim", None, 2),
        (2, 1, 1970, "12.30-1.2", "A", "4-3", "B", "Lee", "E", 0),
        (3, 1, 1971, "2.29-3.1", "B", "4-2", "A", "Kim", "W", 1),
        (4, 2, None, None, "A", None, "A", "", None, 2),
        (5, 2, 1975, "", "", "4-4", None, None, None, 2),
        (6, 3, 1979, "6.1-6.2", "", "4-0", "b", "Lee", None, 2),
        (7, 3, -1, None, None, None, "B", "Park", None, 2),
        (8, 3, None, None, "b", None, "B", None, None, 2),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, worked, name):
    assert as_multiset(all_queries()[name](spark, worked)) == as_multiset(
        EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_on_empty_tables(spark, empty, name):
    expected = [("all", None, None, 0, None)] if name == "titles_rollup" else []
    assert all_queries()[name](spark, empty.folder).collect() == expected


def test_titles_by_current_name_resolves_alias_chains_and_ignores_cycles(
    spark, tmp_path
):
    input_tables = INPUT_TABLES | {
        "finals": [(1, 1, 1980, *[name] * 5) for name in ("Older", "Old", "Loop")],
        "team_aliases": [
            *INPUT_TABLES["team_aliases"],
            ("Loop", "Pool"),
            ("Pool", "Loop"),
        ],
    }
    titles_df = all_queries()["titles_by_current_name"](
        spark, write_tables(tmp_path, input_tables)
    )
    assert as_multiset(titles_df) == as_multiset([("A", "E", 2), ("Loop", None, 1)])
