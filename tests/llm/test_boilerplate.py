import pytest

from tests.llm import brute_force
from tests.llm.corpus import edge_case_rows, with_conflicting_columns
from tests.support import as_multiset, make_df, physical_plan
from titlebook.llm import queries
from titlebook.llm.boilerplate import remove_boilerplate, find_boilerplate_lines

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]
PAGES = [
    (1, "Menu\nfirst\n\nMenu", "a"),
    (2, " Menu\r\n\nsecond\nfooter", "b"),
    (3, "Menu", ""),
    (4, "Menu\nfooter", None),
    (5, "menu\nfooter\n", "a"),
    (6, "footer", "a"),
    (7, None, "c"),
]


def make_pages_df(rows):
    return with_conflicting_columns(
        make_df("doc_id long, text string, source string", rows)
    )


def test_removes_only_lines_meeting_distinct_site_threshold(either_join):
    cleaned_df = remove_boilerplate(make_pages_df(PAGES), min_sites=3)
    assert "Python" not in physical_plan(cleaned_df)
    assert sorted(cleaned_df.select(*RESULT_COLUMNS, "key").collect()) == [
        (1, "first\n", 4, 2, "extra"),
        (2, "\nsecond\nfooter", 4, 1, "extra"),
        (3, "", 1, 1, "extra"),
        (4, "footer", 2, 1, "extra"),
        (5, "menu\nfooter\n", 3, 0, "extra"),
        (6, "footer", 1, 0, "extra"),
        (7, None, 0, 0, "extra"),
    ]


def test_keep_first_retains_lines_in_first_document():
    cleaned_df = remove_boilerplate(
        make_pages_df([*PAGES, (None, "Menu", "z")]), 3, keep_first=True
    )
    removed_counts = dict(
        cleaned_df.filter("n_removed > 0").select("doc_id", "n_removed").collect()
    )
    assert removed_counts == {2: 1, 3: 1, 4: 1, None: 1}


def test_estimates_near_the_threshold_are_replaced_by_exact_counts():
    site_counts = [20, *range(290, 311), 1500]
    rows = [
        (
            site,
            "\n".join(f"line {count}" for count in site_counts if site < count),
            f"site {site}",
        )
        for site in range(1500)
    ]
    lines = find_boilerplate_lines(
        make_pages_df(rows), min_sites=300, sketch_bits=7
    ).collect()
    assert sorted(line.sites for line in lines if line.exact) == list(range(300, 311))
    assert [line.sites for line in lines if not line.exact] == [
        pytest.approx(1500, rel=0.3)
    ]


@pytest.mark.parametrize("copies", [3, 0], ids=["awkward", "empty"])
def test_rows_with_duplicate_ids_are_cleaned_independently(copies):
    rows = [
        (doc_id, text and text.replace(" ", "\n", 5000 * site), f"site {site}")
        for site in range(copies)
        for doc_id, text in edge_case_rows()
    ]
    cleaned_df = remove_boilerplate(make_pages_df(rows), min_sites=2)
    assert as_multiset(cleaned_df.select(RESULT_COLUMNS)) == as_multiset(
        brute_force.strip_boilerplate(rows, 2)
    )


def test_query_matches_brute_force(spark, medium):
    rows = medium["documents"].select("doc_id", "text", "source").collect()
    cleaned_df = queries.texts_without_boilerplate(spark, medium.folder)
    assert as_multiset(cleaned_df) == as_multiset(
        brute_force.strip_boilerplate(rows, 5)
    )
