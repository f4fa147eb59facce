"""Tests for reports, using cases small enough to verify by hand."""

import pytest

from tests.support import (
    make_aliases_df,
    assert_matches_sql,
    as_multiset,
    finals,
    make_df,
    make_members_df,
    work_done,
)
from titlebook import Rules
from titlebook.reports import (
    dictionaries,
    estimates,
    history,
    network,
    quality,
    queries,
    standings,
)
from titlebook.sql import sql_for
from titlebook.storage.workspace import materialize

ALIASES = {"Old": "A"}
RULES = Rules(ALIASES, {"E": ["A"], "W": ["B"]})


def champions(*titles):
    return finals((season, champion, "Z") for season, champion in titles)


def test_top_champions_includes_ties_with_equal_rank():
    results_df = champions(*[(1950, team) for team in "AAABBCCD"])
    assert as_multiset(
        standings.top_champions(results_df, RULES, places=2)
    ) == as_multiset(
        [("noArea", "A", 3, 1), ("noArea", "B", 2, 2), ("noArea", "C", 2, 2)]
    )


def test_deduplication_keeps_latest_non_null_champion_per_season():
    results_df = champions((1980, "B"), (1980, "Old"), (1980, None), (None, "B"))
    assert as_multiset(standings.titles_deduplicated(results_df, RULES)) == as_multiset(
        [("A", "E", 1)]
    )


def test_results_conflict_only_if_they_differ_after_alias_resolution():
    results_df = champions(
        (1980, "Old"), (1980, "A"), (1981, "Old"), (1981, "B"), (1981, "A")
    )
    assert as_multiset(quality.conflicting_finals(results_df, ALIASES)) == as_multiset(
        [(1, 1981, 3, 2, "A", "A")]
    )


@pytest.mark.parametrize("repeats", [1, 97, 98, 99, 250])
def test_conflict_counts_are_exact_with_skew_and_nulls(either_join, repeats):
    rows = [
        *[(1, None, 1980, "Old")] * repeats,
        (2, None, 1980, "A"),
        (3, None, 1980, ""),
        (4, None, 1980, None),
        *[(5, 1, 1980, "A")] * repeats,
        (6, 1, 1980, "Old"),
        (7, 1, None, "A"),
        (8, 1, None, "B"),
        (9, 2, 1980, "a"),
        (None, 2, 1980, "A"),
    ]
    results_df = make_df(
        "result_id long, league_id long, season int, champion string", rows
    )
    assert as_multiset(quality.conflicting_finals(results_df, ALIASES)) == as_multiset(
        [(None, 1980, repeats + 2, 2, "A", ""), (2, 1980, 2, 2, "a", "a")]
    )


def test_empty_input_has_no_conflicts():
    assert quality.conflicting_finals(champions(), ALIASES).collect() == []


def test_conflict_detection_shuffles_each_row_once(no_broadcast):
    results_df = materialize(
        champions((1980, "B"), *[(season, "Old") for season in range(5000)])
    )
    with work_done() as metrics:
        conflicts = as_multiset(
            quality.conflicting_finals(results_df, make_aliases_df(ALIASES))
        )
    assert conflicts == as_multiset([(1, 1980, 2, 2, "B", "A")])
    assert metrics["shuffled"] < 5100


def test_skewed_season_is_not_shuffled_to_single_task(spark):
    results_df = spark.range(40_000, numPartitions=4).selectExpr(
        "id result_id",
        "1L league_id",
        "1980 season",
        "if(id < 39999, 'Old', 'B') champion",
    )
    with work_done() as metrics:
        conflicts = as_multiset(quality.conflicting_finals(results_df, ALIASES))
    assert conflicts == as_multiset([(1, 1980, 40_000, 2, "A", "B")])
    assert metrics["busiest"] < 1000


def test_streak_continues_across_rename_but_breaks_on_missing_season():
    results_df = champions(
        (1, "Old"), (2, "B"), (2, "A"), (3, "A"), (5, "A"), (6, "B"), (7, "B")
    )
    streaks_df = history.title_streaks(results_df, ALIASES)
    assert as_multiset(streaks_df) == as_multiset(
        [(1, 1, 3, "A", 3), (1, 6, 7, "B", 2)]
    )


def test_gap_and_drought_lengths_do_not_overflow_int32():
    first, last = -(2**31), 2**31 - 1
    results_df = champions((first, "Old"), (last, "A"))
    assert as_multiset(history.missing_seasons(results_df)) == as_multiset(
        [(1, first + 1, last - 1, 2**32 - 2)]
    )
    assert as_multiset(history.title_timeline(results_df, ALIASES)) == as_multiset(
        [("A", first, 1, 1, None), ("A", last, 1, 2, 2**32 - 2)]
    )


def test_cumulative_east_lead_carries_over_season_without_listed_champions():
    results_df = champions(
        (1969, "B"), (1970, "Old"), (1971, "C"), (1972, "A"), (1972, "B")
    )
    assert as_multiset(
        history.conference_balance_by_season(results_df, RULES)
    ) == as_multiset(
        [(1970, 1, 0, 0, 1.0, 1), (1971, 0, 0, 1, None, 1), (1972, 1, 1, 0, 0.5, 1)]
    )


def test_franchise_uses_first_name_even_if_it_has_no_titles():
    aliases_df = make_aliases_df({"B": "C", "A": "C", "C": "B"})
    results_df = champions((1, "B"), (2, "C"), (3, "Alone"))
    assert as_multiset(
        network.titles_by_franchise(results_df, aliases_df)
    ) == as_multiset([("A", 3, 2), ("Alone", 1, 1)])


def test_dictionary_audit_detects_each_issue_type():
    aliases_df = make_aliases_df(
        {"Older": "Old", "Old": "A", "B": "B", "Lost": "Nowhere"}
    )
    members_df = make_members_df({"E": ["A", "A", "Old", "B"], "W": ["B", "C  D"]})
    assert as_multiset(
        dictionaries.audit_dictionaries(aliases_df, members_df)
    ) == as_multiset(
        [
            ("chained_alias", "Older"),
            ("outdated_member", "Old"),
            ("target_unlisted", "Lost"),
            ("self_alias", "B"),
            ("both_rosters", "B"),
            ("repeated_member", "A"),
            ("odd_spacing", "C  D"),
        ]
    )


@pytest.mark.parametrize("chunk_size", [1, 4])
def test_count_file_audit_is_independent_of_chunk_size(awkward, chunk_size):
    audit_df = quality.audit_count_files(awkward["count_files"], chunk_size)
    assert_matches_sql(audit_df, sql_for(queries.audit_count_files), awkward.folder)


@pytest.mark.parametrize(
    "report",
    [
        quality.conflicting_finals,
        history.title_timeline,
        estimates.season_summaries,
        lambda results_df, aliases_df: history.conference_balance_by_season(
            results_df, Rules(aliases_df)
        ),
    ],
)
def test_report_scans_results_once_without_broadcast(no_broadcast, report):
    results_df = materialize(
        champions((1980, "B"), *[(season, "Old") for season in range(5000)])
    )
    with work_done() as metrics:
        assert report(results_df, make_aliases_df(ALIASES)).collect()
    assert 3000 < metrics["scanned"] < 5100
