from datetime import date

import pytest
from pyspark.sql.functions import collect_list

from tests.support import (
    make_aliases_df,
    as_multiset,
    make_df,
    make_members_df,
    physical_plan,
)
from titlebook import Routes, Rules
from titlebook.operators.cleanse import (
    clean,
    filter_since,
    prepare,
    rename,
    tag_by_lookup,
)
from titlebook.operators.counts import (
    count_by,
    count_titles,
    merge_counts,
    project_key,
    route_bucket,
)
from titlebook.schemas import CONFERENCE_MEMBERS, TEAM_ALIASES
from titlebook.storage import workspace

ALIASES = {"Older": "Old", "Old": "A", "B": "Gone"}
ROSTERS = {"E": ["A", "Both", "Older"], "W": ["B", "C", "Both"]}
RESULT_SCHEMA = "season int, champion string, runner_up string"

CLEANING_CASES = {
    (1969, "A", "C"): (1969, "A", "C", None),
    (1970, "A", "C"): (1970, "A", "C", "E"),
    (1970, "C", "A"): (1970, "C", "A", "W"),
    (1980, "Old", "Old"): (1980, "A", "A", "E"),
    (1980, "Older", "B"): (1980, "Old", "Gone", None),
    (1980, "B", "A"): (1980, "Gone", "A", None),
    (1980, "Both", ""): (1980, "Both", "", "E"),
    (1980, " A", "old"): (1980, " A", "old", None),
    (1980, None, None): (1980, None, None, None),
    (None, "Old", "C"): (None, "A", "C", None),
}

RULES_FACTORIES = {
    "parameters": lambda: Rules(ALIASES, ROSTERS),
    "alias table": lambda: Rules(make_aliases_df(ALIASES), ROSTERS),
    "roster table": lambda: Rules(ALIASES, make_members_df(ROSTERS)),
    "tables": lambda: Rules(make_aliases_df(ALIASES), make_members_df(ROSTERS)),
    "prepared": lambda: prepare(
        Rules(make_aliases_df(ALIASES), make_members_df(ROSTERS))
    ),
}


@pytest.mark.parametrize("form", RULES_FACTORIES)
def test_aliases_are_applied_once_before_tagging(either_join, form):
    assert as_multiset(
        clean(make_df(RESULT_SCHEMA, CLEANING_CASES), RULES_FACTORIES[form]())
    ) == as_multiset(CLEANING_CASES.values())


def test_clean_supports_streaming_with_any_lookup_table_size(
    spark, either_join, tmp_path
):
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    make_df(RESULT_SCHEMA, CLEANING_CASES).write.parquet(source)
    cleaned_df = clean(
        spark.readStream.schema(RESULT_SCHEMA).parquet(source),
        RULES_FACTORIES["tables"](),
    )
    writer = cleaned_df.writeStream.trigger(availableNow=True)
    assert writer.start(
        target, checkpointLocation=str(tmp_path / "state")
    ).awaitTermination(120)
    assert as_multiset(spark.read.parquet(target)) == as_multiset(
        CLEANING_CASES.values()
    )


def test_clean_needs_no_shared_folder_for_any_lookup_table_size(
    either_join, monkeypatch
):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: pytest.fail("no folder is set")
    )
    assert as_multiset(
        clean(make_df(RESULT_SCHEMA, CLEANING_CASES), RULES_FACTORIES["tables"]())
    ) == as_multiset(CLEANING_CASES.values())


def test_empty_rules_only_add_the_tag_column():
    assert as_multiset(
        clean(make_df(RESULT_SCHEMA, CLEANING_CASES), Rules())
    ) == as_multiset((*row, None) for row in CLEANING_CASES)


@pytest.mark.parametrize("second_new_name", ["A", "B"])
def test_rejects_duplicate_alias_keys_even_if_unused(either_join, second_new_name):
    aliases_df = make_df(TEAM_ALIASES, [("Twice", "A"), ("Twice", second_new_name)])
    results_df = make_df(RESULT_SCHEMA, CLEANING_CASES)
    with pytest.raises(Exception, match="repeats the old name Twice"):
        rename(results_df, ["champion"], aliases_df).count()
    with pytest.raises(Exception, match="repeats the old name Twice"):
        clean(results_df, Rules(aliases_df, make_members_df(ROSTERS))).count()


def test_lookup_selects_lowest_priority_value_and_breaks_ties_by_conference():
    memberships = [("A", "E", 5), ("A", "W", 1), ("B", "W", 0), ("B", "E", 0)]
    members_df = make_df(CONFERENCE_MEMBERS, memberships)
    tagged_df = tag_by_lookup(
        make_df("team string", [("A",), ("B",)]), "team", members_df
    )
    assert as_multiset(tagged_df) == as_multiset([("A", "W"), ("B", "E")])


def test_filter_since_includes_cutoff():
    seasons_df = make_df("season int", [(1969,), (1970,), (None,), (9999,)])
    assert as_multiset(filter_since(seasons_df, "season", 1970)) == as_multiset(
        [(1970,), (9999,)]
    )


def test_clean_with_literal_rules_avoids_shuffles_and_python_udfs(small):
    plan = physical_plan(clean(small["finals"], Rules(ALIASES, ROSTERS)))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_counting_before_cleaning_equals_counting_after(small, either_join):
    results_df, rules = small["finals"], small.rules()
    assert as_multiset(count_titles(results_df, rules)) == as_multiset(
        count_by(clean(results_df, rules))
    )


def test_count_titles_prunes_unused_columns(small):
    plan = physical_plan(count_titles(small["finals"], small.rules()))
    assert "ReadSchema: struct<season:int,champion:string>" in plan


def test_merged_partial_counts_match_totals(small):
    cleaned_df = clean(small["finals"], small.rules())
    season_counts_df = count_by(cleaned_df, ["champion", "conference", "season"])
    totals = as_multiset(count_by(cleaned_df))
    assert as_multiset(merge_counts(season_counts_df)) == totals
    assert as_multiset(merge_counts(project_key(cleaned_df))) == totals


def test_merge_counts_avoids_int32_overflow():
    partial_counts_df = make_df(
        "champion string, conference string, titles int", [("A", None, 2 * 10**9)] * 2
    )
    assert as_multiset(merge_counts(partial_counts_df)) == as_multiset(
        [("A", None, 4 * 10**9)]
    )


def test_rules_and_routes_support_custom_schema():
    sales_df = make_df(
        "shop string, day date",
        [
            ("Kiosk", date(2020, 1, 1)),
            ("Stall", date(2020, 1, 1)),
            ("Stall", date(2019, 12, 31)),
        ],
    )
    rules = Rules(
        aliases={"Kiosk": "Stall"},
        rosters={"N": ["Stall"]},
        cutoff=date(2020, 1, 1),
        entity="shop",
        other_names=(),
        period="day",
        tag="region",
        measure="sales",
    )
    routes = Routes("desk", {"N": "north"}, default="rest")
    routed_df = route_bucket(count_titles(sales_df, rules), routes, "region")
    assert routed_df.columns == ["shop", "region", "sales", "desk"]
    assert as_multiset(routed_df) == as_multiset(
        [("Stall", "N", 2, "north"), ("Stall", None, 1, "rest")]
    )


def test_unknown_tags_use_default_route():
    tags_df = make_df("conference string", [("E",), ("W",), ("e",), ("W ",), (None,)])
    assert route_bucket(tags_df).select(collect_list("bucket")).first()[0] == [
        0,
        1,
        2,
        2,
        2,
    ]
