from collections import Counter
from itertools import product

import pytest

from tests.plain_python import one_edit_apart
from tests.support import (
    make_aliases_df,
    as_multiset,
    make_string_df,
    finals,
    make_members_df,
    physical_plan,
)
from titlebook.operators.similarity import find_one_edit_pairs
from titlebook.reports.dictionaries import spelling_variants
from titlebook.reports.queries import near_miss_names


def test_finds_each_one_edit_pair_exactly_once():
    alphabet = "a队\U00020bb7"
    short_names = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    names = [*short_names, "x" * 300, "x" * 301, "x" * 150 + "y" + "x" * 150]
    pairs_df = find_one_edit_pairs(
        make_string_df("name", names), make_string_df("name", names)
    )
    assert as_multiset(pairs_df) == as_multiset(
        pair for pair in product(names, names) if one_edit_apart(*pair)
    )


def test_one_edit_matching_uses_only_equi_joins():
    plan = physical_plan(
        find_one_edit_pairs(
            make_string_df("name", ["a"]), make_string_df("name", ["b"])
        )
    )
    assert "Cartesian" not in plan
    assert "NestedLoop" not in plan


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_near_miss_names_match_brute_force(spark, request, data):
    tables = request.getfixturevalue(data)
    known_names = {name for alias in tables["team_aliases"].collect() for name in alias}
    known_names |= {member.team for member in tables["conference_members"].collect()}
    matchups = tables["finals"].select("champion", "runner_up").collect()
    mention_counts = Counter(
        name for row in matchups for name in row if name not in {None, *known_names}
    )
    assert as_multiset(near_miss_names(spark, tables.folder)) == as_multiset(
        (name, known_name, mention_counts[name])
        for name, known_name in product(mention_counts, known_names)
        if one_edit_apart(name, known_name)
    )


def test_spelling_variants_match_after_normalization(either_join):
    variants = ["MÖWEN", " Möwen", '"Möwen"', "Mo\u0308wen", "Möwen\u3000"]
    results_df = finals(
        (1, name, "灯塔 队") for name in [*variants, "Möwen", "Mowen", "", None]
    )
    variants_df = spelling_variants(
        results_df,
        make_aliases_df({"Möwen": "灯  塔队"}),
        make_members_df({"E": ["灯塔队"]}),
    )
    expected = [
        *[(name, "Möwen", 1, 1) for name in variants],
        ("灯塔 队", "灯塔队", 2, 9),
    ]
    assert as_multiset(variants_df) == as_multiset(expected)
