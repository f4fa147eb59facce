"""Tests for alias dictionary repair. All misspellings are synthetic."""

import pytest

from tests import plain_python
from tests.support import make_aliases_df, as_multiset, finals, make_members_df
from titlebook import Rules
from titlebook.operators.cleanse import clean
from titlebook.plans import queries
from titlebook.plans.mending import repair_dictionary
from titlebook.sources.tables import Tables

ALIASES = {
    "Oldest": "Former",
    "Former": "Herons ",
    "Loop": "Pool",
    "Pool": "Loop",
    "Vague": "Cots",
}
ROSTERS = {
    "E": ["Herons", "Cats", "Straße"],
    "W": ["Herons", "Cuts"],
    "Central": ["Masons"],
}
EXPECTED_REPAIRS = {
    "Oldest": ("Herons", "mended", "E"),
    "Heron": ("Herons", "mended", "E"),
    "“ＳＴＲＡＳＳＥ”": ("Straße", "mended", "E"),
    "cuts": ("Cuts", "mended", "W"),
    "Mason": ("Masons", "mended", None),
    "Herons": ("Herons", "unchanged", "E"),
    "Nobody": ("Nobody", "unchanged", None),
    "Vague": ("Cots", "ambiguous", None),
    "LOOP": ("LOOP", "cyclic", None),
}


def test_repaired_dictionary_resolves_each_name_in_one_lookup(spark, tmp_path):
    results_df = finals((1980, name, None) for name in EXPECTED_REPAIRS)
    members_df = make_members_df(ROSTERS)
    rules = Rules(
        make_aliases_df(ALIASES), members_df.filter("conference != 'Central'")
    )
    repaired_tables = Tables(spark, str(tmp_path / "mended"))
    names_df = repair_dictionary(results_df, rules, members_df, repaired_tables.folder)
    assert as_multiset(names_df) == as_multiset(
        (name, *repair, 1) for name, repair in EXPECTED_REPAIRS.items()
    )
    assert {row.name for row in repaired_tables["review"].collect()} == {
        "Vague",
        "LOOP",
    }
    assert as_multiset(
        clean(results_df, repaired_tables.rules()).select("champion", "conference")
    ) == as_multiset(
        (team, conference) for team, _, conference in EXPECTED_REPAIRS.values()
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_query_matches_brute_force(spark, request, data):
    tables = request.getfixturevalue(data)
    results, aliases, members = (
        tables[name].collect()
        for name in ("finals", "team_aliases", "conference_members")
    )
    expected = plain_python.repair_names(results, dict(aliases), members)
    assert as_multiset(queries.mend_dictionary(spark, tables.folder)) == as_multiset(
        expected
    )
