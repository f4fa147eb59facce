import random
from itertools import pairwise

import pytest

from tests import plain_python
from tests.support import make_aliases_df, as_multiset, finals, make_df
from titlebook.operators.graph import connected_groups, page_rank
from titlebook.reports.network import resolve_alias_chains, team_rank_by_wins
from titlebook.session import temporary_settings


def shuffled_names(count, prefix):
    names = [f"{prefix}{i}" for i in range(count)]
    random.Random(count).shuffle(names)
    return names


def test_resolves_alias_chains_and_flags_cycles():
    chain = shuffled_names(70, "chain")
    cycle = shuffled_names(8, "ring")
    cyclic_aliases = dict(pairwise(["far", "near", *cycle, cycle[0]])) | {
        "x": "y",
        "y": "x",
    }
    aliases = (
        dict(pairwise(chain)) | cyclic_aliases | {"still": "still", "joins": "still"}
    )
    assert as_multiset(resolve_alias_chains(make_aliases_df(aliases))) == as_multiset(
        [
            *[
                (name, chain[-1], len(chain) - i, False)
                for i, name in enumerate(chain[:-1], 1)
            ],
            *[(name, None, None, True) for name in cyclic_aliases],
            ("still", "still", 0, False),
            ("joins", "still", 1, False),
        ]
    )


def test_finds_connected_components_with_single_row_batches(spark, either_join):
    rng = random.Random(1)
    nodes = shuffled_names(200, "n")
    edges = [
        *pairwise(shuffled_names(300, "path")),
        *[("", leaf) for leaf in shuffled_names(200, "leaf")],
        *[(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)],
        ("alone", "alone"),
        ("\U00020bb7", "Ｚ"),
        ("Ｚ", "\U00020bb7"),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        components_df = connected_groups(make_df("a string, b string", edges))
    assert as_multiset(components_df) == as_multiset(
        plain_python.connected_components(edges)
    )


def test_team_rank_runs_twenty_page_rank_iterations_on_loss_graph():
    valid_edges = [
        ("B", "A"),
        ("B", "A"),
        ("C", "B"),
        ("B", "C"),
        ("A", "Unbeaten"),
        ("", "C"),
    ]
    ignored_edges = [("A", "Old"), (None, "A"), ("Nobody", None)]
    results_df = finals(
        (2000, winner, loser)
        for loser, winner in [*valid_edges, ("C", "Old"), *ignored_edges]
    )
    ratings = dict(team_rank_by_wins(results_df, {"Old": "A"}).collect())
    assert ratings == pytest.approx(
        plain_python.page_rank([*valid_edges, ("C", "A")], 20), abs=1e-12
    )
    assert sum(ratings.values()) == pytest.approx(1)


@pytest.mark.parametrize("steps", [0, 3])
def test_page_rank_matches_reference_without_broadcast(no_broadcast, steps):
    rng = random.Random(2)
    nodes = [*shuffled_names(60, "n"), *["hub"] * 30]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    ratings = dict(
        page_rank(make_df("a string, b string", edges), steps, 0.5).collect()
    )
    assert ratings == pytest.approx(
        plain_python.page_rank(edges, steps, 0.5), abs=1e-12
    )
