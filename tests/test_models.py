import math
from collections import Counter
from dataclasses import replace
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tests.support import (
    make_aliases_df,
    as_multiset,
    finals,
    make_df,
    make_members_df,
    work_done,
)
from titlebook import Rules
from titlebook.models.conference import infer_conference
from titlebook.models.odds import fit_strengths, predict_final_winner
from titlebook.models.renamings import (
    SUGGESTIONS_SCHEMA,
    find_rename_candidates,
    suggest_missing_aliases,
)
from titlebook.schemas import FINALS
from titlebook.storage.workspace import Scratch


def predict_conferences(results_df, rules):
    return dict(
        infer_conference(results_df, rules).select("team", "predicted").collect()
    )


def test_conference_accuracy_is_high_for_frequent_teams(medium):
    teams = infer_conference(medium["finals"], medium.rules()).collect()
    assert {team.predicted for team in teams} == {"E", "W"}
    frequent_teams = [team for team in teams if team.listed and team.appearances >= 5]
    assert mean(team.predicted == team.listed for team in frequent_teams) >= 0.95


def test_conference_propagates_to_teams_with_only_unlabeled_opponents(either_join):
    valid_games = [(1970, "East", "West"), (1970, "Old", "West"), (1971, "Far", "Near")]
    ignored_games = [
        (1969, "Early", "East"),
        (1970, "Old", "Near"),
        (1970, None, "Far"),
    ]
    rules = Rules({"Old": "Near"}, {"E": ["East"], "W": ["West"]})
    unlabeled_df = infer_conference(finals(valid_games + ignored_games), rules).filter(
        col("listed").isNull()
    )
    assert as_multiset(unlabeled_df) == as_multiset(
        [("Near", 2, None, "E"), ("Far", 1, None, "W")]
    )


def test_conference_model_learns_intra_conference_finals():
    results_df = finals([(1970, "A", "B"), (1970, "C", "D"), (1970, "New", "C")])
    assert (
        predict_conferences(
            results_df, Rules(rosters={"E": ["A", "B"], "W": ["C", "D"]})
        )["New"]
        == "W"
    )


def test_own_label_does_not_leak_into_conference_prediction():
    results_df = finals(
        [*[(1970, "Me", "A"), (1970, "Me", "Unlisted")] * 5, (1970, "A", "B")]
    )
    for east, west in [(["A", "Me"], ["B"]), (["A"], ["B", "Me"]), (["A"], ["B"])]:
        assert (
            predict_conferences(results_df, Rules(rosters={"E": east, "W": west}))["Me"]
            == "W"
        )


def test_conference_prediction_is_deterministic_on_edge_case_names(awkward):
    rules = replace(awkward.rules(), cutoff=0)
    results_df = awkward["finals"]
    assert predict_conferences(results_df, rules) == predict_conferences(
        results_df.repartition(5), rules
    )


def test_odds_log_loss_beats_random_baseline_on_holdout_seasons(medium):
    predictions = predict_final_winner(
        medium["finals"], medium["team_aliases"]
    ).collect()
    likelihoods = [
        row.probability_a if row.a_won else 1 - row.probability_a for row in predictions
    ]
    assert -mean(map(math.log, likelihoods)) <= 0.6


def test_holdout_outcomes_do_not_leak_into_odds(either_join):
    train_games = [(2009, "Old", "B")] * 50 + [(None, "B", "A")] * 99
    holdout_games = [
        (2010, "A", "B"),
        (2010, "B", "Old"),
        (2011, "New", ""),
        (2011, "A", "Old"),
    ]
    predictions = sorted(
        predict_final_winner(
            finals(holdout_games + train_games), {"Old": "A"}
        ).collect()
    )
    assert [row[:4] for row in predictions] == [
        (1, "A", "B", True),
        (2, "A", "B", False),
        (3, "", "New", False),
    ]
    assert 0.9 < predictions[0].probability_a == predictions[1].probability_a < 1
    assert predictions[2].probability_a == 0.5


def test_win_over_stronger_opponent_yields_higher_strength():
    results_df = finals(
        [(1, "Strong", "Weak")] * 9 + [(1, "Bold", "Strong"), (1, "Timid", "Weak")]
    )
    strengths = dict(fit_strengths(results_df).collect())
    assert strengths["Bold"] > strengths["Timid"] > strengths["Weak"]


def test_fit_strengths_converges_to_regularized_optimum():
    games = [("A", "B")] * 30 + [("B", "C")] * 30 + [("C", "A"), ("C", "D")]
    results_df = finals((1, *game) for game in games)
    strengths = dict(fit_strengths(results_df, tolerance=1e-3).collect())
    residual_sums = Counter()
    for winner, loser in games:
        residual = 1 / (1 + math.exp(strengths[winner] - strengths[loser]))
        residual_sums.update({winner: residual, loser: -residual})
    assert strengths == pytest.approx(dict(residual_sums), abs=0.02)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_strengths(results_df, max_steps=2)


def test_fit_shuffles_each_team_pair_once_per_iteration(no_broadcast):
    games = [(1, f"team {a}", f"team {b}") for a, b in combinations(range(100), 2)]

    def count_shuffled_records(steps):
        with work_done() as metrics, pytest.raises(RuntimeError, match="not settled"):
            fit_strengths(finals(games), tolerance=0, max_steps=steps)
        return metrics["shuffled"]

    assert 0 < count_shuffled_records(3) - count_shuffled_records(2) < 1.5 * len(games)


def test_candidates_keep_rare_names_ties_and_exact_features_without_hub_fanout(spark):
    games = [
        *[(league, 1950, "Small", f"early {league}") for league in range(19)],
        (19, None, "Small", "Undated"),
        (20, 9999, "Small", "Undated"),
        *[(league, 1951, "Famous", None) for league in range(20_000)],
        (-1, 1960, "Once", None),
        (-1, 1961, "Twin 1", "Twin 2"),
        *[(-league, 1970, "Hub", f"old {league}") for league in range(2, 102)],
        *[(-league, 1971, "Hub", f"new {league}") for league in range(2, 102)],
    ]
    rows = [
        (result_id, league, season, None, champion, None, runner_up, None)
        for result_id, (league, season, champion, runner_up) in enumerate(games)
    ]
    with Scratch(spark) as scratch:
        candidates_df = find_rename_candidates(
            make_df(FINALS, rows), make_aliases_df({}), make_members_df({}), scratch
        )
        pairs = {(row.old_name, row.new_name): row for row in candidates_df.collect()}
    assert pairs["Small", "Famous"].shared_leagues == 21
    assert pairs["Small", "Famous"].last_season == 1950
    assert {("Once", "Twin 1"), ("Once", "Twin 2")} <= pairs.keys()
    assert sum(old.startswith("old") for old, _ in pairs) == 100


def test_candidate_search_prunes_names_whose_seasons_overlap_all_neighbors(
    spark, no_broadcast
):
    games = [
        *[(1, 1950, f"team {a}", f"team {b}") for a, b in combinations(range(100), 2)],
        (2, 1960, "Old", None),
        (2, 1961, "New", None),
    ]
    rows = [
        (result_id, league, season, None, champion, None, runner_up, None)
        for result_id, (league, season, champion, runner_up) in enumerate(games)
    ]
    with work_done() as metrics, Scratch(spark) as scratch:
        candidates_df = find_rename_candidates(
            make_df(FINALS, rows), make_aliases_df({}), make_members_df({}), scratch
        )
        assert [row[:2] for row in candidates_df.collect()] == [("Old", "New")]
    assert metrics["shuffled"] < 10 * len(games)


def test_suggestions_recover_held_out_aliases(medium):
    aliases = dict(medium["team_aliases"].collect())
    held_out = {old: aliases.pop(old) for old in sorted(aliases)[::4]}
    suggestions = suggest_missing_aliases(
        medium["finals"], make_aliases_df(aliases), medium["conference_members"]
    ).collect()
    suggested = {row.old_name: {row.new_name, row.cleaned_name} for row in suggestions}
    assert len(suggested) == len(suggestions)
    assert not suggested.keys() & aliases.keys()
    assert all(row.last_season < row.first_season for row in suggestions)

    matchups = medium["finals"].select("champion", "runner_up").collect()
    appearances = Counter(name for row in matchups for name in row)
    recoverable = [
        old
        for old, new in held_out.items()
        if min(appearances[old], appearances[new]) >= 5
    ]
    assert mean(held_out[old] in suggested.get(old, ()) for old in recoverable) >= 0.7
    assert (
        mean(
            held_out[old] in suggested[old]
            for old in suggested.keys() & held_out.keys()
        )
        >= 0.8
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_suggestions_are_empty_without_training_aliases(request, data):
    tables = request.getfixturevalue(data)
    suggestions_df = suggest_missing_aliases(
        tables["finals"], make_aliases_df({}), tables["conference_members"]
    )
    assert suggestions_df.schema == SUGGESTIONS_SCHEMA
    assert suggestions_df.collect() == []
