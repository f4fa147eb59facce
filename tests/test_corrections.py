from datetime import datetime

import pytest

from tests.support import as_multiset, finals, make_df, physical_plan, work_done
from titlebook import Rules
from titlebook.plans.corrections import (
    CorrectedCounts,
    ResultsTable,
    adjust_counts_for_corrections,
    apply_result_corrections,
)
from titlebook.plans.history import ResultHistory, result_history
from titlebook.schemas import FINALS, RESULT_CORRECTIONS
from titlebook.storage import buckets
from titlebook.storage.tables import SnapshotTable
from titlebook.storage.workspace import materialize

RULES = Rules({"Old": "A"}, {"E": ["A"]})
RESULTS = [
    (1980, "A", "Z"),
    (1980, "B", "Z"),
    (1980, "C", "Z"),
    (1980, "Untouched", "Z"),
]


def make_upsert(correction_id, result_id, batch, day, champion):
    row = (1, 1980, None, champion, None, None, None)
    return correction_id, result_id, batch, datetime(2025, 1, day), False, *row


def make_delete(correction_id, result_id, batch, day):
    return correction_id, result_id, batch, datetime(2025, 1, day), True, *[None] * 7


FIRST_BATCH = [
    make_upsert(1, result_id=1, batch=1, day=5, champion="Loses the tie"),
    make_delete(2, result_id=2, batch=1, day=5),
    make_upsert(3, result_id=9, batch=1, day=5, champion="Old"),
    make_upsert(3, result_id=9, batch=1, day=5, champion="Old"),
    make_delete(4, result_id=77, batch=1, day=5),
]
SECOND_BATCH = [
    make_upsert(5, result_id=1, batch=2, day=5, champion="D"),
    make_upsert(6, result_id=2, batch=2, day=4, champion="Too old to revive"),
    make_upsert(7, result_id=3, batch=2, day=1, champion=None),
]
CORRECTED_RESULTS = [
    (1, "D", None),
    (3, None, None),
    (4, "Untouched", "Z"),
    (9, "Old", None),
]
CORRECTED_COUNTS = [("A", "E", 1), ("D", None, 1), ("Untouched", None, 1)]


def make_corrections_df(rows):
    return make_df(RESULT_CORRECTIONS, rows)


@pytest.mark.parametrize(
    "offers",
    [
        [FIRST_BATCH, SECOND_BATCH, FIRST_BATCH],
        [SECOND_BATCH, FIRST_BATCH + SECOND_BATCH],
    ],
)
def test_applies_latest_correction_regardless_of_batch_order(tmp_path, offers):
    for corrections in offers:
        corrected_df = apply_result_corrections(
            finals(RESULTS), make_corrections_df(corrections), str(tmp_path)
        )
    assert as_multiset(
        corrected_df.select("result_id", "champion", "runner_up")
    ) == as_multiset(CORRECTED_RESULTS)


def test_compacted_table_reads_without_join_and_handles_late_corrections(
    spark, tmp_path
):
    merged_df = apply_result_corrections(
        finals(RESULTS), make_corrections_df(FIRST_BATCH), str(tmp_path)
    )
    table = ResultsTable(spark, str(tmp_path))
    table.compact()
    assert "Join" not in physical_plan(table.read())
    assert as_multiset(table.read()) == as_multiset(merged_df)

    table.merge(make_corrections_df(SECOND_BATCH))
    assert as_multiset(
        table.read().select("result_id", "champion", "runner_up")
    ) == as_multiset(CORRECTED_RESULTS)


def test_count_adjustment_returns_deltas_and_is_idempotent(tmp_path):
    job_args = (
        finals(RESULTS),
        make_corrections_df(FIRST_BATCH + SECOND_BATCH),
        RULES,
        str(tmp_path),
        "week 1",
    )
    assert as_multiset(adjust_counts_for_corrections(*job_args)) == as_multiset(
        [("B", None, 1, 0, -1), ("C", None, 1, 0, -1), ("D", None, 0, 1, 1)]
    )
    assert adjust_counts_for_corrections(*job_args).collect() == []
    stored_counts_df = CorrectedCounts(finals(RESULTS), RULES, str(tmp_path)).read()
    assert as_multiset(stored_counts_df) == as_multiset(CORRECTED_COUNTS)


def test_counts_recover_from_failure_between_table_merges(tmp_path, monkeypatch):
    counts = CorrectedCounts(finals(RESULTS), RULES, str(tmp_path))
    counts.initialise()
    original_merge = SnapshotTable.merge

    def merge_then_fail(table, batch, df):
        original_merge(table, batch, df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "merge", merge_then_fail)
        counts.merge(1, make_corrections_df(FIRST_BATCH))

    with pytest.raises(RuntimeError, match="batch 1 was left unfinished"):
        counts.merge(2, make_corrections_df(SECOND_BATCH))
    counts.merge(1, make_corrections_df(FIRST_BATCH))
    counts.merge(2, make_corrections_df(SECOND_BATCH))
    assert as_multiset(counts.read()) == as_multiset(CORRECTED_COUNTS)


def test_merge_does_not_shuffle_results_or_previous_corrections(tmp_path, no_broadcast):
    results_df = finals([*RESULTS, *[(1980, f"team {i}", "Z") for i in range(20_000)]])
    previous_run = CorrectedCounts(results_df, RULES, str(tmp_path))
    previous_run.initialise()
    previous_run.merge(
        0, make_corrections_df(make_delete(-n, n, 0, 1) for n in range(10, 5000))
    )
    counts = CorrectedCounts(results_df, RULES, str(tmp_path))
    with work_done() as metrics:
        counts.initialise()
        counts.merge(1, make_corrections_df(FIRST_BATCH))
        counts.merge(2, make_corrections_df(SECOND_BATCH))
        counts.merge(
            3, make_corrections_df(make_delete(n, n, 3, 1) for n in (10, 20_000))
        )
        counts.merge(4, make_corrections_df([]))
    assert 0 < metrics["shuffled"] < 200
    assert as_multiset(
        counts.read().filter("champion NOT LIKE 'team %'")
    ) == as_multiset(CORRECTED_COUNTS)


def test_late_correction_is_inserted_between_existing_versions(spark, tmp_path):
    for corrections in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH):
        history_df = result_history(
            finals(RESULTS), make_corrections_df(corrections), str(tmp_path)
        )
    versions_df = history_df.selectExpr(
        "result_id",
        "version",
        "correction_id",
        "day(valid_from)",
        "day(valid_to)",
        "champion",
    )
    assert sorted(versions_df.filter("result_id != 3").collect()) == [
        (1, 1, None, None, 5, "A"),
        (1, 2, 1, 5, 5, "Loses the tie"),
        (1, 3, 5, 5, None, "D"),
        (2, 1, None, None, 4, "B"),
        (2, 2, 6, 4, 5, "Too old to revive"),
        (2, 3, 2, 5, None, None),
        (4, 1, None, None, None, "Untouched"),
        (9, 1, 3, 5, None, "Old"),
        (77, 1, 4, 5, None, None),
    ]

    def get_champions_as_of(day):
        snapshot_df = ResultHistory(spark, str(tmp_path)).as_of(datetime(2025, 1, day))
        return dict(snapshot_df.select("result_id", "champion").collect())

    assert get_champions_as_of(4) == {
        1: "A",
        2: "Too old to revive",
        3: None,
        4: "Untouched",
    }
    assert get_champions_as_of(5) == {
        result_id: champion for result_id, champion, _ in CORRECTED_RESULTS
    }


def test_history_scans_results_once_for_all_batches_without_shuffling_them(
    spark, tmp_path, no_broadcast
):
    history = ResultHistory(spark, str(tmp_path))
    history.initialise(finals((1980, f"team {i}", "Z") for i in range(20_000)))
    corrections_df = materialize(
        make_corrections_df(make_delete(n, n, batch=n, day=n) for n in range(1, 4))
    )
    with work_done() as add_metrics:
        history.add(corrections_df)
    with work_done() as replay_metrics:
        history.add(corrections_df)
    with work_done() as read_metrics:
        assert len(history.read().collect()) == 20_003
    assert 20_000 <= add_metrics["scanned"] < 20_100
    assert replay_metrics["scanned"] == 3
    assert read_metrics["shuffled"] < 100


@pytest.mark.parametrize("hash_table_bytes", [buckets.TASK_HASH_TABLE_BYTES, 0])
def test_history_handles_duplicate_and_null_ids(
    tmp_path, no_broadcast, monkeypatch, hash_table_bytes
):
    monkeypatch.setattr(buckets, "TASK_HASH_TABLE_BYTES", hash_table_bytes)
    champions = [(1, "A"), (1, "A"), (2, None), (2, None), (None, "No id")]
    results_df = make_df(
        FINALS,
        [
            (result_id, 1, None, None, name, None, None, None)
            for result_id, name in champions
        ],
    )
    assert result_history(
        results_df, make_corrections_df([]), str(tmp_path)
    ).count() == len(champions)

    corrections = [
        make_upsert(1, result_id=1, batch=-1, day=5, champion=""),
        make_upsert(1, result_id=1, batch=10, day=5, champion=""),
        make_upsert(2, result_id=1, batch=10, day=3, champion=None),
        make_upsert(3, result_id=None, batch=10, day=4, champion="B"),
    ]
    history_df = result_history(
        results_df, make_corrections_df(corrections), str(tmp_path)
    )
    assert as_multiset(
        history_df.selectExpr("result_id", "version", "day(valid_to)", "champion")
    ) == as_multiset(
        [
            (1, 1, 3, "A"),
            (1, 2, 5, None),
            (1, 3, None, ""),
            (2, 1, None, None),
            (2, 1, None, None),
            (None, 1, None, "No id"),
            (None, 1, None, "B"),
        ]
    )


def test_history_supports_empty_initial_results(tmp_path):
    history_df = result_history(
        finals([]), make_corrections_df([make_delete(1, 7, 1, 5)]), str(tmp_path)
    )
    assert as_multiset(
        history_df.select("result_id", "version", "withdrawn")
    ) == as_multiset([(7, 1, True)])
