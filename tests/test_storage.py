from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests.support import as_multiset, make_df, work_done
from titlebook.operators.counts import merge_counts
from titlebook.schemas import INT, STRING, TITLE_COUNTS, table_schema
from titlebook.session import temporary_settings
from titlebook.storage import buckets, tables
from titlebook.storage.buckets import BucketedTable
from titlebook.storage.folders import Location, publish
from titlebook.storage.tables import BatchTable, LayeredTable, Manifest, SnapshotTable
from titlebook.storage.workspace import Scratch, materialize, shared_folder

NAMES_SCHEMA = table_schema(name=STRING, batch=INT)


def make_partially_failing_df(spark, *exprs):
    """Return a DataFrame whose first task succeeds and whose second task fails."""
    ids_df = spark.range(2, numPartitions=2)
    return ids_df.filter(assert_true(col("id") == 0, "power cut").isNull()).selectExpr(
        *exprs
    )


def test_publish_is_atomic(spark, tmp_path):
    target = Location(spark, str(tmp_path / "out"))

    def fail_mid_write(path):
        (Location(spark, path) / "half").write_text("1")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(target, fail_mid_write)
    assert not target.exists()

    publish(target, lambda path: (Location(spark, path) / "whole").write_text("队"))
    assert target.children() == ["whole"]
    assert (target / "whole").read_text() == "队"
    with pytest.raises(FileExistsError):
        publish(target, fail_mid_write)


def test_batch_table_append_skips_existing_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), NAMES_SCHEMA, "batch")
    assert table.read().collect() == []
    table.append(make_df(NAMES_SCHEMA, [("a", 1), ("b", 2)]))
    table.append(make_df(NAMES_SCHEMA, [("again", 2), ("c", 3)]))
    assert as_multiset(table.read()) == as_multiset([("a", 1), ("b", 2), ("c", 3)])


def test_failed_append_commits_no_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), NAMES_SCHEMA, "batch")
    with pytest.raises(Exception, match="power cut"):
        table.append(make_partially_failing_df(spark, "'a' AS name", "1 AS batch"))
    assert not table.has(1)
    assert table.read().collect() == []


@pytest.mark.parametrize("kind", [SnapshotTable, LayeredTable])
def test_merge_is_atomic_and_idempotent_across_reopens(spark, tmp_path, kind):
    def open_table():
        return kind(spark, str(tmp_path), TITLE_COUNTS, merge_counts)

    one_title_df = make_df(TITLE_COUNTS, [("A", None, 1)])
    assert open_table().merge(7, one_title_df)
    with pytest.raises(Exception, match="power cut"):
        open_table().merge(
            3,
            make_partially_failing_df(
                spark, "'A' champion", "'E' conference", "id titles"
            ),
        )
    assert as_multiset(open_table().read()) == as_multiset([("A", None, 1)])

    assert open_table().merge(3, one_title_df)
    assert not open_table().merge(7, one_title_df)
    assert as_multiset(open_table().read()) == as_multiset([("A", None, 2)])


def test_retention_only_removes_snapshots_from_current_run(spark, tmp_path):
    one_title_df = make_df(TITLE_COUNTS, [("A", None, 1)])
    SnapshotTable(spark, str(tmp_path), TITLE_COUNTS, merge_counts).merge(
        1, one_title_df
    )
    table = SnapshotTable(spark, str(tmp_path), TITLE_COUNTS, merge_counts, keep=1)
    table.merge(2, one_title_df)
    table.merge(3, one_title_df)
    assert sorted(path.name[-1] for path in tmp_path.glob("edition-*")) == ["1", "3"]


def test_manifest_merges_consecutive_batch_ids_into_ranges():
    manifest = Manifest()
    for batch_id in [*range(1000), 1002, "first", 1001, -5]:
        manifest = manifest.including(batch_id)
    assert manifest.runs == [[-5, -5], [0, 999], [1001, 1002]]
    assert [batch_id in manifest for batch_id in (999, 1000, "first", "0")] == [
        True,
        False,
        True,
        False,
    ]
    assert manifest.including(1000).runs == [[-5, -5], [0, 1002]]


def test_tiered_compaction_does_not_break_existing_readers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_TIER", 3)
    table = LayeredTable(spark, str(tmp_path), TITLE_COUNTS, merge_counts, keep=2)
    part_counts = []
    for batch_id in range(11):
        pre_merge_df = table.read()
        table.merge(batch_id, make_df(TITLE_COUNTS, [("A", None, 1)]))
        assert sum(row.titles for row in pre_merge_df.collect()) == batch_id
        part_counts.append(len(table.manifest().parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert len(list(tmp_path.glob("increment-*"))) == 3
    assert as_multiset(table.read()) == as_multiset([("A", None, 11)])


def test_bucketed_fetch_shuffles_only_lookup_keys(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    df = spark.range(5000).withColumn("square", col("id") ** 2)
    table_args = (spark, str(tmp_path / "it's here"), df.schema, "id")
    BucketedTable(*table_args).initialise(df)
    with work_done() as metrics:
        fetched = as_multiset(BucketedTable(*table_args).fetch(spark.range(4998, 5003)))
    assert fetched == as_multiset([(4998, 4998**2), (4999, 4999**2)])
    assert metrics["shuffled"] == 5
    assert spark.catalog.listTables() == []
    monkeypatch.setattr(buckets, "TASK_HASH_TABLE_BYTES", 0)
    assert (
        as_multiset(BucketedTable(*table_args).fetch(spark.range(4998, 5003)))
        == fetched
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        saved_df, total = scratch.save_and_measure(spark.range(5), F.sum("id"))
        result_df = materialize(saved_df)
        files = [Location(spark, uri) for uri in saved_df.inputFiles()]
    assert total == 10
    assert result_df.count() == 5
    assert all(
        Path(file.uri()).is_relative_to(shared_folder(spark).uri()) for file in files
    )
    assert files and not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_settings_are_reverted_on_exit(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "titlebook.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("titlebook.test", None) is None
