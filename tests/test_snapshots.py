from types import SimpleNamespace
from unittest import mock

import pytest

from cabinetry.sources import snapshots
from tests.support import assert_rows_equal

SCHEMA = "key int, value string"


def test_only_completed_snapshots_are_published(spark, tmp_path):
    store_dir = str(tmp_path)
    with snapshots.new_snapshot(spark, store_dir, "2026-01") as first_path:
        assert snapshots.list_published_snapshots(spark, store_dir) == []
    with pytest.raises(InterruptedError), snapshots.new_snapshot(
        spark, store_dir, "stopped"
    ):
        raise InterruptedError
    with snapshots.new_snapshot(spark, store_dir, "next") as second_path:
        pass
    expected = [(1, "2026-01", first_path), (2, "next", second_path)]
    assert snapshots.list_published_snapshots(spark, store_dir) == expected


def test_publish_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another run"):
        with snapshots.new_snapshot(spark, str(tmp_path), "slow"):
            with snapshots.new_snapshot(spark, str(tmp_path), "fast"):
                pass
    assert [
        s.label for s in snapshots.list_published_snapshots(spark, str(tmp_path))
    ] == ["fast"]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError), snapshots.new_snapshot(
        spark, str(tmp_path), "../elsewhere"
    ):
        pass


def test_insert_missing_keeps_existing_rows_and_ignores_uncommitted_files(
    spark, tmp_path
):
    def insert(*rows):
        snapshots.insert_missing(
            spark.createDataFrame(rows, SCHEMA), str(tmp_path), ["key"]
        )

    insert((1, "first"))
    uncommitted_path = (
        f"{tmp_path}/load_id=killed/_temporary/0/task_202601010000_0001_m_000000"
    )
    spark.createDataFrame([(2, "never committed")], SCHEMA).write.parquet(
        uncommitted_path
    )
    insert((1, "second"), (2, "second"))

    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop("load_id"), [(1, "first"), (2, "second")]
    )


def test_upsert_handles_compaction_and_replayed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "BATCHES_PER_REWRITE", 3)
    table_path = str(tmp_path)
    expected_by_batch = {-1: {}}
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        changes = {batch_id: f"own {batch_id}", None: f"shared {batch_id}"}
        snapshots.upsert(
            spark.createDataFrame(changes.items(), SCHEMA),
            batch_id,
            table_path,
            ["key"],
        )
        expected_by_batch[batch_id] = expected_by_batch[batch_id - 1] | changes

    for batch_id, expected in expected_by_batch.items():
        actual_df = snapshots.current_rows(
            spark, table_path, ["key"], SCHEMA, before_batch=batch_id + 1
        )
        assert_rows_equal(actual_df, expected.items())
    current_df = snapshots.current_rows(spark, table_path, ["key"], SCHEMA)
    assert len({file.rsplit("/", 1)[0] for file in current_df.inputFiles()}) == 2


def test_deleted_keys_stay_deleted_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "BATCHES_PER_REWRITE", 2)
    batches = [
        ([(1, "a", False), (2, "b", None), (3, None, True)], [(1, "a"), (2, "b")]),
        ([(1, None, True)], [(2, "b")]),
        ([(2, None, True), (3, "c", False)], [(3, "c")]),
        ([(1, "again", False)], [(1, "again"), (3, "c")]),
    ]
    for batch_id, (changes, expected) in enumerate(batches):
        changes_df = spark.createDataFrame(
            changes, f"{SCHEMA}, {snapshots.IS_DELETED} boolean"
        )
        snapshots.upsert(changes_df, batch_id, str(tmp_path), ["key"])
        assert_rows_equal(
            snapshots.current_rows(spark, str(tmp_path), ["key"], SCHEMA), expected
        )


def test_scratch_dir_in_local_mode_does_not_set_checkpoint_dir():
    local_context = mock.Mock(master="local[2]", getCheckpointDir=lambda: None)
    assert snapshots.scratch_dir(
        SimpleNamespace(sparkContext=local_context, conf={}), "job"
    )
    local_context.setCheckpointDir.assert_not_called()


def test_shuffle_cleanup_is_enabled_only_inside_context_manager(spark):
    with pytest.raises(InterruptedError), snapshots.shuffles_released(spark):
        assert spark.conf.get(snapshots.RELEASE_SHUFFLES) == "true"
        raise InterruptedError
    assert spark.conf.get(snapshots.RELEASE_SHUFFLES) == "false"


def test_scratch_dir_on_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        snapshots.scratch_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "job"
        )

    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    session = SimpleNamespace(sparkContext=cluster_context, conf=conf)
    scratch_dirs = {snapshots.scratch_dir(session, "job") for _ in range(2)}
    assert len(scratch_dirs) == 2 and all(
        path.startswith("hdfs:///shared/job-") for path in scratch_dirs
    )
