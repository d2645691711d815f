"""Tests for export fingerprinting and table layout preservation in the snapshot store."""

import os
import shutil

import pytest

from cabinetry.plans import maintenance
from cabinetry.sources import store as stores
from cabinetry.sources.inputs import read_table
from tests.support import (
    assert_rows_equal,
    make_link_row,
    read_published_table,
    get_scanned_row_count,
    write_tables,
)

TASKS = [(1, 1, "a", 0), (2, 1, "b", 3), (3, 2, "c", 5)]


def test_store_recognizes_copied_touched_or_rewritten_export(spark, tmp_path):
    original_dir = write_tables(tmp_path / "first", task_queue=TASKS).dir
    store_dir = f"{tmp_path}/store"
    maintenance.purge_retried_tasks(spark, original_dir, store_dir)
    copied_dir = shutil.copytree(original_dir, f"{tmp_path}/copy")
    rewritten_dir = write_tables(tmp_path / "rewritten", task_queue=TASKS[::-1]).dir
    os.utime(f"{original_dir}/task_queue.parquet", (0, 0))

    for source_dir in (original_dir, copied_dir, rewritten_dir):
        tasks_df = stores.Store(spark, source_dir, store_dir).read("task_queue")
        assert_rows_equal(tasks_df.select("task_id"), [(1,)])


def test_content_fingerprint_is_not_recomputed_for_unchanged_export(
    spark, tmp_path, monkeypatch
):
    source_dir = write_tables(tmp_path / "in", task_queue=TASKS).dir
    store_dir = f"{tmp_path}/store"
    maintenance.purge_retried_tasks(spark, source_dir, store_dir)

    monkeypatch.setattr(stores, "content_mark", None)
    assert maintenance.purge_retried_tasks(spark, source_dir, store_dir).count() == 1


def test_purge_preserves_partition_pruning(spark, awkward, tmp_path, capsys):
    for table_name in ("user_accounts", "link_rows", "system_rows"):
        partition_cols = {"link_rows": ["database_name", "schema_name"]}.get(table_name)
        df = read_table(spark, awkward.dir, table_name)
        df.write.parquet(f"{tmp_path}/{table_name}.parquet", partitionBy=partition_cols)

    counts_df = maintenance.purge_uid_range(
        spark, str(tmp_path), f"{tmp_path}/store", 20, 60
    )

    assert_rows_equal(
        counts_df, maintenance.rehearse_uid_purge(spark, awkward.dir).collect()
    )
    read_published_table(spark, tmp_path / "store", "link_rows").filter(
        "schema_name = 'dbo'"
    ).explain()
    assert "PartitionFilters: [isnotnull(schema_name" in capsys.readouterr().out


def test_purging_all_rows_preserves_schema_and_partitioning(spark, tmp_path):
    tasks_df = read_table(
        spark, write_tables(tmp_path / "in", task_queue=TASKS[1:]).dir, "task_queue"
    )
    tasks_df.write.partitionBy("site_id", "task_type").parquet(
        f"{tmp_path}/task_queue.parquet"
    )

    for _ in range(2):
        assert maintenance.purge_retried_tasks(
            spark, str(tmp_path), f"{tmp_path}/store"
        ).isEmpty()
    store = stores.Store(spark, str(tmp_path), f"{tmp_path}/store")
    assert store.partitioning("task_queue") == ["site_id", "task_type"]
    assert sorted(store.read("task_queue").dtypes) == sorted(tasks_df.dtypes)


def test_purge_collects_row_counts_during_write(spark, tmp_path):
    links = [make_link_row("DWLicense", uid=uid) for uid in (1, 2, 2, None)] + [
        make_link_row("Other", uid=2)
    ]
    source_dir = write_tables(
        tmp_path / "in", link_rows=links, user_accounts=[(2,), (3,)]
    ).dir

    tables = ["DWLicense", "DWUser"]
    counts_df = maintenance.purge_uid_range(
        spark, source_dir, str(tmp_path), 2, 2, tables
    )

    assert counts_df.inputFiles() == []
    assert_rows_equal(counts_df, [("DWLicense", 4, 2, 2), ("DWUser", 2, 1, 1)])


def test_new_table_versions_have_bloom_filters_on_uid(spark, tmp_path):
    users = [(uid * 7919 % 5000,) for uid in range(5000)]
    source_dir = write_tables(tmp_path / "in", user_accounts=users).dir
    maintenance.purge_uid_range(spark, source_dir, str(tmp_path), 2000, 2000)

    purged_uid_df = read_published_table(spark, tmp_path, "user_accounts").filter(
        "uid = 2000"
    )
    assert (purged_uid_df.collect(), get_scanned_row_count(purged_uid_df)) == ([], 0)


def test_find_latest_snapshot_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(ValueError, match="holds no system_settings"):
        stores.find_latest_snapshot_for_table(spark, str(tmp_path), "system_settings")
