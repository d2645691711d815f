"""Tests for row counts and storage sizes of the tables currently in the session catalog."""

import math
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabinetry.operators import live_storage, storage
from cabinetry.plans.warehouse import create_scratch_database
from cabinetry.sources import catalog, footers, many_tables
from tests.support import assert_rows_equal


@pytest.fixture
def database(spark):
    return create_scratch_database(spark, "measured")


def create(spark, table, n_rows, using="parquet", comment=""):
    query = f"SELECT uuid() AS note, id AS _metadata, id % 3 AS n FROM range(0, {n_rows}, 1, 2)"
    spark.sql(f"CREATE TABLE {table} USING {using} COMMENT '{comment}' AS {query}")


def count_pages_on_disk(spark, table):
    table_dir = Path(
        unquote(urlparse(catalog.get_storage_path(spark, f"catalog:{table}")).path)
    )
    return sum(
        math.ceil(file.stat().st_size / 8192) for file in table_dir.rglob("part-*")
    )


def measured(spark, database, **options):
    rows = live_storage.measured_catalog(spark, database, **options).collect()
    return {
        row.table_name: [tuple(partition) for partition in row.partition_list]
        for row in rows
    }


@pytest.mark.parametrize("share_scans", [True, False])
def test_row_and_page_counts_match_files_for_each_table_type(
    spark, database, share_scans, monkeypatch
):
    monkeypatch.setattr(many_tables, "SCANS_PER_JOB", 4)
    formats = {
        "a": "parquet",
        "b": "parquet PARTITIONED BY (n)",
        "c": "orc",
        "d": "csv",
    }
    for name, using in formats.items():
        create(spark, f"{database}.{name}", 3000, using)
    spark.sql(f"CREATE TABLE {database}.no_rows (n int) USING parquet")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT n FROM {database}.a")

    assert measured(spark, database, share_scans=share_scans) == {
        **{
            name: [(0, 3000, count_pages_on_disk(spark, f"{database}.{name}"))]
            for name in formats
        },
        "no_rows": [(0, 0, 0)],
        "seen": [],
    }


def test_reports_use_source_table_names_and_reflect_truncation(spark, database):
    comment = catalog.format_copy_comment("DWData", "old]set", "Mail_AUD")
    create(spark, f"{database}.copy", 20_000, comment=comment)
    create(spark, f"{database}.queue", 4)
    create(spark, f"{database}.kept", 2000)
    rules = [
        *storage.SHRINK_RULES,
        storage.ShrinkRule(database, "q%", "tasks", "Empty {table}"),
    ]
    size_gb = round(
        Decimal(count_pages_on_disk(spark, f"{database}.copy")) / 131_072, 4
    )

    expected = [
        ("DWData", "Mail_AUD", "TRUNCATE TABLE [old]]set].[Mail_AUD]", 20_000, size_gb),
        (database, "queue", "Empty [queue]", 4, Decimal("0.0000")),
    ]
    assert size_gb > 0
    assert_rows_equal(
        live_storage.live_storage_space_report(spark, database, rules=rules), expected
    )

    spark.sql(f"TRUNCATE TABLE {database}.queue")
    ranked_df = live_storage.live_table_footprint(spark, database)
    expected = [("Mail_AUD", 20_000, 1), ("kept", 2000, 1), ("queue", 0, 2)]
    assert_rows_equal(
        ranked_df.select("table_name", "total_rows", "size_rank"), expected
    )


def test_tables_with_different_schemas_share_one_scan(
    spark, database, tmp_path, capsys
):
    for i in range(20):
        pq.write_table(pa.table({f"c{i}": range(i + 1)}), tmp_path / f"{i}.parquet")
        statement = (
            f"CREATE TABLE {database}.t{i} (c{i} bigint) USING parquet LOCATION ?"
        )
        spark.sql(statement, [f"{tmp_path}/{i}.parquet"])

    live_storage.measured_catalog(spark, database).explain()
    (scan,) = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert "ReadSchema: struct<>" in scan
    assert measured(spark, database) == {f"t{n}": [(0, n + 1, 1)] for n in range(20)}


def test_task_count_is_bounded_for_many_small_tables(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(many_tables, "MAX_LAZY_TABLES", 100, raising=False)
    monkeypatch.setattr(many_tables, "TABLES_PER_SCAN", 200)
    for i in range(400):
        pq.write_table(pa.table({"n": range(i + 1)}), tmp_path / f"{i}.parquet")
        statement = f"CREATE TABLE {database}.t{i} (n bigint) USING parquet LOCATION ?"
        spark.sql(statement, [f"{tmp_path}/{i}.parquet"])
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    tracker = sc.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", database)
    try:
        rows = live_storage.live_table_footprint(spark, database).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(database)
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 4 * sc.defaultParallelism
    assert {r.table_name: r.total_rows for r in rows} == {
        f"t{n}": n + 1 for n in range(400)
    }
    assert spark.conf.getAll == original_conf


def test_large_catalog_scans_only_tables_without_footer_stats(
    spark, database, tmp_path, monkeypatch
):
    row_counts = {
        "one/a.parquet": 3,
        "odd näme%20/a.parquet": 5000,
        "odd näme%20/_b=1.parquet": 2,
        "mixed/a.parquet": 7,
        "mixed/no_rows.parquet": 0,
        "mixed/_hidden.parquet": 11,
        "mixed/.hidden.parquet": 13,
        "mixed/b.parquet._COPYING_": 17,
        "nested/a.parquet": 4,
        "nested/_temporary/a.parquet": 19,
        **{f"many/{i}.parquet": 1 for i in range(4)},
    }
    for name, n_rows in row_counts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(
            pa.table({"n": pa.array(range(n_rows), pa.int64())}), tmp_path / name
        )
    (tmp_path / "mixed/no_bytes.parquet").touch()
    (tmp_path / "bare").mkdir()
    paths = {
        name: name for name in ("one", "mixed", "nested", "many", "bare", "missing")
    }
    paths |= {"twin": "one", "file": "one/a.parquet", "odd": "odd näme%20"}
    for name, path in paths.items():
        statement = (
            f"CREATE TABLE {database}.{name} (n bigint) USING parquet LOCATION ?"
        )
        spark.sql(statement, [f"{tmp_path}/{path}"])
    create(spark, f"{database}.parted", 30, "parquet PARTITIONED BY (n)")
    scan_stats = measured(spark, database)
    scanned_tables = []

    def spy_totals_by_table(spark, tables, *args):
        scanned_tables.extend(table.names[2] for table in tables)
        return many_tables.totals_by_table(spark, tables, *args)

    monkeypatch.setattr(live_storage, "totals_by_table", spy_totals_by_table)
    monkeypatch.setattr(live_storage, "MAX_SCANNED_TABLES", 5)
    monkeypatch.setattr(footers, "MAX_FILES", 3)

    assert measured(spark, database) == scan_stats
    assert sorted(scanned_tables) == ["many", "missing", "nested", "parted"]
    assert scan_stats["mixed"] == [(0, 7, 1)] and scan_stats["odd"][0][1] == 5002

    scanned_tables.clear()
    assert measured(spark, database, share_scans=False) == scan_stats
    assert sorted(scanned_tables) == sorted(scan_stats)


def test_footer_sizes_returns_nulls_for_corrupt_file(spark, tmp_path):
    # The corrupt file is synthetic test data. Null sizes signal a fallback to a table scan.
    (tmp_path / "a.parquet").write_bytes(b"PAR1 cut short")
    location = catalog.ParquetLocation(f"file:{tmp_path}", f"file:{tmp_path}")
    table = catalog.TableInfo(
        "damaged", (None, None, "damaged"), {}, location, "parquet"
    )

    assert_rows_equal(
        footers.footer_sizes(spark, [table], 8192), [("damaged", None, None)]
    )


def test_cli_writes_catalog_readable_by_export_jobs(spark, database, tmp_path):
    assert measured(spark, database) == {}
    create(spark, f"{database}.only", 5)
    live_storage.main(["measured_catalog", database, f"{tmp_path}/db_catalog.parquet"])

    totals_df = storage.reclaimable_space_totals(spark, str(tmp_path))
    assert_rows_equal(totals_df.select("table_count", "total_rows"), [(1, 5)] * 3)
