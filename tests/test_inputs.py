"""Tests for reading tables from catalog names, paths or both, and for content fingerprints."""

import re

import pytest
from pyspark.sql.functions import col

from cabinetry.operators import access, health, imports, key_search, storage
from cabinetry.plans import equivalent_sql, warehouse
from cabinetry.sources import inputs, layout
from cabinetry.streaming import monitors
from tests.support import assert_rows_equal, get_scanned_row_count


@pytest.fixture(scope="module")
def by_name(spark, awkward):
    database = warehouse.create_scratch_database(spark, "named")
    warehouse.load_into_catalog(spark, awkward.dir, database)
    return f"catalog:{database}"


def test_catalog_load_preserves_rows_and_reports_counts(spark, dataset):
    database = warehouse.create_scratch_database(spark, "loaded")
    report_df = warehouse.load_into_catalog(spark, dataset.dir, database)

    assert_rows_equal(report_df, dataset.sql(equivalent_sql.LOADED_TABLES))
    for name in ("audit_log", "link_rows"):
        columns = inputs.read_table(spark, dataset.dir, name).columns
        assert_rows_equal(
            spark.table(f"{database}.{name}").select(*columns), dataset[name]
        )
    partition_cols = inputs.partition_columns(spark, f"catalog:{database}.audit_log")
    assert partition_cols == ["object_type", "event_type"]


def test_catalog_load_resumes_but_rejects_different_export(spark, awkward, sample):
    database = warehouse.create_scratch_database(spark, "resumed")
    warehouse.load_into_catalog(spark, awkward.dir, database, ["audit_log"])
    report_df = warehouse.load_into_catalog(
        spark, awkward.dir, database, ["audit_log", "role_defs"]
    )

    expected = [len(awkward["audit_log"]), len(awkward["role_defs"])]
    assert [row.row_count for row in report_df.collect()] == expected
    with pytest.raises(ValueError, match="other rows"):
        warehouse.load_into_catalog(spark, sample.dir, database, ["audit_log"])


@pytest.mark.parametrize(
    "job",
    [
        access.access_audit_report,
        health.health_report,
        imports.hourly_import_speed,
        key_search.uid_search_candidates,
        key_search.search_key_by_schema,
        monitors.stream_task_backlog,
    ],
)
def test_catalog_and_path_sources_return_same_rows(spark, awkward, by_name, job):
    assert_rows_equal(job(spark, by_name), job(spark, awkward.dir).collect())


def test_catalog_source_prunes_partitions_and_columns(spark, by_name, capsys):
    access.rename_history(spark, by_name).explain("formatted")

    plan = capsys.readouterr().out
    (filters,) = re.findall(r"PartitionFilters: \[(.*)\]", plan)
    assert re.search(r"object_type#\d+ = 2", filters) and re.search(
        r"event_type#\d+ = 1", filters
    )
    assert "user_initiated" not in plan and "password_change" not in plan


def test_data_file_stats_supports_catalog_tables(spark, awkward, by_name):
    files = storage.data_file_stats(spark, by_name, ["audit_log"]).collect()
    assert sum(file.row_count for file in files) == len(awkward["audit_log"])
    assert all(file.file_path.startswith("audit_log/object_type=") for file in files)


def test_source_can_mix_views_tables_and_paths(spark, awkward, by_name, tmp_path):
    inputs.read_table(spark, awkward.dir, "group_defs").createOrReplaceTempView(
        "all_groups"
    )
    source_spec = (
        f"{awkward.dir},group_defs=catalog:all_groups,link_rows={by_name}.link_rows"
    )
    access.main(["group_summary", source_spec, f"{tmp_path}/out"])

    expected = access.group_summary(spark, awkward.dir).collect()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_parses_cli_source_argument():
    assert inputs.parse_source("/data/a,b/day=1") == "/data/a,b/day=1"
    assert inputs.parse_source("audit_log=/logs/day=1") == {"audit_log": "/logs/day=1"}
    assert (
        inputs.parse_source("catalog:d,audit_log=/x")["role_defs"]
        == "catalog:d.`role_defs`"
    )
    with pytest.raises(ValueError, match="no location for role_defs"):
        inputs.get_table_location({"audit_log": "/x"}, "role_defs")


def test_path_source_preserves_declared_partition_column_types(spark, tmp_path):
    df = spark.createDataFrame(
        [("007", 1, 5)], "task_type string, site_id long, task_id long"
    )
    df.write.partitionBy("task_type", "site_id").parquet(
        f"{tmp_path}/task_queue.parquet"
    )

    loaded_df = inputs.read_table(spark, str(tmp_path), "task_queue").select(
        *df.columns
    )
    assert (loaded_df.dtypes, loaded_df.collect()) == (df.dtypes, df.collect())


def test_content_fingerprint_depends_only_on_row_values(spark):
    def fingerprint(rows, schema="a int, b int, c map<string, int>"):
        return inputs.content_mark(spark.createDataFrame(rows, schema))

    rows = [(1, None, {"k": 1}), (2, 3, None)]
    reordered_rows = [row[::-1] for row in rows[::-1]]
    assert fingerprint(rows) == fingerprint(
        reordered_rows, "c map<string, int>, B bigint, a bigint"
    )
    variants = [
        [],
        rows * 2,
        [(None, 1, {"k": 1}), rows[1]],
        [(1, None, {"k": 2}), rows[1]],
    ]
    assert len({fingerprint(rows), *map(fingerprint, variants)}) == 5


def test_bloom_filter_skips_row_groups_that_min_max_stats_cannot(spark, tmp_path):
    # Unsorted even uids, with too many distinct values per file for Parquet dictionary encoding.
    df = spark.range(0, 800_000, numPartitions=4).select(
        (col("id") * 7919 % 800_000 * 2).alias("uid")
    )
    df.write.parquet(f"{tmp_path}/plain")
    layout.write_table(df, f"{tmp_path}/indexed")

    def lookup(table, uid):
        matches_df = spark.read.parquet(f"{tmp_path}/{table}").filter(col("uid") == uid)
        return len(matches_df.collect()), get_scanned_row_count(matches_df)

    missing_uids = range(777_001, 777_021, 2)
    assert lookup("plain", missing_uids[0]) == (0, 800_000)
    # Allow for the Bloom filter's false positive rate of about 1%.
    assert sum(lookup("indexed", uid)[1] for uid in missing_uids) <= 400_000
    assert lookup("indexed", 777_778) == (1, 200_000)
