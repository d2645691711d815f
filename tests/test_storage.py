import math
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabinetry.operators import equivalent_sql, storage
from cabinetry.sources.tables import STANDARD_TABLES
from tests.support import assert_rows_equal, write_rows, write_tables


@pytest.mark.parametrize(
    "job",
    [
        storage.storage_space_report,
        storage.reclaimable_space_totals,
        storage.table_footprint,
        storage.cabinet_storage_growth,
    ],
)
def test_storage_reports_match_equivalent_sql(spark, dataset, job):
    query = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(query))


def test_cli_applies_custom_rules_and_writes_sorted_report(spark, tmp_path):
    data = write_tables(
        tmp_path,
        db_catalog=[
            ("b", "dbo", "tmp]1", [], [(1, 100, 3072), (2, 100, 1024)]),
            ("b", "dbo", "TMP2", [], [(0, 5, 131_072)]),
            ("a", "dbo", "log", [], [(0, 1, 1)]),
            ("dwdata", "dbo", "x_AUD", [], [(0, 1, 1)]),
        ],
    )
    rule_args = ["--rule", "B", "tmp%", "temp", "DROP TABLE {table}"]
    rule_args += ["--rule", "a", "log", "log", "Ask"]
    storage.main(["storage_space_report", data.dir, f"{tmp_path}/out", *rule_args])

    assert [
        tuple(row.values()) for row in pq.read_table(tmp_path / "out").to_pylist()
    ] == [
        ("a", "log", "Ask", 1, Decimal("0.0000")),
        ("b", "TMP2", "DROP TABLE [dbo].[TMP2]", 5, Decimal("1.0000")),
        ("b", "tmp]1", "DROP TABLE [dbo].[tmp]]1]", 100, Decimal("0.0313")),
    ]


def expected_file_stats(input_dir, table_name, relative_path, row_count):
    size_bytes = Path(input_dir, relative_path).stat().st_size
    return (
        table_name,
        relative_path,
        0,
        row_count,
        size_bytes,
        math.ceil(size_bytes / 8192),
    )


def test_data_file_stats_for_single_file_tables(spark, dataset):
    expected = [
        expected_file_stats(dataset.dir, name, f"{name}.parquet", len(dataset[name]))
        for name in STANDARD_TABLES
    ]
    assert_rows_equal(storage.data_file_stats(spark, dataset.dir), expected)


def test_data_file_stats_includes_empty_and_nested_files_and_skips_hidden(
    spark, tmp_path
):
    input_dir = tmp_path / "in put"
    visible_files = {"a b+c%20.parquet": 2, "none.parquet": 0, "day=1/part.parquet": 3}
    hidden_files = {
        "_SUCCESS": 1,
        ".part.crc": 1,
        "_common_metadata": 0,
        "_temporary/0/part.parquet": 1,
    }
    for name, row_count in {**visible_files, **hidden_files}.items():
        write_rows(
            input_dir / "role_defs.parquet" / name,
            "role_defs",
            [(n,) for n in range(row_count)],
        )

    expected = [
        expected_file_stats(
            input_dir, "role_defs", f"role_defs.parquet/{name}", row_count
        )
        for name, row_count in visible_files.items()
    ]
    assert_rows_equal(
        storage.data_file_stats(spark, f"{input_dir}/", ["role_defs"]), expected
    )
