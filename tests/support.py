"""Test helpers for writing small input datasets and comparing results."""

from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabinetry.sources.snapshots import list_published_snapshots
from cabinetry.sources.tables import SCHEMAS


class Dataset:
    """An input directory with one Parquet file per table."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    @cache
    def __getitem__(self, table: str) -> list[Row]:
        return [
            Row(**row)
            for row in pq.read_table(f"{self.dir}/{table}.parquet").to_pylist()
        ]

    def sql(self, statement: str) -> list[Row]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{self.dir}/{table}.parquet'"
                )
            result = connection.sql(statement)
            return [Row(**dict(zip(result.columns, row))) for row in result.fetchall()]


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write rows (dicts or tuples in schema order) to one Parquet file; missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table: list) -> Dataset:
    """Create an input dataset, writing unspecified tables as empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return Dataset(folder)


def make_link_row(table: str, **columns) -> dict:
    return {
        "database_name": "dwsystem",
        "schema_name": "dbo",
        "table_name": table,
        **columns,
    }


def make_rename_xml(old_name: str, new_name: str) -> str:
    return f'<AuditEntryValue name="UsernameAudit.Property" oldValue="{old_name}" newValue="{new_name}"/>'


def assert_rows_equal(actual: DataFrame | list, expected) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    expected = list(expected)
    if isinstance(actual, DataFrame):
        if expected and hasattr(expected[0], "__fields__"):
            assert actual.columns == list(expected[0].__fields__)
        actual = actual.collect()

    def sort_rows(rows):
        return sorted(
            map(tuple, rows), key=lambda r: repr([v for v in r if type(v) is not float])
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )
    assert len(actual) == len(expected)


def read_published_table(spark: SparkSession, store: Path, table: str) -> DataFrame:
    """Read a table from the store's latest published snapshot."""
    return spark.read.parquet(
        f"{list_published_snapshots(spark, str(store))[-1].path}/{table}.parquet"
    )


def get_scanned_row_count(df: DataFrame) -> int:
    """Return the numOutputRows metric of an already collected DataFrame's only scan node."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def stopped_after_writing(path_part: str):
    """Inject a failure right after a Parquet write to a matching path; expect the block to raise."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        if path_part in path:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield
