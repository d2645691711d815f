"""Load an export into the session catalog, with table layouts optimized for report queries.

Most reports filter by audit event type, source table or user. The audit log is therefore
partitioned by object type and event type, unioned tables are sorted by source table within each
file, and user ID columns get Bloom filters. None of this requires a shuffle.
"""

import argparse
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cabinetry.functions.threads import map_in_threads
from cabinetry.sources.inputs import (
    Source,
    add_source_argument,
    content_mark,
    quote_identifier,
    read_table,
)
from cabinetry.sources.layout import LOOKUP_KEYS, create_bloom_filter_writer
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.tables import STANDARD_TABLES, TABLE_KEY


class TableLayout(NamedTuple):
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


# Avoid string partition columns: partition paths cannot distinguish an empty string from null.
TABLE_LAYOUTS = {
    "audit_log": TableLayout(
        partition_by=("object_type", "event_type"), sort_by=("logged_at",)
    ),
    "link_rows": TableLayout(sort_by=tuple(TABLE_KEY)),
    "system_rows": TableLayout(sort_by=("source_table", "site_id")),
    "cabinet_docs": TableLayout(sort_by=("stored_at",)),
    "task_queue": TableLayout(sort_by=("site_id",)),
    "server_log": TableLayout(sort_by=("site_id", "log_date")),
}


def create_scratch_database(spark: SparkSession, job_name: str) -> str:
    """Create a uniquely named database in a scratch directory and return its name."""
    database = f"{job_name}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {quote_identifier(database)} LOCATION ?",
        [scratch_dir(spark, job_name)],
    )
    return database


def _load_table(df: DataFrame, table_name: str, layout: TableLayout) -> int:
    """Create a table, visible in the catalog only once fully written, and return its row count."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table_name):
        if content_mark(spark.table(table_name)) != content_mark(df):
            raise ValueError(
                f"{table_name} already holds other rows; load into a new database"
            )
        return spark.table(table_name).count()

    observation = Observation()
    sort_columns = [*layout.partition_by, *layout.sort_by]
    df = df.observe(observation, count("*").alias("rows"))
    writer = create_bloom_filter_writer(
        df.sortWithinPartitions(*sort_columns) if sort_columns else df
    )
    writer.saveAsTable(
        table_name, format="parquet", partitionBy=list(layout.partition_by) or None
    )
    return observation.get["rows"]


def load_into_catalog(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    tables: Sequence[str] = STANDARD_TABLES,
) -> DataFrame:
    """Copy tables into a database that can then be used as the source ``catalog:<database>``.

    Returns each table's row count and layout. Without ``database``, performs a trial load into a
    scratch database. Nothing is overwritten: a rerun after an interruption skips tables that are
    already loaded, and raises ValueError if an existing table has different contents.
    """
    if database is None:
        database = create_scratch_database(spark, "export")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")

    def load_and_summarize(table_name: str) -> dict:
        df = read_table(spark, source, table_name)
        layout = TABLE_LAYOUTS.get(table_name, TableLayout())
        return {
            "table_name": table_name,
            "row_count": _load_table(
                df, quote_identifier(database, table_name), layout
            ),
            "partition_columns": ", ".join(layout.partition_by),
            "sort_columns": ", ".join(layout.sort_by),
            "bloom_filter_columns": ", ".join(
                key for key in LOOKUP_KEYS if key in df.columns
            ),
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(map_in_threads(spark, load_and_summarize, tables))
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load an export into the catalog.")
    subparsers = parser.add_subparsers(dest="job", required=True)
    load_parser = subparsers.add_parser("load_into_catalog")
    add_source_argument(load_parser)
    load_parser.add_argument("database", help="database to create the tables in")
    load_parser.add_argument("--tables", nargs="+", default=STANDARD_TABLES)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    load_into_catalog(spark, args.source, args.database, args.tables).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
