"""Storage usage reports computed from the session's live catalog rather than an export.

Catalog statistics are missing or stale unless every table is analyzed after every change, so tables
are measured directly: sizes come from file listings and Parquet row counts from file footers. Plain
Parquet tables share scans; when there are thousands of them, Spark tasks list the files and read
the footers without a scan.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, lit, struct

from cabinetry.operators import storage
from cabinetry.sources.catalog import TableInfo, build_catalog_df, list_catalog_tables
from cabinetry.sources.footers import footer_sizes, has_readable_footers
from cabinetry.sources.many_tables import Tally, totals_by_table
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.staging import StagedTable
from cabinetry.sources.tables import TABLE_KEY

# Formats whose scans expose each row's source file path and size through the _metadata column.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text", "xml")
# Above this many plain Parquet tables, planning the scans takes longer than reading the tables.
MAX_SCANNED_TABLES = 2000


def _file_sizes(rows: DataFrame, owner: Column) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    page_count = ceil(metadata["file_size"] / storage.PAGE_BYTES).alias(
        "reserved_page_count"
    )
    files_df = rows.select(owner, metadata["file_path"].alias("file_path"), page_count)
    return (
        files_df.groupBy(*files_df.columns)
        .agg(count("*").alias("row_count"))
        .drop("file_path")
    )


# A read schema with only a nonexistent column lets one scan count rows across all tables.
TABLE_SIZES = Tally(
    ["row_count", "reserved_page_count"],
    lambda table: "no_such_column int",
    _file_sizes,
)


def _compute_table_sizes(
    spark: SparkSession, tables: Sequence[TableInfo], share_scans: bool
) -> DataFrame:
    """Compute `TABLE_SIZES` for every table, scanning those not resolved from Parquet footers."""
    parquet_tables = [
        table for table in tables if share_scans and has_readable_footers(table)
    ]
    if len(parquet_tables) <= MAX_SCANNED_TABLES:
        return totals_by_table(spark, tables, TABLE_SIZES, share_scans)

    sizes_df = footer_sizes(spark, parquet_tables, storage.PAGE_BYTES)
    sizes_df = StagedTable(sizes_df, scratch_dir(spark, "footer_sizes")).rows
    needs_scan = col("row_count").isNull()
    unresolved_locations = (
        sizes_df.filter(needs_scan).select("location").toArrow()["location"].to_pylist()
    )
    resolved_locations = {table.location for table in parquet_tables}.difference(
        unresolved_locations
    )
    tables_to_scan = [
        table for table in tables if table.location not in resolved_locations
    ]
    return sizes_df.filter(~needs_scan).unionByName(
        totals_by_table(spark, tables_to_scan, TABLE_SIZES)
    )


def measured_catalog(
    spark: SparkSession, database_pattern: str = "*", share_scans: bool = True
) -> DataFrame:
    """Build a ``db_catalog`` DataFrame for the matching databases, usable by any job on that table.

    A file-based table has one ``partition_list`` entry: index 0, its row count and its page count.
    Each file is rounded up to whole pages; files with no rows or outside the partitions registered
    in the catalog are excluded. Views and tables stored in external systems use no storage here
    and have no entries.
    """
    tables = list_catalog_tables(spark, database_pattern)
    file_tables = [table for table in tables if table.provider in FILE_FORMATS]
    sizes_df = _compute_table_sizes(spark, file_tables, share_scans)

    partition_stats = struct(lit(0).alias("index_id"), *TABLE_SIZES.amounts)
    partitions = F.filter(
        array(partition_stats), lambda stats: stats["row_count"].isNotNull()
    )
    return (
        build_catalog_df(spark, tables)
        .join(sizes_df, "location", "left")
        .select(*TABLE_KEY, "column_list", partitions.alias("partition_list"))
    )


def live_storage_space_report(
    spark: SparkSession,
    database_pattern: str = "*",
    share_scans: bool = True,
    rules: Sequence[storage.ShrinkRule] = storage.SHRINK_RULES,
) -> DataFrame:
    """List reclaimable tables in the matching databases and how to shrink them, largest first."""
    return storage.find_reclaimable_tables(
        measured_catalog(spark, database_pattern, share_scans), rules
    )


def live_table_footprint(
    spark: SparkSession, database_pattern: str = "*", share_scans: bool = True
) -> DataFrame:
    """Return row count, size and per-database size rank for each table in matching databases."""
    catalog_df = measured_catalog(spark, database_pattern, share_scans)
    # Materialize first: the ranking reads its input several times and would recompute every size.
    return storage.rank_tables_by_size(
        StagedTable(catalog_df, scratch_dir(spark, "live_catalog")).rows
    )


def main(argv: list[str] | None = None) -> None:
    jobs = [measured_catalog, live_storage_space_report, live_table_footprint]
    jobs = {job.__name__: job for job in jobs}
    parser = argparse.ArgumentParser(
        description="Measure the tables of the session's catalog."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "database_pattern", help="the databases to measure, such as 'dw*' or '*'"
    )
    parser.add_argument("output_dir", help="new folder for the report")
    parser.add_argument("--own-scans", dest="share_scans", action="store_false")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(args.job).getOrCreate()
    jobs[args.job](spark, args.database_pattern, args.share_scans).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
