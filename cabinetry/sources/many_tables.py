"""Aggregate any number of tables while keeping the query plan size bounded.

Each scan costs tens of milliseconds of driver planning time and at least one task, however small
the table is. Plain Parquet tables with the same required columns therefore share one scan,
regardless of their other columns, and each row is attributed to a table by its file path. With many
tables, a few scans run concurrently and only their aggregates are materialized.

Views, partitioned tables and other formats are scanned individually, a bounded number per job.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, regexp_replace, when

from cabinetry.functions.threads import map_in_threads
from cabinetry.functions.unions import union_all
from cabinetry.sources.catalog import TableInfo, unless_dropped
from cabinetry.sources.inputs import read_location
from cabinetry.sources.snapshots import resolve_hadoop_path, scratch_dir
from cabinetry.sources.staging import StagedTable

TABLES_PER_SCAN = 10_000
SCANS_PER_JOB = 64
# Above this many tables, shared scans are materialized eagerly, a few at a time.
MAX_LAZY_TABLES = 2000
SCANS_AT_A_TIME = 3


class Tally(NamedTuple):
    """Defines the metrics to sum. ``needed_schema`` returns a table's required columns as DDL.

    ``amounts_of`` takes a DataFrame and a grouping key column, and returns any number of rows with
    that key and the metric columns named in ``amounts``.
    """

    amounts: Sequence[str]
    needed_schema: Callable[[TableInfo], str]
    amounts_of: Callable[[DataFrame, Column], DataFrame]

    def totals(self, dfs: Sequence[DataFrame], key: str = "location") -> DataFrame:
        return (
            union_all(dfs).groupBy(key).agg(*(F.sum(c).alias(c) for c in self.amounts))
        )


@contextmanager
def _small_table_scan_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task list and read many small tables, and disable the listing cache.

    By default, Spark starts one listing task per path and assumes an open cost of 4 MB per file.
    The settings are session-wide, so they also affect concurrent queries in other threads.
    """
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_path_depth_parity(table: TableInfo) -> int:
    """Return the parity of the table's path depth.

    A file and its parent directory differ in parity, so grouping by it prevents a scan from
    including both and reading the file twice.
    """
    return table.files.uri.count("/") % 2


def _aggregate_in_shared_scan(
    spark: SparkSession, tables: Sequence[TableInfo], tally: Tally
) -> DataFrame:
    """Return per-file totals for tables with the same required columns and path depth parity."""
    paths = sorted({table.files.path for table in tables})
    df = spark.read.schema(tally.needed_schema(tables[0])).parquet(*paths)
    file_path = df.metadataColumn("_metadata")["file_path"]
    is_table_path = regexp_count("file", lit("/")) % 2 == _get_path_depth_parity(
        tables[0]
    )
    table_uri = when(is_table_path, col("file")).otherwise(
        regexp_replace("file", "/[^/]+$", "")
    )
    location_lookup = {
        "uri": [table.files.uri for table in tables],
        "location": [table.location for table in tables],
    }
    return (
        tally.totals([tally.amounts_of(df, file_path.alias("file"))], "file")
        .withColumn("uri", table_uri)
        .join(spark.createDataFrame(pa.table(location_lookup)), "uri")
        .select("location", *tally.amounts)
    )


def totals_by_table(
    spark: SparkSession,
    tables: Sequence[TableInfo],
    tally: Tally,
    share_scans: bool = True,
) -> DataFrame:
    """Return one row per table with its ``location`` and the sum of each metric (0 if empty).

    If ``share_scans`` is false, every table is read through the catalog, which is required when the
    catalog enforces permissions or row filters. Totals are null (unknown) for a table that cannot
    be read because it was dropped concurrently or is a view of a dropped table.
    """
    tables = list({table.location: table for table in tables}.values())
    scan_groups = defaultdict(list)
    unshared_locations = []
    dropped_locations = set()
    for table in tables:
        if share_scans and table.files:
            scan_groups[
                tally.needed_schema(table), _get_path_depth_parity(table)
            ].append(table)
        else:
            unshared_locations.append(table.location)

    def scan_table(location: str) -> DataFrame | None:
        df = unless_dropped(read_location, spark, location)
        if df is None:
            dropped_locations.add(location)
            return None
        return tally.amounts_of(df, lit(location).alias("location"))

    def scan_individually(locations: Sequence[str]) -> list[DataFrame]:
        return [
            scan
            for scan in map_in_threads(spark, scan_table, locations)
            if scan is not None
        ]

    def path_exists(table: TableInfo) -> bool:
        file_system, path = resolve_hadoop_path(spark, table.files.path)
        return file_system.exists(path)

    def scan_batch(batch: Sequence[TableInfo]) -> DataFrame | None:
        try:
            return _aggregate_in_shared_scan(spark, batch, tally)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        # Only the catalog can tell whether a table with a missing path is empty or dropped.
        exists_flags = map_in_threads(spark, path_exists, batch)
        unshared_locations.extend(
            [table.location for table, exists in zip(batch, exists_flags) if not exists]
        )
        existing_tables = [
            table for table, exists in zip(batch, exists_flags) if exists
        ]
        return (
            _aggregate_in_shared_scan(spark, existing_tables, tally)
            if existing_tables
            else None
        )

    def materialize_batch(batch: Sequence[TableInfo]) -> DataFrame | None:
        scan = scan_batch(batch)
        return (
            None
            if scan is None
            else StagedTable(scan, scratch_dir(spark, "scan_totals")).rows
        )

    batches = [
        group[start : start + TABLES_PER_SCAN]
        for group in scan_groups.values()
        for start in range(0, len(group), TABLES_PER_SCAN)
    ]
    scan_fn = (
        scan_batch if sum(map(len, batches)) <= MAX_LAZY_TABLES else materialize_batch
    )
    with _small_table_scan_config(spark):
        scans = map_in_threads(spark, scan_fn, batches, SCANS_AT_A_TIME)
    scans = [scan for scan in scans if scan is not None]
    if len(unshared_locations) <= SCANS_PER_JOB:
        scans += scan_individually(unshared_locations)
    else:
        staging_dir = scratch_dir(spark, "table_totals")
        for start in range(0, len(unshared_locations), SCANS_PER_JOB):
            if table_scans := scan_individually(
                unshared_locations[start : start + SCANS_PER_JOB]
            ):
                tally.totals(table_scans).write.parquet(
                    f"{staging_dir}/first_table={start}"
                )
        if not dropped_locations.issuperset(unshared_locations):
            scans.append(spark.read.parquet(staging_dir).drop("first_table"))

    locations = pa.array([table.location for table in tables], pa.string())
    defaults = pa.array(
        [None if table.location in dropped_locations else 0 for table in tables],
        pa.int64(),
    )
    default_totals = pa.table(
        {"location": locations, **dict.fromkeys(tally.amounts, defaults)}
    )
    return tally.totals([spark.createDataFrame(default_totals), *scans])
