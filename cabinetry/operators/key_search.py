"""Search for a user id in an export, a set of tables, or the session's live catalog.

The source has thousands of narrow tables. An export unions them into ``link_rows``, so searching it
takes one filtered scan and a join with the exported catalog. Tables stored separately are selected
by inspecting their schemas, and their matches are counted by `key_counts`.
"""

import argparse
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    lit,
    lower,
    sort_array,
    when,
)

from cabinetry.functions.unions import union_all
from cabinetry.operators.key_counts import count_key_occurrences
from cabinetry.sources.catalog import (
    TableInfo,
    build_catalog_df,
    describe_tables,
    list_catalog_tables,
)
from cabinetry.sources.inputs import (
    Source,
    add_source_argument,
    get_table_location,
    read_table,
)
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.tables import (
    STANDARD_TABLES,
    SYSTEM_DATABASE,
    SYSTEM_SCHEMA,
    TABLE_KEY,
    is_system_table,
)

SEARCHED_DATABASES = ("dwsystem", "dwdata", "dwworkflowengine", "dwnotification")
SEARCHED_UID = 4
KEY_SEARCHES = (("UID", SEARCHED_UID), ("SITE_ID", 1))
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# User directory tables from which a purge deletes a user's rows.
USER_TABLES = (
    "DWClientLicense",
    "DWFCProfileToUser",
    "DWFCSettingsToUser",
    "DWGeneralProfileToUser",
    "DWUserSettings",
    "DWUserToGroup",
    "DWUserToRole",
    "DWUserTokenIdentity",
    "DWSSOExcludedUser",
    "DwResetPasswordToken",
    "DWLicense",
    "DWSystemUser",
    "DWUser",
)


def build_column_inventory(
    catalog_df: DataFrame,
    column_name: str = "UID",
    databases: Sequence[str] = SEARCHED_DATABASES,
    *extra_columns: str,
) -> DataFrame:
    """List catalog columns named ``column_name`` (case-insensitive) with an ``is_searched`` flag.

    Only ``int`` columns hold user ids; wider or text columns with the same name are unrelated.
    """
    in_databases = lower("database_name").isin([name.lower() for name in databases])
    return (
        catalog_df.select(*TABLE_KEY, *extra_columns, inline("column_list"))
        .filter(lower("column_name") == column_name.lower())
        .withColumn("is_searched", lower("data_type").eqNullSafe("int") & in_databases)
    )


def find_key_tables(catalog_df: DataFrame) -> DataFrame:
    """Return the qualified names of the tables included in the user id search."""
    return (
        build_column_inventory(catalog_df)
        .filter(col("is_searched"))
        .select(*TABLE_KEY)
        .distinct()
    )


def uid_rows(
    users_df: DataFrame, links_df: DataFrame, system_rows_df: DataFrame
) -> DataFrame:
    """Return the uid of every exported row with its source database, schema and table name."""
    directory_df = (
        system_rows_df.filter(col("source_table") == "DWSystemUser")
        .select(col("source_table").alias("table_name"), "uid")
        .unionByName(users_df.select(lit("DWUser").alias("table_name"), "uid"))
        .withColumns(
            {"database_name": lit(SYSTEM_DATABASE), "schema_name": lit(SYSTEM_SCHEMA)}
        )
    )
    return links_df.select(*TABLE_KEY, "uid").unionByName(directory_df)


def uid_column_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every UID column in the catalog with its type and whether `find_uid` searches it."""
    catalog_df = read_table(spark, source, "db_catalog")
    return build_column_inventory(catalog_df)


def uid_search_candidates(
    spark: SparkSession, source: Source, uid: int = SEARCHED_UID
) -> DataFrame:
    """Count the rows matching ``uid`` in every candidate table, including those with no matches."""
    catalog_df = read_table(spark, source, "db_catalog")
    users_df = read_table(spark, source, "user_accounts")
    links_df = read_table(spark, source, "link_rows")
    system_rows_df = read_table(spark, source, "system_rows")

    counts_df = (
        uid_rows(users_df, links_df, system_rows_df)
        .filter(col("uid") == uid)
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("match_count"))
    )
    return (
        find_key_tables(catalog_df)
        .join(counts_df, TABLE_KEY, "left")
        .fillna({"match_count": 0})
    )


def find_uid(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    uid: int = SEARCHED_UID,
) -> DataFrame:
    """Write match counts for all searched tables and return the tables that contain ``uid``."""
    output_dir = output_dir or scratch_dir(spark, "find_uid")
    uid_search_candidates(spark, source, uid).write.parquet(output_dir)
    return spark.read.parquet(output_dir).filter(col("match_count") > 0)


def purge_leftovers(
    spark: SparkSession, source: Source, tables: Sequence[str] = USER_TABLES
) -> DataFrame:
    """Count the rows per user id that purging ``tables`` would orphan, and list their tables."""
    catalog_df = read_table(spark, source, "db_catalog")
    users_df = read_table(spark, source, "user_accounts")
    links_df = read_table(spark, source, "link_rows")
    system_rows_df = read_table(spark, source, "system_rows")

    is_purged = is_system_table(*tables)
    unpurged_table_name = when(~is_purged, concat_ws(".", *TABLE_KEY))
    return (
        uid_rows(users_df, links_df, system_rows_df)
        .filter(col("uid").isNotNull())
        .groupBy(*TABLE_KEY, "uid")
        .agg(count("*").alias("rows"))
        # The hint lets AQE split the skewed join partitions caused by the largest tables.
        .join(find_key_tables(catalog_df).hint("rebalance"), TABLE_KEY)
        .groupBy("uid")
        .agg(
            F.sum(when(is_purged, col("rows")).otherwise(0)).alias("covered_rows"),
            F.sum(when(~is_purged, col("rows"))).alias("leftover_rows"),
            sort_array(collect_set(unpurged_table_name)).alias("leftover_tables"),
        )
        .filter(col("leftover_rows") > 0)
    )


def search_key_by_schema(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = STANDARD_TABLES,
    searches: Sequence[tuple[str, int]] = KEY_SEARCHES,
) -> DataFrame:
    """Count matches for each (column, value) in ``searches`` in tables with that integer column.

    No exported catalog is required. Scans are shared across tables within each search, so this
    scales to thousands of tables.
    """
    table_infos = describe_tables(
        spark, [get_table_location(source, name) for name in tables]
    )
    name_lookup = {
        "table_name": list(tables),
        "location": [table.location for table in table_infos],
    }
    name_lookup = spark.createDataFrame(
        pa.table(name_lookup), "table_name string, location string"
    )

    def has_integer_column(table: TableInfo, column: str) -> bool:
        column_info = table.find_column(column)
        return column_info is not None and column_info[1] in INTEGER_TYPES

    count_dfs = [
        count_key_occurrences(
            spark,
            [t for t in table_infos if has_integer_column(t, column)],
            column,
            value,
        )
        .join(name_lookup, "location")
        .select(
            lit(column).alias("key_column"),
            "table_name",
            lit(value).cast("bigint").alias("key_value"),
            "match_count",
        )
        for column, value in searches
    ]
    return union_all(count_dfs)


# Live session catalog


def live_column_inventory(
    spark: SparkSession,
    column_name: str = "UID",
    databases: Sequence[str] = SEARCHED_DATABASES,
    database_pattern: str = "*",
) -> DataFrame:
    """Run `build_column_inventory` on the live catalog's tables in the matching databases."""
    catalog_df = build_catalog_df(spark, list_catalog_tables(spark, database_pattern))
    return build_column_inventory(catalog_df, column_name, databases)


def live_catalog_uid_search(
    spark: SparkSession,
    uid: int = SEARCHED_UID,
    databases: Sequence[str] = SEARCHED_DATABASES,
    database_pattern: str = "*",
    share_scans: bool = True,
) -> DataFrame:
    """Search the live catalog's tables for a user id; no export is required.

    Returns one row per table with a UID column in the databases matching the pattern: its database,
    schema and table name, ``uid_type``, ``is_searched`` and ``match_count``. A table is searched if
    the column is an int and its database is in ``databases`` (case-insensitive). The count is null
    for all other tables and for views over dropped tables. Tables with a comment from
    `catalog.format_copy_comment` are reported under their source names; the rest have no schema
    name.
    """
    tables = list_catalog_tables(spark, database_pattern)
    inventory_df = build_column_inventory(
        build_catalog_df(spark, tables), "UID", databases, "location"
    )

    locations = {
        row.location
        for row in inventory_df.filter("is_searched").select("location").collect()
    }
    candidate_tables = [table for table in tables if table.location in locations]
    counts_df = count_key_occurrences(spark, candidate_tables, "UID", uid, share_scans)
    # Force a sort-merge join: Spark estimates the size of the counts from the input file sizes, so
    # its choice of join strategy would otherwise vary.
    return inventory_df.join(counts_df.hint("merge"), "location", "left").select(
        *TABLE_KEY, col("data_type").alias("uid_type"), "is_searched", "match_count"
    )


def main(argv: list[str] | None = None) -> None:
    io_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(io_parser)
    io_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Find where a key occurs.")
    subparsers = parser.add_subparsers(dest="job", required=True)

    subparsers.add_parser("uid_column_inventory", parents=[io_parser])
    find_parser = subparsers.add_parser("find_uid", parents=[io_parser])
    find_parser.add_argument("--uid", type=int, required=True)
    purge_parser = subparsers.add_parser("purge_leftovers", parents=[io_parser])
    purge_parser.add_argument(
        "--tables", nargs="+", default=USER_TABLES, help="tables to be purged"
    )
    search_parser = subparsers.add_parser("search_key_by_schema", parents=[io_parser])
    search_parser.add_argument("--column", required=True)
    search_parser.add_argument("--value", type=int, required=True)
    search_parser.add_argument("--tables", nargs="+", default=STANDARD_TABLES)

    live_parser = argparse.ArgumentParser(add_help=False)
    live_parser.add_argument(
        "database_pattern", help="the databases to list, such as 'dw*' or '*'"
    )
    live_parser.add_argument("output_dir", help="new folder for the report")
    live_parser.add_argument(
        "--databases", nargs="+", default=SEARCHED_DATABASES, help="those to search"
    )
    live_inventory_parser = subparsers.add_parser(
        "live_column_inventory", parents=[live_parser]
    )
    live_inventory_parser.add_argument("--column", default="UID")
    live_search_parser = subparsers.add_parser(
        "live_catalog_uid_search", parents=[live_parser]
    )
    live_search_parser.add_argument("--uid", type=int, required=True)
    live_search_parser.add_argument(
        "--own-scans", dest="share_scans", action="store_false"
    )

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    if args.job == "uid_column_inventory":
        inventory_df = uid_column_inventory(spark, args.source)
        inventory_df.orderBy(*TABLE_KEY).write.parquet(args.output_dir)
    elif args.job == "find_uid":
        find_uid(spark, args.source, args.output_dir, args.uid)
    elif args.job == "purge_leftovers":
        purge_leftovers(spark, args.source, args.tables).write.parquet(args.output_dir)
    elif args.job == "live_column_inventory":
        inventory_df = live_column_inventory(
            spark, args.column, args.databases, args.database_pattern
        )
        inventory_df.orderBy(*TABLE_KEY).write.parquet(args.output_dir)
    elif args.job == "live_catalog_uid_search":
        search_args = args.uid, args.databases, args.database_pattern, args.share_scans
        live_catalog_uid_search(spark, *search_args).write.parquet(args.output_dir)
    else:
        searches = [(args.column, args.value)]
        counts_df = search_key_by_schema(spark, args.source, args.tables, searches)
        counts_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
