"""Discover existing tables, their declared column types and their storage locations.

Nothing is cached between calls, so newly created or dropped tables are picked up immediately. Only
metadata is read. In a large database, plain Parquet tables are listed with a single statement; all
other tables are described individually in a small thread pool.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from cabinetry.functions.threads import map_in_threads
from cabinetry.sources.inputs import (
    CATALOG_PREFIX,
    parse_catalog_name,
    partition_columns,
    quote_identifier,
    read_location,
)
from cabinetry.sources.snapshots import resolve_hadoop_path
from cabinetry.sources.tables import TABLE_KEY

# Spark table names have no schema part and allow few characters, so a copied table can store its
# three-part source name in its comment. A property won't work: Spark redacts values like "...Token".
COPY_COMMENT_PATTERN = re.compile("Copy of " + r"\.".join([r"\[((?:[^]]|]])*)]"] * 3))

# Storage options that do not change how a table's files are read.
WRITE_OPTION_PATTERN = re.compile(
    r"path|compression|serialization\.format|parquet\.bloom\..*"
)
# Spark's readers treat a path containing any of these characters as a glob.
GLOB_CHARACTERS = frozenset("{}[]*?\\")
# A fully qualified path that is identical to its URI form.
PLAIN_URI_PATTERN = re.compile(
    r"(file:|[a-z][\w+.-]*://[\w.:@-]+)(/[\w=@+-][\w.=@+-]*)+", re.ASCII
)

# A database with more tables than this is listed with a single SHOW TABLE EXTENDED statement.
MAX_LOOKUPS = 64
# Patterns for that statement's output for an unpartitioned Parquet table. The output is unescaped
# text, so an entry is accepted only if every line matches.
COLUMN_LISTING_PATTERN = re.compile(
    r"^ \|-- (.+): (\w+)(?:\(\d+,\d+\))? \(nullable = \w+\)\n(?: \|    .+\n)*",
    re.MULTILINE,
)
TABLE_LISTING_PATTERN = re.compile(
    r"(?:(?:Catalog|Database|Table|Owner|Created Time|Last Access|Created By): .*\n)+"
    r"Type: (?:MANAGED|EXTERNAL)\n"
    r"Provider: (?i:parquet)\n"
    r"(?:(?:Num Buckets|Bucket Columns|Sort Columns): .*\n)*"
    r"(?:Comment: (?P<comment>.*)\n)?"
    r"(?:Table Properties: \[.*]\n)?"
    r"(?:Statistics: \d+ bytes.*\n)?"
    r"Location: (?P<path>.+)\n"
    r"(?:(?:Serde Library|InputFormat|OutputFormat): .*\n)*"
    r"(?:Storage Properties: \[(?P<options>.+)]\n)?"
    r"(?:Partition Provider: Catalog\n)?"
    r"Schema: root\n(?P<columns>(?s:.+))\n"
)
# Maps type names in SHOW TABLE EXTENDED output to those returned by DESCRIBE EXTENDED.
LISTING_TYPE_TO_SQL_TYPE = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "timestamp": "timestamp_ltz",
    **{
        name: name
        for name in ("boolean", "float", "double", "decimal", "string", "binary")
    },
    **{name: name for name in ("date", "timestamp_ntz", "array", "map", "struct")},
}

NOT_FOUND_ERROR_CLASSES = ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")
Answer = TypeVar("Answer")

COLUMN_LIST_TYPE = pa.list_(
    pa.struct([("column_name", pa.string()), ("data_type", pa.string())])
)


class ParquetLocation(NamedTuple):
    """A Parquet file or unpartitioned Parquet directory; ``uri`` is the form that file scans report.

    The path is not checked against storage, so it may be either kind or may not exist.
    """

    path: str
    uri: str


class TableInfo(NamedTuple):
    """Table metadata. ``names`` is (database, schema, table); ``columns`` maps names to declared types.

    ``files`` is set if reading those files directly returns exactly the table's rows. ``provider``
    is the table's format in lowercase, or empty for a view or a DataSource V2 table.
    """

    location: str
    names: tuple[str | None, str | None, str]
    columns: dict[str, str]
    files: ParquetLocation | None
    provider: str

    def find_column(self, name: str) -> tuple[str, str] | None:
        """Look up a column case-insensitively and return its declared name and type, or None."""
        return next(
            (
                column
                for column in self.columns.items()
                if column[0].lower() == name.lower()
            ),
            None,
        )


def format_copy_comment(database: str, schema: str, table: str) -> str:
    """Build the table comment that records a copied table's three-part source name."""
    escaped_names = [name.replace("]", "]]") for name in (database, schema, table)]
    return "Copy of [{}].[{}].[{}]".format(*escaped_names)


def unless_dropped(look_up: Callable[..., Answer], *arguments: object) -> Answer | None:
    """Return the result of a catalog lookup, or None if the table or database no longer exists."""
    try:
        return look_up(*arguments)
    except AnalysisException as error:
        if error.getCondition() not in NOT_FOUND_ERROR_CLASSES:
            raise
        return None


def _resolve_parquet_location(spark: SparkSession, path: str) -> ParquetLocation | None:
    if PLAIN_URI_PATTERN.fullmatch(path):
        return ParquetLocation(path, path)
    if GLOB_CHARACTERS.intersection(path):
        return None
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path).toString()
    return ParquetLocation(
        qualified_path, resolve_hadoop_path(spark, qualified_path)[1].toUri().toString()
    )


def _get_table_details(spark: SparkSession, table_name: str) -> dict:
    """Return a table's catalog metadata, limited to names and columns for a DataSource V2 table."""
    try:
        # Use the JVM session: collecting the result through Python would open a socket per table.
        result_jdf = spark._jsparkSession.sql(f"DESCRIBE EXTENDED {table_name} AS JSON")
    except AnalysisException as error:
        if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
        table = spark.catalog.getTable(table_name)
        columns = [
            {"name": name, "type": {"name": dtype}}
            for name, dtype in spark.table(table_name).dtypes
        ]
        return {
            "schema_name": table.database,
            "table_name": table.name,
            "columns": columns,
        }
    return json.loads(result_jdf.head().getString(0))


def get_storage_path(spark: SparkSession, location: str) -> str:
    """Return the file or directory that stores a table's data."""
    table_name = parse_catalog_name(location)
    path = (
        _get_table_details(spark, table_name).get("location")
        if table_name
        else location
    )
    if path is None:
        raise ValueError(f"{location} has no files of its own")
    return path


def _parse_source_names(database: str | None, table: str, comment: str) -> tuple:
    if match := COPY_COMMENT_PATTERN.fullmatch(comment):
        database, schema, table = (part.replace("]]", "]") for part in match.groups())
        return sys.intern(database), sys.intern(schema), table
    return database, None, table


def describe_table(spark: SparkSession, location: str) -> TableInfo:
    """Return the metadata of one table, given its catalog name or path."""
    table_name = parse_catalog_name(location)
    if table_name is None:
        files = (
            None
            if partition_columns(spark, location)
            else _resolve_parquet_location(spark, location)
        )
        columns = dict(read_location(spark, location).dtypes)
        return TableInfo(location, (None, None, location), columns, files, "parquet")

    details = _get_table_details(spark, table_name)
    provider = details.get("provider", "").lower()
    is_plain_parquet = (
        provider == "parquet"
        and not details.get("partition_columns")
        and all(
            WRITE_OPTION_PATTERN.fullmatch(key)
            for key in details.get("storage_properties", {})
        )
    )
    comment = details.get("comment", "")
    return TableInfo(
        location,
        _parse_source_names(details.get("schema_name"), details["table_name"], comment),
        {column["name"]: column["type"]["name"] for column in details["columns"]},
        (
            _resolve_parquet_location(spark, details["location"])
            if is_plain_parquet
            else None
        ),
        provider,
    )


def describe_tables(spark: SparkSession, locations: Iterable[str]) -> list[TableInfo]:
    """Describe multiple tables concurrently."""
    return map_in_threads(spark, partial(describe_table, spark), locations)


def _list_parquet_tables(spark: SparkSession, database: str) -> list[TableInfo]:
    """List a database's plain Parquet tables in one query, with the same results as `describe_table`."""

    # Tables with identical schemas share one dict, which saves memory in a large catalog.
    @cache
    def parse_columns(schema_text: str) -> dict[str, str] | None:
        columns = {
            name: LISTING_TYPE_TO_SQL_TYPE.get(dtype)
            for name, dtype in COLUMN_LISTING_PATTERN.findall(schema_text)
        }
        return (
            None
            if COLUMN_LISTING_PATTERN.sub("", schema_text) or None in columns.values()
            else columns
        )

    def parse_table_info(row: Row) -> TableInfo | None:
        match = TABLE_LISTING_PATTERN.fullmatch(row.information)
        if (
            row.isTemporary
            or not match
            or not (columns := parse_columns(match["columns"]))
        ):
            return None
        options = match["options"].split(", ") if match["options"] else []
        if not all(
            WRITE_OPTION_PATTERN.fullmatch(option.partition("=")[0])
            for option in options
        ):
            return None
        return TableInfo(
            CATALOG_PREFIX + quote_identifier(database, row.tableName),
            _parse_source_names(row.namespace, row.tableName, match["comment"] or ""),
            columns,
            _resolve_parquet_location(spark, match["path"]),
            "parquet",
        )

    rows = spark.sql(
        f"SHOW TABLE EXTENDED IN {quote_identifier(database)} LIKE '*'"
    ).collect()
    return [table for table in map(parse_table_info, rows) if table]


def list_catalog_tables(
    spark: SparkSession, database_pattern: str = "*"
) -> list[TableInfo]:
    """List all tables and views in the matching databases of the session's current catalog.

    In the pattern, ``*`` is a wildcard and ``|`` separates alternatives. Temporary views are
    excluded, as is any table or database that is dropped while the listing is in progress.
    """

    def list_table_locations(database: str) -> list[str]:
        rows = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
        return [
            CATALOG_PREFIX + quote_identifier(database, row.tableName)
            for row in rows
            if not row.isTemporary
        ]

    tables_by_location = {}
    for database in spark.catalog.listDatabases(database_pattern):
        locations = unless_dropped(list_table_locations, database.name) or []
        tables_by_location |= dict.fromkeys(locations)
        if len(locations) > MAX_LOOKUPS:
            parquet_tables = (
                unless_dropped(_list_parquet_tables, spark, database.name) or []
            )
            tables_by_location |= {table.location: table for table in parquet_tables}

    pending_locations = [
        location for location, table in tables_by_location.items() if table is None
    ]
    table_infos = map_in_threads(
        spark, partial(unless_dropped, describe_table, spark), pending_locations
    )
    return [
        table
        for table in (
            tables_by_location | dict(zip(pending_locations, table_infos))
        ).values()
        if table
    ]


def build_catalog_df(spark: SparkSession, tables: Sequence[TableInfo]) -> DataFrame:
    """Return one row per table with its three-part name and ``column_list``, as in ``db_catalog``."""
    columns = {
        key: pa.array([table.names[position] for table in tables], pa.string())
        for position, key in enumerate(TABLE_KEY)
    }
    columns["column_list"] = pa.array(
        [[*table.columns.items()] for table in tables], COLUMN_LIST_TYPE
    )
    columns["location"] = pa.array([table.location for table in tables], pa.string())
    return spark.createDataFrame(pa.table(columns))
