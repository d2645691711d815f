"""Resolve and read a job's input tables from Parquet paths, the session catalog, or both.

A *location* identifies one table: a path, or ``catalog:`` followed by a name that
`SparkSession.table` resolves. A *source* identifies all of a job's tables, in one of three forms::

    "hdfs:///exports"                          a directory containing <name>.parquet
    "catalog:dms"                              a database containing <name>
    {"audit_log": "catalog:live.events", ...}  a mapping of table names to locations

A catalog table can have any format or be a view, and Spark prunes its partitions using catalog
metadata instead of listing them. It is refreshed before each read to avoid stale cached metadata.
"""

import argparse
import hashlib
from collections.abc import Mapping
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, to_json, xxhash64
from pyspark.sql.types import IntegralType, StructField, StructType

from cabinetry.sources.snapshots import resolve_hadoop_path
from cabinetry.sources.tables import SCHEMAS

Source = str | Mapping[str, str]

CATALOG_PREFIX = "catalog:"


def quote_identifier(*names: str) -> str:
    """Backtick-quote each part of an identifier so that Spark treats it literally."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def parse_catalog_name(location: str) -> str | None:
    """Return the table name of a catalog location, or None for a path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def get_table_location(source: Source, name: str) -> str:
    """Return the location of the named table in a source."""
    if not isinstance(source, str):
        if name not in source:
            raise ValueError(f"The source has no location for {name}")
        return source[name]
    if source.startswith(CATALOG_PREFIX):
        return f"{source}.{quote_identifier(name)}"
    return f"{source.rstrip('/')}/{name}.parquet"


def parse_source(text: str) -> Source:
    """Parse a CLI source: a directory or database, then optional ``,name=location`` overrides."""
    parts, overrides = text.split(","), {}
    while parts and parts[-1].partition("=")[0] in SCHEMAS and "=" in parts[-1]:
        name, _, location = parts.pop().partition("=")
        overrides[name] = location
    base = ",".join(parts)
    if not overrides:
        return base
    return {
        name: get_table_location(base, name) for name in SCHEMAS if base
    } | overrides


def add_source_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "source",
        type=parse_source,
        help="folder of the exported tables, or catalog:DATABASE; "
        "add ,NAME=PATH or ,NAME=catalog:TABLE for a table that lies elsewhere",
    )


def partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Return a table's partition columns, outermost first."""
    if name := parse_catalog_name(location):
        return [
            column.name
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]
    file_system, directory = resolve_hadoop_path(spark, location)
    columns = []
    while True:
        entries = file_system.listStatus(directory)
        visible_entries = (
            entry for entry in entries if entry.getPath().getName()[0] not in "._"
        )
        first = next(visible_entries, None)
        if (
            first is None
            or not first.isDirectory()
            or "=" not in first.getPath().getName()
        ):
            return columns
        directory = first.getPath()
        columns.append(unquote(directory.getName().partition("=")[0]))


def read_location(
    spark: SparkSession, location: str, declared: StructType | None = None
) -> DataFrame:
    """Read one table. For a path, partition columns take their types from the ``declared`` schema.

    Partition directory names are untyped, and Spark's type inference would turn a site id into an
    int, or "007" into 7.
    """
    if name := parse_catalog_name(location):
        spark.catalog.refreshTable(name)
        return spark.table(name)

    df = spark.read.parquet(location)
    types = {field.name: field.dataType for field in declared or []}
    mismatched_cols = {
        f.name for f in df.schema if types.get(f.name, f.dataType) != f.dataType
    }
    retype_cols = mismatched_cols and mismatched_cols.intersection(
        partition_columns(spark, location)
    )
    if not retype_cols:
        return df
    fields = [
        StructField(f.name, types[f.name]) if f.name in retype_cols else f
        for f in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(location)


@cache
def _get_declared_schema(name: str) -> StructType | None:
    return StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else None


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read the named table from a source."""
    return read_location(
        spark, get_table_location(source, name), _get_declared_schema(name)
    )


def content_mark(df: DataFrame) -> str:
    """Compute a fingerprint of a table's contents in one scan, without shuffling its rows.

    The fingerprint is independent of row and column order, file layout, modification times and
    integer width. Duplicate rows do affect it.
    """

    def to_hashable(field: StructField) -> Column:
        value = col(quote_identifier(field.name))
        type_name = field.dataType.simpleString()
        if isinstance(field.dataType, IntegralType):
            return value.cast("bigint")
        return (
            to_json(array(value))
            if "map<" in type_name or "variant" in type_name
            else value
        )

    fields = sorted(df.schema, key=lambda field: field.name.lower())
    values = [to_hashable(field) for field in fields]
    # xxhash64 skips nulls, so the null flags are needed to distinguish which column is null.
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    (totals,) = df.agg(count("*"), F.sum(row_hash.cast("decimal(28)"))).collect()
    return _digest([field.name.lower() for field in fields], *totals)


def compute_listing_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a Parquet table by file path, size and modification time, without reading it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile():
        return _digest(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return content_mark(files_df.select("path", "length", "modificationTime"))


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]
