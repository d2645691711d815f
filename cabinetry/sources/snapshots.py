"""Atomic publishing, idempotent inserts and upserts on plain Parquet directories.

Parquet has no transactions, so a job that changes tables writes them to a new *snapshot* directory
and then commits by creating one empty marker file::

    store/
        000001-purge-5f1c09aa/user_accounts.parquet
        000001-purge-5f1c09aa/link_rows.parquet
        _published/000001-purge-5f1c09aa

Readers only see snapshots that have a marker. An interrupted run leaves an uncommitted directory
that is never read, and a retry writes a new one. Nothing is renamed, overwritten or deleted, so
this is also safe on object stores. A store supports only one writer at a time.

A snapshot contains only the tables that its job changed. `store.Store` resolves the latest
version of each table, so changes from multiple jobs accumulate.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache, lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, max_by, regexp_extract, struct
from pyspark.sql.types import BooleanType, StructField, StructType

MARKER_FOLDER = "_published"

# Compaction interval for upserted tables. It bounds the number of batches that readers must merge.
BATCHES_PER_REWRITE = 16
# Optional tombstone column: an upserted row with this set to true deletes its key.
IS_DELETED = "is_deleted"

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Snapshot(NamedTuple):
    number: int
    label: str
    path: str


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="cabinetry-")


def scratch_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = _get_local_scratch_root()
    return f"{base_dir.rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they accumulate on executor disks until garbage collection runs on the driver. The
    setting is session-wide, so it also affects concurrent queries in other threads.
    """
    original_value = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SHUFFLES, original_value)


@lru_cache(maxsize=64)
def _get_file_system(spark: SparkSession, scheme_and_host: str) -> tuple:
    """Return Hadoop's Path class and a FileSystem, cached because the lookup is expensive."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class, path_class(f"{scheme_and_host}/").getFileSystem(hadoop_conf)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem that Spark would use for a path, and the Hadoop Path object."""
    path_class, file_system = _get_file_system(
        spark, re.match(r"([\w+.-]+:(//[^/]*)?)?", path)[0]
    )
    return file_system, path_class(path)


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


# Snapshots


def list_published_snapshots(spark: SparkSession, store_dir: str) -> list[Snapshot]:
    """List the published snapshots of a store, oldest first."""
    names = list_directory(spark, f"{store_dir}/{MARKER_FOLDER}")
    matches = [re.fullmatch(r"(\d+)-(.+)-[0-9a-f]{8}", name) for name in names]
    return sorted(
        Snapshot(int(match[1]), match[2], f"{store_dir}/{match[0]}")
        for match in matches
        if match
    )


@contextmanager
def new_snapshot(spark: SparkSession, store_dir: str, label: str) -> Iterator[str]:
    """Yield a new snapshot directory to write tables to, and publish it if the block succeeds."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(
            f"A label may only hold letters, digits, '_', '.' and '-': {label!r}"
        )
    prior_snapshots = list_published_snapshots(spark, store_dir)
    number = prior_snapshots[-1].number + 1 if prior_snapshots else 1
    name = f"{number:06d}-{label}-{uuid.uuid4().hex[:8]}"

    yield f"{store_dir}/{name}"

    if list_published_snapshots(spark, store_dir)[-1:] != prior_snapshots[-1:]:
        raise RuntimeError(
            f"Another run published to {store_dir} meanwhile; {name} is left out"
        )
    create_marker_file(spark, f"{store_dir}/{MARKER_FOLDER}/{name}")


# Insert-only tables


def read_insert_only_table(
    spark: SparkSession, table_dir: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by `insert_missing`, or return an empty DataFrame if there is none."""
    if not _exists(spark, table_dir):
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(table_dir)


def insert_missing(
    rows: DataFrame, table_dir: str, keys: list[str], partition_by: str | None = None
) -> None:
    """Insert the rows whose key is not in the table yet, leaving existing rows unchanged.

    Each call writes its own ``load_id`` partition. A plain append would not be safe to retry,
    because its commit also picks up task files that a killed run left in the table directory.
    ``partition_by`` must be a date column determined by the key, because only the partitions for
    the incoming dates are checked for existing keys.
    """
    spark, columns = rows.sparkSession, rows.columns
    if _exists(spark, table_dir):
        existing_df = spark.read.schema(rows.schema).parquet(table_dir)
        if partition_by:
            dates = rows.agg(collect_set(partition_by)).first()[0]
            existing_df = existing_df.filter(col(partition_by).isin(dates))
        rows = rows.join(existing_df, keys, "left_anti").select(*columns)
    if partition_by:
        # Range partitioning writes one file for most dates and splits skewed dates across tasks.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(num_partitions, partition_by, *keys)
    load_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{table_dir}/load_id={load_id}", partitionBy=partition_by)


# Upserted tables (merge-on-read)


def upsert(
    changes_df: DataFrame, batch_id: int, table_dir: str, keys: list[str]
) -> DataFrame:
    """Insert, update or delete rows by key in a table read with `current_rows`.

    ``changes_df`` must have one row per key. It is evaluated once, and the returned DataFrame reads
    the written copy. Most batches write only these rows, so their cost is independent of the table
    size. Replaying the last batch, as a restarted stream does, supersedes its previous attempt.
    """
    spark = changes_df.sparkSession
    with new_snapshot(spark, table_dir, f"changes_{batch_id}") as changes_dir:
        changes_df.write.parquet(changes_dir)
    if batch_id > 0 and batch_id % BATCHES_PER_REWRITE == 0:
        compacted_df = current_rows(
            spark, table_dir, keys, changes_df.drop(IS_DELETED).schema
        )
        with new_snapshot(spark, table_dir, f"whole_{batch_id}") as snapshot_dir:
            compacted_df.write.parquet(snapshot_dir)
    return spark.read.schema(changes_df.schema).parquet(changes_dir)


def _list_active_batch_dirs(
    spark: SparkSession, table_dir: str, before_batch: int | None
) -> list[str]:
    """List the directory of each batch's latest attempt, from the last compaction onward."""
    latest_attempts = {}
    for snapshot in list_published_snapshots(spark, table_dir):
        kind, batch_id = snapshot.label.split("_")
        if before_batch is None or int(batch_id) < before_batch:
            latest_attempts[batch_id] = (kind, snapshot.path)
    paths = []
    for kind, path in latest_attempts.values():
        paths = [path] if kind == "whole" else [*paths, path]
    return paths


def read_row_versions(
    spark: SparkSession,
    table_dir: str,
    schema: StructType,
    before_batch: int | None = None,
) -> DataFrame:
    """Read an upserted table without a shuffle, returning current and some superseded rows.

    Use this for tables without deletes, where a key's older versions add nothing to its latest.
    """
    paths = _list_active_batch_dirs(spark, table_dir, before_batch)
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def current_rows(
    spark: SparkSession,
    table_dir: str,
    keys: list[str],
    schema: StructType | str,
    before_batch: int | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read the current state of an upserted table, or its state before ``before_batch``.

    Returns an empty DataFrame if the table has never been written. ``only`` is an optional filter
    containing a subset of the key columns. The stored batches are semi-joined with it before they
    are merged, so that looking up a few keys does not shuffle the whole table.
    """
    paths = _list_active_batch_dirs(spark, table_dir, before_batch)
    if not paths:
        return spark.createDataFrame([], schema).limit(0)

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    read_schema = StructType([*schema, StructField(IS_DELETED, BooleanType())])
    snapshot_number = regexp_extract("_metadata.file_path", r"/(\d+)-[^/]+/[^/]+\z", 1)
    df = spark.read.schema(read_schema).parquet(*paths)
    df = df.withColumn("layer_no", snapshot_number.cast("bigint"))
    if only is not None:
        df = df.join(only, only.columns, "left_semi")
    if len(paths) > 1:
        latest_row = max_by(struct(*schema.names, IS_DELETED), "layer_no")
        df = df.groupBy(*keys).agg(latest_row.alias("newest")).select("newest.*")
    return df.filter(~col(IS_DELETED).eqNullSafe(True)).select(*schema.names)
