"""Snapshot store that versions the tables of an export as jobs modify them.

A snapshot contains only the tables its job changed, and records the source *export* of each one.
Exports are identified by content fingerprint, so a copy, a touched file or the same rows under a
catalog name resolve to the same history, while different rows at the same location never do::

    store/
        000002-purge-5f1c09aa/link_rows.parquet/database_name=dwsystem/...
        000002-purge-5f1c09aa/_sources/link_rows-<content fingerprint>
        _exports/<listing fingerprint>-<content fingerprint>

Computing a content fingerprint takes one scan. ``_exports`` caches it while the file names, sizes
and modification times under a path are unchanged; catalog tables are scanned by every job.
"""

import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabinetry.functions.threads import map_in_threads
from cabinetry.sources.inputs import (
    Source,
    parse_catalog_name,
    content_mark,
    compute_listing_fingerprint,
    get_table_location,
    partition_columns,
    read_location,
    read_table,
)
from cabinetry.sources.layout import write_table
from cabinetry.sources.snapshots import (
    Snapshot,
    create_marker_file,
    list_directory,
    new_snapshot,
    list_published_snapshots,
)

SOURCE_FOLDER = "_sources"
EXPORT_FOLDER = "_exports"


def table_path(snapshot_path: str, name: str) -> str:
    return f"{snapshot_path}/{name}.parquet"


def read_export_fingerprints(spark: SparkSession, snapshot_path: str) -> dict[str, str]:
    """Map each exported table that a snapshot changed to the fingerprint of its source export."""
    return dict(
        marker.rsplit("-", 1)
        for marker in list_directory(spark, f"{snapshot_path}/{SOURCE_FOLDER}")
    )


def find_latest_snapshot_for_table(
    spark: SparkSession, store_dir: str, name: str
) -> Snapshot:
    """Return the latest snapshot that changed a table, regardless of its source export."""
    for snapshot in reversed(list_published_snapshots(spark, store_dir.rstrip("/"))):
        if name in read_export_fingerprints(spark, snapshot.path):
            return snapshot
    raise ValueError(f"{store_dir} holds no {name}; name the export as well")


def build_step_label(job_name: str, *settings: object) -> str:
    """Build a snapshot label that lets a rerun detect an earlier run with the same settings."""
    return f"{job_name}.{zlib.crc32(repr(settings).encode()):08x}"


class Store:
    """The tables of ``source`` with the changes published in ``folder`` applied.

    It is an error if the store has changes to a different export of a table, because continuing
    from either version would silently lose the new rows or the changes. With ``several_exports``,
    the store keeps a separate history per export instead. ``source`` may also be one of the
    store's own snapshots, in which case it resolves to the export it was derived from.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        several_exports: bool = False,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder.rstrip("/")
        self.several_exports = several_exports
        self._inputs: dict[str, DataFrame] = {}
        self._marks: dict[str, str] = {}
        self._marks_by_snapshot: dict[Snapshot, dict[str, str]] = {}

    def read_input(self, name: str) -> DataFrame:
        """Read a table as originally exported."""
        if name not in self._inputs:
            self._inputs[name] = read_table(self.spark, self.source, name)
        return self._inputs[name]

    def read(self, name: str, up_to: int | None = None) -> DataFrame:
        """Read the latest version of a table, or its version as of snapshot number ``up_to``."""
        versions = [
            snapshot
            for snapshot in self.versions(name)
            if up_to is None or snapshot.number <= up_to
        ]
        if not versions:
            return self.read_input(name)
        path = table_path(versions[-1].path, name)
        return read_location(self.spark, path, self.read_input(name).schema)

    def versions(self, name: str) -> list[Snapshot]:
        """Return the snapshots that changed this export's table, oldest first."""
        fingerprints = self._holders(name)
        matching = [
            snapshot
            for snapshot, fingerprint in fingerprints.items()
            if fingerprint == self.export_mark(name)
        ]
        if len(matching) < len(fingerprints) and not self.several_exports:
            raise ValueError(
                f"{self.folder} holds changes to another export of {name}; use a new store"
            )
        return matching

    def is_stranger(self, name: str) -> bool:
        """Return whether the store has changes to other exports of a table but not to this one."""
        fingerprints = self._holders(name).values()
        return bool(fingerprints) and self.export_mark(name) not in fingerprints

    def finished_steps(
        self, labels: Sequence[str], name: str | None = None
    ) -> list[Snapshot]:
        """Return the latest snapshots if their labels match a prefix of a run's step ``labels``.

        If ``name`` is given, only snapshots that changed this export's table are considered.
        """
        history = (
            self.versions(name)
            if name
            else list_published_snapshots(self.spark, self.folder)
        )
        for count in range(len(labels), 0, -1):
            if [snapshot.label for snapshot in history[-count:]] == list(
                labels[:count]
            ):
                return history[-count:]
        return []

    def completed_run(self, labels: Sequence[str]) -> list[Snapshot]:
        """Return the latest consecutive snapshots that match all ``labels``, or an empty list."""
        history = list_published_snapshots(self.spark, self.folder)
        runs = (
            history[start : start + len(labels)]
            for start in reversed(range(len(history)))
        )
        return next(
            (run for run in runs if [step.label for step in run] == list(labels)), []
        )

    def export_mark(self, name: str) -> str:
        """Return the content fingerprint of the exported table."""
        if name not in self._marks:
            self._marks[name] = self._find_mark(name)
        return self._marks[name]

    def partitioning(self, name: str) -> list[str]:
        """Return the partition columns of the latest version of a table."""
        versions = self.versions(name)
        latest_path = versions and table_path(versions[-1].path, name)
        return partition_columns(
            self.spark, latest_path or get_table_location(self.source, name)
        )

    @contextmanager
    def change(self, label: str) -> Iterator["Change"]:
        """Yield a ``Change`` to write tables to, and publish it if the block succeeds."""
        with new_snapshot(self.spark, self.folder, label) as path:
            change = Change(self, path)
            yield change
            fingerprints = map_in_threads(self.spark, self.export_mark, change.tables)
            for name, fingerprint in zip(change.tables, fingerprints):
                create_marker_file(
                    self.spark, f"{path}/{SOURCE_FOLDER}/{name}-{fingerprint}"
                )

    def _holders(self, name: str) -> dict[Snapshot, str]:
        """Map each snapshot with a version of the table to its source export's fingerprint."""
        fingerprints = {}
        for snapshot in list_published_snapshots(self.spark, self.folder):
            if snapshot not in self._marks_by_snapshot:
                self._marks_by_snapshot[snapshot] = read_export_fingerprints(
                    self.spark, snapshot.path
                )
            if name in self._marks_by_snapshot[snapshot]:
                fingerprints[snapshot] = self._marks_by_snapshot[snapshot][name]
        return fingerprints

    def _find_mark(self, name: str) -> str:
        location = get_table_location(self.source, name)
        if parse_catalog_name(location):
            return content_mark(self.read_input(name))
        for snapshot, fingerprint in self._holders(name).items():
            if location == table_path(snapshot.path, name):
                return fingerprint

        listing_key = compute_listing_fingerprint(self.spark, location)
        cache_dir = f"{self.folder}/{EXPORT_FOLDER}"
        cache = dict(
            entry.split("-") for entry in list_directory(self.spark, cache_dir)
        )
        if listing_key not in cache:
            cache[listing_key] = content_mark(self.read_input(name))
            create_marker_file(
                self.spark, f"{cache_dir}/{listing_key}-{cache[listing_key]}"
            )
        return cache[listing_key]


class Change:
    """Writer for a snapshot that has not been published yet."""

    def __init__(self, store: Store, path: str):
        self.store = store
        self.path = path
        self.tables = []

    def replace(
        self, name: str, rows: DataFrame, is_shuffled: bool = False
    ) -> DataFrame:
        """Write a new version of an exported table, keeping its partitioning, and read it back.

        Shuffled rows are no longer clustered by partition, so each task would write a small file
        to every partition. ``is_shuffled`` rebalances them first, splitting large partitions.
        """
        partition_by = self.store.partitioning(name)
        if partition_by and is_shuffled:
            rows = rows.hint("rebalance", *partition_by)
        self.tables.append(name)
        return self.record(name, rows, partition_by)

    def record(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table that reports what the job did, and read it back."""
        write_table(rows, table_path(self.path, name), partition_by)
        return self.store.spark.read.schema(rows.schema).parquet(
            table_path(self.path, name)
        )
