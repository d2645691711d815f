"""Staging tables for intermediate results that iterative jobs drop when no longer needed."""

from pyspark.sql import DataFrame

from cabinetry.sources.snapshots import resolve_hadoop_path


class StagedTable:
    """A DataFrame materialized to a new directory that all executors can access.

    Reading ``rows`` does not depend on upstream shuffle files or cached data, so losing an executor
    only affects the current iteration. The write fails if the path exists, which guarantees that
    `drop` only deletes data written by this instance.
    """

    def __init__(self, rows: DataFrame, path: str):
        rows.write.parquet(path, mode="errorifexists")
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._path = path

    def drop(self) -> None:
        """Delete the staged files. Anything derived from ``rows`` must already be materialized."""
        file_system, hadoop_path = resolve_hadoop_path(
            self.rows.sparkSession, self._path
        )
        file_system.delete(hadoop_path, True)
