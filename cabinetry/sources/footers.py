"""Compute row and page counts for many plain Parquet tables from their footers, in Spark tasks.

In a regular scan, the driver checks every path and holds every file status, and each file gets its
own reader. That overhead dominates the runtime for a large catalog of small tables. This module
distributes the tables across tasks, which list the directories and read the footers with Arrow.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from cabinetry.sources.catalog import TableInfo

# File systems that Arrow accesses the same way as Spark. Object stores may need session config.
ARROW_PATH = re.compile(r"(file:|hdfs://[^/]*)(/.*)", re.DOTALL)
# File names that Spark's readers ignore.
HIDDEN_FILE = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
# Tables with more files fall back to a Spark scan, which distributes the files across tasks.
MAX_FILES = 1000


def has_readable_footers(table: TableInfo) -> bool:
    """Return whether `footer_sizes` supports this table."""
    return bool(table.files and ARROW_PATH.fullmatch(table.files.path))


def footer_sizes(
    spark: SparkSession, tables: Sequence[TableInfo], page_bytes: int
) -> DataFrame:
    """Return each table's ``location``, ``row_count`` and ``reserved_page_count``.

    The size of each file with rows is rounded up to whole pages. Both counts are null if the table
    needs a Spark scan: its path is missing, it has subdirectories or too many files, or Arrow
    cannot read it.
    """

    def compute_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def get_file_system(root: str) -> FileSystem | None:
            try:
                return FileSystem.from_uri(f"{root}/")[0]
            except (OSError, pa.ArrowException):
                return None

        def count_rows_and_pages(
            file_system: FileSystem, path: str
        ) -> tuple[int, int] | None:
            entries = [file_system.get_file_info(path)]
            if entries[0].type == FileType.Directory:
                entries = file_system.get_file_info(FileSelector(path))
            files = [
                e for e in entries if e.size and not HIDDEN_FILE.fullmatch(e.base_name)
            ]
            if len(files) > MAX_FILES or not all(entry.is_file for entry in entries):
                return None
            row_count = page_count = 0
            for file in files:
                with file_system.open_input_file(file.path) as input_file:
                    file_row_count = pq.read_metadata(input_file).num_rows
                row_count += file_row_count
                page_count += -(-file.size // page_bytes) if file_row_count else 0
            return row_count, page_count

        def get_table_size(qualified_path: str) -> tuple[int, int] | None:
            root, path = ARROW_PATH.fullmatch(qualified_path).groups()
            try:
                return get_file_system(root) and count_rows_and_pages(
                    get_file_system(root), path
                )
            except (OSError, pa.ArrowException):
                return None

        for batch in batches:
            sizes = [
                get_table_size(path) or (None, None)
                for path in batch["path"].to_pylist()
            ]
            rows, pages = (
                pa.array([size[i] for size in sizes], pa.int64()) for i in (0, 1)
            )
            yield pa.record_batch(
                {
                    "location": batch["location"],
                    "row_count": rows,
                    "reserved_page_count": pages,
                }
            )

    table_paths = {
        "location": pa.array([table.location for table in tables], pa.string()),
        "path": pa.array([table.files.path for table in tables], pa.string()),
    }
    return (
        spark.createDataFrame(pa.table(table_paths))
        .repartition(2 * spark.sparkContext.defaultParallelism)
        .mapInArrow(
            compute_sizes,
            "location string, row_count bigint, reserved_page_count bigint",
        )
    )
