"""Ingest raw data into tables: audit log CSV exports and directories collected from hosts.

Both loads can be rerun, even after an interruption, without creating duplicates. Corrupt records
and unreadable directories do not fail a load; they are recorded in separate tables.
"""

import argparse
import itertools
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    to_csv,
    to_date,
    translate,
    trim,
    when,
)

from cabinetry.functions.xml_fragments import extract_xml_elements
from cabinetry.operators.configs import (
    FILE_KEY,
    INSTALL_ROOTS,
    LIBRARY_NAME,
    filter_library_files,
)
from cabinetry.sources.snapshots import (
    resolve_hadoop_path,
    insert_missing,
    read_insert_only_table,
    new_snapshot,
    scratch_dir,
)
from cabinetry.sources.tables import SCHEMAS

# Maximum directories a task lists per starting path. The rest are deferred to the next pass.
FOLDERS_PER_WALK = 1000
ENTRY = pa.struct([(name, pa.string()) for name in ("relative_path", "kind", "error")])

# Resolves a URI to a file system and a path within it. Called on executors.
FileSystemFactory = Callable[[str], tuple[FileSystem, str]]


def validate_audit_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate exported events and add a ``verdict``: the first failed check, or 'ok'."""
    verdict = (
        when(col("logged_at").isNull(), "no_time")
        .when(col("object_type").isNull() | col("event_type").isNull(), "no_code")
        .when(col("object_name").isNull() | (trim("object_name") == ""), "no_name")
        .when(col("event_data").isNotNull() & col("parsed").isNull(), "bad_xml")
        .otherwise("ok")
    )
    return (
        events_df.distinct()
        .withColumn("parsed", extract_xml_elements(col("event_data")))
        .select(*events_df.columns, verdict.alias("verdict"))
    )


def load_audit_exports(
    spark: SparkSession, export_dir: str, output_dir: str, line_separator: str = "\n"
) -> DataFrame:
    """Load CSV exports into ``audit_log`` (partitioned by date) or ``audit_quarantine``.

    Previously loaded events are skipped. Records that have no id or do not match the schema are
    written to ``damaged_records`` as text. Only a header mismatch fails the load, and it does so
    before anything is inserted. ``line_separator`` must match the record delimiter, because
    auto-detection would alter line breaks inside fields. Returns the validation result of every
    event stored so far.
    """
    raw_df = spark.read.csv(
        export_dir,
        schema=f"{SCHEMAS['audit_log']}, damaged_text string",
        columnNameOfCorruptRecord="damaged_text",
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep=line_separator,
    )
    audit_log_dir = f"{output_dir}/audit_log.parquet"
    quarantine_dir = f"{output_dir}/audit_quarantine.parquet"

    record_struct = struct(*raw_df.drop("damaged_text").columns)
    is_corrupt = col("damaged_text").isNotNull() | col("event_id").isNull()
    corrupt_record = struct(
        col("_metadata.file_path").alias("export_file"),
        coalesce("damaged_text", to_csv(record_struct)).alias("record_text"),
    )
    existing_ids_df = (
        read_insert_only_table(spark, audit_log_dir, "event_id bigint")
        .select("event_id")
        .union(
            read_insert_only_table(spark, quarantine_dir, "event_id bigint").select(
                "event_id"
            )
        )
    )
    new_records_df = (
        raw_df.withColumn("damage", when(is_corrupt, corrupt_record))
        .withColumn("event_id", when(~is_corrupt, col("event_id")))
        .drop("damaged_text")
        .join(existing_ids_df, "event_id", "left_anti")
    )
    staging_dir = scratch_dir(spark, "load_audit_exports")
    validate_audit_events(new_records_df).write.parquet(staging_dir)
    validated_df = spark.read.parquet(staging_dir)

    corrupt_df = validated_df.filter(col("damage").isNotNull()).select("damage.*")
    insert_missing(
        corrupt_df, f"{output_dir}/damaged_records.parquet", corrupt_df.columns
    )
    events_df = validated_df.filter(col("damage").isNull()).drop("damage")
    valid_df = events_df.filter(col("verdict") == "ok").drop("verdict")
    with_date_df = valid_df.withColumn("log_date", to_date("logged_at"))
    insert_missing(with_date_df, audit_log_dir, ["event_id"], partition_by="log_date")
    insert_missing(
        events_df.filter(col("verdict") != "ok"), quarantine_dir, ["event_id"]
    )

    loaded_df = (
        spark.read.schema(valid_df.schema)
        .parquet(audit_log_dir)
        .withColumn("verdict", lit("ok"))
    )
    quarantined_df = spark.read.schema(events_df.schema).parquet(quarantine_dir)
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .withColumn("payload_chars", coalesce(length("event_data"), lit(0)))
        .select("event_id", "verdict", "object_name", "logged_at", "payload_chars")
    )


def walk_collected_tree(
    spark: SparkSession, tree_uri: str, roots: Sequence[str], connect: FileSystemFactory
) -> DataFrame:
    """List the entries under and above the roots in a ``host/drive letter/folders`` tree.

    An entry's ``kind`` is 'file', 'folder', or 'skipped' if listing it failed with ``error``.

    Spark's built-in listing collects all paths on the driver, and it skips empty files and names
    that start with '_', so the executors traverse the tree instead. Directories still pending after
    a pass are repartitioned across all tasks, so that a very large host does not cause skew.
    """
    root_paths = [
        root.lower().replace(":", "", 1).replace("\\", "/").rstrip("/")
        for root in roots
    ]

    def should_traverse(folder: str) -> bool:
        subpath = f"{folder}/".partition("/")[2].lower()
        return any(
            f"{r}/".startswith(subpath) or subpath.startswith(f"{r}/")
            for r in root_paths
        )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = connect(tree_uri)
        for start_dir in (
            path for batch in batches for path in batch["relative_path"].to_pylist()
        ):
            entries, queue = [], deque([start_dir])
            for _ in range(FOLDERS_PER_WALK):
                folder = queue.popleft()
                try:
                    children = file_system.get_file_info(
                        FileSelector(f"{base_path}/{folder}")
                    )
                    entries.append((folder, "folder", None))
                except OSError as error:
                    # Fail if the top-level directory is unreadable, or the scan would publish a
                    # snapshot with no hosts.
                    if not folder:
                        raise
                    children = []
                    entries.append((folder, "skipped", str(error)))
                for child in children:
                    relative_path = child.path[len(base_path) + 1 :]
                    if child.type == FileType.File:
                        entries.append((relative_path, "file", None))
                    elif child.type == FileType.Directory and should_traverse(
                        relative_path
                    ):
                        queue.append(relative_path)
                if not queue:
                    break
            entries += [(folder, "pending", None) for folder in queue]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, ENTRY))

    staging_dir = scratch_dir(spark, "walk_collected_tree")
    schema = "relative_path string, kind string, error string"
    pending_df = spark.range(1).select(lit("").alias("relative_path"))
    for pass_no in itertools.count():
        dirs_df = pending_df.repartition(
            spark.sparkContext.defaultParallelism, "relative_path"
        )
        dirs_df.mapInArrow(list_entries, schema).write.parquet(
            f"{staging_dir}/pass_no={pass_no}"
        )
        entries_df = spark.read.schema(schema).parquet(
            f"{staging_dir}/pass_no={pass_no}"
        )
        pending_df = entries_df.filter(col("kind") == "pending")
        if pending_df.isEmpty():
            break

    parts = split("relative_path", "/", 3)
    drive = concat(get(parts, 1), lit(":"))
    suffix = translate(get(parts, 2), "/", "\\")
    return (
        spark.read.schema(schema)
        .parquet(staging_dir)
        .filter((col("kind") != "pending") & (col("relative_path") != ""))
        .select(
            parts[0].alias("host_name"),
            concat_ws("\\", drive, suffix).alias("file_path"),
            "relative_path",
            "kind",
            "error",
        )
    )


def scan_coverage(
    entries_df: DataFrame, configs_df: DataFrame, roots: Sequence[str]
) -> DataFrame:
    """Return the config count, skipped directories and ``root_status`` for each host and root.

    A root is 'partial' if it, an ancestor or a descendant was skipped. Otherwise it is 'complete'
    if it exists and 'missing' if not.
    """
    kind, path = col("kind"), lower("file_path")
    path_prefix = when(path == "", "").otherwise(concat(path, lit("\\")))
    root_prefix = concat(lower(rtrim("root_path", lit("\\"))), lit("\\"))
    status = (
        when(bool_or(kind == "skipped"), "partial")
        .when(bool_or(path_prefix == root_prefix), "complete")
        .otherwise("missing")
    )
    # The host directory is an ancestor of every root, so each host gets a row for every root.
    return (
        entries_df.filter(kind != "file")
        .select(*FILE_KEY, "kind")
        .union(configs_df.select(*FILE_KEY, lit("config")))
        .withColumn("root_path", explode(lit(list(roots))))
        .filter(
            path_prefix.startswith(root_prefix) | root_prefix.startswith(path_prefix)
        )
        .groupBy("host_name", "root_path")
        .agg(
            status.alias("root_status"),
            count_if(kind == "config").alias("config_count"),
            sort_array(collect_set(when(kind == "skipped", path))).alias(
                "skipped_folders"
            ),
        )
    )


def load_config_folders(
    spark: SparkSession,
    tree_dir: str,
    output_dir: str,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
    connect: FileSystemFactory = FileSystem.from_uri,
) -> DataFrame:
    """Scan collected host directories and publish their managed configs as a ``host_files`` table.

    Each scan is a full snapshot of the tree. It includes config backups and the library file
    (without its contents), so the config jobs can use it as input. Directories that are
    inaccessible or no longer exist are skipped with their subtrees and listed in
    ``skipped_folders``. The snapshot also contains the `scan_coverage` report. Returns the size and
    hash of each config.
    """
    hadoop_file_system, tree_path = resolve_hadoop_path(spark, tree_dir)
    tree_uri = hadoop_file_system.makeQualified(tree_path).toUri().toASCIIString()
    tree_uri = tree_uri.replace("s3a://", "s3://")

    @arrow_udf("binary")
    def read_bytes(relative_paths: pa.Array) -> pa.Array:
        file_system, base = connect(tree_uri)

        def read(path: str) -> bytes | None:
            try:
                with file_system.open_input_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    return stream.read()
            except (FileNotFoundError, PermissionError):
                return None

        return pa.array(
            [path and read(path) for path in relative_paths.to_pylist()], pa.binary()
        )

    entries_df = walk_collected_tree(spark, tree_uri, roots, connect)
    skipped_df = entries_df.filter(col("kind") == "skipped").select(
        "host_name", col("file_path").alias("folder_path"), "error"
    )
    role = col("role")
    folder_window = Window.partitionBy("host_name", "folder")
    # Set the partition count explicitly: the path rows are small, but reading the files is slow.
    files_df = (
        filter_library_files(
            entries_df.filter(col("kind") == "file"), roots, library_name
        )
        .repartition(spark.sparkContext.defaultParallelism, "host_name", "folder")
        .withColumn("has_library", bool_or(role == "library").over(folder_window))
        .withColumn("has_config", bool_or(role == "config").over(folder_window))
        .filter(col("has_library") & col("has_config"))
        .withColumn(
            "file_bytes", read_bytes(when(role != "library", col("relative_path")))
        )
        .select(*FILE_KEY, "file_bytes")
    )
    with new_snapshot(spark, output_dir, "scan") as snapshot_dir:
        files_df.write.parquet(f"{snapshot_dir}/host_files.parquet")
        host_files_df = spark.read.parquet(f"{snapshot_dir}/host_files.parquet")
        configs_df = host_files_df.filter(lower("file_path").endswith(".config"))
        skipped_df.write.parquet(f"{snapshot_dir}/skipped_folders.parquet")
        scan_coverage(entries_df, configs_df, roots).write.parquet(
            f"{snapshot_dir}/scan_coverage.parquet"
        )

    return configs_df.select(
        *FILE_KEY,
        length("file_bytes").cast("bigint").alias("size_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load raw deliveries into tables.")
    subparsers = parser.add_subparsers(dest="job", required=True)

    audit_parser = subparsers.add_parser("load_audit_exports")
    audit_parser.add_argument("export_dir", help="folder of CSV files with a header")
    audit_parser.add_argument(
        "output_dir", help="folder of the audit table and its quarantine"
    )
    audit_parser.add_argument(
        "--crlf", action="store_true", help="records end in CR LF"
    )
    config_parser = subparsers.add_parser("load_config_folders")
    config_parser.add_argument(
        "tree_dir", help="one folder per host, with one per drive letter in it"
    )
    config_parser.add_argument(
        "output_dir", help="store in which the file table is published"
    )
    config_parser.add_argument("--roots", nargs="+", default=INSTALL_ROOTS)
    config_parser.add_argument("--library-name", default=LIBRARY_NAME)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    if args.job == "load_audit_exports":
        load_audit_exports(
            spark, args.export_dir, args.output_dir, "\r\n" if args.crlf else "\n"
        )
    else:
        load_config_folders(
            spark, args.tree_dir, args.output_dir, args.roots, args.library_name
        )


if __name__ == "__main__":
    main()
