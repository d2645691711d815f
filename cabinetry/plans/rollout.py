"""Apply reversible settings changes across the fleet: config files and database server names.

The jobs operate on the collected file table, not on the hosts. They publish updated contents, keyed
by host and path, in a snapshot under ``output_dir`` for a deployment tool to ship with the backups.
An interrupted run publishes nothing and can be rerun. Without ``output_dir``, the jobs write to a
scratch directory.

Each config job also publishes the file table with its changes and backups, which becomes the input
of the next job on the same scan, so edits accumulate and can be rolled back. Scans are identified
by content and each has its own history and backups, so successive scans can safely share a store.
"""

import argparse
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    lower,
    overlay,
    sha2,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cabinetry.functions.threads import map_in_threads
from cabinetry.functions.unions import union_all
from cabinetry.functions.xml_fragments import extract_xml_elements
from cabinetry.operators.configs import (
    BACKUP_SUFFIX,
    FILE_KEY,
    INSTALL_ROOTS,
    LIBRARY_NAME,
    PROVIDERS,
    RECOMMENDED_ATTRIBUTES,
    check_version_edits,
    decode_documents,
    find_managed_configs,
    plan_settings_edits,
)
from cabinetry.operators.health import SERVER_PATH, build_restore_statement
from cabinetry.sources.inputs import (
    Source,
    add_source_argument,
    parse_source,
    read_table,
)
from cabinetry.sources.snapshots import Snapshot, insert_missing, scratch_dir
from cabinetry.sources.store import Change, Store, build_step_label, table_path

OUTCOME_SCHEMA = (
    "patch_status string, encoding_status string, bom_type string, from_encoding string, "
    "backup_created boolean, new_sha256 string, error_message string, run_time timestamp_ntz"
)
RUN_LOG_SCHEMAS = {
    "timeouts": f"host_name string, file_path string, {OUTCOME_SCHEMA}",
    "check_version": (
        "host_name string, file_path string, selected_provider string, "
        f"desired_check_version string, {OUTCOME_SCHEMA}"
    ),
}
RUN_LOG_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

OLD_DOMAIN = ".old.example"
NEW_DOMAIN = ".new.example"


# Patching config files


def encode_documents(edits_df: DataFrame, convert_to_utf8: bool) -> DataFrame:
    """Apply planned edits, adding ``new_bytes`` and the related run log columns.

    A file that is neither patched nor converted keeps its exact bytes, even invalid ones.
    """

    @arrow_udf("binary")
    def encode_with_bom(texts: pa.Array, codecs: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), codecs.to_pylist())
        encoded = [
            None if text is None else f"\ufeff{text}".encode(codec)
            for text, codec in pairs
        ]
        return pa.array(encoded, pa.binary())

    is_error = col("patch_status") == "Error"
    is_patched = col("patch_status") == "Patched"
    has_bom = col("bom_type").isNotNull()
    is_converted = has_bom & ~is_error & convert_to_utf8
    patched_text = overlay(
        "decoded_text", "new_tag", col("tag_start") + 1, length("old_tag")
    )
    new_text = when(is_patched, patched_text).when(is_converted, col("decoded_text"))
    new_bytes = coalesce(new_text.cast("binary"), "file_bytes")
    if not convert_to_utf8:
        new_bytes = coalesce(
            encode_with_bom(when(has_bom, new_text), "codec"), new_bytes
        )

    return edits_df.withColumns(
        {
            "new_bytes": new_bytes,
            "encoding_status": when(is_error, "Error")
            .when(is_converted, "Converted_ToUtf8NoBOM")
            .otherwise("Skipped_NoBOM" if convert_to_utf8 else "NotRequested"),
            "bom_type": when(is_converted, col("bom_type")),
            "from_encoding": when(is_converted, col("from_encoding")),
            "backup_created": col("file_bytes").isNotNull() & ~col("has_backup"),
            "error_message": when(
                col("file_bytes").isNull(), "The file is unreadable."
            ).when(is_error, "The file holds no text."),
        }
    ).withColumn("new_sha256", sha2("new_bytes", 256))


def enforce_settings(
    configs: DataFrame,
    desired: Mapping[str, str] = RECOMMENDED_ATTRIBUTES,
    convert_to_utf8: bool = True,
) -> DataFrame:
    """Set the desired dataSettings attributes in each config from `find_managed_configs`."""
    return encode_documents(
        plan_settings_edits(decode_documents(configs), desired), convert_to_utf8
    )


def enforce_provider_flag(
    configs: DataFrame,
    provider: str = "SqlClient",
    value: str = "false",
    convert_to_utf8: bool = True,
) -> DataFrame:
    """Set one provider's checkVersion in each config from `find_managed_configs`."""
    value = value.lower()
    canonical_names = {name.lower(): name for name in PROVIDERS}
    if provider.lower() not in canonical_names:
        raise ValueError(
            f"The provider must be one of {', '.join(PROVIDERS)}, not {provider!r}"
        )
    if value not in ("true", "false"):
        raise ValueError(f"checkVersion must be true or false, not {value!r}")

    selected_provider = lit(canonical_names[provider.lower()])
    edits_df = check_version_edits(decode_documents(configs), selected_provider, value)
    return encode_documents(edits_df, convert_to_utf8).withColumns(
        {"selected_provider": selected_provider, "desired_check_version": lit(value)}
    )


def _outcome_count_columns() -> list[Column]:
    patch_status = col("patch_status")
    encoding_status = col("encoding_status")
    is_tag_missing = patch_status.isin(
        "MissingDataSettings", "MissingSelectedDataProvider"
    )
    return [
        count("*").alias("config_count"),
        count_if(patch_status == "Patched").alias("patched"),
        count_if(patch_status == "AlreadyCompliant").alias("already_compliant"),
        count_if(is_tag_missing).alias("missing_tag"),
        count_if(patch_status == "MissingCheckVersion").alias("missing_attribute"),
        count_if(encoding_status == "Converted_ToUtf8NoBOM").alias("converted"),
        count_if(encoding_status == "Skipped_NoBOM").alias("skipped_no_bom"),
        count_if((patch_status == "Error") | (encoding_status == "Error")).alias(
            "error_count"
        ),
    ]


def summarise_run_log(log_df: DataFrame, *keys: str) -> DataFrame:
    """Count a run log's outcomes, grouped by ``keys`` or in total."""
    return log_df.groupBy(*keys).agg(*_outcome_count_columns())


def replace_configs(files_df: DataFrame, replacements_df: DataFrame) -> DataFrame:
    """Return the file table with the contents of matching configs replaced by ``new_bytes``.

    Libraries account for most of the table's size, so they bypass the join.
    """
    is_config = lower("file_path").endswith(".config")
    updated_configs_df = (
        files_df.filter(is_config)
        .join(replacements_df.select(*FILE_KEY, "new_bytes"), FILE_KEY, "left")
        .withColumn("file_bytes", coalesce("new_bytes", "file_bytes"))
        .drop("new_bytes")
    )
    return files_df.filter(~is_config).unionByName(updated_configs_df)


def write_run_outputs(
    files_df: DataFrame, results_df: DataFrame, job_name: str, change: Change
) -> DataFrame:
    """Write all outputs of a patch run and return its ``configs`` table.

    That table has the job's log columns, new_bytes and, where a backup is needed, original_bytes.
    The scan's ``backups`` are derived from it and saved to the store before the new ``host_files``
    and the ``run_log``. The ``run_summary`` metrics are observed while ``configs`` is written.
    """
    store, observation = change.store, Observation()
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    run_df = results_df.withColumn("run_time", lit(now).cast("timestamp_ntz")).select(
        *StructType.fromDDL(RUN_LOG_SCHEMAS[job_name]).names,
        "new_bytes",
        when(col("backup_created"), col("file_bytes")).alias("original_bytes"),
    )
    run_df = change.record(
        "configs", run_df.observe(observation, *_outcome_count_columns())
    )

    # A config without a backup has never been patched, so these are the originally scanned bytes.
    backups_df = run_df.filter(col("backup_created")).select(
        "host_name",
        concat("file_path", lit(BACKUP_SUFFIX)).alias("file_path"),
        col("original_bytes").alias("file_bytes"),
    )
    scan_fingerprint = store.export_mark("host_files")
    insert_missing(
        backups_df, f"{store.folder}/backups.parquet/scan={scan_fingerprint}", FILE_KEY
    )

    is_converted = col("encoding_status") == "Converted_ToUtf8NoBOM"
    changed_df = run_df.filter((col("patch_status") == "Patched") | is_converted)
    updated_files_df = replace_configs(files_df, changed_df).unionByName(
        backups_df, allowMissingColumns=True
    )
    log_df = run_df.drop("original_bytes", "new_bytes")
    summary_df = store.spark.createDataFrame(pa.Table.from_pylist([observation.get]))
    write_tasks = [
        lambda: change.replace("host_files", updated_files_df, is_shuffled=True),
        lambda: log_df.write.options(**RUN_LOG_CSV_OPTIONS).csv(
            f"{change.path}/run_log.csv"
        ),
        lambda: summary_df.write.options(**RUN_LOG_CSV_OPTIONS).csv(
            f"{change.path}/run_summary.csv"
        ),
    ]
    map_in_threads(store.spark, lambda task: task(), write_tasks)
    return run_df


def open_fleet_store(
    spark: SparkSession, scan: Source, output_dir: str | None, job_name: str
) -> Store:
    """Open one scan's snapshot history in a store that may also contain other scans."""
    return Store(
        spark, scan, output_dir or scratch_dir(spark, job_name), several_exports=True
    )


def _patch_fleet(
    store: Store,
    job_name: str,
    patch_fn: Callable[[DataFrame], DataFrame],
    roots: Sequence[str],
    library_name: str,
    label: str | None = None,
) -> DataFrame:
    """Patch the latest version of the scan's managed configs and publish the result."""
    files_df = store.read("host_files")
    results_df = patch_fn(find_managed_configs(files_df, roots, library_name))
    with store.change(label or job_name) as change:
        return write_run_outputs(files_df, results_df, job_name, change)


def _read_patch_results(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    return spark.read.parquet(table_path(snapshot.path, "configs"))


def enforce_config_timeouts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
    desired: Mapping[str, str] = RECOMMENDED_ATTRIBUTES,
) -> DataFrame:
    """Set the desired timeout attributes in every managed config and return the run log.

    Originals are first saved to the scan's partition of the store's ``backups.parquet`` and are
    never overwritten by later runs. Files with a byte-order mark (BOM) are converted to UTF-8
    without one. An unreadable or empty file is logged as an error and left unchanged.
    """
    store = open_fleet_store(spark, source, output_dir, "enforce_config_timeouts")
    patch_fn = partial(enforce_settings, desired=desired)
    run_df = _patch_fleet(store, "timeouts", patch_fn, roots, library_name)
    return run_df.drop("run_time", "new_bytes", "original_bytes")


def enforce_timeouts_keep_encoding(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
    desired: Mapping[str, str] = RECOMMENDED_ATTRIBUTES,
) -> DataFrame:
    """Like `enforce_config_timeouts`, but preserve each file's encoding and BOM."""
    store = open_fleet_store(
        spark, source, output_dir, "enforce_timeouts_keep_encoding"
    )
    patch_fn = partial(enforce_settings, desired=desired, convert_to_utf8=False)
    run_df = _patch_fleet(store, "timeouts", patch_fn, roots, library_name)

    new_size = length("new_bytes").cast("bigint").alias("new_size_bytes")
    return run_df.select(
        *FILE_KEY, "patch_status", "encoding_status", new_size, "new_sha256"
    )


def enforce_check_version(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
    provider: str = "SqlClient",
    value: str = "false",
    convert_to_utf8: bool = True,
) -> DataFrame:
    """Set a database provider's checkVersion flag in every managed config and return the run log.

    Backups, encodings and errors are handled as in `enforce_config_timeouts`.
    """
    store = open_fleet_store(spark, source, output_dir, "enforce_check_version")
    patch_fn = partial(
        enforce_provider_flag,
        provider=provider,
        value=value,
        convert_to_utf8=convert_to_utf8,
    )
    run_df = _patch_fleet(store, "check_version", patch_fn, roots, library_name)
    return run_df.drop("run_time", "new_bytes", "original_bytes")


def summarize_run_logs(
    spark: SparkSession, timeouts_log: str, check_version_log: str
) -> DataFrame:
    """Read the CSV run logs of both config jobs and count their outcomes per job and host."""
    timeouts_df, check_version_df = (
        spark.read.options(**RUN_LOG_CSV_OPTIONS)
        .csv(
            path, schema=RUN_LOG_SCHEMAS[job_name], enforceSchema=False, mode="FAILFAST"
        )
        .withColumn("job_name", lit(job_name))
        for job_name, path in (
            ("timeouts", timeouts_log),
            ("check_version", check_version_log),
        )
    )
    # The CSV reader parses an empty host name as null.
    log_df = timeouts_df.unionByName(check_version_df, allowMissingColumns=True).fillna(
        {"host_name": ""}
    )
    return summarise_run_log(log_df, "job_name", "host_name")


# Multi-step jobs that share a snapshot store


def config_full_rollout(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
    desired: Mapping[str, str] = RECOMMENDED_ATTRIBUTES,
    provider: str = "SqlClient",
    value: str = "false",
) -> DataFrame:
    """Apply the timeouts patch and then the checkVersion patch in the same snapshot store.

    Each step publishes its run log and the full file table, with updated contents and new backups.
    A rerun with the same scan and settings resumes after the last published step; a different scan
    or different settings start a new rollout. Returns both patch statuses for each config, plus
    the hashes of its final bytes and of the backup that a restore would use.
    """
    store = open_fleet_store(spark, source, output_dir, "config_full_rollout")
    patch_fns = {
        "timeouts": partial(enforce_settings, desired=desired),
        "check_version": partial(enforce_provider_flag, provider=provider, value=value),
    }
    rollout_params = list(roots), library_name, dict(desired), provider, value
    labels = [
        build_step_label(f"rollout_{job_name}", *rollout_params)
        for job_name in patch_fns
    ]

    num_finished_steps = len(store.finished_steps(labels, "host_files"))
    for label, job_name in list(zip(labels, patch_fns))[num_finished_steps:]:
        _patch_fleet(store, job_name, patch_fns[job_name], roots, library_name, label)

    timeouts_df, check_version_df = (
        _read_patch_results(spark, s) for s in store.versions("host_files")[-2:]
    )
    hashes_df = find_managed_configs(
        store.read("host_files"), roots, library_name
    ).select(
        *FILE_KEY,
        sha2("file_bytes", 256).alias("new_sha256"),
        sha2("backup_bytes", 256).alias("backup_sha256"),
    )
    is_converted = lit("Converted_ToUtf8NoBOM").isin(
        timeouts_df.encoding_status, check_version_df.encoding_status
    )
    return (
        hashes_df.join(timeouts_df, FILE_KEY)
        .join(check_version_df, FILE_KEY)
        .select(
            *FILE_KEY,
            timeouts_df.patch_status.alias("timeouts_status"),
            check_version_df.patch_status.alias("check_version_status"),
            is_converted.alias("converted"),
            (timeouts_df.backup_created | check_version_df.backup_created).alias(
                "backup_created"
            ),
            hashes_df.new_sha256,
            hashes_df.backup_sha256,
        )
    )


def restore_configs_from_backup(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
) -> DataFrame:
    """Publish the file table with every managed config rolled back to its backup.

    Uses the backups present in the scan and those that the store's jobs created for it. Backups
    are retained. Returns each config's restore status and the hash of its final bytes.

    Raises ValueError if the store has patched other scans but never this one, because the backups
    the caller expects would be silently ignored.
    """
    store = open_fleet_store(spark, source, output_dir, "restore_configs_from_backup")
    if store.is_stranger("host_files"):
        raise ValueError(f"{store.folder} has never seen this scan, only others")
    files_df = store.read("host_files")

    status = (
        when(~col("has_backup"), "NoBackup")
        .when(col("backup_bytes").isNull(), "Error")
        .when(col("backup_bytes") == col("file_bytes"), "Unchanged")
        .otherwise("Restored")
    )
    outcomes_df = find_managed_configs(files_df, roots, library_name).select(
        *FILE_KEY,
        status.alias("restore_status"),
        sha2(coalesce("backup_bytes", "file_bytes"), 256).alias("new_sha256"),
        when(status == "Restored", col("backup_bytes")).alias("new_bytes"),
    )

    with store.change("restore") as change:
        recorded_df = change.record("configs", outcomes_df)
        restored_df = recorded_df.filter(col("restore_status") == "Restored")
        change.replace(
            "host_files", replace_configs(files_df, restored_df), is_shuffled=True
        )
    return recorded_df.drop("new_bytes")


def undo_config_jobs(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Verify rollback before deployment by running both config jobs and then the restore.

    Returns each config's scanned, patched and restored hashes, and whether the restored bytes match
    the scanned ones. A config with a pre-existing backup reverts to that backup, which may be older.
    """
    output_dir = output_dir or scratch_dir(spark, "undo_config_jobs")
    scanned_df = find_managed_configs(read_table(spark, source, "host_files"))

    enforce_config_timeouts(spark, source, output_dir)
    patched_df = enforce_check_version(spark, source, output_dir)
    restored_df = restore_configs_from_backup(spark, source, output_dir)

    return (
        scanned_df.select(*FILE_KEY, sha2("file_bytes", 256).alias("input_sha256"))
        .join(patched_df.withColumnRenamed("new_sha256", "patched_sha256"), FILE_KEY)
        .join(restored_df.withColumnRenamed("new_sha256", "restored_sha256"), FILE_KEY)
        .select(
            *FILE_KEY,
            "input_sha256",
            "patched_sha256",
            "restored_sha256",
            "restore_status",
            col("restored_sha256").eqNullSafe(col("input_sha256")).alias("is_original"),
        )
    )


def undo_across_scans(
    spark: SparkSession, scans: Sequence[Source], output_dir: str | None = None
) -> DataFrame:
    """Patch the timeouts of successive scans in one store, roll each back and report the results.

    Returns one row per ``scan_no`` (1-based) and config, with the patch and restore statuses and
    the scanned, backup and restored hashes. Each scan yields the same rows as it would in isolation.
    Published steps are skipped on a rerun, or when a scan has the same contents as an earlier one.
    """
    output_dir = output_dir or scratch_dir(spark, "undo_across_scans")
    stores = [Store(spark, scan, output_dir, several_exports=True) for scan in scans]
    labels = ["timeouts", "restore"]
    for step_index, job in enumerate(
        (enforce_config_timeouts, restore_configs_from_backup)
    ):
        for store in stores:
            if len(store.finished_steps(labels, "host_files")) <= step_index:
                job(spark, store.source, output_dir)

    def build_rollback_report(scan_no: int, store: Store) -> DataFrame:
        patch_df, restore_df = (
            _read_patch_results(spark, s) for s in store.versions("host_files")[-2:]
        )
        scanned_df = find_managed_configs(store.read_input("host_files")).select(
            *FILE_KEY, sha2("file_bytes", 256).alias("input_sha256")
        )
        latest_df = find_managed_configs(store.read("host_files")).select(
            *FILE_KEY,
            sha2("backup_bytes", 256).alias("backup_sha256"),
            sha2("file_bytes", 256).alias("restored_sha256"),
        )
        return (
            patch_df.select(*FILE_KEY, "patch_status", "backup_created")
            .join(restore_df.select(*FILE_KEY, "restore_status"), FILE_KEY)
            .join(scanned_df, FILE_KEY)
            .join(latest_df, FILE_KEY)
            .select(lit(scan_no).alias("scan_no"), "*")
        )

    report_df = union_all(
        [
            build_rollback_report(scan_no, store)
            for scan_no, store in enumerate(stores, 1)
        ]
    )
    is_original = col("restored_sha256").eqNullSafe(col("input_sha256"))
    return report_df.withColumn("is_original", is_original)


# Database servers


def migrate_database_servers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    old_ending: str = OLD_DOMAIN,
    new_ending: str = NEW_DOMAIN,
) -> DataFrame:
    """Replace the suffix of database server names in all settings and return the changed documents.

    All other text is preserved exactly. Each changed document's restore statement is first saved
    to ``restore_statements.parquet`` in the store and is never overwritten by later runs.
    """
    if not old_ending or set(old_ending + new_ending) & set("<>&"):
        raise ValueError(
            "The old ending must not be empty, and neither may hold '<', '>' or '&'"
        )
    store = Store(
        spark, source, output_dir or scratch_dir(spark, "migrate_database_servers")
    )
    settings_df = store.read("system_settings")
    key_columns = ["site_id", "guid"]

    # The parser returns byte offsets. Replace from right to left so earlier offsets stay valid.
    content = col("settings").cast("binary")
    suffix_length = len(old_ending.encode())
    suffix_offsets = F.filter(
        transform("servers", lambda server: server.end_offset - suffix_length + 1),
        lambda start: lower(content.substr(start, lit(suffix_length)).cast("string"))
        == old_ending.lower(),
    )
    new_content = aggregate(
        sort_array("ending_starts", asc=False),
        content,
        lambda acc, start: overlay(acc, lit(new_ending.encode()), start, suffix_length),
    )
    is_candidate = coalesce(
        lower("settings").contains(f"{old_ending.lower()}</"), lit(False)
    )
    planned_df = (
        settings_df.filter(is_candidate)
        .withColumn("servers", extract_xml_elements(col("settings"), SERVER_PATH))
        .withColumn("ending_starts", suffix_offsets)
        .filter(size("ending_starts") > 0)
        .select(
            *key_columns,
            size("ending_starts").alias("servers_changed"),
            new_content.cast("string").alias("new_settings"),
            build_restore_statement().alias("query_text"),
        )
    )

    with store.change("migrate_database_servers") as change:
        changes_df = change.record("changes", planned_df)

        statements_df = changes_df.select(*key_columns, "query_text")
        insert_missing(
            statements_df, f"{store.folder}/restore_statements.parquet", key_columns
        )

        updated_df = (
            settings_df.filter(is_candidate)
            .join(changes_df, key_columns, "left")
            .withColumn("settings", coalesce("new_settings", "settings"))
            .select(*settings_df.columns)
        )
        unchanged_df = settings_df.filter(~is_candidate)
        change.replace(
            "system_settings", unchanged_df.unionByName(updated_df), is_shuffled=True
        )
    return changes_df.drop("query_text")


def main(argv: list[str] | None = None) -> None:
    io_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(io_parser)
    io_parser.add_argument(
        "output_dir", help="store in which the results are published"
    )
    discovery_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    discovery_parser.add_argument("--roots", nargs="+", default=INSTALL_ROOTS)
    discovery_parser.add_argument("--library-name", default=LIBRARY_NAME)
    attributes_parser = argparse.ArgumentParser(
        add_help=False, parents=[discovery_parser]
    )
    attributes_parser.add_argument(
        "--attribute",
        dest="desired",
        action="append",
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="replaces the recommended attributes; may be repeated",
    )
    parser = argparse.ArgumentParser(description="Change settings across the fleet.")
    subparsers = parser.add_subparsers(required=True)

    for job in (enforce_config_timeouts, enforce_timeouts_keep_encoding):
        subparsers.add_parser(job.__name__, parents=[attributes_parser]).set_defaults(
            job=job
        )
    check_version_parser = subparsers.add_parser(
        "enforce_check_version", parents=[discovery_parser]
    )
    check_version_parser.add_argument(
        "--provider", required=True, help=" or ".join(PROVIDERS)
    )
    check_version_parser.add_argument(
        "--value", required=True, type=str.lower, choices=["true", "false"]
    )
    check_version_parser.add_argument(
        "--keep-encoding", dest="convert_to_utf8", action="store_false"
    )
    check_version_parser.set_defaults(job=enforce_check_version)
    rollout_parser = subparsers.add_parser(
        "config_full_rollout", parents=[attributes_parser]
    )
    rollout_parser.add_argument(
        "--provider", default="SqlClient", help=" or ".join(PROVIDERS)
    )
    rollout_parser.add_argument(
        "--value", default="false", type=str.lower, choices=["true", "false"]
    )
    rollout_parser.set_defaults(job=config_full_rollout)
    subparsers.add_parser("undo_config_jobs", parents=[io_parser]).set_defaults(
        job=undo_config_jobs
    )
    undo_scans_parser = subparsers.add_parser("undo_across_scans")
    undo_scans_parser.add_argument(
        "scans", nargs="+", type=parse_source, help="each a folder or catalog:NAME"
    )
    undo_scans_parser.add_argument(
        "output_dir", help="store in which the results are published"
    )
    undo_scans_parser.set_defaults(job=undo_across_scans)
    restore_parser = subparsers.add_parser(
        "restore_configs_from_backup", parents=[discovery_parser]
    )
    restore_parser.set_defaults(job=restore_configs_from_backup)
    migrate_parser = subparsers.add_parser(
        "migrate_database_servers", parents=[io_parser]
    )
    migrate_parser.add_argument("--old-ending", required=True)
    migrate_parser.add_argument("--new-ending", required=True)
    migrate_parser.set_defaults(job=migrate_database_servers)
    summary_parser = subparsers.add_parser("summarize_run_logs")
    summary_parser.add_argument("timeouts_log")
    summary_parser.add_argument("check_version_log")
    summary_parser.add_argument("output_dir", help="new folder for the report")
    summary_parser.set_defaults(job=summarize_run_logs)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    if "desired" in options:
        options["desired"] = dict(options["desired"] or RECOMMENDED_ATTRIBUTES)
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    if job is summarize_run_logs:
        job(spark, **options).write.parquet(output_dir)
    elif job in (undo_config_jobs, undo_across_scans):
        outcomes_df = job(spark, output_dir=output_dir, **options)
        outcomes_df.groupBy("restore_status", "is_original").count().show()
    else:
        job(spark, output_dir=output_dir, **options)


if __name__ == "__main__":
    main()
