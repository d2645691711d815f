import os
import re
import shutil

import pytest

from cabinetry.plans import equivalent_sql, rollout
from cabinetry.sources.snapshots import list_published_snapshots
from tests.brute_force import (
    edit_check_version,
    edit_timeouts,
    index_host_files,
    group_by,
    find_managed_configs,
    parse,
    apply_patch,
    sha256,
)
from tests.support import (
    assert_rows_equal,
    read_published_table,
    stopped_after_writing,
    write_tables,
)

LIBRARY_PATH = r"C:\Program Files\Dms\Web\Dms.DAL.dll"


def write_single_config_dataset(directory, content, library_path=LIBRARY_PATH):
    files = [("host", library_path, b""), ("host", f"{library_path}.config", content)]
    return write_tables(directory, host_files=files).dir


def read_backups(spark, store_dir):
    return spark.read.parquet(f"{store_dir}/backups.parquet").drop("scan", "load_id")


def run_log(files, edit_fn):
    """Map each config to (patch status, encoding status, BOM, encoding, backup created, new bytes)."""
    log = {}
    for config_key, backup_key in find_managed_configs(files).items():
        *outcome, content = apply_patch(files[config_key], edit_fn)
        log[config_key] = (
            *outcome,
            files[config_key] is not None and not backup_key,
            content,
        )
    return log


@pytest.mark.parametrize(
    "job, edit, settings",
    [
        (rollout.enforce_config_timeouts, edit_timeouts, ()),
        (rollout.enforce_check_version, edit_check_version, ("SqlClient", "false")),
    ],
)
def test_config_job_writes_log_configs_backups_and_summary(
    spark, dataset, tmp_path, job, edit, settings
):
    files = index_host_files(dataset)
    expected = run_log(files, edit)

    log = job(spark, dataset.dir, str(tmp_path)).collect()

    expected_log = [
        (*key, *settings, *row[:-1], sha256(row[-1])) for key, row in expected.items()
    ]
    assert_rows_equal([row[:-1] for row in log], expected_log)
    assert all(bool(row.error_message) == (row.patch_status == "Error") for row in log)
    configs_df = read_published_table(spark, tmp_path, "configs").select(
        "host_name", "file_path", "new_bytes"
    )
    assert_rows_equal(configs_df, [(*key, row[-1]) for key, row in expected.items()])
    expected_backups = [
        (key[0], f"{key[1]}.bak", files[key])
        for key, row in expected.items()
        if row[-2]
    ]
    assert_rows_equal(read_backups(spark, tmp_path), expected_backups)
    (snapshot,) = list_published_snapshots(spark, str(tmp_path))
    summary_df = spark.read.csv(
        f"{snapshot.path}/run_summary.csv", header=True, inferSchema=True
    )
    assert_rows_equal(
        summary_df,
        rollout.summarise_run_log(
            read_published_table(spark, tmp_path, "configs")
        ).collect(),
    )


def test_enforce_timeouts_preserves_encoding(spark, dataset):
    files, expected = index_host_files(dataset), []
    for config_key in find_managed_configs(files):
        status, encoding_status, _, _, content = apply_patch(
            files[config_key], edit_timeouts, convert=False
        )
        size = None if content is None else len(content)
        expected.append((*config_key, status, encoding_status, size, sha256(content)))
    assert_rows_equal(
        rollout.enforce_timeouts_keep_encoding(spark, dataset.dir), expected
    )


def test_backups_are_isolated_per_scan_after_interruption(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    first_scan_dir = write_single_config_dataset(tmp_path / "a", b"first")
    with stopped_after_writing("host_files.parquet"):
        rollout.enforce_config_timeouts(spark, first_scan_dir, store_dir)
    assert list_published_snapshots(spark, store_dir) == []

    backup_key = ("host", f"{LIBRARY_PATH}.config.bak")
    for scan_dir, content in (
        (write_single_config_dataset(tmp_path / "b", b"second"), b"second"),
        (first_scan_dir, b"first"),
    ):
        rollout.enforce_config_timeouts(spark, scan_dir, store_dir)
        files_df = read_published_table(spark, store_dir, "host_files")
        assert_rows_equal(
            files_df.filter(files_df.file_path.endswith(".bak")),
            [(*backup_key, content)],
        )
    assert_rows_equal(
        read_backups(spark, store_dir),
        [(*backup_key, b"first"), (*backup_key, b"second")],
    )


def test_cli_accepts_roots_library_and_attribute_options(spark, tmp_path):
    input_dir = write_single_config_dataset(
        tmp_path / "in", b"<dataSettings a='0'/>", r"E:\Apps\x\Data.dll"
    )
    options = ["--roots", "e:\\apps\\", "--library-name", "DATA.dll"]
    options += ["--attribute", "A", "1", "--attribute", "B", "2"]
    rollout.main(["enforce_config_timeouts", input_dir, str(tmp_path), *options])

    patched_row = read_published_table(spark, tmp_path, "configs").first()
    assert patched_row.new_bytes == b"<dataSettings a='1' B=\"2\"/>"
    (snapshot,) = list_published_snapshots(spark, str(tmp_path))
    assert spark.read.csv(f"{snapshot.path}/run_log.csv", header=True).first().run_time
    summary_df = spark.read.csv(
        f"{snapshot.path}/run_summary.csv", header=True, inferSchema=True
    )
    assert_rows_equal(summary_df, [(1, 1, 0, 0, 0, 0, 1, 0)])


def test_enforce_check_version_validates_provider_and_value(spark, tmp_path):
    tag = b"\xef\xbb\xbf<dataProvider name='MySQLClient' checkVersion='false'/>"
    input_dir = write_single_config_dataset(tmp_path / "in", tag)
    store_dir = tmp_path / "store"
    for invalid_kwargs in ({"provider": "Other"}, {"value": "yes"}):
        with pytest.raises(ValueError):
            rollout.enforce_check_version(
                spark, input_dir, str(store_dir), **invalid_kwargs
            )
    assert not store_dir.exists()

    options = ["--provider", "MySQLClient", "--value", "TRUE", "--keep-encoding"]
    rollout.main(["enforce_check_version", input_dir, str(store_dir), *options])
    assert read_published_table(
        spark, store_dir, "configs"
    ).first().new_bytes == tag.replace(b"false", b"true")


def expected_run_summary(data):
    for job_name, edit_fn in (
        ("timeouts", edit_timeouts),
        ("check_version", edit_check_version),
    ):
        log = run_log(index_host_files(data), edit_fn)
        for host, config_keys in group_by(
            log, lambda config_key: config_key[0]
        ).items():
            count_status = [
                status
                for config_key in config_keys
                for status in set(log[config_key][:2])
            ].count
            yield (
                job_name,
                host,
                len(config_keys),
                count_status("Patched"),
                count_status("AlreadyCompliant"),
                count_status("MissingDataSettings")
                + count_status("MissingSelectedDataProvider"),
                count_status("MissingCheckVersion"),
                count_status("Converted_ToUtf8NoBOM"),
                count_status("Skipped_NoBOM"),
                count_status("Error"),
            )


def test_summarize_run_logs_aggregates_both_csv_logs(spark, awkward, tmp_path):
    store_dirs = [f"{tmp_path}/timeouts", f"{tmp_path}/check_version"]
    rollout.enforce_config_timeouts(spark, awkward.dir, store_dirs[0])
    rollout.enforce_check_version(spark, awkward.dir, store_dirs[1])
    log_paths = [
        f"{list_published_snapshots(spark, store_dir)[0].path}/run_log.csv"
        for store_dir in store_dirs
    ]
    assert_rows_equal(
        rollout.summarize_run_logs(spark, *log_paths), expected_run_summary(awkward)
    )


def apply_job(files, edit_fn):
    """Simulate a config job by updating `files` in place, and return its run log."""
    log = run_log(files, edit_fn)
    for (host, path), (*_, backup_created, content) in log.items():
        if backup_created:
            files[host, f"{path}.bak"] = files[host, path]
        files[host, path] = content
    return log


def expected_rollout(files):
    logs = [
        apply_job(files, edit_fn) for edit_fn in (edit_timeouts, edit_check_version)
    ]
    report = [
        (
            *config_key,
            *[log[config_key][0] for log in logs],
            any(log[config_key][1] == "Converted_ToUtf8NoBOM" for log in logs),
            any(log[config_key][4] for log in logs),
            sha256(files[config_key]),
            sha256(files.get(backup_key)),
        )
        for config_key, backup_key in find_managed_configs(files).items()
    ]
    return report, [(*key, content) for key, content in files.items()]


def test_resumed_rollout_skips_completed_step(spark, dataset, tmp_path):
    with stopped_after_writing("rollout_check_version"):
        rollout.config_full_rollout(spark, dataset.dir, str(tmp_path))
    (first_snapshot,) = list_published_snapshots(spark, str(tmp_path))

    report_df = rollout.config_full_rollout(spark, dataset.dir, str(tmp_path))

    assert list_published_snapshots(spark, str(tmp_path))[:-1] == [first_snapshot]
    expected_report, expected_files = expected_rollout(index_host_files(dataset))
    assert_rows_equal(report_df, expected_report)
    assert_rows_equal(
        read_published_table(spark, tmp_path, "host_files").distinct(), expected_files
    )


def test_full_rollout_can_be_rolled_back(spark, tmp_path):
    text = "\ufeff<dataSettings><dataProvider name='SqlClient' checkVersion='1'>"
    original = text.encode("utf-16-be")
    rollout.config_full_rollout(
        spark, write_single_config_dataset(tmp_path / "in", original), str(tmp_path)
    )
    snapshot_path = list_published_snapshots(spark, str(tmp_path))[-1].path

    report_df = rollout.restore_configs_from_backup(spark, snapshot_path, str(tmp_path))

    assert_rows_equal(
        report_df, [("host", f"{LIBRARY_PATH}.config", "Restored", sha256(original))]
    )


def test_rollout_to_existing_store_applies_new_scan_and_settings(spark, tmp_path):
    def run_rollout(input_dir, value):
        store_dir = str(tmp_path / "store")
        report_df = rollout.config_full_rollout(
            spark, input_dir, store_dir, desired={"a": value}
        )
        return report_df.first().new_sha256, report_df.first().backup_sha256

    def expected_hashes(new_attrs, backup_attrs):
        return sha256(b"<dataSettings %s/>" % new_attrs), sha256(
            b"<dataSettings %s/>" % backup_attrs
        )

    first_scan_dir = write_single_config_dataset(
        tmp_path / "in", b"<dataSettings a='0' old='1'/>"
    )
    assert run_rollout(first_scan_dir, "1") == expected_hashes(
        b"a='1' old='1'", b"a='0' old='1'"
    )
    second_scan_dir = write_single_config_dataset(
        tmp_path / "in", b"<dataSettings a='0' new='1'/>"
    )
    assert run_rollout(second_scan_dir, "1") == expected_hashes(
        b"a='1' new='1'", b"a='0' new='1'"
    )
    assert run_rollout(second_scan_dir, "2") == expected_hashes(
        b"a='2' new='1'", b"a='0' new='1'"
    )


@pytest.mark.parametrize(
    "job",
    [
        rollout.enforce_config_timeouts,
        rollout.enforce_timeouts_keep_encoding,
        rollout.enforce_check_version,
    ],
)
def test_single_job_can_be_rolled_back(spark, tmp_path, job):
    original = (
        "\ufeff<dataSettings><dataProvider name='SqlClient' checkVersion='1'>".encode()
    )
    input_dir = write_single_config_dataset(tmp_path / "in", original)
    job(spark, input_dir, str(tmp_path))

    report_df = rollout.restore_configs_from_backup(spark, input_dir, str(tmp_path))

    assert_rows_equal(
        report_df, [("host", f"{LIBRARY_PATH}.config", "Restored", sha256(original))]
    )


def test_sequential_jobs_accumulate_and_roll_back_together(spark, dataset):
    original_files = index_host_files(dataset)
    patched_files = index_host_files(dataset)
    expected = []
    expected_rollout(patched_files)
    for config_key, backup_key in find_managed_configs(patched_files).items():
        restored_bytes = patched_files.get(backup_key)
        status = (
            "Unchanged" if restored_bytes == patched_files[config_key] else "Restored"
        )
        if restored_bytes is None:
            restored_bytes = patched_files[config_key]
            status = "Error" if backup_key else "NoBackup"
        hashes = map(
            sha256,
            (original_files[config_key], patched_files[config_key], restored_bytes),
        )
        expected.append(
            (*config_key, *hashes, status, restored_bytes == original_files[config_key])
        )
    assert_rows_equal(rollout.undo_config_jobs(spark, dataset.dir), expected)


def simulate_rescan(files):
    files = dict(files)
    apply_job(files, edit_check_version)
    return {
        key: content
        for key, content in files.items()
        if not key[1].lower().endswith(".bak")
    }


def expected_rollback(scan_no, original_files):
    patched_files = dict(original_files)
    log = apply_job(patched_files, edit_timeouts)
    for config_key, backup_key in find_managed_configs(patched_files).items():
        backup_bytes = patched_files.get(backup_key)
        status = (
            "Unchanged" if backup_bytes == patched_files[config_key] else "Restored"
        )
        if backup_bytes is None:
            status = "Error" if backup_key else "NoBackup"
        restored_bytes = (
            patched_files[config_key] if backup_bytes is None else backup_bytes
        )
        hashes = map(sha256, (original_files[config_key], backup_bytes, restored_bytes))
        outcome = log[config_key][0], log[config_key][4], status
        yield scan_no, *config_key, *outcome, *hashes, restored_bytes == original_files[
            config_key
        ]


def test_rollback_restores_each_scan_from_its_own_backup_after_interruption(
    spark, dataset, tmp_path
):
    first_files = index_host_files(dataset)
    second_files = simulate_rescan(index_host_files(dataset))
    rows = [(*key, content) for key, content in second_files.items()]
    scan_dirs = [
        dataset.dir,
        write_tables(tmp_path / "later", host_files=rows).dir,
        dataset.dir,
    ]
    with stopped_after_writing("-restore-"):
        rollout.undo_across_scans(spark, scan_dirs, str(tmp_path))

    report_df = rollout.undo_across_scans(spark, scan_dirs, str(tmp_path))

    expected = [*expected_rollback(1, first_files), *expected_rollback(2, second_files)]
    assert_rows_equal(report_df, [*expected, *expected_rollback(3, first_files)])
    assert len(list_published_snapshots(spark, str(tmp_path))) == (
        4 if first_files else 2
    )


def test_restore_accepts_copied_or_touched_scan_and_rejects_unknown_scan(
    spark, tmp_path
):
    original = b"<dataSettings a='0'/>"
    store_dir = str(tmp_path / "store")
    scan_dir = write_single_config_dataset(tmp_path / "in", original)
    rollout.enforce_config_timeouts(spark, scan_dir, store_dir)
    os.utime(f"{scan_dir}/host_files.parquet", (0, 0))

    copied_report_df = rollout.restore_configs_from_backup(
        spark, shutil.copytree(scan_dir, f"{scan_dir}2"), store_dir
    )
    touched_report_df = rollout.restore_configs_from_backup(spark, scan_dir, store_dir)

    assert_rows_equal(
        copied_report_df,
        [("host", f"{LIBRARY_PATH}.config", "Restored", sha256(original))],
    )
    assert_rows_equal(
        touched_report_df,
        [("host", f"{LIBRARY_PATH}.config", "Unchanged", sha256(original))],
    )
    with pytest.raises(ValueError, match="never seen this scan"):
        rollout.restore_configs_from_backup(
            spark, write_single_config_dataset(tmp_path / "in", b"other"), store_dir
        )


def test_rollback_in_existing_store_restores_new_scan(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    content = b"<dataSettings b='0'/>"
    rollout.enforce_config_timeouts(
        spark,
        write_single_config_dataset(tmp_path / "a", b"<dataSettings/>"),
        store_dir,
    )

    (row,) = rollout.undo_config_jobs(
        spark, write_single_config_dataset(tmp_path / "b", content), store_dir
    ).collect()

    assert (row.restored_sha256, row.is_original) == (sha256(content), True)


def test_restore_changes_only_managed_configs(spark, dataset, tmp_path):
    report_df = rollout.restore_configs_from_backup(spark, dataset.dir, str(tmp_path))

    assert_rows_equal(
        report_df, dataset.sql(equivalent_sql.RESTORE_CONFIGS_FROM_BACKUP)
    )
    files = index_host_files(dataset)
    for config_key, backup_key in find_managed_configs(files).items():
        if files.get(backup_key) is not None:
            files[config_key] = files[backup_key]
    expected = [
        (host, path, files[host, path]) for host, path, _ in dataset["host_files"]
    ]
    assert_rows_equal(read_published_table(spark, tmp_path, "host_files"), expected)


def migrate_document(document):
    """Tokenize the XML, replace server name suffixes, and return (replacement count, new text)."""
    tokens = re.split(r"(<!--.*?-->|<!\[CDATA\[.*?\]\]>|<[^>]*>)", document, flags=re.S)
    open_tags, replacement_count = [], 0
    for index, token in enumerate(tokens):
        if token.startswith("</"):
            in_server = open_tags[-3:] == ["DatabaseConnection", "Connection", "Server"]
            if in_server and tokens[index - 1].lower().endswith(".old.example"):
                tokens[index - 1] = (
                    tokens[index - 1][: -len(".old.example")] + ".new.example"
                )
                replacement_count += 1
            open_tags.pop()
        elif (tag_match := re.match(r"<(\w+)", token)) and not token.endswith("/>"):
            open_tags.append(tag_match[1])
    return replacement_count, "".join(tokens)


def test_migration_changes_only_server_suffixes(spark, dataset, tmp_path):
    documents = dataset["system_settings"]
    results = [
        migrate_document(d.settings) if parse(d.settings) else (0, d.settings)
        for d in documents
    ]

    report_df = rollout.migrate_database_servers(spark, dataset.dir, str(tmp_path))

    expected_changes = [
        (d.site_id, d.guid, *result)
        for d, result in zip(documents, results)
        if result[0]
    ]
    assert_rows_equal(report_df, expected_changes)
    settings_df = read_published_table(spark, tmp_path, "system_settings")
    assert_rows_equal(
        settings_df, [(*d[:3], text) for d, (_, text) in zip(documents, results)]
    )


def test_subsequent_migrations_preserve_first_restore_statement(spark, tmp_path):
    document = "<DatabaseConnection><Connection><Server>o'db.a</Server></Connection></DatabaseConnection>"
    input_dir = write_tables(
        tmp_path / "in", system_settings=[("g", 1, None, document * 2)]
    ).dir
    with stopped_after_writing("system_settings.parquet"):
        rollout.migrate_database_servers(
            spark, input_dir, str(tmp_path), ".a", ".längér"
        )
    for old_suffix, new_suffix in ((".a", ".längér"), (".LÄNGÉR", ".c")):
        options = ["--old-ending", old_suffix, "--new-ending", new_suffix]
        rollout.main(["migrate_database_servers", input_dir, str(tmp_path), *options])
        input_dir = list_published_snapshots(spark, str(tmp_path))[-1].path

    settings_df = read_published_table(spark, tmp_path, "system_settings")
    assert settings_df.first().settings == document.replace(".a", ".c") * 2
    (statement_row,) = spark.read.parquet(
        f"{tmp_path}/restore_statements.parquet"
    ).collect()
    assert document.replace("'", "''") * 2 in statement_row.query_text
