import csv
from types import SimpleNamespace

import pytest
from pyarrow.fs import FileSystem

from cabinetry.operators.configs import discover_config_files
from cabinetry.sources import ingest
from cabinetry.sources.snapshots import list_published_snapshots
from tests.brute_force import index_host_files, find_managed_configs, parse, sha256
from tests.support import assert_rows_equal, read_published_table, stopped_after_writing

HEADER = (
    "event_id,object_type,event_type,object_name,user_initiated,logged_at,event_data"
)


def write_export(path, events, line_separator="\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_separator)
        writer.writerows([HEADER.split(","), *events])


def verdict(event):
    checks = {
        "no_time": event.logged_at is None,
        "no_code": None in (event.object_type, event.event_type),
        "no_name": not (event.object_name or "").strip(" "),
        "bad_xml": event.event_data and not parse(event.event_data),
    }
    return next((name for name, failed in checks.items() if failed), "ok")


def expected_validation_results(events):
    return [
        (
            e.event_id,
            verdict(e),
            e.object_name or None,
            e.logged_at,
            len(e.event_data or ""),
        )
        for e in set(events)
    ]


@pytest.mark.parametrize("line_separator", ["\n", "\r\n"])
def test_overlapping_exports_are_deduplicated(spark, awkward, tmp_path, line_separator):
    events = awkward["audit_log"]
    export_dir = tmp_path / "exports"
    store_dir = tmp_path / "store"

    def load():
        return ingest.load_audit_exports(
            spark, str(export_dir), str(store_dir), line_separator
        )

    write_export(export_dir / "1.csv", events[:1000], line_separator)
    load()
    write_export(export_dir / "2.csv", events[800:], line_separator)
    with stopped_after_writing("store/audit_log.parquet"):
        load()
    report_df = load()

    assert_rows_equal(report_df, expected_validation_results(events))
    valid_rows = [
        (*[None if value == "" else value for value in event], event.logged_at.date())
        for event in set(events)
        if verdict(event) == "ok"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/audit_log.parquet").drop("load_id"), valid_rows
    )


def test_empty_export_returns_empty_report(spark, tmp_path):
    write_export(tmp_path / "exports" / "1.csv", [])
    assert ingest.load_audit_exports(
        spark, f"{tmp_path}/exports", f"{tmp_path}/store"
    ).isEmpty()


def test_header_mismatch_fails_without_writing(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "1.csv").write_text(
        HEADER.replace("event_id", "id") + "\n1,,,,,,\n"
    )
    with pytest.raises(Exception, match="header"):
        ingest.main(["load_audit_exports", f"{tmp_path}/exports", f"{tmp_path}/store"])
    assert not (tmp_path / "store").exists()


def test_quarantines_malformed_records_once_and_loads_valid_records(spark, tmp_path):
    # The malformed records are synthetic test data.
    valid_fields = (2, 3, "a", "a", "2026-01-01 00:00:00", "")
    malformed = [
        ("not a number", *valid_fields),
        ("", *valid_fields),
        (2, 2, 3),
        (3, *valid_fields[:4], "yesterday", ""),
    ]
    write_export(
        tmp_path / "exports" / "1.csv",
        [(1, *valid_fields), *malformed, (3, *valid_fields)],
    )

    for _ in range(2):
        report_df = ingest.load_audit_exports(
            spark, f"{tmp_path}/exports", f"{tmp_path}/store"
        )

    assert_rows_equal(report_df.select("event_id", "verdict"), [(1, "ok"), (3, "ok")])
    quarantined = spark.read.parquet(
        f"{tmp_path}/store/damaged_records.parquet"
    ).collect()
    assert all(record.export_file.endswith("1.csv") for record in quarantined)
    raw_records = sorted(record.record_text.strip() for record in quarantined)
    assert [text.split(",")[0] for text in raw_records] == [
        "",
        "2",
        "3",
        "not a number",
    ]


@pytest.mark.parametrize("folders_per_walk", [3, ingest.FOLDERS_PER_WALK])
def test_scan_finds_managed_configs(
    spark, awkward, tmp_path, monkeypatch, folders_per_walk
):
    monkeypatch.setattr(ingest, "FOLDERS_PER_WALK", folders_per_walk)
    root_dir = tmp_path / "collected hosts"
    store_dir = str(tmp_path / "store")
    files = {
        key: content
        for key, content in index_host_files(awkward).items()
        if content is not None
    }
    for (host, path), content in files.items():
        file = root_dir.joinpath(host, *path.replace(":", "", 1).split("\\"))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)

    ingest.main(["load_config_folders", str(root_dir), store_dir])
    report_df = ingest.load_config_folders(spark, str(root_dir), store_dir)

    configs = find_managed_configs(files)
    assert_rows_equal(
        report_df, [(*key, len(files[key]), sha256(files[key])) for key in configs]
    )
    discovered_df = discover_config_files(
        spark, list_published_snapshots(spark, store_dir)[-1].path
    )
    assert_rows_equal(
        discovered_df, [(*key, len(files[key]), bool(configs[key])) for key in configs]
    )


def test_scan_skips_inaccessible_and_deleted_folders(spark, tmp_path):
    for folder in (
        "a/C/Web/x",
        "a/C/web/Denied/x",
        "a/C/Web/gone",
        "b/C/Tools",
        "Denied/C/Web",
    ):
        (tmp_path / "tree" / folder).mkdir(parents=True)
        for name in ("Dms.DAL.dll", "Dms.DAL.dll.config"):
            (tmp_path / "tree" / folder / name).touch()

    def connect_with_errors(uri):
        file_system, base_path = FileSystem.from_uri(uri)

        def get_file_info(selector):
            for name, error in (
                ("Denied", PermissionError),
                ("gone", FileNotFoundError),
            ):
                if selector.base_dir.endswith(name):
                    raise error(name)
            return file_system.get_file_info(selector)

        open_stream = file_system.open_input_stream
        return (
            SimpleNamespace(get_file_info=get_file_info, open_input_stream=open_stream),
            base_path,
        )

    web_root = r"C:\Web"
    tools_root = r"C:\Tools"
    store_dir = tmp_path / "store"
    report_df = ingest.load_config_folders(
        spark,
        f"{tmp_path}/tree",
        str(store_dir),
        [web_root, tools_root],
        connect=connect_with_errors,
    )

    assert sorted(row.host_name for row in report_df.collect()) == ["a", "b"]
    skipped = [("a", r"C:\web\Denied", "Denied"), ("a", r"C:\Web\gone", "gone")]
    assert_rows_equal(
        read_published_table(spark, store_dir, "skipped_folders"),
        [*skipped, ("Denied", "", "Denied")],
    )
    assert_rows_equal(
        read_published_table(spark, store_dir, "scan_coverage"),
        [
            ("a", web_root, "partial", 1, [r"c:\web\denied", r"c:\web\gone"]),
            ("a", tools_root, "missing", 0, []),
            ("b", web_root, "missing", 0, []),
            ("b", tools_root, "complete", 1, []),
            ("Denied", web_root, "partial", 0, [""]),
            ("Denied", tools_root, "partial", 0, [""]),
        ],
    )
