import pytest
from pyspark.sql.functions import col

from cabinetry.operators import health
from cabinetry.plans import rollout, settings_restore
from cabinetry.sources.snapshots import list_published_snapshots
from tests.brute_force import elements, parse, sha256
from tests.support import (
    assert_rows_equal,
    read_published_table,
    stopped_after_writing,
    write_tables,
)
from tests.test_rollout import migrate_document

WEB = "<WebConnection name='w'/>"


def text_hash(text):
    return sha256(None if text is None else text.encode())


def expected_restore(data):
    """Yield each document's expected result row and final text after a migration and restore."""
    backups_by_key = {}
    for document in data["system_settings"]:
        if any(
            elements(document.settings, tag)
            for tag in ("WebConnection", "DatabaseConnection")
        ):
            backups_by_key.setdefault(
                (document.site_id, document.guid[:255]), set()
            ).add(document.settings)

    for guid, site_id, _, original_text in data["system_settings"]:
        migrated_text = (
            migrate_document(original_text)[1]
            if parse(original_text) is not None
            else original_text
        )
        backup_texts = backups_by_key.get((site_id, guid), set())
        final_text = migrated_text
        if len(backup_texts) != 1:
            status = "Conflict" if backup_texts else "NoBackup"
        else:
            (final_text,) = backup_texts
            status = "Unchanged" if final_text == migrated_text else "Restored"
        yield (
            site_id,
            guid,
            status,
            text_hash(migrated_text),
            text_hash(final_text),
        ), final_text


def test_rolls_back_migration_from_csv_report(spark, dataset, tmp_path):
    report_dir = f"{tmp_path}/report"
    store_dir = str(tmp_path / "store")
    health.health_report(spark, dataset.dir, report_dir)
    rollout.migrate_database_servers(spark, dataset.dir, store_dir)

    result_df = settings_restore.restore_settings_from_report(
        spark, report_dir, store_dir
    )

    expected = list(expected_restore(dataset))
    assert_rows_equal(result_df, [row for row, _ in expected])
    expected_documents = [
        (*d[:3], text) for d, (_, text) in zip(dataset["system_settings"], expected)
    ]
    assert_rows_equal(
        read_published_table(spark, store_dir, "system_settings"), expected_documents
    )
    rerun_df = settings_restore.restore_settings_from_report(
        spark, report_dir, store_dir
    )
    assert rerun_df.filter(col("old_sha256") != col("new_sha256")).isEmpty()


def test_documents_round_trip_exactly(spark, tmp_path):
    # Synthetic edge cases; one mimics the end of a restore statement.
    texts = [
        "a\r\nb\rc\nd\r",
        "\"quoted\", \\\" ''twice'' \\",
        " \t padded é 😀  \x85 ",
        "'\r\nWHERE [guid] = N'other';",
        "'" * 100_001,
    ]
    guids = ["", "'", 'a,"b"\r\n', " #x ", "g" * 255]
    original_rows = [
        (guid, 1, None, f"{WEB}{text}") for guid, text in zip(guids, texts)
    ]
    original_dir = write_tables(tmp_path / "old", system_settings=original_rows).dir
    health.health_report(spark, original_dir, f"{tmp_path}/r")
    modified_rows = [(guid, 1, "kept", None if guid else "<broken") for guid in guids]
    source_dir = write_tables(tmp_path / "new", system_settings=modified_rows).dir

    args = [f"{tmp_path}/r/report.csv", f"{tmp_path}/store", "--source", source_dir]
    settings_restore.main(["restore_settings_from_report", *args])

    expected = [(guid, 1, "kept", text) for guid, _, _, text in original_rows]
    assert_rows_equal(
        read_published_table(spark, tmp_path / "store", "system_settings"), expected
    )


def test_truncated_guids_are_not_restored_and_interrupted_run_is_not_published(
    spark, tmp_path
):
    truncated_guid = "g" * 255
    both_connections = f"{WEB}<DatabaseConnection/>"
    documents = [
        (truncated_guid, 1, None, WEB),
        (f"{truncated_guid}x", 1, None, f"{WEB} "),
        ("twice", 1, None, both_connections),
    ]
    source_dir = write_tables(
        tmp_path / "in", system_settings=[*documents, ("twice", 2)]
    ).dir
    health.health_report(spark, source_dir, f"{tmp_path}/r")

    def run_restore():
        return settings_restore.restore_settings_from_report(
            spark, f"{tmp_path}/r", f"{tmp_path}/store", source_dir
        )

    with stopped_after_writing("system_settings.parquet"):
        run_restore()
    assert list_published_snapshots(spark, f"{tmp_path}/store") == []
    statuses = [
        row.restore_status for row in run_restore().orderBy("site_id", "guid").collect()
    ]
    assert statuses == ["Conflict", "NoBackup", "Unchanged", "NoBackup"]


@pytest.mark.parametrize("statement", [None, health.RESTORE_STATEMENT % ("it's", "g")])
def test_malformed_restore_statement_raises(spark, statement):
    schema = "site_id bigint, source_table string, query_text string"
    report_df = spark.createDataFrame([(7, "DWSystemSettings", statement)], schema)
    with pytest.raises(Exception, match="site 7 holds a damaged statement"):
        settings_restore.extract_saved_settings(report_df).collect()
