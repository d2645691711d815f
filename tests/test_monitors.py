from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cabinetry.operators.equivalent_sql import HOURLY_IMPORT_SPEED
from cabinetry.sources import ingest, snapshots
from cabinetry.streaming import equivalent_sql, monitors
from tests.brute_force import (
    edit_timeouts,
    index_host_files,
    group_by,
    find_managed_configs,
    apply_patch,
)
from tests.support import (
    assert_rows_equal,
    stopped_after_writing,
    write_rows,
    write_tables,
)
from tests.test_ingest import verdict, write_export


def expected_compliance(data):
    files = index_host_files(data)
    for host, configs in group_by(
        find_managed_configs(files), lambda config: config[0]
    ).items():
        statuses = [apply_patch(files[config], edit_timeouts)[0] for config in configs]
        status_names = ("AlreadyCompliant", "Patched", "MissingDataSettings", "Error")
        yield host, len(configs), *map(statuses.count, status_names)


# Maps each job to its source table and equivalent SQL query (None if it has none).
STREAMING_JOBS = {
    monitors.stream_import_speed: ("cabinet_docs", HOURLY_IMPORT_SPEED),
    monitors.stream_task_backlog: ("task_queue", equivalent_sql.SITE_TASK_TOTALS),
    monitors.stream_bulk_change_alerts: (
        "audit_log",
        equivalent_sql.BULK_CHANGE_ALERTS,
    ),
    monitors.stream_inactive_logins: ("audit_log", equivalent_sql.INACTIVE_LOGINS),
    monitors.stream_last_seen: ("audit_log", equivalent_sql.LAST_SEEN),
    monitors.stream_login_sessions: ("audit_log", equivalent_sql.CLOSED_SESSIONS),
    monitors.stream_config_compliance: ("host_files", None),
}


def expected_result(data, job):
    _, statement = STREAMING_JOBS[job]
    return data.sql(statement) if statement else list(expected_compliance(data))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_single_batch_with_rocksdb_state_store(spark, dataset, tmp_path, job):
    assert_rows_equal(
        job(spark, dataset.dir, str(tmp_path)), expected_result(dataset, job)
    )

    state_dir = tmp_path / "checkpoint" / "state"
    assert not state_dir.exists() or any(state_dir.rglob("*.changelog"))
    assert not set(monitors.ROCKSDB_SETTINGS) & set(spark.conf.getAll)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_handles_out_of_order_and_replayed_batches(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(monitors, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(snapshots, "BATCHES_PER_REWRITE", 2)
    table = STREAMING_JOBS[job][0]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_rows(
        input_dir / "user_accounts.parquet", "user_accounts", awkward["user_accounts"]
    )

    def process_batches(*batch_ids):
        for n in batch_ids:
            write_rows(
                input_dir / f"{table}.parquet" / f"{n}.parquet",
                table,
                awkward[table][n::4],
            )
        return job(spark, str(input_dir), str(output_dir))

    process_batches(0, 1)
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()

    expected = expected_result(awkward, job)
    assert expected
    assert_rows_equal(process_batches(2, 3), expected)


@pytest.mark.parametrize(
    "job", [job for job in STREAMING_JOBS if STREAMING_JOBS[job][0] != "audit_log"]
)
def test_reads_partitioned_source_table(spark, awkward, tmp_path, job):
    table = STREAMING_JOBS[job][0]
    partition_columns = {
        "cabinet_docs": "cabinet_id",
        "task_queue": "site_id",
        "host_files": "host_name",
    }
    source_df = spark.read.parquet(f"{awkward.dir}/{table}.parquet")
    source_df.write.partitionBy(partition_columns[table]).parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert_rows_equal(job(spark, str(tmp_path)), expected_result(awkward, job))


def test_audit_streams_process_incremental_loads(spark, awkward, tmp_path):
    events = awkward["audit_log"]
    users = awkward["user_accounts"]
    tables_dir = tmp_path / "tables"
    write_rows(tables_dir / "user_accounts.parquet", "user_accounts", users)
    jobs = [job for job in STREAMING_JOBS if STREAMING_JOBS[job][0] == "audit_log"]

    for load_index in range(2):
        write_export(tmp_path / "exports" / f"{load_index}.csv", events[load_index::2])
        ingest.load_audit_exports(spark, f"{tmp_path}/exports", str(tables_dir))
        results = {
            job: job(spark, str(tables_dir), f"{tmp_path}/{job.__name__}")
            for job in jobs
        }

    valid_events = [
        [None if v == "" else v for v in event]
        for event in events
        if verdict(event) == "ok"
    ]
    expected_data = write_tables(
        tmp_path / "loaded", audit_log=valid_events, user_accounts=users
    )
    for job, result_df in results.items():
        assert_rows_equal(result_df, expected_result(expected_data, job))


def test_restart_after_mid_batch_failure_does_not_double_count(
    spark, awkward, tmp_path
):
    with stopped_after_writing("changes_0"):
        monitors.stream_last_seen(spark, awkward.dir, str(tmp_path))
    result_df = monitors.stream_last_seen(spark, awkward.dir, str(tmp_path))
    assert_rows_equal(result_df, awkward.sql(equivalent_sql.LAST_SEEN))


def test_deduplicates_within_each_partition(spark):
    events_df = spark.range(0, 1000, numPartitions=2).select(
        (col("id") % 3).alias("event_id")
    )
    assert_rows_equal(monitors.thin_out_copies(events_df), [(0,), (1,), (2,)] * 2)


def test_inactive_login_alerts_match_sql_without_broadcast_join(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    alerts_df = monitors.stream_inactive_logins(session, awkward.dir)
    assert_rows_equal(alerts_df, awkward.sql(equivalent_sql.INACTIVE_LOGINS))


def test_cli_uses_rocksdb_state_store(spark, awkward, tmp_path):
    monitors.main(["stream_task_backlog", awkward.dir, str(tmp_path)])

    assert any((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    resumed_df = monitors.stream_task_backlog(spark, awkward.dir, str(tmp_path))
    assert_rows_equal(resumed_df, awkward.sql(equivalent_sql.SITE_TASK_TOTALS))


def test_late_events_update_login_logout_pairs(spark, tmp_path):
    def process_event(event_id, event_type, *time_parts):
        event = (event_id, 2, event_type, "ann", None, datetime(2026, *time_parts))
        write_rows(
            tmp_path / "audit_log.parquet" / f"{event_id}.parquet", "audit_log", [event]
        )
        sessions_df = monitors.stream_login_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sessions_df.select("login_event_id", "logout_event_id")

    assert_rows_equal(process_event(1, 3, 1, 31, 20), [])
    assert_rows_equal(process_event(2, 4, 2, 1, 8), [(1, 2)])
    assert_rows_equal(process_event(3, 3, 2, 1, 7), [(3, 2)])
    assert_rows_equal(process_event(4, 4, 1, 31, 21), [(1, 4), (3, 2)])


def test_batch_prunes_day_partitions_between_its_events(spark, tmp_path):
    def process_events(*events):
        rows = [
            (event_id, 2, event_type, "ann", None, datetime(2026, *time_parts))
            for event_id, event_type, *time_parts in events
        ]
        write_rows(
            tmp_path / "audit_log.parquet" / f"{rows[0][0]}.parquet", "audit_log", rows
        )
        sessions_df = monitors.stream_login_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sessions_df.select("login_event_id", "logout_event_id")

    process_events((1, 3, 1, 5, 8), (2, 3, 3, 5, 8), (3, 3, 6, 5, 8))
    # Deliberately corrupt this day's partition so that any attempt to read it fails.
    (march_file,) = tmp_path.glob(
        "out/session_events.parquet/*/day=2026-03-05/*.parquet"
    )
    march_file.write_bytes(b"junk")
    assert_rows_equal(
        process_events((4, 4, 1, 5, 9), (5, 4, 6, 5, 9)), [(1, 4), (3, 5)]
    )
