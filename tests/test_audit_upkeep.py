from datetime import datetime
from functools import partial

from pyspark.sql.functions import col

from cabinetry.operators.access import (
    aggregate_activity_by_name,
    parse_rename_events,
    compute_user_lifecycle,
)
from cabinetry.plans import audit_upkeep, equivalent_sql
from cabinetry.sources import snapshots
from cabinetry.sources.snapshots import current_rows, list_published_snapshots
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_published_table,
    make_rename_xml,
    stopped_after_writing,
    write_tables,
)


def expected_lifecycles(data):
    return [(uid, *values) for uid, values in brute_force.lifecycles(data).items()]


def test_compaction_counts_match_equivalent_sql(spark, dataset):
    expected = dataset.sql(equivalent_sql.COMPACT_AUDIT_LOG)
    assert_rows_equal(audit_upkeep.compact_audit_log(spark, dataset.dir), expected)


def test_compaction_preserves_events_and_lifecycles(spark, awkward, tmp_path):
    with stopped_after_writing("audit_archive"):
        audit_upkeep.compact_audit_log(spark, awkward.dir, str(tmp_path))
    assert list_published_snapshots(spark, str(tmp_path)) == []
    options = ["--archive-before", "2026-05-01"]
    audit_upkeep.main(["compact_audit_log", awkward.dir, str(tmp_path), *options])

    retained = read_published_table(spark, tmp_path, "audit_log")
    archived = read_published_table(spark, tmp_path, "audit_archive").drop("log_month")
    assert_rows_equal(retained.union(archived), set(awkward["audit_log"]))
    users = spark.read.parquet(f"{awkward.dir}/user_accounts.parquet")
    lifecycle = compute_user_lifecycle(
        users, aggregate_activity_by_name(retained), parse_rename_events(retained)
    )
    assert_rows_equal(lifecycle, expected_lifecycles(awkward))


def test_out_of_order_failed_and_replayed_batches_match_full_recompute(
    spark, awkward, tmp_path
):
    users = spark.read.parquet(f"{awkward.dir}/user_accounts.parquet")
    audit_log = spark.read.parquet(f"{awkward.dir}/audit_log.parquet")

    def merge_batch(batch_id):
        batch = audit_log.filter(col("event_id") % 3 == batch_id)
        return audit_upkeep.merge_lifecycle_batch(
            users, batch, f"part-{batch_id}", str(tmp_path)
        )

    merge_batch(2)
    with stopped_after_writing("account_lifecycle"):
        merge_batch(0)
    merge_batch(1)
    merge_batch(0)

    assert_rows_equal(merge_batch(2), expected_lifecycles(awkward))
    applied_batches = list_published_snapshots(spark, f"{tmp_path}/batches")
    assert [batch.label for batch in applied_batches] == [
        "part-2",
        "part-1",
        "part-0",
        "part-2",
    ]


def test_late_rename_attributes_earlier_events_without_rereading_them(spark, tmp_path):
    login_time = datetime(2026, 1, 5)
    store = str(tmp_path / "store")

    def merge_batch(batch_name, event):
        data = write_tables(
            tmp_path / "in", user_accounts=[(1, None, "new")], audit_log=[event]
        )
        batch_args = [
            "--batch",
            f"{data.dir}/audit_log.parquet",
            "--batch-name",
            batch_name,
        ]
        audit_upkeep.main(["merge_lifecycle_batch", data.dir, store, *batch_args])
        table_dir = f"{store}/account_lifecycle"
        return current_rows(spark, table_dir, ["uid"], audit_upkeep.LIFECYCLE_SCHEMA)

    assert_rows_equal(merge_batch("january", (1, 2, 3, "old", None, login_time)), [])
    assert_rows_equal(
        merge_batch(
            "february", (2, 2, 1, None, None, None, make_rename_xml("old", "new"))
        ),
        [(1, login_time, None, None, None, None)],
    )


def test_merge_writes_exactly_the_changed_rows(spark, tmp_path):
    users = [(uid, f"login{uid}", f"name{uid}") for uid in range(20)]
    january_logins = [
        (uid, 2, 3, f"login{uid}", None, datetime(2026, 1, 5)) for uid in range(21)
    ]
    late_login = (99, 2, 3, "LOGIN7", None, datetime(2026, 1, 30))
    changed_users = [*users[:3], (4, "other", "name4"), *users[5:], (20, "login20")]

    def merge_and_verify(batch_id, accounts, events):
        data = write_tables(
            tmp_path / f"in{batch_id}", user_accounts=accounts, audit_log=events
        )
        table_paths = [
            f"{data.dir}/{name}.parquet" for name in ("user_accounts", "audit_log")
        ]
        merged = audit_upkeep.merge_lifecycle_batch(
            *map(spark.read.parquet, table_paths), "2026-01", f"{tmp_path}/store"
        )
        assert_rows_equal(merged, expected_lifecycles(data))

    def get_written_keys(table):
        latest_snapshot = list_published_snapshots(spark, f"{tmp_path}/store/{table}")[
            -1
        ]
        return sorted(
            row[0] for row in spark.read.parquet(latest_snapshot.path).collect()
        )

    merge_and_verify(1, users, january_logins)
    merge_and_verify(2, users, [*january_logins, late_login])
    assert (get_written_keys("names"), get_written_keys("account_lifecycle")) == (
        ["login7"],
        [7],
    )
    merge_and_verify(3, changed_users, [*january_logins, late_login])
    assert (get_written_keys("names"), get_written_keys("account_lifecycle")) == (
        [],
        [3, 4, 20],
    )


def test_merge_skips_diff_when_accounts_are_unchanged(
    spark, awkward, tmp_path, monkeypatch
):
    users = spark.read.parquet(f"{awkward.dir}/user_accounts.parquet")
    audit_log = spark.read.parquet(f"{awkward.dir}/audit_log.parquet")
    audit_upkeep.merge_lifecycle_batch(
        users, audit_log.limit(0), "first", str(tmp_path)
    )

    def fail_on_accounts_read(session, table_dir, *args, **kwargs):
        assert not table_dir.endswith("/accounts")
        return current_rows(session, table_dir, *args, **kwargs)

    monkeypatch.setattr(audit_upkeep, "current_rows", fail_on_accounts_read)
    merged = audit_upkeep.merge_lifecycle_batch(
        users, audit_log, "second", str(tmp_path)
    )
    assert_rows_equal(merged, expected_lifecycles(awkward))


def test_renames_and_account_changes_match_full_recompute_after_each_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "BATCHES_PER_REWRITE", 2)
    day = partial(datetime, 2026, 1)
    accounts = [(1, None, "anna"), (2, None, "ben"), (3, "cleo", None)]
    renamed_accounts = [(1, None, "ben"), (2, None, "dora"), (4, None, "anna")]
    logins = [(1, 2, 3, "old", None, day(1)), (2, 2, 3, "cleo", None, day(2))]
    renames = [
        (3, 2, 1, None, None, None, make_rename_xml("old", "anna")),
        (4, 2, 1, None, None, None, make_rename_xml("cleo", "dora")),
    ]
    batches = [
        (accounts, logins),
        (accounts, renames),
        (renamed_accounts, [(5, 2, 0, "Cleo", "root", day(3))]),
        (renamed_accounts, [(6, 2, 4, "OLD ", None, day(4))]),
    ]

    def merge_batch(batch_id, users, events):
        data = write_tables(
            tmp_path / f"in{batch_id}", user_accounts=users, audit_log=events
        )
        table_paths = [
            f"{data.dir}/{name}.parquet" for name in ("user_accounts", "audit_log")
        ]
        return audit_upkeep.merge_lifecycle_batch(
            *map(spark.read.parquet, table_paths), "daily", f"{tmp_path}/store"
        )

    cumulative_events = []
    for batch_id, (users, events) in enumerate(batches):
        if batch_id == 1:
            # A failed merge with different accounts must not affect the committed state.
            with stopped_after_writing("account_lifecycle"):
                merge_batch("stopped", renamed_accounts, events)
        cumulative_events += events
        full_data = write_tables(
            tmp_path / f"all{batch_id}",
            user_accounts=users,
            audit_log=cumulative_events,
        )
        assert_rows_equal(
            merge_batch(batch_id, users, events), expected_lifecycles(full_data)
        )
