from collections import Counter
from datetime import datetime

import pytest

from cabinetry.operators.key_search import USER_TABLES
from cabinetry.plans import equivalent_sql, maintenance
from cabinetry.sources.snapshots import list_published_snapshots
from cabinetry.sources.store import Store
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_link_row,
    read_published_table,
    stopped_after_writing,
    write_tables,
)

PURGED_INPUTS = ("user_accounts", "link_rows", "system_rows")
OWNERSHIP_TABLE_KEY = ("dwsystem", "dbo", "DWFCProfileToUser")


def get_directory_table(table, row):
    """Return the row's source table in the user directory, or None if it has none."""
    if table == "link_rows":
        return row.table_name if row[:2] == ("dwsystem", "dbo") else None
    return "DWUser" if table == "user_accounts" else row.source_table


def assert_purged(spark, store_dir, data, uids, tables=USER_TABLES):
    for table in PURGED_INPUTS:
        retained_rows = [
            row
            for row in data[table]
            if row.uid not in uids or get_directory_table(table, row) not in tables
        ]
        assert_rows_equal(read_published_table(spark, store_dir, table), retained_rows)


@pytest.mark.parametrize(
    "job, statement",
    [
        (maintenance.rehearse_uid_purge, equivalent_sql.PURGE_UID_RANGE),
        (maintenance.clean_orphan_links, equivalent_sql.ORPHAN_LINKS),
        (maintenance.change_cabinet_owner, equivalent_sql.CHANGE_CABINET_OWNER),
        (maintenance.grant_cabinet_owner, equivalent_sql.GRANT_CABINET_OWNER),
        (maintenance.hand_over_cabinets, equivalent_sql.HAND_OVER_CABINETS),
        (maintenance.purge_retried_tasks, equivalent_sql.UNRETRIED_TASKS),
        (maintenance.expire_trash_bin, equivalent_sql.EXPIRE_TRASH_BIN),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_equivalent_sql(spark, dataset, job, statement):
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


def test_purge_is_atomic_and_idempotent(spark, awkward, tmp_path):
    with stopped_after_writing("link_rows"):
        maintenance.purge_uid_range(spark, awkward.dir, str(tmp_path), 20, 60)
    assert list_published_snapshots(spark, str(tmp_path)) == []

    maintenance.purge_uid_range(spark, awkward.dir, str(tmp_path), 20, 60)
    assert_purged(spark, tmp_path, awkward, range(20, 61))

    (snapshot,) = list_published_snapshots(spark, str(tmp_path))
    rerun_report_df = maintenance.purge_uid_range(
        spark, snapshot.path, str(tmp_path), 20, 60
    )
    assert [row.rows_deleted for row in rerun_report_df.collect()] == [0] * 13


@pytest.mark.parametrize("tables", [["DWUser"], ["DWLicense", "DWSystemUser"]])
def test_cli_purges_only_listed_tables(spark, awkward, tmp_path, tables):
    options = ["--first-uid", "1", "--last-uid", "30", "--tables", *tables]
    maintenance.main(["purge_uid_range", awkward.dir, str(tmp_path), *options])
    assert_purged(spark, tmp_path, awkward, range(1, 31), tables)


@pytest.mark.parametrize("bounds", [(None, 5), (5, None), (6, 5)])
def test_purge_rejects_missing_or_reversed_bounds(spark, awkward, tmp_path, bounds):
    with pytest.raises(ValueError, match="both bounds"):
        maintenance.purge_uid_range(spark, awkward.dir, str(tmp_path), *bounds)


def test_purges_inactive_accounts(spark, dataset, tmp_path):
    report_df = maintenance.purge_inactive_accounts(spark, dataset.dir, str(tmp_path))

    rows = [
        (row.uid, get_directory_table(t, row))
        for t in PURGED_INPUTS
        for row in dataset[t]
    ]
    by_uid = brute_force.group_by(
        [row for row in rows if row[1] in USER_TABLES], lambda row: row[0]
    )
    expected = []
    for user in dataset["user_accounts"]:
        last_login = brute_force.lifecycles(dataset).get(user.uid, [None])[0]
        user_rows = by_uid[user.uid]
        if user.active == 0 and (
            last_login is None or last_login < datetime(2026, 4, 1)
        ):
            expected.append(
                (
                    user.uid,
                    user.user_name,
                    last_login,
                    len(user_rows),
                    len(set(user_rows)),
                )
            )
    assert_rows_equal(report_df, expected)
    assert_purged(spark, tmp_path, dataset, {row[0] for row in expected})


def test_orphan_cleanup_splits_input_into_valid_and_orphan_links(
    spark, awkward, tmp_path
):
    with stopped_after_writing("orphan_links.parquet"):
        maintenance.clean_orphan_links(spark, awkward.dir, str(tmp_path))
    maintenance.clean_orphan_links(spark, awkward.dir, str(tmp_path))

    valid_df = read_published_table(spark, tmp_path, "link_rows")
    orphans_df = read_published_table(spark, tmp_path, "orphan_links").select(
        *valid_df.columns
    )
    assert_rows_equal(valid_df.union(orphans_df), awkward["link_rows"])
    assert not orphans_df.isEmpty()

    assert maintenance.clean_orphan_links(spark, awkward.dir, str(tmp_path)).isEmpty()
    quarantine_df = read_published_table(spark, tmp_path, "orphan_links").select(
        *valid_df.columns
    )
    assert_rows_equal(quarantine_df, orphans_df.collect())


def test_change_owner_updates_only_owner_uid(spark, awkward, tmp_path):
    maintenance.main(
        ["change_cabinet_owner", awkward.dir, str(tmp_path), "--owner-uid", "7"]
    )

    expected = [
        (*r[:3], 7, *r[4:]) if r[:3] == OWNERSHIP_TABLE_KEY else r
        for r in awkward["link_rows"]
    ]
    assert_rows_equal(read_published_table(spark, tmp_path, "link_rows"), expected)


def test_grant_owner_is_idempotent(spark, awkward, tmp_path):
    report_rows = maintenance.grant_cabinet_owner(
        spark, awkward.dir, str(tmp_path)
    ).collect()
    (snapshot,) = list_published_snapshots(spark, str(tmp_path))
    maintenance.grant_cabinet_owner(spark, snapshot.path, str(tmp_path))

    added_rows = [
        (*OWNERSHIP_TABLE_KEY, 1, None, None, row.cabinet_id, None)
        for row in report_rows
        if row.added
    ]
    assert added_rows
    assert_rows_equal(
        read_published_table(spark, tmp_path, "link_rows"),
        awkward["link_rows"] + added_rows,
    )


def test_ownership_reassignment_is_idempotent(spark, awkward, tmp_path):
    report_df = maintenance.hand_over_cabinets(spark, awkward.dir, str(tmp_path))
    links = read_published_table(spark, tmp_path, "link_rows").collect()

    def is_ownership(row):
        return row[:3] == OWNERSHIP_TABLE_KEY and row.cabinet_id is not None

    owners = [(row.cabinet_id, row.uid) for row in links if is_ownership(row)]
    assert_rows_equal(report_df.select("cabinet_id", "uid"), owners)
    non_ownership_links = [row for row in awkward["link_rows"] if not is_ownership(row)]
    assert_rows_equal(
        [row for row in links if not is_ownership(row)], non_ownership_links
    )

    maintenance.hand_over_cabinets(spark, awkward.dir, str(tmp_path))
    assert_rows_equal(read_published_table(spark, tmp_path, "link_rows"), links)


def test_trash_expiry_cutoff_is_inclusive(spark, awkward, tmp_path):
    options = ["--run-time", "2026-04-03", "--retention-days", "2"]
    maintenance.main(["expire_trash_bin", awkward.dir, str(tmp_path), *options])

    docs = awkward["cabinet_docs"]
    cutoff = datetime(2026, 4, 1)
    assert any(doc.trashed_at == cutoff for doc in docs)
    retained_docs = [
        doc for doc in docs if doc.trashed_at is None or doc.trashed_at > cutoff
    ]
    assert_rows_equal(
        read_published_table(spark, tmp_path, "cabinet_docs"), retained_docs
    )


def expected_cleanup(data):
    """Return the expected report and the keys of the remaining link rows after a full cleanup."""

    def is_purged(table, row):
        return (
            row.uid in range(20, 61) and get_directory_table(table, row) in USER_TABLES
        )

    after_purge = {
        t: [row for row in data[t] if not is_purged(t, row)] for t in PURGED_INPUTS
    }
    valid_ids = [after_purge["user_accounts"], data["group_defs"], data["role_defs"]]
    valid_ids = [{None, *(row[0] for row in rows)} for rows in valid_ids]
    valid_links = [
        r
        for r in after_purge["link_rows"]
        if all(map(set.__contains__, valid_ids, r[3:6]))
    ]
    ownership_links = [
        r
        for r in valid_links
        if r[:3] == OWNERSHIP_TABLE_KEY and r.cabinet_id is not None
    ]
    active_uids = {
        1,
        *(user.uid for user in after_purge["user_accounts"] if user.active == 1),
    }
    final_links = [
        (*r[:4], r.cabinet_id)
        for r in valid_links
        if r[:3] != OWNERSHIP_TABLE_KEY or r.cabinet_id is None
    ]
    final_links += {
        (*OWNERSHIP_TABLE_KEY, r.uid if r.uid in active_uids else 1, r.cabinet_id)
        for r in ownership_links
    }

    def count_by_table(tables, link_rows):
        names = ["DWUser"] * len(tables["user_accounts"])
        names += [
            r.source_table
            for r in tables["system_rows"]
            if r.source_table == "DWSystemUser"
        ]
        return Counter(
            [row[:3] for row in link_rows] + [("dwsystem", "dbo", n) for n in names]
        )

    initial = count_by_table(data, data["link_rows"])
    retained, valid, final = (
        count_by_table(after_purge, rows)
        for rows in (after_purge["link_rows"], valid_links, final_links)
    )
    stale = Counter(row[:3] for row in ownership_links if row.uid not in active_uids)
    return [
        (
            *k,
            initial[k],
            initial[k] - retained[k],
            retained[k] - valid[k],
            stale[k],
            valid[k] - final[k],
            final[k],
        )
        for k in initial
    ], final_links


def test_cleanup_resumes_after_failure_and_row_counts_reconcile(
    spark, dataset, tmp_path
):
    with stopped_after_writing("cabinet_owners"):
        maintenance.directory_cleanup_run(spark, dataset.dir, str(tmp_path), 20, 60)
    report_df = maintenance.directory_cleanup_run(
        spark, dataset.dir, str(tmp_path), 20, 60
    )

    expected_report, expected_links = expected_cleanup(dataset)
    assert len(list_published_snapshots(spark, str(tmp_path))) == 3
    assert_rows_equal(report_df, expected_report)
    links_df = read_published_table(spark, tmp_path, "link_rows").drop(
        "gid", "rid", "detail"
    )
    assert_rows_equal(links_df, expected_links)


def test_standalone_jobs_do_not_restore_purged_rows(spark, awkward, tmp_path):
    maintenance.purge_uid_range(spark, awkward.dir, str(tmp_path), 20, 60)
    maintenance.hand_over_cabinets(spark, awkward.dir, str(tmp_path))
    maintenance.clean_orphan_links(spark, awkward.dir, str(tmp_path))

    for table in ("user_accounts", "link_rows"):
        df = Store(spark, awkward.dir, str(tmp_path)).read(table)
        assert not df.isEmpty() and df.filter(df.uid.between(20, 60)).isEmpty()


def test_store_rejects_different_export_at_same_path(spark, tmp_path):
    def change_owner(cabinet_id):
        data = write_tables(
            tmp_path / "in",
            link_rows=[make_link_row(OWNERSHIP_TABLE_KEY[2], cabinet_id=cabinet_id)],
        )
        maintenance.change_cabinet_owner(spark, data.dir, str(tmp_path / "store"))

    change_owner(1)
    with pytest.raises(ValueError, match="another export"):
        change_owner(2)
