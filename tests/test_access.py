from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabinetry.operators import access, equivalent_sql
from tests import brute_force
from tests.brute_force import fold, greatest, group_by, least
from tests.support import (
    assert_rows_equal,
    make_link_row,
    make_rename_xml,
    write_tables,
)

ACCOUNT_TYPES = {
    (1, 1): "Admin / Designer",
    (1, 0): "Admin",
    (0, 1): "Designer",
    (0, 0): "User",
}


@pytest.mark.parametrize(
    "job",
    [
        access.effective_roles,
        access.role_summary,
        access.group_summary,
        access.role_grant_paths,
        access.group_removal_impact,
        access.cabinets_without_admin_owner,
    ],
)
def test_role_reports_match_equivalent_sql(spark, dataset, job):
    statement = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


@pytest.mark.parametrize(
    "job, names_by_uid",
    [
        (access.rename_history, brute_force.former_names),
        (access.identity_aliases, brute_force.aliases),
    ],
)
def test_names_are_deduplicated_keeping_min_spelling(spark, dataset, job, names_by_uid):
    expected = [
        (uid, least(spellings))
        for uid, names in names_by_uid(dataset).items()
        for spellings in group_by(names, fold).values()
    ]
    assert_rows_equal(job(spark, dataset.dir), expected)


def test_account_lifecycle(spark, dataset):
    expected = [
        (uid, *values) for uid, values in brute_force.lifecycles(dataset).items()
    ]
    assert_rows_equal(access.account_lifecycle(spark, dataset.dir), expected)


def test_access_audit_report(spark, dataset):
    roles = {row.uid: row[1:] for row in dataset.sql(equivalent_sql.ROLE_SUMMARY)}
    groups = dict(dataset.sql(equivalent_sql.GROUP_SUMMARY))

    def get_utc_and_local(timestamp):
        return timestamp, timestamp and timestamp - timedelta(hours=5)

    expected = []
    for user in dataset["user_accounts"]:
        lifecycle = brute_force.lifecycles(dataset).get(user.uid, [None] * 5)
        login, logout, created, *creation_fields = lifecycle
        all_roles, *flags = roles.get(user.uid, (None, 0, 0))
        expected.append(
            (
                *(user.uid, user.shortname, user.user_name, user.email),
                "Active" if user.active == 1 else "Inactive",
                *(ACCOUNT_TYPES[tuple(flags)], *flags, groups.get(user.uid), all_roles),
                *get_utc_and_local(created),
                "Audit - Created Event" if created else "No Create Event Found",
                *(
                    *creation_fields,
                    *get_utc_and_local(login),
                    *get_utc_and_local(logout),
                    user.password_change,
                ),
            )
        )
    assert_rows_equal(access.access_audit_report(spark, dataset.dir), expected)


def test_dormant_accounts(spark, dataset):
    flags = {row.uid: row[2:] for row in dataset.sql(equivalent_sql.ROLE_SUMMARY)}
    ownership_links = [
        row
        for row in dataset["link_rows"]
        if row[:3] == ("dwsystem", "dbo", "DWFCProfileToUser")
    ]

    def days_since(timestamp):
        return timestamp and (date(2026, 7, 1) - timestamp.date()).days

    expected = []
    for user in dataset["user_accounts"]:
        login, _, created, *_ = brute_force.lifecycles(dataset).get(
            user.uid, [None] * 5
        )
        if user.active == 1 and all(
            not t or t < datetime(2026, 4, 2) for t in (login, created)
        ):
            account_type = ACCOUNT_TYPES[flags.get(user.uid, (0, 0))]
            owned_cabinets = {
                row.cabinet_id for row in ownership_links if row.uid == user.uid
            } - {None}
            ages = days_since(login), days_since(user.password_change)
            expected.append((user.uid, account_type, login, *ages, len(owned_cabinets)))
    assert_rows_equal(access.dormant_accounts(spark, dataset.dir), expected)


def test_ambiguous_audit_names(spark, dataset):
    aliases = {
        (fold(n), uid)
        for uid, names in brute_force.aliases(dataset).items()
        for n in names
    }
    owners = group_by(aliases, lambda alias: alias[0])
    events = {
        e
        for e in dataset["audit_log"]
        if e.object_type == 2 and e.object_name is not None
    }
    expected = [
        (
            name,
            "shared" if owners[name] else "unknown",
            sorted(uid for _, uid in owners[name]),
            len(name_events),
            sum(event.event_type == 3 for event in name_events),
            least(event.logged_at for event in name_events),
            greatest(event.logged_at for event in name_events),
        )
        for name, name_events in group_by(
            events, lambda event: fold(event.object_name)
        ).items()
        if len(owners[name]) != 1
    ]
    assert_rows_equal(access.ambiguous_audit_names(spark, dataset.dir), expected)


def test_access_audit_report_matches_hand_computed_example(spark, tmp_path):
    jan = [datetime(2026, 1, day) for day in range(1, 6)]
    data = write_tables(
        tmp_path,
        user_accounts=[
            {"uid": 1, "user_name": "René", "active": 1},
            {"uid": 2, "user_name": "Bo", "shortname": "rené"},
            {"uid": 3},
        ],
        audit_log=[
            (
                1,
                2,
                1,
                "b",
                None,
                jan[0],
                make_rename_xml("a", "b") + make_rename_xml("b", "RENÉ"),
            ),
            (2, 2, 0, "b", "zed", jan[0], None),
            (3, 2, 0, "René", "amy", jan[1], None),
            (4, 2, 3, "RENÉ ", None, jan[2], None),
            (5, 2, 3, "Rene", None, jan[3], None),
            (6, 2, 3, "a", None, jan[4], None),
        ],
        role_defs=[(1, "Administrator", 1), (2, "Designer", 1)],
        group_defs=[(1, "Ops", 1), (2, "Ops", 1), (3, "Closed", 0)],
        link_rows=[
            make_link_row("DWUserToRole", uid=1, rid=1),
            *[make_link_row("DWUserToGroup", uid=1, gid=gid) for gid in (1, 1, 2, 3)],
            make_link_row("DWGroupToRole", gid=1, rid=1),
            make_link_row("DWGroupToRole", gid=3, rid=2),
        ],
    )
    report = access.access_audit_report(spark, data.dir).select(
        *("uid", "user_status", "account_type", "all_groups", "all_roles"),
        *("creation_date_utc", "creation_initiated_by", "last_login_cdt"),
    )
    last_login = datetime(2026, 1, 2, 19)
    assert_rows_equal(
        report,
        [
            (
                1,
                "Active",
                "Admin",
                "Ops; Ops",
                "Administrator",
                jan[0],
                "amy",
                last_login,
            ),
            (2, "Inactive", "User", None, None, jan[1], "amy", last_login),
            (3, "Inactive", "User", None, None, None, None, None),
        ],
    )


def test_shared_placeholder_name_does_not_cause_join_explosion(spark, tmp_path):
    # Joining every user to every former name would produce ten billion rows.
    count, start = 100_000, datetime(2026, 1, 1)
    renames = [
        (n, 2, 1, None, None, None, make_rename_xml(f"user{n}", "removed"))
        for n in range(count)
    ]
    logins = [
        (-1 - n, 2, 3, f"user{n}", None, start - timedelta(seconds=n))
        for n in range(count)
    ]
    users = [(uid, None, "Removed") for uid in range(count)]
    data = write_tables(tmp_path, user_accounts=users, audit_log=renames + logins)

    lifecycle = access.account_lifecycle(spark, data.dir)

    assert_rows_equal(lifecycle.groupBy("last_login_utc").count(), [(start, count)])


def test_cli_writes_sorted_report(spark, awkward, tmp_path):
    access.main(
        ["access_audit_report", awkward.dir, f"{tmp_path}/out", "--offset-hours", "2"]
    )

    files = sorted(Path(f"{tmp_path}/out").glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        (r["user_name"] is not None, fold(r["user_name"]), r["account_type"])
        for r in rows
    ]
    assert len(rows) == len(awkward["user_accounts"]) and sort_keys == sorted(sort_keys)
    utc_offsets = {
        r["last_login_cdt"] - r["last_login_utc"] for r in rows if r["last_login_utc"]
    }
    assert utc_offsets == {timedelta(hours=2)}


def test_schema_validation_reports_all_errors(spark, tmp_path):
    data = write_tables(tmp_path)
    roles = spark.createDataFrame([("1", "Guest")], "rid string, role_name string")
    pq.write_table(roles.toArrow(), tmp_path / "role_defs.parquet")
    with pytest.raises(
        ValueError, match="role_defs.*rid is string, not bigint; active is missing"
    ):
        access.access_audit_report(spark, data.dir)
