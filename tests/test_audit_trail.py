from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from cabinetry.operators import audit_trail, equivalent_sql
from tests.brute_force import get_attribute, elements, fold, group_by, parse
from tests.support import assert_rows_equal, write_tables


def entries(data):
    return [
        (
            event,
            entry_number,
            *[get_attribute(entry, name) for name in ("name", "oldValue", "newValue")],
        )
        for event in set(data["audit_log"])
        if event.event_type == 1
        for entry_number, entry in enumerate(
            elements(event.event_data, "AuditEntryValue"), start=1
        )
    ]


@pytest.mark.parametrize(
    "job",
    [
        audit_trail.login_sessions,
        audit_trail.peak_concurrent_sessions,
        audit_trail.change_login_context,
    ],
)
def test_session_reports_match_equivalent_sql(spark, dataset, job):
    statement = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


def test_extracts_property_changes_and_records_malformed_events(
    spark, dataset, tmp_path
):
    changes = audit_trail.audit_property_changes(spark, dataset.dir, str(tmp_path))

    expected = [
        (
            event.event_id,
            entry_number,
            event.object_type,
            event.object_name,
            event.logged_at,
            *values,
        )
        for event, entry_number, *values in entries(dataset)
    ]
    assert_rows_equal(changes, expected)
    expected_malformed = {
        (event.event_id,)
        for event in dataset["audit_log"]
        if event.event_type == 1
        and event.event_data is not None
        and not parse(event.event_data)
    }
    malformed_df = spark.read.parquet(f"{tmp_path}/malformed_events.parquet")
    assert_rows_equal(malformed_df.select("event_id"), expected_malformed)


def test_object_settings_as_of(spark, dataset):
    changes = [
        (
            (e.object_type, fold(e.object_name), name),
            e.logged_at,
            e.event_id,
            entry_number,
            new_value,
            e,
        )
        for e, entry_number, name, _, new_value in entries(dataset)
        if e.logged_at and e.logged_at <= datetime(2026, 6, 1)
    ]
    expected = []
    for key, history in group_by(changes, lambda change: change[0]).items():
        if None not in key:
            *_, value, event = max(history)
            expected.append(
                (*key, value, event.logged_at, event.user_initiated, len(history))
            )
    assert_rows_equal(audit_trail.object_settings_as_of(spark, dataset.dir), expected)


def test_sessions_span_days_without_events_and_exclude_logout_time(spark, tmp_path):
    data = write_tables(
        tmp_path,
        audit_log=[
            (1, 2, 3, "a", None, datetime(2026, 1, 1, 9)),
            (2, 2, 4, "a", None, datetime(2026, 1, 5)),
            (3, 2, 3, "b", None, datetime(2026, 1, 3, 23)),
            (4, 2, 4, "b", None, datetime(2026, 1, 4, 1)),
            (5, 2, 3, "c", None, datetime(2026, 1, 4, 1)),
            (6, 2, 4, "c", None, datetime(2026, 1, 4, 2)),
        ],
    )
    assert_rows_equal(
        audit_trail.peak_concurrent_sessions(spark, data.dir),
        [
            (date(2026, 1, 1), 1, datetime(2026, 1, 1, 9)),
            (date(2026, 1, 2), 1, datetime(2026, 1, 2)),
            (date(2026, 1, 3), 2, datetime(2026, 1, 3, 23)),
            (date(2026, 1, 4), 2, datetime(2026, 1, 4)),
        ],
    )


def test_active_name_estimates_are_within_five_percent(spark, dataset):
    logins = {
        event
        for event in dataset["audit_log"]
        if event[1:3] == (2, 3) and event.object_name is not None and event.logged_at
    }
    logins_by_day = dict(group_by(logins, lambda event: event.logged_at.date()))
    rows = audit_trail.approx_active_names(spark, dataset.dir).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [(day, len(events)) for day, events in logins_by_day.items()],
    )
    for row in rows:
        for estimate, days in ((row.names_1d, 1), (row.names_30d, 30)):
            window_dates = [
                row.login_date - timedelta(offset) for offset in range(days)
            ]
            names = {
                fold(event.object_name)
                for day in window_dates
                for event in logins_by_day.get(day, [])
            }
            assert abs(estimate - len(names)) <= max(2, 0.05 * len(names))


def assert_heavy_hitters(rows, initiators):
    counts = Counter(initiators)
    total = len(initiators)
    reported = [row.initiator_key for row in rows]
    assert len(reported) == len(set(reported))
    assert {name for name, count in counts.items() if count >= 0.002 * total} <= set(
        reported
    )
    for name, estimate, total_rows in rows:
        assert total_rows == total and counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_busiest_initiators(spark, dataset):
    names = [event.user_initiated for event in dataset["audit_log"]]
    initiators = [fold(name) for name in names if name is not None]
    assert_heavy_hitters(
        audit_trail.approx_busiest_initiators(spark, dataset.dir).collect(), initiators
    )


def test_busiest_initiators_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    initiators = [f"busy{n % 100}" if n % 5 == 0 else f"rare{n}" for n in range(60_000)]
    initiators += ["borderline"] * 121
    events = [
        {"event_id": n, "user_initiated": name}
        for n, name in enumerate(initiators[::-1])
    ]
    data = write_tables(tmp_path, audit_log=events)
    assert_heavy_hitters(
        audit_trail.approx_busiest_initiators(spark, data.dir).collect(), initiators
    )
