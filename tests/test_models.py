import math
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from cabinetry.operators import equivalent_sql, models
from tests.brute_force import group_by
from tests.support import assert_rows_equal, make_link_row, write_tables

FORECAST_START = datetime(2026, 6, 24)
SCORING_START = datetime(2026, 6, 17)


def test_forecast_covers_one_week_with_actual_counts(spark, dataset):
    rows = models.import_volume_forecast(spark, dataset.dir).collect()

    timestamps = [doc.stored_at for doc in dataset["cabinet_docs"] if doc.stored_at]
    by_hour = group_by(
        timestamps, lambda ts: ts.replace(minute=0, second=0, microsecond=0)
    )
    forecast_hours = [FORECAST_START + timedelta(hours=hours) for hours in range(168)]
    assert_rows_equal(
        [row[:2] for row in rows],
        [(hour, len(by_hour[hour])) for hour in forecast_hours],
    )
    assert all(0 <= row.forecast_files < math.inf for row in rows)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample, tmp_path):
    rows = models.import_volume_forecast(spark, sample.dir).collect()

    training_docs = [
        d
        for d in sample["cabinet_docs"]
        if d.stored_at and d.stored_at < FORECAST_START
    ]
    training_hours = math.ceil(
        (FORECAST_START - min(d.stored_at for d in training_docs)) / timedelta(hours=1)
    )
    baseline_mae = fmean(
        abs(row.actual_files - len(training_docs) / training_hours) for row in rows
    )
    assert (
        fmean(abs(row.actual_files - row.forecast_files) for row in rows)
        <= 0.9 * baseline_mae
    )

    train_only_forecast_df = models.import_volume_forecast(
        spark, write_tables(tmp_path, cabinet_docs=training_docs).dir
    )
    assert_rows_equal(
        train_only_forecast_df.drop("actual_files"),
        [(row.hour_start, row.forecast_files) for row in rows],
    )


def test_retry_risk_scores_every_holdout_task(spark, dataset):
    rows = models.task_retry_risk(spark, dataset.dir).collect()

    expected = [
        (task.task_id, task.trycount > 0)
        for task in dataset["task_queue"]
        if task.trycount is not None
        and task.created_at
        and task.created_at >= SCORING_START
    ]
    assert_rows_equal([row[:2] for row in rows], expected)
    assert all(0 <= row.retry_risk <= 1 for row in rows)


def test_retry_risk_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample, tmp_path
):
    rows = models.task_retry_risk(spark, sample.dir).collect()

    positive_scores = [row.retry_risk for row in rows if row.was_retried]
    negative_scores = [row.retry_risk for row in rows if not row.was_retried]
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.75
    )

    scored_ids = {row.task_id for row in rows}
    masked_tasks = [
        (*t[:3], 0, *t[4:]) if t.task_id in scored_ids else t
        for t in sample["task_queue"]
    ]
    masked_risks_df = models.task_retry_risk(
        spark, write_tables(tmp_path, task_queue=masked_tasks).dir
    )
    assert_rows_equal(
        masked_risks_df.drop("was_retried"),
        [(row.task_id, row.retry_risk) for row in rows],
    )


def test_retry_risk_works_in_session_with_observed_metrics(spark, tmp_path):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}

    training_time = datetime(2026, 5, 1)
    tasks = [(n, 1, f"type {n % 2}", n % 2, training_time, 100) for n in range(40)]
    tasks += [(40 + n, 1, f"type {n}", n, SCORING_START, 100) for n in range(2)]
    risks_df = models.task_retry_risk(
        spark, write_tables(tmp_path, task_queue=tasks).dir
    )
    assert_rows_equal(
        risks_df.select("task_id", risks_df.retry_risk > 0.5), [(40, False), (41, True)]
    )


def group_roles_by_user(data):
    grants_by_uid = group_by(
        data.sql(equivalent_sql.ROLE_GRANT_PATHS), lambda grant: grant.uid
    )
    return {
        uid: frozenset(grant.rid for grant in user_grants)
        for uid, user_grants in grants_by_uid.items()
    }


def compute_squared_deviations(role_sets):
    centroid = {
        rid: fmean(rid in s for s in role_sets) for rid in frozenset().union(*role_sets)
    }
    return [
        sum(((rid in s) - mean) ** 2 for rid, mean in centroid.items())
        for s in role_sets
    ]


def test_deviation_is_squared_distance_to_profile_centroid(spark, dataset):
    roles_by_uid = group_roles_by_user(dataset)
    rows = models.access_profiles(spark, dataset.dir).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [(uid, len(roles)) for uid, roles in roles_by_uid.items()],
    )
    assert len({(roles_by_uid[row.uid], row.profile_no) for row in rows}) == len(
        set(roles_by_uid.values())
    )
    for profile_no, members in group_by(rows, lambda row: row.profile_no).items():
        expected = compute_squared_deviations(
            [roles_by_uid[row.uid] for row in members]
        )
        assert 0 <= profile_no < 8
        assert [row.deviation for row in members] == pytest.approx(expected, abs=1e-6)


def test_profiles_beat_single_cluster_baseline(spark, sample):
    total_deviation = sum(
        row.deviation for row in models.access_profiles(spark, sample.dir).collect()
    )
    assert total_deviation <= 0.85 * sum(
        compute_squared_deviations(list(group_roles_by_user(sample).values()))
    )


def test_high_cardinality_task_types_have_no_feature_collisions(spark, tmp_path):
    training_time = datetime(2026, 5, 1)
    tasks = [(n, 1, f"type {n}", n % 2, training_time, 100) for n in range(5000)]
    tasks += [
        (5000 + n, 1, f"type {n}", n % 2, SCORING_START, 100) for n in range(5000)
    ]
    rows = models.task_retry_risk(
        spark, write_tables(tmp_path, task_queue=tasks).dir
    ).collect()
    assert all(abs(row.retry_risk - row.was_retried) < 0.25 for row in rows)


def test_high_cardinality_roles_have_no_feature_collisions(
    spark, tmp_path, monkeypatch
):
    original_fit = models.KMeans._fit
    feature_indices = set()

    def spy_fit(estimator, role_sets_df):
        feature_indices.update(
            row.features.indices[0] for row in role_sets_df.collect()
        )
        return original_fit(estimator, role_sets_df)

    monkeypatch.setattr(models.KMeans, "_fit", spy_fit)
    data = write_tables(
        tmp_path,
        user_accounts=[(n,) for n in range(5000)],
        role_defs=[(n, "Role", 1) for n in range(5000)],
        link_rows=[make_link_row("DWUserToRole", uid=n, rid=n) for n in range(5000)],
    )
    assert (
        models.access_profiles(spark, data.dir).count() == len(feature_indices) == 5000
    )


def test_every_holdout_login_is_scored_once(spark, dataset):
    rows = models.unusual_logins(spark, dataset.dir).collect()

    logins = dataset.sql(equivalent_sql.LOGIN_SESSIONS)
    expected = [login[:3] for login in logins if login.login_at >= datetime(2026, 6, 1)]
    assert_rows_equal(
        [(row.event_id, row.name_key, row.logged_at) for row in rows], expected
    )
    assert all(0 <= row.score < math.inf for row in rows)


def test_logins_are_scored_against_per_account_baseline(spark, tmp_path):
    days = [datetime(2026, 3, 1) + timedelta(offset) for offset in range(90)]
    training_logins = [("day@example.com", day + timedelta(hours=9)) for day in days]
    training_logins += [
        ("night", day + timedelta(hours=3, minutes=m))
        for day in days
        for m in range(20)
    ]
    normal = [("day", datetime(2026, 6, 1, 9, 30))]
    normal += [("night", datetime(2026, 6, 1, 3, minute)) for minute in range(20)]
    anomalous = [("day", datetime(2026, 6, 2, 3)), ("night", datetime(2026, 6, 2, 9))]
    anomalous += [("day", datetime(2026, 6, 3, 9, minute)) for minute in range(20)]
    data = write_tables(
        tmp_path,
        user_accounts=[(1, "day", None, "day@example.com"), (2, "night")],
        audit_log=[
            (n, 2, 3, name, None, logged_at)
            for n, (name, logged_at) in enumerate(training_logins + normal + anomalous)
        ],
    )

    scored_df = models.unusual_logins(spark, data.dir).select(
        "name_key", "logged_at", "is_unusual"
    )

    assert_rows_equal(
        scored_df, [(*login, login in anomalous) for login in normal + anomalous]
    )


def test_every_log_line_maps_to_one_template(spark, dataset):
    rows = models.log_message_templates(spark, dataset.dir).collect()

    assert len({row[:2] for row in rows}) == len(rows)
    line_site_ids = [(row.site_id,) for row in rows for _ in range(row.line_count)]
    assert_rows_equal(
        line_site_ids, [(line.site_id,) for line in dataset["server_log"]]
    )


def test_templates_mask_variable_tokens_but_preserve_rare_outcomes(spark, tmp_path):
    may = datetime(2026, 5, 1)
    june = datetime(2026, 6, 1)
    trays = ["inbox", "scans", "mail", "fax", "claims", "legal"]
    lines = [(1, may, None, f"Sweep {n} of {trays[n % 6]} is done") for n in range(120)]
    lines += [
        (site, may, None, "Backup of 'a b' to 192.0.2.1:80 finished")
        for site in (1, 2, 2)
    ]
    lines += [
        (1, june, None, "Backup of 'c' to 192.0.2.7:81 failed"),
        (3, june, None, None),
    ]
    lines += [
        (2, may, None, f"Locks held by {n}: {' '.join(trays[:n])}") for n in range(1, 7)
    ]

    templates_df = models.log_message_templates(
        spark, write_tables(tmp_path, server_log=lines).dir
    )

    assert_rows_equal(
        templates_df.select(
            "site_id", "template", "line_count", "fleet_sites", "is_rare", "is_new"
        ),
        [
            (1, "Sweep <*> of <*> is done", 120, 1, False, False),
            (1, "Backup of <*> to <*> finished", 1, 2, False, False),
            (2, "Backup of <*> to <*> finished", 2, 2, False, False),
            (1, "Backup of <*> to <*> failed", 1, 1, True, True),
            (2, "Locks held by <*>: <*>", 6, 1, False, False),
            (3, "", 1, 1, True, False),
        ],
    )


def test_small_sites_flag_only_rare_and_new_templates(spark, tmp_path):
    days = [datetime(2026, 5, 1) + timedelta(2 * n) for n in range(30)]
    lines = [(site, day, None, "Checkpoint done") for site in range(30) for day in days]
    lines += [
        (site, days[site], None, "The server is starting up now") for site in range(30)
    ]
    lines += [
        (3, days[5], None, "Lock cycle found"),
        (4, days[-1], None, "Lock cycle found"),
    ]
    lines += [
        (site, days[-1], None, "Disk is nearly full") for site in range(5, 10)
    ] * 4

    templates_df = models.log_message_templates(
        spark, write_tables(tmp_path, server_log=lines).dir
    )

    flagged_df = templates_df.filter(templates_df.is_rare | templates_df.is_new)
    assert_rows_equal(
        flagged_df.select("site_id", "template", "is_rare", "is_new"),
        [(site, "Lock cycle found", True, False) for site in (3, 4)]
        + [(site, "Disk is nearly full", False, True) for site in range(5, 10)],
    )
