"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, when, xxhash64

from cabinetry.operators import (
    access,
    audit_trail,
    configs,
    health,
    imports,
    key_search,
    storage,
)
from cabinetry.plans import maintenance
from cabinetry.sources import snapshots


def get_query_plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job, pushed_filter, unread_column",
    [
        (imports.hourly_import_speed, "GreaterThanOrEqual(stored_at", "size_bytes"),
        (key_search.uid_search_candidates, "EqualTo(uid,4)", "partition_list"),
        (access.role_summary, "EqualTo(table_name,DWUserToGroup)", "detail"),
        (audit_trail.login_sessions, "In(event_type", "event_data"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample, capsys, job, pushed_filter, unread_column
):
    plan = get_query_plan(job(spark, sample.dir), capsys, "formatted")
    assert pushed_filter in plan and unread_column not in plan


@pytest.mark.parametrize(
    "job",
    [
        access.account_lifecycle,
        access.dormant_accounts,
        audit_trail.object_settings_as_of,
        health.database_connections,
        health.settings_restore_statements,
        health.site_triage,
        configs.plan_timeout_edits,
        configs.plan_check_version_edits,
        configs.config_backup_diff,
    ],
)
def test_documents_are_processed_in_single_arrow_udf_pass(spark, sample, capsys, job):
    plan = get_query_plan(job(spark, sample.dir), capsys)
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (health.web_connections, 0),
        (key_search.uid_column_inventory, 0),
        (configs.plan_timeout_edits, 1),
        (imports.import_runs, 2),
        (storage.cabinet_storage_growth, 2),
    ],
)
def test_number_of_shuffles(spark, sample, capsys, job, shuffles):
    assert get_query_plan(job(spark, sample.dir), capsys).count("Exchange") == shuffles


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast disabled and AQE skew thresholds lowered for small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def test_role_grants_use_skew_join_for_large_group(cluster_like, capsys):
    links_df = cluster_like.range(50_000).select(
        lit("dwsystem").alias("database_name"),
        lit("dbo").alias("schema_name"),
        when(col("id") == 0, "DWGroupToRole")
        .otherwise("DWUserToGroup")
        .alias("table_name"),
        col("id").alias("uid"),
        when(col("id") % 1000 == 1, col("id")).otherwise(1).alias("gid"),
        col("id").alias("rid"),
    )
    definitions_df = cluster_like.range(2).withColumns(
        {"active": lit(1), "role_name": lit("All")}
    )
    groups_df = definitions_df.withColumnRenamed("id", "gid")
    roles_df = definitions_df.withColumnRenamed("id", "rid")

    result_df = access.aggregate_roles_per_user(
        access.resolve_role_grants(links_df, groups_df, roles_df)
    )

    assert len(result_df.collect()) == 49_950
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_user_lifecycle_uses_skew_join_for_shared_name(cluster_like, sample, capsys):
    audit_df = cluster_like.read.parquet(f"{sample.dir}/audit_log.parquet")
    users_df = cluster_like.range(200_000).select(
        col("id").alias("uid"),
        *[
            lit("svc_import").alias(name)
            for name in ("user_name", "email", "shortname")
        ],
    )

    activity_df = access.aggregate_activity_by_name(audit_df)
    renames_df = access.parse_rename_events(audit_df)
    result_df = access.compute_user_lifecycle(users_df, activity_df, renames_df).agg(
        count("last_login_utc")
    )

    assert result_df.collect()[0][0] == 200_000
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_role_and_group_aggregations_reuse_membership_scan(
    cluster_like, sample, capsys
):
    links_df = cluster_like.read.parquet(f"{sample.dir}/link_rows.parquet")
    groups_df = cluster_like.read.parquet(f"{sample.dir}/group_defs.parquet")
    roles_df = cluster_like.read.parquet(f"{sample.dir}/role_defs.parquet")

    user_roles_df = access.aggregate_roles_per_user(
        access.resolve_role_grants(links_df, groups_df, roles_df)
    )
    result_df = user_roles_df.join(
        access.aggregate_groups_per_user(
            access.get_active_memberships(links_df, groups_df)
        ),
        "uid",
    )

    assert result_df.collect()
    final_plan = get_query_plan(result_df, capsys).split("== Initial Plan ==")[0]
    # Expect one scan each for direct grants, group grants and memberships.
    assert len(re.findall(r"FileScan parquet \[database_name", final_plan)) == 3


def make_skewed_links(session, hot_uid):
    uid = when(col("id") % 1000 == 0, col("id")).otherwise(hot_uid)
    return session.range(50_000).select(
        uid.alias("uid"), xxhash64("id").alias("cabinet_id")
    )


def test_purge_uses_skew_join_for_hot_uid(cluster_like, capsys):
    purged_uids_df = cluster_like.range(1, 2001, 1999).toDF("uid")
    result_df = maintenance.delete_user_rows(
        make_skewed_links(cluster_like, 4), lit(True), purged_uids_df
    )

    assert len(result_df.collect()) == 49_999
    assert "skew=true" in get_query_plan(result_df, capsys)


@pytest.mark.parametrize("busy_uid", [1, None])
def test_ownership_reassignment_uses_skew_join_for_hot_or_null_uid(
    cluster_like, capsys, busy_uid
):
    users_df = cluster_like.range(10).toDF("uid").withColumn("active", lit(1))
    result_df = maintenance.reassign_stale_ownership(
        make_skewed_links(cluster_like, busy_uid), users_df, 1
    )

    assert len(result_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_key_lookup_filters_stored_batches_before_shuffle(spark, tmp_path, capsys):
    batch_df = spark.range(1000).withColumn("value", lit(1))
    for batch_id in range(2):
        snapshots.upsert(batch_df, batch_id, str(tmp_path), ["id"])

    result_df = snapshots.current_rows(
        spark, str(tmp_path), ["id"], batch_df.schema, only=spark.range(3)
    )

    plan = get_query_plan(result_df, capsys)
    assert plan.count("FileScan") == 1 and plan.rindex("Exchange hash") < plan.index(
        "LeftSemi"
    )
    assert result_df.count() == 3
