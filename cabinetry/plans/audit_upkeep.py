"""Audit log maintenance: archive events no report needs and aggregate the log incrementally."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    lower,
    rtrim,
    struct,
    to_date,
    to_json,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from cabinetry.functions.threads import map_in_threads
from cabinetry.functions.unions import union_all
from cabinetry.operators.access import (
    LOOKUP_KEY,
    merge_activity,
    aggregate_activity_by_name,
    build_name_lookup_keys,
    parse_rename_events,
    compute_user_lifecycle,
)
from cabinetry.sources.inputs import (
    Source,
    add_source_argument,
    content_mark,
    read_location,
    read_table,
)
from cabinetry.sources.snapshots import (
    IS_DELETED,
    create_marker_file,
    current_rows,
    list_directory,
    new_snapshot,
    list_published_snapshots,
    scratch_dir,
    read_row_versions,
    upsert,
)
from cabinetry.sources.staging import StagedTable
from cabinetry.sources.store import Store, build_step_label, table_path
from cabinetry.sources.tables import LOGIN, LOGOUT, SCHEMAS, USER_OBJECT_TYPE

ARCHIVE_BEFORE = "2026-04-01 00:00:00"
# The archive is partitioned by the first of these names that is not already an audit log column.
MONTH_COLUMNS = ("log_month", "archive_month")

LIFECYCLE_SCHEMA = (
    "uid bigint, last_login_utc timestamp_ntz, last_logout_utc timestamp_ntz, "
    "creation_date_utc timestamp_ntz, creation_matched_object_name string, "
    "creation_initiated_by string"
)


def compact_audit_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    archive_before: str = ARCHIVE_BEFORE,
) -> DataFrame:
    """Deduplicate events, archive old logins and logouts, and return the counts per month.

    The latest login and logout per name are retained regardless of age, so the access report is
    unaffected. The new ``audit_log`` and this run's ``audit_archive`` are published atomically.
    The log is read from the store's latest state, so no event is archived twice. Use
    `read_archived_events` to read the archives of all runs.
    """
    store = Store(spark, source, output_dir or scratch_dir(spark, "compact_audit_log"))
    audit = store.read("audit_log")
    month_column = next(name for name in MONTH_COLUMNS if name not in audit.columns)

    log_month = trunc(to_date("logged_at"), "month").alias("log_month")
    is_before_cutoff = col("logged_at") < lit(archive_before).cast("timestamp_ntz")
    session_events = (
        audit.filter(
            (col("object_type") == USER_OBJECT_TYPE)
            & col("event_type").isin(LOGIN, LOGOUT)
        )
        .filter(col("object_name").isNotNull())
        .withColumn("name_key", lower(rtrim("object_name")))
    )
    latest_events_to_retain = (
        session_events.groupBy("name_key", "event_type")
        .agg(F.max("logged_at").alias("logged_at"))
        .filter(is_before_cutoff)
    )
    # The timestamp is part of the join key, so names with many events do not cause skew.
    superseded = (
        session_events.filter(is_before_cutoff)
        .dropDuplicates(["event_id"])
        .join(
            latest_events_to_retain,
            ["name_key", "event_type", "logged_at"],
            "left_anti",
        )
        .select(*audit.columns, log_month.alias(month_column))
    )

    with store.change(build_step_label("compact_audit_log", archive_before)) as change:
        archived = change.record("audit_archive", superseded, [month_column])
        remaining = audit.dropDuplicates(["event_id"]).join(
            archived, "event_id", "left_anti"
        )
        compacted = change.replace(
            "audit_log", remaining.select(*audit.columns), is_shuffled=True
        )

    rows_in, events_archived, events_kept = (
        count_if(col("side") == side) for side in ("input", "archived", "kept")
    )
    return (
        audit.select(log_month, lit("input").alias("side"))
        .unionByName(archived.select(log_month, lit("archived").alias("side")))
        .unionByName(compacted.select(log_month, lit("kept").alias("side")))
        .groupBy("log_month")
        .agg(
            rows_in.alias("rows_in"),
            (rows_in - events_archived - events_kept).alias("repeats_dropped"),
            events_archived.alias("events_archived"),
            events_kept.alias("events_kept"),
        )
    )


def read_archived_events(
    spark: SparkSession, store_dir: str, up_to: int | None = None
) -> DataFrame:
    """Read the events archived by a store's compactions, optionally through snapshot ``up_to``.

    ``archived_by`` is the number of the snapshot that contains the event.
    """
    month_schema = StructType.fromDDL(
        ", ".join(f"{name} date" for name in MONTH_COLUMNS)
    )
    archives = [
        read_location(
            spark, table_path(run.path, "audit_archive"), month_schema
        ).withColumn("archived_by", lit(run.number))
        for run in list_published_snapshots(spark, store_dir)
        if run.label.startswith("compact_audit_log")
        and (up_to is None or run.number <= up_to)
    ]
    if not archives:
        return spark.createDataFrame(
            [], f"{SCHEMAS['audit_log']}, log_month date, archived_by int"
        )
    return union_all(archives)


def merge_lifecycle_changes(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Merge incoming lifecycle columns into ``existing`` and return only new or changed rows."""
    row = struct(*incoming.columns)
    combined = incoming.unionByName(
        existing.withColumn("stored", row), allowMissingColumns=True
    )
    merged = merge_activity(combined, key, F.max("stored").alias("stored"))
    return merged.filter(~row.eqNullSafe(col("stored"))).drop("stored")


def compute_lifecycle_deltas(
    users: DataFrame,
    new_activity: DataFrame,
    new_renames: DataFrame,
    stored_activity: DataFrame,
    stored_renames: DataFrame,
) -> DataFrame:
    """Compute a batch's lifecycle delta per uid, given the stored activity and renames.

    New activity under a name is attributed to users who have that name and to users whose name is
    its direct successor in a rename. A new rename also propagates the old name's stored activity.
    """

    def propagate_activity(activity: DataFrame, renames: DataFrame) -> DataFrame:
        return renames.withColumnRenamed("old_key", "name_key").join(
            activity, "name_key"
        )

    inherited = (
        propagate_activity(new_activity, stored_renames.unionByName(new_renames))
        .unionByName(propagate_activity(stored_activity, new_renames))
        .transform(merge_activity, "new_key")
        .withColumnRenamed("new_key", "name_key")
        .withColumn("is_inherited", lit(True))
    )
    attributed = new_activity.withColumn("is_inherited", lit(False)).unionByName(
        inherited
    )
    return merge_activity(
        build_name_lookup_keys(users).join(attributed, LOOKUP_KEY), "uid"
    )


def recompute_lifecycles(
    uids: DataFrame, users: DataFrame, activity: DataFrame, renames: DataFrame
) -> DataFrame:
    """Recompute the full lifecycle of ``uids``, with tombstones for those with no account or events."""
    users = users.join(uids, "uid", "left_semi")
    lookups = build_name_lookup_keys(users)
    rename_targets = lookups.filter("is_inherited").select(
        col("name_key").alias("new_key")
    )
    renames = renames.join(rename_targets, "new_key", "left_semi")
    name_keys = lookups.select("name_key").union(renames.select("old_key"))
    lifecycles = compute_user_lifecycle(
        users, activity.join(name_keys, "name_key", "left_semi"), renames
    )
    live_rows = lifecycles.withColumn(IS_DELETED, lit(False))
    return uids.join(live_rows, "uid", "left").fillna({IS_DELETED: True})


def merge_lifecycle_batch(
    users: DataFrame, batch: DataFrame, batch_name: str, store_dir: str
) -> DataFrame:
    """Incrementally update the stored account lifecycle table with one batch of audit events.

    Earlier events are never reread. Their aggregates are stored per name as well as per user,
    because a later rename can attribute a name's history to a user. Events only ever add to a
    lifecycle, so the batch's deltas are merged into the stored rows and only changed rows are
    written. Users added, renamed or purged since the last batch are recomputed from the per-name
    aggregates. The accounts are not diffed if their content fingerprint matches the last batch's.

    Every batch is merged, even if its name was seen before: it may contain late-arriving rows, and
    duplicate events have no effect. The batch is committed under ``batches`` last, and all tables
    are read as of the previous batch, so an interrupted merge is safe to rerun. Returns the stored
    table.
    """
    spark = batch.sparkSession
    log_dir = f"{store_dir}/batches"
    names_dir, renames_dir, accounts_dir, lifecycle_dir = (
        f"{store_dir}/{table}"
        for table in ("names", "renames", "accounts", "account_lifecycle")
    )
    merged_batches = list_published_snapshots(spark, log_dir)
    batch_id = len(merged_batches)

    def stage_name_activity() -> DataFrame:
        return StagedTable(aggregate_activity_by_name(batch), f"{batch_dir}/names").rows

    def upsert_renames() -> DataFrame:
        renames = (
            parse_rename_events(batch).select("old_key", "new_key").dropna().distinct()
        )
        return upsert(renames, batch_id, renames_dir, renames.columns)

    def upsert_accounts() -> DataFrame | None:
        """Upsert account changes and return the uids to recompute, or None if there cannot be any."""
        aliases_json = to_json(array("user_name", "email", "shortname"))
        accounts = users.select("uid", xxhash64(aliases_json).alias("names"))
        marker_name = f"accounts-{content_mark(accounts)}"
        create_marker_file(spark, f"{batch_dir}/{marker_name}")
        if merged_batches and marker_name in list_directory(
            spark, merged_batches[-1].path
        ):
            # Write an empty batch to overwrite any output left by an interrupted attempt.
            upsert(accounts.limit(0), batch_id, accounts_dir, ["uid"])
            return None
        stored_accounts = current_rows(
            spark, accounts_dir, ["uid"], accounts.schema, batch_id
        )
        differences = (
            accounts.join(
                stored_accounts.withColumnRenamed("names", "known_names"), "uid", "full"
            )
            .filter(~col("names").eqNullSafe(col("known_names")))
            .select("uid", "names", col("names").isNull().alias(IS_DELETED))
        )
        changed = upsert(differences, batch_id, accounts_dir, ["uid"])
        return changed.select("uid") if merged_batches else None

    def compute_changes(table_dir: str, df: DataFrame, key: str) -> DataFrame:
        existing = current_rows(
            spark, table_dir, [key], df.schema, batch_id, only=df.select(key)
        )
        return merge_lifecycle_changes(df, existing, key)

    def upsert_name_activity() -> None:
        upsert(
            compute_changes(names_dir, new_activity, "name_key"),
            batch_id,
            names_dir,
            ["name_key"],
        )

    def upsert_lifecycles() -> None:
        stored_activity = read_row_versions(
            spark, names_dir, new_activity.schema, batch_id
        )
        stored_renames = read_row_versions(
            spark, renames_dir, new_renames.schema, batch_id
        )
        unchanged_users = (
            users
            if changed_uids is None
            else users.join(changed_uids, "uid", "left_anti")
        )
        deltas = compute_lifecycle_deltas(
            unchanged_users, new_activity, new_renames, stored_activity, stored_renames
        )
        changes = compute_changes(
            lifecycle_dir, StagedTable(deltas, f"{batch_dir}/gains").rows, "uid"
        )
        if changed_uids is not None:
            recomputed = recompute_lifecycles(
                changed_uids,
                users,
                stored_activity.unionByName(new_activity),
                stored_renames.unionByName(new_renames),
            )
            changes = changes.unionByName(recomputed, allowMissingColumns=True)
        upsert(changes, batch_id, lifecycle_dir, ["uid"])

    def run_concurrently(*steps: Callable) -> list:
        return map_in_threads(spark, lambda step: step(), steps)

    with new_snapshot(spark, log_dir, batch_name) as batch_dir:
        new_activity, new_renames, changed_uids = run_concurrently(
            stage_name_activity, upsert_renames, upsert_accounts
        )
        run_concurrently(upsert_name_activity, upsert_lifecycles)
    return current_rows(spark, lifecycle_dir, ["uid"], LIFECYCLE_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument(
        "output_dir", help="store in which the results are published"
    )
    parser = argparse.ArgumentParser(description="Keep the audit log affordable.")
    subparsers = parser.add_subparsers(dest="job", required=True)

    compact_parser = subparsers.add_parser("compact_audit_log", parents=[common_parser])
    compact_parser.add_argument("--archive-before", required=True, help="in UTC")
    merge_parser = subparsers.add_parser(
        "merge_lifecycle_batch", parents=[common_parser]
    )
    merge_parser.add_argument(
        "--batch", required=True, help="Parquet file or folder of audit events"
    )
    merge_parser.add_argument("--batch-name", required=True, help="for example 2026-05")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    if args.job == "compact_audit_log":
        monthly_counts = compact_audit_log(
            spark, args.source, args.output_dir, args.archive_before
        )
        monthly_counts.orderBy("log_month").show()
    else:
        users = read_table(spark, args.source, "user_accounts")
        batch = spark.read.parquet(args.batch)
        merge_lifecycle_batch(users, batch, args.batch_name, args.output_dir)


if __name__ == "__main__":
    main()
