"""Delete and update jobs: purge users, tasks and trash, clean up links, change cabinet owners.

Jobs never modify their input. Each writes the changed tables to a new snapshot under
``output_dir``, preserving their columns, partitioning and names. Snapshots are published
atomically, so an interrupted job is safe to rerun. Without ``output_dir`` a job is a dry run that
writes its snapshot to a scratch directory.

Jobs read each table from the store's latest state, so changes accumulate in any order. A store is
tied to one export: a job rejects a table whose input differs from the one the store changed.
"""

import argparse
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from cabinetry.functions.threads import map_in_threads
from cabinetry.operators.access import (
    aggregate_activity_by_name,
    parse_rename_events,
    compute_user_lifecycle,
)
from cabinetry.operators.key_search import USER_TABLES, uid_rows
from cabinetry.operators.storage import TRASH_RETENTION_DAYS
from cabinetry.sources.inputs import Source, add_source_argument
from cabinetry.sources.snapshots import list_published_snapshots, scratch_dir
from cabinetry.sources.store import Store, build_step_label, table_path
from cabinetry.sources.tables import (
    OWNERSHIP_TABLE,
    SYSTEM_DATABASE,
    SYSTEM_SCHEMA,
    TABLE_KEY,
    is_system_table,
)

ADMINISTRATOR_UID = 1
DRY_RUN_UID_RANGE = (20, 60)
INACTIVE_SINCE = "2026-04-01 00:00:00"
EXPIRY_RUN_TIME = "2026-07-01 00:00:00"

# Number of salt buckets per id, to avoid skew when link rows have to be shuffled.
ID_SALT_BUCKETS = 1024


# Users


def _build_purge_label(first_uid: int, last_uid: int, tables: Sequence[str]) -> str:
    return build_step_label(f"purge_uid_range.{first_uid}.{last_uid}", sorted(tables))


def _observe_table_counts(
    df: DataFrame, source_table: Column, tables: Sequence[str]
) -> tuple:
    """Attach an observation that counts rows per source table; return (DataFrame, Observation)."""
    observation = Observation()
    counts = [count_if(col("counted_as") == table).alias(table) for table in tables]
    observed = df.withColumn("counted_as", source_table).observe(observation, *counts)
    return observed.drop("counted_as"), observation


def purge_uid_range(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    first_uid: int,
    last_uid: int,
    tables: Sequence[str] = USER_TABLES,
) -> DataFrame:
    """Delete the uids from ``first_uid`` to ``last_uid`` from the listed directory tables.

    Rows with a null uid are retained. Returns each table's original, deleted and published row
    counts. These are observed during the write, before and after the filter, to avoid a rescan.
    """
    if first_uid is None or last_uid is None or first_uid > last_uid:
        raise ValueError(
            f"A purge needs both bounds, in order; got {first_uid} and {last_uid}"
        )
    store, tables = Store(spark, source, output_dir), list(dict.fromkeys(tables))

    in_range = col("uid").isNotNull() & col("uid").between(first_uid, last_uid)
    is_directory_link = is_system_table(*set(tables) - {"DWUser", "DWSystemUser"})
    source_tables = {
        "user_accounts": lit("DWUser"),
        "link_rows": when(is_directory_link, col("table_name")),
        "system_rows": when(col("source_table") == "DWSystemUser", col("source_table")),
    }

    def purge_table(name: str) -> tuple[dict, dict]:
        source_table = source_tables[name]
        is_purged = in_range & source_table.isNotNull() & source_table.isin(*tables)
        df, input_metrics = _observe_table_counts(
            store.read(name), source_table, tables
        )
        retained, output_metrics = _observe_table_counts(
            df.filter(~is_purged), source_table, tables
        )
        change.replace(name, retained)
        return input_metrics.get, output_metrics.get

    with store.change(_build_purge_label(first_uid, last_uid, tables)) as change:
        counts = map_in_threads(spark, purge_table, source_tables)

    before, after = (
        [sum(metrics[t] for metrics in side) for t in tables] for side in zip(*counts)
    )
    totals = pa.table(
        {"table_name": tables, "rows_before": before, "rows_after": after}
    )
    return spark.createDataFrame(totals).select(
        "table_name",
        "rows_before",
        (col("rows_before") - col("rows_after")).alias("rows_deleted"),
        "rows_after",
    )


def rehearse_uid_purge(
    spark: SparkSession, source: Source, uids: tuple[int, int] = DRY_RUN_UID_RANGE
) -> DataFrame:
    """Dry-run `purge_uid_range` in a scratch directory to preview its row counts."""
    return purge_uid_range(spark, source, scratch_dir(spark, "purge_uid_range"), *uids)


def delete_user_rows(
    df: DataFrame, is_user_table: Column, purged_users: DataFrame
) -> DataFrame:
    """Delete the user-table rows of ``purged_users``; other tables and null uids bypass the join."""
    is_candidate = is_user_table & col("uid").isNotNull()
    return df.filter(~is_candidate).unionByName(
        df.filter(is_candidate).join(purged_users, "uid", "left_anti")
    )


def purge_inactive_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inactive_since: str = INACTIVE_SINCE,
) -> DataFrame:
    """Delete deactivated users without a login since ``inactive_since`` from the directory tables.

    A login under any alias, even a shared one, excludes a user from the purge. Returns the purged
    users with the number of rows deleted and tables affected for each.
    """
    store = Store(
        spark, source, output_dir or scratch_dir(spark, "purge_inactive_accounts")
    )
    users = store.read("user_accounts")
    audit = store.read("audit_log")
    links = store.read("link_rows")
    system_rows = store.read("system_rows")

    deactivated = users.filter(col("active") == 0)
    lifecycle = compute_user_lifecycle(
        deactivated, aggregate_activity_by_name(audit), parse_rename_events(audit)
    )
    last_login = col("last_login_utc")
    users_to_purge = (
        deactivated.join(lifecycle, "uid", "left")
        .filter(
            last_login.isNull()
            | (last_login < lit(inactive_since).cast("timestamp_ntz"))
        )
        .select("uid", "user_name", "last_login_utc")
    )

    is_user_link = is_system_table(*set(USER_TABLES) - {"DWUser", "DWSystemUser"})
    purge_targets = [
        ("user_accounts", users, lit(True)),
        ("link_rows", links, is_user_link),
        ("system_rows", system_rows, col("source_table") == "DWSystemUser"),
    ]
    with store.change(
        build_step_label("purge_inactive_accounts", inactive_since)
    ) as change:
        purged_users = change.record("purged_accounts", users_to_purge)
        for name, df, is_user_table in purge_targets:
            change.replace(
                name,
                delete_user_rows(df, is_user_table, purged_users),
                is_shuffled=True,
            )

    counts_by_uid = (
        uid_rows(users, links.filter(is_user_link), system_rows)
        .groupBy("uid")
        .agg(
            count("*").alias("rows_deleted"),
            count_distinct("table_name").cast("int").alias("tables_touched"),
        )
    )
    return purged_users.join(counts_by_uid, "uid")


def clean_orphan_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Move links to deleted users, groups or roles from ``link_rows`` to ``orphan_links``.

    The missing ids are computed first, from the id columns alone. They are usually few enough to
    broadcast, so the link rows can be split without a shuffle. The quarantine table also retains
    rows from the store's earlier runs, identified by ``run_no``. Returns this run's missing ids
    with their row counts per source table. ``link_rows`` must be a file-based table, not a view.
    """
    store = Store(spark, source, output_dir or scratch_dir(spark, "clean_orphan_links"))
    links = store.read("link_rows")
    users = store.read("user_accounts")
    groups = store.read("group_defs")
    roles = store.read("role_defs")

    # Salt by the file row index: it is deterministic across reads and distinguishes duplicate rows.
    salted = links.withColumn("salt", col("_metadata.row_index") % ID_SALT_BUCKETS)
    id_columns = ["uid", "gid", "rid"]
    existing_ids = (
        users.select(lit("uid").alias("id_column"), col("uid").alias("id"))
        .union(groups.select(lit("gid"), "gid"))
        .union(roles.select(lit("rid"), "rid"))
    )
    staging_dir = scratch_dir(spark, "missing_ids")
    (
        salted.unpivot("salt", id_columns, "id_column", "id")
        .filter(col("id").isNotNull())
        .distinct()
        .join(existing_ids, ["id_column", "id"], "left_anti")
        .write.parquet(staging_dir)
    )
    missing = spark.read.parquet(staging_dir)

    flagged = salted
    for column in id_columns:
        violation = struct("id_column", col("id").alias("missing_id"))
        violations = missing.filter(col("id_column") == column).select(
            col("id").alias(column), "salt", violation.alias(f"missing_{column}")
        )
        flagged = flagged.join(violations, [column, "salt"], "left")
    missing_ids = array_compact(array("missing_uid", "missing_gid", "missing_rid"))
    is_orphan = coalesce("missing_uid", "missing_gid", "missing_rid").isNotNull()

    label = "clean_orphan_links"
    previous_runs = [
        run
        for run in list_published_snapshots(spark, store.folder)
        if run.label == label
    ]
    run_no = lit(len(previous_runs) + 1)
    orphans = flagged.filter(is_orphan).select(
        *links.columns, missing_ids.alias("missing_ids"), run_no.alias("run_no")
    )
    if previous_runs:
        quarantine = spark.read.parquet(
            table_path(previous_runs[-1].path, "orphan_links")
        )
        orphans = orphans.unionByName(quarantine)
    with store.change(label) as change:
        valid_links = flagged.filter(~is_orphan).select(*links.columns)
        change.replace("link_rows", valid_links, is_shuffled=True)
        orphans = change.record("orphan_links", orphans)

    return (
        orphans.filter(col("run_no") == run_no)
        .select(*TABLE_KEY, inline("missing_ids"))
        .groupBy(*TABLE_KEY, "id_column", "missing_id")
        .agg(count("*").alias("orphan_rows"))
    )


# Cabinet ownership


def change_cabinet_owner(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    owner_uid: int = ADMINISTRATOR_UID,
) -> DataFrame:
    """Set every ownership row's uid to ``owner_uid`` and return each row's old and new owner.

    Rows are not deduplicated: a cabinet that had two owners keeps two rows.
    """
    store = Store(
        spark, source, output_dir or scratch_dir(spark, "change_cabinet_owner")
    )
    links = store.read("link_rows")

    is_ownership = is_system_table(OWNERSHIP_TABLE)
    new_owner = lit(owner_uid).cast("bigint")
    updated = links.withColumn(
        "uid", when(is_ownership, new_owner).otherwise(col("uid"))
    )
    with store.change("change_cabinet_owner") as change:
        change.replace("link_rows", updated)

    return links.filter(is_ownership).select(
        "cabinet_id", col("uid").alias("old_uid"), new_owner.alias("uid")
    )


def grant_cabinet_owner(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    owner_uid: int = ADMINISTRATOR_UID,
) -> DataFrame:
    """Add ``owner_uid`` as an owner of every cabinet that has ownership rows but none for that user.

    Returns all ownership rows, with the new ones flagged as ``added``.
    """
    store = Store(
        spark, source, output_dir or scratch_dir(spark, "grant_cabinet_owner")
    )
    links = store.read("link_rows")

    ownership = links.filter(is_system_table(OWNERSHIP_TABLE))
    new_rows = (
        ownership.filter(col("cabinet_id").isNotNull())
        .groupBy(*TABLE_KEY, "cabinet_id")
        .agg(count_if(col("uid") == owner_uid).alias("own_rows"))
        .filter(col("own_rows") == 0)
        .select(*TABLE_KEY, "cabinet_id", lit(owner_uid).cast("bigint").alias("uid"))
    )
    with store.change("grant_cabinet_owner") as change:
        change.replace(
            "link_rows", links.unionByName(new_rows, allowMissingColumns=True)
        )

    return ownership.select("cabinet_id", "uid", lit(False).alias("added")).unionByName(
        new_rows.select("cabinet_id", "uid", lit(True).alias("added"))
    )


def reassign_stale_ownership(
    ownership: DataFrame, users: DataFrame, owner_uid: int
) -> DataFrame:
    """Reassign stale ownership rows to ``owner_uid`` and deduplicate by cabinet and owner.

    Returns cabinet_id, uid, row and stale_rows. Among duplicates, a non-stale row takes precedence.
    """
    is_stale = ~(col("uid").eqNullSafe(owner_uid) | col("active").eqNullSafe(1))
    return (
        ownership.join(users.select("uid", "active"), "uid", "left")
        .withColumn("is_stale", is_stale)
        .withColumn("uid", when(col("is_stale"), owner_uid).otherwise(col("uid")))
        .groupBy("cabinet_id", "uid")
        .agg(
            F.min(struct("is_stale", *ownership.columns)).alias("row"),
            count_if("is_stale").alias("stale_rows"),
        )
    )


def hand_over_cabinets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    owner_uid: int = ADMINISTRATOR_UID,
) -> DataFrame:
    """Transfer ownership from inactive, deleted or missing users to ``owner_uid``.

    Active owners are retained. Returns the resulting rows, one per cabinet and owner, each marked
    'kept' or 'added' and with the number of stale rows it replaces.
    """
    store = Store(spark, source, output_dir or scratch_dir(spark, "hand_over_cabinets"))
    users = store.read("user_accounts")
    links = store.read("link_rows")

    is_ownership = is_system_table(OWNERSHIP_TABLE) & col("cabinet_id").isNotNull()
    owners = reassign_stale_ownership(links.filter(is_ownership), users, owner_uid)

    with store.change(f"hand_over_cabinets.{owner_uid}") as change:
        owners = change.record("cabinet_owners", owners)
        updated = links.filter(~is_ownership).unionByName(
            owners.select("row.*").drop("is_stale")
        )
        change.replace("link_rows", updated)

    outcome = when(col("row.is_stale"), "added").otherwise("kept")
    return owners.select("cabinet_id", "uid", outcome.alias("outcome"), "stale_rows")


# Directory cleanup pipeline


def directory_cleanup_run(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    first_uid: int,
    last_uid: int,
    owner_uid: int = ADMINISTRATOR_UID,
) -> DataFrame:
    """Purge a uid range, then remove orphan links, then transfer cabinet ownership, in one store.

    In this order, a purged user's links outside the directory tables become orphans, and deleted
    ownership rows are not transferred. A rerun resumes after the last published step. Returns row
    counts per source table: before the run, affected by each step, and after the run.
    """
    labels = [
        _build_purge_label(first_uid, last_uid, USER_TABLES),
        "clean_orphan_links",
        f"hand_over_cabinets.{owner_uid}",
    ]
    store = Store(spark, source, output_dir)
    num_finished = len(store.finished_steps(labels))
    if num_finished < 1:
        purge_uid_range(spark, source, output_dir, first_uid, last_uid)
    if num_finished < 2:
        clean_orphan_links(spark, source, output_dir)
    if num_finished < 3:
        hand_over_cabinets(spark, source, output_dir, owner_uid)
    steps = store.finished_steps(labels)

    # Read the three affected tables as they were before each step and after the last one.
    system_namespace = [lit(SYSTEM_DATABASE), lit(SYSTEM_SCHEMA)]
    states = []
    for state_no in range(len(steps) + 1):
        links, users, system_rows = (
            store.read(name, up_to=steps[0].number - 1 + state_no)
            for name in ("link_rows", "user_accounts", "system_rows")
        )
        system_users = system_rows.filter(col("source_table") == "DWSystemUser")
        states.append(
            links.select(*TABLE_KEY)
            .union(users.select(*system_namespace, lit("DWUser")))
            .union(system_users.select(*system_namespace, "source_table"))
            .withColumn("state_no", lit(state_no))
        )

    rows_before, rows_after_purge, rows_after_cleanup, rows_after = (
        count_if(col("state_no") == n) for n in range(4)
    )
    owners = spark.read.parquet(table_path(steps[-1].path, "cabinet_owners"))
    transfer_counts = (
        owners.select("row.*", "stale_rows")
        .groupBy(*TABLE_KEY)
        .agg(F.sum("stale_rows").alias("stale_rows"))
    )
    return (
        reduce(DataFrame.unionByName, states)
        .unionByName(transfer_counts, allowMissingColumns=True)
        .groupBy(*TABLE_KEY)
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after_purge).alias("rows_purged"),
            (rows_after_purge - rows_after_cleanup).alias("rows_orphaned"),
            coalesce(F.sum("stale_rows"), lit(0)).alias("rows_handed_over"),
            (rows_after_cleanup - rows_after).alias("rows_merged"),
            rows_after.alias("rows_after"),
        )
    )


def dry_run_directory_cleanup(
    spark: SparkSession, source: Source, uids: tuple[int, int] = DRY_RUN_UID_RANGE
) -> DataFrame:
    """Dry-run `directory_cleanup_run` in a scratch directory to preview its row counts."""
    return directory_cleanup_run(
        spark, source, scratch_dir(spark, "directory_cleanup"), *uids
    )


# Tasks and trash


def purge_retried_tasks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Clear stuck queues by deleting every retried task; return the remaining tasks."""
    store = Store(
        spark, source, output_dir or scratch_dir(spark, "purge_retried_tasks")
    )
    tasks = store.read("task_queue")

    unretried_tasks = tasks.filter(col("trycount").isNull() | (col("trycount") <= 0))
    with store.change("purge_retried_tasks") as change:
        return change.replace("task_queue", unretried_tasks)


def expire_trash_bin(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: str = EXPIRY_RUN_TIME,
    retention_days: int = TRASH_RETENTION_DAYS,
) -> DataFrame:
    """Delete trashed documents past their retention period; return the space freed per cabinet."""
    store = Store(spark, source, output_dir or scratch_dir(spark, "expire_trash_bin"))
    docs = store.read("cabinet_docs")

    expiry_cutoff = lit(run_time).cast("timestamp_ntz") - timedelta(days=retention_days)
    is_live = col("trashed_at").isNull()
    is_within_retention = col("trashed_at") > expiry_cutoff
    is_expired = col("trashed_at") <= expiry_cutoff
    with store.change(
        build_step_label("expire_trash_bin", run_time, retention_days)
    ) as change:
        change.replace("cabinet_docs", docs.filter(is_live | is_within_retention))

    size_bytes = coalesce("size_bytes", lit(0))
    return docs.groupBy("cabinet_id").agg(
        count_if(is_live).alias("live_docs"),
        count_if(is_within_retention).alias("waiting_docs"),
        count_if(is_expired).alias("expired_docs"),
        F.sum(when(is_expired, size_bytes).otherwise(0)).alias("freed_bytes"),
        F.sum(when(is_within_retention, size_bytes).otherwise(0)).alias(
            "waiting_bytes"
        ),
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument(
        "output_dir", help="store in which the changed tables are published"
    )
    common_parser.add_argument(
        "--report-dir", help="new folder for the job's report; else it is shown"
    )
    parser = argparse.ArgumentParser(
        description="Delete and update rows, all or nothing."
    )
    subparsers = parser.add_subparsers(required=True)

    range_parser = subparsers.add_parser("purge_uid_range", parents=[common_parser])
    range_parser.add_argument("--first-uid", type=int, required=True)
    range_parser.add_argument("--last-uid", type=int, required=True)
    range_parser.add_argument("--tables", nargs="+", default=USER_TABLES)
    range_parser.set_defaults(job=purge_uid_range)
    cleanup_parser = subparsers.add_parser(
        "directory_cleanup_run", parents=[common_parser]
    )
    cleanup_parser.add_argument("--first-uid", type=int, required=True)
    cleanup_parser.add_argument("--last-uid", type=int, required=True)
    cleanup_parser.add_argument("--owner-uid", type=int, required=True)
    cleanup_parser.set_defaults(job=directory_cleanup_run)
    inactive_parser = subparsers.add_parser(
        "purge_inactive_accounts", parents=[common_parser]
    )
    inactive_parser.add_argument("--inactive-since", required=True, help="in UTC")
    inactive_parser.set_defaults(job=purge_inactive_accounts)
    for job in (change_cabinet_owner, grant_cabinet_owner, hand_over_cabinets):
        ownership_parser = subparsers.add_parser(job.__name__, parents=[common_parser])
        ownership_parser.add_argument("--owner-uid", type=int, required=True)
        ownership_parser.set_defaults(job=job)
    trash_parser = subparsers.add_parser("expire_trash_bin", parents=[common_parser])
    trash_parser.add_argument("--run-time", required=True, help="in UTC")
    trash_parser.add_argument(
        "--retention-days", type=int, default=TRASH_RETENTION_DAYS
    )
    trash_parser.set_defaults(job=expire_trash_bin)
    for job in (clean_orphan_links, purge_retried_tasks):
        subparsers.add_parser(job.__name__, parents=[common_parser]).set_defaults(
            job=job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    report_dir = options.pop("report_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    report = job(spark, **options)
    if report_dir:
        report.write.parquet(report_dir)
    else:
        report.show(truncate=False)


if __name__ == "__main__":
    main()
