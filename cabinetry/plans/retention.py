"""Recurring retention pipeline: archive old logins, purge deactivated users and expire trash.

Each of the three jobs publishes its own snapshot and can also run standalone. Their order does not
matter, because archiving never removes an event the purge depends on: the latest login per name is
retained. Each run starts from the previous run's output tables and appends to the archive.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, when

from cabinetry.functions.unions import union_all
from cabinetry.operators.storage import TRASH_RETENTION_DAYS
from cabinetry.plans.audit_upkeep import compact_audit_log, read_archived_events
from cabinetry.plans.maintenance import expire_trash_bin, purge_inactive_accounts
from cabinetry.sources.inputs import Source, add_source_argument
from cabinetry.sources.snapshots import Snapshot, scratch_dir
from cabinetry.sources.store import Store, build_step_label

RETAINED_TABLES = (
    "audit_log",
    "user_accounts",
    "link_rows",
    "system_rows",
    "cabinet_docs",
)

# (cutoff, run time) pairs for two runs, half a month apart.
RETENTION_SCHEDULE = (
    ("2026-03-15 00:00:00", "2026-06-15 00:00:00"),
    ("2026-04-01 00:00:00", "2026-07-01 00:00:00"),
)


def _summarise_run_counts(store: Store, steps: Sequence[Snapshot]) -> DataFrame:
    """Summarize a run's changes per table, using only file row counts and reading no columns."""
    spark = store.spark
    first_step = steps[0]
    last_step = steps[-1]
    states = [
        df.select(lit(name).alias("table_name"), lit(state).alias("state"))
        for name in RETAINED_TABLES
        for state, df in (
            ("before", store.read(name, up_to=first_step.number - 1)),
            ("after", store.read(name, up_to=last_step.number)),
        )
    ]
    archive = read_archived_events(spark, store.folder, up_to=last_step.number).select(
        lit("audit_log").alias("table_name"),
        when(col("archived_by") == first_step.number, "new")
        .otherwise("old")
        .alias("state"),
    )
    placeholder_rows = spark.range(1).select(
        explode(lit(list(RETAINED_TABLES))).alias("table_name"),
        lit("listed").alias("state"),
    )

    rows_before, rows_after, rows_archived, rows_previously_archived = (
        count_if(col("state") == state) for state in ("before", "after", "new", "old")
    )
    rows_removed = rows_before - rows_archived - rows_after
    is_audit_log = col("table_name") == "audit_log"
    return (
        union_all([*states, archive, placeholder_rows])
        .groupBy("table_name")
        .agg(
            rows_before.alias("rows_before"),
            when(is_audit_log, rows_removed).otherwise(0).alias("repeats_dropped"),
            rows_archived.alias("rows_archived"),
            when(~is_audit_log, rows_removed).otherwise(0).alias("rows_deleted"),
            rows_after.alias("rows_after"),
            (rows_archived + rows_previously_archived).alias("archive_rows"),
        )
    )


def retention_run(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    cutoff: str,
    run_time: str,
    retention_days: int = TRASH_RETENTION_DAYS,
) -> DataFrame:
    """Apply the three retention jobs to a store and return the affected row counts per table.

    Logins and logouts before ``cutoff`` are archived, deactivated users without a login since then
    are purged, and documents trashed at least ``retention_days`` before ``run_time`` are deleted.

    An interrupted run resumes after its last published job. Repeating a completed run is a no-op
    that returns the same counts. ``rows_before`` equals the duplicates dropped plus the rows
    archived, deleted and remaining; ``archive_rows`` is the row count of the whole archive.
    """
    store = Store(spark, source, output_dir)
    jobs = [
        (compact_audit_log, (cutoff,)),
        (purge_inactive_accounts, (cutoff,)),
        (expire_trash_bin, (run_time, retention_days)),
    ]
    labels = [build_step_label(job.__name__, *job_args) for job, job_args in jobs]

    steps = store.completed_run(labels)
    if not steps:
        for job, job_args in jobs[len(store.finished_steps(labels)) :]:
            job(spark, source, output_dir, *job_args)
        steps = store.completed_run(labels)
    return _summarise_run_counts(store, steps)


def recurring_retention_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Sequence[tuple[str, str]] = RETENTION_SCHEDULE,
) -> DataFrame:
    """Call `retention_run` for each (cutoff, run time) in order, e.g. to backfill missed runs.

    Returns the counts of all runs, with ``run_no`` starting at 1.
    """
    output_dir = output_dir or scratch_dir(spark, "recurring_retention_run")
    run_counts = [
        retention_run(spark, source, output_dir, *run_args) for run_args in schedule
    ]
    return union_all(
        [
            counts.select(lit(run_no).alias("run_no"), "*")
            for run_no, counts in enumerate(run_counts, 1)
        ]
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument(
        "output_dir", help="store in which the changed tables are published"
    )
    parser = argparse.ArgumentParser(
        description="Archive, purge and expire on a schedule."
    )
    subparsers = parser.add_subparsers(required=True)

    single_run_parser = subparsers.add_parser("retention_run", parents=[common_parser])
    single_run_parser.add_argument("--cutoff", required=True, help="in UTC")
    single_run_parser.add_argument("--run-time", required=True, help="in UTC")
    single_run_parser.add_argument(
        "--retention-days", type=int, default=TRASH_RETENTION_DAYS
    )
    single_run_parser.set_defaults(job=retention_run)
    recurring_parser = subparsers.add_parser(
        "recurring_retention_run", parents=[common_parser]
    )
    recurring_parser.add_argument(
        "--run",
        dest="schedule",
        action="append",
        nargs=2,
        required=True,
        metavar=("CUTOFF", "RUN_TIME"),
        help="in UTC; may be repeated",
    )
    recurring_parser.set_defaults(job=recurring_retention_run)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    job(spark, **options).show(n=1000, truncate=False)


if __name__ == "__main__":
    main()
