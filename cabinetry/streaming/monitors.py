"""Incrementally update result tables as new files arrive in the exported tables.

Each job stores its checkpoint and tables in ``output_dir``. By default it processes all new files,
stops and returns the stored result, so it can run on a schedule; pass a different ``trigger`` to
keep it running. The last micro-batch may be replayed on restart, so every sink is idempotent.

Rows can arrive days late and must always be counted, so there are no watermarks and state is
never evicted. The jobs therefore keep their state on disk, in RocksDB or in tables.

In the batch joins, a ``rebalance`` hint is applied to a side that is already partitioned by the
join key. Without it, adaptive query execution could not split skewed keys on the other side.
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    lit,
    lower,
    rtrim,
    sequence,
    size,
    struct,
    to_date,
    when,
    window,
)
from pyspark.sql.types import StructType

from cabinetry.functions.timelines import with_next_value
from cabinetry.operators.audit_trail import session_events
from cabinetry.operators.configs import (
    INSTALL_ROOTS,
    LIBRARY_NAME,
    decode_documents,
    filter_library_files,
    plan_settings_edits,
)
from cabinetry.operators.imports import (
    LOCAL_OFFSET_HOURS,
    THROUGHPUT_START_TIME,
    compute_hourly_throughput,
)
from cabinetry.sources.inputs import (
    Source,
    add_source_argument,
    parse_catalog_name,
    get_table_location,
    read_table,
)
from cabinetry.sources.snapshots import (
    current_rows,
    resolve_hadoop_path,
    insert_missing,
    read_insert_only_table,
    scratch_dir,
    upsert,
)
from cabinetry.sources.tables import (
    CREATE,
    DELETE,
    LOGIN,
    LOGOUT,
    MODIFY,
    SCHEMAS,
    USER_OBJECT_TYPE,
)

UNTIL_CAUGHT_UP = {"availableNow": True}
FILES_PER_BATCH = 1000

LONGEST_SESSION = timedelta(hours=12)
BULK_CHANGE_COUNT = 10

ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ALERT_SCHEMA = (
    "event_id bigint, uid bigint, object_name string, logged_at timestamp_ntz"
)
LAST_SEEN_SCHEMA = (
    "uid bigint, last_login_utc timestamp_ntz, last_logout_utc timestamp_ntz, logins bigint, "
    "is_online boolean"
)
SESSION_SCHEMA = (
    "login_event_id bigint, logout_event_id bigint, name_key string, login_at timestamp_ntz, "
    "logout_at timestamp_ntz"
)
# Maps each output column to the patch status it counts.
COMPLIANCE_COUNTS = {
    "compliant": "AlreadyCompliant",
    "needs_patch": "Patched",
    "missing_tag": "MissingDataSettings",
    "error_count": "Error",
}
COMPLIANCE_SCHEMA = (
    "host_name string, config_count bigint, compliant bigint, needs_patch bigint, "
    "missing_tag bigint, error_count bigint"
)


def read_table_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a catalog table, single file, directory or partitioned directory as a stream.

    The file source accepts a single file only as a glob, and partitions only under a non-glob path.
    """
    location = get_table_location(source, name)
    columns = StructType.fromDDL(SCHEMAS[name]).names
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    if catalog_table := parse_catalog_name(location):
        return reader.table(catalog_table).select(*columns)
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.isFile(path):
        location = location.removesuffix(path.getName()) + "{" + path.getName() + "}"
    return reader.schema(SCHEMAS[name]).parquet(location).select(*columns)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in the block, unless another state store is configured.

    The settings are session-wide, so they also affect streams started concurrently by other threads.
    """
    unset_keys = [key for key in ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def thin_out_copies(events: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` shuffles every row before dropping any, so all copies of a
    heavily duplicated event would go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return events.mapInArrow(deduplicate_batches, events.schema)


def stream_import_speed(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
    since: str = THROUGHPUT_START_TIME,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Maintain hourly import throughput per cabinet, counting late documents by event time."""
    output_dir = output_dir or scratch_dir(spark, "stream_import_speed")
    table_dir = f"{output_dir}/import_speed"
    keys = ["cabinet_id", "import_date", "import_hour"]
    docs = read_table_stream(spark, source, "cabinet_docs")

    hourly_throughput = compute_hourly_throughput(docs, since, offset_hours)

    with state_on_disk(spark):
        query = (
            hourly_throughput.writeStream.outputMode("update")
            .foreachBatch(
                lambda updates, batch_id: upsert(updates, batch_id, table_dir, keys)
            )
            .trigger(**trigger)
            .start(checkpointLocation=f"{output_dir}/checkpoint")
        )
    query.awaitTermination()
    return current_rows(spark, table_dir, keys, hourly_throughput.schema)


def stream_task_backlog(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain total and retried task counts per site."""
    output_dir = output_dir or scratch_dir(spark, "stream_task_backlog")
    table_dir = f"{output_dir}/task_backlog"
    keys = ["site_id"]
    tasks = read_table_stream(spark, source, "task_queue")

    is_retried = col("trycount") > 0
    site_totals = tasks.groupBy("site_id").agg(
        count("*").alias("total_tasks"),
        count_if(is_retried).alias("retried_tasks"),
        F.min(when(is_retried, col("created_at"))).alias("oldest_retried_at"),
        F.max("created_at").alias("newest_task_at"),
    )

    with state_on_disk(spark):
        query = (
            site_totals.writeStream.outputMode("update")
            .foreachBatch(
                lambda updates, batch_id: upsert(updates, batch_id, table_dir, keys)
            )
            .trigger(**trigger)
            .start(checkpointLocation=f"{output_dir}/checkpoint")
        )
    query.awaitTermination()
    return current_rows(spark, table_dir, keys, site_totals.schema)


def stream_bulk_change_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Flag initiators with ten or more account creates, updates or deletes in a 10-minute window."""
    output_dir = output_dir or scratch_dir(spark, "stream_bulk_change_alerts")
    table_dir = f"{output_dir}/bulk_changes"
    keys = ["initiator_key", "period_start"]
    audit_log = read_table_stream(spark, source, "audit_log")

    # Counts only increase, so an alert for a window never needs to be retracted.
    alerts = (
        audit_log.filter(col("object_type") == USER_OBJECT_TYPE)
        .filter(col("event_type").isin(CREATE, MODIFY, DELETE))
        .filter(col("user_initiated").isNotNull() & col("logged_at").isNotNull())
        .select("event_id", "event_type", "user_initiated", "logged_at")
        .transform(thin_out_copies)
        .dropDuplicates(["event_id"])
        .groupBy(
            lower(rtrim("user_initiated")).alias("initiator_key"),
            window("logged_at", "10 minutes", "5 minutes")["start"].alias(
                "period_start"
            ),
        )
        .agg(
            count("*").alias("change_count"),
            count_if(col("event_type") == DELETE).alias("delete_count"),
        )
        .filter(col("change_count") >= BULK_CHANGE_COUNT)
    )

    with state_on_disk(spark):
        query = (
            alerts.writeStream.outputMode("update")
            .foreachBatch(
                lambda updates, batch_id: upsert(updates, batch_id, table_dir, keys)
            )
            .trigger(**trigger)
            .start(checkpointLocation=f"{output_dir}/checkpoint")
        )
    query.awaitTermination()
    return current_rows(spark, table_dir, keys, alerts.schema)


def stream_inactive_logins(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append an alert for every login with a name that belongs only to deactivated accounts.

    The stored alerts are the only state; redelivered logins are deduplicated against them.
    """
    output_dir = output_dir or scratch_dir(spark, "stream_inactive_logins")
    table_dir = f"{output_dir}/inactive_logins"
    keys = ["event_id", "uid"]
    users = read_table(spark, source, "user_accounts")
    audit_log = read_table_stream(spark, source, "audit_log")

    name_keys = array(
        *[lower(rtrim(column)) for column in ("user_name", "email", "shortname")]
    )
    user_names = users.withColumn("name_key", explode(array_distinct(name_keys)))
    is_active = col("active").eqNullSafe(1)
    active_names = (
        user_names.filter(is_active).select("name_key").distinct().hint("rebalance")
    )
    inactive_names_dir = scratch_dir(spark, "watched_names")
    (
        user_names.filter(~is_active & (col("name_key") != ""))
        .join(active_names, "name_key", "left_anti")
        .select("name_key", "uid")
        .write.parquet(inactive_names_dir)
    )
    inactive_names = spark.read.parquet(inactive_names_dir)

    logins = audit_log.filter(
        (col("object_type") == USER_OBJECT_TYPE) & (col("event_type") == LOGIN)
    )

    # A batch join is planned from the actual sizes of both sides and can split skewed keys.
    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        keyed_logins = batch_df.distinct().withColumn(
            "name_key", lower(rtrim("object_name"))
        )
        alerts = (
            inactive_names.join(keyed_logins, "name_key")
            .select(*keys, "object_name", "logged_at")
            .persist()
        )
        existing_alerts = current_rows(
            spark, table_dir, keys, ALERT_SCHEMA, batch_id, alerts.select(*keys)
        )
        upsert(
            alerts.join(existing_alerts, keys, "left_anti"), batch_id, table_dir, keys
        )
        alerts.unpersist()

    query = (
        logins.select("event_id", "object_name", "logged_at")
        .writeStream.foreachBatch(append_alerts)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/checkpoint")
    )
    query.awaitTermination()
    return current_rows(spark, table_dir, keys, ALERT_SCHEMA)


def stream_last_seen(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain each user's last login, last logout, login count and online status."""
    output_dir = output_dir or scratch_dir(spark, "stream_last_seen")
    table_dir = f"{output_dir}/last_seen"
    keys = ["uid"]
    users = read_table(spark, source, "user_accounts")
    audit_log = read_table_stream(spark, source, "audit_log")

    events = (
        audit_log.filter(
            (col("object_type") == USER_OBJECT_TYPE)
            & col("event_type").isin(LOGIN, LOGOUT)
        )
        .filter(col("object_name").isNotNull() & col("logged_at").isNotNull())
        .select("event_id", "event_type", "object_name", "logged_at")
        .transform(thin_out_copies)
        .dropDuplicates(["event_id"])
    )

    name_keys = array(
        *[lower(rtrim(column)) for column in ("user_name", "email", "shortname")]
    )
    user_names = users.select(
        "uid", explode(array_distinct(name_keys)).alias("name_key")
    )
    is_login = col("event_type") == LOGIN
    last_login = col("last_login_utc")
    last_logout = col("last_logout_utc")
    is_online = last_login.isNotNull() & (
        last_logout.isNull() | (last_logout < last_login)
    )

    def upsert_last_seen(batch_df: DataFrame, batch_id: int) -> None:
        activity_by_name = batch_df.groupBy(
            lower(rtrim("object_name")).alias("name_key")
        ).agg(
            F.max(when(is_login, col("logged_at"))).alias("last_login_utc"),
            F.max(when(~is_login, col("logged_at"))).alias("last_logout_utc"),
            count_if(is_login).alias("logins"),
        )
        # Use an outer join because streaming state only advances if the whole batch is evaluated.
        joined = (
            activity_by_name.hint("rebalance")
            .join(user_names, "name_key", "left")
            .persist()
        )
        joined.count()
        user_activity = joined.filter(col("uid").isNotNull())

        # Read the table as it was before this batch so that a replay does not double count.
        updates = (
            current_rows(
                spark,
                table_dir,
                keys,
                LAST_SEEN_SCHEMA,
                batch_id,
                user_activity.select(*keys),
            )
            .unionByName(user_activity, allowMissingColumns=True)
            .groupBy("uid")
            .agg(
                F.max(last_login).alias("last_login_utc"),
                F.max(last_logout).alias("last_logout_utc"),
                F.sum("logins").alias("logins"),
            )
            .withColumn("is_online", is_online)
        )
        upsert(updates, batch_id, table_dir, keys)
        joined.unpersist()

    with state_on_disk(spark):
        query = (
            events.writeStream.foreachBatch(upsert_last_seen)
            .trigger(**trigger)
            .start(checkpointLocation=f"{output_dir}/checkpoint")
        )
    query.awaitTermination()
    return current_rows(spark, table_dir, keys, LAST_SEEN_SCHEMA)


def stream_login_sessions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain a table of sessions: logins whose next event is a logout within twelve hours.

    A late event can complete or invalidate a session anywhere in a name's history. That history is
    too large for per-key state, so it is stored in a table partitioned by day. Each batch reads
    only the days around its events, and upserts logins that are new or now followed by a new event.
    """
    output_dir = output_dir or scratch_dir(spark, "stream_login_sessions")
    table_dir = f"{output_dir}/sessions"
    events_dir = f"{output_dir}/session_events.parquet"
    audit_log = read_table_stream(spark, source, "audit_log")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = session_events(batch_df).withColumns(
            {"batch_id": lit(batch_id), "day": to_date("logged_at")}
        )
        batch_days = batch_events.persist().agg(collect_set("day")).first()[0]
        insert_missing(batch_events, events_dir, ["event_id"], partition_by="day")
        batch_events.unpersist()

        days_to_read = {
            day + timedelta(offset) for day in batch_days for offset in (-1, 0, 1)
        }
        history = read_insert_only_table(spark, events_dir, batch_events.schema)
        pruned_history = history.filter(col("day").isin(days_to_read))
        day_range = sequence(date_sub("day", 1), date_add("day", 1))
        affected_keys = (
            pruned_history.filter(col("batch_id") == batch_id)
            .select("name_key", explode(day_range).alias("day"))
            .distinct()
        )
        events = pruned_history.withColumn("is_new", col("batch_id") == batch_id).join(
            affected_keys.hint("rebalance"), ["name_key", "day"], "left_semi"
        )

        event_struct = struct("event_id", "event_type", "logged_at", "is_new")
        is_within_timeout = col("next.logged_at") <= col("logged_at") + LONGEST_SESSION
        logout = when(
            (col("next.event_type") == LOGOUT) & is_within_timeout, col("next")
        )
        # Also upsert logins without a logout, since they may overwrite an invalidated session.
        updates = (
            with_next_value(events, "name_key", ["logged_at", "event_id"], event_struct)
            .filter(col("event_type") == LOGIN)
            .filter(col("is_new") | (col("next.is_new") & is_within_timeout))
            .select(
                col("event_id").alias("login_event_id"),
                logout["event_id"].alias("logout_event_id"),
                "name_key",
                col("logged_at").alias("login_at"),
                logout["logged_at"].alias("logout_at"),
            )
        )
        upsert(updates, batch_id, table_dir, ["login_event_id"])

    query = (
        audit_log.writeStream.foreachBatch(upsert_sessions)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/checkpoint")
    )
    query.awaitTermination()
    sessions = current_rows(spark, table_dir, ["login_event_id"], SESSION_SCHEMA)
    return sessions.filter(col("logout_event_id").isNotNull())


def stream_config_compliance(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    trigger: dict = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain per-host counts of compliant, unpatched and invalid configs.

    Each config is evaluated on arrival, and only its status is kept in the per-folder state. A
    folder is emitted once it has both a config and the library, which may arrive in either order.
    Counts for hosts with changed folders are then recomputed from a stored table of folders.
    """
    output_dir = output_dir or scratch_dir(spark, "stream_config_compliance")
    table_dir = f"{output_dir}/compliance"
    folders_dir = f"{output_dir}/folders"
    files = read_table_stream(spark, source, "host_files")

    is_config = col("role") == "config"
    folder_key = ["host_name", "folder"]
    relevant_files = filter_library_files(
        files, INSTALL_ROOTS, LIBRARY_NAME
    ).withColumn("file_bytes", when(is_config, col("file_bytes")))
    # collect_set deduplicates repeated scans, leaving one status per spelling of the config's name.
    config_status = when(is_config, struct("file_path", "patch_status"))
    managed_folders = (
        plan_settings_edits(decode_documents(relevant_files))
        .groupBy(*folder_key)
        .agg(
            collect_set(config_status).alias("configs"),
            bool_or(col("role") == "library").alias("has_library"),
        )
        .filter(col("has_library") & (size("configs") > 0))
    )
    status_counts = [
        count_if(col("patch_status") == status).alias(column)
        for column, status in COMPLIANCE_COUNTS.items()
    ]

    def upsert_compliance_counts(batch_df: DataFrame, batch_id: int) -> None:
        changed_folders = upsert(batch_df, batch_id, folders_dir, folder_key)
        changed_hosts = changed_folders.select("host_name").distinct().hint("rebalance")
        updates = (
            current_rows(
                spark, folders_dir, folder_key, batch_df.schema, only=changed_hosts
            )
            .select("host_name", inline("configs"))
            .groupBy("host_name")
            .agg(count("*").alias("config_count"), *status_counts)
        )
        upsert(updates, batch_id, table_dir, ["host_name"])

    with state_on_disk(spark):
        query = (
            managed_folders.writeStream.outputMode("update")
            .foreachBatch(upsert_compliance_counts)
            .trigger(**trigger)
            .start(checkpointLocation=f"{output_dir}/checkpoint")
        )
    query.awaitTermination()
    return current_rows(spark, table_dir, ["host_name"], COMPLIANCE_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    jobs = {
        "stream_import_speed": stream_import_speed,
        "stream_task_backlog": stream_task_backlog,
        "stream_bulk_change_alerts": stream_bulk_change_alerts,
        "stream_inactive_logins": stream_inactive_logins,
        "stream_last_seen": stream_last_seen,
        "stream_login_sessions": stream_login_sessions,
        "stream_config_compliance": stream_config_compliance,
    }
    parser = argparse.ArgumentParser(description="Keep a result table current.")
    parser.add_argument("job", choices=jobs)
    add_source_argument(parser)
    parser.add_argument(
        "output_dir", help="this job's own folder; the same one for every run"
    )
    parser.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' for example"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(args.job).getOrCreate()
    trigger = {"processingTime": args.every} if args.every else UNTIL_CAUGHT_UP
    jobs[args.job](spark, args.source, args.output_dir, trigger)


if __name__ == "__main__":
    main()
