"""Audit log analysis: property changes, sessions and activity estimates.

An event can be delivered several times, as identical rows. The jobs deduplicate with ``distinct``
on the few columns they need, which removes most duplicates before the shuffle. Names are compared
in normalized form: lowercased, with trailing spaces trimmed. Columns ending in ``_key`` hold
normalized names.
"""

import argparse
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    lower,
    min_by,
    posexplode,
    rtrim,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    when,
    window,
    xxhash64,
)

from cabinetry.functions.timelines import (
    TIME_BUCKET_DURATION,
    with_running_max,
    with_next_value,
)
from cabinetry.functions.xml_fragments import extract_xml_elements
from cabinetry.sources.inputs import Source, add_source_argument, read_table
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.tables import (
    CREATE,
    DELETE,
    LOGIN,
    LOGOUT,
    MODIFY,
    USER_OBJECT_TYPE,
)

SETTINGS_AS_OF = "2026-06-01 00:00:00"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
TRAILING_DAYS = 30

# With this many counters, the frequent-items sketch error is under 0.05% of all rows. A 0.15%
# threshold therefore includes every initiator with at least 0.2% and none with under 0.1%.
FREQUENCY_COUNTERS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0015
SKETCH_MERGE_TASKS = 256


# Property changes


def modify_events(audit: DataFrame) -> DataFrame:
    """Return deduplicated modify events that have a payload, with the XML parsed into ``entries``.

    ``entries`` is null if the payload is malformed.
    """
    return (
        audit.filter((col("event_type") == MODIFY) & col("event_data").isNotNull())
        .select(
            "event_id",
            "object_type",
            "object_name",
            "user_initiated",
            "logged_at",
            "event_data",
        )
        .distinct()
        .withColumn(
            "entries", extract_xml_elements(col("event_data"), "AuditEntryValue")
        )
    )


def property_changes(events: DataFrame) -> DataFrame:
    """Explode `modify_events` output into one row per entry, numbered from 1 in document order."""
    attributes = col("entry.attributes")
    return events.select("*", posexplode("entries").alias("position", "entry")).select(
        "event_id",
        (col("position") + 1).alias("entry_no"),
        "object_type",
        "object_name",
        "user_initiated",
        "logged_at",
        attributes["name"].alias("property"),
        attributes["oldValue"].alias("old_value"),
        attributes["newValue"].alias("new_value"),
    )


def audit_property_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Flatten all modify payloads into the table ``property_changes``, and return it.

    Events with malformed XML are quarantined in ``malformed_events`` in the same directory.
    """
    audit = read_table(spark, source, "audit_log")
    output_dir = output_dir or scratch_dir(spark, "audit_property_changes")

    # Materialize the parsed events so both tables share one parse. Keep only malformed raw payloads.
    is_malformed = col("entries").isNull()
    parsed_dir = scratch_dir(spark, "modify_events")
    (
        modify_events(audit)
        .withColumn("event_data", when(is_malformed, col("event_data")))
        .write.parquet(parsed_dir)
    )
    events = spark.read.parquet(parsed_dir)

    changes = property_changes(events).drop("user_initiated")
    changes.write.parquet(f"{output_dir}/property_changes.parquet")
    malformed = events.filter(is_malformed).drop("entries")
    malformed.write.parquet(f"{output_dir}/malformed_events.parquet")
    return spark.read.parquet(f"{output_dir}/property_changes.parquet")


def object_settings_as_of(
    spark: SparkSession, source: Source, as_of: str = SETTINGS_AS_OF
) -> DataFrame:
    """Return the value of each object's audited properties at ``as_of``, and who set each one.

    Objects are identified by type and normalized name, and renames are not followed.
    """
    audit = read_table(spark, source, "audit_log")

    events_as_of = audit.filter(
        (col("logged_at") <= lit(as_of).cast("timestamp_ntz"))
        & col("object_type").isNotNull()
        & col("object_name").isNotNull()
    )
    change = struct("logged_at", "event_id", "entry_no", "new_value", "user_initiated")
    return (
        property_changes(modify_events(events_as_of))
        .filter(col("property").isNotNull())
        .groupBy(
            "object_type", lower(rtrim("object_name")).alias("name_key"), "property"
        )
        .agg(F.max(change).alias("latest"), count("*").alias("change_count"))
        .select(
            "object_type",
            "name_key",
            "property",
            col("latest.new_value").alias("property_value"),
            col("latest.logged_at").alias("changed_at"),
            col("latest.user_initiated").alias("changed_by"),
            "change_count",
        )
    )


# Sessions


def session_events(audit: DataFrame) -> DataFrame:
    """Return deduplicated logins and logouts: event_id, event_type, name_key, logged_at.

    Events with a null name or timestamp are dropped.
    """
    return (
        audit.filter(
            (col("object_type") == USER_OBJECT_TYPE)
            & col("event_type").isin(LOGIN, LOGOUT)
        )
        .filter(col("object_name").isNotNull() & col("logged_at").isNotNull())
        .withColumn("name_key", lower(rtrim("object_name")))
        .select("event_id", "event_type", "name_key", "logged_at")
        .distinct()
    )


def login_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one session per login, closed only if the name's next session event is a logout."""
    audit = read_table(spark, source, "audit_log")

    logout_time = when(col("event_type") == LOGOUT, col("logged_at"))
    duration = col("next") - col("logged_at")
    return (
        with_next_value(
            session_events(audit), "name_key", ["logged_at", "event_id"], logout_time
        )
        .filter(col("event_type") == LOGIN)
        .select(
            col("event_id").alias("login_event_id"),
            "name_key",
            col("logged_at").alias("login_at"),
            col("next").alias("logout_at"),
            call_function("div", duration, lit(timedelta(milliseconds=1))).alias(
                "duration_ms"
            ),
        )
    )


def peak_concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each UTC day's peak number of concurrent sessions and when it was first reached.

    Concurrency is a running sum of +1 at logins and -1 at logouts. It is computed at three levels:
    within time buckets of a few minutes, across the buckets of a day, and across days. Each bucket
    or day is aggregated to one row with its net change and peak, which feeds the next level.
    """
    sessions = login_sessions(spark, source).filter(col("logout_at") > col("login_at"))

    login_delta = struct(col("login_at").alias("at"), lit(1).alias("change"))
    logout_delta = struct(col("logout_at").alias("at"), lit(-1).alias("change"))
    net_deltas = (
        sessions.select(inline(array(login_delta, logout_delta)))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumns({"first_at": col("at"), "peak_at": col("at")})
        .withColumn("slice", window("at", TIME_BUCKET_DURATION)["start"])
    )

    agg_exprs = [
        F.sum("change").alias("change"),
        F.min("first_at").alias("first_at"),
        F.max("peak").alias("peak"),
        min_by("peak_at", struct(-col("peak"), "peak_at")).alias("peak_at"),
    ]
    bucket_window = Window.partitionBy("slice").orderBy("at")
    bucket_stats = (
        net_deltas.withColumn("peak", F.sum("change").over(bucket_window))
        .groupBy("slice")
        .agg(*agg_exprs)
    )
    day_window = Window.partitionBy("day").orderBy("slice")
    daily_stats = (
        bucket_stats.withColumn("day", to_date("slice"))
        .withColumn(
            "peak", col("peak") + F.sum("change").over(day_window) - col("change")
        )
        .groupBy("day")
        .agg(*agg_exprs)
    )

    # This unpartitioned window processes only one row per day. The open session count is
    # forward-filled over days without events.
    global_window = Window.orderBy("day")
    gap_filled_days = (
        daily_stats.withColumn("open_at_end", F.sum("change").over(global_window))
        .withColumn(
            "quiet_until", coalesce(date_sub(lead("day").over(global_window), 1), "day")
        )
        .withColumn("session_date", explode(sequence("day", "quiet_until")))
    )
    midnight = col("session_date").cast("timestamp_ntz")
    is_gap_day = col("session_date") > col("day")
    open_at_start = col("open_at_end") - when(is_gap_day, 0).otherwise(col("change"))
    is_peak_carried_over = is_gap_day | (
        (col("peak") <= 0) & (col("first_at") > midnight)
    )
    return gap_filled_days.select(
        "session_date",
        (open_at_start + when(is_peak_carried_over, 0).otherwise(col("peak"))).alias(
            "peak_sessions"
        ),
        when(is_peak_carried_over, midnight).otherwise(col("peak_at")).alias("peak_at"),
    ).filter(col("peak_sessions") > 0)


def change_login_context(spark: SparkSession, source: Source) -> DataFrame:
    """Match each change to its initiator's latest login, and flag whether that session was open."""
    audit = read_table(spark, source, "audit_log")

    event_type = col("event_type")
    is_change = event_type.isin(CREATE, MODIFY, DELETE)
    is_session_event = (col("object_type") == USER_OBJECT_TYPE) & event_type.isin(
        LOGIN, LOGOUT
    )
    actor = when(is_change, col("user_initiated")).otherwise(col("object_name"))
    events = (
        audit.filter((is_change | is_session_event) & col("logged_at").isNotNull())
        .filter(actor.isNotNull())
        .withColumn("initiator_key", lower(rtrim(actor)))
        .select("event_id", "event_type", "initiator_key", "logged_at")
        .distinct()
        .withColumns(
            {
                "last_login_at": when(event_type == LOGIN, col("logged_at")),
                "last_logout_at": when(event_type == LOGOUT, col("logged_at")),
                # Tiebreaker for equal timestamps: logins sort first, then changes, then logouts.
                "turn": when(event_type == LOGIN, 0).when(is_change, 1).otherwise(2),
            }
        )
    )

    running_max_columns = ["last_login_at", "last_logout_at"]
    last_login = col("last_login_at")
    last_logout = col("last_logout_at")
    in_session = last_login.isNotNull() & (
        last_logout.isNull() | (last_logout < last_login)
    )
    return (
        with_running_max(
            events, "initiator_key", ["logged_at", "turn"], running_max_columns
        )
        .filter(is_change)
        .select(
            "event_id",
            "initiator_key",
            col("logged_at").alias("changed_at"),
            "last_login_at",
            in_session.alias("in_session"),
        )
    )


# Activity estimates


def approx_active_names(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many distinct names log in per day and per trailing 30 days.

    The log is reduced to one HyperLogLog sketch per day, and the trailing estimate merges those
    sketches.
    """
    audit = read_table(spark, source, "audit_log")

    # Hash the name, because the sketch ignores empty strings.
    daily_sketches = (
        session_events(audit)
        .filter(col("event_type") == LOGIN)
        .groupBy(to_date("logged_at").alias("day"))
        .agg(
            count("*").alias("logins"),
            hll_sketch_agg(xxhash64("name_key"), DISTINCT_SKETCH_BITS).alias("names"),
        )
    )
    window_end = date_add("day", TRAILING_DAYS - 1)
    is_same_day = col("day") == col("login_date")
    return (
        daily_sketches.withColumn("login_date", explode(sequence("day", window_end)))
        .groupBy("login_date")
        .agg(
            F.max(when(is_same_day, col("logins"))).alias("logins"),
            F.max(when(is_same_day, hll_sketch_estimate("names"))).alias("names_1d"),
            hll_sketch_estimate(hll_union_agg("names")).alias("names_30d"),
        )
        .filter(col("logins").isNotNull())
    )


def approx_busiest_initiators(spark: SparkSession, source: Source) -> DataFrame:
    """Return the heavy-hitter initiators in the audit log, with their estimated row counts.

    Duplicate deliveries are counted, because they also use storage. Only fixed-size sketches are
    shuffled, never the long tail of infrequent names. Several tasks merge the sketches, and their
    counts are then summed.
    """
    audit = read_table(spark, source, "audit_log")

    initiator_key = lower(rtrim("user_initiated"))
    num_counters = lit(FREQUENCY_COUNTERS)
    return (
        audit.filter(col("user_initiated").isNotNull())
        .groupBy(spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            call_function(
                "approx_top_k", initiator_key, num_counters, num_counters
            ).alias("frequent")
        )
        .select(inline("frequent").alias("initiator_key", "rows"))
        .groupBy("initiator_key")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", audit.agg(count("user_initiated")).scalar())
        .filter(col("estimated_rows") >= col("total_rows") * HEAVY_HITTER_THRESHOLD)
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Analyse the audit log.")
    subparsers = parser.add_subparsers(required=True)

    settings_parser = subparsers.add_parser(
        "object_settings_as_of", parents=[common_parser]
    )
    settings_parser.add_argument("--as-of", default=SETTINGS_AS_OF, help="in UTC")
    settings_parser.set_defaults(job=object_settings_as_of)
    for job in (
        audit_property_changes,
        login_sessions,
        peak_concurrent_sessions,
        change_login_context,
        approx_active_names,
        approx_busiest_initiators,
    ):
        subparsers.add_parser(job.__name__, parents=[common_parser]).set_defaults(
            job=job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    if job is audit_property_changes:
        job(spark, output_dir=output_dir, **options)
    else:
        job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
