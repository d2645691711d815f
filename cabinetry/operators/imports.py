"""Document ingestion throughput metrics for file cabinets.

The data can be heavily skewed toward one cabinet, so no job here sorts a cabinet's documents in a
single task. Documents are pre-aggregated into time buckets, so downstream window functions process
one row per bucket and their input size is bounded by the time range.

Durations are computed by dividing an interval by a unit with ``div``. This is exact and, unlike a
cast to epoch seconds, independent of the session time zone.
"""

import argparse
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    hour,
    inline,
    lag,
    lead,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
    window,
)

from cabinetry.functions.timelines import with_next_value
from cabinetry.sources.inputs import Source, add_source_argument, read_table

THROUGHPUT_START_TIME = "2026-05-24 04:00:00"
LOCAL_OFFSET_HOURS = -4
RUN_GAP_SECONDS = 300

# Gap quantiles are read from a grid of 200 steps, each with a rank error of at most 1/2000.
QUANTILE_STEPS = 200
SKETCH_ACCURACY = 2000

MICROSECOND = timedelta(microseconds=1)


def _period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the sequential index of the ``duration``-long time bucket containing ``timestamp``."""
    since_origin = timestamp - lit("0001-01-01").cast("timestamp_ntz")
    return call_function("div", since_origin, lit(duration))


def compute_hourly_throughput(
    docs_df: DataFrame, since: str, offset_hours: int
) -> DataFrame:
    """Count documents per cabinet and local hour; ``docs_df`` may be batch or streaming.

    ``since`` is inclusive and in UTC. The rate is averaged over the full hour and truncated to six
    decimal places.
    """
    local_time = col("stored_at") + timedelta(hours=offset_hours)
    exact_rate = col("files_imported").cast("decimal(28,9)") / 3600
    return (
        docs_df.filter(col("stored_at") >= lit(since).cast("timestamp_ntz"))
        .groupBy(
            "cabinet_id",
            to_date(local_time).alias("import_date"),
            hour(local_time).alias("import_hour"),
        )
        .agg(count("*").alias("files_imported"))
        .withColumn("files_per_second", floor(exact_rate, 6).cast("decimal(17,6)"))
    )


def hourly_import_speed(
    spark: SparkSession,
    source: Source,
    table: str = "cabinet_docs",
    since: str = THROUGHPUT_START_TIME,
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Return document counts and per-second rates, grouped and sorted by cabinet and local hour."""
    docs_df = read_table(spark, source, table)
    hourly_df = compute_hourly_throughput(docs_df, since, offset_hours)
    return hourly_df.orderBy("cabinet_id", "import_date", "import_hour")


def import_speed_trend(
    spark: SparkSession, source: Source, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Return gap-filled hourly counts across all cabinets, with a 24-hour mean and a one-week lag.

    The windows are intentionally unpartitioned: they process one row per hour, or 8,760 per year.
    """
    docs_df = read_table(spark, source, "cabinet_docs")

    local_time = col("stored_at") + timedelta(hours=offset_hours)
    active_hours_df = (
        docs_df.filter(col("stored_at").isNotNull())
        .groupBy(window(local_time, "1 hour")["start"].alias("busy_hour"))
        .agg(count("*").alias("files"))
    )

    one_hour = lit(timedelta(hours=1))
    fill_end_hour = lead("busy_hour").over(Window.orderBy("busy_hour")) - one_hour
    all_hours_df = (
        active_hours_df.withColumn("until", coalesce(fill_end_hour, "busy_hour"))
        .withColumn("local_hour", explode(sequence("busy_hour", "until", one_hour)))
        .withColumn(
            "files_imported",
            when(col("local_hour") == col("busy_hour"), col("files")).otherwise(0),
        )
    )

    hour_window = Window.orderBy("local_hour")
    return all_hours_df.select(
        "local_hour",
        "files_imported",
        avg("files_imported").over(hour_window.rowsBetween(-23, 0)).alias("mean_24h"),
        lag("files_imported", 7 * 24).over(hour_window).alias("week_ago_files"),
        F.sum("files_imported").over(hour_window).alias("files_so_far"),
    )


def import_runs(
    spark: SparkSession, source: Source, gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Sessionize each cabinet's imports into runs, splitting at gaps longer than ``gap_seconds``.

    Hourly averages understate the throughput of short imports; the per-run rate does not.
    """
    docs_df = read_table(spark, source, "cabinet_docs")
    max_gap = timedelta(seconds=gap_seconds)

    # A bucket no longer than the gap cannot span two runs, so pre-aggregate each to one row.
    buckets_df = (
        docs_df.filter(col("stored_at").isNotNull())
        .groupBy("cabinet_id", _period_index(col("stored_at"), max_gap).alias("period"))
        .agg(
            F.min("stored_at").alias("first_at"),
            F.max("stored_at").alias("last_at"),
            count("*").alias("files"),
            F.sum(coalesce("size_bytes", lit(0))).alias("bytes"),
        )
    )

    bucket_window = Window.partitionBy("cabinet_id").orderBy("period")
    gap = col("first_at") - lag("last_at").over(bucket_window)
    runs_df = (
        buckets_df.withColumn("pause", when(gap > max_gap, gap))
        .withColumn("run_no", count("pause").over(bucket_window))
        .groupBy("cabinet_id", "run_no")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("files").alias("files_imported"),
            F.sum("bytes").alias("total_bytes"),
            F.max("pause").alias("pause"),
        )
    )

    run_micros = call_function(
        "div", col("ended_at") - col("started_at"), lit(MICROSECOND)
    )
    pause_micros = call_function("div", col("pause"), lit(MICROSECOND))
    return runs_df.select(
        "cabinet_id",
        "started_at",
        "ended_at",
        "files_imported",
        "total_bytes",
        try_divide("files_imported", run_micros / 1e6).alias("files_per_second"),
        (pause_micros / 1e6).alias("pause_seconds"),
    )


def peak_import_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Find each cabinet's peak 60-minute sliding window, which may span two clock hours.

    A window starting in minute m contains the documents of minutes m to m + 59, minus those before
    the start offset in minute m, plus those before the same offset in minute m + 60. Per-minute
    counts prune the candidate start minutes; only the rest are evaluated at full precision.
    """
    docs_df = read_table(spark, source, "cabinet_docs")

    timestamps_df = (
        docs_df.filter(col("stored_at").isNotNull())
        .groupBy("cabinet_id", "stored_at")
        .agg(count("*").alias("files"))
        .withColumn("minute", _period_index(col("stored_at"), timedelta(minutes=1)))
        .withColumn("offset", _period_index(col("stored_at"), MICROSECOND) % 60_000_000)
    )

    cabinet_window = Window.partitionBy("cabinet_id")
    minute_window = cabinet_window.orderBy("minute")
    hour_window = Window.partitionBy("cabinet_id", col("minute") - col("minute") % 60)
    candidate_minutes_df = (
        timestamps_df.groupBy("cabinet_id", "minute")
        .agg(F.sum("files").alias("files"))
        .select(
            "cabinet_id",
            "minute",
            F.sum("files")
            .over(minute_window.rangeBetween(0, 59))
            .alias("in_60_minutes"),
            F.sum("files")
            .over(minute_window.rangeBetween(0, 60))
            .alias("in_61_minutes"),
            F.sum("files").over(hour_window).alias("in_clock_hour"),
        )
        .withColumn(
            "best_clock_hour_files", F.max("in_clock_hour").over(cabinet_window)
        )
        .withColumn("peak_at_least", F.max("in_60_minutes").over(cabinet_window))
        .filter(col("in_61_minutes") >= col("peak_at_least"))
    )

    # As the window start advances through a minute, that minute's documents exit the window and
    # those from an hour later enter it.
    exits = struct("minute", (-col("files")).alias("change"))
    entries = struct((col("minute") - 60).alias("minute"), col("files").alias("change"))
    prior_window = (
        Window.partitionBy("cabinet_id", "minute")
        .orderBy("offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    file_count = col("in_60_minutes") + coalesce(
        F.sum("change").over(prior_window), lit(0)
    )
    return (
        timestamps_df.select(
            "cabinet_id", "stored_at", "offset", inline(array(exits, entries))
        )
        .join(candidate_minutes_df, ["cabinet_id", "minute"])
        .withColumn("files", file_count)
        .filter(col("change") < 0)
        .groupBy("cabinet_id")
        .agg(
            min_by("stored_at", struct(-col("files"), "stored_at")).alias("peak_start"),
            F.max("files").alias("peak_files"),
            F.max("best_clock_hour_files").alias("best_clock_hour_files"),
        )
    )


def approx_import_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each cabinet's p50, p90 and p99 document inter-arrival times in milliseconds.

    Each estimate is an observed gap with a rank error of at most 1%. Duplicate timestamps are only
    counted, since their gaps are 0; all other gaps go into a mergeable quantile sketch.
    """
    docs_df = read_table(spark, source, "cabinet_docs")

    timestamps_df = (
        docs_df.filter(col("stored_at").isNotNull())
        .groupBy("cabinet_id", "stored_at")
        .agg((count("*") - 1).alias("ties"))
    )
    gap = col("next") - col("stored_at")
    quantiles = [step / QUANTILE_STEPS for step in range(QUANTILE_STEPS + 1)]
    gap_stats_df = (
        with_next_value(timestamps_df, "cabinet_id", ["stored_at"], col("stored_at"))
        .withColumn("gap_ms", call_function("div", gap, lit(timedelta(milliseconds=1))))
        .groupBy("cabinet_id")
        .agg(
            F.sum("ties").alias("ties"),
            count("gap_ms").alias("sketched"),
            percentile_approx("gap_ms", quantiles, SKETCH_ACCURACY).alias("grid"),
        )
        .withColumn("gap_count", col("ties") + col("sketched"))
        .filter(col("gap_count") > 0)
    )

    estimates = []
    for percent in (50, 90, 99):
        rank = ceil(col("gap_count") * percent / 100) - col("ties")
        step = F.round((rank - 0.5) / col("sketched") * QUANTILE_STEPS).cast("int")
        estimates.append(
            when(rank > 0, get("grid", step)).otherwise(0).alias(f"p{percent}_ms")
        )
    return gap_stats_df.select("cabinet_id", "gap_count", *estimates)


def main(argv: list[str] | None = None) -> None:
    io_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(io_parser)
    io_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Measure how fast documents arrive.")
    subparsers = parser.add_subparsers(required=True)

    hourly_parser = subparsers.add_parser("hourly_import_speed", parents=[io_parser])
    hourly_parser.add_argument("--table", default="cabinet_docs")
    hourly_parser.add_argument(
        "--since", default=THROUGHPUT_START_TIME, help="first time to count, in UTC"
    )
    hourly_parser.add_argument("--offset-hours", type=int, default=LOCAL_OFFSET_HOURS)
    hourly_parser.set_defaults(job=hourly_import_speed)
    trend_parser = subparsers.add_parser("import_speed_trend", parents=[io_parser])
    trend_parser.add_argument("--offset-hours", type=int, default=LOCAL_OFFSET_HOURS)
    trend_parser.set_defaults(job=import_speed_trend)
    runs_parser = subparsers.add_parser("import_runs", parents=[io_parser])
    runs_parser.add_argument("--gap-seconds", type=int, default=RUN_GAP_SECONDS)
    runs_parser.set_defaults(job=import_runs)
    for job in (peak_import_rate, approx_import_gaps):
        subparsers.add_parser(job.__name__, parents=[io_parser]).set_defaults(job=job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
