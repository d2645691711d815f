"""Models trained on service history: import volume, task retries, access, logins and log messages.

Each job first aggregates its table to counts or distinct rows and trains on those. Parameters that
scale with the data, such as per-site effects or per-account baselines, stay in DataFrames and are
joined. A ``rebalance`` hint marks a join side that is already grouped by the join key; without it,
adaptive query execution (AQE) could not split the other side's skewed partitions.
"""

import argparse
from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    log2,
    lower,
    map_from_entries,
    md5,
    median,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_date,
    transform,
    trim,
    try_divide,
    unhex,
    weekday,
    when,
    window,
)

from cabinetry.operators.access import (
    parse_rename_events,
    resolve_role_grants,
    get_user_aliases,
)
from cabinetry.operators.audit_trail import session_events
from cabinetry.sources.inputs import Source, add_source_argument, read_table
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.tables import LOGIN

FORECAST_FROM = "2026-06-24 00:00:00"
FORECAST_HOURS = 7 * 24

SCORE_TASKS_FROM = "2026-06-17 00:00:00"
# Standard deviation of the normal prior on each site's log-odds effect.
SITE_EFFECT_STDDEV = 0.4

PROFILE_COUNT = 8
# Each task type and role is a separate feature, so lift Spark's default vocabulary size limit.
MAX_VOCAB_SIZE = 2**31 - 1

SCORE_LOGINS_FROM = "2026-06-01"
# Pseudo-count for smoothing an account's hourly login distribution towards the global one.
PRIOR_LOGINS = 5
ANOMALY_THRESHOLD_BITS = 4.0

WILDCARD = "<*>"
# Variable parts of a log line: quoted text, and tokens containing digits, such as addresses.
QUOTED_TEXT_PATTERN = r"""(?U)(?<!\w)(?:'[^']*'|"[^"]*")(?!\w)"""
NUMERIC_TOKEN_PATTERN = r"(?U)\b(?=\w*\d)\w++(?:[.:,/-]++\w++)*+"
# A prefix of three or more tokens ending in a colon, which may be followed by free text.
LOG_PREFIX_PATTERN = r"\A(?:[^ :]++ ){2,}+[^ :]*+: "
# Minimum distinct masked lines per template; the lower limit applies if their counts are similar.
MIN_VARIANTS, MIN_EVEN_VARIANTS = 5, 3
# Pseudo-count for smoothing a template's share at a site towards its fleet-wide share.
PRIOR_LINES = 500
RARE_TEMPLATE_THRESHOLD = 0.01
NEW_TEMPLATE_WINDOW_DAYS = 7
# A template is new only if its absence from the site's earlier log is significant at this level.
NEW_TEMPLATE_P_VALUE = 0.02


def import_volume_forecast(
    spark: SparkSession, source: Source, forecast_from: str = FORECAST_FROM
) -> DataFrame:
    """Forecast one week of hourly import counts and return them with the actual counts.

    The forecast is the historical median for the same hour and day type (weekday or weekend). Bulk
    imports are unpredictable outliers that would skew a mean far above the typical hourly volume.
    """
    docs = read_table(spark, source, "cabinet_docs")
    start = lit(forecast_from).cast("timestamp_ntz")
    one_hour = lit(timedelta(hours=1))

    hourly_counts = (
        docs.filter(col("stored_at").isNotNull())
        .groupBy(window("stored_at", "1 hour")["start"].alias("hour_start"))
        .agg(count("*").alias("actual_files"))
    )
    all_hours = sequence(
        "first_hour", start + timedelta(hours=FORECAST_HOURS - 1), one_hour
    )
    series = (
        hourly_counts.agg(least(F.min("hour_start"), start).alias("first_hour"))
        .select(explode(all_hours).alias("hour_start"))
        .join(hourly_counts, "hour_start", "left")
        .fillna(0)
    )

    historical_count = when(col("hour_start") < start, col("actual_files"))
    hour_window = Window.partitionBy("hour")
    hour_day_type_window = Window.partitionBy("hour", "is_weekend")
    forecast = coalesce(
        median(historical_count).over(hour_day_type_window),
        median(historical_count).over(hour_window),
        lit(0.0),
    )
    return (
        series.withColumn("hour", F.hour("hour_start"))
        .withColumn("is_weekend", weekday("hour_start") > 4)
        .select("hour_start", "actual_files", forecast.alias("forecast_files"))
        .filter(col("hour_start") >= start)
    )


def task_retry_risk(
    spark: SparkSession, source: Source, score_from: str = SCORE_TASKS_FROM
) -> DataFrame:
    """Train on tasks before ``score_from`` and predict the retry probability of the later ones.

    A logistic regression models task type and payload size. A per-site effect, estimated from the
    site's residuals, is added to the log-odds and shrunk towards 0 for sites with few tasks.
    """
    queue = read_table(spark, source, "task_queue")

    log_size = F.round(log1p("payload_bytes"), 1)
    task_type = concat_ws(" ", lit("type"), lower(rtrim("task_type")))
    tasks = queue.filter(col("trycount").isNotNull()).withColumns(
        {
            "was_retried": col("trycount") > 0,
            "traits": array(
                task_type, when(log_size.isNull(), "unsized").otherwise("sized")
            ),
            "log_size": coalesce(log_size, lit(0.0)),
        }
    )
    is_history = col("created_at") < lit(score_from).cast("timestamp_ntz")
    feature_cols = ["traits", "log_size"]
    history = (
        tasks.filter(is_history)
        .groupBy(
            "site_id", *feature_cols, col("was_retried").cast("bigint").alias("label")
        )
        .agg(count("*").alias("tasks"))
    )

    # One untyped pseudo-observation per label keeps the fit defined on single-class or empty data.
    prior = spark.range(2).select(
        col("id").alias("label"),
        lit(1).alias("tasks"),
        lit(["unsized"]).alias("traits"),
        lit(0.0).alias("log_size"),
    )
    training_data = (
        history.unionByName(prior, allowMissingColumns=True)
        .groupBy(*feature_cols, "label")
        .agg(F.sum("tasks").alias("tasks"))
    )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="flags", vocabSize=MAX_VOCAB_SIZE
    )
    assembler = VectorAssembler(inputCols=["flags", "log_size"], outputCol="features")
    regression = LogisticRegression(weightCol="tasks", regParam=0.001, tol=1e-4)
    model = Pipeline(stages=[vectorizer, assembler, regression]).fit(training_data)

    # Save and reload the model to drop its training summary. The summary would pull the session
    # into every Spark task, and a session that has observed metrics cannot be serialized.
    model_dir = scratch_dir(spark, "task_retry_risk")
    model.stages[-1].save(model_dir)
    model.stages[-1] = LogisticRegressionModel.load(model_dir)

    # Approximate each site effect's MAP estimate under a normal prior with one Newton step from 0.
    predicted = vector_to_array("probability")[1]
    gradient = F.sum(col("tasks") * (col("label") - predicted))
    precision = (
        F.sum(col("tasks") * predicted * (1 - predicted)) + 1 / SITE_EFFECT_STDDEV**2
    )
    site_effects = (
        model.transform(history)
        .groupBy("site_id")
        .agg((gradient / precision).alias("shift"))
    )

    log_odds = vector_to_array("rawPrediction")[1] + coalesce("shift", lit(0.0))
    scoring_data = tasks.filter(~is_history).join(
        site_effects.hint("rebalance"), "site_id", "left"
    )
    return model.transform(scoring_data).select(
        "task_id", "was_retried", (1 / (1 + exp(-log_odds))).alias("retry_risk")
    )


def access_profiles(
    spark: SparkSession, source: Source, profile_count: int = PROFILE_COUNT
) -> DataFrame:
    """Cluster users into access profiles and measure each user's distance from their centroid.

    K-means runs on the distinct role sets, weighted by user count. ``deviation`` is the squared
    distance from a user's binary role vector to the centroid of their profile.
    """
    users = read_table(spark, source, "user_accounts")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")
    work_dir = scratch_dir(spark, "access_profiles")

    (
        resolve_role_grants(links, groups, roles)
        .groupBy("uid")
        .agg(sort_array(collect_set("rid")).alias("rids"))
        .join(users, "uid", "left_semi")
        .withColumn("rids", col("rids").cast("array<string>"))
        .write.parquet(f"{work_dir}/holders")
    )
    user_roles = spark.read.parquet(f"{work_dir}/holders")
    if user_roles.isEmpty():
        schema = "uid bigint, role_count int, profile_no int, deviation double"
        return spark.createDataFrame([], schema)

    vectorizer = CountVectorizer(
        inputCol="rids", outputCol="features", vocabSize=MAX_VOCAB_SIZE
    )
    k_means = KMeans(
        k=profile_count, weightCol="users", predictionCol="profile_no", seed=1
    )
    role_sets = user_roles.groupBy("rids").agg(count("*").alias("users"))
    model = Pipeline(stages=[vectorizer, k_means]).fit(
        role_sets.sortWithinPartitions("rids")
    )
    assignments = model.transform(user_roles)

    # Every user has exactly one role at position 0, so counting those rows gives the user count.
    profile_size = F.sum(count_if(col("position") == 0)).over(
        Window.partitionBy("profile_no")
    )
    centroids = (
        assignments.select("profile_no", posexplode("rids").alias("position", "rid"))
        .groupBy("profile_no", "rid")
        .agg((count("*") / profile_size).alias("share"))
        .groupBy("profile_no")
        .agg(
            map_from_entries(collect_list(struct("rid", "share"))).alias("shares"),
            F.sum(col("share") ** 2).alias("squared_length"),
        )
    )

    # For a binary vector x, |x - c|^2 = |x| - 2 x.c + |c|^2.
    dot_product = aggregate("rids", lit(0.0), lambda acc, rid: acc + col("shares")[rid])
    deviation = size("rids") - 2 * dot_product + col("squared_length")
    return assignments.join(centroids.hint("rebalance"), "profile_no").select(
        "uid",
        size("rids").alias("role_count"),
        "profile_no",
        greatest(deviation, lit(0.0)).alias("deviation"),
    )


def fit_login_baselines(history: DataFrame) -> DataFrame:
    """Compute each account's baseline: earlier_logins, usual_per_day and 24 hour_weights.

    ``history`` has ``logins`` per account, day and hour; a null count only registers the account.
    Account counts are smoothed with a global prior, which dominates when there is little history.
    """
    by_hour = map_from_entries(collect_list(struct("hour", "logins"))).alias("by_hour")
    total_logins = coalesce(F.sum("logins"), lit(0))
    account_histograms = (
        history.groupBy("account", "hour")
        .agg(total_logins.alias("logins"))
        .groupBy("account")
        .agg(by_hour, total_logins.alias("earlier_logins"))
    )
    global_histogram = (
        history.groupBy("hour")
        .agg(total_logins.alias("logins"))
        .agg(struct(by_hour, total_logins.alias("logins")))
    )
    daily_counts = history.groupBy("account", "day").agg(
        F.sum("logins").alias("logins")
    )
    active_days = daily_counts.groupBy("account").agg(
        count("logins").alias("active_days")
    )
    global_daily_avg = daily_counts.agg(coalesce(avg("logins"), lit(1.0))).scalar()

    def add_global_prior(hour: Column) -> Column:
        account_logins = coalesce(col("by_hour")[hour], lit(0))
        # Laplace smoothing gives every hour a nonzero probability, even with no history.
        global_logins = coalesce(col("common.by_hour")[hour], lit(0)) + 1
        return account_logins + PRIOR_LOGINS * global_logins / (
            col("common.logins") + 24
        )

    def smooth_adjacent_hours(weight: Column, hour: Column) -> Column:
        return (
            get("blended", (hour + 23) % 24)
            + 2 * weight
            + get("blended", (hour + 1) % 24)
        )

    usual_per_day = (col("earlier_logins") + global_daily_avg) / (
        col("active_days") + 1
    )
    return (
        account_histograms.join(active_days, "account")
        .withColumn("common", global_histogram.scalar())
        .withColumn("blended", transform(sequence(lit(0), lit(23)), add_global_prior))
        .select(
            "account",
            "earlier_logins",
            usual_per_day.alias("usual_per_day"),
            transform("blended", smooth_adjacent_hours).alias("hour_weights"),
        )
    )


def unusual_logins(
    spark: SparkSession, source: Source, score_from: str = SCORE_LOGINS_FROM
) -> DataFrame:
    """Compute anomaly scores against the account baseline for logins on or after ``score_from``.

    Both scores are in bits. ``hour_surprise`` measures how rare the hour is relative to the
    account's peak hour, and ``volume_surprise`` how far the day's logins exceed its average per
    active day. A name that matches no user, or several, is treated as a separate account with a
    null uid. Baselines are fitted on hourly counts per name, never on individual logins.
    """
    users = read_table(spark, source, "user_accounts")
    audit = read_table(spark, source, "audit_log")
    work_dir = scratch_dir(spark, "unusual_logins")

    logins = session_events(audit.filter(col("event_type") == LOGIN)).withColumns(
        {"day": to_date("logged_at"), "hour": F.hour("logged_at")}
    )
    # Ignore renames to a non-unique name, since the old name cannot be attributed to one user.
    unique_names = (
        users.groupBy(lower(rtrim("user_name")).alias("new_key"))
        .count()
        .filter(col("count") == 1)
    )
    renames = parse_rename_events(audit).join(
        unique_names.hint("rebalance"), "new_key", "left_semi"
    )
    uid_lookup = (
        get_user_aliases(users, renames)
        .groupBy("name_key")
        .agg(when(F.min("uid") == F.max("uid"), F.min("uid")).alias("uid"))
    )
    account = coalesce(col("uid").cast("string"), concat(lit("name "), "name_key"))
    (
        logins.groupBy("name_key", "day", "hour")
        .agg(count("*").alias("logins"))
        .join(uid_lookup.hint("rebalance"), "name_key", "left")
        .withColumn("account", account)
        .write.parquet(f"{work_dir}/hours")
    )
    hourly_counts = spark.read.parquet(f"{work_dir}/hours")

    is_history = col("day") < lit(score_from).cast("date")
    baselines = fit_login_baselines(
        hourly_counts.withColumn("logins", when(is_history, col("logins")))
    )

    hour_surprise = log2(array_max("hour_weights") / get("hour_weights", "hour"))
    # Surprisal of each additional login, assuming daily counts follow a geometric distribution.
    bits_per_login = log2(1 + 1 / col("usual_per_day"))
    excess_logins = greatest(col("logins_that_day") - col("usual_per_day"), lit(0.0))
    scores = (
        hourly_counts.filter(~is_history)
        .join(baselines, "account")
        .withColumn(
            "logins_that_day",
            F.sum("logins").over(Window.partitionBy("account", "day")),
        )
        .withColumn("hour_surprise", hour_surprise)
        .withColumn("volume_surprise", bits_per_login * excess_logins)
        .withColumn("score", col("hour_surprise") + col("volume_surprise"))
    )

    return (
        logins.filter(~is_history)
        .join(scores, ["name_key", "day", "hour"])
        .select(
            "event_id",
            "uid",
            "name_key",
            "logged_at",
            "earlier_logins",
            "usual_per_day",
            "logins_that_day",
            "hour_surprise",
            "volume_surprise",
            "score",
            (col("score") >= ANOMALY_THRESHOLD_BITS).alias("is_unusual"),
        )
    )


def mine_log_templates(shapes: DataFrame) -> DataFrame:
    """Map each distinct masked log line (``shape``) to a ``template``.

    The input also has ``lines`` and ``sites`` counts. Among shapes with the same token count, a
    constant token recurs at its position in every variant of a message, while a variable token has
    much lower support than the other tokens and is replaced with a wildcard. As a fallback, a shape
    seen at only one site may be treated as a prefix followed by free text. Either candidate must
    cover several shapes, so that a rare 'failed' is not merged with a frequent 'finished'.
    """
    shapes_with_id = shapes.withColumn("shape_id", unhex(md5("shape")))
    tokens = shapes_with_id.withColumn("words", split("shape", " ")).select(
        "shape_id",
        size("words").alias("length"),
        posexplode("words").alias("position", "word"),
    )
    token_key = ["length", "position", "word"]
    token_supports = tokens.groupBy(*token_key).agg(count("*").alias("support"))

    literal_supports = sort_array(
        F.filter("words", lambda w: ~w.word.contains(WILDCARD)).support
    )
    generalized_tokens = transform(
        "words",
        lambda w: when(w.support * 2 < col("median_support"), WILDCARD).otherwise(
            w.word
        ),
    )
    prefix = get(regexp_extract_all("shape", lit(LOG_PREFIX_PATTERN), 0), 0)
    prefix_template = when(col("sites") == 1, concat(prefix, lit(WILDCARD)))
    ranked_templates = array(array_join(generalized_tokens, " "), prefix_template)
    candidates = (
        tokens.join(token_supports.hint("rebalance"), token_key)
        .groupBy("shape_id")
        .agg(
            sort_array(collect_list(struct("position", "word", "support"))).alias(
                "words"
            )
        )
        .withColumn("supports", literal_supports)
        .withColumn(
            "median_support", get("supports", (size("supports") / 2).cast("int"))
        )
        .join(shapes_with_id, "shape_id")
        .select(
            "shape", "lines", posexplode(ranked_templates).alias("rank", "proposal")
        )
    )

    n_variants = count("*")
    is_balanced = F.min("lines") * 2 >= F.max("lines")
    is_accepted = (n_variants >= MIN_VARIANTS) | (
        (n_variants >= MIN_EVEN_VARIANTS) & is_balanced
    )
    candidate_status = candidates.groupBy("rank", "proposal").agg(
        is_accepted.alias("accepted")
    )
    best_candidate = min_by("proposal", when(col("accepted"), col("rank")))
    return (
        candidates.join(
            candidate_status.hint("rebalance"), ["rank", "proposal"], "left"
        )
        .groupBy("shape")
        .agg(coalesce(best_candidate, "shape").alias("template"))
    )


def log_message_templates(spark: SparkSession, source: Source) -> DataFrame:
    """Mine message templates from all server logs and count their occurrences per site.

    A template ``is_rare`` if it accounts for under 1% of a site's lines. Most sites log too little
    for a reliable estimate, so the site's share is smoothed towards the fleet-wide share. It
    ``is_new`` if it appears at the site only in the last week of the logs and its earlier absence
    is statistically significant. A routine template, seen at most other sites before that week, is
    neither rare nor new. Lines without text are counted under the empty template.
    """
    log = read_table(spark, source, "server_log")
    work_dir = scratch_dir(spark, "log_message_templates")

    shape = trim(regexp_replace(coalesce("log_text", lit("")), r"(?U)\s+", " "))
    for mask_pattern in (QUOTED_TEXT_PATTERN, NUMERIC_TOKEN_PATTERN):
        shape = regexp_replace(shape, mask_pattern, WILDCARD)
    recent_cutoff = log.agg(
        F.max("log_date") - timedelta(NEW_TEMPLATE_WINDOW_DAYS)
    ).scalar()
    (
        log.withColumn("is_recent", col("log_date") > recent_cutoff)
        .groupBy("site_id", shape.alias("shape"))
        .agg(
            count("*").alias("line_count"),
            count_if(~col("is_recent")).alias("earlier_lines"),
            count_if("is_recent").alias("recent_lines"),
            F.min("log_date").alias("first_seen"),
            F.max("log_date").alias("last_seen"),
        )
        .write.parquet(f"{work_dir}/site_shapes")
    )
    site_shapes = spark.read.parquet(f"{work_dir}/site_shapes")

    shapes = site_shapes.groupBy("shape").agg(
        F.sum("line_count").alias("lines"), count("*").alias("sites")
    )
    (
        site_shapes.join(mine_log_templates(shapes).hint("rebalance"), "shape")
        .groupBy("site_id", "template")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("earlier_lines").alias("earlier_lines"),
            F.sum("recent_lines").alias("recent_lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .write.parquet(f"{work_dir}/site_templates")
    )
    site_templates = spark.read.parquet(f"{work_dir}/site_templates")

    seen_before = col("earlier_lines") > 0
    fleet_stats = site_templates.groupBy("template").agg(
        F.sum("line_count").alias("fleet_lines"),
        count("*").alias("fleet_sites"),
        count_if(seen_before).alias("earlier_sites"),
    )
    dated_lines = F.sum(col("earlier_lines") + col("recent_lines"))
    site_stats = site_templates.groupBy("site_id").agg(
        F.sum("line_count").alias("site_lines"),
        try_divide(F.sum("recent_lines"), dated_lines).alias("recent_share"),
    )
    n_lines = site_stats.agg(F.sum("site_lines")).scalar()
    n_sites = site_stats.agg(count("*")).scalar()

    is_routine = 2 * (col("earlier_sites") - seen_before.cast("int")) > n_sites - 1
    prior_lines = PRIOR_LINES * col("fleet_lines") / n_lines
    smoothed_share = (col("line_count") + prior_lines) / (
        col("site_lines") + PRIOR_LINES
    )
    is_new = ~seen_before & (
        F.pow("recent_share", "recent_lines") < NEW_TEMPLATE_P_VALUE
    )
    return (
        site_templates.join(fleet_stats.hint("rebalance"), "template")
        .join(site_stats.hint("rebalance"), "site_id")
        .select(
            "site_id",
            "template",
            "line_count",
            "first_seen",
            "last_seen",
            (col("line_count") / col("site_lines")).alias("site_share"),
            "fleet_lines",
            "fleet_sites",
            (~is_routine & (smoothed_share < RARE_TEMPLATE_THRESHOLD)).alias("is_rare"),
            coalesce(~is_routine & is_new, lit(False)).alias("is_new"),
        )
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the result")
    parser = argparse.ArgumentParser(description="Learn from the service's history.")
    subparsers = parser.add_subparsers(required=True)

    forecast_parser = subparsers.add_parser(
        "import_volume_forecast", parents=[common_parser]
    )
    forecast_parser.add_argument(
        "--forecast-from", default=FORECAST_FROM, help="a full hour, in UTC"
    )
    forecast_parser.set_defaults(job=import_volume_forecast)
    risk_parser = subparsers.add_parser("task_retry_risk", parents=[common_parser])
    risk_parser.add_argument(
        "--score-from", default=SCORE_TASKS_FROM, help="a time in UTC"
    )
    risk_parser.set_defaults(job=task_retry_risk)
    profiles_parser = subparsers.add_parser("access_profiles", parents=[common_parser])
    profiles_parser.add_argument("--profile-count", type=int, default=PROFILE_COUNT)
    profiles_parser.set_defaults(job=access_profiles)
    logins_parser = subparsers.add_parser("unusual_logins", parents=[common_parser])
    logins_parser.add_argument(
        "--score-from", default=SCORE_LOGINS_FROM, help="a date in UTC"
    )
    logins_parser.set_defaults(job=unusual_logins)
    templates_parser = subparsers.add_parser(
        "log_message_templates", parents=[common_parser]
    )
    templates_parser.set_defaults(job=log_message_templates)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
