"""Site health reports for support: versions, task queues, listeners and connection settings.

Some results include SQL statements for support to run at a site; this module never executes them.
Restore statements embed entire settings documents and must be treated as equally sensitive.
"""

import argparse
import logging
from datetime import timedelta
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    format_string,
    get,
    lag,
    last,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_date,
    transform,
    trim,
    try_divide,
    when,
    window,
)

from cabinetry.functions.xml_fragments import extract_xml_elements
from cabinetry.sources.inputs import Source, add_source_argument, read_table
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.tables import validate_columns

logger = logging.getLogger(__name__)

# Support tooling depends on these exact messages and statement templates.
LISTENING_PHRASE = "listening on"
NO_LISTENER_TEXT = (
    "SQL Server TCP listening information was not found in the current error log."
)
UNREADABLE_LOG_TEXT = "Unable to read SQL Server listening information."
PURGE_TASKS_STATEMENT = "DELETE FROM [dwsystem].[dbo].[DWTasks] WHERE [TRYCOUNT] > 0;"
RESTORE_STATEMENT = "UPDATE [dwsystem].[dbo].[DWSystemSettings]\r\nSET [settings] = N'%s'\r\nWHERE [guid] = N'%s';"

# Output column -> (WebConnection attribute, max length).
WEB_ATTRIBUTES = {
    "web_connection_name": ("name", 200),
    "http_root": ("httpRoot", 500),
    "machine": ("machine", 200),
}
# Output column -> (XML element path, max length).
SERVER_PATH = "DatabaseConnection/Connection/Server"
DATABASE_ELEMENTS = {
    "machine": (SERVER_PATH, 200),
    "connection_name": ("DatabaseConnection/Connection/Name", 200),
    "database_name": ("DatabaseConnection/Connection/Database", 200),
    "db_port": ("DatabaseConnection/Connection/Port", 20),
    "db_login": ("DatabaseConnection/Connection/Login/UserName", 200),
}

# Ports have at most five digits, which bounds the size of the collected port sets.
PORT_NUMBER_PATTERN = r" port ([0-9]{1,5})(?![0-9])"
# Matches log lines from the database service itself; auxiliary listeners are transient.
SERVICE_PHRASE = "service is listening on"
# Maximum gap between consecutive listening lines of the same server startup.
MAX_STARTUP_GAP = timedelta(seconds=60)

MAX_CELL_LENGTH = 255
REPORT_CELL_COLUMNS = (
    "info_and_guids",
    "info",
    "web_connection_name",
    "http_root",
    "machine",
    "connection_information",
    "query_text",
)
# These options let values round-trip exactly, including quotes, whitespace and line endings.
REPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


# Connection settings


def parse_connections(settings: DataFrame) -> DataFrame:
    """Return one row per settings document and connection ``kind`` ('web' or 'database').

    Each field takes its first non-null match in the document, so a row can combine values from
    different elements. Documents are parsed once for both kinds, and malformed ones are dropped.
    """

    def get_first_attribute(name: str, max_length: int) -> Column:
        web_elements = F.filter(
            "elements", lambda element: element.path == "WebConnection"
        )
        values = transform(web_elements, lambda element: element.attributes[name])
        return substring(get(array_compact(values), 0), 1, max_length)

    def get_first_text(path: str, max_length: int) -> Column:
        texts = F.filter("elements", lambda element: element.path == path).text
        return substring(get(array_compact(texts), 0), 1, max_length)

    web_columns = {
        column: get_first_attribute(*spec) for column, spec in WEB_ATTRIBUTES.items()
    }
    db_columns = {
        column: get_first_text(*spec) for column, spec in DATABASE_ELEMENTS.items()
    }
    is_database = col("kind") == "database"
    machine = when(is_database, db_columns["machine"]).otherwise(web_columns["machine"])
    detail_columns = ["connection_name", "database_name", "db_port", "db_login"]
    connection_info = format_string(
        "Name=%s; Database=%s; Port=%s; Login=%s",
        *[coalesce(column, lit("")) for column in detail_columns],
    )

    text_paths = [path for path, _ in DATABASE_ELEMENTS.values()]
    elements = extract_xml_elements(
        col("settings"), "WebConnection", "DatabaseConnection", *text_paths
    )
    kinds = array(
        when(array_contains("elements.path", "WebConnection"), "web"),
        when(array_contains("elements.path", "DatabaseConnection"), "database"),
    )
    return (
        settings.filter(col("settings").contains("Connection"))
        .withColumn("elements", elements)
        .withColumn("kind", explode(array_compact(kinds)))
        .withColumns({**web_columns, **db_columns, "machine": machine})
        .withColumn("connection_information", when(is_database, connection_info))
    )


def build_restore_statement() -> Column:
    """Build the UPDATE statement that restores a settings row to its current XML."""
    document = col("settings")
    guid = substring("guid", 1, MAX_CELL_LENGTH)
    escaped = [replace(text, lit("'"), lit("''")) for text in (document, guid)]
    return format_string(RESTORE_STATEMENT, *escaped)


def web_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the web connection name, HTTP root and machine from settings that define one."""
    settings = read_table(spark, source, "system_settings")
    return (
        parse_connections(settings.filter(col("settings").contains("<WebConnection")))
        .filter(col("kind") == "web")
        .select("site_id", "guid", "setting_type", *WEB_ATTRIBUTES)
    )


def database_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the database server, name, port and login from settings that define them."""
    settings = read_table(spark, source, "system_settings")
    return (
        parse_connections(
            settings.filter(col("settings").contains("<DatabaseConnection"))
        )
        .filter(col("kind") == "database")
        .select(
            "site_id",
            "guid",
            "setting_type",
            "web_connection_name",
            "http_root",
            *DATABASE_ELEMENTS,
            "connection_information",
        )
    )


def settings_restore_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate a statement for each connection setting that restores its current XML."""
    settings = read_table(spark, source, "system_settings")
    connections = extract_xml_elements(
        col("settings"), "WebConnection", "DatabaseConnection"
    )
    return (
        settings.filter(col("settings").contains("Connection"))
        .filter(size(connections) > 0)
        .select("site_id", "guid", build_restore_statement().alias("query_text"))
    )


def duplicate_guids(spark: SparkSession, source: Source) -> DataFrame:
    """Find organization and settings GUIDs shared across sites, which indicate a cloned site."""
    system_rows = read_table(spark, source, "system_rows")
    settings = read_table(spark, source, "system_settings")

    org_guids = system_rows.filter(col("source_table") == "DWOrganizationDB").select(
        lit("organization").alias("guid_kind"),
        col("entry_value").alias("guid"),
        "site_id",
    )
    settings_guids = settings.select(
        lit("settings").alias("guid_kind"), "guid", "site_id"
    )
    return (
        org_guids.unionByName(settings_guids)
        .select("guid_kind", lower(rtrim("guid")).alias("guid_key"), "site_id")
        .filter(col("guid_key") != "")
        .distinct()
        .groupBy("guid_kind", "guid_key")
        .agg(
            sort_array(collect_list("site_id")).alias("site_ids"),
            count("*").alias("site_count"),
        )
        .filter(col("site_count") > 1)
    )


# Server logs


def summarise_site_logs(server_log: DataFrame) -> DataFrame:
    """Return one row per site in the log, with the count and digest of its listening lines."""
    listening_lines = (
        server_log.filter(lower("log_text").contains(LISTENING_PHRASE))
        .groupBy("site_id", "log_date", "log_text")
        .agg(count("*").alias("line_count"))
    )

    # Sort lines per site and day first, so the final aggregation only concatenates daily chunks.
    repeated = concat_ws(
        "\r\n", array_repeat("log_text", col("line_count").cast("int"))
    )
    line = struct(
        "log_date", lower(rtrim("log_text")), "log_text", repeated.alias("passage")
    )
    line_count = F.sum("line_count").alias("line_count")
    sorted_lines = sort_array(collect_list(line))
    sorted_days = sort_array(collect_list(struct("day", "passage")))
    digests = (
        listening_lines.groupBy("site_id", to_date("log_date").alias("day"))
        .agg(line_count, array_join(sorted_lines["passage"], "\r\n").alias("passage"))
        .groupBy("site_id")
        .agg(line_count, array_join(sorted_days["passage"], "\r\n").alias("digest"))
    )
    return (
        server_log.select("site_id")
        .distinct()
        .join(digests, "site_id", "left")
        .fillna({"line_count": 0, "digest": NO_LISTENER_TEXT})
    )


def listening_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each site's 'listening on' log lines in chronological order."""
    return summarise_site_logs(read_table(spark, source, "server_log"))


def connection_port_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check each configured database port against the site's listening ports."""
    server_log = read_table(spark, source, "server_log")

    lower_text = lower("log_text")
    ports = regexp_extract_all(lower_text, lit(PORT_NUMBER_PATTERN))
    listeners = (
        server_log.filter(lower_text.contains(LISTENING_PHRASE))
        .select("site_id", explode(ports.cast("array<int>")).alias("port"))
        .groupBy("site_id")
        .agg(sort_array(collect_set("port")).alias("ports"))
    )

    port_status = (
        when(col("db_port").isNull(), "no_port")
        .when(~trim("db_port").rlike(r"\A[0-9]{1,5}\z"), "bad_port")
        .when(col("ports").isNull(), "no_listener")
        .when(array_contains("ports", col("db_port").try_cast("int")), "ok")
        .otherwise("mismatch")
    )
    return (
        database_connections(spark, source)
        # The rebalance hint lets AQE split partitions skewed by a site with many settings.
        .join(listeners.hint("rebalance"), "site_id", "left").select(
            "site_id",
            "guid",
            "db_port",
            coalesce("ports", array().cast("array<int>")).alias("listening_ports"),
            port_status.alias("verdict"),
        )
    )


def listening_port_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per site and server startup, with its ports and a service port change flag.

    Timestamped listening lines are sessionized into startups, splitting on gaps over one minute.
    Service ports are compared with those of the site's most recent prior startup that logged any.
    """
    server_log = read_table(spark, source, "server_log")

    # Lines in the same minute share a startup, so pre-aggregate to shrink the window input below.
    text = lower("log_text")
    ports = regexp_extract_all(text, lit(PORT_NUMBER_PATTERN)).cast("array<int>")
    per_minute = (
        server_log.filter(col("log_date").isNotNull() & text.contains(LISTENING_PHRASE))
        .select(
            "site_id",
            "log_date",
            "log_text",
            posexplode_outer(ports).alias("nth", "port"),
        )
        .groupBy("site_id", window("log_date", "1 minute"))
        .agg(
            F.min("log_date").alias("first_at"),
            F.max("log_date").alias("last_at"),
            count_if(coalesce("nth", lit(0)) == 0).alias("line_count"),
            collect_set("port").alias("listening_ports"),
            collect_set(when(text.contains(SERVICE_PHRASE), col("port"))).alias(
                "service"
            ),
        )
    )

    def collect_distinct_ports(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column))))

    site_window = Window.partitionBy("site_id").orderBy("first_at")
    within_gap = col("first_at") <= lag("last_at").over(site_window) + MAX_STARTUP_GAP
    startups = (
        per_minute.withColumn(
            "opened_at", when(within_gap, None).otherwise(col("first_at"))
        )
        .withColumn("started_at", F.max("opened_at").over(site_window))
        .groupBy("site_id", "started_at")
        .agg(
            F.sum("line_count").alias("line_count"),
            collect_distinct_ports("listening_ports").alias("listening_ports"),
            collect_distinct_ports("service").alias("service_ports"),
        )
    )

    startup_window = Window.partitionBy("site_id").orderBy("started_at")
    preceding_window = startup_window.rowsBetween(Window.unboundedPreceding, -1)
    nonempty_ports = when(size("service_ports") > 0, col("service_ports"))
    previous_ports = last(nonempty_ports, ignorenulls=True).over(preceding_window)
    return startups.withColumn("previous_service_ports", previous_ports).withColumn(
        "port_changed",
        coalesce(nonempty_ports != col("previous_service_ports"), lit(False)),
    )


# Task queues


def task_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the backlog by site and task type, with each type's share of retried tasks."""
    tasks = read_table(spark, source, "task_queue")

    is_retried = col("trycount") > 0
    per_type = tasks.groupBy(
        "site_id", lower(rtrim("task_type")).alias("type_key")
    ).agg(
        count("*").alias("total_tasks"),
        count_if(is_retried).alias("retried_tasks"),
        F.max("trycount").alias("max_trycount"),
        F.min(when(is_retried, col("created_at"))).alias("oldest_retried_at"),
    )
    site_retries = F.sum("retried_tasks").over(Window.partitionBy("site_id"))
    return per_type.withColumn(
        "share_of_site_retries", try_divide("retried_tasks", site_retries)
    )


# Combined reports


def build_report_section(
    df: DataFrame, source_table: str, **cells: Column
) -> DataFrame:
    """Project rows onto the health report schema, filling unspecified columns with null."""
    return df.select(
        "site_id",
        lit(source_table).alias("source_table"),
        *[
            cells.get(name, lit(None)).cast("string").alias(name)
            for name in REPORT_CELL_COLUMNS
        ],
    )


def server_setup_section(spark: SparkSession, source: Source) -> DataFrame:
    """Build the optional report section of setup keys, used to debug server messaging problems."""
    system_rows = read_table(spark, source, "system_rows")
    return build_report_section(
        system_rows.filter(col("source_table") == "DWServerSetup"),
        "DWServerSetup",
        info_and_guids=substring("entry_name", 1, MAX_CELL_LENGTH),
        info=col("entry_value"),
    )


def health_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    with_server_setup: bool = False,
) -> DataFrame:
    """Write the health report for all sites to ``report.parquet`` and ``report.csv``; return it.

    The report unions versions, organizations, task counts, system users and connections. Server
    logs are often unavailable; the report is still written, with the error in its version rows.
    """
    system_rows = read_table(spark, source, "system_rows")
    settings = read_table(spark, source, "system_settings")
    tasks = read_table(spark, source, "task_queue")
    validate_columns(system_rows, "system_rows")
    validate_columns(settings, "system_settings")
    validate_columns(tasks, "task_queue", ["site_id", "trycount"])
    output_dir = output_dir or scratch_dir(spark, "health_report")

    # Materialize the digests first so that a corrupt log file can only fail inside this block.
    digest_dir = scratch_dir(spark, "listening_digest")
    is_log_validated = False
    try:
        server_log = read_table(spark, source, "server_log")
        validate_columns(server_log, "server_log", ["site_id", "log_date", "log_text"])
        is_log_validated = True
        summarise_site_logs(server_log).write.parquet(digest_dir)
    except (PySparkException, Py4JJavaError, ValueError) as error:
        # After validation, tolerate only file read errors; others, such as write errors, propagate.
        if is_log_validated and "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning("Reporting without the server log: %s", error)
        digests = spark.createDataFrame([], "site_id bigint, digest string")
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        fallback_digest = f"{UNREADABLE_LOG_TEXT} {reason}".splitlines()[0]
    else:
        digests, fallback_digest = spark.read.parquet(digest_dir), NO_LISTENER_TEXT

    sites = (
        system_rows.select("site_id")
        .unionByName(settings.select("site_id"))
        .unionByName(digests.select("site_id"))
        .distinct()
    )
    task_counts = (
        tasks.groupBy("site_id")
        .agg(count("*").alias("total"), count_if(col("trycount") > 0).alias("retried"))
        .join(sites, "site_id", "full")
        .fillna(0)
    )

    source_table = col("source_table")
    entry_name, entry_value, guid, setting_type = (
        substring(column, 1, MAX_CELL_LENGTH)
        for column in ("entry_name", "entry_value", "guid", "setting_type")
    )
    sections = [
        build_report_section(
            system_rows.filter(source_table == "DWOrgDBVersion").join(
                digests, "site_id", "left"
            ),
            "DWOrgDBVersion",
            info_and_guids=concat_ws("", lit("DW Version: "), entry_value),
            info=coalesce("digest", lit(fallback_digest)),
        ),
        build_report_section(
            system_rows.filter(source_table == "DWOrganizationDB"),
            "DWOrganizationDB",
            info_and_guids=concat_ws("", lit("Org Guid: "), entry_value),
            info=concat_ws("", lit("Org Name: "), entry_name),
        ),
        build_report_section(
            task_counts,
            "DWTasks",
            info_and_guids=format_string("Total task count: %d", "total"),
            info=format_string("Tasks where TRYCOUNT > 0: %d", "retried"),
            query_text=lit(PURGE_TASKS_STATEMENT),
        ),
        build_report_section(
            system_rows.filter(source_table == "DWSystemUser"),
            "DWSystemUser",
            info_and_guids=entry_name,
            info=col("uid"),
        ),
        build_report_section(
            parse_connections(settings),
            "DWSystemSettings",
            info_and_guids=concat_ws("", lit("Guid: "), guid),
            info=setting_type,
            web_connection_name=col("web_connection_name"),
            http_root=col("http_root"),
            machine=col("machine"),
            connection_information=col("connection_information"),
            query_text=build_restore_statement(),
        ),
    ]
    if with_server_setup:
        sections.append(server_setup_section(spark, source))

    reduce(DataFrame.unionByName, sections).write.parquet(
        f"{output_dir}/report.parquet"
    )
    report = spark.read.parquet(f"{output_dir}/report.parquet")
    report.write.options(**REPORT_CSV_OPTIONS).csv(f"{output_dir}/report.csv")
    return report


def site_triage(spark: SparkSession, source: Source) -> DataFrame:
    """Rank sites by retried tasks, with their version, malformed settings and listener status."""
    system_rows = read_table(spark, source, "system_rows")
    settings = read_table(spark, source, "system_settings")
    tasks = read_table(spark, source, "task_queue")
    server_log = read_table(spark, source, "server_log")

    # Negate the version components so min() picks the latest; the raw string breaks ties.
    is_version = (col("source_table") == "DWOrgDBVersion") & col("entry_value").rlike(
        r"\A[0-9]{1,9}(\.[0-9]{1,9}){3}\z"
    )
    sort_key = transform(
        split("entry_value", r"\."), lambda part: -part.try_cast("int")
    )
    version = when(
        is_version, struct(sort_key.alias("age"), col("entry_value").alias("spelling"))
    )
    versions = system_rows.groupBy("site_id").agg(F.min(version).alias("version"))

    is_malformed = (
        col("settings").isNotNull() & extract_xml_elements(col("settings")).isNull()
    )
    malformed_counts = (
        settings.select("site_id", is_malformed.alias("is_broken"))
        .groupBy("site_id")
        .agg(count_if("is_broken").alias("broken_settings"))
    )
    listeners = server_log.groupBy("site_id").agg(
        bool_or(lower("log_text").contains(LISTENING_PHRASE)).alias("has_listener")
    )
    retry_counts = tasks.groupBy("site_id").agg(
        count_if(col("trycount") > 0).alias("retried_tasks")
    )

    # The single-partition window ranks only distinct counts, so it stays small: n distinct counts
    # require about n^2 / 2 queued tasks. The extra zero row gives sites without tasks a rank.
    zero_count_row = spark.range(1).select(col("id").alias("retried_tasks"))
    rank_window = Window.orderBy(desc("retried_tasks"))
    ranks = (
        retry_counts.unionByName(zero_count_row, allowMissingColumns=True)
        .groupBy("retried_tasks")
        .agg(count("site_id").alias("sites"))
        .withColumn("triage_rank", F.sum("sites").over(rank_window) - col("sites") + 1)
    )

    latest_version_key = system_rows.filter(is_version).agg(F.min(sort_key)).scalar()
    return (
        versions.join(malformed_counts, "site_id", "full")
        .join(retry_counts.join(listeners, "site_id", "full"), "site_id", "full")
        .fillna({"retried_tasks": 0, "broken_settings": 0, "has_listener": False})
        .join(ranks.hint("rebalance"), "retried_tasks")
        .select(
            "site_id",
            col("version.spelling").alias("newest_version"),
            (col("version.age") > latest_version_key).alias("is_behind"),
            "retried_tasks",
            "broken_settings",
            "has_listener",
            "triage_rank",
        )
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Report on the health of all sites.")
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser("health_report", parents=[common_parser])
    report_parser.add_argument("--with-server-setup", action="store_true")
    report_parser.set_defaults(job=health_report)
    for job in (
        web_connections,
        database_connections,
        settings_restore_statements,
        duplicate_guids,
        listening_digest,
        connection_port_check,
        listening_port_changes,
        task_backlog,
        server_setup_section,
        site_triage,
    ):
        subparsers.add_parser(job.__name__, parents=[common_parser]).set_defaults(
            job=job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    if job is health_report:
        job(spark, output_dir=output_dir, **options)
    else:
        job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
