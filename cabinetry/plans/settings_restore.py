"""Restore connection settings from the backups saved in an earlier health report.

The report contains a SQL restore statement for every connection setting. These statements are never
executed: a regex extracts the settings document and the guid from each one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    when,
)

from cabinetry.operators.health import (
    REPORT_CELL_COLUMNS,
    REPORT_CSV_OPTIONS,
    RESTORE_STATEMENT,
)
from cabinetry.sources.inputs import Source, parse_source
from cabinetry.sources.snapshots import list_directory
from cabinetry.sources.store import Store, find_latest_snapshot_for_table

SETTINGS_KEY = ["site_id", "guid"]
REPORT_SCHEMA = "site_id bigint, source_table string, " + ", ".join(
    f"{column} string" for column in REPORT_CELL_COLUMNS
)

# Quotes inside a SQL literal are escaped by doubling, so a document cannot end its statement early.
# Possessive quantifiers avoid a stack overflow on documents with many quotes.
SQL_LITERAL_PATTERN = "((?:[^']++|'')*+)"
STATEMENT_PATTERN = (
    r"\A\Q" + RESTORE_STATEMENT.replace("%s", rf"\E{SQL_LITERAL_PATTERN}\Q") + r"\E\z"
)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read a health report's CSV files from their directory or from the parent of ``report.csv``.

    The read fails on mismatched columns or a truncated record.
    """
    is_parent_dir = "report.csv" in list_directory(spark, report_dir)
    return spark.read.options(**REPORT_CSV_OPTIONS).csv(
        f"{report_dir}/report.csv" if is_parent_dir else report_dir,
        schema=REPORT_SCHEMA,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def extract_saved_settings(report_df: DataFrame) -> DataFrame:
    """Parse a report's restore statements into site_id, guid, saved_text and is_conflict.

    Different texts for the same key are a conflict; exact duplicates are not. A settings row with
    a malformed statement fails the job rather than silently leaving a setting without its backup.
    """
    document, guid = (
        replace(
            regexp_extract("query_text", STATEMENT_PATTERN, group), lit("''"), lit("'")
        )
        for group in (1, 2)
    )
    error_message = format_string(
        "The report of site %d holds a damaged statement", "site_id"
    )
    is_well_formed = col("query_text").rlike(STATEMENT_PATTERN)
    return (
        report_df.filter(col("source_table") == "DWSystemSettings")
        .select(
            "site_id",
            when(is_well_formed, guid)
            .otherwise(raise_error(error_message))
            .alias("guid"),
            document.alias("text"),
        )
        .groupBy(*SETTINGS_KEY)
        .agg(
            F.min("text").alias("saved_text"),
            (F.min("text") != F.max("text")).alias("is_conflict"),
        )
    )


def restore_settings_from_report(
    spark: SparkSession, report_dir: str, output_dir: str, source: Source | None = None
) -> DataFrame:
    """Publish ``system_settings`` with each document restored to the text saved in a report.

    Uses the store's latest version of the table; ``source`` is required only if there is none yet.
    Returns each document's ``restore_status`` and its hashes before and after. The status is
    NoBackup, Conflict, Unchanged or Restored, and only Restored documents change. Reports truncate
    guids to 255 characters, so a document with a longer guid has no backup.
    """
    source = (
        source
        or find_latest_snapshot_for_table(spark, output_dir, "system_settings").path
    )
    store = Store(spark, source, output_dir)
    settings_df = store.read("system_settings")

    status = (
        when(col("saved_text").isNull(), "NoBackup")
        .when(col("is_conflict"), "Conflict")
        .when(col("saved_text") == col("settings"), "Unchanged")
        .otherwise("Restored")
    )
    restored_text = when(status == "Restored", col("saved_text"))
    outcomes_df = (
        settings_df.select(*SETTINGS_KEY, "settings")
        .join(
            extract_saved_settings(read_report(spark, report_dir)), SETTINGS_KEY, "left"
        )
        .select(
            *SETTINGS_KEY,
            status.alias("restore_status"),
            sha2("settings", 256).alias("old_sha256"),
            sha2(coalesce(restored_text, "settings"), 256).alias("new_sha256"),
            restored_text.alias("restored_text"),
        )
    )

    with store.change("restore_settings_from_report") as change:
        outcomes_df = change.record("restore_outcomes", outcomes_df)
        restored_df = outcomes_df.filter(col("restore_status") == "Restored")
        replacements_df = restored_df.select(*SETTINGS_KEY, "restored_text")
        updated_df = settings_df.join(replacements_df, SETTINGS_KEY, "left").withColumn(
            "settings", coalesce("restored_text", "settings")
        )
        change.replace(
            "system_settings", updated_df.select(*settings_df.columns), is_shuffled=True
        )
    return outcomes_df.drop("restored_text")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Roll settings back to an earlier health report."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    restore_parser = subparsers.add_parser("restore_settings_from_report")
    restore_parser.add_argument("report_dir", help="folder of the report's CSV files")
    restore_parser.add_argument("output_dir", help="store that holds the settings")
    restore_parser.add_argument(
        "--source", type=parse_source, help="the export, for a store without them"
    )

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    outcomes_df = restore_settings_from_report(
        spark, args.report_dir, args.output_dir, args.source
    )
    outcomes_df.groupBy("restore_status").count().show()


if __name__ == "__main__":
    main()
