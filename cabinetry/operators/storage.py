"""Storage usage reports for database tables, data files and file cabinets.

The reports suggest statements for reclaiming space but never execute them.
"""

import argparse
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    desc,
    floor,
    inline,
    lit,
    lower,
    replace,
    struct,
    substr,
    to_date,
    try_divide,
    when,
)

from cabinetry.sources.catalog import get_storage_path
from cabinetry.sources.inputs import (
    Source,
    add_source_argument,
    get_table_location,
    read_table,
)
from cabinetry.sources.snapshots import resolve_hadoop_path, scratch_dir
from cabinetry.sources.tables import STANDARD_TABLES, TABLE_KEY

PAGE_BYTES = 8192
GB_PER_PAGE = Decimal(PAGE_BYTES) / 1024**3
TRASH_RETENTION_DAYS = 30

# Width of a size band, in pages. Tables are ranked within each band, then across bands.
PAGES_PER_BAND = 65_536


class ShrinkRule(NamedTuple):
    """A rule matching tables whose space can be reclaimed. Name matching is case-insensitive."""

    database: str
    table_pattern: str  # SQL LIKE pattern
    category: str
    advice: str  # {table} is replaced with the bracket-quoted schema and table name


# The first matching rule takes precedence.
SHRINK_RULES = (
    ShrinkRule("dwdata", r"%\_AUD", "audit", "TRUNCATE TABLE {table}"),
    ShrinkRule("dwdata", "%DWTB%", "trash", "https://help.example/trash-bin"),
    ShrinkRule("dwsystem", "DWTasks", "tasks", "TRUNCATE TABLE {table}"),
    ShrinkRule("dwsystem", "DWExpiredTasks", "tasks", "TRUNCATE TABLE {table}"),
)


def _pages_to_gb(pages: Column) -> Column:
    """Convert pages to GB by multiplication, since decimal division would cause double rounding."""
    return (pages.cast("decimal(19,0)") * lit(GB_PER_PAGE)).cast("decimal(18,4)")


def _match_first_rule(rules: Sequence[ShrinkRule]) -> Column:
    """Return the category and advice of the first rule matching a catalog row, or null if none."""
    rule_matches = [
        when(
            (lower("database_name") == database.lower())
            & col("table_name").ilike(pattern),
            struct(lit(category).alias("category"), lit(advice).alias("advice")),
        )
        for database, pattern, category, advice in rules
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<category: string, advice: string>")
    )


def table_totals(catalog: DataFrame) -> DataFrame:
    """Add total_rows, pages and index_pages, aggregated within each row to avoid a shuffle.

    Index 0 or 1 is the base table; secondary indexes duplicate its rows but use additional space.
    """

    def sum_partitions(get_value):
        zero = lit(0).cast("bigint")
        total = aggregate(
            "partition_list",
            zero,
            lambda acc, part: acc + coalesce(get_value(part), zero),
        )
        return coalesce(total, zero)

    return catalog.withColumns(
        {
            "total_rows": sum_partitions(
                lambda p: when(p.index_id.isin(0, 1), p.row_count)
            ),
            "pages": sum_partitions(lambda p: p.reserved_page_count),
            "index_pages": sum_partitions(
                lambda p: when(p.index_id > 1, p.reserved_page_count)
            ),
        }
    )


def find_reclaimable_tables(
    catalog: DataFrame, rules: Sequence[ShrinkRule] = SHRINK_RULES
) -> DataFrame:
    """Return stored tables matching a rule, with advice and size, largest first per database."""
    quoted_parts = [
        concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))
        for name in ("schema_name", "table_name")
    ]
    qualified_name = concat_ws(".", *quoted_parts)
    return (
        table_totals(catalog)
        .withColumn("rule", _match_first_rule(rules))
        .filter(col("rule").isNotNull() & (F.size("partition_list") > 0))
        .select(
            "database_name",
            "table_name",
            replace("rule.advice", lit("{table}"), qualified_name).alias(
                "how_to_shrink"
            ),
            "total_rows",
            _pages_to_gb(col("pages")).alias("total_size_gb"),
        )
        .orderBy(lower("database_name"), desc("total_size_gb"), "table_name")
    )


def storage_space_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Sequence[ShrinkRule] = SHRINK_RULES,
) -> DataFrame:
    """Write and return the reclaimable tables with shrink advice, largest first per database."""
    report = find_reclaimable_tables(read_table(spark, source, "db_catalog"), rules)

    output_dir = output_dir or scratch_dir(spark, "storage_space_report")
    report.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def reclaimable_space_totals(
    spark: SparkSession, source: Source, rules: Sequence[ShrinkRule] = SHRINK_RULES
) -> DataFrame:
    """Sum total and reclaimable space by database and category, with subtotals and grand total."""
    catalog = read_table(spark, source, "db_catalog")

    category = coalesce(_match_first_rule(rules)["category"], lit("other"))
    category_totals = (
        table_totals(catalog)
        .groupBy("database_name", category.alias("category"))
        .agg(
            count("*").alias("table_count"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("pages").alias("pages"),
        )
        .withColumn("reclaimable_pages", when(col("category") != "other", col("pages")))
    )

    metric_cols = ["table_count", "total_rows", "pages", "reclaimable_pages"]
    sums = [F.sum(metric).alias(metric) for metric in metric_cols]
    # Aggregate the grand total separately, since a rollup returns no rows for an empty catalog.
    subtotals = category_totals.groupBy("database_name").agg(*sums)
    grand_total = category_totals.agg(*sums)
    return (
        category_totals.unionByName(subtotals, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .fillna(0)
        .select(
            "database_name",
            "category",
            "table_count",
            "total_rows",
            _pages_to_gb(col("pages")).alias("total_size_gb"),
            _pages_to_gb(col("reclaimable_pages")).alias("reclaimable_gb"),
        )
    )


def rank_tables_by_size(catalog: DataFrame) -> DataFrame:
    """Return each table's row count, size, secondary index share and size rank in its database.

    Most tables are in one database, so a ``rank`` window partitioned by database would sort them in
    a single task. To avoid that skew, the rank is derived from cumulative counts: the tables in
    higher size bands plus the larger tables in the same band.
    """
    tables = table_totals(catalog)

    size_counts = (
        tables.groupBy("database_name", "pages")
        .agg(count("*").alias("tables"))
        .withColumn("band", floor(col("pages") / PAGES_PER_BAND))
    )
    preceding = (Window.unboundedPreceding, -1)
    band_window = (
        Window.partitionBy("database_name")
        .orderBy(desc("band"))
        .rowsBetween(*preceding)
    )
    size_window = (
        Window.partitionBy("database_name", "band")
        .orderBy(desc("pages"))
        .rowsBetween(*preceding)
    )
    band_offsets = (
        size_counts.groupBy("database_name", "band")
        .agg(F.sum("tables").alias("tables"))
        .select(
            "database_name",
            "band",
            F.sum("tables").over(band_window).alias("in_higher_bands"),
        )
    )
    ranks = (
        size_counts.withColumn("larger_in_band", F.sum("tables").over(size_window))
        .join(band_offsets, ["database_name", "band"])
        .fillna(0, ["in_higher_bands", "larger_in_band"])
        .withColumn("size_rank", col("in_higher_bands") + col("larger_in_band") + 1)
    )

    return tables.join(ranks, ["database_name", "pages"]).select(
        *TABLE_KEY,
        "total_rows",
        _pages_to_gb(col("pages")).alias("total_size_gb"),
        try_divide("index_pages", "pages").alias("index_share"),
        "size_rank",
    )


def table_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Read an export's catalog and rank its tables with `rank_tables_by_size`."""
    return rank_tables_by_size(read_table(spark, source, "db_catalog"))


def data_file_stats(
    spark: SparkSession, source: Source, tables: Sequence[str] = STANDARD_TABLES
) -> DataFrame:
    """Return row, byte and page counts for each data file of the tables, in the catalog's units.

    Sizes come from the file listing and row counts from the Parquet footers; no column is read.
    """
    paths = {
        name: get_storage_path(spark, get_table_location(source, name))
        for name in tables
    }

    def get_parent_prefix_length(path: str) -> int:
        file_system, location = resolve_hadoop_path(spark, path)
        return (
            len(file_system.makeQualified(location).getParent().toString().rstrip("/"))
            + 1
        )

    listings = [
        spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        .filter(~col("_metadata.file_name").startswith("_"))
        .select(
            col("_metadata.file_path").alias("file_uri"),
            lit(name).alias("table_name"),
            substr("path", lit(get_parent_prefix_length(path) + 1)).alias("file_path"),
            col("length").alias("size_bytes"),
        )
        for name, path in paths.items()
    ]
    # A dummy schema with a nonexistent column lets a single scan count rows across all tables.
    row_counts = (
        spark.read.schema("no_such_column int")
        .parquet(*paths.values(), recursiveFileLookup=True)
        .groupBy(col("_metadata.file_path").alias("file_uri"))
        .agg(count("*").alias("row_count"))
    )
    return (
        reduce(DataFrame.unionByName, listings)
        .join(row_counts, "file_uri", "left")
        .select(
            "table_name",
            "file_path",
            lit(0).alias("index_id"),
            coalesce("row_count", lit(0)).alias("row_count"),
            "size_bytes",
            ceil(col("size_bytes") / PAGE_BYTES).alias("reserved_page_count"),
        )
    )


def cabinet_storage_growth(
    spark: SparkSession, source: Source, retention_days: int = TRASH_RETENTION_DAYS
) -> DataFrame:
    """Return daily running totals of documents and bytes per cabinet, net of expired trash."""
    docs = read_table(spark, source, "cabinet_docs")

    purge_date = date_add(to_date("trashed_at"), retention_days)
    add_event = struct(
        to_date("stored_at").alias("change_date"), lit(1).alias("change")
    )
    purge_event = struct(purge_date.alias("change_date"), lit(-1).alias("change"))
    size = coalesce("size_bytes", lit(0))
    daily_changes = (
        docs.filter(col("stored_at").isNotNull())
        .select("cabinet_id", "size_bytes", inline(array(add_event, purge_event)))
        .filter(col("change_date").isNotNull())
        .groupBy("cabinet_id", "change_date")
        .agg(
            F.sum(when(col("change") > 0, size).otherwise(0)).alias("added_bytes"),
            F.sum(when(col("change") < 0, size).otherwise(0)).alias("freed_bytes"),
            F.sum("change").alias("docs_change"),
        )
    )

    running_window = Window.partitionBy("cabinet_id").orderBy("change_date")
    return daily_changes.withColumns(
        {
            "docs_held": F.sum("docs_change").over(running_window),
            "bytes_held": F.sum(col("added_bytes") - col("freed_bytes")).over(
                running_window
            ),
        }
    ).drop("docs_change")


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Report where the space goes.")
    subparsers = parser.add_subparsers(required=True)

    for job in (storage_space_report, reclaimable_space_totals):
        job_parser = subparsers.add_parser(job.__name__, parents=[common_parser])
        job_parser.add_argument(
            "--rule",
            dest="rules",
            action="append",
            nargs=4,
            metavar=("DATABASE", "PATTERN", "CATEGORY", "ADVICE"),
            default=argparse.SUPPRESS,
            help="replaces the built-in rules; may be repeated",
        )
        job_parser.set_defaults(job=job)
    file_stats_parser = subparsers.add_parser(
        "data_file_stats", parents=[common_parser]
    )
    file_stats_parser.add_argument("--tables", nargs="+", default=STANDARD_TABLES)
    file_stats_parser.set_defaults(job=data_file_stats)
    growth_parser = subparsers.add_parser(
        "cabinet_storage_growth", parents=[common_parser]
    )
    growth_parser.add_argument(
        "--retention-days", type=int, default=TRASH_RETENTION_DAYS
    )
    growth_parser.set_defaults(job=cabinet_storage_growth)
    subparsers.add_parser("table_footprint", parents=[common_parser]).set_defaults(
        job=table_footprint
    )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    if job is storage_space_report:
        job(spark, output_dir=output_dir, **options)
    else:
        job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
