"""Bucketed tables for access reviews that run repeatedly over the same export.

A review joins users to the audit log on normalized name, then joins three aggregates to the users
on uid. These tables materialize the XML parsing and those shuffles once. Both sides of each join
are bucketed identically, so a report needs only one shuffle, of the matched rows from name to uid.

Adaptive query execution cannot split a skewed bucket, so names shared by many users are salted at
build time: the users are distributed across several salt values, and the name's activity summary is
replicated for each.
"""

import argparse
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    get_json_object,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cabinetry.functions.threads import map_in_threads
from cabinetry.operators import access
from cabinetry.plans.warehouse import create_scratch_database
from cabinetry.sources.inputs import Source, add_source_argument, quote_identifier
from cabinetry.sources.snapshots import scratch_dir

USERS_PER_BUCKET = 500_000
USERS_PER_SALT = 50_000

NAME_BUCKET_KEY = [*access.LOOKUP_KEY, "salt"]
# Bucketing and sort columns for each table.
BUCKET_KEYS = {
    "users_by_uid": ["uid"],
    "grants_by_uid": ["uid"],
    "memberships_by_uid": ["uid"],
    "users_by_name": NAME_BUCKET_KEY,
    "activity_by_name": NAME_BUCKET_KEY,
}


def salt_name_join_keys(
    user_keys: DataFrame, activity: DataFrame, users_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both sides of the name join to split skewed keys shared by many users."""
    skewed_keys = (
        user_keys.groupBy(*access.LOOKUP_KEY)
        .agg(ceil(count("*") / users_per_salt).alias("n_salts"))
        .filter(col("n_salts") > 1)
        .hint("rebalance")
    )
    n_salts = coalesce("n_salts", lit(1))
    salted_users = user_keys.join(skewed_keys, access.LOOKUP_KEY, "left").withColumn(
        "salt", pmod(xxhash64("uid"), n_salts)
    )
    salted_activity = activity.join(skewed_keys, access.LOOKUP_KEY, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_users.drop("n_salts"), salted_activity.drop("n_salts")


def build_access_tables(
    spark: SparkSession,
    source: Source,
    database: str,
    buckets: int | None = None,
    users_per_salt: int = USERS_PER_SALT,
) -> None:
    """Create the tables listed in `BUCKET_KEYS`, which must not already exist in the database.

    Defaults to one bucket per 500,000 users, with at least one bucket per core.
    """
    users, audit, links, groups, roles = access.read_directory_tables(spark, source)
    parallelism = spark.sparkContext.defaultParallelism
    buckets = buckets or max(math.ceil(users.count() / USERS_PER_BUCKET), parallelism)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")

    has_uid = col("uid").isNotNull()
    user_keys, activity = salt_name_join_keys(
        access.build_name_lookup_keys(users).filter(col("name_key").isNotNull()),
        access.build_activity_lookup(
            access.aggregate_activity_by_name(audit), access.parse_rename_events(audit)
        ),
        users_per_salt,
    )
    table_dfs = {
        "users_by_uid": users,
        "grants_by_uid": access.resolve_role_grants(links, groups, roles).filter(
            has_uid
        ),
        "memberships_by_uid": access.get_active_memberships(links, groups).filter(
            has_uid
        ),
        "users_by_name": user_keys,
        "activity_by_name": activity,
    }

    def write_bucketed_table(name: str) -> None:
        # Repartition to one task per bucket so each bucket is written as a single sorted file.
        keys = BUCKET_KEYS[name]
        writer = table_dfs[name].repartition(buckets, *keys).write.format("parquet")
        writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
            quote_identifier(database, name)
        )

    map_in_threads(spark, write_bucketed_table, table_dfs)


def build_report_from_access_tables(
    spark: SparkSession, database: str, offset_hours: int = access.REPORT_OFFSET_HOURS
) -> DataFrame:
    """Build the `access.access_audit_report` rows from tables created by `build_access_tables`."""
    users, grants, memberships, user_keys, activity = (
        spark.table(quote_identifier(database, name)) for name in BUCKET_KEYS
    )
    metadata = spark.sql(
        f"DESCRIBE EXTENDED {quote_identifier(database, 'users_by_uid')} AS JSON"
    )
    ((buckets,),) = metadata.select(
        get_json_object("json_metadata", "$.num_buckets")
    ).collect()

    # Repartition to match the users table's bucketing, avoiding a second shuffle for the uid join.
    matches = user_keys.join(activity, NAME_BUCKET_KEY).repartition(int(buckets), "uid")
    return access.build_report_rows(
        users,
        access.merge_activity(matches, "uid"),
        access.aggregate_roles_per_user(grants),
        access.aggregate_groups_per_user(memberships),
        offset_hours,
    )


def bucketed_access_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str | None = None,
    offset_hours: int = access.REPORT_OFFSET_HOURS,
) -> DataFrame:
    """Write and return the access report using the bucketed tables.

    The tables are built first unless they already exist in ``database``, in which case the source
    is not read. If ``database`` is omitted, a scratch database is used.
    """
    database = database or create_scratch_database(spark, "access_tables")
    if not all(
        spark.catalog.tableExists(quote_identifier(database, name))
        for name in BUCKET_KEYS
    ):
        build_access_tables(spark, source, database)
    report = build_report_from_access_tables(spark, database, offset_hours)
    return access.write_report(
        report, output_dir or scratch_dir(spark, "bucketed_access_report")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Review access from bucketed tables.")
    subparsers = parser.add_subparsers(required=True)

    build_parser = subparsers.add_parser("build_access_tables")
    add_source_argument(build_parser)
    build_parser.add_argument("database", help="database to create the tables in")
    build_parser.add_argument("--buckets", type=int)
    build_parser.set_defaults(job=build_access_tables)
    report_parser = subparsers.add_parser("bucketed_access_report")
    add_source_argument(report_parser)
    report_parser.add_argument("output_dir", help="new folder for the report")
    report_parser.add_argument(
        "--database", help="where the tables are, or are to be built"
    )
    report_parser.add_argument(
        "--offset-hours", type=int, default=access.REPORT_OFFSET_HOURS
    )
    report_parser.set_defaults(job=bucketed_access_report)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    job(SparkSession.builder.appName(job.__name__).getOrCreate(), **options)


if __name__ == "__main__":
    main()
