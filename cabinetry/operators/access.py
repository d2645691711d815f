"""Access review: user identities, roles, group memberships and account activity.

The audit log identifies users by name, never by id, and the source compares text in normalized
form: lowercased, with trailing spaces trimmed. Columns ending in ``_key`` hold normalized text.

High-volume accounts and duplicate links are pre-aggregated before any join. Remaining skew, such
as a group that contains nearly every user, is handled by adaptive query execution (AQE). AQE only
splits a skewed join that shuffles both sides itself, so a side that is already grouped by the join
key gets a ``rebalance`` hint.
"""

import argparse
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    to_date,
    transform,
    when,
)

from cabinetry.functions.xml_fragments import extract_xml_elements
from cabinetry.sources.inputs import Source, add_source_argument, read_table
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.tables import (
    CREATE,
    LOGIN,
    LOGOUT,
    MODIFY,
    OWNERSHIP_TABLE,
    TABLE_KEY,
    USER_OBJECT_TYPE,
    validate_columns,
    is_system_table,
)

# The audited property that marks a rename, and the length at which the source truncates aliases.
RENAME_PROPERTY = "UsernameAudit.Property"
MAX_ALIAS_LENGTH = 256
# Join key for activity lookups. is_inherited separates a name's own events from its former names'.
LOOKUP_KEY = ["name_key", "is_inherited"]

REPORT_OFFSET_HOURS = -5
REVIEW_TIME = "2026-07-01 00:00:00"
DORMANT_DAYS = 90


# Names and account lifecycle


def parse_rename_events(audit: DataFrame) -> DataFrame:
    """Parse renames from the XML payloads of user modify events.

    Returns logged_at, old_name, old_key and new_key. The old name may be null. Malformed payloads
    produce no rows.
    """
    payload = col("event_data")
    # Prefilter before parsing. Only an XML character reference could encode the property otherwise.
    may_contain_rename = payload.contains(RENAME_PROPERTY) | payload.contains("&#")
    attributes = col("entry.attributes")
    old_name = substring(attributes["oldValue"], 1, MAX_ALIAS_LENGTH)
    new_name = substring(attributes["newValue"], 1, MAX_ALIAS_LENGTH)
    return (
        audit.filter(
            (col("object_type") == USER_OBJECT_TYPE) & (col("event_type") == MODIFY)
        )
        .filter(may_contain_rename)
        .select(
            "logged_at",
            explode(extract_xml_elements(payload, "AuditEntryValue")).alias("entry"),
        )
        .filter((attributes["name"] == RENAME_PROPERTY) & new_name.isNotNull())
        .select(
            "logged_at",
            old_name.alias("old_name"),
            lower(rtrim(old_name)).alias("old_key"),
            lower(rtrim(new_name)).alias("new_key"),
        )
    )


def get_former_names(users: DataFrame, renames: DataFrame) -> DataFrame:
    """Return the names that directly precede each user's current name: uid, old_user_name."""
    rename_pairs = renames.groupBy("new_key", "old_key").agg(
        F.min("old_name").alias("old_user_name")
    )
    return (
        users.select("uid", lower(rtrim("user_name")).alias("new_key"))
        .join(rename_pairs, "new_key")
        .select("uid", "old_user_name")
    )


def get_user_aliases(users: DataFrame, renames: DataFrame) -> DataFrame:
    """Return each user's name, email, login and former names: uid, alias, name_key.

    The result is not deduplicated.
    """
    alias = substring("name", 1, MAX_ALIAS_LENGTH)
    return (
        users.select(
            "uid", explode(array("user_name", "email", "shortname")).alias("name")
        )
        .union(get_former_names(users, renames))
        .select("uid", alias.alias("alias"), lower(rtrim(alias)).alias("name_key"))
    )


def merge_activity(activity: DataFrame, key: str, *also: Column) -> DataFrame:
    """Aggregate the lifecycle columns by ``key``; row order and duplicates do not affect them.

    The three creation columns are independent minimums and may come from different events.
    Additional aggregate expressions in ``also`` are computed in the same pass.
    """

    def min_by_normalized(column: str) -> Column:
        sort_key = struct(lower(rtrim(column)), col(column).alias("spelling"))
        return F.min(when(col(column).isNotNull(), sort_key))["spelling"].alias(column)

    return activity.groupBy(key).agg(
        F.max("last_login_utc").alias("last_login_utc"),
        F.max("last_logout_utc").alias("last_logout_utc"),
        F.min("creation_date_utc").alias("creation_date_utc"),
        min_by_normalized("creation_matched_object_name"),
        min_by_normalized("creation_initiated_by"),
        *also,
    )


def aggregate_activity_by_name(audit: DataFrame) -> DataFrame:
    """Aggregate user events into lifecycle columns, with one row per name_key."""
    event_type = col("event_type")
    logged_at = col("logged_at")
    is_creation = event_type == CREATE
    # A min over strings forces a sort aggregate. Grouping by the string columns first lets a hash
    # aggregate reduce the log, so that only its result is sorted.
    pre_aggregated = (
        audit.filter(
            (col("object_type") == USER_OBJECT_TYPE) & col("object_name").isNotNull()
        )
        .groupBy(
            lower(rtrim("object_name")).alias("name_key"),
            when(is_creation, col("object_name")).alias("creation_matched_object_name"),
            when(is_creation, col("user_initiated")).alias("creation_initiated_by"),
        )
        .agg(
            F.max(when(event_type == LOGIN, logged_at)).alias("last_login_utc"),
            F.max(when(event_type == LOGOUT, logged_at)).alias("last_logout_utc"),
            F.min(when(is_creation, logged_at)).alias("creation_date_utc"),
        )
    )
    return merge_activity(pre_aggregated, "name_key")


def build_activity_lookup(activity: DataFrame, renames: DataFrame) -> DataFrame:
    """Build a lookup table of each name's own and inherited activity, keyed by `LOOKUP_KEY`.

    ``activity`` is the output of `aggregate_activity_by_name`. The activity of former names is
    aggregated under the name that replaced them. This avoids join fan-out when thousands of
    accounts are renamed to one placeholder: each matches a single row, not every former name.
    """
    inherited = (
        renames.select("new_key", col("old_key").alias("name_key"))
        .distinct()
        .join(activity.hint("rebalance"), "name_key")
        .transform(merge_activity, "new_key")
        .withColumnRenamed("new_key", "name_key")
        .withColumn("is_inherited", lit(True))
    )
    return activity.withColumn("is_inherited", lit(False)).unionByName(inherited)


def build_name_lookup_keys(users: DataFrame) -> DataFrame:
    """Return the four `LOOKUP_KEY` values used to join each uid to its activity."""

    def build_lookup_key(name: Column, is_inherited: bool) -> Column:
        name_key = lower(rtrim(name))
        return struct(
            name_key.alias("name_key"), lit(is_inherited).alias("is_inherited")
        )

    aliases = [
        substring(name, 1, MAX_ALIAS_LENGTH)
        for name in ("user_name", "email", "shortname")
    ]
    keys = [build_lookup_key(name, False) for name in aliases] + [
        build_lookup_key(col("user_name"), True)
    ]
    return users.select("uid", inline(array(*keys)))


def compute_user_lifecycle(
    users: DataFrame, activity: DataFrame, renames: DataFrame
) -> DataFrame:
    """Attribute the output of `aggregate_activity_by_name` to every user with a matching alias.

    Returns one row per uid that has events.
    """
    matches = build_name_lookup_keys(users).join(
        build_activity_lookup(activity, renames), LOOKUP_KEY
    )
    return merge_activity(matches, "uid")


def rename_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's directly preceding names. After renames a -> b -> c, user c has only b."""
    users = read_table(spark, source, "user_accounts")
    audit = read_table(spark, source, "audit_log")
    return get_former_names(users, parse_rename_events(audit))


def identity_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Return every name under which a user can appear in the audit log.

    Aliases are deduplicated per user by normalized name, keeping the variant that sorts first.
    """
    users = read_table(spark, source, "user_accounts")
    audit = read_table(spark, source, "audit_log")
    return (
        get_user_aliases(users, parse_rename_events(audit))
        .groupBy("uid", "name_key")
        .agg(F.min("alias").alias("match_name"))
        .select("uid", "match_name")
    )


def account_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's creation time, creator, last login and last logout."""
    users = read_table(spark, source, "user_accounts")
    audit = read_table(spark, source, "audit_log")
    return compute_user_lifecycle(
        users, aggregate_activity_by_name(audit), parse_rename_events(audit)
    )


def ambiguous_audit_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return names in the audit log that match no user or multiple users."""
    users = read_table(spark, source, "user_accounts")
    audit = read_table(spark, source, "audit_log")

    name_stats = (
        audit.filter(
            (col("object_type") == USER_OBJECT_TYPE) & col("object_name").isNotNull()
        )
        .select("event_id", "event_type", "object_name", "logged_at")
        .distinct()
        .groupBy(lower(rtrim("object_name")).alias("name_key"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("event_type") == LOGIN).alias("logins"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    # Drop former names without events; they only add join fan-out for users who now share a name.
    logged_names = name_stats.select(col("name_key").alias("old_key")).hint("rebalance")
    renames = parse_rename_events(audit).join(logged_names, "old_key", "left_semi")
    user_aliases = get_user_aliases(users, renames).select("name_key", "uid").distinct()

    # Collect uids after the join, so no list is built for a placeholder name that has no events.
    return (
        name_stats.hint("rebalance")
        .join(user_aliases, "name_key", "left")
        .groupBy(*name_stats.columns)
        .agg(sort_array(collect_list("uid")).alias("uids"))
        .filter(size("uids") != 1)
        .withColumn("problem", when(size("uids") == 0, "unknown").otherwise("shared"))
        .select(
            "name_key",
            "problem",
            "uids",
            "event_count",
            "logins",
            "first_seen",
            "last_seen",
        )
    )


# Roles and groups


def _account_type() -> Column:
    """Derive the account type from the two role flags, which are null for a user without roles."""
    is_administrator = col("is_administrator") == 1
    is_designer = col("is_designer") == 1
    return (
        when(is_administrator & is_designer, "Admin / Designer")
        .when(is_administrator, "Admin")
        .when(is_designer, "Designer")
        .otherwise("User")
    )


def get_active_memberships(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Return distinct memberships in active groups: gid, uid, group_name. May include unknown uids."""
    return (
        links.filter(is_system_table("DWUserToGroup"))
        .select("uid", "gid")
        .distinct()
        .join(groups.filter(col("active") == 1).select("gid", "group_name"), "gid")
    )


def aggregate_groups_per_user(memberships: DataFrame) -> DataFrame:
    """Return one row per member: uid and all_groups, which is null if every group name is null."""
    name = col("group_name")
    sort_key = when(name.isNotNull(), struct(lower(rtrim(name)), name))
    sorted_names = sort_array(collect_list(sort_key))["group_name"]
    return memberships.groupBy("uid").agg(
        when(count(name) > 0, array_join(sorted_names, "; ")).alias("all_groups")
    )


def resolve_role_grants(
    links: DataFrame, groups: DataFrame, roles: DataFrame
) -> DataFrame:
    """Return one row per direct or inherited grant of an active role: uid, rid, role_name, gid.

    ``gid`` is the active group that grants the role, or null for a direct grant. Unknown uids are
    included. Callers drop them after aggregating, when a user in very many groups is no longer a
    hot key.
    """
    direct_grants = (
        links.filter(is_system_table("DWUserToRole")).select("uid", "rid").distinct()
    )
    memberships = (
        links.filter(is_system_table("DWUserToGroup")).select("uid", "gid").distinct()
    )
    group_roles = (
        links.filter(is_system_table("DWGroupToRole"))
        .select("gid", "rid")
        .distinct()
        .join(groups.filter(col("active") == 1).select("gid"), "gid")
    )
    return (
        memberships.join(group_roles.hint("rebalance"), "gid")
        .unionByName(direct_grants, allowMissingColumns=True)
        .join(roles.filter(col("active") == 1), "rid")
        .select("uid", "rid", "role_name", "gid")
    )


def aggregate_roles_per_user(grants: DataFrame) -> DataFrame:
    """Return one row per user with roles: uid, all_roles, is_administrator, is_designer.

    Each collected set is bounded by the number of roles, however many groups grant them.
    """
    role_structs = transform(
        collect_set("role_name"),
        lambda name: struct(lower(rtrim(name)).alias("key"), name.alias("name")),
    )
    deduplicated_roles = F.filter(
        "held", lambda role, index: ~role.key.eqNullSafe(get("held", index - 1).key)
    )
    return (
        grants.groupBy("uid")
        .agg(sort_array(role_structs).alias("held"))
        .withColumn("names", deduplicated_roles["name"])
        .select(
            "uid",
            when(size("names") > 0, array_join("names", "; ")).alias("all_roles"),
            array_contains("held.key", "administrator")
            .cast("int")
            .alias("is_administrator"),
            array_contains("held.key", "designer").cast("int").alias("is_designer"),
        )
    )


def effective_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's active roles, granted directly or through an active group.

    Roles are deduplicated per user by normalized name.
    """
    users = read_table(spark, source, "user_accounts")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")
    return (
        resolve_role_grants(links, groups, roles)
        .groupBy("uid", lower(rtrim("role_name")))
        .agg(F.min("role_name").alias("role_name"))
        .join(users, "uid", "left_semi")
        .select("uid", "role_name")
    )


def role_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's roles as a delimited string, with the administrator and designer flags."""
    users = read_table(spark, source, "user_accounts")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")
    return aggregate_roles_per_user(resolve_role_grants(links, groups, roles)).join(
        users, "uid", "left_semi"
    )


def group_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's active groups as a delimited string, keeping duplicate group names."""
    users = read_table(spark, source, "user_accounts")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    return aggregate_groups_per_user(get_active_memberships(links, groups)).join(
        users, "uid", "left_semi"
    )


def role_grant_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return how each user is granted each role, flagging direct grants made redundant by a group."""
    users = read_table(spark, source, "user_accounts")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")
    return (
        resolve_role_grants(links, groups, roles)
        .groupBy("uid", "rid", "role_name")
        .agg(
            bool_or(col("gid").isNull()).alias("is_direct"),
            sort_array(collect_list("gid")).alias("via_gids"),
        )
        .join(users, "uid", "left_semi")
        .withColumn("redundant_direct", col("is_direct") & (size("via_gids") > 0))
    )


def group_removal_impact(spark: SparkSession, source: Source) -> DataFrame:
    """For each active group, count the grants and administrators lost if it alone were deactivated."""
    users = read_table(spark, source, "user_accounts")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")

    # A role depends on a group if that group is its only source. Administrator rights depend on
    # it if every administrator role of the user does.
    is_admin_role = lower(rtrim("role_name")).eqNullSafe("administrator")
    user_roles = (
        resolve_role_grants(links, groups, roles)
        .groupBy("uid", "rid", is_admin_role.alias("is_admin_role"))
        .agg(when(count("*") == 1, F.max("gid")).alias("gid"))
        .join(users, "uid", "left_semi")
    )
    impact_by_group = (
        user_roles.groupBy("uid", "gid")
        .agg(count("*").alias("roles"), count_if("is_admin_role").alias("admin_roles"))
        .withColumn(
            "all_admin_roles", F.sum("admin_roles").over(Window.partitionBy("uid"))
        )
        .groupBy("gid")
        .agg(
            F.sum("roles").alias("grants_lost"),
            count("*").alias("users_affected"),
            count_if(
                (col("admin_roles") > 0)
                & (col("admin_roles") == col("all_admin_roles"))
            ).alias("administrators_lost"),
        )
    )
    member_counts = (
        links.filter(is_system_table("DWUserToGroup"))
        .select("uid", "gid")
        .distinct()
        .join(users, "uid", "left_semi")
        .groupBy("gid")
        .agg(count("*").alias("members"))
    )
    return (
        groups.filter(col("active") == 1)
        .select("gid")
        .join(member_counts, "gid", "left")
        .join(impact_by_group, "gid", "left")
        .fillna(0)
    )


# Review reports


def read_directory_tables(spark: SparkSession, source: Source) -> tuple[DataFrame, ...]:
    """Read the users, audit log, links, groups and roles tables and validate their columns."""
    users = read_table(spark, source, "user_accounts")
    audit = read_table(spark, source, "audit_log")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")
    validate_columns(users, "user_accounts")
    validate_columns(audit, "audit_log")
    validate_columns(links, "link_rows", [*TABLE_KEY, "uid", "gid", "rid"])
    validate_columns(groups, "group_defs")
    validate_columns(roles, "role_defs")
    return users, audit, links, groups, roles


def build_report_rows(
    users: DataFrame,
    lifecycle: DataFrame,
    roles: DataFrame,
    groups: DataFrame,
    offset_hours: int,
) -> DataFrame:
    """Left join users to their lifecycle, roles and groups, and select the report columns.

    The joined inputs come from `compute_user_lifecycle`, `aggregate_roles_per_user` and
    `aggregate_groups_per_user`.
    """
    offset = timedelta(hours=offset_hours)
    return (
        users.join(lifecycle, "uid", "left")
        .join(roles, "uid", "left")
        .join(groups, "uid", "left")
        .select(
            "uid",
            col("shortname").alias("user_login"),
            "user_name",
            "email",
            when(col("active") == 1, "Active")
            .otherwise("Inactive")
            .alias("user_status"),
            _account_type().alias("account_type"),
            coalesce("is_administrator", lit(0)).alias("is_administrator"),
            coalesce("is_designer", lit(0)).alias("is_designer"),
            "all_groups",
            "all_roles",
            "creation_date_utc",
            (col("creation_date_utc") + offset).alias("creation_date_cdt"),
            when(col("creation_date_utc").isNotNull(), "Audit - Created Event")
            .otherwise("No Create Event Found")
            .alias("creation_date_source"),
            "creation_matched_object_name",
            "creation_initiated_by",
            "last_login_utc",
            (col("last_login_utc") + offset).alias("last_login_cdt"),
            "last_logout_utc",
            (col("last_logout_utc") + offset).alias("last_logout_cdt"),
            col("password_change").alias("last_password_set"),
        )
    )


def write_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write `build_report_rows` output sorted by user name and account type, and read it back."""
    # The uid breaks ties, and lets the sort spread users with the same name across partitions.
    report.orderBy(lower(rtrim("user_name")), "account_type", "uid").write.parquet(
        output_dir
    )
    return report.sparkSession.read.parquet(output_dir)


def access_audit_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    offset_hours: int = REPORT_OFFSET_HOURS,
) -> DataFrame:
    """Write and return one row per user: status, account type, groups, roles and lifecycle.

    The ``_cdt`` columns use a fixed offset of ``offset_hours``, with no daylight saving adjustment.
    The output files are sorted by user name and account type.
    """
    users, audit, links, groups, roles = read_directory_tables(spark, source)
    report = build_report_rows(
        users,
        compute_user_lifecycle(
            users, aggregate_activity_by_name(audit), parse_rename_events(audit)
        ),
        aggregate_roles_per_user(resolve_role_grants(links, groups, roles)),
        aggregate_groups_per_user(get_active_memberships(links, groups)),
        offset_hours,
    )
    return write_report(report, output_dir or scratch_dir(spark, "access_audit_report"))


def dormant_accounts(
    spark: SparkSession,
    source: Source,
    review_time: str = REVIEW_TIME,
    dormant_days: int = DORMANT_DAYS,
) -> DataFrame:
    """Return active accounts with no login or creation event in the last ``dormant_days`` days.

    Each row includes the account type and the number of cabinets that the account owns.
    """
    users = read_table(spark, source, "user_accounts").filter(col("active") == 1)
    audit = read_table(spark, source, "audit_log")
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")

    lifecycle = compute_user_lifecycle(
        users, aggregate_activity_by_name(audit), parse_rename_events(audit)
    )
    privileged_roles = roles.filter(
        lower(rtrim("role_name")).isin("administrator", "designer")
    )
    privileges = aggregate_roles_per_user(
        resolve_role_grants(links, groups, privileged_roles)
    )
    cabinet_counts = (
        links.filter(is_system_table(OWNERSHIP_TABLE))
        .groupBy("uid")
        .agg(count_distinct("cabinet_id").alias("owned_cabinets"))
    )

    review_ts = lit(review_time).cast("timestamp_ntz")
    last_activity_at = greatest("last_login_utc", "creation_date_utc")
    return (
        users.join(lifecycle, "uid", "left")
        .filter(
            last_activity_at.isNull()
            | (last_activity_at < review_ts - timedelta(dormant_days))
        )
        .join(privileges, "uid", "left")
        .join(cabinet_counts, "uid", "left")
        .select(
            "uid",
            _account_type().alias("account_type"),
            "last_login_utc",
            datediff(to_date(review_ts), to_date("last_login_utc")).alias("idle_days"),
            datediff(to_date(review_ts), to_date("password_change")).alias(
                "password_age_days"
            ),
            coalesce("owned_cabinets", lit(0)).alias("owned_cabinets"),
        )
    )


def cabinets_without_admin_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Return file cabinets that no active administrator owns, with owner and live document counts."""
    users = read_table(spark, source, "user_accounts").filter(col("active") == 1)
    links = read_table(spark, source, "link_rows")
    groups = read_table(spark, source, "group_defs")
    roles = read_table(spark, source, "role_defs")
    docs = read_table(spark, source, "cabinet_docs")

    admin_roles = roles.filter(lower(rtrim("role_name")) == "administrator")
    administrators = (
        resolve_role_grants(links, groups, admin_roles)
        .select("uid", lit(1).alias("is_administrator"))
        .distinct()
    )
    active_users = users.join(administrators, "uid", "left")
    owner_counts = (
        links.filter(is_system_table(OWNERSHIP_TABLE) & col("cabinet_id").isNotNull())
        .select("cabinet_id", "uid")
        .distinct()
        .join(active_users.hint("rebalance"), "uid", "left")
        .groupBy("cabinet_id")
        .agg(
            count("uid").alias("owner_count"),
            count("active").alias("active_owners"),
            count("is_administrator").alias("admin_owners"),
        )
    )
    doc_counts = docs.groupBy("cabinet_id").agg(
        count_if(col("trashed_at").isNull()).alias("live_docs")
    )
    return (
        owner_counts.join(doc_counts, "cabinet_id", "full")
        .fillna(0)
        .filter(col("admin_owners") == 0)
        .select("cabinet_id", "owner_count", "active_owners", "live_docs")
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Review who has access.")
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "access_audit_report", parents=[common_parser]
    )
    report_parser.add_argument("--offset-hours", type=int, default=REPORT_OFFSET_HOURS)
    report_parser.set_defaults(job=access_audit_report)
    dormant_parser = subparsers.add_parser("dormant_accounts", parents=[common_parser])
    dormant_parser.add_argument("--review-time", default=REVIEW_TIME, help="in UTC")
    dormant_parser.add_argument("--dormant-days", type=int, default=DORMANT_DAYS)
    dormant_parser.set_defaults(job=dormant_accounts)
    for job in (
        rename_history,
        identity_aliases,
        account_lifecycle,
        ambiguous_audit_names,
        effective_roles,
        role_summary,
        group_summary,
        role_grant_paths,
        group_removal_impact,
        cabinets_without_admin_owner,
    ):
        subparsers.add_parser(job.__name__, parents=[common_parser]).set_defaults(
            job=job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    if job is access_audit_report:
        job(spark, output_dir=output_dir, **options)
    else:
        job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
