"""Discover, decode and inspect config files across a fleet of hosts, and plan minimal edits.

Configs are edited by hand and are often not well-formed XML, so they are searched as text,
case-insensitively. An edit changes attribute values in one tag and preserves all other characters.
This module never modifies a file; `cabinetry.plans.rollout` applies the edits.

Discovery requires one shuffle. Decoding and edit planning are row-level transformations that run in
the JVM, except for UTF-16 and UTF-32, which need a UDF because Spark cannot decode them leniently.
"""

import argparse
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    inline,
    is_valid_utf8,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    try_element_at,
    when,
    zip_with,
)

from cabinetry.sources.inputs import Source, add_source_argument, read_table

# A managed config shares a directory with this library, at any depth under an install root.
LIBRARY_NAME = "Dms.DAL.dll"
INSTALL_ROOTS = (
    r"C:\Program Files\Dms\Web",
    r"C:\Program Files\Dms\Background Process Service",
    r"C:\Program Files\Dms\Server Manager",
    r"C:\Program Files (x86)\Dms\Authentication Server",
    r"C:\Program Files (x86)\Dms\Setup Components",
    r"C:\Program Files (x86)\Dms\Power Tools",
)
BACKUP_SUFFIX = ".bak"
FILE_KEY = ["host_name", "file_path"]

# Recommended attributes of the dataSettings tag, in insertion order.
RECOMMENDED_ATTRIBUTES = {
    "AutoTempTableListSize": "200",
    "LongCommandTimeout": "1800",
    "UsePerformanceCounters": "true",
    "UseAutoParameters": "true",
    "ConnectionTimeout": "600",
    "CommandTimeout": "600",
}
PROVIDERS = ("SqlClient", "MySQLClient")

# Name prefix of the service's application pools, the account they should run as, and the identity
# type code for a named account.
POOL_PREFIX = "Dms"
SERVICE_ACCOUNT = r"CORP\svc_dms"
NAMED_ACCOUNT_IDENTITY_TYPE = 3

# The active dataSettings tag is the first one followed by dataProviders within this many characters.
LOOKAHEAD_CHARS = 20_000


class ByteOrderMark(NamedTuple):
    prefix: bytes
    bom_type: str
    encoding_name: str
    codec: str


# Longer BOMs come first because the UTF-16LE BOM is a prefix of the UTF-32LE BOM.
BYTE_ORDER_MARKS = (
    ByteOrderMark(b"\x00\x00\xfe\xff", "UTF32BE", "utf-32BE", "utf-32-be"),
    ByteOrderMark(b"\xff\xfe\x00\x00", "UTF32LE", "utf-32", "utf-32-le"),
    ByteOrderMark(b"\xef\xbb\xbf", "UTF8BOM", "utf-8", "utf-8"),
    ByteOrderMark(b"\xff\xfe", "UTF16LE", "utf-16", "utf-16-le"),
    ByteOrderMark(b"\xfe\xff", "UTF16BE", "utf-16BE", "utf-16-be"),
)

# Java regexes. The flags ignore case, let '.' match newlines and make '\s' Unicode-aware.
REGEX_FLAGS = "(?isU)"
COMMENT = "(?s)<!--.*?-->"
TAG_START_PATTERN = r"<\s*{name}(?![\p{{L}}\p{{Nd}}_])"
ATTRIBUTE_PATTERN = (
    r"""(?<assign>\s\Q{name}\E\s*=\s*)(?<quote>["'])(?<value>[^\n]*?)\k<quote>"""
)
ATTRIBUTE_VALUE_GROUP = 3


# Discovery


def filter_library_files(
    files_df: DataFrame, roots: Sequence[str], library_name: str
) -> DataFrame:
    """Filter to libraries, configs and backups under the roots, adding ``role`` and ``folder``.

    Roots match only on directory boundaries. Path comparison is case-insensitive.
    """
    path = lower("file_path")
    file_name = substring_index(path, "\\", -1)
    library = library_name.lower()
    role = (
        when(file_name == library, "library")
        .when(file_name == f"{library}.config", "config")
        .when(file_name == f"{library}.config{BACKUP_SUFFIX}", "backup")
    )
    is_under_root = lit(False)
    for root in roots:
        is_under_root |= path.startswith(root.lower().rstrip("\\") + "\\")
    folder = left(path, length(path) - length(file_name))
    return files_df.withColumns({"role": role, "folder": folder}).filter(
        col("role").isNotNull() & is_under_root
    )


def find_managed_configs(
    files_df: DataFrame,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
) -> DataFrame:
    """Return the deduplicated managed configs: FILE_KEY, file_bytes, has_backup, backup_bytes.

    Rows are grouped by host and folder. Each collected set holds the case variants of a single file
    name, and partial aggregation deduplicates repeated scans of that file before the shuffle.
    """
    role = col("role")
    file_struct = struct("file_path", "file_bytes")
    return (
        filter_library_files(files_df, roots, library_name)
        .groupBy("host_name", "folder")
        .agg(
            collect_set(when(role == "config", file_struct)).alias("configs"),
            bool_or(role == "library").alias("has_library"),
            bool_or(role == "backup").alias("has_backup"),
            F.min(when(role == "backup", file_struct))["file_bytes"].alias(
                "backup_bytes"
            ),
        )
        .filter(col("has_library"))
        .select("host_name", inline("configs"), "has_backup", "backup_bytes")
    )


def discover_config_files(
    spark: SparkSession,
    source: Source,
    roots: Sequence[str] = INSTALL_ROOTS,
    library_name: str = LIBRARY_NAME,
) -> DataFrame:
    """List the managed configs on all hosts, with their size and whether they have a backup."""
    files_df = read_table(spark, source, "host_files")
    return find_managed_configs(files_df, roots, library_name).select(
        *FILE_KEY, length("file_bytes").cast("bigint").alias("size_bytes"), "has_backup"
    )


# Decoding


def decode_documents(files_df: DataFrame) -> DataFrame:
    """Decode ``file_bytes``, adding bom_type, from_encoding, codec, decoded_text and is_valid.

    Files without a BOM are read as UTF-8. Invalid sequences are replaced with U+FFFD, so a
    malformed file cannot fail the job.
    """

    @arrow_udf("struct<text: string, is_valid: boolean>")
    def decode_utf16_or_utf32(payloads: pa.Array, codecs: pa.Array) -> pa.Array:
        decoded = []
        for payload, codec in zip(payloads.to_pylist(), codecs.to_pylist()):
            if payload is None:
                decoded.append((None, None))
            else:
                text = payload.decode(codec, errors="replace")
                decoded.append((text, text.encode(codec) == payload))
        return pa.array(
            decoded, pa.struct([("text", pa.string()), ("is_valid", pa.bool_())])
        )

    bom_matches = [
        when(
            substring("file_bytes", 1, len(bom.prefix)) == lit(bom.prefix),
            struct(*[lit(value).alias(name) for name, value in bom._asdict().items()]),
        )
        for bom in BYTE_ORDER_MARKS
    ]
    payload = substr("file_bytes", coalesce(length("mark.prefix"), lit(0)) + 1)
    is_utf8 = col("codec") == "utf-8"
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on decoded_text.
    udf_result = decode_utf16_or_utf32.asNondeterministic()(
        when(~is_utf8, payload), "codec"
    )
    return (
        files_df.withColumn("mark", coalesce(*bom_matches))
        .withColumn("codec", coalesce("mark.codec", lit("utf-8")))
        .withColumns(
            {"wide": udf_result, "utf8": when(is_utf8, payload.cast("string"))}
        )
        .withColumns(
            {
                "bom_type": col("mark.bom_type"),
                "from_encoding": col("mark.encoding_name"),
                "decoded_text": coalesce(make_valid_utf8("utf8"), "wide.text"),
                "is_valid": coalesce(is_valid_utf8("utf8"), "wide.is_valid"),
            }
        )
        .drop("mark", "wide", "utf8")
    )


def decode_config_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the BOM type, encoding and text of every '.config' file, including unmanaged ones."""
    files_df = read_table(spark, source, "host_files")
    configs_df = (
        files_df.filter(lower("file_path").endswith(".config"))
        .select(*FILE_KEY, "file_bytes")
        .distinct()
    )
    return decode_documents(configs_df).select(
        *FILE_KEY, "bom_type", "from_encoding", "decoded_text", "is_valid"
    )


# Tags and attributes


def mask_comments(documents_df: DataFrame) -> DataFrame:
    """Add ``masked_text``, replacing closed XML comments with spaces to preserve offsets."""
    between_comments = split("decoded_text", COMMENT)
    comments = regexp_extract_all("decoded_text", lit(COMMENT), 0)
    segments = zip_with(
        between_comments,
        comments,
        lambda text, comment: concat_ws("", text, repeat(lit(" "), length(comment))),
    )
    return documents_df.withColumn("masked_text", array_join(segments, ""))


def _find_uncommented_tags(tag_name: str) -> Column:
    """Return the text and exclusive end offset of each ``tag_name`` tag in ``masked_text``.

    Offsets are cumulative lengths because ``regexp_instr`` counts UTF-16 code units, not characters.
    """
    pattern = REGEX_FLAGS + TAG_START_PATTERN.format(name=tag_name) + "[^>]*>"
    segments = arrays_zip(
        split("masked_text", pattern).alias("before"),
        regexp_extract_all("masked_text", lit(pattern), 0).alias("text"),
    )

    def append_tag(acc: Column, segment: Column) -> Column:
        previous_stop = coalesce(try_element_at(acc, lit(-1)).stop, lit(0))
        stop = previous_stop + length(segment.before) + length(segment.text)
        return array_append(acc, struct(segment.text.alias("text"), stop.alias("stop")))

    empty_tags = array().cast("array<struct<text: string, stop: int>>")
    return aggregate(
        F.filter(segments, lambda x: x.text.isNotNull()), empty_tags, append_tag
    )


def _with_first_tag(documents_df: DataFrame, tags: Column) -> DataFrame:
    """Add zero-based tag_start and tag_end, and the unmasked old_tag, for the first of ``tags``."""
    tag_length = length("tag.text")
    return (
        # A generator is evaluated once; a plain expression would be inlined into downstream filters.
        documents_df.withColumn("tag", explode_outer(F.slice(tags, 1, 1)))
        .withColumns(
            {"tag_start": col("tag.stop") - tag_length, "tag_end": col("tag.stop") - 1}
        )
        .withColumn("old_tag", substr("decoded_text", col("tag_start") + 1, tag_length))
        .drop("tag")
    )


def locate_tag_by_context(
    documents_df: DataFrame,
    tag_name: str = "dataSettings",
    followed_by: str = "dataProviders",
    lookahead: int = LOOKAHEAD_CHARS,
) -> DataFrame:
    """Locate the first uncommented tag with ``followed_by`` in the next ``lookahead`` characters.

    Falls back to the first uncommented ``tag_name`` tag. Adds tag_start, tag_end, old_tag and
    by_context, which are null if no tag is found.
    """
    pattern = REGEX_FLAGS + TAG_START_PATTERN.format(name=followed_by)
    context_matches = F.filter(
        "tags",
        lambda tag: substr("masked_text", tag.stop + 1, lit(lookahead)).rlike(pattern),
    )
    candidates_df = (
        mask_comments(documents_df)
        .withColumn("tags", _find_uncommented_tags(tag_name))
        .withColumn("in_context", context_matches)
        .withColumn("by_context", when(size("tags") > 0, size("in_context") > 0))
    )
    return _with_first_tag(candidates_df, concat("in_context", "tags")).drop(
        "in_context", "tags"
    )


def locate_tag_by_attribute(
    documents_df: DataFrame, tag_name: str, attribute_name: str, value: Column
) -> DataFrame:
    """Add tag_start, tag_end and old_tag for the first uncommented tag with this attribute value."""
    pattern = lit(REGEX_FLAGS + ATTRIBUTE_PATTERN.format(name=attribute_name))

    def has_value(tag: Column) -> Column:
        values = regexp_extract_all(lower(tag.text), pattern, ATTRIBUTE_VALUE_GROUP)
        return array_contains(values, lower(value))

    return _with_first_tag(
        mask_comments(documents_df),
        F.filter(_find_uncommented_tags(tag_name), has_value),
    )


def get_attribute_value(tag: Column, name: str) -> Column:
    """Return the value of the attribute's first occurrence in a tag, or null if it is absent."""
    pattern = lit(REGEX_FLAGS + ATTRIBUTE_PATTERN.format(name=name))
    return get(regexp_extract_all(tag, pattern, ATTRIBUTE_VALUE_GROUP), 0)


def set_attribute(tag: Column, name: str, value: str, insert: bool) -> Column:
    """Set the attribute's first occurrence, preserving its quotes, whitespace and name casing.

    If ``insert`` is true, a missing attribute is added before the tag's closing ``>`` or ``/>``.
    """
    if not re.fullmatch(r"[\w.:-]+", name) or re.search(r"""["'<>\n]""", value):
        raise ValueError(f"Cannot write the attribute {name}={value!r} into a tag")
    pattern = ATTRIBUTE_PATTERN.format(name=name)
    escaped_value = value.replace("\\", r"\\").replace("$", r"\$")

    updated_tag = regexp_replace(
        tag,
        rf"{REGEX_FLAGS}\A(?<head>.*?){pattern}",
        "${head}${assign}${quote}" + escaped_value + "${quote}",
    )
    if not insert:
        return updated_tag
    return regexp_replace(
        updated_tag,
        rf"{REGEX_FLAGS}\A(?!.*?{pattern})(?<head>.*?)(?<closing>\s*/?>)\z",
        "${head}" + f' {name}="{escaped_value}"' + "${closing}",
    )


# Edits


def plan_settings_edits(
    documents_df: DataFrame, desired: Mapping[str, str] = RECOMMENDED_ATTRIBUTES
) -> DataFrame:
    """Plan setting the ``desired`` attributes on the dataSettings tag.

    Adds tag_start, old_tag, new_tag and patch_status. Values that differ only in case are
    compliant, but are rewritten if the tag needs any other change.
    """
    edited_tag = col("old_tag")
    for name, value in desired.items():
        edited_tag = set_attribute(edited_tag, name, value, insert=True)
    status = (
        when(coalesce("decoded_text", lit("")) == "", "Error")
        .when(col("old_tag").isNull(), "MissingDataSettings")
        .when(lower("edited") == lower("old_tag"), "AlreadyCompliant")
        .otherwise("Patched")
    )
    is_patched = col("patch_status") == "Patched"
    new_tag = when(is_patched, col("edited")).otherwise(col("old_tag"))
    return (
        locate_tag_by_context(documents_df)
        .withColumn("edited", edited_tag)
        .withColumn("patch_status", status)
        .withColumn("new_tag", new_tag)
        .drop("edited")
    )


def check_version_edits(
    documents_df: DataFrame, provider: Column, value: str
) -> DataFrame:
    """Add tag_start, old_tag, new_tag and patch_status for setting a provider's checkVersion.

    A tag without that attribute is reported as MissingCheckVersion and left unchanged.
    """
    current_value = lower(get_attribute_value(col("old_tag"), "checkVersion"))
    status = (
        when(coalesce("decoded_text", lit("")) == "", "Error")
        .when(col("old_tag").isNull(), "MissingSelectedDataProvider")
        .when(current_value.isNull(), "MissingCheckVersion")
        .when(current_value == value.lower(), "AlreadyCompliant")
        .otherwise("Patched")
    )
    edited_tag = set_attribute(col("old_tag"), "checkVersion", value, insert=False)
    new_tag = when(col("patch_status") == "Patched", edited_tag).otherwise(
        col("old_tag")
    )
    return (
        locate_tag_by_attribute(documents_df, "dataProvider", "name", provider)
        .withColumn("patch_status", status)
        .withColumn("new_tag", new_tag)
    )


def active_config_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each managed config's text with comments masked, and the total comment length.

    The tag search runs on this text, so it helps to debug a tag that is reported as missing.
    """
    files_df = read_table(spark, source, "host_files")
    stripped_text = regexp_replace("decoded_text", COMMENT, "")
    return mask_comments(decode_documents(find_managed_configs(files_df))).select(
        *FILE_KEY,
        "masked_text",
        (length("decoded_text") - length(stripped_text)).alias("comment_chars"),
        col("masked_text").contains("<!--").alias("has_unclosed_comment"),
    )


def locate_settings_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the offsets and text of the active dataSettings tag in every managed config."""
    files_df = read_table(spark, source, "host_files")
    return locate_tag_by_context(
        decode_documents(find_managed_configs(files_df))
    ).select(
        *FILE_KEY,
        "tag_start",
        "tag_end",
        col("old_tag").alias("tag_text"),
        "by_context",
    )


def plan_timeout_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Preview setting the recommended attributes on each config's dataSettings tag."""
    files_df = read_table(spark, source, "host_files")
    return (
        plan_settings_edits(decode_documents(find_managed_configs(files_df)))
        .filter(col("old_tag").isNotNull())
        .withColumn("changed", col("patch_status") == "Patched")
        .select(*FILE_KEY, "old_tag", "new_tag", "changed")
    )


def plan_check_version_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Preview disabling checkVersion for both database providers in every readable config."""
    files_df = read_table(spark, source, "host_files")
    per_provider_df = (
        decode_documents(find_managed_configs(files_df))
        .filter(col("decoded_text") != "")
        .withColumn("provider", explode(lit(list(PROVIDERS))))
    )
    return check_version_edits(per_provider_df, col("provider"), "false").select(
        *FILE_KEY, "provider", "tag_start", "old_tag", "new_tag", "patch_status"
    )


# Fleet reports


def compare_recommended_values(files_df: DataFrame) -> DataFrame:
    """Return one row per file and recommended attribute, with its desired and actual values."""
    attributes = [
        struct(
            lit(name).alias("attribute_name"),
            lit(desired).alias("desired"),
            get_attribute_value(col("old_tag"), name).alias("found"),
        )
        for name, desired in RECOMMENDED_ATTRIBUTES.items()
    ]
    tags_df = locate_tag_by_context(decode_documents(files_df))
    return tags_df.select("*", inline(array(*attributes)))


def config_drift_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count configs and hosts by recommended attribute and actual value, and flag compliance."""
    files_df = read_table(spark, source, "host_files")
    return (
        compare_recommended_values(find_managed_configs(files_df))
        .filter(col("old_tag").isNotNull())
        .groupBy("attribute_name", lower("found").alias("found_value"), "desired")
        .agg(
            count("*").alias("config_count"),
            count_distinct("host_name").alias("host_count"),
        )
        .withColumn("is_compliant", col("found_value").eqNullSafe(lower("desired")))
        .drop("desired")
    )


def config_backup_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recommended attributes whose values differ between a config and its backup."""
    files_df = read_table(spark, source, "host_files")

    versions_df = (
        find_managed_configs(files_df)
        .filter(col("file_bytes").isNotNull() & col("backup_bytes").isNotNull())
        .withColumnsRenamed({"file_bytes": "current", "backup_bytes": "backup"})
        .unpivot(FILE_KEY, ["current", "backup"], "version", "file_bytes")
    )
    return (
        compare_recommended_values(versions_df)
        .groupBy(*FILE_KEY, "attribute_name")
        .agg(
            F.max(when(col("version") == "backup", col("found"))).alias("backup_value"),
            F.max(when(col("version") == "current", col("found"))).alias(
                "current_value"
            ),
        )
        .filter(~lower("backup_value").eqNullSafe(lower("current_value")))
    )


# Application pools


def plan_app_pool_identity(
    spark: SparkSession,
    source: Source,
    account: str = SERVICE_ACCOUNT,
    pool_prefix: str = POOL_PREFIX,
) -> DataFrame:
    """Preview running the service's web application pools as ``account``; no pool is modified.

    Lists every pool whose name starts with ``pool_prefix`` and flags it as ``changed`` unless it
    already runs as that account. Both comparisons are case-insensitive but do not trim whitespace.
    Passwords are neither read nor set.
    """
    pools_df = read_table(spark, source, "app_pools")

    account_matches = lower("old_user_name").eqNullSafe(lower(lit(account)))
    plan_df = (
        pools_df.filter(lower("pool_name").startswith(lower(lit(pool_prefix))))
        .select(
            "host_name",
            "pool_name",
            col("identity_type").alias("old_identity_type"),
            col("user_name").alias("old_user_name"),
        )
        .distinct()
        .withColumns(
            {
                "new_identity_type": lit(NAMED_ACCOUNT_IDENTITY_TYPE),
                "new_user_name": lit(account),
                "changed": ~(
                    col("old_identity_type").eqNullSafe(NAMED_ACCOUNT_IDENTITY_TYPE)
                    & account_matches
                ),
            }
        )
    )
    # The rebalance hint lets AQE split the skewed partition of a host with many pools.
    pool_counts_df = plan_df.groupBy("host_name").agg(
        count("*").alias("host_pool_count")
    )
    return plan_df.join(pool_counts_df.hint("rebalance"), "host_name")


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(description="Inspect the fleet's config files.")
    subparsers = parser.add_subparsers(required=True)

    discover_parser = subparsers.add_parser(
        "discover_config_files", parents=[common_parser]
    )
    discover_parser.add_argument("--roots", nargs="+", default=INSTALL_ROOTS)
    discover_parser.add_argument("--library-name", default=LIBRARY_NAME)
    discover_parser.set_defaults(job=discover_config_files)
    app_pool_parser = subparsers.add_parser(
        "plan_app_pool_identity", parents=[common_parser]
    )
    app_pool_parser.add_argument(
        "--account", required=True, help=r"for example DOMAIN\name"
    )
    app_pool_parser.add_argument("--pool-prefix", default=POOL_PREFIX)
    app_pool_parser.set_defaults(job=plan_app_pool_identity)
    for job in (
        decode_config_files,
        active_config_text,
        locate_settings_tag,
        plan_timeout_edits,
        plan_check_version_edits,
        config_drift_report,
        config_backup_diff,
    ):
        subparsers.add_parser(job.__name__, parents=[common_parser]).set_defaults(
            job=job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
