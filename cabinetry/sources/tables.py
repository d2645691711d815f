"""Schemas, code values and schema validation for the exported tables that the jobs read.

See `inputs` for the supported locations. All timestamps are ``timestamp_ntz`` in UTC, so results
do not depend on the session time zone.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SCHEMAS = {
    "user_accounts": (
        "uid bigint, shortname string, user_name string, email string, active int, "
        "password_change timestamp_ntz"
    ),
    "role_defs": "rid bigint, role_name string, active int",
    "group_defs": "gid bigint, group_name string, active int",
    "link_rows": (
        "database_name string, schema_name string, table_name string, uid bigint, gid bigint, "
        "rid bigint, cabinet_id bigint, detail string"
    ),
    "audit_log": (
        "event_id bigint, object_type int, event_type int, object_name string, "
        "user_initiated string, logged_at timestamp_ntz, event_data string"
    ),
    "cabinet_docs": (
        "doc_id bigint, cabinet_id bigint, stored_at timestamp_ntz, size_bytes bigint, "
        "trashed_at timestamp_ntz"
    ),
    "db_catalog": (
        "database_name string, schema_name string, table_name string, "
        "column_list array<struct<column_name: string, data_type: string>>, "
        "partition_list array<struct<"
        "index_id: int, row_count: bigint, reserved_page_count: bigint>>"
    ),
    "system_rows": (
        "site_id bigint, source_table string, entry_name string, entry_value string, uid bigint"
    ),
    "system_settings": "guid string, site_id bigint, setting_type string, settings string",
    "task_queue": (
        "task_id bigint, site_id bigint, task_type string, trycount int, "
        "created_at timestamp_ntz, payload_bytes bigint"
    ),
    "server_log": "site_id bigint, log_date timestamp_ntz, process_info string, log_text string",
    "host_files": "host_name string, file_path string, file_bytes binary",
    "app_pools": "host_name string, pool_name string, identity_type int, user_name string",
}
# Tables present in every export; the application pool scan is optional.
STANDARD_TABLES = tuple(name for name in SCHEMAS if name != "app_pools")

# The audit_log.object_type code for users, and the audit_log.event_type codes.
USER_OBJECT_TYPE = 2
CREATE = 0
MODIFY = 1
DELETE = 2
LOGIN = 3
LOGOUT = 4

# Composite key that identifies a source table in db_catalog and link_rows.
TABLE_KEY = ["database_name", "schema_name", "table_name"]

# Location of the source system's user directory, and the file cabinet ownership table.
SYSTEM_DATABASE, SYSTEM_SCHEMA = "dwsystem", "dbo"
OWNERSHIP_TABLE = "DWFCProfileToUser"


def is_system_table(*table_names: str) -> Column:
    """Match rows from the given user directory tables in a union of source tables.

    The table name alone is ambiguous because archive schemas contain tables with the same names.
    """
    return (
        (col("database_name") == SYSTEM_DATABASE)
        & (col("schema_name") == SYSTEM_SCHEMA)
        & col("table_name").isin(*table_names)
    )


def validate_columns(
    df: DataFrame, table_name: str, required_columns: Collection[str] | None = None
) -> None:
    """Raise a ValueError listing every required column that is missing or has the wrong type.

    By default, all columns in the table's schema are required. Extra columns are allowed.
    """
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        expected_type = field.dataType.simpleString()
        if required_columns is not None and field.name not in required_columns:
            continue
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError(f"Table {table_name} cannot be used: {'; '.join(errors)}")
