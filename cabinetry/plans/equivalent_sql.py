"""DuckDB SQL equivalents of the maintenance job reports, used as reference queries in tests."""

from cabinetry.operators.equivalent_sql import WITH_MANAGED_CONFIGS, WITH_UID_ROWS

PURGE_UID_RANGE = f"""{WITH_UID_ROWS}
SELECT table_name, count(r.table_name) AS rows_before,
       count(*) FILTER (uid BETWEEN 20 AND 60) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM user_tables LEFT JOIN uid_rows r USING (database_name, schema_name, table_name)
GROUP BY table_name
"""

ORPHAN_LINKS = """
SELECT database_name, schema_name, table_name, id_column, missing_id, count(*) AS orphan_rows
FROM (
    SELECT *, 'uid' AS id_column, uid AS missing_id
    FROM link_rows ANTI JOIN user_accounts USING (uid)
    UNION ALL
    SELECT *, 'gid', gid FROM link_rows ANTI JOIN group_defs USING (gid)
    UNION ALL
    SELECT *, 'rid', rid FROM link_rows ANTI JOIN role_defs USING (rid)
)
WHERE missing_id IS NOT NULL GROUP BY ALL
"""

_WITH_OWNERSHIP = """
WITH ownership AS (
    SELECT cabinet_id, uid FROM link_rows
    WHERE database_name = 'dwsystem' AND schema_name = 'dbo' AND table_name = 'DWFCProfileToUser'
)"""

CHANGE_CABINET_OWNER = f"""{_WITH_OWNERSHIP}
SELECT cabinet_id, uid AS old_uid, 1::BIGINT AS uid FROM ownership
"""

GRANT_CABINET_OWNER = f"""{_WITH_OWNERSHIP}
SELECT cabinet_id, uid, false AS added FROM ownership
UNION ALL
SELECT cabinet_id, 1, true FROM (
    SELECT cabinet_id FROM ownership WHERE cabinet_id IS NOT NULL
    EXCEPT
    SELECT cabinet_id FROM ownership WHERE uid = 1
)
"""

HAND_OVER_CABINETS = f"""{_WITH_OWNERSHIP}, judged AS (
    SELECT cabinet_id, uid AS old_uid, coalesce(uid = 1 OR active = 1, false) AS stays
    FROM ownership LEFT JOIN user_accounts USING (uid) WHERE cabinet_id IS NOT NULL
)
SELECT cabinet_id, CASE WHEN stays THEN old_uid ELSE 1 END AS uid,
       CASE WHEN bool_or(stays) THEN 'kept' ELSE 'added' END AS outcome,
       count(*) FILTER (NOT stays) AS stale_rows
FROM judged GROUP BY 1, 2
"""

UNRETRIED_TASKS = "SELECT * FROM task_queue WHERE coalesce(trycount, 0) <= 0"

EXPIRE_TRASH_BIN = """
SELECT cabinet_id, count(*) FILTER (is_expired IS NULL) AS live_docs,
       count(*) FILTER (NOT is_expired) AS waiting_docs,
       count(*) FILTER (is_expired) AS expired_docs,
       CAST(coalesce(sum(size_bytes) FILTER (is_expired), 0) AS BIGINT) AS freed_bytes,
       CAST(coalesce(sum(size_bytes) FILTER (NOT is_expired), 0) AS BIGINT) AS waiting_bytes
FROM (
    SELECT *, trashed_at <= TIMESTAMP '2026-07-01' - INTERVAL 30 DAY AS is_expired FROM cabinet_docs
)
GROUP BY cabinet_id
"""

COMPACT_AUDIT_LOG = """
WITH judged AS (
    SELECT event_id, logged_at, EXISTS (
        SELECT 1 FROM audit_log later
        WHERE a.object_type = 2 AND a.event_type IN (3, 4) AND a.logged_at < TIMESTAMP '2026-04-01'
          AND later.object_type = 2 AND later.event_type = a.event_type
          AND lower(rtrim(later.object_name, ' ')) = lower(rtrim(a.object_name, ' '))
          AND later.logged_at > a.logged_at
    ) AS is_archived
    FROM audit_log a
)
SELECT CAST(date_trunc('month', logged_at) AS DATE) AS log_month, count(*) AS rows_in,
       count(*) - count(DISTINCT event_id) AS repeats_dropped,
       count(DISTINCT event_id) FILTER (is_archived) AS events_archived,
       count(DISTINCT event_id) FILTER (NOT is_archived) AS events_kept
FROM judged GROUP BY 1
"""

RESTORE_CONFIGS_FROM_BACKUP = f"""{WITH_MANAGED_CONFIGS}
SELECT host_name, file_path,
       CASE WHEN backup_path IS NULL THEN 'NoBackup'
            WHEN backup_bytes IS NULL THEN 'Error'
            WHEN backup_bytes = file_bytes THEN 'Unchanged'
            ELSE 'Restored' END AS restore_status,
       sha256(CASE WHEN restore_status = 'Restored' THEN backup_bytes ELSE file_bytes END)
           AS new_sha256
FROM managed
"""

LOADED_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, '{partition_columns}' AS partition_columns,
        '{sort_columns}' AS sort_columns, '{bloom_filter_columns}' AS bloom_filter_columns
    FROM {table}"""
    for table, partition_columns, sort_columns, bloom_filter_columns in [
        ("user_accounts", "", "", "uid"),
        ("role_defs", "", "", ""),
        ("group_defs", "", "", ""),
        ("link_rows", "", "database_name, schema_name, table_name", "uid"),
        ("audit_log", "object_type, event_type", "logged_at", ""),
        ("cabinet_docs", "", "stored_at", ""),
        ("db_catalog", "", "", ""),
        ("system_rows", "", "source_table, site_id", "uid"),
        ("system_settings", "", "", ""),
        ("task_queue", "", "site_id", ""),
        ("server_log", "", "site_id, log_date", ""),
        ("host_files", "", "", ""),
    ]
)
