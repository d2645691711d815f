"""Reference implementations of the reports in DuckDB SQL.

These queries favor readability over scalability. They document the expected results, and the tests
check the Spark jobs against them. Reports that parse XML or decode files have no SQL equivalent.
"""

# Imports

HOURLY_IMPORT_SPEED = """
SELECT cabinet_id,
       CAST(stored_at - INTERVAL 4 HOUR AS DATE) AS import_date,
       CAST(hour(stored_at - INTERVAL 4 HOUR) AS INT) AS import_hour,
       count(*) AS files_imported,
       CAST((count(*) * 1000000 // 3600) * 0.000001 AS DECIMAL(17, 6)) AS files_per_second
FROM cabinet_docs
WHERE stored_at >= TIMESTAMP '2026-05-24 04:00:00'
GROUP BY 1, 2, 3
"""

IMPORT_SPEED_TREND = """
WITH busy AS (
    SELECT date_trunc('hour', stored_at - INTERVAL 4 HOUR) AS local_hour, count(*) AS files
    FROM cabinet_docs WHERE stored_at IS NOT NULL GROUP BY 1
), hours AS (
    SELECT unnest(generate_series(min(local_hour), max(local_hour), INTERVAL 1 HOUR)) AS local_hour
    FROM busy
), series AS (
    SELECT local_hour, coalesce(files, 0) AS files_imported
    FROM hours LEFT JOIN busy USING (local_hour)
)
SELECT *,
       avg(files_imported) OVER (ORDER BY local_hour ROWS 23 PRECEDING) AS mean_24h,
       lag(files_imported, 168) OVER (ORDER BY local_hour) AS week_ago_files,
       CAST(sum(files_imported) OVER (ORDER BY local_hour) AS BIGINT) AS files_so_far
FROM series
"""

IMPORT_RUNS = """
WITH gaps AS (
    SELECT *, epoch_us(stored_at) - lag(epoch_us(stored_at)) OVER in_order AS gap_us
    FROM cabinet_docs WHERE stored_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY cabinet_id ORDER BY stored_at)
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 300000000)
              OVER (PARTITION BY cabinet_id ORDER BY stored_at) AS run_no
    FROM gaps
), runs AS (
    SELECT cabinet_id, min(stored_at) AS started_at, max(stored_at) AS ended_at,
           count(*) AS files_imported, CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS total_bytes
    FROM numbered GROUP BY cabinet_id, run_no
)
SELECT *,
       files_imported / (nullif(epoch_us(ended_at) - epoch_us(started_at), 0) / 1e6)
           AS files_per_second,
       (epoch_us(started_at)
           - lag(epoch_us(ended_at)) OVER (PARTITION BY cabinet_id ORDER BY started_at)) / 1e6
           AS pause_seconds
FROM runs
"""

PEAK_IMPORT_RATE = """
WITH counted AS (
    SELECT cabinet_id, stored_at,
           count(*) OVER (PARTITION BY cabinet_id ORDER BY epoch_us(stored_at)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS files,
           count(*) OVER (PARTITION BY cabinet_id, date_trunc('hour', stored_at)) AS in_clock_hour
    FROM cabinet_docs WHERE stored_at IS NOT NULL
)
SELECT cabinet_id, first(stored_at ORDER BY files DESC, stored_at) AS peak_start,
       max(files) AS peak_files, max(in_clock_hour) AS best_clock_hour_files
FROM counted GROUP BY cabinet_id
"""

# Roles and groups

_WITH_GRANTS = """
WITH directory AS (
    SELECT * FROM link_rows WHERE database_name = 'dwsystem' AND schema_name = 'dbo'
), memberships AS (
    SELECT DISTINCT l.uid, l.gid, g.group_name
    FROM directory l JOIN group_defs g USING (gid)
    WHERE l.table_name = 'DWUserToGroup' AND g.active = 1
      AND l.uid IN (SELECT uid FROM user_accounts)
), grants AS (
    SELECT p.uid, p.gid, rid, r.role_name, lower(rtrim(r.role_name, ' ')) AS role_key
    FROM (
        SELECT uid, NULL AS gid, rid FROM directory
        WHERE table_name = 'DWUserToRole' AND uid IN (SELECT uid FROM user_accounts)
        UNION
        SELECT m.uid, gid, l.rid FROM memberships m JOIN directory l USING (gid)
        WHERE l.table_name = 'DWGroupToRole'
    ) p JOIN role_defs r USING (rid)
    WHERE r.active = 1
), role_names AS (
    SELECT uid, role_key, min(role_name) AS role_name FROM grants GROUP BY uid, role_key
)"""

EFFECTIVE_ROLES = f"""{_WITH_GRANTS}
SELECT uid, role_name FROM role_names
"""

ROLE_SUMMARY = f"""{_WITH_GRANTS}
SELECT uid, string_agg(role_name, '; ' ORDER BY role_key) AS all_roles,
       max(CASE WHEN role_key = 'administrator' THEN 1 ELSE 0 END) AS is_administrator,
       max(CASE WHEN role_key = 'designer' THEN 1 ELSE 0 END) AS is_designer
FROM role_names GROUP BY uid
"""

GROUP_SUMMARY = f"""{_WITH_GRANTS}
SELECT uid,
       string_agg(group_name, '; ' ORDER BY lower(rtrim(group_name, ' ')), group_name) AS all_groups
FROM memberships GROUP BY uid
"""

ROLE_GRANT_PATHS = f"""{_WITH_GRANTS}
SELECT uid, rid, role_name, bool_or(gid IS NULL) AS is_direct,
       coalesce(list(gid ORDER BY gid) FILTER (gid IS NOT NULL), []) AS via_gids,
       bool_or(gid IS NULL) AND count(gid) > 0 AS redundant_direct
FROM grants GROUP BY uid, rid, role_name
"""

GROUP_REMOVAL_IMPACT = f"""{_WITH_GRANTS}, lost AS (
    SELECT * FROM grants g WHERE NOT EXISTS (
        SELECT 1 FROM grants o
        WHERE o.uid = g.uid AND o.rid = g.rid AND o.gid IS DISTINCT FROM g.gid
    )
), demoted AS (
    SELECT * FROM grants g WHERE role_key = 'administrator' AND NOT EXISTS (
        SELECT 1 FROM grants o
        WHERE o.uid = g.uid AND o.role_key = 'administrator' AND o.gid IS DISTINCT FROM g.gid
    )
)
SELECT gid,
       (SELECT count(*) FROM memberships m WHERE m.gid = g.gid) AS members,
       (SELECT count(*) FROM lost l WHERE l.gid = g.gid) AS grants_lost,
       (SELECT count(DISTINCT uid) FROM lost l WHERE l.gid = g.gid) AS users_affected,
       (SELECT count(DISTINCT uid) FROM demoted d WHERE d.gid = g.gid) AS administrators_lost
FROM group_defs g WHERE active = 1
"""

CABINETS_WITHOUT_ADMIN_OWNER = f"""{_WITH_GRANTS}, owners AS (
    SELECT DISTINCT cabinet_id, uid, u.active
    FROM directory LEFT JOIN user_accounts u USING (uid)
    WHERE table_name = 'DWFCProfileToUser' AND cabinet_id IS NOT NULL
)
SELECT cabinet_id,
       (SELECT count(uid) FROM owners o WHERE o.cabinet_id = c.cabinet_id) AS owner_count,
       (SELECT count(*) FROM owners o WHERE o.cabinet_id = c.cabinet_id AND active = 1)
           AS active_owners,
       (SELECT count(*) FILTER (trashed_at IS NULL) FROM cabinet_docs d
        WHERE d.cabinet_id = c.cabinet_id)
           AS live_docs
FROM (
    SELECT cabinet_id FROM owners UNION SELECT cabinet_id FROM cabinet_docs
    EXCEPT
    SELECT cabinet_id FROM owners JOIN grants USING (uid)
    WHERE active = 1 AND role_key = 'administrator'
) c
"""

# Sessions

WITH_SESSION_EVENTS = """
WITH session_events AS (
    SELECT DISTINCT event_id, event_type, lower(rtrim(object_name, ' ')) AS name_key, logged_at
    FROM audit_log
    WHERE object_type = 2 AND event_type IN (3, 4)
      AND object_name IS NOT NULL AND logged_at IS NOT NULL
), sessions AS (
    SELECT event_id AS login_event_id, name_key, logged_at AS login_at,
           lead(CASE WHEN event_type = 4 THEN event_id END) OVER in_order AS logout_event_id,
           lead(CASE WHEN event_type = 4 THEN logged_at END) OVER in_order AS logout_at
    FROM session_events
    WINDOW in_order AS (PARTITION BY name_key ORDER BY logged_at, event_id)
    QUALIFY event_type = 3
)"""

LOGIN_SESSIONS = f"""{WITH_SESSION_EVENTS}
SELECT login_event_id, name_key, login_at, logout_at,
       (epoch_us(logout_at) - epoch_us(login_at)) // 1000 AS duration_ms
FROM sessions
"""

PEAK_CONCURRENT_SESSIONS = f"""{WITH_SESSION_EVENTS}, instants AS (
    SELECT login_at AS instant FROM sessions
    UNION
    SELECT unnest(generate_series(
        CAST(date_trunc('day', min(login_at)) AS TIMESTAMP), max(logout_at), INTERVAL 1 DAY
    )) FROM sessions
), counted AS (
    SELECT instant, count(*) AS open_sessions
    FROM instants JOIN sessions ON login_at <= instant AND instant < logout_at
    GROUP BY instant
)
SELECT CAST(instant AS DATE) AS session_date, max(open_sessions) AS peak_sessions,
       first(instant ORDER BY open_sessions DESC, instant) AS peak_at
FROM counted GROUP BY 1
"""

CHANGE_LOGIN_CONTEXT = f"""{WITH_SESSION_EVENTS}, changes AS (
    SELECT DISTINCT event_id, lower(rtrim(user_initiated, ' ')) AS initiator_key,
           logged_at AS changed_at
    FROM audit_log
    WHERE event_type IN (0, 1, 2) AND user_initiated IS NOT NULL AND logged_at IS NOT NULL
), with_login AS (
    SELECT *, (SELECT max(logged_at) FROM session_events
               WHERE event_type = 3 AND name_key = initiator_key AND logged_at <= changed_at
              ) AS last_login_at
    FROM changes
)
SELECT *, last_login_at IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM session_events
              WHERE event_type = 4 AND name_key = initiator_key
                AND logged_at >= last_login_at AND logged_at < changed_at
          ) AS in_session
FROM with_login
"""

# Directory graphs

CURRENT_USER_NAMES = """
SELECT DISTINCT uid, active, lower(rtrim(name, ' ')) AS name_key
FROM (SELECT uid, active, unnest([user_name, email, shortname]) AS name FROM user_accounts)
"""

DUPLICATE_ACCOUNT_CLUSTERS = f"""
WITH RECURSIVE names AS ({CURRENT_USER_NAMES}), reachable(uid, other) AS (
    SELECT uid, uid FROM user_accounts
    UNION
    SELECT r.uid, b.uid
    FROM reachable r JOIN names a ON a.uid = r.other JOIN names b USING (name_key)
    WHERE name_key <> ''
)
SELECT r.uid, min(other) AS cluster_uid, count(*) AS cluster_size,
       min(other) FILTER (u.active = 1) AS keep_uid
FROM reachable r JOIN user_accounts u ON u.uid = r.other
GROUP BY r.uid
"""

SIMILAR_GROUPS = """
WITH members AS (
    SELECT gid, uid, count(*) OVER (PARTITION BY gid) AS size
    FROM link_rows
    WHERE database_name = 'dwsystem' AND schema_name = 'dbo' AND table_name = 'DWUserToGroup'
      AND gid IN (SELECT gid FROM group_defs) AND uid IN (SELECT uid FROM user_accounts)
    GROUP BY gid, uid
)
SELECT a.gid AS gid_a, b.gid AS gid_b, a.size AS members_a, b.size AS members_b,
       count(*) AS shared_members, count(*) / (a.size + b.size - count(*)) AS member_similarity
FROM members a JOIN members b ON a.uid = b.uid AND a.gid < b.gid
GROUP BY 1, 2, 3, 4
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

# Key search

UID_COLUMN_INVENTORY = """
SELECT database_name, schema_name, table_name, c.column_name, c.data_type,
       coalesce(lower(c.data_type) = 'int', false)
           AND lower(database_name) IN ('dwsystem', 'dwdata', 'dwworkflowengine', 'dwnotification')
           AS is_searched
FROM (SELECT *, unnest(column_list) AS c FROM db_catalog)
WHERE lower(c.column_name) = 'uid'
"""

WITH_UID_ROWS = f"""
WITH candidates AS (
    SELECT DISTINCT database_name, schema_name, table_name
    FROM ({UID_COLUMN_INVENTORY}) WHERE is_searched
), uid_rows AS (
    SELECT database_name, schema_name, table_name, uid FROM link_rows
    UNION ALL
    SELECT 'dwsystem', 'dbo', 'DWUser', uid FROM user_accounts
    UNION ALL
    SELECT 'dwsystem', 'dbo', source_table, uid FROM system_rows WHERE source_table = 'DWSystemUser'
), user_tables AS (
    SELECT 'dwsystem' AS database_name, 'dbo' AS schema_name, true AS is_covered, unnest([
        'DWClientLicense', 'DWFCProfileToUser', 'DWFCSettingsToUser', 'DWGeneralProfileToUser',
        'DWUserSettings', 'DWUserToGroup', 'DWUserToRole', 'DWUserTokenIdentity',
        'DWSSOExcludedUser', 'DwResetPasswordToken', 'DWLicense', 'DWSystemUser', 'DWUser'
    ]) AS table_name
)"""

UID_SEARCH_CANDIDATES = f"""{WITH_UID_ROWS}
SELECT database_name, schema_name, table_name, count(*) FILTER (uid = 4) AS match_count
FROM candidates LEFT JOIN uid_rows USING (database_name, schema_name, table_name)
GROUP BY ALL
"""

FIND_UID = f"SELECT * FROM ({UID_SEARCH_CANDIDATES}) WHERE match_count > 0"

PURGE_LEFTOVERS = f"""{WITH_UID_ROWS}
SELECT uid, count(is_covered) AS covered_rows, count(*) - count(is_covered) AS leftover_rows,
       list_sort(list(DISTINCT concat_ws('.', database_name, schema_name, table_name))
                 FILTER (is_covered IS NULL)) AS leftover_tables
FROM uid_rows
JOIN candidates USING (database_name, schema_name, table_name)
LEFT JOIN user_tables USING (database_name, schema_name, table_name)
WHERE uid IS NOT NULL
GROUP BY uid HAVING leftover_rows > 0
"""

# Storage

_WITH_TABLE_SIZES = """
WITH sizes AS (
    SELECT database_name, schema_name, table_name, len(partition_list) AS entries,
           CASE WHEN lower(database_name) = 'dwdata' AND ends_with(lower(table_name), '_aud')
                THEN 'audit'
                WHEN lower(database_name) = 'dwdata' AND contains(lower(table_name), 'dwtb')
                THEN 'trash'
                WHEN lower(database_name) = 'dwsystem'
                 AND lower(table_name) IN ('dwtasks', 'dwexpiredtasks')
                THEN 'tasks'
                ELSE 'other' END AS category,
           CAST(coalesce(list_sum([p.row_count FOR p IN partition_list IF p.index_id IN (0, 1)]), 0)
                AS BIGINT) AS total_rows,
           coalesce(list_sum([p.reserved_page_count FOR p IN partition_list]), 0) AS page_count,
           coalesce(list_sum([p.reserved_page_count FOR p IN partition_list IF p.index_id > 1]), 0)
               AS index_pages
    FROM db_catalog
)"""

# Convert a page count to GB, using integer arithmetic to round half up.
_GB = "CAST(((coalesce({}, 0) * 10000 + 65536) // 131072) * 0.0001 AS DECIMAL(18, 4))"

STORAGE_SPACE_REPORT = f"""{_WITH_TABLE_SIZES}
SELECT database_name, table_name,
       CASE WHEN category = 'trash' THEN 'https://help.example/trash-bin'
            ELSE 'TRUNCATE TABLE [' || replace(schema_name, ']', ']]')
                 || '].[' || replace(table_name, ']', ']]') || ']' END AS how_to_shrink,
       total_rows, {_GB.format("page_count")} AS total_size_gb
FROM sizes WHERE category <> 'other' AND entries > 0
"""

RECLAIMABLE_SPACE_TOTALS = f"""{_WITH_TABLE_SIZES}
SELECT database_name, category, count(*) AS table_count,
       CAST(coalesce(sum(total_rows), 0) AS BIGINT) AS total_rows,
       {_GB.format("sum(page_count)")} AS total_size_gb,
       {_GB.format("sum(page_count) FILTER (category <> 'other')")} AS reclaimable_gb
FROM sizes GROUP BY ROLLUP (database_name, category)
"""

TABLE_FOOTPRINT = f"""{_WITH_TABLE_SIZES}
SELECT database_name, schema_name, table_name, total_rows,
       {_GB.format("page_count")} AS total_size_gb,
       index_pages / nullif(page_count, 0) AS index_share,
       rank() OVER (PARTITION BY database_name ORDER BY page_count DESC) AS size_rank
FROM sizes
"""

CABINET_STORAGE_GROWTH = """
WITH movements AS (
    SELECT cabinet_id, CAST(stored_at AS DATE) AS change_date, 1 AS docs,
           coalesce(size_bytes, 0) AS added, 0 AS freed
    FROM cabinet_docs WHERE stored_at IS NOT NULL
    UNION ALL
    SELECT cabinet_id, CAST(trashed_at AS DATE) + 30, -1, 0, coalesce(size_bytes, 0)
    FROM cabinet_docs WHERE stored_at IS NOT NULL AND trashed_at IS NOT NULL
)
SELECT cabinet_id, change_date,
       CAST(sum(added) AS BIGINT) AS added_bytes, CAST(sum(freed) AS BIGINT) AS freed_bytes,
       CAST(sum(sum(docs)) OVER so_far AS BIGINT) AS docs_held,
       CAST(sum(sum(added - freed)) OVER so_far AS BIGINT) AS bytes_held
FROM movements GROUP BY cabinet_id, change_date
WINDOW so_far AS (PARTITION BY cabinet_id ORDER BY change_date)
"""

# Site health

LISTENING_DIGEST = """
SELECT site_id, count(*) FILTER (is_listening) AS line_count,
       coalesce(
           string_agg(log_text, chr(13) || chr(10)
                      ORDER BY log_date NULLS FIRST, lower(rtrim(log_text, ' ')), log_text)
               FILTER (is_listening),
           'SQL Server TCP listening information was not found in the current error log.'
       ) AS digest
FROM (SELECT *, contains(lower(log_text), 'listening on') AS is_listening FROM server_log)
GROUP BY site_id
"""

TASK_BACKLOG = """
SELECT *, retried_tasks / nullif(sum(retried_tasks) OVER (PARTITION BY site_id), 0)
              AS share_of_site_retries
FROM (
    SELECT site_id, lower(rtrim(task_type, ' ')) AS type_key, count(*) AS total_tasks,
           count(*) FILTER (trycount > 0) AS retried_tasks, max(trycount) AS max_trycount,
           min(created_at) FILTER (trycount > 0) AS oldest_retried_at
    FROM task_queue GROUP BY 1, 2
)
"""

SERVER_SETUP_SECTION = """
SELECT site_id, source_table, substring(entry_name, 1, 255) AS info_and_guids, entry_value AS info,
       NULL::VARCHAR AS web_connection_name, NULL::VARCHAR AS http_root, NULL::VARCHAR AS machine,
       NULL::VARCHAR AS connection_information, NULL::VARCHAR AS query_text
FROM system_rows WHERE source_table = 'DWServerSetup'
"""

DUPLICATE_GUIDS = """
SELECT guid_kind, guid_key, list(site_id ORDER BY site_id) AS site_ids, count(*) AS site_count
FROM (
    SELECT 'organization' AS guid_kind, lower(rtrim(entry_value, ' ')) AS guid_key, site_id
    FROM system_rows WHERE source_table = 'DWOrganizationDB'
    UNION
    SELECT 'settings', lower(rtrim(guid, ' ')), site_id FROM system_settings
)
WHERE guid_key <> '' GROUP BY guid_kind, guid_key HAVING count(*) > 1
"""

# Config files

WITH_MANAGED_CONFIGS = r"""
WITH files AS (
    SELECT DISTINCT host_name, file_path, lower(file_path) AS path_key, file_bytes FROM host_files
), roots AS (
    SELECT unnest([
        'c:\program files\dms\web\',
        'c:\program files\dms\background process service\',
        'c:\program files\dms\server manager\',
        'c:\program files (x86)\dms\authentication server\',
        'c:\program files (x86)\dms\setup components\',
        'c:\program files (x86)\dms\power tools\'
    ]) AS root
), managed AS (
    SELECT c.host_name, c.file_path, c.file_bytes,
           b.file_path AS backup_path, b.file_bytes AS backup_bytes
    FROM files c
    LEFT JOIN files b ON b.host_name = c.host_name AND b.path_key = c.path_key || '.bak'
    WHERE ends_with(c.path_key, '\dms.dal.dll.config')
      AND EXISTS (SELECT 1 FROM roots WHERE starts_with(c.path_key, root))
      AND EXISTS (SELECT 1 FROM files l
                  WHERE l.host_name = c.host_name AND l.path_key || '.config' = c.path_key)
    QUALIFY row_number() OVER (PARTITION BY c.host_name, c.file_path ORDER BY b.file_path) = 1
)"""

DISCOVER_CONFIG_FILES = f"""{WITH_MANAGED_CONFIGS}
SELECT host_name, file_path, octet_length(file_bytes) AS size_bytes,
       backup_path IS NOT NULL AS has_backup
FROM managed
"""

APP_POOL_CHANGES = r"""
SELECT host_name, pool_name, identity_type AS old_identity_type, user_name AS old_user_name,
       3 AS new_identity_type, 'CORP\svc_dms' AS new_user_name,
       NOT coalesce(identity_type = 3 AND lower(user_name) = 'corp\svc_dms', false) AS changed,
       count(*) OVER (PARTITION BY host_name) AS host_pool_count
FROM (SELECT DISTINCT * FROM app_pools WHERE starts_with(lower(pool_name), 'dms'))
"""

LISTENING_PORT_CHANGES = """
WITH lines AS (
    SELECT site_id, log_date, contains(lower(log_text), 'service is listening on') AS is_service,
           [n::INT FOR n IN regexp_extract_all(lower(log_text), ' port ([0-9]+)', 1)
            IF length(n) <= 5] AS ports,
           log_date - lag(log_date) OVER (PARTITION BY site_id ORDER BY log_date) AS pause
    FROM server_log WHERE log_date IS NOT NULL AND contains(lower(log_text), 'listening on')
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
              OVER (PARTITION BY site_id ORDER BY log_date) AS start_no
    FROM lines
), starts AS (
    SELECT site_id, min(log_date) AS started_at, count(*) AS line_count,
           list_sort(list_distinct(flatten(list(ports)))) AS listening_ports,
           list_sort(list_distinct(flatten(list(if(is_service, ports, []))))) AS service_ports
    FROM numbered GROUP BY site_id, start_no
), compared AS (
    SELECT *, (
        SELECT arg_max(e.service_ports, e.started_at) FROM starts e
        WHERE e.site_id = s.site_id AND e.started_at < s.started_at AND len(e.service_ports) > 0
    ) AS previous_service_ports
    FROM starts s
)
SELECT *, coalesce(len(service_ports) > 0 AND service_ports <> previous_service_ports, false)
          AS port_changed
FROM compared
"""
