"""DuckDB SQL equivalents of the streaming jobs' results once all input has been processed."""

from cabinetry.operators.equivalent_sql import CURRENT_USER_NAMES, WITH_SESSION_EVENTS

SITE_TASK_TOTALS = """
SELECT site_id, count(*) AS total_tasks, count(*) FILTER (trycount > 0) AS retried_tasks,
       min(created_at) FILTER (trycount > 0) AS oldest_retried_at, max(created_at) AS newest_task_at
FROM task_queue GROUP BY site_id
"""

BULK_CHANGE_ALERTS = """
WITH changes AS (
    SELECT DISTINCT event_id, event_type, lower(rtrim(user_initiated, ' ')) AS initiator_key,
           time_bucket(INTERVAL 5 MINUTE, logged_at) AS tick
    FROM audit_log
    WHERE object_type = 2 AND event_type IN (0, 1, 2)
      AND user_initiated IS NOT NULL AND logged_at IS NOT NULL
)
SELECT initiator_key, period_start, count(*) AS change_count,
       count(*) FILTER (event_type = 2) AS delete_count
FROM (SELECT *, unnest([tick, tick - INTERVAL 5 MINUTE]) AS period_start FROM changes)
GROUP BY initiator_key, period_start HAVING count(*) >= 10
"""

INACTIVE_LOGINS = f"""
WITH names AS ({CURRENT_USER_NAMES})
SELECT DISTINCT event_id, uid, object_name, logged_at
FROM audit_log JOIN names n ON n.name_key = lower(rtrim(object_name, ' '))
WHERE object_type = 2 AND event_type = 3 AND n.name_key <> ''
  AND NOT EXISTS (SELECT 1 FROM names a WHERE a.name_key = n.name_key AND a.active = 1)
"""

LAST_SEEN = f"""{WITH_SESSION_EVENTS}, names AS ({CURRENT_USER_NAMES})
SELECT uid, max(logged_at) FILTER (event_type = 3) AS last_login_utc,
       max(logged_at) FILTER (event_type = 4) AS last_logout_utc,
       count(*) FILTER (event_type = 3) AS logins,
       logins > 0 AND NOT coalesce(last_logout_utc >= last_login_utc, false) AS is_online
FROM session_events JOIN names USING (name_key) GROUP BY uid
"""

CLOSED_SESSIONS = f"""{WITH_SESSION_EVENTS}
SELECT login_event_id, logout_event_id, name_key, login_at, logout_at
FROM sessions WHERE logout_at <= login_at + INTERVAL 12 HOUR
"""
