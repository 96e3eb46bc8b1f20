"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from wagelake.plans.monitoring.sql import METRIC_ALARMS
from wagelake.plans.sql import FULL_NAME, PROFILES

STREAM_METRIC_ROLLUP = """
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, metric, dimension,
    sum(if(late, 0, value))::BIGINT AS total, count(*) FILTER (NOT late) AS points,
    count(*) FILTER (late) AS late_points
FROM (SELECT *, received_at > ts + INTERVAL 1 HOUR AS late FROM metric_points) GROUP BY ALL
"""

STREAM_ALARM_NOTIFICATIONS = f"""
WITH plausible AS (SELECT * FROM metric_points WHERE ts <= received_at + INTERVAL 5 MINUTE)
SELECT * FROM (WITH metric_points AS (SELECT * FROM plausible) SELECT * FROM ({METRIC_ALARMS}))
"""

STREAM_ALARM_EPISODES = f"""
WITH marked AS (
    SELECT *, window_start IS DISTINCT FROM
        lag(window_end) OVER (PARTITION BY alarm, dimension ORDER BY window_start) AS opens
    FROM ({METRIC_ALARMS})
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY alarm, dimension ORDER BY window_start) AS episode
    FROM marked
)
SELECT alarm, dimension, min(window_start) AS started_at, max(window_end) AS ended_at,
    count(*) AS breaching_windows, max(statistic) AS peak
FROM numbered GROUP BY alarm, dimension, episode
"""

STREAM_RECONCILIATION_WATCH = """
WITH runs AS (
    SELECT dimension, ts, sum(value)::BIGINT AS quarantined FROM metric_points
    WHERE metric = 'QuarantinedRowCount' GROUP BY ALL
)
SELECT r.dimension, r.ts, quarantined, min(c.ts) AS checked_at,
    CASE WHEN checked_at IS NULL THEN 'unchecked'
        WHEN first(c.value ORDER BY c.ts, c.value DESC) > 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM runs r
LEFT JOIN (FROM metric_points WHERE metric = 'ReconciliationMismatch') c
    ON c.dimension IS NOT DISTINCT FROM r.dimension AND c.ts BETWEEN r.ts AND r.ts + INTERVAL 1 HOUR
GROUP BY r.dimension, r.ts, quarantined
"""

STREAM_PROFILE_LOOKUP = f"""
SELECT request_id,
    CASE WHEN coalesce(employee_id, '') = '' THEN 400 WHEN pk IS NULL THEN 404 ELSE 200 END AS status,
    if(pk IS NULL, NULL, {FULL_NAME}) AS name, jobtitle, nullif(salary, 0) AS salary
FROM (SELECT DISTINCT * FROM lookup_requests)
LEFT JOIN {PROFILES} ON pk = 'EMP#' || nullif(employee_id, '')
"""

STREAM_LOOKUP_SESSIONS = """
WITH marked AS (
    SELECT *, coalesce(requested_at > lag(requested_at) OVER (PARTITION BY caller ORDER BY requested_at)
        + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM lookup_requests WHERE caller IS NOT NULL)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY caller ORDER BY requested_at) AS session FROM marked
)
SELECT caller, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
    count(DISTINCT nullif(employee_id, '')) AS distinct_ids, distinct_ids >= 25 AS bulk_read
FROM numbered GROUP BY caller, session
"""

STREAM_DEPARTMENT_PAYROLL = """
WITH current AS (
    SELECT * FROM employee_updates WHERE employeeid IS NOT NULL AND salary > 0
    QUALIFY row_number() OVER (PARTITION BY employeeid ORDER BY delivery DESC, line_id DESC) = 1
)
SELECT deptid, departmentname, count(*) AS headcount, sum(salary)::BIGINT AS payroll,
    max(salary) AS highest_salary
FROM current LEFT JOIN raw_departments USING (deptid) GROUP BY deptid, departmentname
"""
