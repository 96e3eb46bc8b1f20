"""DuckDB reference SQL for the monitoring queries."""

from wagelake.plans.sql import GATE_CONDITION

METRIC_ALARMS = """
WITH alarms(alarm, metric, period) AS (
    VALUES ('job_failed', 'numFailedTasks', INTERVAL 1 MINUTE),
        ('quarantined_rows', 'QuarantinedRowCount', INTERVAL 5 MINUTE),
        ('reconciliation_mismatch', 'ReconciliationMismatch', INTERVAL 1 HOUR)
), placed AS (
    SELECT *, time_bucket(period, ts) AS window_start FROM metric_points JOIN alarms USING (metric)
)
SELECT alarm, dimension, window_start, window_start + period AS window_end,
    if(alarm = 'reconciliation_mismatch', max(value), sum(value))::BIGINT AS statistic
FROM placed GROUP BY alarm, dimension, window_start, period HAVING statistic > 0
"""

METRIC_ROLLUP = """
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, metric, dimension,
    sum(value)::BIGINT AS total, count(*) AS points
FROM metric_points WHERE metric IN ('numSucceededTasks', 'numFailedTasks', 'DataScannedInBytes')
GROUP BY ALL
"""

JOB_HEALTH_DAILY = """
WITH days AS (
    SELECT dimension AS job, ts::DATE AS day,
        sum(if(metric = 'numSucceededTasks', value, 0))::BIGINT AS succeeded,
        sum(if(metric = 'numFailedTasks', value, 0))::BIGINT AS failed
    FROM metric_points WHERE metric IN ('numSucceededTasks', 'numFailedTasks') GROUP BY ALL
)
SELECT *, failed / nullif(succeeded + failed, 0) AS failure_rate, succeeded = 0 AND failed = 0 AS idle,
    (day - lag(day) OVER (PARTITION BY job ORDER BY day))::INT AS days_since_previous
FROM days
"""

SCAN_COST_REPORT = """
WITH days AS (
    SELECT dimension AS workgroup, ts::DATE AS day, count(*) AS queries,
        sum(value)::BIGINT AS bytes_scanned, count(*) FILTER (value >= 104857600) AS capped_queries
    FROM metric_points WHERE metric = 'DataScannedInBytes' GROUP BY ALL
)
SELECT *, bytes_scanned::DOUBLE * 5 / 1e12 AS cost_usd,
    (sum(bytes_scanned) OVER (PARTITION BY workgroup, year(day), month(day) ORDER BY day))::DOUBLE
        * 5 / 1e12 AS month_to_date_usd
FROM days
"""

MONITORED_LOAD = f"""
WITH source AS (
    SELECT *, employeeid IS NOT NULL AND coalesce(salary > 0 AND maxsalaryrange <> 0, false) AS clean
    FROM (
        SELECT NULL::INT AS delivery, employeeid, salary, deptid, 1 AS sent FROM raw_employees
        UNION ALL SELECT delivery, employeeid, salary, deptid, 1 FROM employee_updates
        UNION ALL SELECT NULL, NULL, NULL, NULL, 0
    ) LEFT JOIN raw_departments USING (deptid)
), runs AS (
    SELECT delivery, coalesce(delivery, -(2^40)) AS turn, sum(sent) AS sent, {GATE_CONDITION} AS passed,
        CASE WHEN NOT passed THEN 'refused' WHEN bool_or(clean) THEN 'published' ELSE 'empty' END AS outcome,
        if(passed, count(employeeid) FILTER (NOT clean), 0) AS quarantined
    FROM source GROUP BY delivery
), published AS (
    SELECT min(turn) AS since FROM source s JOIN runs r ON s.delivery IS NOT DISTINCT FROM r.delivery
    WHERE passed AND clean GROUP BY employeeid
)
SELECT *, outcome <> 'published' AS job_failed, quarantined > 0 AS quarantined_rows,
    20 * (source_count - sink_count) > source_count AS reconciliation_mismatch
FROM (
    SELECT delivery, outcome, quarantined, (sum(sent) OVER (ORDER BY turn))::BIGINT AS source_count,
        (SELECT count(*) FROM published WHERE since <= turn) AS sink_count
    FROM runs
)
"""
