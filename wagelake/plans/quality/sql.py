"""DuckDB SQL equivalents of the data quality and reconciliation queries."""

from wagelake import schemas
from wagelake.plans.sql import (
    CLEAN_EMPLOYEES,
    GATE_CONDITION,
    EMPLOYEES_WITH_ID,
    LAKE,
    PROFILES,
    UNIQUE_EMPLOYEES,
    enriched,
    gate_passes,
    is_unmasked,
    leading_date,
)

RECONCILE_COUNTS = f"""
SELECT *, source_count - sink_count AS gap, coalesce(gap / nullif(source_count, 0), 0) AS gap_pct,
    (gap_pct > 0.05)::INT AS mismatch, mismatch * 2 AS exit_code
FROM (
    SELECT (SELECT count(*) FROM raw_employees) AS source_count,
        (SELECT count(*) FROM {PROFILES}) AS sink_count
)
"""

RECONCILIATION_VIEW = """
SELECT 'raw_employees' AS data_source, count(*) AS row_count FROM raw_employees
UNION ALL SELECT 'employees_parquet', count(*) FROM lake_employees
"""

RECONCILE_KEYS = f"""
WITH sent AS (SELECT 'EMP#' || employeeid AS pk, reason FROM {enriched(EMPLOYEES_WITH_ID)})
SELECT pk, if(bool_or(reason IS NULL), 'silent_loss', 'quarantined') AS cause,
    count(*) AS source_rows
FROM sent ANTI JOIN {PROFILES} USING (pk) GROUP BY pk
UNION ALL
SELECT DISTINCT pk, 'not_in_source', 0 FROM {PROFILES} ANTI JOIN sent USING (pk)
"""

PROFILE_FIELD_DRIFT = f"""
SELECT e.employeeid,
    concat_ws(',',
        if(coalesce(e.deptid::VARCHAR, '') <> coalesce(p.deptid, ''), 'deptid', NULL),
        if(coalesce(e.jobtitle, '') <> coalesce(p.jobtitle, ''), 'jobtitle', NULL),
        if(coalesce(e.managerid::VARCHAR, '') <> coalesce(p.managerid, ''), 'managerid', NULL),
        if(coalesce(e.salary, 0) <> coalesce(p.salary, 0), 'salary', NULL)) AS changed_fields,
    p.salary AS stored_salary, e.salary::DOUBLE AS source_salary
FROM {UNIQUE_EMPLOYEES} e JOIN {PROFILES} p ON p.pk = 'EMP#' || e.employeeid
WHERE changed_fields <> ''
"""

LAKE_PARTITION_CHECK = f"""
WITH both_sides AS (
    SELECT year, month, dept, true AS in_lake FROM {LAKE}
    UNION ALL
    SELECT year({leading_date("hiredate")})::INT, month({leading_date("hiredate")})::INT, deptid, false
    FROM {PROFILES}
)
SELECT year, month, dept, count(*) FILTER (NOT in_lake) AS profiles,
    count(*) FILTER (in_lake) AS lake_rows,
    CASE WHEN lake_rows = 0 THEN 'lost' WHEN lake_rows < profiles THEN 'short'
        WHEN lake_rows > profiles THEN 'surplus' ELSE 'ok' END AS status
FROM both_sides GROUP BY year, month, dept
"""

DQ_EVALUATE = """
WITH observations AS (
    SELECT delivery,
        unnest(['completeness_employeeid', 'type_salary', 'no_negative_salary', 'unique_employeeid'])
            AS rule,
        unnest([count(employeeid) / count(*), 0, count(*) FILTER (salary < 0),
            count(employeeid) - count(DISTINCT employeeid)]::DOUBLE[]) AS observed
    FROM employee_updates GROUP BY delivery
), judged AS (
    SELECT *, if(rule = 'completeness_employeeid', observed > 0.99, observed = 0) AS passed
    FROM observations
)
SELECT delivery, rule, observed, if(passed, 'Passed', 'Failed') AS outcome,
    bool_and(passed) OVER (PARTITION BY delivery) AS gate_passed
FROM judged
"""

DQ_STRICT_RULES = """
WITH counted AS (SELECT *, count(employeeid) OVER (PARTITION BY employeeid) AS copies FROM raw_employees)
SELECT *, if(failing_rows = 0, 'Passed', 'Failed') AS outcome
FROM (
    SELECT unnest(['is_complete_employeeid', 'salary_above_zero', 'unique_employeeid']) AS rule,
        count(*) AS total_rows,
        unnest([count(*) FILTER (employeeid IS NULL), count(*) FILTER (coalesce(salary, 0) <= 0),
            count(*) FILTER (copies > 1)]) AS failing_rows
    FROM counted
)
"""

DQ_CUSTOM_RULES = f"""
SELECT *, if(if(rule = 'mean_salary', observed > 30000, observed = 0), 'Passed', 'Failed') AS outcome
FROM (
    SELECT 'negative_salaries' AS rule, count(*)::DOUBLE AS observed FROM {EMPLOYEES_WITH_ID} WHERE salary < 0
    UNION ALL
    SELECT 'shared_emails', count(*) FROM (
        SELECT email FROM {EMPLOYEES_WITH_ID} WHERE email <> ''
        GROUP BY email HAVING count(DISTINCT employeeid) > 1
    )
    UNION ALL
    SELECT 'mean_salary', avg(salary) FROM {EMPLOYEES_WITH_ID}
)
"""

_LEDGER = f"""count(*) AS raw_rows, {GATE_CONDITION} AS gate_passed, count(*) - count(employeeid) AS dropped,
    if(gate_passed, 0, count(employeeid)) AS blocked,
    if(gate_passed, count(*) FILTER (reason = 'null_salary'), 0) AS null_salary,
    if(gate_passed, count(*) FILTER (reason = 'null_comparatio_unmatched_dept'), 0) AS unmatched_dept,
    if(gate_passed, count(*) FILTER (reason = 'negative_salary'), 0) AS zero_salary,
    if(gate_passed, count(*) FILTER (reason IS NULL), 0) AS published"""

RUN_LEDGER = f"""
SELECT 'export' AS source, NULL::INT AS delivery, {_LEDGER} FROM {enriched("raw_employees")}
UNION ALL
SELECT 'update', delivery, {_LEDGER} FROM {enriched("employee_updates")} GROUP BY delivery
"""

DUPLICATE_IDS = f"""
SELECT delivery, employeeid, count(*) AS copies,
    count(DISTINCT row({", ".join(schemas.EMPLOYEE.names)})) AS versions, versions > 1 AS conflicting,
    max(line_id) AS last_line_id
FROM employee_updates WHERE employeeid IS NOT NULL GROUP BY delivery, employeeid HAVING count(*) > 1
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS column_name, count(*) - count(v) AS null_count,
    count(*) FILTER (v = '') AS empty_count, count(DISTINCT v) AS distinct_count,
    max(length(v))::INT AS max_length, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (SELECT {name}::VARCHAR AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM raw_employees)"""
    for name in schemas.EMPLOYEE.names
)

ORPHAN_REFERENCES = f"""
WITH uses AS (
    SELECT 'department' AS reference, e.deptid AS referenced_id, employeeid,
        CASE WHEN e.deptid IS NULL THEN 'null_id' WHEN d.deptid IS NULL THEN 'unknown'
            WHEN coalesce(maxsalaryrange, 0) = 0 THEN 'no_band' END AS problem
    FROM {EMPLOYEES_WITH_ID} e LEFT JOIN raw_departments d ON e.deptid = d.deptid
    UNION ALL
    SELECT 'manager', e.managerid, employeeid,
        CASE WHEN e.managerid IS NULL THEN 'null_id' WHEN m.managerid IS NULL THEN 'unknown' END
    FROM {EMPLOYEES_WITH_ID} e LEFT JOIN raw_managers m ON e.managerid = m.managerid
)
SELECT reference, referenced_id, problem, count(*) AS employees, min(employeeid) AS first_employeeid
FROM uses WHERE problem IS NOT NULL GROUP BY ALL
"""

LABEL_DRIFT = f"""
SELECT *, CASE WHEN coalesce(label, '') = '' THEN 'missing'
    WHEN lower(trim(label, ' ')) = lower(trim(expected, ' ')) THEN 'case_or_space'
    ELSE 'different' END AS kind
FROM (
    SELECT employeeid, unnest(['department', 'manager']) AS field,
        unnest([department, manager]) AS label, unnest([departmentname, managername]) AS expected
    FROM {enriched(EMPLOYEES_WITH_ID)}
)
WHERE expected <> '' AND label IS DISTINCT FROM expected
"""

HIRE_DATE_FAULTS = rf"""
WITH undated AS (
    SELECT employeeid, hiredate, regexp_full_match(hiredate, '\d\d/\d\d/\d{{4}}') AS slashed,
        if(slashed, try_strptime(hiredate, '%d/%m/%Y')::DATE, NULL) AS day_first,
        if(slashed, try_strptime(hiredate, '%m/%d/%Y')::DATE, NULL) AS month_first
    FROM {EMPLOYEES_WITH_ID} WHERE {leading_date("hiredate")} IS NULL
)
SELECT employeeid, hiredate,
    CASE WHEN NOT regexp_matches(coalesce(hiredate, ''), '[^ \t]') THEN 'missing'
        WHEN day_first <> month_first THEN 'ambiguous' WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN month_first IS NOT NULL THEN 'month_first'
        WHEN regexp_matches(hiredate, '^\d{{4}}-\d\d-\d\d') THEN 'no_such_day'
        ELSE 'unreadable' END AS fault,
    if(fault = 'ambiguous', NULL, coalesce(day_first, month_first)) AS suggested_date
FROM undated
"""

SINK_SALARY_AUDIT = """
SELECT count(*) AS stored_items, count(*) FILTER (sk = 'PROFILE') AS profiles,
    count(*) FILTER (sk = 'PROFILE' AND salary <= 0) AS non_positive,
    count(*) FILTER (sk = 'PROFILE' AND salary IS NULL) AS missing_salary, non_positive = 0 AS passed
FROM profile_items
"""

PROFILE_SAMPLE = f"SELECT pk, sk, hiredate, salary FROM {PROFILES} ORDER BY pk LIMIT 5"

STRATIFIED_AUDIT_SAMPLE = f"""
SELECT pk, deptid,
    (row_number() OVER (PARTITION BY deptid ORDER BY sha256('audit-1:' || pk)))::INT AS draw_order,
    count(*) OVER (PARTITION BY deptid) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM {PROFILES} QUALIFY draw_order <= 25
"""

WAREHOUSE_VERIFICATION = f"""
WITH batch AS (
    SELECT employeeid, year(hired) AS year, month(hired) AS month, deptid::VARCHAR AS dept
    FROM {CLEAN_EMPLOYEES} WHERE {gate_passes(EMPLOYEES_WITH_ID)}
), lake AS (
    SELECT year, month, dept, false AS clear FROM batch
    UNION ALL
    SELECT year, month, dept, {is_unmasked("lastname")} OR {is_unmasked("email")} FROM {LAKE} l ANTI JOIN batch b
        ON l.year IS NOT DISTINCT FROM b.year AND l.month IS NOT DISTINCT FROM b.month AND l.dept = b.dept
), store AS (
    SELECT 1 AS salary FROM batch
    UNION ALL SELECT salary FROM {PROFILES} p ANTI JOIN batch b ON p.pk = 'EMP#' || b.employeeid
)
SELECT *, clear_rows = 0 AND non_positive = 0 AND 20 * (source_rows - profiles) <= source_rows AS passed
FROM (SELECT count(*) AS source_rows FROM raw_employees), (
    SELECT count(*) AS lake_rows, count(DISTINCT (year, month, dept)) AS lake_partitions,
        count(*) FILTER (clear) AS clear_rows
    FROM lake
), (SELECT count(*) AS profiles, count(*) FILTER (salary <= 0) AS non_positive FROM store)
"""

_CELLS = " UNION ALL ".join(
    f"SELECT delivery, side, '{name}' AS column_name, {name}::VARCHAR AS value FROM compared"
    for name in schemas.EMPLOYEE.names[1:]
)

DELIVERY_DRIFT = f"""
WITH sent AS (SELECT * FROM employee_updates WHERE employeeid IS NOT NULL),
compared AS (
    SELECT 'own' AS side, * FROM sent
    UNION ALL BY NAME SELECT 'export' AS side, * FROM {EMPLOYEES_WITH_ID}, (SELECT DISTINCT delivery FROM sent)
), counts AS (
    SELECT delivery, column_name, value, count_if(side = 'own') AS own, count_if(side = 'export') AS other
    FROM ({_CELLS}) GROUP BY ALL
), shares AS (
    SELECT *, sum(own) OVER whole AS own_rows, nullif(sum(other) OVER whole, 0) AS other_rows,
        if(column_name = 'salary', sum(own) OVER rising, own) AS a,
        if(column_name = 'salary', sum(other) OVER rising, other) AS b
    FROM counts
    WINDOW whole AS (PARTITION BY delivery, column_name),
        rising AS (whole ORDER BY try_cast(value AS BIGINT) NULLS FIRST)
)
SELECT delivery, column_name, sum(if(value IS NULL, own, 0)) / max(own_rows) AS null_share,
    sum(if(value IS NULL, other, 0)) / max(other_rows) AS export_null_share,
    max(abs(a * other_rows - b * own_rows) / (own_rows * other_rows)) AS distance, distance > 0.1 AS drifted
FROM shares GROUP BY delivery, column_name
"""
