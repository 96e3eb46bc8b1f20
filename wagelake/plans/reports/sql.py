"""DuckDB SQL reference queries for the reports."""

from wagelake import schemas
from wagelake.plans.sql import (
    CLEAN_EMPLOYEES,
    EMPLOYEES_WITH_ID,
    LATEST_UPDATES,
    PAID_EMPLOYEES,
    UNIQUE_EMPLOYEES,
    leading_date,
    ratio,
)

_CONTENT = f"row({', '.join(schemas.EMPLOYEE.names)})"

REVIEW_QUEUE = f"""
SELECT employeeid, firstname, sha256(lastname) AS lastname, jobtitle, departmentname,
    salary::DOUBLE AS salary, comparatio
FROM {CLEAN_EMPLOYEES} WHERE requiresreview ORDER BY comparatio DESC
"""

DEPARTMENT_SUMMARY = f"""
SELECT departmentname, {ratio("sum(salary)", "count(*)", 0)} AS avg_salary, count(*) AS headcount,
    {ratio("sum(round(comparatio * 100))", "count(*) * 100")} AS avg_comparatio
FROM {CLEAN_EMPLOYEES} GROUP BY departmentname ORDER BY avg_salary DESC
"""

TOP_EARNERS = f"""
SELECT employeeid, firstname, sha256(lastname) AS lastname, jobtitle, salary::DOUBLE AS salary,
    highesttitlesalary, {ratio("salary::BIGINT * 100", "highesttitlesalary", 1)} AS pct_of_title_max
FROM {CLEAN_EMPLOYEES} ORDER BY pct_of_title_max DESC, employeeid, salary DESC LIMIT 20
"""

HIRING_TREND = f"""
SELECT year(hired)::INT AS year, departmentname, count(*) AS hires
FROM {CLEAN_EMPLOYEES} GROUP BY ALL ORDER BY year DESC NULLS LAST, hires DESC
"""

PAY_BAND_COMPLIANCE = f"""
SELECT deptid, count(*) AS headcount, count(*) FILTER (place = 'below') AS below_band,
    count(*) FILTER (place = 'within') AS within_band, count(*) FILTER (place = 'above') AS above_band,
    sum(if(place = 'below', minsalaryrange::BIGINT - salary, 0))::BIGINT AS shortfall,
    sum(if(place = 'above', salary::BIGINT - maxsalaryrange, 0))::BIGINT AS excess_pay
FROM (
    SELECT *, CASE WHEN salary > maxsalaryrange THEN 'above' WHEN salary < minsalaryrange THEN 'below'
        ELSE 'within' END AS place
    FROM {CLEAN_EMPLOYEES}
)
GROUP BY deptid
"""

BUDGET_UTILISATION = f"""
SELECT deptid, departmentname, budget, count(employeeid) AS headcount,
    coalesce(sum(salary), 0)::BIGINT AS payroll, payroll / nullif(budget, 0) AS utilisation,
    payroll > budget AS over_budget
FROM raw_departments LEFT JOIN {PAID_EMPLOYEES} USING (deptid) GROUP BY deptid, departmentname, budget
"""

REVIEW_REASON_BREAKDOWN = f"""
SELECT deptid, count(*) AS headcount, count(*) FILTER (comparatio > 1) AS above_band,
    count(*) FILTER (isactive = 'False') AS inactive_manager,
    count(*) FILTER (isactive IS NULL) AS unknown_manager, count(*) FILTER (requiresreview) AS flagged,
    flagged / headcount AS flagged_share
FROM {CLEAN_EMPLOYEES} GROUP BY deptid
"""

BAND_CHANGE_IMPACT = f"""
SELECT * EXCLUDE (was_flagged)
FROM (
    SELECT employeeid, deptid, salary, comparatio AS old_ratio,
        {ratio("salary", "floor(maxsalaryrange::BIGINT * 103 / 100)")} AS new_ratio,
        new_ratio > 1 OR coalesce(isactive, 'False') = 'False' AS requiresreview,
        c.requiresreview AS was_flagged
    FROM {CLEAN_EMPLOYEES} c
)
WHERE requiresreview <> was_flagged
"""

MANAGER_TEAM_SUMMARY = f"""
SELECT managerid, count(employeeid) AS direct_reports, coalesce(sum(salary), 0)::BIGINT AS payroll,
    count(DISTINCT deptid) AS departments,
    first(employeeid ORDER BY salary DESC, employeeid) AS top_employeeid,
    direct_reports > 0 AND coalesce(isactive, 'False') = 'False' AS needs_reassignment
FROM raw_managers LEFT JOIN {PAID_EMPLOYEES} USING (managerid) GROUP BY managerid, isactive
"""

PAYROLL_CUBE = f"""
SELECT grouping(deptid, state, employmentstatus)::INT AS rolled_up, deptid, state, employmentstatus,
    count(*) AS headcount, coalesce(sum(salary), 0)::BIGINT AS payroll
FROM {PAID_EMPLOYEES} GROUP BY CUBE (deptid, state, employmentstatus)
"""

HEADCOUNT_GROWTH = f"""
WITH hired AS (
    SELECT deptid, date_trunc('month', {leading_date("hiredate")})::DATE AS month, count(*) AS n
    FROM {EMPLOYEES_WITH_ID} WHERE month IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT deptid, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM hired GROUP BY deptid
)
SELECT c.deptid, month_start, sum(if(month = month_start, n, 0))::BIGINT AS hires,
    sum(n)::BIGINT AS cumulative_hires,
    sum(if(month > month_start - INTERVAL 12 MONTH, n, 0))::BIGINT AS hires_last_12_months
FROM calendar c JOIN hired h ON c.deptid IS NOT DISTINCT FROM h.deptid AND month <= month_start
GROUP BY c.deptid, month_start
"""

TITLE_PAY_DISTRIBUTION = f"""
SELECT jobtitle, count(*) AS headcount, min(salary) AS min_salary, quantile_cont(salary, 0.25) AS p25,
    quantile_cont(salary, 0.5) AS median, quantile_cont(salary, 0.75) AS p75,
    max(salary) AS max_salary, avg(salary) AS mean_salary, stddev_samp(salary) AS stddev,
    count(*) FILTER (salary < highest) / count(*) AS below_ceiling_share
FROM (SELECT *, max(salary) OVER (PARTITION BY jobtitle) AS highest FROM {PAID_EMPLOYEES}) GROUP BY jobtitle
"""

SALARY_RANK_IN_TITLE = f"""
SELECT employeeid, jobtitle, salary, count(*) OVER (PARTITION BY jobtitle) AS peers,
    rank() OVER (PARTITION BY jobtitle ORDER BY salary DESC) AS salary_rank,
    (rank() OVER (PARTITION BY jobtitle ORDER BY salary) - 1) / peers AS share_paid_less,
    (max(salary) OVER (PARTITION BY jobtitle) - salary)::BIGINT AS gap_to_ceiling
FROM {PAID_EMPLOYEES}
"""

PAY_COMPRESSION = f"""
WITH dated AS (
    SELECT jobtitle, salary, {leading_date("hiredate")} >= DATE '2025-01-01' AS recent FROM {PAID_EMPLOYEES}
), compared AS (
    SELECT *, median(salary) FILTER (recent) OVER (PARTITION BY jobtitle) AS newcomers FROM dated
)
SELECT jobtitle, count(*) FILTER (recent) AS recent_hires, count(*) FILTER (NOT recent) AS incumbents,
    max(newcomers) AS recent_median, median(salary) FILTER (NOT recent) AS incumbent_median,
    recent_median / incumbent_median AS compression_ratio,
    count(*) FILTER (NOT recent AND salary < newcomers) AS overtaken
FROM compared GROUP BY jobtitle HAVING recent_hires > 0 AND incumbents > 0
"""

SALARY_OUTLIERS = f"""
WITH centred AS (
    SELECT employeeid, jobtitle, salary, median(salary) OVER (PARTITION BY jobtitle) AS title_median
    FROM {PAID_EMPLOYEES} QUALIFY count(*) OVER (PARTITION BY jobtitle) >= 10
), spread AS (
    SELECT *, median(abs(salary - title_median)) OVER (PARTITION BY jobtitle) AS title_mad FROM centred
)
SELECT *, (salary - title_median) / nullif(title_mad, 0) AS score FROM spread WHERE abs(score) > 5
"""

EMPLOYEE_HISTORY = """
WITH states AS (
    SELECT *, row(deptid, jobtitle, salary, managerid) AS tracked FROM employee_updates
    WHERE employeeid IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employeeid, exported_at ORDER BY delivery DESC, line_id DESC
    ) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY employeeid ORDER BY exported_at)
)
SELECT employeeid, (row_number() OVER w)::INT AS version, exported_at AS valid_from,
    lead(exported_at) OVER w AS valid_to, deptid, jobtitle, salary, managerid
FROM changes WINDOW w AS (PARTITION BY employeeid ORDER BY exported_at)
"""

EMPLOYEE_SNAPSHOT_AS_OF = f"""
WITH updated AS (
    SELECT employeeid, deptid, jobtitle, salary, managerid, line_id FROM employee_updates
    WHERE employeeid IS NOT NULL AND exported_at <= TIMESTAMP '2026-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY employeeid ORDER BY exported_at DESC, delivery DESC, line_id DESC
    ) = 1
)
SELECT * FROM updated
UNION ALL
SELECT employeeid, deptid, jobtitle, salary, managerid, NULL
FROM {EMPLOYEES_WITH_ID} ANTI JOIN updated USING (employeeid)
"""

SALARY_CHANGES = f"""
WITH opening AS (SELECT employeeid, max(salary) AS first_salary FROM {PAID_EMPLOYEES} GROUP BY employeeid),
steps AS (
    SELECT line_id, employeeid, delivery,
        coalesce(lag(salary) OVER (PARTITION BY employeeid ORDER BY delivery, line_id), first_salary)
            AS old_salary,
        salary AS new_salary
    FROM employee_updates LEFT JOIN opening USING (employeeid)
    WHERE employeeid IS NOT NULL AND salary > 0
)
SELECT *, (new_salary - old_salary) / old_salary * 100 AS change_pct,
    abs(new_salary::BIGINT - old_salary) * 5 > old_salary AS large
FROM steps WHERE new_salary <> old_salary
"""

DELIVERY_CHANGES = f"""
WITH opening AS (
    SELECT employeeid, if(count(*) = 1, first({_CONTENT}), NULL) AS exported
    FROM {EMPLOYEES_WITH_ID} GROUP BY employeeid
), judged AS (
    SELECT delivery,
        CASE WHEN row_number() OVER w = 1 AND o.employeeid IS NULL THEN 'new'
            WHEN exported_at < lag(exported_at) OVER w THEN 'stale'
            WHEN content IS NOT DISTINCT FROM coalesce(lag(content) OVER w, exported) THEN 'unchanged'
            ELSE 'changed' END AS kind
    FROM (SELECT *, {_CONTENT} AS content FROM employee_updates WHERE employeeid IS NOT NULL) u
    LEFT JOIN opening o ON u.employeeid = o.employeeid
    WINDOW w AS (PARTITION BY u.employeeid ORDER BY delivery, line_id)
)
SELECT delivery, count(*) FILTER (kind = 'new') AS new_rows,
    count(*) FILTER (kind = 'changed') AS changed_rows,
    count(*) FILTER (kind = 'unchanged') AS unchanged_rows,
    count(*) FILTER (kind = 'stale') AS stale_rows
FROM judged GROUP BY delivery
"""

DEPARTMENT_MOVES = f"""
SELECT e.deptid AS from_deptid, u.deptid AS to_deptid, count(*) AS movers,
    avg(u.salary::BIGINT - e.salary) FILTER (u.salary > 0 AND e.salary > 0) AS mean_pay_change
FROM {UNIQUE_EMPLOYEES} e JOIN {LATEST_UPDATES} u USING (employeeid) WHERE e.deptid <> u.deptid GROUP BY ALL
"""
