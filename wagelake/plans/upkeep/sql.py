"""DuckDB reference SQL defining the expected results of the upkeep queries."""

from wagelake.plans.sql import (
    CLEAN_EMPLOYEES,
    CORRECTED_SOURCE,
    GATE_CONDITION,
    LAKE,
    PROFILES,
    is_unmasked,
    leading_date,
    ratio,
    reject_reason,
)

LIST_PARTITIONS = f"""
SELECT DISTINCT year, month, dept FROM {LAKE} ORDER BY year NULLS LAST, month NULLS LAST, dept
"""

LAKE_SCAN = f"""
SELECT employeeid, jobtitle, salary, hiredate, year, month, dept
FROM {LAKE} WHERE year = 2025 AND month BETWEEN 7 AND 9 AND dept = '7101'
"""

LAKE_REPLACE_PARTITIONS = f"""
WITH batch AS (
    SELECT employeeid, year(hired)::INT AS year, month(hired)::INT AS month, deptid::VARCHAR AS dept,
        salary::DOUBLE AS salary, 'batch' AS origin
    FROM {CLEAN_EMPLOYEES}
)
SELECT * FROM batch
UNION ALL
SELECT employeeid, year, month, dept, salary, 'kept'
FROM {LAKE} l ANTI JOIN batch b
    ON l.year IS NOT DISTINCT FROM b.year AND l.month IS NOT DISTINCT FROM b.month AND l.dept = b.dept
"""

LAKE_DEDUPLICATE = """
SELECT employeeid, written_at, salary, hiredate, deptid,
    count(*) OVER (PARTITION BY employeeid) - 1 AS copies_removed
FROM lake_employees
QUALIFY row_number() OVER (
    PARTITION BY employeeid
    ORDER BY written_at DESC, salary DESC, hiredate DESC NULLS LAST, deptid DESC
) = 1
"""

# Assumes that each partition's rows fit in a single file.
LAKE_COMPACT = f"""
SELECT year, dept, count(*) AS row_count, count(DISTINCT employeeid) AS employees,
    min(hiredate) AS first_hire, max(hiredate) AS last_hire, 1::BIGINT AS file_count
FROM {LAKE} GROUP BY year, dept
"""

MASKING_AUDIT = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS column_name, count({name}) AS checked, min(length({name}))::INT AS min_length,
    max(length({name}))::INT AS max_length, count(*) FILTER ({is_unmasked(name)}) AS clear_values,
    clear_values = 0 AS passed
FROM lake_employees""" for name in ("lastname", "email"))

LAKE_REMASK = f"""
SELECT employeeid, year, month, dept,
    if({is_unmasked("l.lastname")}, sha256(l.lastname), l.lastname) AS lastname,
    if({is_unmasked("l.email")}, sha256(l.email), l.email) AS email,
    bool_or({is_unmasked("l.lastname")} OR {is_unmasked("l.email")})
        OVER (PARTITION BY year, month, dept) AS rewritten
FROM {LAKE} l
"""

PSEUDONYMIZE_EXPORT = """
SELECT employeeid, sha256('extract-2026' || firstname) AS firstname,
    sha256('extract-2026' || lastname) AS lastname, sha256('extract-2026' || email) AS email,
    sha256('extract-2026' || manager) AS manager, jobtitle, salary
FROM raw_employees
"""

REIDENTIFICATION_RISK = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY deptid, jobtitle, city, year) AS size
    FROM (SELECT DISTINCT deptid, jobtitle, city, year, employeeid FROM {LAKE})
)
SELECT deptid, count(DISTINCT row(jobtitle, city, year)) AS group_count, min(size) AS smallest_group,
    count(DISTINCT employeeid) AS people, count(DISTINCT employeeid) FILTER (size = 1) AS singled_out,
    count(DISTINCT employeeid) FILTER (size < 5) AS at_risk
FROM members GROUP BY deptid
"""

ERASURE_RUN = f"""
SELECT employeeid, count(*) AS requests_closed,
    (SELECT count(*) FROM lake_employees l WHERE l.employeeid = r.employeeid) AS lake_rows_removed,
    (SELECT count(DISTINCT row(year, month, dept)) FROM {LAKE} l WHERE l.employeeid = r.employeeid)
        AS partitions_touched,
    (SELECT count(*) FROM profile_items WHERE pk = 'EMP#' || r.employeeid) AS items_removed
FROM erasure_requests r WHERE status = 'PENDING' GROUP BY employeeid
"""

ERASURE_BACKLOG = """
SELECT employeeid, count(*) AS pending_requests, min(requested_at) AS waiting_since,
    waiting_since + INTERVAL 30 DAY AS due_at, due_at < TIMESTAMP '2026-03-01' AS overdue
FROM erasure_requests WHERE status = 'PENDING' AND requested_at <= TIMESTAMP '2026-03-01'
GROUP BY employeeid ORDER BY waiting_since, employeeid
"""


def _count_employee_rows(table: str) -> str:
    return f"(SELECT count(*) FROM {table} t WHERE t.employeeid = r.employeeid)"


ERASURE_AUDIT = f"""
SELECT *, CASE WHEN lake_rows + store_items > 0 THEN 'in_sinks' WHEN source_rows > 0 THEN 'in_source'
    WHEN quarantine_rows > 0 THEN 'in_quarantine' ELSE 'erased' END AS status
FROM (
    SELECT employeeid, min(requested_at) AS requested_at,
        {_count_employee_rows("raw_employees")} + {_count_employee_rows("employee_updates")} AS source_rows,
        {_count_employee_rows("lake_employees")} AS lake_rows,
        (SELECT count(*) FROM profile_items WHERE pk = 'EMP#' || r.employeeid) AS store_items,
        {_count_employee_rows("quarantine_records")} AS quarantine_rows
    FROM erasure_requests r WHERE status = 'COMPLETED' GROUP BY employeeid
)
"""

QUARANTINE_RETENTION = """
SELECT run_name, quarantined_at, quarantined_at + INTERVAL 90 DAY AS expires_at, employeeid,
    lastname, salary
FROM quarantine_records WHERE expires_at > TIMESTAMP '2026-03-01'
"""

QUARANTINE_REMEDIATION = f"""
WITH people AS (
    SELECT employeeid, count(*) AS records FROM quarantine_records
    WHERE employeeid IS NOT NULL GROUP BY employeeid
), current AS (
    SELECT employeeid, count(*) AS copies, max(salary) AS salary, max(deptid) AS deptid
    FROM {CORRECTED_SOURCE} GROUP BY employeeid
), judged AS (
    SELECT *, CASE WHEN copies IS NULL THEN 'not_resent' WHEN copies > 1 THEN 'repeated_id'
        ELSE {reject_reason("'released'")} END AS outcome
    FROM people LEFT JOIN current USING (employeeid) LEFT JOIN raw_departments USING (deptid)
)
SELECT employeeid, records, outcome, if(outcome = 'released', salary::DOUBLE, NULL) AS salary,
    if(outcome = 'released', {ratio("judged.salary", "maxsalaryrange")}, NULL) AS comparatio
FROM judged
"""

QUARANTINE_TRIAGE = f"""
SELECT run_name, reason, count(*) AS records, count(DISTINCT employeeid) AS employees,
    count(DISTINCT employeeid) FILTER (quarantined_at > first_seen) AS repeat_employees
FROM (
    SELECT *, {reject_reason("'passes_now'")} AS reason,
        min(quarantined_at) OVER (PARTITION BY employeeid) AS first_seen
    FROM quarantine_records LEFT JOIN raw_departments USING (deptid)
)
GROUP BY run_name, reason
"""

ERASURE_SUPPRESSION = """
WITH source AS (
    SELECT NULL::BIGINT AS line_id, * FROM raw_employees
    UNION ALL BY NAME SELECT * FROM employee_updates
), suppressed AS (SELECT employeeid FROM erasure_requests WHERE status IN ('PENDING', 'COMPLETED')),
addresses AS (SELECT lower(trim(email, ' ')) AS address FROM source SEMI JOIN suppressed USING (employeeid)),
managers AS (
    SELECT *, EXISTS (FROM addresses WHERE address = lower(trim(manageremail, ' ')) AND address <> '') AS hidden
    FROM raw_managers
)
SELECT line_id, employeeid, email, salary, managerid, if(hidden, NULL, manager) AS manager,
    if(hidden, NULL, managername) AS managername, coalesce(hidden, false) AS manager_hidden
FROM source ANTI JOIN suppressed USING (employeeid) LEFT JOIN managers USING (managerid)
"""

_TRAITS = ("city", "year", "jobtitle", "deptid")

_RELEASE_LEVELS = ", ".join(f"""level{level} AS (
    SELECT * REPLACE (
        count(DISTINCT employeeid) OVER (PARTITION BY {", ".join([*_TRAITS[level:], "people < 5"])}) AS people,
        {level} AS hidden
    ) FROM {f"level{level - 1}" if level else "lake"} WHERE people < 5
)""" for level in range(5))

K_ANONYMOUS_EXTRACT = f"""
WITH lake AS (SELECT *, 0 AS people, 0 AS hidden FROM {LAKE}), {_RELEASE_LEVELS}
SELECT hidden, {", ".join(f"if(hidden > {i}, NULL, {name}) AS {name}" for i, name in enumerate(_TRAITS))},
    salary, people
FROM ({" UNION ALL ".join(f"FROM level{level}" for level in range(5))}) WHERE people >= 5
"""

_ASKED_FOR_ERASURE = (
    "(SELECT employeeid FROM erasure_requests WHERE status IN ('PENDING', 'COMPLETED'))"
)

REJECTED_DATA_EXPIRY = f"""
WITH refused AS (
    SELECT delivery, coalesce(max(exported_at), TIMESTAMP '2026-05-01') AS written
    FROM employee_updates GROUP BY delivery HAVING NOT {GATE_CONDITION}
), held AS (
    SELECT 'quarantine' AS store, run_name, employeeid, quarantined_at AS written FROM quarantine_records
    UNION ALL
    SELECT 'refused', delivery::VARCHAR, employeeid, written FROM employee_updates JOIN refused USING (delivery)
)
SELECT store, run_name, count(*) FILTER (NOT kept) AS rows_expired, count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (kept AND employeeid IN {_ASKED_FOR_ERASURE}) AS erasure_rows,
    max(expiry) FILTER (kept) AS empty_at
FROM (SELECT *, written + INTERVAL 90 DAY AS expiry, expiry > TIMESTAMP '2026-05-01' AS kept FROM held)
GROUP BY store, run_name
"""

DIMENSION_REFRESH = f"""
WITH published AS (
    SELECT 'lake' AS sink, employeeid, deptid, managerid, salary FROM lake_employees
    UNION ALL SELECT 'store', employeeid, deptid, managerid, salary FROM {PROFILES}
), today AS (
    SELECT p.*, d.* EXCLUDE (deptid), managername, isactive, level,
        round((salary / nullif(maxsalaryrange, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS ratio,
        if(sink = 'store', '', NULL) AS no_text, if(sink = 'store', 0::DOUBLE, NULL) AS no_number
    FROM published p
    LEFT JOIN raw_departments d ON p.deptid = d.deptid::VARCHAR
    LEFT JOIN raw_managers m ON p.managerid = m.managerid::VARCHAR
)
SELECT sink, employeeid, deptid, managerid, salary, coalesce(departmentname, no_text) AS departmentname,
    coalesce(maxsalaryrange, no_number) AS maxsalaryrange, coalesce(minsalaryrange, no_number) AS minsalaryrange,
    budget, coalesce(managername, no_text) AS managername, coalesce(isactive, no_text) AS isactive,
    coalesce(level, no_text) AS level, coalesce(ratio, no_number) AS comparatio,
    ratio > 1 OR coalesce(today.isactive, 'False') = 'False' AS requiresreview
FROM today
"""

LAKE_PARTITION_REPAIR = f"""
WITH profiles AS (
    SELECT employeeid, year({leading_date("hiredate")})::INT AS year, month({leading_date("hiredate")})::INT AS month,
        deptid AS dept, salary, sha256(nullif(lastname, '')) AS lastname, sha256(nullif(email, '')) AS email
    FROM {PROFILES} ANTI JOIN {_ASKED_FOR_ERASURE} USING (employeeid)
    WHERE employeeid IS NOT NULL AND deptid <> '' AND salary > 0
), repaired AS (
    SELECT employeeid, year, month, dept, salary, lastname, email, false AS restored FROM {LAKE}
    UNION ALL
    SELECT p.*, true FROM profiles p ANTI JOIN {LAKE} l ON p.employeeid = l.employeeid AND p.dept = l.dept
        AND p.year IS NOT DISTINCT FROM l.year AND p.month IS NOT DISTINCT FROM l.month
)
SELECT * REPLACE (
    if(rewritten AND {is_unmasked("lastname")}, sha256(lastname), lastname) AS lastname,
    if(rewritten AND {is_unmasked("email")}, sha256(email), email) AS email
)
FROM (SELECT *, bool_or(restored) OVER (PARTITION BY year, month, dept) AS rewritten FROM repaired)
"""
