"""DuckDB SQL reference queries for the loading plans."""

from wagelake import schemas
from wagelake.plans.sql import (
    CLEAN_EMPLOYEES,
    CORRECTED_SOURCE,
    EMPLOYEES_WITH_ID,
    LATEST_UPDATES,
    accepted_by_runs,
    enriched,
    gate_passes,
    leading_date,
    ratio,
    reject_reason,
)

EMPLOYEE_BATCH_LOAD = f"""
SELECT employeeid, firstname, sha256(lastname) AS lastname, sha256(email) AS email,
    deptid::VARCHAR AS deptid, department, jobtitle, salary::DOUBLE AS salary, hired AS hiredate,
    city, state, employmentstatus, managerid::VARCHAR AS managerid, manager, departmentname,
    maxsalaryrange::DOUBLE AS maxsalaryrange, minsalaryrange::DOUBLE AS minsalaryrange, budget,
    managername, isactive, level, highesttitlesalary, comparatio, requiresreview,
    year(hired)::INT AS year, month(hired)::INT AS month, deptid::VARCHAR AS dept
FROM {CLEAN_EMPLOYEES} WHERE {gate_passes(EMPLOYEES_WITH_ID)}
"""

PROFILE_STORE_LOAD = f"""
WITH written AS (
    SELECT 'EMP#' || employeeid AS PK, 'PROFILE' AS SK, employeeid AS EmployeeID,
        coalesce(firstname, '') AS FirstName, coalesce(lastname, '') AS LastName,
        coalesce(email, '') AS Email, deptid::VARCHAR AS DeptID,
        coalesce(department, '') AS Department, coalesce(jobtitle, '') AS JobTitle,
        salary::DOUBLE AS Salary, coalesce(hired::VARCHAR, '') AS HireDate,
        coalesce(city, '') AS City, coalesce(state, '') AS State,
        coalesce(employmentstatus, '') AS EmploymentStatus,
        coalesce(managerid::VARCHAR, '') AS ManagerID, coalesce(manager, '') AS Manager,
        coalesce(departmentname, '') AS DepartmentName, maxsalaryrange::DOUBLE AS MaxSalaryRange,
        coalesce(minsalaryrange, 0)::DOUBLE AS MinSalaryRange, budget AS Budget,
        coalesce(managername, '') AS ManagerName, coalesce(isactive, '') AS IsActive,
        coalesce(level, '') AS ManagerLevel, highesttitlesalary AS HighestTitleSalary,
        comparatio AS CompaRatio, requiresreview AS RequiresReview
    FROM {CLEAN_EMPLOYEES} WHERE {gate_passes(EMPLOYEES_WITH_ID)}
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM profile_items ANTI JOIN written USING (pk, sk)
"""

QUARANTINE_LOAD = f"""
SELECT employeeid, lastname, email, deptid::VARCHAR AS deptid, departmentname,
    salary::DOUBLE AS salary, hired::VARCHAR AS hiredate, comparatio, requiresreview,
    reason AS _quarantine_reason
FROM {enriched(EMPLOYEES_WITH_ID)} WHERE reason IS NOT NULL AND {gate_passes(EMPLOYEES_WITH_ID)}
"""

PROFILE_UPSERT = f"""
WITH written AS (
    SELECT 'EMP#' || employeeid AS pk, 'PROFILE' AS sk, employeeid,
        coalesce(lastname, '') AS lastname, coalesce(deptid::VARCHAR, '') AS deptid,
        coalesce(jobtitle, '') AS jobtitle, coalesce(salary, 0)::DOUBLE AS salary,
        line_id AS last_line_id
    FROM {LATEST_UPDATES}
)
SELECT * FROM written
UNION ALL
SELECT pk, sk, employeeid, lastname, deptid, jobtitle, salary, NULL
FROM profile_items ANTI JOIN written USING (pk, sk)
"""

ENRICH_EMPLOYEES = f"""
SELECT line_id, employeeid, departmentname, managername, highesttitlesalary, comparatio,
    requiresreview, reason
FROM {enriched("employee_updates")}
"""

FULL_REPLAY = f"""
SELECT employeeid, deptid::VARCHAR AS deptid, jobtitle, salary::DOUBLE AS salary, comparatio,
    highesttitlesalary, requiresreview
FROM {enriched(CORRECTED_SOURCE)} WHERE reason IS NULL AND {gate_passes(CORRECTED_SOURCE)}
"""

INCREMENTAL_PROFILE_LOAD = f"""
SELECT employeeid, coalesce(delivery, 0) AS last_run, coalesce(jobtitle, '') AS jobtitle, salary::DOUBLE AS salary,
    comparatio, highesttitlesalary, requiresreview
FROM {accepted_by_runs()} WHERE age = 1
"""

INCREMENTAL_LAKE_MERGE = f"""
SELECT employeeid, coalesce(delivery, 0) AS last_run, year(hired)::INT AS year, month(hired)::INT AS month,
    deptid::VARCHAR AS dept, salary::DOUBLE AS salary, managername, sha256(lastname) AS lastname
FROM {accepted_by_runs()} WHERE age = 1
"""

DELIVERY_ROLLBACK = f"""
SELECT employeeid,
    CASE WHEN delivery > 2 THEN 'superseded' WHEN age = 1 THEN 'restored' ELSE 'removed' END AS action,
    delivery, salary::DOUBLE AS salary, deptid::VARCHAR AS dept, year(hired)::INT AS year, month(hired)::INT AS month
FROM (SELECT employeeid FROM {accepted_by_runs()} WHERE delivery = 2)
LEFT JOIN (FROM {accepted_by_runs("(FROM employee_updates WHERE delivery <> 2)")} WHERE age = 1) USING (employeeid)
"""

_LINES = r"""(
    SELECT *, string_split(line, ',') AS f, line_no <> 1 AND regexp_matches(line, '[^ \t]') AS is_data,
        regexp_replace(line, '^\x{FEFF}', '') AS unmarked
    FROM employee_csv_lines WHERE ends_with(file_name, '.csv')
)"""
_HEADERS = f"""(
    SELECT file_name, line AS header, unmarked, string_split(lower(unmarked), ',') AS names
    FROM {_LINES} WHERE line_no = 1
)"""
_DECLARED = str(schemas.EMPLOYEE.names)


def _parse_integer_field(position: int) -> str:
    text = f"f[{position}]"
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,18}}') THEN {text}::BIGINT END"


CSV_SCAN = f"""
SELECT file_name, line_no, {_parse_integer_field(1)} AS employeeid, nullif(f[2], '') AS firstname,
    nullif(f[3], '') AS lastname, nullif(f[4], '') AS email, {_parse_integer_field(5)} AS deptid,
    nullif(f[6], '') AS department, nullif(f[7], '') AS jobtitle, {_parse_integer_field(8)} AS salary,
    nullif(f[9], '') AS hiredate, nullif(f[10], '') AS city, nullif(f[11], '') AS state,
    nullif(f[12], '') AS employmentstatus, {_parse_integer_field(13)} AS managerid, nullif(f[14], '') AS manager,
    len(f) <> 14 OR (f[1] <> '' AND employeeid IS NULL) OR (f[5] <> '' AND deptid IS NULL)
        OR (f[8] <> '' AND salary IS NULL) OR (f[13] <> '' AND managerid IS NULL) AS malformed
FROM {_LINES} WHERE is_data
"""

CSV_LANDING_LOAD = f"""
WITH parsed AS ({CSV_SCAN}), judged AS (
    SELECT *, CASE WHEN employeeid IS NULL THEN 'dropped' WHEN NOT {gate_passes("parsed")} THEN 'blocked'
        ELSE {reject_reason("'published'")} END AS outcome
    FROM parsed LEFT JOIN raw_departments USING (deptid)
)
SELECT file_name, line_no, employeeid, deptid, salary::DOUBLE AS salary, outcome,
    CASE WHEN outcome = 'published' THEN {ratio("judged.salary", "maxsalaryrange")} END AS comparatio
FROM judged
"""

SOURCE_ROW_COUNT = f"""
SELECT file_name, count(*) FILTER (is_data) AS data_rows,
    (sum(data_rows) OVER ())::BIGINT AS total_rows
FROM {_LINES} GROUP BY file_name
"""

CSV_INFER_SCHEMA = rf"""
WITH cells AS (
    SELECT unnest(names) AS column_name, unnest(f) AS value
    FROM {_LINES} l JOIN {_HEADERS} h USING (file_name)
    WHERE line_no <> 1 AND len(f) = len(names) AND line NOT IN (h.header, h.unmarked)
), types AS (
    SELECT column_name,
        CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'int'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double' END AS found
    FROM cells WHERE value <> '' GROUP BY column_name
), named AS (
    SELECT column_name, count(DISTINCT file_name) AS headers
    FROM (SELECT file_name, unnest(names) AS column_name FROM {_HEADERS}) GROUP BY column_name
), declared AS (
    SELECT column_name,
        if(column_name IN ('employeeid', 'deptid', 'salary', 'managerid'), 'int', 'string') AS wanted
    FROM unnest({_DECLARED}) t(column_name)
)
SELECT column_name, coalesce(headers, 0) AS files,
    CASE WHEN files > 0 THEN coalesce(found, 'string') END AS inferred_type, wanted AS declared_type,
    CASE WHEN wanted IS NULL THEN 'added' WHEN files = 0 THEN 'missing'
        WHEN inferred_type <> wanted THEN 'type_changed' ELSE 'same' END AS change
FROM named FULL JOIN declared USING (column_name) LEFT JOIN types USING (column_name)
"""

CSV_HEADER_DRIFT = f"""
WITH files AS (
    SELECT file_name, coalesce(names, []) AS cols,
        count(*) FILTER (is_data AND len(f) <> coalesce(len(names), 0)) AS ragged_lines
    FROM {_LINES} LEFT JOIN {_HEADERS} USING (file_name) GROUP BY file_name, names
), compared AS (
    SELECT *, list_sort([n FOR n IN {_DECLARED} IF NOT list_contains(cols, n)]) AS missing,
        list_sort(list_distinct([n FOR n IN cols IF NOT list_contains({_DECLARED}, n)])) AS extra
    FROM files
)
SELECT file_name,
    CASE WHEN cols = {_DECLARED} THEN 'ok' WHEN len(missing) + len(extra) > 0 THEN 'changed'
        ELSE 'reordered' END AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns, ragged_lines
FROM compared
"""

DQ_COLUMN_TYPES = rf"""
WITH cells AS (
    SELECT file_name, line_no, unnest([f[1], f[5], f[8], f[9], f[13]]) AS value,
        unnest(['employeeid', 'deptid', 'salary', 'hiredate', 'managerid']) AS column_name
    FROM {_LINES}
), judged AS (
    SELECT *, line_no <> 1 AND regexp_matches(value, '[^ \t]') AS counts,
        CASE column_name WHEN 'hiredate' THEN {leading_date("value")} IS NOT NULL
            WHEN 'salary' THEN regexp_full_match(value, '-?[0-9]{{1,18}}(\.[0-9]+)?')
            ELSE regexp_full_match(value, '-?[0-9]{{1,18}}') END AS fits
    FROM cells
)
SELECT file_name, column_name, count(*) FILTER (counts) AS checked,
    count(*) FILTER (counts AND NOT fits) AS bad, if(bad = 0, 'Passed', 'Failed') AS outcome
FROM judged GROUP BY file_name, column_name
"""

_NUMBERS = ("employeeid", "deptid", "salary", "managerid")
_BY_NAME = ", ".join(
    f"nullif(f[list_position(names, '{name}')], '') AS {name}"
    for name in schemas.EMPLOYEE.names
)
_IF_CONFORMED = ", ".join(
    f"if(outcome = 'conformed', {f'try_cast({name} AS BIGINT)' if name in _NUMBERS else name}, NULL) AS {name}"
    for name in schemas.EMPLOYEE.names
)

CSV_CONFORM = rf"""
WITH bound AS (
    SELECT file_name, line_no, line, header, f, names, {_BY_NAME}
    FROM {_LINES} LEFT JOIN {_HEADERS} USING (file_name) WHERE is_data
), judged AS (
    SELECT *, CASE WHEN NOT coalesce(list_contains(names, 'employeeid'), false) THEN 'no_id_column'
        WHEN line = header THEN 'repeated_header' WHEN len(f) <> len(names) THEN 'ragged'
        WHEN len([n FOR n IN [{", ".join(_NUMBERS)}] IF NOT regexp_full_match(n, '-?[0-9]{{1,18}}(\.0+)?')]) > 0
            THEN 'bad_number' ELSE 'conformed' END AS outcome
    FROM bound
)
SELECT file_name, line_no, outcome, {_IF_CONFORMED} FROM judged
"""
