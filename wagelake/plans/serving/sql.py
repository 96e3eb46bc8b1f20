"""DuckDB SQL reference queries for the lookup service."""

from wagelake.plans.sql import (
    CLEAN_EMPLOYEES,
    FULL_NAME,
    PROFILES,
    UNIQUE_EMPLOYEES,
    strip_whitespace,
)

PROFILE_PAYLOAD_EXPORT = f"""
SELECT employeeid::VARCHAR AS EmployeeID, {FULL_NAME} AS Name, coalesce(email, '') AS Email,
    coalesce(nullif(departmentname, ''), department, '') AS Department,
    coalesce(jobtitle, '') AS JobTitle, coalesce(nullif(managername, ''), manager, '') AS Manager,
    coalesce(level, '') AS ManagerLevel, coalesce(hired::VARCHAR, '') AS HireDate,
    coalesce(city, '') AS City, coalesce(state, '') AS State,
    coalesce(employmentstatus, '') AS EmploymentStatus, salary::DOUBLE AS Salary,
    nullif(comparatio, 0) AS CompaRatio, highesttitlesalary AS HighestTitleSalary,
    requiresreview AS RequiresReview
FROM {CLEAN_EMPLOYEES}
"""

PROFILE_LOOKUP = f"""
WITH profiles AS (
    SELECT * FROM ({PROFILE_PAYLOAD_EXPORT})
    WHERE EmployeeID IN (SELECT employeeid::VARCHAR FROM {UNIQUE_EMPLOYEES})
)
SELECT request_id,
    CASE WHEN coalesce(employee_id, '') = '' THEN 400 WHEN EmployeeID IS NULL THEN 404 ELSE 200 END
        AS status,
    CASE status WHEN 400 THEN 'employee_id is required'
        WHEN 404 THEN 'Employee ' || employee_id || ' not found' END AS error,
    Name AS name, Department AS department, Manager AS manager, Salary AS salary,
    CompaRatio AS comparatio, HighestTitleSalary AS highesttitlesalary, RequiresReview AS requiresreview
FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN profiles ON EmployeeID = employee_id
"""

FREQUENT_LOOKUPS = """
SELECT employee_id, count(DISTINCT request_id) AS estimated_requests,
    (sum(estimated_requests) OVER ())::BIGINT AS total_requests
FROM lookup_requests WHERE employee_id <> '' GROUP BY employee_id
QUALIFY estimated_requests > total_requests * 0.002::DOUBLE
"""

LOOKUP_MISS_CAUSES = rf"""
WITH misses AS (
    SELECT *, 'EMP#' || regexp_replace({strip_whitespace("employee_id")}, '^(?:EMP#)?0*(\d)', '\1') AS meant
    FROM (SELECT DISTINCT * FROM lookup_requests)
    ANTI JOIN {PROFILES} ON pk = 'EMP#' || nullif(employee_id, '')
), explained AS (
    SELECT *, CASE WHEN coalesce(employee_id, '') = '' THEN 'no_id'
        WHEN meant IN (SELECT pk FROM {PROFILES}) THEN 'badly_typed'
        WHEN meant IN (SELECT 'EMP#' || employeeid FROM quarantine_records) THEN 'quarantined'
        ELSE 'unknown' END AS cause
    FROM misses
)
SELECT caller, cause, count(*) AS requests, count(DISTINCT nullif(employee_id, '')) AS distinct_ids
FROM explained GROUP BY caller, cause
"""
