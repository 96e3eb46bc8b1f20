"""DuckDB SQL fragments shared by the reference queries in the ``sql`` modules.

The reference queries define the expected results as simply as possible, without the optimizations
the Spark code needs to scale. They read the input tables as views of the same names.
"""


def ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL that divides two integers, rounding half away from zero in exact arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scaled = (
        f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"((sign({dividend}) * sign({divisor}) * ({scaled}))::DOUBLE / {10**scale})"


def leading_date(expr: str) -> str:
    return (
        f"try_cast(regexp_extract({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"
    )


def strip_whitespace(expr: str) -> str:
    whitespace = r"[\s\pZ\x0b\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_unmasked(expr: str) -> str:
    return f"coalesce(NOT regexp_full_match({expr}, '[0-9a-f]{{64}}'), false)"


def reject_reason(default: str = "NULL") -> str:
    return f"""CASE WHEN employeeid IS NULL THEN 'null_employeeid'
        WHEN salary IS NULL THEN 'null_salary'
        WHEN coalesce(maxsalaryrange, 0) = 0 THEN 'null_comparatio_unmatched_dept'
        WHEN salary <= 0 THEN 'negative_salary' ELSE {default} END"""


def enriched(relation: str, peers: str = "jobtitle") -> str:
    """Return a subquery that adds all lookup and derived columns, including ``hired`` and ``reason``."""
    return f"""(
    SELECT e.*, departmentname, maxsalaryrange, minsalaryrange, budget, managername, isactive, level,
        {leading_date("hiredate")} AS hired,
        max(salary) OVER (PARTITION BY {peers})::DOUBLE AS highesttitlesalary,
        {ratio("salary", "maxsalaryrange")} AS comparatio,
        comparatio > 1 OR coalesce(isactive, 'False') = 'False' AS requiresreview,
        {reject_reason()} AS reason
    FROM {relation} e LEFT JOIN raw_departments USING (deptid) LEFT JOIN raw_managers USING (managerid)
)"""


def gate_passes(relation: str) -> str:
    return f"(SELECT {GATE_CONDITION} FROM {relation})"


def accepted_by_runs(updates: str = "employee_updates") -> str:
    """Return a subquery of rows published by the export (null delivery) and each delivery. ``age`` 1 is the latest."""
    runs = f"""(
        SELECT *, count(*) OVER (PARTITION BY delivery, employeeid) > 1 OR coalesce(salary < 0, false) AS breaks
        FROM (FROM raw_employees UNION ALL BY NAME FROM {updates}) WHERE employeeid IS NOT NULL
    )"""
    valid_runs = f"(SELECT * FROM {runs} QUALIFY NOT bool_or(breaks) OVER (PARTITION BY delivery))"
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY employeeid ORDER BY delivery DESC NULLS LAST) AS age
    FROM {enriched(valid_runs, peers="delivery, jobtitle")} WHERE reason IS NULL
)"""


GATE_CONDITION = """(count(employeeid) = count(DISTINCT employeeid)
    AND count(employeeid) FILTER (salary < 0) = 0)"""

EMPLOYEES_WITH_ID = "(SELECT * FROM raw_employees WHERE employeeid IS NOT NULL)"

PAID_EMPLOYEES = (
    "(SELECT * FROM raw_employees WHERE employeeid IS NOT NULL AND salary > 0)"
)

UNIQUE_EMPLOYEES = f"(SELECT * FROM {EMPLOYEES_WITH_ID} QUALIFY count(*) OVER (PARTITION BY employeeid) = 1)"

CLEAN_EMPLOYEES = f"(SELECT * FROM {enriched(EMPLOYEES_WITH_ID)} WHERE reason IS NULL)"

LATEST_UPDATES = """(
    SELECT * FROM employee_updates WHERE employeeid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employeeid ORDER BY delivery DESC, line_id DESC) = 1
)"""

CORRECTED_SOURCE = f"""(
    SELECT * EXCLUDE (line_id, delivery, exported_at) FROM {LATEST_UPDATES}
    UNION ALL BY NAME
    SELECT * FROM {EMPLOYEES_WITH_ID} ANTI JOIN employee_updates USING (employeeid)
)"""

LAKE = """(
    SELECT *, year(hiredate)::INT AS year, month(hiredate)::INT AS month, deptid AS dept
    FROM lake_employees
)"""

PROFILES = "(SELECT * FROM profile_items WHERE sk = 'PROFILE')"

FULL_NAME = strip_whitespace("coalesce(firstname, '') || ' ' || coalesce(lastname, '')")
