"""DuckDB SQL reference implementations of the hierarchy and duplicate detection queries."""

from wagelake.plans.sql import EMPLOYEES_WITH_ID, PAID_EMPLOYEES, leading_date


def _match_key(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


# Recursively traverse each manager's reporting chain upwards, stopping at the root or on a cycle.
_WALKS = f"""
WITH RECURSIVE bosses AS (
    SELECT m.managerid, coalesce(m.isactive, 'False') <> 'False' AS active, min(e.managerid) AS boss_id
    FROM raw_managers m
    LEFT JOIN (SELECT * FROM raw_employees SEMI JOIN raw_managers USING (managerid)) e
        ON {_match_key("e.email")} = {_match_key("m.manageremail")}
    GROUP BY ALL
), walks AS (
    SELECT managerid AS origin, managerid AS reached, boss_id AS next, active, [managerid] AS path
    FROM bosses
    UNION ALL
    SELECT origin, b.managerid, b.boss_id, b.active, list_append(path, b.managerid)
    FROM walks w JOIN bosses b ON b.managerid = w.next WHERE NOT list_contains(path, b.managerid)
)"""

REPORTING_CHAINS = f"""{_WALKS}
SELECT managerid, boss_id, max(reached) FILTER (next IS NULL) AS root_id,
    (max(len(path) - 1) FILTER (next IS NULL))::INT AS depth,
    CASE WHEN root_id IS NOT NULL THEN 'rooted' WHEN bool_or(next = origin) THEN 'in_loop'
        ELSE 'below_loop' END AS status
FROM bosses JOIN walks ON origin = managerid GROUP BY managerid, boss_id
"""

ORG_PAYROLL_ROLLUP = f"""{_WALKS}
SELECT reached AS managerid, count(DISTINCT origin) AS managers, count(employeeid) AS headcount,
    coalesce(sum(salary), 0)::BIGINT AS payroll
FROM walks LEFT JOIN {PAID_EMPLOYEES} e ON e.managerid = origin GROUP BY reached
"""

NEAREST_ACTIVE_MANAGER = f"""{_WALKS}
SELECT managerid, arg_min(reached, len(path)) AS escalate_to, min(len(path) - 1)::INT AS levels_up,
    (SELECT count(*) FROM {EMPLOYEES_WITH_ID} e WHERE e.managerid = b.managerid) AS affected_employees
FROM bosses b LEFT JOIN walks w ON origin = managerid AND w.active
WHERE NOT b.active GROUP BY managerid
"""

DUPLICATE_PERSON_CLUSTERS = f"""
WITH RECURSIVE people AS (
    SELECT employeeid AS id, {_match_key("email")} AS address, {_match_key("firstname")} AS given,
        {_match_key("lastname")} AS family, {_match_key("city")} AS town,
        {leading_date("hiredate")} AS hired
    FROM {EMPLOYEES_WITH_ID}
), links AS (
    SELECT a.id AS one, b.id AS other FROM people a JOIN people b USING (address) WHERE a.id <> b.id
    UNION
    SELECT a.id, b.id FROM people a JOIN people b USING (given, family, town, hired) WHERE a.id <> b.id
), reach AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reach r JOIN links l ON r.other = l.one
)
SELECT one AS employeeid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY one
"""
