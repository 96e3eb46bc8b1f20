"""Change history of employee records across the initial export and subsequent deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions import pay
from wagelake.functions.dates import timestamp_literal
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.joins import lookup_join
from wagelake.operators.ordered import with_previous, with_running_total
from wagelake.operators.skew import settled
from wagelake.operators.versions import (
    ARRIVAL_ORDER,
    get_latest_records,
    get_latest_updates,
    filter_unique_keys,
    deduplicate_with_counts,
)
from wagelake.sources.tables import read_table

EMPLOYEE_KEYS = ["employeeid"]

# A change in any of these columns starts a new version of the employee record.
TRACKED_COLUMNS = ("deptid", "jobtitle", "salary", "managerid")


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a type 2 slowly changing dimension of employees, with contiguous validity periods.

    Versions are ordered by event time (``exported_at``), so late-arriving records are backdated.
    """
    updates = drop_null_keys(read_table(spark, data_dir, "employee_updates"))
    timestamped = updates.filter(F.col("exported_at").isNotNull())
    events = timestamped.select(
        *EMPLOYEE_KEYS,
        F.col("exported_at").alias("valid_from"),
        *ARRIVAL_ORDER,
        *TRACKED_COLUMNS,
    )
    deduplicated = settled(
        get_latest_records(events, [*EMPLOYEE_KEYS, "valid_from"], ARRIVAL_ORDER).drop(
            *ARRIVAL_ORDER
        )
    )

    order_by = ["valid_from"]
    lagged = with_previous(deduplicated, EMPLOYEE_KEYS, order_by, TRACKED_COLUMNS)
    changes = settled(
        lagged.filter(~F.col("previous").eqNullSafe(F.struct(*TRACKED_COLUMNS))).drop(
            "previous"
        )
    )
    versions = settled(with_running_total(changes, EMPLOYEE_KEYS, order_by, F.lit(1)))
    return with_previous(
        versions, EMPLOYEE_KEYS, order_by, order_by, "next", backwards=True
    ).select(
        *EMPLOYEE_KEYS,
        (F.col("before") + 1).cast("int").alias("version"),
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def employee_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2026-02-01 00:00:00"
) -> DataFrame:
    """Return a point-in-time snapshot of employees at ``as_of``, by event time rather than arrival time."""
    updates = drop_null_keys(read_table(spark, data_dir, "employee_updates"))
    events = updates.filter(F.col("exported_at") <= timestamp_literal(as_of))
    events = events.select(
        *EMPLOYEE_KEYS, *TRACKED_COLUMNS, "exported_at", *ARRIVAL_ORDER
    )
    latest = settled(
        get_latest_records(events, EMPLOYEE_KEYS, ["exported_at", *ARRIVAL_ORDER]).drop(
            "exported_at", "delivery"
        )
    )

    export = drop_null_keys(read_table(spark, data_dir, "raw_employees")).select(
        *EMPLOYEE_KEYS, *TRACKED_COLUMNS
    )
    unchanged = lookup_join(
        export, latest.select(*EMPLOYEE_KEYS), EMPLOYEE_KEYS, "left_anti"
    )
    return latest.unionByName(unchanged, allowMissingColumns=True)


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect salary changes in arrival order, flagging those of more than 20% as ``large``."""
    export, updates = (
        read_table(spark, data_dir, name).filter(pay.is_paid_employee())
        for name in ("raw_employees", "employee_updates")
    )
    # Export rows have a null delivery, so they sort before every update.
    baseline = export.groupBy(*EMPLOYEE_KEYS).agg(F.max("salary").alias("salary"))
    salaries = updates.select(*EMPLOYEE_KEYS, *ARRIVAL_ORDER, "salary").unionByName(
        baseline, True
    )

    old_salary = F.col("previous.salary")
    new_salary = F.col("salary")
    salary_delta = new_salary.cast("bigint") - old_salary
    return (
        with_previous(settled(salaries), EMPLOYEE_KEYS, ARRIVAL_ORDER, ["salary"])
        .filter(old_salary != new_salary)
        .select(
            "line_id",
            *EMPLOYEE_KEYS,
            "delivery",
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
            (salary_delta / old_salary * 100).alias("change_pct"),
            (F.abs(salary_delta) * 5 > old_salary).alias("large"),
        )
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's rows by change type, relative to each employee's previous row.

    A row is ``new`` if its id has not been seen before, ``stale`` if it was exported before the previous row,
    and otherwise ``changed`` or ``unchanged``. A high stale count means that loads overwrite newer data.
    """
    row_hash = F.sha2(F.to_json(F.struct(*schemas.EMPLOYEE.names)), 256).alias(
        "content"
    )
    export = drop_null_keys(read_table(spark, data_dir, "raw_employees")).select(
        *EMPLOYEE_KEYS, row_hash
    )
    # An id duplicated in the export has no unique previous row, so its first update counts as a change.
    baseline = deduplicate_with_counts(export).select(
        *EMPLOYEE_KEYS, F.when(F.col("copies") == 1, F.col("content")).alias("content")
    )
    updates = drop_null_keys(read_table(spark, data_dir, "employee_updates"))
    events = updates.select(
        *EMPLOYEE_KEYS, *ARRIVAL_ORDER, "exported_at", row_hash
    ).unionByName(baseline, True)

    previous = F.col("previous")
    change_type = (
        F.when(previous.isNull(), "new")
        .when(F.col("exported_at") < previous.exported_at, "stale")
        .when(F.col("content") == previous.content, "unchanged")
        .otherwise("changed")
    )
    lagged = with_previous(
        settled(events), EMPLOYEE_KEYS, ARRIVAL_ORDER, ["exported_at", "content"]
    )
    counts = (
        F.count_if(change_type == name).alias(f"{name}_rows")
        for name in ("new", "changed", "unchanged", "stale")
    )
    return lagged.filter(F.col("delivery").isNotNull()).groupBy("delivery").agg(*counts)


def department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers since the export by original and current department, with the mean salary change."""
    export = read_table(spark, data_dir, "raw_employees").select(
        *EMPLOYEE_KEYS, "deptid", "salary"
    )
    baseline = filter_unique_keys(export).toDF(
        *EMPLOYEE_KEYS, "from_deptid", "old_salary"
    )
    updates = read_table(spark, data_dir, "employee_updates")
    latest = get_latest_updates(
        updates.select(*EMPLOYEE_KEYS, "deptid", "salary", *ARRIVAL_ORDER)
    )

    has_positive_salaries = (F.col("old_salary") > 0) & (F.col("salary") > 0)
    return (
        baseline.join(latest.withColumnRenamed("deptid", "to_deptid"), EMPLOYEE_KEYS)
        .filter(F.col("from_deptid") != F.col("to_deptid"))
        .groupBy("from_deptid", "to_deptid")
        .agg(
            F.count("*").alias("movers"),
            F.avg(
                F.when(has_positive_salaries, F.col("salary") - F.col("old_salary"))
            ).alias("mean_pay_change"),
        )
    )
