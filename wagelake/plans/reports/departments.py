"""Pay and headcount reports by department and by manager."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date
from wagelake.operators.columns import drop_null_keys, create_literal_df
from wagelake.operators.enrich import with_manager
from wagelake.plans.reports.headline import read_clean_export
from wagelake.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def read_paid_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export rows with a non-null id and a positive salary, regardless of department."""
    return read_table(spark, data_dir, "raw_employees").filter(pay.is_paid_employee())


def pay_band_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees below, within and above each department's pay band, with total shortfall and excess."""
    salary = F.col("salary").cast("bigint")
    is_above_band = salary > F.col("maxsalaryrange")
    is_below_band = ~is_above_band & (salary < F.col("minsalaryrange"))

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    return (
        read_clean_export(spark, data_dir)
        .groupBy("deptid")
        .agg(
            F.count("*").alias("headcount"),
            F.count_if(is_below_band).alias("below_band"),
            (
                F.count("*") - F.count_if(is_below_band) - F.count_if(is_above_band)
            ).alias("within_band"),
            F.count_if(is_above_band).alias("above_band"),
            sum_if(is_below_band, F.col("minsalaryrange") - salary).alias("shortfall"),
            sum_if(is_above_band, salary - F.col("maxsalaryrange")).alias("excess_pay"),
        )
    )


def budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's payroll with its budget, including departments with no employees."""
    department_totals = (
        read_paid_employees(spark, data_dir)
        .groupBy("deptid")
        .agg(F.count("*").alias("headcount"), F.sum("salary").alias("payroll"))
    )
    budgets = read_table(spark, data_dir, "raw_departments").select(
        "deptid", "departmentname", "budget"
    )
    return (
        budgets.join(department_totals, "deptid", "left")
        .fillna(0, ["headcount", "payroll"])
        .withColumn("utilisation", F.try_divide("payroll", "budget"))
        .withColumn("over_budget", F.col("payroll") > F.col("budget"))
    )


def review_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged employees by department and review reason. An employee can have several reasons."""
    employees = with_manager(
        read_clean_export(spark, data_dir), read_table(spark, data_dir, "raw_managers")
    )
    flagged_count = F.count_if(pay.requires_review())
    return employees.groupBy("deptid").agg(
        F.count("*").alias("headcount"),
        F.count_if(F.col("comparatio") > 1).alias("above_band"),
        F.count_if(pay.is_manager_inactive()).alias("inactive_manager"),
        F.count_if(pay.is_manager_unknown()).alias("unknown_manager"),
        flagged_count.alias("flagged"),
        (flagged_count / F.count("*")).alias("flagged_share"),
    )


def band_change_impact(
    spark: SparkSession, data_dir: str, percent: int = 3
) -> DataFrame:
    """Return employees whose review flag would change if every band maximum rose by ``percent``, rounded down.

    Only employees whose compa-ratio crosses 1 can be affected, so filtering first keeps the manager join small.
    """
    new_band_max = F.floor(
        F.col("maxsalaryrange").cast("bigint") * (100 + percent) / 100
    )
    ratios = read_clean_export(spark, data_dir).withColumns(
        {"old_ratio": F.col("comparatio"), "new_ratio": pay.compa_ratio(new_band_max)}
    )
    candidates = ratios.filter((F.col("old_ratio") > 1) != (F.col("new_ratio") > 1))
    employees = with_manager(candidates, read_table(spark, data_dir, "raw_managers"))
    return employees.filter(~pay.lacks_active_manager()).select(
        "employeeid",
        "deptid",
        "salary",
        "old_ratio",
        "new_ratio",
        pay.requires_review("new_ratio").alias("requiresreview"),
    )


def manager_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each manager's span of control, payroll and top earner, and flag teams to reassign."""
    teams = (
        read_paid_employees(spark, data_dir)
        .groupBy("managerid")
        .agg(
            F.count("*").alias("direct_reports"),
            F.sum("salary").alias("payroll"),
            F.count_distinct("deptid").alias("departments"),
            F.min(F.struct(-F.col("salary"), "employeeid"))["employeeid"].alias(
                "top_employeeid"
            ),
        )
    )
    managers = read_table(spark, data_dir, "raw_managers").select(
        "managerid", "isactive"
    )
    return (
        managers.join(teams, "managerid", "left")
        .fillna(0, ["direct_reports", "payroll", "departments"])
        .withColumn(
            "needs_reassignment",
            (F.col("direct_reports") > 0) & pay.lacks_active_manager(),
        )
        .drop("isactive")
    )


def payroll_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and payroll by department, state and employment status, with all subtotals.

    ``rolled_up`` is the grouping id bitmask, which distinguishes subtotal nulls from nulls in the data.
    The input is pre-aggregated so that the cube does not expand every employee row eightfold.
    """
    dimensions = ("deptid", "state", "employmentstatus")
    pre_aggregated = (
        read_paid_employees(spark, data_dir)
        .groupBy(*dimensions)
        .agg(F.count("*").alias("headcount"), F.sum("salary").alias("payroll"))
    )
    # A cube over empty input has no grand total, so always add a zero-valued row.
    zero_row = create_literal_df(spark, "headcount bigint, payroll bigint", [(0, 0)])
    cube = (
        pre_aggregated.unionByName(zero_row, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("headcount").alias("headcount"),
            F.sum("payroll").alias("payroll"),
        )
    )
    is_grand_total = F.col("rolled_up") == 2 ** len(dimensions) - 1
    totals = cube.select("rolled_up", *dimensions, "headcount", "payroll")
    return totals.filter((F.col("headcount") > 0) | is_grand_total)


def headcount_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly hires per department, with running totals and missing months filled with zero.

    The windows run over monthly counts, so their size is bounded by the number of months.
    """
    employees = drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    hire_month = F.trunc(parse_leading_date("hiredate"), "month")
    hire_counts = employees.groupBy("deptid", hire_month.alias("month")).count()
    hire_counts = hire_counts.filter(F.col("month").isNotNull())

    next_hire_month = F.lead("month").over(
        Window.partitionBy("deptid").orderBy("month")
    )
    gap_months = F.zeroifnull(
        F.months_between(next_hire_month, "month").cast("int") - 1
    )
    month_spine = hire_counts.withColumn("quiet_months", gap_months).select(
        "*", F.explode(F.sequence(F.lit(0), "quiet_months")).alias("offset")
    )
    monthly_hires = month_spine.select(
        "deptid",
        F.add_months("month", "offset").alias("month_start"),
        F.when(F.col("offset") == 0, F.col("count")).otherwise(0).alias("hires"),
    )
    department_window = Window.partitionBy("deptid").orderBy("month_start")
    return monthly_hires.withColumns(
        {
            "cumulative_hires": F.sum("hires").over(department_window),
            "hires_last_12_months": F.sum("hires").over(
                department_window.rowsBetween(-11, 0)
            ),
        }
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles per department and company-wide, using fixed-size sketches."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    rollup = (
        read_paid_employees(spark, data_dir)
        .rollup("deptid")
        .agg(
            F.when(F.grouping("deptid") == 1, "company")
            .otherwise("department")
            .alias("scope"),
            F.count("*").alias("headcount"),
            F.percentile_approx("salary", fractions, _SKETCH_ACCURACY).alias(
                "salaries"
            ),
        )
    )
    exploded = rollup.select("*", F.posexplode("salaries").alias("position", "salary"))
    percentile = F.get(F.lit(list(PERCENTILES)), "position").alias("percentile")
    return exploded.select("scope", "deptid", percentile, "headcount", "salary")
