"""The five standard reports.

Each report is a transformation of published rows, so it can run directly on the lake table. The queries
here compute the rows that loading the export would publish and apply the same transformations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date
from wagelake.operators.columns import drop_null_keys, pseudonymize
from wagelake.operators.enrich import get_clean_rows, with_manager, with_title_ceiling
from wagelake.operators.ordered import sort_globally
from wagelake.sinks.lake import PARTITION_COLUMNS
from wagelake.sources.tables import read_table


def flagged_employees(published: DataFrame) -> DataFrame:
    columns = ("employeeid", "firstname", "lastname", "jobtitle", "departmentname")
    flagged = published.filter("requiresreview").select(
        *columns, "salary", "comparatio"
    )
    return sort_globally(flagged, F.desc("comparatio"), "employeeid")


def summarise_departments(published: DataFrame) -> DataFrame:
    # Sum ratios as integer hundredths so that the rounded mean does not depend on the
    # order in which floating-point partial sums are merged.
    ratio_hundredths = F.floor(F.col("comparatio") * 100 + 0.5)
    summary = published.groupBy("departmentname").agg(
        F.round(F.avg("salary")).alias("avg_salary"),
        F.count("*").alias("headcount"),
        (F.round(F.sum(ratio_hundredths) / F.count("*")) / 100).alias("avg_comparatio"),
    )
    return summary.orderBy(F.desc("avg_salary"))


def closest_to_ceiling(published: DataFrame, size: int = 20) -> DataFrame:
    pct_of_max = F.round(F.col("salary") * 100 / F.col("highesttitlesalary"), 1)
    columns = ("employeeid", "firstname", "lastname", "jobtitle")
    employees = published.select(
        *columns, "salary", "highesttitlesalary", pct_of_max.alias("pct_of_title_max")
    )
    return employees.orderBy(
        F.desc("pct_of_title_max"), "employeeid", F.desc("salary")
    ).limit(size)


def hires_by_year(published: DataFrame) -> DataFrame:
    hires = published.groupBy("year", "departmentname").agg(F.count("*").alias("hires"))
    return hires.orderBy(F.desc_nulls_last("year"), F.desc("hires"))


def partitions_by_time(published: DataFrame) -> DataFrame:
    partitions = published.select(*PARTITION_COLUMNS).distinct()
    return partitions.orderBy(*(F.asc_nulls_last(name) for name in PARTITION_COLUMNS))


LAKE_REPORTS = {
    "review_queue": flagged_employees,
    "department_summary": summarise_departments,
    "top_earners": closest_to_ceiling,
    "hiring_trend": hires_by_year,
    "list_partitions": partitions_by_time,
}


def read_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's publishable rows, enriched with department attributes and compa-ratio."""
    employees = read_table(spark, data_dir, "raw_employees")
    return get_clean_rows(employees, read_table(spark, data_dir, "raw_departments"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees flagged for a pay review, highest compa-ratio first, with last names masked."""
    employees = with_manager(
        read_clean_export(spark, data_dir), read_table(spark, data_dir, "raw_managers")
    )
    employees = employees.withColumns(
        {
            "requiresreview": pay.requires_review(),
            "salary": F.col("salary").cast("double"),
        }
    )
    return pseudonymize(flagged_employees(employees), ["lastname"])


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean salary, headcount and mean compa-ratio by department name, highest mean salary first."""
    return summarise_departments(read_clean_export(spark, data_dir))


def top_earners(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the employees paid closest to their job title's maximum salary, with last names masked."""
    peers = drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    employees = with_title_ceiling(read_clean_export(spark, data_dir), peers)
    employees = employees.withColumns(
        {name: F.col(name).cast("double") for name in ("salary", "highesttitlesalary")}
    )
    return pseudonymize(closest_to_ceiling(employees, size), ["lastname"])


def hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires by year and department name, latest year first."""
    employees = read_clean_export(spark, data_dir).withColumn(
        "year", F.year(parse_leading_date("hiredate"))
    )
    return hires_by_year(employees)
