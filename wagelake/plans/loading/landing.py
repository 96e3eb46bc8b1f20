"""Load site exports from a landing folder, and validate the files before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wagelake import schemas
from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date
from wagelake.functions.text import INTEGER_PATTERN, is_blank, is_full_match
from wagelake.operators.columns import create_literal_df
from wagelake.operators.enrich import with_department
from wagelake.operators.joins import lookup_join
from wagelake.operators.rules import outcome
from wagelake.operators.skew import settled
from wagelake.plans.loading.batch import REPLACE, Inputs, try_run_load
from wagelake.sinks import catalog
from wagelake.sinks.requests import SUPPRESSED_COLUMN, with_suppression_flag
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources import landing
from wagelake.sources.tables import FILE, LINES, Source, read_table, scan_lines

# Ordered from narrowest to widest; a column is inferred as the widest type that any of its values requires.
_INFERRED_TYPES = ("int", "double", "string")


def load_lines(
    lines_df: DataFrame,
    departments: DataFrame,
    managers: DataFrame,
    warehouse: Warehouse,
    run: str,
    mode: str = REPLACE,
) -> DataFrame:
    """Load raw CSV lines as one export, and return the outcome of each data line."""
    parsed_df = scan_lines(lines_df)
    passed = try_run_load(
        Inputs(parsed_df, departments, managers), warehouse, run, mode=mode
    )

    load_status = (
        F.coalesce(pay.reject_reason(), F.lit("published"))
        if passed
        else F.lit("blocked")
    )
    line_outcome = (
        F.when(F.col("employeeid").isNull(), "dropped")
        .when(F.col(SUPPRESSED_COLUMN), "withheld")
        .otherwise(load_status)
    )
    return with_department(
        with_suppression_flag(parsed_df, warehouse), departments
    ).select(
        F.col(FILE).alias("file_name"),
        "line_no",
        "employeeid",
        "deptid",
        F.col("salary").cast("double").alias("salary"),
        line_outcome.alias("outcome"),
        F.when(line_outcome == "published", pay.compa_ratio()).alias("comparatio"),
    )


def load_folder(
    folder: str,
    departments: Source,
    managers: Source,
    warehouse: Warehouse,
    run: str,
    mode: str = REPLACE,
) -> DataFrame:
    """Register a landing folder as the warehouse's source, and run ``load_lines`` on all its files."""
    spark = warehouse.spark
    catalog.publish_sources(
        warehouse, [Source(catalog.EXPORT, folder, LINES), departments, managers]
    )
    lines_df = landing.read_lines(spark, folder)
    return load_lines(
        lines_df, departments.read(spark), managers.read(spark), warehouse, run, mode
    )


def count_data_rows(lines_df: DataFrame) -> DataFrame:
    """Count data rows per file and in total. Raises if there are no CSV files, rather than reporting zero rows."""
    csv_lines_df = landing.filter_csv_files(lines_df)
    if csv_lines_df.isEmpty():
        raise FileNotFoundError("The landing folder holds no .csv file")
    data_rows = F.count_if(landing.is_data()).alias("data_rows")
    counts_df = settled(csv_lines_df.groupBy("file_name").agg(data_rows))
    return counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("data_rows")).scalar()
    )


def infer_schema(lines_df: DataFrame) -> DataFrame:
    """Infer each column's type from all values in all files, and compare it with the declared type.

    Each file is parsed using its own header. The declared schema is never changed.
    """
    csv_lines_df = landing.filter_csv_files(lines_df)
    headers_df = settled(
        csv_lines_df.filter(landing.is_header()).select(
            "file_name",
            F.col("line").alias("header_line"),
            landing.header_text().alias("header"),
            landing.header_names().alias("names"),
        )
    )
    body_df = lookup_join(
        csv_lines_df.filter(~landing.is_header()), headers_df, "file_name", "inner"
    )
    is_repeated_header = F.col("line").isin(F.col("header_line"), F.col("header"))
    well_formed_df = body_df.withColumn("fields", landing.fields()).filter(
        (F.size("fields") == F.size("names")) & ~is_repeated_header
    )
    cells_df = well_formed_df.select(F.inline(F.arrays_zip("names", "fields"))).toDF(
        "column_name", "value"
    )
    type_rank = (
        F.when(is_full_match("value", "-?[0-9]+"), 0)
        .when(is_full_match("value", r"-?[0-9]+\.[0-9]+"), 1)
        .otherwise(2)
    )
    value_types_df = cells_df.filter(F.col("value") != "").select(
        "column_name", type_rank.alias("width")
    )
    header_columns_df = headers_df.select(
        F.explode(F.array_distinct("names")).alias("column_name"),
        F.lit(1).alias("file"),
    )
    declared_types_df = create_literal_df(
        lines_df.sparkSession,
        "column_name string, declared string",
        [
            (
                field.name,
                "int" if isinstance(field.dataType, IntegralType) else "string",
            )
            for field in schemas.EMPLOYEE
        ],
    )
    combined_df = value_types_df.unionByName(header_columns_df, True).unionByName(
        declared_types_df, True
    )
    widest_type = F.get(
        F.lit(list(_INFERRED_TYPES)), F.coalesce(F.max("width"), F.lit(2))
    )
    columns_df = combined_df.groupBy("column_name").agg(
        F.count("file").alias("files"),
        F.when(F.count("file") > 0, widest_type).alias("inferred_type"),
        F.max("declared").alias("declared_type"),
    )
    change = (
        F.when(F.col("declared_type").isNull(), "added")
        .when(F.col("files") == 0, "missing")
        .when(F.col("inferred_type") != F.col("declared_type"), "type_changed")
        .otherwise("same")
    )
    return columns_df.withColumn("change", change)


def detect_header_drift(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the declared columns, and count lines whose field count differs from it."""
    empty_array = F.array().cast("array<string>")
    field_counts_df = (
        landing.filter_csv_files(lines_df)
        .groupBy("file_name", F.size(landing.fields()).alias("width"))
        .agg(
            F.count_if(landing.is_data()).alias("lines"),
            F.max(F.when(landing.is_header(), F.col("line"))).alias("line"),
        )
    )
    # Lines are ragged unless they are in the same field count group as the header.
    files_df = field_counts_df.groupBy("file_name").agg(
        F.max("line").alias("line"),
        F.sum(F.when(F.col("line").isNull(), F.col("lines")).otherwise(0)).alias(
            "ragged_lines"
        ),
    )
    actual = F.coalesce(landing.header_names(), empty_array)
    declared = F.lit(schemas.EMPLOYEE.names)
    missing = F.array_except(declared, actual)
    extra = F.array_except(actual, declared)
    status = (
        F.when(actual == declared, "ok")
        .when(F.size(missing) + F.size(extra) > 0, "changed")
        .otherwise("reordered")
    )
    return files_df.select(
        "file_name",
        status.alias("status"),
        F.array_join(F.array_sort(missing), ",").alias("missing_columns"),
        F.array_join(F.array_sort(extra), ",").alias("extra_columns"),
        "ragged_lines",
    )


def check_column_types(lines_df: DataFrame) -> DataFrame:
    """Validate each file's typed columns on the raw text, before casting can hide invalid values."""
    validators = {
        "employeeid": lambda text: is_full_match(text, INTEGER_PATTERN),
        "deptid": lambda text: is_full_match(text, INTEGER_PATTERN),
        "salary": lambda text: is_full_match(text, rf"{INTEGER_PATTERN}(\.[0-9]+)?"),
        "hiredate": lambda text: parse_leading_date(text).isNotNull(),
        "managerid": lambda text: is_full_match(text, INTEGER_PATTERN),
    }
    results = []
    for name, is_valid in validators.items():
        text = F.get("fields", schemas.EMPLOYEE.names.index(name))
        should_check = ~landing.is_header() & ~is_blank(text)
        results.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(should_check).alias("checked"),
                F.count_if(should_check & ~is_valid(text)).alias("bad"),
            )
        )
    fields_df = landing.filter_csv_files(lines_df).withColumn(
        "fields", landing.fields()
    )
    files_df = fields_df.groupBy("file_name").agg(F.array(*results).alias("results"))
    results_df = files_df.select("file_name", F.inline("results"))
    return results_df.withColumn("outcome", outcome(F.col("bad") == 0))


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load on the landing files and return the outcome of every data line."""
    lines_df = _read_csv_lines(spark, data_dir)
    departments = read_table(spark, data_dir, "raw_departments")
    managers = read_table(spark, data_dir, "raw_managers")
    return load_lines(
        lines_df, departments, managers, Warehouse.scratch(spark, lines_df), "landing"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing files' data lines with the declared schema, and flag malformed lines."""
    return landing.parse_lines(_read_csv_lines(spark, data_dir))


def source_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data rows in each landing file, for the source side of a reconciliation."""
    return count_data_rows(_read_csv_lines(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the landing files' columns and types differ from the declared schema."""
    return infer_schema(_read_csv_lines(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file for header drift that would map values to the wrong columns."""
    return detect_header_drift(_read_csv_lines(spark, data_dir))


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file for IDs, salaries or dates that fail to parse."""
    return check_column_types(_read_csv_lines(spark, data_dir))


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_csv_lines")
