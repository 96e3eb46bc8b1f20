"""Conform site exports with column or number format drift to the declared schema.

A load maps fields by position, so swapped columns would put values under the wrong names. This module maps each
file by its own header instead. A line is either fully conformed or quarantined unchanged with a reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wagelake import schemas
from wagelake.functions.text import INTEGER_PATTERN, empty_as_null, is_full_match
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.plans.loading.batch import write_malformed_lines
from wagelake.scratch import Scratch, create_scratch_folder
from wagelake.sinks.layout import Layout
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources import landing
from wagelake.sources.tables import read_table

CONFORMED = "conformed"

_INTEGER_COLUMNS = [
    field.name for field in schemas.EMPLOYEE if isinstance(field.dataType, IntegralType)
]
_CONFORMED_SCHEMA = schemas.schema(
    schemas.EMPLOYEE, **dict.fromkeys(_INTEGER_COLUMNS, schemas.LONG)
)
_OUTPUT_LAYOUT = Layout(
    schemas.schema(_CONFORMED_SCHEMA, outcome=schemas.TEXT), ("outcome",), "csv"
)


def conform_lines(lines_df: DataFrame) -> DataFrame:
    """Return each data line with its ``outcome`` and, for ``conformed`` lines, the declared columns.

    Header names are matched case-insensitively, using the first occurrence of a duplicate. Missing columns and
    empty fields become null. Integers may end in a decimal point and zeros. The other outcomes, in order of
    precedence, are ``no_id_column``, ``repeated_header``, ``ragged`` and ``bad_number``.
    """
    csv_lines_df = landing.filter_csv_files(lines_df)
    header_names = landing.header_names()
    positions = F.transform(
        F.lit(_CONFORMED_SCHEMA.names),
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    headers_df = csv_lines_df.filter(landing.is_header()).select(
        "file_name",
        F.col("line").alias("header"),
        F.size(header_names).alias("width"),
        positions.alias("places"),
    )
    data_lines_df = lookup_join(
        csv_lines_df.filter(landing.is_data()),
        settled(headers_df.distinct()),
        "file_name",
    )
    raw_values = {
        name: F.get("fields", F.col("places")[index])
        for index, name in enumerate(_CONFORMED_SCHEMA.names)
    }
    mapped_df = data_lines_df.withColumn("fields", landing.fields()).withColumns(
        {name: empty_as_null(raw) for name, raw in raw_values.items()}
    )

    has_invalid_integer = F.exists(
        F.array(*_INTEGER_COLUMNS),
        lambda text: ~is_full_match(text, rf"{INTEGER_PATTERN}(\.0+)?"),
    )
    outcome = (
        F.when(F.col("header").isNull() | (F.col("places")[0] < 0), "no_id_column")
        .when(F.col("line") == F.col("header"), "repeated_header")
        .when(F.size("fields") != F.col("width"), "ragged")
        .when(has_invalid_integer, "bad_number")
        .otherwise(CONFORMED)
    )

    def parse_column(name: str) -> Column:
        parsed_value = (
            F.substring_index(name, ".", 1).try_cast("bigint")
            if name in _INTEGER_COLUMNS
            else F.col(name)
        )
        return F.when(F.col("outcome") == CONFORMED, parsed_value).alias(name)

    classified_df = mapped_df.withColumn("outcome", outcome)
    return classified_df.select(
        "file_name",
        "line_no",
        "outcome",
        *map(parse_column, _CONFORMED_SCHEMA.names),
        "line",
    )


def conform_files(
    lines_df: DataFrame, warehouse: Warehouse, run: str, output_path: str
) -> DataFrame:
    """Write conformed rows to ``output_path`` as loadable CSV with headers, and return every line's outcome.

    All other lines are written to the warehouse's ``unreadable`` table under ``run`` and follow its retention
    policy. A rerun overwrites both outputs, and the landed files are never modified.
    """
    is_conformed = F.col("outcome") == CONFORMED
    classified_df, counts = Scratch(warehouse.spark).keep_and_measure(
        conform_lines(lines_df),
        conformed=F.count_if(is_conformed),
        others=F.count_if(~is_conformed),
    )
    write_malformed_lines(
        warehouse,
        classified_df.filter(~is_conformed).withColumnRenamed("outcome", "reason"),
        run,
        counts["others"],
    )
    output_table = PartitionedTable(
        warehouse.spark, warehouse.passing_name(), output_path, _OUTPUT_LAYOUT
    )
    try:
        conformed_df = classified_df.filter(is_conformed).select(
            *_OUTPUT_LAYOUT.schema.names
        )
        output_table.replace(
            conformed_df, within=[(CONFORMED,)], expected_rows=counts["conformed"]
        )
    finally:
        warehouse.spark.sql(f"DROP TABLE {output_table.name}")
    return classified_df.drop("line")


def count_outcomes_by_file(classified_df: DataFrame) -> DataFrame:
    return (
        classified_df.groupBy("file_name", "outcome")
        .agg(F.count("*").alias("lines"))
        .orderBy("file_name", "outcome")
    )


def csv_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the landed files to the declared schema and return the outcome of every data line."""
    lines_df = read_table(spark, data_dir, "employee_csv_lines")
    return conform_files(
        lines_df,
        Warehouse.scratch(spark),
        "conform",
        create_scratch_folder(spark, "conformed"),
    )
