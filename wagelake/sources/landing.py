"""Read landed CSV files as numbered lines so that every line can be accounted for.

A lines DataFrame has the columns ``file_name``, ``line_no`` (1 is the header) and ``line``. The site
exports are unquoted, so every comma is a field delimiter.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from wagelake import schemas
from wagelake.files import Folder
from wagelake.functions.statements import sql_text
from wagelake.functions.text import (
    INTEGER_PATTERN,
    empty_as_null,
    is_blank,
    whole_number,
)
from wagelake.operators.joins import lookup_join
from wagelake.scratch import materialize

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and number the lines of every file under ``folder``. File names are relative to it.

    Large files are read in parallel blocks. A line's number is its position within its block plus
    the line counts of the file's preceding blocks.
    """
    root = Folder(spark, folder).path.rstrip("/")
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    block_keys = ["file_name", "block"]
    lines_df = materialize(
        spark.read.text(root, recursiveFileLookup=True).select(
            F.substr(path, F.lit(len(root) + 2)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = cumulative_lines - F.col("size") - F.col("first") + 1
    joined_df = lookup_join(
        lines_df,
        block_stats_df.select(*block_keys, offset.alias("shift")),
        block_keys,
        "inner",
    )
    return joined_df.select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def filter_csv_files(lines_df: DataFrame) -> DataFrame:
    """Keep lines from files named ``*.csv``; backups and ``.CSV`` copies are excluded from the load."""
    return lines_df.filter(F.col("file_name").endswith(".csv"))


def is_header() -> Column:
    return F.col("line_no") == 1


def is_data() -> Column:
    """Match non-blank lines after the header, including malformed ones."""
    return ~is_header() & ~is_blank("line")


def fields() -> Column:
    return F.split("line", ",")


def header_text() -> Column:
    return F.regexp_replace("line", rf"\A{_BYTE_ORDER_MARK}", "")


def header_names() -> Column:
    return F.split(F.lower(header_text()), ",")


def parse_lines(
    lines_df: DataFrame, schema: StructType = schemas.EMPLOYEE, keep_line: bool = False
) -> DataFrame:
    """Parse data lines, mapping fields to the schema by position and ignoring the header.

    Integer columns are read as bigint. Empty fields, missing fields and invalid integers become null.
    Lines with an invalid integer or the wrong number of fields are kept and flagged as ``malformed``.
    """
    split_df = (
        filter_csv_files(lines_df).filter(is_data()).withColumn("fields", fields())
    )
    columns = []
    is_malformed = F.size("fields") != len(schema)
    for position, field in enumerate(schema):
        value = raw_value = empty_as_null(F.get("fields", position))
        if isinstance(field.dataType, IntegralType):
            value = whole_number(raw_value)
            is_malformed |= raw_value.isNotNull() & value.isNull()
        columns.append(value.alias(field.name))
    parsed_df = split_df.select(
        "file_name", "line_no", *columns, is_malformed.alias("malformed"), "line"
    )
    return parsed_df if keep_line else parsed_df.drop("line")


def build_parse_query(relation: str, schema: StructType) -> str:
    """Build SQL that parses a relation of data lines into the same fields as ``parse_lines``, for use in a view."""
    columns = []
    integer_regex = sql_text(rf"\A{INTEGER_PATTERN}\z")
    for position, field in enumerate(schema):
        value = f"nullif(get(fields, {position}), '')"
        if isinstance(field.dataType, IntegralType):
            value = f"TRY_CAST(regexp_substr({value}, {integer_regex}) AS bigint)"
        columns.append(f"{value} AS `{field.name}`")
    return f"SELECT {', '.join(columns)} FROM (SELECT split(line, ',') AS fields FROM {relation})"
