"""Batch, per-file and streaming readers for input tables. All of them apply the declared schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.functions.statements import quote_identifiers, format_sql_options
from wagelake.operators.columns import (
    build_cast_exprs,
    conform_to_schema,
    lowercase_columns,
    require_columns,
)
from wagelake.operators.joins import lookup_join
from wagelake.sources import landing

FILE_FORMATS = ("parquet", "csv")
INPUT_FORMATS = (*FILE_FORMATS, "table")
# Raw site exports: unquoted CSV whose fields are mapped by position, ignoring the header.
LINES = "lines"

# Metadata columns added by a scan: the source file, and the raw line if the record is malformed.
FILE, UNREADABLE = "_file", "_unreadable"

_CSV_FILES = {"header": True, "pathGlobFilter": "*.csv", "recursiveFileLookup": True}
_MOST_NAMED_FILES = 10_000


@dataclass(frozen=True)
class Source:
    """Location and format of an input table. ``options`` are passed to Spark's CSV reader."""

    table: str
    location: str
    format: str = "parquet"
    options: Mapping[str, str | bool] = field(default_factory=dict)

    @classmethod
    def in_directory(
        cls, data_dir: str, table: str, file_format: str = "parquet"
    ) -> "Source":
        """Create a source for the ``<table>.parquet`` or ``<table>.csv`` file or directory in ``data_dir``."""
        return cls(table, f"{data_dir}/{table}.{file_format}", file_format)

    @property
    def schema(self) -> StructType:
        return schemas.TABLES[self.table]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.scan(spark).select(*self.schema.names)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the declared columns, followed by ``FILE`` and ``UNREADABLE`` for text formats."""
        if self.format == LINES:
            return scan_lines(landing.read_lines(spark, self.location), self.schema)
        if self.format == "csv":
            return _scan_csv(spark, self.location, self.schema, self.options)
        return read_input(spark, self.location, self.schema, self.format)

    def files(self, spark: SparkSession) -> DataFrame:
        """List the ``path``, ``size`` and ``modified`` time of each source file without opening it."""
        if self.format not in FILE_FORMATS:
            raise ValueError(
                f"Only {FILE_FORMATS} sources are taken file by file, not {self.format!r}"
            )
        pattern = "*.csv" if self.format == "csv" else "*"
        files = spark.read.format("binaryFile").load(
            self.location, pathGlobFilter=pattern, recursiveFileLookup=True
        )
        return files.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("length").alias("size"),
            F.unix_micros("modificationTime").alias("modified"),
        )

    def scan_files(self, files: DataFrame) -> DataFrame:
        """Read the given ``files``, including the ``FILE`` and ``UNREADABLE`` columns.

        A short path list is pushed down to the scan. For a long list, only the earliest modification
        time is pushed down, and a semi join filters by path.
        """
        df = self.scan(files.sparkSession)
        if self.format == "parquet":
            df = df.withColumns(
                {
                    FILE: F.col("_metadata.file_path"),
                    UNREADABLE: F.lit(None).cast("string"),
                }
            )
        paths = [row.path for row in files.take(_MOST_NAMED_FILES + 1)]
        if len(paths) <= _MOST_NAMED_FILES:
            return df.filter(F.col(FILE).isin(paths))
        min_modified_time = F.timestamp_micros(
            F.lit(files.agg(F.min("modified")).first()[0])
        )
        recent_df = df.filter(
            F.col("_metadata.file_modification_time") >= min_modified_time
        )
        return lookup_join(
            recent_df, files.select(F.col("path").alias(FILE)), FILE, "left_semi"
        )

    def query(self, spark: SparkSession) -> str:
        """Build a SQL query for the declared columns that refreshes the file listing on every run."""
        quoted_location = quote_identifiers([self.location])
        if self.format == LINES:
            raw_line_options = format_sql_options(
                _CSV_FILES | {"sep": "\x1e", "quote": ""}
            )
            return landing.build_parse_query(
                f"csv.{quoted_location} WITH ({raw_line_options}) AS files(line)",
                self.schema,
            )
        if self.format == "csv":
            source_columns = self.schema.names
            relation = f"csv.{quoted_location} WITH ({format_sql_options(_CSV_FILES | dict(self.options))}) AS files({quote_identifiers(source_columns)})"
        else:
            relation = (
                self.location
                if self.format == "table"
                else f"parquet.{quoted_location}"
            )
            source_columns = spark.table(relation).columns
        return f"SELECT {', '.join(build_cast_exprs(self.schema, source_columns, 'TRY_CAST'))} FROM {relation}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory in ``data_dir``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream that processes each file once."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_input(
    spark: SparkSession,
    location: str,
    schema: StructType,
    input_format: str = "parquet",
) -> DataFrame:
    """Read an input from a Parquet path, a directory of CSV files with headers, or a catalog table.

    A CSV field that cannot be parsed as its type becomes null. A header that does not match the schema
    fails the read, because swapped columns could leak last names into the lake in plaintext.
    """
    if input_format == "parquet":
        return spark.read.schema(schema).parquet(location)
    if input_format == "csv":
        return _scan_csv(spark, location, schema, {}).select(*schema.names)
    if input_format == "table":
        df = lowercase_columns(spark.table(location))
        require_columns(df, schema.names)
        return conform_to_schema(df, schema)
    raise ValueError(
        f"Unknown input format {input_format!r}; choose from {INPUT_FORMATS}"
    )


def scan_lines(lines: DataFrame, schema: StructType = schemas.EMPLOYEE) -> DataFrame:
    """Parse numbered lines into the schema's columns plus ``FILE``, ``UNREADABLE`` and ``line_no``."""
    parsed_df = landing.parse_lines(lines, schema, keep_line=True)
    corrupt_record = F.when(F.col("malformed"), F.col("line"))
    return parsed_df.select(
        *schema.names,
        F.col("file_name").alias(FILE),
        corrupt_record.alias(UNREADABLE),
        "line_no",
    )


def _scan_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    options: Mapping[str, str | bool],
) -> DataFrame:
    """Read CSV files, capturing corrupt records in ``UNREADABLE``.

    Spark only validates the columns that a query reads, so write out all columns before filtering.
    """
    reader = spark.read.options(
        **_CSV_FILES | dict(options),
        enforceSchema=False,
        columnNameOfCorruptRecord=UNREADABLE,
    )
    df = reader.csv(location, schemas.schema(schema, **{UNREADABLE: schemas.TEXT}))
    if not df.inputFiles():
        raise FileNotFoundError(f"{location} holds no .csv file")
    return df.select(
        *schema.names, F.col("_metadata.file_path").alias(FILE), UNREADABLE
    )
