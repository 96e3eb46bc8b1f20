"""Helpers to rename, cast, fill and mask columns in bulk."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from wagelake.functions.privacy import MASKED_COLUMNS, digest


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"Unknown columns {missing}; the input has {rows.columns}")


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if that would create duplicates."""
    names = [name.lower() for name in rows.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Columns differ only in case: {duplicates}")
    return rows.toDF(*names)


def drop_null_keys(rows: DataFrame, key: str = "employeeid") -> DataFrame:
    require_columns(rows, [key])
    return rows.filter(F.col(key).isNotNull())


def cast_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns. Values that cannot be cast become null."""
    require_columns(rows, column_types)
    return rows.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    return rows.selectExpr(*build_cast_exprs(schema, rows.columns))


def build_cast_exprs(
    schema: StructType, columns: Iterable[str], cast: str = "CAST"
) -> list[str]:
    """Build the SQL select expressions that conform a relation with the given ``columns`` to ``schema``."""
    source_columns = {name.lower() for name in columns}
    return [
        f"{cast}({f'`{field.name}`' if field.name.lower() in source_columns else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]


def fill_nulls_by_type(rows: DataFrame) -> DataFrame:
    """Fill nulls with ``''`` in string columns and 0 in double columns. Other types are unchanged."""
    defaults = {StringType: "", DoubleType: 0.0}
    fill_values = {
        f.name: defaults[type(f.dataType)]
        for f in rows.schema
        if type(f.dataType) in defaults
    }
    return rows.fillna(fill_values) if fill_values else rows


def pseudonymize(
    rows: DataFrame, columns: Iterable[str] = MASKED_COLUMNS, salt: str = ""
) -> DataFrame:
    """Hash the given columns. Unknown names raise an error, so a typo cannot leak plaintext."""
    columns = list(columns)
    require_columns(rows, columns)
    return rows.withColumns({name: digest(name, salt) for name in columns})


def create_literal_df(
    spark: SparkSession, columns: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{columns}>") for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
