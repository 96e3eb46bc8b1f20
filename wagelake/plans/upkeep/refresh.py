"""Refresh published rows with the current pay bands and manager statuses, without reloading the source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions import pay
from wagelake.functions.keys import is_profile
from wagelake.operators.columns import (
    build_cast_exprs,
    conform_to_schema,
    fill_nulls_by_type,
)
from wagelake.operators.enrich import with_department, with_manager
from wagelake.operators.joins import lookup_join_within_partitions
from wagelake.operators.profiles import ATTRIBUTE_NAMES
from wagelake.operators.skew import settled
from wagelake.plans.upkeep.lake import create_scratch_warehouse
from wagelake.scratch import Scratch
from wagelake.sinks.store import KeyedStore
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import LAKE_TABLE, PROFILE_TABLE, Warehouse
from wagelake.sources.tables import read_table

_INPUT_COLUMNS = ("employeeid", "deptid", "managerid", "salary")
# highesttitlesalary is not refreshed because it is specific to the run that wrote the row.
_REFRESHED_SCHEMA = schemas.schema(
    **{
        field.name: field.dataType
        for field in schemas.ENRICHED
        if field.name not in (*schemas.EMPLOYEE.names, "highesttitlesalary")
    }
)
_LAKE_COLUMN_MAP = {name: name for name in _REFRESHED_SCHEMA.names}
_STORE_COLUMN_MAP = {name: ATTRIBUTE_NAMES[name] for name in _REFRESHED_SCHEMA.names}


@dataclass(frozen=True)
class RefreshReport:
    lake_partitions: int
    profiles: int


def refresh_dimensions(
    warehouse: Warehouse, departments_df: DataFrame, managers_df: DataFrame
) -> RefreshReport:
    """Refresh each published row's department and manager attributes, compa-ratio and review flag.

    These columns are added to sinks that lack them. Only changed lake partitions and profiles are written,
    so the refresh is idempotent and an interrupted run can be resumed. No rows are added or removed, even
    if a department no longer has a pay band, and all other columns are left unchanged.
    """
    lake = warehouse.existing(LAKE_TABLE)
    store = warehouse.existing_store(PROFILE_TABLE)
    dimensions = (
        departments_df.withColumn("deptid", F.col("deptid").cast("string")),
        managers_df.withColumn("managerid", F.col("managerid").cast("string")),
    )
    with Scratch(warehouse.spark) as scratch:
        return RefreshReport(
            _refresh_lake(lake, *dimensions),
            _refresh_store(store, *dimensions, scratch),
        )


def _refresh_lake(
    lake: PartitionedTable, departments_df: DataFrame, managers_df: DataFrame
) -> int:
    lake.add_columns(_REFRESHED_SCHEMA)
    compared_df = _apply_refreshed_values(
        _join_dimensions(lake.read(), departments_df, managers_df), _LAKE_COLUMN_MAP
    )
    stale_partitions = lake.partitions_of(compared_df.filter("changed"))
    if stale_partitions:
        stale_df = lake.read_segments(stale_partitions)
        refreshed_df = _join_dimensions_within_partitions(
            stale_df.drop(*_REFRESHED_SCHEMA.names),
            lake.layout.folder_by,
            departments_df,
            managers_df,
        )
        lake.replace_segments(refreshed_df, within=(), expected_rows=stale_df.count())
    return len(stale_partitions)


def _refresh_store(
    store: KeyedStore,
    departments_df: DataFrame,
    managers_df: DataFrame,
    scratch: Scratch,
) -> int:
    store.add_columns(
        schemas.schema(
            **{
                _STORE_COLUMN_MAP[field.name]: field.dataType
                for field in _REFRESHED_SCHEMA
            }
        )
    )
    joined_df = fill_nulls_by_type(
        _join_dimensions(store.read().filter(is_profile()), departments_df, managers_df)
    )
    changed_df = conform_to_schema(
        _apply_refreshed_values(joined_df, _STORE_COLUMN_MAP).filter("changed"),
        store.layout.data_schema,
    )
    changed_df, metrics = scratch.keep_and_measure(changed_df, profiles=F.count("*"))
    if metrics["profiles"]:
        store.put(changed_df)
    return metrics["profiles"]


def _join_dimensions(
    df: DataFrame, departments_df: DataFrame, managers_df: DataFrame
) -> DataFrame:
    """Return each original row as a ``stored`` struct alongside its refreshed values."""
    keyed_df = df.select(
        F.struct(*df.columns).alias("stored"),
        *(F.col(name).alias(name) for name in _INPUT_COLUMNS)
    )
    enriched_df = with_manager(with_department(keyed_df, departments_df), managers_df)
    return _with_ratio(enriched_df).selectExpr(
        "stored", *build_cast_exprs(_REFRESHED_SCHEMA, _REFRESHED_SCHEMA.names)
    )


def _join_dimensions_within_partitions(
    df: DataFrame,
    partition_columns: Sequence[str],
    departments_df: DataFrame,
    managers_df: DataFrame,
) -> DataFrame:
    """Add refreshed values, keeping each partition in one task. Rows are shuffled once, regardless of manager count.

    Only each partition's distinct join keys are looked up in the dimensions; the results are then joined back.
    """
    join_key = F.struct("deptid", "managerid").alias("_ids")
    keys_df = settled(df.select(*partition_columns, "deptid", "managerid").distinct())
    lookup_df = (
        with_manager(with_department(keys_df, departments_df), managers_df)
        .select("*", join_key)
        .drop("deptid", "managerid")
    )
    return _with_ratio(
        lookup_join_within_partitions(
            df.select("*", join_key), lookup_df, partition_columns, "_ids"
        ).drop("_ids")
    )


def _with_ratio(df: DataFrame) -> DataFrame:
    derived_columns = {
        "comparatio": pay.compa_ratio(),
        "requiresreview": pay.requires_review(pay.compa_ratio()),
    }
    return df.withColumns(derived_columns)


def _apply_refreshed_values(
    joined_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Apply refreshed values to the stored rows under the sink names in ``column_map``, and add a ``changed`` flag."""
    equality_checks = F.array(
        *(
            F.col("stored")[sink_name].eqNullSafe(F.col(name))
            for name, sink_name in column_map.items()
        )
    )
    refreshed_columns = {
        sink_name.lower(): F.col(name) for name, sink_name in column_map.items()
    }
    stored_columns = joined_df.schema["stored"].dataType.names
    merged_columns = (
        refreshed_columns.get(column.lower(), F.col("stored")[column]).alias(column)
        for column in stored_columns
    )
    return joined_df.select(
        *merged_columns, F.array_contains(equality_checks, False).alias("changed")
    )


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dimension attributes in the existing lake and profile store, and return the rows of both."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    items_df = read_table(spark, data_dir, "profile_items")
    warehouse.store(PROFILE_TABLE, items_df.schema, ["pk", "sk"]).reset(items_df)
    refresh_dimensions(
        warehouse,
        *(
            read_table(spark, data_dir, name)
            for name in ("raw_departments", "raw_managers")
        )
    )

    lake_df = warehouse.read(LAKE_TABLE).select(
        F.lit("lake").alias("sink"), *_INPUT_COLUMNS, *_LAKE_COLUMN_MAP.values()
    )
    profiles_df = warehouse.read(PROFILE_TABLE).filter(is_profile())
    return lake_df.union(
        profiles_df.select(F.lit("store"), *_INPUT_COLUMNS, *_STORE_COLUMN_MAP.values())
    )
