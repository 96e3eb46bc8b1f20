"""Rebuild the sinks from the full source after a restore or a rule change."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.joins import lookup_join
from wagelake.operators.rules import GateError
from wagelake.operators.skew import settled
from wagelake.operators.versions import get_latest_updates
from wagelake.plans.loading.batch import REBUILD, Inputs, run_load
from wagelake.plans.quality.reconciliation import reconcile
from wagelake.sinks.history import PLACE
from wagelake.sinks.table import EmptyBatchError
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import read_table

log = logging.getLogger(__name__)


def build_corrected_source(
    export_df: DataFrame, updates_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return each employee's latest update, with any ``extra_columns``, or their export rows if they have no update."""
    latest_df = settled(
        get_latest_updates(updates_df).select(*schemas.EMPLOYEE.names, *extra_columns)
    )
    unchanged_df = lookup_join(
        drop_null_keys(export_df),
        latest_df.select("employeeid"),
        "employeeid",
        "left_anti",
    )
    return latest_df.unionByName(unchanged_df, allowMissingColumns=True)


def replay(
    inputs: Inputs, updates_df: DataFrame, warehouse: Warehouse, run: str
) -> Row:
    """Load the corrected source as one run, regardless of earlier loads, and return the reconciliation.

    Afterwards both sinks contain exactly that run's rows, and the maximum salary per title, which incremental
    runs compute per delivery, again covers all employees. Each row keeps its delivery's sequence number, so a
    later correction to one delivery does not overwrite rows from a higher-numbered one.
    """
    source_df = settled(
        build_corrected_source(
            inputs.employees, updates_df, F.col("delivery").alias(PLACE)
        )
    )
    run_load(replace(inputs, employees=source_df), warehouse, run, mode=REBUILD)
    return reconcile(source_df, warehouse.profiles.read(), warehouse, run).first()


def full_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export and all updates, and return the lake, which is empty if the quality gate fails."""
    inputs = Inputs.from_directory(spark, data_dir)
    warehouse = Warehouse.scratch(spark, inputs.employees)
    try:
        replay(
            inputs, read_table(spark, data_dir, "employee_updates"), warehouse, "replay"
        )
    except (GateError, EmptyBatchError) as error:
        log.warning("The replay was refused: %s", error)
    return warehouse.lake.read().select(
        "employeeid",
        "deptid",
        "jobtitle",
        "salary",
        "comparatio",
        "highesttitlesalary",
        "requiresreview",
    )
