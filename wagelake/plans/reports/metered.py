"""Run the standard reports on a published lake and record the bytes scanned by each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.dates import utc_now
from wagelake.metering import READ_METRICS_OPTIONS, metered
from wagelake.operators.columns import create_literal_df
from wagelake.plans.loading.batch import Inputs, try_run_load
from wagelake.plans.reports.headline import LAKE_REPORTS
from wagelake.scratch import create_scratch_folder
from wagelake.sinks import records
from wagelake.sinks.warehouse import LAKE_TABLE, Warehouse

DEFAULT_WORKGROUP = "analysts"

_STEP_SCHEMA = "step string, result_rows bigint, metric string, run string"


def run_reports(
    warehouse: Warehouse, output_dir: str, workgroup: str = DEFAULT_WORKGROUP
) -> DataFrame:
    """Write each report's full result to ``<output_dir>/<report name>``, which must not already exist.

    Each report emits a bytes-scanned metric under ``workgroup``. Returns one row per report with its ``step``,
    its ``result_rows``, and the ``metric`` and ``total`` recorded in the warehouse.
    """
    spark = warehouse.spark
    lake = warehouse.existing(LAKE_TABLE, repair=False)
    # Another session may have added partitions since this one first accessed the lake table.
    spark.catalog.recoverPartitions(lake.name)
    published = spark.read.options(**READ_METRICS_OPTIONS).table(lake.name)
    steps = []
    for name, report in LAKE_REPORTS.items():
        started_at = utc_now()
        result = report(published)
        path = f"{output_dir}/{name}"
        run_id = f"{name}-{started_at:%Y%m%dT%H%M%S%f}"
        with metered(spark) as usage:
            result.write.parquet(path)
        records.write_metric_points(
            warehouse.metrics,
            [(records.BYTES_SCANNED, run_id, usage.bytes_read)],
            started_at,
            workgroup,
        )
        steps.append(
            (
                name,
                spark.read.schema(result.schema).parquet(path).count(),
                records.BYTES_SCANNED,
                run_id,
            )
        )
    return _with_total(warehouse, steps)


def _with_total(
    warehouse: Warehouse, steps: list[tuple[str, int, str, str]]
) -> DataFrame:
    metric_points = warehouse.metrics.read(
        [(metric, run_id) for *_, metric, run_id in steps]
    )
    step_metrics = create_literal_df(warehouse.spark, _STEP_SCHEMA, steps).join(
        metric_points, ["metric", "run"]
    )
    return step_metrics.select(
        "step", "result_rows", "metric", F.col("value").alias("total")
    )


def metered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, run the five reports on the lake, and return each step's row count and cost metric."""
    inputs = Inputs.from_directory(spark, data_dir)
    warehouse = Warehouse.scratch(spark, inputs.employees)
    try_run_load(inputs, warehouse, "export")
    load_metrics = _with_total(
        warehouse,
        [("load", warehouse.lake.read().count(), records.SUCCEEDED_TASKS, "export")],
    )
    return load_metrics.union(
        run_reports(warehouse, create_scratch_folder(spark, "reports"))
    )
