"""Run loads in sequence, reconciling each one and evaluating its alarms."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.operators.columns import create_literal_df
from wagelake.operators.rules import GateError
from wagelake.plans.loading.batch import MERGE, Inputs, run_load
from wagelake.plans.monitoring.alarms import ALARMS
from wagelake.plans.quality.reconciliation import reconcile
from wagelake.schemas import INT, LONG, TEXT
from wagelake.scratch import Scratch
from wagelake.sinks.layout import Layout
from wagelake.sinks.records import QUARANTINED_ROWS
from wagelake.sinks.table import EmptyBatchError
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import read_table

_RUNS_LAYOUT = Layout(
    schemas.schema(
        delivery=INT, outcome=TEXT, source_count=LONG, sink_count=LONG, run=TEXT
    ),
    ("run",),
)


def load_and_monitor(
    inputs: Inputs, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the export and then each delivery, and return each run's outcome, counts and alarms.

    A rejected or empty run does not block later ones. Each run is recorded in ``monitored_runs`` after
    reconciliation and skipped on restart. Alarms are evaluated from the warehouse's metric table.
    """
    runs_table = warehouse.table("monitored_runs", _RUNS_LAYOUT)
    completed_runs = runs_table.partitions()
    delivery_counts = sorted(
        updates.select("delivery").dropna().groupBy("delivery").count().collect()
    )
    total_source_rows = 0
    for delivery, row_count in [(None, inputs.employees.count()), *delivery_counts]:
        run_id = "export" if delivery is None else f"delivery-{delivery}"
        total_source_rows += row_count
        if (run_id,) in completed_runs:
            continue
        with Scratch(warehouse.spark) as scratch:
            if delivery is None:
                outcome = _load_and_get_outcome(inputs, warehouse, run_id, delivery)
            else:
                batch_df = scratch.keep(
                    updates.filter(F.col("delivery") == delivery).select(
                        *schemas.EMPLOYEE.names
                    )
                )
                outcome = _load_and_get_outcome(
                    replace(inputs, employees=batch_df), warehouse, run_id, delivery
                )
        counts = reconcile(
            total_source_rows, warehouse.profiles.read(), warehouse, run_id
        ).first()
        run_record = (delivery, outcome, counts.source_count, counts.sink_count, run_id)
        runs_table.write(
            create_literal_df(
                warehouse.spark, _RUNS_LAYOUT.schema.toDDL(), [run_record]
            )
        )

    runs_with_alarms = runs_table.read().join(
        alarms_by_run(warehouse.metrics.read()), "run"
    )
    return runs_with_alarms.select(
        "delivery",
        "outcome",
        "quarantined",
        "source_count",
        "sink_count",
        *(alarm.name for alarm in ALARMS),
    )


def _load_and_get_outcome(
    inputs: Inputs, warehouse: Warehouse, run_id: str, delivery: int | None
) -> str:
    try:
        run_load(inputs, warehouse, run_id, mode=MERGE, number=delivery)
    except GateError:
        return "refused"
    except EmptyBatchError:
        return "empty"
    return "published"


def alarms_by_run(points: DataFrame) -> DataFrame:
    """Return the ``quarantined`` row count and a breach flag per alarm for each run that has metric points."""

    def aggregate_metric(metric: str, statistic: str):
        return {"total": F.sum, "peak": F.max}[statistic](
            F.when(F.col("metric") == metric, F.col("value"))
        )

    return points.groupBy("run").agg(
        F.zeroifnull(aggregate_metric(QUARANTINED_ROWS, "total")).alias("quarantined"),
        *(
            F.coalesce(
                aggregate_metric(alarm.metric, alarm.statistic) > alarm.threshold,
                F.lit(False),
            ).alias(alarm.name)
            for alarm in ALARMS
        ),
    )


def monitored_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and every delivery into empty sinks, and report which alarms each run raised."""
    inputs = Inputs.from_directory(spark, data_dir)
    updates = read_table(spark, data_dir, "employee_updates")
    return load_and_monitor(inputs, updates, Warehouse.scratch(spark, inputs.employees))
