"""Side outputs of a run: rejected rows, unreadable lines, rule outcomes and metrics.

All are partitioned by run, so a rerun overwrites only its own records. Records that contain
personal data also carry a write timestamp so that retention can be enforced.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelake import schemas
from wagelake.functions.dates import timestamp_literal
from wagelake.operators.columns import conform_to_schema, create_literal_df
from wagelake.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIMESTAMP
from wagelake.sinks.layout import Layout
from wagelake.sinks.table import PartitionedTable

SUCCEEDED_TASKS = "numSucceededTasks"
FAILED_TASKS = "numFailedTasks"
BYTES_SCANNED = "DataScannedInBytes"
QUARANTINED_ROWS = "QuarantinedRowCount"
UNREADABLE_LINES = "UnreadableLineCount"
RECONCILIATION_MISMATCH = "ReconciliationMismatch"

# The dimension of the metrics that loads emit.
JOB_NAME = "employee-load"


def quarantine_layout(data_schema: StructType) -> Layout:
    return Layout(schemas.schema(data_schema, run=TEXT), ("run",), "json")


QUARANTINE = quarantine_layout(
    schemas.schema(
        schemas.ENRICHED,
        hiredate=TEXT,
        _quarantine_reason=TEXT,
        quarantined_at=TIMESTAMP,
    )
)
REJECTED = Layout(
    schemas.schema(schemas.EMPLOYEE, refused_at=TIMESTAMP, run=TEXT), ("run",)
)
UNREADABLE = Layout(
    schemas.schema(
        file_name=TEXT,
        line_no=LONG,
        line=TEXT,
        reason=TEXT,
        kept_at=TIMESTAMP,
        run=TEXT,
    ),
    ("run",),
)
METRICS = Layout(schemas.schema(schemas.METRIC_POINT, run=TEXT), ("metric", "run"))
OUTCOMES = Layout(
    schemas.schema(
        rule=TEXT,
        observed=DOUBLE,
        outcome=TEXT,
        total_rows=LONG,
        gate_passed=BOOLEAN,
        context=TEXT,
        run=TEXT,
    ),
    ("context", "run"),
)


def write_run_partitions(
    table: PartitionedTable, df: DataFrame, counts_by_run: Mapping[str, int]
) -> None:
    """Write rows partitioned by ``run``, and drop the partitions of runs with zero rows in ``counts_by_run``."""
    if any(counts_by_run.values()):
        table.write(conform_to_schema(df, table.layout.schema))
    table.drop_partitions([(run,) for run, count in counts_by_run.items() if not count])


def write_quarantine(
    table: PartitionedTable,
    rejected_df: DataFrame,
    counts_by_run: Mapping[str, int],
    quarantined_at: datetime,
) -> None:
    """Write rejected rows, unmasked and with their ``reason``, using ``write_run_partitions``."""
    audit_cols = {
        "_quarantine_reason": F.col("reason"),
        "quarantined_at": timestamp_literal(quarantined_at),
    }
    write_run_partitions(table, rejected_df.withColumns(audit_cols), counts_by_run)


def write_outcomes(
    table: PartitionedTable, outcomes_df: DataFrame, context: str
) -> DataFrame:
    """Write rule outcomes, which must include a ``run`` column, and return all stored outcomes for ``context``."""
    table.write(
        conform_to_schema(
            outcomes_df.withColumn("context", F.lit(context)), OUTCOMES.schema
        )
    )
    return table.read_where(F.col("context") == context)


def write_metric(
    table: PartitionedTable,
    metric: str,
    values_by_run: Mapping[str, int],
    timestamp: datetime,
) -> None:
    """Write one data point per run in ``values_by_run``, in the schema that the alarms expect."""
    write_metric_points(
        table, [(metric, run, value) for run, value in values_by_run.items()], timestamp
    )


def write_metric_points(
    table: PartitionedTable,
    points: Iterable[tuple[str, str, int]],
    timestamp: datetime,
    dimension: str = JOB_NAME,
) -> None:
    """Write data points given as ``(metric, run, value)`` tuples."""
    rows = [
        (metric, dimension, str(timestamp), value, str(timestamp), run)
        for metric, run, value in points
    ]
    if rows:
        table.write(create_literal_df(table.spark, METRICS.schema.toDDL(), rows))
