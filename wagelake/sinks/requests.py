"""The warehouse's erasure requests, which every load checks before writing personal data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.sinks.layout import Layout
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import Warehouse

PENDING, COMPLETED = "PENDING", "COMPLETED"
REQUEST_TABLE = "erasure_requests"
REQUEST_KEYS = ("employeeid", "requested_at")

SUPPRESSED_COLUMN = "_withheld"


def request_table(warehouse: Warehouse) -> PartitionedTable:
    layout = Layout.keyed(
        schemas.TABLES["erasure_requests"], "employeeid", warehouse.buckets
    )
    return warehouse.table(REQUEST_TABLE, layout)


def get_erasure_employee_ids(warehouse: Warehouse) -> DataFrame:
    """Return the distinct IDs of employees with a pending or completed erasure request."""
    return _get_employee_ids_by_status(warehouse, PENDING, COMPLETED)


def with_suppression_flag(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``SUPPRESSED_COLUMN``, a non-null flag that is true if the employee's erasure is completed.

    Pending requests may still be rejected, so they are left to ``process_erasure_requests``.
    """
    if not warehouse.has(REQUEST_TABLE):
        return df.withColumn(SUPPRESSED_COLUMN, F.lit(False))
    erased_df = _get_employee_ids_by_status(warehouse, COMPLETED).withColumn(
        SUPPRESSED_COLUMN, F.lit(True)
    )
    return lookup_join(df, erased_df, "employeeid").fillna({SUPPRESSED_COLUMN: False})


def _get_employee_ids_by_status(warehouse: Warehouse, *statuses: str) -> DataFrame:
    requests_df = (
        request_table(warehouse).read().filter(F.col("status").isin(*statuses))
    )
    return settled(requests_df.select("employeeid").distinct())
