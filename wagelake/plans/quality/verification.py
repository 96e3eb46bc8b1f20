"""Release checks for a published warehouse. The checks read the sinks without modifying them."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.dates import utc_now
from wagelake.functions.privacy import MASKED_COLUMNS, is_clear
from wagelake.operators.columns import conform_to_schema, create_literal_df
from wagelake.plans.loading.batch import Inputs, try_run_load
from wagelake.plans.quality.audits import audit_salaries
from wagelake.plans.quality.reconciliation import DEFAULT_THRESHOLD
from wagelake.plans.upkeep.lake import (
    summarise_lake_partitions,
    create_scratch_warehouse,
)
from wagelake.plans.upkeep.privacy import audit_masking
from wagelake.sinks import catalog, records
from wagelake.sinks.lake import PARTITION_COLUMNS, with_partition_columns
from wagelake.sinks.warehouse import (
    LAKE_TABLE,
    PROFILE_TABLE,
    STORED_PROFILE,
    Warehouse,
)
from wagelake.sources.tables import read_table

CHECKS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "view": catalog.open_catalog,
    "partitions": lambda warehouse: summarise_lake_partitions(
        warehouse.read(LAKE_TABLE)
    ),
    "masking": lambda warehouse: audit_masking(warehouse.read(LAKE_TABLE)),
    "salaries": lambda warehouse: audit_salaries(warehouse.read(PROFILE_TABLE)),
}

_RESULT_SCHEMA = (
    "source_rows bigint, lake_rows bigint, lake_partitions bigint, clear_rows bigint, "
    "profiles bigint, non_positive bigint, passed boolean"
)


def verify(warehouse: Warehouse, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Run the release checks, emit the mismatch metric and return one row of counts with a ``passed`` flag.

    A warehouse passes if its lake has no unmasked PII, no profile has a non-positive salary, and the
    profile count falls short of the current source row count by a fraction of at most ``threshold``.
    """
    has_unmasked_pii = reduce(or_, map(is_clear, MASKED_COLUMNS))
    partitions = with_partition_columns(warehouse.read(LAKE_TABLE)).groupBy(
        *PARTITION_COLUMNS
    )
    partitions = partitions.agg(
        F.count("*").alias("rows"), F.count_if(has_unmasked_pii).alias("clear")
    )
    lake_rows, lake_partitions, unmasked_rows = partitions.agg(
        F.zeroifnull(F.sum("rows")), F.count("*"), F.zeroifnull(F.sum("clear"))
    ).first()
    audit = CHECKS["salaries"](warehouse).first()
    source_rows = catalog.source_rows(warehouse)

    mismatch = (
        bool(source_rows) and (source_rows - audit.profiles) / source_rows > threshold
    )
    checked_at = utc_now()
    run_id = f"verification-{checked_at:%Y%m%dT%H%M%S%f}"
    records.write_metric(
        warehouse.metrics,
        records.RECONCILIATION_MISMATCH,
        {run_id: int(mismatch)},
        checked_at,
    )
    passed = not (unmasked_rows or audit.non_positive or mismatch)
    result_row = (
        source_rows,
        lake_rows,
        lake_partitions,
        unmasked_rows,
        audit.profiles,
        audit.non_positive,
        passed,
    )
    return create_literal_df(warehouse.spark, _RESULT_SCHEMA, [result_row])


def warehouse_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export on top of the existing lake and profile store, then run the release checks."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.profiles.reset(
        conform_to_schema(read_table(spark, data_dir, "profile_items"), STORED_PROFILE)
    )
    try_run_load(Inputs.from_directory(spark, data_dir), warehouse, "export")
    return verify(warehouse)
