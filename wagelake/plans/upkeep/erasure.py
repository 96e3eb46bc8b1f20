"""Process right-to-erasure requests and audit them for residual data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.dates import timestamp_literal, seconds_interval
from wagelake.functions.keys import employee_id_in, employee_pk
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.plans.upkeep.lake import create_scratch_warehouse
from wagelake.plans.upkeep.privacy import ensure_masked
from wagelake.plans.upkeep.strays import StrayDataError, stray_rows
from wagelake.schemas import LONG, TEXT, TIMESTAMP
from wagelake.scratch import Scratch, materialize_for_step
from wagelake.sinks.layout import Layout
from wagelake.sinks.merge import delete_keys, upsert
from wagelake.sinks.requests import COMPLETED, PENDING, REQUEST_KEYS, request_table
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import (
    LAKE_INDEX_TABLE,
    LAKE_TABLE,
    PROFILE_TABLE,
    QUARANTINE_TABLE,
    REFUSED_TABLE,
    VERSION_TABLE,
    Warehouse,
)
from wagelake.sources.tables import read_table

# Tables other than the two sinks that store per-employee rows.
_AUXILIARY_TABLES = (LAKE_INDEX_TABLE, VERSION_TABLE, QUARANTINE_TABLE, REFUSED_TABLE)

_COUNT_COLUMNS = (
    "requests_closed",
    "lake_rows_removed",
    "partitions_touched",
    "items_removed",
)
_RECEIPT_SCHEMA = schemas.schema(
    employeeid=LONG, requested_at=TIMESTAMP, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def receipt_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of deletion counts, keyed by employee and latest request time."""
    layout = Layout.keyed(_RECEIPT_SCHEMA, "employeeid", warehouse.buckets)
    return warehouse.table("erasure_receipts", layout)


def register_erasure_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Insert new erasure requests. Existing requests keep their status."""
    table = request_table(warehouse)
    with Scratch(warehouse.spark) as scratch:
        new_requests = requests.join(table.read(), list(REQUEST_KEYS), "left_anti")
        upsert(table, scratch.keep(new_requests), REQUEST_KEYS)


def process_erasure_requests(warehouse: Warehouse) -> int:
    """Delete all employees with a pending request from the warehouse, and return their count.

    This covers both sinks, the lake index, delivery versions, the quarantine and refused deliveries.
    Receipts are written first and requests are closed last. After an interruption, a retry finds the
    same requests pending, completes them, and keeps the counts from the first attempt.

    A request stays pending if the employee still appears in an orphaned folder from an interrupted run.
    ``StrayDataError`` is raised with those folders after all other work is complete.
    """
    lake = warehouse.lake
    store = warehouse.profiles
    requests = request_table(warehouse)
    with Scratch(warehouse.spark) as scratch:
        pending = scratch.keep(requests.read().filter(F.col("status") == PENDING))
        employees, metrics = scratch.keep_and_measure(
            pending.groupBy("employeeid").agg(
                F.max("requested_at").alias("requested_at"),
                F.count("*").alias("requests_closed"),
            ),
            people=F.count("*"),
        )
        if not metrics["people"]:
            return 0
        ids = employees.select("employeeid")
        profile_keys = employees.select(employee_pk().alias(store.layout.bucket_by))

        lake_matches = lookup_join(lake.read(), ids, "employeeid", "left_semi")
        partition_counts = scratch.keep(
            lake_matches.groupBy("employeeid", *lake.layout.partition_by).count()
        )
        items = lookup_join(
            store.read(profile_keys), profile_keys, profile_keys.columns, "left_semi"
        )
        _record_receipts(receipt_table(warehouse), employees, partition_counts, items)

        affected_partitions = lake.partitions_of(partition_counts)
        if affected_partitions:
            affected_df = lake.read(affected_partitions)
            lake.replace(
                ensure_masked(lookup_join(affected_df, ids, "employeeid", "left_anti")),
                within=affected_partitions,
                expected_rows=affected_df.count()
                - partition_counts.agg(F.sum("count")).first()[0],
            )
        for name in filter(warehouse.has, _AUXILIARY_TABLES):
            delete_keys(warehouse.files_of(name), ids)
        store.delete(profile_keys)

        residual_ids_by_folder = _find_residual_data(warehouse, ids, scratch)
        for residual_ids in residual_ids_by_folder.values():
            pending = lookup_join(pending, residual_ids, "employeeid", "left_anti")
        upsert(requests, pending.withColumn("status", F.lit(COMPLETED)), REQUEST_KEYS)
    if residual_ids_by_folder:
        raise StrayDataError(
            "Some erasure requests stay pending", list(residual_ids_by_folder)
        )
    return metrics["people"]


def _find_residual_data(
    warehouse: Warehouse, ids: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Map orphaned folders to the ``ids`` they contain. Unreadable folders are assumed to contain all of them."""
    targets = [
        (name, schemas.schema(employeeid=LONG), F.col("employeeid"))
        for name in (LAKE_TABLE, *_AUXILIARY_TABLES)
    ]
    targets.append((PROFILE_TABLE, schemas.schema(pk=TEXT), employee_id_in("pk")))
    residual_ids_by_folder = {}
    for table, schema, key in targets:
        for folder, df in stray_rows(warehouse, table, schema):
            matched_ids = (
                ids
                if df is None
                else ids.join(
                    df.select(key.alias("employeeid")), "employeeid", "left_semi"
                )
            )
            if not (matched_ids := scratch.keep(matched_ids)).isEmpty():
                residual_ids_by_folder[folder] = matched_ids
    return residual_ids_by_folder


def _record_receipts(
    receipts: PartitionedTable,
    employees: DataFrame,
    partition_counts: DataFrame,
    items: DataFrame,
) -> None:
    lake_counts = partition_counts.groupBy("employeeid").agg(
        F.sum("count").alias("lake_rows_removed"),
        F.count("*").alias("partitions_touched"),
    )
    item_counts = items.groupBy(employee_id_in("pk").alias("employeeid")).agg(
        F.count("*").alias("items_removed")
    )
    deletion_counts = employees.join(lake_counts, "employeeid", "left").join(
        item_counts, "employeeid", "left"
    )
    new_receipts = deletion_counts.fillna(0, _COUNT_COLUMNS).join(
        receipts.read(), list(REQUEST_KEYS), "left_anti"
    )
    upsert(receipts, materialize_for_step(new_receipts), REQUEST_KEYS)


def erasure_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending erasure requests to the lake and the profile store, and return the receipts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    items = read_table(spark, data_dir, "profile_items")
    warehouse.store(PROFILE_TABLE, items.schema, ["pk", "sk"]).reset(items)
    request_table(warehouse).write(read_table(spark, data_dir, "erasure_requests"))
    process_erasure_requests(warehouse)
    return receipt_table(warehouse).read().select("employeeid", *_COUNT_COLUMNS)


def erasure_backlog(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2026-03-01",
    days_allowed: int = 30,
) -> DataFrame:
    """List employees with pending erasure requests, oldest request first, and flag those overdue.

    The deadline is based on an employee's earliest pending request; later requests do not reset it.
    """
    requests = read_table(spark, data_dir, "erasure_requests")
    pending = requests.filter(
        (F.col("status") == PENDING)
        & (F.col("requested_at") <= timestamp_literal(as_of))
    )
    first_requested_at = F.min("requested_at")
    due_at = first_requested_at + seconds_interval(days_allowed * 24 * 3600)
    backlog = pending.groupBy("employeeid").agg(
        F.count("*").alias("pending_requests"),
        first_requested_at.alias("waiting_since"),
        due_at.alias("due_at"),
        (due_at < timestamp_literal(as_of)).alias("overdue"),
    )
    return backlog.orderBy("waiting_since", "employeeid")


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report residual row counts and their severity for each employee whose erasure is marked as completed.

    Rows left in the source matter because a replay would restore the employee's data.
    """
    requests = read_table(spark, data_dir, "erasure_requests").filter(
        F.col("status") == COMPLETED
    )
    erased = settled(
        requests.groupBy("employeeid").agg(F.min("requested_at").alias("requested_at"))
    )

    targets = [
        ("source_rows", "raw_employees", F.col("employeeid")),
        ("source_rows", "employee_updates", F.col("employeeid")),
        ("lake_rows", "lake_employees", F.col("employeeid")),
        ("store_items", "profile_items", employee_id_in("pk")),
        ("quarantine_rows", "quarantine_records", F.col("employeeid")),
    ]
    occurrences = reduce(
        lambda acc, df: acc.union(df),
        (
            read_table(spark, data_dir, table).select(
                key.alias("employeeid"), F.lit(location).alias("place")
            )
            for location, table, key in targets
        ),
    )
    count_columns = list(dict.fromkeys(location for location, _, _ in targets))
    residual_counts = (
        lookup_join(occurrences, erased.select("employeeid"), "employeeid", "left_semi")
        .groupBy("employeeid")
        .agg(
            *(
                F.count_if(F.col("place") == location).alias(location)
                for location in count_columns
            )
        )
    )
    status = (
        F.when(F.col("lake_rows") + F.col("store_items") > 0, "in_sinks")
        .when(F.col("source_rows") > 0, "in_source")
        .when(F.col("quarantine_rows") > 0, "in_quarantine")
        .otherwise("erased")
    )
    return (
        erased.join(residual_counts, "employeeid", "left")
        .fillna(0, count_columns)
        .withColumn("status", status)
    )
