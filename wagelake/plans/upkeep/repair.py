"""Restore missing lake rows from the profile store, without reloading the source."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions import pay
from wagelake.functions.dates import parse_leading_date, timestamp_literal, utc_now
from wagelake.functions.keys import is_profile
from wagelake.functions.privacy import MASKED_COLUMNS
from wagelake.functions.text import empty_as_null
from wagelake.operators.columns import conform_to_schema
from wagelake.operators.joins import join_on, lookup_join
from wagelake.operators.profiles import ATTRIBUTE_NAMES
from wagelake.plans.upkeep.lake import create_scratch_warehouse
from wagelake.plans.upkeep.privacy import ensure_masked
from wagelake.scratch import Scratch
from wagelake.sinks.lake import PARTITION_COLUMNS, as_lake_rows, with_partition_columns
from wagelake.sinks.layout import Partition
from wagelake.sinks.requests import get_erasure_employee_ids, request_table
from wagelake.sinks.warehouse import (
    LAKE_TABLE,
    PROFILE_TABLE,
    STORED_PROFILE,
    Warehouse,
)
from wagelake.sources.tables import read_table

# Reasons a profile can be missing from its lake partition.
LOST = "lost"
ERASED = "erased"
UNPUBLISHABLE = "unpublishable"

_LAKE_JOIN_KEYS = ["employeeid", *PARTITION_COLUMNS]


@dataclass(frozen=True)
class RepairReport:
    """Restored rows are stamped with ``written_at``. ``still_absent`` counts the profiles still missing, by reason."""

    restored: int
    partitions: set[Partition]
    written_at: datetime
    still_absent: dict[str, int]


def find_profiles_missing_from_lake(warehouse: Warehouse) -> DataFrame:
    """Return the profiles missing from their lake partition, as enriched rows with a ``reason`` column."""
    profiles_df = with_partition_columns(
        to_enriched_rows(warehouse.read(PROFILE_TABLE))
    )
    lake_keys_df = (
        with_partition_columns(warehouse.read(LAKE_TABLE))
        .select(*_LAKE_JOIN_KEYS)
        .distinct()
    )
    # Profiles with a null ID always count as missing; keep them out of the join to avoid skew.
    has_id = F.col("employeeid").isNotNull()
    missing_df = join_on(
        profiles_df.filter(has_id), lake_keys_df, _LAKE_JOIN_KEYS, "left_anti"
    ).union(profiles_df.filter(~has_id))
    flagged_df = lookup_join(
        missing_df,
        get_erasure_employee_ids(warehouse).withColumn("reason", F.lit(ERASED)),
        "employeeid",
    )
    is_publishable = pay.is_paid_employee() & F.col("deptid").isNotNull()
    return flagged_df.withColumn(
        "reason",
        F.coalesce("reason", F.when(is_publishable, LOST), F.lit(UNPUBLISHABLE)),
    )


def repair_lake(warehouse: Warehouse) -> RepairReport:
    """Restore each lost profile to the lake as a complete, masked row, then reconcile the two sinks again.

    Employees with a pending or completed erasure request are never restored. Only partitions that gain rows are
    rewritten, and any unmasked PII in them is hashed. No rows are removed, and the store is not modified.
    """
    lake = warehouse.existing(LAKE_TABLE)
    written_at = utc_now()
    rewritten_partitions = set()
    with Scratch(warehouse.spark) as scratch:
        lost_df = as_lake_rows(
            find_profiles_missing_from_lake(warehouse).filter(F.col("reason") == LOST),
            written_at,
            lake.layout,
        )
        lost_df, metrics = scratch.keep_and_measure(lost_df, rows=F.count("*"))
        if metrics["rows"]:
            existing_df = lake.read(lake.partitions_of(lost_df))
            repaired_df = ensure_masked(existing_df).unionByName(lost_df)
            rewritten_partitions = lake.replace(
                repaired_df, expected_rows=existing_df.count() + metrics["rows"]
            )
        still_absent = dict(
            find_profiles_missing_from_lake(warehouse)
            .groupBy("reason")
            .count()
            .collect()
        )
    return RepairReport(metrics["rows"], rewritten_partitions, written_at, still_absent)


def to_enriched_rows(items_df: DataFrame) -> DataFrame:
    """Convert stored profiles to enriched rows, reverting attribute names and the ``''`` and 0 null placeholders."""
    column_map = {attribute: name for name, attribute in ATTRIBUTE_NAMES.items()} | {
        "LastRun": "last_run"
    }
    df = conform_to_schema(
        items_df.filter(is_profile()), STORED_PROFILE
    ).withColumnsRenamed(column_map)
    df = df.withColumns(
        {
            field.name: empty_as_null(field.name)
            for field in df.schema
            if field.dataType == schemas.TEXT
        }
    )
    return df.withColumns(
        {
            "hiredate": parse_leading_date("hiredate"),
            "minsalaryrange": F.nullifzero("minsalaryrange"),
        }
    )


def lake_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the existing lake from the profile store and return its rows with ``restored`` and ``rewritten`` flags."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    items_df = read_table(spark, data_dir, "profile_items")
    warehouse.store(PROFILE_TABLE, items_df.schema, ["pk", "sk"]).reset(items_df)
    request_table(warehouse).write(read_table(spark, data_dir, "erasure_requests"))
    report = repair_lake(warehouse)
    lake = warehouse.lake
    flag_columns = {
        "restored": F.col("written_at") == timestamp_literal(report.written_at),
        "rewritten": lake.lies_in(report.partitions),
    }
    flagged_df = with_partition_columns(lake.read()).withColumns(flag_columns)
    return flagged_df.select(*_LAKE_JOIN_KEYS, "salary", *MASKED_COLUMNS, *flag_columns)
