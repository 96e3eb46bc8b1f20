"""PII masking and privacy audits for the lake and shared extracts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions.privacy import MASKED_COLUMNS, digest_once, is_clear
from wagelake.operators.columns import pseudonymize
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.plans.upkeep.lake import create_scratch_warehouse
from wagelake.plans.upkeep.strays import StrayDataError, stray_rows
from wagelake.sinks.lake import PARTITION_COLUMNS, with_partition_columns
from wagelake.sinks.layout import Partition
from wagelake.sinks.table import PartitionedTable
from wagelake.sinks.warehouse import LAKE_TABLE, Warehouse
from wagelake.sources.tables import read_table


def audit_masking(df: DataFrame, columns: Sequence[str] = MASKED_COLUMNS) -> DataFrame:
    """Count the unmasked (non-digest) values in each column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked"),
            F.min(F.length(name)).alias("min_length"),
            F.max(F.length(name)).alias("max_length"),
            F.count_if(is_clear(name)).alias("clear_values"),
        )
        for name in columns
    ]
    audit = df.agg(F.array(*column_stats).alias("results")).select(F.inline("results"))
    return audit.withColumn("passed", F.col("clear_values") == 0)


def ensure_masked(df: DataFrame) -> DataFrame:
    """Hash any cleartext values remaining in ``MASKED_COLUMNS``."""
    return df.withColumns({name: digest_once(name) for name in MASKED_COLUMNS})


def remask(lake: PartitionedTable) -> set[Partition]:
    """Rewrite the partitions that contain cleartext, verify that none remains, and return them."""
    has_cleartext = reduce(or_, map(is_clear, MASKED_COLUMNS))
    affected_partitions = lake.partitions_of(lake.read().filter(has_cleartext))
    if affected_partitions:
        affected_df = lake.read(affected_partitions)
        lake.replace(ensure_masked(affected_df), expected_rows=affected_df.count())
        if not lake.read(affected_partitions).filter(has_cleartext).isEmpty():
            raise RuntimeError(f"{lake.name} still holds clear text after its repair")
    return affected_partitions


def remask_warehouse(warehouse: Warehouse) -> set[Partition]:
    """``remask`` the lake, and raise ``StrayDataError`` if folders left by interrupted runs may contain cleartext."""
    rewritten_partitions = remask(warehouse.lake)
    has_cleartext = reduce(or_, map(is_clear, MASKED_COLUMNS))
    orphaned_data = stray_rows(
        warehouse,
        LAKE_TABLE,
        schemas.schema(**dict.fromkeys(MASKED_COLUMNS, schemas.TEXT)),
    )
    suspect_folders = [
        folder
        for folder, df in orphaned_data
        if df is None or not df.filter(has_cleartext).isEmpty()
    ]
    if suspect_folders:
        raise StrayDataError(
            "The lake is masked, but clear text may remain", suspect_folders
        )
    return rewritten_partitions


def masking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lake for unmasked last names and email addresses."""
    return audit_masking(read_table(spark, data_dir, "lake_employees"))


def lake_remask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the lake after a masking incident, and return its rows."""
    lake = create_scratch_warehouse(spark, data_dir).lake
    is_rewritten = lake.lies_in(remask(lake)).alias("rewritten")
    lake_df = with_partition_columns(lake.read())
    return lake_df.select(
        "employeeid", *PARTITION_COLUMNS, *MASKED_COLUMNS, is_rewritten
    )


def pseudonymize_export(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("firstname", "lastname", "email", "manager"),
    salt: str = "extract-2026",
) -> DataFrame:
    """Return an extract with ``columns`` hashed but still groupable. Use a secret salt when sharing it."""
    masked_df = pseudonymize(
        read_table(spark, data_dir, "raw_employees"), columns, salt
    )
    return masked_df.select(
        *dict.fromkeys(["employeeid", *columns, "jobtitle", "salary"])
    )


def reidentification_risk(
    spark: SparkSession, data_dir: str, crowd: int = 5
) -> DataFrame:
    """Count the employees per department who could be re-identified from the lake's unmasked columns.

    Employees with the same department, title, city and hire year form an equivalence class. An employee
    is at risk in a class smaller than ``crowd``, the k in k-anonymity (Sweeney, 2002).
    """
    quasi_identifiers = ["deptid", "jobtitle", "city", "year"]
    lake_df = with_partition_columns(read_table(spark, data_dir, "lake_employees"))
    members = settled(lake_df.select(*quasi_identifiers, "employeeid").distinct())
    groups = settled(
        members.groupBy(*quasi_identifiers).agg(F.count("*").alias("size"))
    )

    small_groups = groups.filter(F.col("size") < crowd)
    employee_risk = (
        lookup_join(members, small_groups, quasi_identifiers, nulls_match=True)
        .groupBy("deptid", "employeeid")
        .agg(F.min("size").alias("size"))
    )
    risk_counts = employee_risk.groupBy("deptid").agg(
        F.count("*").alias("people"),
        F.count_if(F.col("size") == 1).alias("singled_out"),
        F.count("size").alias("at_risk"),
    )
    group_stats = groups.groupBy("deptid").agg(
        F.count("*").alias("group_count"), F.min("size").alias("smallest_group")
    )
    return group_stats.join(risk_counts, "deptid")
