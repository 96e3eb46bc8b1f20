"""Suppress erased employees in the source so that no load or replay reintroduces them."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import Folder
from wagelake.functions.text import empty_as_null
from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch, create_scratch_folder
from wagelake.sinks.requests import COMPLETED, PENDING
from wagelake.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SuppressionResult:
    """IDs of the redacted managers, and suppressed row counts for the export and each delivery."""

    hidden_managers: DataFrame
    withheld: dict[str, int]


def apply_suppression(
    export_df: DataFrame,
    updates_df: DataFrame,
    managers_df: DataFrame,
    requests_df: DataFrame,
    output_dir: str,
) -> SuppressionResult:
    """Write the three source tables to a new data directory, excluding employees who requested erasure.

    Their own rows are dropped. Managers with a matching email address have their name and email set to null,
    including on their direct reports' rows. Inputs are not modified; row counts are written to ``withheld.json``.
    """
    spark = export_df.sparkSession
    with Scratch(spark) as scratch:
        applicable_requests_df = requests_df.filter(
            F.col("status").isin(PENDING, COMPLETED)
        )
        suppressed_ids_df = scratch.keep(
            applicable_requests_df.select("employeeid").distinct()
        )
        delivery_label = F.concat(F.lit("delivery-"), F.col("delivery").cast("string"))
        source_df = export_df.select(
            "employeeid", "email", F.lit("export").alias("part")
        )
        source_df = source_df.union(
            updates_df.select("employeeid", "email", delivery_label)
        )
        suppressed_rows_df = scratch.keep(
            lookup_join(source_df, suppressed_ids_df, "employeeid", "left_semi")
        )

        emails_df = scratch.keep(
            suppressed_rows_df.select(_normalise_email("email")).distinct()
        )
        matched_managers_df = lookup_join(
            managers_df.select("managerid", _normalise_email("manageremail")),
            emails_df,
            "address",
            "left_semi",
        )
        hidden_managers_df = Scratch(spark).keep(
            matched_managers_df.select("managerid", F.lit(True).alias("manager_hidden"))
        )

        def write_redacted(table_name: str, df: DataFrame, *pii_columns: str) -> None:
            redacted_columns = {
                column: F.when(F.col("manager_hidden").isNull(), F.col(column))
                for column in pii_columns
            }
            redacted_df = (
                lookup_join(df, hidden_managers_df, "managerid")
                .withColumns(redacted_columns)
                .select(*df.columns)
            )
            redacted_df.write.parquet(f"{output_dir}/{table_name}.parquet")

        write_redacted(
            "raw_employees",
            lookup_join(export_df, suppressed_ids_df, "employeeid", "left_anti"),
            "manager",
        )
        write_redacted(
            "employee_updates",
            lookup_join(updates_df, suppressed_ids_df, "employeeid", "left_anti"),
            "manager",
        )
        write_redacted("raw_managers", managers_df, "managername", "manageremail")

        counts_df = (
            source_df.select("part")
            .distinct()
            .join(suppressed_rows_df.groupBy("part").count(), "part", "left")
        )
        withheld_counts = {"export": 0} | dict(
            counts_df.fillna(0).orderBy("part").collect()
        )
    log.info("Rows withheld: %s", withheld_counts)
    Folder(spark, output_dir).write_text(
        "withheld.json", json.dumps(withheld_counts, indent=2)
    )
    return SuppressionResult(hidden_managers_df, withheld_counts)


def _normalise_email(column: str) -> Column:
    return empty_as_null(F.lower(F.trim(column))).alias("address")


def apply_suppression_to_directory(
    spark: SparkSession, data_dir: str, output_dir: str
) -> SuppressionResult:
    tables = ("raw_employees", "employee_updates", "raw_managers", "erasure_requests")
    return apply_suppression(
        *(read_table(spark, data_dir, name) for name in tables), output_dir
    )


def erasure_suppression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply suppression to the source, write it to ``output_dir``, and return the remaining rows with manager names."""
    target_dir = output_dir or create_scratch_folder(spark, "screened")
    hidden_managers_df = apply_suppression_to_directory(
        spark, data_dir, target_dir
    ).hidden_managers
    export_df, updates_df, managers_df = (
        read_table(spark, target_dir, name)
        for name in ("raw_employees", "employee_updates", "raw_managers")
    )
    employees_df = export_df.unionByName(updates_df, allowMissingColumns=True)
    enriched_df = lookup_join(
        employees_df, managers_df.select("managerid", "managername"), "managerid"
    )
    flagged_df = lookup_join(
        enriched_df, hidden_managers_df, "managerid", keys_from=employees_df
    ).fillna({"manager_hidden": False})
    return flagged_df.select(
        "line_id",
        "employeeid",
        "email",
        "salary",
        "managerid",
        "manager",
        "managername",
        "manager_hidden",
    )
