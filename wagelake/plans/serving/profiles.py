"""Lookup service responses for point lookups and bulk requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.keys import employee_pk
from wagelake.operators.columns import drop_null_keys, create_literal_df
from wagelake.operators.enrich import filter_accepted, enrich
from wagelake.operators.profiles import (
    build_lookup_responses,
    to_profile_items,
    payload,
)
from wagelake.operators.skew import settled
from wagelake.operators.versions import filter_unique_keys
from wagelake.plans.loading.batch import Inputs
from wagelake.scratch import materialize, create_scratch_folder
from wagelake.sinks.layout import FORMAT_OPTIONS
from wagelake.sinks.warehouse import PROFILE_TABLE, Warehouse
from wagelake.sources.tables import read_table


def lookup_profiles(warehouse: Warehouse, employee_ids: Sequence[str]) -> DataFrame:
    """Look up a few ids in the published profile store, reading only the pages that may contain them."""
    requests = create_literal_df(
        warehouse.spark, "employee_id string", [(raw_id,) for raw_id in employee_ids]
    )
    items = warehouse.read(PROFILE_TABLE, requests.select(employee_pk("employee_id")))
    return build_lookup_responses(requests, items).select(
        "employee_id", "status", "body"
    )


def export_payloads(profiles: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per profile, nulls included, to a new folder, and read them back."""
    payloads = profiles.select(payload().alias("profile")).select("profile.*")
    payloads.write.options(**FORMAT_OPTIONS["json"]).json(path)
    return profiles.sparkSession.read.schema(payloads.schema).json(path)


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to the logged requests from the export's profiles. Duplicate employee ids get no profile."""
    inputs = Inputs.from_directory(spark, data_dir)
    requests = read_table(spark, data_dir, "lookup_requests").select(
        "request_id", "employee_id"
    )
    enriched = enrich(
        settled(filter_unique_keys(inputs.employees)),
        inputs.departments,
        inputs.managers,
        peers=drop_null_keys(inputs.employees),
    )
    lookup_results = build_lookup_responses(
        settled(requests.distinct()), to_profile_items(filter_accepted(enriched))
    )
    output_fields = (
        "Name",
        "Department",
        "Manager",
        "Salary",
        "CompaRatio",
        "HighestTitleSalary",
        "RequiresReview",
    )
    responses = lookup_results.select(
        "request_id",
        "status",
        "error",
        *(F.col("profile")[field].alias(field.lower()) for field in output_fields),
        "body",
    )
    return materialize(responses).drop("body")


def profile_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the service's 15-field profile of every publishable employee as JSON lines."""
    inputs = Inputs.from_directory(spark, data_dir)
    enriched = enrich(
        drop_null_keys(inputs.employees), inputs.departments, inputs.managers
    )
    path = f"{create_scratch_folder(spark, 'export')}/profiles"
    return export_payloads(to_profile_items(filter_accepted(enriched)), path)
