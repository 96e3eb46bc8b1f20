"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from tests.comparison import assert_matches_sql
from tests.statements import STATEMENTS
from wagelake.queries import QUERIES

# Approximations, models, scores and metrics, which other test modules cover.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_lookups",
    "approx_salary_percentiles",
    "department_imputation",
    "fuzzy_person_matching",
    "job_title_standardisation",
    "metered_reports",
    "pay_anomaly_scores",
    "pay_band_model",
    "salary_model",
}

# These publish nothing when IDs are duplicated, so they also need input that passes the quality gate.
GATED_QUERIES = (
    "employee_batch_load",
    "profile_store_load",
    "quarantine_load",
    "csv_landing_load",
    "full_replay",
    "incremental_profile_load",
    "incremental_lake_merge",
    "run_ledger",
    "warehouse_verification",
    "monitored_load",
    "delivery_rollback",
)


def test_every_query_has_reference_sql_or_is_exempt():
    assert QUERIES.keys() - STATEMENTS.keys() == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_salted_hot_keys(
    spark, repeated_dir, large_input_plans, configure, name
):
    # This time zone has a half-hour UTC offset and a DST transition within the data's date range.
    configure("spark.sql.session.timeZone", "America/St_Johns")
    assert_matches_sql(
        QUERIES[name](spark, repeated_dir), STATEMENTS[name], repeated_dir
    )


@pytest.mark.parametrize("name", GATED_QUERIES)
def test_matches_sql_on_edge_cases_that_pass_quality_gate(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name == "source_row_count":
        with pytest.raises(FileNotFoundError):
            QUERIES[name](spark, empty_dir)
    elif name == "metered_reports":
        assert [
            row.result_rows for row in QUERIES[name](spark, empty_dir).collect()
        ] == [0] * 6
    elif name in STATEMENTS:
        assert_matches_sql(QUERIES[name](spark, empty_dir), STATEMENTS[name], empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
