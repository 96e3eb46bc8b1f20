"""Data quality rulesets and per-delivery quality gate reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.functions import pay
from wagelake.operators import rules
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.enrich import with_department
from wagelake.operators.joins import lookup_join
from wagelake.operators.rules import Rule
from wagelake.operators.skew import settled
from wagelake.sinks import records
from wagelake.sinks.warehouse import Warehouse
from wagelake.sources.tables import read_table


def strict_rules() -> list[Rule]:
    """Return a zero-tolerance ruleset. Each rule's observed value is its number of failing rows."""
    return [
        rules.is_complete("employeeid"),
        rules.all_rows("salary_above_zero", F.col("salary") > 0),
        rules.has_no_duplicate_rows("employeeid"),
    ]


def payroll_rules() -> list[Rule]:
    """Return payroll sanity checks written as custom SQL, the same way users add their own rules."""
    shared_emails_sql = """
        SELECT count(*) FROM (
            SELECT email FROM primary WHERE email <> ''
            GROUP BY email HAVING min(employeeid) <> max(employeeid)
        )
    """
    return [
        rules.custom_sql(
            "negative_salaries", "SELECT count(*) FROM primary WHERE salary < 0", "=", 0
        ),
        rules.custom_sql("shared_emails", shared_emails_sql, "=", 0),
        rules.custom_sql("mean_salary", "SELECT avg(salary) FROM primary", ">", 30000),
    ]


def validate_deliveries(
    updates: DataFrame, ruleset: Sequence[Rule], warehouse: Warehouse, context: str
) -> DataFrame:
    """Evaluate the rules on each delivery, store the outcomes under ``context`` and return them."""
    outcomes = rules.evaluate_rules(
        updates, ruleset, by=["delivery"]
    ).withColumnRenamed("delivery", "run")
    stored = records.write_outcomes(warehouse.outcomes, outcomes, context)
    delivery = F.col("run").cast("int").alias("delivery")
    return stored.select(delivery, "rule", "observed", "outcome", "gate_passed")


def dq_evaluate(
    spark: SparkSession,
    data_dir: str,
    ruleset: Sequence[Rule] | None = None,
    context: str = "deliveries",
) -> DataFrame:
    """Evaluate ``ruleset`` (the load rules by default) on all rows of each delivery."""
    updates = read_table(spark, data_dir, "employee_updates")
    return validate_deliveries(
        updates,
        ruleset or rules.default_load_rules(),
        Warehouse.scratch(spark),
        context,
    )


def dq_strict_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the strict ruleset on the export.

    Pass the result to ``rules.enforce_quality_gate`` to stop on a failure.
    """
    outcomes = rules.evaluate_rules(
        read_table(spark, data_dir, "raw_employees"), strict_rules()
    )
    failing_rows = F.col("observed").cast("bigint").alias("failing_rows")
    return outcomes.select("rule", "total_rows", failing_rows, "outcome")


def dq_custom_rules(
    spark: SparkSession, data_dir: str, ruleset: Sequence[Rule] | None = None
) -> DataFrame:
    """Evaluate custom SQL rules on the export rows with a non-null id."""
    employees = drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    return rules.evaluate_rules(employees, ruleset or payroll_rules()).select(
        "rule", "observed", "outcome"
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by load outcome for the export and each delivery. The six outcomes sum to ``raw_rows``."""
    departments = read_table(spark, data_dir, "raw_departments")

    def count_outcomes(table: str, source: str, group_cols: Sequence[str]) -> DataFrame:
        enriched = with_department(read_table(spark, data_dir, table), departments)
        reason = pay.reject_reason()
        non_null_id_count = F.count("employeeid")
        negative_salary_count = F.count_if(
            F.col("employeeid").isNotNull() & (F.col("salary") < 0)
        )
        gate_passed = (non_null_id_count == F.count_distinct("employeeid")) & (
            negative_salary_count == 0
        )
        outcome_conditions = {
            "null_salary": reason == pay.REASON_NULL_SALARY,
            "unmatched_dept": reason == pay.REASON_NO_BAND,
            "zero_salary": reason == pay.REASON_NON_POSITIVE_SALARY,
            "published": reason.isNull(),
        }
        return enriched.groupBy(*group_cols).agg(
            F.lit(source).alias("source"),
            F.count("*").alias("raw_rows"),
            gate_passed.alias("gate_passed"),
            (F.count("*") - non_null_id_count).alias("dropped"),
            F.when(gate_passed, 0).otherwise(non_null_id_count).alias("blocked"),
            *(
                F.when(gate_passed, F.count_if(condition)).otherwise(0).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )

    deliveries = count_outcomes("employee_updates", "update", ["delivery"])
    ledger = deliveries.unionByName(count_outcomes("raw_employees", "export", []), True)
    return ledger.select("source", *ledger.drop("source").columns)


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are duplicated within a delivery, and flag those whose rows conflict.

    Duplicates are detected on the key columns alone, so only their rows are compared in full.
    """
    keys = ["delivery", "employeeid"]
    updates = drop_null_keys(read_table(spark, data_dir, "employee_updates"))
    duplicate_keys = settled(
        updates.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    versions = (
        lookup_join(updates, duplicate_keys, keys, "left_semi")
        .groupBy("delivery", *schemas.EMPLOYEE.names)
        .agg(F.count("*").alias("copies"), F.max("line_id").alias("line_id"))
    )
    return versions.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        (F.count("*") > 1).alias("conflicting"),
        F.max("line_id").alias("last_line_id"),
    )
