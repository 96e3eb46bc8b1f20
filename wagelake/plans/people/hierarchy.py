"""Derive the management hierarchy from the flat tables.

Managers have no parent key, but most are also employees. A manager's parent is the manager of the
employee with the same email address. The resulting chains can have any depth and may contain cycles.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.functions.text import normalize_join_key
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.forest import Forest
from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch, materialize
from wagelake.sources.tables import read_table


def build_reporting_edges(employees: DataFrame, managers: DataFrame) -> DataFrame:
    """Map each manager (``node``) to their own manager (``parent``), using the smallest known id if several match."""
    employee_emails = employees.select(
        normalize_join_key("email").alias("address"), "managerid"
    )
    employee_emails = employee_emails.filter(F.col("address").isNotNull())
    matched_df = lookup_join(
        employee_emails, managers.select("managerid"), "managerid", "left_semi"
    )
    parents = matched_df.groupBy("address").agg(F.min("managerid").alias("parent"))
    nodes = managers.withColumns(
        {"node": F.col("managerid"), "address": normalize_join_key("manageremail")}
    )
    return lookup_join(nodes, parents, "address").select("node", "parent", "isactive")


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's parent, root and depth, and whether they are in or below a cycle."""
    employees, managers = _read_employees_and_managers(spark, data_dir)
    with Scratch(spark) as scratch:
        forest = Forest(build_reporting_edges(employees, managers), scratch)
        status = (
            F.when(F.col("root").isNotNull(), "rooted")
            .when(F.col("loop").isNotNull(), "in_loop")
            .otherwise("below_loop")
        )
        chains = forest.roots().join(forest.loops(), "node", "left")
        return materialize(
            chains.select(
                F.col("node").alias("managerid"),
                F.col("parent").alias("boss_id"),
                F.col("root").alias("root_id"),
                F.col("depth").cast("int").alias("depth"),
                status.alias("status"),
            )
        )


def org_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up manager count, headcount and payroll over each manager's entire subtree."""
    employees, managers = _read_employees_and_managers(spark, data_dir)
    team_totals = (
        employees.filter(pay.is_paid_employee())
        .groupBy("managerid")
        .agg(F.count("*").alias("headcount"), F.sum("salary").alias("payroll"))
    )
    node_values = managers.select(
        "managerid", F.lit(1).cast("bigint").alias("managers")
    )
    node_values = (
        node_values.join(team_totals, "managerid", "left")
        .fillna(0)
        .withColumnRenamed("managerid", "node")
    )
    with Scratch(spark) as scratch:
        forest = Forest(build_reporting_edges(employees, managers), scratch)
        totals = forest.subtree_totals(
            scratch.keep(node_values), ["managers", "headcount", "payroll"]
        )
        return materialize(totals.withColumnRenamed("node", "managerid"))


def nearest_active_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each inactive manager's nearest active ancestor, who takes over their reviews.

    Every active manager's parent edge is removed, so that ancestor is the tree's root, if the root is active.
    """
    employees, managers = _read_employees_and_managers(spark, data_dir)
    edges = build_reporting_edges(employees, managers)
    pruned_edges = edges.withColumn(
        "parent", F.when(pay.lacks_active_manager(), F.col("parent"))
    )
    active_managers = managers.filter(~pay.lacks_active_manager()).select(
        F.col("managerid").alias("root"), F.col("managerid").alias("escalate_to")
    )
    inactive_managers = managers.filter(pay.lacks_active_manager()).select("managerid")
    team_sizes = drop_null_keys(employees).groupBy("managerid").count()
    with Scratch(spark) as scratch:
        roots = (
            Forest(pruned_edges, scratch).roots().withColumnRenamed("node", "managerid")
        )
        escalations = lookup_join(
            roots.join(inactive_managers, "managerid", "left_semi"),
            active_managers,
            "root",
        )
        levels_up = F.when(F.col("escalate_to").isNotNull(), F.col("depth").cast("int"))
        return materialize(
            escalations.join(team_sizes, "managerid", "left").select(
                "managerid",
                "escalate_to",
                levels_up.alias("levels_up"),
                F.zeroifnull("count").alias("affected_employees"),
            )
        )


def _read_employees_and_managers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_employees"), read_table(
        spark, data_dir, "raw_managers"
    )
