"""Find people recorded under multiple employee ids, which the uniqueness rule cannot detect."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.dates import parse_leading_date
from wagelake.functions.text import normalize_join_key
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.components import connected_components, link_to_min_node
from wagelake.operators.joins import lookup_join
from wagelake.sources.tables import read_table


def cluster_people(employees: DataFrame) -> DataFrame:
    """Cluster employee ids that match, directly or transitively, on email or on name, city and hire date.

    Matching ignores case and surrounding spaces, and missing values never match. Each cluster is
    identified by its smallest id. Ids with no match are excluded.
    """
    hire_date = parse_leading_date("hiredate").cast("string")
    match_rules = [
        [normalize_join_key("email")],
        [
            normalize_join_key("firstname"),
            normalize_join_key("lastname"),
            normalize_join_key("city"),
            hire_date,
        ],
    ]
    match_keys = [
        F.when(
            reduce(and_, (column.isNotNull() for column in columns)),
            F.to_json(F.array(*columns)),
        )
        for columns in match_rules
    ]
    node_keys = drop_null_keys(employees).select(
        F.col("employeeid").alias("node"), F.explode(F.array(*match_keys)).alias("key")
    )
    clusters = connected_components(
        link_to_min_node(node_keys.filter(F.col("key").isNotNull()))
    )
    clusters = clusters.select(
        F.col("node").alias("employeeid"), F.col("component").alias("cluster_id")
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(clusters, cluster_sizes, "cluster_id")


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of employee ids in the export that belong to the same person."""
    return cluster_people(read_table(spark, data_dir, "raw_employees"))
