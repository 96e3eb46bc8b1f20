"""A k-anonymous salary extract, built by suppressing quasi-identifiers (Sweeney, 2002)."""

import json
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import Folder
from wagelake.operators.joins import lookup_join
from wagelake.scratch import Scratch, create_scratch_folder
from wagelake.sinks.lake import with_partition_columns
from wagelake.sources.tables import read_table

log = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ("city", "year", "jobtitle", "deptid")


def write_anonymous_extract(
    lake_df: DataFrame,
    output_dir: str,
    traits: Sequence[str] = QUASI_IDENTIFIERS,
    crowd: int = 5,
) -> DataFrame:
    """Write and return salaries, suppressing ``traits`` until each group has at least ``crowd`` employees.

    Each level suppresses the next quasi-identifier in ``traits`` for the remaining rows; ``hidden`` is the number
    suppressed. Rows still below the threshold after full suppression are withheld. ``release.json`` has the counts.
    """
    if (
        not traits
        or len(set(traits)) < len(traits)
        or set(traits) - set(QUASI_IDENTIFIERS)
    ):
        raise ValueError(f"Traits must be some of {QUASI_IDENTIFIERS}, each once")
    spark, traits = lake_df.sparkSession, list(traits)
    df = with_partition_columns(lake_df).select(*traits, "employeeid", "salary")
    with Scratch(spark) as scratch:
        # Rows with the same quasi-identifiers get the same suppression level, so deduplicate them per employee.
        remaining, released = (
            scratch.keep(df.drop("salary").distinct().withColumn("everyone", F.lit(0))),
            [],
        )
        for level in range(len(traits) + 1):
            columns = [*traits[level:], "everyone"]
            groups = remaining.groupBy(*columns).agg(
                F.count_distinct("employeeid").alias("people")
            )
            joined = lookup_join(
                remaining,
                scratch.keep(groups.filter(F.col("people") >= crowd)),
                columns,
                nulls_match=True,
            )
            joined = scratch.keep(joined)
            released.append(
                joined.dropna(subset="people").select(
                    *traits, F.lit(level).alias("hidden"), "people"
                )
            )
            remaining = joined.filter(F.col("people").isNull()).drop("people")

        levels = scratch.keep(reduce(DataFrame.union, released).distinct())
        columns = [
            F.when(F.col("hidden") <= index, F.col(name)).alias(name)
            for index, name in enumerate(traits)
        ]
        extract = lookup_join(df, levels, traits, "inner", nulls_match=True).select(
            "hidden", *columns, "salary", "people"
        )
        extract.write.parquet(f"{output_dir}/extract.parquet")

    written_df = spark.read.schema(extract.schema).parquet(
        f"{output_dir}/extract.parquet"
    )
    level_counts = dict.fromkeys(range(len(traits) + 1), 0) | dict(
        written_df.groupBy("hidden").count().collect()
    )
    counts = {
        "released": level_counts,
        "withheld": lake_df.count() - sum(level_counts.values()),
    }
    log.info("Rows of the extract: %s", counts)
    Folder(spark, output_dir).write_text("release.json", json.dumps(counts, indent=2))
    return written_df


def k_anonymous_extract(
    spark: SparkSession,
    data_dir: str,
    traits: Sequence[str] = QUASI_IDENTIFIERS,
    crowd: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a k-anonymous extract of the lake's salaries, with ``crowd`` as k."""
    lake_df = read_table(spark, data_dir, "lake_employees")
    return write_anonymous_extract(
        lake_df, output_dir or create_scratch_folder(spark, "extract"), traits, crowd
    )
