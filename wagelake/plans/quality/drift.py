"""Per-column distribution drift between each delivery and the full export. All metrics are exact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake import schemas
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.joins import lookup_join
from wagelake.operators.ordered import with_running_total
from wagelake.scratch import Scratch, materialize
from wagelake.sources.tables import read_table

_DRIFT_COLUMNS = schemas.EMPLOYEE.names[1:]
_VALUE_KEYS = ["column_name", "value"]
_RESULT_KEYS = ["delivery", "column_name"]
_NULL_SALARY_SENTINEL = -(2**40)


def measure_drift(
    export: DataFrame, updates: DataFrame, threshold: float = 0.1
) -> DataFrame:
    """Compute null rates and a ``distance`` for each delivery and column, over rows with a non-null id.

    Salary uses the Kolmogorov-Smirnov statistic, with nulls ordered first. Other columns use the largest
    difference in any value's relative frequency. Each table is scanned once, into value counts.
    """
    with Scratch(export.sparkSession) as scratch:
        export_counts = scratch.keep(
            _value_counts(export).withColumnRenamed("count", "export_count")
        )
        delivery_counts = scratch.keep(_value_counts(updates, "delivery"))
        export_sizes = _sizes(export_counts, "export_count", "column_name")
        export_sizes = export_sizes.withColumnsRenamed(
            {"rows": "export_rows", "nulls": "export_nulls"}
        )
        sizes = scratch.keep(
            lookup_join(
                _sizes(delivery_counts, "count", *_RESULT_KEYS),
                export_sizes,
                "column_name",
            )
        )

        is_salary = F.col("column_name") == "salary"
        pairs = _join_value_counts(
            delivery_counts.filter(~is_salary),
            export_counts.filter(~is_salary),
            scratch,
        )
        pairs = pairs.unionByName(
            _join_cumulative_counts(
                delivery_counts.filter(is_salary),
                export_counts.filter(is_salary),
                scratch,
            )
        )
        # Compare over a common denominator, so rounding cannot push a distance of exactly 0.1 above that threshold.
        gap = F.abs(
            _as_decimal("count") * F.col("export_rows")
            - _as_decimal("export_count") * F.col("rows")
        )
        max_gaps = (
            lookup_join(pairs, sizes, _RESULT_KEYS, keys_from=delivery_counts)
            .groupBy(*_RESULT_KEYS)
            .agg(F.max(gap).alias("gap"))
        )
        distance = F.col("gap").cast("double") / (
            _as_decimal("rows") * F.col("export_rows")
        ).cast("double")
        return materialize(
            sizes.join(max_gaps, _RESULT_KEYS).select(
                *_RESULT_KEYS,
                (F.col("nulls") / F.col("rows")).alias("null_share"),
                (F.col("export_nulls") / F.col("export_rows")).alias(
                    "export_null_share"
                ),
                distance.alias("distance"),
                (distance > threshold).alias("drifted"),
            )
        )


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(18,0)")


def _value_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )
        for name in _DRIFT_COLUMNS
    ]
    return (
        drop_null_keys(df)
        .select(*group_cols, F.inline(F.array(*value_structs)))
        .groupBy(*group_cols, *_VALUE_KEYS)
        .count()
    )


def _sizes(counts: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    null_count = F.sum(F.when(F.col("value").isNull(), F.col(count_col)).otherwise(0))
    return counts.groupBy(*group_cols).agg(
        F.sum(count_col).alias("rows"), null_count.alias("nulls")
    )


def _join_value_counts(
    delivery_counts: DataFrame, export_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair delivery and export value counts, including those of export values missing from a delivery.

    Missing values are not enumerated. An export of n rows has only O(sqrt(n)) distinct frequencies, and a
    delivery is missing a value of a given frequency if it has fewer such values than the export.
    """
    joined = lookup_join(
        delivery_counts, export_counts, _VALUE_KEYS, nulls_match=True
    ).fillna(0, ["export_count"])
    present = scratch.keep(
        joined.groupBy(*_RESULT_KEYS, "export_count").agg(
            F.count("*").alias("present"),
            F.array(F.min("count"), F.max("count")).alias("extremes"),
        )
    )
    frequency_histogram = scratch.keep(
        export_counts.groupBy("column_name", "export_count").agg(
            F.count("*").alias("values")
        )
    )
    expected = frequency_histogram.join(
        present.select(*_RESULT_KEYS).distinct(), "column_name"
    )
    missing = expected.join(present, [*_RESULT_KEYS, "export_count"], "left").filter(
        F.zeroifnull("present") < F.col("values")
    )
    return present.select(
        *_RESULT_KEYS, F.explode("extremes").alias("count"), "export_count"
    ).unionByName(
        missing.select(*_RESULT_KEYS, F.lit(0).alias("count"), "export_count")
    )


def _join_cumulative_counts(
    delivery_counts: DataFrame, export_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair delivery and export cumulative counts, both exclusive and inclusive, at each delivery salary.

    The largest difference between the two CDFs is at one of these points.
    """
    salary = F.coalesce(
        F.col("value").cast("long"), F.lit(_NULL_SALARY_SENTINEL)
    ).alias("salary")
    delivery_counts = delivery_counts.select(*_RESULT_KEYS, salary, "count")
    cdf_steps = export_counts.select("column_name", salary, "export_count")
    cdf_steps = cdf_steps.unionByName(
        delivery_counts.select("column_name", "salary"), allowMissingColumns=True
    )
    cdf_steps = scratch.keep(
        cdf_steps.groupBy("column_name", "salary").agg(
            F.zeroifnull(F.sum("export_count")).alias("step")
        )
    )
    export_cumulative = with_running_total(
        cdf_steps, ["column_name"], ["salary"], F.col("step")
    )
    export_cumulative = scratch.keep(
        export_cumulative.select(
            "salary", "step", F.col("before").alias("export_before")
        )
    )
    joined = lookup_join(
        with_running_total(delivery_counts, ["delivery"], ["salary"], F.col("count")),
        export_cumulative,
        "salary",
        keys_from=delivery_counts,
    )
    count_pairs = [
        F.struct(
            F.col("before").alias("count"), F.col("export_before").alias("export_count")
        ),
        F.struct(
            (F.col("before") + F.col("count")).alias("count"),
            (F.col("export_before") + F.col("step")).alias("export_count"),
        ),
    ]
    return joined.select(*_RESULT_KEYS, F.inline(F.array(*count_pairs)))


def delivery_drift(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Flag each delivery's columns that drift from the export, even if the delivery passes the quality gate."""
    export, updates = (
        read_table(spark, data_dir, name)
        for name in ("raw_employees", "employee_updates")
    )
    return measure_drift(export, updates, threshold)
