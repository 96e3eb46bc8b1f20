"""Predict salary and a pay band from role, location, employment status and tenure.

Pay is multiplicative: a grade or a city adds a percentage, not a fixed amount. Log salary is therefore
modelled as a sum of effects, one per term, fitted by backfitting with ridge shrinkage (Hastie and
Tibshirani, 1990). Each term's effects are stored as a table, which scales to any number of roles or cities.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import Folder
from wagelake.operators.joins import lookup_join
from wagelake.operators.quantiles import histogram, quantile
from wagelake.operators.skew import settled
from wagelake.operators.versions import filter_unique_keys
from wagelake.plans.models.features import (
    is_held_out,
    save_evaluation_report,
    with_job_features,
)
from wagelake.scratch import Scratch, materialize, create_scratch_folder
from wagelake.sources.tables import read_table

INPUT_COLUMNS = ("jobtitle", "deptid", "city", "state", "employmentstatus", "hiredate")

# Coarse terms are fitted first to absorb as much as possible, so an unseen role or city can fall back on them.
_TERMS = {
    "status": ("employmentstatus",),
    "seniority": ("seniority",),
    "department": ("deptid",),
    "state": ("state",),
    "tenure": ("hire_year",),
    "role": ("role",),
    "city": ("city",),
    "role_in_department": ("role", "deptid"),
}
_FEATURE_COLUMNS = list(
    dict.fromkeys(name for keys in _TERMS.values() for name in keys)
)
_SEGMENT_COLUMNS = ["seniority", "employmentstatus"]

_BACKFIT_ITERATIONS = 2
# Ridge penalty, equivalent to adding this many rows with a zero effect.
_PRIOR_ROWS = 1.0
# Later iterations exclude outliers (hourly, monthly or inflated salaries) that are off by more than this factor.
_OUTLIER_FACTOR = 3.0
# Predicted salary when there is no training data.
_FALLBACK_SALARY = 40_000

_BAND_QUANTILES = (0.1, 0.9)
# Each segment's band is shrunk towards the global band, which is weighted as this many rows.
_BAND_PRIOR_ROWS = 100

_CONSTANTS_FILE = "constants.json"


@dataclass(frozen=True)
class PayModel:
    """Log-salary model with 10th and 90th residual percentiles per segment (``bands``) and globally (``band``)."""

    intercept: float
    band: list[float]
    effects: dict[str, DataFrame]
    bands: DataFrame

    @classmethod
    def fit(cls, employees: DataFrame) -> "PayModel":
        """Fit the model on all rows with a positive salary. Null is treated as its own category."""
        spark = employees.sparkSession
        with Scratch(spark) as scratch:
            features_df = with_job_features(employees.filter(F.col("salary") > 0))
            df, stats = scratch.keep_and_measure(
                features_df.select(*_FEATURE_COLUMNS, F.log("salary").alias("label")),
                mean=F.avg("label"),
            )
            intercept = (
                math.log(_FALLBACK_SALARY) if stats["mean"] is None else stats["mean"]
            )
            df = df.withColumns(
                {"residual": F.col("label") - intercept, "used": F.lit(True)}
            )
            df = df.withColumns({f"{term}_effect": F.lit(0.0) for term in _TERMS}).drop(
                "label"
            )
            for iteration in range(1, _BACKFIT_ITERATIONS + 1):
                effects, fitted_df = _backfit_terms(
                    df, Scratch(spark) if iteration == _BACKFIT_ITERATIONS else scratch
                )
                is_inlier = F.abs("residual") <= math.log(_OUTLIER_FACTOR)
                df = scratch.keep(fitted_df.withColumn("used", is_inlier))
            band, bands = _fit_bands(df, scratch)
            return cls(intercept, band, effects, bands)

    def predict(self, employees: DataFrame) -> DataFrame:
        """Add ``predicted_salary``, ``band_low`` and ``band_high``, even for null or unseen feature values."""
        df = features_df = settled(with_job_features(employees))
        for term, keys in _TERMS.items():
            effects = self.effects[term].select(
                *keys, F.col("effect").alias(f"{term}_effect")
            )
            df = lookup_join(df, effects, keys, nulls_match=True, keys_from=features_df)
        df = lookup_join(
            df, self.bands, _SEGMENT_COLUMNS, nulls_match=True, keys_from=features_df
        )
        log_salary = sum(
            (F.zeroifnull(f"{term}_effect") for term in _TERMS), F.lit(self.intercept)
        )

        def to_salary(offset: Column) -> Column:
            return F.greatest(F.round(F.exp(log_salary + offset), 2), F.lit(0.01))

        return df.select(
            *employees.columns,
            to_salary(F.lit(0.0)).alias("predicted_salary"),
            to_salary(F.coalesce("low", F.lit(self.band[0]))).alias("band_low"),
            to_salary(F.coalesce("high", F.lit(self.band[1]))).alias("band_high"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        for name, table in (self.effects | {"bands": self.bands}).items():
            table.write.parquet(f"{folder}/{name}")
        constants = {"intercept": self.intercept, "band": self.band}
        Folder(spark, folder).write_text(_CONSTANTS_FILE, json.dumps(constants))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PayModel":
        constants = json.loads(Folder(spark, folder).read_text(_CONSTANTS_FILE))
        effects = {term: spark.read.parquet(f"{folder}/{term}") for term in _TERMS}
        return cls(
            **constants, effects=effects, bands=spark.read.parquet(f"{folder}/bands")
        )


def _backfit_terms(
    train_df: DataFrame, scratch: Scratch
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Fit each term in turn to its partial residuals; return the effect tables and the updated rows.

    A row's ``leverage`` is its maximum weight in any of its own fitted effects.
    """
    df = train_df.withColumn("leverage", F.lit(0.0))
    effects = {}
    for term, keys in _TERMS.items():
        effect_col = f"{term}_effect"
        partial_residual = F.col("residual") + F.col(effect_col)
        smoothed_count = F.count("*") + _PRIOR_ROWS
        grouped = df.filter("used").groupBy(*keys)
        effects[term] = scratch.keep(
            grouped.agg(
                (F.sum(partial_residual) / smoothed_count).alias("effect"),
                (1 / smoothed_count).alias("share"),
            )
        )
        joined_df = lookup_join(
            df, effects[term], keys, nulls_match=True, keys_from=train_df
        )
        effect = F.zeroifnull("effect")
        leverage = F.greatest("leverage", F.when(F.col("used"), F.col("share")))
        df = joined_df.withColumns(
            {
                "residual": partial_residual - effect,
                effect_col: effect,
                "leverage": leverage,
            }
        )
        df = df.drop("effect", "share")
    return effects, df


def _fit_bands(df: DataFrame, scratch: Scratch) -> tuple[list[float], DataFrame]:
    """Return the global and per-segment percentiles of the estimated leave-one-out residuals."""
    # Rounding to three decimals keeps cardinality low, so exact percentiles are cheap.
    loo_residual = F.round(F.col("residual") / (1 - F.col("leverage")), 3).alias(
        "residual"
    )
    counts = scratch.keep(df.groupBy(*_SEGMENT_COLUMNS, loo_residual).count())
    percentiles = F.percentile("residual", list(_BAND_QUANTILES), F.col("count"))
    global_band = counts.agg(percentiles).first()[0] or [0.0, 0.0]
    row_count = F.sum("count")
    smoothed_bounds = [
        (
            (row_count * percentiles[i] + _BAND_PRIOR_ROWS * global_band[i])
            / (row_count + _BAND_PRIOR_ROWS)
        ).alias(name)
        for i, name in enumerate(("low", "high"))
    ]
    return global_band, materialize(
        counts.groupBy(*_SEGMENT_COLUMNS).agg(*smoothed_bounds)
    )


def prediction_errors(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the median relative error on held-out rows for the model and for a per-title median baseline."""
    paid_df = scored_df.filter(F.col("salary") > 0)
    train_df = paid_df.filter(~F.col("held_out"))
    title_medians = histogram(train_df, ["jobtitle"], "salary").groupBy("jobtitle")
    title_medians = settled(
        title_medians.agg(quantile("salary", 0.5).alias("title_median"))
    )
    global_median = train_df.agg(F.percentile_approx("salary", 0.5)).scalar()
    test_df = lookup_join(
        paid_df.filter("held_out"), title_medians, "jobtitle", nulls_match=True
    )
    test_df = test_df.withColumn("baseline", F.coalesce("title_median", global_median))

    def median_relative_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.col(prediction_col) / F.col("salary") - 1), 0.5
        )

    metrics = test_df.agg(
        F.count("*").alias("held_out_rows"),
        median_relative_error("predicted_salary").alias("model_error"),
        median_relative_error("baseline").alias("baseline_error"),
    )
    return metrics.first().asDict()


def band_coverage(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the fractions of held-out salaries below, within and above their band, and the mean band width."""
    salary = F.col("salary")
    low = F.col("band_low")
    high = F.col("band_high")
    metrics = scored_df.filter(F.col("held_out") & (salary > 0)).agg(
        F.count("*").alias("held_out_rows"),
        F.avg((salary < low).cast("int")).alias("below"),
        F.avg(salary.between(low, high).cast("int")).alias("coverage"),
        F.avg((salary > high).cast("int")).alias("above"),
        F.avg(high - low).alias("mean_width"),
    )
    return metrics.first().asDict()


def salary_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each employee's salary. The model and its held-out error are saved in ``model_dir``."""
    scored_df, folder = _train_and_score(spark, data_dir, model_dir)
    save_evaluation_report(spark, folder, prediction_errors(scored_df))
    return scored_df.select("employeeid", "held_out", "salary", "predicted_salary")


def pay_band_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a pay band for each paid employee that covers about 80 percent of comparable salaries."""
    scored_df, folder = _train_and_score(spark, data_dir, model_dir)
    save_evaluation_report(spark, folder, band_coverage(scored_df))
    paid_df = scored_df.filter(F.col("salary") > 0)
    return paid_df.select("employeeid", "held_out", "salary", "band_low", "band_high")


def _train_and_score(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, str]:
    """Fit on the training split, save the model and score all employees. Duplicated ids are excluded."""
    export_df = read_table(spark, data_dir, "raw_employees").select(
        "employeeid", "salary", *INPUT_COLUMNS
    )
    employees = settled(filter_unique_keys(export_df)).withColumn(
        "held_out", is_held_out()
    )
    model = PayModel.fit(employees.filter(~F.col("held_out")))
    folder = model_dir or create_scratch_folder(spark, "pay-model")
    model.save(spark, folder)
    return materialize(model.predict(employees)), folder
