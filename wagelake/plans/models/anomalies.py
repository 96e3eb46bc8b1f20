"""Rank employee records by anomaly score.

Each check returns a score in nats: the log-likelihood ratio of the most likely value for a similar
employee to the observed value. The scores are summed, and the highest-scoring check is reported as the reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelake.functions import pay
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.enrich import with_department
from wagelake.operators.joins import lookup_join
from wagelake.operators.ordered import sort_globally
from wagelake.operators.skew import settled
from wagelake.plans.models.features import with_job_features
from wagelake.plans.models.salary import INPUT_COLUMNS, PayModel
from wagelake.scratch import Scratch, materialize
from wagelake.sources.tables import read_table

# Maps each pairwise check to its (conditioning column, dependent column).
PAIRINGS = {
    "department_for_role": ("role", "deptid"),
    "status_for_role": ("role", "employmentstatus"),
    "state_for_city": ("city", "state"),
    "tenure_for_seniority": ("seniority", "hire_year"),
}

# Salary residuals are modelled with Student's t, so that an extreme outlier does not dominate the other checks.
_DEGREES_OF_FREEDOM = 4
# The 10th to 90th percentile range of that distribution, in units of its scale.
_BAND_WIDTH_IN_SCALES = 3.066
_MIN_SCALE = 0.02
# Scale parameter for the log ratio by which a salary exceeds the department's band.
_BAND_SCALE = 0.15


def score_anomalies(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return every record with its anomaly ``score``, ``rank`` (1 is the most anomalous) and main ``reason``.

    Missing values do not contribute to the score; the data quality rules cover them.
    """
    input_df = employees.select("employeeid", "salary", *INPUT_COLUMNS)
    with Scratch(input_df.sparkSession) as scratch:
        predictions_df = scratch.keep(PayModel.fit(input_df).predict(input_df))
        features_df = scratch.keep(
            with_department(with_job_features(predictions_df), departments)
        )
        checks_df = features_df.withColumns(
            {
                "pay_for_job": _salary_anomaly_score(),
                "pay_for_band": _band_anomaly_score(),
            }
        )
        for name, pair in PAIRINGS.items():
            checks_df = lookup_join(
                checks_df,
                _pair_anomaly_scores(features_df, *pair, name),
                pair,
                keys_from=features_df,
            )

        check_names = ["pay_for_job", "pay_for_band", *PAIRINGS]
        check_scores = [F.zeroifnull(name) for name in check_names]
        named_scores = (
            F.struct(F.zeroifnull(name).alias("size"), F.lit(name).alias("name"))
            for name in check_names
        )
        top_check = F.greatest(*named_scores)
        scored_df = materialize(
            checks_df.select(
                "employeeid",
                "jobtitle",
                "deptid",
                "salary",
                "predicted_salary",
                F.round(sum(check_scores), 2).alias("score"),
                F.when(top_check["size"] > 0, top_check["name"]).alias("reason"),
            )
        )

    # Scores are logarithms rounded to two decimals, so the global window sorts only a few thousand distinct values.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("score")))
    ranks_df = (
        scored_df.groupBy("score")
        .count()
        .select("score", (cumulative_count - F.col("count") + 1).alias("rank"))
    )
    return lookup_join(scored_df, settled(ranks_df), "score")


def _student_t_loss(residual: Column) -> Column:
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log1p(residual * residual / _DEGREES_OF_FREEDOM)
    )


def _log_salary() -> Column:
    """Return the log salary, clamping salaries to at least 1 so that zero and negative values are still scored."""
    return F.when(F.col("salary").isNotNull(), F.log(F.greatest("salary", F.lit(1))))


def _salary_anomaly_score() -> Column:
    log_band_width = F.log(F.col("band_high") / F.col("band_low"))
    scale = F.greatest(log_band_width / _BAND_WIDTH_IN_SCALES, F.lit(_MIN_SCALE))
    return _student_t_loss((_log_salary() - F.log("predicted_salary")) / scale)


def _band_anomaly_score() -> Column:
    """Score only salaries above the department's band, since part-time staff are legitimately paid below it."""
    excess = F.when(pay.has_salary_band(), _log_salary() - F.log("maxsalaryrange"))
    return _student_t_loss(F.greatest(excess, F.lit(0.0)) / _BAND_SCALE)


def _pair_anomaly_scores(
    features_df: DataFrame, group_col: str, value_col: str, score_col: str
) -> DataFrame:
    non_null_df = features_df.filter(
        F.col(group_col).isNotNull() & F.col(value_col).isNotNull()
    )
    counts_df = settled(non_null_df.groupBy(group_col, value_col).count())
    max_counts_df = counts_df.groupBy(group_col).agg(F.max("count").alias("usual"))
    score = F.log((F.col("usual") + 1) / (F.col("count") + 1))
    return settled(
        lookup_join(counts_df, max_counts_df, group_col).select(
            group_col, value_col, score.alias(score_col)
        )
    )


def pay_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the export's records and sort them from most to least anomalous."""
    employees = drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    scores_df = score_anomalies(
        employees, read_table(spark, data_dir, "raw_departments")
    )
    return sort_globally(scores_df, "rank", "employeeid")
