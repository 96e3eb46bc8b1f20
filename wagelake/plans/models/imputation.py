"""Impute a department for employees whose department is missing or unknown.

The model is naive Bayes with one count table per feature, so it supports high-cardinality features.
It starts from the exact job title's department distribution, smoothed towards the role's and then the global one.
Each additional feature multiplies that by its likelihood ratio for each department. The product then serves as
the prior for the distribution among the employee's peers: those with the same role, pay and manager's department.

Odds are stored sparsely: a row holds them only for departments observed with one of its feature values. Any other
department's odds are its prior times the row's ``rest`` factor, so the model scales to any number of departments.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled
from wagelake.operators.versions import filter_unique_keys
from wagelake.plans.models.features import (
    is_held_out,
    save_evaluation_report,
    with_job_features,
)
from wagelake.scratch import Scratch, materialize, create_scratch_folder
from wagelake.sources.tables import read_table

# The row's own department id and label are the prediction target, so neither is used as a feature.
_JOB_FEATURES = ("role", "jobtitle")
# Exponent for each feature's likelihood ratio. Pay and city are down-weighted as they correlate with the job.
_EVIDENCE_WEIGHTS = {"manager_department": 1.0, "pay_step": 0.25, "city": 0.25}

# Salaries are binned into log-scale buckets about 19 percent wide.
_STEPS_PER_DOUBLING = 4
# Smoothing pseudo-counts: the weight, in rows, given to the broader group's department distribution.
_JOB_PRIOR_ROWS = 1.0
_EVIDENCE_PRIOR_ROWS = 20.0
_PEER_PRIOR_ROWS = 2.0


def suggest_departments(
    train_df: DataFrame, df: DataFrame, managers: DataFrame
) -> DataFrame:
    """Add ``suggested_deptid`` and its probability, ``confidence``. Ties go to the smallest id.

    Every row of ``train_df`` must have a known department. If ``train_df`` is empty, suggestions are null.
    """
    features = [*_JOB_FEATURES, *_EVIDENCE_WEIGHTS, "peers"]
    with Scratch(df.sparkSession) as scratch:
        examples = scratch.keep(
            _with_features(train_df, managers).select("deptid", *features)
        )
        department_counts, stats = scratch.keep_and_measure(
            examples.groupBy("deptid").count(),
            rows=F.sum("count"),
            most=F.max("count"),
            largest=F.min(F.struct(-F.col("count"), "deptid"))["deptid"],
        )
        if not stats["rows"]:
            return df.withColumns(
                {
                    "suggested_deptid": F.lit(None).cast("bigint"),
                    "confidence": F.lit(0.0),
                }
            )
        priors = department_counts.select(
            "deptid", (F.col("count") / stats["rows"]).alias("prior")
        )
        count_tables = {
            feature: materialize(_build_count_table(examples, feature, priors))
            for feature in features
        }

    scored_df = features_df = settled(_with_features(df, managers))
    for feature, count_table in count_tables.items():
        scored_df = lookup_join(
            scored_df, count_table, feature, nulls_match=True, keys_from=features_df
        )

    # Seed the odds with the largest department: of those unseen with a row's features, only it can rank first.
    max_prior = F.lit(stats["most"] / stats["rows"])
    initial_odds = F.create_map(
        _department_prior_struct(F.lit(stats["largest"]), max_prior), max_prior
    )
    scored_df = scored_df.withColumns({"odds": initial_odds, "rest": F.lit(1.0)})
    for feature in _JOB_FEATURES:
        scored_df = _refine_odds(scored_df, feature, _JOB_PRIOR_ROWS)
    for feature, weight in _EVIDENCE_WEIGHTS.items():
        scored_df = _apply_weighted_evidence(scored_df, feature, weight)
    scored_df = _refine_odds(_normalise_odds(scored_df), "peers", _PEER_PRIOR_ROWS)

    sort_keys = F.transform_values(
        "odds", lambda key, p: F.struct((-p).alias("against"), key.deptid.alias("id"))
    )
    return scored_df.withColumn("best", F.array_min(F.map_values(sort_keys))).select(
        *df.columns,
        F.col("best.id").alias("suggested_deptid"),
        F.round(-F.col("best.against"), 4).alias("confidence"),
    )


def _department_prior_struct(deptid: Column, prior: Column) -> Column:
    return F.struct(deptid.cast("bigint").alias("deptid"), prior.alias("prior"))


def _build_count_table(
    examples: DataFrame, feature: str, priors: DataFrame
) -> DataFrame:
    """Count the rows for each feature value, in total and per observed department."""
    counts = lookup_join(
        examples.groupBy(feature, "deptid").count(),
        priors,
        "deptid",
        keys_from=examples,
    )
    entry = F.struct(_department_prior_struct(F.col("deptid"), F.col("prior")), "count")
    return counts.groupBy(feature).agg(
        F.sum("count").alias(f"{feature}_rows"),
        F.map_from_entries(F.collect_list(entry)).alias(f"{feature}_counts"),
    )


def _smoothed_probability(
    feature: str, count: Column, prior: Column, prior_rows: float
) -> Column:
    """Return the smoothed P(department | feature value), or ``prior`` if the value is unseen."""
    return (count + prior_rows * prior) / (F.zeroifnull(f"{feature}_rows") + prior_rows)


def _refine_odds(scored_df: DataFrame, feature: str, prior_rows: float) -> DataFrame:
    return _update_odds(
        scored_df,
        feature,
        lambda odds, n, _: _smoothed_probability(feature, n, odds, prior_rows),
    )


def _apply_weighted_evidence(
    scored_df: DataFrame, feature: str, weight: float
) -> DataFrame:
    def apply_likelihood_ratio(odds: Column, count: Column, prior: Column) -> Column:
        return odds * F.pow(
            _smoothed_probability(feature, count, prior, _EVIDENCE_PRIOR_ROWS) / prior,
            weight,
        )

    return _update_odds(scored_df, feature, apply_likelihood_ratio)


def _update_odds(
    scored_df: DataFrame,
    feature: str,
    update: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Apply ``update(odds, count, prior)`` to every department. For a zero count, it must only scale the odds."""

    def update_entry(dept: Column, odds: Column, count: Column) -> Column:
        return update(
            F.coalesce(odds, F.col("rest") * dept.prior),
            F.coalesce(count, F.lit(0)),
            dept.prior,
        )

    odds = F.coalesce(F.map_zip_with("odds", f"{feature}_counts", update_entry), "odds")
    return scored_df.withColumns(
        {"odds": odds, "rest": update(F.col("rest"), F.lit(0), F.lit(1.0))}
    )


def _normalise_odds(scored_df: DataFrame) -> DataFrame:
    excess_odds = F.map_values(
        F.transform_values("odds", lambda dept, p: p - F.col("rest") * dept.prior)
    )
    scored_df = scored_df.withColumn(
        "total", F.aggregate(excess_odds, F.col("rest"), lambda acc, p: acc + p)
    )
    probabilities = F.transform_values("odds", lambda _, p: p / F.col("total"))
    return scored_df.withColumns(
        {"odds": probabilities, "rest": F.col("rest") / F.col("total")}
    )


def _with_features(df: DataFrame, managers: DataFrame) -> DataFrame:
    manager_departments = managers.select(
        "managerid", F.col("department").alias("manager_department")
    )
    pay_step = F.floor(F.log2("salary") * _STEPS_PER_DOUBLING)
    features_df = lookup_join(
        with_job_features(df), manager_departments, "managerid", keys_from=df
    )
    peer_key = F.to_json(F.struct("role", "manager_department", "pay_step"))
    return features_df.withColumn("pay_step", pay_step).withColumn("peers", peer_key)


def compute_accuracy(
    train_df: DataFrame, predictions: DataFrame
) -> dict[str, float | None]:
    """Return the accuracy of the model and of a baseline that predicts each job title's most frequent department."""
    counts = settled(train_df.groupBy("jobtitle", "deptid").count())
    mode_deptid = F.min(F.struct(-F.col("count"), "deptid"))["deptid"]
    title_modes = counts.groupBy("jobtitle").agg(mode_deptid.alias("baseline"))
    global_mode = (
        counts.groupBy("deptid")
        .agg(F.sum("count").alias("count"))
        .agg(mode_deptid)
        .scalar()
    )
    test_df = lookup_join(predictions, title_modes, "jobtitle", nulls_match=True)
    test_df = test_df.withColumn("baseline", F.coalesce("baseline", global_mode))
    metrics = test_df.agg(
        F.count("*").alias("held_out_rows"),
        F.avg((F.col("suggested_deptid") == F.col("deptid")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline") == F.col("deptid")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return metrics.first().asDict()


def department_imputation(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Suggest a department for every employee outside the training set, excluding duplicated ids.

    Rows with a known department are flagged ``held_out``. Accuracy on those rows is saved in ``report_dir``.
    """
    columns = (
        "employeeid",
        "deptid",
        "jobtitle",
        "salary",
        "city",
        "state",
        "hiredate",
        "managerid",
    )
    export_df = settled(
        filter_unique_keys(
            read_table(spark, data_dir, "raw_employees").select(*columns)
        )
    )
    departments = read_table(spark, data_dir, "raw_departments").select(
        "deptid", F.lit(True).alias("known")
    )
    employees = lookup_join(export_df, departments, "deptid").fillna({"known": False})

    is_training = F.col("known") & ~is_held_out()
    train_df = employees.filter(is_training)
    managers = read_table(spark, data_dir, "raw_managers")
    predictions = materialize(
        suggest_departments(train_df, employees.filter(~is_training), managers)
    )
    folder = report_dir or create_scratch_folder(spark, "department-model")
    save_evaluation_report(
        spark, folder, compute_accuracy(train_df, predictions.filter("known"))
    )
    return predictions.select(
        "employeeid",
        F.col("known").alias("held_out"),
        "deptid",
        "suggested_deptid",
        "confidence",
    )
