"""Shared model utilities: the train/holdout split, feature extraction and evaluation reports."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import Folder
from wagelake.functions import titles
from wagelake.functions.dates import parse_leading_date
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled

log = logging.getLogger(__name__)

_REPORT_FILE = "evaluation.json"


def is_held_out() -> Column:
    """Flag the 20% of employees that are held out of training for model evaluation."""
    return F.col("employeeid") % 5 == 0


def with_job_features(df: DataFrame) -> DataFrame:
    """Add ``role`` and ``seniority`` from the normalized job title, and ``hire_year``.

    Parsing a title is slower than a lookup, so each distinct title is parsed only once.
    """
    normalized_title = titles.expand_abbreviations(
        titles.strip_qualifiers("jobtitle")
    ).alias("spelled")
    titles_df = df.select("jobtitle").distinct().select("jobtitle", normalized_title)
    titles_df = titles_df.select(
        "jobtitle",
        titles.extract_role("spelled").alias("role"),
        titles.seniority("spelled").alias("seniority"),
    )
    features_df = lookup_join(df, settled(titles_df), "jobtitle")
    return features_df.withColumn("hire_year", F.year(parse_leading_date("hiredate")))


def save_evaluation_report(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and save them as JSON in the model directory."""
    log.info("Held-out evaluation of %s: %s", model_dir, metrics)
    Folder(spark, model_dir).create().write_text(
        _REPORT_FILE, json.dumps(metrics, indent=2)
    )
