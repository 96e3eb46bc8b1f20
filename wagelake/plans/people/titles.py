"""Job title standardisation, so that per-title salary ceilings compare true peers.

No list of approved titles is needed: the most common variant of a title is its standard form.
All work is done on the distinct titles, after a single aggregation of the employees.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions import titles
from wagelake.functions.text import fold, strip
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.joins import lookup_join
from wagelake.operators.typos import with_typo_keys
from wagelake.scratch import Scratch, materialize
from wagelake.sources.tables import read_table

# "Director, Finance" stays separate from "Director" if it has at least this many employees and this
# share of all directors. A rarer qualifier is treated as a note and dropped.
_ESTABLISHED_MIN_EMPLOYEES = 10
_ESTABLISHED_MIN_SHARE = 0.2

# A role counts as a misspelling if a near-identical one is at least this many times as common. Short
# roles are skipped, since distinct words such as "baker" and "maker" can differ by a single letter.
_TYPO_RATIO = 20
_TYPO_MIN_LENGTH = 6


def standardise_titles(employees: DataFrame) -> DataFrame:
    """Return one row per raw title with its standard form, the change type and both salary ceilings.

    A title without any words has no standard form and is not grouped with other titles.
    """
    variants = employees.groupBy("jobtitle").agg(
        F.count("*").alias("employees"), F.max("salary").alias("title_ceiling")
    )
    with Scratch(employees.sparkSession) as scratch:
        forms = {
            "qualified": titles.expand_abbreviations(
                titles.strip_bracketed_notes("jobtitle")
            ),
            "bare": titles.expand_abbreviations(titles.strip_qualifiers("jobtitle")),
        }
        variants = scratch.keep(
            _drop_rare_qualifiers(scratch.keep(variants.withColumns(forms)))
        )
        corrected = lookup_join(variants, _find_misspelt_roles(variants), "role")
        key = F.concat_ws(" ", "seniority", F.coalesce("correction", "role"))
        keyed = scratch.keep(
            corrected.withColumn("key", F.when(F.col("role").isNotNull(), key))
        )

        matches_key = fold("jobtitle") == F.col("key")
        ranked_spelling = F.struct(
            (-F.col("employees")).alias("rank"), strip("jobtitle").alias("text")
        )
        standards = keyed.groupBy("key").agg(
            F.min(F.when(matches_key, ranked_spelling))["text"].alias("spelling"),
            F.sum("employees").alias("standard_employees"),
            F.max("title_ceiling").alias("standard_ceiling"),
        )
        standard_title = F.coalesce("spelling", F.initcap("key"))
        change_type = (
            F.when(F.col("key").isNull(), "untitled")
            .when(F.col("jobtitle") == standard_title, "none")
            .when(F.col("correction").isNotNull(), "typo")
            .when(matches_key, "spelling")
            .when(
                titles.expand_abbreviations("jobtitle") == F.col("key"), "abbreviation"
            )
            .otherwise("note")
        )
        return materialize(
            lookup_join(keyed, standards, "key").select(
                "jobtitle",
                standard_title.alias("standard_title"),
                "seniority",
                change_type.alias("change"),
                "employees",
                F.coalesce("standard_employees", "employees").alias(
                    "standard_employees"
                ),
                "title_ceiling",
                F.coalesce("standard_ceiling", "title_ceiling").alias(
                    "standard_ceiling"
                ),
            )
        )


def _drop_rare_qualifiers(variants: DataFrame) -> DataFrame:
    """Choose each title's ``qualified`` or ``bare`` form by frequency, then split it into seniority and role."""
    with_counts = variants
    for form in ("qualified", "bare"):
        form_counts = variants.groupBy(form).agg(
            F.sum("employees").alias(f"{form}_holders")
        )
        with_counts = lookup_join(with_counts, form_counts, form)
    is_established = F.col("qualified_holders") >= F.greatest(
        F.lit(_ESTABLISHED_MIN_EMPLOYEES),
        F.col("bare_holders") * _ESTABLISHED_MIN_SHARE,
    )
    selected_form = F.coalesce(
        F.when(is_established, F.col("qualified")), "bare", "qualified"
    )
    return with_counts.select(
        "jobtitle",
        "employees",
        "title_ceiling",
        titles.seniority(selected_form).alias("seniority"),
        titles.extract_role(selected_form).alias("role"),
    )


def _find_misspelt_roles(variants: DataFrame) -> DataFrame:
    """Map each ``role`` that is one typo away from a much more common role to that ``correction``.

    Roles that contain numbers are skipped: "Grade 2" is not a typo of "Grade 1".
    """
    roles = variants.groupBy("role").agg(F.sum("employees").alias("holders"))
    eligible_roles = roles.filter(
        (F.length("role") >= _TYPO_MIN_LENGTH)
        & ~F.col("role").rlike(r"\p{N}|\b[ivx]+\z")
    )
    keyed = with_typo_keys(eligible_roles, "role")
    most_frequent = keyed.groupBy("typo_key").agg(
        F.max(F.struct("holders", "role")).alias("near")
    )
    return (
        lookup_join(keyed, most_frequent, "typo_key", "inner")
        .filter(F.col("near.holders") >= F.col("holders") * _TYPO_RATIO)
        .groupBy("role")
        .agg(F.max("near")["role"].alias("correction"))
    )


def job_title_standardisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard form of each job title in the export."""
    return standardise_titles(
        drop_null_keys(read_table(spark, data_dir, "raw_employees"))
    )
