"""Fuzzy matching of employee ids that likely belong to the same person, despite typos and changed details.

Pairs are scored following Fellegi and Sunter, "A Theory for Record Linkage" (1969): agreement on a rare value
carries more weight than agreement on a common one. The result is equivalent to scoring every pair that
satisfies a blocking rule, regardless of how many records share a value.

A record's own values give an upper bound on the match weight of any pair that contains it. Each record is
therefore only assigned to blocks whose agreement pattern could reach the threshold, and a common value is
only blocked on when other fields make it selective enough. Every block is then scored in full, in tiles.
Records that are equal in every field form an equivalence class: each member is paired with the one with the
lowest id, which represents the class in comparisons with all other classes.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.functions.dates import parse_leading_date
from wagelake.functions.text import (
    empty_as_null,
    fold,
    normalize_join_key,
    null_as_empty,
)
from wagelake.operators.columns import drop_null_keys
from wagelake.operators.joins import lookup_join
from wagelake.operators.skew import settled, get_shuffle_partitions
from wagelake.operators.typos import with_typo_keys, within_one_typo
from wagelake.operators.versions import get_latest_records
from wagelake.scratch import Scratch, materialize, materialize_for_step
from wagelake.sources.tables import read_table


@dataclass(frozen=True)
class MatchField:
    """A field's m-probabilities: the assumed rates of exact agreement and of typos among true matches."""

    name: str
    same: float
    typo: float = 0


FIELDS = (
    MatchField("firstname", same=0.94, typo=0.05),
    MatchField("lastname", same=0.75, typo=0.15),
    MatchField("email", same=0.5),
    MatchField("city", same=0.7),
    MatchField("hiredate", same=0.6),
)

# The fields that must match exactly, and an optional fuzzy field that may differ by a typo.
AgreementPattern = tuple[tuple[str, ...], str | None]

RULES: tuple[AgreementPattern, ...] = (
    (("email", "firstname"), None),
    (("email", "lastname"), None),
    (("city", "hiredate", "firstname"), None),
    (("city", "hiredate", "lastname"), "firstname"),
    (("firstname", "lastname", "hiredate"), None),
    (("firstname", "lastname", "city"), None),
)

# Assumed fraction of people who have a second id.
DUPLICATE_RATE = 0.01

# A tile pairs two slices of a block, each of about this many records.
_TILE_RECORDS = 256

# Among non-matches, names are assumed to be one typo apart this many times as often as they are equal.
_TYPO_NEIGHBOURS = 3


def match_people(rows: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return pairs of employee ids with their match probability and supporting evidence.

    ``rows`` may hold several versions of an employee; each pair is scored on its best-matching versions.
    """
    with Scratch(rows.sparkSession) as scratch:
        records = scratch.keep(_normalise_records(rows))
        people = records.select("employeeid").distinct().count()
        prior = math.log2(DUPLICATE_RATE / max(people, 1))
        profiles = scratch.keep(
            _with_value_frequencies(_filter_candidate_records(records), records)
        )
        pairs = scratch.keep(
            _generate_candidate_pairs(
                profiles, people, _min_log_odds(min_probability) - prior, scratch
            )
        )
        for side in ("low", "high"):
            side_profiles = profiles.select(
                F.col("node").alias(side), F.struct("*").alias(f"{side}_side")
            )
            pairs = lookup_join(pairs, side_profiles, side, "inner")

        left = F.col("low_side")
        right = F.col("high_side")
        agreement_levels = [
            _agreement_level(field, left, right).alias(field.name) for field in FIELDS
        ]
        weight = sum(
            _field_match_weight(field, left, right, people) for field in FIELDS
        )
        evidence = (F.concat(F.lit(f"{field.name} "), field.name) for field in FIELDS)
        scored = (
            pairs.filter(left.employeeid != right.employeeid)
            .select("low_side", "high_side", *agreement_levels)
            .select(
                F.least(left.employeeid, right.employeeid).alias("employeeid"),
                F.greatest(left.employeeid, right.employeeid).alias("other_employeeid"),
                F.round(1 / (1 + F.pow(2, -(weight + prior))), 4).alias("probability"),
                F.round(weight, 2).alias("match_weight"),
                F.concat_ws(", ", *evidence).alias("evidence"),
            )
        )
        matches = scored.filter(F.col("probability") >= min_probability)
        best_matches = get_latest_records(
            matches, ["employeeid", "other_employeeid"], ["match_weight", "evidence"]
        )
        return materialize(best_matches)


def _normalise_records(rows: DataFrame) -> DataFrame:
    """Normalise the match fields, deduplicate, and hash each employee version into a ``node`` id."""

    def normalise_name(column: str) -> Column:
        return empty_as_null(F.replace(fold(column), F.lit(" "), F.lit(""))).alias(
            column
        )

    versions = drop_null_keys(rows).select(
        "employeeid",
        normalise_name("firstname"),
        normalise_name("lastname"),
        normalize_join_key("email").alias("email"),
        normalise_name("city"),
        parse_leading_date("hiredate").cast("string").alias("hiredate"),
    )
    node = F.xxhash64("employeeid", *(null_as_empty(field.name) for field in FIELDS))
    return versions.distinct().withColumn("node", node)


def _min_log_odds(probability: float) -> float:
    """Return a lower bound on the log2 odds of any probability that rounds up to ``probability``."""
    lower_bound = min(probability, 1) - 1e-4
    return math.log2(lower_bound / (1 - lower_bound)) if lower_bound > 0 else -math.inf


def _filter_candidate_records(records: DataFrame) -> DataFrame:
    """Keep records that match another id on the exact fields of any rule. This prunes most records."""

    def build_block_key(rule_index: int, exact_fields: tuple[str, ...]) -> Column:
        return F.when(
            reduce(and_, (F.col(name).isNotNull() for name in exact_fields)),
            F.xxhash64(F.lit(rule_index), *exact_fields),
        )

    blocks = F.array_compact(
        F.array(
            *(
                build_block_key(rule_index, exact_fields)
                for rule_index, (exact_fields, _) in enumerate(RULES)
            )
        )
    )
    entries = records.select("employeeid", "node", F.explode(blocks).alias("block"))
    shared_blocks = (
        entries.groupBy("block")
        .agg((F.min("employeeid") < F.max("employeeid")).alias("shared"))
        .filter("shared")
    )
    nodes = lookup_join(
        entries, settled(shared_blocks.select("block")), "block", "left_semi"
    ).select("node")
    return records.join(settled(nodes.distinct()), "node", "left_semi")


def _generate_candidate_pairs(
    profiles: DataFrame, people: int, min_weight: float, scratch: Scratch
) -> DataFrame:
    """Return the distinct (``high``, ``low``) node pairs that could reach ``min_weight``."""
    field_names = [field.name for field in FIELDS]
    representatives = profiles.groupBy(
        *field_names, *(f"{name}_bearers" for name in field_names)
    )
    representatives = scratch.keep(
        representatives.agg(
            F.min_by("node", "employeeid").alias("node"), F.count("*").alias("copies")
        )
    )
    duplicate_groups = scratch.keep(
        representatives.filter(F.col("copies") > 1).select(
            *field_names, F.col("node").alias("hub")
        )
    )
    duplicate_pairs = lookup_join(
        profiles, duplicate_groups, field_names, "inner", nulls_match=True
    ).select("node", "hub")

    pairs = duplicate_pairs.union(
        _generate_block_pairs(
            scratch.keep(_assign_blocking_keys(representatives, people, min_weight))
        )
    )
    non_self_pairs = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return non_self_pairs.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()


def _agreement_patterns() -> list[AgreementPattern]:
    """List every agreement pattern that satisfies at least one blocking rule."""
    field_names = [field.name for field in FIELDS]
    return [
        (exact_fields, fuzzy_field)
        for size in range(1, len(field_names) + 1)
        for exact_fields in combinations(field_names, size)
        for fuzzy_field in (
            None,
            *(
                field.name
                for field in FIELDS
                if field.typo and field.name not in exact_fields
            ),
        )
        if any(
            set(rule_exact) <= set(exact_fields)
            and rule_fuzzy in (None, fuzzy_field, *exact_fields)
            for rule_exact, rule_fuzzy in RULES
        )
    ]


def _assign_blocking_keys(
    records: DataFrame, people: int, min_weight: float
) -> DataFrame:
    """Return each ``node`` with the ``key`` of every block in which its pairs could reach ``min_weight``.

    A mismatched or missing field never increases the weight, so a pattern's own fields give an upper bound.
    """
    patterns = _agreement_patterns()
    ratios = {
        field.name: _likelihood_ratios(field, F.col(f"{field.name}_bearers"), people)
        for field in FIELDS
    }
    records = records.withColumns(
        {
            f"{name}_{level}": F.log2(ratios[name][level])
            for name in ratios
            for level in ratios[name]
        }
    )

    def compute_max_weight(
        exact_fields: tuple[str, ...], fuzzy_field: str | None
    ) -> Column:
        return sum(
            (F.col(f"{name}_same") for name in exact_fields),
            F.col(f"{fuzzy_field}_typo") if fuzzy_field else 0,
        )

    def build_block_entry(
        index: int, exact_fields: tuple[str, ...], fuzzy_field: str | None
    ) -> Column:
        # Skip redundant blocks: if fewer exact fields suffice for one record, its match is in that broader block too.
        broader_indices = [
            i
            for i, other in enumerate(patterns)
            if i != index and not other[1] and set(other[0]) <= set(exact_fields)
        ]
        is_needed = F.col("enough")[index] & ~reduce(
            or_, (F.col("enough")[i] for i in broader_indices), F.lit(False)
        )
        block = F.when(is_needed, F.xxhash64(F.lit(index), *exact_fields))
        return F.struct(
            block.alias("block"),
            (F.col(fuzzy_field) if fuzzy_field else F.lit("")).alias("near"),
        )

    reaches_threshold = F.array(
        *(
            F.coalesce(compute_max_weight(*pattern) >= min_weight, F.lit(False))
            for pattern in patterns
        )
    )
    blocks = F.inline(
        F.array(
            *(
                build_block_entry(index, *pattern)
                for index, pattern in enumerate(patterns)
            )
        )
    )
    entries = (
        records.withColumn("enough", reaches_threshold)
        .select("node", blocks)
        .filter(F.col("block").isNotNull())
    )
    entries = materialize_for_step(entries)
    typo_keys = with_typo_keys(entries, "near").select(
        "node", F.xxhash64("block", "typo_key").alias("key")
    )
    sorted_chars = F.sort_array(F.split("near", ""))
    anagram_keys = entries.filter(F.col("near") != "").select(
        "node", F.xxhash64("block", sorted_chars)
    )
    return typo_keys.union(anagram_keys).distinct()


def _generate_block_pairs(members: DataFrame) -> DataFrame:
    """Generate all pairs within each block. Large blocks are sliced, and the slice pairs spread across tasks."""
    block_sizes = members.groupBy("key").count().filter(F.col("count") > 1)
    block_sizes = settled(
        block_sizes.select(
            "key", F.ceil(F.col("count") / _TILE_RECORDS).alias("slices")
        )
    )
    sliced = lookup_join(members, block_sizes, "key", "inner").withColumn(
        "own", F.pmod("node", "slices")
    )
    own_slice = F.col("own")
    other_slice = F.col("other")
    tiled = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tiled = tiled.withColumn(
        "tile",
        F.least(own_slice, other_slice) * F.col("slices")
        + F.greatest(own_slice, other_slice),
    )
    tiles = tiled.repartition(get_shuffle_partitions(members), "key", "tile").groupBy(
        "key", "tile"
    )
    tile_nodes = tiles.agg(
        F.collect_list(F.when(own_slice <= other_slice, F.col("node"))).alias("left"),
        F.collect_list(F.when(own_slice >= other_slice, F.col("node"))).alias("right"),
    )
    return tile_nodes.withColumn("node", F.explode("left")).select(
        "node", F.explode("right")
    )


def _with_value_frequencies(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Add, for each field, the number of distinct employees who have the candidate's value."""
    for field in FIELDS:
        frequency = F.count_distinct("employeeid").alias(f"{field.name}_bearers")
        counts = settled(records.groupBy(field.name).agg(frequency))
        candidates = lookup_join(candidates, counts, field.name, keys_from=records)
    return candidates


def _agreement_level(field: MatchField, left: Column, right: Column) -> Column:
    """Classify a field comparison as ``same``, ``typo`` or ``differs``; null if either value is missing."""
    left, right = left[field.name], right[field.name]
    is_fuzzy_match = within_one_typo(left, right) if field.typo else F.lit(False)
    return (
        F.when(left == right, "same")
        .when(is_fuzzy_match, "typo")
        .when(left != right, "differs")
    )


def _likelihood_ratios(
    field: MatchField, frequency: Column, people: int
) -> dict[str, Column]:
    """Return the m/u likelihood ratios for exact and typo agreement; null if ``frequency`` is null or zero."""
    u_exact = F.when(frequency > 2, frequency - 1).when(frequency > 0, 1) / max(
        people - 1, 1
    )
    u_typo = F.when(u_exact * _TYPO_NEIGHBOURS > 1, 1.0).otherwise(
        u_exact * _TYPO_NEIGHBOURS
    )
    return {"same": field.same / u_exact, "typo": field.typo / u_typo}


def _field_match_weight(
    field: MatchField, left: Column, right: Column, people: int
) -> Column:
    """Return the field's match weight: the log2 likelihood ratio of its agreement level."""
    # Use the more frequent spelling, since it determines how likely a near match is by chance.
    ratios = _likelihood_ratios(
        field,
        F.greatest(left[f"{field.name}_bearers"], right[f"{field.name}_bearers"]),
        people,
    )
    agreement = F.col(field.name)
    likelihood_ratio = (
        F.when(agreement == "same", ratios["same"])
        .when(agreement == "typo", ratios["typo"])
        .when(agreement == "differs", 1 - field.same - field.typo)
    )
    return F.zeroifnull(F.log2(likelihood_ratio))


def fuzzy_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates among all employee ids in the export and the updates."""
    export = read_table(spark, data_dir, "raw_employees")
    updates = read_table(spark, data_dir, "employee_updates")
    return match_people(export.union(updates.select(*export.columns)))
