"""Tests for fuzzy person matching and job title standardisation. All data is synthetic."""

import math
import random
import string
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.tables import employee, make_df
from wagelake.plans.people import matching
from wagelake.plans.people.matching import DUPLICATE_RATE, FIELDS, RULES, match_people
from wagelake.plans.people.titles import standardise_titles


def make_distinct_employees(count: int) -> list[dict]:
    rng = random.Random(13)

    def random_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7)).title()

    first_names = [random_name() for _ in range(150)]
    cities = [random_name() for _ in range(30)]
    return [
        employee(
            employee_id,
            firstname=rng.choice(first_names),
            lastname=random_name(),
            city=rng.choice(cities),
            hiredate=str(date(2020, 1, 1) + timedelta(days=rng.randrange(2000))),
        )
        for employee_id in range(count)
    ]


def make_duplicate_variants(row: dict) -> list[dict]:
    """Return field overrides that simulate duplicate entries for the same person."""
    first, last = row["firstname"], row["lastname"]
    return [
        {},
        {"email": None, "lastname": last[:3] + last[4:]},
        {"email": "", "lastname": last[:2] + last[3] + last[2] + last[4:]},
        {"email": None, "firstname": first + "e"},
        {
            "email": "new@example.test",
            "lastname": f" {last.upper()}\N{COMBINING ACUTE ACCENT}",
        },
        {"email": row["email"].upper(), "lastname": "Remarried"},
        {"city": "Moved", "hiredate": "2026-01-05"},
        {"email": None, "city": None},
    ]


def find_matched_pairs(spark, rows: list[dict]) -> dict[tuple[int, int], str]:
    matches = match_people(make_df(spark, rows, "raw_employees")).collect()
    assert all(0.5 <= row.probability <= 1 for row in matches)
    return {(row.employeeid, row.other_employeeid): row.evidence for row in matches}


def test_matches_duplicates_without_false_positives(spark, both_plans):
    people = make_distinct_employees(2000)
    dupes = [
        row | make_duplicate_variants(row)[n % 8] | {"employeeid": 5000 + n}
        for n, row in enumerate(people[:40])
    ]
    matches = find_matched_pairs(
        spark, people + dupes + people[100:110] + [people[0] | {"employeeid": None}]
    )
    assert matches.keys() == {(n, 5000 + n) for n in range(40)}
    assert matches[1, 5001] == "firstname same, lastname typo, city same, hiredate same"


def test_common_placeholder_email_produces_no_matches(spark):
    people = make_distinct_employees(2000)
    for row in people[::3]:
        row["email"] = "none@example.test"
    assert find_matched_pairs(spark, people) == {}


def test_links_all_exact_duplicates_without_emitting_every_pair(spark):
    people = make_distinct_employees(5000)
    dupes = [people[0] | {"employeeid": 9000 + n} for n in range(20)]
    matches = find_matched_pairs(spark, people + dupes)
    assert len(matches) == 20
    assert {employee_id for pair in matches for employee_id in pair} == {
        0,
        *range(9000, 9020),
    }


def test_finds_true_matches_in_large_block(spark):
    people = make_distinct_employees(3000)
    shared_fields = {"firstname": "Ann", "email": "desk@example.test"}
    for row in people[:300]:
        row.update(shared_fields)
    # Each duplicate shares only the large (firstname, email) block with its original record.
    dupes = [
        people[n]
        | {
            "employeeid": 7000 + n,
            "lastname": people[n]["lastname"] + "x",
            "city": None,
        }
        for n in range(0, 300, 30)
    ]
    assert find_matched_pairs(spark, people + dupes).keys() == {
        (n, 7000 + n) for n in range(0, 300, 30)
    }


@pytest.mark.parametrize(
    ("shared", "mistyped"), [("firstname", "lastname"), ("lastname", "firstname")]
)
def test_matches_mistyped_name_in_large_block(spark, shared, mistyped):
    people = make_distinct_employees(10_000)
    for row in people[:34]:
        row.update({shared: "Ann", "email": "desk@example.test"})
    # A mistyped name is sufficient evidence for a match only if the name is rare.
    people[5][mistyped], people[25][mistyped] = "Quillon", "Marwick"
    dupes = [
        people[n]
        | {
            "employeeid": 20_000 + n,
            mistyped: people[n][mistyped] + "x",
            "city": None,
            "hiredate": None,
        }
        for n in (5, 25)
    ]
    assert find_matched_pairs(spark, people + dupes).keys() == {
        (5, 20_005),
        (25, 20_025),
    }


def test_matches_equal_brute_force_scoring_across_block_sizes(spark, monkeypatch):
    monkeypatch.setattr(matching, "_TILE_RECORDS", 8)
    people = make_distinct_employees(20_000)
    blocks = {
        "Quillon": people[:32],
        "Marwick": people[32:65],
        "Fenwick": people[65:1_065],
    }
    for name, block in blocks.items():
        for index, row in enumerate(block):
            hire_date = date(2019, 1, 1) + timedelta(days=math.isqrt(index * 9))
            row.update(
                firstname=name, lastname=name, city=name, hiredate=str(hire_date)
            )
    value_counts = Counter(
        (field.name, row[field.name]) for row in people for field in FIELDS
    )

    def match_odds(a: dict, b: dict) -> float:
        odds = DUPLICATE_RATE / len(people)
        for field in FIELDS:
            u_probability = max(value_counts[field.name, a[field.name]] - 1, 1) / (
                len(people) - 1
            )
            odds *= (
                field.same / u_probability
                if a[field.name] == b[field.name]
                else 1 - field.same - field.typo
            )
        return odds

    expected = [
        {
            (a["employeeid"], b["employeeid"])
            for a, b in combinations(block, 2)
            if match_odds(a, b) >= 1
        }
        for block in blocks.values()
    ]
    assert (len(expected[0]), len(expected[1])) == (496, 528) and 100 < len(
        expected[2]
    ) < 10_000
    assert find_matched_pairs(spark, people).keys() == set.union(*expected)


def test_blocking_finds_same_candidate_pairs_as_brute_force(spark):
    rng = random.Random(17)
    # For each field, map raw values to the normalised values used for comparison.
    names = {
        "Ann": "ann",
        " ANN": "ann",
        "Anna": "anna",
        "Änne": "anne",
        "B-o": "bo",
        "李": "李",
        "": None,
    }
    normalised = {
        "firstname": names,
        "lastname": names,
        "email": {" ": None}
        | {f"{n}@Example.test ": f"{n}@example.test" for n in range(200)},
        "city": {None: None}
        | {letter * 3: letter * 3 for letter in string.ascii_lowercase},
        "hiredate": {"soon": None}
        | {f"20{n}-01-01 09:00": f"20{n}-01-01" for n in range(10, 40)},
    }
    rows = [
        employee(n % 140, **{f: rng.choice(list(normalised[f])) for f in normalised})
        for n in range(160)
    ]

    def field_matches(a: dict, b: dict, field: str, fuzzy: bool = False) -> bool:
        values = [normalised[field][row[field]] for row in (a, b)]
        if None in values or not fuzzy:
            return None not in values and values[0] == values[1]
        variants = [
            {value[:n] + value[n + 1 :] for n in range(len(value) + 1)}
            for value in values
        ]
        return bool(variants[0] & variants[1])

    expected = {
        tuple(sorted((a["employeeid"], b["employeeid"])))
        for a, b in combinations(rows, 2)
        for exact_fields, fuzzy_field in RULES
        if a["employeeid"] != b["employeeid"]
        and all(field_matches(a, b, field) for field in exact_fields)
        and (fuzzy_field is None or field_matches(a, b, fuzzy_field, fuzzy=True))
    }
    candidates_df = match_people(
        make_df(spark, rows, "raw_employees"), min_probability=0
    )
    assert len(expected) > 10
    assert {row[:2] for row in candidates_df.collect()} == expected


# Raw title -> (employee count, standard title, change type).
TITLES = {
    "Parcel Handler": (60, "Parcel Handler", "none"),
    "PARCEL  handler ": (2, "Parcel Handler", "spelling"),
    "Parcel Handler (Night Line)": (3, "Parcel Handler", "note"),
    "Parcel Handler - " + "very long note " * 300: (1, "Parcel Handler", "note"),
    "Parcel Hanlder": (1, "Parcel Handler", "typo"),
    "Senior Parcel Handler": (5, "Senior Parcel Handler", "none"),
    "Sr. Parcel Handler": (9, "Senior Parcel Handler", "abbreviation"),
    "Site Mgr": (1, "Site Manager", "abbreviation"),
    "Director": (20, "Director", "none"),
    "Director, Finance": (15, "Director, Finance", "none"),
    "Director, acting": (1, "Director", "note"),
    "Baker": (40, "Baker", "none"),
    "Maker": (1, "Maker", "none"),
    "Fitter Grade 1": (40, "Fitter Grade 1", "none"),
    "Fitter Grade 2": (1, "Fitter Grade 2", "none"),
    "--": (1, None, "untitled"),
    None: (2, None, "untitled"),
}


def test_title_variants_are_standardised_and_share_salary_ceiling(spark, both_plans):
    rows = [
        {"jobtitle": title, "salary": 1000 + index}
        for index, (title, (employee_count, *_)) in enumerate(TITLES.items())
        for _ in range(employee_count)
    ]
    by_title = {
        row.jobtitle: row
        for row in standardise_titles(make_df(spark, rows, "raw_employees")).collect()
    }
    assert {
        title: (row.employees, row.standard_title, row.change)
        for title, row in by_title.items()
    } == TITLES
    handler = by_title["Parcel Handler"]
    assert (
        handler.standard_employees,
        handler.title_ceiling,
        handler.standard_ceiling,
    ) == (67, 1000, 1004)
    assert by_title["Sr. Parcel Handler"].seniority == "senior"
