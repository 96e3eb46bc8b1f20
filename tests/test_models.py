"""Tests for the models on held-out data and edge-case inputs."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.tables import DEPARTMENTS, MANAGERS, employee, make_df, write_tables
from wagelake.plans.models.anomalies import pay_anomaly_scores, score_anomalies
from wagelake.plans.models.imputation import department_imputation
from wagelake.plans.models.salary import (
    INPUT_COLUMNS,
    PayModel,
    pay_band_model,
    salary_model,
)
from wagelake.sources.tables import read_table

# Role -> (department ID, base salary) and city -> (state, pay multiplier).
ROLES = {"Agent": (1, 50_000), "Packer": (2, 30_000), "Analyst": (3, 60_000)}
CITIES = {"Elmford": ("QA", 1.0), "Oakby": ("QB", 1.2)}


def make_workforce(size: int = 1500) -> list[dict]:
    rng = random.Random(11)
    rows = []
    for employee_id in range(size):
        role = rng.choice(list(ROLES))
        city = rng.choice(list(CITIES))
        (deptid, base_salary), (state, multiplier) = ROLES[role], CITIES[city]
        salary = round(base_salary * multiplier * rng.lognormvariate(0, 0.04))
        rows.append(
            employee(
                employee_id,
                jobtitle=role,
                deptid=deptid,
                city=city,
                state=state,
                salary=salary,
            )
        )
    return rows


def read_evaluation_report(model_dir) -> dict:
    return json.loads((model_dir / "evaluation.json").read_text())


def test_salary_model_beats_title_median_baseline_and_can_be_reloaded(
    spark, training_dir, tmp_path
):
    scored = salary_model(spark, training_dir, str(tmp_path)).toPandas()
    raw_df = read_table(spark, training_dir, "raw_employees")
    titles = raw_df.select(
        "employeeid", F.coalesce("jobtitle", F.lit("(none)")).alias("title")
    ).toPandas()
    labelled = scored.merge(titles.drop_duplicates("employeeid")).query("salary > 0")
    train = labelled[~labelled.held_out]
    holdout = labelled[labelled.held_out]
    baseline = holdout.title.map(train.groupby("title").salary.median()).fillna(
        train.salary.median()
    )
    model_error = (holdout.predicted_salary / holdout.salary - 1).abs().median()
    baseline_error = (baseline / holdout.salary - 1).abs().median()

    assert len(holdout) >= 1000
    assert model_error <= 0.9 * baseline_error
    assert read_evaluation_report(tmp_path) == pytest.approx(
        {
            "held_out_rows": len(holdout),
            "model_error": model_error,
            "baseline_error": baseline_error,
        },
        rel=0.01,
    )
    rescored_df = (
        PayModel.load(spark, str(tmp_path))
        .predict(raw_df)
        .select("employeeid", "predicted_salary")
    )
    assert set(zip(scored.employeeid, scored.predicted_salary)) <= set(
        rescored_df.collect()
    )


def test_pay_bands_cover_most_salaries_and_are_narrow(spark, training_dir, tmp_path):
    bands = pay_band_model(spark, training_dir, str(tmp_path)).toPandas()
    holdout = bands[bands.held_out]
    quantiles = bands[~bands.held_out].salary.quantile([0.1, 0.9])
    assert 0.04 <= (holdout.salary < holdout.band_low).mean() <= 0.17
    assert 0.04 <= (holdout.salary > holdout.band_high).mean() <= 0.17
    assert (holdout.band_high - holdout.band_low).mean() <= (
        quantiles[0.9] - quantiles[0.1]
    ) / 2
    coverage = holdout.salary.between(holdout.band_low, holdout.band_high).mean()
    assert read_evaluation_report(tmp_path)["coverage"] == pytest.approx(coverage)


def test_models_fit_high_cardinality_roles_and_segments(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("bcdfgklmnprstvz", k=9)) for _ in range(4_000)]
    jobs = [
        (f"{word} keeper", 1 + n % 3, 20_000 * 5 ** rng.random())
        for n, word in enumerate(words)
    ]
    city_multipliers = {"Elmford": 1.0, "Oakby": 1.25, "Ashwick": 1.6}
    rows = []
    for i in range(64_000):
        (title, deptid, base_salary), city = jobs[i % 3_999], rng.choice(
            list(city_multipliers)
        )
        salary = round(
            base_salary * city_multipliers[city] * rng.lognormvariate(0, 0.04)
        )
        status = f"contract {rng.randrange(300)}"
        rows.append(
            employee(
                i,
                jobtitle=title,
                deptid=deptid,
                city=city,
                salary=salary,
                employmentstatus=status,
            )
        )
    data_dir = write_tables(
        tmp_path, raw_employees=rows, raw_departments=DEPARTMENTS, raw_managers=MANAGERS
    )

    salary_model(spark, data_dir, str(tmp_path / "pay"))
    metrics = read_evaluation_report(tmp_path / "pay")
    assert metrics["model_error"] <= min(0.04, 0.9 * metrics["baseline_error"])

    model = PayModel.load(spark, str(tmp_path / "pay"))
    raw_df = read_table(spark, data_dir, "raw_employees")
    assert (model.effects["role"].count(), model.bands.count()) == (3_999, 300)
    bands = model.predict(raw_df.where("employeeid % 5 = 0")).toPandas()
    assert 0.04 <= (bands.salary < bands.band_low).mean() <= 0.17
    assert 0.04 <= (bands.salary > bands.band_high).mean() <= 0.17
    assert (bands.band_high - bands.band_low).mean() <= (
        bands.salary.quantile(0.9) - bands.salary.quantile(0.1)
    ) / 2

    department_imputation(spark, data_dir, str(tmp_path / "departments"))
    assert read_evaluation_report(tmp_path / "departments")["model_accuracy"] == 1


def test_held_out_salaries_do_not_leak_into_predictions(spark, tmp_path):
    rows = make_workforce(300)
    altered_rows = [
        row | {"salary": 7} if row["employeeid"] % 5 == 0 else row for row in rows
    ]
    original_predictions, altered_predictions = (
        dict(
            salary_model(spark, data_dir)
            .select("employeeid", "predicted_salary")
            .collect()
        )
        for data_dir in (
            write_tables(tmp_path / "one", raw_employees=rows),
            write_tables(tmp_path / "other", raw_employees=altered_rows),
        )
    )
    assert original_predictions == pytest.approx(altered_predictions, abs=0.011)


def test_pay_model_is_robust_to_monthly_salary_outliers_and_edge_case_inputs(spark):
    rows = make_workforce()
    for row in rows[::20]:
        row["salary"] //= 12
    model = PayModel.fit(make_df(spark, rows, "raw_employees"))
    input_rows = [
        employee(1, jobtitle="Analyst", deptid=3, city="Oakby", state="QB"),
        employee(2, **dict.fromkeys(INPUT_COLUMNS)),
        employee(
            3,
            jobtitle="x" * 5000,
            deptid=-1,
            city="李",
            hiredate="soon",
            employmentstatus="",
        ),
    ]
    predictions = sorted(
        model.predict(make_df(spark, input_rows, "raw_employees")).collect()
    )
    assert predictions[0].predicted_salary == pytest.approx(72_000, rel=0.01)
    assert all(0 < row.band_low <= row.band_high < math.inf for row in predictions)


def test_department_imputation_matches_or_beats_title_mode_baseline(
    spark, training_dir, tmp_path
):
    suggestions = department_imputation(spark, training_dir, str(tmp_path)).toPandas()
    holdout = suggestions[suggestions.held_out]
    metrics = read_evaluation_report(tmp_path)
    assert metrics["held_out_rows"] == len(holdout) >= 1000
    assert metrics["model_accuracy"] == pytest.approx(
        (holdout.suggested_deptid == holdout.deptid).mean()
    )
    assert metrics["model_accuracy"] >= metrics["baseline_accuracy"]
    assert suggestions.confidence.between(0, 1).all()


def test_department_imputation_uses_job_features_not_department_label(spark, tmp_path):
    unmatched_rows = [
        employee(
            1001,
            deptid=None,
            jobtitle="Sr. Packer (Night)",
            salary=30_000,
            department="Sales",
        ),
        employee(1002, deptid=99, jobtitle="ANALYST", salary=None, managerid=None),
        {"employeeid": 1003},
    ]
    data_dir = write_tables(
        tmp_path,
        raw_employees=make_workforce(300) + unmatched_rows,
        raw_departments=DEPARTMENTS,
        raw_managers=MANAGERS,
    )
    suggestions_df = department_imputation(spark, data_dir).where(~F.col("held_out"))
    suggestions = dict(
        suggestions_df.select("employeeid", "suggested_deptid").collect()
    )
    assert (suggestions[1001], suggestions[1002]) == (2, 3)
    assert suggestions[1003] in (1, 2, 3)


def test_injected_anomalies_rank_near_top_with_expected_reason(spark):
    anomalies = {
        "pay_for_job": employee(-1, salary=4_200),
        "state_for_city": employee(-2, salary=55_000, state="QB"),
        "status_for_role": employee(-3, salary=50_000, employmentstatus="Volunteer"),
        "department_for_role": employee(-4, salary=55_000, deptid=6),
    }
    raw_df = make_df(
        spark,
        [*make_workforce(), *anomalies.values(), {"employeeid": -9}],
        "raw_employees",
    )
    scores = score_anomalies(
        raw_df, make_df(spark, DEPARTMENTS, "raw_departments")
    ).collect()
    by_id = {row.employeeid: row for row in scores}
    for reason, row in anomalies.items():
        assert by_id[row["employeeid"]].reason == reason
        assert by_id[row["employeeid"]].rank <= 15
    assert (by_id[-9].score, by_id[-9].reason) == (0, None)
    assert all(
        row.rank == 1 + sum(other.score > row.score for other in scores)
        for row in scores[:100]
    )


@pytest.mark.parametrize(
    "query", [salary_model, pay_band_model, department_imputation, pay_anomaly_scores]
)
def test_model_outputs_are_finite_on_edge_cases(
    spark, repeated_dir, large_input_plans, query
):
    output_columns = {
        "predicted_salary",
        "band_low",
        "band_high",
        "suggested_deptid",
        "confidence",
        "score",
    }
    result_df = query(spark, repeated_dir)
    rows = result_df.select(*output_columns.intersection(result_df.columns)).collect()
    assert rows
    assert all(math.isfinite(value) and value >= 0 for row in rows for value in row)
