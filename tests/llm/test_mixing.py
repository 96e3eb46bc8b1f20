"""Test sampling rates against NumPy reference solvers, and sampled mixtures against their targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, table, write_table
from wagelake.llm import mixing
from wagelake.llm.queries import domain_mixing_rates

DOCS_SCHEMA = "doc_id long, text string, domain string"
SCORED_SCHEMA = "doc_id long, n_tokens long, posteriors array<double>"
DOMAINS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def model(session):
    rows = [
        (seed, prose(seed, 150, lang), lang) for lang in SYLLABLES for seed in range(20)
    ]
    train_df = table(
        session, [*rows, (None, None, "north"), (1, "unlabelled", None)], DOCS_SCHEMA
    )
    return mixing.train_domain_model(train_df, domain_column="domain")


def test_posteriors_reflect_text_language(spark, model):
    texts = [
        prose(70, 200, "south"),
        prose(71, 100, "south") + prose(72, 100, "east"),
        prose(73, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = table(
        spark,
        [(*row, "clash") for row in enumerate(texts)],
        "doc_id long, text string, posteriors string",
    )
    rows = mixing.with_posteriors(docs, model).orderBy("doc_id").collect()
    assert model.domains == ["east", "north", "south"]
    assert [row.n_tokens for row in rows[:5]] == [200, 200, 50_000, 0, 0]
    assert (
        rows[0].posteriors[2] > 0.99
        and rows[1].posteriors[1] < 0.01
        and rows[2].posteriors[1] > 0.99
    )
    assert rows[3].posteriors == pytest.approx([20 / 61, 21 / 61, 20 / 61])
    assert all(sum(row.posteriors) == pytest.approx(1) for row in rows)


@pytest.mark.parametrize(
    ("weights", "reachable"), [([3, 3, 4], True), ([1, 0, 0], False)]
)
def test_soft_membership_rates_match_reference_projected_gradient(
    spark, weights, reachable
):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.4, 0.15, 0.1], 300)
    token_counts = rng.integers(1, 500, 300)
    scored_df = table(
        spark,
        list(zip(range(300), token_counts.tolist(), posteriors.tolist())),
        SCORED_SCHEMA,
    )
    mixture = mixing.fit_sampling_rates(
        scored_df, DOMAINS, dict(zip(DOMAINS, weights)), max_steps=25
    )

    domain_tokens = posteriors.T * token_counts
    targets = np.array(weights) / sum(weights) * token_counts.sum()
    rates = np.ones(300)
    previous_rates = rates
    for step in range(mixture.steps):
        lookahead = rates + step / (step + 3) * (rates - previous_rates)
        gradient = posteriors @ (
            (domain_tokens @ lookahead - targets) / domain_tokens.sum(axis=1)
        )
        previous_rates = rates
        rates = np.clip(lookahead - gradient, 0, 4)
    assert [
        row.rate for row in mixture.rated.orderBy("doc_id").collect()
    ] == pytest.approx(rates.tolist())
    assert list(mixture.expected.values()) == pytest.approx(
        (domain_tokens @ rates).tolist()
    )
    assert np.allclose(domain_tokens @ rates, targets, rtol=0.005) == reachable
    assert reachable or rates.min() == 0


def test_mixture_matches_target_weights_and_preserves_row_contents(spark, model):
    langs = ["north"] * 6 + ["south"] * 3 + ["east"]
    rows = [
        (seed, prose(seed, 40, langs[seed % 10]), langs[seed % 10], "clash")
        for seed in range(100, 2_100)
    ]
    rows += [rows[0], (None, rows[1][1], "north", "clash"), (1, None, None, "clash")]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, rate string")

    mixed_df = mixing.sample_mixture(docs, model, {"north": 2, "south": 1, "east": 1})
    assert mixed_df.schema == docs.schema and set(mixed_df.collect()) <= set(rows)
    domain_counts = dict(
        mixed_df.where(F.col("text").isNotNull()).groupBy("domain").count().collect()
    )
    assert domain_counts == pytest.approx(
        {"north": 1_000, "south": 500, "east": 500}, rel=0.06
    )

    downsampled = mixing.sample_mixture(
        docs, model, {"north": 1, "east": 1}, size=0.2, max_rate=1.0
    )
    downsampled = downsampled.where("doc_id > 100").collect()
    assert len(set(downsampled)) == len(downsampled)
    assert [
        sum(row.domain == lang for row in downsampled) for lang in SYLLABLES
    ] == pytest.approx([200, 0, 200], abs=30)


def test_posteriors_plan_has_no_python_udfs_or_shuffles(spark, model):
    scored_df = mixing.with_posteriors(
        spark.range(3).select(F.col("id").cast("string").alias("text")), model
    )
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_sampling_is_noop_for_empty_input_or_untrained_model(spark, model):
    empty_df = table(spark, [], DOCS_SCHEMA)
    docs = table(spark, [(1, "words", None)], DOCS_SCHEMA)
    assert mixing.sample_mixture(empty_df, model).collect() == []
    assert (
        mixing.sample_mixture(
            docs, mixing.train_domain_model(empty_df, domain_column="domain")
        ).collect()
        == docs.collect()
    )


@pytest.mark.parametrize("weights", [{"z": 1}, {"a": -1, "b": 2}, {"a": 0}, {}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mixing.fit_sampling_rates(table(spark, [], SCORED_SCHEMA), DOMAINS, weights)


def test_domain_totals_match_coordinate_descent(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.3, 0.1, 0.05], 60)
    token_counts = rng.integers(1, 500, 60)
    scored_df = table(
        spark,
        list(zip(range(60), token_counts.tolist(), posteriors.tolist())),
        SCORED_SCHEMA,
    )
    mixture = mixing.fit_sampling_rates(
        scored_df, DOMAINS, {"b": 3, "c": 1}, size=0.5, max_rate=2.0, tolerance=3e-4
    )

    domain_tokens = posteriors * token_counts[:, None]
    targets = np.array(list(mixture.targets.values()))
    rates = np.zeros(60)
    for i in [*range(60)] * 500:
        shares = domain_tokens[i] / domain_tokens.sum(axis=0)
        rates[i] = np.clip(
            rates[i]
            - shares @ (rates @ domain_tokens - targets) / (shares @ domain_tokens[i]),
            0,
            2,
        )
    assert list(mixture.expected.values()) == pytest.approx(
        rates @ domain_tokens, abs=0.005 * targets.sum()
    )
    assert mixture.settled and mixture.unmet()["a"] > 0


def test_water_filling_redistributes_excess_by_weight():
    assert mixing.water_fill_targets(
        [40, 20, 20, 20, 0], [999, 999, 22, 3, 999]
    ) == pytest.approx([50, 25, 22, 3, 0])
    assert mixing.water_fill_targets([5, 5], [1, 0]) == [1, 0]


def test_undersized_domain_is_reported_without_shrinking_mixture(spark, caplog):
    rows = [
        (0, 1, [0.0, 0.0, 1.0]),
        *((n, 100, [n % 2 * 1.0, 1.0 - n % 2, 0.0]) for n in range(1, 101)),
    ]
    mixture = mixing.fit_sampling_rates(
        table(spark, rows, SCORED_SCHEMA),
        DOMAINS,
        dict.fromkeys(DOMAINS, 1),
        total_tokens=6_000,
    )
    assert mixture.expected == pytest.approx({"a": 2_998, "b": 2_998, "c": 4})
    assert mixture.unmet() == pytest.approx({"c": -1_996}) and "c -1996" in caplog.text
    assert not mixing.fit_sampling_rates(
        table(spark, rows, SCORED_SCHEMA), DOMAINS, {"a": 1}, max_steps=1
    ).settled


def test_mixing_rates_are_robust_to_label_noise_and_rare_language(spark, tmp_path):
    langs = ["north"] * 3 + ["south"]
    rows = [
        (seed, prose(seed, 40, langs[seed % 4]), langs[seed % 4], "web", None)
        for seed in range(2_000)
    ]
    noisy_rows = [
        (0, rows[0][1], "NORTH", "web", None),
        (1, prose(1, 40, "east"), "east", None, None),
        *rows[2:],
    ]
    results = [
        domain_mixing_rates(
            spark, write_table(spark, tmp_path / name, "documents", docs)
        ).collect()
        for name, docs in (("plain", rows), ("odd", noisy_rows))
    ]
    baseline_total, noisy_total = (
        sum(row.copies for row in result) for result in results
    )
    assert len(results[1]) == 2_000 and noisy_total == pytest.approx(
        baseline_total, rel=0.01
    )
    assert all(
        row.domain_expected == pytest.approx(row.domain_target, rel=0.01)
        for row in results[0]
    )


def test_mixes_200_domains_using_precomputed_token_counts(spark):
    rows = [
        (n, f"word{n % 200} " * 400, f"language {n % 200}", 1 + n % 2)
        for n in range(400)
    ]
    docs = table(spark, rows, f"{DOCS_SCHEMA}, ids int")
    model = mixing.train_domain_model(docs, domain_column="domain", bucket_bits=10)
    weights = {"language 0": 1, "language 1": 1}
    mixed_df = mixing.sample_mixture(
        docs, model, weights, tokens_column="ids", total_tokens=16, max_steps=3
    )
    assert dict(mixed_df.groupBy("domain").count().collect()) == {
        "language 0": 8,
        "language 1": 4,
    }
