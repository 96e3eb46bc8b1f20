"""Resample a corpus to target domain weights using probabilistic domain assignments.

Both sources and individual documents can span multiple domains. A naive Bayes classifier, trained on
labelled data, gives document i with n_i tokens a posterior p_id for each domain d. Sampling rates r_i minimise

    sum_d (sum_i r_i n_i p_id - target_d)^2 / available_d      with 0 <= r_i <= max_rate,

using projected gradient descent with Nesterov momentum, starting from a uniform rate. Each step is one
aggregation over the token counts and posteriors, and only one sum per domain is collected. Only Spark
built-in functions are used.

Targets divide the token budget by weight. A domain too small for its share is capped at its capacity and the
shortfall is redistributed to the others, so a rare domain or a spurious label does not shrink the mixture.
"""

import logging
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.inputs import (
    repartition_small_input,
    sample_by_label,
    uniform_hash,
    sanitize_text,
)
from wagelake.scratch import materialize

log = logging.getLogger(__name__)

_SMOOTHING = 0.5
_STEPS_PER_PLAN = 10


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes parameters: each domain's log prior and its log-likelihood for each word hash bucket."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]


@dataclass(frozen=True)
class Mixture:
    """Rows with fitted sampling rates (``rated``) and per-domain token counts.

    ``available`` is the count in the corpus, ``wanted`` the count requested by the weights, ``targets`` the
    count after redistributing shortfalls, and ``expected`` the count implied by the rates. ``settled`` is
    false if gradient descent reached the step limit without converging.
    """

    rated: DataFrame
    available: dict[str, float]
    wanted: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]
    steps: int
    settled: bool = True

    def unmet(self, tolerance: float = 0.01) -> dict[str, float]:
        """Return the signed token gap for each domain that is below its requested count or misses its target."""
        slack = tolerance * sum(self.targets.values()) / max(len(self.targets), 1)
        gaps = {
            name: tokens - max(self.wanted[name], self.targets[name])
            for name, tokens in self.expected.items()
        }
        return {
            name: gap
            for name, gap in gaps.items()
            if abs(gap) > (tolerance * self.wanted[name] or slack)
        }


def _hash_words_to_buckets(text_column: str, num_buckets: int) -> Column:
    """Split text on spaces, tabs and line breaks, and return each word's hash bucket."""
    cleaned = reduce(
        lambda text, sep: F.replace(text, F.lit(sep), F.lit(" ")),
        "\n\r\t",
        sanitize_text(text_column),
    )
    words = F.array_remove(F.split(cleaned, " "), "")
    return F.transform(words, lambda word: F.hash(word).bitwiseAND(num_buckets - 1))


def train_domain_model(
    train_df: DataFrame,
    *,
    domain_column: str,
    text_column: str = "text",
    documents_per_domain: int = 2_000,
    bucket_bits: int = 13,
    max_domains: int = 500,
) -> DomainModel:
    """Train a naive Bayes domain classifier on hashed word counts.

    Samples about ``documents_per_domain`` distinct, untruncated texts per domain by text hash; priors use
    all labelled rows. Rows with a null domain are dropped and null texts are treated as empty. Raises
    ``ValueError`` if there are more than ``max_domains`` domains. Empty input produces a model with no domains.
    """
    row_counts, sample_df = sample_by_label(
        train_df, domain_column, text_column, documents_per_domain, max_domains
    )
    if not row_counts:
        return DomainModel([], [], [])

    num_buckets = 1 << bucket_bits
    words_df = sample_df.select(
        "label", F.explode(_hash_words_to_buckets("text", num_buckets)).alias("bucket")
    )
    counts = [[_SMOOTHING] * num_buckets for _ in row_counts]
    for label, bucket, count in words_df.groupBy("label", "bucket").count().collect():
        counts[label][bucket] += count

    def to_log_probs(frequencies: list[float]) -> list[float]:
        total = sum(frequencies)
        return [math.log(frequency / total) for frequency in frequencies]

    return DomainModel(
        list(row_counts),
        to_log_probs(list(row_counts.values())),
        list(map(to_log_probs, counts)),
    )


def with_posteriors(
    docs: DataFrame, model: DomainModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens`` (word count) and ``posteriors`` (in ``model.domains`` order).

    Words are not independent, so the log-likelihood is divided by the square root of the word count.
    Null or empty texts have zero tokens, and their posteriors equal the priors.
    """
    num_buckets = len(model.log_likelihoods[0]) if model.domains else 1
    # Overwrite the same column at each step to hash the words only once and avoid column name collisions.
    work_col = F.col("posteriors")
    df = docs.withColumn("posteriors", _hash_words_to_buckets(text_column, num_buckets))

    def compute_logit(log_prior: float, log_likelihoods: list[float]) -> Column:
        lookup = F.split(
            F.lit(",".join(f"{value:.4f}" for value in log_likelihoods)), ","
        ).cast("array<double>")
        log_likelihood = F.aggregate(
            work_col, F.lit(0.0), lambda acc, bucket: acc + F.get(lookup, bucket)
        )
        return log_prior + log_likelihood / F.sqrt(
            F.greatest(F.size(work_col), F.lit(1))
        )

    logits = F.array(*map(compute_logit, model.log_priors, model.log_likelihoods)).cast(
        "array<double>"
    )
    df = df.withColumns(
        {"n_tokens": F.size(work_col).cast("long"), "posteriors": logits}
    )
    df = df.withColumn(
        "posteriors",
        F.transform(work_col, lambda value: F.exp(value - F.array_max(work_col))),
    )
    total = F.aggregate(work_col, F.lit(0.0), lambda acc, value: acc + value)
    return df.withColumn(
        "posteriors", F.transform(work_col, lambda value: value / total)
    )


def fit_sampling_rates(
    scored_df: DataFrame,
    domains: list[str],
    weights: Mapping[str, float] | None = None,
    *,
    smoothing: float = 0.7,
    size: float = 1.0,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit per-row sampling rates from ``n_tokens`` and ``posteriors``, adding or replacing the ``rate`` column.

    ``weights`` are relative domain weights on any scale; omitted domains get zero weight. The default is
    each domain's available tokens raised to the power ``smoothing``, which upweights small domains. The
    token budget is ``total_tokens`` if given, otherwise ``size`` times the corpus size. Each domain's
    target is capped at ``max_rate`` times its available tokens.

    Gradient descent converges when no domain's total changes by more than ``tolerance`` times the mixture
    size in a step. If the targets are infeasible, the least-squares solution is used, and the gaps are logged
    and reported by ``Mixture.unmet``. With no domains or no tokens, every rate is ``min(1, max_rate)``.
    """
    if weights is not None and (
        set(weights) - set(domains) or min(weights.values(), default=-1) < 0
    ):
        raise ValueError(
            f"Weights must be given for some of {domains}, and none below zero"
        )
    all_weights_zero = weights is not None and not any(weights.values())
    if (
        min(max_rate, size, max_steps) <= 0
        or (total_tokens or 0) < 0
        or all_weights_zero
    ):
        raise ValueError(
            "The mixture needs room for some tokens, and at least one step"
        )
    base_df = materialize(scored_df)
    posteriors = [F.col("posteriors")[i] for i in range(len(domains))]

    def sum_tokens_by_domain(df: DataFrame, rate: Column) -> list[float]:
        sums = [
            F.coalesce(F.sum(rate * F.col("n_tokens") * posterior), F.lit(0.0))
            for posterior in posteriors
        ]
        return list(df.agg(*sums).first()) if sums else []

    available = sum_tokens_by_domain(base_df, F.lit(1.0))
    if not sum(available):
        zeros = dict.fromkeys(domains, 0.0)
        return Mixture(
            base_df.withColumn("rate", F.lit(min(1.0, max_rate))),
            zeros,
            zeros,
            zeros,
            zeros,
            0,
        )
    requested = [
        a ** smoothing if weights is None else weights.get(d, 0.0)
        for d, a in zip(domains, available)
    ]
    budget = size * sum(available) if total_tokens is None else total_tokens
    requested = [budget * weight / sum(requested) for weight in requested]
    targets = water_fill_targets(requested, [max_rate * tokens for tokens in available])
    total_tokens = sum(targets)

    uniform_rate = min(total_tokens / sum(available), max_rate)
    initial_rates = F.struct(
        F.lit(uniform_rate).alias("rate"), F.lit(uniform_rate).alias("previous")
    )
    state_df = base_df.select("n_tokens", "posteriors", initial_rates.alias("rates"))
    steps = []
    previous = expected = [uniform_rate * tokens for tokens in available]
    converged = False
    while not converged and len(steps) < max_steps:
        momentum = len(steps) / (len(steps) + 3)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(expected, previous)
        ]
        # Posteriors sum to one, so with this scaling the gradient is 1-Lipschitz and the step size is 1.
        gradient = [
            (e - t) / a if a else 0.0 for e, t, a in zip(lookahead, targets, available)
        ]
        steps.append(
            F.struct(
                F.lit(momentum).alias("momentum"), F.lit(gradient).alias("gradient")
            )
        )
        state_df = state_df.withColumn(
            "rates",
            _apply_descent_step(F.col("rates"), steps[-1], len(domains), max_rate),
        )
        if len(steps) % _STEPS_PER_PLAN == 0:
            state_df = materialize(state_df)
        previous, expected = expected, sum_tokens_by_domain(
            state_df, F.col("rates.rate")
        )
        deltas = (
            abs(curr - prev)
            for baseline in (previous, lookahead)
            for curr, prev in zip(expected, baseline)
        )
        converged = max(deltas) <= tolerance * total_tokens

    # Each rate depends only on the row's posteriors and the steps, so replay them to avoid joining back to the texts.
    rates = F.aggregate(
        F.array(*steps),
        initial_rates,
        lambda acc, step: _apply_descent_step(acc, step, len(domains), max_rate),
    )
    by_domain = (
        dict(zip(domains, token_counts))
        for token_counts in (available, requested, targets, expected)
    )
    mixture = Mixture(
        base_df.withColumn("rate", rates["rate"]), *by_domain, len(steps), converged
    )
    if not converged:
        log.warning("The rates had not settled after %d steps", max_steps)
    if unmet := mixture.unmet():
        log.warning(
            "Tokens over or under the weights: %s",
            ", ".join(f"{d} {gap:+.0f}" for d, gap in unmet.items()),
        )
    return mixture


def water_fill_targets(
    demands: Sequence[float], capacities: Sequence[float]
) -> list[float]:
    """Allocate targets by water-filling: cap each domain and redistribute the excess in proportion to demand."""
    order = sorted(
        (d for d, demand in enumerate(demands) if demand),
        key=lambda d: capacities[d] / demands[d],
    )
    targets = [0.0] * len(demands)
    remaining = sum(demands)
    for i, domain in enumerate(order):
        targets[domain] = min(
            capacities[domain],
            remaining * demands[domain] / sum(demands[d] for d in order[i:]),
        )
        remaining -= targets[domain]
    return targets


def _apply_descent_step(
    rates: Column, step: Column, num_domains: int, max_rate: float
) -> Column:
    """Apply one projected gradient step and return a struct of the new ``rate`` and the ``previous`` rate."""
    grad_terms = (
        F.col("posteriors")[i] * step["gradient"][i] for i in range(num_domains)
    )
    updated = (
        rates["rate"]
        + step["momentum"] * (rates["rate"] - rates["previous"])
        - reduce(operator.add, grad_terms)
    )
    projected = F.least(F.greatest(updated, F.lit(0.0)), F.lit(float(max_rate)))
    return F.struct(projected.alias("rate"), rates["rate"].alias("previous"))


def with_copy_count(
    rates_df: DataFrame, id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace ``copies`` by unbiased stochastic rounding of ``rate``, using a hash of the ID.

    Rows with the same ID use the same rounding threshold, as do all rows with a null ID.
    """
    return rates_df.withColumn(
        "copies",
        F.ceil(F.col("rate") - uniform_hash(F.lit(seed), id_column)).cast("int"),
    )


def sample_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
    seed: int = 0,
    **fit_kwargs,
) -> DataFrame:
    """Resample the corpus to the domain weights, emitting each row unchanged once per sampled copy.

    ``fit_kwargs`` are passed to ``fit_sampling_rates``. Duplicate rows are each counted and sampled. Null
    or empty texts add no tokens and are sampled at the rate implied by the priors. Empty input produces
    no rows. Tokens are counted as words unless ``tokens_column`` provides tokenizer counts (null counts as 0).
    """
    nested_df = repartition_small_input(docs).select(F.struct("*").alias("row"))
    scored_df = with_posteriors(nested_df, model, f"row.{text_column}")
    if tokens_column:
        scored_df = scored_df.withColumn(
            "n_tokens", F.zeroifnull(F.col("row")[tokens_column]).cast("long")
        )
    rates_df = fit_sampling_rates(scored_df, model.domains, weights, **fit_kwargs).rated
    copies_df = with_copy_count(rates_df, f"row.{id_column}", seed)
    return copies_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")
