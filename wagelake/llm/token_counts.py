"""Exact token statistics for a corpus, computed from a histogram of document token lengths.

Texts are tokenized once and aggregated to one row per distinct length. Suffix sums over those rows give
the total token count, any quantile, and the tokens remaining after truncation at any context limit.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelake.llm.inputs import repartition_small_input, sanitize_text
from wagelake.llm.tokens import END_ID, encoder_for, broadcast_tokenizer
from wagelake.scratch import materialize

_LENGTHS_PER_BLOCK = 4096


def with_token_count(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    end_id: int | None = END_ID,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens``: the untruncated token count, plus one unless ``end_id`` is None.

    Null text is treated as an empty string.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice, _, lengths in encoder_for(tokenizer_broadcast.value).encode(
            texts, end_id
        ):
            counts[row_slice] = lengths
        return pa.array(counts)

    return docs.withColumn("n_tokens", token_count(sanitize_text(text_column)))


def compute_length_histogram(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    end_id: int | None = END_ID,
    text_column: str = "text",
) -> DataFrame:
    """Return one row per distinct token ``length``, with the columns described in ``with_suffix_sums``.

    Rows are counted without truncation or deduplication. Null text is treated as an empty string, empty
    input returns no rows, and other columns are ignored.
    """
    texts = repartition_small_input(docs.select(F.col(text_column).alias("text")))
    token_counts = with_token_count(texts, tokenizer_path=tokenizer_path, end_id=end_id)
    histogram = token_counts.groupBy(F.col("n_tokens").alias("length")).agg(
        F.count("*").alias("n_docs")
    )
    return with_suffix_sums(materialize(histogram))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative statistics to a histogram of ``length`` and ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` cover documents of this length or longer, while
    ``total_docs`` and ``total_tokens`` cover the whole corpus. ``quantile`` is the fraction of documents
    of this length or shorter, and ``truncated_tokens`` is the token count with this length as the context
    limit. Sums are computed within blocks of lengths and then across blocks, so no single task sorts the
    whole histogram.
    """
    length = F.col("length")
    metrics = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * length}
    rows = histogram.select(
        "length", "n_docs", F.floor(length / _LENGTHS_PER_BLOCK).alias("block")
    )
    block_totals = rows.groupBy("block").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    descending_window = Window.orderBy(F.desc("block"))
    longer_blocks_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = block_totals.select(
        "block",
        *(
            F.coalesce(F.sum(name).over(longer_blocks_window), F.lit(0)).alias(
                f"later_{name}"
            )
            for name in metrics
        ),
        *(
            F.sum(name).over(all_blocks_window).alias(f"total_{name}")
            for name in metrics
        ),
    )

    within_block_window = Window.partitionBy("block").orderBy(length.desc())
    suffix_sums = [
        (F.sum(metric).over(within_block_window) + F.col(f"later_{name}")).alias(
            f"{name}_at_least"
        )
        for name, metric in metrics.items()
    ]
    stats = rows.join(block_totals, "block").select(
        "length", "n_docs", *suffix_sums, "total_docs", "total_tokens"
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return stats.withColumns(
        {
            "quantile": docs_at_most / F.col("total_docs"),
            "truncated_tokens": _tokens_after_truncation(length),
        }
    )


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the token count after truncation. Only valid on the row with the smallest length >= ``limit``."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("docs_at_least")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    if not limits or min(limits) < 0:
        raise ValueError("Give at least one limit, and none below zero")
    limit = F.col("context_limit")
    exceeds_limit = F.col("length") > limit
    # The totals come from the first row above each limit, which has the largest suffix sums of those rows.
    totals = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    totals = totals.groupBy("context_limit").agg(
        F.coalesce(
            F.max(F.when(exceeds_limit, F.col("docs_at_least"))), F.lit(0)
        ).alias("docs_at_least"),
        F.coalesce(
            F.max(F.when(exceeds_limit, F.col("tokens_at_least"))), F.lit(0)
        ).alias("tokens_at_least"),
        F.max("total_tokens").alias("total_tokens"),
    )
    return totals.select(
        limit,
        F.col("docs_at_least").alias("docs_cut"),
        _tokens_after_truncation(limit).alias("tokens_kept"),
        (F.col("total_tokens") - _tokens_after_truncation(limit)).alias("tokens_lost"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, for each probability (``share``), the smallest ``length`` covering at least that fraction of documents."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Give at least one share, each from 0 to 1")
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    return (
        exploded.filter(F.col("quantile") >= F.col("share"))
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
