"""Embedding whitening with shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming a covariance matrix squares the condition number, so its eigenvectors lose half their precision.
The centred data matrix A is therefore QR-factorised instead. Each pass solves the rows against the existing
triangular factors and aggregates their Gram matrix, whose Cholesky decomposition gives the next factor. A
small diagonal shift prevents breakdown while the matrix is far from orthogonal. R is the product of the
factors and has the same singular values and right singular vectors as A.

Q is never materialized. The driver collects one d x d matrix per pass, regardless of row or task count.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelake.llm.arrays import lengths_to_offsets
from wagelake.llm.inputs import configure_workers

_ROUNDOFF = np.finfo(np.float64).eps / 2
# Three shifted passes and one unshifted pass orthogonalise any matrix whose rank double precision can resolve.
_MAX_PASSES = 4


@dataclass(frozen=True)
class CompensatedMean:
    """A mean stored as an estimate plus a correction, to centre rows far from the origin without rounding bias."""

    coarse: np.ndarray
    fine: np.ndarray

    def removed_from(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.coarse - self.fine


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm ``components`` (one per row) fitted on ``n`` vectors, sorted by descending population variance."""

    n: int
    centre: CompensatedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def dimensions(self) -> int:
        return self.components.shape[1]

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (
            self.centre.removed_from(rows) @ self.components.T / np.sqrt(self.variances)
        )


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN elements. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def fit_whitening(
    df: DataFrame, *, vector_column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with the top ``components`` (default: all). Scans the input four to six times.

    Skips vectors that are null or empty, contain a null or non-finite element, or do not have the most
    common length (ties go to the longer one). Rows are not deduplicated. Zero-variance directions cannot
    be whitened, so the number of components is capped at the rank of the centred data, which is zero
    for an empty table or a single vector. Components with equal variance form an arbitrary orthonormal
    basis of their subspace. Each component's largest-magnitude element is positive. Other columns are ignored.
    """
    if components is not None and components < 1:
        raise ValueError("Ask for at least one component")
    configure_workers(df.sparkSession)
    lengths_df = (
        df.filter(is_finite(vector_column))
        .select(F.size(vector_column).alias("length"))
        .filter("length > 0")
    )
    dim, n = lengths_df.groupBy("length").count().orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not n:
        return WhiteningModel(
            0,
            CompensatedMean(np.zeros(0), np.zeros(0)),
            np.zeros((0, 0)),
            np.zeros(0),
            0.0,
            0,
        )

    rows = _as_doubles(df, vector_column)
    coarse = (
        _sum_matrix_term(rows, dim, lambda batch: batch.sum(axis=0, keepdims=True))[0]
        / n
    )
    fine, gram = _mean_and_scatter(rows, dim, lambda batch: batch - coarse)
    centre = CompensatedMean(coarse, fine)
    factors = []
    while (
        len(factors) < _MAX_PASSES - 1
        and np.trace(gram) > 0
        and not (factors and _is_near_identity(gram))
    ):
        factors.append(_shifted_cholesky(gram, n))
        _, gram = _mean_and_scatter(
            rows, dim, partial(_orthogonalise, centre, tuple(factors))
        )
    factors.append(_unshifted_triangular_factor(gram))

    _, singular_values, right_vectors = np.linalg.svd(
        reduce(lambda acc, factor: factor @ acc, factors)
    )
    rank = int((singular_values > singular_values[0] * 16 * dim * _ROUNDOFF).sum())
    leading = right_vectors[: min(rank, components or rank)]
    signs = np.sign(leading[np.arange(len(leading)), np.abs(leading).argmax(axis=1)])
    variances = singular_values**2 / n
    return WhiteningModel(
        n,
        centre,
        leading * signs[:, None],
        variances[: len(leading)],
        variances.sum(),
        len(factors),
    )


def with_whitened(
    df: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add or replace ``whitened``: the centred vector projected onto the components and scaled to unit variance.

    Preserves all rows and other columns, and does not shuffle. The value is null for vectors that
    ``fit_whitening`` would have skipped.
    """
    configure_workers(df.sparkSession)

    @F.arrow_udf("array<double>")
    def whiten(batch: pa.Array) -> pa.Array:
        is_valid, rows = _filter_valid_vectors(batch, model.dimensions)
        offsets = lengths_to_offsets(is_valid * len(model.components)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, model.apply(rows).ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn("whitened", whiten(F.col(vector_column).cast("array<double>")))


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> float:
    """Return the maximum absolute deviation of the whitened covariance from the identity matrix.

    This measures numerical error on the training data and drift on new data. It is 0 if there are no components.
    """
    if not len(model.components):
        return 0.0
    configure_workers(df.sparkSession)
    rows = _as_doubles(df, vector_column)
    moments = _sum_matrix_term(
        rows, model.dimensions, partial(_compute_moments, model.apply)
    )
    covariance = _scatter_matrix(moments) / max(moments[0, 0], 1)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _as_doubles(df: DataFrame, vector_column: str) -> DataFrame:
    return df.select(F.col(vector_column).cast("array<double>").alias("vector"))


def _filter_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the finite vectors of length ``dim``, and those vectors as a matrix.

    This check runs on every pass, so it avoids ``is_finite``, which Spark interprets element by element.
    """
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    rows = _as_matrix(vectors.filter(is_valid), dim)
    finite_mask = np.isfinite(rows).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = finite_mask
    return is_valid, rows[finite_mask]


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def _sum_matrix_term(
    rows: DataFrame, dim: int, term_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrix-valued ``term_fn`` over all valid rows, merging partial sums in parallel by matrix row."""
    schema = "line int, entries array<double>"
    total = term_fn(np.zeros((0, dim)))

    def to_record_batch(rows_by_index: dict[int, np.ndarray]) -> pa.RecordBatch:
        entries = pa.array(list(rows_by_index.values()), pa.list_(pa.float64()))
        return pa.record_batch(
            {"line": pa.array(list(rows_by_index), pa.int32()), "entries": entries}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            term_fn(_filter_valid_vectors(batch["vector"], dim)[1]) for batch in batches
        )
        yield to_record_batch(dict(enumerate(sum(terms, term_fn(np.zeros((0, dim)))))))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_index = defaultdict(float)
        for batch in batches:
            for idx, entries in zip(
                batch["line"].to_pylist(), _as_matrix(batch["entries"], -1)
            ):
                rows_by_index[idx] = rows_by_index[idx] + entries
        yield to_record_batch(rows_by_index)

    for idx, entries in (
        rows.mapInArrow(sum_partition, schema)
        .repartition("line")
        .mapInArrow(merge_sums, schema)
        .collect()
    ):
        total[idx] = entries
    return total


def _compute_moments(
    transform: Callable[[np.ndarray], np.ndarray], batch: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of the transformed rows, prepending a column of ones to get their count and sums."""
    rows = np.hstack([np.ones((len(batch), 1)), transform(batch)])
    return rows.T @ rows


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    sums = moments[0, 1:]
    return moments[1:, 1:] - np.outer(sums, sums / max(moments[0, 0], 1))


def _mean_and_scatter(
    rows: DataFrame, dim: int, transform: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and scatter matrix of the transformed rows, which should be approximately centred."""
    moments = _sum_matrix_term(rows, dim, partial(_compute_moments, transform))
    if not np.isfinite(moments).all():
        raise ValueError("The squares of these vectors exceed the range of doubles")
    return moments[0, 1:] / moments[0, 0], _scatter_matrix(moments)


def _orthogonalise(
    centre: CompensatedMean, factors: Sequence[np.ndarray], batch: np.ndarray
) -> np.ndarray:
    return reduce(solve_triangular, factors, centre.removed_from(batch))


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper == rows`` by recursive block substitution, so most of the work is matrix multiplication."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


def _is_near_identity(gram: np.ndarray) -> bool:
    return np.linalg.norm(gram - np.eye(len(gram))) < 0.5


def _shifted_cholesky(gram: np.ndarray, n: int) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram`` plus a diagonal shift.

    The shift starts at the expected rounding error of an n-term sum and grows until factorisation succeeds.
    """
    dim = len(gram)
    shift = (
        11 * dim * (math.sqrt(n) + dim + 1) * _ROUNDOFF * np.trace(gram)
        + np.finfo(np.float64).tiny
    )
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(dim), upper=True)
        except np.linalg.LinAlgError:
            shift *= 100


def _unshifted_triangular_factor(gram: np.ndarray) -> np.ndarray:
    """Return an upper triangular factor of ``gram`` without a shift.

    Linearly dependent columns make ``gram`` singular and Cholesky fail, hence the eigendecomposition fallback.
    """
    if _is_near_identity(gram):
        return np.linalg.cholesky(gram, upper=True)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return np.linalg.qr(
        np.sqrt(np.maximum(eigenvalues, 0))[:, None] * eigenvectors.T, mode="r"
    )
