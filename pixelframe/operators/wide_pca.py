"""Approximate PCA for vectors whose covariance matrix is too large (80 GB for a 100,352-value feature map).

Uses randomized subspace iteration (Halko, Martinsson and Tropp, 2011). Each pass over the data multiplies a thin basis
by the covariance matrix without forming it explicitly. An exact PCA in the final basis then decorrelates the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import Batches, matrix_udf, slices, to_matrix
from pixelframe.kernels.layers import Network, forward
from pixelframe.operators.pca import MAX_SIZE, PrincipalAxes, axis_signs, fit_pca
from pixelframe.operators.sums import sum_over_tasks
from pixelframe.runtime import (
    broadcast_for_pass,
    check_model_size,
    materialize,
    choose_task_count,
)

_ROWS_PER_BATCH = 128
_COLUMNS_PER_BLOCK = 512
_MIN_ROWS_PER_TASK = 256
_RANDOM_DIRECTIONS = 16

# Computes a batch's weights for each direction from its stored rows, expanded vectors and a random number generator.
_WeightFn = Callable[[np.ndarray, np.ndarray, np.random.Generator], np.ndarray]


@dataclass(frozen=True, eq=False)
class _PassResult:
    """Statistics from one pass. With basis coordinates as weights, ``product`` is the covariance times that basis."""

    mean: np.ndarray
    total_variance: float
    product: np.ndarray


def fit_transform_wide_pca(
    df: DataFrame,
    k: int,
    n_features: int,
    vectors: str = "features",
    widen: Network = (),
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> tuple[PrincipalAxes, DataFrame]:
    """Fit ``k`` principal axes and replace the ``vectors`` column with the uncentred projection ``pca_features``.

    ``df`` is scanned several times, so it should be materialized. If ``widen`` is given, the column holds compact
    feature map cells that these layers expand to vectors of length ``n_features``, which are cheaper to recompute than
    to store. Iterates until each component's variance is estimated to be within ``tolerance`` of its eigenvalue, and
    raises ``ArithmeticError`` if it does not converge within ``max_passes``.
    """
    n_directions = min(k + max(k + 4, 2 * _RANDOM_DIRECTIONS), n_features)
    check_model_size(4 * n_directions * n_features, "The basis")
    n = df.filter(F.col(vectors).isNotNull()).count()
    if n < 2:
        undefined_pca = PrincipalAxes(
            np.zeros((n_features, k), np.float32),
            np.zeros(k),
            np.zeros(n_features),
            0.0,
            n,
        )
        return undefined_pca, undefined_pca.transform(df, vectors).drop(vectors)
    n_tasks = choose_task_count(df, _MIN_ROWS_PER_TASK)
    vectors_df = df.select(vectors)

    weight_fn = _initial_weight_fn(vectors_df, widen, n_features, n_directions, n_tasks)
    last_pass = _compute_weighted_sums(
        vectors_df,
        widen,
        weight_fn,
        np.zeros(n_features, np.float32),
        n_directions,
        n_tasks,
    )
    basis = _orthonormalize(
        last_pass.product, np.eye(n_directions, n_features, dtype=np.float32)
    )
    for _ in range(max_passes):
        last_pass = _compute_weighted_sums(
            vectors_df,
            widen,
            partial(_coordinates, basis),
            last_pass.mean,
            n_directions,
            n_tasks,
        )
        converged = _has_converged(basis, last_pass.product, k, tolerance)
        basis = _orthonormalize(last_pass.product, basis)
        if converged:
            break
    else:
        raise ArithmeticError(
            f"The principal axes were still improving after {max_passes} passes; allow more"
        )

    with broadcast_for_pass(basis) as basis_bc:

        def project_onto_basis(batch: np.ndarray) -> np.ndarray:
            return _matmul_float64(_expand_features(widen, batch), basis_bc.value)

        reduced_df = materialize(
            df.withColumn(
                vectors,
                matrix_udf(project_onto_basis, "float", _ROWS_PER_BATCH)(vectors),
            )
        )
    subspace_pca = fit_pca(reduced_df, k, vectors, n_directions, n_tasks)
    axes = basis.T @ subspace_pca.axes.astype(np.float32)
    signs = axis_signs(axes)
    rotation = PrincipalAxes(
        subspace_pca.axes * signs,
        subspace_pca.eigenvalues,
        subspace_pca.mean,
        subspace_pca.total_variance,
        n,
    )
    fitted_pca = PrincipalAxes(
        axes * signs,
        subspace_pca.eigenvalues,
        last_pass.mean.astype(np.float64),
        last_pass.total_variance,
        n,
    )
    return fitted_pca, rotation.transform(reduced_df, vectors).drop(vectors)


def _expand_features(layers: Network, batch: np.ndarray) -> np.ndarray:
    if not layers:
        return batch.astype(np.float32)
    return forward(layers, batch.reshape(-1, len(layers[0].weights))).reshape(
        len(batch), -1
    )


def _matmul_float64(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``rows @ basis.T`` in float64, so equal rows round to equal floats regardless of batch position."""
    blocks = (
        slice(start, start + _COLUMNS_PER_BLOCK)
        for start in range(0, rows.shape[1], _COLUMNS_PER_BLOCK)
    )
    return sum(
        rows[:, block].astype(np.float64) @ basis[:, block].astype(np.float64).T
        for block in blocks
    )


def _coordinates(
    basis: np.ndarray,
    stored: np.ndarray,
    vectors: np.ndarray,
    random: np.random.Generator,
) -> np.ndarray:
    return basis @ vectors.T


def _initial_weight_fn(
    df: DataFrame, widen: Network, n_features: int, n_directions: int, n_tasks: int
) -> _WeightFn:
    """Build the first pass's weight function: random weights, warm-started with PCA scores where possible.

    Exact PCA of the compact features is cheap, and using its scores saves a full pass.
    """
    stored_size = (
        n_features * len(widen[0].weights) // len(widen[-1].bias)
        if widen
        else n_features
    )
    n_initial_axes, initial_axes = min(
        n_directions - _RANDOM_DIRECTIONS, stored_size
    ), np.empty((0, stored_size), np.float32)
    mean = np.zeros(stored_size, np.float32)
    if widen and stored_size <= MAX_SIZE and n_initial_axes > 0:
        compact_pca = fit_pca(df, n_initial_axes, df.columns[0], stored_size, n_tasks)
        has_variance = compact_pca.eigenvalues > 0
        initial_axes = np.float32(
            compact_pca.axes[:, has_variance]
            / np.sqrt(compact_pca.eigenvalues[has_variance] * compact_pca.n_vectors)
        ).T
        mean = np.float32(compact_pca.mean)

    def compute_weights(
        stored: np.ndarray, vectors: np.ndarray, random: np.random.Generator
    ) -> np.ndarray:
        noise = random.standard_normal(
            (n_directions - len(initial_axes), len(stored)), np.float32
        )
        return np.vstack([initial_axes @ (stored - mean).T, noise])

    return compute_weights


def _compute_weighted_sums(
    df: DataFrame,
    widen: Network,
    weight_fn: _WeightFn,
    shift: np.ndarray,
    n_directions: int,
    n_tasks: int,
) -> _PassResult:
    """Compute ``n_directions`` weighted sums of the centred vectors. A ``shift`` near the mean improves precision."""
    n_features = len(shift)
    boundaries = np.cumsum([1, 1, n_directions, n_features, n_directions * n_features])

    with broadcast_for_pass((weight_fn, shift, widen)) as params_bc:

        def compute_partial_sums(batches: Batches) -> np.ndarray | None:
            task_weight_fn, task_shift, layers = params_bc.value
            rng = np.random.default_rng(TaskContext.get().partitionId())
            sums = np.zeros(boundaries[-1], np.float32)
            n, sum_squares, weight_sum, vector_sum, product = np.split(
                sums, boundaries[:-1]
            )
            for column in slices(
                (batch.column(0).drop_null() for batch in batches), _ROWS_PER_BATCH
            ):
                stored = to_matrix(column)
                batch = _expand_features(layers, stored)
                batch -= task_shift
                weights = task_weight_fn(stored, batch, rng)
                n += len(batch)
                sum_squares += np.vecdot(batch, batch).sum()
                weight_sum += weights.sum(axis=1)
                vector_sum += batch.sum(axis=0)
                product += (weights @ batch).ravel()
            return sums if n[0] else None

        totals = sum_over_tasks(
            df, compute_partial_sums, boundaries[-1], np.float32, n_tasks
        )

    (n,), (sum_squares,), weight_sum, vector_sum, product = np.split(
        totals, boundaries[:-1]
    )
    offset = vector_sum / n
    product = product.reshape(n_directions, n_features)
    product -= np.outer(weight_sum, offset)
    product /= n - 1
    return _PassResult(
        shift + offset,
        max(float(sum_squares - n * (offset @ offset)) / float(n - 1), 0.0),
        product,
    )


def _orthonormalize(rows: np.ndarray, previous_basis: np.ndarray) -> np.ndarray:
    """Return orthonormal rows spanning ``rows``. A small multiple of ``previous_basis`` handles rank deficiency."""
    scale = np.sqrt(np.vecdot(rows, rows).max()) or 1.0
    regularized = (rows / scale + np.float32(1e-5) * previous_basis).astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(regularized @ regularized.T)
    return (
        (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-15 * eigenvalues[-1]))).T
        @ regularized
    ).astype(np.float32)


def _has_converged(
    basis: np.ndarray, product: np.ndarray, k: int, tolerance: float
) -> bool:
    """Estimate whether the next basis has converged by comparing current variances with their Nystrom estimates.

    The Nystrom estimates are half a pass ahead. Further improvements decay geometrically, by roughly the ratio of the
    smallest variance in the basis to the component's variance.
    """
    variances, eigenvectors = np.linalg.eigh((basis @ product.T).astype(np.float64))
    is_significant = variances > max(1e-6 * variances[-1], 0.0)
    whitened = (
        eigenvectors[:, is_significant] / np.sqrt(variances[is_significant])
    ).T.astype(np.float32) @ product
    nystrom_estimates = np.linalg.eigvalsh((whitened @ whitened.T).astype(np.float64))
    top_variances = variances[is_significant][-k:]
    gains = 1 - top_variances / nystrom_estimates[-k:]
    ratios = variances[0] / top_variances
    return bool(
        np.all((gains * ratios <= tolerance * (1 - ratios)) & (gains <= 3 * tolerance))
    )
