"""Exact, single-pass principal component analysis for vectors with up to a few thousand dimensions.

Each task computes the moments of its own rows. Only the summed moments are decomposed, and their size depends only on
the vector length. Unlike ``pyspark.ml.feature.PCA``, this uses matrix products instead of rank-one updates, computes
only the requested components, makes their signs deterministic, and supports incremental updates.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.batches import Batches, matrix_udf, slices, to_matrix
from pixelframe.functions.vectors import EMBEDDING_SIZE
from pixelframe.operators.features import as_array
from pixelframe.operators.sums import sum_over_tasks
from pixelframe.runtime import broadcast_model, check_model_size, small_batches
from pixelframe.sources.model_files import read_arrays, write_arrays

MAX_SIZE = 4096

_NOISE_FLOOR = 1e-13
_RESIDUAL_TOLERANCE = 1e-11
_MAX_ITERATIONS = 12


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """A fitted PCA model. Axes are unit columns by descending variance, each with its largest-magnitude loading positive."""

    axes: np.ndarray
    eigenvalues: np.ndarray
    mean: np.ndarray
    total_variance: float
    n_vectors: int

    @property
    def is_defined(self) -> bool:
        """Whether the covariance is defined, which requires at least two vectors. If not, output tables are empty."""
        return self.n_vectors >= 2

    def project(self, vectors: Column | str) -> Column:
        """Project vectors onto the principal axes. As in Spark ML, vectors are not centred first."""
        axes_broadcast = broadcast_model(self.axes)

        def project_batch(batch: np.ndarray) -> np.ndarray:
            return _rowwise_matmul(batch, axes_broadcast.value)

        return matrix_udf(project_batch, "double")(vectors)

    def transform(self, df: DataFrame, vectors: Column | str = "features") -> DataFrame:
        """Add ``pca_features``, the array of projected coordinates."""
        return df.filter(F.lit(self.is_defined)).withColumn(
            "pca_features", self.project(as_array(df, vectors))
        )

    def with_losses(
        self, df: DataFrame, vectors: Column | str = "features"
    ) -> DataFrame:
        """Add each centred vector's squared norm (``total_square``) and squared reconstruction error (``lost_square``)."""
        model_broadcast = broadcast_model(self)
        is_lossless = self.n_vectors <= len(self.eigenvalues) + 1

        def compute_squared_norms(batch: np.ndarray) -> np.ndarray:
            centred = batch - model_broadcast.value.mean
            total = np.square(centred).sum(axis=1)
            residual = total - np.square(
                _rowwise_matmul(centred, model_broadcast.value.axes)
            ).sum(axis=1)
            residual[residual < (_RESIDUAL_TOLERANCE * total if is_lossless else 0)] = 0
            return np.column_stack([total, residual])

        squared_norms = matrix_udf(compute_squared_norms, "double")(
            as_array(df, vectors)
        )
        norms_df = df.filter(F.lit(self.is_defined)).withColumn(
            "_squares", squared_norms
        )
        total = F.col("_squares")[0]
        residual = F.col("_squares")[1]
        return norms_df.select(
            *df.columns, total.alias("total_square"), residual.alias("lost_square")
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return ``(component, feature_no, loading, eigenvalue)`` for each component and feature."""
        size, k = self.axes.shape
        return self._table(
            spark,
            component=np.repeat(np.arange(1, k + 1, dtype=np.int32), size),
            feature_no=np.tile(np.arange(size, dtype=np.int32), k),
            loading=self.axes.T.ravel(),
            eigenvalue=np.repeat(self.eigenvalues, size),
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per component with its variance, explained variance ratio and mean coordinate."""
        k = len(self.eigenvalues)
        variance_ratios = self.eigenvalues / (self.total_variance or 1)
        zero_variance_mask = np.full(k, not self.total_variance)
        return self._table(
            spark,
            component=np.arange(1, k + 1, dtype=np.int32),
            n_vectors=np.full(k, self.n_vectors),
            eigenvalue=self.eigenvalues,
            variance_share=pa.array(
                np.minimum(variance_ratios, 1), mask=zero_variance_mask
            ),
            cumulative_share=pa.array(
                np.minimum(variance_ratios.cumsum(), 1), mask=zero_variance_mask
            ),
            mean_coordinate=self.mean @ self.axes,
        )

    def save(self, path: str) -> None:
        write_arrays(asdict(self), path)

    @classmethod
    def load(cls, path: str) -> PrincipalAxes:
        return cls(**read_arrays(path))

    def _table(self, spark: SparkSession, **columns: object) -> DataFrame:
        return spark.createDataFrame(pa.table(columns)).filter(F.lit(self.is_defined))


@dataclass(frozen=True, eq=False)
class Moments:
    """The vector count, vector sum and upper triangle of the summed outer products, packed into one flat array."""

    size: int
    sums: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Moments:
        check_shape(size)
        return cls(size, np.zeros(1 + size + size * (size + 1) // 2))

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.size, self.sums + other.sums)

    def principal_axes(self, k: int) -> PrincipalAxes:
        check_shape(self.size, k)
        n = round(self.sums[0])
        mean = self.sums[1 : self.size + 1] / max(n, 1)
        if n < 2:
            return PrincipalAxes(np.zeros((self.size, k)), np.zeros(k), mean, 0.0, n)
        covariance = np.empty((self.size, self.size))
        upper_mask = _upper_triangle_mask(self.size)
        covariance[upper_mask] = covariance.T[upper_mask] = self.sums[
            self.size + 1 :
        ] / (n - 1)
        covariance -= np.outer(mean, mean * (n / (n - 1)))
        is_constant = covariance.diagonal() <= _NOISE_FLOOR * mean**2
        covariance[is_constant] = covariance[:, is_constant] = 0
        eigenvalues, axes = leading_eigenpairs(covariance, k)
        eigenvalues = np.where(
            eigenvalues > _NOISE_FLOOR * (eigenvalues[0] + mean @ mean),
            eigenvalues,
            0.0,
        )
        return PrincipalAxes(
            axes * axis_signs(axes), eigenvalues, mean, float(covariance.trace()), n
        )


def check_shape(size: int, k: int = 1) -> None:
    """Validate ``size`` and ``k`` for exact PCA. Jobs call this to fail fast before computing any vectors."""
    if size > MAX_SIZE:
        raise ValueError(
            f"The covariance of {size} values is too large; use operators.wide_pca"
        )
    if not 1 <= k <= size:
        raise ValueError(f"Vectors of {size} values have no {k} principal axes")


def compute_moments(
    df: DataFrame,
    vectors: Column | str = "features",
    size: int = EMBEDDING_SIZE,
    n_tasks: int | None = None,
) -> Moments:
    """Compute the moments of a column of finite arrays or ML vectors of length ``size``, skipping nulls."""
    vectors_df = df.select(
        F.lit(0).alias("group"), as_array(df, vectors).alias("features")
    )
    return compute_moments_by_group(vectors_df, "group", 1, size, n_tasks)[0]


def compute_moments_by_group(
    df: DataFrame,
    group_col: str,
    n_groups: int,
    size: int = EMBEDDING_SIZE,
    n_tasks: int | None = None,
) -> list[Moments]:
    """Compute the moments of ``features`` per group in one pass. Expects a small number of groups, indexed from 0."""
    n_sums = len(Moments.empty(size).sums)
    check_model_size(8 * n_sums * n_groups, "The table of moments")

    def compute_partition_moments(batches: Batches) -> np.ndarray | None:
        sums, products = np.zeros((n_groups, n_sums)), {}
        for batch in slices((batch.drop_null() for batch in batches), 2048):
            vectors = to_matrix(batch["features"])
            group_ids = batch[group_col].to_numpy()
            if vectors.shape[1] != size:
                raise ValueError(
                    f"Expected vectors of {size} values, but found one of {vectors.shape[1]}"
                )
            for group_id in np.unique(group_ids):
                rows = vectors[group_ids == group_id].astype(np.float64)
                sums[group_id, : size + 1] += np.append(len(rows), rows.sum(axis=0))
                product = rows.T @ rows
                products[group_id] = (
                    np.add(products[group_id], product, out=product)
                    if group_id in products
                    else product
                )
        for group_id, product in products.items():
            sums[group_id, size + 1 :] = product[_upper_triangle_mask(size)]
        return sums.ravel() if products else None

    with small_batches(df.sparkSession):
        totals = sum_over_tasks(
            df.select(group_col, "features"),
            compute_partition_moments,
            n_groups * n_sums,
            n_tasks=n_tasks,
        )
    totals = totals.reshape(n_groups, n_sums)
    if not np.isfinite(totals[:, : size + 1]).all():
        raise ValueError(
            "Vectors hold null, NaN or infinite values; filter them with functions.vectors.is_sound"
        )
    return [Moments(size, sums) for sums in totals]


def fit_pca(
    df: DataFrame,
    k: int,
    vectors: Column | str = "features",
    size: int = EMBEDDING_SIZE,
    n_tasks: int | None = None,
) -> PrincipalAxes:
    """Fit a PCA model from the top ``k`` eigenvectors of the sample covariance, without standardising the features."""
    return compute_moments(df, vectors, size, n_tasks).principal_axes(k)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues (descending) and eigenvectors (as columns) of a positive semi-definite matrix.

    Uses subspace iteration for speed, falling back to a full decomposition if the spectrum is too flat to converge.
    """
    subspace_dim = 4 * k + 16
    if 4 * subspace_dim <= len(matrix):
        product = matrix @ np.random.default_rng(0).standard_normal(
            (len(matrix), subspace_dim)
        )
        for _ in range(_MAX_ITERATIONS):
            basis = np.linalg.qr(matrix @ product).Q
            product = matrix @ basis
            eigenvalues, rotation = (
                part[..., ::-1] for part in np.linalg.eigh(basis.T @ product)
            )
            product, eigenvectors = (
                product @ rotation.copy(),
                basis @ rotation[:, :k].copy(),
            )
            if (
                np.linalg.norm(product[:, :k] - eigenvectors * eigenvalues[:k])
                <= _RESIDUAL_TOLERANCE * eigenvalues[0]
            ):
                return eigenvalues[:k], eigenvectors
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvalues[::-1][:k], eigenvectors[:, ::-1][:, :k]


def axis_signs(axes: np.ndarray) -> np.ndarray:
    """Return the sign that makes each column's largest-magnitude entry positive, breaking ties by lowest index."""
    magnitudes = np.abs(axes)
    max_indices = (magnitudes >= magnitudes.max(axis=0) * (1 - 1e-9)).argmax(axis=0)
    return np.where(axes[max_indices, np.arange(axes.shape[1])] < 0, -1, 1).astype(
        axes.dtype
    )


def _upper_triangle_mask(size: int) -> np.ndarray:
    return ~np.tri(size, k=-1, dtype=bool)


def _rowwise_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, so equal rows give bit-identical results at any position in a batch."""
    return (
        rows.astype(np.float64, copy=False)[:, None, :] @ np.asfortranarray(matrix)
    )[:, 0]
