"""Select the number of principal components by cross-validating explained variance and classification accuracy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import Batches, map_batches, matrix_udf, slices, to_matrix
from pixelframe.functions.vectors import EMBEDDING_SIZE
from pixelframe.operators.classifiers import distinct_labels
from pixelframe.operators.examples import key_hash
from pixelframe.operators.features import as_array
from pixelframe.operators.pca import Moments, compute_moments_by_group
from pixelframe.operators.sums import sum_over_tasks
from pixelframe.runtime import broadcast_model, materialize, choose_task_count

COMPONENT_COUNTS = (2, 5, 10, 20, 50)
N_FOLDS = 5

_SCORES_SCHEMA = "fold int, n_components int, n_tested bigint, n_right bigint, kept double, total double"


def cross_validate(
    df: DataFrame,
    component_counts: Sequence[int] = COMPONENT_COUNTS,
    n_folds: int = N_FOLDS,
    n_features: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return ``(fold, n_components, n_tested, accuracy, kept_share)`` for rows ``(origin, label, features)``.

    Folds are assigned by hashing the origin. Features can be arrays or ML vectors, and unlabelled rows are ignored.
    For each fold, the mean, class centroids and axes with nonzero variance are fitted on the other folds, which must
    contain at least two vectors in total. ``accuracy`` is the nearest-centroid accuracy on the projected held-out fold,
    with ties going to the first label. ``kept_share`` is the fraction of the held-out vectors' squared distance from
    the mean that the projection retains.

    The vectors are scanned twice, regardless of the number of folds and component counts, and are never shuffled.
    """
    fold = (key_hash("origin") % n_folds).cast("int").alias("fold")
    examples = materialize(
        df.select(fold, "label", as_array(df, "features").alias("features")).dropna()
    )
    moments_by_fold = compute_moments_by_group(
        examples, "fold", n_folds, n_features, choose_task_count(examples)
    )
    k = min(max(component_counts), n_features)
    train_moments_by_fold = (
        [moments for moments in moments_by_fold if moments is not held_out]
        for held_out in moments_by_fold
    )
    models = [
        sum(train_moments, Moments.empty(n_features)).principal_axes(k)
        for train_moments in train_moments_by_fold
    ]
    models_bc = broadcast_model(
        [(model.mean, model.axes * (model.eigenvalues > 0)) for model in models]
    )

    def project(vectors: np.ndarray) -> np.ndarray:
        """For each fold's model, return the squared distance from its mean followed by the centred projection."""
        parts = []
        for mean, axes in models_bc.value:
            centred = vectors - mean
            parts += [
                np.square(centred).sum(axis=1, keepdims=True),
                (centred[:, None, :] @ axes)[:, 0],
            ]
        return np.hstack(parts)

    projected_df = materialize(
        examples.select(
            "fold", "label", matrix_udf(project, "double")("features").alias("places")
        )
    )
    scores = _score_folds(projected_df, component_counts, (n_folds, k + 1))
    scores = scores.filter(
        F.col("fold").isin(
            [index for index, model in enumerate(models) if model.is_defined]
        )
    )
    return scores.groupBy("fold", "n_components").agg(
        F.sum("n_tested").alias("n_tested"),
        (F.sum("n_right") / F.sum("n_tested")).alias("accuracy"),
        F.try_divide(F.sum("kept"), F.sum("total")).alias("kept_share"),
    )


def select_best_component_count(scores: DataFrame) -> DataFrame:
    """Return the ``(n_components, mean_accuracy)`` row with the best mean accuracy; ties go to fewer components."""
    mean_scores = scores.groupBy("n_components").agg(
        F.round(F.avg("accuracy"), 12).alias("mean_accuracy")
    )
    return mean_scores.orderBy(F.desc("mean_accuracy"), "n_components").limit(1)


def _score_folds(
    projected_df: DataFrame, component_counts: Sequence[int], shape: tuple[int, int]
) -> DataFrame:
    labels = distinct_labels(projected_df)
    label_index_bc = broadcast_model(
        {label: index for index, label in enumerate(labels)}
    )
    n_folds = shape[0]

    def unpack_batches(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in slices(batches, 256):
            classes = np.array(
                [label_index_bc.value[label] for label in batch["label"].to_pylist()]
            )
            yield batch["fold"].to_numpy(), classes, to_matrix(batch["places"]).reshape(
                -1, *shape
            )

    def compute_train_sums(batches: Batches) -> np.ndarray:
        """Return the count and coordinate sums of the training vectors (those in other folds), per label and fold."""
        sums = np.zeros((len(label_index_bc.value), *shape))
        for folds, classes, projections in unpack_batches(batches):
            counts_and_coords = np.concatenate(
                [np.ones((len(folds), n_folds, 1)), projections[:, :, 1:]], axis=2
            )
            np.add.at(
                sums,
                classes,
                counts_and_coords * (folds[:, None] != np.arange(n_folds))[:, :, None],
            )
        return sums.ravel()

    totals = sum_over_tasks(
        projected_df,
        compute_train_sums,
        len(labels) * n_folds * shape[1],
        n_tasks=choose_task_count(projected_df),
    )
    train_sums_bc = broadcast_model(totals.reshape(len(labels), *shape))

    def score_batches(batches: Batches) -> Batches:
        for folds, classes, projections in unpack_batches(batches):
            for fold in np.unique(folds):
                train_classes = np.flatnonzero(train_sums_bc.value[:, fold, 0])
                if len(train_classes):
                    centroids = (
                        train_sums_bc.value[train_classes, fold, 1:]
                        / train_sums_bc.value[train_classes, fold, :1]
                    )
                    yield _fold_scores(
                        fold,
                        component_counts,
                        projections[folds == fold, fold],
                        classes[folds == fold],
                        train_classes,
                        centroids,
                    )

    return map_batches(projected_df, score_batches, _SCORES_SCHEMA)


def _fold_scores(
    fold: int,
    component_counts: Sequence[int],
    projections: np.ndarray,
    classes: np.ndarray,
    train_classes: np.ndarray,
    centroids: np.ndarray,
) -> pa.RecordBatch:
    points = projections[:, 1:]
    distances = np.zeros((len(projections), len(train_classes)))
    n_correct = []
    for axis in range(points.shape[1]):
        distances += np.square(points[:, axis, None] - centroids[:, axis])
        n_correct.append(
            np.count_nonzero(train_classes[distances.argmin(axis=1)] == classes)
        )
    last_axes = np.minimum(component_counts, points.shape[1]) - 1
    columns = {
        "fold": np.full(len(component_counts), fold, np.int32),
        "n_components": np.array(component_counts, np.int32),
        "n_tested": np.full(len(component_counts), len(projections)),
        "n_right": np.array(n_correct)[last_axes],
        "kept": np.square(points).sum(axis=0).cumsum()[last_axes],
        "total": np.full(len(component_counts), projections[:, 0].sum()),
    }
    return pa.record_batch(columns)
