"""Class centroids of feature vectors: group means, nearest-centroid search and k-means."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import (
    Batches,
    batch_udf,
    pack_vectors,
    slices,
    to_matrix,
    value_udf,
)
from pixelframe.functions.vectors import EMBEDDING_SIZE
from pixelframe.operators.sums import PartialSums, sum_by_key
from pixelframe.runtime import (
    BROADCAST_BYTES,
    broadcast_model,
    cached,
    materialize,
    scratch_folder,
    choose_task_count,
)
from pixelframe.sources.folders import Folder
from pixelframe.sources.tables import literal_reader

_PAGE_ROWS = 2048
_ROWS_PER_BATCH = 1024
_NAME_BYTES = 1024


def compute_group_means(
    df: DataFrame, group_col: str = "label", vector_col: str = "features"
) -> DataFrame:
    """Return ``(name, centre)`` rows with the mean vector for each non-null value of a string column."""

    def sum_by_group(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
        for batch in slices(batches, _ROWS_PER_BATCH):
            yield from _sum_and_count_by_name(
                batch[group_col].to_pylist(), to_matrix(batch[vector_col])
            )

    return _means_from_sums(
        sum_by_key(df.select(group_col, vector_col).dropna(), sum_by_group)
    )


class _CentroidPage:
    """A page of centroids sorted by name. Duplicates are scored once, so rounding error cannot affect tie-breaking."""

    def __init__(self, names: Sequence[str], points: Sequence[np.ndarray]):
        order = sorted(range(len(names)), key=names.__getitem__)
        slots: dict[bytes, int] = {}
        self.names = np.array([names[index] for index in order], object)
        self.slots = np.array(
            [slots.setdefault(points[index].tobytes(), len(slots)) for index in order]
        )
        self.points = np.array([np.frombuffer(point) for point in slots])

    def search(
        self, vectors: np.ndarray, excluded: Sequence[str | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = (np.square(self.points).sum(axis=1) - 2 * (vectors @ self.points.T))[
            :, self.slots
        ]
        column_by_name = {name: column for column, name in enumerate(self.names)}
        for row, name in enumerate(excluded):
            if name in column_by_name:
                scores[row, column_by_name[name]] = np.inf
        nearest_idx = scores.argmin(axis=1)
        residuals = vectors - self.points[self.slots[nearest_idx]]
        return self.names[nearest_idx], np.where(
            np.isinf(scores.min(axis=1)), np.inf, np.vecdot(residuals, residuals)
        )


@dataclass(frozen=True)
class CentroidIndex:
    """An exact nearest-neighbour index of named centroids, available to every task.

    The centroids are broadcast if they fit in ``max_bytes``. Otherwise they are written to a table in shared storage,
    which each task reads page by page.
    """

    pages: Broadcast | Folder
    n_bytes: int | None

    @classmethod
    def share(
        cls, centroids: DataFrame, size: int, max_bytes: int = BROADCAST_BYTES
    ) -> CentroidIndex:
        """From rows ``(name string, centre array<double>)`` with centres of length ``size``."""
        max_rows = max_bytes // (8 * size + _NAME_BYTES)
        head = centroids.limit(max_rows + 1).toArrow()
        if len(head) > max_rows:
            return cls._store(centroids)
        points = [row.values.to_numpy() for row in head["centre"]]
        return cls._broadcast(dict(zip(head["name"].to_pylist(), points)))

    def nearest(
        self, vector_col: Column | str, other_than: Column | str | None = None
    ) -> Column:
        """Return ``(name, square_distance)`` of the nearest centroid to each non-null vector, breaking ties by name."""

        def nearest_centre(batch: pa.StructArray) -> pa.Array:
            names, sq_distances = self.search(
                to_matrix(batch.field(0)), batch.field(1).to_pylist()
            )
            fields = [
                pa.array(names, pa.string()),
                pa.array(sq_distances, mask=np.isinf(sq_distances)),
            ]
            return pa.StructArray.from_arrays(fields, ["name", "square_distance"])

        excluded = F.lit(None).cast("string") if other_than is None else other_than
        search_udf = batch_udf(
            nearest_centre, "name string, square_distance double", _ROWS_PER_BATCH
        )
        return search_udf(F.struct(vector_col, excluded))

    def search(
        self, vectors: np.ndarray, excluded: Sequence[str | None] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's name and squared distance for each vector in a batch."""
        vectors = vectors.astype(np.float64, copy=False)
        names = np.full(len(vectors), None, object)
        sq_distances = np.full(len(vectors), np.inf)
        for page in self._read_pages():
            page_names, page_sq_distances = page.search(vectors, excluded)
            closer = page_sq_distances < sq_distances
            tied = (page_sq_distances == sq_distances) & np.isfinite(sq_distances)
            closer[tied] = page_names[tied] < names[tied]
            names[closer], sq_distances[closer] = (
                page_names[closer],
                page_sq_distances[closer],
            )
        return names, sq_distances

    def moved_to(self, sums: PartialSums) -> CentroidIndex:
        """Return an index with each centroid updated to the mean given by its sum and count in ``sums``.

        Centroids missing from ``sums`` are unchanged. May return ``self`` if no centroid changes.
        """
        if isinstance(self.pages, Folder):
            previous_df = literal_reader(sums.rows.sparkSession).parquet(
                self.pages.uri()
            )
            joined_df = previous_df.withColumnRenamed("centre", "old").join(
                _means_from_sums(sums), "name", "left"
            )
            return self._store(
                joined_df.select("name", F.coalesce("centre", "old").alias("centre"))
            )
        centroids = {
            name: page.points[slot]
            for page in self.pages.value
            for name, slot in zip(page.names, page.slots)
        }
        means = {
            name: total[:-1] / total[-1]
            for name, total in sums.collect(self.n_bytes).items()
        }
        has_converged = all(
            np.array_equal(mean, centroids[name]) for name, mean in means.items()
        )
        return self if has_converged else self._broadcast(centroids | means)

    @classmethod
    def _broadcast(cls, centroids: dict[str, np.ndarray]) -> CentroidIndex:
        items = list(centroids.items())
        pages = [
            _CentroidPage(*zip(*items[start : start + _PAGE_ROWS]))
            for start in range(0, len(items), _PAGE_ROWS)
        ]
        return cls(
            broadcast_model(pages),
            sum(len(name) + point.nbytes for name, point in items),
        )

    @classmethod
    def _store(cls, centroids: DataFrame) -> CentroidIndex:
        folder = Folder.at(scratch_folder(centroids.sparkSession, "centres"))
        centroids.write.parquet(folder.uri())
        return cls(folder, None)

    def _read_pages(self) -> Iterator[_CentroidPage]:
        if not isinstance(self.pages, Folder):
            yield from self.pages.value
            return
        for key, _ in self.pages.children():
            if key.startswith("part-"):
                with pq.ParquetFile(
                    self.pages.locate(key), filesystem=self.pages.file_system
                ) as file:
                    for batch in file.iter_batches(_PAGE_ROWS):
                        yield _CentroidPage(
                            batch["name"].to_pylist(), to_matrix(batch["centre"])
                        )


def kmeans_from_groups(
    df: DataFrame,
    group_col: str = "label",
    vector_col: str = "features",
    size: int = EMBEDDING_SIZE,
    max_iterations: int = 10,
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run Lloyd's k-means, initialised at the group means. Replace ``vector_col`` by ``centre_name, square_distance``.

    ``pyspark.ml.clustering.KMeans`` does not accept initial centroids. The input vectors are never shuffled: each
    task assigns its own vectors and emits one partial sum per centroid.
    """
    points = materialize(df.withColumn(vector_col, pack_vectors(vector_col)))
    n_tasks = choose_task_count(points, min_rows=256)
    with cached(points):
        centroids = CentroidIndex.share(
            compute_group_means(points, group_col, vector_col),
            size,
            max_broadcast_bytes,
        )
        for _ in range(max_iterations):
            previous, centroids = centroids, centroids.moved_to(
                _sum_by_nearest_centroid(points.select(vector_col), centroids, n_tasks)
            )
            if centroids is previous:
                break
    return (
        points.withColumn("_nearest", centroids.nearest(vector_col))
        .withColumns(
            {
                "centre_name": F.col("_nearest.name"),
                "square_distance": F.col("_nearest.square_distance"),
            }
        )
        .drop("_nearest", vector_col)
    )


def _sum_by_nearest_centroid(
    vectors_df: DataFrame, centroids: CentroidIndex, n_tasks: int
) -> PartialSums:
    def assign_and_sum(batches: Batches) -> Iterator[tuple[str, np.ndarray]]:
        for batch in slices(batches, _ROWS_PER_BATCH):
            vectors = to_matrix(batch.column(0))
            yield from _sum_and_count_by_name(centroids.search(vectors)[0], vectors)

    return sum_by_key(vectors_df, assign_and_sum, n_tasks=n_tasks)


def _sum_and_count_by_name(
    names: Sequence[str], vectors: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each name and the sum of its vectors, with their count appended as the last element."""
    indices_by_name: dict[str, list[int]] = {}
    for index, name in enumerate(names):
        indices_by_name.setdefault(name, []).append(index)
    for name, indices in indices_by_name.items():
        yield name, np.append(
            vectors[indices].sum(axis=0, dtype=np.float64), len(indices)
        )


def _means_from_sums(sums: PartialSums) -> DataFrame:
    def mean_vector(total: bytes) -> np.ndarray:
        values = np.frombuffer(total)
        return values[:-1] / values[-1]

    mean_udf = value_udf(
        mean_vector, "array<double>", pa.Array.to_pylist, _ROWS_PER_BATCH
    )
    return sums.totals().select(
        F.col("key").alias("name"), mean_udf("total").alias("centre")
    )
