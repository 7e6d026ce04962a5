"""Tests that queries with no SQL equivalent match a NumPy reference or stay within their documented error bounds."""

from functools import cache

import numpy as np
import pytest

from pixelframe.queries import digits, network, pixels, projections, storage, trees
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows

# Results computed from single-precision vectors use the looser tolerance.
DOUBLE, SINGLE = 1e-8, 2e-5

cached_brute_force = cache(brute_force.BruteForceQueries)


@pytest.fixture
def folder(awkward_tables):
    return awkward_tables


def assert_quantiles(values, probabilities, estimates, slack):
    sorted_values = np.sort(values)
    ranks = np.arange(1, len(values) + 1)
    for probability, estimate in zip(probabilities, estimates, strict=True):
        allowed_values = sorted_values[
            abs(ranks - probability * len(values)) <= 0.01 * len(values) + 1
        ]
        assert abs(allowed_values - estimate).min() <= slack


def test_file_size_quantiles_are_within_rank_error(spark, folder):
    files = [
        (row["object_key"], row["size_bytes"])
        for row in cached_brute_force(folder).rows("bucket_objects")
    ]
    sizes = brute_force.group_by_key(
        (key[: key.rfind("/") + 1], size)
        for key, size in files
        if not key.endswith("/")
    )
    rows = collect_rows(storage.approx_file_size_quantiles(spark, folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(prefix, len(group), group.max()) for prefix, group in sizes.items()],
    )
    for prefix, _, _, *estimates in rows:
        assert_quantiles(sizes[prefix], (0.5, 0.9, 0.99), estimates, slack=0)


def test_projection_ranges_are_within_rank_error(spark, folder):
    points_by_label = brute_force.group_by_label(cached_brute_force(folder).points)
    rows = collect_rows(projections.approx_projection_ranges(spark, folder))
    expected = [
        (label, component, len(group))
        for label, group in points_by_label.items()
        for component in (1, 2)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for label, component, _, *estimates in rows:
        assert_quantiles(
            points_by_label[label][:, component - 1],
            (0.05, 0.5, 0.95),
            estimates,
            slack=1e-6,
        )


def test_distinct_colour_count_is_within_tolerance_and_other_counts_are_exact(
    spark, folder
):
    photos = cached_brute_force(folder).photos
    rows = collect_rows(pixels.approx_distinct_colours(spark, folder))
    assert len(rows) == len(set(map(brute_force.label_of, photos)))
    for label, n_pixels, n_grey_levels, n_colours in rows:
        label_images = [
            samples
            for origin, samples in photos.items()
            if brute_force.label_of(origin) == label
        ]
        colours = np.vstack(
            [brute_force.to_colour(samples).reshape(-1, 3) for samples in label_images]
        )
        assert (n_pixels, n_grey_levels) == (
            len(colours),
            len(np.unique(colours.sum(axis=1) // 3)),
        )
        assert n_colours == pytest.approx(
            len(np.unique(colours, axis=0)), rel=0.03, abs=1
        )


def test_spatial_pca_variances_match_top_eigenvalues_and_components_are_uncorrelated(
    spark, folder
):
    images = cached_brute_force(folder).images("dataset/Training/")
    feature_maps = np.array(
        [
            cached_brute_force(folder).feature_map(images[key]).ravel()
            for key in sorted(images)
        ]
    )
    rows = sorted(collect_rows(trees.spatial_features_pca50(spark, folder)))
    assert [row[:3] for row in rows] == [
        (k, brute_force.label_of(k), n) for k in sorted(images) for n in range(1, 51)
    ]

    coordinates = np.reshape([row[3] for row in rows], (-1, 50))
    centred = feature_maps - feature_maps.mean(axis=0)
    eigenvalues = np.linalg.eigvalsh(centred @ centred.T)[::-1][:50] / (
        len(feature_maps) - 1
    )
    rank = (eigenvalues > 1e-9 * eigenvalues[0]).sum()
    variances = coordinates.var(axis=0, ddof=1)
    np.testing.assert_allclose(variances[:rank], eigenvalues[:rank], rtol=0.02)
    np.testing.assert_allclose(
        np.corrcoef(coordinates[:, :rank].T), np.eye(rank), atol=1e-3
    )
    assert (variances[rank:] < 1e-9 * eigenvalues[0]).all()
    for duplicates in brute_force.group_by_key(
        zip((vector.tobytes() for vector in feature_maps), coordinates)
    ).values():
        assert (duplicates == duplicates[0]).all()
