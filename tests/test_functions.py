"""Tests for path and array column functions."""

import math

import pytest
from pyspark.sql import functions as F

from pixelframe.batches import create_local_dataframe
from pixelframe.functions import paths, vectors


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, cases):
        df = create_local_dataframe(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == [
            expected for _, expected in cases
        ]

    return check_cases


def test_label_is_the_parent_folder(check):
    cases = [
        ("a/b/c", "b"),
        ("b/c", "b"),
        ("c", None),
        ("a//c", ""),
        ("/c", ""),
        ("a/b/", "b"),
        (None, None),
    ]
    check(paths.folder_label, "string", cases)


def test_percent_decode_decodes_once_and_preserves_plus(check):
    cases = [
        ("a%20b+c", "a b+c"),
        ("%2520", "%20"),
        ("%C3%AA", "ê"),
        ("100%", None),
        ("%-0", None),
        ("%2", None),
    ]
    check(paths.percent_decode, "string", cases)


def test_name_contains_matches_case_sensitive_substring_of_basename(check):
    cases = [
        ("a.jpg", True),
        ("d/a.jpg.bak", True),
        ("a.JPG", False),
        ("a.jpeg", False),
        ("old.jpg/a.txt", False),
    ]
    check(paths.name_contains, "string", cases)


def test_is_safe_key_rejects_path_traversal_and_malformed_keys(check):
    unsafe_keys = [
        "",
        "/",
        "/etc",
        "..",
        "a/../b",
        "./a",
        "a//b",
        "a//",
        "a\0",
        "é" * 128,
    ]
    safe_keys = ["a", "a/", "...", "..a/b..", " ", "a/\n", "x" * 255]
    check(
        paths.is_safe_key,
        "string",
        [(key, key in safe_keys) for key in unsafe_keys + safe_keys],
    )


def test_enclosing_folders_does_not_normalise_paths(check):
    check(
        paths.enclosing_folders,
        "string",
        [("a", [""]), ("a//b/", ["", "a/", "a//", "a//b/"]), ("/x", ["", "/"])],
    )


def test_valid_vector_requires_expected_length_and_finite_values(check):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [0.0, -math.inf],
        [None, None],
    ]
    cases = [([3e38, -3e38], True), *((vector, False) for vector in invalid_vectors)]
    check(lambda column: vectors.is_valid_vector(column, 2), "array<float>", cases)


def test_vectors_round_trip_through_text(check):
    check(
        vectors.to_text,
        "array<double>",
        [([1.0, 0.0005], "[1.0,5.0E-4]"), ([], "[]"), (None, None)],
    )
    cases = [(vector, vector) for vector in ([0.1, -1e-300, 2 / 3], [], None)]
    check(
        lambda column: vectors.from_text(vectors.to_text(column)),
        "array<double>",
        cases,
    )


def test_one_hot_keeps_last_class_and_returns_null_out_of_range(check):
    cases = [
        (0, [1, 0, 0]),
        (2, [0, 0, 1]),
        (3, None),
        (-1, None),
        (None, None),
        (2**31 - 1, None),
        (-(2**31), None),
    ]
    check(lambda column: vectors.one_hot(column, 3), "int", cases)


def test_arg_max_breaks_ties_by_lowest_index(check):
    check(vectors.arg_max, "array<float>", [([0.25, 0.5, 0.5], 1), (None, None)])


def test_cross_entropy_is_finite_or_null(check):
    cases = [
        ([0.0, 1.0], 0.0),
        ([1.0, 0.0], -math.log(1e-7)),
        ([1.0], None),
        ([0.0, math.nan], None),
        (None, None),
    ]
    check(lambda column: vectors.cross_entropy(column, F.lit(1)), "array<float>", cases)


def test_reshape_splits_array_into_rows(check):
    check(
        lambda column: vectors.reshape(column, 2),
        "array<int>",
        [([1, 2, 3, 4], [[1, 2], [3, 4]]), ([], [])],
    )


def test_unit_scale_and_norm_propagate_nulls(check):
    check(
        vectors.unit_scale,
        "array<smallint>",
        [([0, 255], [0.0, 1.0]), (None, None), ([], [])],
    )
    check(vectors.norm, "array<float>", [(None, None), ([3.0, 4.0], 5.0), ([], 0.0)])
