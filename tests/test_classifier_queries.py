"""Tests for the behaviour of classifier training queries, excluding accuracy."""

import threading
from dataclasses import replace

import pytest
from pixelframe.queries import digits
from tests.support import builders
from tests.support.brute_force import ReferenceTables
from tests.support.compare import assert_same_rows, collect_rows

# query -> (input table, prediction column, probability column, minimum probability)
QUERIES = {
    digits.digits_train_evaluate: ("digits", "prediction", "confidence", 0.1),
}
CLASSES = ("Apple", "Fig", "Kiwi")


def example(table, row_id, seed, class_no, is_training):
    """Build a row keyed by ``row_id`` whose pixels or features depend only on ``seed``; None gives an invalid row."""
    origin = f"x/{'Training' if is_training else 'Test'}/{CLASSES[class_no]}/{row_id}"
    if table == "digits":
        pixels = seed and builders.random_image(seed, 28, 28)[:, :, 0].tolist()
        return row_id, "train" if is_training else "test", pixels, class_no
    if table == "photos":
        return (
            *(
                builders.make_image_row(origin, builders.random_image(seed))
                if seed
                else (origin, 1, 1, 3, 16, b"")
            ),
            None,
        )
    return (
        origin,
        builders.day(1),
        seed and (builders.random_image(seed, 32, 64)[:, :, 0].ravel() / 99).tolist(),
    )


def collect_predictions(spark, query, folder, rows):
    table, prediction_col, probability_col, _ = QUERIES[query]
    result_df = query(spark, builders.write_tables(folder, {table: rows}))
    row_id_expr = f"int(substring_index(string({result_df.columns[0]}), '/', -1))"
    return collect_rows(
        result_df.selectExpr(row_id_expr, prediction_col, probability_col)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_prediction_depends_only_on_row_features_and_training_data(
    spark, tmp_path, query
):
    table, prediction_col, _, min_probability = QUERIES[query]
    train_rows = [example(table, n, n, n % 3, True) for n in range(1, 13)]
    test_rows = [
        example(table, 20, 50, 0, False),
        example(table, 21, 50, 1, False),
        example(table, 22, 51, 2, False),
    ]
    invalid_rows = [
        example(table, 30, None, 0, True),
        example(table, 31, None, 0, False),
    ]

    first_run = sorted(
        collect_predictions(
            spark, query, tmp_path / "first", train_rows + test_rows + invalid_rows
        )
    )

    assert [row[0] for row in first_run] == [20, 21, 22] and first_run[0][
        1:
    ] == first_run[1][1:]
    assert all(
        label in (CLASSES if prediction_col == "predicted_label" else range(10))
        for _, label, _ in first_run
    )
    assert all(min_probability <= probability <= 1 for *_, probability in first_run)
    other_test_rows = [
        example(table, 20, 50, 2, False),
        *(example(table, n, n, 1, False) for n in range(60, 70)),
    ]
    second_run = sorted(
        collect_predictions(
            spark, query, tmp_path / "second", other_test_rows + train_rows
        )
    )
    assert_same_rows(second_run[:1], first_run[:1], 1e-5)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_training_set_raises(spark, tmp_path, query):
    with pytest.raises(ValueError, match="none to learn from"):
        collect_predictions(
            spark, query, tmp_path, [example(QUERIES[query][0], 1, 1, 0, False)]
        )


def test_grid_search_selects_highest_validation_accuracy(spark, sample_tables):
    result_pdf = digits.digits_grid_search(spark, sample_tables).toPandas()
    validation_ids = {
        row[0]
        for row in collect_rows(
            digits.validation_holdout(spark, sample_tables).where("is_validation")
        )
    }
    valid_rows = collect_rows(
        digits.labelled_digit_vectors(spark, sample_tables).drop("features")
    )
    pixels_by_id = {
        row["digit_id"]: str(row["pixels"])
        for row in ReferenceTables(sample_tables).rows("digits")
    }
    candidates = {
        params: pdf.sort_values("digit_id")
        for params, pdf in result_pdf.groupby(["epochs", "batch_size"])
    }

    assert list(candidates) == [(5, 64), (5, 128), (20, 64), (20, 128)]
    assert len({tuple(pdf.confidence) for pdf in candidates.values()}) == 4
    n_correct = {
        key: (pdf.is_validation & (pdf.prediction == pdf.label)).sum()
        for key, pdf in candidates.items()
    }
    best_params = max(candidates, key=lambda key: (n_correct[key], -key[0], key[1]))
    for params, pdf in candidates.items():
        assert list(zip(pdf.digit_id, pdf.split, pdf.label)) == sorted(valid_rows)
        assert set(pdf.digit_id[pdf.is_validation]) == validation_ids and set(
            pdf.is_winner
        ) == {params == best_params}
        assert pdf.confidence.between(0.1, 1).all()
        assert (
            pdf.groupby(pdf.digit_id.map(pixels_by_id)).confidence.nunique().max() == 1
        )
