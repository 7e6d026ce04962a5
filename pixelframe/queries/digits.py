"""Preprocessing, scoring and training queries for handwritten digits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.vectors import cross_entropy, one_hot
from pixelframe.operators import metrics
from pixelframe.operators.classifiers import NetworkClassifier, NetworkClassifierModel
from pixelframe.operators.examples import (
    DIGIT_CLASSES,
    is_held_out,
    to_labelled_vectors,
)
from pixelframe.operators.ranking import first_n, top_n_per_group
from pixelframe.plans import digits as digit_jobs
from pixelframe.queries.inputs import load_digit_network, digits
from pixelframe.queries.sql_parts import IS_USABLE_DIGIT
from pixelframe.runtime import scratch_folder
from pixelframe.sources.tables import read_table

# Row limit per split for a quick trial run.
TRIAL_ROWS = {"train": 5000, "test": 1000}


def labelled_digit_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each usable digit to a flat feature vector scaled to [0, 1], with its label."""
    return to_labelled_vectors(digits(spark, sf_dir))


DIGIT_VECTORS_SQL = f"""
SELECT digit_id, split, label, list_transform(flatten(pixels), lambda v: (v::DOUBLE / 255)::FLOAT) AS features
FROM digits WHERE {IS_USABLE_DIGIT}"""


def one_hot_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each digit's label as a vector of length 10."""
    encoded_label = one_hot(F.col("label"), DIGIT_CLASSES)
    return read_table(spark, sf_dir, "digits").select(
        "digit_id", "label", encoded_label.alias("one_hot")
    )


ONE_HOT_SQL = """
SELECT digit_id, label,
       CASE WHEN label BETWEEN 0 AND 9 THEN list_transform(range(10), lambda n: (n = label)::FLOAT) END AS one_hot
FROM digits"""


def first_n_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 5,000 training and 1,000 test examples by ID, for a quick trial run."""
    digits_df = read_table(spark, sf_dir, "digits").drop("pixels")
    train_df, test_df = (
        first_n(digits_df.filter(F.col("split") == split), n, "digit_id")
        for split, n in TRIAL_ROWS.items()
    )
    return train_df.union(test_df).select("digit_id", "split", "row_no", "label")


FIRST_EXAMPLES_SQL = """
SELECT digit_id, split, row_number() OVER (PARTITION BY split ORDER BY digit_id)::INT AS row_no, label
FROM digits QUALIFY row_no <= CASE split WHEN 'train' THEN 5000 WHEN 'test' THEN 1000 END"""


def validation_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of the usable training examples as the validation set."""
    train_df = to_labelled_vectors(
        read_table(spark, sf_dir, "digits").filter(F.col("split") == "train")
    )
    is_validation = is_held_out("digit_id", digit_jobs.VALIDATION_SHARE)
    return train_df.select("digit_id", "label", is_validation.alias("is_validation"))


HOLDOUT_SQL = f"""
SELECT digit_id, label, ('0x' || md5(digit_id::VARCHAR)[:8])::BIGINT < 0.1 * 2 ** 32 AS is_validation
FROM digits WHERE split = 'train' AND {IS_USABLE_DIGIT}"""


def digits_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every digit with the saved classifier. The prediction is null if the pixels are malformed."""
    return _score_digits(spark, sf_dir).select(
        "digit_id", "label", "prediction", "confidence"
    )


def saved_model_precision_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved classifier's precision and recall on the usable digits, per split and class."""
    model = NetworkClassifierModel(load_digit_network(sf_dir))
    return metrics.per_class_metrics(
        model.transform(to_labelled_vectors(digits(spark, sf_dir))), "split"
    )


def worst_digit_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved classifier's 10 highest-loss misclassifications per class."""
    scored_df = _score_digits(spark, sf_dir).filter(
        F.col("label").between(0, DIGIT_CLASSES - 1)
    )
    # Correct predictions get a null loss and sort last. Filtering them out first would make Spark run the model twice.
    loss = F.when(
        F.col("prediction") != F.col("label"), cross_entropy("probability", "label")
    )
    losses_df = scored_df.select("label", "digit_id", "prediction", loss.alias("loss"))
    top_errors_df = top_n_per_group(
        losses_df, 10, ["label"], F.desc_nulls_last("loss"), "digit_id"
    ).dropna(subset="loss")
    return top_errors_df.select("label", "rank_no", "digit_id", "prediction", "loss")


def digits_train_evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier from scratch, save it with its reports, and return its predictions for the test split."""
    evaluation = digit_jobs.train_and_evaluate(digits(spark, sf_dir))
    evaluation.save(scratch_folder(spark, "digit-classifier"))
    return evaluation.predictions


def digits_training_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train for 10 epochs, resume from the checkpoint to finish training, and return the learning curve."""
    digits_df = digits(spark, sf_dir)
    output_dir = scratch_folder(spark, "digit-classifier")
    digit_jobs.fit(
        digits_df, replace(digit_jobs.SCHEDULE, epochs=10), f"{output_dir}/state.npz"
    )
    model = digit_jobs.fit(digits_df, digit_jobs.SCHEDULE, f"{output_dir}/state.npz")
    model.save(f"{output_dir}/model")
    return model.curve.filter(F.col("epoch") > 0).drop("weight_shift")


def digits_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search two epoch counts and two batch sizes on a saved estimator; return each candidate's predictions."""
    output_dir = scratch_folder(spark, "digit-search")
    digit_jobs.build_classifier().save(f"{output_dir}/setup")
    estimator = NetworkClassifier.load(f"{output_dir}/setup")
    param_grid = (
        ParamGridBuilder()
        .addGrid(estimator.epochs, [5, 20])
        .addGrid(estimator.batchSize, [64, 128])
        .build()
    )
    return digit_jobs.run_grid_search(
        digits(spark, sf_dir), estimator, param_grid, output_dir
    )


def digits_weight_averaging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune the saved classifier with five exact rounds of local gradient descent and weight averaging."""
    model = digit_jobs.continue_training(
        digits(spark, sf_dir), load_digit_network(sf_dir)
    )
    model.save(scratch_folder(spark, "digit-classifier"))
    return model.curve.filter(F.col("n_examples") > 0).select(
        F.col("epoch").alias("round_no"),
        "n_examples",
        F.col("train_loss").alias("loss"),
        "weight_shift",
    )


def _score_digits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return digit_jobs.score(
        digits(spark, sf_dir), NetworkClassifierModel(load_digit_network(sf_dir))
    )
