"""Metrics computed from per-example training logs, where redelivered records appear as exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.functions.vectors import cross_entropy
from pixelframe.operators import metrics
from pixelframe.operators.ranking import first_n_distinct, with_descending_rank
from pixelframe.sources.tables import read_table

_TEST_SCORES_SQL = "SELECT DISTINCT score_id, run_id, label, prediction FROM run_scores WHERE phase = 'test'"
_VALID_TEST_SCORES_SQL = f"{_TEST_SCORES_SQL} AND label >= 0 AND prediction >= 0"


def preview_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels and predictions of the first 100 distinct test records, ordered by ``score_id``."""
    preview_df = first_n_distinct(_read_test_scores(spark, sf_dir), 100, "score_id")
    return preview_df.select("score_id", "row_no", "run_id", "label", "prediction")


SCORE_PREVIEW_SQL = f"""
SELECT score_id, row_number() OVER (ORDER BY score_id)::INT AS row_no, run_id, label, prediction
FROM ({_TEST_SCORES_SQL}) QUALIFY row_no <= 100"""


def precision_recall_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test precision and recall per run and class."""
    return metrics.per_class_metrics(_read_valid_test_scores(spark, sf_dir), "run_id")


CLASS_METRICS_SQL = f"""
SELECT run_id, class_no,
       count(*) FILTER (label = class_no) AS n_labelled,
       count(*) FILTER (prediction = class_no) AS n_predicted,
       count(*) FILTER (label = prediction) AS n_correct,
       n_correct / greatest(n_predicted, 1) AS class_precision,
       n_correct / greatest(n_labelled, 1) AS class_recall
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_no FROM ({_VALID_TEST_SCORES_SQL}))
GROUP BY run_id, class_no"""


def run_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank runs by test accuracy and include their macro-averaged precision and recall."""
    run_metrics_df = metrics.overall_metrics(
        precision_recall_by_class(spark, sf_dir), "run_id"
    )
    return with_descending_rank(run_metrics_df, "rank_no", "accuracy")


RUN_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY accuracy DESC)::INT AS rank_no
FROM (SELECT run_id, sum(n_labelled)::BIGINT AS n_examples, sum(n_correct) / sum(n_labelled) AS accuracy,
             avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall
      FROM ({CLASS_METRICS_SQL}) GROUP BY run_id)"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's confusion matrix on the test set."""
    return metrics.confusion(_read_valid_test_scores(spark, sf_dir), "run_id")


CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label, prediction, count(*) AS n_examples,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS label_share
FROM ({_VALID_TEST_SCORES_SQL}) GROUP BY run_id, label, prediction"""


def accuracy_and_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute learning curves: accuracy and cross-entropy per run, phase and epoch."""
    group_cols = ("run_id", "phase", "epoch")
    scores_df = read_table(spark, sf_dir, "run_scores").filter(metrics.is_scored())
    loss = cross_entropy("probability", "label").alias("loss")
    deduplicated_df = scores_df.select(
        "score_id", *group_cols, "label", "prediction", loss
    ).distinct()
    return metrics.accuracy_and_mean_loss(deduplicated_df, *group_cols)


LEARNING_CURVES_SQL = """
SELECT run_id, phase, epoch, count(*) AS n_examples, avg((label = prediction)::INT) AS accuracy,
       count(*) FILTER (isfinite(p)) AS n_with_loss,
       avg(CASE WHEN isfinite(p) THEN -ln(greatest(p, 1e-7)) END) AS loss
FROM (SELECT DISTINCT score_id, run_id, phase, epoch, label, prediction, probability[label::BIGINT + 1]::DOUBLE AS p
      FROM run_scores WHERE label >= 0 AND prediction >= 0)
GROUP BY ALL"""


def _read_test_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    test_scores_df = read_table(spark, sf_dir, "run_scores").filter(
        F.col("phase") == "test"
    )
    return test_scores_df.select("score_id", "run_id", "label", "prediction")


def _read_valid_test_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_test_scores(spark, sf_dir).filter(metrics.is_scored()).distinct()
