"""Classification metrics over rows with ``label`` and ``prediction``, grouped by the ``by`` columns.

Examples are counted once with map-side aggregation; later steps operate on the confusion matrix counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_scored() -> Column:
    """Check that ``label`` and ``prediction`` are both non-negative class indices."""
    return (F.col("label") >= 0) & (F.col("prediction") >= 0)


def is_correct() -> Column:
    return F.col("label") == F.col("prediction")


def confusion(predictions_df: DataFrame, *by: str) -> DataFrame:
    """Compute the confusion matrix as counts (``n_examples``) and fractions of each label's total (``label_share``)."""
    counts_df = _confusion_counts(predictions_df, by)
    label_total = F.sum("n_examples").over(Window.partitionBy(*by, "label"))
    return counts_df.withColumn("label_share", F.col("n_examples") / label_total)


def per_class_metrics(predictions_df: DataFrame, *by: str) -> DataFrame:
    """Compute counts, precision and recall for each class seen as a label or prediction. 0/0 is treated as 0."""
    n = F.col("n_examples")
    zero = F.lit(0).cast("long")

    def make_counts(
        class_col: str, labelled: Column, predicted: Column, correct: Column
    ) -> Column:
        fields = {
            "class_no": F.col(class_col),
            "n_labelled": labelled,
            "n_predicted": predicted,
            "n_correct": correct,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    class_counts = F.array(
        make_counts("label", n, zero, F.when(is_correct(), n).otherwise(zero)),
        make_counts("prediction", zero, n, zero),
    )
    counts_df = (
        _confusion_counts(predictions_df, by)
        .select(*by, F.inline(class_counts))
        .groupBy(*by, "class_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_labelled", "n_predicted", "n_correct")
            )
        )
    )
    return counts_df.withColumns(
        {
            "class_precision": F.coalesce(
                F.try_divide("n_correct", "n_predicted"), F.lit(0.0)
            ),
            "class_recall": F.coalesce(
                F.try_divide("n_correct", "n_labelled"), F.lit(0.0)
            ),
        }
    )


def overall_metrics(class_metrics_df: DataFrame, *by: str) -> DataFrame:
    """Aggregate :func:`per_class_metrics` into accuracy (equal to micro precision/recall) and macro precision/recall."""
    return class_metrics_df.groupBy(*by).agg(
        F.coalesce(F.sum("n_labelled"), F.lit(0)).alias("n_examples"),
        F.try_divide(F.sum("n_correct"), F.sum("n_labelled")).alias("accuracy"),
        F.avg("class_precision").alias("macro_precision"),
        F.avg("class_recall").alias("macro_recall"),
    )


def accuracy_and_mean_loss(predictions_df: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy and the mean of the non-null ``loss`` values."""
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias("n_examples"),
        F.avg(is_correct().cast("int")).alias("accuracy"),
        F.count("loss").alias("n_with_loss"),
        F.avg("loss").alias("loss"),
    )


def _confusion_counts(predictions_df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return predictions_df.groupBy(*by, "label", "prediction").agg(
        F.count("*").alias("n_examples")
    )
