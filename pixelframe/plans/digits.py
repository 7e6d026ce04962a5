"""Train and evaluate a handwritten digit classifier on rows ``(digit_id, split, pixels, label)``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import pack_vectors
from pixelframe.kernels.layers import Network, Sgd, init_random_network
from pixelframe.operators import metrics
from pixelframe.operators.classifiers import (
    NetworkClassifier,
    NetworkClassifierModel,
    require_examples,
    to_examples,
)
from pixelframe.operators.examples import (
    DIGIT_CLASSES,
    DIGIT_SIDE,
    is_held_out,
    is_well_formed,
    to_labelled_vectors,
    pixel_features,
)
from pixelframe.operators.ranking import first_n
from pixelframe.operators.training import Schedule, Shards, train
from pixelframe.runtime import cores, materialize, run_concurrently
from pixelframe.sources.csv_files import report_bytes
from pixelframe.sources.folders import Folder

# Layer sizes and training hyperparameters for the digit network.
LAYER_SIZES = (DIGIT_SIDE * DIGIT_SIDE, 128, 128, DIGIT_CLASSES)
OPTIMIZER = Sgd(rate=0.01, decay=1e-6, momentum=0.9, nesterov=True)
SCHEDULE = Schedule(epochs=20, batch_size=64, optimizer=OPTIMIZER, dropout=0.2)
VALIDATION_SHARE = 0.1
PREVIEW_ROWS = 100


@dataclass(frozen=True)
class Evaluation:
    """A fitted model and its predictions on the test set."""

    model: NetworkClassifierModel
    predictions: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        """Return the learning curve, a preview of the predictions, and per-class and overall precision and recall."""
        per_class = metrics.per_class_metrics(self.predictions)
        return {
            "curve": self.model.curve,
            "preview": first_n(self.predictions, PREVIEW_ROWS, "digit_id").select(
                "label", "prediction"
            ),
            "per_class": per_class,
            "overall": metrics.overall_metrics(per_class),
        }

    def save(self, output: str) -> None:
        """Compute all reports first, then write ``model/`` and one CSV per report, overwriting any previous run."""
        reports = {
            name: report_bytes(report) for name, report in self.reports().items()
        }
        self.model.replace_saved(f"{output}/model")
        for name, content in reports.items():
            Folder.at(output).write(f"{name}.csv", [content])


def build_classifier(
    schedule: Schedule = SCHEDULE, state_path: str | None = None
) -> NetworkClassifier:
    """Build an unfitted digit classifier with randomly initialized weights."""
    network = init_random_network(LAYER_SIZES, schedule.seed)
    return NetworkClassifier(
        network, "digit_id", schedule, VALIDATION_SHARE, state_path
    )


def fit(
    digits: DataFrame, schedule: Schedule = SCHEDULE, state_path: str | None = None
) -> NetworkClassifierModel:
    """Train on the valid 'train' rows, from random weights or resuming from the checkpoint at ``state_path``."""
    return build_classifier(schedule, state_path).fit(
        _get_split_vectors(digits, "train")
    )


def train_and_evaluate(
    digits: DataFrame, schedule: Schedule = SCHEDULE, state_path: str | None = None
) -> Evaluation:
    """Run :func:`fit`, then predict on the valid rows of the 'test' split."""
    model = fit(digits, schedule, state_path)
    require_examples(model.curve, _get_split_vectors(digits, "test"))
    predictions = model.transform(_get_split_vectors(digits, "test")).select(
        "digit_id", "label", "prediction", "confidence"
    )
    return Evaluation(model, materialize(predictions))


def run_grid_search(
    digits: DataFrame,
    estimator: NetworkClassifier,
    param_grid: Sequence[dict],
    output: str,
) -> DataFrame:
    """Fit ``estimator`` for each parameter map in ``param_grid`` and return all predictions on both splits.

    The best candidate has the most correct validation predictions; ties go to fewer epochs, then larger batch size.
    Under ``output``, writes each candidate's validation loss and accuracy to ``candidates.csv``, the best model to
    ``model/`` and its unfitted estimator to ``settings/``.
    """
    is_validation = (F.col("split") == "train") & is_held_out(
        "digit_id", estimator.getOrDefault("validationShare")
    )
    valid_df = to_labelled_vectors(digits.filter(F.col("split").isin("train", "test")))
    examples = materialize(valid_df.withColumn("is_validation", is_validation))
    candidates = [estimator.copy(param_map) for param_map in param_grid]
    candidates.sort(
        key=lambda candidate: (
            candidate.schedule().epochs,
            -candidate.schedule().batch_size,
        )
    )
    models = _fit_candidates(candidates, examples.filter(F.col("split") == "train"))
    require_examples(models[0].curve, examples)

    predictions, curves = [], []
    for index, (candidate, model) in enumerate(zip(candidates, models)):
        schedule = candidate.schedule()
        params = {
            "candidate": index,
            "epochs": schedule.epochs,
            "batch_size": schedule.batch_size,
        }
        param_columns = [F.lit(value).alias(name) for name, value in params.items()]
        columns = [
            "digit_id",
            "split",
            "label",
            "is_validation",
            "prediction",
            "confidence",
        ]
        predictions.append(model.transform(examples).select(*param_columns, *columns))
        last_epoch = model.curve.filter(F.col("epoch") == schedule.epochs)
        curves.append(
            last_epoch.select(*param_columns, "validation_loss", "validation_accuracy")
        )
    predictions = materialize(reduce(DataFrame.union, predictions))
    correct_df = predictions.filter(F.col("is_validation") & metrics.is_correct())
    n_correct = dict(correct_df.groupBy("candidate").count().collect())
    best_index = max(range(len(candidates)), key=lambda index: n_correct.get(index, 0))

    candidates[best_index].save(f"{output}/settings")
    models[best_index].save(f"{output}/model")
    Folder.at(output).write(
        "candidates.csv", [report_bytes(reduce(DataFrame.union, curves))]
    )
    return predictions.withColumn("is_winner", F.col("candidate") == best_index).drop(
        "candidate"
    )


def continue_training(
    digits: DataFrame, network: Network, epochs: int = 5, shard_rows: int = 256
) -> NetworkClassifierModel:
    """Continue training a saved network deterministically, with shards and batches ordered by ``digit_id``."""
    examples = to_examples(
        _get_split_vectors(digits, "train"),
        "digit_id",
        pack_vectors("features"),
        F.col("label"),
    )
    schedule = Schedule(
        epochs, SCHEDULE.batch_size, OPTIMIZER, shuffle=False, restart_optimizer=True
    )
    state = train(
        Shards.consecutive(examples, shard_rows),
        [layer.astype(np.float64) for layer in network],
        schedule,
    )
    return NetworkClassifierModel(state.network, curve=state.curve(digits.sparkSession))


def score(digits: DataFrame, model: NetworkClassifierModel) -> DataFrame:
    """Add the model's outputs to every row, regardless of label. Outputs are null for malformed pixels."""
    features = pixel_features(F.when(is_well_formed(), F.col("pixels")))
    return model.transform(digits.withColumn("features", features)).drop("features")


def _fit_candidates(
    candidates: Sequence[NetworkClassifier], examples: DataFrame
) -> list[NetworkClassifierModel]:
    """Fit candidates with enough parallelism to use all cores. The last ones are slowest, so they start first."""
    spark = examples.sparkSession
    workers = min(candidate.schedule().workers for candidate in candidates)
    parallelism = math.ceil(cores(spark) / workers)
    return run_concurrently(
        spark, lambda candidate: candidate.fit(examples), candidates[::-1], parallelism
    )[::-1]


def _get_split_vectors(digits: DataFrame, split: str) -> DataFrame:
    return to_labelled_vectors(digits.filter(F.col("split") == split))
