"""Score document quality with a Bradley-Terry ranking model.

Each text's strength is a linear function of a few surface features, and text A is preferred to text B with probability
``sigmoid(strength_a - strength_b)``. Strengths only define a relative order, so the rejection threshold is set at a
quantile of the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.llm import ragged
from pixelframe.llm.shingles import hash_spans, hash_strings
from pixelframe.llm.supervision import fit_logistic, sigmoid
from pixelframe.llm.tables import store
from pixelframe.llm.texts import NON_SPACE, VALUE_BITS, Words, map_texts

MAX_PAIRS = 100_000
PAIRINGS = 2
N_QUANTILES = 2000

# Character groups whose relative frequencies are used as features.
_CHARACTER_GROUPS = (
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_N_WORD_RATIOS = 6
N_FEATURES = 2 * (len(_CHARACTER_GROUPS) + _N_WORD_RATIOS) + 1

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_RIDGE_PER_PAIR = 0.001
# Bin width of the strength histogram. All features are bounded, so the number of bins is too.
_BIN_WIDTH = 1 / 256


def extract_features(text: Column | str) -> Column:
    """Return a text's feature vector: character, word and repetition ratios, their square roots, and log word count."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return ragged.to_lists(
            _compute_feature_matrix(texts).ravel(),
            np.arange(len(texts) + 1) * N_FEATURES,
        )

    return map_texts(featurize_batch, "array<double>", text)


@dataclass(frozen=True)
class Ranker:
    weights: np.ndarray

    def strength(self, text: Column | str) -> Column:
        """Score text quality on a log-odds scale. Nulls are treated as empty, and rows are scored independently."""
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array((_compute_feature_matrix(texts) * weights).sum(axis=1))

        return map_texts(score_batch, "double", text)


def build_preference_pairs(examples: DataFrame, pairings: int = PAIRINGS) -> DataFrame:
    """Build ``(better, worse)`` pairs of :func:`extract_features` vectors from a bounded ``(text, label)`` sample.

    Each pairing round shuffles both classes and pairs them up, oversampling the minority class. A round therefore uses
    every text and yields fewer pairs than texts. Returns no pairs if either class is missing.
    """
    featurized = examples.select(
        "label",
        F.xxhash64("text").alias("seed"),
        extract_features("text").alias("features"),
    )
    featurized = store(featurized, "described-examples")
    label_counts = dict(featurized.groupBy("label").count().collect())
    n_buckets = max(min(label_counts.get(0, 0), label_counts.get(1, 0)), 1)
    bucket = (
        F.row_number().over(
            Window.partitionBy("pairing", "label").orderBy(
                F.xxhash64("seed", "pairing")
            )
        )
        % n_buckets
    )
    bucketed = featurized.withColumn(
        "pairing", F.explode(F.lit(list(range(pairings))))
    ).withColumn("seat", bucket)
    positives = bucketed.filter("label = 1").select(
        "pairing", "seat", F.col("features").alias("better")
    )
    negatives = bucketed.filter("label = 0").select(
        "pairing", "seat", F.col("features").alias("worse")
    )
    return positives.join(negatives, ["pairing", "seat"]).select("better", "worse")


def fit_ranker(pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a logistic regression on the feature differences of at most ``max_pairs`` pairs, sampled by hash.

    If there are no pairs, the ranker assigns every text the same strength.
    """
    diff = F.zip_with(
        "better", "worse", lambda better, worse: (better - worse).cast("float")
    ).alias("gap")
    diffs = (
        pairs.select(diff)
        .orderBy(F.xxhash64("gap"))
        .limit(max_pairs)
        .toArrow()["gap"]
        .combine_chunks()
    )
    diffs = diffs.flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)
    if len(diffs) == 0:
        return Ranker(np.zeros(N_FEATURES))
    # Clamp the scale so that normalisation does not amplify features that barely vary within pairs.
    scales = np.maximum(np.sqrt(np.mean(diffs**2, axis=0)), 0.05)
    return Ranker(
        fit_logistic(diffs / scales, np.ones(len(diffs)), _RIDGE_PER_PAIR * len(diffs))
        / scales
    )


@dataclass(frozen=True)
class Quantiles:
    """Empirical CDF of a corpus's strengths: candidate thresholds and the fraction of rows below each."""

    thresholds: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame, strength_col: str = "strength") -> Quantiles:
        """Build from a histogram of all rows. Thresholds lie midway between non-empty bins, so ties are never split."""
        histogram = (
            scored.groupBy(F.floor(F.col(strength_col) / _BIN_WIDTH).alias("bin"))
            .count()
            .toArrow()
            .sort_by("bin")
        )
        if len(histogram) == 0:
            return cls(np.zeros(1), np.zeros(1))
        centres = (histogram["bin"].to_numpy() + 0.5) * _BIN_WIDTH
        thresholds = np.concatenate(
            [centres[:1] - 1, (centres[:-1] + centres[1:]) / 2, centres[-1:] + 1]
        )
        cumulative_counts = ragged.lengths_to_offsets(histogram["count"].to_numpy())
        return cls(thresholds, cumulative_counts / cumulative_counts[-1])

    def threshold(self, quantile: float | np.ndarray) -> float | np.ndarray:
        """Return the threshold whose cumulative fraction is closest to ``quantile``, choosing the lower on ties."""
        return self.thresholds[
            np.searchsorted((self.shares[:-1] + self.shares[1:]) / 2, quantile)
        ]

    def best_share(self, examples: DataFrame, ranker: Ranker) -> float:
        """Return the quantile that best separates a bounded ``(text, label)`` sample, or 0 if the sample is empty.

        Minimises the logistic loss of ranking positive examples above the threshold and negative examples below it.
        """
        scored = (
            examples.select(ranker.strength("text").alias("strength"), "label")
            .toArrow()
            .sort_by("strength")
        )
        strengths = scored["strength"].to_numpy()
        signs = 2 * scored["label"].to_numpy() - 1
        quantiles = np.linspace(0, 1, N_QUANTILES + 1)
        losses = [
            np.logaddexp(0, signs * (threshold - strengths)).sum()
            for threshold in self.threshold(quantiles)
        ]
        return float(quantiles[np.argmin(losses)])


def score_quality(
    docs: DataFrame,
    examples: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Train a ranker on a bounded ``(text, label)`` sample and return ``(doc_id, strength, score)`` per corpus row.

    Scores range from 0 to 1, and the lowest-ranked ``reject_share`` of the corpus scores below ``pass_mark``. This
    fraction defaults to the one that best fits the labels. Null texts are treated as empty, null ids are kept,
    identical texts get identical scores, and other columns are ignored. If there are no examples, every text passes.
    Empty input produces empty output.
    """
    ranker = fit_ranker(build_preference_pairs(examples))
    scored = store(
        docs.select("doc_id", ranker.strength("text").alias("strength")), "strengths"
    )
    quantiles = Quantiles.of(scored)
    threshold = quantiles.threshold(
        quantiles.best_share(examples, ranker) if reject_share is None else reject_share
    )
    intercept = math.log(pass_mark / (1 - pass_mark)) - float(threshold)
    return scored.withColumn("score", sigmoid(F.col("strength") + intercept))


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    data, offsets = ragged.from_binary(texts)
    byte_counts = np.bincount(
        ragged.offsets_to_parent_indices(offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    char_counts = [
        byte_counts[:, list(group.encode())].sum(axis=1) for group in _CHARACTER_GROUPS
    ]

    words = Words.of(texts, NON_SPACE)
    hashes = hash_strings(words.strings)
    lengths = words.ends - words.starts
    text_indices = ragged.offsets_to_parent_indices(words.offsets)
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    indices_by_feature = [
        text_indices[lengths <= _SHORT_WORD_BYTES],
        text_indices[lengths >= _LONG_WORD_BYTES],
        text_indices[lengths == 1],
        text_indices[1:][
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        ],
        _duplicate_parent_indices(text_indices, hashes),
        _duplicate_parent_indices(
            text_indices[trigram_starts],
            hash_spans(hashes, trigram_starts, trigram_starts + 3),
        ),
    ]
    word_counts = [
        np.bincount(indices, minlength=len(texts)) for indices in indices_by_feature
    ]
    ratios = np.vstack(
        [
            char_counts / np.maximum(np.diff(offsets), 1),
            word_counts / np.maximum(words.counts, 1),
        ]
    )
    return np.vstack([ratios, np.sqrt(ratios), np.log1p(words.counts) / 10]).T.copy()


def _duplicate_parent_indices(
    parent_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    keys = np.sort(
        parent_indices.astype(np.uint64) << VALUE_BITS | hashes >> (64 - VALUE_BITS)
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> VALUE_BITS).view(np.int64)
