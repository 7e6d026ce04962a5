"""Tests for the log-bilinear model's gradients, normalisation, and the token counts used in scoring."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from pixelframe.llm import queries
from pixelframe.llm.bilinear import LogBilinear, LogBilinearConfig
from pixelframe.llm.language_model import fit_language_model
from tests.llm import support
from tests.llm.support import make_corpus, random_text
from tests.support.compare import assert_same_rows, collect_rows

COUNTS = np.array([9, 7, 5, 4, 3, 1, 1])


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def expected_unigram_rows(docs, training_texts):
    train_counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    for doc_id, text in docs:
        doc_counts = Counter(reference_tokenize(text))
        base_score = sum(
            n
            * math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token, n in doc_counts.items()
        )
        yield doc_id, doc_counts.total(), sum(
            n for token, n in doc_counts.items() if token in train_counts
        ), train_counts.total(), float(base_score)


@pytest.fixture
def network():
    network = LogBilinear(COUNTS, LogBilinearConfig(dimensions=3, batch_size=2))
    network.weights[:] = np.random.default_rng(0).normal(0, 0.7, len(network.weights))
    return network


def test_probabilities_sum_to_one_for_each_context(network):
    tokens = np.arange(len(COUNTS))[::-1]
    probabilities = [
        np.exp(network.log_probabilities(np.tile([[a], [b]], 7), tokens))
        for a, b in ((0, 0), (6, 2), (2, 6))
    ]
    np.testing.assert_allclose(np.sum(probabilities, axis=1), 1, atol=1e-5)
    assert not np.allclose(probabilities[1], probabilities[2])


def test_gradient_matches_finite_differences(network):
    contexts = np.array([[0, 3, 3, 6], [1, 1, 2, 0]])
    tokens = np.array([2, 2, 6, 4])
    nce_samples = network.contrast(tokens, np.random.default_rng(1))
    weights = network.weights.astype(np.float64)

    def log_likelihood(params):
        inputs, context_weights, outputs = network.unpack(params)
        predicted = context_weights @ inputs[:, contexts].reshape(-1, len(tokens))
        odds = (
            np.exp(
                (outputs[:-1, nce_samples] * predicted[:, None]).sum(axis=0)
                + outputs[-1, nce_samples]
            )
            / 3
        )
        return np.log(odds[:2] / (1 + odds[:2])).sum() - np.log1p(odds[2:]).sum()

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(weights, contexts, nce_samples), numerical_gradient, atol=1e-6
    )


def test_noise_follows_class_and_within_class_unigram_distributions(network):
    noise = network.contrast(np.full(20_000, 4), np.random.default_rng(0))[2:]
    frequencies = np.bincount(noise.ravel(), minlength=10) / noise.size * 2
    np.testing.assert_allclose(
        frequencies,
        [0, 0, 0, 4 / 8, 3 / 8, 1 / 8, 0, 21 / 30, 8 / 30, 1 / 30],
        atol=0.01,
    )


@pytest.mark.parametrize("held_words", [0, 30, 10_000])
def test_untrained_model_matches_unigram_model_regardless_of_count_storage(
    spark, held_words
):
    train_rows = [(n, f"{random_text(n, 50)} {'x' * 100}") for n in range(20)]
    docs = [*train_rows[:5], (50, random_text(50, 200)), (51, None)]
    model = fit_language_model(
        make_corpus(spark, train_rows),
        LogBilinearConfig(vocabulary_size=8, epochs=0),
        held_words,
    )
    expected = [
        (*row[:3], row[4], row[4])
        for row in expected_unigram_rows(docs, [text for _, text in train_rows])
    ]
    assert_same_rows(model.score(make_corpus(spark, docs)), expected, 1e-6)
    assert len(model.held.spellings) <= held_words + 2


def test_training_learns_word_order_from_context(spark):
    def make_cyclic_words(start):
        return [f"w{(start + step) % 30}" for step in range(50)]

    train_df = make_corpus(
        spark, [(n, " ".join(make_cyclic_words(n))) for n in range(200)]
    )
    model = fit_language_model(train_df, LogBilinearConfig(epochs=3, batch_size=64))
    shuffled = random.Random(0).sample(make_cyclic_words(7), 50)
    scored = model.score(
        make_corpus(
            spark, [(1, " ".join(make_cyclic_words(7))), (2, " ".join(shuffled))]
        )
    )
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = sorted(
        collect_rows(scored.select("doc_id", "base_score", "score"))
    )
    assert (
        base_score == pytest.approx(shuffled_base_score)
        and shuffled_score < base_score < base_score / 3 < ordered_score < 0
    )


def test_query_excludes_held_out_fold_from_training_counts(spark, tmp_path):
    docs = [
        *((n, random_text(n, 40).title().replace("o ", "o\x0b")) for n in range(60)),
        *support.make_edge_case_rows(),
    ]
    held_out = {n for n in range(2001) if zlib.crc32(str(n).encode()) % 7 == 2}
    expected = expected_unigram_rows(
        docs, [text for doc_id, text in docs if doc_id not in held_out]
    )
    result = queries.language_model_scores(
        spark, support.write_corpus_tables(tmp_path, documents=docs)
    )
    assert result.columns == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    actual = collect_rows(result)
    expected_rounded = [
        (doc_id, doc_id in held_out, *counts, round(base_score, 4))
        for doc_id, *counts, base_score in expected
    ]
    assert Counter((*row[:5], round(row[5], 4)) for row in actual) == Counter(
        expected_rounded
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_model_trained_on_empty_corpus_still_scores(spark):
    scored = fit_language_model(make_corpus(spark, [])).score(
        make_corpus(spark, [(1, "two words")])
    )
    assert_same_rows(scored, [(1, 3, 0, 0.0, 3 * math.log10(0.5))], 1e-6)
