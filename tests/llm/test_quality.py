"""Tests for Bradley-Terry ranking and quantile thresholds. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import queries
from pixelframe.llm.quality import (
    Quantiles,
    extract_features,
    fit_ranker,
    build_preference_pairs,
    score_quality,
)
from pixelframe.llm.supervision import fit_logistic
from tests.llm import support
from tests.llm.support import make_corpus, random_text
from tests.support.compare import collect_rows

CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(15)),
]
TEXTS = [
    (
        CORRUPTIONS[n % 3](random_text(n, 30 + n % 50))
        if n % 5 == 0
        else random_text(n, 30 + n % 50) + "."
    )
    for n in range(300)
]
EXAMPLES = [(text, int(n % 5 != 0)) for n, text in enumerate(TEXTS)]


def test_logistic_regression_recovers_weights_from_preferences():
    rng = np.random.default_rng(0)
    feature_diffs = rng.normal(size=(20_000, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    first_preferred = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    np.testing.assert_allclose(
        fit_logistic(feature_diffs, first_preferred, ridge=0.01), true_weights, atol=0.1
    )


def test_preference_pairs_cover_all_examples_and_scale_linearly(spark):
    examples_df = create_local_dataframe(spark, EXAMPLES, "text string, label int")
    pairs = collect_rows(build_preference_pairs(examples_df, pairings=3))
    paired_examples = {
        (tuple(features), label)
        for pair in pairs
        for features, label in zip(pair, (1, 0))
    }
    assert paired_examples == {
        (tuple(features), label)
        for features, label in collect_rows(
            examples_df.select(extract_features("text"), "label")
        )
    }
    assert len(pairs) == 3 * 240


def test_ranker_learns_graded_preferences_without_labels(spark):
    def make_uppercase_text(seed, n_upper):
        return " ".join(
            word.upper() if n < n_upper else word
            for n, word in enumerate(support.random_words(seed, 40))
        )

    rows = [
        (
            make_uppercase_text(seed, seed % 30),
            make_uppercase_text(-seed, seed % 30 + 10),
        )
        for seed in range(1, 200)
    ]
    pairs_df = (
        create_local_dataframe(spark, rows, "a string, b string")
        .select(extract_features("a"), extract_features("b"))
        .toDF("better", "worse")
    )
    graded_df = make_corpus(
        spark,
        [
            (n_upper, make_uppercase_text("new", n_upper))
            for n_upper in range(0, 41, 10)
        ],
    )
    strengths = collect_rows(graded_df.select(fit_ranker(pairs_df).strength("text")))
    assert strengths == sorted(set(strengths), reverse=True)


def test_rejects_configured_fraction_of_corpus(spark):
    examples_df = create_local_dataframe(spark, EXAMPLES[:60], "text string, label int")
    scored_df = score_quality(
        make_corpus(spark, enumerate(TEXTS)),
        examples_df,
        reject_share=0.5,
        pass_mark=0.3,
    )
    assert scored_df.filter("score < 0.3").count() == pytest.approx(150, abs=3)


def test_quantile_thresholds_do_not_split_ties(spark):
    quantiles = Quantiles.of(
        create_local_dataframe(
            spark, [(0.0,), (1.0,), (1.0,), (1.0,), (2.0,)], "strength double"
        )
    )
    assert quantiles.threshold(np.array([0, 0.3, 0.7, 1])).round(1).tolist() == [
        -1,
        0.5,
        1.5,
        3,
    ]


def test_quality_scores_ignore_held_out_labels(spark, tmp_path):
    held_out_ids = {n for n in range(2001) if zlib.crc32(str(n).encode()) % 5 == 0}
    labels = [
        (n, int(label != (n in held_out_ids))) for n, (_, label) in enumerate(EXAMPLES)
    ] + [(None, 1), (1001, None)]
    docs = [*enumerate(TEXTS), *support.make_edge_case_rows()]
    result_df = queries.quality_scores(
        spark, support.write_corpus_tables(tmp_path, documents=docs, labels=labels)
    )
    assert result_df.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = collect_rows(result_df)
    assert (
        len(rows) == len(docs)
        and len({row[2] for row in rows if row[0] in (1000, 1001)}) == 1
    )
    for doc_id, is_held_out, score, predicted, _ in rows:
        assert (
            0 <= score <= 1
            and predicted == (score >= 0.3)
            and is_held_out is (doc_id in held_out_ids)
        )
        assert doc_id not in range(300) or predicted == EXAMPLES[doc_id][1]


def test_all_documents_pass_without_labels(spark, tmp_path):
    result_df = queries.quality_scores(
        spark,
        support.write_corpus_tables(tmp_path, documents=list(enumerate(TEXTS[:6]))),
    )
    assert collect_rows(result_df.select("predicted")) == [(1,)] * 6
