"""Tests for rank-order language profiles against pure-Python n-gram counts, using synthetic languages."""

import re
import zlib
from collections import Counter

import pytest

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import language_id, queries
from pixelframe.llm.language_id import fit_profiles, filter_known_languages
from tests.llm import support
from tests.llm.support import make_corpus, random_text
from tests.support.compare import collect_rows

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("sch", "ün", "ter", "ne"),
    "cc": ("да", "ну", "ми", "жо"),
}
DOCS = [
    (n, random_text(n, 25, syllables=SYLLABLES[lang]).title(), lang)
    for n, lang in enumerate([*SYLLABLES] * 30)
]
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def top_ngrams(texts, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_scores_use_out_of_place_distance(spark):
    profiles = {
        lang: top_ngrams([text for _, text, doc_lang in DOCS if doc_lang == lang], 40)
        for lang in SYLLABLES
    }
    texts = [text for _, text, _ in DOCS[:9]] + ["Ne, ne; 4 ka-ter!", "q"]
    prediction_col = fit_profiles(
        create_local_dataframe(spark, DOCS, LABELLED_SCHEMA), size=40
    ).identify("text", document_grams=15)
    for text, (actual,) in zip(
        texts,
        collect_rows(make_corpus(spark, enumerate(texts)).select(prediction_col)),
        strict=True,
    ):
        ngrams = top_ngrams([text], 15)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 40
                    for rank, ngram in enumerate(ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        assert actual == {
            "lang": lang,
            "score": pytest.approx(1 - distance / (40 * len(ngrams))),
        }


def test_held_out_documents_are_classified_but_excluded_from_training(spark, tmp_path):
    held_out = {
        doc_id for doc_id, _, _ in DOCS if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    mislabelled = [
        (doc_id, text, "zz" if doc_id in held_out else lang)
        for doc_id, text, lang in DOCS
    ]
    result = queries.document_languages(
        spark, support.write_corpus_tables(tmp_path, documents=mislabelled)
    )
    assert result.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert sorted(row[:3] for row in collect_rows(result)) == [
        (n, n in held_out, lang) for n, _, lang in DOCS
    ]


def test_edge_case_rows_are_classified_or_undetermined(spark, tmp_path):
    edge_case_rows = [
        (*row, lang)
        for row, lang in zip(support.make_edge_case_rows(), ["aa", None] * 7)
    ]
    actual = collect_rows(
        queries.document_languages(
            spark,
            support.write_corpus_tables(tmp_path, documents=DOCS + edge_case_rows),
        )
    )
    assert len(actual) == len(DOCS + edge_case_rows) and all(
        0 <= score <= 1 for *_, score in actual
    )
    undetermined = {
        (doc_id, lang, score)
        for doc_id, _, lang, score in actual
        if lang not in SYLLABLES
    }
    assert undetermined == {(doc_id, "und", 0) for doc_id in (*range(1000, 1004), None)}


def test_filter_rejects_texts_matching_no_profile(spark):
    docs = support.with_conflicting_columns(
        make_corpus(spark, [(1, DOCS[0][1]), (2, "中文 文字"), (3, "12 34"), (4, None)])
    )
    assert (
        collect_rows(
            filter_known_languages(
                docs, fit_profiles(create_local_dataframe(spark, DOCS, LABELLED_SCHEMA))
            )
        )
        == collect_rows(docs)[:1]
    )


def test_filter_keeps_texts_with_identifiers_or_mixed_known_languages(spark):
    # The address and key are synthetic.
    identifiers = "qxjw.79@gfp5.example.org https://zwqx.example/dvp QXJWP4ZFGDVBY"
    unknown_lang_text = "中文 文字 汉语 书写"
    mixed_text = "\n".join(text for _, text, _ in DOCS[:3])
    accepted = [f"{DOCS[0][1][:30]} {identifiers}", mixed_text, f"{mixed_text}\n" * 700]
    rejected = [
        identifiers,
        f"{unknown_lang_text}\n" * 1500 + DOCS[0][1][:12],
        "\n\n",
        "",
    ]
    docs = make_corpus(spark, enumerate(accepted + rejected))
    profiles = fit_profiles(create_local_dataframe(spark, DOCS, LABELLED_SCHEMA))
    assert docs.filter(
        profiles.identify("text")["score"] > language_id.MIN_SCORE
    ).isEmpty()
    assert collect_rows(filter_known_languages(docs, profiles)) == list(
        enumerate(accepted)
    )


def test_language_is_undetermined_without_training_labels(spark):
    docs = create_local_dataframe(spark, [(1, "some words", None)], LABELLED_SCHEMA)
    assert collect_rows(docs.select(fit_profiles(docs).identify("text"))) == [
        ({"lang": "und", "score": 0.0},)
    ]


def test_fit_profiles_raises_when_row_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ROWS", 20)
    with pytest.raises(ValueError, match="fewer languages"):
        fit_profiles(create_local_dataframe(spark, DOCS, LABELLED_SCHEMA))
