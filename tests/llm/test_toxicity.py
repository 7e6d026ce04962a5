"""Tests for lexicon matching and fitting. The insults and their obfuscated variants are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import queries
from pixelframe.llm.folding import fold_texts
from pixelframe.llm.supervision import sample_labelled_documents
from pixelframe.llm.toxicity import LENGTH_PADDING, Lexicon, fit_lexicon
from tests.llm import support
from tests.llm.support import make_corpus, random_text
from tests.support.compare import collect_rows

INSULTS = ["dolt", "slob", "oaf"]
LEXICON = Lexicon(
    {"dolt": 1.0, "slob": 0.5, "big oaf": 2.0, "oaf": 0.25}, ["slob ice", "no dolt"]
)


def make_toxic_text(seed):
    words = support.random_words(seed, 40)
    rng = random.Random(seed)
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def measure(text):
    return LEXICON.measure(*fold_texts(pa.array([text])))


@pytest.mark.parametrize(
    "disguise",
    [
        "SLOB",
        "s1ob",
        "5l0b",
        "$lob!!",
        "ѕlοb",
        "ｓｌｏｂ",
        "slöb",
        "sl\u200bo\u0301b",
        "slob$$$",
    ],
)
def test_matches_obfuscated_terms(disguise):
    assert measure(f"you, {disguise}.") == (2, 1, 0.5 / (2 + LENGTH_PADDING))


@pytest.mark.parametrize(
    "text", ["slobber loaf", "5108", "Slob-ice floats", "he is n0 dolt", ""]
)
def test_substrings_numbers_and_exceptions_do_not_match(text):
    assert measure(text)[1:] == (0, 0)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["dolt", "slob", "big", "oaf", "ice", "no", "other"]),
        max_size=20,
    )
)
def test_matching_agrees_with_brute_force_search(words):
    def find_spans(phrase):
        tokens = phrase.split()
        return [
            (start, start + len(tokens))
            for start in range(len(words))
            if words[start:][: len(tokens)] == tokens
        ]

    exception_spans = [
        span for phrase in LEXICON.exceptions for span in find_spans(phrase)
    ]
    weights = [
        weight
        for term, weight in LEXICON.terms.items()
        for start, end in find_spans(term)
        if not any(low <= start and end <= high for low, high in exception_spans)
    ]
    assert measure(" ".join(words)) == (
        len(words),
        len(weights),
        sum(weights) / (len(words) + LENGTH_PADDING),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("a1$ \n@\u200b"), max_size=5))
def test_text_normalization_is_independent_of_batch_position(texts):
    assert fold_texts(pa.array(texts, pa.string())) == [
        fold_texts(pa.array([text]))[0] for text in texts
    ]


def test_terms_and_exceptions_are_learned_from_labels(spark):
    rows = [(make_toxic_text(seed), 1) for seed in range(60)] + [
        (random_text(seed, 40), 0) for seed in range(100, 400)
    ]
    rows += [
        (f"{random_text(seed, 5)} slob ice {random_text(-seed, 5)}", 0)
        for seed in range(500, 504)
    ]
    lexicon = fit_lexicon(
        create_local_dataframe(spark, rows, "text string, label int"),
        Lexicon({"given": 1.0}),
    )
    assert {term for term, weight in lexicon.terms.items() if weight > 0.8} == {
        "doit",
        "siob",
        "oaf",
        "given",
    }
    assert lexicon.exceptions == ("siob ice",)


def test_toxicity_scores_ignore_held_out_labels(spark, tmp_path):
    docs = [
        (n, make_toxic_text(n) if n % 4 == 0 else random_text(n, 40))
        for n in range(300)
    ]
    held_out_ids = {n for n in range(2001) if zlib.crc32(str(n).encode()) % 3 == 1}
    labels = [(n, 1, int((n % 4 == 0) != (n in held_out_ids))) for n in range(300)] + [
        (None, 1, 1),
        (1001, 1, None),
    ]
    folder = support.write_corpus_tables(
        tmp_path, documents=docs + support.make_edge_case_rows(), labels=labels
    )
    result_df = queries.toxicity_scores(spark, folder)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = collect_rows(result_df)
    assert len(rows) == len(docs + support.make_edge_case_rows())
    for doc_id, is_held_out, score, predicted in rows:
        assert 0 <= score <= 1 and predicted == (score >= 0.7) == (
            doc_id in range(0, 300, 4)
        )
        assert is_held_out is (doc_id in held_out_ids)


def test_sample_is_bounded_and_excludes_invalid_labels_and_duplicates(spark):
    docs_df = make_corpus(
        spark,
        [
            *((n, random_text(n, 30)) for n in range(6)),
            (6, random_text(5, 30)),
            (7, None),
            (None, "x"),
        ],
    )
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (5, 0),
        (6, 0),
        (7, 0),
        (None, 1),
        (99, 1),
    ]
    labels_df = create_local_dataframe(spark, rows, "doc_id long, toxic int")
    expected = [(random_text(0, 30), 1), (random_text(5, 30), 0), ("", 0)]
    assert sorted(
        collect_rows(sample_labelled_documents(docs_df, labels_df, "toxic"))
    ) == sorted(expected)
    assert (
        sample_labelled_documents(docs_df, labels_df, "toxic", max_examples=1).count()
        <= 1
    )


def test_fit_on_single_class_returns_base_lexicon(spark):
    assert (
        fit_lexicon(
            create_local_dataframe(spark, [("dolt", 1)], "text string, label int"),
            LEXICON,
        )
        is LEXICON
    )
