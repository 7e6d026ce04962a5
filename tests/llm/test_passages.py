"""Tests for paragraph and passage deduplication."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pixelframe.llm.passages import JACCARD, deduplicate_passages, compute_signatures
from tests.llm import support
from tests.llm.support import make_corpus, replace_words, random_text

PARAGRAPH = random_text("paragraph", 60)
PASSAGE = random_text("passage", 50)
FOOTER = random_text("footer", 34)
TEXTS = {
    1: f"{random_text(1, 9)}\n{PARAGRAPH}\n{FOOTER}",
    2: f"é {random_text(2, 9)}\n{replace_words(PARAGRAPH, 30)}\n{random_text(20, 9)}",
    3: replace_words(PARAGRAPH, 30, 24),
    4: f"{replace_words(PARAGRAPH, 10, 40, 50)}\nfour\n{FOOTER}",
    5: f"{random_text(5, 55)}\nbetween\n{random_text(5, 55)}\n",
    6: f"{random_text(6, 80)} {PASSAGE} {random_text(60, 80)}",
    7: PASSAGE.replace(" ", "\n").upper(),
    **{
        doc_id: f"{random_text(doc_id, 70)} <{doc_id}> {PASSAGE} <{doc_id}>"
        for doc_id in range(100, 130)
    },
}


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = support.with_conflicting_columns(
        make_corpus(spark, [*TEXTS.items(), *support.make_edge_case_rows()])
    )
    result = deduplicate_passages(docs.selectExpr("*", "'stale' AS removed"))
    assert result.columns == [
        *docs.columns,
        "removed",
        "n_removed_paragraphs",
        "n_removed_words",
    ]
    return result.toArrow().to_pylist()


def get_doc_row(rows, doc_id):
    (row,) = (row for row in rows if row["doc_id"] == doc_id)
    return row


def test_signatures_estimate_jaccard_similarity():
    first, _, second = compute_signatures(
        JACCARD.shingles(pa.array([PARAGRAPH, "", replace_words(PARAGRAPH, 20, 40)])),
        4096,
    )
    assert np.mean(first == second) == pytest.approx(46 / 66, abs=0.03)


def test_removes_later_duplicate_paragraphs_including_transitive_matches(cleaned):
    assert (
        get_doc_row(cleaned, 2)["text"]
        == f"é {random_text(2, 9)}\n{random_text(20, 9)}"
    )
    assert [
        get_doc_row(cleaned, 3)[name]
        for name in ("text", "n_removed_paragraphs", "n_removed_words")
    ] == ["", 1, 60]
    assert get_doc_row(cleaned, 5)["text"] == f"{random_text(5, 55)}\nbetween\n"


@pytest.mark.parametrize("doc_id", [1, 4, 6])
def test_keeps_first_occurrences_low_similarity_matches_and_short_duplicates(
    cleaned, doc_id
):
    assert (
        get_doc_row(cleaned, doc_id)["text"],
        get_doc_row(cleaned, doc_id)["removed"],
    ) == (TEXTS[doc_id], [])


def test_detects_duplicate_passages_within_paragraphs_and_across_lines(cleaned):
    for doc_id in [7, *range(100, 130)]:
        row = get_doc_row(cleaned, doc_id)
        start = max(TEXTS[doc_id].find(PASSAGE), 0)
        assert row["removed"] == [{"start": start, "end": start + len(PASSAGE)}]
        assert (row["n_removed_paragraphs"], row["n_removed_words"]) == (0, 50)


def make_spliced_text(seed):
    """Return random words interleaved with overlapping excerpts from three sources, two of which are periodic."""
    rng, words = random.Random(seed), []
    sources = [
        support.random_words("source", 300),
        ["so"] * 300,
        ["tick", "tack", "tock"] * 100,
    ]
    for segment in range(rng.randrange(4)):
        (source,), start = rng.choices(sources, [6, 1, 1]), rng.randrange(250)
        words += source[start : start + rng.randint(30, 90)]
        words += support.random_words(f"{seed}/{segment}", rng.randrange(20))
    return words


def test_removes_only_words_in_duplicate_ngrams(spark):
    texts = {doc_id: make_spliced_text(doc_id % 110) for doc_id in range(120)}
    seen = set()
    expected = {}
    for doc_id, words in texts.items():
        ngrams = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(50)
        }
        expected[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(ngrams)
    result = deduplicate_passages(
        make_corpus(
            spark, [(doc_id, "\n".join(words)) for doc_id, words in texts.items()]
        )
    )
    assert (
        {row.doc_id: row.text.split() for row in result.collect()} == expected != texts
    )


def test_reported_spans_match_removed_text(cleaned):
    for doc_id, text in TEXTS.items():
        row = get_doc_row(cleaned, doc_id)
        remaining = bytearray(text.encode())
        for span in reversed(row["removed"]):
            del remaining[span["start"] : span["end"]]
        assert remaining.decode() == row["text"]
        assert (
            len(support.tokenize_words(text)) - len(support.tokenize_words(row["text"]))
            == row["n_removed_words"]
        )


def test_edge_case_rows_are_unchanged_except_duplicate_with_null_id(cleaned):
    edge_case_rows = [row for row in cleaned if row["doc_id"] not in TEXTS]
    expected = [
        (None, "") if row == (None, random_text("twice", 60)) else row
        for row in support.make_edge_case_rows()
    ]
    assert Counter((row["doc_id"], row["text"]) for row in edge_case_rows) == Counter(
        expected
    )
    assert all(
        row[name] == name
        for row in cleaned
        for name in support.CONFLICTING_COLUMN_NAMES
    )
