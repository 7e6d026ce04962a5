"""Tests for Wu-Manber search of benchmark n-grams, using brute-force matching as the reference."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import queries
from pixelframe.llm.decontamination import (
    BenchmarkIndex,
    WuManber,
    drop_contaminated,
    mark_overlap,
)
from pixelframe.llm.shingles import random_numbers
from tests.llm import support
from tests.llm.support import make_corpus, tokenize_words, random_text
from tests.support.compare import get_executed_plan, collect_rows

ITEM = support.random_words("item", 30)
ITEMS = [
    (9, " ".join(ITEM)),
    (10, " ".join(ITEM[15:])),
    (10, "Été, X"),
    (None, "no name"),
    (4, None),
    (5, "..."),
] * 2
DOCS = [
    (1, f"{random_text(1, 500)} {', '.join(ITEM).upper()}!"),
    (2, " ".join([*ITEM[:9], "break", *ITEM[9:18]])),
    (3, " ".join(ITEM[:5])),
    (4, " ".join(ITEM[5:10])),
    (5, "été x Été x; no name"),
    *support.make_edge_case_rows(),
]


def expected_overlap(text, items, width=10):
    item_ids_by_ngram = defaultdict(set)
    words = tokenize_words(text)
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        for start in range(max(len(item_words) - width + 1, 1) if item_words else 0):
            item_ids_by_ngram[tuple(item_words[start : start + width])].add(item_id)
    hit_positions, item_ids = set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                hit_positions.update(range(start, start + length))
                item_ids |= item_ids_by_ngram[ngram]
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


texts = st.lists(
    st.lists(st.sampled_from(["a", "B", "é", "b"]), max_size=40).map(" ".join),
    max_size=6,
)


@settings(deadline=None, database=None, max_examples=300)
@given(texts.filter(len), texts, st.integers(1, 6))
def test_shifts_never_skip_a_match(documents, items, width):
    items = [(str(item_id), item) for item_id, item in enumerate(items)]
    index = BenchmarkIndex(
        *(pa.array([item[column] for item in items], pa.string()) for column in (0, 1)),
        width,
    )
    for text, actual in zip(
        documents * 9, index.search(pa.array(documents * 9)).to_pylist(), strict=True
    ):
        n_hit = sum(span["end"] - span["start"] for span in actual["spans"])
        assert (actual["n_words"], n_hit, sorted(actual["items"])) == expected_overlap(
            text, items, width
        )


def test_search_skips_most_positions(monkeypatch):
    matcher = WuManber(sliding_window_view(random_numbers(0, 500), 10))
    lookup_counts = []
    original_slots = matcher._slots
    monkeypatch.setattr(
        matcher,
        "_slots",
        lambda blocks: lookup_counts.append(len(blocks)) or original_slots(blocks),
    )
    positions, _ = matcher.candidates(
        np.append(random_numbers(1000, 20_000), random_numbers(40, 10))
    )
    assert positions.tolist() == [20_000] and sum(lookup_counts) < 3000


def test_query_matches_brute_force(spark, tmp_path):
    expected = []
    for doc_id, text in DOCS:
        n_words, n_hit, item_ids = expected_overlap(text, ITEMS)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    result = queries.benchmark_overlap(
        spark, support.write_corpus_tables(tmp_path, documents=DOCS, benchmark=ITEMS)
    )
    assert result.columns == [
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    ]
    assert Counter(collect_rows(result)) == Counter(expected)


def test_sharding_benchmark_does_not_change_overlap(spark):
    docs = support.with_conflicting_columns(
        make_corpus(spark, DOCS[:9] * 2)
    ).selectExpr("*", "0 AS overlap")
    marked = mark_overlap(
        docs,
        create_local_dataframe(spark, ITEMS, "item_id long, text string"),
        shard_bytes=70,
    )
    assert marked.columns == docs.columns
    actual = sorted(collect_rows(marked.select("doc_id", "overlap.*")))
    assert actual == sorted(
        (doc_id, *expected_overlap(text, ITEMS)) for doc_id, text in DOCS[:9] * 2
    )


def test_drop_contaminated_keeps_clean_rows_without_shuffle(spark):
    docs = support.with_conflicting_columns(make_corpus(spark, DOCS[:9]))
    clean_df = drop_contaminated(
        docs, create_local_dataframe(spark, ITEMS, "item_id long, text string")
    )
    assert collect_rows(clean_df) == [
        row for row in collect_rows(docs) if row[0] not in (1, 5)
    ]
    assert "Exchange" not in get_executed_plan(clean_df)
