"""Tests for ProbMinHash, LSH banding and connected components, using all-pairs comparison as the reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from pixelframe.batches import create_local_dataframe
from pixelframe.llm import banding, shingles
from pixelframe.llm.banding import Bands
from pixelframe.llm.components import connected_components
from pixelframe.llm.near_duplicates import (
    drop_duplicates,
    find_duplicate_clusters,
    compute_signatures,
)
from pixelframe.llm.shingles import Similarity
from tests.llm import support
from tests.llm.support import make_corpus, replace_words, random_text, shingle_counts
from tests.support.compare import collect_rows


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), max_size=12))
def test_probability_jaccard_matches_reference(weights):
    x, y = np.array([(1, 1), *weights]).T
    common = (x > 0) & (y > 0)
    pair_ids = np.ones(common.sum(), int)
    actual = shingles.probability_jaccard(
        pair_ids, x[common], y[common], np.array([1, x.sum()]), np.array([1, y.sum()])
    )
    expected = support.probability_jaccard(
        Counter(dict(enumerate(x))), Counter(dict(enumerate(y)))
    )
    assert actual.tolist() == [0, pytest.approx(expected)]


def test_signatures_estimate_weighted_rather_than_set_similarity():
    texts = [f"{random_text(1, 40)} {'la ' * repeats}" for repeats in (5, 90)]
    first, second = compute_signatures(Similarity().shingles(pa.array(texts)), 4096)
    assert shingle_counts(texts[0]).keys() == shingle_counts(texts[1]).keys()
    assert np.mean(first == second) == pytest.approx(
        support.probability_jaccard(*map(shingle_counts, texts)), abs=0.03
    )


def test_early_stopping_does_not_change_signatures():
    batch = Similarity().shingles(
        pa.array(["", f"{random_text(2, 300)} {'la ' * 20}", "one"])
    )
    doc_slice = slice(*batch.offsets[1:3])
    draws = shingles.mix64(
        batch.hashes[doc_slice] ^ shingles.random_numbers(0, 500)[:, None]
    )
    arrival_times = (
        np.cumsum(-np.log(((draws >> 24) + 0.5) / 2**40), axis=0)
        / batch.weights[doc_slice]
    )
    slots = (draws & 0xFFFFFF) * 32 >> 24
    expected = [
        batch.hashes[doc_slice][
            np.where(slots == slot, arrival_times, np.inf).min(axis=0).argmin()
        ]
        for slot in range(32)
    ]
    assert compute_signatures(batch, 32)[1].tolist() == expected


def test_similarity_threshold_is_inclusive():
    words = support.random_words(3, 14)
    texts = pa.array([" ".join(words[:12]), " ".join(words[:11]), "", "!"])
    assert Similarity().holds(
        pa.array([" ".join(words).upper()] * 4), texts
    ).to_pylist() == [True, False, False, False]


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.999)]
)
def test_tuned_bands_meet_target_recall(threshold, recall):
    bands = Bands.tuned(threshold, recall, 128)
    assert (
        bands.n_hashes <= 128
        and 1 - (1 - threshold**bands.rows) ** bands.count >= recall
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (700, 700),
    ]
    edges += [tuple(rng.choices(range(1000, 1200), k=2)) for _ in range(150)]
    expected = support.smallest_linked({node for edge in edges for node in edge}, edges)
    actual = collect_rows(
        connected_components(
            create_local_dataframe(spark, edges * 2, "item long, other long")
        )
    )
    assert sorted(actual) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )


def test_clusters_match_brute_force_even_when_not_linked_by_pivot(spark, monkeypatch):
    rng = random.Random(1)
    base_text = random_text("base", 150)
    template = random_text("template", 100)
    variants = [
        replace_words(base_text, *rng.sample(range(0, 150, 10), rng.randint(1, 6)))
        for _ in range(90)
    ]
    chain = [
        replace_words(random_text("chain", 150), *range(0, 20 * length, 10))
        for length in range(7)
    ]
    pages = [f"{template} {random_text(seed, 8 + seed % 12)}" for seed in range(40)]
    texts = dict(
        enumerate(
            [
                *variants,
                *chain,
                *pages,
                *[base_text] * 60,
                *(random_text(seed, 30) for seed in range(100, 120)),
            ]
        )
    )
    expected = support.brute_force_clusters(
        {doc_id: shingle_counts(text) for doc_id, text in texts.items()}
    )
    cluster_sizes = Counter(expected.values())
    monkeypatch.setattr(banding, "TILE_BYTES", 16 << 10)

    actual = collect_rows(find_duplicate_clusters(make_corpus(spark, texts.items())))

    assert sorted(actual) == [
        (doc_id, label, cluster_sizes[label], doc_id != label)
        for doc_id, label in expected.items()
    ]


def test_edge_case_clusters_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise RuntimeError("lost")

    flaky_df = make_corpus(spark, support.make_edge_case_rows()).mapInArrow(
        fail_first_attempt, support.CORPUS_SCHEMA
    )
    docs = support.with_conflicting_columns(flaky_df)
    singleton_rows = [
        (doc_id, doc_id, 1, False) for doc_id in [*range(1002, 1008), 2000, None]
    ]
    empty_text_rows = [
        (1000, 1000, 3, False),
        (1001, 1000, 3, True),
        (None, 1000, 3, True),
    ]
    duplicate_rows = [
        (2000, 2000, 3, False),
        (2000, 2000, 3, True),
        (None, 2000, 3, True),
    ]
    assert Counter(collect_rows(find_duplicate_clusters(docs))) == Counter(
        singleton_rows + empty_text_rows + duplicate_rows
    )


def test_drop_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    base_text = random_text(1, 200)
    other_text = random_text(2, 50)
    rows = [
        (5, base_text),
        (3, replace_words(base_text, 7)),
        (3, replace_words(base_text, 7)),
        (None, base_text),
        (3, other_text),
        (None, "b"),
        (9, None),
    ]
    docs = support.with_conflicting_columns(make_corpus(spark, [*rows, (10, "")]))
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_rows(deduplicated_df)) == Counter(
        (*rows[index], *support.CONFLICTING_COLUMN_NAMES) for index in (1, 4, 5, 6)
    )
