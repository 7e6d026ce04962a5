"""Remove duplicate passages from documents using paragraph-level MinHash LSH.

Paragraphs that collide in a band are verified by exact Jaccard similarity, and the earliest paragraph in each connected
component is kept. This misses passages embedded in a longer paragraph or split across several short ones. To detect
those, every sliding window of ``min_words`` words gets a single-value MinHash over long shingles. Adjacent windows
usually share that value and are merged into one run, so only about one row per nine words is shuffled. Colliding runs
are verified by a hash of all their words. Runs are expanded and compared window by window only where those hashes
differ, at passage boundaries.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm import ragged
from pixelframe.llm.banding import Bands, cluster_texts
from pixelframe.llm.shingles import (
    Shingles,
    Similarity,
    random_numbers,
    hash_spans,
    hash_strings,
)
from pixelframe.llm.tables import join_sparse, split_by_keys, store
from pixelframe.llm.texts import Words, digest, map_chunks, map_texts, readable

MIN_WORDS = 50
TARGET_RECALL = 0.999
MAX_HASHES = 64
JACCARD = Similarity(weighted=False)

_MAX_DOC_ID = (1 << 63) - 1
_SPANS_TYPE = "array<struct<start long, end long>>"
_EXCERPT_FIELDS = "wording long, span struct<start long, end long>"


def compute_signatures(shingles: Shingles, n_hashes: int) -> np.ndarray:
    """Return one MinHash signature per text: its minimum shingle hash under each of ``n_hashes`` permutations."""
    signatures = np.zeros((n_hashes, len(shingles.n_words)), np.uint64)
    has_words = shingles.n_words > 0
    for row, multiplier in zip(signatures, random_numbers(0, n_hashes) | 1):
        row[has_words] = np.minimum.reduceat(
            shingles.hashes * multiplier, shingles.offsets[:-1][has_words]
        )
    return signatures.T


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: Similarity = JACCARD,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return every input row with duplicate passages removed from ``text``.

    Adds or replaces ``n_removed_paragraphs``, ``n_removed_words`` and ``removed``, the deleted byte ranges of the
    original UTF-8 text. Occurrences are ordered by id (nulls last), then by line. Two kinds of duplicate are removed:

    - Paragraphs (lines) of at least ``min_words`` words that are not the earliest in their near-duplicate cluster.
    - Passages of at least ``min_words`` words that also occur in a document with an earlier id, removed from their
      first word to their last. Shorter duplicates are kept.

    Rows with the same id and text are treated as one document and get the same result. Texts without duplicates,
    including null and empty texts, are unchanged. Empty input produces empty output.
    """
    keyed_docs = docs.select(_document_key().alias("key"), "text")
    duplicate_lines = _find_duplicate_paragraphs(
        keyed_docs, min_words, similarity, recall
    )
    duplicates = duplicate_lines.unionByName(
        _find_duplicate_windows(keyed_docs, min_words), allowMissingColumns=True
    )
    removals = duplicates.groupBy("key").agg(
        F.collect_set("line").alias("lines"), F.collect_set("span").alias("spans")
    )
    removals = store(removals, "cuts")

    candidates, unmatched = split_by_keys(
        docs.select(F.struct("*").alias("row"), _document_key().alias("key")),
        removals,
        "key",
    )
    result_type = f"struct<text string, n_words long, removed {_SPANS_TYPE}>"
    removal_result = map_chunks(
        _remove_lines_and_spans,
        result_type,
        readable("row.text"),
        F.col("lines"),
        F.col("spans"),
    )
    deduplicated = candidates.join(removals, "key", "left").select(
        "row", "lines", removal_result.alias("cut")
    )
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(
        F.col("cut.text")
    )
    n_lines = F.zeroifnull(F.array_size("lines"))
    unchanged = _build_result(
        unmatched, F.col("row.text"), F.lit(0), F.lit(0), F.array().cast(_SPANS_TYPE)
    )
    return unchanged.union(
        _build_result(
            deduplicated, text, n_lines, F.col("cut.n_words"), F.col("cut.removed")
        )
    )


def _document_key() -> Column:
    """Build a sort key that identifies a document even when its id is null or not unique."""
    return F.struct(
        F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("rank"),
        F.xxhash64("text").alias("version"),
    )


def _build_result(
    df: DataFrame, text: Column, n_lines: Column, n_words: Column, removed: Column
) -> DataFrame:
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_removed_paragraphs", n_lines.cast("long"))
    )
    row = row.withField("n_removed_words", n_words.cast("long")).withField(
        "removed", removed
    )
    return df.select(row.alias("row")).select("row.*")


def _find_duplicate_paragraphs(
    keyed_docs: DataFrame, min_words: int, similarity: Similarity, recall: float
) -> DataFrame:
    """Return ``(key, line)`` for each paragraph that is not the earliest in its near-duplicate cluster."""
    bands = Bands.tuned(similarity.threshold, recall, MAX_HASHES)

    def compute_lsh_buckets(texts: pa.Array) -> pa.Array:
        shingles = similarity.shingles(texts)
        return bands.buckets(
            compute_signatures(shingles, bands.n_hashes), shingles.n_words >= min_words
        )

    paragraphs = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    paragraphs = paragraphs.filter(F.octet_length("text") >= 2 * min_words - 1)
    clusters = cluster_texts(
        paragraphs.select("text"),
        map_texts(compute_lsh_buckets, "array<long>", "text"),
        similarity,
    )
    members = paragraphs.select(
        F.struct("key", "line").alias("place"), digest("text").alias("digest")
    )
    members = store(
        members.join(clusters.filter("is_banded"), "digest").select(
            "place", "text_class"
        ),
        "paragraphs",
    )
    groups = members.groupBy("text_class").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    groups = store(groups.filter("size > 1"), "paragraph-groups")
    return members.join(groups, "text_class").filter("place != first").select("place.*")


def _find_duplicate_windows(keyed_docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``(key, span)`` rows covering exactly the word windows that also occur in an earlier document."""

    def extract_runs(texts: pa.Array) -> pa.Array:
        return _extract_window_runs(texts, min_words)

    def extract_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _extract_windows_in_spans(texts, spans, min_words)

    is_duplicate = F.col("key.rank") != F.col("first")
    is_uniform = F.min("wording") == F.max("wording")
    runs = _materialize_excerpts(
        keyed_docs,
        map_texts(
            extract_runs, f"array<struct<shingle long, {_EXCERPT_FIELDS}>>", "text"
        ),
        "runs",
    )
    runs = store(
        _filter_shared_excerpts(runs, "shingle", is_uniform.alias("is_uniform")).drop(
            "shingle"
        ),
        "colliding-runs",
    )

    mismatched_runs = runs.filter("NOT is_uniform").select("key", "wording", "span")
    first_occurrences = store(
        mismatched_runs.groupBy("wording").agg(F.min("key.rank").alias("first")),
        "wordings",
    )
    mismatched_runs = store(
        mismatched_runs.join(first_occurrences, "wording").drop("wording"),
        "varied-runs",
    )
    spans_to_expand = store(
        mismatched_runs.filter(~is_duplicate)
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans")),
        "originals",
    )

    window_excerpts = map_chunks(
        extract_windows,
        f"array<struct<{_EXCERPT_FIELDS}>>",
        readable("text"),
        F.col("spans"),
    )
    shared_windows = _filter_shared_excerpts(
        _materialize_excerpts(
            join_sparse(keyed_docs, spans_to_expand, "key"),
            window_excerpts,
            "stretches",
        ),
        "wording",
    )
    candidate_dfs = (runs.filter("is_uniform"), mismatched_runs, shared_windows)
    return reduce(
        DataFrame.union,
        (df.filter(is_duplicate).select("key", "span") for df in candidate_dfs),
    )


def _materialize_excerpts(
    keyed_docs: DataFrame, excerpts: Column, name: str
) -> DataFrame:
    """Materialize excerpts as arrays, so each document key is stored once, then explode to one row per excerpt."""
    return store(keyed_docs.select("key", excerpts.alias("excerpts")), name).select(
        "key", F.inline("excerpts")
    )


def _filter_shared_excerpts(
    excerpts: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Keep excerpts whose ``column`` value occurs under multiple document ids, adding the earliest id as ``first``."""
    rank_aggs = [F.min("key.rank").alias("first"), F.max("key.rank").alias("last")]
    group_stats = excerpts.groupBy(column).agg(*rank_aggs, *extra_aggs)
    return join_sparse(
        excerpts,
        store(group_stats.filter("first != last").drop("last"), f"shared-{column}s"),
        column,
    )


def _extract_window_runs(texts: pa.Array, min_words: int) -> pa.Array:
    """For each text, return one excerpt per run of consecutive windows with the same minimum ``shingle`` hash."""
    words = Words.of(texts)
    word_hashes = hash_strings(words.strings)
    shingles_per_window = min_words * 3 // 10 + 1
    shingle_size = min_words - shingles_per_window + 1
    shingle_starts = np.arange(len(word_hashes) - shingle_size + 1)
    shingles = hash_spans(word_hashes, shingle_starts, shingle_starts + shingle_size)

    window_counts = np.maximum(words.counts - min_words + 1, 0)
    window_starts = ragged.concat_ranges(words.offsets[:-1], window_counts)
    min_hashes = shingles[: max(len(shingles) - shingles_per_window + 1, 0)].copy()
    for offset in range(1, shingles_per_window):
        np.minimum(
            min_hashes, shingles[offset : offset + len(min_hashes)], out=min_hashes
        )
    run_offsets = ragged.find_run_offsets(
        np.repeat(np.arange(len(texts)), window_counts), min_hashes[window_starts]
    )
    first = window_starts[run_offsets[:-1]]
    last = window_starts[run_offsets[1:] - 1]
    return _build_excerpts(
        texts,
        words,
        word_hashes,
        first,
        last + min_words,
        shingle=min_hashes[first].view(np.int64),
    )


def _extract_windows_in_spans(
    texts: pa.Array, spans: pa.Array, min_words: int
) -> pa.Array:
    """For each text, return one excerpt per word window contained in one of the given byte ranges."""
    words = Words.of(texts)
    first, end = (
        np.searchsorted(words.starts, byte_offsets)
        for byte_offsets in _to_chunk_offsets(texts, spans)
    )
    window_starts = ragged.concat_ranges(first, end - first - min_words + 1)
    return _build_excerpts(
        texts,
        words,
        hash_strings(words.strings),
        window_starts,
        window_starts + min_words,
    )


def _build_excerpts(
    texts: pa.Array,
    words: Words,
    word_hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **fields: np.ndarray,
) -> pa.Array:
    """Group a chunk's word ranges by text, each with its content hash (``wording``) and byte range (``span``)."""
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    text_starts = ragged.from_binary(texts)[1][text_indices]
    spans = ragged.to_structs(
        start=words.starts[starts] - text_starts, end=words.ends[ends - 1] - text_starts
    )
    excerpts = ragged.to_structs(
        **fields,
        wording=hash_spans(word_hashes, starts, ends).view(np.int64),
        span=spans,
    )
    return ragged.to_lists(
        excerpts, ragged.parent_indices_to_offsets(text_indices, len(texts))
    )


def _to_chunk_offsets(texts: pa.Array, spans: pa.Array) -> list[np.ndarray]:
    """Convert text-relative spans to start and end offsets in the chunk's byte buffer."""
    text_starts = ragged.from_binary(texts)[1][spans.value_parent_indices().to_numpy()]
    return [field.to_numpy() + text_starts for field in spans.flatten().flatten()]


def _remove_lines_and_spans(
    texts: pa.Array, lines: pa.Array, spans: pa.Array
) -> pa.Array:
    """Remove the given lines (including line endings) and byte ranges from each text."""
    data, text_offsets = ragged.from_binary(texts)
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, text_offsets)
    line_indices = (
        np.searchsorted(line_offsets, text_offsets)[
            lines.value_parent_indices().to_numpy()
        ]
        + lines.flatten().to_numpy()
    )
    starts, ends = _to_chunk_offsets(texts, spans)
    starts, ends = ragged.merge_spans(
        np.append(starts, line_offsets[line_indices]),
        np.append(ends, line_offsets[line_indices + 1]),
    )

    span_offsets = np.searchsorted(starts, text_offsets)
    remaining = np.delete(data, ragged.concat_ranges(starts, ends - starts))
    remaining_offsets = (
        text_offsets - ragged.lengths_to_offsets(ends - starts)[span_offsets]
    )
    word_starts = Words.of(texts).starts
    text_starts = text_offsets[ragged.offsets_to_parent_indices(span_offsets)]
    return ragged.to_structs(
        text=ragged.to_binary(remaining, remaining_offsets).view(pa.string()),
        n_words=ragged.sums(
            np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts),
            span_offsets,
        ),
        removed=ragged.to_lists(
            ragged.to_structs(start=starts - text_starts, end=ends - text_starts),
            span_offsets,
        ),
    )
