"""Find benchmark text in a corpus by Wu-Manber multi-pattern search, with words as the alphabet."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm import ragged
from pixelframe.llm.shingles import hash_rows, hash_strings
from pixelframe.llm.tables import store
from pixelframe.llm.texts import Words, digest, map_texts, readable
from pixelframe.runtime import broadcast_model

WINDOW_WORDS = 10
SHARD_BYTES = 16 << 20

_BLOCK_WORDS = 2
_LANE_WORDS = 128
_MATCHES_TYPE = "struct<n_words long, spans array<struct<start long, end long>>, items array<string>>"


class WuManber:
    """Wu-Manber shift and hash tables for equal-length patterns, given as rows of word hashes."""

    def __init__(self, patterns: np.ndarray):
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, self.length)
        self.bits = min((16 * patterns.size).bit_length(), 24)
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for start in range(max_shift):
            self.shifts[self._slots(patterns[:, start : start + self.block])] = (
                max_shift - 1 - start
            )
        keys = self._bucket_keys(patterns)
        self.by_bucket = np.argsort(keys)
        self.bucket_keys = keys[self.by_bucket]

    def candidates(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and pattern indices of candidate matches, which still need exact verification."""
        if len(word_hashes) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(word_hashes, self.length)
        positions = self._stops(windows[:, -self.block :])
        keys = self._bucket_keys(windows[positions])
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        return (
            np.repeat(positions, counts),
            self.by_bucket[ragged.concat_ranges(bucket_starts, counts)],
        )

    def _stops(self, suffix_blocks: np.ndarray) -> np.ndarray:
        """Return the positions of windows with a zero shift. The scan is vectorized, with one cursor per lane."""
        cursors = np.arange(0, len(suffix_blocks), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(suffix_blocks))
        positions = []
        while len(cursors):
            shifts = self.shifts[self._slots(suffix_blocks[cursors])]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(positions)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(blocks) >> (64 - self.bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys with the suffix block hash (the bucket) in the high bits and the prefix hash in the low bits."""
        prefix_hashes = hash_rows(windows[:, : -self.block])
        return (self._slots(windows[:, -self.block :]) << (64 - self.bits)) | (
            prefix_hashes >> self.bits
        )


class BenchmarkIndex:
    """Index of distinct benchmark windows. Tables are built per length, so short items don't slow down the rest."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = Words.of(texts)
        encoded_words = words.strings.dictionary_encode()
        encoded_items = item_ids.dictionary_encode()
        self.vocabulary = {
            word: word_id
            for word_id, word in enumerate(encoded_words.dictionary.to_pylist())
        }
        self.item_ids = encoded_items.dictionary
        word_ids = encoded_words.indices.to_numpy()
        hashes = hash_strings(encoded_words.dictionary)
        widths = np.minimum(words.counts, window_words)
        self.tables = []
        for width in np.unique(widths[widths > 0]):
            counts = np.where(widths == width, words.counts - width + 1, 0)
            windows = sliding_window_view(word_ids, width)[
                ragged.concat_ranges(words.offsets[:-1], counts)
            ]
            order = np.lexsort(windows.T)
            offsets = ragged.find_run_offsets(*windows[order].T)
            patterns = windows[order[offsets[:-1]]]
            postings = ragged.to_lists(
                encoded_items.indices.take(
                    np.repeat(np.arange(len(texts)), counts)[order]
                ),
                offsets,
            )
            self.tables.append((WuManber(hashes[patterns]), patterns, postings))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word spans and matching benchmark item ids for each text."""
        words = Words.of(texts)
        hashes = hash_strings(words.strings)
        starts, ends, doc_item_pairs = ([np.zeros(0, np.int64)] for _ in range(3))
        for matcher, patterns, postings in self.tables:
            positions, pattern_ids = matcher.candidates(hashes)
            doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
            is_equal = (
                self._word_numbers(words, positions, matcher.length)
                == patterns[pattern_ids]
            ).all(axis=1)
            is_match = is_equal & (
                positions + matcher.length <= words.offsets[doc_indices + 1]
            )
            starts.append(positions[is_match])
            ends.append(positions[is_match] + matcher.length)
            matches = np.unique((doc_indices << 32 | pattern_ids)[is_match])
            item_lists = postings.take(matches & 0xFFFFFFFF)
            items = item_lists.flatten().fill_null(-1).to_numpy()
            doc_item_pairs.append(
                (
                    (matches >> 32)[item_lists.value_parent_indices().to_numpy()] << 32
                    | items
                )[items >= 0]
            )

        starts, ends = ragged.merge_spans(np.concatenate(starts), np.concatenate(ends))
        offsets = np.searchsorted(starts, words.offsets)
        doc_starts = words.offsets[ragged.offsets_to_parent_indices(offsets)]
        doc_item_pairs = np.unique(np.concatenate(doc_item_pairs))
        item_ids = self.item_ids.take(doc_item_pairs & 0xFFFFFFFF)
        return ragged.to_structs(
            n_words=words.counts,
            spans=ragged.to_lists(
                ragged.to_structs(start=starts - doc_starts, end=ends - doc_starts),
                offsets,
            ),
            items=ragged.to_lists(
                item_ids,
                ragged.parent_indices_to_offsets(doc_item_pairs >> 32, len(texts)),
            ),
        )

    def _word_numbers(
        self, words: Words, positions: np.ndarray, length: int
    ) -> np.ndarray:
        """Map the windows at ``positions`` to vocabulary ids, using string lookup to rule out hash collisions."""
        encoded = words.strings.take(
            (positions[:, None] + np.arange(length)).ravel()
        ).dictionary_encode()
        word_ids = np.array(
            [self.vocabulary.get(word, -1) for word in encoded.dictionary.to_pylist()],
            np.int64,
        )
        return word_ids[encoded.indices.to_numpy()].reshape(-1, length)


def mark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace the struct column ``overlap(n_words, n_hit, items)`` on every row of ``docs``.

    Text is split on ASCII punctuation, spaces and control characters, and A-Z is lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` row ``(item_id, text)``, or the whole text if it is shorter.
    ``n_hit`` counts the document's words covered by a matching window, and ``items`` lists the distinct ids of the
    matching items, sorted as strings. Null and empty texts have no words. Items with a null id can match but are not
    listed. Duplicate documents get the same result, and an empty benchmark matches nothing.

    Each task holds about ``shard_bytes`` of benchmark text at a time. A larger benchmark takes one pass per shard.
    """
    rows = _with_overlap(docs, benchmark, window_words, shard_bytes)
    return rows.select(
        F.col("row").withField("overlap", F.col("overlap")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows that overlap the benchmark, as defined by :func:`mark_overlap`. Other rows are unchanged."""
    return (
        _with_overlap(docs, benchmark, window_words, shard_bytes)
        .filter("overlap.n_hit = 0")
        .select("row.*")
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), readable("text").alias("text")
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / shard_bytes)

    def match_shard(shard: int) -> Column:
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        index = broadcast_model(
            BenchmarkIndex(
                *(column.combine_chunks() for column in table.columns), window_words
            )
        )

        def find_windows(texts: pa.Array) -> pa.Array:
            return index.value.search(texts)

        return map_texts(find_windows, _MATCHES_TYPE, "text").alias("matches")

    def materialize_hits(shard: int) -> DataFrame:
        matches = docs.select(
            digest("text").alias("digest"), F.inline(F.array(match_shard(shard)))
        )
        return store(
            matches.filter(F.size("spans") > 0).dropDuplicates(["digest"]),
            "benchmark-hits",
        )

    rows = docs.select(
        F.struct("*").alias("row"), digest("text").alias("digest"), match_shard(0)
    )
    array_cols = {name: F.col("matches")[name] for name in ("spans", "items")}
    if n_shards > 1:
        shard_hits = reduce(DataFrame.union, map(materialize_hits, range(1, n_shards)))
        shard_hits = shard_hits.groupBy("digest").agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
        )
        rows = rows.join(store(shard_hits, "merged-hits"), "digest", "left")
        array_cols = {
            name: F.concat(column, F.coalesce(name, F.array()))
            for name, column in array_cols.items()
        }
    item_ids = F.sort_array(F.array_distinct(array_cols["items"]))
    overlap = F.struct(
        "matches.n_words",
        _count_covered_positions(array_cols["spans"]).alias("n_hit"),
        item_ids.alias("items"),
    )
    return rows.select("row", overlap.alias("overlap"))


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions in the union of half-open spans."""

    def make_state(count: Column, max_end: Column) -> Column:
        return F.struct(
            count.cast("long").alias("count"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["count"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), add_span)[
        "count"
    ]
