"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994)."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelframe.llm import ragged
from pixelframe.llm.texts import (
    VALUE_BITS,
    build_character_table,
    chunks,
    to_code_points,
    flat_map_chunks,
    map_texts,
    readable,
)
from pixelframe.runtime import broadcast_model

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.6
MAX_PROFILE_ROWS = 2_000_000

# Every letter's code point fits in a third of a sort key's value bits, so keys encode n-grams losslessly.
_LETTER_BITS = VALUE_BITS // 3
_WORD_BOUNDARY = ord(" ")
# URLs, email addresses, numbers and keys, which carry no language signal.
_IDENTIFIER_PATTERN = "[!-~]*(?:[0-9@]|://)[!-~]*"


class LanguageProfiles:
    """Each language's most frequent n-grams of one to three characters, built from ``(lang, gram, rank)`` rows."""

    def __init__(self, rows: pa.Table, size: int):
        rows = rows.sort_by("gram")
        self.size = size
        self.languages = sorted(rows["lang"].unique().to_pylist())
        self.language_numbers = pd.Index(self.languages).get_indexer(
            rows["lang"].to_pylist()
        )
        self.ranks = rows["rank"].to_numpy()
        self.offsets = ragged.find_run_offsets(rows["gram"].to_numpy())
        self.grams = pd.Index(rows["gram"].to_numpy()[self.offsets[:-1]])

    def identify(
        self, text: Column | str, document_grams: int = DOCUMENT_PROFILE_SIZE
    ) -> Column:
        """Return a struct column with the best-matching ``lang`` and its ``score``.

        The score is one minus the out-of-place distance normalized by its maximum. Ties are broken alphabetically.
        Null texts and texts without letters get ``und`` with a score of 0, as do all texts if there are no profiles.
        Rows are classified independently.
        """
        profiles_bc = broadcast_model(self)

        def identify(texts: pa.Array) -> pa.Array:
            return profiles_bc.value.nearest(texts, document_grams)

        return map_texts(identify, "struct<lang string, score double>", text)

    def nearest(self, texts: pa.Array, document_grams: int) -> pa.Array:
        doc_indices, grams, counts = _count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort(
            doc_indices << 40 | (counts.max(initial=0) - counts), kind="stable"
        )
        offsets = ragged.parent_indices_to_offsets(doc_indices, len(texts))
        lengths = np.minimum(np.diff(offsets), min(document_grams, self.size))
        top_indices = order[ragged.concat_ranges(offsets[:-1], lengths)]
        ranks = ragged.concat_ranges(0, lengths)

        # An n-gram missing from a profile gets the maximum penalty (profile size), so only matches reduce the distance.
        gram_indices = self.grams.get_indexer(grams[top_indices])
        n_profiles = np.append(np.diff(self.offsets), 0)[gram_indices]
        entries = ragged.concat_ranges(self.offsets[gram_indices], n_profiles)
        similarities = self.size - np.abs(
            self.ranks[entries] - np.repeat(ranks, n_profiles)
        )
        labels = [*self.languages, UNDETERMINED]
        flat_indices = (
            np.repeat(doc_indices[top_indices], n_profiles) * len(labels)
            + self.language_numbers[entries]
        )
        similarities = np.bincount(
            flat_indices, similarities, len(texts) * len(labels)
        ).reshape(len(texts), len(labels))

        has_letter = _count_letters(texts) > 0
        best = np.where(has_letter, similarities.argmax(axis=1), len(self.languages))
        scores = (
            has_letter * similarities.max(axis=1) / (np.maximum(lengths, 1) * self.size)
        )
        return ragged.to_structs(lang=pa.array(labels).take(best), score=scores)

    def accepts(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Return whether each text scores above ``min_score``, or else has most of its letters in lines that do."""

        def exceeds_min_score(strings: pa.Array) -> np.ndarray:
            return (
                self.nearest(strings, DOCUMENT_PROFILE_SIZE).field("score").to_numpy()
                > min_score
            )

        is_accepted = exceeds_min_score(texts)
        retry_indices = np.flatnonzero(~is_accepted)
        lines = pc.split_pattern(
            pc.replace_substring_regex(
                texts.take(retry_indices), _IDENTIFIER_PATTERN, " "
            ),
            "\n",
        )
        votes = np.zeros(len(retry_indices))
        for chunk in chunks(
            [
                pa.record_batch(
                    {"line": lines.flatten(), "owner": lines.value_parent_indices()}
                )
            ]
        ):
            weights = np.where(
                exceeds_min_score(chunk["line"]), 1, -1
            ) * _count_letters(chunk["line"])
            votes += np.bincount(chunk["owner"].to_numpy(), weights, len(retry_indices))
        is_accepted[retry_indices] = votes > 0
        return pa.array(is_accepted)


def fit_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Count the n-grams of every ``text`` with a non-null ``lang``, and rank the top ``size`` per language.

    Ties are broken by code point order, and duplicate rows are all counted. Counts are pre-aggregated within each
    task, so a dominant language does not cause reducer skew.
    """

    def count_grams(chunk: pa.RecordBatch) -> pa.RecordBatch:
        languages = chunk["lang"].dictionary_encode()
        lang_indices, grams, counts = _count_ngrams(
            chunk["text"], languages.indices.to_numpy()
        )
        return pa.record_batch(
            {
                "lang": languages.dictionary.take(lang_indices),
                "gram": grams,
                "count": counts,
            }
        )

    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", readable("text").alias("text")
    )
    counts = flat_map_chunks(
        labelled, count_grams, "lang string, gram long, count long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    ranked = counts.withColumn("place", row_number).where(F.col("place") <= size)
    rows = (
        ranked.select("lang", "gram", (F.col("place") - 1).alias("rank"))
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
    )
    if len(rows) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles have over {MAX_PROFILE_ROWS:,} n-grams; use fewer languages or a smaller size"
        )
    return LanguageProfiles(rows, size)


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows, unchanged, whose text scores above ``min_score`` for a known language; ``und`` never qualifies.

    Short texts score poorly if they mix languages or contain many URLs, email addresses or numbers. A text that fails
    is therefore rescored line by line without those tokens, and kept if most of its letters are in lines that pass.
    """
    profiles_bc = broadcast_model(profiles)

    def is_identified(texts: pa.Array) -> pa.Array:
        return profiles_bc.value.accepts(texts, min_score)

    return docs.where(map_texts(is_identified, "boolean", "text"))


def _count_letters(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    return ragged.sums(_build_letter_mask().take(code_points), offsets)


@cache
def _build_letter_mask() -> np.ndarray:
    return build_character_table(pc.utf8_is_alpha)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map letters and combining marks to themselves, and all other code points to the word boundary."""
    is_word_char = _build_letter_mask() | build_character_table(
        lambda characters: pc.match_substring_regex(characters, r"\pM")
    )
    code_points = np.arange(len(is_word_char), dtype=np.uint32)
    return np.where(
        is_word_char & (code_points < 1 << _LETTER_BITS), code_points, _WORD_BOUNDARY
    )


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted ``(group, gram, count)`` arrays for the lowercased words, treating boundaries as characters."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    symbols = np.insert(
        _build_symbol_table().take(code_points),
        np.append(offsets, offsets[-1]),
        _WORD_BOUNDARY,
    ).astype(np.uint64)
    group_keys = np.repeat(groups.astype(np.uint64) << VALUE_BITS, np.diff(offsets) + 1)
    is_letter = symbols != _WORD_BOUNDARY
    unigrams = symbols[:-2]
    bigrams = unigrams << _LETTER_BITS | symbols[1:-1]
    trigrams = bigrams << _LETTER_BITS | symbols[2:]
    masks = (is_letter[:-2], is_letter[:-2] | is_letter[1:-1], is_letter[1:-1])
    keys = np.concatenate(
        [
            (group_keys | grams)[mask]
            for grams, mask in zip((unigrams, bigrams, trigrams), masks)
        ]
    )
    keys.sort()
    run_offsets = ragged.find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        (keys >> VALUE_BITS).view(np.int64),
        (keys & ((1 << VALUE_BITS) - 1)).view(np.int64),
        np.diff(run_offsets),
    )
