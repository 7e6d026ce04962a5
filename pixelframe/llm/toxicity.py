"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on folded (normalised) text."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.folding import fold_texts
from pixelframe.llm.supervision import fit_logistic, sigmoid
from pixelframe.llm.tables import store
from pixelframe.llm.texts import map_texts
from pixelframe.runtime import broadcast_model

MAX_TERMS = 20_000
# Smoothing term added to each word count, so that one match in a short text does not outweigh many in a long one.
LENGTH_PADDING = 20

# Priors: one word in 1,000 is toxic, and 90% of the documents that contain a toxic word are toxic.
_TOXIC_WORD_ODDS = 0.001
_TOXIC_WORD_PRECISION = 0.9
_MIN_WEIGHT = 0.1
# Minimum count and fraction of a phrase's documents that must be clean for it to become an exception.
_EXCEPTION_DOCUMENTS, _EXCEPTION_SHARE = 3, 0.8
_RIDGE = 0.001

_MATCHES_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_matches": pa.int64(), "density": pa.float64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted words or phrases, plus exception phrases in which they are ignored. Only whole words match.

    A text's density is its total match weight divided by its smoothed word count. The log odds that it is toxic are
    ``intercept + slope * sqrt(density)``. With the defaults, one match of weight 1 per 100 words scores 0.5.
    """

    terms: Mapping[str, float]
    exceptions: Collection[str] = ()
    slope: float = 50.0
    intercept: float = -5.0

    def assess(self, text: Column | str) -> Column:
        """Score a text, returning a struct of ``n_words``, ``n_matches``, ``density`` and ``score`` (between 0 and 1).

        Null and empty texts have no matches and get the lowest score. Rows are scored independently.
        """
        broadcast_lexicon = broadcast_model(self)

        def match_lexicon(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(broadcast_lexicon.value.measure, fold_texts(texts)), _MATCHES_TYPE
            )

        match_stats = map_texts(
            match_lexicon, "struct<n_words long, n_matches long, density double>", text
        )
        return match_stats.withField(
            "score",
            sigmoid(self.intercept + self.slope * F.sqrt(match_stats["density"])),
        )

    def measure(self, folded_text: str) -> tuple[int, int, float]:
        n_words = folded_text.count(" ") - 1
        matches = self.matches(folded_text)
        return (
            n_words,
            len(matches),
            sum(weight for _, _, weight in matches) / (n_words + LENGTH_PADDING),
        )

    def matches(self, folded_text: str) -> list[tuple[int, int, float]]:
        """Return ``(start, end, weight)`` for each term match that is not contained in an exception.

        ``start`` and ``end`` are the indices of the spaces around the term.
        """
        if len(self._automaton) == 0:
            return []
        hits = [
            (end - length + 1, end, weight)
            for end, (length, weight) in self._automaton.iter(folded_text)
        ]
        exceptions = sorted((start, end) for start, end, weight in hits if not weight)
        starts = [start for start, _ in exceptions]
        max_ends = [-1, *accumulate((end for _, end in exceptions), max)]
        return [
            (start, end, weight)
            for start, end, weight in hits
            if max_ends[bisect_right(starts, start)] < end
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton that matches both terms and exceptions.

        When entries fold to the same string, an exception takes precedence, followed by the highest weight.
        """
        entries = sorted(
            (weight, term) for term, weight in self.terms.items() if weight > 0
        )
        entries += [(0.0, phrase) for phrase in self.exceptions]
        automaton = ahocorasick.Automaton()
        for phrase, (weight, _) in zip(
            fold_texts(pa.array([phrase for _, phrase in entries], pa.string())),
            entries,
        ):
            if phrase.strip():
                automaton.add_word(phrase, (len(phrase), weight))
        automaton.make_automaton()
        return automaton


def fit_lexicon(
    examples: DataFrame, base_lexicon: Lexicon = Lexicon({}), max_terms: int = MAX_TERMS
) -> Lexicon:
    """Fit terms, exceptions and score calibration on a bounded ``(text, label)`` sample, extending ``base_lexicon``.

    Returns ``base_lexicon`` unchanged unless the sample contains both classes.
    """
    if examples.select("label").distinct().count() < 2:
        return base_lexicon
    lexicon = replace(
        base_lexicon,
        terms={**_learn_term_weights(examples, max_terms), **base_lexicon.terms},
    )
    lexicon = replace(
        lexicon,
        exceptions=(
            *base_lexicon.exceptions,
            *_find_benign_phrases(examples, lexicon, max_terms),
        ),
    )
    calibration_data = examples.select(
        F.sqrt(lexicon.assess("text")["density"]).alias("root"), "label"
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("root", "ascending"), ("label", "ascending")]
    )
    features = np.column_stack(
        [calibration_data["root"].to_numpy(), np.ones(len(calibration_data))]
    )
    slope, intercept = fit_logistic(
        features, calibration_data["label"].to_numpy(), _RIDGE
    ).tolist()
    return replace(lexicon, slope=max(slope, 0.0), intercept=intercept)


def _count_documents_per_phrase(examples: DataFrame, phrases: Column) -> DataFrame:
    exploded = examples.select("label", F.explode(phrases).alias("phrase"))
    return exploded.groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )


def _learn_term_weights(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Weight each word by its posterior probability of being toxic, times the toxic fraction of its documents."""

    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(text.split())) for text in fold_texts(texts)],
            pa.list_(pa.string()),
        )

    counts = store(
        _count_documents_per_phrase(
            examples, map_texts(distinct_words, "array<string>", "text")
        ),
        "word-labels",
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    n_toxic, n_clean = (
        (total or 0) + 1 for total in counts.agg(F.sum(toxic), F.sum(clean)).first()
    )
    base_rate = n_toxic / (n_toxic + n_clean)
    precision = base_rate + (1 - base_rate) * _TOXIC_WORD_PRECISION
    log_likelihood_ratio = toxic * np.log(precision / base_rate) + clean * np.log(
        (1 - precision) / (1 - base_rate)
    )
    weight = (
        sigmoid(log_likelihood_ratio + np.log(_TOXIC_WORD_ODDS))
        * toxic
        / (toxic + clean)
    )
    term_weights = counts.select("phrase", weight.alias("weight")).filter(
        F.col("weight") >= _MIN_WEIGHT
    )
    return dict(
        term_weights.orderBy(F.desc("weight"), "phrase").limit(max_terms).collect()
    )


def _find_benign_phrases(
    examples: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    """Find phrases (a lexicon term plus an adjacent word) that occur mostly in clean documents."""
    broadcast_lexicon = broadcast_model(lexicon)

    def extract_contexts(folded_text: str) -> list[str]:
        phrases = set()
        for start, end, _ in broadcast_lexicon.value.matches(folded_text):
            if start > 0:
                phrases.add(folded_text[folded_text.rfind(" ", 0, start) + 1 : end])
            if end < len(folded_text) - 1:
                phrases.add(folded_text[start + 1 : folded_text.find(" ", end + 1)])
        return list(phrases)

    def list_contexts(texts: pa.Array) -> pa.Array:
        return pa.array(map(extract_contexts, fold_texts(texts)), pa.list_(pa.string()))

    counts = _count_documents_per_phrase(
        examples, map_texts(list_contexts, "array<string>", "text")
    )
    clean = F.col("clean")
    benign_df = counts.filter(
        (clean >= _EXCEPTION_DOCUMENTS)
        & (clean >= _EXCEPTION_SHARE * (clean + F.col("toxic")))
    )
    return [
        row.phrase
        for row in benign_df.orderBy(clean.desc(), "phrase")
        .limit(max_phrases)
        .collect()
    ]
