"""Score texts with a log-bilinear language model that is trained on the whole corpus by noise-contrastive estimation.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is appended. The network
predicts the most frequent tokens plus one unknown (UNK) token, whose probability is divided among all other words in
proportion to their add-one smoothed counts. Counts for a bounded shortlist of words are broadcast to the tasks;
long-tail counts stay in a table and are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.batches import Batches
from pixelframe.llm import ragged
from pixelframe.llm.bilinear import LogBilinear, LogBilinearConfig
from pixelframe.llm.shingles import hash_strings
from pixelframe.llm.tables import store
from pixelframe.llm.texts import (
    NON_SPACE,
    Words,
    chunks,
    flat_map_chunks,
    map_texts,
    readable,
)
from pixelframe.operators.sums import sum_over_tasks
from pixelframe.runtime import broadcast_for_pass, broadcast_model

MAX_SHORTLIST_WORDS = 1 << 18
MAX_SHORTLIST_WORD_BYTES = 64

# EOS is empty so that it cannot collide with a word. It also pads the context before a text's first word.
_EOS_TOKEN = b""
_END, _RARE = 0, 1
_PARTIAL_SCORES_TYPE = "struct<n_tokens long, n_known long, log_counts double, score double, tail array<binary>>"


@dataclass(frozen=True)
class WordShortlist:
    """Token strings and counts: EOS, UNK, then the most frequent words in descending order of count."""

    spellings: pa.BinaryArray
    counts: np.ndarray

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray]:
        hashes, token_ids = np.unique(hash_strings(self.spellings), return_index=True)
        return pd.Index(hashes), np.append(token_ids, _RARE)

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's token ids, with EOS appended to each text, and the offsets of each text."""
        index, token_ids = self._by_hash
        candidate_ids = token_ids[index.get_indexer(hash_strings(words.strings))]
        is_match = pc.equal(self.spellings.take(candidate_ids), words.strings).to_numpy(
            zero_copy_only=False
        )
        tokens = np.insert(
            np.where(is_match, candidate_ids, _RARE), words.offsets[1:], _END
        )
        return tokens, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``(word, count)`` table of its ``n_tokens`` training tokens."""

    network: LogBilinear
    held: WordShortlist
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one ``(doc_id, n_tokens, n_known, base_score, score)`` row per input row.

        ``score`` is the text's log10 probability under this model, and ``base_score`` under an add-one smoothed unigram
        model. ``n_known`` counts the tokens seen in training. A null or empty text consists of EOS only. Rows with null
        or duplicate ids are scored independently, other columns are ignored, and empty input gives an empty result.
        """
        n_smoothed = self.n_tokens + self.n_distinct + 1
        n_rare = _smoothed_counts(self.held, self.network.n_tokens, n_smoothed)[_RARE]
        model_bc = broadcast_model((self.network, self.held))

        def compute_partial_scores(texts: pa.Array) -> pa.Array:
            network, shortlist = model_bc.value
            words = Words.of(texts, NON_SPACE)
            tokens, offsets = shortlist.tokens(words)
            contexts, targets = _build_examples(network, tokens, offsets)
            counts = shortlist.counts[tokens]
            log_counts = np.log10(counts + 1)
            scores = network.log_probabilities(contexts, targets) / math.log(10)
            scores += (targets == _RARE) * (log_counts - math.log10(n_rare))
            tail_words = words.strings.filter(tokens[tokens != _END] == _RARE)
            return ragged.to_structs(
                n_tokens=np.diff(offsets),
                n_known=ragged.sums(counts > 0, offsets),
                log_counts=ragged.sums(log_counts, offsets),
                score=ragged.sums(scores, offsets),
                tail=ragged.to_lists(
                    tail_words,
                    ragged.lengths_to_offsets(ragged.sums(tokens == _RARE, offsets)),
                ),
            )

        rows = docs.select(
            "doc_id",
            map_texts(compute_partial_scores, _PARTIAL_SCORES_TYPE, "text").alias(
                "partial"
            ),
        )
        rows = store(
            rows.select("doc_id", "partial.*"), "partial-scores", numbered="row"
        )
        tail_counts = rows.select("row", F.explode("tail").alias("word")).join(
            self.counts.hint("merge"), "word"
        )
        tail_aggs = [
            F.count("*").alias("tail_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("tail_logs"),
        ]
        tail_log_counts = F.zeroifnull("tail_logs")
        return rows.join(
            tail_counts.groupBy("row").agg(*tail_aggs), "row", "left"
        ).select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("tail_known")).alias("n_known"),
            (
                F.col("log_counts")
                + tail_log_counts
                - F.col("n_tokens") * math.log10(n_smoothed)
            ).alias("base_score"),
            (F.col("score") + tail_log_counts).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    settings: LogBilinearConfig = LogBilinearConfig(),
    shortlist_size: int = MAX_SHORTLIST_WORDS,
) -> LanguageModel:
    """Train a language model on every token of a corpus, including duplicate rows. Empty input leaves it untrained.

    In each epoch, every task trains a copy of the network on its partition, and the copies are averaged, weighted by
    token count. The model weights therefore depend slightly on the partitioning; the counts do not.
    """
    texts = docs.select(readable("text").alias("text"))
    counts = flat_map_chunks(texts, _count_tokens, "word binary, count long")
    counts = store(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "token-counts"
    )
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    shortlist = _build_shortlist(counts, shortlist_size)
    network = LogBilinear(
        _smoothed_counts(
            shortlist, settings.vocabulary_size, n_tokens + n_distinct + 1
        ),
        settings,
    )
    for epoch in range(settings.epochs if n_tokens else 0):
        network.weights += (
            _sum_weighted_updates(texts, network, shortlist, epoch) / n_tokens
        )
    return LanguageModel(network, shortlist, counts, n_tokens, n_distinct)


def _count_tokens(chunk: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pa.concat_arrays(
        [Words.of(chunk["text"], NON_SPACE).strings, pa.repeat(_EOS_TOKEN, len(chunk))]
    )
    return pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])


def _build_shortlist(counts: DataFrame, limit: int) -> WordShortlist:
    """Select up to ``limit`` of the most frequent short words, using a count cutoff to avoid sorting all words."""
    n_bytes = F.octet_length("word")
    is_short = n_bytes.between(1, MAX_SHORTLIST_WORD_BYTES)
    histogram = (
        counts.where(is_short).groupBy("count").agg(F.count("*").alias("n_words"))
    )
    histogram = histogram.orderBy(F.desc("count")).limit(limit + 1).toArrow()
    cutoff = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["n_words"].to_numpy()) > limit]
        .max(initial=0)
    )
    words = counts.where(is_short & (F.col("count") > int(cutoff))).toArrow()
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    n_eos = counts.where(n_bytes == 0).agg(F.zeroifnull(F.sum("count"))).first()[0]
    token_strings = pa.concat_arrays(
        [pa.repeat(_EOS_TOKEN, 2), *words["word"].cast(pa.binary()).chunks]
    )
    return WordShortlist(
        token_strings, np.append([n_eos, 0], words["count"].to_numpy())
    )


def _smoothed_counts(
    shortlist: WordShortlist, vocabulary_size: int, total: int
) -> np.ndarray:
    """Return add-one smoothed counts for the network's vocabulary, assigning the remainder of ``total`` to UNK."""
    counts = shortlist.counts[:vocabulary_size] + 1
    counts[_RARE] += max(total - counts.sum(), 0)
    return counts


def _build_examples(
    network: LogBilinear, tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(contexts, targets)`` in the network's vocabulary. Contexts do not cross text boundaries."""
    targets = np.where(tokens < network.n_tokens, tokens, _RARE)
    positions = ragged.concat_ranges(0, np.diff(offsets))
    lags = range(1, network.settings.context + 1)
    return (
        np.array(
            [np.where(positions >= lag, np.roll(targets, lag), _END) for lag in lags]
        ),
        targets,
    )


def _sum_weighted_updates(
    texts: DataFrame, network: LogBilinear, shortlist: WordShortlist, epoch: int
) -> np.ndarray:
    """Run one AdaGrad epoch per task and sum the weight deltas, each multiplied by the task's token count."""
    with broadcast_for_pass((network, shortlist)) as model_bc:

        def train_partition(batches: Batches) -> np.ndarray | None:
            model, task_shortlist = model_bc.value
            settings = model.settings
            rng = np.random.default_rng(
                [settings.seed, epoch, TaskContext.get().partitionId()]
            )
            weights = model.weights.copy()
            grad_sq_sum = np.ones_like(model.weights)
            n_tokens = 0
            for chunk in chunks(batches):
                contexts, targets = _build_examples(
                    model, *task_shortlist.tokens(Words.of(chunk["text"], NON_SPACE))
                )
                n_batches = math.ceil(len(targets) / settings.batch_size)
                for batch in np.array_split(rng.permutation(len(targets)), n_batches):
                    nce_samples = model.contrast(targets[batch], rng)
                    gradient = model.gradient(
                        weights, contexts.take(batch, axis=1), nce_samples
                    )
                    grad_sq_sum += gradient * gradient
                    weights += settings.learning_rate * gradient / np.sqrt(grad_sq_sum)
                n_tokens += len(targets)
            return (weights - model.weights) * n_tokens if n_tokens else None

        return sum_over_tasks(texts, train_partition, len(network.weights), np.float32)
