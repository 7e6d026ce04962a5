"""NumPy kernels for a log-bilinear language model, operating on a single batch of tokens.

The context token embeddings are multiplied by position-specific matrices and summed into a predicted vector. A token's
score is the dot product of that vector with its output embedding (Mnih and Teh, 2012). The softmax is factored over
frequency-based classes (class first, then token), so exact normalisation costs two products of size sqrt(vocabulary).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from pixelframe.llm import ragged

# Tokens per scoring batch, chosen so that their scores fit in the CPU cache.
_SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LogBilinearConfig:
    """Model and training hyperparameters. ``n_noise`` is the number of noise samples per class and per token."""

    vocabulary_size: int = 8192
    dimensions: int = 16
    context: int = 2
    n_noise: int = 3
    epochs: int = 1
    batch_size: int = 4096
    learning_rate: float = 0.2
    seed: int = 0


class LogBilinear:
    """A log-bilinear model over token ids in descending frequency order, initially the unigram model of ``counts``.

    The outputs are all tokens, followed by all classes. Each output's score is added to its log unigram
    probability within its group, which also serves as the noise distribution.
    """

    def __init__(self, counts: np.ndarray, config: LogBilinearConfig):
        self.settings = config
        self.n_tokens = len(counts)
        self.class_size = math.isqrt(self.n_tokens - 1) + 1
        class_starts = np.arange(0, self.n_tokens, self.class_size)
        counts = np.append(counts, np.add.reduceat(counts, class_starts))
        self.n_classes = len(class_starts)
        self.groups = np.append(class_starts, [self.n_tokens, len(counts)])
        noise_probs = (
            counts
            / ragged.sums(counts, self.groups)[
                ragged.offsets_to_parent_indices(self.groups)
            ]
        )
        self.log_noise = np.log(noise_probs).astype(np.float32)
        self.chances, self.aliases = _build_alias_tables(noise_probs, self.groups)

        dim = config.dimensions
        self.shapes = [
            (dim, self.n_tokens),
            (dim, dim * config.context),
            (dim + 1, len(counts)),
        ]
        self.weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        input_emb, context_weights, _ = self.unpack(self.weights)
        rng = np.random.default_rng(config.seed)
        input_emb[:] = rng.normal(0, 0.1, input_emb.shape)
        context_weights[:] = rng.normal(
            0, 1 / math.sqrt(context_weights.shape[1]), context_weights.shape
        )

    def unpack(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, concatenated context matrices and output embeddings (bias row last)."""
        bounds = pairwise(accumulate(map(math.prod, self.shapes), initial=0))
        return [
            flat[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self.shapes)
        ]

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given its context, the matching column of ``contexts``."""
        ngrams = np.vstack([tokens, contexts]).astype(np.min_scalar_type(self.n_tokens))
        order = np.lexsort(ngrams[::-1])
        run_offsets = ragged.find_run_offsets(*ngrams.take(order, axis=1))
        ngrams = ngrams.take(order[run_offsets[:-1]], axis=1).astype(np.int64)
        tokens = ngrams[0]
        classes = ngrams[0] // self.class_size
        scores = np.empty(ngrams.shape[1])
        output_emb = self.unpack(self.weights)[2].T.copy()
        output_emb[:, -1] += self.log_noise
        for start, end in pairwise(
            np.union1d(
                ragged.find_run_offsets(classes),
                np.arange(0, len(tokens), _SCORING_BATCH_SIZE),
            )
        ):
            _, predicted = self._predict(self.weights, ngrams[1:, start:end])
            class_scores = self._normalised(
                output_emb,
                self.n_classes,
                predicted,
                self.n_tokens + classes[start:end],
            )
            scores[start:end] = class_scores + self._normalised(
                output_emb, classes[start], predicted, tokens[start:end]
            )
        result = np.empty(len(order))
        result[order] = np.repeat(scores, np.diff(run_offsets))
        return result

    def contrast(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return one column of output ids per token: the token, its class, then noise samples for both."""
        classes = tokens // self.class_size
        groups = np.repeat(
            [classes, np.full(len(tokens), self.n_classes)],
            self.settings.n_noise,
            axis=0,
        )
        draws = rng.random(groups.shape) * np.diff(self.groups).take(groups)
        local_slots = draws.astype(np.int64)
        slots = self.groups.take(groups) + local_slots
        noise_ids = slots + (
            draws - local_slots >= self.chances.take(slots)
        ) * self.aliases.take(slots)
        return np.vstack([tokens, self.n_tokens + classes, noise_ids])

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, sample_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive log-likelihood, which needs no normalisation."""
        _, context_weights, output_emb = self.unpack(weights)
        context_emb, predicted = self._predict(weights, contexts)
        sample_emb = output_emb.take(sample_ids, axis=1)
        log_odds = np.einsum("dkb,db->kb", sample_emb, predicted) - math.log(
            self.settings.n_noise
        )
        errors = -0.5 - 0.5 * np.tanh(log_odds / 2)
        errors[:2] += 1

        gradient = np.empty_like(weights)
        grad_input, grad_context, grad_output = self.unpack(gradient)
        # np.add.at would also work, but it is many times slower on arrays derived from unpickled ones.
        for row, values in zip(grad_output, predicted):
            row[:] = np.bincount(
                sample_ids.ravel(), (errors * values).ravel(), len(row)
            )
        grad_predicted = np.einsum("dkb,kb->db", sample_emb[:-1], errors)
        grad_context[:] = grad_predicted @ context_emb.T
        for row, values in zip(
            grad_input,
            (context_weights.T @ grad_predicted).reshape(len(grad_input), -1),
        ):
            row[:] = np.bincount(contexts.ravel(), values, len(row))
        return gradient

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's stacked embeddings and its predicted vector, with a 1 appended for the bias."""
        input_emb, context_weights, _ = self.unpack(weights)
        context_emb = input_emb.take(contexts, axis=1).reshape(
            context_weights.shape[1], -1
        )
        predicted = np.ones(
            (len(context_weights) + 1, contexts.shape[1]), weights.dtype
        )
        np.matmul(context_weights, context_emb, out=predicted[:-1])
        return context_emb, predicted

    def _normalised(
        self,
        output_emb: np.ndarray,
        group: int,
        predicted: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        start, end = self.groups[group : group + 2]
        logits = output_emb[start:end] @ predicted
        logits -= logits.max(axis=0)
        target_logits = logits[targets - start, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _build_alias_tables(
    probs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build Walker alias tables for O(1) sampling: each slot's acceptance probability and the offset to its alias."""
    accept_probs = probs * np.repeat(np.diff(offsets), np.diff(offsets))
    aliases = np.zeros(len(probs), np.int64)
    for start, end in pairwise(offsets):
        underfull = [slot for slot in range(start, end) if accept_probs[slot] < 1]
        overfull = [slot for slot in range(start, end) if accept_probs[slot] >= 1]
        while underfull and overfull:
            slot = underfull.pop()
            aliases[slot] = overfull[-1] - slot
            accept_probs[overfull[-1]] -= 1 - accept_probs[slot]
            if accept_probs[overfull[-1]] < 1:
                underfull.append(overfull.pop())
    return accept_probs, aliases
