"""Hashed text features and a cumulative-link ordinal regression model.

All grades share one weight per feature, giving each text a single score. Ordered thresholds convert the score to
``P(grade >= g) = sigmoid(score - threshold[g])``, so the cumulative probabilities are monotonic in the grade.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, pairwise

import numpy as np

from claimflow.llm.arrays import (
    lengths_to_offsets,
    segment_sum,
    offsets_to_parent_indices,
    is_run_start,
)
from claimflow.llm.training import Parameters, optimize_with_adam
from claimflow.llm.words import (
    ALPHANUMERIC,
    Words,
    byte_class,
    ngram_hashes,
    hash_ranges,
)

BUCKET_BITS = 22
STEM_BYTES = (5, 7)

_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_NUM_STYLE_FEATURES = 4
_BATCH_ROWS = 4096
_BUCKET_MASK = (1 << BUCKET_BITS) - 1


@dataclass(frozen=True)
class Features:
    """A CSR sparse matrix with one row per text. Row i spans ``bounds[i]:bounds[i + 1]`` of the buckets and values."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, start: int, end: int) -> "Features":
        """Return the rows in ``[start, end)``."""
        span = slice(self.bounds[start], self.bounds[end])
        return Features(
            self.buckets[span],
            self.values[span],
            self.bounds[start : end + 1] - self.bounds[start],
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return segment_sum(weights.take(self.buckets) * self.values, self.bounds)


def _count_bucket_keys(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. A key has the text index in its high bits and the bucket in its low bits."""
    keys = np.sort(
        text_indices << BUCKET_BITS
        | np.maximum(hashes.view(np.int64) & _BUCKET_MASK, _NUM_STYLE_FEATURES)
    )
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _compute_style_features(
    words: Words, word_hashes: np.ndarray, punctuation: Words
) -> np.ndarray:
    """Compute document-level features: the ratios of repeated bigrams, uppercase words and punctuation, and brevity."""
    text_indices = offsets_to_parent_indices(words.bounds)
    word_counts = np.maximum(words.counts, 1)
    is_same_text = text_indices[:-1] == text_indices[1:]
    bigram_keys, bigram_counts = _count_bucket_keys(
        ngram_hashes(word_hashes, 2)[is_same_text], text_indices[1:][is_same_text]
    )
    last_letters = np.frombuffer(words.data, np.uint8)[words.ends - 1]
    style_features = [
        np.bincount(bigram_keys >> BUCKET_BITS, bigram_counts - 1, len(word_counts))
        / word_counts,
        segment_sum(
            (last_letters >= ord("A")) & (last_letters <= ord("Z")), words.bounds
        )
        / word_counts,
        punctuation.counts / (word_counts + punctuation.counts),
        1 / np.sqrt(word_counts),
    ]
    return 3 * np.array(style_features)


def extract_text_features(texts: Sequence[bytes]) -> Features:
    """Hash lowercased words, word prefixes and punctuation runs into feature buckets.

    The first few buckets are reserved for ``_compute_style_features``. A token's value is the square root of its
    relative frequency, so it does not depend on text length.
    """
    words = Words.of(texts, ALPHANUMERIC)
    punctuation = Words.of(texts, _PUNCTUATION)
    lowercased = words.data.lower()
    text_indices = offsets_to_parent_indices(words.bounds)
    word_hashes = hash_ranges(lowercased, words.starts, words.ends)
    key_counts = [
        _count_bucket_keys(word_hashes, text_indices),
        _count_bucket_keys(
            punctuation.hashes(), offsets_to_parent_indices(punctuation.bounds)
        ),
    ]
    for stem_length in STEM_BYTES:
        stem_hashes = hash_ranges(
            lowercased, words.starts, np.minimum(words.ends, words.starts + stem_length)
        )
        key_counts.append(_count_bucket_keys(stem_hashes + stem_length, text_indices))
    keys, counts = map(np.concatenate, zip(*key_counts))
    values = np.sqrt(
        counts / np.maximum(words.counts, punctuation.counts)[keys >> BUCKET_BITS]
    )

    keys = np.append(
        keys,
        np.arange(len(texts)) << BUCKET_BITS | np.arange(_NUM_STYLE_FEATURES)[:, None],
    )
    values = np.append(values, _compute_style_features(words, word_hashes, punctuation))
    order = np.argsort(keys, kind="stable")
    offsets = lengths_to_offsets(np.bincount(keys >> BUCKET_BITS))
    return Features(
        (keys[order] & _BUCKET_MASK).astype(np.int32),
        values[order].astype(np.float32),
        offsets,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log gaps after it into thresholds that are guaranteed to increase."""
    return np.cumsum(np.append(threshold_params[:1], np.exp(threshold_params[1:])))


def loss_and_gradients(
    parameters: Parameters, features: Features, labels: np.ndarray
) -> tuple[float, Parameters]:
    """Return the negative log-likelihood of 0-based labels and its gradients for ``weights`` and threshold ``steps``."""
    scores = features.dot(parameters["weights"])
    threshold_params = parameters["steps"]
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    p_at_least = _sigmoid(scores - cutpoints[labels])
    p_above = _sigmoid(scores - cutpoints[labels + 1])
    # Factor the probability of a grade as p_at_least * (1 - p_above) * width to avoid catastrophic cancellation.
    widths = -np.expm1(cutpoints[labels] - cutpoints[labels + 1])
    loss = (
        np.logaddexp(0, cutpoints[labels] - scores)
        + np.logaddexp(0, scores - cutpoints[labels + 1])
        - np.log(widths)
    )

    d_scores = np.repeat(p_at_least + p_above - 1, np.diff(features.bounds))
    d_widths = 1 / widths - 1
    d_cutpoints = np.bincount(labels, 1 - p_at_least + d_widths, len(cutpoints))
    d_cutpoints -= np.bincount(labels + 1, p_above + d_widths, len(cutpoints))
    return float(loss.sum()), {
        "weights": np.bincount(
            features.buckets, d_scores * features.values, len(parameters["weights"])
        ),
        "steps": np.cumsum(d_cutpoints[-2:0:-1])[::-1]
        * np.append(1, np.exp(threshold_params[1:])),
    }


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them, and weights for the buckets seen in training."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        ratings: np.ndarray,
        l1_penalty: float = 0.1,
        num_steps: int = 200,
    ) -> "OrdinalModel":
        """Fit by maximum likelihood with a smoothed L1 penalty, which favors a few predictive tokens over many weak ones."""
        grades, labels = np.unique(ratings, return_inverse=True)
        buckets = np.unique(features.buckets)
        compact_features = Features(
            np.searchsorted(buckets, features.buckets), features.values, features.bounds
        )
        parameters = {
            "weights": np.zeros(len(buckets)),
            "steps": np.zeros(len(grades) - 1),
        }
        num_batches = len(labels) // _BATCH_ROWS + 1
        batches = cycle(
            pairwise(np.linspace(0, len(labels), num_batches + 1, dtype=int))
        )

        def compute_batch_gradients() -> Parameters:
            (start, end), weights = next(batches), parameters["weights"]
            gradients = loss_and_gradients(
                parameters, compact_features.rows(start, end), labels[start:end]
            )[1]
            return gradients | {
                "weights": gradients["weights"]
                + l1_penalty / num_batches * weights / np.hypot(weights, 0.1)
            }

        if len(grades) > 1:
            optimize_with_adam(parameters, compute_batch_gradients, num_steps, rate=0.5)
        return cls(
            grades,
            _decode_thresholds(parameters["steps"]),
            buckets,
            parameters["weights"],
        )

    @cached_property
    def _all_weights(self) -> np.ndarray:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        return weights

    def at_least(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return ``P(grade >= g)`` with one row per text and one column per grade, plus a final column of zeros."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return _sigmoid(
            extract_text_features(texts).dot(self._all_weights)[:, None] - cutpoints
        )
