"""Shingle sets, MinHash signatures, and the in-memory inverted-index join over the documents of one tile."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from claimflow.llm.arrays import (
    lengths_to_offsets,
    segment_sum,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from claimflow.llm.words import Words, deterministic_randoms, ngram_hashes, mix64

# Compute hashes in batches of about this size so that they stay in the CPU cache.
_MAX_HASHES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the Jaccard similarity of two documents' word shingles is at least ``min_percent``.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``; more similar pairs far less often.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair, from the binomial distribution."""
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    @property
    def prefix_matches(self) -> int:
        """Number of the ``min_matches`` matches guaranteed to fall in the prefixes of both documents."""
        return min(8, self.min_matches)

    @property
    def skipped_lists(self) -> int:
        """Number of a document's longest posting lists that are excluded from its prefix."""
        return self.min_matches - self.prefix_matches


def compute_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = Words.of([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingles = ngram_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, num_words in zip(words.bounds.tolist(), words.counts.tolist()):
        if num_words >= shingle_size:
            doc_shingles = np.sort(
                shingles[start : start + num_words - shingle_size + 1]
            )
            shingle_sets.append(doc_shingles[is_run_start(doc_shingles)])
        else:
            shingle_sets.append(
                mix64(
                    ngram_hashes(word_hashes[start : start + num_words], num_words)
                    + np.uint64(num_words)
                )
            )
    return shingle_sets


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Return one MinHash signature row per set. Each token is a hash of a coordinate and its MinHash value."""
    shingles = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = deterministic_randoms(num_hashes)[:, None] | 1
    min_hashes = np.zeros((num_hashes, len(shingle_sets)), np.uint64)
    batch_size = _MAX_HASHES_PER_BATCH // max(len(shingles), 1) + 1
    for start in range(0, num_hashes, batch_size):
        permuted = multipliers[start : start + batch_size] * shingles
        min_hashes[start : start + batch_size, non_empty] = np.minimum.reduceat(
            permuted, offsets[non_empty], axis=1
        )
    return np.ascontiguousarray(mix64(min_hashes ^ multipliers).T).view(np.int64)


def _count_prefix_collisions(
    tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each document, the number of prefix tokens it shares with each earlier document."""
    order = np.argsort(tokens, kind="stable")
    postings = offsets_to_parent_indices(offsets)[order]
    list_starts = np.searchsorted(tokens[order], tokens)
    positions = np.argsort(order)
    for doc_index in range(len(offsets) - 1):
        span = slice(offsets[doc_index], offsets[doc_index + 1])
        yield np.bincount(
            postings[
                concat_ranges(list_starts[span], positions[span] - list_starts[span])
            ],
            minlength=doc_index,
        )


class _ShingleSetIndex:
    """Shingle sets encoded as dense ids, so that one set can be compared with many in a single gather."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        unique_shingles, self._members = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        self._bounds = lengths_to_offsets(self._sizes)
        self._marks = np.zeros(len(unique_shingles), bool)

    def resembling(
        self, doc_index: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        shingle_ids = self._members[
            self._bounds[doc_index] : self._bounds[doc_index + 1]
        ]
        sizes = self._sizes[candidates]
        self._marks[shingle_ids] = True
        overlap = segment_sum(
            self._marks[self._members[concat_ranges(self._bounds[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[shingle_ids] = False
        return candidates[
            100 * overlap.astype(np.int64)
            >= min_percent * (len(shingle_ids) + sizes - overlap)
        ]


def cluster_tile(
    texts: Sequence[bytes],
    prefixes: Sequence[np.ndarray],
    sides: np.ndarray | None,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return, for each document, the index of the first document in its connected component.

    Candidates come from counting collisions in the posting lists of a document's prefix. Tokens with long
    lists are skipped, and compared only for those candidates. Candidates with enough signature matches are
    verified on their full shingle sets, most matches first, skipping any already in the same component.
    If ``sides`` is None, all pairs are considered. Otherwise only pairs from different sides are, so nothing
    is linked if one side is empty.
    """
    shingle_sets = compute_shingle_sets(texts, config.shingle_words)
    signatures = compute_signatures(shingle_sets, config.coordinates)
    shingle_index = _ShingleSetIndex(shingle_sets)
    roots = np.arange(len(texts))
    collision_counts = _count_prefix_collisions(
        np.concatenate(prefixes),
        lengths_to_offsets([len(prefix) for prefix in prefixes]),
    )
    for doc_index, collisions in enumerate(collision_counts):
        is_eligible = sides is None or sides[:doc_index] != sides[doc_index]
        candidates = np.flatnonzero((collisions >= config.prefix_matches) & is_eligible)
        match_counts = (signatures[candidates] == signatures[doc_index]).sum(axis=1)
        best_first = np.argsort(-match_counts, kind="stable")[
            : np.count_nonzero(match_counts >= config.min_matches)
        ]
        pending, batch_size = candidates[best_first], 1
        while len(pending):
            verified = shingle_index.resembling(
                doc_index, pending[:batch_size], config.min_percent
            )
            if len(verified):
                merged_roots = np.append(roots[verified], roots[doc_index])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
            pending = pending[batch_size:][
                roots[pending[batch_size:]] != roots[doc_index]
            ]
            batch_size = batch_size * 8
    return roots
