"""Numerical routines for nearest-neighbor search: an inverted file (IVF) coarse quantizer and an early-pruning scan.

The scan follows Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (2023). After a random rotation, the first d of D dimensions account for
about d / D of any squared distance, so a candidate whose partial distance far exceeds that fraction can be pruned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_ROWS_PER_CENTROID = 12
_KMEANS_ITERATIONS = 12
_CALIBRATION_QUERIES = 256
_MAX_CELLS_PER_BATCH = 1 << 21


def _batch_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = _MAX_CELLS_PER_BATCH // max(cells_per_row, 1) + 1
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def _relative_distances(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances without each vector's own squared norm, which does not affect ranking."""
    return np.square(candidates).sum(axis=1) - 2 * vectors @ candidates.T


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    batches = _batch_slices(len(vectors), len(centroids))
    return np.concatenate(
        [
            _relative_distances(vectors[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all centroid indices for each vector, nearest first."""
    for batch in _batch_slices(len(vectors), len(centroids)):
        yield from np.argsort(
            _relative_distances(vectors[batch], centroids), axis=1, kind="stable"
        )


def _fit_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = find_nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, vectors)
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _calibrate_nprobe(
    vectors: np.ndarray, centroids: np.ndarray, target_recall: float, k: int = 10
) -> int:
    """Estimate how many inverted lists to probe for the target recall, using brute-force neighbors as ground truth."""
    assignments = find_nearest_centroids(vectors, centroids)
    queries = vectors[:_CALIBRATION_QUERIES]
    required_probes = []
    for centroid_order, neighbor_order in zip(
        rank_centroids(queries, centroids), rank_centroids(queries, vectors)
    ):
        required_probes += list(
            np.argsort(centroid_order)[assignments[neighbor_order[1 : k + 1]]] + 1
        )
    return math.ceil(np.quantile(required_probes, target_recall))


@dataclass(frozen=True)
class Quantizer:
    """IVF coarse quantizer: a random rotation about a center, the rotated centroids and the number of lists to probe."""

    center: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, target_recall: float
    ) -> "Quantizer":
        """Fit centroids on half of the sample's distinct vectors and calibrate the probe count on the held-out half."""
        rng = np.random.default_rng(0)
        rotation = np.linalg.qr(
            rng.standard_normal((sample.shape[1], sample.shape[1]))
        )[0]
        center = np.median(sample, axis=0)
        training, held_out = np.array_split(
            (rng.permutation(np.unique(sample, axis=0)) - center) @ rotation, 2
        )
        centroids = _fit_kmeans(
            training, max(1, min(num_lists, len(training) // _ROWS_PER_CENTROID))
        )
        nprobe = (
            _calibrate_nprobe(held_out, centroids, target_recall)
            if len(centroids) > 1
            else 1
        )
        return cls(center, rotation, centroids, nprobe)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Center and rotate the vectors. Pairwise distances are preserved."""
        return (vectors - self.center) @ self.rotation


@dataclass(frozen=True)
class Tile:
    """A batch of vectors from one inverted list: ids, rotated vectors in column blocks, and the original vectors."""

    ids: np.ndarray
    blocks: Sequence[np.ndarray]
    originals: np.ndarray

    def survivors(
        self, rotated_query: np.ndarray, radius: float, margin: float
    ) -> np.ndarray:
        """Return indices of rows that may be within ``radius`` of the query, pruning by a hypothesis test per block."""
        row_indices = np.arange(len(self.ids))
        partial_sq_dists = np.zeros(len(self.ids))
        dims_read = 0
        # Add a tolerance so that rounding error from the rotation cannot prune a candidate exactly at the radius.
        sq_radius = (radius + 1e-9 * (radius + np.linalg.norm(rotated_query))) ** 2
        if math.isinf(sq_radius) or math.isinf(margin):
            return row_indices
        for block in self.blocks:
            diffs = (
                block[row_indices]
                - rotated_query[dims_read : dims_read + block.shape[1]]
            )
            partial_sq_dists = partial_sq_dists + np.einsum("ij,ij->i", diffs, diffs)
            dims_read = dims_read + block.shape[1]
            is_candidate = partial_sq_dists <= sq_radius * min(
                1,
                dims_read
                / len(rotated_query)
                * (1 + margin / math.sqrt(dims_read)) ** 2,
            )
            row_indices = row_indices[is_candidate]
            partial_sq_dists = partial_sq_dists[is_candidate]
        return row_indices

    def nearest(
        self, row_indices: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the k nearest of the given rows, breaking ties by smaller id."""
        distances = np.sqrt(np.square(self.originals[row_indices] - query).sum(axis=1))
        top_k = np.lexsort([self.ids[row_indices], distances])[:k]
        return self.ids[row_indices[top_k]], distances[top_k]
