"""Inverted file index with product quantization, or IVF-PQ (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual from that
centroid is split into subvectors, each stored as the index of its nearest codeword.
"""

from dataclasses import dataclass

import numpy as np

CODEWORDS = 256
SUBSPACE_DIMENSIONS = 8

_LLOYD_STEPS = 8
_EXAMPLES_PER_CODEWORD = 32
_DISTANCE_BATCH_SIZE = 1 << 20


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between `points` (rows) and `others` (columns)."""
    distances = points @ (-2 * others.T)
    distances += (others**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def _split_row_blocks(points: np.ndarray, n_columns: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * n_columns // _DISTANCE_BATCH_SIZE + 1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = _split_row_blocks(points, len(centroids))
    return np.concatenate(
        [squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _deduplicate_points(points: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop points that are within `min_distance` of an earlier point."""
    blocks = _split_row_blocks(points, len(points))
    first_matches = [
        (squared_distances(block, points) <= min_distance**2 + 1e-9).argmax(axis=1)
        for block in blocks
    ]
    return points[np.concatenate(first_matches) == np.arange(len(points))]


def _k_means(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Refine the centroids with Lloyd's algorithm, dropping empty clusters."""
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, -(-vectors.shape[1] // SUBSPACE_DIMENSIONS), axis=1)


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ quantizer with one centroid per inverted list and one codebook per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_distance: float = 0.0
    ) -> "ProductQuantizer":
        """Fit up to `n_lists` centroids and the codebooks on randomly ordered unit vectors.

        Initial centroids are more than `min_distance` apart, to avoid placing a cluster boundary
        directly between near-duplicates.
        """
        centroids = _k_means(
            sample, _deduplicate_points(sample[:n_lists], min_distance)
        )
        sample = sample[: CODEWORDS * _EXAMPLES_PER_CODEWORD]
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            [_k_means(sub, sub[:CODEWORDS]) for sub in _split_subspaces(residuals)],
        )

    def probes(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's assigned inverted list and the lists to probe.

        A list is probed if its boundary is within `radius` of the vector. The boundary is the
        hyperplane halfway between that list's centroid and the vector's assigned centroid.
        """
        list_ids, probe_lists = [], []
        for block in _split_row_blocks(vectors, len(self.centroids)):
            distances = squared_distances(block, self.centroids)
            list_ids.append(distances.argmin(axis=1))
            centroid_distances = np.sqrt(
                squared_distances(self.centroids[list_ids[-1]], self.centroids).clip(0)
            )
            excess = distances - distances.min(axis=1, keepdims=True)
            probe_lists += map(
                np.flatnonzero, excess <= 2 * centroid_distances * radius + 1e-9
            )
        return np.concatenate(list_ids), probe_lists

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        subvectors = _split_subspaces(vectors - self.centroids[list_ids])
        codes = [
            _nearest_centroids(sub, codebook)
            for sub, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            sub - codebook[code]
            for sub, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def squared_distances_to_codes(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric squared distances from `queries` (rows) to one list's `codes` (columns).

        Each unquantized query gets a lookup table of distances to all codewords. The distance to a
        code is then the sum of one entry per subspace.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        subvectors = _split_subspaces(queries - self.centroids[list_id])
        for sub, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += squared_distances(codebook, sub).astype(np.float32)[code]
        return distances.T
