"""Nearest-neighbor scan that compares blocks of dimensions and prunes candidates early with a hypothesis test.

After a random rotation, the fraction of any squared distance in the first ``d`` of ``D`` coordinates follows the
Beta(d/2, (D-d)/2) distribution. If a partial squared distance exceeds a high quantile of that fraction times the
squared search radius, the hypothesis that the candidate is within the radius is rejected (based on Gao and Long 2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Below this fraction of remaining pairs, indexing them directly is cheaper than an all-pairs matrix product.
_SPARSE_FRACTION = 0.1
_QUERIES_PER_STEP, _VECTORS_PER_STEP = 256, 1024
_VALUES_PER_STEP = 1 << 21
# Tolerance for rounding error in the matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12
_GRID_SIZE = 20_000


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices, up to rounding error."""
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def distance_fraction_quantile(
    scanned_dims: int, total_dims: int, significance: float
) -> float:
    """Return the ``1 - significance`` quantile of the squared-distance fraction in ``scanned_dims`` rotated axes."""
    if scanned_dims >= total_dims or not significance:
        return 1.0
    # Substituting fraction = sin(angle)**2 removes the singularities from the density.
    angles = (np.arange(_GRID_SIZE) + 0.5) * np.pi / (2 * _GRID_SIZE)
    log_density = (scanned_dims - 1) * np.log(np.sin(angles)) + (
        total_dims - scanned_dims - 1
    ) * np.log(np.cos(angles))
    cumulative = np.exp(log_density - log_density.max()).cumsum()
    return float(
        np.sin(angles[cumulative.searchsorted((1 - significance) * cumulative[-1])])
        ** 2
    )


@dataclass(frozen=True)
class DimensionScan:
    """A scan defined by a rotation about ``centre`` and each column block's end offset and pruning threshold."""

    centre: np.ndarray
    rotation: np.ndarray
    ends: list[int]
    limits: list[float]

    @classmethod
    def of(
        cls, centre: np.ndarray, block_size: int, significance: float, seed: int
    ) -> DimensionScan:
        """Create a scan in which each test prunes a true neighbor with probability at most ``significance``."""
        total_dims = len(centre)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((total_dims, total_dims))
        )[0]
        ends = [*range(block_size, total_dims, block_size), total_dims]
        return cls(
            centre,
            rotation,
            ends,
            [distance_fraction_quantile(end, total_dims, significance) for end in ends],
        )

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate the vectors and split their dimensions into blocks, each contiguous in memory."""
        return list(
            map(
                np.ascontiguousarray,
                np.hsplit((vectors - self.centre) @ self.rotation, self.ends[:-1]),
            )
        )

    def survivors(
        self, queries: list[np.ndarray], vectors: list[np.ndarray], radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of the pairs that pass every test. Both inputs are column blocks."""
        tolerance = _ROUNDING_TOLERANCE * (
            sum((block**2).sum(axis=1) for block in queries) + radii**2
        )
        stages = zip(
            queries,
            vectors,
            (limit * radii**2 + tolerance for limit in self.limits),
            strict=True,
        )
        partial_dists, is_candidate = 0.0, True
        for query_block, vector_block, bounds in stages:
            partial_dists = partial_dists + squared_distances(query_block, vector_block)
            is_candidate = is_candidate & (partial_dists <= bounds[:, None])
            if is_candidate.mean() < _SPARSE_FRACTION:
                break
        (query_idx, vec_idx), partial_dists = (
            is_candidate.nonzero(),
            partial_dists[is_candidate],
        )
        for query_block, vector_block, bounds in stages:
            partial_dists += (
                (query_block[query_idx] - vector_block[vec_idx]) ** 2
            ).sum(axis=1)
            is_candidate = partial_dists <= bounds[query_idx]
            query_idx = query_idx[is_candidate]
            vec_idx = vec_idx[is_candidate]
            partial_dists = partial_dists[is_candidate]
        return query_idx, vec_idx

    def nearest(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        exclude_idx: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, vector indices and exact distances for each query's top ``k`` within its radius.

        Each query skips the vector at its ``exclude_idx`` entry, and ties are broken by lowest vector index.
        The search radius shrinks as closer vectors are found.
        """
        blocks = self.column_blocks(vectors)
        radii = radii.copy()
        results = []
        for query_start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(query_start, query_start + _QUERIES_PER_STEP)
            query_blocks = self.column_blocks(queries[batch])
            top_k, start = (
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros(0),
            ), 0
            while start < len(vectors):
                # Start with small steps to establish a radius for queries that have no initial bound.
                stop = start + min(start + 4 * k, _VECTORS_PER_STEP)
                query_idx, vec_idx = self.survivors(
                    query_blocks, [block[start:stop] for block in blocks], radii[batch]
                )
                not_self = exclude_idx[query_start + query_idx] != start + vec_idx
                query_idx = query_start + query_idx[not_self]
                vec_idx = start + vec_idx[not_self]
                candidates = (
                    query_idx,
                    vec_idx,
                    _pair_distances(queries, query_idx, vectors, vec_idx),
                )
                top_k, start = (
                    _keep_nearest(
                        *map(np.concatenate, zip(top_k, candidates, strict=True)),
                        radii,
                        k,
                    ),
                    stop,
                )
            results.append(top_k)
        return tuple(map(np.concatenate, zip(*results, strict=True)))


def _pair_distances(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, vec_idx: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(query_idx)),
        1 + len(query_idx) * queries.shape[1] // _VALUES_PER_STEP,
    )
    return np.sqrt(
        np.concatenate(
            [
                ((queries[query_idx[b]] - vectors[vec_idx[b]]) ** 2).sum(axis=1)
                for b in batches
            ]
        )
    )


def _keep_nearest(
    query_idx: np.ndarray,
    vec_idx: np.ndarray,
    distances: np.ndarray,
    radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Keep each query's top ``k`` pairs within its radius, shrinking ``radii`` in place to the k-th distance, if any."""
    order = np.lexsort((vec_idx, distances, query_idx))
    order = order[distances[order] <= radii[query_idx[order]]]
    rank = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
    kth, top_k = order[rank == k - 1], order[rank < k]
    radii[query_idx[kth]] = distances[kth]
    return query_idx[top_k], vec_idx[top_k], distances[top_k]
