"""The inverted multi-index (Babenko and Lempitsky 2012): a grid of cells from one codebook per half of a vector."""

from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets

_LLOYD_ITERATIONS = 8
_ROWS_AT_ONCE = 1024
_CALIBRATION_PAIRS = 4096


class Codebook(NamedTuple):
    centroids: np.ndarray

    def squared_distances(self, subvectors: np.ndarray) -> np.ndarray:
        """Return the squared distance to every centroid, minus the subvector's squared norm."""
        return np.square(self.centroids).sum(axis=1) - 2 * subvectors @ self.centroids.T

    def gaps(self, subvectors: np.ndarray) -> np.ndarray:
        """Return each subvector's squared distance to the boundary between its nearest centroid and every other."""
        distances = self.squared_distances(subvectors)
        nearest = self.centroids[distances.argmin(axis=1)]
        centroid_dists = self.squared_distances(nearest) + np.square(nearest).sum(
            axis=1, keepdims=True
        )
        return np.square(distances - distances.min(axis=1, keepdims=True)) / (
            4 * np.maximum(centroid_dists, 1e-18)
        )


class MultiIndex(NamedTuple):
    """Two-codebook index. A search probes every cell whose distance (the sum of both ``gaps``) is within ``reach``."""

    first: Codebook
    second: Codebook
    reach: float

    def gaps(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split_dim = self.first.centroids.shape[1]
        return self.first.gaps(unit_vectors[:, :split_dim]), self.second.gaps(
            unit_vectors[:, split_dim:]
        )

    def nearest_cells(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe for each vector (its own first, then by distance), and each vector's offsets.

        This is a vectorized multi-sequence traversal. With both codebooks sorted by gap, the frontier holds the first
        unvisited cell of each grid row, and each step visits the nearest cell on the frontier.
        """
        gaps = self.gaps(unit_vectors)
        row_codes, column_codes = (
            np.argsort(subspace_gaps, axis=1, kind="stable") for subspace_gaps in gaps
        )
        row_gaps, column_gaps = (
            np.sort(subspace_gaps, axis=1) for subspace_gaps in gaps
        )
        frontier = row_gaps[:, : (row_gaps <= self.reach).sum(axis=1).max()].copy()
        column_gaps = np.pad(column_gaps, ((0, 0), (0, 1)), constant_values=np.inf)
        next_column = np.zeros(frontier.shape, np.intp)
        active = np.arange(len(unit_vectors))
        query_ids = []
        cells = []
        while len(active):
            row = frontier[active].argmin(axis=1)
            in_radius = frontier[active, row] <= self.reach
            active, row = active[in_radius], row[in_radius]
            column = next_column[active, row]
            query_ids.append(active)
            cells.append(
                row_codes[active, row] * len(self.second.centroids)
                + column_codes[active, column]
            )
            next_column[active, row] = column + 1
            frontier[active, row] = (
                row_gaps[active, row] + column_gaps[active, column + 1]
            )
        query_ids = np.concatenate(query_ids)
        return np.concatenate(cells)[
            np.argsort(query_ids, kind="stable")
        ], lengths_to_offsets(np.bincount(query_ids))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fit_multi_index(
    sample: np.ndarray, n_codes: int, min_cosine: float, recall: float, seed: int
) -> MultiIndex:
    """Fit codebooks on a sample of unit vectors and calibrate the smallest search radius that achieves ``recall``.

    Calibration uses worst-case pairs exactly at ``min_cosine``, generated by rotating sampled vectors along
    directions drawn from the data. More similar pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    match_distance = np.sqrt(2 - 2 * min_cosine)
    halves = np.split(sample, [sample.shape[1] // 2], axis=1)
    index = MultiIndex(
        *(_fit_codebook(half, n_codes, match_distance, rng) for half in halves),
        reach=0.0
    )

    def compute_min_radius(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        gap_pairs = zip(index.gaps(queries), index.gaps(targets))
        return sum(
            query[np.arange(len(query)), target.argmin(axis=1)]
            for query, target in gap_pairs
        )

    radii = []
    for _ in range(_CALIBRATION_PAIRS // _ROWS_AT_ONCE):
        vectors, ends, starts = (rng.choice(sample, _ROWS_AT_ONCE) for _ in range(3))
        tangents = ends - starts + rng.normal(scale=1e-6, size=vectors.shape)
        tangents = normalize_rows(
            tangents - vectors * (tangents * vectors).sum(axis=1, keepdims=True)
        )
        rotated = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * tangents
        radii.append(
            np.minimum(
                compute_min_radius(vectors, rotated),
                compute_min_radius(rotated, vectors),
            )
        )
    return index._replace(
        reach=float(np.quantile(np.concatenate(radii), recall, method="higher"))
    )


def _fit_codebook(
    subvectors: np.ndarray, n_codes: int, min_distance: float, rng: np.random.Generator
) -> Codebook:
    """Run k-means, then deduplicate centroids within ``min_distance``, as a search would have to probe them all."""
    codebook = Codebook(rng.permutation(subvectors)[:n_codes])
    batches = np.split(subvectors, range(_ROWS_AT_ONCE, len(subvectors), _ROWS_AT_ONCE))
    for _ in range(_LLOYD_ITERATIONS):
        codes = np.concatenate(
            [codebook.squared_distances(batch).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook.centroids)
        sizes = np.bincount(codes, minlength=len(codebook.centroids))
        np.add.at(sums, codes, subvectors)
        codebook = Codebook(sums[sizes > 0] / sizes[sizes > 0, None])
    distinct_codes = [0]
    for code in range(1, len(codebook.centroids)):
        if (
            np.linalg.norm(
                codebook.centroids[distinct_codes] - codebook.centroids[code], axis=1
            ).min()
            > min_distance
        ):
            distinct_codes.append(code)
    return Codebook(codebook.centroids[distinct_codes])
