"""Exact split finding for all nodes at one depth of a batch of trees.

A split's score is the squared difference between its left sum and a proportional share of the node total, divided by
the product of the child weights. Targets are integers, so every sum is exact regardless of summation order.
"""

import numpy as np

# A feature is coarse (low-cardinality) if its distinct values and the combined histogram cells fit these limits.
_MAX_VALUES = 12
_MAX_CELLS = 128
_TINY = np.finfo(float).tiny
# A signed target sum needs 53 bits, which leaves this many bits of an int64 for a packed weight.
_WEIGHT_BITS = 11
# Rounding to float32 cannot reduce a score below this fraction of its exact value.
_NEAR_BEST_RATIO = 1 - 1e-5


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]``. Wrap mode is much faster than bounds checking."""
    return values.take(indices, mode="wrap")


def partition(order: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Stably partition each feature's row indices in ``order`` into side 0, then side 1, dropping all other rows."""
    sides = gather(side, order).ravel()
    return gather(
        order,
        np.concatenate(
            [(sides == s).nonzero()[0].reshape(len(order), -1) for s in (0, 1)], axis=1
        ),
    )


class Predictors:
    """Concatenated feature matrices, preprocessed once and shared by all trees trained on them.

    ``values`` and ``ranks`` have shape (features, rows); within a sample, equal values share a rank. ``order`` holds
    each sample's row indices sorted by each ``fine`` feature. Low-cardinality ``coarse`` features, such as weekday and
    month, use a histogram instead: ``cell`` encodes each row's combination of their values, and ``is_left``, with shape
    (coarse features, splits, cells), marks the cells that go to the left child.
    """

    def __init__(self, samples: list[np.ndarray]) -> None:
        self.values = np.ascontiguousarray(np.vstack(samples).T)
        self.sizes = np.array([len(x) for x in samples])
        order = np.hstack([x.T.argsort(axis=1, kind="stable") for x in samples])
        order += (self.sizes.cumsum() - self.sizes).repeat(self.sizes)
        sorted_x = np.take_along_axis(self.values, order, axis=1)
        self.ranks = np.zeros(order.shape, dtype=np.int32)
        np.put_along_axis(
            self.ranks,
            order[:, 1:],
            (sorted_x[:, 1:] != sorted_x[:, :-1]).cumsum(axis=1),
            axis=1,
        )

        coarse = []
        shape = []
        self.cell = np.zeros(order.shape[1], dtype=np.intp)
        self.coarse_values = np.zeros(
            (len(order), _MAX_VALUES), dtype=self.values.dtype
        )
        # Feature 0 is never coarse, because its sort order is also used to list each node's rows.
        for feature in range(len(order) - 1, 0, -1):
            distinct = np.unique(self.values[feature])
            if (
                len(distinct) <= min(_MAX_VALUES, _MAX_CELLS // np.prod(shape))
                and np.isfinite(distinct).all()
            ):
                ranks = distinct.searchsorted(self.values[feature])
                self.ranks[feature], self.coarse_values[feature, : len(distinct)] = (
                    ranks,
                    distinct,
                )
                self.cell = self.cell * len(distinct) + ranks
                coarse.append(feature)
                shape.append(len(distinct))
        cell_ranks = np.array(list(np.ndindex(*shape))).T
        self.is_left = (
            cell_ranks[:, None] <= np.arange(max(shape, default=1))[:, None]
        ).astype(float, order="C")
        self.fine = np.delete(np.arange(len(order)), coarse)
        self.coarse = np.array(coarse, dtype=np.intp)
        self.order = np.ascontiguousarray(order[self.fine])
        self.positions = np.arange(float(order.shape[1]))
        # Map each feature to its index in ``fine``, or to its negative index in ``coarse``.
        self.line = np.empty(len(order), dtype=np.intp)
        self.line[self.fine], self.line[self.coarse] = np.arange(
            len(self.fine)
        ), np.arange(-len(coarse), 0)


class Level:
    """Split search state for nodes of the given ``sizes``, stored contiguously in ``order``. Reusable across targets."""

    def __init__(
        self, x: Predictors, order: np.ndarray, sizes: np.ndarray, l2: float
    ) -> None:
        self.x = x
        self.order = order
        self.sizes = sizes
        self.l2 = l2
        self.nodes = np.arange(len(sizes))
        ends = sizes.cumsum()
        self.starts = ends - sizes
        self.lasts = ends - 1
        self.weight = sizes + 2.0 * l2
        offsets = self.starts - 1.0
        self.left_weight = x.positions[: ends[-1]] - (offsets - l2).repeat(sizes)
        denominator = self.weight.repeat(sizes)
        denominator -= self.left_weight
        denominator *= self.left_weight
        denominator[self.lasts] = np.inf
        self.scale = np.divide(1, denominator, out=denominator)

        self.slots = gather(x.cell, order[0])
        self.slots += (self.nodes * x.is_left.shape[2]).repeat(sizes)
        self.coarse_sizes = self._left_of_coarse_cuts(None)
        self.coarse_weight = self.coarse_sizes + offsets - (offsets - l2)
        denominator = self.coarse_weight * (self.weight - self.coarse_weight)
        self.coarse_scale = (
            (self.coarse_sizes > 0) & (self.coarse_sizes < sizes)
        ) / np.maximum(denominator, _TINY)

    def best_cuts(self, units: np.ndarray, totals: np.ndarray):
        """Find the best split for each node.

        Returns whether the gain is positive, the feature, the highest rank in the left child, the feature values on
        either side of the split, and the left child's size and sum. Ties go to the first split of the first feature.
        """
        x, mean = self.x, totals / self.weight
        sums = gather(units, self.order)
        coarse_sums = self._left_of_coarse_cuts(sums[0])
        coarse_scores = (
            np.square(coarse_sums - self.coarse_weight * mean) * self.coarse_scale
        )
        feature_scores = np.empty((len(x.values), len(mean)))
        feature_scores[x.coarse] = coarse_best = coarse_scores.max(axis=1)

        # Subtract the previous node's total to reset the cumulative sum at each node boundary.
        sums[:, self.starts[1:]] -= totals[:-1]
        sums.cumsum(axis=1, out=sums)
        candidates, node_ids, scores = self._contenders(
            sums, mean, coarse_best.max(axis=0, initial=_TINY)
        )
        feature_scores[x.fine] = fine_best = np.maximum.reduceat(
            scores, candidates.searchsorted(self.starts), axis=1
        )

        feature = feature_scores.argmax(axis=0)
        subset_idx = np.maximum(x.line[feature], 0)
        candidates = candidates[
            scores[subset_idx[node_ids], np.arange(len(candidates))]
            == fine_best[subset_idx[node_ids], node_ids]
        ]
        split_pos = candidates[candidates.searchsorted(self.starts)]
        flat_idx = subset_idx * self.order.shape[1] + split_pos
        boundary_idx = feature * len(x.cell) + gather(self.order, flat_idx + [[0], [1]])
        rank = gather(x.ranks, boundary_idx[0])
        values = gather(x.values, boundary_idx)
        n_left = split_pos - self.starts + 1
        left_sum = gather(sums, flat_idx)

        nodes = (x.line[feature] < 0).nonzero()[0]
        subset_idx = x.line[feature[nodes]]
        rank[nodes] = split_pos = coarse_scores[subset_idx, :, nodes].argmax(axis=1)
        n_left[nodes], left_sum[nodes] = (
            self.coarse_sizes[subset_idx, split_pos, nodes],
            coarse_sums[subset_idx, split_pos, nodes],
        )
        next_rank = (
            self.coarse_sizes[subset_idx, :, nodes] > n_left[nodes, None]
        ).argmax(axis=1)
        values[:, nodes] = x.coarse_values[feature[nodes], [split_pos, next_rank]]

        has_gain = (
            feature_scores.max(axis=0) * self.weight**2
            > self.l2 / (self.sizes + self.l2) * totals * totals
        )
        return has_gain, feature, rank, values, n_left, left_sum

    def _left_of_coarse_cuts(self, weights: np.ndarray | None) -> np.ndarray:
        """Sum ``weights`` (or count rows if None) left of each coarse split. Shape: (coarse features, splits, nodes)."""
        *shape, n_cells = self.x.is_left.shape
        histogram = np.bincount(self.slots, weights, len(self.sizes) * n_cells).astype(
            float, copy=False
        )
        return (
            self.x.is_left.reshape(-1, n_cells) @ histogram.reshape(-1, n_cells).T
        ).reshape(*shape, len(self.sizes))

    def _contenders(self, sums: np.ndarray, mean: np.ndarray, best_scores: np.ndarray):
        """Return candidate split positions for the fine features, with their node indices and exact scores.

        All features have the same weights at a given position, so the minimum and maximum left sums bound their
        scores. The highest bound is the best score, unless it falls between tied values, which no threshold can
        separate. In that case, score every position whose bound is at least the node's current ``best_scores`` entry.
        """
        expected_sum, bound = mean.repeat(self.sizes), sums.max(axis=0).astype(float)
        expected_sum *= self.left_weight
        bound -= expected_sum
        np.maximum(bound, expected_sum - sums.min(axis=0), out=bound)
        bound *= bound
        bound *= self.scale
        # A node with no gain yields its last position as its only candidate.
        bound[self.lasts] = _TINY
        offsets = (self.x.fine * len(self.x.cell))[:, None, None]

        def score_candidates(min_bound: np.ndarray):
            candidates = (bound >= min_bound.repeat(self.sizes)).nonzero()[0]
            ranks = gather(
                self.x.ranks,
                self.order.take(candidates + [[0], [1]], axis=1, mode="wrap") + offsets,
            )
            scores = (
                np.square(sums.take(candidates, axis=1) - expected_sum[candidates])
                * self.scale[candidates]
                * (ranks[:, 0] != ranks[:, 1])
            )
            return candidates, self.lasts.searchsorted(candidates), scores

        max_bound = np.maximum.reduceat(bound, self.starts)
        candidates, node_ids, scores = score_candidates(max_bound)
        np.maximum.at(best_scores, node_ids, scores.max(axis=0))
        return (
            (candidates, node_ids, scores)
            if (best_scores >= max_bound).all()
            else score_candidates(np.minimum(best_scores, max_bound))
        )


def best_weighted_cuts(counts, with_ties, order, units, sizes, totals, luck):
    """Find the best split for each node, using ``counts`` as sample weights.

    Returns the nodes with positive gain and their split features, positions and left sums, followed by all rows
    sorted by their node's split feature, and the node index of each row.

    The imaginary parts of ``totals`` and the left sums store weights. ``with_ties`` maps features with tied values to
    their ranks. ``luck`` holds the random priorities that break ties between features.
    """
    starts = sizes.cumsum() - sizes
    n_rows = order.shape[1]
    node_ids = np.arange(len(sizes)).repeat(sizes)
    weight = totals.imag.astype(np.int64)
    mean = totals.real / totals.imag
    centre = mean.astype(np.int64)
    sums, left_weights = _centred_sums(units, counts, order, node_ids, centre, weight)
    candidates = _find_candidate_splits(
        sums, left_weights, with_ties, order, node_ids, starts, weight
    )

    feature = candidates // n_rows
    left_weight = gather(left_weights, candidates).astype(np.int64)
    node = gather(node_ids, candidates - feature * n_rows)
    packed_sum = gather(sums, candidates) - gather(
        np.append(0, gather(sums, starts[1:] - 1)), node
    )
    left_sum = (packed_sum - left_weight >> _WEIGHT_BITS) + left_weight * gather(
        centre, node
    )
    scores = np.square(left_weight * gather(mean, node) - left_sum)
    scores *= 1 / ((gather(weight, node) - left_weight) * left_weight)
    best_scores = _max_per_node(scores, node, len(sizes))
    priority = (scores == gather(best_scores, node)) + gather(
        luck, feature * len(sizes) + node
    )
    best_idx = (
        (priority == gather(_max_per_node(priority, node, len(sizes)), node))
        & (scores > 0)
    ).nonzero()[0]
    first_best_idx = np.full(len(sizes), len(candidates))
    np.minimum.at(first_best_idx, gather(node, best_idx), best_idx)

    split_nodes = best_scores.nonzero()[0]
    node_features = np.zeros(len(sizes), dtype=np.intp)
    selected = first_best_idx[split_nodes]
    node_features[split_nodes] = feature = feature[selected]
    rows = gather(order, gather(node_features * n_rows, node_ids) + np.arange(n_rows))
    return (
        split_nodes,
        feature,
        candidates[selected] - feature * n_rows,
        left_sum[selected] + 1j * left_weight[selected],
        rows,
        node_ids,
    )


def _centred_sums(
    units, counts, order, node_ids, centre, weight
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted cumulative sums of deviations from each node's ``centre``, and each split's left weight.

    Weights are packed into the low bits of the sums, so one pass computes both unless a node's weight overflows them.
    """
    packed = np.empty_like(units)
    weight_offsets = weight.cumsum() - weight
    deviations = gather(units, order[0]) - gather(centre, node_ids)
    packed[order[0]] = ((deviations << _WEIGHT_BITS) + 1) * gather(counts, order[0])
    sums = gather(packed, order)
    sums.cumsum(axis=1, out=sums)
    if weight.max() >= 2**_WEIGHT_BITS:
        return sums, gather(counts, order).cumsum(axis=1) - gather(
            weight_offsets, node_ids
        )
    left_weights = sums.astype(np.int16)
    left_weights -= gather(weight_offsets.astype(np.int16), node_ids)
    left_weights &= 2**_WEIGHT_BITS - 1
    return sums, left_weights


def _find_candidate_splits(
    sums, left_weights, with_ties, order, node_ids, starts, weight
) -> np.ndarray:
    """Return the flat indices of splits that could be the best in their node, based on approximate float32 scores."""
    scores = sums.astype(np.float32)
    denominator = left_weights.astype(np.float32)
    total_weight = gather(weight.astype(np.float32), node_ids)
    total_weight[starts - 1] = np.inf
    denominator *= total_weight - denominator
    scores *= scores
    # Reserve zero for invalid splits: at the end of a node, or between tied values.
    scores += 1
    scores /= denominator
    for feature, ranks in with_ties.items():
        sorted_ranks = gather(ranks, order[feature])
        scores[feature, :-1] *= sorted_ranks[:-1] != sorted_ranks[1:]

    # Centres are truncated to integers, so each sampled row adds less than two units of error to the sums.
    max_error = 2.0 ** (_WEIGHT_BITS + 1) * int(weight.sum())
    cutoff = (
        _NEAR_BEST_RATIO
        * np.sqrt(_max_per_node(scores.max(axis=0), node_ids, len(starts)))
        - 2 * max_error
    )
    return (
        (scores > gather(np.square(np.maximum(cutoff, 0)), node_ids))
        .ravel()
        .nonzero()[0]
    )


def _max_per_node(values: np.ndarray, node_ids: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the maximum of ``values`` for each node, floored at zero."""
    maxima = np.zeros(n_nodes, dtype=values.dtype)
    np.maximum.at(maxima, node_ids, values)
    return maxima
