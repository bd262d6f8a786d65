"""Feature attribution for tree ensembles: impurity importance and Shapley values."""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from panelcast.models.trees import LEAF, Trees

_CELLS_PER_PASS = 2**16
_LEAVES_PER_GROUP, _ROWS_PER_TABLE = 2**11, 2**10
# Each additional feature quadruples the cost of a leaf's lookup table.
_MOST_TABULATED_FEATURES = 7
_COEFFICIENTS: dict[int, np.ndarray] = {}


def impurity_importance(trees: Trees, n_features: int) -> np.ndarray:
    """Return each feature's share of a tree's squared error reduction, averaged over trees with nonzero gain."""
    splits = (trees.feature != LEAF).nonzero()[0]
    tree_ids = np.arange(len(trees.sizes)).repeat(trees.sizes)[splits]
    left = trees.roots[tree_ids] + trees.left[splits]
    right = trees.roots[tree_ids] + trees.right[splits]
    gain = (
        trees.cover[left]
        / trees.cover[splits]
        * trees.cover[right]
        * (trees.value[left] - trees.value[right]) ** 2
    )
    gains = np.zeros((len(trees.sizes), n_features))
    np.add.at(gains, (tree_ids, trees.feature[splits]), gain)
    gains = gains[gains.any(axis=1)]
    return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gains), 1)


def shapley_values(trees: Trees, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Return cover-weighted Shapley values (Lundberg et al., 2020) of shape (rows, features), and the base value."""
    base, *leaves = _centred_leaves(trees, x.shape[1])
    return _mask_unused_features(_integrate_leaf_shap(x, *leaves), trees), base


def tabulated_shapley_values(trees: Trees, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Compute the same result as ``shapley_values`` for many rows, using per-leaf lookup tables.

    A leaf's contribution depends only on which of its intervals contain the row, so it is precomputed once per
    membership pattern. Only features on the leaf's path matter, and each omitted feature halves the pattern count.
    """
    n_rows, n_features = x.shape
    if n_rows > _ROWS_PER_TABLE:
        parts = [
            tabulated_shapley_values(trees, rows)
            for rows in np.array_split(x, -(-n_rows // _ROWS_PER_TABLE))
        ]
        return np.vstack([values for values, _ in parts]), parts[0][1]

    # Rank-encode values and thresholds so that a bound's rank can be used to look up the rows above it.
    ranks = np.empty((n_features, n_rows), np.int16)
    threshold_ranks = np.zeros(len(trees.feature))
    for feature, sorted_values in enumerate(np.sort(x, axis=0).T):
        splits = (trees.feature == feature).nonzero()[0]
        ranks[feature] = sorted_values.searchsorted(x[:, feature], side="right")
        threshold_ranks[splits] = sorted_values.searchsorted(
            trees.threshold[splits], side="right"
        )
    is_above = (ranks[:, None] > np.arange(n_rows + 1, dtype=np.int16)[:, None]).view(
        np.uint8
    )

    base, value, lower, upper, share = _centred_leaves(
        trees._replace(threshold=threshold_ranks), n_features
    )
    result = np.zeros((n_features, n_rows))
    is_on_path = np.isfinite(lower) | np.isfinite(upper)
    for leaves, used in _group_leaves_by_feature_count(is_on_path):
        flat_idx = leaves * n_features + used
        boxes = [field.take(flat_idx, mode="wrap") for field in (lower, upper, share)]
        if len(used) <= _MOST_TABULATED_FEATURES:
            result += _looked_up(is_above, used, value[leaves], *boxes)
            continue
        for run in _slice_by_feature_set(used):
            cols = used[:, run.start]
            result[cols] += _integrate_leaf_shap(
                ranks[cols].T, value[leaves[run]], *(arr.T[run] for arr in boxes)
            ).T
    return result.T, base


def _group_leaves_by_feature_count(
    is_on_path: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaves with the same number of path features, and those features with shape (features, leaves).

    Leaves with the same feature set are adjacent. Single-node trees are skipped.
    """
    order = np.lexsort(is_on_path.T)
    n_used = is_on_path.T.take(order, axis=1).sum(axis=0)
    for count in range(1, n_used.max() + 1):
        group = order[n_used == count]
        for start in range(0, len(group), _LEAVES_PER_GROUP):
            leaves = group[start : start + _LEAVES_PER_GROUP]
            flat_idx = (
                is_on_path.take(leaves, axis=0)
                .ravel()
                .nonzero()[0]
                .reshape(-1, count)
                .T.copy()
            )
            yield leaves, flat_idx - is_on_path.shape[1] * np.arange(len(leaves))


def _slice_by_feature_set(used: np.ndarray) -> Iterator[slice]:
    boundaries = (np.diff(used).any(axis=0).nonzero()[0] + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, used.shape[1]])


def _integrate_leaf_shap(
    x: np.ndarray,
    value: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    share: np.ndarray,
):
    """Sum the leaves' contributions to each row's Shapley values by evaluating every (leaf, row) pair."""
    n_rows, n_features = x.shape
    quadrature = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    columns = np.ascontiguousarray(x.T)
    result = np.zeros((n_features, n_rows))
    step = max(1, _CELLS_PER_PASS // max(x.size, 1))
    for leaves in (slice(start, start + step) for start in range(0, len(value), step)):
        inside = (
            (columns > lower[leaves, :, None]) & (columns <= upper[leaves, :, None])
        ).astype(float)
        inside_coef, common_coef, prob_ratio = _quadrature_terms(
            value[leaves], share[leaves], inside, quadrature
        )
        result += np.einsum("lfr,lfr->fr", inside_coef.mT @ prob_ratio, inside)
        result -= common_coef.ravel() @ prob_ratio.reshape(common_coef.size, n_rows)
    return result.T


def _looked_up(
    is_above: np.ndarray, used: np.ndarray, value: np.ndarray, *boxes: np.ndarray
) -> np.ndarray:
    """Sum the leaves' contributions into a (features, rows) array, using one lookup table per leaf.

    Each array in ``boxes`` has the same shape as ``used``. ``is_above[feature, bound, row]`` indicates whether the
    row exceeds the bound.
    """
    (lower, upper, share), n_features, (n_all_features, n_bounds, n_rows) = (
        boxes,
        len(used),
        is_above.shape,
    )
    coefficients = _pattern_coefficients(n_features)
    n_patterns = 2**n_features
    lower, upper = (
        np.array([lower, np.maximum(lower, upper)]).clip(0, n_rows).astype(np.intp)
        + used * n_bounds
    )
    products = np.empty((n_patterns, len(value)))
    patterns = np.zeros((len(value), n_rows), np.uint8)
    products[0], is_above = value, is_above.reshape(n_all_features * n_bounds, n_rows)
    for feature in range(n_features):
        np.multiply(
            products[: 2**feature],
            share[feature],
            out=products[2**feature : 2 ** (feature + 1)],
        )
    # A pattern is a bitmask with one bit per feature, set if the row falls in (lower, upper].
    for feature in reversed(range(n_features)):
        patterns += patterns
        patterns += is_above.take(lower[feature], axis=0)
        patterns -= is_above.take(upper[feature], axis=0)

    step = min(len(value), _CELLS_PER_PASS // (n_features * max(n_rows, n_patterns)))
    result = np.zeros((n_all_features, n_rows))
    ones = np.ones(step)
    offsets = (n_patterns * np.arange(step)).repeat(n_rows)
    for run in _slice_by_feature_set(used):
        total = np.zeros(n_rows * n_features)
        for leaves in (
            slice(start, min(start + step, run.stop))
            for start in range(run.start, run.stop, step)
        ):
            tables = products[:, leaves].T @ coefficients
            keys = patterns[leaves].ravel()
            contributions = tables.reshape(-1, n_features).take(
                keys + offsets[: len(keys)], axis=0, mode="wrap"
            )
            total += ones[: len(tables)] @ contributions.reshape(
                len(tables), len(total)
            )
        result[used[:, run.start]] += total.reshape(n_rows, n_features).T
    return result


def _pattern_coefficients(n_features: int) -> np.ndarray:
    """Return the cached coefficients for building a leaf's (patterns, features) lookup table.

    The table is linear in the products of the leaf's cover fractions over each feature subset. The coefficients come
    from expanding the integrand of ``_quadrature_terms``.
    """
    if n_features not in _COEFFICIENTS:
        total = np.zeros((2**n_features, 2**n_features, n_features))
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((n_features + 1) // 2)
        ):
            t = (point + 1) / 2
            # Indexed by whether the cover fraction is a factor, then by whether the row is inside the interval.
            factor, derivative = np.array([[0, t], [1 - t, 1 - t]]), np.array(
                [[0, 1], [-1, -1]]
            )
            for feature in range(n_features):
                factors = [
                    derivative if other == feature else factor
                    for other in reversed(range(n_features))
                ]
                total[:, :, feature] += weight / 2 * reduce(np.kron, factors)
        _COEFFICIENTS[n_features] = total.reshape(len(total), -1)
    return _COEFFICIENTS[n_features]


def _quadrature_terms(
    value: np.ndarray, share: np.ndarray, inside: np.ndarray, quadrature: tuple
) -> tuple:
    """Compute the terms of the Shapley integrand for each leaf and quadrature point.

    Returns the coefficient added for a feature whose interval contains the row, the coefficient subtracted for all
    features, and the probability of reaching the leaf relative to a row outside all of its intervals.

    If every feature is known with probability t, a leaf is reached with a probability that is a product
    of one linear factor per feature. A Shapley value is the integral over t of that product's partial
    derivative (Owen, 1972). Gauss-Legendre quadrature with half as many points as features is therefore exact.
    """
    t = (quadrature[0][:, None] + 1) / 2
    weight = quadrature[1][:, None] / 2
    outside_factor = share[:, None] * (1 - t)
    inside_factor = outside_factor + t
    # In log space, the product over features becomes a matrix multiplication.
    prob_ratio = np.exp(np.log(inside_factor / outside_factor) @ inside)
    common_coef = (
        value[:, None, None]
        * weight
        * outside_factor.prod(axis=2, keepdims=True)
        / (1 - t)
    )
    return common_coef / inside_factor, common_coef, prob_ratio


def _mask_unused_features(values: np.ndarray, trees: Trees) -> np.ndarray:
    return np.where(np.isin(np.arange(values.shape[1]), trees.feature), values, 0.0)


def _centred_leaves(trees: Trees, n_features: int) -> tuple:
    """Return the base value and ``_leaf_boxes``, with leaf values centred on the base and divided by the tree count."""
    value, lower, upper, share = _leaf_boxes(trees, n_features)
    base = trees.value[0] + (value - trees.value[0]) @ share.prod(axis=1) / len(
        trees.sizes
    )
    return float(base), (value - base) / len(trees.sizes), lower, upper, share


def _leaf_boxes(trees: Trees, n_features: int) -> list[np.ndarray]:
    """Return each leaf's value and, per feature, the lower bound, upper bound and cover fraction along its path."""
    root = node = trees.roots
    boxes, leaves = [
        np.full((len(node), n_features), initial) for initial in (-np.inf, np.inf, 1.0)
    ], []
    while len(node):
        is_leaf = trees.feature[node] == LEAF
        leaf_idx, splits = is_leaf.nonzero()[0], (~is_leaf).nonzero()[0]
        leaves.append(
            [
                trees.value[node[leaf_idx]],
                *(field.take(leaf_idx, axis=0) for field in boxes),
            ]
        )
        parent, parent_idx = node[splits], np.concatenate([splits, splits])
        children = root[splits] + np.array([trees.left[parent], trees.right[parent]])
        node, root, boxes = (
            children.ravel(),
            root[parent_idx],
            [field.take(parent_idx, axis=0) for field in boxes],
        )
        lower, upper, share = (field.ravel() for field in boxes)
        left, right = flat_idx = (
            n_features * np.arange(len(node)).reshape(children.shape)
            + trees.feature[parent]
        )
        upper[left] = np.minimum(upper[left], trees.threshold[parent])
        lower[right] = np.maximum(lower[right], trees.threshold[parent])
        share[flat_idx] *= trees.cover[children] / trees.cover[parent]
    return [np.concatenate(field) for field in zip(*leaves)]
