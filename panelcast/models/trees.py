"""Squared-error regression trees with exact splits, stored in flat arrays and grown level by level."""

from typing import NamedTuple

import numpy as np

from panelcast.models.splits import Level, best_weighted_cuts, gather, partition

LEAF = -1


class Trees(NamedTuple):
    """A tree ensemble stored in flat arrays that predicts the mean of its trees. ``sizes`` is each tree's node count.

    ``left`` and ``right`` are child indices within the node's tree, whose root is 0. A leaf has the
    feature ``LEAF`` and points to itself, so further traversal steps have no effect.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    sizes: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    def predict(self, x: np.ndarray) -> np.ndarray:
        values = self.leaf_values(x)
        return values.mean(axis=0).clip(values.min(axis=0), values.max(axis=0))

    def decisions_per_prediction(self) -> float:
        """Return the mean decision path length of the training rows, summed over all trees."""
        return float(
            (self.cover / self.cover[self.roots].repeat(self.sizes))[
                self.feature != LEAF
            ].sum()
        )

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for every tree and row. Feature values at or below the threshold go left."""
        roots = self.roots[:, None]
        rows = np.arange(len(x))
        node = roots.repeat(len(x), axis=1)
        while (feature := self.feature[node]).max(initial=LEAF) != LEAF:
            node = roots + np.where(
                x[rows, feature] <= self.threshold[node],
                self.left[node],
                self.right[node],
            )
        return self.value[node]


class Bag(NamedTuple):
    """Training data for one bagged ensemble. ``counts`` holds the bootstrap counts, with shape (trees, rows).

    Trees are grown in batches of ``per_pass``, and ``rng`` breaks ties between features.
    """

    x: np.ndarray
    target: np.ndarray
    counts: np.ndarray
    per_pass: int
    rng: np.random.Generator


def concat_trees(parts: list[Trees]) -> Trees:
    return Trees(*map(np.concatenate, zip(*parts)))


def split_trees_round_robin(trees: Trees, n_groups: int) -> list[Trees]:
    """Distribute the trees round-robin across ``n_groups`` ensembles."""
    group_ids = np.arange(len(trees.sizes)) % n_groups
    nodes = group_ids.repeat(trees.sizes).argsort(kind="stable")
    sizes = trees.sizes.reshape(-1, n_groups).T.copy()
    groups = np.split(nodes, sizes.sum(axis=1).cumsum()[:-1])
    return [
        Trees(*(field[idx] for field in trees[:-1]), tree_sizes)
        for idx, tree_sizes in zip(groups, sizes)
    ]


def grow_trees(
    roots: Level, target: np.ndarray, max_depth: int
) -> tuple[Trees, np.ndarray]:
    """Grow an independent tree from each of the ``roots``. Return the trees and each row's fitted value.

    Partitioning keeps a node's rows contiguous and sorted, so all nodes of a level are searched in one pass.
    """
    level = roots
    x = roots.x
    l2 = roots.l2
    sizes = roots.sizes
    tree_ids = roots.nodes
    scale, units = _to_fixed_point(target, sizes)
    totals = np.add.reduceat(units, roots.starts)
    value = totals / (sizes + l2) * scale
    fitted = value.repeat(sizes)
    side = np.empty(len(target), dtype=np.int8)
    levels, splits = [(tree_ids, value, sizes)], []

    for depth in range(max_depth):
        if depth:
            level = Level(x, partition(level.order, side), sizes, l2)
        is_split, feature, rank, boundary_values, n_left, left_sum = level.best_cuts(
            units, totals
        )
        split_nodes = is_split.nonzero()[0]
        rows = level.order[0]
        goes_right = gather(
            x.ranks, (feature * len(target)).repeat(sizes) + rows
        ) > rank.repeat(sizes)
        child_sizes = np.array([n_left, sizes - n_left]).take(split_nodes, axis=1)
        child_totals = np.array([left_sum, totals - left_sum]).take(split_nodes, axis=1)
        child_values = child_totals / (child_sizes + l2) * scale[tree_ids[split_nodes]]
        if depth + 1 < max_depth:
            side[rows], leaf_rows = (
                goes_right.view(np.int8),
                rows[(~is_split).repeat(sizes)],
            )
            side[leaf_rows], fitted[leaf_rows] = LEAF, value.repeat(sizes * ~is_split)
        else:
            values_by_side = value.repeat(2).reshape(-1, 2)
            values_by_side[split_nodes] = child_values.T
            fitted[rows] = gather(
                values_by_side, (2 * level.nodes).repeat(sizes) + goes_right
            )
        if not len(split_nodes):
            break
        sizes = child_sizes.ravel()
        totals = child_totals.ravel()
        value = child_values.ravel()
        tree_ids = np.concatenate([tree_ids[split_nodes]] * 2)
        levels.append((tree_ids, value, sizes))
        splits.append(
            (split_nodes, feature[split_nodes], *boundary_values[:, split_nodes])
        )

    return _assemble_trees(levels, splits), fitted


def grow_bagged_trees(bags: list[Bag], max_depth: int) -> list[Trees]:
    """Grow one ensemble per bag. Bags are batched together, but their results are independent.

    Each sampled row is processed once, with its bootstrap count as its sample weight.
    """
    orders, ranks, has_ties = zip(*map(_tile_sorted_rows, bags))
    columns, ranks = np.hstack(
        [np.tile(bag.x.T.copy(), bag.per_pass) for bag in bags]
    ), np.hstack(ranks)
    with_ties = {
        feature: ranks[feature] for feature in np.any(has_ties, axis=0).nonzero()[0]
    }
    offsets = np.cumsum([0, *(order.shape[1] for order in orders)])
    forests = [[] for _ in bags]

    def grow_batch(counts_by_bag: dict[int, np.ndarray]) -> Trees:
        (counts, units), roots = np.zeros((2, offsets[-1]), dtype=np.int64), []
        for bag_id, bag_counts in counts_by_bag.items():
            target = bags[bag_id].target
            rows = slice(offsets[bag_id], offsets[bag_id] + bag_counts.size)
            scale, units[rows] = _to_fixed_point(
                np.where(bag_counts, target, 0.0).ravel(),
                np.full(len(bag_counts), len(target)),
            )
            counts[rows], order = (
                bag_counts.ravel(),
                orders[bag_id][:, : bag_counts.size] + rows.start,
            )
            totals = (units[rows].reshape(bag_counts.shape) * bag_counts).sum(
                axis=1
            ) + 1j * bag_counts.sum(axis=1)
            roots.append(
                (
                    np.full(len(bag_counts), bag_id, np.int16),
                    scale,
                    order,
                    np.count_nonzero(bag_counts, axis=1),
                    totals,
                )
            )
        bag_ids, scale, order, sizes, totals = map(np.hstack, zip(*roots))
        side = np.where(counts, 0, LEAF).astype(np.int8)
        tree_ids = active_nodes = np.arange(len(sizes))
        levels, splits = [], []

        for depth in range(max_depth + 1):
            levels.append(
                (
                    tree_ids,
                    totals.real / totals.imag * scale[tree_ids],
                    totals.imag.astype(int),
                )
            )
            if depth == max_depth:
                break
            priorities = _draw_feature_priorities(bags, bag_ids[tree_ids], active_nodes)
            if not len(active_nodes):
                break
            order = partition(order, side)
            best_splits = best_weighted_cuts(
                counts, with_ties, order, units, sizes, totals[active_nodes], priorities
            )
            split_nodes, feature, split_pos, left_sum, rows, node_ids = best_splits
            parents = active_nodes[split_nodes]
            boundary_rows = gather(rows, np.array([split_pos, split_pos + 1]))
            splits.append(
                (
                    parents,
                    feature,
                    *gather(columns, feature * columns.shape[1] + boundary_rows),
                )
            )

            last_left = np.full(len(sizes), LEAF)
            n_right = sizes.cumsum()[split_nodes] - 1 - split_pos
            last_left[split_nodes] = split_pos
            last_left = gather(last_left, node_ids)
            side[rows] = (np.arange(len(rows)) > last_left).view(np.int8) | -(
                last_left == LEAF
            ).view(np.int8)
            # A child with only one distinct row is a leaf, so exclude it from the split search.
            sizes = np.concatenate([sizes[split_nodes] - n_right, n_right])
            side[gather(boundary_rows, (sizes == 1).nonzero()[0])] = LEAF
            active_nodes = (sizes > 1).nonzero()[0]
            sizes = sizes[active_nodes]
            tree_ids = np.concatenate([tree_ids[parents]] * 2)
            totals = np.concatenate([left_sum, totals[parents] - left_sum])
        return _assemble_trees(levels, splits)

    batches_by_bag = [
        np.split(bag.counts, range(bag.per_pass, len(bag.counts), bag.per_pass))
        for bag in bags
    ]
    for step in range(max(map(len, batches_by_bag))):
        counts_by_bag = {
            bag_id: batches[step]
            for bag_id, batches in enumerate(batches_by_bag)
            if step < len(batches)
        }
        trees, bag_starts = (
            grow_batch(counts_by_bag),
            np.cumsum([len(bag_counts) for bag_counts in counts_by_bag.values()])[:-1],
        )
        fields = [np.split(field, trees.roots[bag_starts]) for field in trees[:-1]]
        for bag_id, *bag_fields in zip(
            counts_by_bag, *fields, np.split(trees.sizes, bag_starts)
        ):
            forests[bag_id].append(Trees(*bag_fields))
    return [concat_trees(parts) for parts in forests]


def _tile_sorted_rows(bag: Bag) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's sort order and dense ranks, tiled for every tree in a batch, and whether it has ties."""
    order = bag.x.T.argsort(axis=1, kind="stable")
    n = len(bag.x)
    sorted_x = np.take_along_axis(bag.x.T, order, axis=1)
    ranks = np.zeros(order.shape, np.min_scalar_type(n))
    is_new_value = sorted_x[:, 1:] != sorted_x[:, :-1]
    np.put_along_axis(ranks, order[:, 1:], is_new_value.cumsum(axis=1), axis=1)
    tiled_order = (order[:, None] + n * np.arange(bag.per_pass)[:, None]).reshape(
        len(order), -1
    )
    return (
        np.ascontiguousarray(tiled_order),
        np.tile(ranks, bag.per_pass),
        ~is_new_value.all(axis=1),
    )


def _draw_feature_priorities(
    bags: list[Bag], bag_ids: np.ndarray, active_nodes: np.ndarray
) -> np.ndarray:
    """Return a random tie-breaker per feature and active node. Each bag draws for all of its nodes at this level."""
    n_nodes = np.bincount(bag_ids, minlength=len(bags))
    draw_idx = np.empty(len(bag_ids), dtype=np.intp)
    draw_idx[bag_ids.argsort(kind="stable")] = np.arange(len(bag_ids))
    draws = np.hstack(
        [bag.rng.random((bag.x.shape[1], count)) for bag, count in zip(bags, n_nodes)]
    )
    return draws.take(draw_idx[active_nodes], axis=1, mode="wrap")


def _to_fixed_point(
    target: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a scale per segment of rows, and ``target`` as integer multiples of it. Non-finite segments are zeroed.

    Fixed-point sums are exact, so equivalent splits tie exactly and a pure node has no gain.
    """
    sum_bound = np.maximum.reduceat(np.abs(target), sizes.cumsum() - sizes) * sizes
    if not np.isfinite(sum_bound).all():
        target = np.where(np.isfinite(sum_bound).repeat(sizes), target, 0.0)
    scale = np.ldexp(1.0, np.maximum(np.frexp(sum_bound)[1] - 52, -1000))
    return scale, np.rint(target / scale.repeat(sizes)).astype(np.int64)


def _assemble_trees(levels: list[tuple], splits: list[tuple]) -> Trees:
    """Build ``Trees`` from per-level nodes and splits. Each level lists all left children, then all right children."""
    tree_ids, value, cover = map(np.concatenate, zip(*levels))
    feature = np.full(len(tree_ids), LEAF)
    threshold = np.zeros(len(tree_ids))
    left = np.arange(len(tree_ids))
    right = np.arange(len(tree_ids))
    if splits:
        idx_in_level, split_features, lower, upper = map(np.concatenate, zip(*splits))
        n_nodes = np.array([len(level[0]) for level in levels])
        n_splits = n_nodes[1:] // 2
        midpoint = (lower + upper) / 2
        split_nodes = idx_in_level + (n_nodes.cumsum() - n_nodes)[:-1].repeat(n_splits)
        feature[split_nodes], threshold[split_nodes] = split_features, np.where(
            midpoint < upper, midpoint, lower
        )
        left[split_nodes] = (
            n_nodes[0]
            + np.arange(len(split_nodes))
            + (n_splits.cumsum() - n_splits).repeat(n_splits)
        )
        right[split_nodes] = left[split_nodes] + n_splits.repeat(n_splits)

    # Downcast to the smallest integer dtype so NumPy can use radix sort.
    nodes = tree_ids.astype(np.min_scalar_type(tree_ids.max())).argsort(kind="stable")
    sizes = np.bincount(tree_ids)
    idx_in_tree = np.empty_like(nodes)
    idx_in_tree[nodes] = np.arange(len(nodes)) - (sizes.cumsum() - sizes).repeat(sizes)
    fields = (feature, threshold, idx_in_tree[left], idx_in_tree[right], value, cover)
    return Trees(*(field[nodes] for field in fields), sizes)
