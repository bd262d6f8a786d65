"""Compact, lossless serialization of tree ensembles.

Thresholds and leaf values repeat across an ensemble's trees, so they are dictionary-encoded. A split node's cover is
recomputed as the sum of its children's, and its value is stored as a delta from their cover-weighted mean.
"""

import io

import numpy as np

from panelcast.models.trees import LEAF, Trees


def pack_trees(trees: Trees) -> bytes:
    is_leaf = trees.feature == LEAF
    splits = (~is_leaf).nonzero()[0]
    child_mean = _mean_of_children(
        trees, splits, trees.roots.repeat(trees.sizes)[splits]
    )
    arrays = {
        "sizes": trees.sizes,
        "feature": trees.feature,
        "left": np.diff(trees.left[splits], prepend=0),
        "right": np.diff(trees.right[splits], prepend=0),
        "cover": trees.cover[is_leaf],
        "correction": trees.value[splits].view(np.int64) - child_mean.view(np.int64),
    }
    for name, values in (
        ("threshold", trees.threshold[splits]),
        ("value", trees.value[is_leaf]),
    ):
        distinct, arrays[name] = np.unique(values.view(np.int64), return_inverse=True)
        arrays[f"distinct_{name}"] = np.diff(distinct, prepend=0)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **{name: _to_byte_planes(array) for name, array in arrays.items()}
    )
    return buffer.getvalue()


def unpack_trees(packed: bytes) -> Trees:
    with np.load(io.BytesIO(packed)) as archive:
        arrays = {name: _from_byte_planes(planes) for name, planes in archive.items()}
    feature = arrays["feature"]
    sizes = arrays["sizes"]
    n_nodes = len(feature)
    is_leaf = feature == LEAF
    root = (sizes.cumsum() - sizes).repeat(sizes)
    ids = np.arange(n_nodes) - root
    correction = np.zeros(n_nodes, np.int64)
    trees = Trees(
        feature,
        np.zeros(n_nodes),
        ids,
        ids.copy(),
        np.zeros(n_nodes),
        np.zeros(n_nodes, np.int64),
        sizes,
    )
    trees.left[~is_leaf], trees.right[~is_leaf] = (
        arrays["left"].cumsum(),
        arrays["right"].cumsum(),
    )
    trees.threshold[~is_leaf] = (
        arrays["distinct_threshold"].cumsum().view(float)[arrays["threshold"]]
    )
    trees.value[is_leaf] = (
        arrays["distinct_value"].cumsum().view(float)[arrays["value"]]
    )
    trees.cover[is_leaf], correction[~is_leaf] = arrays["cover"], arrays["correction"]

    levels, nodes = [], trees.roots
    while len(splits := nodes[~is_leaf[nodes]]):
        nodes = root[splits] + [trees.left[splits], trees.right[splits]]
        levels.append((splits, nodes))
    for splits, children in reversed(levels):
        trees.cover[splits] = trees.cover[children].sum(axis=0)
        child_mean = _mean_of_children(trees, splits, root[splits])
        trees.value[splits] = (child_mean.view(np.int64) + correction[splits]).view(
            float
        )
    return trees


def _mean_of_children(
    trees: Trees, splits: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    left = roots + trees.left[splits]
    right = roots + trees.right[splits]
    return trees.value[left] + (trees.value[right] - trees.value[left]) * (
        trees.cover[right] / trees.cover[splits]
    )


def _to_byte_planes(integers: np.ndarray) -> np.ndarray:
    """Zigzag-encode the integers and split them into one row per significant byte, which improves compression."""
    integers = integers.astype(np.int64)
    unsigned = ((integers << 1) ^ (integers >> 63)).astype("<u8")
    n_bytes = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
    return unsigned.view(np.uint8).reshape(-1, 8).T[:n_bytes].copy()


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    padded = np.zeros((planes.shape[1], 8), np.uint8)
    padded[:, : len(planes)] = planes.T
    unsigned = padded.view("<u8").ravel()
    return (unsigned >> 1).astype(np.int64) ^ -(unsigned & 1).astype(np.int64)
