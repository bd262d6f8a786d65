"""Distributed connected components, computed without collecting the graph on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import rebatch_by_group
from panelcast.session import stored


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of a task's edges and the smallest node in each one's local component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[root]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each row of ``nodes(node, first_id)`` with its connected component.

    Adds the component's minimum ``node`` as ``root`` and its minimum ``first_id`` as ``component_id``.

    ``edges(node, parent)`` must point to smaller nodes, as in the output of ``find_local_roots``. Parent merging and
    path compression alternate until every component is a star, which takes a number of iterations roughly
    logarithmic in its diameter (Kiveris et al. 2014). Neither step groups by parent, so a component may contain any
    fraction of the nodes.
    """
    forest = _merge_parents(edges)
    while not _is_flat(forest):
        forest = _merge_parents(_compress_paths(forest))
    node_roots = nodes.join(forest.select("node", "parent"), "node", "left")
    node_roots = stored(
        node_roots.select(*nodes.columns, F.coalesce("parent", "node").alias("root")),
        "roots",
    )
    component_ids = stored(
        node_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "components",
    )
    return node_roots.join(component_ids, "root").select(
        *node_roots.columns, "component_id"
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to the smallest of them. At most one row per node has ``is_own`` set."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(batches, ["node"]):
            children = np.asarray(batch["node"])
            nodes, roots = find_local_roots(children, np.asarray(batch["parent"]))
            merged = pa.record_batch(
                {"node": nodes, "parent": roots, "is_own": np.isin(nodes, children)}
            )
            yield merged.filter(nodes != roots)

    edges_by_child = (
        edges.select("node", "parent").repartition("node").sortWithinPartitions("node")
    )
    return stored(
        edges_by_child.mapInArrow(
            merge_partition, "node long, parent long, is_own boolean"
        ),
        "links",
    )


def _get_grandparents(forest: DataFrame) -> DataFrame:
    return forest.filter("is_own").select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    joined = forest.join(_get_grandparents(forest), "parent", "left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_flat(forest: DataFrame) -> bool:
    return (
        forest.filter("NOT is_own").isEmpty()
        and forest.join(_get_grandparents(forest), "parent", "left_semi").isEmpty()
    )
