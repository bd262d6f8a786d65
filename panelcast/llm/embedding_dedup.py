"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index and exact verification."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    as_matrix,
    flatten_lists,
    to_list_array,
    rebatch_by_group,
)
from panelcast.llm.components import assign_component_ids, find_local_roots
from panelcast.llm.frames import has_finite_components, search_in_blocks
from panelcast.llm.multi_index import MultiIndex, fit_multi_index, normalize_rows
from panelcast.session import stored

_VECTORS_PER_CELL = 64
_SAMPLES_PER_CENTROID = 16
_ROWS_PER_BATCH = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.99,
    sample_size: int = 2**15,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` and ``component_id``, the smallest id in its connected component.

    Two rows are linked if they have the same ``label`` and their cosine similarity, in double precision, is at least
    ``min_cosine``. The codebooks are fitted on at most ``sample_size`` vectors, but every vector is indexed and
    probes enough cells to reach ``recall`` for pairs exactly at the threshold; see ``measure_recall``. Identical
    vectors are deduplicated before the search. Oversized cells are compared exhaustively, in blocks of about
    ``block_size`` spread across tasks.

    A row has no links if its label or vector is null, or the vector is empty, zero, or has a null or non-finite
    component. Short vectors are zero-padded. Duplicate rows are linked to each other. A row with a null id can be
    linked, but does not supply the component id. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    dedup_keys = ["digest", "label", "embedding"]
    rows = vectors.select(
        "vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("digest")
    )
    nodes = (
        rows.filter(_is_comparable())
        .groupBy(dedup_keys)
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_rows"))
    )
    nodes = stored(
        nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors"
    )
    n_nodes, dim = nodes.select(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_nodes:
        return rows.select(
            "vec_id",
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
        )

    dim = max(dim, 2)
    sampled_nodes = nodes.filter(
        F.pmod("digest", F.lit(max(1, n_nodes // (2 * sample_size)))) == 0
    )
    sample = _to_unit_vectors(
        sampled_nodes.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow(),
        dim,
    )
    n_centroids = max(
        1,
        min(
            math.isqrt(n_nodes // _VECTORS_PER_CELL) + 1,
            len(sample) // _SAMPLES_PER_CENTROID,
        ),
    )
    index = fit_multi_index(sample, n_centroids, min_cosine, recall, seed)
    edges = stored(
        _verify_candidates(
            _assign_tiles(_with_cells(nodes, index, dim), block_size), min_cosine, dim
        ),
        "vector-links",
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = assign_component_ids(
        nodes.select("node", "first_id"), edges.filter("node != parent")
    ).drop("first_id", "root")
    node_components = nodes.join(components, "node").join(degrees, "node", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("n_rows") - 1, F.lit(0)
    )
    return rows.join(
        stored(node_components, "vector-components"), dedup_keys, "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def measure_recall(
    vectors: DataFrame, results: DataFrame, is_query: Column, min_cosine: float = 0.98
) -> float:
    """Return the fraction of the queries' true links counted in ``results`` from ``find_near_duplicate_vectors``.

    Rows matching ``is_query`` are compared with all rows by brute force. Ids must be unique. Returns 1 if there are
    no true links.
    """
    rows = vectors.filter(_is_comparable())
    dim = rows.select(F.max(F.size("embedding"))).first()[0] or 1

    def count_links(block: pa.Table, shard: pa.Table) -> pa.Table:
        is_link = (
            _to_unit_vectors(block, dim) @ _to_unit_vectors(shard, dim).T >= min_cosine
        )
        is_link &= np.equal.outer(
            np.asarray(block["label"]), np.asarray(shard["label"])
        )
        is_link &= np.not_equal.outer(
            np.asarray(block["vec_id"]), np.asarray(shard["vec_id"])
        )
        return pa.table({"n_links": [np.count_nonzero(is_link)]})

    queries, rows = (
        df.select("vec_id", "label", "embedding")
        for df in (rows.filter(is_query), rows)
    )
    true_links = search_in_blocks(
        queries, rows, count_links, "n_links long", 1024, 8192
    )
    found_links = results.join(queries, "vec_id", "left_semi")
    n_true, n_found = (
        links.select(F.sum("n_links")).first()[0] for links in (true_links, found_links)
    )
    return n_found / n_true if n_true else 1.0


def _is_comparable() -> Column:
    return (
        F.col("label").isNotNull()
        & has_finite_components("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return normalize_rows(as_matrix(rows["embedding"], dim, np.float64))


def _with_cells(nodes: DataFrame, index: MultiIndex, dim: int) -> DataFrame:
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(as_matrix(vectors, dim, np.float64))
        blocks = np.split(
            unit_vectors, range(_ROWS_PER_BATCH, len(unit_vectors), _ROWS_PER_BATCH)
        )
        return pa.concat_arrays(
            [to_list_array(*index.nearest_cells(block)) for block in blocks]
        )

    cells = F.arrow_udf(find_nearest_cells, "array<long>")("embedding")
    return stored(
        nodes.select("node", "n_rows", "label", "embedding", cells.alias("cells")),
        "indexed-vectors",
    )


def _assign_tiles(nodes: DataFrame, block_size: int) -> DataFrame:
    """Assign each vector to its nearest cell as a candidate (``is_resident``) and to every cell it probes as a query.

    To handle skew, an oversized cell is split into a grid of tiles, one per pair of query block and candidate block.
    """
    candidates = nodes.withColumns(
        {"cell": F.col("cells")[0], "is_resident": F.lit(True)}
    )
    queries = nodes.withColumn("cell", F.explode("cells")).withColumn(
        "is_resident", F.lit(False)
    )
    oversized_cells = queries.groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("cell") == F.col("cells")[0]) / block_size).alias(
            "resident_blocks"
        ),
        F.ceil(F.count("*") / block_size).alias("visitor_blocks"),
    )
    oversized_cells = stored(
        oversized_cells.filter("visitor_blocks > 1"), "crowded-cells"
    )
    entries = candidates.unionByName(queries).join(
        oversized_cells, ["label", "cell"], "left"
    )
    entries = entries.fillna(1, ["resident_blocks", "visitor_blocks"]).filter(
        "resident_blocks > 0"
    )

    def explode_block_ids(n_blocks_col: str, is_hashed_side: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), n_blocks_col) + 1)
        return F.explode(
            F.when(is_hashed_side, hashed_block).otherwise(
                F.sequence(F.lit(1), n_blocks_col)
            )
        )

    entries = entries.withColumn(
        "resident_block", explode_block_ids("resident_blocks", F.col("is_resident"))
    )
    entries = entries.withColumn(
        "visitor_block", explode_block_ids("visitor_blocks", ~F.col("is_resident"))
    )
    return entries.drop("resident_blocks", "visitor_blocks")


def _verify_candidates(entries: DataFrame, min_cosine: float, dim: int) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``n_links`` in that tile and its local root as ``parent``."""
    tile_keys = ["cell", "label", "resident_block", "visitor_block"]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_group(batches, tile_keys):
            if edges := list(_find_tile_edges(batch, tile_offsets, min_cosine, dim)):
                yield pa.record_batch(
                    list(np.concatenate(edges, axis=1)), ["node", "parent", "n_links"]
                )

    entries_by_tile = entries.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "is_resident"
    )
    return entries_by_tile.mapInArrow(
        verify_partition, "node long, parent long, n_links long"
    )


def _find_tile_edges(
    entries: pa.RecordBatch, tile_offsets: np.ndarray, min_cosine: float, dim: int
) -> Iterator[np.ndarray]:
    """Yield the linked nodes of each tile with their local roots and link counts.

    A pair found in both directions is counted only where the smaller node is the query.
    """
    node, n_rows, is_candidate = (
        np.asarray(entries[name]) for name in ("node", "n_rows", "is_resident")
    )
    unit_vectors, (cells, cell_offsets) = _to_unit_vectors(entries, dim), flatten_lists(
        entries["cells"]
    )
    nearest_cell = cells[cell_offsets[:-1]]
    n_cells = cells.max() + 1
    probe_keys = (
        np.repeat(np.arange(len(node)), np.diff(cell_offsets)) * n_cells + cells
    )
    for start, stop in pairwise(tile_offsets.tolist()):
        split = stop - np.count_nonzero(is_candidate[start:stop])
        is_link = unit_vectors[start:split] @ unit_vectors[split:stop].T >= min_cosine
        query_idx, candidate_idx = np.nonzero(
            is_link & np.not_equal.outer(node[start:split], node[split:stop])
        )
        if not len(query_idx):
            continue
        query_idx = query_idx + start
        candidate_idx = candidate_idx + split
        is_mutual = np.isin(
            candidate_idx * n_cells + nearest_cell[query_idx],
            probe_keys[cell_offsets[split] : cell_offsets[stop]],
        )
        edges = np.stack([query_idx, candidate_idx])[
            :, ~is_mutual | (node[query_idx] < node[candidate_idx])
        ]
        linked_nodes, roots = find_local_roots(*node[edges])
        n_links = np.bincount(
            np.searchsorted(linked_nodes, node[edges].ravel()),
            n_rows[edges[::-1]].ravel(),
        )
        yield np.stack([linked_nodes, roots, n_links.astype(np.int64)])
