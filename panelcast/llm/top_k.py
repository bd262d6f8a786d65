"""Exact top-k search by integer inner product, over impact-ordered indexes (Anh and Moffat 2006)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import as_matrix, mark_run_starts
from panelcast.llm.frames import has_finite_components, search_in_blocks

_QUANTIZATION_LEVELS = 16
_MAX_EARLY_STOP_CHECKS = 12
_LONG = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component quantized to the integer ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & has_finite_components("embedding")
    )
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_vectors.select(
        F.col("vec_id").cast("long"), quantized.alias("embedding")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    queries_per_block: int = 4096,
    rows_per_shard: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches in ``corpus`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantize``. Each task indexes one shard and searches it for one block of queries,
    then the per-shard results are merged. Block and shard sizes affect performance but not the result.

    A query never matches its own id and returns all eligible rows if there are fewer than ``k``. Ties are broken by
    ascending id. Short and empty vectors are zero-padded. Duplicate rows count as separate hits, and queries with
    the same id share one result list. Values that overflow a long are clamped to its range. Empty input returns no
    rows. Other columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if block.num_rows and shard.num_rows:
            n_dims = max(
                1,
                *(
                    pc.list_value_length(t["embedding"]).to_numpy().max()
                    for t in (block, shard)
                )
            )
            index = ImpactIndex(
                np.asarray(shard["vec_id"]),
                as_matrix(shard["embedding"], n_dims, np.int64),
            )
            for query_id, query in zip(
                np.asarray(block["vec_id"]),
                as_matrix(block["embedding"], n_dims, np.int64),
            ):
                ids, scores = index.search(query, k, excluded_id=query_id)
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    queries = queries.select("vec_id", "embedding").distinct()
    # Duplicate rows land in the same shard. Keep at most k copies, since no result can contain more.
    occurrences = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    corpus = (
        corpus.groupBy("vec_id", "embedding")
        .count()
        .select("*", occurrences)
        .select("vec_id", "embedding")
    )
    schema = "query_id long, vec_id long, score long"
    shard_hits = search_in_blocks(
        queries, corpus, search_shard, schema, queries_per_block, rows_per_shard
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ImpactIndex:
    """Inverted index over one shard, with postings grouped into segments by dimension and quantized value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.longest = np.linalg.norm(vectors, axis=1).max()
        # The levels cover the typical range. Outliers are clipped to the outermost level, with a large rounding error.
        step = max(
            1.0,
            np.quantile(np.abs(vectors, dtype=float).max(axis=1), 0.99)
            / _QUANTIZATION_LEVELS,
        )
        levels = (
            np.rint(vectors / step)
            .clip(-_QUANTIZATION_LEVELS, _QUANTIZATION_LEVELS)
            .astype(np.int8)
        )
        self.rounding_error = np.linalg.norm(vectors - levels * step, axis=1)
        self.segments, dimensions, values = [], [], []
        for dimension, column in enumerate(levels.T):
            rows = np.argsort(column, kind="stable")
            segment_starts = np.flatnonzero(mark_run_starts(column[rows]))
            self.segments += np.split(rows, segment_starts[1:])
            dimensions += [dimension] * len(segment_starts)
            values += (column[rows[segment_starts]] * step).tolist()
        self.dimensions = np.array(dimensions)
        self.values = np.array(values)
        self.lengths = np.array([len(segment) for segment in self.segments])

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows in rank order."""
        candidates = self.possible_members(query, k, self.ids != excluded_id)
        ids = self.ids[candidates]
        scores = self.exact_scores(candidates, query)
        top_indices = np.lexsort((ids, ~scores))[:k]
        return ids[top_indices], scores[top_indices]

    def exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.longest * np.linalg.norm(query) < _LONG.max / 2:
            return self.vectors[rows] @ query
        return (
            (self.vectors[rows].astype(object) @ query.astype(object))
            .clip(_LONG.min, _LONG.max)
            .astype(np.int64)
        )

    def possible_members(
        self, query: np.ndarray, k: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return candidates for the top ``k``, scoring segments by descending absolute impact until few rows remain.

        A row's upper bound is its partial score, plus the largest remaining impact in each dimension, plus its
        quantization error (bounded by the Cauchy-Schwarz inequality). The row is pruned if that bound is below the
        exact scores of ``k`` other rows.
        """
        rows = np.flatnonzero(is_eligible)
        if len(rows) <= k:
            return rows
        impacts = query[self.dimensions] * self.values
        pending = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        floating_point_error = 1e-9 * np.abs(impacts).sum()
        margin = (
            np.linalg.norm(query) * self.rounding_error * (1 + 1e-9)
            + floating_point_error
        )
        partial_scores = np.zeros(len(self.ids))
        threshold = -np.inf
        while len(pending):
            n_segments = (
                np.searchsorted(
                    np.cumsum(self.lengths[pending]),
                    self.vectors.size / _MAX_EARLY_STOP_CHECKS,
                )
                + 1
            )
            batch, pending = pending[:n_segments], pending[n_segments:]
            postings = np.concatenate(
                [self.segments[segment] for segment in batch.tolist()]
            )
            partial_scores += np.bincount(
                postings,
                np.repeat(impacts[batch], self.lengths[batch]),
                len(partial_scores),
            )

            max_pending_impacts = np.zeros(len(query))
            np.maximum.at(
                max_pending_impacts, self.dimensions[pending], impacts[pending]
            )
            top_rows = rows[np.argpartition(partial_scores[rows], -k)[-k:]]
            threshold = max(threshold, self.exact_scores(top_rows, query).min())
            rows = rows[
                np.maximum(
                    partial_scores[rows] + margin[rows] + max_pending_impacts.sum(),
                    _LONG.min,
                )
                >= threshold
            ]
            if len(rows) * len(query) <= self.lengths[pending].sum():
                break
        return rows
