import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.embedding_dedup import measure_recall, find_near_duplicate_vectors
from panelcast.llm.multi_index import fit_multi_index, normalize_rows
from tests.llm.support import EMBEDDINGS_SCHEMA, reference_connected_components, table
from tests.support import assert_same_rows, sql, collect_tuples


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & np.equal.outer(
        labels, labels
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n_matches - 1, component_ids[i])
        for i, n_matches in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_nearest_cells_returns_cells_within_radius_sorted_by_distance():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(400, 9)))
    index = fit_multi_index(
        unit_vectors, n_codes=12, min_cosine=0.9, recall=0.99, seed=0
    )
    cells, offsets = index.nearest_cells(unit_vectors)
    for probed_cells, first_gaps, second_gaps in zip(
        np.split(cells, offsets[1:-1]), *index.gaps(unit_vectors)
    ):
        distances = np.add.outer(first_gaps, second_gaps).ravel()
        assert (
            probed_cells.tolist()
            == np.argsort(distances)[: (distances <= index.reach).sum()].tolist()
        )
    assert len(unit_vectors) < len(cells) < len(unit_vectors) * 12 * 12 / 10


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_vectors(unit_vectors[:1000], 0.9801, rng),
            rotate_vectors(unit_vectors[1000:], 0.9799, rng),
        ]
    )
    embeddings_df = table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    result_df = find_near_duplicate_vectors(embeddings_df)
    n_matches = np.array([n for _, n, _ in sorted(collect_tuples(result_df))])
    assert (
        not n_matches[1000:1500].any()
        and n_matches[:1000].tolist() == n_matches[1500:2500].tolist()
    )
    assert (
        measure_recall(embeddings_df, result_df, F.col("vec_id") < 1500)
        == n_matches[:1000].mean()
        > 0.97
    )


@pytest.mark.usefixtures("scattered")
def test_skewed_cells_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    dense_cluster = rotate_vectors(normalize_rows(np.ones((150, 8))), 0.99, rng)
    chain = [
        [math.cos(0.15 * step), 0, 0, 0, math.sin(0.15 * step), 0, 0, 0]
        for step in range(20)
    ]
    vectors = [
        *dense_cluster.tolist(),
        *chain,
        *[(3 * dense_cluster[0]).tolist()] * 30,
        *rng.normal(size=(200, 8)).tolist(),
    ]
    rows = [
        (-i, vector, int(i % 7 == 0 and i < 150)) for i, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), recall=1.0, block_size=40
    )
    assert_same_rows(collect_tuples(result_df), brute_force_dedup(rows))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        *((i, vector, 0) for i, vector in enumerate(invalid_vectors)),
        (20, [1.0], None),
        (21, [1.0], None),
    ]
    duplicates = [
        (31, [1e38, 0.0], 0),
        (30, [1e-38], 0),
        (30, [1e-38], 0),
        (None, [2.0, -0.0], 0),
        (32, [2.0, 0.0], 0),
    ]
    expected = [(i, 0, i) for i, _, _ in singletons] + [
        (i, 4, 30) for i, _, _ in duplicates
    ]
    assert_same_rows(
        collect_tuples(
            find_near_duplicate_vectors(
                table(spark, singletons + duplicates, EMBEDDINGS_SCHEMA)
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )


def test_sample_embedding_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        sql(sample_dir, "SELECT vec_id, embedding, label FROM embeddings").fetchall()
    )
    assert_same_rows(
        collect_tuples(queries.embedding_groups(spark, sample_dir)),
        [(*r, r[0] == r[2]) for r in expected],
    )
