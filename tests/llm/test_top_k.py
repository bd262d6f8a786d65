import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelcast.llm import queries
from panelcast.llm.queries_sql import NEAREST_VECTORS
from panelcast.llm.top_k import ImpactIndex, quantize, top_k
from tests.llm.support import EMBEDDINGS_SCHEMA, table
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def brute_force_top_k(query_id: int, query, rows, k: int) -> list[tuple]:
    scores = [
        (i, sum(int(a) * int(b) for a, b in zip(query, vector)))
        for i, vector in rows
        if i != query_id
    ]
    scores = [(i, min(max(score, -(2**63)), 2**63 - 1)) for i, score in scores]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(deadline=None)
@given(
    arrays(
        np.int64, (30, 4), elements=st.integers(-3, 3) | st.integers(-(2**40), 2**40)
    ),
    st.integers(1, 31),
)
def test_index_search_returns_exact_top_k(vectors, k):
    ids, scores = ImpactIndex(np.arange(30), vectors).search(
        vectors[0], k, excluded_id=0
    )
    assert list(zip(ids, scores)) == brute_force_top_k(
        0, vectors[0], enumerate(vectors), k
    )


def test_index_prunes_most_rows_before_exact_scoring():
    vectors = (
        np.random.default_rng(0).normal(scale=128, size=(4000, 64)).astype(np.int64)
    )
    candidates = ImpactIndex(np.arange(4000), vectors).possible_members(
        vectors[0], 10, np.ones(4000, bool)
    )
    assert (
        set(np.argsort(vectors @ vectors[0])[-10:]) <= set(candidates)
        and len(candidates) < 1000
    )


@pytest.mark.usefixtures("scattered")
def test_edge_cases_and_ties_across_shards_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *(rng.integers(-8, 8, (80, 5)) / 4096).tolist(),
        *[[0.5] * 5] * 40,
        [0.0] * 5,
        [],
        [-1.0],
        [0.25] * 9,
    ]
    valid_rows = [*enumerate(vectors), (7, vectors[7]), (-5, [2.0**30, -1.0])]
    invalid_rows = [
        (None, [1.0]),
        (-1, None),
        (-2, [None, 1.0]),
        (-3, [math.nan]),
        (-4, [math.inf]),
    ]
    df = quantize(table(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA))
    quantized_rows = [
        (i, [math.floor(1024 * x) for x in vector]) for i, vector in valid_rows
    ]
    expected = [
        (i, rank, *hit)
        for i, query in dict(quantized_rows).items()
        for rank, hit in enumerate(
            brute_force_top_k(i, query, quantized_rows, 4), start=1
        )
    ]
    assert_same_rows(
        collect_tuples(top_k(df, df, k=4, queries_per_block=70, rows_per_shard=50)),
        expected,
    )


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(0, []), (1, []), (2, [(0, 1, 1, 2**20), (1, 1, 0, 2**20)])],
)
def test_handles_fewer_than_k_rows(spark, n_rows, expected):
    df = quantize(table(spark, [(i, [1.0]) for i in range(n_rows)], EMBEDDINGS_SCHEMA))
    assert sorted(collect_tuples(top_k(df, df))) == expected


def test_sample_vectors_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir), sample_dir, NEAREST_VECTORS
    )
