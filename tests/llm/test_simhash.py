import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.components import assign_component_ids, find_local_roots
from panelcast.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import random_text, reference_connected_components, table
from tests.support import assert_same_rows, sql, collect_tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    similar_pairs = (
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 3
    )
    roots = reference_connected_components(fingerprints, similar_pairs)
    doc_roots = sorted(
        (
            (i, roots[value])
            for (i, _), value in zip(rows, fingerprints)
            if i is not None
        ),
        reverse=True,
    )
    min_id_by_root = {root: doc_id for doc_id, root in doc_roots}
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    masks = build_covering_masks(radius)
    for bits in itertools.combinations([1 << bit for bit in range(64)], radius):
        assert any(not mask & sum(bits) for mask in masks)


def test_refined_masks_cover_bits_outside_parent_mask():
    for parent_mask in build_covering_masks(3):
        refined_masks = build_covering_masks(3, parent_mask)
        assert all(
            mask & parent_mask == parent_mask != mask and -(2**63) <= mask < 2**63
            for mask in refined_masks
        )
        for bits in itertools.combinations(
            [1 << bit for bit in range(64) if not parent_mask >> bit & 1], 3
        ):
            assert any(not mask & sum(bits) for mask in refined_masks)


@pytest.mark.usefixtures("scattered")
def test_edge_cases_and_large_near_duplicate_cluster_match_brute_force(spark):
    rng = random.Random(0)
    base_text = random_text(rng, 120)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "two Words",
        "a b c d",
        "É é\x0bx",
        random_text(rng, 30_000),
    ]
    texts += [f"{base_text} {random_text(rng, rng.randrange(5))}" for _ in range(60)]
    rows = [
        *enumerate(texts),
        (3, "One"),
        (None, base_text),
        (None, random_text(rng, 50)),
    ]
    actual = find_near_duplicates(table(spark, rows), bucket_size=12).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        brute_force_dedup(rows),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a  b"),
        (None, "c"),
        (None, "C"),
        (4, None),
        (5, ""),
        (6, "d"),
    ]
    docs = table(spark, [*rows, (6, "e")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "a b"), (None, "c"), (4, None), (6, "d"), (6, "e")]
    assert_same_rows(
        collect_tuples(deduplicated.selectExpr("doc_id", "lower(text)")), expected
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    expected = brute_force_dedup(
        sql(tiny_dir, "SELECT doc_id, text FROM documents").fetchall()
    )
    assert_same_rows(
        collect_tuples(queries.simhash_groups(spark, tiny_dir)),
        [(i, f"{x:016x}", c) for i, x, c in expected],
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_roots_are_smallest_reachable_nodes(edges):
    nodes, roots = find_local_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        itertools.chain(*edges), edges
    )


@pytest.mark.usefixtures("scattered")
def test_connected_components_merge_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(chain)] + [
        (199, node) for node in range(100, 199)
    ]
    nodes = table(
        spark, [(node, -node) for node in range(200)], "node long, first_id long"
    ).select("first_id")
    actual = assign_component_ids(
        nodes.selectExpr("-first_id AS node", "*"),
        spark.createDataFrame(edges, ["node", "parent"]),
    )
    expected = [
        (node, -node, -59 if node < 60 else -node if node < 100 else -199)
        for node in range(200)
    ]
    assert_same_rows(collect_tuples(actual.drop("root")), expected)
