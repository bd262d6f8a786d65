import collections
import itertools
import math
import random
import re

import pytest

from panelcast.llm import queries
from panelcast.llm.mixing import assign_cyclic_weights, mix, plan_mix
from tests.llm.support import random_text, table
from tests.support import assert_same_rows, get_query_plan, sql, collect_tuples

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        weights, capped = {
            source: weights[source] for source in weights.keys() - newly_capped
        }, capped | newly_capped


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in plan], sizes)
    rows_by_source = collections.defaultdict(list)
    for row in plan:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    totals = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(totals).items():
        source_rows, rate = rows_by_source[source], target / (totals[source] or 1)
        assert all(
            (row.source_size, row.target) == (totals[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.n_copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.n_copies for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sum(row.n_copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["", "B", "a", "￿", "😀", None]
    rows = [
        (i, random_text(rng, rng.choice([3, 3, 3, 20])), rng.choice(sources))
        for i in range(500)
    ]
    edge_cases = [
        (500, None, "blank"),
        (501, "", "a"),
        (502, "x y\x0bz", "tiny"),
        (None, random_text(rng, 9000), "long"),
    ]
    return rows + edge_cases + rows[:3]


def test_edge_case_sources_meet_targets_regardless_of_partitioning(
    spark, request, rows
):
    docs = table(spark, rows, SCHEMA)
    weights = assign_cyclic_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", get_query_plan(plan))
    plan_rows = plan.collect()
    assert_meets_targets(plan_rows, rows)

    request.getfixturevalue("scattered")
    mixed = mix(table(spark, rows[::-1], SCHEMA), weights)
    assert mixed.columns == docs.columns
    assert_same_rows(
        collect_tuples(mixed.select("doc_id")),
        [(row.doc_id,) for row in plan_rows for _ in range(row.n_copies)],
    )


def test_unweighted_sources_are_excluded_and_caps_override_budget(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("gone", 9.0)], ["source", "weight"]
    )
    docs = table(spark, [(1, "x y", "a"), (2, "x", "b"), (3, "x", None)], SCHEMA)
    assert dict(
        collect_tuples(plan_mix(docs, weights, budget=5).select("doc_id", "n_copies"))
    ) == {1: 3, 2: 0, 3: 0}


def test_empty_table_returns_no_rows(spark):
    docs = table(spark, [], SCHEMA)
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []


def test_sample_corpus_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.n_copies * row.size for row in plan)
    assert_meets_targets(
        plan, sql(sample_dir, "SELECT doc_id, text, source FROM documents").fetchall()
    )
