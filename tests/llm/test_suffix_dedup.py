import collections
import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.suffix_dedup import (
    remove_repeats,
    find_tied_suffixes,
    strip_repeats_from_text,
)
from tests.llm.support import random_text, table
from tests.support import assert_same_rows, sql, collect_tuples


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = collections.Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                is_removed[start : start + window] = True
        span_bounds = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "stop": stop} for start, stop in span_bounds]
        results.append(
            (doc_id, len(text), spans, bytes(itertools.compress(text, ~is_removed)))
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 19),
)
def test_radix_sort_returns_repeated_windows_in_order(symbols, depth):
    data = bytes(symbols)
    starts = np.arange(len(symbols) - depth + 1)
    tied_starts, is_group_start = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    windows = [data[start : start + depth] for start in starts]
    assert [windows[start] for start in tied_starts] == sorted(
        w for w in windows if windows.count(w) > 1
    )
    assert [windows[start] for start in tied_starts[is_group_start]] == sorted(
        {windows[start] for start in tied_starts}
    )


@pytest.mark.usefixtures("scattered")
@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(40, 2**19), (21, 400), (1, 2**19)]
)
def test_edge_cases_and_frequent_passages_match_brute_force(
    spark, window, bucket_bytes
):
    rng = random.Random(0)
    passage = random_text(rng, 30)
    repeated = random_text(rng, 20)
    full_window = random_text(rng, 30)[:window]
    partial_window = random_text(rng, 30)[: window - 1]
    texts = [
        None,
        "",
        "a" * window,
        "b" * (window + 1),
        "né" * 20_000,
        f"{repeated}#{repeated}",
        random_text(rng, 15_000),
    ]
    texts += [
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{partial_window}>",
        f"[{partial_window}]",
        "front of one text",
        "and back of the next one",
    ]
    texts += ["front of one text", "and back of the next one", texts[6][32_700:32_900]]
    texts += [
        random_text(rng, 9) + passage[rng.randrange(9) :] + random_text(rng, 9)
        for _ in range(70)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, random_text(rng, 30)),
        (5, random_text(rng, 30)),
        *[(-1, repeated[::-1])] * 2,
    ]
    assert_same_rows(
        collect_tuples(remove_repeats(table(spark, rows), window, bucket_bytes)),
        brute_force_dedup(rows, window),
    )


def test_strip_repeats_preserves_valid_utf8_and_columns(spark):
    docs = table(
        spark,
        [
            (1, "a0123456789é!"),
            (2, "b0123456789è?"),
            (3, None),
            (4, "0123456789"),
            (5, "untouched"),
        ],
    )
    stripped = strip_repeats_from_text(docs, window=10)
    assert stripped.columns == docs.columns
    assert dict(collect_tuples(stripped.select("doc_id", "text"))) == {
        1: "a!",
        2: "b?",
        3: None,
        4: "",
        5: "untouched",
    }


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    results = brute_force_dedup(
        sql(tiny_dir, "SELECT doc_id, text FROM documents").fetchall(), 400
    )
    expected = [
        (i, n, n - len(stripped), len(spans), hashlib.sha256(stripped).hexdigest())
        for i, n, spans, stripped in results
    ]
    assert_same_rows(
        collect_tuples(queries.repeated_passages(spark, tiny_dir)), expected
    )
