import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import bpe, queries
from panelcast.llm.pretokenizer import (
    SPLIT_PATTERN,
    build_char_class_table,
    split_pieces,
)
from tests.llm.support import (
    default_encoding,
    make_tiktoken_encoding,
    random_text,
    table,
)
from tests.support import assert_same_rows, sql, collect_tuples

CHARACTER_KINDS = build_char_class_table()
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [*"'' stmdrevlSx7.\n\t\x1c\x85  é½山😀́", "'s", "'ll", "'re", "  "]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_split_pieces_matches_regex(texts):
    pieces, offsets = split_pieces(pa.array(texts, pa.string()), CHARACTER_KINDS)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert pieces[start:stop].to_pylist() == [
            match.encode() for match in regex.findall(SPLIT_PATTERN, text or "")
        ]


@pytest.mark.parametrize("probe", ["a", "1", "!"])
def test_character_classes_match_tiktoken(probe):
    # The probe merges with the next byte if and only if there is no piece boundary between them.
    tokens = SINGLE_BYTES + [probe.encode() + byte for byte in SINGLE_BYTES]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"{probe}{chr(code_point)}\n" for code_point in code_points)
    ids = bpe.encode_pieces(
        split_pieces(pa.array([text]), CHARACTER_KINDS)[0],
        bpe.Vocabulary.from_ranks(ranks),
    )
    assert np.array_equal(
        ids.flatten(), make_tiktoken_encoding(ranks).encode_ordinary(text)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=30)),
)
def test_encode_pieces_matches_tiktoken_for_any_rank_order(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate(
            SINGLE_BYTES + [token.encode() for token in tokens]
        )
    }
    ids = bpe.encode_pieces(
        pa.array(pieces, pa.binary()), bpe.Vocabulary.from_ranks(ranks)
    )
    assert ids.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, pieces)
    )


@pytest.mark.parametrize("shared_pieces", [0, 100])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, shared_pieces):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 5001,
        "\0￿",
        "".join(rng.choices(FRAGMENTS, k=9000)),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(rng, 100_000)),
        (2, " "),
        (2, "I'll do"),
    ]
    encoded_df = bpe.encode(table(spark, rows), vocabulary, shared_pieces)
    expected = [
        (i, default_encoding().encode_ordinary(text or ""), (text or "").encode())
        for i, text in rows
    ]
    assert_same_rows(
        collect_tuples(encoded_df.select("*", bpe.decode("token_ids", vocabulary))),
        expected,
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    [known_id] = default_encoding().encode_ordinary("a")
    ids_df = table(
        spark,
        [(None,), ([],), ([None, known_id, -1, 10**6, known_id],)],
        "ids array<int>",
    )
    assert sorted(collect_tuples(ids_df.select(bpe.decode("ids", vocabulary)))) == [
        (b"",),
        (b"",),
        (b"aa",),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(table(spark, []), vocabulary).collect() == []


def test_sample_corpus_matches_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text in sql(
        sample_dir, "SELECT doc_id, text FROM documents"
    ).fetchall():
        ids = np.array(default_encoding().encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(collect_tuples(queries.token_digests(spark, sample_dir)), expected)
