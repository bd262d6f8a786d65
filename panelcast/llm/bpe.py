"""Byte-level BPE encoding and decoding. Merges are applied to the distinct pre-tokenized pieces of a corpus."""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    slice_by_budget,
    mark_run_starts,
    rebatch_by_text_size,
)
from panelcast.llm.pretokenizer import build_char_class_table, split_pieces
from panelcast.llm.vocabulary import (
    TOKENIZE_BATCH_BYTES,
    select_most_frequent,
    token_counts,
)

_NO_MERGE = np.iinfo(np.int32).max
_DECODE_BATCH_SIZE = 2**20
_MERGE_BATCH_SIZE = 2**20


class Vocabulary(NamedTuple):
    """A BPE vocabulary and its merge table.

    ``tokens`` holds the bytes of each id. ``pairs`` holds the sorted mergeable id pairs, each packed into one
    integer, and ``merged`` holds the id that each pair merges into.
    """

    tokens: pa.Array
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary that uses ranks as token ids. Two tokens can merge if their concatenation is a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()
        return cls(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()),
            pairs,
            merged.astype(np.int32),
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs the file."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}
        )

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NO_MERGE)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_pieces: int = 2**19
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text, without special tokens.

    The most frequent pieces in the corpus, up to ``max_broadcast_pieces``, are encoded once and broadcast. Each
    task encodes its remaining distinct pieces locally, so no text is shuffled. The limit affects performance but
    not the result.

    A null or empty text yields no ids. Pieces may be of any length, and merges of equal rank apply left to right.
    Rows are encoded independently, even if their ids are null or duplicated. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        _build_encoder(texts, vocabulary, max_broadcast_pieces),
        "doc_id long, token_ids array<int>",
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null list is treated as empty, and null or unknown ids are skipped."""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(id_lists, vocabulary)

    return F.arrow_udf(decode_ids, "binary")(token_ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_pieces: int = 2**19
) -> DataFrame:
    """Encode and decode in one Python worker, returning each row's ``doc_id``, ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers, the layout that training jobs memory-map.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    encode_texts = _build_encoder(texts, vocabulary, max_broadcast_pieces)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_texts(batches):
            ids, offsets = flatten_lists(batch["token_ids"])
            packed = to_binary_array(ids.astype("<u4"), offsets)
            decoded = _decode_lists(batch["token_ids"], vocabulary)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "packed_ids": packed, "decoded": decoded}
            )

    return texts.mapInArrow(
        encode_and_decode, "doc_id long, packed_ids binary, decoded binary"
    )


def _build_encoder(
    texts: DataFrame, vocabulary: Vocabulary, max_broadcast_pieces: int
) -> Callable:
    """Broadcast the encodings of the most frequent pieces and return a partition encoder that uses them as a cache."""
    sc = texts.sparkSession.sparkContext
    char_classes = sc.broadcast(build_char_class_table())

    def encode_frequent_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = pa.chunked_array(
            [batch["token"] for batch in batches], pa.binary()
        ).combine_chunks()
        yield pa.record_batch(
            {"piece": pieces, "ids": encode_pieces(pieces, vocabulary)}
        )

    top_pieces = select_most_frequent(
        token_counts(
            texts, lambda text_batch: split_pieces(text_batch, char_classes.value)
        ),
        max_broadcast_pieces,
    )
    top_pieces = top_pieces.select("token").mapInArrow(
        encode_frequent_pieces, "piece binary, ids array<int>"
    )
    piece_cache = sc.broadcast(
        [column.combine_chunks() for column in top_pieces.toArrow().columns]
    )

    def encode_batch(text_batch: pa.Array) -> pa.Array:
        (cached_pieces, cached_ids), (pieces, offsets) = (
            piece_cache.value,
            split_pieces(text_batch, char_classes.value),
        )
        pieces = pieces.dictionary_encode()
        cache_indices = _find_indices(pieces.dictionary, cached_pieces)
        new_ids = encode_pieces(
            pieces.dictionary.filter(cache_indices.is_null()), vocabulary
        )
        distinct_encodings = _interleave(
            cache_indices.is_valid(),
            cached_ids.take(cache_indices.drop_null()).cast(new_ids.type),
            new_ids,
        )
        ids_by_piece = distinct_encodings.take(pieces.indices)
        return to_list_array(
            ids_by_piece.values, np.asarray(ids_by_piece.offsets)[offsets]
        )

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TOKENIZE_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": encode_batch(batch["text"])}
            )
            # NumPy cannot reuse memory retained by Arrow's allocator.
            pa.default_memory_pool().release_unused()

    return encode_texts


def _find_indices(keys: pa.Array, lookup: pa.Array) -> pa.Array:
    """Return the index of each key in ``lookup``, or null if it is missing.

    Neither array may contain duplicates. The hash table is built only on ``keys``, the smaller side.
    """
    return pc.inverse_permutation(pc.index_in(lookup, keys), max_index=len(keys))[
        : len(keys)
    ]


def _decode_lists(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    texts = []
    for row_slice in slice_by_budget(
        np.asarray(pc.list_value_length(id_lists).fill_null(0)), _DECODE_BATCH_SIZE
    ):
        ids, offsets = flatten_lists(id_lists[row_slice])
        is_known = (ids >= 0) & (ids < len(vocabulary.tokens))
        data, token_offsets = flatten_bytes(
            vocabulary.tokens.take(pa.array(ids, pa.int32(), mask=~is_known))
        )
        texts.append(to_binary_array(data, token_offsets[offsets]))
    return pa.concat_arrays(texts)


def _interleave(mask: pa.Array, first: pa.Array, *others: pa.Array) -> pa.Array:
    """Interleave arrays, taking the next item from ``first`` where ``mask`` is true and from ``others`` elsewhere."""
    return pa.concat_arrays([first, *others]).take(
        np.argsort(np.argsort(~np.asarray(mask), kind="stable"))
    )


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each piece. A piece found in the vocabulary maps to that token, bypassing the merges."""
    vocab_ids = pc.index_in(pieces, vocabulary.tokens)
    matched_ids = vocab_ids.drop_null()
    unmatched_pieces = pieces.filter(vocab_ids.is_null())
    batch_slices = slice_by_budget(
        np.asarray(pc.binary_length(unmatched_pieces)), _MERGE_BATCH_SIZE
    )
    merged_ids = (
        _BpeMerger(unmatched_pieces[batch_slice], vocabulary).run()
        for batch_slice in batch_slices
    )
    return _interleave(
        vocab_ids.is_valid(),
        to_list_array(matched_ids, np.arange(len(matched_ids) + 1)),
        *merged_ids
    )


class _BpeMerger:
    """Applies BPE merges using a linked list of tokens per piece and an inverted index of mergeable pair positions.

    A pair is keyed by the rank of the token that it merges into. Index entries are not removed when a neighbour
    merges; stale entries are detected by checking ``rank_at``.
    """

    def __init__(self, pieces: pa.Array, vocabulary: Vocabulary):
        data, self.bounds = flatten_bytes(pieces)
        self.vocabulary = vocabulary
        self.positions = {}
        self.due = []
        byte_ids = np.asarray(
            pc.index_in(
                pa.array([bytes([byte]) for byte in range(256)]), vocabulary.tokens
            )
        )
        # Both ends of every piece link to one sentinel position, whose token never merges.
        sentinel = len(data)
        self.token = np.append(byte_ids[data], np.int32(-1))
        self.next = np.arange(1, sentinel + 2)
        self.previous = np.arange(-1, sentinel)
        self.next[self.bounds[1:] - 1] = self.previous[self.bounds[:-1]] = sentinel
        self.rank_at = np.full(sentinel + 1, _NO_MERGE, np.int32)
        self.rank_at[: sentinel - 1] = vocabulary.merge_ranks(
            byte_ids[:, None], byte_ids
        )[data[:-1], data[1:]]
        self.rank_at[self.bounds[1:] - 1] = _NO_MERGE
        self._index(np.arange(sentinel))

    def run(self) -> pa.Array:
        while self.due:
            rank = heapq.heappop(self.due)
            candidates = np.concatenate(self.positions.pop(rank))
            valid_positions = np.sort(candidates[self.rank_at[candidates] == rank])
            if len(valid_positions):
                self._merge(rank, valid_positions[mark_run_starts(valid_positions)])
        token_positions = np.flatnonzero(self.token >= 0)
        return to_list_array(
            self.token[token_positions], np.searchsorted(token_positions, self.bounds)
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left = positions
        overlaps = self.next[left[:-1]] == left[1:]
        if overlaps.any():
            # In a run of overlapping pairs such as "aaaa", merge every other pair, starting from the left.
            indices = np.arange(len(left))
            left = left[
                (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps)))
                % 2
                == 0
            ]
        ranks_before, ranks_after = self._neighbour_ranks(rank, left)
        if min(ranks_before.min(), ranks_after.min()) <= rank:
            # A newly formed pair takes priority over the piece's remaining merges of this rank, so requeue those.
            is_first = mark_run_starts(np.searchsorted(self.bounds, left, side="right"))
            left = left[is_first]
            ranks_before = ranks_before[is_first]
            ranks_after = ranks_after[is_first]
            self._index(positions)
        right = self.next[left]
        after = self.next[right]
        self.token[left], self.token[right] = rank, -1
        self.next[left], self.previous[after] = after, left
        before = self.previous[left]
        self.rank_at[right], self.rank_at[left] = _NO_MERGE, ranks_after
        self.rank_at[before] = ranks_before
        self._index(np.concatenate([before, left]))

    def _neighbour_ranks(
        self, rank: int, left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each merged token's merge ranks with its two neighbours, assuming merges apply left to right."""
        after = self.next[self.next[left]]
        token_before = self.token[self.previous[left]]
        token_before[1:][after[:-1] == left[1:]] = rank
        return self.vocabulary.merge_ranks(
            token_before, rank
        ), self.vocabulary.merge_ranks(rank, self.token[after])

    def _index(self, positions: np.ndarray) -> None:
        positions = positions[self.rank_at[positions] != _NO_MERGE]
        entries = np.sort(self.rank_at[positions].astype(np.int64) << 32 | positions)
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        run_starts = np.flatnonzero(mark_run_starts(ranks))
        for rank, (start, stop) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.due, rank)
            self.positions[rank].append(positions[start:stop])
