"""Feature hashing of full texts into sparse term counts for the classifiers."""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    sliding_integer_view,
    ranges,
    mark_run_starts,
    iter_text_slices,
)

WORD_BITS = 20
STYLE_BITS = 14
NGRAM_BITS = 17

_FEATURIZE_BATCH_BYTES = 2**19
_FEATURIZE_BATCH_TEXTS = 1024
_STEM_LENGTHS = (4, 6)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

_ALL_BYTES = bytes(range(256))
_LETTERS_ONLY_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in _ALL_BYTES.lower()
)
_WHITESPACE_TO_SPACE_TABLE = bytes(
    0x20 if chr(b) in string.whitespace else b for b in _ALL_BYTES
)
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_CHARACTER_CLASSES, 1) if chr(b) in members),
            0,
        )
        for b in _ALL_BYTES
    ],
    np.uint32,
)


class SparseRows(NamedTuple):
    """CSR matrix: the slice ``bounds[i]:bounds[i + 1]`` holds row ``i``'s distinct ``columns`` and their ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def row_sums(self) -> np.ndarray:
        return np.bincount(
            self.spread(np.arange(self.n_rows)), self.values, self.n_rows
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def renumbered(self, column_mapping: np.ndarray) -> "SparseRows":
        """Remap column ``c`` to ``column_mapping[c]``, dropping columns mapped to a negative index."""
        columns = column_mapping[self.columns]
        retained = np.flatnonzero(columns >= 0)
        return SparseRows(
            np.searchsorted(retained, self.bounds),
            columns[retained],
            self.values[retained],
        )

    def root_shares(self) -> "SparseRows":
        """Take the square root of L1-normalized counts, giving rows unit L2 norm regardless of text length."""
        return self._replace(
            values=np.sqrt(
                self.values / self.spread(self.row_sums().astype(np.float32))
            )
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        product = np.empty((self.n_rows, matrix.shape[1]), np.float32)
        for row, (start, stop) in enumerate(pairwise(self.bounds.tolist())):
            product[row] = self.values[start:stop] @ matrix.take(
                self.columns[start:stop], axis=0
            )
        return product

    def transposed_times(self, matrix: np.ndarray, n_columns: int) -> np.ndarray:
        columns = self.columns.astype(np.intp)
        sums = [
            np.bincount(columns, self.values * self.spread(weights), n_columns)
            for weights in matrix.T
        ]
        return np.stack(sums, axis=1).astype(np.float32)

    def dense(self, n_columns: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, n_columns), np.float32)
        matrix[self.spread(np.arange(self.n_rows)), self.columns] = self.values
        return matrix


Featurizer = Callable[[pa.Array], SparseRows]


def featurize_in_batches(
    featurize: Featurizer, texts: pa.Array
) -> Iterator[SparseRows]:
    """Yield term counts for ``texts`` in bounded batches, with one row per text."""
    for rows in iter_text_slices(texts, _FEATURIZE_BATCH_BYTES):
        last_text, _ = flatten_bytes(texts[rows.stop - 1 : rows.stop])
        stop = rows.stop - (len(last_text) > _FEATURIZE_BATCH_BYTES)
        for start in range(rows.start, stop, _FEATURIZE_BATCH_TEXTS):
            yield featurize(texts[start : min(start + _FEATURIZE_BATCH_TEXTS, stop)])
        if stop < rows.stop:
            yield _featurize_long_text(featurize, last_text)


def _featurize_long_text(featurize: Featurizer, text: np.ndarray) -> SparseRows:
    """Count the terms of one very long text in chunks to bound memory usage."""
    counts = np.zeros(2 ** max(WORD_BITS, STYLE_BITS, NGRAM_BITS), np.float32)
    for chunk in _iter_text_chunks(text):
        terms = featurize(to_binary_array(chunk, np.array([0, len(chunk)])))
        counts[terms.columns] += terms.values
    columns = np.flatnonzero(counts)
    return SparseRows(
        np.array([0, len(columns)]), columns.astype(np.int32), counts[columns]
    )


def _iter_text_chunks(text: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded-size chunks that end at whitespace, splitting a word only if it exceeds the chunk size."""
    while len(text) > _FEATURIZE_BATCH_BYTES:
        stop = (
            text[:_FEATURIZE_BATCH_BYTES]
            .tobytes()
            .translate(_WHITESPACE_TO_SPACE_TABLE)
            .rfind(b" ")
            + 1
            or _FEATURIZE_BATCH_BYTES
        )
        yield text[:stop]
        text = text[stop:]
    yield text


def word_terms(texts: pa.Array) -> SparseRows:
    """Count lowercased alphabetic tokens and their prefix stems, which let related words share features."""
    data, offsets = _extract_letters(texts)
    starts, stops = _find_token_offsets(data)
    prefixes, word_codes = _encode_tokens(data, starts, stops)
    row_ids = _offsets_to_row_ids(np.searchsorted(starts, offsets))
    terms = [(row_ids, _hash_codes(word_codes, WORD_BITS))]
    for length in _STEM_LENGTHS:
        long_tokens = np.flatnonzero(stops - starts > length)
        terms.append(
            (
                row_ids[long_tokens],
                _hash_codes(
                    ~(prefixes[long_tokens] & _BYTE_PREFIX_MASKS[length]), WORD_BITS
                ),
            )
        )
    return _count_terms(terms, len(texts), WORD_BITS)


def style_terms(texts: pa.Array) -> SparseRows:
    """Count whitespace-delimited tokens and their shapes: case, digits, symbols and consecutive repeats."""
    data, offsets = _translate_and_pad(texts, _WHITESPACE_TO_SPACE_TABLE)
    starts, stops = _find_token_offsets(data)
    _, token_codes = _encode_tokens(data, starts, stops)
    row_ids = _offsets_to_row_ids(np.searchsorted(starts, offsets))
    shapes = np.zeros(len(starts), np.uint32)
    for positions in (starts, np.minimum(starts + 1, stops - 1), stops - 1):
        shapes = shapes << 3 | _CLASS_OF_BYTE[data[positions]]
    n_shapes = 2**9
    shapes[~mark_run_starts(token_codes) & ~mark_run_starts(row_ids)] = n_shapes
    # Shapes and words use separate halves of the feature space so they never collide.
    word_columns = _hash_codes(token_codes, STYLE_BITS - 1) + np.uint32(
        2 ** (STYLE_BITS - 1)
    )
    return _count_terms(
        [(row_ids, shapes), (row_ids, word_columns)], len(texts), STYLE_BITS
    )


def ngram_terms(texts: pa.Array) -> SparseRows:
    """Count byte 2-grams and 4-grams after replacing non-letters with spaces."""
    data, offsets = _extract_letters(texts)
    ngrams = sliding_integer_view(data, "<u4")
    has_letter = (data != 0x20) | (np.roll(data, -1) != 0x20)
    ngrams, row_ids = ngrams[has_letter], _offsets_to_row_ids(offsets)[has_letter]
    multiplier = np.uint32(_HASH_MULTIPLIER >> np.uint64(32))
    shift = np.uint32(32 - NGRAM_BITS)
    terms = [
        (row_ids, codes * multiplier >> shift)
        for codes in (ngrams & np.uint32(0xFFFF), ngrams)
    ]
    return _count_terms(terms, len(texts), NGRAM_BITS)


def _translate_and_pad(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return translated bytes and their offsets, padding each text with spaces so no term spans two texts."""
    data, offsets = flatten_bytes(texts)
    translated = data.tobytes().translate(translation_table)
    padded = bytearray().join(
        b"  %b   " % translated[start:stop]
        for start, stop in pairwise(offsets.tolist())
    )
    return np.frombuffer(padded, np.uint8), offsets + 5 * np.arange(len(offsets))


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _translate_and_pad(texts, _LETTERS_ONLY_TABLE)
    # UTF-8 sequences that begin with these bytes are punctuation, symbols and emoji.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = 0x20
    return data, offsets


def _find_token_offsets(data: np.ndarray) -> np.ndarray:
    """Return the start and stop offsets of space-delimited tokens."""
    return np.flatnonzero(mark_run_starts(data == 0x20))[1:].reshape(-1, 2).T.copy()


def _encode_tokens(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's 8-byte prefix and a code combining that prefix, its 8-byte suffix and its length."""
    uint64_view = sliding_integer_view(data, "<u8")
    lengths = stops - starts
    prefixes = uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    codes = prefixes.copy()
    long_tokens = np.flatnonzero(lengths > 8)
    codes[long_tokens] += (
        uint64_view[stops[long_tokens] - 8].byteswap()
        + lengths[long_tokens].astype(np.uint64)
    ) * _HASH_MULTIPLIER
    return prefixes, codes


def _hash_codes(codes: np.ndarray, n_bits: int) -> np.ndarray:
    return (
        (codes ^ codes >> np.uint64(29)) * _HASH_MULTIPLIER >> np.uint64(64 - n_bits)
    ).astype(np.uint32)


def _offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))


def _count_terms(
    terms: Sequence[tuple[np.ndarray, np.ndarray]], n_rows: int, n_bits: int
) -> SparseRows:
    """Count (row, column) pairs by packing them into integer keys and sorting."""
    key_type = np.uint32 if n_rows < 2 ** (32 - n_bits) else np.uint64
    keys = np.concatenate(
        [
            rows.astype(key_type, copy=False) << n_bits | columns
            for rows, columns in terms
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(keys))
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    keys = keys[run_starts]
    offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=key_type) << n_bits)
    return SparseRows(offsets, (keys & (2**n_bits - 1)).astype(np.int32), counts)
