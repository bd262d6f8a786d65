"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
    iter_text_slices,
)

# The pre-tokenization regex of the common 50k byte-level vocabularies. ``split_pieces`` reproduces its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_SPLIT_BATCH_BYTES = 2**19
_DECODE_BATCH_SIZE = 2**20


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, number, whitespace or other."""
    code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), slice(0xD800, 0xE000)
    )
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.string())
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        class_table[code_points[np.asarray(predicate(characters))]] = class_id
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    class_table[0x1C:0x20] = 0
    return class_table


def split_pieces(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches of all texts as a flat array, and each text's offsets into it.

    Splitting is vectorized across texts and avoids creating a Python object per match.
    """
    slices = list(iter_text_slices(texts, _SPLIT_BATCH_BYTES)) or [slice(0)]
    pieces, slice_offsets = zip(
        *(_split_slice(texts[rows], class_table) for rows in slices)
    )
    return pa.concat_arrays(pieces), lengths_to_offsets(
        np.concatenate([np.diff(offsets) for offsets in slice_offsets])
    )


def _split_slice(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    byte_classes = _classify_bytes(data, class_table)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. If it is an ASCII space, it prefixes the next piece.
    is_space_end = (byte_classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
    is_split[1:] &= ~(is_space_end & (data == ord(" ")))
    is_split[:-1] |= is_space_end & (data < 0x80)
    multibyte_space_ends = np.flatnonzero(is_space_end & (data >= 0x80))
    is_split[
        multibyte_space_ends - np.where(data[multibyte_space_ends - 1] >= 0xC0, 1, 2)
    ] = True

    apostrophes = np.flatnonzero(is_split[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_split[matches + 1], is_split[matches + len(contraction)] = False, True
    split_points = np.flatnonzero(is_split)
    return to_binary_array(data, split_points), np.searchsorted(split_points, offsets)


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(class_table[:0x80].tobytes() + bytes(0x80)), np.uint8
    )
    for start in range(0, len(data), _DECODE_BATCH_SIZE):
        lead_indices = start + np.flatnonzero(
            data[start : start + _DECODE_BATCH_SIZE] >= 0xC0
        )
        lengths = np.minimum(
            2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0),
            len(data) - lead_indices,
        )
        code_points = data[lead_indices] & (0x7F >> lengths)
        for offset in range(1, 4):
            has_more = lengths > offset
            code_points[has_more] = (
                code_points[has_more] << 6
                | data[lead_indices[has_more] + offset] & 0x3F
            )
        byte_classes[ranges(lead_indices, lengths)] = np.repeat(
            class_table.take(code_points, mode="clip"), lengths
        )
    return byte_classes
