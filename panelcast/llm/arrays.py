"""Helpers for viewing Arrow data as NumPy arrays and splitting batches to fit in task memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def slice_by_budget(lengths: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total length, excluding each slice's last item, is less than ``budget``."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_offsets(lengths)[:-1] // budget))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(lengths)])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose item ``i`` is ``data[offsets[i] : offsets[i + 1]]``, without copying ``data``."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and their offsets. Null lists are treated as empty."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(
        np.asarray(pc.list_value_length(lists).fill_null(0))
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Convert lists to a matrix with one row per list, zero-padded to ``width``."""
    values, offsets = flatten_lists(lists)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_budget(
        np.asarray(pc.binary_length(texts).fill_null(0)), target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans batches, and yield each batch with its group offsets.

    The input must be sorted by ``key_cols``, which must be non-null. This lets the caller process many small groups
    in one call. The caller must ensure that no single group is large.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [
                np.asarray(pc.not_equal(rows[name][1:], rows[name][:-1]))
                for name in key_cols
            ],
            axis=0,
        )
        starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])


def sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an array whose item ``i`` is the integer read at byte offset ``i``, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
