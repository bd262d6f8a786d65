"""Substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted on their first ``window`` bytes only, most significant digit first. Those still tied at that
depth are exactly the repeated windows. To distribute the sort, suffixes are first bucketed by their *anchor*
(minimizer), the minimum hash of the shorter substrings in the window:

- Equal windows have equal anchors, so buckets are sorted independently. Hashes are used only for partitioning;
  matches are determined by comparing bytes.
- Adjacent windows usually share an anchor, so they are shuffled together as one *run* of bytes.
- A run that is alone in its bucket and has no internal repeats is filtered out before its bytes are shuffled.
- A skewed bucket is salted and sorted in parts. One representative of each group of tied suffixes then goes to
  another pass, which partitions by the hash of the full window.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    sliding_integer_view,
    ranges,
    slice_by_budget,
    mark_run_starts,
    rebatch_by_group,
)
from panelcast.llm.frames import ROW_KEY, with_row_key, limit_rows_per_key
from panelcast.session import stored

_PIECE_KEY = [*ROW_KEY, "start"]
_DIGIT_BYTES = 8
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**16
_PARTS_PER_FULL_BUCKET = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CODE_BYTES = 4


def remove_repeats(
    docs: DataFrame, window: int = 400, bucket_bytes: int = 2**19
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs more than once, within or across documents.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets ``start`` to ``stop``,
    exclusive) and the remaining bytes as ``kept``. All occurrences are removed, including overlapping ones, and a
    match never crosses a document boundary. Buckets larger than ``bucket_bytes`` are split, which affects
    performance but not the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Texts of any length are searched
    in full. Duplicate rows count as repeats of each other, and null or duplicate ids are supported. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """

    def remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(segments) for segments in _iter_retained_segments(texts, spans)],
            pa.binary(),
        )

    annotated = _with_spans(docs.select("doc_id", "text"), window, bucket_bytes)
    data = F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    has_spans = F.size("spans") > 0
    kept = F.when(
        has_spans,
        F.arrow_udf(remove_byte_spans, "binary")(F.when(has_spans, data), "spans"),
    ).otherwise(data)
    return annotated.select(
        "document.doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        "spans",
        kept.alias("kept"),
    )


def strip_repeats_from_text(
    docs: DataFrame,
    window: int = 400,
    bucket_bytes: int = 2**19,
    window_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, preserving all rows and columns of ``docs``.

    If ``window_words`` is set, repeated sequences of that many words are also removed, regardless of their byte
    length or the whitespace between words. Words are compared by 32-bit hashes.

    A character is dropped if any of its bytes is removed, so the output stays valid UTF-8. Nulls are preserved, and
    a text may become empty.
    """

    def remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_retained_segments(texts, spans)
        ]
        return pa.array(cleaned, pa.string())

    text = F.col("document.text")
    has_spans = F.size("spans") > 0
    text = F.when(
        has_spans,
        F.arrow_udf(remove_text_spans, "string")(F.when(has_spans, text), "spans"),
    ).otherwise(text)
    annotated = _with_spans(docs, window, bucket_bytes, window_words)
    return annotated.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def _iter_retained_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts.cast(pa.large_binary()), spans.to_pylist()):
        data = text.as_py() or b""
        segments = []
        cursor = 0
        for start, stop in sorted(_spans_to_byte_ranges(data, removed_spans)):
            segments.append(data[cursor:start])
            cursor = max(cursor, stop)
        yield [*segments, data[cursor:]]


def _spans_to_byte_ranges(data: bytes, spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Convert spans to byte ranges in the text. An ``in_codes`` span covers the words whose codes it fully contains."""
    word_spans = []
    for span in spans:
        if span.get("in_codes"):
            word_spans = word_spans or [
                word.span() for word in re.finditer(_WORD_PATTERN.encode(), data)
            ]
            if covered := word_spans[
                (span["start"] + _CODE_BYTES - 1)
                // _CODE_BYTES : span["stop"]
                // _CODE_BYTES
            ]:
                yield covered[0][0], covered[-1][1]
        else:
            yield span["start"], span["stop"]


def _with_spans(
    docs: DataFrame, window: int, bucket_bytes: int, window_words: int | None = None
) -> DataFrame:
    """Return each row as a ``document`` struct with its sorted, maximal ``spans`` of repeated bytes.

    If ``window_words`` is set, spans of repeated word codes are included and flagged with ``in_codes``, and span
    order is not guaranteed.
    """
    if window < 1 or bucket_bytes < 2:
        raise ValueError(
            "the window needs at least one byte and a bucket at least two suffixes"
        )
    if window_words is not None and window_words < 1:
        raise ValueError("a window of words needs at least one")
    # Two copies are enough to mark a row as fully repeated, so additional duplicates can be skipped.
    docs_to_search = limit_rows_per_key(docs.select("doc_id", "text"), 2, "text")

    def find_spans(data: Column, window_bytes: int) -> DataFrame:
        pieces = docs_to_search.select(
            *ROW_KEY, F.lit(0).alias("start"), data.alias("data")
        )
        return _find_repeated_spans(pieces, window_bytes, bucket_bytes)

    def tag_spans(spans: DataFrame, in_codes: bool) -> DataFrame:
        return spans.withColumn(
            "spans",
            F.transform(
                "spans", lambda span: span.withField("in_codes", F.lit(in_codes))
            ),
        )

    spans = find_spans(F.col("document.text").cast("binary"), window)
    if window_words:
        word_spans = find_spans(
            _encode_words("document.text"), _CODE_BYTES * window_words
        )
        all_spans = tag_spans(spans, False).union(tag_spans(word_spans, True))
        spans = all_spans.groupBy(ROW_KEY).agg(
            F.flatten(F.collect_list("spans")).alias("spans")
        )
    joined = with_row_key(docs, "text").join(
        spans.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return joined.select("document", F.coalesce("spans", F.array()).alias("spans"))


def _encode_words(text_col: str) -> Column:
    """Encode words as concatenated fixed-width hashes, so word windows can be searched as byte windows."""
    n_digits = 2 * _CODE_BYTES
    words = F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0)
    codes = F.transform(
        words,
        lambda word: F.lpad(
            F.hex(F.xxhash64(word).bitwiseAND(16**n_digits - 1)), n_digits, "0"
        ),
    )
    return F.unhex(F.array_join(codes, ""))


def _find_repeated_spans(
    pieces: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    passes = []
    while not passes or not pieces.isEmpty():
        runs = _find_anchor_runs(
            pieces, window, window if passes else (window + 2) // 3, seed=len(passes)
        )
        passes.append(
            stored(
                _sort_buckets(
                    _extract_candidate_runs(pieces, runs, window, bucket_bytes), window
                ),
                "sorted-suffixes",
            )
        )
        pieces = passes[-1].filter("data IS NOT NULL")
    return _merge_spans(reduce(DataFrame.union, passes).filter("data IS NULL"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(ROW_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("follows_gap").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _find_anchor_runs(
    pieces: DataFrame, window: int, anchor_bytes: int, seed: int
) -> DataFrame:
    """Locate each piece's runs of windows that share an anchor, flagging runs in which the anchor ``recurs``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = _RollingHash(anchor_bytes, _HASH_BATCH_SIZE + window, seed)
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            split_points = np.unique(np.concatenate([offsets, offsets - window + 1]))
            chunk_runs = []
            for chunk_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
                hashes = rolling_hash(
                    data[chunk_start : chunk_start + _HASH_BATCH_SIZE + window - 1]
                )
                starts, *rest = _find_minimizer_runs(
                    hashes, window - anchor_bytes + 1, split_points - chunk_start
                )
                chunk_runs.append((starts + chunk_start, *rest))
            if chunk_runs:
                starts, n_windows, anchor, recurs = map(
                    np.concatenate, zip(*chunk_runs)
                )
                row = np.searchsorted(offsets, starts, side="right") - 1
                columns = {name: batch[name].take(row) for name in _PIECE_KEY}
                columns |= {
                    "offset": starts - offsets[row],
                    "n_windows": n_windows,
                    "anchor": anchor,
                    "recurs": recurs,
                }
                yield pa.record_batch(columns).filter(
                    starts + window <= offsets[row + 1]
                )

    schema = "id_hash long, content_hash long, start int, offset long, n_windows long, anchor long, recurs boolean"
    return stored(
        pieces.select(*_PIECE_KEY, "data").mapInArrow(find_runs, schema), "anchors"
    )


class _RollingHash:
    """Polynomial rolling hash of all ``length``-byte substrings, computed from prefix sums modulo 2 ** 64."""

    def __init__(self, length: int, max_input_length: int, seed: int):
        base = (_HASH_BASE * (2 * seed + 1)) % 2**64
        self.length = length
        self.powers = np.cumprod(np.full(max_input_length, base, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(max_input_length, pow(base, -1, 2**64), np.uint64)
        ) * np.uint64(base)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.length :] - prefix_sums[: -self.length]
        hashes *= self.inverse_powers[: len(hashes)]
        return hashes.view(np.int64)


def _find_minimizer_runs(
    hashes: np.ndarray, width: int, split_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, length and value of each run of equal sliding minima, and whether the value recurs in it.

    Runs are also split at ``split_points``. Two windows in a run can be equal only if an occurrence of the minimum
    leaves the sliding window between them while the minimum stays the same.
    """
    minima, covered = hashes, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    is_run_start = mark_run_starts(minima)
    is_run_start[
        split_points[
            np.searchsorted(split_points, 0) : np.searchsorted(
                split_points, len(minima)
            )
        ]
    ] = True
    starts = np.flatnonzero(is_run_start)
    evicted_positions = np.flatnonzero(
        (hashes[: len(minima) - 1] == minima[:-1]) & ~is_run_start[1:]
    )
    recurs = np.zeros(len(starts), bool)
    recurs[np.searchsorted(starts, evicted_positions, side="right") - 1] = True
    return starts, np.diff(starts, append=len(minima)), minima[starts], recurs


def _extract_candidate_runs(
    pieces: DataFrame, runs: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Extract the bytes of runs that may contain a repeat, with each run's bucket (``anchor``) and salt (``part``)."""
    n_runs = F.count("*")
    n_bytes = F.sum(F.col("n_windows") + window - 1)
    # With two or more runs per part, each pass at least halves a skewed group of tied suffixes.
    n_parts = F.ceil(
        F.least(_PARTS_PER_FULL_BUCKET * n_bytes / bucket_bytes, n_runs / 2)
    )
    bucket_stats = runs.groupBy("anchor").agg(
        (n_runs + F.count_if("recurs")).alias("n_occurrences"),
        F.when(n_bytes > bucket_bytes, n_parts).otherwise(1).alias("n_parts"),
    )
    shared_anchors = stored(
        bucket_stats.filter("n_occurrences > 1").select("anchor", "n_parts"),
        "shared-anchors",
    )
    run = F.struct("offset", "n_windows", "anchor", "n_parts")
    candidates = (
        runs.join(shared_anchors, "anchor")
        .groupBy(_PIECE_KEY)
        .agg(F.collect_set(run).alias("runs"))
    )
    joined = pieces.join(candidates.hint("shuffle_hash"), _PIECE_KEY).select(
        *_PIECE_KEY, "data", F.inline("runs")
    )
    return joined.select(
        *ROW_KEY,
        "anchor",
        F.pmod(F.xxhash64(*_PIECE_KEY, "offset", "anchor"), "n_parts").alias("part"),
        (F.col("n_parts") > 1).alias("is_split"),
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("data", F.col("offset") + 1, F.col("n_windows") + window - 1).alias(
            "data"
        ),
    )


def _sort_buckets(runs: DataFrame, window: int) -> DataFrame:
    """Sort each bucket, returning repeated spans (null ``data``) and pieces of split buckets that need another pass."""
    bucket_key = ["anchor", "part"]

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, bucket_key):
            window_offsets = lengths_to_offsets(
                np.diff(flatten_bytes(batch["data"])[1]) - window + 1
            )
            for buckets in slice_by_budget(
                np.diff(window_offsets[offsets]), _SORT_BATCH_SIZE
            ):
                yield from _sort_runs(
                    batch[offsets[buckets.start] : offsets[buckets.stop]], window
                )

    schema = "id_hash long, content_hash long, start int, stop int, data binary"
    return (
        runs.repartition(*bucket_key)
        .sortWithinPartitions(bucket_key)
        .mapInArrow(sort_suffixes, schema)
    )


def _sort_runs(runs: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets. Identical runs are known repeats, so only the first copy is sorted."""
    data, offsets = flatten_bytes(runs["data"])
    n_windows = np.diff(offsets) - window + 1
    content_ids = np.asarray(runs["data"].dictionary_encode().indices)
    distinct_rows = np.unique(content_ids, return_index=True)[1]
    suffixes = ranges(offsets[distinct_rows], n_windows[distinct_rows])
    anchors = np.repeat(
        np.asarray(runs["anchor"])[distinct_rows], n_windows[distinct_rows]
    )
    tied_suffixes, is_group_start = find_tied_suffixes(
        data, suffixes, mark_run_starts(anchors), window
    )

    def build_spans(mask: np.ndarray, with_data: bool) -> pa.RecordBatch:
        starts, stops = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        if window == 1:
            # No unmarked bytes separate the runs, so adjacent marked positions may belong to different documents.
            starts, stops = np.flatnonzero(mask), np.flatnonzero(mask) + 1
        row = np.searchsorted(offsets, starts, side="right") - 1
        byte_stops = stops + window - 1
        shift = np.asarray(runs["start"])[row] - offsets[row]
        pieces = (
            [data[a:b].tobytes() for a, b in zip(starts, byte_stops)]
            if with_data
            else [None] * len(row)
        )
        columns = {name: runs[name].take(row) for name in ROW_KEY}
        columns |= {
            "start": (starts + shift).astype(np.int32),
            "stop": (byte_stops + shift).astype(np.int32),
        }
        return pa.record_batch(columns | {"data": pa.array(pieces, pa.binary())})

    def mark_window_starts(run_mask: np.ndarray) -> np.ndarray:
        lengths = np.column_stack([n_windows, np.full(len(runs), window - 1)])
        return np.repeat(
            np.column_stack([run_mask, np.zeros_like(run_mask)]), lengths.ravel()
        )

    is_repeated = mark_window_starts(np.bincount(content_ids)[content_ids] > 1)
    is_repeated[tied_suffixes] = True
    yield build_spans(is_repeated, with_data=False)

    is_split = np.zeros(len(runs), bool)
    is_split[distinct_rows] = np.asarray(runs["is_split"])[distinct_rows]
    if is_split.any():
        needs_next_pass = mark_window_starts(is_split)
        needs_next_pass[tied_suffixes[~is_group_start]] = False
        yield build_spans(needs_next_pass, with_data=True)


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort each group of suffixes to ``depth`` bytes; return the tied suffixes and a mask of their group starts.

    Each pass reads the next digit, re-sorts only the groups that differ on it, and drops singleton groups.
    """
    digit_at = sliding_integer_view(data, ">u8").astype(np.uint64)
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[byte_offset:].take(suffixes)
        if byte_offset + _DIGIT_BYTES > depth:
            digits >>= np.uint64(8 * (byte_offset + _DIGIT_BYTES - depth))
        splits = np.flatnonzero(mark_run_starts(digits) & ~is_group_start)
        if len(splits):
            group_offsets = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups = np.searchsorted(group_offsets, splits, side="right") - 1
            groups = groups[mark_run_starts(groups)]
            sizes = group_offsets[groups + 1] - group_offsets[groups]
            members = ranges(group_offsets[groups], sizes)
            order = members[np.lexsort((digits[members], np.repeat(groups, sizes)))]
            suffixes = suffixes.copy()
            suffixes[members], digits[members] = suffixes[order], digits[order]
            is_group_start = is_group_start | mark_run_starts(digits)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
        if not len(suffixes):
            break
    return suffixes, is_group_start
