"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh 2016)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import rebatch_by_group
from panelcast.llm.components import assign_component_ids, find_local_roots
from panelcast.llm.frames import ROW_KEY, replicate_rows, row_key
from panelcast.session import stored

_BITS = 64
_HASH_SEED = 42
_VOTE_BATCH_SIZE = 2**14


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Group near-duplicate documents into connected components by SimHash fingerprint.

    Returns each row's ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id), ``root`` (its
    minimum fingerprint) and row key. ``root`` and the row key remain valid even if ids are not unique.
    Fingerprints are connected if their Hamming distance is at most ``radius``, with no false negatives. They are
    deduplicated before the search. Buckets larger than ``bucket_size`` are split with additional masks, which
    affects performance but not the result.

    Null, empty and blank texts have fingerprint zero and are matched normally. Texts are never truncated, and
    duplicate rows are preserved. Rows with a null id are matched too, but ``component_id`` is null only if every id
    in the component is null. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    fingerprints = docs.select(
        "doc_id",
        fingerprint("text", shingle_words).alias("fingerprint"),
        *row_key("text")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = stored(nodes, "distinct-fingerprints")
    edges = _find_edges(nodes.select("node"), radius, max(bucket_size, 2**radius))
    components = assign_component_ids(nodes, edges).select(
        F.col("node").alias("fingerprint"), "root", "component_id"
    )
    joined = fingerprints.join(
        stored(components, "fingerprint-components"), "fingerprint"
    )
    return joined.select("doc_id", "fingerprint", "component_id", "root", *ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, choosing the minimum id and preserving all columns.

    If that id is null or shared by several texts in the component, the content hash breaks the tie.
    """
    candidates = find_near_duplicates(docs, shingle_words, radius).filter(
        "doc_id <=> component_id"
    )
    canonical_keys = candidates.groupBy("root", "id_hash").agg(
        F.min("content_hash").alias("content_hash")
    )
    return replicate_rows(docs, canonical_keys.withColumn("n_copies", F.lit(1)), "text")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        digests = [
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return F.arrow_udf(simhash, "long")(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).tobytes()


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build signed masks extending ``base_mask`` so that any ``radius`` free bits are all excluded by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and mask ``v`` includes the bits whose vector
    has an odd dot product with ``v``. Any ``radius`` vectors are all orthogonal to some ``v``, so that mask excludes
    their bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        -(1 << bit) if bit == _BITS - 1 else 1 << bit
        for bit in range(_BITS)
        if not base_mask >> bit & 1
    ]
    return [
        base_mask
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def _find_edges(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return enough edges to connect all fingerprints within Hamming distance ``radius``.

    Fingerprints in an oversized bucket share its masked bits, so new covering masks are built over the remaining
    bits. Each round halves the number of free bits, and a bucket with ``n`` free bits has at most ``2 ** n`` members.
    """
    spark = nodes.sparkSession
    bucket_key = ["bits", "mask"]
    entries = nodes.withColumn("mask", F.explode(F.lit(build_covering_masks(radius))))
    candidates = None
    while True:
        entries = entries.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))
        oversized = stored(
            entries.groupBy(bucket_key).count().filter(F.col("count") > bucket_size),
            "overfull-buckets",
        )
        small_bucket_entries = entries.join(oversized, bucket_key, "left_anti")
        candidates = (
            small_bucket_entries
            if candidates is None
            else candidates.unionByName(small_bucket_entries)
        )
        masks = oversized.select(F.collect_set("mask")).first()[0]
        if not masks:
            break
        refined_masks = spark.createDataFrame(
            pa.table(
                {
                    "mask": masks,
                    "finer": [build_covering_masks(radius, m) for m in masks],
                }
            )
        )
        entries_to_split = entries.join(oversized, bucket_key, "left_semi").join(
            F.broadcast(refined_masks), "mask"
        )
        entries = entries_to_split.select(
            "node", F.explode("finer").alias("mask")
        ).distinct()

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, bucket_key):
            members, roots = find_local_roots(
                *_find_close_pairs(np.asarray(batch["node"]), offsets, radius)
            )
            yield pa.record_batch({"node": members, "parent": roots}).filter(
                members != roots
            )

    return (
        candidates.repartition(*bucket_key)
        .sortWithinPartitions(bucket_key)
        .mapInArrow(find_bucket_edges, "node long, parent long")
    )


def _find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Find the fingerprint pairs in each bucket within Hamming distance ``radius``, vectorized across buckets."""
    bucket_end = np.repeat(offsets[1:], np.diff(offsets))
    unsigned = fingerprints.view(np.uint64)
    rows = np.arange(len(fingerprints))
    pairs = [np.empty((2, 0), np.int64)]
    for step in range(1, np.diff(offsets).max()):
        rows = rows[rows + step < bucket_end[rows]]
        matched_rows = rows[
            np.bitwise_count(unsigned[rows] ^ unsigned[rows + step]) <= radius
        ]
        pairs.append(
            np.stack([fingerprints[matched_rows], fingerprints[matched_rows + step]])
        )
    return np.concatenate(pairs, axis=1)
