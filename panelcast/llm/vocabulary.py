"""Exact corpus token counts, and selection of a frequent subset small enough to broadcast."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import rebatch_by_text_size
from panelcast.session import stored

TOKENIZE_BATCH_BYTES = 2**23
_MAX_FREQUENT_TOKEN_BYTES = 64


def token_counts(docs: DataFrame, tokenize: Callable[[pa.Array], tuple]) -> DataFrame:
    """Return the ``count`` of each binary ``token``. ``tokenize`` maps a batch of texts to tokens and offsets."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TOKENIZE_BATCH_BYTES):
            tokens, _ = tokenize(batch["text"])
            yield pa.record_batch(pc.value_counts(tokens).flatten(), ["token", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_tokens, "token binary, count long"
    )
    return stored(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the rows for up to ``limit`` of the most frequent tokens, excluding tokens longer than 64 bytes.

    The cutoff comes from a histogram of a few hundred frequency buckets, which avoids sorting the vocabulary.
    """
    short_tokens = counts.filter(F.length("token") <= _MAX_FREQUENT_TOKEN_BYTES)
    frequency_bucket = F.floor(F.log2("count") * 8)
    n_tokens = 0
    for bucket, size in sorted(
        short_tokens.groupBy(frequency_bucket).agg(F.count("*")).collect(), reverse=True
    ):
        n_tokens += size
        if n_tokens > limit:
            return short_tokens.filter(frequency_bucket > bucket)
    return short_tokens
