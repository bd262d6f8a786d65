"""From raw documents to token ids: filter, deduplicate, mix and tokenize a corpus.

Each stage consumes the output of the previous one. All stages but the last preserve extra columns, regardless of
their names, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, queries
from panelcast.llm.mixing import assign_cyclic_weights, mix
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.llm.suffix_dedup import strip_repeats_from_text
from panelcast.session import get_session, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labelled documents in ``sf_dir``, so ``docs`` may be unseen documents with any ids.
    Identical texts get the same score. Null and blank texts get the mean training label. If there are no training
    examples, all rows are kept.
    """
    return docs.filter(
        queries.quality_model(spark, sf_dir).score("text") >= queries.SCORE_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 400 bytes or more than 50 words, and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. A null text stays null and gets a null ``n_chars``.
    """
    stripped_df = strip_repeats_from_text(
        docs, queries.REPEAT_BYTES, window_words=queries.REPEAT_WORDS
    )
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source, including null, has its target share of words. Copies keep their id."""
    return mix(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        max_copies=queries.MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null and empty texts have no tokens."""
    return bpe.encode(docs, queries.load_default_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality_filter", keep_good_quality),
    ("simhash_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to the shared folder and read back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to create for the token ids")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir).write.parquet(arguments.output)
