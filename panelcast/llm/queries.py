"""Predefined corpus queries over a directory with the Parquet tables ``documents``, ``labels`` and ``embeddings``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe
from panelcast.llm.embedding_dedup import find_near_duplicate_vectors
from panelcast.llm.language_id import fit_language_identifier
from panelcast.llm.language_model import fit_language_model
from panelcast.llm.mixing import assign_cyclic_weights, plan_mix
from panelcast.llm.quality import QualityModel, fit_quality
from panelcast.llm.simhash import find_near_duplicates
from panelcast.llm.suffix_dedup import remove_repeats
from panelcast.llm.top_k import quantize, top_k
from panelcast.llm.toxicity import fit_toxicity
from panelcast.session import stored

SCORE_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
REPEAT_BYTES = 400
REPEAT_WORDS = 51
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string maps to ``fold``. Rows with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the documents and labels in ``data_dir``, holding out a third of them."""
    labels = _read_training_labels(spark, data_dir, "quality", is_held_out(3, 1))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under hidden Markov and unigram models, both trained on 90% of the texts."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(10, 0)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes covered by duplicate 400-byte substrings, and hash the remaining text."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5, 0)
    model = fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _build_predictions(docs, held_out, model.score("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return _build_predictions(
        docs, is_held_out(3, 1), quality_model(spark, data_dir).score("text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with cyclic source weights 5, 2, 1 and the corpus size as budget."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_copies=MAX_COPIES
    )
    sampled_size = (F.col("n_copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "n_copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each vector whose id is a multiple of 100."""
    vectors = stored(
        quantize(read_table(spark, data_dir, "embeddings"), scale=1024),
        "integer-vectors",
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4, 2)
    prediction = fit_language_identifier(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.confidence").alias("score"),
        "found.is_ambiguous",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors (same label, cosine similarity >= 0.98) and flag the first in each group."""
    groups = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    ).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
