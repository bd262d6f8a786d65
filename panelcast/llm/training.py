"""Bounded sampling of labelled texts and AdaGrad optimization for training classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import flatten_lists, to_list_array
from panelcast.llm.terms import Featurizer, SparseRows, featurize_in_batches
from panelcast.session import stored

_MINIBATCH_SIZE = 128


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, featurize: Featurizer, max_examples: int
) -> tuple[SparseRows, np.ndarray]:
    """Return the terms and labels of a class-balanced sample from ``labels(doc_id, label)``.

    The sample has at most ``max_examples`` untruncated texts and includes every example of a rare label. Ids are
    sampled by hash before any text is read, which is deterministic and avoids shuffling the corpus. Rows with a null
    id or label are dropped, and examples are deduplicated by text and label.
    """
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    labels = stored(labels, "labels")
    label_counts = stored(labels.groupBy("label").count(), "label-sizes")
    approx_rank_in_label = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40 * F.col("count")
    )
    sampled_labels = (
        labels.join(label_counts, "label")
        .select("doc_id", "label", approx_rank_in_label.alias("place"))
        .filter(F.col("place") < 2 * max_examples)
        .orderBy("place", "doc_id", "label")
        .limit(max_examples)
    )

    def extract_terms(texts: pa.Array) -> pa.Array:
        batches = [
            pa.StructArray.from_arrays(
                [to_list_array(field, offsets) for field in fields],
                ["columns", "values"],
            )
            for offsets, *fields in featurize_in_batches(featurize, texts)
        ]
        return pa.concat_arrays(batches)

    terms = F.arrow_udf(
        extract_terms, "struct<columns: array<int>, values: array<float>>"
    )("text")
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.select(F.xxhash64("text").alias("digest"), "label", "text").distinct()
    examples = stored(texts.select("digest", "label", terms.alias("terms")), "examples")
    # Reapply the limit because one id can match several texts.
    if examples.count() > max_examples:
        examples = examples.orderBy("digest", "label").limit(max_examples)
    table = (
        examples.toArrow()
        .flatten()
        .sort_by([("digest", "ascending"), ("label", "ascending")])
    )
    (columns, offsets), (values, _) = flatten_lists(
        table["terms.columns"]
    ), flatten_lists(table["terms.values"])
    return SparseRows(offsets, columns, values), np.asarray(table["label"])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def run_adagrad(
    weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_examples: int,
    n_steps: int,
    learning_rate: float | np.ndarray,
    seed: int,
) -> None:
    """Update ``weights`` in place with AdaGrad. ``gradient_fn`` receives the row indices of a random minibatch."""
    rng = np.random.default_rng(seed)
    squared_gradient_sum = np.zeros_like(weights)
    for _ in range(n_steps):
        gradient = gradient_fn(
            rng.choice(n_examples, min(n_examples, _MINIBATCH_SIZE), replace=False)
        )
        squared_gradient_sum += np.square(gradient)
        weights -= learning_rate * gradient / np.sqrt(squared_gradient_sum + 1e-8)
