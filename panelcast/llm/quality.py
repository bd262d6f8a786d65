"""Text quality scoring with a weighted k-nearest-neighbours classifier in a latent semantic space."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.terms import (
    STYLE_BITS,
    SparseRows,
    featurize_in_batches,
    style_terms,
)
from panelcast.llm.training import sample_training_examples

_N_TERMS = 2**STYLE_BITS
_N_OVERSAMPLES = 8
_SUBSPACE_ITERATIONS = 3
_ROWS_PER_BATCH = 256


class QualityModel(NamedTuple):
    """k-NN model. ``projection`` maps terms to the latent space, and ``examples`` holds the training unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    def score(self, text: Column | str) -> Column:
        """Return the weighted fraction of nearest neighbours with label 1, from 0 to 1.

        The search is brute force and includes all ties with the k-th neighbour. Null, empty and blank texts are
        equidistant from all examples and score the mean label. If the model has no examples, every text scores 0.5.
        Texts are never truncated. The result depends only on ``text``, so it is consistent across tables.
        """
        broadcast_fields = SparkSession.active().sparkContext.broadcast(tuple(self))

        def vote(texts: pa.Array) -> pa.Array:
            model = QualityModel(*broadcast_fields.value)
            return pa.array(
                np.concatenate(
                    [
                        model.vote(terms)
                        for terms in featurize_in_batches(style_terms, texts)
                    ]
                )
            )

        return F.arrow_udf(vote, "double")(text)

    def vote(self, terms: SparseRows) -> np.ndarray:
        if not len(self.labels):
            return np.full(terms.n_rows, 0.5)
        cosines = _embed(terms, self.projection) @ self.examples.T
        kth = max(0, len(self.labels) - self.n_neighbours)
        flat_indices = np.flatnonzero(
            cosines >= np.partition(cosines, kth, axis=1)[:, [kth]]
        )
        text_indices, neighbours = np.divmod(flat_indices, len(self.labels))
        weights = 1 / np.square(
            1.001 - cosines.ravel()[flat_indices].astype(np.float64)
        )
        return np.bincount(
            text_indices, weights * self.labels[neighbours]
        ) / np.bincount(text_indices, weights)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4096,
    n_dimensions: int = 32,
    n_neighbours: int = 15,
    seed: int = 0,
) -> QualityModel:
    """Fit the latent space on at most ``max_examples`` texts from ``labels(doc_id, label)`` and store them for k-NN.

    The limit bounds the broadcast model size, about 3 MB by default. Labels other than 0 and 1, null ids and labels
    with no matching document are skipped. Texts are deduplicated.
    All other columns are ignored, regardless of name.
    """
    terms, sample_labels = sample_training_examples(
        docs, labels.filter("label IN (0, 1)"), style_terms, max_examples
    )
    projection = _randomized_svd(terms.root_shares(), n_dimensions, seed)
    return QualityModel(
        projection,
        _embed(terms, projection),
        sample_labels.astype(np.float64),
        n_neighbours,
    )


def _embed(terms: SparseRows, projection: np.ndarray) -> np.ndarray:
    vectors = terms.root_shares().times(projection)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _randomized_svd(matrix: SparseRows, n_dimensions: int, seed: int) -> np.ndarray:
    """Compute the top right singular vectors of the document-term matrix by subspace iteration (Halko et al. 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (_N_TERMS, n_dimensions + _N_OVERSAMPLES), np.float32
    )
    for _ in range(_SUBSPACE_ITERATIONS):
        gram_product = np.zeros_like(basis)
        for start in range(0, matrix.n_rows, _ROWS_PER_BATCH):
            batch = matrix.take(
                np.arange(start, min(start + _ROWS_PER_BATCH, matrix.n_rows))
            ).dense(_N_TERMS)
            gram_product += batch.T @ (batch @ basis)
        basis = np.linalg.svd(gram_product, full_matrices=False).U
    return np.ascontiguousarray(basis[:, : min(n_dimensions, matrix.n_rows)])
