"""Toxicity classifier using a factorization machine over hashed terms (Rendle 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product of
their vectors. An insult combined with a group mention can therefore score higher than the sum of the two alone.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.terms import WORD_BITS, SparseRows, featurize_in_batches, word_terms
from panelcast.llm.training import run_adagrad, sample_training_examples, sigmoid

# Chi-square statistic at which a term is scaled by 0.5. About one term in 10,000 reaches it by chance.
_HALF_SCALE_EVIDENCE = 15.0
_ROWS_AT_ONCE = 1024


class ToxicityModel(NamedTuple):
    """Fitted factorization machine.

    ``slots`` maps a hashed term to its row in ``scales`` and ``parameters``, or to -1 if it was not selected.
    Each row of ``parameters`` is a linear weight followed by a latent vector. An extra last row stores the bias in
    the weight column.
    """

    slots: np.ndarray
    scales: np.ndarray
    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic (label 1).

        Null texts and texts with no known terms are scored by the bias alone. A model trained on no examples always
        returns 0.5. Texts are never truncated. Only ``text`` is read, so identical texts score the same in any table.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            inputs = (
                self.inputs(terms).dense(len(self.scales))
                for terms in featurize_in_batches(word_terms, texts)
            )
            return pa.array(
                sigmoid(
                    np.concatenate([self.margins(x) for x in inputs], dtype=np.float64)
                )
            )

        return F.arrow_udf(toxicity, "double")(text)

    def inputs(self, terms: SparseRows) -> SparseRows:
        """Return the scaled square-root counts of the known terms.

        Mild length normalization is applied because long texts contain more terms by chance.
        """
        known = terms.renumbered(self.slots)
        length_norm = known.spread((1 + terms.row_sums() / 500) ** -0.5)
        return known._replace(
            values=(
                np.sqrt(known.values) * self.scales[known.columns] * length_norm
            ).astype("f4")
        )

    def margins(self, x: np.ndarray) -> np.ndarray:
        weights = self.parameters[:-1, 0]
        vectors = self.parameters[:-1, 1:]
        interactions = np.square(x @ vectors).sum(axis=1) - np.square(x) @ np.square(
            vectors
        ).sum(axis=1)
        return self.parameters[-1, 0] + x @ weights + interactions / 2

    def gradient(self, x: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
        """Return the gradient of the mean logistic loss with L2 regularization.

        The regularization term is ``penalty / 2`` times the sum of squared parameters, excluding the bias.
        """
        errors = (sigmoid(self.margins(x)) - labels) / len(x)
        vectors = self.parameters[:-1, 1:]
        gradient = penalty * self.parameters
        gradient[:-1, 0] += errors @ x
        gradient[:-1, 1:] += (
            x.T @ (errors[:, None] * (x @ vectors))
            - (errors @ np.square(x))[:, None] * vectors
        )
        gradient[-1, 0] = errors.sum()
        return gradient


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_terms: int = 1024,
    n_factors: int = 8,
    n_steps: int = 1500,
    seed: int = 0,
    paired_terms: int = 2048,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` texts from ``labels(doc_id, label)``.

    Feature selection keeps up to ``max_terms`` terms. Every term is scored individually, and the ``paired_terms``
    most frequent ones are also tested for pairwise interactions to find terms that are only predictive together.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Texts are deduplicated.
    Extra columns are ignored regardless of their names.
    """
    terms, y = sample_training_examples(
        docs, labels.filter("label IN (0, 1)"), word_terms, max_examples
    )
    return fit_factorization_machine(
        terms, y.astype(np.float32), max_terms, n_factors, n_steps, seed, paired_terms
    )


def fit_factorization_machine(
    terms: SparseRows,
    labels: np.ndarray,
    max_terms: int,
    n_factors: int,
    n_steps: int,
    seed: int,
    paired_terms: int = 2048,
) -> ToxicityModel:
    """Fit on individually predictive terms, then refit if pairwise interactions explain the residuals."""
    chi2 = _chi_square_scores(terms, labels)
    model = _fit_with_scaled_terms(
        terms, labels, chi2, max_terms, n_factors, n_steps, seed
    )
    residuals = labels.copy()
    for rows, x in _iter_dense_batches(model.inputs(terms), len(model.scales)):
        residuals[rows] -= sigmoid(model.margins(x))
    pair_scores = _interaction_scores(terms, residuals, paired_terms)
    if (pair_scores <= chi2).all():
        return model
    return _fit_with_scaled_terms(
        terms,
        labels,
        np.maximum(chi2, pair_scores),
        max_terms,
        n_factors,
        n_steps,
        seed,
    )


def _fit_with_scaled_terms(
    terms: SparseRows,
    labels: np.ndarray,
    scores: np.ndarray,
    max_terms: int,
    n_factors: int,
    n_steps: int,
    seed: int,
) -> ToxicityModel:
    """Fit on the top terms, scaled according to ``scores`` so that low-scoring terms are regularized the most."""
    selected, slots = _select_top_terms(scores, max_terms)
    scales = np.square(scores[selected]) / (
        np.square(scores[selected]) + _HALF_SCALE_EVIDENCE**2
    )
    parameters = np.random.default_rng(seed).normal(
        scale=0.01, size=(len(selected) + 1, 1 + n_factors)
    )
    parameters[:, 0] = 0
    model = ToxicityModel(slots, scales, parameters.astype(np.float32))
    inputs = model.inputs(terms)

    def compute_gradient(rows: np.ndarray) -> np.ndarray:
        return model.gradient(
            inputs.take(rows).dense(len(selected)), labels[rows], penalty=1e-4
        )

    if len(labels):
        learning_rates = np.array([1.0] + [0.05] * n_factors, np.float32)
        run_adagrad(
            model.parameters,
            compute_gradient,
            len(labels),
            n_steps,
            learning_rates,
            seed,
        )
    return model


def _select_top_terms(
    scores: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms with the highest positive ``scores``, and each term's rank among them (-1 if not selected)."""
    selected = np.argsort(-scores, kind="stable")[
        : min(n_terms, np.count_nonzero(scores))
    ]
    slots = np.full(len(scores), -1, np.int32)
    slots[selected] = np.arange(len(selected))
    return selected, slots


def _iter_dense_batches(
    terms: SparseRows, n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, terms.n_rows, _ROWS_AT_ONCE):
        rows = np.arange(start, min(start + _ROWS_AT_ONCE, terms.n_rows))
        yield rows, terms.take(rows).dense(n_columns)


def _chi_square_scores(terms: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Compute the chi-square statistic between each term's presence and the label."""
    doc_freq = np.bincount(terms.columns, minlength=2**WORD_BITS)
    toxic_doc_freq = np.bincount(
        terms.columns[terms.spread(labels == 1)], minlength=2**WORD_BITS
    )
    n_docs = max(1, len(labels))
    prior = labels.sum() / n_docs
    return np.square(toxic_doc_freq - prior * doc_freq) / (
        prior * (1 - prior) * doc_freq * (1 - doc_freq / n_docs) + 1
    )


def _interaction_scores(
    terms: SparseRows, residuals: np.ndarray, n_terms: int
) -> np.ndarray:
    """Score each of the ``n_terms`` most frequent terms by how well its best interaction explains ``residuals``.

    Uses the score test for the product of two centred presence indicators, minus a multiple-comparison correction.
    Half the absolute residual estimates the label variance and remains valid for mislabelled examples.
    """
    doc_freq = np.bincount(terms.columns, minlength=2**WORD_BITS)
    top_terms, slots = _select_top_terms(doc_freq, n_terms)
    scores, variances = np.zeros((2, len(top_terms), len(top_terms)), np.float32)
    for rows, counts in _iter_dense_batches(terms.renumbered(slots), len(top_terms)):
        centred = (counts > 0) - (doc_freq[top_terms] / terms.n_rows).astype(np.float32)
        weighted = centred * residuals[rows, None]
        scores += centred.T @ weighted
        variances += np.square(centred).T @ np.abs(centred * weighted / 2)
    np.fill_diagonal(scores, 0)
    max_statistic = (np.square(scores) / (variances + 1)).max(axis=1, initial=0)
    adjusted_scores = np.zeros(len(slots))
    adjusted_scores[top_terms] = np.maximum(
        0, max_statistic - 4 * np.log(max(1, len(top_terms)))
    )
    return adjusted_scores
