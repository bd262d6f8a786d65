"""Language identification by error-correcting output codes with loss-weighted decoding (Escalera et al. 2010).

Each language has a codeword, and one logistic classifier over byte n-grams predicts each bit. The predicted language
is the one whose codeword has the lowest loss, with each bit weighted by its reliability for that language.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.terms import (
    NGRAM_BITS,
    SparseRows,
    featurize_in_batches,
    ngram_terms,
)
from panelcast.llm.training import run_adagrad, sample_training_examples, sigmoid

UNDETERMINED = "und"

_MAX_LANGUAGES_FOR_EXHAUSTIVE_CODE = 6
_RANDOM_CODE_TRIALS = 200


class LanguageIdentifier(NamedTuple):
    """Fitted model. ``codewords`` (-1 or 1) and ``reliability`` have a row per language, ``weights`` one per n-gram."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str, min_gap: float = 0.5) -> Column:
        """Return a struct of the predicted ``language``, its ``confidence`` from 0 to 1, and ``is_ambiguous``.

        A prediction is ambiguous if the top two confidences differ by less than ``min_gap``. Ties resolve to the
        first language in code point order. Null texts and texts without letters are labelled ``und`` and ambiguous,
        with confidence 0, as is every text if the model has no languages.
        Texts are never truncated. The result depends only on ``text``, so it is consistent across tables.
        """

        def identify(texts: pa.Array) -> pa.Array:
            margins = [
                terms.root_shares().times(self.weights)
                for terms in featurize_in_batches(ngram_terms, texts)
            ]
            probs = (
                self.decode(np.concatenate(margins))
                * np.asarray(texts.is_valid())[:, None]
            )
            # Prepend two zero columns for "und" so that there are always at least two candidates.
            probs = np.pad(probs, ((0, 0), (2, 0)))
            second, best = np.sort(probs, axis=1)[:, -2:].T
            languages = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            )
            fields = [
                languages,
                pa.array(best),
                pa.array((best - second < min_gap) | (best == 0)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["language", "confidence", "is_ambiguous"]
            )

        text = F.col(text) if isinstance(text, str) else text
        result_type = (
            "struct<language: string, confidence: double, is_ambiguous: boolean>"
        )
        return F.arrow_udf(identify, result_type)(F.when(text.rlike(r"\p{L}"), text))

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        positive_loss, negative_loss = (
            np.logaddexp(0, sign * margins.astype(np.float64)) for sign in (-1, 1)
        )
        losses = positive_loss @ (self.reliability * (self.codewords > 0)).T
        losses += negative_loss @ (self.reliability * (self.codewords < 0)).T
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_language_identifier(
    docs: DataFrame, max_examples: int = 4096, n_steps: int = 100, seed: int = 0
) -> LanguageIdentifier:
    """Fit a classifier for ``lang`` on at most ``max_examples`` texts, sampled evenly across languages.

    Rows with a null id, text or language are skipped, and texts are deduplicated.
    All other columns are ignored, regardless of name.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    terms, sample_labels = sample_training_examples(
        docs, labels, ngram_terms, max_examples
    )
    has_terms = np.diff(terms.bounds) > 0
    terms = terms._replace(bounds=np.unique(terms.bounds)).root_shares()
    languages, classes = np.unique(sample_labels[has_terms], return_inverse=True)
    codewords = make_codewords(len(languages), seed)
    weights = _fit_bit_classifiers(terms, codewords[classes] > 0, n_steps, seed)

    reliability = np.ones(codewords.shape)
    np.add.at(reliability, classes, terms.times(weights) * codewords[classes] > 0)
    reliability *= codewords.shape[1] / reliability.sum(axis=1, keepdims=True)
    return LanguageIdentifier(languages.tolist(), codewords, reliability, weights)


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for a few languages, or else pick the best-separated random code of 10 log2(n) bits."""
    if n_languages <= _MAX_LANGUAGES_FOR_EXHAUSTIVE_CODE:
        splits = np.arange(1, 2 ** max(1, n_languages - 1))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    rng = np.random.default_rng(seed)
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    balanced_code = np.broadcast_to(np.resize([1, -1], n_languages)[:, None], shape)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _fit_bit_classifiers(
    terms: SparseRows, bits: np.ndarray, n_steps: int, seed: int
) -> np.ndarray:
    """Fit one logistic regression per bit and return the weights. Only observed n-grams are optimized."""
    is_observed = np.bincount(terms.columns, minlength=2**NGRAM_BITS) > 0
    features = terms._replace(
        columns=(np.cumsum(is_observed, dtype=np.int32) - 1)[terms.columns]
    )
    coefs = np.zeros((is_observed.sum(), bits.shape[1]), np.float32)

    def compute_gradient(indices: np.ndarray) -> np.ndarray:
        batch = features.take(indices)
        return batch.transposed_times(
            (sigmoid(batch.times(coefs)) - bits[indices]) / len(indices), len(coefs)
        )

    if len(bits):
        run_adagrad(coefs, compute_gradient, len(bits), n_steps, 0.3, seed)
    weights = np.zeros((len(is_observed), bits.shape[1]), np.float32)
    weights[is_observed] = coefs
    return weights
