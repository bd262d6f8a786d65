import itertools
import math
import random
import zlib

import numpy as np
import pytest

from panelcast.llm import queries
from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.hmm import END, HiddenMarkovModel
from panelcast.llm.language_model import fit_language_model
from panelcast.llm.queries_sql import UNIGRAM_SCORES
from tests.llm.support import random_text, table
from tests.support import assert_same_rows, sql, collect_tuples


def random_hmm(n_states: int, n_symbols: int) -> HiddenMarkovModel:
    rng = np.random.default_rng(0)
    emissions = np.eye(n_states, n_symbols) * (np.arange(n_symbols) == END)
    emissions[1:, 1:] = rng.dirichlet(np.ones(n_symbols - 1), n_states - 1)
    transitions = 0.99 * np.eye(n_states) + 0.01 * rng.dirichlet(
        np.ones(n_states), n_states
    )
    return HiddenMarkovModel(transitions, emissions)


def reference_forward_backward(
    hmm: HiddenMarkovModel, sequence
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on a single sequence, step by step in log space."""
    with np.errstate(divide="ignore"):
        log_transitions = np.log(hmm.transitions)
        log_emissions = np.log(hmm.emissions)
        forward = [np.log(np.eye(len(log_transitions))[0])]
        backward = [np.zeros(len(log_transitions))]
    for symbol, backward_symbol in zip(sequence, sequence[::-1]):
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + log_transitions, axis=0)
            + log_emissions[:, symbol]
        )
        backward.append(
            np.logaddexp.reduce(
                log_transitions + log_emissions[:, backward_symbol] + backward[-1],
                axis=1,
            )
        )
    log_likelihood = np.logaddexp.reduce(forward[-1])
    transition_counts = np.zeros(log_transitions.shape)
    emission_counts = np.zeros(log_emissions.shape)
    for symbol, log_alpha, log_beta in zip(sequence, forward, backward[-2::-1]):
        posterior = np.exp(
            log_alpha[:, None]
            + log_transitions
            + log_emissions[:, symbol]
            + log_beta
            - log_likelihood
        )
        transition_counts += posterior
        emission_counts[:, symbol] += posterior.sum(axis=0)
    return log_likelihood / math.log(10), transition_counts, emission_counts


def test_likelihood_equals_sum_over_all_state_paths():
    hmm = random_hmm(3, 4)
    sequence = np.array([1, 3, 2, 2, END])
    paths = itertools.product(range(3), repeat=len(sequence))
    likelihood = sum(
        (hmm.transitions[(0, *path[:-1]), path] * hmm.emissions[path, sequence]).prod()
        for path in paths
    )
    assert hmm.log10_likelihoods(
        sequence, lengths_to_offsets([len(sequence)])
    ) == pytest.approx([math.log10(likelihood)], rel=1e-12)


def test_chunking_and_batching_preserve_likelihoods_and_counts(monkeypatch):
    for name, size in {
        "_LANE_LENGTH": 256,
        "_SYMBOLS_AT_ONCE": 700,
        "_TRANSFERS_AT_ONCE": 3,
    }.items():
        monkeypatch.setattr(f"panelcast.llm.hmm.{name}", size)
    hmm = random_hmm(4, 9)
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 9, length), END)
        for length in (0, 255, 256, 0, 0, 3000, 1, 40)
    ]
    scores, transition_counts, emission_counts = zip(
        *(reference_forward_backward(hmm, sequence) for sequence in sequences)
    )
    symbols = np.concatenate(sequences)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    np.testing.assert_allclose(hmm.log10_likelihoods(symbols, offsets), scores)
    for counts, expected in zip(
        hmm.expected_counts(symbols, offsets), (transition_counts, emission_counts)
    ):
        np.testing.assert_allclose(counts, sum(expected), atol=1e-7)


@pytest.mark.usefixtures("scattered")
def test_edge_case_scores_match_reference_with_partially_broadcast_vocabulary(spark):
    rng = random.Random(0)
    train_rows = [(i, random_text(rng, 30)) for i in range(40)] + [
        (40, None),
        (41, "É\x0bKA lo " + "x" * 99),
    ]
    test_rows = [
        (1, None),
        (1, ""),
        (None, " KA\tunseen "),
        (2, random_text(rng, 5000)),
        train_rows[-1],
        train_rows[-1],
    ]
    model = fit_language_model(
        table(spark, train_rows), n_iterations=1, emitted_words=5, broadcast_words=30
    )

    def tokenize(text):
        return (text or "").encode().lower().split()

    train_words = [word for _, text in train_rows for word in tokenize(text)]
    emitted_words = model.lexicon.frequent["token"].to_pylist()[:5]
    rare_mass = sum(
        train_words.count(word) + 0.1
        for word in {*train_words, None} - {*emitted_words}
    )
    expected = []
    for doc_id, text in test_rows:
        words = tokenize(text)
        symbols = [
            emitted_words.index(word) + 2 if word in emitted_words else 1
            for word in words
        ] + [END]
        rare_log_prob = sum(
            math.log10((train_words.count(word) + 0.1) / rare_mass)
            for word in words
            if word not in emitted_words
        )
        counts = np.array(
            [train_words.count(word) for word in words] + [len(train_rows)]
        )
        unigram_score = np.log10(
            (counts + 0.1)
            / (len(train_words) + len(train_rows) + 0.1 * (len(set(train_words)) + 2))
        ).sum()
        score = reference_forward_backward(model.chain, symbols)[0] + rare_log_prob
        expected.append(
            (doc_id, len(counts), int(np.count_nonzero(counts)), unigram_score, score)
        )
    assert_same_rows(collect_tuples(model.score(table(spark, test_rows))), expected)
    assert model.score(table(spark, [])).isEmpty()


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    [row] = (
        fit_language_model(table(spark, []), n_iterations=1)
        .score(table(spark, [(1, "a b")]))
        .collect()
    )
    assert (
        row[:3] == (1, 3, 0)
        and row.unigram_score == pytest.approx(0)
        and -10 < row.score < 0
    )


def test_counts_match_sql_and_hmm_beats_unigram_on_held_out_texts(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    held_out_ids = [
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 10 == 0
    ]
    folds_sql = f"(SELECT doc_id, doc_id IN {held_out_ids} AS held_out FROM documents)"
    assert_same_rows(
        [row[:-1] for row in rows],
        sql(sample_dir, UNIGRAM_SCORES.replace("folds", folds_sql)).fetchall(),
    )
    gain, n_tokens = np.sum(
        [(row.score - row.base_score, row.n_tokens) for row in rows if row.held_out],
        axis=0,
    )
    assert gain / n_tokens > 0.15
