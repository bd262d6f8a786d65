"""The scaled forward-backward algorithm for a hidden Markov model, applied to the texts of one task.

Every text ends with the symbol ``END``. State 0 emits only that symbol, so its transitions are the initial state
distribution. Texts are processed as *segments*, batched by similar length and advanced one symbol per time step. A
long text is split into several segments, whose exact boundary messages (``entries`` and ``exits``) are computed
from the products of their transfer matrices.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets, ranges, slice_by_budget

END = 0

_LANE_LENGTH = 4096
_SYMBOLS_AT_ONCE = 2**17
_TRANSFERS_AT_ONCE = 512
_STEPS_BETWEEN_RESCALING = 8


class _PackedSequences(NamedTuple):
    """Segments sorted by descending length. ``symbols[steps[t]]`` holds the symbols of all segments active at step ``t``."""

    texts: np.ndarray
    entries: np.ndarray
    exits: np.ndarray
    symbols: np.ndarray
    steps: list[slice]


class HiddenMarkovModel(NamedTuple):
    """``transitions[i, j]`` is P(state j | state i), and ``emissions[j, symbol]`` is P(symbol | state j)."""

    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each text, marginalized over all state paths."""
        totals = np.zeros(len(offsets) - 1)
        for batch in self._lanes(symbols, offsets):
            final_alpha, log_scales, _, _ = self._forward(batch)
            np.add.at(
                totals, batch.texts, log_scales + np.log10(final_alpha.sum(axis=1))
            )
        return totals

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected transition and emission counts for the texts (the Baum-Welch E-step)."""
        transition_weights, emission_counts = np.zeros(
            self.transitions.shape
        ), np.zeros(self.emissions.shape)
        transposed_transitions = self.transitions.T.copy()
        for batch in self._lanes(symbols, offsets):
            final_alpha, _, prev_alphas, messages = self._forward(batch)
            beta = batch.exits / (batch.exits * final_alpha).sum(axis=1, keepdims=True)
            for step in reversed(batch.steps):
                likelihood = messages[step]
                active_beta = beta[: step.stop - step.start]
                likelihood *= active_beta
                np.dot(likelihood, transposed_transitions, out=active_beta)
            transition_weights += prev_alphas.T @ messages
            messages *= prev_alphas @ self.transitions
            emission_counts += [
                np.bincount(batch.symbols, posterior, emission_counts.shape[1])
                for posterior in messages.T
            ]
        return transition_weights * self.transitions, emission_counts

    def _forward(self, batch: _PackedSequences) -> tuple[np.ndarray, ...]:
        """Run the scaled forward pass.

        Returns each segment's final forward vector and log scale, and each symbol's preceding forward vector and
        scaled emission likelihood.
        """
        likelihoods = self.emissions.T.copy().take(batch.symbols, axis=0)
        alpha = batch.entries.copy()
        log_scales = np.zeros(len(batch.texts))
        prev_alphas = np.empty_like(likelihoods)
        for step_number, step in enumerate(batch.steps, start=1):
            active_alpha = alpha[: step.stop - step.start]
            prev_alpha = prev_alphas[step]
            likelihood = likelihoods[step]
            prev_alpha[:] = active_alpha
            np.dot(prev_alpha, self.transitions, out=active_alpha)
            active_alpha *= likelihood
            if step_number % _STEPS_BETWEEN_RESCALING == 0:
                scales = active_alpha.sum(axis=1, keepdims=True)
                active_alpha /= scales
                likelihood /= scales
                log_scales[: len(scales)] += np.log10(scales[:, 0])
        return alpha, log_scales, prev_alphas, likelihoods

    def _lanes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_PackedSequences]:
        n_segments = -(-np.diff(offsets) // _LANE_LENGTH)
        text_ids = np.repeat(np.arange(len(n_segments)), n_segments)
        starts = offsets[text_ids] + _LANE_LENGTH * ranges(
            np.zeros_like(n_segments), n_segments
        )
        lengths = np.minimum(_LANE_LENGTH, offsets[text_ids + 1] - starts)
        exits = np.ones((len(text_ids), len(self.transitions)))
        entries = exits * np.eye(1, len(self.transitions))
        if (is_split := n_segments[text_ids] > 1).any():
            transfers = self._transfers(symbols, starts[is_split], lengths[is_split])
            entries[is_split], exits[is_split] = _compute_boundary_messages(transfers)
        longest_first = np.argsort(-lengths, kind="stable")
        for block in (
            longest_first[batch_slice]
            for batch_slice in slice_by_budget(lengths[longest_first], _SYMBOLS_AT_ONCE)
        ):
            time_steps = np.arange(lengths[block[0]])
            batch_sizes = np.searchsorted(-lengths[block], -time_steps)
            positions = starts[block][
                ranges(np.zeros_like(batch_sizes), batch_sizes)
            ] + np.repeat(time_steps, batch_sizes)
            steps = [
                slice(*step)
                for step in pairwise(lengths_to_offsets(batch_sizes).tolist())
            ]
            yield _PackedSequences(
                text_ids[block],
                entries[block],
                exits[block],
                symbols[positions].astype(np.intp),
                steps,
            )

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the transfer matrix of each segment.

        Entry ``[i, j]`` is proportional to P(segment symbols, final state j | preceding state i). A text's last
        segment is padded by repeating its ``END``, which changes only the scale factor.
        """
        n_states = len(self.transitions)
        emissions = np.ascontiguousarray(self.emissions)
        transfers = []
        for block in slice_by_budget(np.ones_like(starts), _TRANSFERS_AT_ONCE):
            product = np.repeat(
                np.eye(n_states)[:, :, None], len(starts[block]), axis=2
            )
            positions = starts[block] + np.minimum(
                np.arange(_LANE_LENGTH)[:, None], lengths[block] - 1
            )
            for step_number, step_symbols in enumerate(symbols[positions], start=1):
                product = (self.transitions.T @ product.reshape(n_states, -1)).reshape(
                    product.shape
                )
                product *= emissions.take(step_symbols, axis=1)[:, None]
                if step_number % _STEPS_BETWEEN_RESCALING == 0:
                    product *= 1 / product.sum(axis=(0, 1))
            transfers.append(product.T)
        return np.ascontiguousarray(np.concatenate(transfers))


def _compute_boundary_messages(transfers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the state distribution before each segment and the backward message after it, up to a scale factor."""
    n_states = transfers.shape[1]
    entries = np.concatenate(
        [np.eye(1, n_states), _prefix_products(transfers[:-1])[:, 0]]
    )
    exits = _prefix_products(transfers[:0:-1].transpose(0, 2, 1)).sum(axis=1)[::-1]
    return entries / entries.sum(axis=1, keepdims=True), np.concatenate(
        [exits, np.ones((1, n_states))]
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute all prefix products of ``matrices`` by recursive doubling, each up to a scale factor."""
    products, stride = matrices.copy(), 1
    while stride < len(products):
        combined = products[:-stride] @ products[stride:]
        products[stride:], stride = (
            combined / combined.sum(axis=(1, 2), keepdims=True),
            2 * stride,
        )
    return products
