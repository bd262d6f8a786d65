"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each frequent word has its own
emission symbol, and all other words share one rare-word class. Within that class, probabilities come from smoothed
exact corpus counts, with all unseen words treated as one extra word, so they sum to one over an open vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import stable_sum
from panelcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    rebatch_by_text_size,
)
from panelcast.llm.hmm import END, HiddenMarkovModel
from panelcast.llm.vocabulary import (
    TOKENIZE_BATCH_BYTES,
    select_most_frequent,
    token_counts,
)
from panelcast.session import stored

_RARE_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2


@dataclass(frozen=True)
class Lexicon:
    """Word counts of the training corpus. ``frequent`` holds the top words, sorted by descending count."""

    counts: DataFrame
    frequent: pa.Table
    n_emitted: int
    n_texts: int
    n_words: int
    n_distinct_words: int
    smoothing: float

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    def symbol_masses(self) -> np.ndarray:
        """Return the smoothed counts of the end token, the rare-word class, and each emitted word."""
        emitted = np.asarray(self.frequent["count"])[: self.n_emitted]
        rare = (
            self.n_words
            - emitted.sum()
            + self.smoothing * (self.n_distinct_words - self.n_emitted + 1)
        )
        return np.concatenate(
            [[self.n_texts + self.smoothing, rare], emitted + self.smoothing]
        )


@dataclass(frozen=True)
class LanguageModel:
    lexicon: Lexicon
    chain: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``unigram_score`` and ``score`` per row.

        ``score`` is the exact log10 probability of the full text, and ``unigram_score`` is its equivalent under the
        smoothed unigram model. Rare words are looked up with a join, so the vocabulary size is unbounded.

        A null or empty text consists of only the end token. Each row is scored independently, even if its id is null
        or duplicated. Empty input returns no rows. All other columns are ignored, regardless of name.
        """
        lexicon, hmm = self.lexicon, self.chain

        def log10_likelihood(symbols: pa.Array) -> pa.Array:
            return pa.array(hmm.log10_likelihoods(*_unpack_symbols(symbols)))

        texts = stored(
            _encode(docs, lexicon).withColumn("row", F.monotonically_increasing_id()),
            "encoded-texts",
        )
        log_mass = F.log10(F.coalesce("count", F.lit(0)) + lexicon.smoothing)
        infrequent_stats = (
            texts.select("row", F.explode("infrequent").alias("token"))
            .join(lexicon.counts, "token", "left")
            .groupBy("row")
            .agg(
                F.count_if(F.isnull("count")).alias("n_unseen"),
                stable_sum(log_mass).alias("log_mass"),
            )
        )
        scored = texts.withColumn(
            "chain_score", F.arrow_udf(log10_likelihood, "double")("symbols")
        )
        scored = scored.join(infrequent_stats, "row", "left").fillna(
            0, ["n_unseen", "log_mass"]
        )

        masses = lexicon.symbol_masses()
        # With no training texts, the end token is itself unseen and contributes no separate mass.
        total_mass = masses.sum() if lexicon.n_texts else lexicon.smoothing
        rare = F.col("rare_log_mass") + F.col("log_mass")
        return scored.select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_unseen") - int(not lexicon.n_texts)).alias(
                "n_known"
            ),
            (
                F.col("emitted_log_mass")
                + rare
                - F.col("n_tokens") * math.log10(total_mass)
            ).alias("unigram_score"),
            (
                F.col("chain_score")
                + rare
                - F.col("n_rare") * math.log10(masses[_RARE_SYMBOL])
            ).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    n_states: int = 8,
    n_iterations: int = 5,
    smoothing: float = 0.1,
    emitted_words: int = 2**14,
    broadcast_words: int = 2**18,
    prior_tokens: float = 20_000.0,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on all tokens in ``docs``. Each iteration aggregates expected counts across partitions.

    One of the ``n_states`` is reserved for the end token. The others have their own emission probabilities for the
    top ``emitted_words``, smoothed towards the unigram model with ``prior_tokens`` pseudo-counts. The counts of at
    most ``broadcast_words`` words are broadcast to avoid a join for those words.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, every token is unseen.
    """
    if n_states < 2 or not 0 <= emitted_words <= min(
        broadcast_words, 2**16 - _FIRST_WORD_SYMBOL
    ):
        raise ValueError(
            "needs at least 2 states, and at most 65,534 emitted words that are all broadcast"
        )
    counts = token_counts(docs, split_words)
    frequent = select_most_frequent(counts, broadcast_words).toArrow()
    frequent = frequent.sort_by(
        [("count", "descending"), ("token", "ascending")]
    ).combine_chunks()
    n_words, n_distinct = counts.select(F.sum("count"), F.count("*")).first()
    n_emitted = min(emitted_words, frequent.num_rows)
    lexicon = Lexicon(
        counts, frequent, n_emitted, docs.count(), n_words or 0, n_distinct, smoothing
    )

    unigram = lexicon.symbol_masses()
    end_prob, unigram[END] = unigram[END] / unigram.sum(), 0.0
    unigram /= unigram.sum()
    hmm = _initialize_hmm(unigram, end_prob, n_states, seed)
    texts = stored(_encode(docs, lexicon).select("symbols"), "training-texts")
    for _ in range(n_iterations):
        transition_counts, emission_counts = compute_expected_counts(texts, hmm)
        hmm = _hmm_from_counts(
            transition_counts + smoothing, emission_counts + prior_tokens * unigram
        )
    return LanguageModel(lexicon, hmm)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts as a flat binary array, and each text's offsets into it."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts + 1)
    ), np.searchsorted(starts, offsets)


def compute_expected_counts(
    texts: DataFrame, hmm: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected transition and emission counts for each partition of ``texts``, then sum them in Spark."""
    n_states, n_symbols = hmm.emissions.shape
    states = [f"state_{state}" for state in range(n_states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_states, n_states + n_symbols))
        for batch in batches:
            counts += np.hstack(hmm.expected_counts(*_unpack_symbols(batch["symbols"])))
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [events, *np.ascontiguousarray(counts[:, events])], ["event", *states]
        )

    partial = texts.mapInArrow(
        count_partition,
        ", ".join(["event long", *(f"{state} double" for state in states)]),
    )
    sums = partial.groupBy("event").sum(*states).toArrow()
    totals = np.zeros((n_states, n_states + n_symbols))
    totals[:, np.asarray(sums["event"])] = [
        np.asarray(column) for column in sums.columns[1:]
    ]
    return totals[:, :n_states], totals[:, n_states:]


def _initialize_hmm(
    unigram: np.ndarray, end_prob: float, n_states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize sticky states with random emissions, which quickly converge to languages and topics."""
    emissions = unigram * np.random.default_rng(seed).dirichlet(
        np.full(n_states, 0.3), len(unigram)
    ).T.clip(1e-3)
    transitions = 0.98 * np.eye(n_states) + 0.02 / n_states
    transitions[0], transitions[:, 0] = 1 / n_states, end_prob
    return _hmm_from_counts(transitions, emissions)


def _hmm_from_counts(
    transitions: np.ndarray, emissions: np.ndarray
) -> HiddenMarkovModel:
    emissions = np.vstack([np.eye(1, emissions.shape[1], END), emissions[1:]])
    return HiddenMarkovModel(
        *(
            counts / counts.sum(axis=1, keepdims=True)
            for counts in (transitions, emissions)
        )
    )


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols of all texts as a flat array, and each text's offsets into it."""
    data, byte_offsets = flatten_bytes(packed)
    return data.view("<u2"), byte_offsets // 2


def _encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as packed ``symbols``, log masses from the broadcast counts, and its ``infrequent`` words."""
    frequent = docs.sparkSession.sparkContext.broadcast(lexicon.frequent)
    n_emitted = lexicon.n_emitted
    smoothing = lexicon.smoothing
    end_log_mass = math.log10(lexicon.n_texts + smoothing)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = frequent.value["token"].combine_chunks()
        log_masses = np.append(
            np.log10(np.asarray(frequent.value["count"]) + smoothing), 0.0
        )
        for batch in rebatch_by_text_size(batches, TOKENIZE_BATCH_BYTES):
            words, offsets = split_words(batch["text"])
            ranks = np.asarray(pc.index_in(words, vocab).fill_null(len(vocab)))
            is_rare = ranks >= n_emitted
            infrequent = np.flatnonzero(ranks == len(vocab))
            symbols = np.insert(
                np.where(is_rare, _RARE_SYMBOL, ranks + _FIRST_WORD_SYMBOL).astype(
                    "<u2"
                ),
                offsets[1:],
                END,
            )
            bin_ids = np.repeat(2 * np.arange(len(batch)), np.diff(offsets)) + is_rare
            sums = np.bincount(bin_ids, log_masses[ranks], 2 * len(batch)).astype(
                np.float64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "symbols": to_binary_array(
                        symbols, offsets + np.arange(len(offsets))
                    ),
                    "n_tokens": np.diff(offsets) + 1,
                    "n_rare": np.bincount(bin_ids, minlength=2 * len(batch))[1::2],
                    "emitted_log_mass": sums[::2] + end_log_mass,
                    "rare_log_mass": sums[1::2],
                    "infrequent": to_list_array(
                        words.take(infrequent), np.searchsorted(infrequent, offsets)
                    ),
                }
            )

    schema = (
        "doc_id long, symbols binary, n_tokens long, n_rare long, emitted_log_mass double, rare_log_mass double,"
        " infrequent array<binary>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
