"""Tests for the toxicity, quality and language classifiers. Texts and labels built here, including insults, are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    make_codewords,
)
from panelcast.llm.quality import fit_quality
from panelcast.llm.terms import (
    STYLE_BITS,
    featurize_in_batches,
    ngram_terms,
    style_terms,
    word_terms,
)
from panelcast.llm.toxicity import (
    ToxicityModel,
    fit_factorization_machine,
    fit_toxicity,
)
from panelcast.llm.training import sample_training_examples
from tests.llm.support import random_text, table
from tests.support import sql, collect_tuples

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "12 + 3",
    "😀",
    "\x00",
    "x" * 100_000,
    random_text(random.Random(9), 150_000),
]
EDGE_CASE_LABELS = [(None, 1), (0, 0), (1, None), (2, 7), (10**9, 1)]


def collect_scores(spark, score_col, texts: list) -> list:
    return [
        value
        for _, value in sorted(
            collect_tuples(
                table(spark, list(enumerate(texts))).select("doc_id", score_col)
            )
        )
    ]


def held_out_rows(result_df, data_dir: str, n_folds: int, fold: int):
    rows = result_df.toPandas().merge(
        sql(data_dir, "FROM documents LEFT JOIN labels USING (doc_id)").df(),
        how="outer",
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % n_folds == fold for i in rows.doc_id
    ]
    assert rows.doc_id.is_unique and rows.score.between(0, 1).all()
    return rows[rows.held_out]


@pytest.mark.parametrize("featurize", [word_terms, style_terms, ngram_terms])
def test_features_are_independent_of_other_rows_in_batch(featurize):
    texts = pa.array(["same", "same", *EDGE_CASE_TEXTS[:-1], "Ünï“code” a-b", "end"])
    batch_terms = featurize(texts)
    for row in range(len(texts)):
        for actual, expected in zip(
            batch_terms.take(np.array([row])), featurize(texts[row : row + 1])
        ):
            np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("featurize", [word_terms, style_terms])
@pytest.mark.parametrize("words", ["one two ", "Seventy “thirteenths”\n"])
def test_batched_featurization_counts_every_word_in_long_text(featurize, words):
    texts = pa.array(["first", words * 200_000 + "last"])
    for row, batch in enumerate(featurize_in_batches(featurize, texts)):
        for actual, expected in zip(batch, featurize(texts[row : row + 1])):
            np.testing.assert_array_equal(actual, expected)


def test_long_text_without_whitespace_is_not_truncated():
    text = "山川" * 300_000
    (terms,) = featurize_in_batches(ngram_terms, pa.array([text]))
    assert terms.row_sums()[0] == pytest.approx(2 * len(text.encode()), abs=10)


def test_training_sample_is_capped_and_keeps_minority_class(spark):
    docs_df = table(spark, [(i, f"text {i}") for i in range(300)] * 2)
    labels_df = table(spark, [(i, int(i < 5)) for i in range(3000)], LABELS_SCHEMA)
    terms, sampled_labels = sample_training_examples(
        docs_df, labels_df, word_terms, max_examples=40
    )
    assert terms.n_rows == len(sampled_labels) == 40 and sampled_labels.sum() == 5


def test_factorization_machine_margins_and_gradient_match_reference():
    rng = np.random.default_rng(0)
    model = ToxicityModel(None, None, rng.normal(size=(6, 4)))
    x = rng.random((7, 5))
    labels = np.arange(7) % 2
    weights = model.parameters[:, 0]
    factors = model.parameters[:, 1:]
    interactions = sum(
        x[:, i] * x[:, j] * (factors[i] @ factors[j])
        for i, j in itertools.combinations(range(5), 2)
    )
    np.testing.assert_allclose(
        model.margins(x), weights[-1] + x @ weights[:-1] + interactions
    )

    def loss(parameters):
        return np.logaddexp(
            0, (1 - 2 * labels) * model._replace(parameters=parameters).margins(x)
        ).mean()

    perturbation = 1e-6 * rng.normal(size=model.parameters.shape)
    central_difference = (
        loss(model.parameters + perturbation) - loss(model.parameters - perturbation)
    ) / 2
    assert (model.gradient(x, labels, penalty=0) * perturbation).sum() == pytest.approx(
        central_difference
    )


def test_factorization_machine_learns_interactions_linear_model_cannot():
    rng = random.Random(0)
    # Each insult is toxic only when paired with its target group; each word is equally common in toxic and non-toxic pairs.
    cases = {
        "grub elves": 1,
        "snot trolls": 1,
        "grub trolls": 0,
        "snot elves": 0,
        "": 0,
        "fine": 0,
    }
    texts, labels = zip(
        *(
            (f"{random_text(rng, 20)} {words}", label)
            for words, label in list(cases.items()) * 250
        )
    )
    terms, labels = word_terms(pa.array(texts)), np.array(labels, np.float32)

    def held_out_accuracy(n_factors: int) -> float:
        model = fit_factorization_machine(
            terms.take(np.arange(1200)),
            labels[:1200],
            256,
            n_factors,
            n_steps=1500,
            seed=0,
        )
        margins = model.margins(model.inputs(terms).dense(len(model.scales)))
        return np.mean((margins > 0)[1200:] == labels[1200:])

    assert held_out_accuracy(n_factors=0) < 0.85 < 0.99 < held_out_accuracy(n_factors=8)


def test_factorization_machine_selects_interaction_only_features():
    rng = random.Random(0)
    # No word is predictive on its own: exactly half of the texts containing it are toxic, matching the base rate.
    cases = {"grub elves": 1, "snot trolls": 1, "grub trolls": 0, "snot elves": 0}
    texts, labels = zip(
        *(
            (f"{random_text(rng, 20)} {words}", label)
            for words, label in list(cases.items()) * 400
        )
    )
    terms, labels = word_terms(pa.array(texts)), np.array(labels, np.float32)

    def held_out_accuracy(paired_terms: int) -> float:
        model = fit_factorization_machine(
            terms.take(np.arange(1200)), labels[:1200], 1024, 8, 1500, 0, paired_terms
        )
        margins = model.margins(model.inputs(terms).dense(len(model.scales)))
        return np.mean((margins > 0)[1200:] == labels[1200:])

    assert (
        held_out_accuracy(paired_terms=0)
        < 0.6
        < 0.99
        < held_out_accuracy(paired_terms=2048)
    )


def test_toxicity_handles_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [(i, random_text(rng, 30) + " you Grub" * (i % 2)) for i in range(200)]
    labels_df = table(
        spark, [(i, i % 2) for i in range(201)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    model = fit_toxicity(
        table(spark, [*rows, rows[0], (200, None), (None, "x")]), labels_df
    )
    *clean_scores, toxic_score, duplicate_score = collect_scores(
        spark,
        model.score("text"),
        EDGE_CASE_TEXTS + [random_text(rng, 200) + " “YOU GRUB”"] * 2,
    )
    assert (
        0 <= min(clean_scores)
        and max(clean_scores) < 0.5 < toxic_score == pytest.approx(duplicate_score)
        and clean_scores[0] == clean_scores[1]
    )


def test_quality_score_matches_weighted_knn_vote(spark):
    rng = random.Random(0)
    texts = [
        (
            random_text(rng, 40)
            if i % 2
            else random_text(rng, 40).upper().replace(" ", "!! ")
        )
        for i in range(70)
    ]
    labels_df = table(
        spark, [(i, i % 2) for i in range(60)] + EDGE_CASE_LABELS, LABELS_SCHEMA
    )
    model = fit_quality(
        table(spark, [*enumerate(texts), (0, texts[0]), (None, "x")]),
        labels_df,
        n_neighbours=35,
    )
    scores = collect_scores(spark, model.score("text"), texts[60:] + EDGE_CASE_TEXTS)

    latent = (
        np.sqrt(style_terms(pa.array(texts[60:])).dense(2**STYLE_BITS))
        @ model.projection
    )
    for row, cosines in enumerate(
        latent @ model.examples.T / np.linalg.norm(latent, axis=1, keepdims=True)
    ):
        nearest = np.argsort(-cosines)[:35]
        vote = np.average(
            model.labels[nearest], weights=(1.001 - cosines[nearest]) ** -2
        )
        assert scores[row] == pytest.approx(vote, abs=1e-5) and round(vote) == row % 2
    assert (
        scores[10:13] == pytest.approx([0.5] * 3)
        and scores[-1] > 0.9
        and 0 <= min(scores) <= max(scores) <= 1
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_score_defaults_to_half_without_training_data(spark, fit):
    score_col = fit(table(spark, []), table(spark, [], LABELS_SCHEMA)).score("text")
    assert (
        collect_scores(spark, score_col, [None, "text"]) == [0.5, 0.5]
        and collect_scores(spark, score_col, []) == []
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 40])
def test_codewords_correct_errors(n_languages):
    codewords = make_codewords(n_languages)
    min_distance = min((a != b).sum() for a, b in itertools.combinations(codewords, 2))
    assert (
        min_distance >= codewords.shape[1] / 4
        and (np.ptp(codewords, axis=0) == 2).all()
    )
    flipped = codewords * np.where(
        np.arange(codewords.shape[1]) < (min_distance - 1) // 2, -1, 1
    )
    scores = LanguageIdentifier([], codewords, np.ones(codewords.shape), None).decode(
        flipped
    )
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[3.0, -2.0]])
    uniform, weighted = (
        LanguageIdentifier([], codewords, np.array([bit_weights] * 2), None)
        for bit_weights in ([1, 1], [0.4, 1.6])
    )
    assert (uniform.decode(margins).argmax(), weighted.decode(margins).argmax()) == (
        0,
        1,
    )


def test_language_id_handles_edge_case_and_ambiguous_texts(spark):
    rng = random.Random(0)
    syllables = {
        "aa": "ka lo mi ne su ta ri po ve du",
        "bb": "жи ву ша до",
        "cc": "山 川 木 火",
        None: "qq xx",
    }
    rows = [
        (i, random_text(rng, 30, syllables[lang]), lang)
        for i, lang in enumerate(list(syllables) * 20)
    ]
    rows += [rows[0], (None, "ka", "dd"), (99, None, "ee")]
    model = fit_language_identifier(
        table(spark, rows, "doc_id long, text string, lang string")
    )
    predictions = collect_scores(
        spark,
        model.identify("text"),
        [*EDGE_CASE_TEXTS, random_text(rng, 9, syllables["bb"]), "山川 木", "ωψ"],
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        predictions[:6]
        == [{"language": "und", "confidence": 0.0, "is_ambiguous": True}] * 6
    )
    assert [(p["language"], p["is_ambiguous"]) for p in predictions[7:10]] == [
        (lang, False) for lang in model.languages
    ]
    assert (
        predictions[-1]["is_ambiguous"]
        and predictions[-1]["language"] in model.languages
    )


@pytest.mark.parametrize(
    ("rows", "language"), [([], "und"), ([(1, "ka lo", "aa")], "aa")]
)
def test_fewer_than_two_languages(spark, rows, language):
    prediction_col = fit_language_identifier(
        table(spark, rows, "doc_id long, text string, lang string")
    ).identify("text")
    assert (
        collect_scores(spark, prediction_col.language, ["text", None])
        == [language, "und"]
        and collect_scores(spark, prediction_col, []) == []
    )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_accuracy_per_class(spark, corpus_dir, query, label, n_folds, fold):
    rows = held_out_rows(query(spark, corpus_dir), corpus_dir, n_folds, fold).dropna(
        subset=label
    )
    accuracy = (rows.predicted == rows[label]).groupby(rows[label]).mean()
    assert accuracy[0] > 0.99 and accuracy[1] > 0.9


def test_held_out_accuracy_per_language(spark, sample_dir):
    rows = held_out_rows(
        queries.predicted_languages(spark, sample_dir), sample_dir, 4, 2
    )
    assert (rows.lang_pred == rows.lang).groupby(rows.lang).mean().min() > 0.98
