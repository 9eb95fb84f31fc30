"""Tests for language identification, including GRU gradient checks and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventlens.llm import gru, language_id, queries
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support import make_df, rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    records = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(["aa"] * 50 + ["bb"] * 5)
    ]
    return language_id.fit(
        make_df(
            spark, LABELLED_SCHEMA, [*records, (90, "12", "cc"), (91, "words", None)]
        ),
        steps=60,
    )


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    windows = rng.integers(0, 4, (7, 5))
    labels = rng.integers(0, 2, 5)
    windows[4:, 0] = gru.PAD
    _, gradients = gru.loss_and_gradient(weights, windows, labels)
    for name, gradient in gradients._asdict().items():
        for direction in rng.normal(size=(3, *gradient.shape)):
            perturbed = (
                weights._replace(**{name: getattr(weights, name) + step * direction})
                for step in (1e-6, -1e-6)
            )
            loss_plus, loss_minus = (
                gru.loss_and_gradient(params, windows, labels)[0]
                for params in perturbed
            )
            assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
                (gradient * direction).sum(), rel=1e-4
            )


def test_position_predictions_use_bidirectional_context():
    weights = gru.init_weights(4, 2, np.random.default_rng(0))
    middle_probs = gru.predict_position_probabilities(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )[0, 1]
    assert len(set(middle_probs)) == 3


def test_predicts_language_from_full_text(spark, model):
    mixed_text = generate_text(1, 2000, "aa") + " " + generate_text(2, 5000, "bb")
    texts = [
        generate_text(200, 30, "aa"),
        generate_text(201, 30, "bb"),
        mixed_text,
        None,
        "",
        "12 ... 😀",
    ]
    result = rows(language_id.identify_language(documents(spark, texts), model))
    assert model.languages == ("aa", "bb")
    assert [row[1] for row in result] == ["aa", "bb", "bb", "und", "und", "und"]
    assert [row[2] for row in result] == pytest.approx([1, 1, 0.8, 0, 0, 0], abs=0.05)
    assert rows(
        language_id.drop_unidentified(documents(spark, texts), model, 0.9), "doc_id"
    ) == [(0,), (1,)]


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    empty_model = language_id.fit(make_df(spark, LABELLED_SCHEMA, [(1, "words", None)]))
    docs = documents(spark, ["words", "12"])
    assert rows(language_id.identify_language(docs, empty_model)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert rows(language_id.drop_unidentified(docs, empty_model)) == [(0, "words")]


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = language_id.LanguageModel(
        ("aa", "bb"), gru.Weights(*map(np.zeros_like, model.weights))
    )
    assert rows(
        language_id.identify_language(documents(spark, ["words"]), zero_weight_model)
    ) == [(0, "aa", 0.5)]


def test_training_excludes_held_out_documents(spark):
    records = [
        (
            n,
            generate_text(n, 5),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "aa",
        )
        for n in range(30)
    ]
    assert queries.train_language_model(
        make_df(spark, LABELLED_SCHEMA, records)
    ).languages == ("aa",)


def test_held_out_accuracy(roomy, sample_corpus):
    predictions = collect_by_id(queries.document_languages(roomy, sample_corpus))
    docs = pq.read_table(sample_corpus / "documents.parquet").to_pylist()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out = [doc for doc in docs if predictions[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.99
    )
