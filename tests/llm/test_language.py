"""Check the network's gradients against finite differences, and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from slotwise.llm.byte_network import ByteNetwork, NetworkConfig
from slotwise.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from slotwise.llm.queries import document_languages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.tables import make_df

ALPHABETS = {"latin": "abcdefg", "greek": "αβγδεζη", "cyrillic": "абвгдеж"}
LABELLED_ROWS = [
    (random_text(seed, 40, letters), lang)
    for lang, letters in ALPHABETS.items()
    for seed in range(20)
]
FAST_CONFIG = NetworkConfig(steps=60)


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "latin"), ("words", None), ("123", "digits")]
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_df(spark, LABELLED_ROWS + invalid_rows), "count", "ticket"
        ),
        design=FAST_CONFIG,
    )


def test_gradients_match_finite_differences():
    config = NetworkConfig(window_bytes=12, filters_per_width=3, steps=3)
    fitted = ByteNetwork.fit([[b"abcabd"], [b"dcbdca"]], config)
    network = ByteNetwork(
        12, *(parameter.astype(float) for parameter in fitted.parameters)
    )
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (6, 12), np.uint8)
    classes = np.arange(6) % 2

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape) * (parameter != 0)
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_edge_case_rows(spark, model):
    mostly_greek = random_text(0, 2_000, ALPHABETS["latin"]) + random_text(
        0, 150_000, ALPHABETS["greek"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² … 😀"),
        (4, "АБВ ГДЕ"),
        (4, "АБВ ГДЕ"),
        (None, "bad cafe"),
        (5, mostly_greek),
    ]
    df = with_conflicting_columns(documents(spark, rows), "score", "lang_pred", "lang")
    predicted = with_language(df, model).collect()
    expected = ["und", "und", "und", "cyrillic", "cyrillic", "latin", "greek"]
    assert {(row.text, row.lang_pred) for row in predicted} == set(
        zip((text for _, text in rows), expected)
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predicted
    )
    assert_same_rows(
        filter_by_language_score(df, model), df.where("doc_id is null or doc_id > 3")
    )
    assert with_language(documents(spark, []), model).collect() == []


def test_rejects_text_without_dominant_language(spark, model):
    mixed_text = " ".join(
        random_text(0, 300 + 200 * (lang == "latin"), letters)
        for lang, letters in ALPHABETS.items()
    )
    assert filter_by_language_score(
        documents(spark, [(1, mixed_text)]), model
    ).isEmpty()


def test_unseen_script_scores_low_but_a_few_foreign_characters_are_tolerated(model):
    mostly_greek = f"{random_text(0, 60, ALPHABETS['greek'])} 潮 😀 (1999)."
    *unseen, greek = model.predict(
        [
            random_text(0, 60, "אבגדהוז"),
            random_text(0, 60, "潮満山川海空"),
            mostly_greek,
        ]
    )
    assert all(
        prediction.lang_pred in ALPHABETS and prediction.score < 0.3
        for prediction in unseen
    )
    assert greek.lang_pred == "greek"
    assert greek.score > 0.8


def test_keeps_bilingual_text_with_top_score_below_half(spark, model):
    word_counts = {"greek": 300, "cyrillic": 300, "latin": 60}
    text = " ".join(
        random_text(0, n_words, ALPHABETS[lang])
        for lang, n_words in word_counts.items()
    )
    assert model.predict([text])[0].score < 0.5
    assert_same_rows(
        filter_by_language_score(documents(spark, [(1, text)]), model), [(1, text)]
    )


def test_predicts_undetermined_without_training_labels(spark):
    assert fit_language_model(make_labelled_df(spark, [])).predict(["words"]) == [
        ("und", 0.0, 0.0)
    ]


def test_small_sample_covers_every_language_and_ignores_row_order(spark):
    rows = LABELLED_ROWS + [
        (random_text(seed, 40, ALPHABETS["latin"]), "latin")
        for seed in range(20, 2_000)
    ]
    dfs = make_labelled_df(spark, rows), make_labelled_df(spark, rows[::-1])
    forward_model, reversed_model = (
        fit_language_model(df, max_texts=30, design=FAST_CONFIG) for df in dfs
    )
    assert forward_model.languages == tuple(sorted(ALPHABETS))
    assert np.array_equal(forward_model.network.weights, reversed_model.network.weights)


def test_accuracy_on_held_out_sample_documents(spark, sample_folder):
    labels = dict(stored_rows(sample_folder, "documents", "doc_id", "lang"))
    predicted = document_languages(spark, sample_folder).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in predicted} == held_out
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predicted if row.held_out]
        )
        >= 0.98
    )
