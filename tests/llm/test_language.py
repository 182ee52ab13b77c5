"""Tests for language identification: held-out accuracy, calibration and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_gate.llm.language import (
    LanguageTrainingConfig,
    fit_language_model,
    filter_by_language_confidence,
)
from tests.helpers import evaluate_column_function, table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    doc_counts = {"aa": 300, "bb": 60, "cc": 8}
    examples = [
        (prose(rng, 40, lang), lang)
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    edge_cases = [
        (None, "xx"),
        ("123", "xx"),
        ("unlabelled words", None),
        *[examples[0]] * 200,
    ]
    return with_conflicting_columns(
        table(spark, "text string, lang string", examples + edge_cases)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, LanguageTrainingConfig(max_documents=150))


def predict_languages(spark, model, texts):
    return [
        tuple(row)
        for row in evaluate_column_function(
            spark, lambda x: model.predict(F.col(x)), texts
        )
    ]


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    rng = random.Random(1)
    cases = [
        (prose(rng, size, lang), lang)
        for lang in SYLLABLES
        for size in (3, 10, 100) * 10
    ]
    predictions = predict_languages(spark, model, [text for text, _ in cases])
    assert model.languages == list(SYLLABLES)
    assert [lang for lang, _ in predictions] == [lang for _, lang in cases]
    assert all(0.65 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{prose(rng, 200, 'aa')} {prose(rng, 60_000, 'bb')}"
    assert predict_languages(spark, model, [text])[0][0] == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_confidence_filter_preserves_columns_and_passing_rows(spark, model):
    docs_df = documents(
        spark, [None, "42", *[prose(random.Random(3), 20)] * 2], [1, 2, None, None]
    )
    filtered_df = filter_by_language_confidence(docs_df, model)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        [None, None],
    )


def test_idf_is_computed_on_full_dataset_not_sample(model):
    n_labelled = 300 + 60 + 8 + 200
    assert (model.idf.min(), model.idf.max()) == pytest.approx(
        (1, 1 + np.log(1 + n_labelled))
    )


def test_stronger_l1_penalty_yields_sparser_model(labelled, model):
    sparse_model = fit_language_model(
        labelled, LanguageTrainingConfig(max_documents=150, l1=1.0)
    )
    assert 0 < len(sparse_model.used) < len(model.used) / 2


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(4)
    lang_pairs = [rng.sample(["aa", "bb"], 2) for _ in range(2000)]
    noisy_rows = [
        (prose(rng, 6, lang), wrong_lang if rng.random() < 0.2 else lang)
        for lang, wrong_lang in lang_pairs
    ]
    model = fit_language_model(
        table(spark, "text string, lang string", noisy_rows[:1500])
    )
    predictions = predict_languages(
        spark, model, [text for text, _ in noisy_rows[1500:]]
    )
    accuracy = np.mean(
        [lang == label for (lang, _), (_, label) in zip(predictions, noisy_rows[1500:])]
    )
    assert np.mean([score for _, score in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([("ka", "aa")], ("aa", 1))]
)
def test_handles_empty_or_single_language_training_set(spark, known, expected):
    model = fit_language_model(table(spark, "text string, lang string", known))
    assert predict_languages(spark, model, ["some words"]) == [expected]
