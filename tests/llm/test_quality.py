"""Test the conditional random field against brute force, and quality scoring on unseen texts."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_gate.llm.crf import ChainCrf
from backlog_gate.llm.quality import MIN_QUALITY, fit_quality_model, filter_by_quality
from tests.helpers import evaluate_column_function, table, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(i, int(i % 4 > 0)) for i in range(240)]
    texts = [
        (prose if is_good else junk)(rng, 80) for _, is_good in labels
    ] + EDGE_CASE_TEXTS
    dirty_labels = [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 0),
        (3, 7),
        (240, 0),
        (241, 0),
        (999, 1),
    ]
    return fit_quality_model(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels + dirty_labels)
    )


def scores(spark, model, texts):
    return evaluate_column_function(spark, lambda x: model.score(F.col(x)), texts)


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 0, 1, 4])
    labels = np.array([1, 0, 0, 1, 1, 1, 0, 1])
    features = rng.normal(size=(8, 3))
    params = rng.normal(size=7)
    edges = np.array([0, 1, 4, 5, 6])

    def compute_sufficient_stats(y):
        return np.append(
            y @ features, np.bincount(2 * y[edges] + y[edges + 1], minlength=4)
        )

    labellings = np.array(list(product([0, 1], repeat=8)))
    stats = np.array([compute_sufficient_stats(y) for y in labellings])
    weights = np.exp(stats @ params)
    probabilities = weights / weights.sum()

    crf = ChainCrf(params[:3], params[3:].reshape(2, 2))
    loss, gradient = crf.loss(features, labels, sizes)
    assert crf.marginals(features, sizes) == pytest.approx(probabilities @ labellings)
    assert loss == pytest.approx(
        np.log(weights.sum()) - compute_sufficient_stats(labels) @ params
    )
    assert gradient == pytest.approx(
        probabilities @ stats - compute_sufficient_stats(labels)
    )


def test_quality_threshold_separates_unseen_prose_from_junk(spark, model):
    rng = random.Random(1)
    good = [prose(rng, size) for size in (2, 10, 100, 30_000, *[60] * 30)]
    bad = [junk(rng, size) for size in (10, 100, 30_000, *[60] * 30)]
    assert (
        max(scores(spark, model, bad)) < MIN_QUALITY < min(scores(spark, model, good))
    )


def test_mixed_text_score_matches_prose_fraction_regardless_of_order(spark, model):
    rng = random.Random(2)
    good, bad = prose(rng, 900), junk(rng, 300)
    texts = [f"{good}\n\n{bad}", f"{bad}\r\n{good}"]
    prose_fraction = len(good) / (len(good) + len(bad))
    assert scores(spark, model, texts) == pytest.approx([prose_fraction] * 2, abs=0.03)

    labelled, _ = evaluate_column_function(
        spark, lambda x: model.label_lines(F.col(x)), texts
    )
    lines = texts[0].split("\n")
    assert [row.line for row in labelled] == [i for i, line in enumerate(lines) if line]
    assert (
        np.mean([row.good == (row.line <= good.count("\n")) for row in labelled]) > 0.95
    )


def test_edge_case_texts_score_in_range_and_blank_texts_score_zero(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert actual[:3] == [0, 0, 0] == scores(spark, model, EDGE_CASE_TEXTS[:3])
    assert all(0 <= score <= 1 for score in actual)


def test_without_labels_only_blank_texts_are_dropped(spark):
    docs = documents(spark, ["$$$ ###", "$$$ ###", "Fine words.", " "], [1, 1, None, 2])
    filtered_df = filter_by_quality(
        docs, fit_quality_model(docs, table(spark, LABELS_SCHEMA, []))
    )
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 1, 1],
    )
