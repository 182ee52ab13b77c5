"""Numerical checks of the GRU, and tests of corpus scores against reference token counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from backlog_gate.llm import gru
from backlog_gate.llm.gru import END_SYMBOL, Network
from backlog_gate.llm.lm_scoring import LmTrainingConfig, fit_recurrent_model
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_ascii, documents, prose


@pytest.fixture
def network():
    initial_network = Network.from_counts(np.arange(9.0, 0, -1), width=3, classes=3)
    return initial_network.with_vector(
        np.random.default_rng(0).normal(size=len(initial_network.vector))
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 9, (7, 4))
    state = rng.normal(size=(4, 3))
    assert END_SYMBOL in symbols[1:-1]

    def backprop(params):
        return network.with_vector(params).backpropagate(
            symbols[:-1], symbols[1:], state
        )

    perturbations = np.eye(len(network.vector)) * 1e-6
    numerical_grad = [
        (backprop(network.vector + d)[0] - backprop(network.vector - d)[0]) / 2e-6
        for d in perturbations
    ]
    assert backprop(network.vector)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_next_symbol_probabilities_sum_to_one(network):
    sequences = np.array([[4, 7, symbol, END_SYMBOL] for symbol in range(9)])
    log_probs = network.log_probabilities(sequences.ravel(), np.full(9, 4)).reshape(
        9, 4
    )
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, monkeypatch
):
    rng = np.random.default_rng(2)
    lengths = np.array([40, 1, 7, 40, 90])
    symbols = np.concatenate(
        [[*rng.integers(1, 9, length - 1), END_SYMBOL] for length in lengths]
    )
    single_sequence = symbols[:, None]
    loss, *_ = network.backpropagate(
        np.roll(single_sequence, 1), single_sequence, np.ones((1, 3))
    )
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 8)
    assert network.log_probabilities(symbols, lengths).sum() == pytest.approx(-loss)


@pytest.mark.parametrize("n_training", [0, 50])
def test_counts_are_exact_for_common_and_rare_words(spark, n_training):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 60) for _ in range(60)),
        prose(rng, 12_000),
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts) - 1), 0]
    tokens = [[*tokenize_ascii(text), None] for text in texts]
    counts = Counter(token for text in tokens[:n_training] for token in text)
    smoothed_total = counts.total() + len(counts) + 1

    config = LmTrainingConfig(own_symbols=5, common_words=20, shared_symbols=16)
    model = fit_recurrent_model(documents(spark, texts[:n_training]), config)
    actual = rows(model.score(documents(spark, texts, ids)))
    expected = sorted(
        (
            i,
            len(text),
            sum(t in counts for t in text),
            sum(math.log10(counts[t] + 1) for t in text),
        )
        for i, text in zip(ids, tokens)
    )
    assert model.tokens == counts.total()
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    base_scores = [
        log_sum - n_tokens * math.log10(smoothed_total)
        for _, n_tokens, _, log_sum in expected
    ]
    assert [row[3] for row in actual] == pytest.approx(base_scores, rel=1e-12)
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_word_order_is_learned_from_all_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]

    def make_cyclic_sequence() -> list[str]:
        return (words * 5)[rng.randrange(12) :][: rng.randint(30, 45)]

    model = fit_recurrent_model(
        documents(spark, [" ".join(make_cyclic_sequence()) for _ in range(400)])
    )
    unseen = words * 4
    texts = [" ".join(unseen), " ".join(rng.sample(unseen, len(unseen)))]
    (_, base_score, ordered_score), (_, shuffled_base_score, shuffled_score) = rows(
        model.score(documents(spark, texts)), "doc_id", "base_score", "score"
    )
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < base_score / 3 < ordered_score


def test_model_is_independent_of_corpus_partitioning(spark):
    docs_df = documents(
        spark, [prose(random.Random(seed % 30), 20) for seed in range(40)]
    )
    baseline, repartitioned = (
        fit_recurrent_model(df).network
        for df in (docs_df, docs_df.repartition(7, "text"))
    )
    assert np.array_equal(baseline.vector, repartitioned.vector)


def test_word_probabilities_sum_to_symbol_probability(spark):
    text = "a a a b b c d e"
    config = LmTrainingConfig(own_symbols=1, common_words=2, shared_symbols=1)
    model = fit_recurrent_model(documents(spark, [text]), config)
    single_word_df = documents(spark, [*set(text.split()), "unseen"])
    total_prob = sum(
        10**score for (score,) in rows(model.score(single_word_df), "score")
    )
    symbol_log_probs = model.network.log_probabilities(
        np.array([1, END_SYMBOL, 2, END_SYMBOL]), np.array([2, 2])
    )
    assert total_prob == pytest.approx(
        np.exp(symbol_log_probs.reshape(2, 2).sum(axis=1)).sum(), rel=1e-5
    )
