"""Tests that scoring the full backlog avoids redundant shuffles and model fits."""

from backlog_gate.operators.ranking import build_baseline
from backlog_gate.plans.system_scoring import score_by_system
from backlog_gate.scoring import inputs
from backlog_gate.scoring.word_vectors import WordVectors
from backlog_gate.storage import materialize
from tests.helpers import issue, make_issues_df, rows, get_shuffle_row_counts


def build_materialized_baseline(spark):
    issues = [issue(f"A-{i:02}") for i in range(30)] + [issue("A-00", priority="Minor")]
    issues += [
        issue(key, priority="Blocker", summary="🔥" * 30) for key in ("A-01", "B-1")
    ]
    return materialize(
        build_baseline(make_issues_df(spark, *issues, issue(None), issue(None)))
    )


def test_deduplication_shuffles_only_rows_with_duplicate_keys(spark, monkeypatch):
    baseline_df = build_materialized_baseline(spark)
    selected_df = inputs.select_rows_to_score(baseline_df, None)
    assert 0 < sum(get_shuffle_row_counts(selected_df)) <= 4
    expected = [(f"A-{i:02}", "Major") for i in range(30) if i != 1]
    assert rows(selected_df, "issue_key", "priority") == expected

    monkeypatch.setattr(inputs, "BROADCAST_KEYS", 1)
    assert rows(inputs.select_rows_to_score(baseline_df, None)) == rows(selected_df)


def test_both_embedding_scorers_share_one_fitted_model(spark, monkeypatch, out):
    original_fit, calls = WordVectors.fit, []
    monkeypatch.setattr(
        WordVectors, "fit", lambda texts: calls.append(texts) or original_fit(texts)
    )
    assert score_by_system(build_materialized_baseline(spark), out).scores.count() == 29
    assert len(calls) == 1
