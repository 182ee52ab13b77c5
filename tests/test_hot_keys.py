"""Test that a hot key in both the backlog and the scores is counted without a many-to-many join.

That join would produce ten billion rows, so these tests would not finish.
"""

import pytest

from backlog_gate.analysis.deferrals import (
    deferral_breakdown,
    deferral_curve,
    selection_composition,
)
from backlog_gate.analysis.policies import compare_policies
from backlog_gate.analysis.scores import signal_correlations
from backlog_gate.analysis.sensitivity import (
    rule_agreement,
    scope_sensitivity,
    threshold_sensitivity,
)
from backlog_gate.operators.gate import Gate
from backlog_gate.operators.gate_reports import reason_counts
from backlog_gate.operators.ranking import build_baseline, priority_rank, rankable
from backlog_gate.operators.selections import check_scores_complete
from backlog_gate.plans.gate import report_on_stored_baseline
from backlog_gate.policy import FIXED_RULE, QUANTILE_RULE
from backlog_gate.sources.policies import parse_policies
from backlog_gate.sources.tracker import TABLE_SCHEMAS
from tests.helpers import LONG_TEXT, rows, table, values

N = 100_000
HALF_OF_THE_PAIRS = N * N // 2


@pytest.fixture
def issues(spark):
    constants = {
        "issue_key": "HOT-1",
        "priority": "Major",
        "created_ts": "1",
        "summary": LONG_TEXT,
    }
    constants |= {"project": "HOT", "issue_type": "Bug", "file_name": "picks.csv"}
    constants |= {"status": "Open", "updated_ts": "1"}
    columns = [f"'{value}' AS {name}" for name, value in constants.items()]
    return rankable(spark.range(N).selectExpr("id AS row_no", *columns))


@pytest.fixture
def scores(spark):
    """Return score rows that alternate between having a null C score and passing the gate."""
    return spark.range(N).selectExpr(
        "id AS row_no",
        "'HOT-1' AS issue_key",
        "nullif(id % 2d, 0) AS c",
        "1d AS s",
        "0d AS v",
    )


@pytest.fixture
def gate():
    return Gate(QUANTILE_RULE, 0.1, 0.9)


def test_deferral_breakdown_handles_hot_key(issues, scores, gate):
    totals = rows(
        deferral_breakdown(issues, scores, gate), "baseline_count", "ready_count"
    )
    assert totals == [(N, HALF_OF_THE_PAIRS)] * 8


def test_deferral_curve_handles_hot_key(issues, scores, gate):
    curve_df = deferral_curve(issues, scores, gate)
    assert curve_df.filter(f"ready_count = k * {N // 2}").count() == N


def test_rule_agreement_handles_hot_key(issues, scores, gate):
    agreement_df = rule_agreement(priority_rank(issues), scores, gate, gate)
    assert values(agreement_df, "n_verdicts") == [HALF_OF_THE_PAIRS] * 2


def test_threshold_sensitivity_handles_hot_key(issues, scores):
    grid_df = threshold_sensitivity(issues, scores, [10], [90], depth=2)
    assert rows(grid_df, "ready_count", "top_ready_count") == [(HALF_OF_THE_PAIRS, N)]


def test_signal_correlations_handle_hot_key(issues, scores):
    correlations_df = signal_correlations(issues, scores)
    assert (
        rows(correlations_df, "n_pairs", "spearman") == [(HALF_OF_THE_PAIRS, None)] * 6
    )


def test_completeness_check_handles_hot_key(issues, scores):
    examples = rows(
        check_scores_complete(issues, scores, n=2), "row_no", "score_row_no", "n_gaps"
    )
    assert examples == [(0, 0, HALF_OF_THE_PAIRS), (0, 2, HALF_OF_THE_PAIRS)]


def test_gate_report_and_reason_counts_handle_hot_key(
    spark, issues, scores, tmp_path, out
):
    paths = [str(tmp_path / name) for name in ("baseline", "scores", "policy.json")]
    priority_rank(issues).write.parquet(paths[0])
    scores.write.parquet(paths[1])
    (tmp_path / "policy.json").write_text("{}")
    summary_df = report_on_stored_baseline(spark, *paths, out, ks=[N])
    assert rows(summary_df, "baseline_count", "ready_count") == [(N, HALF_OF_THE_PAIRS)]
    assert rows(reason_counts(summary_df, FIXED_RULE)) == [
        (N, "missing_scores", HALF_OF_THE_PAIRS)
    ]


def test_policy_comparison_handles_hot_key(spark, issues, scores):
    policies_df = parse_policies(
        table(spark, TABLE_SCHEMAS["gate_policies"], [("lenient", "{}")])
    )
    summary_df = compare_policies(priority_rank(issues), scores, policies_df, ks=[N])
    assert values(summary_df, "ready_count") == [HALF_OF_THE_PAIRS]


def test_scope_sensitivity_handles_hot_key(issues, scores):
    outcomes_df = scope_sensitivity(issues, scores, ks=[N])
    assert values(outcomes_df, "deferred_count") == [HALF_OF_THE_PAIRS] * 3


def test_selection_composition_handles_hot_key(issues, scores, gate):
    composition_df = selection_composition(build_baseline(issues), scores, gate, ks=[N])
    assert rows(
        composition_df.filter("facet = 'all'"), "stage", "n_verdicts", "mean_c"
    ) == [
        ("gated", HALF_OF_THE_PAIRS, 1),
        ("priority_only", N * N, 1),
    ]
