"""Queries that analyze gate results across the full backlog."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.analysis import deferrals, sensitivity
from backlog_gate.analysis.backtest import backtest_verdicts
from backlog_gate.execution import run_concurrently
from backlog_gate.operators.gate import resolve_gate, resolve_gates
from backlog_gate.operators.ranking import (
    build_baseline,
    priority_rank,
    rankable,
    materialize_sort_keys,
)
from backlog_gate.policy import DECILE_POLICY, QUARTER_POLICY
from backlog_gate.schemas import DEFAULT_DEPTH
from backlog_gate.sources.tracker import Tracker
from backlog_gate.storage import materialize


def _read_issues_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tracker = Tracker(spark, data_dir)
    return tracker.issues(), tracker.scores()


def deferral_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate report for every K, showing the ranking depth needed for N ready issues."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    return deferrals.deferral_curve(rankable(issues), scores, resolve_gate(scores))


def deferral_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deferrals by project, priority and class, with all subtotals."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    return deferrals.deferral_breakdown(rankable(issues), scores, resolve_gate(scores))


def project_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's exported rows by outcome, from filtering to readiness."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    return deferrals.project_funnel(issues, scores, resolve_gate(scores))


def selection_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each top-K set's priorities, classes and mean scores, before and after gating."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    top_issues, gate = run_concurrently(
        spark,
        lambda: materialize(build_baseline(issues, depth=DEFAULT_DEPTH)),
        lambda: resolve_gate(scores),
    )
    return deferrals.selection_composition(top_issues, scores, gate)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the configured quantiles affect deferrals in the top 500 and the full backlog."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    return sensitivity.threshold_sensitivity(rankable(issues), scores)


def scope_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the choice of issues to score affects the thresholds and verdicts."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    return sensitivity.scope_sensitivity(rankable(issues), scores)


def gate_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the verdicts of the fixed and decile gates to assess a switch between them."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    ranked, (fixed_gate, quantile_gate) = run_concurrently(
        spark,
        lambda: priority_rank(materialize_sort_keys(rankable(issues))),
        lambda: resolve_gates([QUARTER_POLICY, DECILE_POLICY], scores),
    )
    return sensitivity.rule_agreement(ranked, scores, fixed_gate, quantile_gate)


def verdict_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often deferred and ready issues were later rewritten or re-prioritised."""
    issues, scores = _read_issues_and_scores(spark, data_dir)
    updates = Tracker(spark, data_dir).updates()
    return backtest_verdicts(rankable(issues), scores, resolve_gate(scores), updates)
