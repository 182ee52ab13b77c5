"""Queries that apply the readiness gate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.analysis.estimates import approx_gate, verdicts_by_priority
from backlog_gate.execution import run_concurrently, repartition_small_scan
from backlog_gate.operators.gate import (
    resolve_gate,
    resolve_gates,
    filter_scores_by_keys,
)
from backlog_gate.operators.gate_reports import reason_counts
from backlog_gate.operators.ranking import (
    build_baseline,
    priority_rank,
    rankable,
    materialize_sort_keys,
)
from backlog_gate.operators.selections import assign_triage_labels
from backlog_gate.plans.end_to_end import export_to_report
from backlog_gate.plans.gate import (
    GateRun,
    gate_backlog,
    gate_by_each_policy,
    gate_top_sets,
    report_on_stored_baseline,
)
from backlog_gate.plans.projects import gate_projects
from backlog_gate.plans.run_files import gate_run_files
from backlog_gate.plans.strict_runs import run_exports_strictly
from backlog_gate.plans.system_scoring import score_and_gate
from backlog_gate.policy import DECILE_POLICY, QUARTER_POLICY, Policy, QuantilePolicy
from backlog_gate.runs import job_folder
from backlog_gate.schemas import (
    BASELINE_COLUMNS,
    DEFAULT_DEPTH,
    DEFAULT_KS,
    RANK,
    SCORE_COLUMNS,
)
from backlog_gate.sources.policies import parse_policies, save_gate_policy
from backlog_gate.sources.tables import write_table
from backlog_gate.sources.tracker import Tracker
from backlog_gate.storage import materialize

# Issues that pass the decile gate but fail this stricter policy are borderline.
INSPECTION_MARGIN = QuantilePolicy(s_min_quantile=0.15, v_max_quantile=0.85)

_VERDICT_COLUMNS = (
    RANK,
    "score_row_no",
    "issue_key",
    *SCORE_COLUMNS,
    "gate_reasons",
    "is_ready",
)
_QUANTILE_SUMMARY_COLUMNS = (
    "s_limit AS s_q",
    "v_limit AS v_q",
    "baseline_count",
    "ready_count",
    "deferred_count",
    "deferred_rate",
    "missing_scores",
    "low_s_q",
    "high_v_q",
)


def _prepare_run(spark: SparkSession, policy: Policy) -> tuple[str, str]:
    """Save the policy to the job's output directory and return ``(policy_path, out_dir)``."""
    out_dir = job_folder(spark, "gate")
    save_gate_policy(spark, policy, f"{out_dir}/policy.json")
    return f"{out_dir}/policy.json", out_dir


def _gate_top_sets(
    spark: SparkSession, data_dir: str, policy: Policy, ks: Sequence[int] = DEFAULT_KS
) -> GateRun:
    """Gate each top-K set, ranking only up to the largest K to avoid sorting the full backlog."""
    tracker = Tracker(spark, data_dir)
    top_df = build_baseline(tracker.issues(), depth=max(ks))
    return gate_top_sets(
        top_df, tracker.table("issue_scores"), *_prepare_run(spark, policy), ks
    )


def _report_on_top_sets(
    spark: SparkSession, data_dir: str, policy: Policy, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Build the top-K gate report, storing only what it needs: the largest set's ranks and keys."""
    tracker = Tracker(spark, data_dir)
    policy_path, out_dir = _prepare_run(spark, policy)
    top_path = f"{out_dir}/top_{max(ks)}_ranks"
    scores_path = tracker.path("issue_scores")
    write_table(priority_rank(rankable(tracker.issues()), depth=max(ks)), top_path)
    return report_on_stored_baseline(
        spark, top_path, scores_path, policy_path, out_dir, ks
    )


def quantile_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-K verdicts, deferring the bottom specificity and top volatility deciles."""
    return _gate_top_sets(spark, data_dir, DECILE_POLICY).verdicts.select(
        "k", *_VERDICT_COLUMNS
    )


def fixed_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-K verdicts using fixed thresholds on all three scores."""
    return _gate_top_sets(spark, data_dir, QUARTER_POLICY).verdicts.select(
        "k", *_VERDICT_COLUMNS
    )


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the top 50, 100, 250 and 500 issues the decile gate defers, and why."""
    summary_df = _report_on_top_sets(spark, data_dir, DECILE_POLICY)
    return summary_df.selectExpr("k", "gate_rule", *_QUANTILE_SUMMARY_COLUMNS)


def gated_topk_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored top-K sets after the decile gate: ready issues with their original ranks."""
    gated_df = _gate_top_sets(spark, data_dir, DECILE_POLICY).gated
    return gated_df.select("k", *BASELINE_COLUMNS, "score_row_no", *SCORE_COLUMNS)


def gate_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each deferral reason per top-K set under fixed thresholds."""
    return reason_counts(
        _report_on_top_sets(spark, data_dir, QUARTER_POLICY), QUARTER_POLICY.rule
    )


def export_to_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gate report for the CSV export files, scoring issues from their text alone."""
    export_path = Tracker(spark, data_dir).path("export_files")
    summary_df = export_to_report(
        spark, export_path, *_prepare_run(spark, DECILE_POLICY)
    )
    return summary_df.selectExpr("k", "scored_count", *_QUANTILE_SUMMARY_COLUMNS)


def export_strict_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gate report per export file, or the error if a bad record aborted its run."""
    files_df = Tracker(spark, data_dir).table("export_files")
    return run_exports_strictly(files_df, *_prepare_run(spark, DECILE_POLICY)).summary


def gate_run_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate each team's selection using its own scores, keeping extra columns from both files."""
    files_df = repartition_small_scan(
        Tracker(spark, data_dir).table("stage_files"), "file_id"
    )
    return gate_run_files(files_df, job_folder(spark, "run-gates"))


def embedding_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ranked issues per project with the embedding scorers, then apply the gate."""
    policy_path, out_dir = _prepare_run(spark, DECILE_POLICY)
    baseline_df = write_table(
        build_baseline(Tracker(spark, data_dir).issues()), f"{out_dir}/baseline"
    )
    return score_and_gate(baseline_df, policy_path, out_dir).select(
        RANK,
        "issue_key",
        "system",
        "class",
        *SCORE_COLUMNS,
        "s_q",
        "v_q",
        *_VERDICT_COLUMNS[-2:],
    )


def policy_gate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top-K deferrals for each valid stored policy."""
    tracker = Tracker(spark, data_dir)
    top_df = priority_rank(rankable(tracker.issues()), depth=DEFAULT_DEPTH)
    return gate_by_each_policy(
        top_df,
        tracker.scores(),
        tracker.table("gate_policies"),
        job_folder(spark, "policies"),
    )


def gate_policy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored policies into a typed table with a validation status for each."""
    return parse_policies(Tracker(spark, data_dir).table("gate_policies"))


def project_gate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gate report for each project using per-project ranks and deciles."""
    tracker = Tracker(spark, data_dir)
    rankable_df = rankable(tracker.issues())
    return gate_projects(
        rankable_df, tracker.scores(), job_folder(spark, "project-gates")
    )


def backlog_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decile gate's verdict and reasons for every ranked issue."""
    tracker = Tracker(spark, data_dir)
    scores_df = tracker.scores()
    ranked_df, gate = run_concurrently(
        spark,
        lambda: priority_rank(materialize_sort_keys(rankable(tracker.issues()))),
        lambda: resolve_gate(scores_df),
    )
    issues_df = ranked_df.select(RANK, "row_no", "issue_key")
    return gate_backlog(
        issues_df, scores_df, gate, job_folder(spark, "verdicts")
    ).select(*_VERDICT_COLUMNS)


def three_way_gate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each of the top 500 issues as ELIGIBLE, INSPECT or DEFER, with the reason."""
    tracker = Tracker(spark, data_dir)
    scores_df = tracker.scores()
    top_df, (gate, margin_gate) = run_concurrently(
        spark,
        lambda: materialize(
            priority_rank(rankable(tracker.issues()), ["priority"], DEFAULT_DEPTH)
        ),
        lambda: resolve_gates([DECILE_POLICY, INSPECTION_MARGIN], scores_df),
    )
    return assign_triage_labels(
        top_df, filter_scores_by_keys(top_df, scores_df), gate, margin_gate
    ).select(RANK, "issue_key", "priority", *SCORE_COLUMNS, "gate_label", "gate_reason")


def approx_quantile_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all backlog verdicts by priority, using approximate deciles from a single scan."""
    tracker = Tracker(spark, data_dir)
    scores_df = tracker.scores()
    return verdicts_by_priority(
        rankable(tracker.issues()), scores_df, approx_gate(scores_df)
    )
