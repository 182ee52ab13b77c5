"""Queries that validate, merge and analyze the output of external scorers."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.analysis import scores as analysis
from backlog_gate.execution import repartition_small_scan
from backlog_gate.operators import scoring_runs, signals
from backlog_gate.operators.ranking import rankable
from backlog_gate.plans.scoring import (
    audit_scores,
    merge_scoring_runs,
    preflight_inputs,
)
from backlog_gate.runs import job_folder
from backlog_gate.sources.tables import write_table
from backlog_gate.sources.tracker import Tracker


def _read_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        Tracker(spark, data_dir).table("stage_files"), "file_id"
    )


def scorer_preflight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns for each scorer input file and scorer."""
    return preflight_inputs(
        _read_stage_files(spark, data_dir), job_folder(spark, "preflight")
    ).findings


def scoring_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which signals of each scoring run are reusable, invalid or not yet computed."""
    latest_files_df = scoring_runs.latest_files(_read_stage_files(spark, data_dir))
    return scoring_runs.signal_status(latest_files_df).drop("problem")


def score_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every signal file and scores file."""
    return scoring_runs.infer_column_types(_read_stage_files(spark, data_dir))


def score_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each scores file for required columns, missing values, ranges and monotonic scores."""
    return scoring_runs.audit_score_files(_read_stage_files(spark, data_dir))


def merge_signal_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each scoring run's three signal files into scores."""
    return merge_scoring_runs(
        _read_stage_files(spark, data_dir), job_folder(spark, "merge")
    )


def merge_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three backlog-wide signals into one scores table."""
    merged_df = signals.merge_signals(Tracker(spark, data_dir).signals())
    return write_table(merged_df, f"{job_folder(spark, 'merge')}/scores")


def signal_merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues that are dropped or duplicated when the three signals are merged."""
    return signals.find_merge_anomalies(Tracker(spark, data_dir).signals())


def score_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the scores file for missing values, ranges and scores that follow row order."""
    scores_df = Tracker(spark, data_dir).table("issue_scores")
    return audit_scores(scores_df, job_folder(spark, "audit"))


def score_scope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues without scores and scores without a matching ranked issue."""
    tracker = Tracker(spark, data_dir)
    return analysis.score_coverage(tracker.issues(), tracker.scores())


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each signal's drift between the stored scores and the newer scoring run."""
    tracker = Tracker(spark, data_dir)
    return analysis.score_drift(tracker.scores(), tracker.signals())


def signal_priority_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations to detect scores that are proxies for priority or another score."""
    tracker = Tracker(spark, data_dir)
    return analysis.signal_correlations(rankable(tracker.issues()), tracker.scores())
