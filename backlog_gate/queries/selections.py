"""Queries over the shortlists that teams maintain manually."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.operators.gate import resolve_gate
from backlog_gate.operators.selections import (
    validate_rankings,
    check_one_to_one,
    check_scores_complete,
    summarize_gate_by_prefix,
)
from backlog_gate.plans.selections import annotate_selections, freeze_selections
from backlog_gate.runs import job_folder
from backlog_gate.sources.tracker import Tracker


def selection_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a top-K snapshot can be created for each shortlist and set size."""
    return validate_rankings(Tracker(spark, data_dir).selections())


def selection_topk_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 rows of each valid shortlist by team-assigned rank."""
    return freeze_selections(
        Tracker(spark, data_dir).selections(), job_folder(spark, "freeze")
    )


def selection_prefix_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the decile gate's deferrals in the first K rows of each shortlist."""
    tracker = Tracker(spark, data_dir)
    scores_df = tracker.scores()
    return summarize_gate_by_prefix(
        tracker.selections(), scores_df, resolve_gate(scores_df)
    )


def one_to_one_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each shortlist or within the scores."""
    tracker = Tracker(spark, data_dir)
    return check_one_to_one(tracker.selections(), tracker.score_texts())


def score_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing scores per shortlist and list the first twenty as examples."""
    tracker = Tracker(spark, data_dir)
    return check_scores_complete(tracker.selections(), tracker.score_texts())


def annotate_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gate label of each shortlisted issue that has exactly one complete score row."""
    tracker = Tracker(spark, data_dir)
    annotated_df = annotate_selections(
        tracker.selections(), tracker.score_texts(), job_folder(spark, "annotate")
    )
    return annotated_df.select(
        "row_no",
        "set_name",
        "list_rank",
        "issue_key",
        "c",
        "s",
        "v",
        "gate_label",
        "gate_reason",
    )
