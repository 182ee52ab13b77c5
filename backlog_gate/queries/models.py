"""Queries that train models on the backlog to support triage and grooming."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.execution import repartition_small_scan
from backlog_gate.plans.models import (
    cluster_readiness,
    estimate_missing_scores,
    predict_issue_types,
    suggest_priorities,
)
from backlog_gate.runs import job_folder
from backlog_gate.sources.tracker import Tracker


def _read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(Tracker(spark, data_dir).issues(), "row_no")


def issue_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each issue's type from its text and return it alongside the assigned type."""
    predictions_df = predict_issue_types(
        _read_issues(spark, data_dir), job_folder(spark, "types")
    )
    return predictions_df.drop("confidence")


def priority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a priority for each issue, with the model's confidence."""
    suggestions_df = suggest_priorities(
        _read_issues(spark, data_dir), job_folder(spark, "priorities")
    )
    return suggestions_df.drop("issue_key")


def score_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each issue's specificity and volatility from its text, alongside any actual scores."""
    issues_df = _read_issues(spark, data_dir)
    scores_df = Tracker(spark, data_dir).scores()
    estimates_df = estimate_missing_scores(
        issues_df, scores_df, job_folder(spark, "estimates")
    )
    return estimates_df.drop("issue_key")


def readiness_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scored issues into eight readiness clusters and return their sizes and centroids."""
    return cluster_readiness(
        Tracker(spark, data_dir).scores(), job_folder(spark, "clusters")
    )
