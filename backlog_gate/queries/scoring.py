"""Queries that score issues from their text."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.execution import repartition_small_scan
from backlog_gate.operators.ranking import build_baseline
from backlog_gate.plans.scoring import score_selection, write_scorer_input, write_signal
from backlog_gate.plans.system_scoring import run_system_scorer
from backlog_gate.runs import job_folder
from backlog_gate.schemas import (
    CRITICALITY,
    DEFAULT_DEPTH,
    RANK,
    SCORE_COLUMNS,
    SPECIFICITY,
    VOLATILITY,
    Signal,
)
from backlog_gate.scoring.inputs import backlog_scoring_input
from backlog_gate.scoring.lexical import (
    score_criticality,
    score_specificity,
    score_volatility,
)
from backlog_gate.sources.tracker import Tracker


def _read_scoring_input(
    spark: SparkSession, data_dir: str, per_project: bool = False
) -> DataFrame:
    return backlog_scoring_input(
        repartition_small_scan(Tracker(spark, data_dir).issues(), "row_no"), per_project
    )


def _top_selection(tracker: Tracker) -> DataFrame:
    return build_baseline(tracker.issues(), depth=DEFAULT_DEPTH)


def scorer_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked backlog with the ID and grouping columns that scorers require."""
    baseline_df = build_baseline(Tracker(spark, data_dir).issues())
    scorer_input_df = write_scorer_input(baseline_df, job_folder(spark, "scorer-input"))
    return scorer_input_df.select(
        RANK, "req_id", "system", "class", "source", "issue_type", "text"
    )


def selection_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three scores for the top 500 issues with the default scorers."""
    run = score_selection(
        _top_selection(Tracker(spark, data_dir)), job_folder(spark, "scoring")
    )
    return run.scores.drop("row_no")


def scoring_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the top 500 issues, reusing the stored criticality and computing the other signals."""
    tracker = Tracker(spark, data_dir)
    out_dir = job_folder(spark, "scoring")
    write_signal(tracker.table("criticality_signal"), CRITICALITY, out_dir)
    run = score_selection(_top_selection(tracker), out_dir)
    return run.scores.select("issue_key", *SCORE_COLUMNS)


def criticality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each issue by its lexical centrality within its class."""
    scored_df = score_criticality(_read_scoring_input(spark, data_dir), "row_no")
    return write_signal(scored_df, CRITICALITY, job_folder(spark, "scoring")).drop(
        "system"
    )


def specificity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's fraction of concrete words and the percent rank of that fraction."""
    scored_df = score_specificity(_read_scoring_input(spark, data_dir), "row_no")
    return write_signal(scored_df, SPECIFICITY, job_folder(spark, "scoring")).drop(
        "system", "class"
    )


def volatility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each issue by the fraction of its words that no other issue in its class uses."""
    scored_df = score_volatility(_read_scoring_input(spark, data_dir), "row_no")
    return write_signal(scored_df, VOLATILITY, job_folder(spark, "scoring")).drop(
        "system"
    )


def _score_per_project(spark: SparkSession, data_dir: str, signal: Signal) -> DataFrame:
    issues_df = _read_scoring_input(spark, data_dir, per_project=True)
    return run_system_scorer(
        signal, issues_df, job_folder(spark, "scoring"), row_id="row_no"
    )


def embedding_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each issue by embedding similarity to the centroid of its project and class."""
    return _score_per_project(spark, data_dir, CRITICALITY)


def system_scaled_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each issue by how concrete its wording is, scaled within its project."""
    return _score_per_project(spark, data_dir, SPECIFICITY)


def embedding_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each issue by embedding distance from its neighbours in the same project and class."""
    return _score_per_project(spark, data_dir, VOLATILITY)
