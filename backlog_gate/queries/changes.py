"""Queries that merge the change feed and the newer scoring run into the backlog."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.analysis import history
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.identity import identity_groups
from backlog_gate.plans.changes import (
    freeze_weekly_sets,
    merge_new_scores,
    merge_updates,
    refresh_baseline,
    write_rescoring_worklist,
)
from backlog_gate.runs import job_folder
from backlog_gate.sources.tracker import Tracker

_STATE_COLUMNS = (
    "project",
    "created_ts",
    "updated_ts",
    "issue_type",
    "status",
    "priority",
    "summary",
)


def backlog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into one current row per issue, handling late and duplicate updates."""
    tracker = Tracker(spark, data_dir)
    backlog = merge_updates(
        tracker.issues(), tracker.updates(), job_folder(spark, "backlog")
    )
    return backlog.select("issue_key", "outcome", "update_id", *_STATE_COLUMNS)


def scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one score row per issue, upserting where the newer run has all three signals."""
    tracker = Tracker(spark, data_dir)
    return merge_new_scores(
        tracker.scores(), tracker.signals(), job_folder(spark, "scores")
    )


def baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's rank before and after the change feed, and the direction of change."""
    tracker = Tracker(spark, data_dir)
    return refresh_baseline(
        tracker.issues(), tracker.updates(), job_folder(spark, "refresh")
    )


def rescoring_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues whose scores are missing or stale after applying the change feed."""
    tracker = Tracker(spark, data_dir)
    worklist = write_rescoring_worklist(
        tracker.issues(),
        tracker.updates(),
        tracker.scores(),
        job_folder(spark, "worklist"),
    )
    return worklist.select("issue_key", "reason", "class", "text_len")


def ready_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues that entered or left the ready top 500 due to updates and new scores."""
    tracker = Tracker(spark, data_dir)
    return history.ready_set_changes(
        tracker.issues(), tracker.updates(), tracker.scores(), tracker.signals()
    )


def weekly_topk_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the top 500 as of the end of each week in the change feed."""
    tracker = Tracker(spark, data_dir)
    return freeze_weekly_sets(
        tracker.issues(), tracker.updates(), job_folder(spark, "weekly")
    )


def issue_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each issue's current and former keys, so renamed issues can be joined to scores."""
    tracker = Tracker(spark, data_dir)
    return identity_groups(
        union_all([tracker.issues(), tracker.updates()]), tracker.scores()
    )
