"""Queries that read tables as streams, process all available data and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.runs import job_folder
from backlog_gate.schemas import RANK, SPECIFICITY, VOLATILITY
from backlog_gate.sources.tracker import Tracker
from backlog_gate.streaming.exports import ingest_export_feed
from backlog_gate.streaming.gate import alert_on_deferrals, track_gated_top
from backlog_gate.streaming.signals import merge_signal_feeds, track_thresholds
from backlog_gate.streaming.updates import (
    clean_updates,
    monitor_daily_quality,
    track_issue_states,
)


def _streaming_tracker(spark: SparkSession, data_dir: str) -> Tracker:
    return Tracker(spark, data_dir, streaming=True)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running data quality counts per project as CSV export files arrive."""
    files_df = _streaming_tracker(spark, data_dir).table("export_files")
    return ingest_export_feed(files_df, job_folder(spark, "export-feed"))


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates, clean their text and mark each as accepted or quarantined."""
    routed_df = clean_updates(
        _streaming_tracker(spark, data_dir).updates(),
        job_folder(spark, "clean-updates"),
    )
    return routed_df.select(
        "update_id", "issue_key", "outcome", "priority_ordinal", "text_len", "text"
    )


def stream_issue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each updated issue's latest state, handling late, stale and duplicate messages."""
    states_df = track_issue_states(
        _streaming_tracker(spark, data_dir).updates(), job_folder(spark, "states")
    )
    state_columns = ("update_id", "updated_ts", "project", "status", "priority")
    return states_df.select(
        "issue_key", *state_columns, "first_received_at", "last_received_at"
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change feed's volume, lateness and data quality errors by event date."""
    return monitor_daily_quality(
        _streaming_tracker(spark, data_dir).updates(), job_folder(spark, "daily")
    )


def stream_topk_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gated top 500 as issues change priority or become invalid."""
    tracker = Tracker(spark, data_dir)
    updates_df = _streaming_tracker(spark, data_dir).updates()
    gated_df = track_gated_top(
        tracker.issues(), updates_df, tracker.scores(), job_folder(spark, "gated-top")
    )
    return gated_df.select(
        RANK, "score_row_no", "issue_key", "priority", "gate_reasons", "is_ready"
    )


def stream_gate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each update showing a Blocker or Critical issue the gate would defer."""
    scores_df = Tracker(spark, data_dir).scores()
    updates_df = _streaming_tracker(spark, data_dir).updates()
    return alert_on_deferrals(
        updates_df, scores_df, job_folder(spark, "alerts")
    ).select(
        "update_id",
        "score_row_no",
        "issue_key",
        "priority",
        "received_at",
        "gate_reasons",
    )


def stream_signal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores for each issue present in all three signal streams."""
    return merge_signal_feeds(
        _streaming_tracker(spark, data_dir).signals(), job_folder(spark, "signals")
    )


def stream_gate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain estimates of the gate's two decile thresholds as scores arrive."""
    tracker = _streaming_tracker(spark, data_dir)
    return track_thresholds(
        tracker.signal(SPECIFICITY),
        tracker.signal(VOLATILITY),
        job_folder(spark, "thresholds"),
    )
