"""Registry of streaming jobs and the tracker site tables they read."""

from dataclasses import replace

from pyspark.sql import DataFrame

from backlog_gate.schemas import SPECIFICITY, VOLATILITY
from backlog_gate.sources.tracker import Tracker
from backlog_gate.streaming.exports import ingest_export_feed
from backlog_gate.streaming.gate import alert_on_deferrals, track_gated_top
from backlog_gate.streaming.signals import merge_signal_feeds, track_thresholds
from backlog_gate.streaming.updates import (
    clean_updates,
    monitor_daily_quality,
    track_issue_states,
)

# Job name -> (job, input builder). Builders take a streaming reader (feed) and a batch one (site).
STREAMS = {
    "exports": (ingest_export_feed, lambda feed, _: [feed.table("export_files")]),
    "updates": (clean_updates, lambda feed, _: [feed.updates()]),
    "states": (track_issue_states, lambda feed, _: [feed.updates()]),
    "daily": (monitor_daily_quality, lambda feed, _: [feed.updates()]),
    "top": (
        track_gated_top,
        lambda feed, site: [site.issues(), feed.updates(), site.scores()],
    ),
    "alerts": (alert_on_deferrals, lambda feed, site: [feed.updates(), site.scores()]),
    "signals": (merge_signal_feeds, lambda feed, _: [feed.signals()]),
    "thresholds": (
        track_thresholds,
        lambda feed, _: map(feed.signal, (SPECIFICITY, VOLATILITY)),
    ),
}


def run_site_stream(
    site: Tracker, job_name: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Start or resume the named job in ``out_dir``, and return its table once it has caught up."""
    job, build_inputs = STREAMS[job_name]
    return job(*build_inputs(replace(site, streaming=True), site), out_dir, every=every)
