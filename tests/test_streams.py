"""Streams converge to the same state regardless of arrival order, batching, and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.queries import streams
from backlog_gate.schemas import SIGNALS, SPECIFICITY, VOLATILITY
from backlog_gate.sources.feeds import read_export_feed
from backlog_gate.sources.snapshots import SnapshotTable
from backlog_gate.sources.tracker import TABLE_SCHEMAS, Tracker
from backlog_gate.streaming.exports import ingest_export_feed
from backlog_gate.streaming.gate import track_gated_top
from backlog_gate.streaming.runner import deduplicate_within_batches
from backlog_gate.streaming.signals import track_thresholds
from backlog_gate.streaming.site import run_site_stream
from backlog_gate.streaming.updates import clean_updates
from tests.helpers import (
    assert_within_rank_error,
    make_export_csv,
    issue,
    rows,
    table,
    values,
)

DEFINITIONS = {
    "exports": "stream_export_ingest",
    "updates": "stream_clean_updates",
    "states": "stream_issue_state",
    "daily": "stream_daily_quality",
    "top": "stream_topk_gate",
    "alerts": "stream_gate_alerts",
    "signals": "stream_signal_merge",
}


@pytest.fixture
def site(spark, sites):
    return Tracker(spark, sites["awkward"])


@pytest.fixture
def run_with_restarts(spark, site, tmp_path, out):
    """Stream the shuffled tables in three chunks, restarting in between and replaying one batch."""

    def write_chunk(chunk_index: int) -> None:
        for name in TABLE_SCHEMAS:
            source_table = pq.read_table(site.path(name))
            table_dir = tmp_path / "feed" / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            if name not in ("issue_export", "issue_scores"):
                pq.write_table(
                    source_table[chunk_index::3], table_dir / f"{chunk_index}.parquet"
                )
            elif chunk_index == 0:
                pq.write_table(source_table, table_dir / "whole.parquet")

    def run_job(job: str) -> DataFrame:
        feed = Tracker(spark, str(tmp_path / "feed"))
        for chunk_index in range(2):
            write_chunk(chunk_index)
            run_site_stream(feed, job, out)
        # Simulate a crash after writing the second batch but before its checkpoint commit.
        for commit_file in Path(out, "checkpoint", "commits").glob("*1*"):
            commit_file.unlink()
        write_chunk(2)
        return run_site_stream(feed, job, out)

    return run_job


def test_thresholds_preserve_count_and_error_bound_across_restarts(
    site, run_with_restarts
):
    thresholds = {
        row.signal_name: row for row in run_with_restarts("thresholds").collect()
    }
    for signal, quantile in ((SPECIFICITY, 0.1), (VOLATILITY, 0.9)):
        scores = values(site.signal(signal).dropna(subset=signal.column), signal.column)
        assert thresholds[signal.column].n_values == len(scores)
        assert_within_rank_error(
            thresholds[signal.column].threshold, scores, quantile, 0.005
        )


def test_merged_signals_are_stored_as_one_file_per_partition(spark, tmp_path, out):
    def append_and_merge(*scores: tuple) -> DataFrame:
        scores_df = table(
            spark, "req_id string, score double, second long", list(scores)
        )
        for signal, column in zip(SIGNALS, ("criticality", "s_final_sys", "v_final")):
            scores_df.selectExpr(
                "req_id", f"score AS {column}", "timestamp_seconds(second) AS scored_at"
            ).write.parquet(f"{tmp_path}/{signal.name}_signal.parquet", "append")
        return run_site_stream(Tracker(spark, str(tmp_path)), "signals", out)

    keys = [f"A-{i:03}" for i in range(200)]
    edge_cases = [
        (None, 1.0, 1),
        ("", 1.0, 1),
        ("A-000", 0.75, 1),
        ("A-000", None, 2),
        ("B", None, 1),
    ]
    initial_df = append_and_merge(*[(key, 0.5, 1) for key in keys * 2], *edge_cases)
    assert len(initial_df.inputFiles()) == 8
    assert rows(initial_df, "issue_key", "c") == [
        ("A-000", 0.75),
        *((key, 0.5) for key in keys[1:]),
    ]

    updated_df = append_and_merge(("A-000", 0.25, 3))
    assert len(updated_df.inputFiles()) == 8
    assert rows(updated_df, "issue_key", "c") == [
        ("A-000", 0.25),
        *((key, 0.5) for key in keys[1:]),
    ]


def test_hot_key_is_deduplicated_before_shuffle_by_update_id(spark):
    skewed_df = spark.range(0, 18_000, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS update_id"
    )
    shuffled_df = deduplicate_within_batches(skewed_df).repartition(8, "update_id")
    partition_sizes = values(
        shuffled_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 12_000 + 2
    assert partition_sizes[-1] < 1.2 * partition_sizes[4]


def test_thresholds_are_null_without_scores(spark, sites):
    thresholds_df = streams.stream_gate_thresholds(spark, sites["empty"])
    assert rows(thresholds_df) == [("s", 0, None), ("v", 0, None)]


def test_streams_can_start_before_any_file_has_arrived(spark, site, tmp_path, out):
    for name in TABLE_SCHEMAS:
        (tmp_path / f"{name}.parquet").mkdir()
    feed = Tracker(spark, str(tmp_path), streaming=True)

    assert clean_updates(feed.updates(), f"{out}/clean").isEmpty()
    gated_df = track_gated_top(
        site.issues(), feed.updates(), site.scores(), f"{out}/top", depth=3
    )
    assert set(values(gated_df, "rank_priority_only")) == {1, 2, 3}
    thresholds_df = track_thresholds(
        feed.signal(SPECIFICITY), feed.signal(VOLATILITY), f"{out}/limits"
    )
    assert values(thresholds_df, "n_values") == [0, 0]


def test_null_key_updates_are_quarantined_exactly_once(
    spark, site, run_with_restarts, out
):
    run_with_restarts("states")
    keyless_df = site.updates().filter("issue_key IS NULL").distinct()
    assert values(spark.read.parquet(f"{out}/keyless"), "update_id") == values(
        keyless_df, "update_id"
    )


def test_invalid_updates_are_quarantined(spark, site, out):
    clean_updates(Tracker(spark, site.folder, streaming=True).updates(), out)
    assert set(values(spark.read.parquet(f"{out}/processed"), "outcome")) == {
        "accepted"
    }
    rejection_reasons = {"short_text", "unknown_priority", "bad_created_ts"}
    assert (
        set(values(spark.read.parquet(f"{out}/quarantine"), "outcome"))
        == rejection_reasons
    )


def test_files_are_ingested_exactly_once_after_mid_batch_failure(
    spark, tmp_path, out, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in "ab":
        (landing_dir / f"{name}.csv").write_text(
            make_export_csv(issue(name), issue(name, summary="short"))
        )
    (landing_dir / "broken.csv").write_text('"made up"damage')

    def run_ingest():
        return ingest_export_feed(
            read_export_feed(spark, str(landing_dir), files_per_batch=1), out
        )

    def fail_commit(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(SnapshotTable, "commit", fail_commit)
        run_ingest()

    assert rows(run_ingest(), "n_files", "n_records", "n_short", "n_rankable") == [
        (2, 4, 2, 2)
    ]
    partition_counts_df = spark.read.parquet(f"{out}/loads").groupBy("part").count()
    assert rows(partition_counts_df) == [("quarantine", 1), ("raw_issues", 4)]


def test_polling_stream_ingests_files_that_arrive_while_running(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files_df = read_export_feed(spark, str(landing_dir))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(ingest_export_feed, files_df, out, every="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for name in "ab":
                # Files must appear atomically, so stage them outside the landing directory.
                (tmp_path / name).write_text(make_export_csv(issue(name)))
                (landing_dir / f"{name}.csv").hardlink_to(tmp_path / name)
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result(), "n_files", "n_records") == [(2, 2)]
