"""Streaming jobs that apply the gate to the change feed, using a static snapshot of the scores.

Lookup tables are written once and partitioned by key, so each micro-batch reads only the
partitions that contain its keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import cached, run_concurrently
from backlog_gate.operators.backlog import to_ranking_versions, latest_versions
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.gate import (
    Gate,
    apply_gate,
    resolve_gate,
    filter_scores_by_keys,
    split_ready_deferred,
)
from backlog_gate.operators.ranking import priority_rank
from backlog_gate.policy import DECILE_POLICY, Policy
from backlog_gate.schemas import DEFAULT_DEPTH, RANK
from backlog_gate.sources.snapshots import AppendTable, KeyedTable, SnapshotTable
from backlog_gate.sources.tables import reuse_or_compute
from backlog_gate.streaming.runner import deduplicate_updates, run_stream

URGENT_PRIORITIES = ("Blocker", "Critical")


def track_gated_top(
    issues: DataFrame,
    updates: DataFrame,
    scores: DataFrame,
    out_dir: str,
    policy: Policy = DECILE_POLICY,
    depth: int = DEFAULT_DEPTH,
    every: str | None = None,
) -> DataFrame:
    """Write gate verdicts for the top ``depth`` issues to ``gated`` after each micro-batch.

    When an issue leaves the top, its replacement can come from anywhere in the backlog. The export
    is ranked once and never rewritten; only updated issues are upserted into ``touched``. With n
    updated issues, the only candidates are those and the export's first ``depth + n`` ranks.

    Returns the latest ``gated`` snapshot.
    """
    spark = issues.sparkSession
    export_table = KeyedTable(spark, f"{out_dir}/exported")
    _, (scores_table, gate) = run_concurrently(
        spark,
        lambda: export_table.create(latest_versions(to_ranking_versions(issues))),
        lambda: _snapshot_scores(scores, policy, out_dir),
    )
    export_ranking = reuse_or_compute(
        spark,
        f"{out_dir}/export_ranking",
        lambda: priority_rank(export_table.read().filter("rankable"), ["priority"]),
    )
    schema = export_table.read().schema
    updated_table = KeyedTable(
        spark, f"{out_dir}/touched", schema=schema, combine=latest_versions
    )
    gated_table = SnapshotTable(spark, f"{out_dir}/gated")

    def publish_snapshot(version: int) -> None:
        updated_df = updated_table.read()
        export_top_df = export_ranking.filter(F.col(RANK) <= depth + updated_df.count())
        candidates = [
            export_top_df.join(updated_df, "issue_key", "left_anti"),
            updated_df.filter("rankable"),
        ]
        ranked_df = priority_rank(union_all(candidates), ["priority"], depth)
        with cached(ranked_df.select(RANK, "issue_key", "priority")) as top_df:
            gated_table.commit(_compute_verdicts(top_df, scores_table, gate), version)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(latest_versions(batch_df)) as latest_df:
            # Include the exported version when deduplicating, since an update may predate it.
            exported_df = export_table.parts_with(latest_df).join(
                latest_df, "issue_key", "left_semi"
            )
            with cached(latest_versions(exported_df.unionByName(latest_df))) as changes:
                updated_table.upsert(changes, batch_id)
        publish_snapshot(batch_id + 1)

    run_stream(to_ranking_versions(updates), process_batch, out_dir, every)
    if gated_table.version() is None:
        publish_snapshot(0)
    return gated_table.read()


def alert_on_deferrals(
    updates: DataFrame,
    scores: DataFrame,
    out_dir: str,
    policy: Policy = DECILE_POLICY,
    every: str | None = None,
) -> DataFrame:
    """Append urgent updates whose issues the gate defers to ``alerts``, and return that table."""
    spark = updates.sparkSession
    scores_table, gate = _snapshot_scores(scores, policy, out_dir)
    urgent_df = updates.filter(F.col("priority").isin(*URGENT_PRIORITIES)).select(
        "update_id", "issue_key", "priority", "received_at"
    )
    urgent_table = AppendTable(spark, f"{out_dir}/urgent_updates", urgent_df.schema)

    def get_deferrals(df: DataFrame) -> DataFrame:
        _, deferred_df = split_ready_deferred(_compute_verdicts(df, scores_table, gate))
        return deferred_df.drop("is_ready")

    alerts_table = AppendTable(
        spark, f"{out_dir}/alerts", get_deferrals(urgent_table.read()).schema
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Write the batch first so Spark knows its size and can join without shuffling the scores.
        alerts_table.append(
            get_deferrals(urgent_table.append(batch_df, batch_id)), batch_id
        )

    run_stream(deduplicate_updates(urgent_df), append_alerts, out_dir, every)
    return alerts_table.read()


def _snapshot_scores(
    scores: DataFrame, policy: Policy, out_dir: str
) -> tuple[KeyedTable, Gate]:
    """Snapshot the parsed scores on the first run, and return the table and its resolved gate."""
    scores_table = KeyedTable(scores.sparkSession, f"{out_dir}/scores")
    scores_table.create(scores)
    return scores_table, resolve_gate(scores_table.read(), policy)


def _compute_verdicts(df: DataFrame, scores: KeyedTable, gate: Gate) -> DataFrame:
    return apply_gate(df, filter_scores_by_keys(df, scores.parts_with(df)), gate)
