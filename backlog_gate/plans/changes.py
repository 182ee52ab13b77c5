"""Jobs that merge a change feed or a new scoring run into stored tables.

Tables are stored as snapshots, so an interrupted job leaves the previous state readable and
reruns are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from backlog_gate.analysis.history import weekly_top_sets
from backlog_gate.execution import cached_on_disk, run_concurrently
from backlog_gate.operators.backlog import (
    current_issues,
    current_ranks,
    latest_versions,
    rank_changes,
    rescoring_worklist,
    with_outcome,
)
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.ranking import build_baseline
from backlog_gate.operators.signals import latest_scores, upsert_scores
from backlog_gate.schemas import (
    BASELINE_COLUMNS,
    DEFAULT_DEPTH,
    ISSUE_FIELDS,
    MIN_TEXT_LEN,
)
from backlog_gate.scoring.inputs import prepare_scoring_input
from backlog_gate.sources.snapshots import KeyedTable, SnapshotTable
from backlog_gate.sources.tables import write_table
from backlog_gate.storage import materialize

# Issue fields that the baseline retains or uses to derive its text.
_BASELINE_INPUT_COLUMNS = [
    name for name in ISSUE_FIELDS if name in (*BASELINE_COLUMNS, "summary")
]


def merge_updates(issues: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Upsert ``updates`` into the stored ``backlog``, and return it with each key's outcome.

    The first run initializes the backlog from the exported ``issues``, deduplicated by key. Rows
    with a null key can't be merged and are quarantined in ``keyless``.
    """
    spark = issues.sparkSession
    backlog = KeyedTable(spark, f"{out_dir}/backlog", combine=latest_versions)
    quarantine = SnapshotTable(spark, f"{out_dir}/keyless")

    def quarantine_null_keys() -> None:
        existing = issues if quarantine.version() is None else quarantine.read()
        quarantine.commit(
            union_all([existing, updates]).filter("issue_key IS NULL").distinct()
        )

    changes, _, _ = run_concurrently(
        spark,
        lambda: materialize(current_issues(updates)),
        lambda: backlog.create(current_issues(issues)),
        quarantine_null_keys,
    )
    backlog.upsert(changes)
    return with_outcome(backlog.read())


def merge_new_scores(
    scores: DataFrame, signals: Sequence[DataFrame], out_dir: str
) -> DataFrame:
    """Upsert a scoring run into the stored ``scores``, and return them with each key's outcome.

    The first run initializes the table from the last row for each key in ``scores``.
    """
    table = SnapshotTable(scores.sparkSession, f"{out_dir}/scores")
    existing = table.commit(latest_scores(scores), version=0)
    return table.commit(upsert_scores(existing, signals))


def refresh_baseline(
    issues: DataFrame, updates: DataFrame, out_dir: str, min_len: int = MIN_TEXT_LEN
) -> DataFrame:
    """Rank the updated backlog, and return each issue's rank change relative to the export.

    The new ranking, with all its columns, replaces the stored ``baseline`` once fully written.
    """
    spark = issues.sparkSession
    baseline = SnapshotTable(spark, f"{out_dir}/baseline")
    merged = current_issues(issues, updates, fields=_BASELINE_INPUT_COLUMNS).select(
        *_BASELINE_INPUT_COLUMNS
    )
    # Ranking reads its input twice, so cache it to avoid repeating the scans and the merge.
    with cached_on_disk(merged):
        old_ranks, new_ranks = run_concurrently(
            spark,
            lambda: current_ranks([issues], min_len),
            lambda: baseline.commit(build_baseline(merged, min_len)),
        )
    return rank_changes(old_ranks, new_ranks)


def write_rescoring_worklist(
    issues: DataFrame,
    updates: DataFrame,
    scores: DataFrame,
    out_dir: str,
    min_len: int = MIN_TEXT_LEN,
) -> DataFrame:
    """Write the issues that need scoring after the updates to ``scorer_input``, and return them."""
    worklist = rescoring_worklist(issues, updates, scores, min_len)
    return write_table(prepare_scoring_input(worklist), f"{out_dir}/scorer_input")


def freeze_weekly_sets(
    issues: DataFrame, updates: DataFrame, out_dir: str, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Write the top set of each week to ``weekly_sets/week_start=DATE``, and return them all."""
    sets = weekly_top_sets(issues, updates, depth).hint("rebalance", "week_start")
    return write_table(sets, f"{out_dir}/weekly_sets", partition_by=["week_start"])
