"""Test merging changes into stored tables and linking the keys of renamed issues."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from backlog_gate.operators import identity
from backlog_gate.plans.changes import (
    freeze_weekly_sets,
    merge_new_scores,
    refresh_baseline,
    write_rescoring_worklist,
)
from backlog_gate.schemas import BASELINE_COLUMNS, ISSUE_SCHEMA, RANK
from backlog_gate.scoring.inputs import preflight
from backlog_gate.sources.snapshots import SnapshotTable
from backlog_gate.sources.tracker import Tracker
from backlog_gate.storage import materialize
from tests.helpers import (
    issue,
    make_issues_df,
    rows,
    make_scores_df,
    table,
    values,
)


@pytest.fixture
def tracker(spark, sites):
    return Tracker(spark, sites["awkward"])


def test_score_merge_is_idempotent(tracker, out):
    first = rows(
        merge_new_scores(tracker.scores(), tracker.signals(), out).drop("outcome")
    )
    assert (
        rows(merge_new_scores(tracker.scores(), tracker.signals(), out).drop("outcome"))
        == first
    )


def test_refresh_writes_all_baseline_columns(spark, tracker, out):
    moves = refresh_baseline(tracker.issues(), tracker.updates(), out).filter(
        "movement != 'left'"
    )
    baseline_df = SnapshotTable(spark, f"{out}/baseline").read()
    assert baseline_df.columns == list(BASELINE_COLUMNS)
    assert rows(baseline_df, RANK, "issue_key") == rows(moves, "new_rank", "issue_key")


def make_updates_df(spark, *updates: tuple):
    """Build a change feed DataFrame from ``(update_id, issue)`` tuples."""
    return table(
        spark,
        f"update_id long, {ISSUE_SCHEMA}",
        [(i, *fields) for i, fields in updates],
    )


def test_refresh_reads_change_feed_once(spark, out):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    updates = make_updates_df(
        spark, (1, issue("B", priority="Blocker")), (2, issue("C"))
    )
    issues = make_issues_df(spark, issue("A"), issue("B"))
    moves = refresh_baseline(
        issues, updates.mapInArrow(count_rows, updates.schema), out
    )
    assert rows(moves, "issue_key", "movement") == [
        ("A", "down"),
        ("B", "up"),
        ("C", "entered"),
    ]
    assert n_read.value == 2


def test_refresh_ranks_only_latest_version_per_key(spark, out):
    issues = make_issues_df(
        spark,
        issue(None),
        issue("A", priority="Minor"),
        issue("A"),
        issue("B", updated_ts="1"),
        issue("C", updated_ts="5"),
        issue("D", created_ts="soon"),
    )
    updates = make_updates_df(
        spark,
        (1, issue(None)),
        (2, issue("B", updated_ts="1", summary=None)),
        (3, issue("C", updated_ts="later", priority="Blocker")),
        *[(4, issue("D", priority="Trivial"))] * 2,
    )
    assert rows(refresh_baseline(issues, updates, out)) == [
        ("A", 1, 1, "Major", "Major", "same"),
        ("B", 2, None, "Major", None, "left"),
        ("C", 3, 2, "Major", "Major", "up"),
        ("D", None, 3, None, "Trivial", "entered"),
    ]
    assert refresh_baseline(
        make_issues_df(spark), make_updates_df(spark), out
    ).isEmpty()


def test_rescoring_worklist_is_valid_scorer_input(spark, tracker, out):
    write_rescoring_worklist(tracker.issues(), tracker.updates(), tracker.scores(), out)
    worklist_df = spark.read.parquet(f"{out}/scorer_input")
    preflight(worklist_df)
    assert set(values(worklist_df, "reason")) == {
        "unscored",
        "text_changed",
        "class_changed",
    }


def test_frozen_sets_are_partitioned_by_week(spark, tracker, out):
    freeze_weekly_sets(tracker.issues(), tracker.updates(), out, depth=3)
    first_week = spark.read.parquet(f"{out}/weekly_sets/week_start=2025-06-23")
    assert rows(first_week, RANK, "previous_rank") == [(1, None), (2, None), (3, None)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_rename_chain_converges_in_few_iterations(spark, monkeypatch, shuffled):
    chain = [f"A-{i:03}" for i in range(300)]
    if shuffled:
        random.Random(1).shuffle(chain)
    key_id_pairs = [
        (key, str(i)) for i, pair in enumerate(pairwise(chain)) for key in pair
    ]
    key_id_pairs += [(f"HUB-{i:03}", "shared") for i in range(200)]
    key_id_pairs += [("LONE-1", None), ("LONE-2", None), (None, "0"), (None, "shared")]

    calls = []
    monkeypatch.setattr(
        identity, "materialize", lambda df: calls.append(df) or materialize(df)
    )
    groups = identity.identity_groups(
        table(spark, "issue_key string, internal_id string", key_id_pairs),
        make_scores_df(
            spark, *((key, None, None, None) for key in ("A-250", "A-100", "LONE-2"))
        ),
    )
    assert rows(
        groups.groupBy("group_key", "n_keys", "scored_key").agg(F.count("*"))
    ) == [
        ("A-000", 300, "A-100", 299),
        ("A-000", 300, "A-250", 1),
        ("HUB-000", 200, None, 200),
        ("LONE-1", 1, None, 1),
        ("LONE-2", 1, "LONE-2", 1),
    ]
    assert len(calls) < 15
