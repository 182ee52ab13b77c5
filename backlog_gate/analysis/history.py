"""Track changes to the top-ranked issues as updates and new scores arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.execution import run_concurrently
from backlog_gate.functions.dates import utc_week_start
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.operators.backlog import (
    to_ranking_versions,
    current_ranks,
    latest_versions,
    rank_changes,
)
from backlog_gate.operators.gate import Gate, resolve_gate, filter_scores_by_keys
from backlog_gate.operators.ordering import first_rows_per_group
from backlog_gate.operators.ranking import SORT_COLUMNS
from backlog_gate.operators.signals import latest_scores, upsert_scores
from backlog_gate.policy import DECILE_POLICY, Policy
from backlog_gate.schemas import DEFAULT_DEPTH, RANK
from backlog_gate.storage import materialize


def ready_set_changes(
    issues: DataFrame,
    updates: DataFrame,
    scores: DataFrame,
    signals: Sequence[DataFrame],
    policy: Policy = DECILE_POLICY,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compare the states of each key in the top ``depth`` before or after updates and rescoring.

    A state is ``ready``, ``deferred`` or ``outside``. Each snapshot uses its own gate thresholds.
    """

    def materialize_with_gate(deduped_scores: DataFrame) -> tuple[DataFrame, Gate]:
        snapshot = materialize(deduped_scores)
        return snapshot, resolve_gate(snapshot, policy)

    old_ranks, new_ranks, old, new = run_concurrently(
        issues.sparkSession,
        lambda: current_ranks([issues]),
        lambda: current_ranks([issues, updates]),
        lambda: materialize_with_gate(latest_scores(scores)),
        lambda: materialize_with_gate(upsert_scores(latest_scores(scores), signals)),
    )
    keys = (
        old_ranks.unionByName(new_ranks)
        .filter(F.col(RANK) <= depth)
        .select("issue_key")
    )
    top_keys = materialize(keys.distinct())
    ranks = (
        ranking.join(top_keys, "issue_key", "left_semi")
        for ranking in (old_ranks, new_ranks)
    )

    states = rank_changes(*ranks).select("issue_key", "old_rank", "new_rank")
    for side, (snapshot, gate) in {"old": old, "new": new}.items():
        verdicts = filter_scores_by_keys(top_keys, snapshot).select(
            "issue_key", gate.is_ready.alias("is_ready")
        )
        in_top = F.col(f"{side}_rank") <= depth
        state = first_matching_label(
            {"ready": in_top & F.col("is_ready"), "deferred": in_top},
            otherwise="outside",
        )
        states = states.join(verdicts, "issue_key", "left")
        states = states.withColumn(f"{side}_state", state).drop("is_ready")
    return states.withColumn("changed", F.expr("old_state != new_state"))


def weekly_top_sets(
    issues: DataFrame, updates: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the top ``depth`` issues at the end of each week in which updates were received.

    To avoid copying the backlog for each week, every issue version gets a validity interval.
    Versions with the same interval are ranked in the same weeks, so only the top ``depth`` per
    interval are exploded by week. ``previous_rank`` is the rank in the previous such week, if any.
    """
    week = utc_week_start("received_at")
    exported = to_ranking_versions(issues).withColumn("since", F.lit(None).cast("date"))
    changes = to_ranking_versions(updates.withColumn("since", week), keep=["since"])

    # Each issue has at most one row per week here. Exported rows have a null week and sort first.
    version_window = Window.partitionBy("issue_key").orderBy("since")
    intervals = (
        latest_versions(exported.unionByName(changes), by=["issue_key", "since"])
        .withColumn(
            "takes_over", F.col("version") == F.max("version").over(version_window)
        )
        .filter("takes_over")
        .withColumn("until", F.lead("since").over(version_window))
        .filter("rankable")
    )
    candidates = first_rows_per_group(
        intervals, ["since", "until"], SORT_COLUMNS, depth, RANK, ["issue_key"]
    )

    calendar = updates.agg(F.sort_array(F.collect_set(week))).scalar()
    weekly = (
        candidates.withColumn("calendar", calendar)
        .select("*", F.posexplode("calendar").alias("week_no", "week_start"))
        .filter(
            "(since IS NULL OR since <= week_start) AND (until IS NULL OR week_start < until)"
        )
    )
    top_rows = first_rows_per_group(
        weekly, ["week_no"], SORT_COLUMNS, depth, RANK, ["issue_key"]
    )

    issue_window = Window.partitionBy("issue_key").orderBy("week_no")
    was_in_top = F.lag("week_no").over(issue_window) == F.col("week_no") - 1
    return top_rows.select(
        "week_start",
        F.col(RANK).cast("long"),
        "issue_key",
        "priority",
        F.when(was_in_top, F.lag(RANK).over(issue_window))
        .cast("long")
        .alias("previous_rank"),
    )
