"""Backtest the gate by checking whether deferred issues were changed more often afterwards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.functions.issues import priority_ordinal
from backlog_gate.functions.text import clean_text
from backlog_gate.functions.values import to_number_lenient
from backlog_gate.operators.columns import source_order
from backlog_gate.operators.gate import Gate
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ranking import SORT_COLUMNS
from backlog_gate.operators.signals import latest_scores
from backlog_gate.storage import materialize


def backtest_verdicts(
    rows: DataFrame, scores: DataFrame, gate: Gate, updates: DataFrame
) -> DataFrame:
    """Count the issues later rewritten or re-prioritised, by priority and ``gate_reasons``.

    The rankable ``rows`` are deduplicated to the best-ranked row per key and gated on the key's
    latest score row. Each distinct update with a later ``updated_ts`` counts once, even if it was
    reverted. ``rewrite_lift`` is the rewrite rate divided by that of ready issues with the same
    priority. Texts are compared by SHA-256 to avoid shuffling them, and no global sort is needed.
    """
    state = F.struct("priority", "priority_ordinal", _changed_at(), _text_hash())
    issues = materialize(
        rows.filter("issue_key IS NOT NULL")
        .select(*SORT_COLUMNS, *source_order(rows), state.alias("state"))
        .groupBy("issue_key")
        .agg(
            F.min_by("state", F.struct(*SORT_COLUMNS, *source_order(rows))).alias("was")
        )
    )
    hashed_updates = updates.select(
        "update_id",
        "issue_key",
        priority_ordinal().alias("ordinal"),
        _changed_at(),
        _text_hash(),
    )
    changes = (
        balanced_join(hashed_updates.distinct(), issues, ["issue_key"])
        .filter("changed_at > coalesce(was.changed_at, double('-inf'))")
        .groupBy("issue_key")
        .agg(
            F.count("*").alias("updates"),
            F.expr("some(digest != was.digest) AS rewritten"),
            F.expr("some(ordinal != was.priority_ordinal) AS reprioritised"),
        )
    )
    rate = F.col("rewrite_rate")
    is_ready = F.col("gate_reasons") == ""
    ready_rate = F.max(F.when(is_ready, rate)).over(Window.partitionBy("priority"))
    return (
        issues.join(latest_scores(scores), "issue_key", "left")
        .join(changes, "issue_key", "left")
        .groupBy("was.priority", gate.reasons.alias("gate_reasons"))
        .agg(
            F.count("*").alias("n_issues"),
            F.coalesce(F.sum("updates"), F.lit(0)).alias("n_updates"),
            F.count_if("rewritten").alias("n_rewritten"),
            F.count_if("reprioritised").alias("n_reprioritised"),
        )
        .withColumn("rewrite_rate", F.col("n_rewritten") / F.col("n_issues"))
        .withColumn("rewrite_lift", F.try_divide(rate, ready_rate))
    )


def _changed_at() -> Column:
    return to_number_lenient("updated_ts").alias("changed_at")


def _text_hash() -> Column:
    return F.when(F.isnotnull("summary"), F.unhex(F.sha2(clean_text(), 256))).alias(
        "digest"
    )
