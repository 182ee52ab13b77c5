"""Derive the current state of each issue from an export and the subsequent change feed.

The latest version is selected by event time, not arrival time. The max aggregation is
order-independent and unaffected by duplicate messages. Partial aggregation before the shuffle
prevents skew from issues with many updates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.issues import issue_class, version_order
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.functions.text import clean_text
from backlog_gate.operators.columns import union_all, with_columns_evaluated_once
from backlog_gate.operators.ranking import (
    SORT_COLUMNS,
    priority_rank,
    with_rankable_flag,
)
from backlog_gate.operators.signals import is_complete
from backlog_gate.operators.text import filter_min_length, with_text
from backlog_gate.schemas import ISSUE_FIELDS, MIN_TEXT_LEN, RANK

_METADATA_COLUMNS = ("version", "exported")


def to_versions(df: DataFrame) -> DataFrame:
    """Normalize export rows or updates to a common schema with ``version`` and ``exported``.

    Rows with a null issue key are dropped.
    """
    missing_cols = [name for name in ("update_id", "row_no") if name not in df.columns]
    return (
        df.filter("issue_key IS NOT NULL")
        .withColumns({name: F.lit(None).cast("long") for name in missing_cols})
        .withColumns({"version": version_order(), "exported": F.isnull("update_id")})
        .drop("update_id", "row_no", "received_at")
    )


def latest_versions(
    versions: DataFrame, by: Sequence[str] = ("issue_key",)
) -> DataFrame:
    """Return the latest version per key, with ``exported`` set if any version was exported."""
    value_cols = [
        name for name in versions.columns if name not in (*by, *_METADATA_COLUMNS)
    ]
    return (
        versions.groupBy(*by)
        .agg(
            F.max_by(F.struct(*value_cols, "version"), "version").alias("newest"),
            F.max("exported").alias("exported"),
        )
        .select(*by, "newest.*", "exported")
    )


def current_issues(
    *sources: DataFrame, fields: Sequence[str] = ISSUE_FIELDS
) -> DataFrame:
    """Return the latest row per issue key from an export, a change feed or both.

    All ``fields`` are read and shuffled, even if they are unused downstream.
    """
    versions = [to_versions(df).select(*fields, *_METADATA_COLUMNS) for df in sources]
    return latest_versions(union_all(versions))


def with_outcome(backlog: DataFrame) -> DataFrame:
    """Add each issue's upsert ``outcome``: ``inserted``, ``updated`` or ``kept``."""
    outcomes = {"inserted": ~F.col("exported"), "updated": F.isnotnull("update_id")}
    return (
        backlog.withColumn("update_id", F.col("version.update_id"))
        .withColumn("outcome", first_matching_label(outcomes, otherwise="kept"))
        .drop(*_METADATA_COLUMNS)
    )


def to_ranking_versions(
    df: DataFrame, min_len: int = MIN_TEXT_LEN, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `to_versions` and select the ranking columns, to avoid shuffling or storing text.

    Versions that are not ``rankable`` are retained because they may supersede a rankable version.
    """
    return with_rankable_flag(to_versions(df), min_len).select(
        *SORT_COLUMNS, *keep, "priority", "rankable", *_METADATA_COLUMNS
    )


def current_ranks(
    sources: Sequence[DataFrame], min_len: int = MIN_TEXT_LEN
) -> DataFrame:
    """Rank each issue by its latest version, excluding it if that version is not rankable."""
    latest_df = latest_versions(
        union_all(to_ranking_versions(df, min_len) for df in sources)
    )
    return priority_rank(latest_df.filter("rankable"), carry=["priority"])


def old_and_new_versions(export_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each key's exported version as ``old`` (null if none) and its latest as ``new``."""

    def get_latest(versions: DataFrame, alias: str) -> DataFrame:
        return latest_versions(versions).select("issue_key", F.struct("*").alias(alias))

    joined_df = get_latest(export_df, "old").join(
        get_latest(changes_df, "change"), "issue_key", "full"
    )
    return joined_df.selectExpr(
        "issue_key",
        "old",
        "if(old IS NULL OR change.version > old.version, change, old) AS new",
    )


def rank_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each key's old and new rank and priority, and its ``movement``.

    Both rankings must have one row per key.
    """
    old_df, new_df = (
        ranking.selectExpr(
            "issue_key", f"{RANK} AS {side}_rank", f"priority AS {side}_priority"
        )
        for side, ranking in (("old", old_df), ("new", new_df))
    )
    movements = {
        "entered": F.isnull("old_rank"),
        "left": F.isnull("new_rank"),
        "up": F.expr("new_rank < old_rank"),
        "down": F.expr("new_rank > old_rank"),
    }
    return old_df.join(new_df, "issue_key", "full").select(
        "issue_key",
        "old_rank",
        "new_rank",
        "old_priority",
        "new_priority",
        first_matching_label(movements, otherwise="same").alias("movement"),
    )


def rescoring_worklist(
    issues: DataFrame,
    updates: DataFrame,
    scores: DataFrame,
    min_len: int = MIN_TEXT_LEN,
) -> DataFrame:
    """Return current issues with missing or stale scores, with their text and the ``reason``.

    A score is stale if the cleaned text or the issue class differs from the exported version.
    """
    required_cols = ["issue_key", "issue_type", "summary", *_METADATA_COLUMNS]
    version_pairs = old_and_new_versions(
        to_versions(issues).select(*required_cols),
        to_versions(updates).select(*required_cols),
    )
    score_status = scores.groupBy("issue_key").agg(F.max(is_complete()).alias("scored"))
    summary_changed = ~F.col("old.summary").eqNullSafe(F.col("new.summary"))
    reason = first_matching_label(
        {
            "unscored": ~F.col("scored").eqNullSafe(True),
            "text_changed": F.isnotnull("old")
            & summary_changed
            & (clean_text("old.summary") != clean_text("new.summary")),
            "class_changed": F.isnotnull("old")
            & (issue_class("old.issue_type") != issue_class("new.issue_type")),
        }
    )
    flagged_df = with_columns_evaluated_once(
        version_pairs.join(score_status, "issue_key", "left"), reason=reason
    )
    rescore_df = flagged_df.filter("reason IS NOT NULL")
    current_df = rescore_df.select(
        "issue_key", "reason", "new.issue_type", "new.summary"
    )
    return with_text(filter_min_length(current_df, min_len)).drop("summary")
