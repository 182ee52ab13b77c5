"""Normalize the outputs of the three scorers and merge them into one scores table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.functions.values import null_if_missing
from backlog_gate.operators.columns import (
    number_in,
    project_columns,
    source_order,
    union_all,
)
from backlog_gate.operators.joins import balanced_join
from backlog_gate.schemas import SCORE_COLUMNS, Signal


def resolve_score_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first of ``candidates`` that is a column of ``df``, or raise `DataCheckError`.

    Prefers exact matches, then falls back to lowercase because table stores often lowercase names.
    """
    for name in (*candidates, *map(str.lower, candidates)):
        if name in df.columns:
            return name
    raise DataCheckError(
        f"Expected one of the columns {list(candidates)}, but got {df.columns}."
    )


def as_signal(
    scorer_output: DataFrame, signal: Signal, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``req_id``, the score (as ``c``, ``s`` or ``v``) and any ``keep`` columns."""
    score_col = resolve_score_column(scorer_output, signal.accepted_names)
    renamed = project_columns(scorer_output, ["req_id", score_col, *keep]).toDF(
        "req_id", signal.column, *keep
    )
    return renamed.withColumns(
        {
            "req_id": null_if_missing("req_id"),
            signal.column: number_in(renamed, signal.column),
        }
    )


def extra_score_columns(scores: DataFrame) -> list[str]:
    """Return the names of a scores table's extra columns, which hold scorer explanations."""
    standard_cols = {"issue_key", *SCORE_COLUMNS, *source_order(scores)}
    return [name for name in scores.columns if name not in standard_cols]


def rename_conflicting_columns(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add a ``_score`` suffix to extra columns in ``scores`` whose names also appear in ``df``."""
    extra_cols = extra_score_columns(scores)
    return scores.withColumnsRenamed(
        dict(zip(extra_cols, _resolve_name_conflicts(extra_cols, df.columns)))
    )


def _resolve_name_conflicts(names: Iterable[str], reserved: Iterable[str]) -> list[str]:
    used = {name.lower() for name in reserved}
    resolved = []
    for name in names:
        while name.lower() in used:
            name += "_score"
        used.add(name.lower())
        resolved.append(name)
    return resolved


def select_score_columns(scores: DataFrame) -> DataFrame:
    """Select a scores table's ordering columns, extra columns and ``issue_key, c, s, v``.

    Raises if the key column or a score column is missing.
    """
    source_cols = [
        "issue_key",
        *(resolve_score_column(scores, [x.upper()]) for x in SCORE_COLUMNS),
    ]
    order_cols = source_order(scores)
    target_cols = ["issue_key", *SCORE_COLUMNS]
    extra_cols = [
        name for name in scores.columns if name not in (*order_cols, *source_cols)
    ]
    if scores.columns == [*order_cols, *target_cols]:
        return scores
    names = [
        *order_cols,
        *_resolve_name_conflicts(extra_cols, [*order_cols, *target_cols]),
        *target_cols,
    ]
    return project_columns(scores, [*order_cols, *extra_cols, *source_cols]).toDF(
        *names
    )


def parse_scores(scores: DataFrame) -> DataFrame:
    """Normalize missing keys to null and parse each score as a double, or null if invalid."""
    selected = select_score_columns(scores)
    numeric_scores = {column: number_in(selected, column) for column in SCORE_COLUMNS}
    return selected.withColumns(
        {"issue_key": null_if_missing("issue_key"), **numeric_scores}
    )


def is_complete() -> Column:
    """Return a predicate that is true when all three scores are non-null."""
    return F.expr("c IS NOT NULL AND s IS NOT NULL AND v IS NOT NULL")


def merge_signals(signals: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Inner join the signals on ``by`` and ``req_id``, then rename ``req_id`` to ``issue_key``.

    Keys missing from any signal are dropped and duplicate keys fan out; see `find_merge_anomalies`.
    """
    join_keys = [*by, "req_id"]
    projected = [
        signal.select(*join_keys, column)
        for signal, column in zip(signals, SCORE_COLUMNS)
    ]
    merged = reduce(
        lambda left, right: balanced_join(left, right, join_keys), projected
    )
    return merged.withColumnRenamed("req_id", "issue_key")


def union_signals(signals: Sequence[DataFrame]) -> DataFrame:
    """Union the signals into a long-format table of ``signal_name, req_id, score, scored_at``."""

    def to_long_format(signal: DataFrame) -> DataFrame:
        column = next(name for name in SCORE_COLUMNS if name in signal.columns)
        return signal.withColumnRenamed(column, "score").withColumn(
            "signal_name", F.lit(column)
        )

    return union_all(map(to_long_format, signals))


def find_merge_anomalies(signals: Sequence[DataFrame]) -> DataFrame:
    """Find the keys that `merge_signals` drops or fans out, using row counts instead of a join."""
    return (
        union_signals(signals)
        .filter("req_id IS NOT NULL")
        .groupBy("req_id")
        .agg(
            *(
                F.count_if(F.col("signal_name") == x).alias(f"n_{x}")
                for x in SCORE_COLUMNS
            )
        )
        .withColumn("merged_rows", F.expr("n_c * n_s * n_v"))
        .filter("merged_rows != 1")
        .withColumn("finding", F.expr("if(merged_rows = 0, 'dropped', 'multiplied')"))
    )


def latest_signals(signals: Sequence[DataFrame]) -> DataFrame:
    """Return the latest score of each signal per ``issue_key``, breaking ties by highest score.

    ``scored_at`` is the latest timestamp across signals, and ``first_complete_at`` is the time by
    which every signal present had arrived at least once. Rows with a null key or score are ignored.
    This is a single aggregation, so it works on both batch and streaming DataFrames.
    """

    def when_signal(name: str, value: Column) -> Column:
        return F.when(F.col("signal_name") == name, value)

    latest = [
        F.max(when_signal(x, F.struct("scored_at", "score")))["score"]
        for x in SCORE_COLUMNS
    ]
    first_scored_at = [F.min(when_signal(x, F.col("scored_at"))) for x in SCORE_COLUMNS]
    return (
        union_signals(signals)
        .filter("req_id IS NOT NULL AND score IS NOT NULL")
        .groupBy(F.col("req_id").alias("issue_key"))
        .agg(
            *(score.alias(name) for score, name in zip(latest, SCORE_COLUMNS)),
            F.max("scored_at").alias("scored_at"),
            F.greatest(*first_scored_at).alias("first_complete_at"),
        )
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate a scores file, keeping the last row for each non-null key."""
    return (
        scores.filter("issue_key IS NOT NULL")
        .groupBy("issue_key")
        .agg(*(F.max_by(column, "row_no").alias(column) for column in SCORE_COLUMNS))
    )


def upsert_scores(existing: DataFrame, signals: Sequence[DataFrame]) -> DataFrame:
    """Upsert a scoring run into a table with one row per key, adding each key's ``outcome``.

    All scores for a key are replaced together, so old and new signals are never mixed.
    """
    incoming = latest_signals(signals).filter(is_complete())
    old = existing.select("issue_key", F.struct(*SCORE_COLUMNS).alias("old"))
    new = incoming.select("issue_key", F.struct(*SCORE_COLUMNS).alias("new"))
    outcome = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    return old.join(new, "issue_key", "full").select(
        "issue_key",
        *(F.coalesce("new", "old")[column].alias(column) for column in SCORE_COLUMNS),
        outcome.alias("outcome"),
    )
