"""Validate, limit, gate and label selections: lists of issues, one per ``file_name``.

All selections are processed in one run, and no selection needs to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.functions.labels import all_matching_labels, first_matching_label
from backlog_gate.functions.values import source_stem
from backlog_gate.operators.columns import number_in, quoted, union_all
from backlog_gate.operators.gate import MISSING_SCORES, Gate, count_verdicts
from backlog_gate.operators.gate_reports import summarize_gate
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ordering import first_rows_per_group, explode_by_k
from backlog_gate.operators.signals import (
    is_complete,
    rename_conflicting_columns,
    extra_score_columns,
)
from backlog_gate.schemas import DEFAULT_KS, SCORE_COLUMNS

_KEY = ["issue_key"]


def validate_rankings(
    rankings: DataFrame,
    ks: Sequence[int] = DEFAULT_KS,
    rank: str = "list_rank",
    by: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Check whether a top-k set can be frozen for each ranking and ``k``.

    Freezing requires at least ``k`` rows and no non-numeric ranks. Null, tied and fractional ranks
    are allowed.
    """
    counts = rankings.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(rank)).alias("missing_ranks"),
        (F.count(rank) - F.count(number_in(rankings, rank))).alias("bad_ranks"),
    )
    return explode_by_k(counts, ks).selectExpr(
        *by,
        "k",
        "n_rows",
        "missing_ranks",
        "bad_ranks",
        "greatest(k - n_rows, 0) AS shortfall",
        "n_rows >= k AND bad_ranks = 0 AS can_freeze",
    )


def failed_ranking_checks(checks: DataFrame) -> DataFrame:
    """Return the failed `validate_rankings` checks, listing every cause in ``reason``."""
    reasons = {
        "too_few_rows": F.col("shortfall") > 0,
        "bad_ranks": F.col("bad_ranks") > 0,
    }
    return checks.filter("NOT can_freeze").withColumn(
        "reason", all_matching_labels(reasons)
    )


def top_by_rank(selections: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` rows of each selection by ascending ``list_rank``.

    Null ranks sort last, and ties are broken by ``row_no``.
    """
    with_rank_value = selections.withColumn(
        "rank_value", number_in(selections, "list_rank")
    )
    sort_keys = [F.asc_nulls_last("rank_value"), "row_no"]
    return first_rows_per_group(
        with_rank_value, ["file_name"], sort_keys, k, "place", ["row_no"]
    ).select("file_name", "place", "row_no", "rank_value", "issue_key")


def summarize_gate_by_prefix(
    selections: DataFrame, scores: DataFrame, gate: Gate, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Return gate totals for the first k rows of each selection in file order, ignoring ranks."""
    prefixes = first_rows_per_group(
        selections, ["file_name"], ["row_no"], max(ks), "position", ["row_no"]
    )
    return summarize_gate(
        count_verdicts(prefixes, scores, gate), gate, ks, "position", ["file_name"]
    )


def find_duplicate_keys(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate keys within each group. All null keys count as one key."""
    return (
        df.groupBy(*by, "issue_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .filter("n_rows > 1")
    )


def check_one_to_one(selections: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the duplicate keys on either ``side`` that prevent a one-to-one join with scores."""
    duplicates = {
        "selection": find_duplicate_keys(selections, ["file_name"]),
        "scores": find_duplicate_keys(scores),
    }
    return union_all(
        keys.select(F.lit(side).alias("side"), "*") for side, keys in duplicates.items()
    )


def check_scores_complete(
    selections: DataFrame, raw_scores: DataFrame, n: int = 20
) -> DataFrame:
    """Return each selection's first ``n`` score gaps in file order, with the total in ``n_gaps``.

    A gap is a selected issue with no score row, or one of its score rows with a null score.
    Non-numeric strings do not count as gaps. Gaps are counted per key, and only candidates for a
    selection's first ``n`` are joined to their score rows.
    """
    gaps_per_key = raw_scores.groupBy("issue_key").agg(
        F.count_if(~is_complete()).alias("gaps")
    )
    rows_with_gaps = (
        balanced_join(
            selections.select("file_name", "row_no", *_KEY), gaps_per_key, _KEY, "left"
        )
        .fillna({"gaps": 1})
        .filter("gaps > 0")
    )
    totals = rows_with_gaps.groupBy("file_name").agg(F.sum("gaps").alias("n_gaps"))

    candidates = first_rows_per_group(
        rows_with_gaps, ["file_name"], ["row_no"], n, "_", ["row_no"]
    )
    incomplete_scores = first_rows_per_group(
        raw_scores.filter(~is_complete()), _KEY, ["row_no"], n, "_", ["row_no"]
    ).select("issue_key", F.col("row_no").alias("score_row_no"), *SCORE_COLUMNS)

    file_window = Window.partitionBy("file_name").orderBy("row_no", "score_row_no")
    missing = all_matching_labels(
        {column.upper(): F.isnull(column) for column in SCORE_COLUMNS}, ","
    )
    examples = balanced_join(candidates, incomplete_scores, _KEY, "left").select(
        "file_name",
        F.row_number().over(file_window).alias("example_no"),
        "row_no",
        "issue_key",
        "score_row_no",
        missing.alias("missing_signals"),
    )
    return examples.filter(F.col("example_no") <= n).join(totals, "file_name")


def attach_scores_strict(selections: DataFrame, raw_scores: DataFrame) -> DataFrame:
    """Join each selected issue to its single complete score row, or set a ``reject_reason``.

    No rows are added or dropped. Scores are parsed as numbers; non-numeric values become null.
    """
    raw_scores = rename_conflicting_columns(selections, raw_scores)
    scores_per_key = raw_scores.groupBy("issue_key").agg(
        F.count("*").alias("_score_rows"),
        F.every(is_complete()).alias("_complete"),
        *(
            F.min(number_in(raw_scores, column)).alias(column)
            for column in SCORE_COLUMNS
        ),
        *(
            F.min(quoted(column)).alias(column)
            for column in extra_score_columns(raw_scores)
        ),
    )
    duplicate_keys = find_duplicate_keys(selections, ["file_name"]).select(
        "file_name", "issue_key", F.lit(True).alias("_repeated")
    )
    without_scores = selections.drop(*SCORE_COLUMNS)
    flagged = balanced_join(
        without_scores, duplicate_keys, ["file_name", *_KEY], "left"
    )
    reject_reason = first_matching_label(
        {
            "missing_key": F.isnull("issue_key"),
            "repeated_in_selection": F.col("_repeated"),
            "no_score_row": F.isnull("_score_rows"),
            "repeated_in_scores": F.col("_score_rows") > 1,
            "missing_score": ~F.col("_complete"),
        }
    )
    return (
        balanced_join(flagged, scores_per_key, _KEY, "left")
        .withColumn("reject_reason", reject_reason)
        .drop("_repeated", "_score_rows", "_complete")
    )


def annotate_selection(scored: DataFrame, gate: Gate) -> DataFrame:
    """Add ``set_name`` (the selection's file stem) and each issue's gate label and reasons."""
    return scored.withColumns(
        {
            "set_name": source_stem("file_name"),
            "gate_label": F.when(gate.is_ready, "ELIGIBLE").otherwise("DEFER"),
            "gate_reason": gate.reasons,
        }
    )


def assign_triage_labels(
    df: DataFrame, scores: DataFrame, gate: Gate, margin_gate: Gate
) -> DataFrame:
    """Label each issue ELIGIBLE, INSPECT or DEFER, flagging borderline cases for manual review.

    An issue is DEFER if none of its score rows passes ``gate``, and ELIGIBLE if all of them pass
    both ``gate`` and the stricter ``margin_gate``. The rest are INSPECT: their score rows conflict
    or are close to a threshold. ``c``, ``s`` and ``v`` hold the issue's worst scores.
    """
    inspect_reasons = {"conflicting_scores": ~F.every(gate.is_ready)}
    inspect_reasons |= {
        f"near_{reason}": F.some(gate.is_ready & cond)
        for reason, cond in margin_gate.tests.items()
    }
    labels = {
        "DEFER": ~F.some(gate.is_ready),
        "ELIGIBLE": F.every(gate.is_ready & margin_gate.is_ready),
    }
    reasons = F.when(
        labels["DEFER"],
        all_matching_labels({name: F.some(cond) for name, cond in gate.tests.items()}),
    ).otherwise(all_matching_labels(inspect_reasons))
    labels_per_key = scores.groupBy("issue_key").agg(
        F.min("c").alias("c"),
        F.min("s").alias("s"),
        F.max("v").alias("v"),
        first_matching_label(labels, otherwise="INSPECT").alias("gate_label"),
        reasons.alias("gate_reason"),
    )
    return balanced_join(df, labels_per_key, _KEY, "left").fillna(
        {"gate_label": "DEFER", "gate_reason": MISSING_SCORES}
    )
