"""The priority-only baseline: validate and rank the backlog, then select its top-K sets.

``priorities`` always lists the tracker's valid priorities, most urgent first.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.issues import priority_ordinal, sort_key_violations
from backlog_gate.functions.labels import all_matching_labels
from backlog_gate.functions.nesting import nonzero_counts, ordered_list
from backlog_gate.functions.text import has_min_length
from backlog_gate.functions.values import to_number_lenient, to_number_strict
from backlog_gate.operators.columns import (
    quoted,
    require_columns,
    source_order,
    with_columns_evaluated_once,
)
from backlog_gate.operators.ordering import (
    top_n_rows,
    explode_by_k,
    number_rows,
    number_wide_rows,
)
from backlog_gate.operators.text import filter_min_length, with_text
from backlog_gate.schemas import (
    BASELINE_COLUMNS,
    DEFAULT_DEPTH,
    DEFAULT_KS,
    MIN_TEXT_LEN,
    PRIORITIES,
    RANK,
)
from backlog_gate.storage import materialize

SORT_COLUMNS = ("priority_ordinal", "created_at", "issue_key")

_HAS_SORT_KEYS = "priority_ordinal IS NOT NULL AND created_at IS NOT NULL"


def with_sort_keys(
    issues: DataFrame, priorities: Sequence[str] = PRIORITIES
) -> DataFrame:
    """Add ``priority_ordinal`` and ``created_at``, the numeric value of ``created_ts``."""
    return with_columns_evaluated_once(
        issues,
        priority_ordinal=priority_ordinal(order=priorities),
        created_at=to_number_lenient("created_ts"),
    )


def rankable(
    issues: DataFrame,
    min_len: int = MIN_TEXT_LEN,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Return the unranked rows with enough text, a known priority and a numeric creation time.

    Most queries over the full backlog need these rows but not their ranks, and so avoid a sort.
    """
    return with_sort_keys(filter_min_length(issues, min_len), priorities).filter(
        _HAS_SORT_KEYS
    )


def with_rankable_flag(issues: DataFrame, min_len: int = MIN_TEXT_LEN) -> DataFrame:
    """Add the sort keys and a boolean ``rankable`` column to all raw issues."""
    is_rankable = F.expr(_HAS_SORT_KEYS) & has_min_length("summary", min_len)
    return with_sort_keys(issues).withColumn("rankable", is_rankable)


def rejected_rows(
    issues: DataFrame,
    min_len: int = MIN_TEXT_LEN,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Return rows with enough text but invalid sort keys, listing all violations in ``reason``."""
    checked = issues.withColumn(
        "reason", all_matching_labels(sort_key_violations(priorities))
    )
    return filter_min_length(checked.filter("reason != ''"), min_len)


def ranking_rejects(
    issues: DataFrame,
    min_len: int = MIN_TEXT_LEN,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Report the count and first row of each unknown priority and unparseable creation time."""
    bad_value = F.expr("if(check_name = 'unknown_priority', priority, created_ts)")
    order_cols = source_order(issues)
    first_row_aggs = [
        F.min_by(c, F.struct(*order_cols)).alias(f"first_{c}") for c in order_cols
    ]
    return (
        rejected_rows(issues, min_len, priorities)
        .withColumn("check_name", F.explode(F.split("reason", ";")))
        .groupBy("check_name", bad_value.alias("bad_value"))
        .agg(F.count("*").alias("n_rows"), *first_row_aggs)
    )


def priority_order(df: DataFrame) -> list[Column]:
    """Return the baseline sort order: priority, age, issue key as a string, source position."""
    return [F.asc_nulls_last(column) for column in (*SORT_COLUMNS, *source_order(df))]


def select_sort_keys(df: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Select the columns needed for ranking, plus the passthrough columns in ``carry``."""
    return df.select(*dict.fromkeys([*SORT_COLUMNS, *source_order(df), *carry]))


def materialize_sort_keys(df: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Materialize `select_sort_keys` for operations that read their input twice, such as sorts.

    Filtering to rankable rows scans all the text, and materializing avoids repeating that scan.
    """
    return materialize(select_sort_keys(df, carry))


def priority_sort(df: DataFrame) -> DataFrame:
    """Sort `rankable` rows in baseline order without assigning ranks."""
    return df.orderBy(*priority_order(df))


def priority_rank(
    df: DataFrame, carry: Iterable[str] = (), depth: int | None = None
) -> DataFrame:
    """Apply `select_sort_keys` to `rankable` rows and rank them 1..N, or only the top ``depth``."""
    if depth is None:
        return number_rows(select_sort_keys(df, carry), priority_order(df), RANK)
    return top_n_rows(select_sort_keys(df, carry), priority_order(df), depth, RANK)


def build_baseline(
    issues: DataFrame,
    min_len: int = MIN_TEXT_LEN,
    priorities: Sequence[str] = PRIORITIES,
    depth: int | None = None,
) -> DataFrame:
    """Build the full ranked baseline, or its top ``depth`` rows, from raw or processed issues.

    Raw summaries are cleaned last, so that only the returned rows are processed.
    """
    raw_text_cols = [] if "text_len" in issues.columns else ["summary"]
    carry = [
        c for c in BASELINE_COLUMNS if c in issues.columns and c != RANK
    ] + raw_text_cols
    rankable_df = rankable(issues, min_len, priorities)
    if depth is None:
        order = [*SORT_COLUMNS, *source_order(rankable_df)]
        ranked = number_wide_rows(select_sort_keys(rankable_df, carry), order, RANK)
    else:
        ranked = priority_rank(rankable_df, carry, depth)
    return with_text(ranked).select(RANK, *source_order(issues), *BASELINE_COLUMNS[1:])


def baseline_summary(
    df: DataFrame, priorities: Sequence[str] = PRIORITIES
) -> DataFrame:
    """Summarize ranked or `rankable` rows in one row: total and per-priority counts, top keys."""
    ranked = df if RANK in df.columns else priority_rank(df, depth=10)
    by_priority = [
        F.count_if(F.col("priority") == p).alias(f"n_{p.lower()}") for p in priorities
    ]
    return df.agg(F.count("*").alias("n_rows"), *by_priority).withColumn(
        "top10_issue_keys", top_keys(ranked).scalar()
    )


def top_keys(baseline: DataFrame, n: int = 10) -> DataFrame:
    """Return a single row with an array of the top ``n`` issue keys in rank order."""
    return baseline.filter(F.col(RANK) <= n).agg(
        ordered_list("issue_key", [RANK]).alias("keys")
    )


def baseline_report(
    baseline: DataFrame, priorities: Sequence[str] = PRIORITIES
) -> DataFrame:
    """Build the nested baseline report, including a description of the sort order."""
    ordering = F.struct(
        F.lit(f"priority ({' > '.join(priorities)})").alias("primary"),
        F.lit(["created_ts (older first)", "issue_key (asc)"]).alias("tie_breakers"),
    )
    counts = {p: quoted(f"n_{p.lower()}") for p in priorities}
    return baseline_summary(baseline, priorities).select(
        F.col("n_rows").alias("rows"),
        nonzero_counts(counts).alias("priority_distribution"),
        ordering.alias("ordering"),
        "top10_issue_keys",
    )


def top_n_by_column(
    df: DataFrame, order_by: str = RANK, n: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the first ``n`` rows by the numeric value of ``order_by``, with their ``position``.

    Nulls sort last and ties keep source order. Non-numeric strings fail the query.
    """
    require_columns(df, [order_by], "ranking")
    is_string = dict(df.dtypes)[order_by] == "string"
    sort_key = to_number_strict(order_by) if is_string else F.col(order_by)
    return top_n_rows(df, [sort_key.asc_nulls_last(), *source_order(df)], n, "position")


def freeze_top_k(baseline: DataFrame, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """Return up to ``k`` top-ranked rows for each ``k``, labelled with a ``set_name``."""
    top_k = explode_by_k(top_n_by_column(baseline, RANK, max(ks)), ks, "position")
    return top_k.withColumn("set_name", F.concat(F.lit("baseline_topk_"), "k")).drop(
        "position"
    )
