"""Aggregate gate verdicts for each top-k set and build nested reports from the totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.nesting import nonzero_counts
from backlog_gate.operators.gate import MISSING_SCORES, REASONS, Gate, Limit
from backlog_gate.operators.ordering import explode_by_k, normalize_ks
from backlog_gate.policy import Policy, QuantilePolicy
from backlog_gate.schemas import DEFAULT_KS, RANK


def summarize_gate(
    verdict_counts: DataFrame,
    gate: Gate,
    ks: Sequence[int] = DEFAULT_KS,
    position_col: str = RANK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum verdict counts per group and ``k`` over rows whose 1-based position is at most k.

    Without grouping columns, every k is reported even if the input is empty.
    """
    df = verdict_counts if by else with_placeholder_rows(verdict_counts, position_col)
    baseline_count = F.max(position_col).cast("long")
    return (
        explode_by_k(df, ks, position_col)
        .groupBy(*by, "k")
        .agg(*gate.totals(baseline_count))
    )


def with_placeholder_rows(
    df: DataFrame, position_col: str, *group_cols: Column
) -> DataFrame:
    """Add a row at position 0 per group, so empty groups are reported without affecting counts."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    placeholders = single_row_df.select(F.lit(0).alias(position_col), *group_cols)
    return df.unionByName(placeholders, allowMissingColumns=True)


def reason_counts(summary: DataFrame, rule: str) -> DataFrame:
    """Unpivot `summarize_gate` output to one row per ``k`` and reason, omitting zero counts."""
    count_cols = {
        reason: reason.lower() for reason in (MISSING_SCORES, *REASONS[rule].values())
    }
    return summary.select(
        "k", F.explode(nonzero_counts(count_cols)).alias("reason", "n_verdicts")
    )


def set_reports(
    summary: DataFrame, reasons: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build a nested report for each `summarize_gate` row; ``reasons`` maps reason to count."""
    return summary.select(
        *by,
        F.col("k").alias("K"),
        "baseline_count",
        "ready_count",
        "deferred_count",
        "deferred_rate",
        reasons.alias("deferred_reason_counts"),
    )


def nonzero_reason_counts(gate: Gate) -> Column:
    """Return the reason counts of a `summarize_gate` row as a map, omitting zero counts."""
    return nonzero_counts({reason: reason.lower() for reason in gate.tests})


def build_combined_report(
    reports: DataFrame, ks: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot `set_reports` output to one row per group, with a column for each k."""
    report = F.struct(*(name for name in reports.columns if name not in by))
    return reports.groupBy(*by).agg(
        *(
            F.first(F.when(F.col("K") == k, report), True).alias(str(k))
            for k in normalize_ks(ks)
        )
    )


def build_group_reports(
    summary: DataFrame, group_col: str, gate: Gate, policy: Policy, ks: Sequence[int]
) -> DataFrame:
    """Build a combined gate report for each group in the output of `summarize_gate`."""
    metadata = {"gate_rule": F.lit(policy.rule)}
    if isinstance(policy, QuantilePolicy):
        quantiles = policy.s_min_quantile, policy.v_max_quantile
        metadata["thresholds"] = quantile_thresholds(gate, *quantiles)
    by = [group_col, *metadata]
    reports = set_reports(
        summary.withColumns(metadata), nonzero_reason_counts(gate), by
    )
    return build_combined_report(reports, ks, by)


def quantile_thresholds(gate: Gate, s_quantile: Limit, v_quantile: Limit) -> Column:
    """Build a combined report's ``thresholds`` struct of values and their quantile levels."""
    return F.struct(
        gate.limit("s").alias("S_q"),
        gate.limit("v").alias("V_q"),
        F.lit(s_quantile).alias("S_min_quantile"),
        F.lit(v_quantile).alias("V_max_quantile"),
    ).alias("thresholds")
