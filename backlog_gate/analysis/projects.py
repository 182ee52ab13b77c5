"""Rank and gate each project in a tracker independently, in a single run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.operators.columns import source_order
from backlog_gate.operators.gate import Gate, fill_unscored_counts
from backlog_gate.operators.gate_reports import summarize_gate, build_group_reports
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ordering import first_rows_per_group, explode_by_k
from backlog_gate.operators.quantiles import grouped_quantiles
from backlog_gate.operators.ranking import priority_order, materialize_sort_keys
from backlog_gate.policy import DECILE_POLICY, QUANTILE_RULE, QuantilePolicy
from backlog_gate.schemas import DEFAULT_KS
from backlog_gate.storage import materialize

_PROJECT_KEY = ["project", "issue_key"]


def _project_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return materialize_sort_keys(
        rows.filter("project IS NOT NULL"), ["project", *extra_cols]
    )


def _top_rows_per_project(rows: DataFrame, depth: int) -> DataFrame:
    return first_rows_per_group(
        rows,
        ["project"],
        priority_order(rows),
        depth,
        "project_rank",
        source_order(rows),
    ).withColumn("project_rank", F.col("project_rank").cast("long"))


def project_top_sets(rows: DataFrame, ks: Sequence[int] = DEFAULT_KS) -> DataFrame:
    """Return each project's top-k rankable ``rows``, or all of them if it has fewer than k."""
    rows = _project_rows(rows, "priority")
    row_counts = rows.groupBy("project").agg(F.count("*").alias("project_rows"))
    top_rows = _top_rows_per_project(rows, max(ks)).join(row_counts, "project")
    return explode_by_k(top_rows, ks, "project_rank").select(
        "project",
        "k",
        "project_rank",
        "project_rows",
        *source_order(rows),
        "issue_key",
        "priority"
    )


def _gate_from_columns() -> Gate:
    return Gate(QUANTILE_RULE, F.col("s_q"), F.col("v_q"))


def project_gate_summary(
    rows: DataFrame,
    scores: DataFrame,
    policy: QuantilePolicy = DECILE_POLICY,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Compute gate totals per project and ``k``, with thresholds from each project's own scores."""
    rows = _project_rows(rows)
    project_scores = materialize(
        balanced_join(rows.select(*_PROJECT_KEY).distinct(), scores, ["issue_key"])
    )
    thresholds = materialize(
        grouped_quantiles(
            project_scores,
            ["project"],
            {"s": policy.s_min_quantile, "v": policy.v_max_quantile},
        )
    )

    gate = _gate_from_columns()
    top_rows = materialize(
        _top_rows_per_project(rows, max(ks)).join(thresholds, "project", "left")
    )
    top_keys = top_rows.select(*_PROJECT_KEY, "s_q", "v_q").distinct()
    counts_by_key = (
        balanced_join(project_scores, top_keys, _PROJECT_KEY)
        .groupBy(*_PROJECT_KEY)
        .agg(*(F.sum(indicator).alias(name) for name, indicator in gate.marks.items()))
    )
    verdict_counts = fill_unscored_counts(
        top_rows.join(counts_by_key, _PROJECT_KEY, "left"), gate
    )
    summary = summarize_gate(
        verdict_counts, gate, ks, "project_rank", ["project", "s_q", "v_q"]
    )
    return summary.select("project", "k", *summary.drop("project", "k").columns)


def project_reports(
    summary: DataFrame, policy: QuantilePolicy, ks: Sequence[int]
) -> DataFrame:
    """Build the combined gate report for each project in a `project_gate_summary`."""
    return build_group_reports(summary, "project", _gate_from_columns(), policy, ks)
