"""Compare the deferrals of multiple gate policies on the same top-k sets."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from backlog_gate.functions.nesting import nonzero_counts
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.gate import (
    MISSING_SCORES,
    REASONS,
    Gate,
    resolve_gates,
    filter_scores_by_keys,
    count_verdicts,
)
from backlog_gate.operators.gate_reports import (
    build_combined_report,
    summarize_gate,
    quantile_thresholds,
    set_reports,
    with_placeholder_rows,
)
from backlog_gate.policy import FIXED_RULE, QUANTILE_RULE
from backlog_gate.schemas import DEFAULT_KS, RANK, SCORE_COLUMNS
from backlog_gate.sources.policies import to_policy

# Policies are inlined as literals in the query plan, so they are applied in batches of this size.
POLICIES_PER_PASS = 100

_LIMITS_SCHEMA = "policy_name string, gate_rule string, c_limit double, s_limit double, v_limit double"


def compare_policies(
    top: DataFrame,
    scores: DataFrame,
    policies: DataFrame,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Return the resolved thresholds and gate totals for each valid policy and ``k``.

    ``top`` holds the baseline's top-ranked rows, and ``policies`` comes from `parse_policies`.
    """
    gate = _gate_from_columns()
    top_scores = filter_scores_by_keys(top, scores).select("issue_key", *SCORE_COLUMNS)

    def summarize_batch(batch: Sequence[Row]) -> DataFrame:
        gates = resolve_gates([to_policy(row) for row in batch], scores)
        thresholds = [
            F.struct(
                F.lit(row.policy_name), F.lit(g.rule), *map(g.limit, SCORE_COLUMNS)
            )
            for row, g in zip(batch, gates)
        ]
        policy_cols = F.inline(
            F.array(*thresholds).cast(f"array<struct<{_LIMITS_SCHEMA}>>")
        )
        ranks = top.select(RANK, "issue_key", policy_cols)
        counts = count_verdicts(
            ranks, top_scores.select("*", policy_cols), gate, ["policy_name"]
        )
        group_cols = [
            "policy_name",
            "gate_rule",
            *(f"{x}_limit" for x in SCORE_COLUMNS),
        ]
        return summarize_gate(
            with_placeholder_rows(counts, RANK, policy_cols), gate, ks, by=group_cols
        )

    valid_policies = policies.filter("status = 'ok'").toLocalIterator()
    summaries = [
        summarize_batch(batch) for batch in batched(valid_policies, POLICIES_PER_PASS)
    ]
    summary = union_all(summaries or [summarize_batch([])])
    return summary.select("policy_name", "k", *summary.drop("policy_name", "k").columns)


def _gate_from_columns() -> Gate:
    """Build a gate for both rules: the quantile rule is the fixed rule with a null ``c_limit``."""
    return Gate(FIXED_RULE, F.col("s_limit"), F.col("v_limit"), F.col("c_limit"))


def policy_reports(
    summary: DataFrame, policies: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Build a combined report per policy in `compare_policies`, using its rule's reason codes."""

    def count_reasons(rule: str) -> Column:
        count_cols = {
            reason: REASONS[FIXED_RULE][x].lower()
            for x, reason in REASONS[rule].items()
        }
        return nonzero_counts({MISSING_SCORES: MISSING_SCORES, **count_cols})

    is_quantile = F.col("gate_rule") == QUANTILE_RULE
    thresholds = quantile_thresholds(
        _gate_from_columns(), F.col("s_min_quantile"), F.col("v_max_quantile")
    )
    enriched = summary.join(policies.drop("gate_rule"), "policy_name").withColumn(
        "thresholds", F.when(is_quantile, thresholds)
    )
    group_cols = ["policy_name", "gate_rule", "thresholds"]
    reason_counts = F.when(is_quantile, count_reasons(QUANTILE_RULE)).otherwise(
        count_reasons(FIXED_RULE)
    )
    return build_combined_report(
        set_reports(enriched, reason_counts, group_cols), ks, group_cols
    )
