"""The readiness gate, which defers issues with reasons but never re-ranks or replaces them.

A key may have several score rows, and each produces its own verdict. An issue with no score rows
gets a single ``missing_scores`` verdict. `apply_gate` returns one row per verdict; `count_verdicts`
aggregates them per issue without materializing those rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.labels import all_matching_labels
from backlog_gate.functions.values import safe_rate
from backlog_gate.operators.columns import quoted
from backlog_gate.operators.joins import balanced_join, balanced_left_join
from backlog_gate.operators.quantiles import exact_quantiles, grouped_quantiles
from backlog_gate.operators.signals import (
    is_complete,
    rename_conflicting_columns,
    extra_score_columns,
)
from backlog_gate.policy import (
    DECILE_POLICY,
    FIXED_RULE,
    QUANTILE_RULE,
    FixedPolicy,
    Policy,
    QuantilePolicy,
)
from backlog_gate.schemas import SCORE_COLUMNS

MISSING_SCORES = "missing_scores"

# Deferral reason codes by rule and score, in reporting order.
REASONS = {
    FIXED_RULE: {"c": "low_C", "s": "low_S", "v": "high_V"},
    QUANTILE_RULE: {"s": "low_S_q", "v": "high_V_q"},
}

Limit = float | Column | None


@dataclass(frozen=True, eq=False)
class Gate:
    """A gate rule with resolved thresholds. Use a column for a threshold that varies by row.

    A score equal to its threshold passes, and a null threshold disables that check.
    """

    rule: str
    s_limit: Limit
    v_limit: Limit
    c_limit: Limit = None

    def limit(self, score: str) -> Column:
        """Return the threshold for ``c``, ``s`` or ``v`` as a column."""
        return F.lit(getattr(self, f"{score}_limit")).cast("double")

    @cached_property
    def tests(self) -> dict[str, Column]:
        """The condition for each deferral reason. Missing scores suppress all other reasons."""
        conditions = {MISSING_SCORES: ~is_complete()}
        for score, reason in REASONS[self.rule].items():
            value, threshold = F.col(score), self.limit(score)
            violates_threshold = (
                value > threshold if score == "v" else value < threshold
            )
            conditions[reason] = is_complete() & violates_threshold.eqNullSafe(True)
        return conditions

    @cached_property
    def reasons(self) -> Column:
        """The applicable deferral reasons, separated by semicolons."""
        return all_matching_labels(self.tests)

    @cached_property
    def is_ready(self) -> Column:
        """True when no deferral reason applies."""
        return ~reduce(or_, self.tests.values())

    @cached_property
    def marks(self) -> dict[str, Column]:
        """The 0/1 indicator columns for the ready, deferred and per-reason counts."""
        conditions = {"ready_count": self.is_ready, "deferred_count": ~self.is_ready}
        conditions |= {
            reason.lower(): condition for reason, condition in self.tests.items()
        }
        return {name: condition.cast("long") for name, condition in conditions.items()}

    def totals(self, baseline_count: Column) -> list[Column]:
        """Build aggregates over verdict counts: totals, deferral rate and per-reason counts."""
        sums = {name: F.expr(f"coalesce(sum({name}), 0)") for name in self.marks}
        rate = safe_rate(sums["deferred_count"], baseline_count).alias("deferred_rate")
        ready, deferred, *reasons = (total.alias(name) for name, total in sums.items())
        return [baseline_count.alias("baseline_count"), ready, deferred, rate, *reasons]


def resolve_gates(policies: Sequence[Policy], scores: DataFrame) -> list[Gate]:
    """Resolve the thresholds of several policies using shared scans.

    Quantiles cover all numeric values in the scores table, including those of unselected issues.
    Thresholds therefore change when more issues are scored, but not with the selection size.
    """
    quantile_policies = [
        policy for policy in policies if isinstance(policy, QuantilePolicy)
    ]
    quantiles = exact_quantiles(
        scores,
        [("s", p.s_min_quantile) for p in quantile_policies]
        + [("v", p.v_max_quantile) for p in quantile_policies],
    )
    return [
        (
            Gate(p.rule, p.s_min, p.v_max, p.c_min)
            if isinstance(p, FixedPolicy)
            else Gate(
                p.rule,
                quantiles["s", p.s_min_quantile],
                quantiles["v", p.v_max_quantile],
            )
        )
        for p in policies
    ]


def resolve_gate(scores: DataFrame, policy: Policy = DECILE_POLICY) -> Gate:
    """Resolve the thresholds of one policy; see `resolve_gates`."""
    return resolve_gates([policy], scores)[0]


def resolve_group_gates(
    groups: DataFrame, scores: DataFrame, policy: Policy
) -> tuple[DataFrame, Gate]:
    """Return ``groups`` with per-group thresholds ``s_q`` and ``v_q``, and a gate using them."""
    thresholds = F.col("s_q"), F.col("v_q")
    if isinstance(policy, FixedPolicy):
        thresholds_df = groups.withColumns(
            {"s_q": F.lit(policy.s_min), "v_q": F.lit(policy.v_max)}
        )
        return thresholds_df, Gate(policy.rule, *thresholds, policy.c_min)
    probabilities = {"s": policy.s_min_quantile, "v": policy.v_max_quantile}
    quantiles = grouped_quantiles(scores, groups.columns, probabilities)
    return groups.join(quantiles, groups.columns, "left"), Gate(
        policy.rule, *thresholds
    )


def filter_scores_by_keys(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter scores to the keys in a small ``df``, to avoid shuffling all scores downstream."""
    return scores.join(df.select("issue_key"), "issue_key", "left_semi")


def attach_scores(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join ``df`` to all matching score rows on ``issue_key``. Null keys never match.

    Extra score columns are included, along with the score row's position as ``score_row_no``.
    Existing scores in ``df`` are replaced.
    """
    scores = rename_conflicting_columns(df, scores)
    renamed_scores = scores.withColumnRenamed("row_no", "score_row_no")
    score_cols = [
        name
        for name in ("score_row_no", *SCORE_COLUMNS)
        if name in renamed_scores.columns
    ]
    base_df = df.drop(*score_cols)
    score_cols += map(quoted, extra_score_columns(scores))
    joined_df = balanced_left_join(
        base_df, renamed_scores.select("issue_key", *score_cols), ["issue_key"]
    )
    return joined_df.select(*map(quoted, base_df.columns), *score_cols)


def apply_gate(df: DataFrame, scores: DataFrame, gate: Gate) -> DataFrame:
    """Join the scores and add ``gate_reasons`` and ``is_ready`` to each resulting row."""
    return attach_scores(df, scores).withColumns(
        {"gate_reasons": gate.reasons, "is_ready": gate.is_ready}
    )


def split_ready_deferred(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split verdicts into ready and deferred. Ranks are preserved, so both may have gaps."""
    return verdicts.filter("is_ready"), verdicts.filter("NOT is_ready")


def count_verdicts(
    df: DataFrame, scores: DataFrame, gate: Gate, by: Sequence[str] = ()
) -> DataFrame:
    """Add ready, deferred and per-reason verdict counts to each row.

    Scores are aggregated per key before the join to avoid many-to-many fan-out on duplicate keys.
    The ``by`` columns are additional join keys.
    """
    join_keys = ["issue_key", *by]
    counts_by_key = scores.groupBy(*join_keys).agg(
        *(F.sum(indicator).alias(name) for name, indicator in gate.marks.items())
    )
    return fill_unscored_counts(
        balanced_join(df, counts_by_key, join_keys, "left"), gate
    )


def count_verdicts_by_group(
    df: DataFrame, by: Sequence[str], scores: DataFrame, gate: Gate
) -> DataFrame:
    """Return ``n_rows`` and the summed `count_verdicts` counts for each group.

    Duplicate rows are pre-aggregated before the shuffle, so hot keys do not cause skew.
    """
    row_counts = df.groupBy("issue_key", *by).agg(F.count("*").alias("copies"))
    weighted_sums = [F.expr(f"sum(copies * {name}) AS {name}") for name in gate.marks]
    grouped = count_verdicts(row_counts, scores, gate).groupBy(*by)
    return grouped.agg(F.sum("copies").alias("n_rows"), *weighted_sums)


def fill_unscored_counts(verdict_counts: DataFrame, gate: Gate) -> DataFrame:
    """Fill null counts so that each unscored row has one verdict: deferred for missing scores."""
    return verdict_counts.fillna(
        dict.fromkeys(gate.marks, 0) | {"deferred_count": 1, MISSING_SCORES: 1}
    )
