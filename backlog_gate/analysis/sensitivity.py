"""Sensitivity of gate outcomes to the rule, the quantiles and the scoring scope."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import run_concurrently
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.gate import MISSING_SCORES, Gate, filter_scores_by_keys
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ordering import normalize_ks
from backlog_gate.operators.quantiles import exact_quantiles
from backlog_gate.operators.ranking import priority_rank, materialize_sort_keys
from backlog_gate.operators.signals import is_complete
from backlog_gate.policy import DECILE_POLICY, QUANTILE_RULE, QuantilePolicy
from backlog_gate.schemas import DEFAULT_DEPTH, DEFAULT_KS, RANK
from backlog_gate.storage import materialize


def threshold_sensitivity(
    rows: DataFrame,
    scores: DataFrame,
    s_percentiles: Sequence[int] = (0, 5, 10, 15, 20, 25),
    v_percentiles: Sequence[int] = (75, 80, 85, 90, 95, 100),
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Count ready and deferred verdicts per quantile pair, overall and in the top ``depth``.

    A verdict depends only on how many ``s`` and ``v`` thresholds the score row passes. Verdicts are
    aggregated by those two counts in one join, and every quantile pair is then evaluated against
    that small aggregate.
    """
    # Ordered from most lenient to strictest, so passing a threshold implies passing earlier ones.
    grid = {
        "s": sorted(set(s_percentiles)),
        "v": sorted(set(v_percentiles), reverse=True),
    }
    keys, thresholds = run_concurrently(
        rows.sparkSession,
        lambda: materialize_sort_keys(rows),
        lambda: exact_quantiles(scores, [(x, p / 100) for x in grid for p in grid[x]]),
    )

    def get_threshold(x: str, percentile: int) -> Column:
        return F.lit(thresholds[x, percentile / 100]).cast("double")

    def count_thresholds_passed(x: str) -> Column:
        score = F.when(is_complete(), F.col(x))
        conditions = (
            score >= get_threshold(x, p) if x == "s" else score <= get_threshold(x, p)
            for p in grid[x]
        )
        return reduce(add, (cond.cast("int") for cond in conditions)).alias(
            f"{x}_passed"
        )

    def explode_thresholds(x: str) -> Column:
        levels = (
            F.struct(F.lit(i), F.lit(p), get_threshold(x, p))
            for i, p in enumerate(grid[x], 1)
        )
        return F.inline(F.array(*levels)).alias(f"{x}_rung", f"{x}_pct", f"{x}_q")

    top = priority_rank(keys, depth=depth)
    weights = (
        union_all(
            [
                keys.selectExpr("issue_key", "1 AS n"),
                top.selectExpr("issue_key", "1 AS top"),
            ]
        )
        .groupBy("issue_key")
        .agg(F.count("n").alias("n"), F.count("top").alias("top"))
    )
    score_counts = scores.groupBy(
        "issue_key", count_thresholds_passed("s"), count_thresholds_passed("v")
    ).count()
    verdict_counts = (
        weights.join(score_counts, "issue_key", "left")
        .groupBy("s_passed", "v_passed")
        .agg(*(F.expr(f"sum({x} * coalesce(count, 1)) AS {x}") for x in ("n", "top")))
    )

    zero_counts = rows.sparkSession.sql("SELECT 0L AS n, 0L AS top")
    return (
        union_all([verdict_counts, zero_counts])
        .select("*", explode_thresholds("s"))
        .select("*", explode_thresholds("v"))
        .withColumn("ready", F.expr("s_passed >= s_rung AND v_passed >= v_rung"))
        .groupBy("s_pct", "v_pct", "s_q", "v_q")
        .agg(
            F.expr("sum(if(ready, n, 0)) AS ready_count"),
            F.expr("sum(if(ready, 0, n)) AS deferred_count"),
            F.expr("sum(if(ready, top, 0)) AS top_ready_count"),
            F.expr("sum(if(ready, 0, top)) AS top_deferred_count"),
        )
    )


def scope_sensitivity(
    rows: DataFrame,
    scores: DataFrame,
    policy: QuantilePolicy = DECILE_POLICY,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Compute thresholds from each scope's scores, and the resulting verdicts on the largest set.

    The scopes are each top-k set, all rankable ``rows``, and the whole scores table, against which
    the others are compared.
    """
    rows = materialize_sort_keys(rows)
    top = materialize(priority_rank(rows, depth=max(ks)).select("issue_key", RANK))
    keys = (
        union_all([rows.select("issue_key"), top])
        .groupBy("issue_key")
        .agg(F.min(RANK).alias("best_rank"), F.lit(True).alias("ranked"))
    )
    scores_with_rank = materialize(
        balanced_join(scores, keys, ["issue_key"], "left").drop("issue_key")
    )

    scopes = {f"top_{k}": F.col("best_rank") <= k for k in normalize_ks(ks)}
    scopes |= {"baseline": F.col("ranked"), "all_scores": F.lit(True)}
    quantiles = {"s": policy.s_min_quantile, "v": policy.v_max_quantile}
    scoped_cols = {
        f"{x}_{name}": F.when(scopes[name], F.col(x))
        for name in scopes
        for x in quantiles
    }
    thresholds = exact_quantiles(
        scores_with_rank.withColumns(scoped_cols),
        [(f"{x}_{name}", q) for name in scopes for x, q in quantiles.items()],
    )
    sizes = scores_with_rank.agg(
        *(F.count_if(cond).alias(name) for name, cond in scopes.items())
    ).first()
    gates = {
        name: Gate(
            QUANTILE_RULE, *(thresholds[f"{x}_{name}", q] for x, q in quantiles.items())
        )
        for name in scopes
    }

    def count_verdicts_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(n_rows * n_scores) FILTER (WHERE {condition}), 0)")

    def summarize_scope(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("scope_name"),
            F.lit(sizes[name]).cast("long").alias("n_score_rows"),
            gates[name].limit("s").alias("s_q"),
            gates[name].limit("v").alias("v_q"),
            count_verdicts_where(name).alias("ready_count"),
            count_verdicts_where(f"NOT {name}").alias("deferred_count"),
            count_verdicts_where(f"all_scores AND NOT {name}").alias("newly_deferred"),
            count_verdicts_where(f"{name} AND NOT all_scores").alias("newly_ready"),
        )

    score_counts = (
        filter_scores_by_keys(top, scores)
        .groupBy(
            "issue_key", *(gate.is_ready.alias(name) for name, gate in gates.items())
        )
        .agg(F.count("*").alias("n_scores"))
    )
    return (
        top.groupBy("issue_key")
        .agg(F.count("*").alias("n_rows"))
        .join(score_counts, "issue_key", "left")
        .fillna(dict.fromkeys(gates, False) | {"n_scores": 1})
        .agg(F.array(*map(summarize_scope, scopes)).alias("outcomes"))
        .select(F.inline_outer("outcomes"))
    )


def rule_agreement(
    ranked: DataFrame, scores: DataFrame, fixed: Gate, quantile: Gate
) -> DataFrame:
    """Return the verdict count and best rank for each combination of the two gates' reasons."""
    reasons = {"fixed_reasons": fixed.reasons, "quantile_reasons": quantile.reasons}
    score_counts = scores.withColumns(reasons).groupBy("issue_key", *reasons).count()
    keys = ranked.groupBy("issue_key").agg(
        F.count("*").alias("n_rows"), F.min(RANK).alias(RANK)
    )
    return (
        keys.join(score_counts, "issue_key", "left")
        .fillna(dict.fromkeys(reasons, MISSING_SCORES) | {"count": 1})
        .withColumn("agree", F.expr("(fixed_reasons = '') = (quantile_reasons = '')"))
        .groupBy(*reasons, "agree")
        .agg(
            F.expr("sum(n_rows * count) AS n_verdicts"), F.min(RANK).alias("best_rank")
        )
    )
