"""Score coverage, drift and correlation analyses."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.labels import first_matching_label
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ordering import running_totals
from backlog_gate.operators.quantiles import exact_quantiles
from backlog_gate.operators.ranking import (
    SORT_COLUMNS,
    priority_rank,
    with_rankable_flag,
)
from backlog_gate.operators.signals import is_complete, latest_scores, latest_signals
from backlog_gate.schemas import DEFAULT_DEPTH, SCORE_COLUMNS
from backlog_gate.storage import materialize


def score_coverage(
    issues: DataFrame, scores: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Count keys by ranking status (``standing``) and score completeness (``coverage``).

    Scores of keys that are unranked or not exported still affect the gate's quantiles.
    """
    exported = materialize(
        with_rankable_flag(issues).select(*SORT_COLUMNS, "row_no", "rankable")
    )
    top = priority_rank(exported.filter("rankable"), depth=depth)
    key_flags = [
        top.selectExpr("issue_key", "true AS top"),
        exported.select("issue_key", "rankable"),
        scores.select("issue_key", is_complete().alias("complete")),
    ]
    rank_conditions = {
        f"top_{depth}": F.max("top"),
        "ranked": F.max("rankable"),
        "unranked": ~F.max("rankable"),
    }
    coverage_conditions = {
        "complete": F.max("complete"),
        "incomplete": ~F.max("complete"),
    }
    return (
        union_all(key_flags)
        .filter("issue_key IS NOT NULL")
        .groupBy("issue_key")
        .agg(
            first_matching_label(rank_conditions, otherwise="not_exported").alias(
                "standing"
            ),
            first_matching_label(coverage_conditions, otherwise="unscored").alias(
                "coverage"
            ),
            F.count("complete").alias("score_rows"),
        )
        .groupBy("standing", "coverage")
        .agg(F.count("*").alias("n_keys"), F.sum("score_rows").alias("n_score_rows"))
    )


def score_drift(scores: DataFrame, signals: Sequence[DataFrame]) -> DataFrame:
    """Measure drift in each signal's mean, p10 and p90, over keys with both old and new scores."""
    old = latest_scores(scores).alias("old")
    new = latest_signals(signals).alias("new")
    sides = ("old", "new")
    deciles = {"p10": 0.1, "p90": 0.9}
    pairs = materialize(
        old.join(new, "issue_key").selectExpr(
            *(
                f"if(old.{x} IS NULL OR new.{x} IS NULL, NULL, {side}.{x}) AS {side}_{x}"
                for x in SCORE_COLUMNS
                for side in sides
            )
        )
    )
    quantiles = exact_quantiles(
        pairs, [(c, q) for c in pairs.columns for q in deciles.values()]
    )

    def summarize_drift(x: str) -> Column:
        abs_change = F.expr(f"abs(new_{x} - old_{x})")
        return F.struct(
            F.lit(x).alias("signal_name"),
            F.count(abs_change).alias("n_keys"),
            *(F.avg(f"{side}_{x}").alias(f"{side}_mean") for side in sides),
            *(
                F.lit(quantiles[f"{side}_{x}", q])
                .cast("double")
                .alias(f"{side}_{name}")
                for name, q in deciles.items()
                for side in sides
            ),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )

    drift_stats = pairs.agg(
        F.array(*map(summarize_drift, SCORE_COLUMNS)).alias("drifts")
    )
    return drift_stats.select(F.inline_outer("drifts"))


def signal_correlations(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations among the priority and the three scores.

    Every rankable row is joined to every complete score row of its key. Rows with the same key and
    priority are pre-aggregated into one weighted row, so duplicate keys don't fan out the join.
    """
    issues = rows.groupBy("issue_key", "priority_ordinal").agg(
        F.count("*").alias("weight")
    )
    pairs = balanced_join(scores.filter(is_complete()), issues, ["issue_key"]).select(
        F.col("priority_ordinal").cast("double"), *SCORE_COLUMNS, "weight"
    )
    return weighted_correlations(
        materialize(pairs), ["priority_ordinal", *SCORE_COLUMNS]
    )


def with_mean_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-centred ``rank_X`` for each column, giving tied values their mean rank."""
    counts = (
        df.unpivot(["weight"], list(columns), "column", "value")
        .groupBy("column", "value")
        .agg(F.sum("weight").alias("n"))
    )
    ranks = materialize(
        running_totals(counts, ["value"], ["n"], by=["column"]).selectExpr(
            "column", "value", "running_n - (n + total_n) / 2 AS rank"
        )
    )
    for x in columns:
        lookup = ranks.filter(F.col("column") == x).selectExpr(
            f"value AS {x}", f"rank AS rank_{x}"
        )
        df = balanced_join(df, lookup, [x])
    return df


def weighted_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations, using ``weight`` as a frequency weight.

    Correlations are null if either column is constant. Values are centred before multiplication
    to keep the sums numerically stable over many rows.
    """
    means = df.selectExpr(
        *(
            f"if(min({x}) < max({x}), sum({x} * weight) / sum(weight), NULL)"
            for x in columns
        )
    ).first()
    centred = with_mean_ranks(df, columns).withColumns(
        {x: F.col(x) - F.lit(mean).cast("double") for x, mean in zip(columns, means)}
    )

    def correlate(a: str, b: str) -> Column:
        denominator = f"sqrt(sum(weight * {a} * {a})) * sqrt(sum(weight * {b} * {b}))"
        return F.expr(f"try_divide(sum(weight * {a} * {b}), {denominator})")

    def summarize_pair(a: str, b: str) -> Column:
        return F.struct(
            F.lit(a).alias("var_a"),
            F.lit(b).alias("var_b"),
            F.expr("coalesce(sum(weight), 0) AS n_pairs"),
            correlate(a, b).alias("pearson"),
            correlate(f"rank_{a}", f"rank_{b}").alias("spearman"),
        )

    results = centred.agg(
        F.array(*(summarize_pair(a, b) for a, b in combinations(columns, 2))).alias(
            "all"
        )
    )
    return results.select(F.inline_outer("all"))
