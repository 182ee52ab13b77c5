"""Deferral breakdowns by ranking depth, by group and within the top-k sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.functions.issues import issue_class, ranking_violations
from backlog_gate.functions.labels import all_matching_labels, first_matching_label
from backlog_gate.operators.gate import (
    Gate,
    filter_scores_by_keys,
    count_verdicts_by_group,
    count_verdicts,
)
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ordering import explode_by_k, running_totals
from backlog_gate.operators.ranking import priority_order, select_sort_keys
from backlog_gate.operators.signals import is_complete
from backlog_gate.schemas import DEFAULT_KS, MIN_TEXT_LEN, RANK, SCORE_COLUMNS


def deferral_curve(rows: DataFrame, scores: DataFrame, gate: Gate) -> DataFrame:
    """Compute cumulative gate totals for every ``k`` from 1 to the number of rankable ``rows``.

    The rank is also computed as a running total, so a single sort yields it and all the counts.
    """
    verdict_counts = count_verdicts(select_sort_keys(rows), scores, gate)
    curve = running_totals(
        verdict_counts.withColumn("k", F.lit(1)),
        priority_order(rows),
        ["k", *gate.marks],
    )
    k, ready, deferred, *reasons = (
        f"running_{name} AS {name}" for name in ["k", *gate.marks]
    )
    rate = "running_deferred_count / running_k AS deferred_rate"
    return curve.selectExpr(k, ready, deferred, rate, *reasons)


def deferral_breakdown(rows: DataFrame, scores: DataFrame, gate: Gate) -> DataFrame:
    """Compute gate totals for every combination of project, priority and class, with subtotals.

    ``grouped_by`` lists the grouping columns, to distinguish a subtotal from a null project.
    """
    facets = ["project", "priority", "class"]
    # Pre-aggregate at the finest grain, because the cube expands its input eightfold.
    group_counts = count_verdicts_by_group(
        rows.withColumn("class", issue_class()), facets, scores, gate
    )
    grouped_by = all_matching_labels(
        {facet: F.grouping(facet) == 0 for facet in facets}, ","
    )
    cube = group_counts.cube(*facets).agg(
        grouped_by.alias("grouped_by"), *gate.totals(F.sum("n_rows"))
    )
    return cube.select(
        "grouped_by", *(name for name in cube.columns if name != "grouped_by")
    )


def project_funnel(
    issues: DataFrame, scores: DataFrame, gate: Gate, min_len: int = MIN_TEXT_LEN
) -> DataFrame:
    """Count each project's exported rows by final funnel stage. Each row is counted exactly once.

    An issue is ready if any of its complete score rows passes the gate.
    """
    violations = ranking_violations(min_len)
    grouped = issues.groupBy(
        "project", "issue_key", first_matching_label(violations).alias("fault")
    )
    complete_scores = scores.filter(is_complete())
    readiness = complete_scores.groupBy("issue_key").agg(
        F.max(gate.is_ready).alias("passes")
    )
    verdicts = {"unscored": F.isnull("passes"), "ready": F.col("passes")}
    outcome = F.coalesce("fault", first_matching_label(verdicts, otherwise="deferred"))
    outcome_names = [*violations, *verdicts, "deferred"]
    return (
        balanced_join(grouped.count(), readiness, ["issue_key"], "left")
        .withColumn("fate", outcome)
        .groupBy("project")
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.expr(f"sum(if(fate = '{name}', count, 0)) AS {name}")
                for name in outcome_names
            ),
        )
    )


def selection_composition(
    top: DataFrame, scores: DataFrame, gate: Gate, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Compute each set's priority and class distribution and mean scores, before and after gating.

    ``top`` holds the baseline's top-ranked rows. Scores are pre-aggregated by issue key and
    readiness before they are joined to it.
    """
    scores_by_key = (
        filter_scores_by_keys(top, scores)
        .groupBy("issue_key", gate.is_ready.alias("is_ready"))
        .agg(
            F.count("*").alias("n"),
            *(F.sum(x).alias(f"sum_{x}") for x in SCORE_COLUMNS),
            *(F.count(x).alias(f"n_{x}") for x in SCORE_COLUMNS),
        )
    )
    verdicts = top.join(scores_by_key, "issue_key", "left").fillna({"n": 1})
    stages = F.expr(
        "if(is_ready, array('priority_only', 'gated'), array('priority_only'))"
    )
    facets = F.map_from_arrays(
        F.lit(["all", "priority", "class"]),
        F.array(F.lit("all"), "priority", issue_class()),
    )
    means = {x: F.try_divide(F.sum(f"sum_{x}"), F.sum(f"n_{x}")) for x in SCORE_COLUMNS}
    means["text_len"] = F.expr("sum(n * text_len) / sum(n)")
    facet_stats = (
        explode_by_k(verdicts, ks, RANK)
        .withColumn("stage", F.explode(stages))
        .select("*", F.explode(facets).alias("facet", "item"))
        .groupBy("k", "stage", "facet", "item")
        .agg(
            F.sum("n").alias("n_verdicts"),
            *(means[x].alias(f"mean_{x}") for x in means),
        )
    )
    # Each window partition has at most k items, whose counts sum to the stage's total verdicts.
    stage_total = F.sum("n_verdicts").over(Window.partitionBy("k", "stage", "facet"))
    return facet_stats.select(
        "k",
        "stage",
        "facet",
        "item",
        "n_verdicts",
        (F.col("n_verdicts") / stage_total).alias("share"),
        *(f"mean_{x}" for x in means),
    )
