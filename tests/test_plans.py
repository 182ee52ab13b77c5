"""Test physical plans for column pruning, predicate pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from backlog_gate.operators.joins import balanced_join, balanced_left_join
from backlog_gate.operators.ordering import prefilter_top_n
from backlog_gate.operators.ranking import build_baseline, priority_rank, rankable
from backlog_gate.operators.scoring_runs import (
    audit_score_files,
    infer_column_types,
    preflight_files,
)
from backlog_gate.operators.signals import merge_signals
from backlog_gate.queries import all_queries
from backlog_gate.schemas import RANK
from backlog_gate.sources.tables import write_table
from backlog_gate.sources.tracker import Tracker
from tests.helpers import configured

# Simulate a cluster on test-sized data: disable auto-broadcast and use a 20 KB skew threshold.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def make_keyed_df(spark, key_col: str, value_col: str, hot: bool):
    """Build 30,000 rows with unique keys, except that a third share key 0 if ``hot`` is set."""
    key_expr = F.expr("if(id % 3 = 0, 0, id)") if hot else F.col("id")
    return spark.range(30_000, numPartitions=6).select(
        key_expr.cast("string").alias(key_col), F.rand(1).alias(value_col)
    )


def test_join_between_aggregations_splits_skewed_partition(spark, plan):
    with configured(spark, SMALL_CLUSTER_CONF):
        sums_df = make_keyed_df(spark, "key", "b", hot=False).groupBy("key").sum("b")
        joined_df = balanced_join(
            make_keyed_df(spark, "key", "a", hot=True), sums_df, ["key"], "left"
        )
        counts_df = joined_df.groupBy("key").agg(F.count("sum(b)"), F.sum("a"))
        assert sum(n for _, n, _ in counts_df.collect()) == 30_000
        assert "skew=true" in plan(counts_df, "simple")


def test_left_join_splits_skewed_partition_on_right_side(spark, plan):
    with configured(spark, SMALL_CLUSTER_CONF):
        left = make_keyed_df(spark, "key", "a", hot=False)
        right = make_keyed_df(spark, "key", "b", hot=True)
        joined_df = balanced_left_join(left, right, ["key"])
        assert sorted(joined_df.collect()) == sorted(
            left.join(right, "key", "left").collect()
        )
        assert "skew=true" in plan(joined_df, "simple")


def test_merge_signals_splits_skewed_partition_in_both_joins(spark, plan):
    with configured(spark, SMALL_CLUSTER_CONF):
        merged_df = merge_signals(
            [make_keyed_df(spark, "req_id", x, hot=x == "c") for x in "csv"]
        )
        assert len(merged_df.collect()) == 30_000
        assert plan(merged_df, "simple").count("skew=true") == 2


def test_top_n_avoids_global_sort_and_prunes_columns(spark, sites, plan):
    plan_text = plan(
        priority_rank(rankable(Tracker(spark, sites["tiny"]).issues()), depth=500)
    )
    assert "TakeOrderedAndProject" in plan_text
    assert "Exchange" not in plan_text
    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan_text)[1])
    assert scanned_columns == [
        "row_no",
        "issue_key",
        "created_ts",
        "priority",
        "summary",
    ]


def test_top_n_of_stored_baseline_pushes_down_rank_filter(spark, sites, plan, out):
    baseline_df = write_table(
        build_baseline(Tracker(spark, sites["tiny"]).issues()), out
    )
    assert "LessThanOrEqual(rank_priority_only,50)" in plan(
        prefilter_top_n(baseline_df, RANK, 50)
    )


@pytest.mark.parametrize(
    "check", [infer_column_types, audit_score_files, preflight_files]
)
def test_file_checks_push_down_kind_filter_and_avoid_shuffles(
    spark, sites, plan, check
):
    plan_text = plan(check(Tracker(spark, sites["tiny"]).table("stage_files")))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(kind", plan_text)
    assert "Exchange" not in plan_text
    assert plan_text.count("regexp_extract_all(csv_text") == 1


@pytest.mark.parametrize(
    "name",
    [
        "baseline_report",
        "deferral_breakdown",
        "score_completeness_check",
        "selection_prefix_gate",
        "threshold_sensitivity",
    ],
)
def test_queries_avoid_python_udfs_and_use_only_equi_joins(spark, sites, plan, name):
    plan_text = plan(all_queries()[name](spark, sites["tiny"]))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan_text)
