"""Test that approximate aggregations stay within their error bounds."""

from collections import Counter, defaultdict

import pytest

from backlog_gate.analysis.estimates import approx_distinct_profile, approx_gate
from backlog_gate.operators.ranking import rankable
from backlog_gate.queries.baseline import approx_text_length_quartiles
from backlog_gate.queries.exports import approx_export_profile
from backlog_gate.queries.gate import approx_quantile_gate
from backlog_gate.sources.tracker import Tracker
from tests.helpers import assert_within_rank_error, rows


@pytest.fixture(params=["small", "awkward", "empty"])
def site(request, spark, sites):
    return Tracker(spark, sites[request.param])


def group_keys_and_texts_by_project(site) -> dict:
    by_project = defaultdict(list)
    for project, key, summary in rows(site.issues(), "project", "issue_key", "summary"):
        by_project[project].append((key, " ".join((summary or "nan").split())))
    return by_project


def test_approx_distinct_counts_are_within_tolerance(spark, site):
    groups = {
        (False, project): pairs
        for project, pairs in group_keys_and_texts_by_project(site).items()
    }
    groups[True, None] = [pair for pairs in groups.values() for pair in pairs]
    actual = approx_export_profile(spark, site.folder).collect()

    assert len(actual) == len(groups)
    for row in actual:
        pairs = groups[row.is_total, row.project]
        keys = {key for key, _ in pairs} - {None}
        texts = {text for _, text in pairs}
        assert row.n_rows == len(pairs)
        assert row.approx_keys == pytest.approx(len(keys), rel=0.03, abs=1)
        assert row.approx_texts == pytest.approx(len(texts), rel=0.03, abs=1)


def test_approx_length_quartiles_are_within_rank_error(spark, site):
    by_project = group_keys_and_texts_by_project(site)
    actual = approx_text_length_quartiles(spark, site.folder).collect()

    assert len(actual) == len(by_project)
    for row in actual:
        lengths = [len(text) for _, text in by_project[row.project]]
        expected = (
            len(lengths),
            sum(n < 30 for n in lengths),
            min(lengths),
            max(lengths),
        )
        assert (row.n_rows, row.n_short, row.len_min, row.len_max) == expected
        for percentile in (25, 50, 75):
            assert_within_rank_error(
                row[f"len_p{percentile}"], lengths, percentile / 100, 0.01
            )


def test_verdict_counts_are_exact_for_approx_thresholds(spark, site):
    actual = approx_quantile_gate(spark, site.folder).collect()
    rankable_rows = rows(rankable(site.issues()), "priority", "issue_key")
    scores = rows(site.scores(), "issue_key", "c", "s", "v")
    scores_by_key = defaultdict(list)
    for key, *score_values in scores:
        scores_by_key[key].append(score_values)

    assert {row.priority for row in actual} == {
        priority for priority, _ in rankable_rows
    }
    for row in actual:
        assert_within_rank_error(
            row.s_q, [r[2] for r in scores if r[2] is not None], 0.1, 0.001
        )
        assert_within_rank_error(
            row.v_q, [r[3] for r in scores if r[3] is not None], 0.9, 0.001
        )
        counts = Counter(
            None if None in (c, s, v) else s >= row.s_q and v <= row.v_q
            for priority, key in rankable_rows
            if priority == row.priority
            for c, s, v in (key and scores_by_key[key]) or [(None, None, None)]
        )
        assert row[3:] == (
            counts.total(),
            counts[None],
            counts[True],
            counts[None] + counts[False],
        )


def test_error_bounds_hold_when_sketches_become_lossy(spark):
    large_df = spark.range(0, 300_000, 1, 9)
    issues_df = large_df.selectExpr(
        "'P' AS project", "string(id) AS issue_key", "id div 2 AS summary"
    )
    for row in approx_distinct_profile(issues_df).collect():
        assert (row.approx_keys, row.approx_texts) == pytest.approx(
            (300_000, 150_000), rel=0.03
        )

    gate = approx_gate(large_df.selectExpr("double(id) AS s", "double(id) AS v"))
    assert (gate.s_limit, gate.v_limit) == pytest.approx((30_000, 270_000), abs=300)
