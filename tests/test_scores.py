"""Test score column resolution and the merging and auditing of scorer outputs."""

import random
from itertools import pairwise

import pytest

from backlog_gate.errors import DataCheckError
from backlog_gate.operators.audit import count_transitions, score_audit
from backlog_gate.operators.signals import as_signal, merge_signals
from backlog_gate.plans.scoring import (
    audit_scores,
    merge_scoring_runs,
    preflight_inputs,
)
from backlog_gate.schemas import SPECIFICITY
from backlog_gate.sources.tracker import TABLE_SCHEMAS
from tests.helpers import read_json_documents, rows, make_scores_df, table


def make_stage_files_df(spark, *files):
    data = [
        (i, run_id, kind, f"{kind}.csv", text)
        for i, (run_id, kind, text) in enumerate(files)
    ]
    return table(spark, TABLE_SCHEMAS["stage_files"], data)


@pytest.mark.parametrize(
    "names", [("S", "S_final_sys"), ("s", "S"), ("s", "s_final_sys")]
)
def test_score_column_is_resolved_by_precedence_not_position(spark, names):
    df = table(spark, "a string, b double, c double", [("A", 9.0, 0.5)]).toDF(
        "req_id", *names
    )
    assert rows(as_signal(df, SPECIFICITY), "req_id", "s") == [("A", 0.5)]


def test_output_without_score_column_is_rejected(spark):
    with pytest.raises(DataCheckError, match="S_final_sys"):
        as_signal(table(spark, "req_id string, SPECIFICITY double", []), SPECIFICITY)


def test_merge_signals_inner_joins_and_fans_out_duplicate_keys(spark):
    keys = {
        "c": ["a", "b", "b", "c", None],
        "s": ["a", "b", None],
        "v": ["b", "b", "c", None],
    }
    signal_dfs = [
        table(spark, f"req_id string, {x} double", [(k, 1.0) for k in keys[x]])
        for x in keys
    ]
    assert rows(merge_signals(signal_dfs)) == [("b", 1.0, 1.0, 1.0)] * 4


@pytest.mark.parametrize(
    ("columns", "monotonic"),
    [
        (([1, 2, 2], [3, 2, 1], [2, 2, 2]), [True, True, True]),
        (([1, 3, 2], [1, None, 3], [1, float("nan"), 3]), [False, False, False]),
        (([1], [1], [None]), [True, True, False]),
    ],
)
def test_monotonic_scores(spark, columns, monotonic):
    scores_df = make_scores_df(spark, *(("A", *row) for row in zip(*columns)))
    actual = dict(rows(score_audit(scores_df), "column_name", "monotonic"))
    assert actual == {"issue_key": None, **dict(zip("csv", monotonic))}


def test_transitions_are_counted_across_block_boundaries(spark):
    rng = random.Random(6)
    boundaries = [-(2**63) + 3, -(2**48), -(2**16), 0, 2**16, 2**32, 2**48, 2**63 - 3]
    positions = {
        boundary + offset for boundary in boundaries for offset in range(-3, 3)
    }
    positions = sorted(
        positions | {rng.getrandbits(rng.randrange(63)) for _ in range(500)}
    )
    values = [rng.choice([None, 1.0, 2.0, 3.0, 4.0]) for _ in positions]
    deltas = [b - a for a, b in pairwise(values) if a and b]

    df = table(spark, "at long, x double", list(zip(positions, values))).repartition(4)
    expected = (
        "x",
        sum(delta > 0 for delta in deltas),
        sum(delta < 0 for delta in deltas),
    )
    assert rows(count_transitions(df, ["x"], "at")) == [expected]


def test_audit_fails_only_on_missing_column(spark, out):
    df = make_scores_df(spark, (None, "7", "pending", None), kind="string")
    audit_scores(df, out)
    (report,) = read_json_documents(f"{out}/score_audit.json")
    assert (report["rows"], report["columns"], len(report["findings"])) == (
        1,
        df.columns,
        4,
    )
    for column in ("issue_key", "v"):
        with pytest.raises(DataCheckError):
            audit_scores(df.drop(column), out)


def test_preflight_fails_if_any_file_is_missing_required_column(spark, out):
    valid_file = (1, "scorer_input", "source,class,system,req_id\n")
    assert preflight_inputs(make_stage_files_df(spark, valid_file), out).passed

    result = preflight_inputs(
        make_stage_files_df(spark, valid_file, (2, "scorer_input", "class,system")), out
    )
    assert not result.passed
    assert rows(result.findings.filter("NOT file_ok"), "scorer", "missing_columns") == [
        ("criticality", ""),
        ("specificity", "req_id,source"),
        ("volatility", "req_id"),
    ]


def test_unmerged_runs_are_reported_with_reasons(spark, out):
    files_df = make_stage_files_df(
        spark,
        (1, "criticality", "req_id,C\nA,superseded\n"),
        (1, "criticality", "C,req_id,Criticality\n9,A,0.1\n"),
        (1, "specificity", "req_id,S\nA,pending\nB,0.2\n"),
        (1, "volatility", "req_id,V_final\nA,0.3\n"),
        (2, "criticality", "req_id,c\nA,1\n"),
        (2, "specificity", 'req_id,S\nA,"1\n'),
        (3, "criticality", "key,C\nA,1\n"),
        (3, "specificity", "req_id,S\nA,1\n"),
        (3, "volatility", ""),
    )
    assert rows(merge_scoring_runs(files_df, out)) == [(1, "A", 0.1, None, 0.3)]
    assert read_json_documents(f"{out}/merge_report.json") == [{"rows": 1}]
    problems = read_json_documents(f"{out}/unmerged_runs.json")
    assert sorted((p["run_id"], p["signal_name"], p["problem"]) for p in problems) == [
        (2, "criticality", "no_score_column"),
        (2, "specificity", "broken_file"),
        (2, "volatility", "no_file"),
        (3, "criticality", "no_req_id_column"),
        (3, "volatility", "empty_file"),
    ]
