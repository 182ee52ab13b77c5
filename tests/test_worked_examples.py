"""Test queries on a small synthetic site against hand-calculated results.

The baseline is A, B, B, C, D. Both ``s`` and ``v`` contain the values 0, 0.5 (four times) and 1,
so the gate thresholds are 0.25 and 0.75. A is ready, B is ready on one score row and fails both
thresholds on the other, C has a non-numeric score, and D has no scores.
"""

from datetime import timedelta

import pytest

from backlog_gate.queries import all_queries
from backlog_gate.schemas import DEFAULT_KS
from tests.helpers import LONG_TEXT, issue, rows
from tests.sites import MONDAY, write_rows

LATER = MONDAY + timedelta(days=1)

ISSUES = [
    issue("A", project="P", priority="Blocker", issue_type="Bug", updated_ts="5"),
    issue("B", project="P"),
    issue("B", project="P"),
    issue("C", project="Q", summary="x" * 72),
    issue("D", project="Q", priority="Minor"),
    issue("D", project="Q", priority="High"),
    issue("E", summary="short"),
    issue(None, created_ts="yesterday"),
]
SCORES = [
    ("A", "1", "0.5", "0.5"),
    ("B", "0.5", "0.5", "0.5"),
    ("B", "0", "0", "1"),
    ("C", "high", "0.5", "0.5"),
    ("E", "0.25", "1", "0.5"),
    ("Z", "0.25", "0.5", "0"),
]
UPDATES = [
    issue("A", priority="Trivial", updated_ts="9"),
    issue("A", summary="Stale, so it counts for nothing.", updated_ts="4"),
    issue("B", summary="gone", updated_ts="9"),
    issue("N", updated_ts="9"),
]
FILES = [
    ("scores", "issue_key,C,S,V\nA,3,0.5,1\nB,2,N/A,1d\nC,2,0,2\n"),
    ("scores", "issue_key,c,S\nA,1,2e0\n"),
    ("volatility", "req_id\n"),
    ("scorer_input", "req_id\nA\n"),
]
TABLES = {
    "issue_export": [(i, *row) for i, row in enumerate(ISSUES, 1)],
    "issue_scores": [(i, *row) for i, row in enumerate(SCORES, 1)],
    "issue_updates": [(i, MONDAY, *row) for i, row in enumerate(UPDATES, 1)] * 2,
    "criticality_signal": [
        ("A", 0.0, MONDAY),
        ("A", 0.5, LATER),
        ("B", 1.0, LATER),
        ("C", 1.0, LATER),
    ],
    "specificity_signal": [
        (key, 7.0, s, MONDAY) for key, s in [("A", 0.5), ("C", 1), (None, 0)]
    ],
    "volatility_signal": [("A", 1.0, MONDAY), ("C", 0.5, MONDAY)],
    "selection_rows": [
        (1, "x", "2", "B"),
        (2, "x", "1", "A"),
        (3, "x", None, None),
        (4, "y", "", "a"),
    ],
    "stage_files": [(i, i, kind, "", text) for i, (kind, text) in enumerate(FILES, 1)],
}


@pytest.fixture
def result(spark, tmp_path):
    for table_name, table_rows in TABLES.items():
        write_rows(tmp_path, table_name, table_rows)
    return lambda query_name: all_queries()[query_name](spark, str(tmp_path))


def test_project_funnel(result):
    assert rows(result("project_funnel")) == [
        (None, 2, 1, 0, 1, 0, 0, 0),
        ("P", 3, 0, 0, 0, 0, 3, 0),
        ("Q", 3, 0, 1, 0, 2, 0, 0),
    ]


def test_selection_composition(result):
    text_len = len(LONG_TEXT)
    assert rows(result("selection_composition").filter("k = 50").drop("k")) == [
        ("gated", "all", "all", 3, 1, 2 / 3, 0.5, 0.5, text_len),
        ("gated", "class", "Bug", 1, 1 / 3, 1, 0.5, 0.5, text_len),
        ("gated", "class", "Unknown", 2, 2 / 3, 0.5, 0.5, 0.5, text_len),
        ("gated", "priority", "Blocker", 1, 1 / 3, 1, 0.5, 0.5, text_len),
        ("gated", "priority", "Major", 2, 2 / 3, 0.5, 0.5, 0.5, text_len),
        (
            "priority_only",
            "all",
            "all",
            7,
            1,
            2 / 5,
            2 / 6,
            4 / 6,
            (6 * text_len + 72) / 7,
        ),
        ("priority_only", "class", "Bug", 1, 1 / 7, 1, 0.5, 0.5, text_len),
        (
            "priority_only",
            "class",
            "Unknown",
            6,
            6 / 7,
            0.25,
            0.3,
            0.7,
            (5 * text_len + 72) / 6,
        ),
        ("priority_only", "priority", "Blocker", 1, 1 / 7, 1, 0.5, 0.5, text_len),
        (
            "priority_only",
            "priority",
            "Major",
            5,
            5 / 7,
            0.25,
            0.3,
            0.7,
            (4 * text_len + 72) / 5,
        ),
        ("priority_only", "priority", "Minor", 1, 1 / 7, None, None, None, text_len),
    ]


def test_scope_sensitivity(result):
    """Without E and Z, ``s`` is 0, 0.5, 0.5, 0.5 and ``v`` is 0.5, 0.5, 0.5, 1."""
    scoped_metrics = (4, pytest.approx(0.15), pytest.approx(0.85), 3, 4, 0, 0)
    assert rows(result("scope_sensitivity")) == [
        ("all_scores", 6, 0.25, 0.75, 3, 4, 0, 0),
        *(
            (scope, *scoped_metrics)
            for scope in ("baseline", "top_100", "top_250", "top_50", "top_500")
        ),
    ]


def test_score_scope_check(result):
    assert rows(result("score_scope_check")) == [
        ("not_exported", "complete", 1, 1),
        ("top_500", "complete", 2, 3),
        ("top_500", "incomplete", 1, 1),
        ("top_500", "unscored", 1, 0),
        ("unranked", "complete", 1, 1),
    ]


def test_score_drift(result):
    """``c`` drifts 1 to 0.5 for A and 0 to 1 for B; ``s`` 0.5 to 1 for C; ``v`` 0.5 to 1 for A."""
    single_increase_stats = pytest.approx(
        (2, 0.5, 0.75, 0.5, 0.55, 0.5, 0.95, 0.25, 0.5)
    )
    assert {row[0]: row[1:] for row in rows(result("score_drift"))} == {
        "c": pytest.approx((2, 0.5, 0.75, 0.1, 0.55, 0.9, 0.95, 0.75, 1)),
        "s": single_increase_stats,
        "v": single_increase_stats,
    }


def test_ready_set_changes(result):
    """D's latest row is unrankable and B's text becomes too short. New thresholds are 0.2 and 1."""
    assert rows(result("ready_set_changes")) == [
        ("A", 1, 3, "ready", "ready", False),
        ("B", 2, None, "deferred", "outside", True),
        ("C", 3, 1, "deferred", "ready", True),
        ("N", None, 2, "outside", "deferred", True),
    ]


def test_duplicate_key_report(result):
    assert rows(result("duplicate_key_report")) == [
        ("B", 2, 1, 1, 2, 3),
        ("D", 2, 2, 2, 5, 6),
    ]


def test_signal_merge_losses(result):
    assert rows(result("signal_merge_losses")) == [
        ("A", 2, 1, 1, 2, "multiplied"),
        ("B", 1, 0, 0, 0, "dropped"),
    ]


def test_score_file_types(result):
    assert rows(result("score_file_types").drop("kind")) == [
        (1, 1, "issue_key", "string", 3, 0),
        (1, 2, "C", "integer", 3, 0),
        (1, 3, "S", "double", 3, 1),
        (1, 4, "V", "string", 3, 0),
        (2, 1, "issue_key", "string", 1, 0),
        (2, 2, "c", "integer", 1, 0),
        (2, 3, "S", "double", 1, 0),
        (3, 1, "req_id", "string", 0, 0),
    ]


def test_score_file_audit(result):
    assert rows(result("score_file_audit")) == [
        (1, "C", 3, "", True, 0, 2, 3, True),
        (1, "S", 3, "", True, 1, 0, 0.5, False),
        (1, "V", 3, "", True, 1, 1, 2, False),
        *((2, column, 1, "C,V", False, None, None, None, None) for column in "CSV"),
    ]


def test_selection_prefix_gate(result):
    assert rows(result("selection_prefix_gate")) == [
        *(("x", k, 3, 2, 2, 2 / 3, 1, 1, 1) for k in DEFAULT_KS),
        *(("y", k, 1, 0, 1, 1, 1, 0, 0) for k in DEFAULT_KS),
    ]


def test_verdict_backtest(result):
    assert rows(result("verdict_backtest")) == [
        ("Blocker", "", 1, 1, 0, 1, 0, None),
        ("Major", "low_S_q;high_V_q", 1, 1, 1, 0, 1, None),
        ("Major", "missing_scores", 1, 0, 0, 0, 0, None),
        ("Minor", "missing_scores", 1, 0, 0, 0, 0, None),
    ]
