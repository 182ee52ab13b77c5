"""Test labelling and freezing of team selections."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.operators.gate import Gate
from backlog_gate.operators.selections import assign_triage_labels
from backlog_gate.plans.selections import annotate_selections, freeze_selections
from backlog_gate.policy import QUANTILE_RULE, QUARTER_POLICY
from backlog_gate.sources.tracker import TABLE_SCHEMAS
from tests.helpers import read_json_documents, rows, make_scores_df, table

VALID_SCORES = ("0.5", "0.5", "0.5")


def selection(spark, *keys):
    data = [(i, "team.d/sprint.v2.csv", str(i), key) for i, key in enumerate(keys)]
    return table(spark, TABLE_SCHEMAS["selection_rows"], data)


def test_issues_without_exactly_one_complete_score_row_are_rejected(spark, out):
    df = selection(
        spark, "ok", "vague", "text", None, "again", "again", "none", "two", "gap"
    )
    scores_df = make_scores_df(
        spark,
        *((key, *VALID_SCORES) for key in ("ok", "again", "two", "two", None)),
        ("vague", "0.5", "0.1", "0.9"),
        ("text", "0.5", "pending", "0.5"),
        ("gap", "0.5", None, "0.5"),
        kind="string",
    ).withColumn("reason_S", F.upper("issue_key"))
    annotated_df = annotate_selections(df, scores_df, out, QUARTER_POLICY)

    assert rows(
        annotated_df, "row_no", "set_name", "reason_S", "gate_label", "gate_reason"
    ) == [
        (0, "sprint.v2", "OK", "ELIGIBLE", ""),
        (1, "sprint.v2", "VAGUE", "DEFER", "low_S;high_V"),
        (2, "sprint.v2", "TEXT", "DEFER", "missing_scores"),
    ]
    assert rows(spark.read.parquet(f"{out}/rejected"), "row_no", "reject_reason") == [
        (3, "missing_key"),
        (4, "repeated_in_selection"),
        (5, "repeated_in_selection"),
        (6, "no_score_row"),
        (7, "repeated_in_scores"),
        (8, "missing_score"),
    ]


@pytest.mark.parametrize(
    ("picked", "scored", "message"),
    [
        ("AA", "A", "repeated.*'A'"),
        ("A", "ABB", "repeated.*'B'"),
        ("AB", "A", "missing.*'B'"),
    ],
)
def test_strict_annotation_fails_before_writing(spark, out, picked, scored, message):
    scores_df = make_scores_df(
        spark, *((key, *VALID_SCORES) for key in scored), kind="string"
    )
    with pytest.raises(DataCheckError, match=message):
        annotate_selections(selection(spark, *picked), scores_df, out, strict=True)
    assert not Path(out).exists()


def test_invalid_selections_are_rejected_with_reasons(spark, out):
    ranks = {
        "fine": [None, "10", "9"],
        "short": ["1"],
        "worded": ["1", "top"],
        "both": ["x"],
    }
    data = [(name, rank) for name in ranks for rank in ranks[name]]
    selections_df = table(
        spark,
        TABLE_SCHEMAS["selection_rows"],
        [(i, *row, "A") for i, row in enumerate(data)],
    )
    frozen_df = freeze_selections(selections_df, out, k=2)
    assert rows(frozen_df, "file_name", "place", "rank_value") == [
        ("fine", 1, 9),
        ("fine", 2, 10),
    ]
    assert {
        r["file_name"]: r["reason"] for r in read_json_documents(f"{out}/refused.json")
    } == {
        "short": "too_few_rows",
        "worded": "bad_ranks",
        "both": "too_few_rows;bad_ranks",
    }


def test_borderline_and_conflicting_scores_are_labelled_inspect(spark):
    cases = {
        "clear": ([(0.2, 0.8)], "ELIGIBLE", ""),
        "close": ([(0.1, 0.85)], "INSPECT", "near_low_S_q;near_high_V_q"),
        "split": ([(0.5, 0.5), (0.0, 0.5)], "INSPECT", "conflicting_scores"),
        "fails": ([(0.0, 0.5), (0.5, 1.0)], "DEFER", "low_S_q;high_V_q"),
        "unscored": ([], "DEFER", "missing_scores"),
    }
    scores_df = make_scores_df(
        spark, *((key, 0.5, *sv) for key in cases for sv in cases[key][0])
    )
    gate = Gate(QUANTILE_RULE, 0.1, 0.9)
    margin_gate = Gate(QUANTILE_RULE, 0.2, 0.8)
    labelled_df = assign_triage_labels(
        selection(spark, *cases), scores_df, gate, margin_gate
    )
    expected = sorted((key, *case[1:]) for key, case in cases.items())
    assert rows(labelled_df, "issue_key", "gate_label", "gate_reason") == expected
