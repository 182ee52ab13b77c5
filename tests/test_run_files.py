"""Test parsing of each run's selection and score files using per-file headers."""

import pytest

from backlog_gate.operators.run_files import score_records, selection_records
from backlog_gate.operators.stage_files import parse_stage_files
from backlog_gate.sources.tracker import TABLE_SCHEMAS
from backlog_gate.storage import materialize
from tests.helpers import get_executed_plan, rows, table

# Synthetic files with deliberately short rows, duplicates, malformed CSV and empty content.
FILES = [
    (1, "scorer_input", "C,issue_key,note,note\nx,A,first,second\nN/A,A\ny,null,z\n"),
    (1, "scores", "V,c,S,issue_key,C\n0.5,low,1e-1,A,1\nabc,,NaN,A,0\n0.25\n"),
    (2, "scorer_input", "key\nA\n"),
    (2, "scores", "issue_key,C\nA,1\n"),
    (3, "scorer_input", 'issue_key\n"A\n'),
    (3, "scores", "issue_key,C,S,V\n"),
    (4, "scorer_input", ""),
    (4, "scores", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    file_rows = [
        (i, run_id, kind, "", text) for i, (run_id, kind, text) in enumerate(FILES)
    ]
    return materialize(
        parse_stage_files(table(spark, TABLE_SCHEMAS["stage_files"], file_rows))
    )


def test_irregular_selection_records_preserve_position_and_values(parsed):
    assert rows(selection_records(parsed)) == [
        (1, 1, "A", ["x", "first"]),
        (1, 2, "A", [None, None]),
        (1, 3, None, ["y", "z"]),
        (2, 1, None, ["A"]),
    ]


def test_irregular_score_records_preserve_position_and_values(parsed):
    assert rows(score_records(parsed)) == [
        (1, 1, "A", ["low"], 1.0, 0.1, 0.5),
        (1, 2, "A", [None], 0.0, None, None),
        (1, 3, None, [None], None, None, 0.25),
        (2, 1, "A", [], 1.0, None, None),
    ]


@pytest.mark.parametrize("read", [selection_records, score_records])
def test_header_lookup_runs_per_file_not_per_record(parsed, read):
    per_file_plan, _, per_record_plan = get_executed_plan(read(parsed)).partition(
        ") Generate"
    )
    assert "array_position(header" in per_file_plan
    assert per_record_plan and "header" not in per_record_plan
