"""Tests for gate rules, policy files and the jobs that apply the gate."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from backlog_gate.analysis import policies
from backlog_gate.errors import PolicyError
from backlog_gate.operators.gate import (
    apply_gate,
    resolve_gate,
    resolve_gates,
    count_verdicts,
)
from backlog_gate.operators.ranking import build_baseline, rankable
from backlog_gate.operators.signals import parse_scores
from backlog_gate.plans.gate import (
    gate_backlog,
    gate_by_each_policy,
    gate_stored_baseline,
)
from backlog_gate.plans.projects import gate_projects
from backlog_gate.plans.run_files import gate_run_files
from backlog_gate.policy import (
    DECILE_POLICY,
    QUARTER_POLICY,
    FixedPolicy,
    QuantilePolicy,
    policy_to_json,
)
from backlog_gate.schemas import BASELINE_COLUMNS, RANK
from backlog_gate.sources.policies import (
    load_gate_policy,
    parse_policies,
    save_gate_policy,
)
from backlog_gate.sources.tables import read_stage_table, write_table
from backlog_gate.sources.tracker import TABLE_SCHEMAS
from tests.helpers import (
    issue,
    make_issues_df,
    read_json_documents,
    rows,
    make_scores_df,
    table,
    values,
)

# Y-6 has no scores, and Z-1 is scored but not ranked.
SCORES = [
    ("Y-1", "0.5", "0.5", "0.5"),
    ("Y-2", "0.25", "0.25", "0.75"),
    ("Y-3", "0.125", "0", "1"),
    ("Y-4", "0", "0.75", "0.25"),
    ("Y-5", "NaN", "0.125", "0.875"),
    ("Y-7", "0.5", "abc", "0.5"),
    ("Z-1", "0.5", "1", "0"),
]
ISSUES = [issue(f"Y-{i}", project="Y") for i in range(1, 8)]
MISSING_SCORE_REASONS = ["missing_scores"] * 3


@pytest.fixture(scope="module")
def baseline(spark):
    return build_baseline(make_issues_df(spark, *ISSUES))


@pytest.fixture(scope="module")
def scores(spark):
    return parse_scores(make_scores_df(spark, *SCORES, kind="string"))


@pytest.fixture
def run_gate(spark, baseline, tmp_path, out):
    def run(policy_text: str, score_rows=SCORES):
        (tmp_path / "policy.json").write_text(policy_text)
        write_table(baseline, f"{tmp_path}/baseline")
        write_table(
            make_scores_df(spark, *score_rows, kind="string"), f"{tmp_path}/scores"
        )
        paths = (f"{tmp_path}/{name}" for name in ("baseline", "scores", "policy.json"))
        return gate_stored_baseline(spark, *paths, out, ks=[10, 3])

    return run


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            QUARTER_POLICY,
            ["", "", "low_C;low_S;high_V", "low_C", *MISSING_SCORE_REASONS],
        ),
        (FixedPolicy(), ["", "", "", "", *MISSING_SCORE_REASONS]),
        (DECILE_POLICY, ["", "", "low_S_q;high_V_q", "", *MISSING_SCORE_REASONS]),
        (QuantilePolicy(0, 1), ["", "", "", "", *MISSING_SCORE_REASONS]),
    ],
)
def test_apply_gate_assigns_deferral_reasons(baseline, scores, policy, expected):
    verdicts_df = apply_gate(baseline, scores, resolve_gate(scores, policy))
    assert rows(verdicts_df, RANK, "gate_reasons", "is_ready") == [
        (rank, reasons, not reasons) for rank, reasons in enumerate(expected, 1)
    ]


def test_gate_job_writes_sets_and_reports(spark, run_gate, out):
    run_gate(policy_to_json(DECILE_POLICY))

    gated_df = spark.read.parquet(f"{out}/gated/k=10")
    assert set(BASELINE_COLUMNS) < set(gated_df.columns)
    assert values(gated_df, RANK) == [1, 2, 4]
    assert values(spark.read.parquet(f"{out}/gated/k=3"), RANK) == [1, 2]

    (top_3,) = read_json_documents(f"{out}/set_reports.json/report=3")
    (top_10,) = read_json_documents(f"{out}/set_reports.json/report=10")
    assert top_3["deferred_reason_counts"] == {"low_S_q": 1, "high_V_q": 1}
    assert top_10 == {
        "K": 10,
        "baseline_count": 7,
        "ready_count": 3,
        "deferred_count": 4,
        "deferred_rate": 4 / 7,
        "deferred_reason_counts": {"missing_scores": 3, "low_S_q": 1, "high_V_q": 1},
    }
    thresholds = {
        "S_q": 0.0625,
        "V_q": 0.925,
        "S_min_quantile": 0.1,
        "V_max_quantile": 0.9,
    }
    assert read_json_documents(f"{out}/gate_report.json") == [
        {
            "gate_rule": "LOCKED_GATE_V2",
            "thresholds": thresholds,
            "3": top_3,
            "10": top_10,
        }
    ]


def test_duplicate_score_key_yields_more_verdicts_than_baseline_rows(run_gate, out):
    summary_df = run_gate('{"S_min": "0.1"}', [*SCORES, SCORES[0]]).summary.filter(
        "k = 3"
    )
    assert rows(summary_df, "baseline_count", "ready_count", "deferred_count") == [
        (3, 3, 1)
    ]
    (report,) = read_json_documents(f"{out}/gate_report.json")
    assert list(report) == ["gate_rule", "3", "10"]


@pytest.mark.parametrize("text", ['{"rule": "V3"}', '{"rule": "LOCKED_GATE_V2"}', ""])
def test_invalid_policy_is_rejected_before_writing(run_gate, out, text):
    with pytest.raises(PolicyError):
        run_gate(text)
    assert not Path(out).exists()


@pytest.mark.parametrize("policy", [DECILE_POLICY, FixedPolicy(-1e-9, 0.1 + 0.2, 1e30)])
def test_policy_save_and_load_round_trip(spark, tmp_path, policy):
    save_gate_policy(spark, policy, f"{tmp_path}/policy.json")
    assert load_gate_policy(spark, f"{tmp_path}/policy.json") == policy


def test_out_of_range_quantiles_are_rejected():
    with pytest.raises(PolicyError):
        QuantilePolicy(10, 90)


def test_policy_must_be_single_json_object(spark):
    bad_json = [
        "{}]",
        "{}}",
        "{},{}",
        '{},"a":{}',
        "{} x",
        "{",
        '{"a":1,}',
        '{"S_min":NaN}',
        '"{}"',
    ]
    expected = dict.fromkeys(bad_json, "bad_json") | {
        ' \n{"notes": ["}"]}\n': "ok",
        '{"rule": "LOCKED_GATE_V\\u0031"}': "ok",
        '{"rule": ["LOCKED_GATE_V1"]}': "unknown_rule",
        '{"V_max": 1e999}': "bad_threshold",
    }
    files_df = table(
        spark, TABLE_SCHEMAS["gate_policies"], [(text, text) for text in expected]
    )
    assert dict(rows(parse_policies(files_df), "policy_name", "status")) == expected


def test_policy_reports_use_rule_specific_fields(
    spark, baseline, scores, out, monkeypatch
):
    monkeypatch.setattr(policies, "POLICIES_PER_PASS", 1)
    texts = {
        "decile": policy_to_json(DECILE_POLICY),
        "fixed": '{"C_min": 0.2}',
        "broken": "{",
    }
    files_df = table(spark, TABLE_SCHEMAS["gate_policies"], list(texts.items()))
    gate_by_each_policy(baseline, scores, files_df, out, ks=[4])

    decile_report, fixed_report = read_json_documents(f"{out}/policy_reports.json")
    assert decile_report["thresholds"]["S_q"] == 0.0625
    assert decile_report["4"]["deferred_reason_counts"] == {"low_S_q": 1, "high_V_q": 1}
    assert fixed_report["thresholds"] is None
    assert fixed_report["4"]["deferred_reason_counts"] == {"low_C": 2}
    invalid_policies = read_json_documents(f"{out}/invalid_policies.json")
    assert invalid_policies == [{"policy_name": "broken", "status": "bad_json"}]


def test_project_reports_use_per_project_scores(spark, scores, out):
    issues_df = make_issues_df(
        spark, *ISSUES, issue("Z-1", project="Z"), issue("N-1", project="N")
    )
    gate_projects(rankable(issues_df), scores, out, ks=[5])
    reports = read_json_documents(f"{out}/project_reports.json")
    actual = [
        (r["project"], r["thresholds"]["S_q"], r["5"]["ready_count"]) for r in reports
    ]
    assert actual == [("N", None, 0), ("Y", 0.05, 3), ("Z", 1.0, 1)]


def test_verdicts_are_partitioned_by_outcome(spark, baseline, scores, out):
    gate_backlog(baseline, scores, resolve_gate(scores), out)
    assert values(spark.read.parquet(f"{out}/verdicts/outcome=ready"), RANK) == [
        1,
        2,
        4,
    ]
    assert values(spark.read.parquet(f"{out}/verdicts/outcome=deferred"), RANK) == [
        3,
        5,
        6,
        7,
    ]


def test_runs_are_gated_independently_and_preserve_input_columns(spark, out):
    files = [
        (1, "scores", "issue_key,C,S,V\nA,0,0,0\n"),
        (
            1,
            "scores",
            'note,issue_key,C,S,V\n"say ""hi"",\nthen go",A,1,1,0\nN/A,B,1,0,1\n',
        ),
        (1, "scorer_input", "issue_key,note,owner\nB,b,\nC,c,me\nA,a, you\n"),
        (2, "scorer_input", "issue_key\n"),
        (2, "scores", "issue_key,C,S,V\n"),
        (3, "scorer_input", "issue_key\nA\n"),
    ]
    file_rows = [
        (i, run_id, kind, "", text) for i, (run_id, kind, text) in enumerate(files)
    ]
    verdicts_df = gate_run_files(
        table(spark, TABLE_SCHEMAS["stage_files"], file_rows), out
    )

    assert rows(
        verdicts_df, "record_no", "score_record_no", "gate_reasons", "carried.value"
    ) == [
        (1, 2, "low_S_q;high_V_q", ["b", None, None]),
        (2, None, "missing_scores", ["c", "me", None]),
        (3, 1, "", ["a", " you", 'say "hi",\nthen go']),
    ]
    gated_df = read_stage_table(spark, f"{out}/gated.csv/run_id=1/part=0")
    assert gated_df.columns == "record_no issue_key C S V note_x owner note_y".split()
    assert rows(gated_df) == [
        ("3", "A", "1.0", "1.0", "0.0", "a", " you", 'say "hi",\nthen go')
    ]
    assert read_stage_table(spark, f"{out}/gated.csv/run_id=2").isEmpty()

    reports = read_json_documents(f"{out}/gate_reports.json")
    actual = sorted(
        (r["run_id"], r["s_q"], r["baseline_count"], r["ready_count"]) for r in reports
    )
    assert actual == [(1, 0.1, 3, 1), (2, None, 0, 0)]
    ungated_runs = read_json_documents(f"{out}/ungated_runs.json")
    assert ungated_runs == [{"run_id": 3, "problem": "no_scores_file"}]
    assert values(spark.read.parquet(f"{out}/superseded_files"), "file_id") == [0]


any_score = st.sampled_from([None, 0.0, 0.25, 0.5, 0.75, 1.0])
any_key = st.sampled_from([None, "Y-1", "Y-2", "Y-3", "Z-1"])
score_rows = st.lists(
    st.tuples(any_key, any_score, any_score, any_score), min_size=5, max_size=20
)


@given(score_rows)
def test_count_verdicts_matches_aggregated_apply_gate(spark, baseline, generated_rows):
    scores_df = make_scores_df(spark, *generated_rows)
    gate = resolve_gate(scores_df, QUARTER_POLICY)
    verdicts_df = apply_gate(baseline, scores_df, gate).withColumns(gate.marks)
    counts_df = count_verdicts(baseline, scores_df, gate)
    assert rows(counts_df, RANK, *gate.marks) == rows(
        verdicts_df.groupBy(RANK).sum(*gate.marks)
    )


@given(score_rows, st.floats(0, 0.5), st.floats(0, 0.5))
def test_stricter_policy_never_passes_deferred_issue(
    spark, generated_rows, quantile, delta
):
    scores_df = make_scores_df(spark, *generated_rows)
    lenient, strict = resolve_gates(
        [QuantilePolicy(q, 1 - q) for q in (quantile, quantile + delta)], scores_df
    )
    assert scores_df.filter(strict.is_ready & ~lenient.is_ready).isEmpty()
