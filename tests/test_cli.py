"""Test pipeline stages chained through the CLI with intermediate CSV and Parquet tables."""

from pathlib import Path

import pytest

from backlog_gate.cli import execute, parse_arguments
from backlog_gate.sources.tables import read_stage_table, read_table
from tests.helpers import (
    LONG_TEXT,
    make_export_csv,
    issue,
    read_json_documents,
    rows,
    values,
)


@pytest.fixture
def cli(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the exit code."""

    def run(command: str) -> int:
        return execute(
            spark, parse_arguments(command.replace("@", f"{tmp_path}/").split())
        )

    (tmp_path / "policy.json").write_text('{"S_min": 0.5}')
    return run


def test_runs_stages_from_export_to_gated_sets(spark, cli, tmp_path):
    issues = [issue(f"A-{i}", summary=LONG_TEXT + " v1" * i) for i in range(4)]
    (tmp_path / "export.csv").write_text(make_export_csv(*issues))
    for command in (
        "profile --export @export.csv --out @profile",
        "text --export @export.csv --out @text --strict",
        "convert --table @text/texts/part=processed --out @processed.csv",
        "rank --table @processed.csv --out @rank --strict",
        "convert --table @rank/baseline --out @baseline.csv",
        "freeze --table @baseline.csv --out @rank --ks 2,3 --csv",
        "prepare --table @rank/sets/k=3 --out @prepared --system shop --csv",
        "check --table @prepared/scorer_input.csv",
        "score --table @rank/sets/k=3 --out @scoring",
        "annotate --table @rank/sets --scores @scoring/scores --policy @policy.json --out @labels",
        "gate --table @baseline.csv --scores @scoring/scores --policy @policy.json --out @gate",
    ):
        assert cli(command) == 0

    frozen = read_stage_table(spark, f"{tmp_path}/rank/sets.csv")
    assert values(frozen.filter("k = 2"), "issue_key") == ["A-0", "A-1"]
    labels = spark.read.parquet(f"{tmp_path}/labels/annotated").filter("k = 2")
    assert rows(labels, "set_name", "issue_key", "gate_label") == [
        ("baseline_topk_2", "A-0", "DEFER"),
        ("baseline_topk_2", "A-1", "ELIGIBLE"),
    ]
    (report,) = read_json_documents(f"{tmp_path}/gate/gate_report.json")
    assert report["50"]["deferred_reason_counts"] == {"missing_scores": 1, "low_S": 1}


def test_accepts_external_scorer_files(spark, cli, tmp_path):
    files = {
        "c.csv": "req_id,Criticality\nA,1\nB,0.5\n",
        "s.csv": "S,req_id,S_final_sys\n9,A,0.75\n9,B,0.25\n",
        "v.csv": "req_id,V_final\nB,0.5\nA,0\n",
        "picks.csv": "rank_priority_only,issue_key\n2,A\n1,B\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    inputs = "--table @picks.csv --scores @scores.csv --policy @policy.json"
    for command in (
        "merge --criticality @c.csv --specificity @s.csv --volatility @v.csv --out @scores.csv",
        "audit --scores @scores.csv --out @audit",
        f"annotate {inputs} --out @labels --strict",
        f"gate {inputs} --out @gate --ks 1 --order-by row_no",
    ):
        assert cli(command) == 0

    assert read_table(spark, f"{tmp_path}/scores.csv").columns[:4] == [
        "issue_key",
        "C",
        "S",
        "V",
    ]
    labels = spark.read.parquet(f"{tmp_path}/labels/annotated")
    assert rows(labels, "set_name", "gate_reason") == [
        ("picks", ""),
        ("picks", "low_S"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/gate/gated"), "issue_key") == ["A"]


def test_invalid_input_returns_exit_code_2(cli, tmp_path, capsys):
    (tmp_path / "input.csv").write_text("req_id,system,class\nA,shop,Bug\n")
    assert cli("check --table @input.csv") == 2
    assert "{'specificity': ['source']}" in capsys.readouterr().err
    assert cli("audit --scores @input.csv --out @audit") == 2
    assert not Path(tmp_path, "audit").exists()


def test_runs_query_by_name(spark, cli, sites, tmp_path):
    assert (
        cli(f"query --name gate_report --data-dir {sites['tiny']} --out @report") == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/report"), "k") == [50, 100, 250, 500]
    (job_dir,) = Path(tmp_path, "report-jobs").iterdir()
    assert len(read_json_documents(f"{job_dir}/set_reports.json")) == 4
    assert not {"baseline", "verdicts", "gated"} & {
        path.name for path in job_dir.iterdir()
    }


def test_query_propagates_failed_job_exit_code(spark, cli, sites, tmp_path):
    assert (
        cli(
            f"query --name scorer_preflight_job --data-dir {sites['awkward']} --out @found"
        )
        == 2
    )
    assert False in values(spark.read.parquet(f"{tmp_path}/found"), "file_ok")


def test_gate_preserves_extra_score_columns_and_rejects_malformed_csv(
    spark, cli, tmp_path
):
    (tmp_path / "picks.csv").write_text("rank_priority_only,issue_key,note\n1,A,ours\n")
    (tmp_path / "scores.csv").write_text(
        "issue_key,C,S,V,s,note,v1.2\nA,0,1,0,raw,theirs,x\n"
    )
    command = "gate --table @picks.csv --scores @scores.csv --policy @policy.json --ks 1 --csv --out @"
    assert cli(f"{command}gate") == 0
    (gated,) = read_stage_table(spark, f"{tmp_path}/gate/gated.csv/k=1").collect()
    expected = {
        "note": "ours",
        "s": "1.0",
        "s_score": "raw",
        "note_score": "theirs",
        "v1.2": "x",
    }
    assert expected.items() <= gated.asDict().items()

    # Synthetic malformed input: a decimal comma and an unterminated quote.
    (tmp_path / "scores.csv").write_text("issue_key,C,S,V\nA,0,5,0.7,0.1\n")
    (tmp_path / "export.csv").write_text('1,"A-1\n2,A-2\n')
    assert cli(f"{command}refused") == 2
    assert cli("text --export @export.csv --out @text --strict") == 2
    assert (
        cli("run --export @export.csv --policy @policy.json --out @run --strict") == 2
    )
    assert not Path(tmp_path, "refused").exists()


@pytest.mark.parametrize(
    "line", ["freeze --table a --out b --ks 0", "rank --table a", "sort"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
