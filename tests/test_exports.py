"""Tests for export file ingestion, profiling and end-to-end pipeline runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.plans import end_to_end, strict_runs
from backlog_gate.plans.exports import ingest_exports, profile_export, profile_projects
from backlog_gate.plans.strict_runs import run_exports_strictly
from backlog_gate.policy import DECILE_POLICY, policy_to_json
from backlog_gate.schemas import ISSUE_FIELDS, RANK
from backlog_gate.sources.exports import (
    export_loads,
    quarantined_files,
    read_export_files,
)
from backlog_gate.sources.tables import read_table, write_top_sets_csv
from tests.helpers import (
    make_export_csv,
    get_file_mtimes,
    issue,
    make_issues_df,
    read_json_documents,
    rows,
    values,
)

# Deliberately truncated inside a quoted field.
MALFORMED_CSV = make_export_csv(issue("LOST-1")) + '2,"never closed'


@pytest.fixture
def exports(tmp_path) -> Path:
    folder = tmp_path / "exports"
    folder.mkdir()
    issues = [
        issue(
            f"A-{i}",
            created_ts=str(-i),
            project="A",
            summary=f"{'Slow page ' * 3}{'v1 ' * i}",
        )
        for i in range(6)
    ]
    (folder / "b.csv").write_text(
        make_export_csv(*issues[3:], issue("A-0", priority="High"))
    )
    (folder / "a.csv").write_text(
        make_export_csv(*issues[:3], issue(None, summary="short"))
    )
    (folder / "broken.csv").write_text(MALFORMED_CSV)
    (folder / "blank.csv").write_text("\n")
    return folder


def test_each_file_is_ingested_exactly_once(spark, exports, out):
    def ingest():
        return ingest_exports(read_export_files(spark, str(exports)), out)

    assert ingest().count() == 8
    initial_mtimes = get_file_mtimes(out)
    assert ingest().count() == 8
    assert get_file_mtimes(out) == initial_mtimes

    (exports / "0 sorts first.csv").write_text(make_export_csv(issue("NEW-1")))
    ingest()
    # Simulate a batch that was interrupted just before writing its success marker.
    Path(f"{out}/loads/batch=1/_SUCCESS").unlink()
    (exports / "c.csv").write_text(make_export_csv(issue("NEW-2")))
    assert values(ingest().filter("issue_key LIKE 'NEW%'"), "issue_key") == [
        "NEW-1",
        "NEW-2",
    ]

    loads_df = export_loads(read_export_files(spark, str(exports)), out).read()
    quarantined_rows = rows(
        quarantined_files(loads_df), "file_name", "fault", "csv_text"
    )
    assert quarantined_rows == [("broken.csv", "unclosed_quote", MALFORMED_CSV)]


def test_profile_export_writes_schema_report_and_preview(spark, exports, out):
    profile_export(ingest_exports(read_export_files(spark, str(exports)), out), out)

    (report,) = read_json_documents(f"{out}/schema_report.json")
    assert report == {
        "rows": 8,
        "columns": list(ISSUE_FIELDS),
        "missing_per_column": dict(zip(ISSUE_FIELDS, [8, 1, 2, 0, 8, 8, 8, 0, 0, 8])),
        "issue_type_counts_top10": {},
        "priority_counts": {"Major": 7, "High": 1},
        "status_counts_top10": {},
        "project_counts": {"A": 6},
        "unique_issue_keys": 6,
        "duplicate_issue_keys": 2,
    }
    preview_df = read_table(spark, f"{out}/preview.csv")
    assert preview_df.columns == [*ISSUE_FIELDS[1:-1], "row_no"]
    keys = [key for _, key in rows(preview_df, "row_no", "issue_key")]
    assert keys == ["A-0", "A-1", "A-2", None, "A-3", "A-4", "A-5", "A-0"]


def test_profile_projects_writes_one_report_per_project(spark, out):
    profile_projects(
        make_issues_df(spark, issue("A-1", project="A"), issue("?"), issue("?")), out
    )
    (project_a_report,) = read_json_documents(f"{out}/project_reports.json/report=A")
    assert project_a_report["priority_counts"] == [{"item": "Major", "n": 1}]
    reports = read_json_documents(f"{out}/project_reports.json")
    assert {report["project"]: report["n_rows"] for report in reports} == {
        "A": 1,
        None: 2,
    }


def test_export_to_sets_builds_top_k_sets_from_directory(spark, exports, out):
    sets_df = end_to_end.export_to_sets(spark, str(exports), out, min_len=31, ks=[1, 2])
    assert rows(sets_df, "k", "issue_key") == [(1, "A-5"), (2, "A-4"), (2, "A-5")]
    assert (
        read_json_documents(f"{out}/text/text_report.json")[0]["removed_short_text"]
        == 2
    )
    assert read_json_documents(f"{out}/ranking/baseline_report.json")[0]["rows"] == 5
    assert values(spark.read.parquet(f"{out}/ranking/rejected"), "priority") == ["High"]


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, exports, tmp_path, out, monkeypatch
):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(policy_to_json(DECILE_POLICY))

    def run_pipeline(ks=(2, 9)):
        return end_to_end.export_to_report(
            spark, str(exports), str(policy_path), out, ks=ks
        )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "score_selection", raise_interrupted)
        run_pipeline()
    partial_run_mtimes = get_file_mtimes(out)
    assert Path(out, "ranking", "_SUCCESS") in partial_run_mtimes

    summary_columns = ["k", "scored_count", "baseline_count", "ready_count", "low_s_q"]
    assert rows(run_pipeline(), *summary_columns) == [(2, 5, 2, 2, 0), (9, 5, 5, 4, 1)]
    assert partial_run_mtimes.items() <= get_file_mtimes(out).items()

    full_run_mtimes = get_file_mtimes(out)
    assert run_pipeline().count() == 2
    assert get_file_mtimes(out) == full_run_mtimes
    with pytest.raises(DataCheckError, match="other settings"):
        run_pipeline(ks=[3])
    (exports / "late.csv").write_text(make_export_csv(issue("NEW-1")))
    with pytest.raises(DataCheckError, match="or input"):
        run_pipeline()


def test_pipeline_supports_custom_priorities_and_strict_validation(
    spark, tmp_path, out
):
    (tmp_path / "policy.json").write_text("{}")
    (tmp_path / "export.csv").write_text(
        make_export_csv(issue("A"), issue("B", priority="High"))
    )
    paths = [str(tmp_path / name) for name in ("export.csv", "policy.json")]

    with pytest.raises(DataCheckError, match="High"):
        end_to_end.export_to_report(spark, *paths, f"{out}/refused", strict=True)
    priorities = ["High", "Major"]
    end_to_end.export_to_report(
        spark, *paths, out, ks=[2], priorities=priorities, strict=True, csv=True
    )
    gated_df = read_table(spark, f"{out}/gate/gated.csv")
    assert rows(gated_df, RANK, "issue_key") == [("1", "B"), ("2", "A")]


def test_invalid_record_failures_are_isolated_per_file(spark, exports, tmp_path, out):
    (exports / "undated.csv").write_text(
        make_export_csv(issue("U-1", created_ts="yesterday"))
    )
    (tmp_path / "policy.json").write_text(policy_to_json(DECILE_POLICY))
    files_df = read_export_files(spark, str(exports)).withColumn(
        "file_id", F.col("file_name")
    )
    runs = run_exports_strictly(files_df, str(tmp_path / "policy.json"), out, ks=[9])

    assert not runs.passed
    assert rows(
        runs.summary, "file_id", "status", "n_bad", "baseline_count", "ready_count"
    ) == [
        ("a.csv", "finished", 0, 2, 1),
        ("b.csv", "unknown_priority", 1, None, None),
        ("blank.csv", "finished", 0, 0, 0),
        ("broken.csv", "broken_file", None, None, None),
        ("undated.csv", "bad_created_ts", 1, None, None),
    ]
    assert len(read_json_documents(f"{out}/stopped_runs.json")) == 3
    unknown_priorities = read_json_documents(f"{out}/unknown_priorities.json")
    assert unknown_priorities == [
        {"file_id": "b.csv", "priority": "High", "n_records": 1}
    ]
    expected = {
        "sets": ["A-2", "A-1"],
        "scorer_input": ["A-2", "A-1"],
        "gated": ["A-2"],
    }
    for name, keys in expected.items():
        output_rows = rows(
            read_table(spark, f"{out}/{name}.csv"), RANK, "file_id", "issue_key"
        )
        assert [row[1:] for row in output_rows] == [("a.csv", key) for key in keys]
    reports = read_json_documents(f"{out}/gate_reports.json")
    assert {r["file_id"]: r["9"]["ready_count"] for r in reports} == {
        "a.csv": 1,
        "blank.csv": 0,
    }


def test_records_from_failed_runs_are_not_ranked(
    spark, exports, tmp_path, out, monkeypatch
):
    original_first_rows = strict_runs.first_rows_per_group
    ranked_file_ids = set()

    def first_rows_spy(records_df, *args):
        ranked_file_ids.update(values(records_df, "file_id"))
        return original_first_rows(records_df, *args)

    monkeypatch.setattr(strict_runs, "first_rows_per_group", first_rows_spy)
    (tmp_path / "policy.json").write_text(policy_to_json(DECILE_POLICY))
    files_df = read_export_files(spark, str(exports)).withColumn(
        "file_id", F.col("file_name")
    )
    run_exports_strictly(files_df, str(tmp_path / "policy.json"), out, ks=[9])
    assert ranked_file_ids == {"a.csv"}


def test_top_k_sets_are_sorted_across_csv_part_files(spark, out, many_partitions):
    ranked_df = spark.range(200).selectExpr("id % 10 AS run", "id div 10 + 1 AS place")
    write_top_sets_csv(ranked_df, [3, 12], "place", out, "run", "place")
    for k in (3, 12):
        part_files = sorted(Path(out, f"k={k}").glob("part-*.csv"))
        lines = [
            line for path in part_files for line in path.read_text().splitlines()[1:]
        ]
        assert lines == [f'"{run}","{i + 1}"' for run in range(10) for i in range(k)]
