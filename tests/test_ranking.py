"""Test priority ordering and the jobs that rank the backlog and freeze its top-k sets."""

from pathlib import Path

import pytest

from backlog_gate.errors import DataCheckError
from backlog_gate.operators.ranking import build_baseline, priority_sort, rankable
from backlog_gate.plans.baseline import freeze_sets, rank_backlog
from backlog_gate.plans.projects import freeze_project_sets
from backlog_gate.runs import raise_if_failed
from backlog_gate.schemas import BASELINE_COLUMNS, RANK
from backlog_gate.sources.tables import write_table
from tests.helpers import issue, make_issues_df, read_json_documents, rows, values

VALID_ISSUES = [
    issue("X-9", created_ts="100"),
    issue(None, created_ts="100"),
    issue("X-10", created_ts="1e2"),
    issue("X-3", created_ts="20"),
    issue("X-4", created_ts="900", priority="Blocker"),
    issue("X-5", created_ts="1", priority="Trivial"),
    issue("X-6", created_ts="1e3", priority="Critical"),
]
EXPECTED_ORDER = ["X-4", "X-6", "X-3", "X-10", "X-9", None, "X-5"]
INVALID_ISSUES = [
    issue("Y-1", priority="major"),
    issue("Y-2", created_ts="2020-01-01"),
    issue("Y-3", priority=None, created_ts=None),
    issue("Y-4", priority="High", summary="too short to matter"),
]


@pytest.fixture(scope="module")
def baseline_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ranking") / "baseline")
    write_table(build_baseline(make_issues_df(spark, *VALID_ISSUES)), path)
    return path


def test_sorts_issues_by_priority_then_age_then_lexicographic_key(spark):
    sorted_df = priority_sort(
        rankable(make_issues_df(spark, *VALID_ISSUES, *INVALID_ISSUES))
    )
    assert [row.issue_key for row in sorted_df.collect()] == EXPECTED_ORDER


def test_ranking_quarantines_invalid_issues_and_writes_report(spark, out):
    baseline_df = rank_backlog(
        make_issues_df(spark, *INVALID_ISSUES, *VALID_ISSUES), out
    )

    assert rows(baseline_df, RANK, "issue_key") == list(enumerate(EXPECTED_ORDER, 1))
    assert rows(spark.read.parquet(f"{out}/rejected"), "issue_key", "reason") == [
        ("Y-1", "unknown_priority"),
        ("Y-2", "bad_created_ts"),
        ("Y-3", "unknown_priority;bad_created_ts"),
    ]
    (report,) = read_json_documents(f"{out}/baseline_report.json")
    assert report["rows"] == 7
    assert report["top10_issue_keys"] == EXPECTED_ORDER
    assert report["priority_distribution"] == {
        "Blocker": 1,
        "Critical": 1,
        "Major": 4,
        "Trivial": 1,
    }
    assert report["ordering"]["primary"].startswith("priority (Blocker > Critical")


def test_ranking_supports_custom_priorities(spark, out):
    issues_df = make_issues_df(
        spark, issue("A", priority="P 1.5"), issue("B", priority="P0"), issue("C")
    )
    baseline_df = rank_backlog(issues_df, out, priorities=["P0", "P 1.5"])
    assert rows(baseline_df, RANK, "issue_key") == [(1, "B"), (2, "A")]
    assert values(spark.read.parquet(f"{out}/rejected"), "issue_key") == ["C"]
    (report,) = read_json_documents(f"{out}/baseline_report.json")
    assert report["priority_distribution"] == {"P0": 1, "P 1.5": 1}


def test_strict_ranking_fails_before_writing(spark, out):
    with pytest.raises(DataCheckError, match="unknown_priority.*major"):
        rank_backlog(
            make_issues_df(spark, *VALID_ISSUES, INVALID_ISSUES[0]), out, strict=True
        )
    assert not Path(out).exists()
    assert (
        rank_backlog(
            make_issues_df(spark, *VALID_ISSUES, INVALID_ISSUES[3]), out, strict=True
        ).count()
        == 7
    )


def test_each_frozen_set_partition_contains_top_k_rows(spark, baseline_path, out):
    freeze_sets(spark, baseline_path, out, ks=[7, 2, 2])
    for k in (2, 7):
        frozen_df = spark.read.parquet(f"{out}/sets/k={k}")
        assert set(BASELINE_COLUMNS) < set(frozen_df.columns)
        assert rows(frozen_df, RANK, "issue_key") == list(
            enumerate(EXPECTED_ORDER[:k], 1)
        )
        assert set(values(frozen_df, "set_name")) == {f"baseline_topk_{k}"}


def test_no_set_is_frozen_if_largest_k_exceeds_row_count(spark, baseline_path, out):
    assert freeze_sets(spark, baseline_path, out, ks=[2, 8]).isEmpty()
    with pytest.raises(DataCheckError, match="top 8"):
        freeze_sets(spark, baseline_path, out, ks=[2, 8], strict=True)
    assert not Path(out, "sets").exists()


def test_failed_freeze_marks_previous_output_as_stale(spark, baseline_path, out):
    freeze_sets(spark, baseline_path, out, ks=[2])
    raise_if_failed(spark, out)
    freeze_sets(spark, baseline_path, out, ks=[8])
    with pytest.raises(DataCheckError, match="earlier run"):
        raise_if_failed(spark, out)


def test_csv_baseline_is_frozen_in_numeric_rank_order(spark, tmp_path, out):
    path = tmp_path / "baseline.csv"
    path.write_text(f"{RANK},issue_key\n,none\n10,ten\n9,first nine\n9,second nine\n")
    sets_df = freeze_sets(spark, str(path), out, ks=[1, 3])
    expected = [(1, "first nine"), (3, "first nine"), (3, "second nine"), (3, "ten")]
    assert rows(sets_df, "k", "issue_key") == expected

    path.write_text(f"{RANK},issue_key\n1,a\nlast,b\n")
    with pytest.raises(DataCheckError, match="not numbers"):
        freeze_sets(spark, str(path), out, ks=[1])


def test_project_set_partition_is_independently_readable(spark, out):
    issues = [
        issue(f"{p}-{i}", project=p, created_ts=f"-{i}")
        for p in "AB"
        for i in (1, 2, 3)
    ]
    freeze_project_sets(
        rankable(make_issues_df(spark, *issues, issue("C-1"))), out, ks=[2, 5]
    )
    frozen_df = spark.read.parquet(f"{out}/project_sets/folder=B/k=2")
    assert rows(frozen_df, "project_rank", "issue_key") == [(1, "B-3"), (2, "B-2")]
    assert spark.read.parquet(f"{out}/project_sets").count() == 10
