"""Queries that clean issue text, rank issues by priority and select top-K sets."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.analysis.estimates import approx_length_quartiles
from backlog_gate.execution import repartition_small_scan
from backlog_gate.operators import ranking, text
from backlog_gate.plans.baseline import construct_text, freeze_sets, rank_backlog
from backlog_gate.plans.end_to_end import export_to_sets
from backlog_gate.plans.projects import freeze_project_sets
from backlog_gate.runs import job_folder
from backlog_gate.schemas import RANK
from backlog_gate.sources.tables import write_table
from backlog_gate.sources.tracker import Tracker

_SET_COLUMNS = ("issue_key", "priority", "created_ts", "text_len")


def _read_raw_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(Tracker(spark, data_dir).issues(), "row_no")


def text_construction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues with their cleaned text, filtered by minimum text length."""
    processed = construct_text(
        _read_raw_issues(spark, data_dir), job_folder(spark, "text")
    )
    return processed.select(
        "row_no", "issue_key", "project", "issue_type", "priority", "text", "text_len"
    )


def text_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the length filter removes, and the text length distribution before filtering."""
    return text.length_statistics(_read_raw_issues(spark, data_dir))


def approx_text_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quartiles per project, to check if one minimum length suits them all."""
    return approx_length_quartiles(_read_raw_issues(spark, data_dir))


def shortest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five issues with the shortest text, to show what the length filter removes."""
    return text.shortest_texts(_read_raw_issues(spark, data_dir))


def ranking_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unknown priorities and unparseable creation timestamps that prevent ranking."""
    return ranking.ranking_rejects(Tracker(spark, data_dir).issues())


def priority_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full backlog and rank it by priority, then age, then key."""
    return rank_backlog(Tracker(spark, data_dir).issues(), job_folder(spark, "ranking"))


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranking's row count, priority distribution and top ten keys."""
    rankable_issues = ranking.rankable(Tracker(spark, data_dir).issues())
    return ranking.baseline_summary(
        ranking.materialize_sort_keys(rankable_issues, carry=["priority"])
    )


def freeze_topk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline and freeze its top 50, 100, 250 and 500 issues."""
    out_dir = job_folder(spark, "freeze")
    write_table(
        ranking.build_baseline(Tracker(spark, data_dir).issues()), f"{out_dir}/baseline"
    )
    top_sets = freeze_sets(spark, f"{out_dir}/baseline", out_dir)
    return top_sets.select("k", RANK, "set_name", "row_no", *_SET_COLUMNS)


def export_to_topk_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports and freeze their top-K sets in one end-to-end run."""
    exports_path = Tracker(spark, data_dir).path("export_files")
    top_sets = export_to_sets(spark, exports_path, job_folder(spark, "export-to-sets"))
    return top_sets.select("k", RANK, "file_id", "record_no", *_SET_COLUMNS, "text")


def project_topk_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank issues within each project and freeze each project's top-K sets."""
    rankable_issues = ranking.rankable(Tracker(spark, data_dir).issues())
    return freeze_project_sets(rankable_issues, job_folder(spark, "project-sets"))
