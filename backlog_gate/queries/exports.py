"""Queries that load, validate and profile raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.analysis.estimates import approx_distinct_profile
from backlog_gate.execution import repartition_small_scan
from backlog_gate.operators.profile import duplicate_keys, preview
from backlog_gate.plans.exports import ingest_exports, profile_export, profile_projects
from backlog_gate.runs import job_folder
from backlog_gate.sources.exports import check_export_files
from backlog_gate.sources.tables import read_stage_table, write_stage_table
from backlog_gate.sources.tracker import Tracker


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tracker(spark, data_dir).table("export_files")


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV export file and report the location and cause of any failure."""
    return check_export_files(_read_export_files(spark, data_dir))


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export files into the raw issue table, quarantining malformed files."""
    return ingest_exports(
        _read_export_files(spark, data_dir), job_folder(spark, "ingest")
    )


def export_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV export files: size, missing values, frequent values and duplicate keys."""
    out_dir = job_folder(spark, "profile")
    return profile_export(
        ingest_exports(_read_export_files(spark, data_dir), out_dir), out_dir
    )


def export_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's first 50 rows, without internal fields, for manual inspection."""
    return preview(Tracker(spark, data_dir).issues())


def project_profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nested profile for each project in the export."""
    return profile_projects(
        Tracker(spark, data_dir).issues(), job_folder(spark, "profiles")
    )


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of keys and texts, per project and in total."""
    return approx_distinct_profile(
        repartition_small_scan(Tracker(spark, data_dir).issues(), "row_no")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's duplicate keys and whether their rows are identical or conflicting."""
    return duplicate_keys(Tracker(spark, data_dir).issues())


def stage_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as a CSV stage table and read it back, preserving all text values."""
    path = f"{job_folder(spark, 'hand-off')}/issues.csv"
    write_stage_table(
        repartition_small_scan(
            Tracker(spark, data_dir).table("issue_export"), "row_no"
        ),
        path,
    )
    reloaded_df = read_stage_table(spark, path)
    return reloaded_df.withColumn("row_no", F.col("row_no").cast("long"))
