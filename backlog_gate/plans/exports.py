"""Jobs that ingest and profile raw exports."""

from pyspark.sql import DataFrame

from backlog_gate.execution import run_concurrently
from backlog_gate.operators.profile import (
    nest_profile,
    preview,
    profile_counts,
    profile_report,
)
from backlog_gate.sources.exports import (
    export_loads,
    parse_export_files,
    quarantined_files,
    raw_issues,
)
from backlog_gate.sources.tables import (
    raise_if_malformed_files,
    write_report,
    write_report_per,
    write_stage_table,
    write_table,
)
from backlog_gate.storage import materialize


def ingest_exports(files: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Incrementally load new files, and return the full raw issue table.

    A run appends one batch to ``out_dir/loads``, with parsed records under ``part=raw_issues`` and
    malformed files, in full and with their error, under ``part=quarantine``. A batch is visible
    only once complete and also tracks which files were loaded, so each file is loaded exactly once
    across interruptions and reruns. With ``strict``, a malformed file raises after the load.
    """
    loads = export_loads(files, out_dir)
    last_batch = loads.last_batch()
    if last_batch is None:
        loads.append(parse_export_files(files), 0)
    else:
        loaded = loads.read().filter("record_no IS NULL OR record_no = 1")
        new_ids = materialize(
            files.select("file_id").join(loaded, "file_id", "left_anti")
        )
        if not new_ids.isEmpty():
            new_files = files.join(new_ids, "file_id", "left_semi")
            loads.append(parse_export_files(new_files), last_batch + 1)
    if strict:
        raise_if_malformed_files(
            quarantined_files(loads.read()).select("file_name", "fault")
        )
    return raw_issues(loads.read())


def profile_export(issues: DataFrame, out_dir: str) -> DataFrame:
    """Write ``schema_report.json`` and ``preview.csv``, and return the profile as a long table."""

    def write_profile() -> DataFrame:
        counts = write_table(profile_counts(issues), f"{out_dir}/profile")
        write_report(profile_report(counts), f"{out_dir}/schema_report.json")
        return counts

    counts, _ = run_concurrently(
        issues.sparkSession,
        write_profile,
        lambda: write_stage_table(preview(issues), f"{out_dir}/preview.csv"),
    )
    return counts


def profile_projects(issues: DataFrame, out_dir: str) -> DataFrame:
    """Write a nested profile of each project to ``project_reports.json``, and return them all."""
    nested = nest_profile(profile_counts(issues, by=["project"]), by=["project"])
    profiles = write_table(nested, f"{out_dir}/project_profiles")
    write_report_per(profiles, "project", f"{out_dir}/project_reports.json")
    return profiles
