"""Jobs that freeze and gate the top-K sets of all projects in one batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from backlog_gate.analysis.projects import (
    project_gate_summary,
    project_reports,
    project_top_sets,
)
from backlog_gate.policy import DECILE_POLICY, QuantilePolicy
from backlog_gate.schemas import DEFAULT_KS
from backlog_gate.sources.tables import (
    write_per_group_and_k,
    write_report_per,
    write_table,
)
from backlog_gate.storage import materialize


def freeze_project_sets(
    issues: DataFrame, out_dir: str, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Write each project's top-K sets to ``project_sets/folder=PROJECT/k=K``, and return them."""
    top_sets = materialize(project_top_sets(issues, ks))
    write_per_group_and_k(top_sets, "project", f"{out_dir}/project_sets")
    return top_sets


def gate_projects(
    issues: DataFrame,
    scores: DataFrame,
    out_dir: str,
    policy: QuantilePolicy = DECILE_POLICY,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Write each project's gate report to ``project_reports.json``, and return the totals."""
    summary = write_table(
        project_gate_summary(issues, scores, policy, ks), f"{out_dir}/summary"
    )
    reports = project_reports(summary, policy, ks)
    write_report_per(reports, "project", f"{out_dir}/project_reports.json")
    return summary
