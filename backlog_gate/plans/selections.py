"""Jobs that annotate and freeze team-maintained issue selections."""

from pyspark.sql import DataFrame

from backlog_gate.errors import DataCheckError
from backlog_gate.execution import run_concurrently
from backlog_gate.operators.gate import resolve_gate
from backlog_gate.operators.selections import (
    annotate_selection,
    attach_scores_strict,
    validate_rankings,
    check_one_to_one,
    check_scores_complete,
    failed_ranking_checks,
    top_by_rank,
)
from backlog_gate.operators.signals import parse_scores, select_score_columns
from backlog_gate.policy import DECILE_POLICY, Policy
from backlog_gate.schemas import SCORE_COLUMNS
from backlog_gate.sources.tables import write_report, write_table
from backlog_gate.storage import materialize

_MAX_ERROR_EXAMPLES = 20


def annotate_selections(
    selections: DataFrame,
    scores: DataFrame,
    out_dir: str,
    policy: Policy = DECILE_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Write the selected issues with their scores and labels to ``annotated``, and return them.

    Issues that don't match exactly one complete score row are written to ``rejected`` with a
    reason. With ``strict``, any duplicate key or missing score fails the job before it writes.
    """
    scores = select_score_columns(scores)
    if strict:
        _raise_if_any(check_one_to_one(selections, scores), "Keys are repeated")
        _raise_if_any(
            check_scores_complete(selections, scores, _MAX_ERROR_EXAMPLES),
            "Scores are missing",
        )

    spark = selections.sparkSession
    with_scores, gate = run_concurrently(
        spark,
        lambda: materialize(attach_scores_strict(selections, scores)),
        lambda: resolve_gate(parse_scores(scores), policy),
    )
    accepted = with_scores.filter("reject_reason IS NULL").drop("reject_reason")
    rejected = with_scores.filter("reject_reason IS NOT NULL").drop(*SCORE_COLUMNS)
    annotated, _ = run_concurrently(
        spark,
        lambda: write_table(annotate_selection(accepted, gate), f"{out_dir}/annotated"),
        lambda: write_table(rejected, f"{out_dir}/rejected"),
    )
    return annotated


def _raise_if_any(violations: DataFrame, message: str) -> None:
    if sample_keys := [row.issue_key for row in violations.take(_MAX_ERROR_EXAMPLES)]:
        raise DataCheckError(f"{message}, for example: {sample_keys}")


def freeze_selections(selections: DataFrame, out_dir: str, k: int = 50) -> DataFrame:
    """Write each selection's top ``k`` rows by rank to ``sets``, and return them.

    Selections with too few rows or an invalid rank are listed in ``refused.json`` instead.
    """
    checks = validate_rankings(selections, [k])
    top_sets = top_by_rank(selections, k).join(
        checks.filter("can_freeze"), "file_name", "left_semi"
    )
    frozen_sets, _ = run_concurrently(
        selections.sparkSession,
        lambda: write_table(top_sets, f"{out_dir}/sets"),
        lambda: write_report(failed_ranking_checks(checks), f"{out_dir}/refused.json"),
    )
    return frozen_sets
