"""Jobs that apply the readiness gate and write the gated sets and reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.analysis.policies import compare_policies, policy_reports
from backlog_gate.execution import run_concurrently
from backlog_gate.operators.gate import (
    Gate,
    apply_gate,
    resolve_gate,
    filter_scores_by_keys,
    split_ready_deferred,
    count_verdicts,
)
from backlog_gate.operators.gate_reports import (
    build_combined_report,
    summarize_gate,
    nonzero_reason_counts,
    quantile_thresholds,
    set_reports,
)
from backlog_gate.operators.ordering import explode_by_k, normalize_ks, prefilter_top_n
from backlog_gate.operators.ranking import top_n_by_column
from backlog_gate.operators.signals import parse_scores
from backlog_gate.policy import Policy, QuantilePolicy
from backlog_gate.schemas import DEFAULT_KS, RANK, SCORE_COLUMNS
from backlog_gate.sources.policies import load_gate_policy, parse_policies
from backlog_gate.sources.tables import (
    read_table,
    write_per_k,
    write_report,
    write_report_per,
    write_table,
)
from backlog_gate.storage import materialize


@dataclass(frozen=True)
class GateRun:
    """Result of a gate run: verdicts, stored ready rows and totals per set, plus the gate used."""

    verdicts: DataFrame
    gated: DataFrame
    summary: DataFrame
    gate: Gate


def gate_stored_baseline(
    spark: SparkSession,
    baseline_path: str,
    scores_path: str,
    policy_path: str,
    out_dir: str,
    ks: Sequence[int] = DEFAULT_KS,
    order_by: str = RANK,
) -> GateRun:
    """Run `gate_top_sets` on stored tables, reading only the top rows of the baseline.

    Pass ``order_by="row_no"`` to process a CSV baseline in file order, ignoring its ranks.
    """
    baseline, scores = _read_inputs(spark, baseline_path, scores_path, ks, order_by)
    return gate_top_sets(baseline, scores, policy_path, out_dir, ks, order_by)


def report_on_stored_baseline(
    spark: SparkSession,
    baseline_path: str,
    scores_path: str,
    policy_path: str,
    out_dir: str,
    ks: Sequence[int] = DEFAULT_KS,
    order_by: str = RANK,
) -> DataFrame:
    """Write only the reports of `gate_stored_baseline`, and return the totals for each k.

    Verdicts are counted rather than materialized as rows, so duplicate keys cause no join fan-out.
    """
    baseline, scores = _read_inputs(spark, baseline_path, scores_path, ks, order_by)
    scores = parse_scores(scores)
    keys = top_n_by_column(baseline, order_by, normalize_ks(ks)[-1]).select(
        "position", "issue_key"
    )
    top_rows, policy, gate = _prepare_gate_inputs(keys, scores, policy_path)
    verdict_counts = count_verdicts(
        top_rows, filter_scores_by_keys(top_rows, scores), gate
    )
    return _write_reports(verdict_counts, gate, policy, ks, out_dir)


def gate_top_sets(
    baseline: DataFrame,
    scores: DataFrame,
    policy_path: str,
    out_dir: str,
    ks: Sequence[int] = DEFAULT_KS,
    order_by: str = RANK,
) -> GateRun:
    """Apply the gate to the first k rows of a baseline for each k, or all rows if there are fewer.

    Writes each set's ready rows to ``gated/k=K``, all ``verdicts``, one report per k in
    ``set_reports.json`` and the combined ``gate_report.json``. A policy that can't be applied
    raises before any output is written. The sets are nested, so only the largest is evaluated.
    """
    spark, ks, scores = baseline.sparkSession, normalize_ks(ks), parse_scores(scores)
    top_rows, policy, gate = _prepare_gate_inputs(
        top_n_by_column(baseline, order_by, ks[-1]), scores, policy_path
    )
    verdicts = write_table(
        apply_gate(top_rows, filter_scores_by_keys(top_rows, scores), gate),
        f"{out_dir}/verdicts",
    )
    sets = explode_by_k(verdicts, ks, "position").drop("position")
    ready, _ = split_ready_deferred(sets)

    summary, gated = run_concurrently(
        spark,
        lambda: _write_reports(
            verdicts.withColumns(gate.marks), gate, policy, ks, out_dir
        ),
        lambda: write_per_k(ready, f"{out_dir}/gated"),
    )
    return GateRun(sets, gated, summary, gate)


def _read_inputs(
    spark: SparkSession,
    baseline_path: str,
    scores_path: str,
    ks: Sequence[int],
    order_by: str,
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: prefilter_top_n(
            read_table(spark, baseline_path), order_by, normalize_ks(ks)[-1]
        ),
        lambda: read_table(spark, scores_path),
    )


def _prepare_gate_inputs(
    top_rows: DataFrame, scores: DataFrame, policy_path: str
) -> tuple[DataFrame, Policy, Gate]:
    """Materialize the top rows while loading the policy and resolving its thresholds."""

    def resolve_policy() -> tuple[Policy, Gate]:
        policy = load_gate_policy(top_rows.sparkSession, policy_path)
        return policy, resolve_gate(scores, policy)

    materialized, resolved = run_concurrently(
        top_rows.sparkSession, lambda: materialize(top_rows), resolve_policy
    )
    return materialized, *resolved


def _write_reports(
    verdict_counts: DataFrame,
    gate: Gate,
    policy: Policy,
    ks: Sequence[int],
    out_dir: str,
) -> DataFrame:
    totals = summarize_gate(verdict_counts, gate, ks, "position")
    header_cols = [F.lit(gate.rule).alias("gate_rule")]
    thresholds = [gate.limit(score).alias(f"{score}_limit") for score in SCORE_COLUMNS]
    summary = write_table(
        totals.select("*", *header_cols, *thresholds), f"{out_dir}/summary"
    )

    reports = set_reports(summary, nonzero_reason_counts(gate))
    if isinstance(policy, QuantilePolicy):
        header_cols.append(
            quantile_thresholds(gate, policy.s_min_quantile, policy.v_max_quantile)
        )
    combined = build_combined_report(reports, ks).select(*header_cols, "*")
    run_concurrently(
        verdict_counts.sparkSession,
        lambda: write_report_per(reports, "K", f"{out_dir}/set_reports.json"),
        lambda: write_report(combined, f"{out_dir}/gate_report.json"),
    )
    return summary


def gate_backlog(
    ranked: DataFrame, scores: DataFrame, gate: Gate, out_dir: str
) -> DataFrame:
    """Apply the gate to every ranked issue, and return the verdicts with their ranks and reasons.

    Writes the ``verdicts/outcome=ready`` and ``verdicts/outcome=deferred`` partitions in one pass.
    """
    verdicts = apply_gate(ranked, scores, gate).withColumn(
        "outcome", F.expr("if(is_ready, 'ready', 'deferred')")
    )
    return write_table(verdicts, f"{out_dir}/verdicts", partition_by=["outcome"])


def gate_by_each_policy(
    top_rows: DataFrame,
    scores: DataFrame,
    policy_files: DataFrame,
    out_dir: str,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Apply every valid policy to the baseline's ``top_rows``, and return the totals.

    Writes one report per valid policy to ``policy_reports.json``. Invalid policies are listed in
    ``invalid_policies.json``, with the failure reason as their status.
    """
    spark = top_rows.sparkSession
    policies, top_rows = run_concurrently(
        spark,
        lambda: write_table(parse_policies(policy_files), f"{out_dir}/policies"),
        lambda: materialize(top_rows.select(RANK, "issue_key")),
    )
    invalid = policies.filter("status != 'ok'").select("policy_name", "status")
    summary, _ = run_concurrently(
        spark,
        lambda: write_table(
            compare_policies(top_rows, scores, policies, ks), f"{out_dir}/summary"
        ),
        lambda: write_report(invalid, f"{out_dir}/invalid_policies.json"),
    )
    reports = policy_reports(summary, policies, ks)
    write_report_per(reports, "policy_name", f"{out_dir}/policy_reports.json")
    return summary
