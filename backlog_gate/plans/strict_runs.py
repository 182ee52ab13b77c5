"""Process each export from raw CSV to gated sets as a separate run that stops on an invalid record.

All runs share the same few Spark jobs and are keyed by ``file_id``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import run_concurrently
from backlog_gate.functions.issues import sort_key_violations
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.functions.text import has_min_length
from backlog_gate.operators.columns import source_order, union_all
from backlog_gate.operators.gate import resolve_group_gates
from backlog_gate.operators.gate_reports import summarize_gate, build_group_reports
from backlog_gate.operators.ordering import first_rows_per_group, normalize_ks
from backlog_gate.operators.ranking import priority_order, rankable
from backlog_gate.operators.text import filter_min_length, with_text
from backlog_gate.policy import Policy
from backlog_gate.runs import record_status
from backlog_gate.schemas import (
    BASELINE_COLUMNS,
    DEFAULT_KS,
    MIN_TEXT_LEN,
    PRIORITIES,
    RANK,
    SIGNALS,
)
from backlog_gate.scoring.inputs import best_rows_with_tokens, prepare_scoring_input
from backlog_gate.scoring.lexical import (
    score_criticality,
    score_specificity,
    score_volatility,
)
from backlog_gate.sources.exports import RAW_ISSUES, parse_export_files, raw_issues
from backlog_gate.sources.policies import load_gate_policy
from backlog_gate.sources.tables import (
    write_report,
    write_stage_table,
    write_table,
    write_top_sets_csv,
)
from backlog_gate.storage import materialize

FINISHED = "finished"

_RUN_ORDER = ("file_id", RANK)

# Maximum number of run IDs to broadcast.
_MAX_BROADCAST_RUNS = 500_000

# Each run scores only its largest top-K set, which bounds the size of its peer groups.
_SCORERS = {
    "criticality": partial(score_criticality, small_groups=True),
    "specificity": score_specificity,
    "volatility": partial(score_volatility, small_groups=True),
}


@dataclass(frozen=True)
class StrictRuns:
    """Each run's ``status``, the per-k totals of finished runs, and whether all runs finished."""

    summary: DataFrame
    passed: bool


def run_exports_strictly(
    files: DataFrame,
    policy_path: str,
    out_dir: str,
    priorities: Sequence[str] = PRIORITIES,
    ks: Sequence[int] = DEFAULT_KS,
    min_len: int = MIN_TEXT_LEN,
) -> StrictRuns:
    """Rank, score and gate each export file independently.

    A run stops before ranking if its file is malformed, or if a record that meets ``min_len`` has
    an unknown priority or an unparseable creation timestamp. The reasons are written to
    ``stopped_runs.json`` and ``unknown_priorities.json``. Valid runs write ``sets.csv``,
    ``scorer_input.csv``, ``scores``, ``gated.csv`` and ``gate_reports.json``.
    """
    spark, ks = files.sparkSession, normalize_ks(ks)
    policy = load_gate_policy(spark, policy_path)
    parsed = materialize(parse_export_files(files).drop("csv_text"))
    runs = write_table(_validate(parsed, priorities, min_len), f"{out_dir}/runs")
    failed_runs = runs.filter(F.col("status") != FINISHED)
    valid_runs = runs.filter(F.col("status") == FINISHED).select("file_id")

    issues = filter_min_length(raw_issues(parsed), min_len)
    unknown_priority_rows = issues.filter(
        sort_key_violations(priorities)["unknown_priority"]
    )
    counts = unknown_priority_rows.groupBy("file_id", "priority").agg(
        F.count("*").alias("n_records")
    )
    valid_ids = (
        F.broadcast(valid_runs)
        if valid_runs.count() <= _MAX_BROADCAST_RUNS
        else valid_runs
    )
    top = _top_rows_per_file(
        rankable(issues.join(valid_ids, "file_id", "semi"), 0, priorities), ks[-1]
    )
    totals, _, _, passed = run_concurrently(
        spark,
        lambda: _write_run_outputs(materialize(top), valid_runs, policy, ks, out_dir),
        lambda: write_report(failed_runs, f"{out_dir}/stopped_runs.json"),
        lambda: write_report(counts, f"{out_dir}/unknown_priorities.json"),
        failed_runs.isEmpty,
    )
    error_message = f"Some runs stopped; see {out_dir}/stopped_runs.json."
    record_status(spark, out_dir, None if passed else error_message)
    return StrictRuns(runs.drop("fault").join(totals, "file_id", "left"), passed)


def _validate(parsed: DataFrame, priorities: Sequence[str], min_len: int) -> DataFrame:
    """Return each file's ``status``, count of records failing that check, and any parse error."""
    should_validate = (F.col("part") == RAW_ISSUES) & has_min_length("summary", min_len)
    violations = sort_key_violations(priorities)
    counts = {
        name: F.count_if(should_validate & condition)
        for name, condition in violations.items()
    }
    is_malformed = F.count("fault") > 0
    failures = {"broken_file": is_malformed} | {
        name: count > 0 for name, count in counts.items()
    }
    invalid_count = F.coalesce(
        *(F.when(count > 0, count) for count in counts.values()), F.lit(0)
    )
    return parsed.groupBy("file_id").agg(
        first_matching_label(failures, otherwise=FINISHED).alias("status"),
        F.when(~is_malformed, invalid_count).alias("n_bad"),
        F.max("fault").alias("fault"),
    )


def _top_rows_per_file(rows: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` rows of each file's baseline ranking."""
    source_cols = source_order(rows)
    ranked = first_rows_per_group(
        rows, ["file_id"], priority_order(rows), depth, RANK, source_cols
    )
    return with_text(ranked).select(*source_cols, *BASELINE_COLUMNS)


def _score(top: DataFrame, out_dir: str) -> DataFrame:
    """Score each file as a separate system, so that peer groups never span files."""
    selection = best_rows_with_tokens(top, RANK, by=["file_id"])
    scorer_input = materialize(
        prepare_scoring_input(selection, F.col("file_id").cast("string"))
    )
    keyed_input = scorer_input.withColumn("issue", F.struct("file_id", "issue_key"))
    *outputs, _ = run_concurrently(
        top.sparkSession,
        *(partial(_SCORERS[signal.name], keyed_input, "issue") for signal in SIGNALS),
        lambda: write_stage_table(
            scorer_input.orderBy(*_RUN_ORDER), f"{out_dir}/scorer_input.csv"
        ),
    )
    signals = [
        output.select("issue", signal.column)
        for output, signal in zip(outputs, SIGNALS)
    ]
    merged = reduce(lambda left, right: left.join(right, "issue"), signals)
    return write_table(merged.select("issue.*", "*").drop("issue"), f"{out_dir}/scores")


def _write_run_outputs(
    top: DataFrame, runs: DataFrame, policy: Policy, ks: Sequence[int], out_dir: str
) -> DataFrame:
    """Write the outputs of the valid ``runs``, and return their totals for each k."""
    spark = top.sparkSession
    scores, _ = run_concurrently(
        spark,
        lambda: _score(top, out_dir),
        lambda: write_top_sets_csv(top, ks, RANK, f"{out_dir}/sets.csv", *_RUN_ORDER),
    )
    thresholds, gate = resolve_group_gates(runs, scores, policy)
    counts = scores.groupBy("file_id").agg(F.count("*").alias("scored_count"))
    thresholds = materialize(
        counts.join(thresholds, "file_id", "right").fillna({"scored_count": 0})
    )
    verdicts = top.join(scores, ["file_id", "issue_key"], "left").join(
        thresholds, "file_id"
    )

    def write_gate_reports() -> DataFrame:
        # A placeholder row at rank 0 keeps empty runs in the report without affecting the counts.
        padded = union_all(
            [verdicts.withColumns(gate.marks), thresholds.withColumn(RANK, F.lit(0))]
        )
        totals = summarize_gate(padded, gate, ks, by=thresholds.columns)
        totals = totals.select("file_id", "k", *totals.drop("file_id", "k").columns)
        summary = write_table(totals, f"{out_dir}/summary")
        reports = build_group_reports(summary, "file_id", gate, policy, ks)
        write_report(reports, f"{out_dir}/gate_reports.json")
        return summary

    ready_rows = verdicts.filter(gate.is_ready).drop(*thresholds.columns[1:])
    write_gated = partial(
        write_top_sets_csv, ready_rows, ks, RANK, f"{out_dir}/gated.csv", *_RUN_ORDER
    )
    summary, _ = run_concurrently(spark, write_gate_reports, write_gated)
    return summary
