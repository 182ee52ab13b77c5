"""Jobs that prepare scorer input, run the three scorers, and merge and audit their output."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import Defer, run_concurrently
from backlog_gate.operators.audit import score_audit
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.scoring_runs import (
    latest_files,
    merge_signal_files,
    preflight_files,
    signal_status,
    superseded_files,
)
from backlog_gate.operators.signals import as_signal, merge_signals
from backlog_gate.runs import register_run_settings, record_status
from backlog_gate.schemas import DEFAULT_DEPTH, RANK, SCORE_COLUMNS, SIGNALS, Signal
from backlog_gate.scoring.inputs import (
    DEFAULT_SOURCE,
    DEFAULT_SYSTEM,
    Scorer,
    complete_scoring_input,
    preflight,
    prepare_scoring_input,
    select_rows_to_score,
)
from backlog_gate.scoring.lexical import DEFAULT_SCORERS
from backlog_gate.sources.tables import reuse_or_compute, write_report, write_table
from backlog_gate.storage import has_success_marker


@dataclass(frozen=True)
class Preflight:
    """Preflight result: the missing columns per scorer input file, and whether all files passed."""

    findings: DataFrame
    passed: bool


@dataclass(frozen=True)
class ScoringRun:
    """A run's merged scores, with the names of the signals it reused and those it computed."""

    scores: DataFrame
    skipped: list[str]
    ran: list[str]


def write_scorer_input(
    issues: DataFrame,
    out_dir: str,
    system: str = DEFAULT_SYSTEM,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Write ``scorer_input`` with a report of its columns and number of classes, and return it."""
    table = write_table(
        prepare_scoring_input(issues, system, source), f"{out_dir}/scorer_input"
    )
    report = table.agg(
        F.lit(table.columns).alias("columns"),
        F.count_distinct("class").alias("distinct_classes"),
    )
    write_report(report, f"{out_dir}/scorer_input_report.json")
    return table


def preflight_inputs(files: DataFrame, out_dir: str) -> Preflight:
    """Validate the header of each scorer input file, and write the findings to ``preflight``."""
    findings = write_table(preflight_files(files), f"{out_dir}/preflight")
    passed = findings.filter("NOT file_ok").isEmpty()
    error_message = f"Some scorer inputs lack columns; see {out_dir}/preflight."
    record_status(files.sparkSession, out_dir, None if passed else error_message)
    return Preflight(findings, passed)


def signal_path(out_dir: str, signal: Signal) -> str:
    """Return the output path of a signal within a run directory."""
    return f"{out_dir}/signals/{signal.name}"


def write_signal(output: DataFrame, signal: Signal, out_dir: str) -> DataFrame:
    """Write a scorer's output as a completed signal of the run in ``out_dir``."""
    return write_table(output, signal_path(out_dir, signal))


def score_selection(
    selection: DataFrame,
    out_dir: str,
    depth: int | None = DEFAULT_DEPTH,
    scorers: Mapping[str, Scorer] = DEFAULT_SCORERS,
    defer: Defer = call,
) -> ScoringRun:
    """Score the top ``depth`` rows of a ranked selection, then merge, write and audit ``scores``.

    If ``depth`` is None, all rows are scored. An already prepared selection keeps its systems,
    classes and sources. ``scorers`` overrides the default scorers by signal name.

    Completed scorer input and signals in ``out_dir`` are reused as is, so an interrupted run can be
    resumed by rerunning it, and a different selection needs a different output directory.
    Rerunning with a different depth raises an error.
    """
    spark = selection.sparkSession
    if unknown_signals := set(scorers) - set(DEFAULT_SCORERS):
        raise ValueError(f"There are no such signals: {sorted(unknown_signals)}")
    register_run_settings(
        spark, out_dir, depth=depth, default_scorers=scorers == DEFAULT_SCORERS
    )
    scorer_input = reuse_or_compute(
        spark,
        f"{out_dir}/scorer_input",
        lambda: complete_scoring_input(select_rows_to_score(selection, depth)),
    )
    preflight(scorer_input)

    def load_or_score(signal: Signal) -> DataFrame:
        scorer = scorers.get(signal.name, DEFAULT_SCORERS[signal.name])
        output = reuse_or_compute(
            spark, signal_path(out_dir, signal), lambda: scorer(scorer_input)
        )
        return as_signal(output, signal)

    skipped = [
        s.name for s in SIGNALS if has_success_marker(spark, signal_path(out_dir, s))
    ]
    ran = [s.name for s in SIGNALS if s.name not in skipped]
    merged = merge_signals(
        run_concurrently(spark, *(partial(load_or_score, s) for s in SIGNALS))
    )

    # Preserve the selection order so the audit can detect scores that correlate with rank.
    positions = scorer_input.select("req_id", "issue_key", "position", RANK, "class")
    joined = balanced_join(
        merged.withColumnRenamed("issue_key", "req_id"), positions, ["req_id"]
    )
    ordered = joined.orderBy("position", *SCORE_COLUMNS)
    numbered = ordered.withColumn("row_no", F.monotonically_increasing_id())
    scores = write_table(
        numbered.select("row_no", "issue_key", RANK, "class", *SCORE_COLUMNS),
        f"{out_dir}/scores",
    )
    report = scores.agg(
        F.lit(skipped).cast("array<string>").alias("skipped"),
        F.lit(ran).cast("array<string>").alias("ran"),
        F.count("*").alias("rows"),
    )
    write_counts = partial(write_report, report, f"{out_dir}/scoring_report.json")
    defer(
        lambda: run_concurrently(
            spark, write_counts, lambda: audit_scores(scores, out_dir)
        )
    )
    return ScoringRun(scores, skipped, ran)


def audit_scores(scores: DataFrame, out_dir: str) -> DataFrame:
    """Write ``score_audit.json``, including the table's column list, and return the findings.

    Raises only if a key or score column is missing. Other findings are left for manual review.
    """
    findings = write_table(score_audit(scores), f"{out_dir}/score_audit")
    report = findings.agg(
        F.max("n_rows").alias("rows"),
        F.lit(scores.columns).alias("columns"),
        F.sort_array(F.collect_list(F.struct("*"))).alias("findings"),
    )
    write_report(report, f"{out_dir}/score_audit.json")
    return findings


def merge_scoring_runs(files: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the merged ``scores`` of every run with three valid signal files.

    ``unmerged_runs.json`` records why other runs were skipped, and ``merge_report.json`` holds the
    row count. ``superseded_files`` lists the files replaced by a newer version.
    """
    files = latest_files(
        files, write_table(superseded_files(files), f"{out_dir}/superseded_files")
    )

    def write_scores() -> DataFrame:
        scores = write_table(merge_signal_files(files), f"{out_dir}/scores")
        write_report(
            scores.agg(F.count("*").alias("rows")), f"{out_dir}/merge_report.json"
        )
        return scores

    def report_unmerged() -> None:
        invalid_signals = signal_status(files).filter("status != 'reusable'")
        problems = invalid_signals.select("run_id", "signal_name", "file_id", "problem")
        write_report(problems, f"{out_dir}/unmerged_runs.json")

    scores, _ = run_concurrently(files.sparkSession, write_scores, report_unmerged)
    return scores
