"""Job that gates each team's selection file using that team's scores file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import run_concurrently
from backlog_gate.operators.columns import union_all
from backlog_gate.operators.gate import Gate, resolve_group_gates
from backlog_gate.operators.gate_reports import nonzero_reason_counts
from backlog_gate.operators.run_files import (
    REQUIRED_COLUMNS,
    describe_runs,
    compute_run_verdicts,
    score_records,
    selection_records,
)
from backlog_gate.operators.scoring_runs import latest_files, superseded_files
from backlog_gate.operators.stage_files import parse_stage_files
from backlog_gate.policy import DECILE_POLICY, Policy
from backlog_gate.schemas import SCORE_COLUMNS, SCORE_FILE_COLUMNS
from backlog_gate.sources.tables import write_csv_per_group, write_report, write_table
from backlog_gate.storage import materialize


def gate_run_files(
    files: DataFrame, out_dir: str, policy: Policy = DECILE_POLICY
) -> DataFrame:
    """Write and return the ``verdicts`` of all runs, passing through both files' extra columns.

    Each run's ready rows are written to ``gated.csv/run_id=N`` with that run's header, and its
    thresholds and counts to ``gate_reports.json``. ``ungated_runs.json`` records why a run was
    skipped, and ``superseded_files`` lists the files replaced by a newer version.
    """
    input_files = files.filter(F.col("kind").isin(*REQUIRED_COLUMNS))
    superseded = write_table(
        superseded_files(input_files), f"{out_dir}/superseded_files"
    )
    parsed = materialize(parse_stage_files(latest_files(input_files, superseded)))
    runs = materialize(describe_runs(files.select("run_id"), parsed))

    valid_runs = runs.filter("problem IS NULL")
    scores = score_records(parsed)
    thresholds, gate = resolve_group_gates(valid_runs.select("run_id"), scores, policy)
    thresholds = materialize(thresholds.join(valid_runs, "run_id"))
    verdicts = compute_run_verdicts(selection_records(parsed), scores, thresholds, gate)
    verdicts = write_table(verdicts, f"{out_dir}/verdicts")

    fields = [
        F.col(name).cast("string")
        for name in ("record_no", "issue_key", *SCORE_COLUMNS)
    ]
    ready_rows = verdicts.filter("is_ready").select(
        "run_id",
        "record_no",
        F.concat(F.array(*fields), "carried.value").alias("fields"),
    )
    header = F.concat(F.lit(["record_no", *SCORE_FILE_COLUMNS]), "carried_names")
    headers = thresholds.select("run_id", header.alias("fields"))
    ungated_runs = runs.select("run_id", "problem").dropna()
    run_concurrently(
        files.sparkSession,
        lambda: write_csv_per_group(
            headers, ready_rows, "run_id", f"{out_dir}/gated.csv"
        ),
        lambda: write_report(
            _build_run_reports(verdicts, thresholds, gate),
            f"{out_dir}/gate_reports.json",
        ),
        lambda: write_report(ungated_runs, f"{out_dir}/ungated_runs.json"),
    )
    return verdicts


def _build_run_reports(
    verdicts: DataFrame, thresholds: DataFrame, gate: Gate
) -> DataFrame:
    """Build one report per run, including runs with an empty selection."""
    totals = (
        union_all([verdicts.withColumns(gate.marks), thresholds])
        .groupBy("run_id", F.lit(gate.rule).alias("gate_rule"), "s_q", "v_q")
        .agg(*gate.totals(F.coalesce(F.max("record_no"), F.lit(0))))
    )
    with_reasons = totals.withColumn(
        "deferred_reason_counts", nonzero_reason_counts(gate)
    )
    return with_reasons.drop(*(reason.lower() for reason in gate.tests))
