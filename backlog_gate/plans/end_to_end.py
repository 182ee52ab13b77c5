"""End-to-end pipelines that start from raw CSV files. Each stage writes to its own directory."""

import json
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.execution import Defer, run_concurrently
from backlog_gate.operators.ordering import normalize_ks
from backlog_gate.plans.baseline import (
    PROCESSED,
    construct_text,
    freeze_sets,
    rank_backlog,
)
from backlog_gate.plans.exports import ingest_exports, profile_export
from backlog_gate.plans.gate import gate_top_sets
from backlog_gate.plans.scoring import score_selection
from backlog_gate.plans.system_scoring import score_by_system
from backlog_gate.policy import policy_to_json
from backlog_gate.runs import register_run_settings
from backlog_gate.schemas import DEFAULT_KS, MIN_TEXT_LEN, PRIORITIES, RANK
from backlog_gate.sources.exports import export_loads, raw_issues, read_export_files
from backlog_gate.sources.policies import load_gate_policy
from backlog_gate.sources.tables import write_csv_per_k
from backlog_gate.storage import has_success_marker, write_success_marker

# A stage writes its tables to the given directory and defers its report writes via the callback.
Stage = Callable[[str, Defer], object]


def export_to_sets(
    spark: SparkSession,
    export_path: str,
    out_dir: str,
    min_len: int = MIN_TEXT_LEN,
    ks: Sequence[int] = DEFAULT_KS,
    strict: bool = False,
) -> DataFrame:
    """Parse, clean, validate and rank the files at ``export_path``, and freeze the top-k sets."""
    ks = normalize_ks(ks)
    files = read_export_files(spark, export_path)
    issues = ingest_exports(files, f"{out_dir}/ingest", strict)
    processed = construct_text(issues, f"{out_dir}/text", min_len)
    rank_backlog(processed, f"{out_dir}/ranking", min_len, strict=strict)
    return freeze_sets(
        spark, f"{out_dir}/ranking/baseline", f"{out_dir}/ranking", ks, strict
    )


def export_to_report(
    spark: SparkSession,
    export_path: str,
    policy_path: str,
    out_dir: str,
    min_len: int = MIN_TEXT_LEN,
    ks: Sequence[int] = DEFAULT_KS,
    priorities: Sequence[str] = PRIORITIES,
    strict: bool = False,
    by_system: bool = False,
    csv: bool = False,
) -> DataFrame:
    """Build gated sets from the files at ``export_path``, scoring the largest set from its text.

    Returns the gate totals for each k. With ``strict``, a malformed file or a row that can't be
    ranked fails the run. ``by_system`` scores with `score_by_system`, and ``csv`` also writes the
    gated sets to ``gate/gated.csv``.

    Rerun an interrupted job to resume it: completed stages are skipped and the rest are rerun.
    Reusing an output directory with different input files or settings raises an error.
    """
    ks, files = normalize_ks(ks), read_export_files(spark, export_path)
    policy, fingerprint = run_concurrently(
        spark, lambda: load_gate_policy(spark, policy_path), lambda: _fingerprint(files)
    )
    rank_options = {"min_len": min_len, "priorities": priorities, "strict": strict}
    gate_options = {
        "policy": json.loads(policy_to_json(policy)),
        "ks": ks,
        "by_system": by_system,
    }
    register_run_settings(
        spark,
        out_dir,
        export=export_path,
        **fingerprint,
        **rank_options,
        **gate_options,
        csv=csv,
    )

    tables = f"text/{PROCESSED}", "ranking/baseline", "scoring/scores"
    processed_path, baseline_path, scores_path = (
        f"{out_dir}/{table}" for table in tables
    )
    read_parquet = cache(spark.read.parquet)

    def read_top_rows() -> DataFrame:
        return read_parquet(baseline_path).filter(F.col(RANK) <= ks[-1])

    def read_issues() -> DataFrame:
        return raw_issues(export_loads(files, f"{out_dir}/ingest").read())

    def run_gate_stage(path: str, _: Defer) -> None:
        run = gate_top_sets(
            read_top_rows(), read_parquet(scores_path), policy_path, path, ks
        )
        if csv:
            write_csv_per_k(run.gated, f"{path}/gated.csv", RANK)

    score_fn = score_by_system if by_system else score_selection
    stages: dict[str, Stage] = {
        "ingest": lambda path, _: ingest_exports(files, path, strict),
        "profile": lambda path, defer: defer(
            lambda: profile_export(read_issues(), path)
        ),
        "text": lambda path, defer: construct_text(read_issues(), path, min_len, defer),
        "ranking": lambda path, defer: rank_backlog(
            read_parquet(processed_path), path, **rank_options, defer=defer
        ),
        "scoring": lambda path, defer: score_fn(
            read_top_rows(), path, ks[-1], defer=defer
        ),
        "gate": run_gate_stage,
    }
    _run_stages(spark, [(f"{out_dir}/{name}", stage) for name, stage in stages.items()])
    scored_count = read_parquet(scores_path).agg(F.count("*")).scalar()
    return read_parquet(f"{out_dir}/gate/summary").withColumn(
        "scored_count", scored_count
    )


def _run_stages(spark: SparkSession, stages: Sequence[tuple[str, Stage]]) -> None:
    """Run the pending stages in order. Reports are written concurrently with later stages."""
    pending = [
        (path, stage) for path, stage in stages if not has_success_marker(spark, path)
    ]
    if not pending:
        return
    (path, stage), deferred_writes = pending[0], []
    stage(path, deferred_writes.append)

    def finalize_stage() -> None:
        for write in deferred_writes:
            write()
        write_success_marker(spark, path)

    run_concurrently(spark, finalize_stage, lambda: _run_stages(spark, pending[1:]))


def _fingerprint(files: DataFrame) -> dict[str, int]:
    """Fingerprint file metadata to detect added, removed or replaced files without reading them."""
    digest = F.bit_xor(F.xxhash64("file_id", "received_at"))
    return (
        files.agg(F.count("*").alias("files"), digest.alias("digest")).first().asDict()
    )
