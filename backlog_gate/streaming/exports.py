"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.issues import ranking_violations
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.sources.exports import export_loads, parse_export_files, raw_issues
from backlog_gate.sources.snapshots import SnapshotTable
from backlog_gate.streaming.runner import run_stream

_COUNT_COLUMNS = ("n_files", "n_records", "n_short", "n_rankable")


def ingest_export_feed(
    files: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Append new files to ``loads``, then update and return the cumulative ``quality`` counts.

    As in the batch job, records go to ``part=raw_issues`` and malformed files to
    ``part=quarantine``.
    """
    spark = files.sparkSession
    loads_table = export_loads(files, out_dir)
    quality_table = SnapshotTable(
        spark, f"{out_dir}/quality", _compute_file_counts(loads_table.read()).schema
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = _compute_file_counts(
            loads_table.append(parse_export_files(batch_df), batch_id)
        )
        # Each file belongs to exactly one batch, so the counts are additive across batches.
        totals = (
            counts.unionByName(quality_table.read())
            .groupBy("project")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        quality_table.commit(totals, batch_id)

    run_stream(files, ingest_batch, out_dir, every)
    return quality_table.read()


def _compute_file_counts(parsed_df: DataFrame) -> DataFrame:
    """Compute data quality counts per project and file."""
    return (
        raw_issues(parsed_df, "received_at")
        .withColumn("fault", first_matching_label(ranking_violations()))
        .groupBy("project", "file_id")
        .agg(
            F.expr("1L AS n_files"),
            F.expr("count(*) AS n_records"),
            F.expr("count_if(fault = 'short_text') AS n_short"),
            F.expr("count_if(fault IS NULL) AS n_rankable"),
            F.expr("max(received_at) AS last_received_at"),
        )
        .drop("file_id")
    )
