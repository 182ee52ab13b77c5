"""Readers for a tracker site's Parquet tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.operators.columns import missing_as_null
from backlog_gate.operators.signals import as_signal, parse_scores
from backlog_gate.schemas import (
    ISSUE_FIELDS,
    ISSUE_SCHEMA,
    SCORE_COLUMNS,
    SIGNALS,
    Signal,
)
from backlog_gate.sources.feeds import read_feed

TABLE_SCHEMAS = {
    "issue_export": f"row_no long, {ISSUE_SCHEMA}",
    "issue_updates": f"update_id long, received_at timestamp, {ISSUE_SCHEMA}",
    "export_files": "file_id long, file_name string, received_at timestamp, csv_text string",
    "issue_scores": "row_no long, issue_key string, c string, s string, v string",
    "criticality_signal": "req_id string, criticality double, scored_at timestamp",
    "specificity_signal": "req_id string, s double, s_final_sys double, scored_at timestamp",
    "volatility_signal": "req_id string, v_final double, scored_at timestamp",
    "selection_rows": "row_no long, file_name string, list_rank string, issue_key string",
    "stage_files": "file_id long, run_id long, kind string, file_name string, csv_text string",
    "gate_policies": "policy_name string, config_json string",
}


@dataclass(frozen=True)
class Tracker:
    """Reader for a directory with one ``NAME.parquet`` per table. Missing values become null.

    If ``streaming`` is set, the tables are read as streaming file sources.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table without any cleaning."""
        if self.streaming:
            return read_feed(self.spark, self.path(name), TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def issues(self) -> DataFrame:
        """Read the full issue export, one row per exported record."""
        return missing_as_null(self.table("issue_export"), ISSUE_FIELDS)

    def updates(self) -> DataFrame:
        """Read the change feed. Each message contains the full updated state of an issue."""
        return missing_as_null(self.table("issue_updates"), ISSUE_FIELDS)

    def score_texts(self) -> DataFrame:
        """Read the scores as unparsed strings."""
        return missing_as_null(
            self.table("issue_scores"), ["issue_key", *SCORE_COLUMNS]
        )

    def scores(self) -> DataFrame:
        """Read and parse the scores, converting non-numeric values to null."""
        return parse_scores(self.table("issue_scores"))

    def signal(self, signal: Signal) -> DataFrame:
        """Read one scorer's output: ``req_id``, the score and ``scored_at``."""
        return as_signal(
            self.table(f"{signal.name}_signal"), signal, keep=["scored_at"]
        )

    def signals(self) -> list[DataFrame]:
        """Read the criticality, specificity and volatility signals."""
        return [self.signal(signal) for signal in SIGNALS]

    def selections(self) -> DataFrame:
        """Read the teams' manually maintained shortlists."""
        return missing_as_null(self.table("selection_rows"), ["list_rank", "issue_key"])
