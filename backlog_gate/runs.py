"""Helpers for a job's output directory, run settings and completion status."""

import json

from pyspark.sql import SparkSession

from backlog_gate.errors import DataCheckError
from backlog_gate.storage import exists, read_text, new_scratch_path, write_text

JOB_FOLDER_SETTING = "spark.backlog_gate.jobFolder"


def job_folder(spark: SparkSession, label: str) -> str:
    """Return a built-in query's output directory: the configured job folder or a scratch path."""
    return spark.conf.get(JOB_FOLDER_SETTING, None) or new_scratch_path(spark, label)


def register_run_settings(
    spark: SparkSession, out_dir: str, **settings: object
) -> None:
    """Save a resumable run's settings, raising if they differ from those already saved."""
    path = f"{out_dir}/settings.json"
    settings_json = json.dumps(settings, indent=2)
    saved_json = read_text(spark, path) if exists(spark, path) else ""
    if not saved_json:
        write_text(spark, path, settings_json)
    elif saved_json != settings_json:
        raise DataCheckError(
            f"{out_dir} holds a run with other settings or input: {saved_json}"
        )


def record_status(spark: SparkSession, out_dir: str, failure: str | None) -> None:
    """Write the outcome and any failure reason to ``status.json``, for jobs that don't raise."""
    status = {"passed": failure is None, "failure": failure}
    write_text(spark, f"{out_dir}/status.json", json.dumps(status))


def raise_if_failed(spark: SparkSession, out_dir: str) -> None:
    """Raise `DataCheckError` if the job recorded a failure in ``status.json``."""
    path = f"{out_dir}/status.json"
    if exists(spark, path) and (
        failure := json.loads(read_text(spark, path))["failure"]
    ):
        raise DataCheckError(failure)
