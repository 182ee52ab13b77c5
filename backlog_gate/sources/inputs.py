"""Readers for stage inputs at a single path, written by this library or an external tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.operators.columns import missing_as_null, require_columns
from backlog_gate.schemas import ISSUE_FIELDS
from backlog_gate.sources.tables import is_csv, read_table, with_row_numbers


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    """Read raw or processed issues, adding row numbers and converting missing values to null."""
    df = read_table(spark, path)
    require_columns(df, ISSUE_FIELDS, "issue table")
    return missing_as_null(with_row_numbers(df), ISSUE_FIELDS)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw scores table, adding ``row_no`` and converting missing values to null."""
    df = with_row_numbers(read_table(spark, path))
    return df if is_csv(path) else missing_as_null(df, df.columns)


def read_selections(spark: SparkSession, path: str) -> DataFrame:
    """Read selected issues with a ``row_no`` and a ``file_name`` that identifies each selection.

    Frozen sets are identified by ``set_name``. A table with neither name column is treated as a
    single selection, named after its path.
    """
    df = read_table(spark, path)
    require_columns(df, ["issue_key"], "selection")
    df = with_row_numbers(df.drop("file_id", "record_no"))
    if "file_name" not in df.columns:
        selection_name = (
            F.col("set_name") if "set_name" in df.columns else F.lit(path.rstrip("/"))
        )
        df = df.withColumn("file_name", selection_name)
    return missing_as_null(df, ["issue_key"])
