"""Readers for the tracker's headerless CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backlog_gate.execution import repartition_by_cores, repartition_small_scan
from backlog_gate.functions.csv import (
    first_parse_error,
    is_short_record,
    parse_record,
    split_records,
)
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.functions.values import MISSING_MARKERS
from backlog_gate.operators.columns import missing_as_null, with_columns_evaluated_once
from backlog_gate.schemas import ISSUE_FIELDS, ISSUE_SCHEMA
from backlog_gate.sources.snapshots import AppendTable
from backlog_gate.sources.tables import raise_if_malformed_files
from backlog_gate.storage import materialize

RAW_ISSUES = "raw_issues"
QUARANTINE = "quarantine"

_FIELD_COUNT = len(ISSUE_FIELDS)

# Repartition consecutive records in chunks, because they compress better together.
_RECORDS_PER_RUN = 256

# A single task parses files up to the total input size per core, clamped to this range.
_TASK_BYTES_RANGE = (1 << 16, 1 << 27)


def read_issue_export(
    spark: SparkSession, path: str, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read the ten string fields of all records. Raises `DataCheckError` on a malformed file."""
    parsed_df = materialize(parse_export_files(read_export_files(spark, path), markers))
    raise_if_malformed_files(quarantined_files(parsed_df).select("file_name", "fault"))
    return raw_issues(parsed_df).select(*ISSUE_FIELDS)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per file: ``file_id, file_name, received_at, csv_text``.

    ``path`` is a CSV file, a directory of CSV files, or a ``.parquet`` table that already has these
    columns. Each file is loaded as a single value, so it must be smaller than 2 GB.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return as_export_files(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def as_export_files(binary_files_df: DataFrame) -> DataFrame:
    """Map binary files to the export schema. The path is the ID, so it is stable across loads."""
    return binary_files_df.select(
        F.col("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        F.col("content").cast("string").alias("csv_text"),
        "length",
    )


def _split_files(files_df: DataFrame) -> DataFrame:
    split_df = with_columns_evaluated_once(
        files_df, records=split_records("csv_text", _FIELD_COUNT)
    )
    return split_df.withColumn("fault", first_parse_error("records", _FIELD_COUNT))


def _records(files_df: DataFrame) -> DataFrame:
    is_valid = F.isnull("fault")
    return _split_files(files_df).select(
        "file_id",
        "file_name",
        "received_at",
        "fault",
        F.when(~is_valid, F.col("csv_text")).alias("csv_text"),
        F.posexplode_outer(F.when(is_valid, F.col("records"))).alias("index", "record"),
    )


def _rebalance_records(files_df: DataFrame) -> DataFrame:
    """Explode files into records, repartitioning only oversized files' records across all cores."""
    file_size = (
        F.col("length") if "length" in files_df.columns else F.octet_length("csv_text")
    )
    total_bytes, max_file_bytes = (
        n or 0 for n in files_df.agg(F.sum(file_size), F.max(file_size)).first()
    )
    bytes_per_core = (
        total_bytes // files_df.sparkSession.sparkContext.defaultParallelism
    )
    limit = min(max(bytes_per_core, _TASK_BYTES_RANGE[0]), _TASK_BYTES_RANGE[1])
    if max_file_bytes <= limit:
        return _records(repartition_small_scan(files_df, "file_id"))
    chunk_id = F.expr(f"index div {_RECORDS_PER_RUN}")
    oversized_df = repartition_by_cores(
        _records(files_df.filter(file_size > limit)), "file_id", chunk_id
    )
    return _records(
        repartition_small_scan(files_df.filter(file_size <= limit), "file_id")
    ).union(oversized_df)


def parse_export_files(
    files_df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse export files in one pass. The ``part`` column identifies each output row's type.

    A valid file produces one ``raw_issues`` row per record, numbered by ``record_no``. A malformed
    file produces a single ``quarantine`` row with its ``fault`` and full text, and a file without
    records produces an ``empty_files`` row.

    Regardless of total input size, the records of an oversized file are repartitioned before their
    fields are parsed. Only splitting that file into records runs in a single task.
    """
    part_conditions = {
        QUARANTINE: F.isnotnull("fault"),
        RAW_ISSUES: F.isnotnull("record"),
    }
    parsed_df = _rebalance_records(files_df).select(
        "*",
        first_matching_label(part_conditions, otherwise="empty_files").alias("part"),
        (F.col("index") + 1).cast("long").alias("record_no"),
        F.inline(F.array(parse_record("record", ISSUE_SCHEMA))),
    )
    return missing_as_null(parsed_df.drop("index", "record"), ISSUE_FIELDS, markers)


def export_loads(files_df: DataFrame, out_dir: str) -> AppendTable:
    """Return the table in ``out_dir`` that stores parsed export files, partitioned by ``part``."""
    file_schema = files_df.select("file_id", "file_name", "received_at").schema
    parsed_schema = StructType.fromDDL(
        f"fault string, csv_text string, part string, record_no long, {ISSUE_SCHEMA}"
    )
    schema = StructType([*file_schema, *parsed_schema])
    return AppendTable(
        files_df.sparkSession, f"{out_dir}/loads", schema, partition_by=["part"]
    )


def raw_issues(parsed_df: DataFrame, *file_columns: str) -> DataFrame:
    """Select the issue rows from `parse_export_files` output, with any extra ``file_columns``."""
    issues_df = parsed_df.filter(F.col("part") == RAW_ISSUES)
    return issues_df.select("file_id", "record_no", *file_columns, *ISSUE_FIELDS)


def quarantined_files(parsed_df: DataFrame) -> DataFrame:
    """Select the malformed files from `parse_export_files` output."""
    malformed_df = parsed_df.filter(F.col("part") == QUARANTINE)
    return malformed_df.select(
        "file_id", "file_name", "received_at", "fault", "csv_text"
    )


def check_export_files(files_df: DataFrame) -> DataFrame:
    """Report each file's parse status and its valid and short record counts before any error."""
    split_df = _split_files(repartition_small_scan(files_df, "file_id")).withColumn(
        "sound_records", F.size("records") - F.isnotnull("fault").cast("int")
    )
    valid_records = F.slice("records", 1, F.col("sound_records"))
    short_records = F.filter(
        valid_records, lambda record: is_short_record(record, _FIELD_COUNT)
    )
    return split_df.select(
        "file_id",
        "file_name",
        F.coalesce("fault", F.lit("ok")).alias("status"),
        F.col("sound_records").cast("long"),
        F.size(short_records).cast("long").alias("short_records"),
    )
