"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.sources.exports import as_export_files
from backlog_gate.storage import is_file

# Input limit per core per micro-batch. A large backlog is processed over several batches.
_BYTES_PER_CORE = 256 * 1024**2

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files at ``path``, including late arrivals older than those already processed."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is None:
        options["maxBytesPerTrigger"] = (
            _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    else:
        options["maxFilesPerTrigger"] = files_per_batch
    if is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.load(path, file_format, schema, **options)


def read_export_feed(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the CSV export files that arrive in ``landing_dir``, one row per file."""
    files_df = read_feed(
        spark, landing_dir, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
    )
    return as_export_files(files_df)
