"""Shared storage utilities: scratch tables that survive executor loss, and file system helpers.

Paths may be on any Hadoop-compatible file system.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Unique per process, so the scratch directory never contains another process's data.
_SCRATCH_NAME = f"backlog-gate-{uuid.uuid4().hex}"

# Always overwrite the entire output and write a success marker, regardless of cluster defaults.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Matches the contents of a Spark output: data files, partition directories and committer files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging.*")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="backlog-gate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/{_SCRATCH_NAME}/{label}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only once no DataFrame depends on it."""
    remove_folder(spark, f"{get_checkpoint_dir(spark)}/{_SCRATCH_NAME}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream steps also benefit
    from column pruning, and joins are planned using the table's actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises if ``path`` contains anything but Spark output."""
    spark = df.sparkSession
    if is_file(spark, path) or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, _list_entry_names(spark, path))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output.")
    return df.write.mode("overwrite").options(**_OVERWRITE_OPTIONS)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, which Spark writes after all data."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to flag a directory of multiple outputs as complete."""
    write_text(spark, f"{folder}/_SUCCESS", "")


def list_partition_values(spark: SparkSession, folder: str, label: str) -> list[int]:
    """Return the integer values of the ``folder/label=N`` partitions in ascending order."""
    names = [
        name
        for name in _list_entry_names(spark, folder)
        if name.startswith(f"{label}=")
    ]
    return sorted(int(name.partition("=")[2]) for name in names)


def get_latest_complete_partition(
    spark: SparkSession, folder: str, label: str
) -> int | None:
    """Return the largest N for which ``folder/label=N`` has a success marker, or None."""
    values = reversed(list_partition_values(spark, folder, label))
    return next(
        (n for n in values if has_success_marker(spark, f"{folder}/{label}={n}")), None
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a config file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
