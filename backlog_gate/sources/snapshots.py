"""Versioned tables that remain readable if a write is interrupted.

Tables are stored as plain Parquet directories and assume a single writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from backlog_gate.execution import shuffle_partitions
from backlog_gate.operators.columns import empty_table
from backlog_gate.storage import (
    get_latest_complete_partition,
    write_success_marker,
    list_partition_values,
    read_text,
    remove_folder,
    create_overwrite_writer,
    write_text,
)

# Also the fallback for existing tables whose layout does not specify a hash function.
_DEFAULT_KEY_HASH = "xxhash64"


class SnapshotTable:
    """A table of full snapshots in ``version=N`` directories; the latest committed one is current.

    A new snapshot is written alongside the current one and becomes visible only once complete.
    Each instance retains the last ``keep`` versions it wrote and never deletes other versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keep: int = 3,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keep = keep
        self._written: list[str] = []

    def version(self) -> int | None:
        """Return the current version, or None before the first commit."""
        return get_latest_complete_partition(self.spark, self.path, "version")

    def read(self) -> DataFrame:
        """Read the current snapshot. With a declared schema, it is empty until the first commit."""
        version = self.version()
        if version is not None:
            return self.spark.read.load(
                f"{self.path}/version={version}", "parquet", self.schema
            )
        if self.schema is None:
            raise FileNotFoundError(f"No finished version of the table {self.path}")
        return empty_table(self.spark, self.schema)

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``df`` as the current snapshot and return the stored copy.

        Passing ``version`` makes retries idempotent: the write is skipped if the table is already
        at or past that version.
        """
        current_version = self.version()
        next_version = 0 if current_version is None else current_version + 1
        if version is None or version >= next_version:
            version_dir = (
                f"{self.path}/version={next_version if version is None else version}"
            )
            create_overwrite_writer(df, version_dir).parquet(version_dir)
            self.schema = df.schema
            self._written.append(version_dir)
            while len(self._written) > self.keep:
                remove_folder(self.spark, self._written.pop(0))
        return self.read()


class KeyedTable:
    """A table that is hash-partitioned by key and updated through copy-on-write upserts.

    An upsert reads and rewrites only the affected partitions, as ``rows/version=N/part=P``. The new
    version becomes visible once the manifest in ``layout/version=N`` lists the current directory of
    every partition, so reading the table is a plain scan. The partition count is the session's
    shuffle partition count at the first commit. Directories written by this instance are deleted
    ``keep`` commits after they are replaced; other directories are never deleted.

    Changes replace existing rows with the same key, unless ``combine`` is given to merge them into
    one row. ``key_hash`` names the SQL hash function for a new table; existing tables keep theirs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "issue_key",
        schema: StructType | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        keep: int = 2,
        key_hash: str = _DEFAULT_KEY_HASH,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.key_hash = key_hash
        self.schema = schema
        self.combine = combine
        self.keep = keep
        self._written: set[str] = set()
        self._replaced: list[set[str]] = []

    def version(self) -> int | None:
        """Return the current version, or None before the first commit."""
        return get_latest_complete_partition(
            self.spark, f"{self.path}/layout", "version"
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. With a declared schema, it is empty until the first commit."""
        return self._scan(self._layout())

    def parts_with(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that the given keys hash to, pruning the rest."""
        layout = self._layout()
        partition_ids = keys_df.select(self._part(layout)).distinct().collect()
        return self._scan(layout[partition_id] for (partition_id,) in partition_ids)

    def create(self, df: DataFrame) -> None:
        """Write the initial version, unless the table already has one."""
        self.upsert(df, version=0)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes_df``, which is read multiple times. No-op if at or past ``version``."""
        current_version = self.version()
        if current_version is None:
            self._commit(changes_df, version or 0)
        elif version is None or version > current_version:
            existing_df = self.parts_with(changes_df)
            merged_df = changes_df
            if self.combine is not None:
                merged_df = self.combine(
                    existing_df.join(changes_df, self.key, "semi").unionByName(
                        changes_df
                    )
                )
            unchanged_df = existing_df.join(changes_df, self.key, "anti").select(
                *existing_df.columns
            )
            self._commit(
                unchanged_df.unionByName(merged_df), version or current_version + 1
            )

    def _layout(self) -> list[str | None]:
        """Return the current directory of each partition, with None for empty partitions."""
        version = self.version()
        if version is None:
            return [None] * shuffle_partitions(self.spark)
        manifest_path = f"{self.path}/layout/version={version}/parts.json"
        manifest = json.loads(read_text(self.spark, manifest_path))
        self.schema = StructType.fromJson(manifest["schema"])
        self.key_hash = manifest.get("key_hash", _DEFAULT_KEY_HASH)
        return manifest["parts"]

    def _part(self, layout: Sequence[str | None]) -> Column:
        hashed_key = F.call_function(self.key_hash, self.key)
        return F.pmod(hashed_key, len(layout)).cast("int").alias("part")

    def _scan(self, partition_dirs: Iterable[str | None]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"No finished version of the table {self.path}")
        if paths := [
            f"{self.path}/{directory}" for directory in partition_dirs if directory
        ]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return empty_table(self.spark, self.schema)

    def _commit(self, df: DataFrame, version: int) -> None:
        """Write the full contents of the affected partitions, then commit a new manifest."""
        layout = self._layout()
        data_dir = f"rows/version={version}"
        manifest_dir = f"layout/version={version}"
        partitioned_df = df.withColumn("part", self._part(layout)).hint(
            "rebalance", "part"
        )
        data_path = f"{self.path}/{data_dir}"
        create_overwrite_writer(partitioned_df, data_path).partitionBy("part").parquet(
            data_path
        )
        new_dirs = {
            n: f"{data_dir}/part={n}"
            for n in list_partition_values(self.spark, data_path, "part")
        }

        layout = [
            new_dirs.get(partition_id, old_dir)
            for partition_id, old_dir in enumerate(layout)
        ]
        manifest = {
            "parts": layout,
            "key_hash": self.key_hash,
            "schema": df.schema.jsonValue(),
        }
        write_text(
            self.spark, f"{self.path}/{manifest_dir}/parts.json", json.dumps(manifest)
        )
        write_success_marker(self.spark, f"{self.path}/{manifest_dir}")

        self._replaced.append(self._written.difference(layout))
        self._written = self._written.intersection(layout) | {
            manifest_dir,
            *new_dirs.values(),
        }
        if len(self._replaced) > self.keep:
            for expired_dir in self._replaced.pop(0):
                remove_folder(self.spark, f"{self.path}/{expired_dir}")


class AppendTable:
    """A table appended to in numbered batches, each stored in a ``batch=N`` directory.

    Writing a batch again overwrites it, so retries never create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None before the first commit."""
        return get_latest_complete_partition(self.spark, self.path, "batch")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the given batch and return the stored copy."""
        batch_dir = f"{self.path}/batch={batch_id}"
        create_overwrite_writer(df, batch_dir).partitionBy(*self.partition_by).parquet(
            batch_dir
        )
        return self.spark.read.schema(self.schema).parquet(batch_dir)

    def append_new(self, df: DataFrame, key: str, batch_id: int) -> None:
        """Append the given batch, excluding rows whose ``key`` exists in an earlier batch."""
        if self.last_batch() != batch_id:
            self.append(df.join(self.read(), key, "left_anti"), batch_id)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            return empty_table(self.spark, self.schema)
        schema_with_batch = StructType([*self.schema, StructField("batch", LongType())])
        batches_df = self.spark.read.schema(schema_with_batch).parquet(self.path)
        return batches_df.filter(F.col("batch") <= last_batch_id).drop("batch")
