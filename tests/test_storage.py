"""Test scratch tables and the recovery of persistent tables from interrupted writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from backlog_gate import storage
from backlog_gate.execution import run_concurrently, repartition_small_scan
from backlog_gate.sources.snapshots import AppendTable, KeyedTable, SnapshotTable
from backlog_gate.sources.tables import write_per_k, write_table
from tests.helpers import get_file_mtimes, rows, table, values


def make_failing_df(spark):
    """Return a DataFrame that raises on its last row to simulate an interrupted job."""
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )


def make_session_without_checkpoint_dir(master: str):
    sc = SimpleNamespace(master=master, folder=None)
    sc.getCheckpointDir = lambda: sc.folder
    sc.setCheckpointDir = lambda path: setattr(sc, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_scratch_tables_use_checkpoint_dir_and_can_be_removed(spark, monkeypatch):
    retained_df = storage.materialize(spark.range(2))
    monkeypatch.setattr(storage, "_SCRATCH_NAME", f"{storage._SCRATCH_NAME}-other")
    temp_df = storage.materialize(spark.range(3))
    assert all(
        storage.get_checkpoint_dir(spark).split(":")[-1] in f
        for f in temp_df.inputFiles()
    )

    storage.remove_scratch(spark)
    assert not any(storage.exists(spark, file) for file in temp_df.inputFiles())
    assert values(retained_df, "id") == [0, 1]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_session_without_checkpoint_dir(master))


def test_local_session_reuses_default_checkpoint_dir():
    session = make_session_without_checkpoint_dir("local[8]")
    assert storage.get_checkpoint_dir(session) == storage.get_checkpoint_dir(session)


def test_write_table_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, out
):
    write_per_k(spark.range(3).selectExpr("id", "id AS k"), out)
    assert values(write_table(spark.range(1), out), "id") == [0]

    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_commit_preserves_previous_snapshot(spark, out):
    snapshots = SnapshotTable(spark, out)
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.commit(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        snapshots.commit(make_failing_df(spark))

    assert values(SnapshotTable(spark, out).read(), "id") == [0, 1]
    assert values(snapshots.commit(spark.range(3)), "id") == [0, 1, 2]
    assert values(snapshots.commit(spark.range(9), version=1), "id") == [0, 1, 2]


def test_retention_removes_only_versions_from_current_run(spark, out):
    SnapshotTable(spark, out).commit(spark.range(1))
    reopened = SnapshotTable(spark, out, keep=2)
    for _ in range(3):
        reopened.commit(spark.range(1))
    assert sorted(p.name for p in Path(out).iterdir()) == [
        "version=0",
        "version=2",
        "version=3",
    ]


@pytest.mark.parametrize("adds_up", [False, True])
def test_upsert_is_idempotent_and_replaces_or_combines_rows(spark, out, adds_up):
    def make_counts_df(keys, n):
        return table(spark, "n long, key long", [(n, key) for key in keys])

    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    def open_table():
        return KeyedTable(spark, out, "key", combine=sum_by_key if adds_up else None)

    expected = {}
    for version, keys in enumerate([range(30), [1], [1, 2], [2, 3, 40], [3, 4], [4]]):
        for _ in range(2):
            open_table().upsert(make_counts_df(keys, 10**version), version)
        expected |= {key: 10**version + adds_up * expected.get(key, 0) for key in keys}
        assert rows(open_table().read(), "key", "n") == sorted(expected.items())


def test_single_key_upsert_reads_and_writes_one_partition(spark, out, capsys):
    keyed_table = KeyedTable(spark, out, "id")
    single_key_df = spark.range(7, 8)
    keyed_table.create(spark.range(800))
    initial_mtimes = get_file_mtimes(out)
    initial_files = set(keyed_table.read().inputFiles())
    assert (
        len(initial_files),
        len(keyed_table.parts_with(single_key_df).inputFiles()),
    ) == (8, 1)

    keyed_table.upsert(single_key_df)
    assert initial_mtimes.items() <= get_file_mtimes(out).items()
    assert len(initial_files ^ set(keyed_table.read().inputFiles())) == 2
    keyed_table.read().explain()
    assert "Exchange" not in capsys.readouterr().out

    for _ in range(4):
        keyed_table.upsert(single_key_df)
    assert len(list(Path(out).glob("rows/*/part=*"))) == 8 + keyed_table.keep
    assert values(KeyedTable(spark, out, "id").read(), "id") == list(range(800))


def test_reopened_table_uses_original_partition_hash(spark, out):
    KeyedTable(spark, out, "id", key_hash="hash").create(spark.range(80))
    reopened = KeyedTable(spark, out, "id")
    reopened.upsert(spark.range(3))
    assert values(reopened.read(), "id") == list(range(80))


def test_layout_without_key_hash_defaults_to_xxhash64(spark, out):
    KeyedTable(spark, out, "id", key_hash="xxhash64").create(spark.range(80))
    layout_path = f"{out}/layout/version=0/parts.json"
    layout = json.loads(storage.read_text(spark, layout_path))
    del layout["key_hash"]
    storage.write_text(spark, layout_path, json.dumps(layout))

    reopened = KeyedTable(spark, out, "id", key_hash="hash")
    reopened.upsert(spark.range(3))
    assert values(reopened.read(), "id") == list(range(80))


def test_failed_upsert_leaves_table_readable(spark, out):
    keyed_table = KeyedTable(spark, out, "id")
    keyed_table.create(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        keyed_table.upsert(make_failing_df(spark))
    assert values(keyed_table.read(), "id") == [0, 1]

    keyed_table.create(spark.range(9))
    keyed_table.upsert(spark.range(1, 3))
    assert values(keyed_table.read(), "id") == [0, 1, 2]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, out):
    append_table = AppendTable(spark, out, spark.range(1).schema)
    assert append_table.read().isEmpty()
    append_table.append(spark.range(2), 0)
    append_table.append(spark.range(2), 0)
    append_table.append(spark.range(5, 9), 1)
    Path(out, "batch=1", "_SUCCESS").unlink()
    assert values(append_table.read(), "id") == [0, 1]

    for _ in range(2):
        append_table.append_new(spark.range(4), "id", 1)
    assert values(append_table.read(), "id") == [0, 1, 2, 3]


def test_concurrent_actions_preserve_result_order_and_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.job.description")
        )
    finally:
        sc.setJobDescription(None)
    assert results == [1, "nightly"]


def test_only_small_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(spark.range(0, 99, 1, 1), "id").rdd.getNumPartitions()
        == cores
    )
    large_df = spark.range(0, 99, 1, cores + 1)
    assert repartition_small_scan(large_df, "id") is large_df
