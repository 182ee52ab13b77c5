"""Helpers for building small test inputs and comparing results."""

import csv
import io
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from backlog_gate.schemas import ISSUE_FIELDS, ISSUE_SCHEMA
from backlog_gate.sources.tracker import TABLE_SCHEMAS

LONG_TEXT = "The exporter times out on slow disks"


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[str], Column],
    inputs: Iterable,
    kind: str = "string",
) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = table(spark, f"i int, x {kind}", list(enumerate(inputs))).repartition(1)
    return [
        result
        for _, result in sorted(df.select("i", function("x").alias("y")).collect())
    ]


def issue(issue_key: str | None, **overrides: str | None) -> tuple:
    """Build a ten-field issue row from rankable defaults and any ``overrides``."""
    defaults = {
        "issue_key": issue_key,
        "priority": "Major",
        "created_ts": "1",
        "summary": LONG_TEXT,
    }
    return tuple((defaults | overrides).get(name) for name in ISSUE_FIELDS)


def make_issues_df(spark: SparkSession, *issues: tuple) -> DataFrame:
    """Create an issue export DataFrame with sequential row numbers."""
    numbered_rows = [(i, *fields) for i, fields in enumerate(issues, 1)]
    return table(spark, f"row_no long, {ISSUE_SCHEMA}", numbered_rows)


def make_export_csv(*issues: tuple) -> str:
    """Serialize the given issues as headerless CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(issues)
    return buffer.getvalue()


def make_scores_df(
    spark: SparkSession, *scores: tuple, kind: str = "double"
) -> DataFrame:
    """Create a DataFrame of ``(issue_key, c, s, v)`` scores with sequential row numbers."""
    schema = f"row_no long, issue_key string, c {kind}, s {kind}, v {kind}"
    return table(spark, schema, [(i, *row) for i, row in enumerate(scores, 1)])


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in rows(df, column)]


def read_json_documents(directory: str) -> list[dict]:
    """Recursively read all documents from the Spark JSON part files in a directory."""
    part_files = sorted(Path(directory).rglob("part-*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan tree."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute ``df`` and return the row count of each shuffle stage."""
    return list(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_executed_plan(df)
            ),
        )
    )


def run_sql(site_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a site's Parquet tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{site_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point noise."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in result.to_pylist()), key=_sort_key)
        for result in (actual.toArrow(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_within_rank_error(
    estimate: float, numbers: list, q: float, relative_error: float
) -> None:
    """Assert that a quantile estimate is within ``relative_error * n + 1`` of the target rank."""
    target_rank = q * len(numbers)
    tolerance = relative_error * len(numbers) + 1
    assert min(numbers) <= estimate <= max(numbers)
    assert sum(number < estimate for number in numbers) <= target_rank + tolerance
    assert sum(number <= estimate for number in numbers) >= target_rank - tolerance


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value: Any) -> tuple:
        if isinstance(value, list | dict):
            return (1, repr(value))
        if isinstance(value, float):
            return (1, round(value, 9))
        return (0,) if value is None else (1, value)

    return [value_key(value) for value in row]
