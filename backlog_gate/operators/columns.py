"""Column and schema utilities for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backlog_gate.errors import DataCheckError
from backlog_gate.functions.values import (
    MISSING_MARKERS,
    finite,
    null_if_missing,
    to_number_lenient,
)

# DataFrames are unordered, so readers record each row's source position in these columns.
_SOURCE_ORDER = ("file_id", "record_no", "row_no")


def source_order(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify a row and its position in the source."""
    return [name for name in _SOURCE_ORDER if name in df.columns]


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def missing_as_null(
    df: DataFrame, columns: Iterable[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value marker strings and non-finite floats in ``columns`` with null."""
    dtypes = dict(df.dtypes)
    marker_literals = [F.lit(marker) for marker in markers]
    cleaned_cols = {}
    for name in columns:
        if dtypes[name] == "string":
            cleaned_cols[name] = null_if_missing(df[quoted(name)], marker_literals)
        elif dtypes[name] in ("float", "double"):
            cleaned_cols[name] = finite(df[quoted(name)])
    return df.withColumns(cleaned_cols)


def number_in(df: DataFrame, column: str) -> Column:
    """Convert a string or numeric column to a finite double, or null for invalid values."""
    if dict(df.dtypes)[column] == "string":
        return to_number_lenient(column)
    return finite(F.col(column).cast("double"))


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `DataCheckError` if ``df`` is missing any of ``columns`` (case-sensitive)."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise DataCheckError(
            f"The {table_name} lacks the columns {missing_cols}; it has {df.columns}."
        )


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order. Unlike ``select``, name matching is case-sensitive."""
    require_columns(df, columns, "table")
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return positional_df.select(
        *(f"column_{df.columns.index(name)}" for name in columns)
    ).toDF(*columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that must be evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Generator
    output is never inlined, so these columns are produced by a single-row generator.
    """
    row_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    replaced_cols = [df[name] for name in columns if name in df.columns]
    extended_df = df.select("*", F.inline(F.array(row_struct)))
    return extended_df.drop(*replaced_cols) if replaced_cols else extended_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the query plan."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)
