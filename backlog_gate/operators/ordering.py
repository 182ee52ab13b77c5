"""Row numbers, running totals and top-N selection that never sort a table or group in one task."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from backlog_gate.execution import (
    cached,
    has_many_files,
    limit_fan_in,
    shuffle_partitions,
)
from backlog_gate.functions.values import ColumnOrName
from backlog_gate.storage import materialize

# The largest top-N that is merged and numbered in a single task.
SMALL_TOP_N = 2_000
_MERGE_TASKS = 1_000


def normalize_ks(ks: Iterable[int]) -> list[int]:
    """Return the distinct top-K sizes in ascending order. Raise if empty or if any is below 1."""
    sizes = sorted(set(ks))
    if not sizes or sizes[0] < 1:
        raise ValueError(
            f"Set sizes must be positive, and at least one is needed: {sizes}"
        )
    return sizes


def explode_by_k(
    df: DataFrame, ks: Iterable[int], position_col: str | None = None
) -> DataFrame:
    """Repeat each row for every ``k``, keeping only ``position_col <= k`` if a column is given."""
    exploded = df.drop("k").select(F.explode(F.lit(normalize_ks(ks))).alias("k"), "*")
    return exploded if position_col is None else exploded.filter(f"{position_col} <= k")


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Assign global row numbers 1..N by ``order``, which should have no ties among distinct rows.

    The table is range-partitioned and each partition is numbered independently. Partitioning on
    the full sort key avoids skew when most rows share its leading columns. The partitions are
    materialized before counting, because a second sort could choose different boundaries. Only one
    count per partition is collected to the driver.
    """
    partitioned = materialize(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    range_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][0] + 1 if range_stats else 1)
    next_row_number = 1
    for partition_id, first_id, n_rows in range_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    offset = F.get(_long_array(offsets), "_range")
    return partitioned.withColumn(name, F.col("_id") + offset).drop("_range", "_id")


def number_wide_rows(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """Like `number_rows` by ``columns`` (ascending, nulls last), but without materializing rows.

    Partition boundaries and counts are computed from the sort columns alone. Rows are then assigned
    to partitions using these fixed boundaries, so task retries produce the same row numbers.
    ``df`` is scanned twice.
    """
    dtypes, key_fields = dict(df.dtypes), []
    for column in columns:
        # Binary sorts like string, and lets bounds with arbitrary bytes round-trip through JSON.
        value = (
            F.col(column).cast("binary")
            if dtypes[column] == "string"
            else F.col(column)
        )
        key_fields += [F.isnull(column), value]
    keyed = df.withColumn("_key", F.struct(*key_fields))

    with cached(keyed.select("_key")) as keys:
        partitioned_keys = keys.repartitionByRange(
            shuffle_partitions(df.sparkSession), "_key"
        )
        by_range = partitioned_keys.withColumn(
            "_range", F.spark_partition_id()
        ).groupBy("_range")
        range_stats = sorted(
            by_range.agg(F.to_json(F.min("_key")), F.count("*")).collect()
        )
    bounds_json = F.lit(f"[{','.join(min_key for _, min_key, _ in range_stats)}]")
    bounds = F.from_json(bounds_json, ArrayType(keys.schema["_key"].dataType))
    offsets = accumulate((size for *_, size in range_stats), initial=1)

    assigned = keyed.withColumn("_range", F.lit(0))
    low = F.col("_range")
    for bit in reversed(range(len(range_stats).bit_length())):
        in_upper_half = F.get(bounds, low + 2**bit) <= F.col("_key")
        assigned = assigned.withColumn(
            "_range", F.when(in_upper_half, low + 2**bit).otherwise(low)
        )
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    row_number = (
        F.get(_long_array(offsets), "_range") + F.monotonically_increasing_id() % 2**33
    )
    return (
        assigned.drop("_key")
        .repartitionById(max(len(range_stats), 1), "_range")
        .sortWithinPartitions(*map(F.asc_nulls_last, columns))
        .withColumn(name, row_number)
        .drop("_range")
    )


def _long_array(numbers: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{n}L' for n in numbers)})")


def top_n_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1.

    A small ``n`` avoids a global sort. For inputs with many files, the partial top-N results are
    merged in two stages, so that no single task reads all of them.
    """
    if n > SMALL_TOP_N:
        return number_rows(df, order, name).filter(F.col(name) <= n)
    if has_many_files(df):
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("_bundle").orderBy(*order)
        )
        bucketed = df.withColumn("_bundle", F.spark_partition_id() % _MERGE_TASKS)
        df = bucketed.withColumn("_place", rank_in_bucket).filter(f"_place <= {n}")
        df = df.drop("_bundle", "_place")
    top_rows = (
        limit_fan_in(df)
        .orderBy(*order)
        .limit(n)
        .coalesce(1)
        .sortWithinPartitions(*order)
    )
    return top_rows.withColumn(name, F.monotonically_increasing_id() + 1)


def prefilter_top_n(stored_df: DataFrame, column: str, n: int) -> DataFrame:
    """Filter a stored table to the candidates for its first ``n`` rows by ``column``.

    The n-th value is found by reading only that column, then used as a pushdown filter so the scan
    can skip row groups above the cutoff. Only integer columns are filtered this way.
    """
    if dict(stored_df.dtypes).get(column) not in ("int", "bigint"):
        return stored_df
    top_rows = top_n_rows(stored_df.select(column).dropna(), [column], n, "position")
    cutoff_row = top_rows.filter(F.col("position") == n).first()
    return (
        stored_df.filter(F.col(column) <= cutoff_row[column])
        if cutoff_row
        else stored_df
    )


def first_rows_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    name: str,
    row_id: Sequence[str],
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1.

    To handle skew, each group is salted by a hash of ``row_id`` into as many buckets as there are
    shuffle partitions, and each bucket keeps its top ``n``. The final ranking task reads only these
    candidates, regardless of group size.
    """
    salt = F.pmod(F.xxhash64(*row_id), shuffle_partitions(df.sparkSession))

    def keep_top_n(rows: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn(name, row_number).filter(f"{name} <= {n}")

    return keep_top_n(keep_top_n(df, *by, salt), *by)


def running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each value column X, add ``running_X`` (inclusive cumulative sum) and ``total_X``.

    Sums are computed per ``by`` group, and ``order`` must have no ties. As in `number_rows`, the
    table is materialized in balanced range partitions, so a large group spans many of them. Each
    partition of a group is then summed independently, starting from an offset row that holds the
    sum of the preceding partitions.
    """
    by = list(by) or ["_only_group"]
    partitioned = materialize(
        df.withColumn("_only_group", F.lit(0))
        .repartitionByRange(*by, *order)
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = partitioned.groupBy("_range", *by).agg(
        F.lit(True).alias("_opening"),
        *(F.sum(F.sum(x)).over(preceding_window).alias(x) for x in value_cols),
        *(F.sum(F.sum(x)).over(full_window).alias(f"total_{x}") for x in value_cols),
    )

    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(F.desc("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"running_{x}": F.sum(x).over(running_window) for x in value_cols}
    totals |= {
        f"total_{x}": F.first(f"total_{x}").over(running_window) for x in value_cols
    }
    return (
        partitioned.unionByName(offset_rows, allowMissingColumns=True)
        # Assign one range per task. Hash partitioning would distribute the ranges unevenly.
        .repartitionById(shuffle_partitions(df.sparkSession), "_range")
        .withColumns(totals)
        .filter("_opening IS NULL")
        .drop("_only_group", "_range", "_opening")
    )
