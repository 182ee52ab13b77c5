"""Aggregations that collect report rows into arrays and maps."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_gate.functions.values import ColumnOrName, as_column


def ordered_list(
    value: ColumnOrName, order_by: Sequence[ColumnOrName], where: Column | None = None
) -> Column:
    """Collect a group's values, including nulls, into an array sorted ascending by ``order_by``."""
    sort_keys = [as_column(key).alias(f"key_{i}") for i, key in enumerate(order_by)]
    entry = F.struct(*sort_keys, as_column(value).alias("value"))
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]


def frequency_list(
    item_col: str, count_col: str, where: Column | None = None
) -> Column:
    """Collect ``(item, count)`` structs into an array, most frequent first."""
    return ordered_list(
        F.struct(item_col, count_col), [F.negative(count_col), item_col], where
    )


def nonzero_counts(counts: dict[str, ColumnOrName]) -> Column:
    """Build a map from name to count, keeping only positive counts."""
    all_counts = F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values()))
    return F.map_filter(all_counts, lambda _, count: count > 0)
