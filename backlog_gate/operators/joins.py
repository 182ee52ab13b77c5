"""Skew-tolerant joins that let adaptive query execution (AQE) split hot keys across tasks.

Spark splits a skewed join partition only when both inputs come directly from a shuffle, and never
on the nullable side of an outer join. No broadcast hints are used here: Spark broadcasts a side if
it is small enough, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that AQE can split hot keys in ``left``, or on either side of an inner join."""
    left = _mask_partitioning(left, join_keys)
    right = _mask_partitioning(right, join_keys)
    return _mask_partitioning(left.join(right, list(join_keys), how), join_keys)


def balanced_left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join so that AQE can split hot keys on either side. Both inputs are read twice."""
    unmatched_df = balanced_join(
        left, right.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return balanced_join(left, right, join_keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _mask_partitioning(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Wrap the join keys in a no-op expression to hide their partitioning from the planner.

    Otherwise the join would share its partitioning with an upstream or downstream aggregation or
    join on the same keys, which prevents AQE from splitting skewed partitions.
    """
    return df.withColumns({key: F.greatest(key, key) for key in join_keys})
