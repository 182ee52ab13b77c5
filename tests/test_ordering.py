"""Test distributed row numbering, running totals and quantiles against plain Python results."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backlog_gate.operators import ordering
from backlog_gate.operators.ordering import (
    top_n_rows,
    first_rows_per_group,
    number_rows,
    number_wide_rows,
    running_totals,
    normalize_ks,
)
from backlog_gate.operators.quantiles import exact_quantiles, grouped_quantiles
from tests.helpers import rows, table

pytestmark = pytest.mark.usefixtures("many_partitions")

GROUPS = ["hot"] * 6 + ["a", "b", None]


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return ``(grp, value, id)`` rows skewed towards one group and one value."""
    rng = random.Random(2)
    return [
        (rng.choice(GROUPS), rng.choice([5, 5, rng.randrange(50)]), i)
        for i in range(3000)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return table(spark, "grp string, value long, id long", skewed_rows).repartition(5)


def quantile(values, q: float) -> float | None:
    sorted_values = sorted(Fraction(value) for value in values if value is not None)
    if not sorted_values:
        return None
    position = (len(sorted_values) - 1) * Fraction(str(q))
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return float(lower + (upper - lower) * (position % 1))


def test_row_numbers_are_consecutive_across_range_partitions(skewed, skewed_rows):
    expected = [
        row[2] for row in sorted(skewed_rows, key=lambda row: (-row[1], row[2]))
    ]
    numbered_df = number_rows(skewed, [F.desc("value"), "id"], "n")
    assert rows(numbered_df, "n", "id") == list(enumerate(expected, 1))


def test_number_wide_rows_matches_number_rows_with_balanced_partitions(skewed):
    df = skewed.withColumn(
        "value", F.expr("(value - 5) / if(id % 2 = 0, 3e300, -3e300)")
    )
    order_by = ["grp", "value", "id"]
    numbered_df = number_wide_rows(df, order_by, "n")
    assert rows(numbered_df) == rows(
        number_rows(df, list(map(F.asc_nulls_last, order_by)), "n")
    )
    assert (
        max(n for _, n in numbered_df.groupBy(F.spark_partition_id()).count().collect())
        < 750
    )


def test_two_level_top_n_matches_single_level(skewed, monkeypatch):
    single_level_rows = rows(top_n_rows(skewed, ["value", "id"], 70, "n"))
    monkeypatch.setattr(ordering, "has_many_files", lambda _: True)
    assert rows(top_n_rows(skewed, ["value", "id"], 70, "n")) == single_level_rows


def test_distributed_top_n_matches_single_task(skewed, monkeypatch):
    single_task_rows = rows(top_n_rows(skewed, ["value", "id"], 700, "n"))
    monkeypatch.setattr(ordering, "SMALL_TOP_N", 10)
    assert len(single_task_rows) == 700
    assert rows(top_n_rows(skewed, ["value", "id"], 700, "n")) == single_task_rows


@pytest.mark.parametrize("n", [3, 1500])
def test_first_rows_per_group(skewed, skewed_rows, n):
    expected = [
        (row[2], rank)
        for group in set(GROUPS)
        for rank, row in enumerate(
            sorted(r for r in skewed_rows if r[0] == group)[:n], 1
        )
    ]
    top_n_df = first_rows_per_group(
        skewed, ["grp"], ["value", "id"], n, "place", ["id"]
    )
    assert rows(top_n_df, "id", "place") == sorted(expected)


def test_running_totals_span_partitions_and_reset_per_group(skewed, skewed_rows):
    expected = []
    for group in set(GROUPS):
        amounts, ids = zip(*(row[1:] for row in skewed_rows if row[0] == group))
        expected += [
            (i, total, sum(amounts)) for i, total in zip(ids, accumulate(amounts))
        ]
    totals_df = running_totals(skewed, ["id"], ["value"], by=["grp"])
    assert rows(totals_df, "id", "running_value", "total_value") == sorted(expected)


@pytest.mark.parametrize("ks", [[], [0], [5, -1]])
def test_set_sizes_must_be_positive(ks):
    with pytest.raises(ValueError, match="positive"):
        normalize_ks(ks)


@pytest.mark.parametrize(
    ("accuracy", "max_bracket_size"), [(10_000, 250_000), (1000, 1000), (40, 40)]
)
def test_quantiles_are_exact_for_any_accuracy_and_bracket_size(
    spark, accuracy, max_bracket_size
):
    rng = random.Random(4)
    data = [
        (
            rng.lognormvariate(0, 5),
            rng.choice([0.5, 0.5, -0.0, 0.0, rng.random()]),
            0.25 + i * 1e-15,
            rng.choice([None, rng.random()]),
            None,
        )
        for i in range(20_001)
    ]
    columns = dict(zip(["wide", "tied", "dense", "gappy", "void"], zip(*data)))
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), data
    ).repartition(7)
    targets = [(name, q) for name in columns for q in (0, 0.00001, 0.1, 1 / 3, 0.9, 1)]
    assert exact_quantiles(df, targets, accuracy, max_bracket_size) == {
        (name, q): quantile(columns[name], q) for name, q in targets
    }


def test_quantile_at_integer_position_is_not_interpolated(spark):
    # In floating point, 100 * 0.07 is slightly greater than 7.
    df = table(spark, "grp int, x double", [(0, float(i)) for i in range(101)])
    assert exact_quantiles(df, [("x", 0.07)]) == {("x", 0.07): 7.0}
    assert rows(grouped_quantiles(df, ["grp"], {"x": 0.07})) == [(0, 7.0)]


@given(
    values=st.lists(
        st.none() | st.floats(allow_nan=False, allow_infinity=False), max_size=90
    ),
    q=st.floats(0, 1),
)
def test_exact_quantiles_of_arbitrary_doubles(spark, values, q):
    df = table(spark, "x double", [(value,) for value in values])
    assert exact_quantiles(df, [("x", q)], 40, 40) == {("x", q): quantile(values, q)}


def test_quantiles_per_group(skewed, skewed_rows):
    actual = grouped_quantiles(skewed, ["grp"], {"value": 0.9, "id": 1 / 3}).collect()
    assert {row.grp for row in actual} == set(GROUPS)
    for row in actual:
        amounts, ids = zip(*(r[1:] for r in skewed_rows if r[0] == row.grp))
        assert row[1:] == pytest.approx((quantile(amounts, 0.9), quantile(ids, 1 / 3)))
