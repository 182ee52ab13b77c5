"""Exact interpolated quantiles of columns too large for a single task.

Spark's ``percentile`` collects every distinct value in one task, and ``percentile_approx`` doesn't
interpolate. A gate needs the exact value, because a score equal to its threshold passes. For the
same reason the position ``(n - 1) * q`` is computed without rounding.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from backlog_gate.execution import limit_fan_in
from backlog_gate.operators.ordering import running_totals

# Maximum number of values that a single task sorts per quantile.
MAX_BRACKET_SIZE = 250_000
SKETCH_ACCURACY = 10_000

# Bracket margin on each side, as a multiple of the sketch's rank error.
_SAFETY = 4


def exact_quantiles(
    df: DataFrame,
    quantiles: Iterable[tuple[str, float]],
    accuracy: int = SKETCH_ACCURACY,
    max_bracket_size: int = MAX_BRACKET_SIZE,
) -> dict[tuple[str, float], float | None]:
    """Return the quantile for each ``(column, q)``, ignoring nulls, or None if there are no values.

    An approximate quantile sketch brackets each quantile to 0.1% of the values. The next scan
    counts the values below the bracket and sorts only those inside it. If the bracket is still too
    large, it is narrowed with another sketch. This takes two scans for up to 250 million values and
    four for up to 250 billion. All quantiles share the scans, and no rows are shuffled.
    """
    if accuracy < 10 * _SAFETY or max_bracket_size < accuracy:
        raise ValueError(
            "These settings would never narrow a bracket enough to sort it."
        )
    brackets = [_Bracket(column, q, accuracy) for column, q in dict.fromkeys(quantiles)]
    results = {}
    while brackets:
        _narrow_brackets(df, brackets, accuracy)
        stats_row = df.selectExpr(
            *(b.contents(max_bracket_size) for b in brackets)
        ).first()
        for bracket, stats in zip(brackets, stats_row):
            if bracket.settle(stats):
                results[bracket.column, bracket.q] = bracket.quantile
        brackets = [b for b in brackets if (b.column, b.q) not in results]
    return results


def _narrow_brackets(
    df: DataFrame, brackets: Sequence["_Bracket"], accuracy: int
) -> None:
    """Narrow the brackets in place, computing one quantile sketch per distinct column and range."""
    percentiles = defaultdict(list)
    for bracket in brackets:
        percentiles[bracket.inside] += bracket.next_ends()
    sketches = [
        F.struct(
            F.count(F.expr(sql)), F.percentile_approx(F.expr(sql), fractions, accuracy)
        )
        for sql, fractions in percentiles.items()
    ]
    results = dict(zip(percentiles, limit_fan_in(df).agg(*sketches).first()))
    for bracket in brackets:
        n_inside, estimates = results[bracket.inside]
        bracket.narrow(
            n_inside, dict(zip(percentiles[bracket.inside], estimates or ()))
        )


@dataclass
class _Bracket:
    """An interval ``[low, high]`` containing the two values used to interpolate a quantile."""

    column: str
    q: float
    accuracy: int
    low: float = -math.inf
    high: float = math.inf
    n_values: int | None = None
    n_up_to_low: int = 0
    n_inside: int = 0
    quantile: float | None = None

    @property
    def position(self) -> Fraction:
        return max(self.n_values - 1, 0) * Fraction(str(self.q))

    @property
    def neighbours(self) -> tuple[int, int]:
        return math.floor(self.position), math.ceil(self.position)

    @property
    def inside(self) -> str:
        """SQL for values strictly between the bounds, so ties at a bound are never collected."""
        col = self.column
        return f"if({col} > double('{self.low}') AND {col} < double('{self.high}'), {col}, NULL)"

    def next_ends(self) -> tuple[float, float]:
        """Return the next, narrower bounds as percentiles (0 to 1) of the current bracket."""
        percentile = self.q
        if self.n_values is not None:
            percentile = float((self.position - self.n_up_to_low) / self.n_inside)
        margin = _SAFETY / self.accuracy
        return max(percentile - margin, 0.0), min(percentile + margin, 1.0)

    def narrow(self, n_inside: int, value_by_percentile: Mapping[float, float]) -> None:
        """Tighten the bounds to the sketch's estimates at the `next_ends` percentiles."""
        start, end = self.next_ends()
        if self.n_values is None:
            self.n_values = n_inside
        self.n_inside = n_inside
        # With fewer values, the margin would be smaller than the step between adjacent ranks.
        if n_inside >= self.accuracy:
            self.low = value_by_percentile[start] if start > 0 else self.low
            self.high = value_by_percentile[end] if end < 1 else self.high
            self.n_inside = math.ceil(n_inside * 2 * (_SAFETY + 1) / self.accuracy)

    def contents(self, max_size: int) -> str:
        """Build SQL for exact counts and, if the bracket is small enough, values to interpolate."""
        col = self.column
        low = f"double('{self.low}')"
        high = f"double('{self.high}')"
        up_to_low = f"count_if({col} <= {low})"
        values = ["NULL", "NULL"]
        if self.n_inside <= max_size:
            ordered = f"sort_array(collect_list({self.inside}))"
            values = [
                f"get({ordered}, try_cast({p} - {up_to_low} AS int))"
                for p in self.neighbours
            ]
        rank_bounds = f"count_if({col} < {low}), count_if({col} <= {high})"
        return f"struct({rank_bounds}, {up_to_low}, count({self.inside}), array({', '.join(values)}))"

    def settle(self, stats: Row) -> bool:
        """Update the bracket from the exact counts and return whether the quantile is resolved."""
        if self.n_values == 0:
            return True
        start, end, self.n_up_to_low, self.n_inside, candidates = stats
        if not all(start <= position < end for position in self.neighbours):
            raise RuntimeError(
                f"The values of {self.column} changed between two scans."
            )
        lower, upper = map(self._value_at, self.neighbours, candidates)
        if lower is None or upper is None:
            return False
        lower, upper = Fraction(lower), Fraction(upper)
        self.quantile = float(lower + (upper - lower) * (self.position % 1))
        return True

    def _value_at(self, position: int, candidate: float | None) -> float | None:
        if position < self.n_up_to_low:
            return self.low
        return candidate if position < self.n_up_to_low + self.n_inside else self.high


def grouped_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantile ``quantiles[X]`` of each column X per group, as ``X_q``, ignoring nulls.

    Scales to any number and size of groups: rows are aggregated into value counts, and cumulative
    counts locate the two values to interpolate. Groups with no non-null values are omitted.
    """
    counts = (
        df.unpivot(list(by), list(quantiles), "column", "value")
        .filter("value IS NOT NULL")
        .groupBy(*by, "column", "value")
        .agg(F.count("*").alias("n"))
    )

    def interpolate(column: str, q: float) -> Column:
        last_index = (F.col("total_n") - 1).cast("decimal(18, 0)")
        position = F.when(
            F.col("column") == column, last_index * F.lit(Decimal(str(q)))
        )
        lower = F.min(F.when(F.col("running_n") > F.floor(position), F.col("value")))
        upper = F.min(F.when(F.col("running_n") > F.ceil(position), F.col("value")))
        return lower + (upper - lower) * F.max(position % 1).cast("double")

    return (
        running_totals(counts, ["value"], ["n"], by=[*by, "column"])
        .groupBy(*by)
        .agg(
            *(
                interpolate(column, q).alias(f"{column}_q")
                for column, q in quantiles.items()
            )
        )
    )
