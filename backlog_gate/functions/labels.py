"""Column expressions that derive labels from named conditions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_gate.functions.values import ColumnOrName


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(cond, name) for name, cond in conditions.items()), F.lit(otherwise)
    )


def all_matching_labels(
    conditions: Mapping[str, Column], separator: str = ";"
) -> Column:
    """Concatenate the names of all true conditions in order; empty string if none match."""
    return F.concat_ws(
        separator, *(F.when(cond, name) for name, cond in conditions.items())
    )


def missing_names(required: Sequence[str], present: ColumnOrName) -> Column:
    """Return the ``required`` names not in the ``present`` array, comma-separated and in order."""
    return F.array_join(F.array_except(F.lit(list(required)), present), ",")
