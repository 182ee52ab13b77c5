"""Column expressions for classifying, validating and ordering issues."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_gate.functions.text import has_min_length
from backlog_gate.functions.values import (
    ColumnOrName,
    as_column,
    fill_default,
    to_number_lenient,
)
from backlog_gate.schemas import MIN_TEXT_LEN, PRIORITIES


def priority_ordinal(
    priority: ColumnOrName = "priority", order: Sequence[str] = PRIORITIES
) -> Column:
    """Return the priority's 1-based position in ``order``, or null if there is no exact match."""
    priority = as_column(priority)
    return F.coalesce(
        *(F.when(priority == name, rank) for rank, name in enumerate(order, 1))
    )


def issue_class(issue_type: ColumnOrName = "issue_type") -> Column:
    """Return the issue's scoring class: its type, or "Unknown" if the type is null."""
    return fill_default(issue_type)


def sort_key_violations(priorities: Sequence[str] = PRIORITIES) -> dict[str, Column]:
    """Return the conditions that make an issue's priority sort key invalid, keyed by name."""
    return {
        "unknown_priority": F.isnull(priority_ordinal(order=priorities)),
        "bad_created_ts": F.isnull(to_number_lenient("created_ts")),
    }


def ranking_violations(min_len: int = MIN_TEXT_LEN) -> dict[str, Column]:
    """Return all conditions that exclude an issue from the ranking, in pipeline stage order."""
    return {"short_text": ~has_min_length("summary", min_len), **sort_key_violations()}


def version_order() -> Column:
    """Return a sort key that orders an issue's versions from oldest to newest.

    Versions sort by ``updated_ts``, with unparseable timestamps first. Nulls sort first in a
    struct, so on a tie an update (``update_id``) is newer than an exported row (``row_no``), and
    the later of two updates or rows takes precedence.
    """
    return F.struct(
        to_number_lenient("updated_ts").alias("changed_at"), "update_id", "row_no"
    )
