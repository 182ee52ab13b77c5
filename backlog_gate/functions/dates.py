"""UTC day and week expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_gate.functions.values import ColumnOrName

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(F.floor(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return F.date_sub(F.next_day(utc_day(F.unix_seconds(timestamp)), "Monday"), 7)
