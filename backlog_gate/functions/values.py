"""Column expressions for raw values, including missing-value handling and numeric parsing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Strings that spreadsheets and data tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stricter than a cast, which also accepts "1d", "0x1p-1" and "inf".
_NUMBER = r"\A(?> *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *)\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def null_if_missing(
    text: ColumnOrName, markers: Sequence[str | Column] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null."""
    text = as_column(text)
    return F.when(~text.isin(*markers), text)


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, since Spark would otherwise sort them as numbers."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def to_number_lenient(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < math.inf), number)


def is_bad_number(text: ColumnOrName) -> Column:
    """Return whether a value is non-null but cannot be parsed as a number."""
    return F.isnotnull(text) & F.isnull(to_number_lenient(text))


def to_number_strict(text: ColumnOrName) -> Column:
    """Like `to_number_lenient`, but fail the query if a non-null value cannot be parsed."""
    parse_error = F.raise_error(F.concat(F.lit("Not a number: "), text))
    return F.when(F.isnotnull(text), F.coalesce(to_number_lenient(text), parse_error))


def fill_default(value: ColumnOrName, default: str = "Unknown") -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def safe_rate(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count / total``, or 0 if ``total`` is zero or either value is null."""
    return F.coalesce(F.try_divide(count, total), F.lit(0.0))


def source_stem(path: ColumnOrName) -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def folder_name(name: ColumnOrName) -> Column:
    """Return the name if it is safe to use as a directory name, otherwise its SHA-256 hash."""
    name = as_column(name)
    return F.when(name.rlike(r"\A[A-Za-z0-9_-]{1,60}\z"), name).otherwise(
        F.sha2(name, 256)
    )
