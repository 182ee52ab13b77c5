"""Column expressions for cleaning, measuring and tokenizing issue text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_gate.functions.values import ColumnOrName, as_column

# Unicode whitespace plus the four ASCII separators: 29 characters, whereas "\s" matches only six.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Any whitespace run except a single plain space, which is the common case and needs no replacing.
_IRREGULAR_WHITESPACE = rf"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<! ))"

_TOKEN = r"[\p{L}\p{N}]+"


def to_text(value: ColumnOrName, fill_value: str = "nan") -> Column:
    """Cast to string, replacing nulls with ``fill_value`` so they still count in length reports."""
    return F.coalesce(as_column(value).cast("string"), F.lit(fill_value))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each whitespace run to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def clean_text(summary: ColumnOrName = "summary") -> Column:
    """Return the normalized summary text used to evaluate an issue."""
    return normalize_whitespace(to_text(summary))


def text_length(text: ColumnOrName) -> Column:
    """Return the length in code points, so an emoji counts once."""
    return F.char_length(text)


def has_min_length(summary: ColumnOrName, min_len: int) -> Column:
    """Check ``text_length(clean_text(summary)) >= min_len`` without building the cleaned text.

    A whitespace run counts as one character. Leading and trailing whitespace is ignored.
    """
    if min_len <= 0:
        return F.lit(True)
    space = WHITE_SPACE
    non_space = f"[^{WHITE_SPACE}]"
    pattern = (
        rf"\A{space}*+(?:{non_space}|{space}++){{{min_len - 1}}}+{space}*+{non_space}"
    )
    return to_text(summary).rlike(pattern)


def tokens(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), 0)


def has_tokens(text: ColumnOrName) -> Column:
    """Return whether the text contains a letter or digit."""
    return as_column(text).rlike(_TOKEN)


def squared_count_sum(token_list: ColumnOrName) -> Column:
    """Compute the sum of squared term frequencies within each row.

    Sorting makes equal tokens adjacent, and a token's n-th occurrence adds 2n - 1 to the sum.
    """

    def accumulate(acc: Column, token: Column) -> Column:
        n = F.when(token == acc["token"], acc["n"] + 1).otherwise(1)
        return F.struct(
            token.alias("token"), n.alias("n"), (acc["sum"] + 2 * n - 1).alias("sum")
        )

    initial = F.expr("struct('' AS token, 0L AS n, 0L AS sum)")
    return F.aggregate(F.sort_array(token_list), initial, accumulate)["sum"]
