"""Column expressions for splitting, validating and parsing CSV text.

Spark's CSV reader assumes one line ending per file and silently repairs bad quoting. Input files
mix line endings, and a malformed file must be quarantined as a whole, so record boundaries are
matched with regexes instead. Every quantifier is possessive, so matching takes linear time and
constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backlog_gate.functions.text import WHITE_SPACE
from backlog_gate.functions.values import ColumnOrName, as_column

# Quotes are escaped by doubling them; a backslash is a literal character.
QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

_QUOTED_FIELD_PREFIX = r'"(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'(?>{_QUOTED_FIELD_PREFIX}"|(?!")[^,\r\n]*)'
_EMPTY_FIELD = r'(?:,(?:"")?+)'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINES = rf"(?:{WHITE_SPACE}*[\r\n])?+(?!{WHITE_SPACE}*+\z)"


def _valid_record_pattern(width: int | None) -> str:
    """Build a regex for a correctly quoted record.

    If ``width`` is given, allow up to that many fields plus one trailing empty field.
    """
    if width is None:
        return rf"{_FIELD}(?:,{_FIELD})*+"
    return rf"{_FIELD}(?:,{_FIELD}){{0,{width - 1}}}+{_EMPTY_FIELD}?+"


def _next_record_pattern(width: int | None) -> str:
    """Build a regex that captures the next record if it is valid, or else the rest of the file."""
    valid_record = rf"{_valid_record_pattern(width)}(?={_EMPTY_FIELD}*+(?![^\r\n]))"
    return (
        rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}({valid_record}|(?s:.+)){_EMPTY_FIELD}*+"
    )


def split_records(text: ColumnOrName, width: int | None = None) -> Column:
    """Split CSV text into an array of records, dropping blank lines, line endings and extra commas.

    If a record is malformed, the last element holds the rest of the file from that record on.
    """
    return F.regexp_extract_all(text, F.lit(_next_record_pattern(width)), 1)


def first_record(text: ColumnOrName) -> Column:
    """Return the first record without splitting the whole file, or an empty string if none."""
    return F.regexp_extract(text, _next_record_pattern(None), 1)


def first_parse_error(records: ColumnOrName, width: int | None = None) -> Column:
    """Return the first parse error in the output of `split_records`, or null if there is none."""
    last = F.try_element_at(records, F.lit(-1))
    error = (
        F.when(
            last.rlike(rf'\A(?:{_FIELD},)*+{_QUOTED_FIELD_PREFIX}"[^,\r\n]'),
            "text_after_quote",
        )
        .when(
            last.rlike(rf"\A(?:{_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z"), "unclosed_quote"
        )
        .otherwise("extra_field")
    )
    return F.when(~last.rlike(rf"\A{_valid_record_pattern(width)}\z"), error)


def is_short_record(record: Column, width: int) -> Column:
    """Return whether a valid record has fewer than ``width`` fields."""
    return ~record.rlike(rf"\A(?:{_FIELD},){{{width - 1}}}+")


def parse_record(record: ColumnOrName, schema: str) -> Column:
    """Parse a valid record into a struct with the given schema. Missing fields become null."""
    record = as_column(record)
    # Quote a leading U+FEFF, which Spark would treat as a byte-order mark in a task's first record.
    first_field = F.substring_index(record, ",", 1)
    quoted_record = F.overlay(
        record, _quote_field(first_field), 1, F.length(first_field)
    )
    record = F.when(record.startswith("\ufeff"), quoted_record).otherwise(record)
    return F.from_csv(record, schema, {**QUOTING, "lineSep": "\n"})


def split_fields(record: Column) -> Column:
    """Split a valid record into an array of unquoted fields when the column count is unknown."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def join_fields(fields: ColumnOrName) -> Column:
    """Join an array of fields into a CSV record, quoting every non-null field."""
    return F.array_join(F.transform(fields, _quote_field), ",", "")


def _quote_field(field: Column) -> Column:
    quote = F.lit('"')
    return F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
