"""Parse multiple CSV files at once, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.csv import first_parse_error, split_fields, split_records
from backlog_gate.operators.columns import with_columns_evaluated_once


def parse_stage_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``csv_text`` with its parsed ``header``, ``records`` and ``n_rows``.

    Each record is an array of fields. A malformed file has its error in ``fault`` and, like an
    empty file, has no columns or records. Spark's CSV reader is not used because it would apply
    the first file's header to every file.
    """
    parsed = with_columns_evaluated_once(files, lines=split_records("csv_text"))
    parsed = with_columns_evaluated_once(
        parsed, rows=F.transform("lines", split_fields)
    )

    header = F.get("rows", 0)
    has_extra_fields = F.exists(
        "rows",
        lambda row: F.array_join(F.slice(row, F.size(header) + 1, F.size(row)), "")
        != "",
    )
    validated = with_columns_evaluated_once(
        parsed,
        fault=F.coalesce(
            first_parse_error("lines"), F.when(has_extra_fields, "extra_field")
        ),
    )

    is_readable = F.expr("fault IS NULL AND size(rows) > 0")
    return validated.select(
        *(name for name in files.columns if name != "csv_text"),
        "fault",
        F.when(is_readable, header).otherwise(F.array()).alias("header"),
        F.when(is_readable, F.slice("rows", 2, F.size("rows")))
        .otherwise(F.array())
        .alias("records"),
        F.when(is_readable, F.size("rows") - 1)
        .otherwise(0)
        .cast("long")
        .alias("n_rows"),
    )


def column_index(name: Column) -> Column:
    """Return the zero-based index of the first ``name`` in a file's header, or -1 if absent."""
    return (F.array_position("header", name) - 1).cast("int")


def column_values(index: Column) -> Column:
    """Return one column of a file as an array, with nulls for records that have too few fields."""
    return F.transform("records", lambda record: F.get(record, index))
