"""Build each issue's text, filter it by minimum length, and report length statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import limit_fan_in
from backlog_gate.functions.nesting import ordered_list
from backlog_gate.functions.text import clean_text, has_min_length, text_length
from backlog_gate.operators.columns import source_order
from backlog_gate.operators.ordering import top_n_rows, prefilter_top_n
from backlog_gate.schemas import MIN_TEXT_LEN

EXAMPLE_COLUMNS = ("issue_key", "priority", "issue_type", "status", "text_len", "text")


def with_text(issues: DataFrame) -> DataFrame:
    """Add ``text`` and ``text_len`` unless they already exist.

    Only ``summary`` is used, because the export stores both the title and body in that field.
    """
    if "text_len" in issues.columns:
        return issues
    return issues.withColumn("text", clean_text()).withColumn(
        "text_len", text_length("text")
    )


def filter_min_length(issues: DataFrame, min_len: int = MIN_TEXT_LEN) -> DataFrame:
    """Keep the raw or processed issues whose text has at least ``min_len`` code points."""
    if "text_len" in issues.columns:
        return issues.filter(F.col("text_len") >= min_len)
    return issues.filter(has_min_length("summary", min_len))


def length_filter_counts(min_len: int = MIN_TEXT_LEN) -> list[Column]:
    """Return aggregates that count the length filter's input, output and removed rows."""
    return [
        F.count("*").alias("rows_before"),
        F.count_if(F.col("text_len") >= min_len).alias("rows_after"),
        F.count_if(F.col("text_len") < min_len).alias("removed_short_text"),
    ]


def describe_lengths() -> list[Column]:
    """Return aggregates for the mean, sample stddev, min, max and exact quartiles of ``text_len``.

    ``percentile`` keeps one counter per distinct length. Its buffer stays small because d distinct
    lengths require at least roughly d * d / 2 characters of input.
    """
    quartiles = F.percentile("text_len", [0.25, 0.5, 0.75])
    return [
        F.avg("text_len").alias("len_mean"),
        F.stddev_samp("text_len").alias("len_std"),
        F.min("text_len").alias("len_min"),
        *(quartiles[i].alias(f"len_p{25 * (i + 1)}") for i in range(3)),
        F.max("text_len").alias("len_max"),
    ]


def length_statistics(issues: DataFrame, min_len: int = MIN_TEXT_LEN) -> DataFrame:
    """Return one row with the length filter counts and the length distribution before filtering."""
    return limit_fan_in(with_text(issues)).agg(
        F.lit(min_len).alias("min_len"),
        *length_filter_counts(min_len),
        *describe_lengths(),
    )


def shortest_texts(issues: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` issues with the shortest text, ranked by ``place``.

    The minimum length filter is not applied.
    """
    order_cols = source_order(issues)
    candidates = prefilter_top_n(issues, "text_len", n)
    examples = with_text(candidates).select(*order_cols, *EXAMPLE_COLUMNS)
    sort_keys = ["text_len", F.asc_nulls_last("issue_key"), *order_cols]
    return top_n_rows(examples, sort_keys, n, "place").select(
        F.col("place").cast("int"), *examples.columns
    )


def text_report(issues: DataFrame, min_len: int = MIN_TEXT_LEN) -> DataFrame:
    """Build the nested length filter report from the unfiltered issues."""
    examples = shortest_texts(issues).agg(
        ordered_list(F.struct(*EXAMPLE_COLUMNS), ["place"])
    )
    stat_cols = {
        "count": "rows_before",
        "mean": "len_mean",
        "std": "len_std",
        "min": "len_min",
        "25%": "len_p25",
        "50%": "len_p50",
        "75%": "len_p75",
        "max": "len_max",
    }
    return length_statistics(issues, min_len).select(
        "rows_before",
        "rows_after",
        "removed_short_text",
        "min_len",
        F.struct(
            *(F.col(column).alias(key) for key, column in stat_cols.items())
        ).alias("text_len_describe"),
        examples.scalar().alias("removed_examples_shortest5"),
    )
