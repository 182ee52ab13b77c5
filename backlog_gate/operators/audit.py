"""Data quality checks for a scores table: missing values, value ranges and monotonicity.

A score that is monotonic in row order is likely a rank rather than an independent score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.operators.columns import missing_as_null, number_in
from backlog_gate.operators.signals import parse_scores, select_score_columns
from backlog_gate.schemas import SCORE_COLUMNS

# Each merge pass combines 2 ** 12 consecutive positions into one block.
_BLOCK_BITS = 12


def count_transitions(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Count increases and decreases between consecutive rows, returning one row per column.

    ``position_col`` must hold unique integers and may have gaps. Transitions to or from null are
    ignored, and empty input returns no rows.

    Rows are aggregated into blocks of consecutive positions, each storing its counts and its first
    and last values. Blocks are then merged hierarchically until one remains. No window partition
    exceeds 4,096 rows, and only the first pass needs a large shuffle.
    """
    blocks = df.select(
        F.col(position_col).cast("long").alias("position"),
        *(
            F.col(x).alias(f"{boundary}_{x}")
            for x in columns
            for boundary in ("first", "last")
        ),
        *(
            F.lit(0).alias(f"{direction}_{x}")
            for x in columns
            for direction in ("rises", "falls")
        ),
    )
    low, high = df.agg(
        F.zeroifnull(F.min(position_col)), F.zeroifnull(F.max(position_col))
    ).first()
    while (high - low) >> _BLOCK_BITS:
        blocks = _merge_blocks(
            blocks, columns, into=F.shiftright("position", _BLOCK_BITS)
        )
        low = low >> _BLOCK_BITS
        high = high >> _BLOCK_BITS
    merged_df = _merge_blocks(
        blocks, columns, into=F.shiftright(F.col("position") - low, _BLOCK_BITS)
    )
    transition_counts = [
        F.expr(
            f"struct('{x}' AS column_name, rises_{x} AS n_rises, falls_{x} AS n_falls)"
        )
        for x in columns
    ]
    return merged_df.select(F.inline(F.array(*transition_counts)))


def _merge_blocks(blocks: DataFrame, columns: Sequence[str], into: Column) -> DataFrame:
    """Merge blocks grouped by ``into``, adding the transitions across block boundaries."""
    block_window = Window.partitionBy("block").orderBy("position")
    aggregates = [
        F.expr(aggregate)
        for x in columns
        for aggregate in (
            f"min_by(first_{x}, position) AS first_{x}",
            f"max_by(last_{x}, position) AS last_{x}",
            f"sum(rises_{x}) + count_if(first_{x} > before_{x}) AS rises_{x}",
            f"sum(falls_{x}) + count_if(first_{x} < before_{x}) AS falls_{x}",
        )
    ]
    return (
        blocks.withColumn("block", into)
        .withColumns(
            {f"before_{x}": F.lag(f"last_{x}").over(block_window) for x in columns}
        )
        .groupBy("block")
        .agg(*aggregates)
        .withColumnRenamed("block", "position")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts for the key and scores, plus each score's non-numeric count and range."""
    numeric_exprs = {x: number_in(df, x) for x in SCORE_COLUMNS}
    numeric_exprs["issue_key"] = F.lit(None).cast("double")

    def build_profile(x: str) -> Column:
        n_not_numeric = (
            F.count(x) - F.count(f"number_{x}") if x in SCORE_COLUMNS else F.lit(None)
        )
        return F.struct(
            F.lit(x).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(x)).alias("n_missing"),
            n_not_numeric.cast("long").alias("n_not_numeric"),
            F.min(f"number_{x}").alias("min_value"),
            F.max(f"number_{x}").alias("max_value"),
        )

    return (
        df.withColumns({f"number_{x}": expr for x, expr in numeric_exprs.items()})
        .agg(
            F.array(*map(build_profile, ["issue_key", *SCORE_COLUMNS])).alias(
                "findings"
            )
        )
        .select(F.inline_outer("findings"))
    )


def score_audit(scores: DataFrame) -> DataFrame:
    """Return one row of audit metrics for the key and for each score column.

    ``row_no`` defines the row order. Scores may be strings or numbers. A score is ``monotonic`` if
    all its values are numeric and either non-increasing or non-decreasing. Raises only if a
    required column is missing.
    """
    cleaned_df = missing_as_null(
        select_score_columns(scores), ["issue_key", *SCORE_COLUMNS]
    )
    transition_counts = count_transitions(
        parse_scores(cleaned_df), SCORE_COLUMNS, "row_no"
    )
    score_metrics = {
        "n_rises": "coalesce(n_rises, 0)",
        "n_falls": "coalesce(n_falls, 0)",
        "monotonic": "n_missing + n_not_numeric = 0 AND coalesce(least(n_rises, n_falls), 0) = 0",
    }
    is_score = F.col("column_name") != "issue_key"
    return (
        profile_columns(cleaned_df)
        .join(F.broadcast(transition_counts), "column_name", "left")
        .withColumns(
            {name: F.when(is_score, F.expr(sql)) for name, sql in score_metrics.items()}
        )
    )
