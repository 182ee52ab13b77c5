"""Profile a raw export: row counts, null counts, frequent values and duplicate keys.

Profiles are computed in long format (``section, item, n``) and nested only for reporting. Every
step accepts ``by`` columns, so that one run can profile each project separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import limit_fan_in
from backlog_gate.functions.nesting import frequency_list, ordered_list
from backlog_gate.operators.columns import source_order, union_all
from backlog_gate.operators.ordering import first_rows_per_group
from backlog_gate.schemas import ISSUE_FIELDS
from backlog_gate.storage import materialize

PREVIEW_COLUMNS = tuple(
    f for f in ISSUE_FIELDS if f not in ("internal_id", "description")
)


def key_counts(key: str) -> dict[str, Column]:
    """Return aggregates that count rows, distinct keys and duplicates (including null keys)."""
    return {
        "rows": F.count("*"),
        f"unique_{key}s": F.count_distinct(key),
        f"duplicate_{key}s": F.count("*") - F.count_distinct(key),
    }


def null_counts(columns: Sequence[str]) -> dict[str, Column]:
    """Return aggregates that count the nulls in each column."""
    return {column: F.count_if(F.isnull(column)) for column in columns}


def _aggregate_sections(
    df: DataFrame, by: Sequence[str], **sections: dict[str, Column]
) -> DataFrame:
    """Compute each section's named aggregates in a single scan, as ``section, item, n`` rows."""
    metrics = [
        F.struct(
            F.lit(section).alias("section"), F.lit(item).alias("item"), n.alias("n")
        )
        for section, aggregates in sections.items()
        for item, n in aggregates.items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*metrics).alias("cells"))
        .select(*by, F.inline_outer("cells"))
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value, with one section per column."""
    return (
        df.unpivot(list(by), list(columns), "section", "item")
        .filter("item IS NOT NULL")
        .groupBy(*by, "section", "item")
        .agg(F.count("*").alias("n"))
    )


def top_values(counts: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Keep the ``n`` most frequent `value_counts` per column, breaking ties by ascending value."""
    order = [F.desc("n"), "item"]
    return first_rows_per_group(
        counts, [*by, "section"], order, n, "place", ["item"]
    ).drop("place")


def profile_counts(issues: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute an export's full profile in long format, without filtering or deduplicating rows."""
    full_count_cols = [column for column in ("priority", "project") if column not in by]
    # Grouping columns are also profiled, so group by temporary aliases.
    aliases = {f"group_{column}": column for column in by}
    aliased = issues.withColumns(
        {alias: F.col(column) for alias, column in aliases.items()}
    )
    top_n_cols = ["issue_type", "status"]
    group_cols = list(aliases)
    counts = materialize(
        value_counts(aliased, [*full_count_cols, *top_n_cols], group_cols)
    )
    sections = [
        _aggregate_sections(
            aliased,
            group_cols,
            total=key_counts("issue_key"),
            missing=null_counts(ISSUE_FIELDS),
        ),
        counts.filter(F.col("section").isin(full_count_cols)),
        top_values(counts.filter(F.col("section").isin(top_n_cols)), by=group_cols),
    ]
    return union_all(sections).withColumnsRenamed(aliases)


def nest_profile(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `profile_counts` into one row per group, with ordered arrays of ``(item, n)``."""

    def in_section(name: str) -> Column:
        return F.col("section") == name

    def get_total(item: str) -> Column:
        return F.max(F.when(in_section("total") & (F.col("item") == item), F.col("n")))

    field_order = F.array_position(F.lit(list(ISSUE_FIELDS)), F.col("item"))
    missing_counts = ordered_list(
        F.struct("item", "n"), [field_order], in_section("missing")
    )
    output_names = {
        "priority": "priority_counts",
        "issue_type": "issue_type_top10",
        "status": "status_top10",
        "project": "project_counts",
    }
    return counts.groupBy(*by).agg(
        get_total("rows").alias("n_rows"),
        get_total("unique_issue_keys").alias("unique_issue_keys"),
        get_total("duplicate_issue_keys").alias("duplicate_issue_keys"),
        missing_counts.alias("missing_per_column"),
        *(
            frequency_list("item", "n", in_section(column)).alias(name)
            for column, name in output_names.items()
            if column not in by
        ),
    )


def profile_report(counts: DataFrame) -> DataFrame:
    """Build the nested report for an entire export from its `profile_counts`."""
    return nest_profile(counts).select(
        F.col("n_rows").alias("rows"),
        F.lit(list(ISSUE_FIELDS)).alias("columns"),
        F.map_from_entries("missing_per_column").alias("missing_per_column"),
        F.map_from_entries("issue_type_top10").alias("issue_type_counts_top10"),
        F.map_from_entries("priority_counts").alias("priority_counts"),
        F.map_from_entries("status_top10").alias("status_counts_top10"),
        F.map_from_entries("project_counts").alias("project_counts"),
        "unique_issue_keys",
        "duplicate_issue_keys",
    )


def preview(issues: DataFrame, n: int = 50) -> DataFrame:
    """Return the first ``n`` issues in source order, for manual inspection."""
    return (
        limit_fan_in(issues)
        .orderBy(*source_order(issues))
        .limit(n)
        .select(*PREVIEW_COLUMNS)
    )


def duplicate_keys(issues: DataFrame) -> DataFrame:
    """Count the rows, distinct versions and distinct priorities of each duplicate key.

    A single version means the rows are harmless exact duplicates. Long text fields are compared by
    their SHA-256 digests to avoid shuffling the text.
    """
    versions = (
        issues.filter("issue_key IS NOT NULL")
        .withColumns(
            {field: F.sha2(field, 256) for field in ("summary", "description")}
        )
        .groupBy(*ISSUE_FIELDS)
        .agg(
            F.count("*").alias("n"),
            F.min("row_no").alias("first"),
            F.max("row_no").alias("last"),
        )
    )
    key_stats = versions.groupBy("issue_key").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_distinct("priority").alias("n_priorities"),
        F.min("first").alias("first_row_no"),
        F.max("last").alias("last_row_no"),
    )
    return key_stats.filter("n_rows > 1")
