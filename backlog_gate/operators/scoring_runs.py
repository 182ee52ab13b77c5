"""Validate and merge the CSV files produced by multiple scoring runs.

Every function takes a DataFrame of files with columns ``file_id, run_id, kind, csv_text``.
Per-file checks require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.labels import missing_names, first_matching_label
from backlog_gate.functions.values import (
    is_bad_number,
    null_if_missing,
    to_number_lenient,
)
from backlog_gate.operators.columns import with_columns_evaluated_once
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.signals import merge_signals
from backlog_gate.operators.stage_files import (
    column_index,
    column_values,
    parse_stage_files,
)
from backlog_gate.schemas import SCORE_FILE_COLUMNS, SIGNALS, Signal
from backlog_gate.storage import materialize

_SIGNAL_KINDS = [signal.name for signal in SIGNALS]


def _parse_files_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    return parse_stage_files(files.filter(F.col("kind").isin(*kinds)))


def superseded_files(files: DataFrame) -> DataFrame:
    """Return files superseded by a later file of the same run and kind. Only IDs are shuffled."""
    file_ids = files.select("run_id", "kind", "file_id")
    latest_ids = file_ids.groupBy("run_id", "kind").agg(
        F.max("file_id").alias("superseded_by")
    )
    return balanced_join(file_ids, latest_ids, ["run_id", "kind"]).filter(
        "file_id < superseded_by"
    )


def latest_files(files: DataFrame, superseded: DataFrame | None = None) -> DataFrame:
    """Keep the latest file per run and kind, optionally reusing materialized `superseded_files`."""
    if superseded is None:
        superseded = materialize(superseded_files(files))
    return files.join(superseded.select("file_id"), "file_id", "left_anti")


def preflight_files(files: DataFrame) -> DataFrame:
    """Report the missing required columns for each scorer input file and scorer."""
    missing_by_scorer = F.map_from_arrays(
        F.lit(_SIGNAL_KINDS),
        F.array(
            *(
                missing_names(sorted(signal.required_inputs), "header")
                for signal in SIGNALS
            )
        ),
    )
    return (
        _parse_files_by_kind(files, "scorer_input")
        .select("file_id", "run_id", "n_rows", missing_by_scorer.alias("lacking"))
        .withColumn("file_ok", F.array_join(F.map_values("lacking"), "") == "")
        .select("*", F.explode_outer("lacking").alias("scorer", "missing_columns"))
        .select("file_id", "scorer", "run_id", "n_rows", "missing_columns", "file_ok")
    )


def _score_column(signal: Signal) -> Column:
    """Return the signal's first accepted name found in the header, regardless of header order."""
    return F.get(F.array_intersect(F.lit(list(signal.accepted_names)), "header"), 0)


def signal_status(files: DataFrame) -> DataFrame:
    """Classify each run's signals as ``reusable``, ``unusable`` or ``to_compute``.

    ``files`` must be the output of `latest_files`. ``problem`` states why a signal can't be reused.
    """
    score_column = F.coalesce(
        *(F.when(F.col("kind") == s.name, _score_column(s)) for s in SIGNALS)
    )
    problem = first_matching_label(
        {
            "broken_file": F.isnotnull("fault"),
            "empty_file": F.size("header") == 0,
            "no_req_id_column": ~F.array_contains("header", "req_id"),
            "no_score_column": F.isnull("score_column"),
        }
    )
    signal_files = (
        _parse_files_by_kind(files, *_SIGNAL_KINDS)
        .withColumn("score_column", score_column)
        .withColumns({"signal_name": F.col("kind"), "problem": problem})
    )
    expected = files.select("run_id").distinct()
    expected = expected.withColumn("signal_name", F.explode(F.lit(_SIGNAL_KINDS)))
    status = first_matching_label(
        {"to_compute": F.isnull("file_id"), "unusable": F.isnotnull("problem")},
        "reusable",
    )
    return expected.join(signal_files, ["run_id", "signal_name"], "left").select(
        "run_id",
        "signal_name",
        status.alias("status"),
        "file_id",
        "n_rows",
        "score_column",
        F.when(F.isnull("file_id"), "no_file")
        .otherwise(F.col("problem"))
        .alias("problem"),
    )


def signal_rows(files: DataFrame, signal: Signal) -> DataFrame:
    """Extract ``run_id, req_id`` and the numeric score from a signal's usable files."""
    indexed_files = with_columns_evaluated_once(
        _parse_files_by_kind(files, signal.name),
        key_index=column_index(F.lit("req_id")),
        score_index=column_index(_score_column(signal)),
    )
    return (
        indexed_files.filter("key_index >= 0 AND score_index >= 0")
        .select(
            "run_id", "key_index", "score_index", F.explode("records").alias("record")
        )
        .select(
            "run_id",
            null_if_missing(F.get("record", "key_index")).alias("req_id"),
            to_number_lenient(F.get("record", "score_index")).alias(signal.column),
        )
    )


def merge_signal_files(files: DataFrame) -> DataFrame:
    """Merge each run's scores from its `latest_files`, skipping runs without 3 usable signals."""
    return merge_signals(
        [signal_rows(files, signal) for signal in SIGNALS], by=["run_id"]
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each column in every signal and scores file from all of its values."""
    columns = F.transform(
        "header",
        lambda name, index: F.struct(
            (index + 1).alias("column_no"),
            name.alias("column_name"),
            F.transform(column_values(index), lambda text: null_if_missing(text)).alias(
                "values"
            ),
        ),
    )

    def is_integer(text: Column) -> Column:
        return F.isnotnull(to_number_lenient(text)) & ~text.rlike("[.eE]")

    inferred_type = (
        F.when(F.col("n_rows") == 0, "string")
        .when(F.forall("values", is_integer), "integer")
        .when(F.exists("values", is_bad_number), "string")
        .otherwise("double")
    )
    n_missing = F.col("n_rows") - F.size(F.array_compact("values"))
    return (
        _parse_files_by_kind(files, *_SIGNAL_KINDS, "scores")
        .select("file_id", "kind", "n_rows", F.inline(columns))
        .select(
            "file_id",
            "column_no",
            "kind",
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_rows",
            n_missing.alias("n_missing"),
        )
    )


def audit_score_files(files: DataFrame) -> DataFrame:
    """Report the unusable value count, range and monotonicity of each score in each scores file.

    A file passes if it has all required columns. Values are only checked for files that pass.
    """
    scores = F.transform(
        F.lit(list(SCORE_FILE_COLUMNS[1:])),
        lambda name: F.struct(
            name.alias("signal_name"),
            F.when(
                F.col("passed"),
                F.transform(column_values(column_index(name)), to_number_lenient),
            ).alias("numbers"),
        ),
    )
    return (
        _parse_files_by_kind(files, "scores")
        .withColumn("missing_columns", missing_names(SCORE_FILE_COLUMNS, "header"))
        .withColumn("passed", F.col("missing_columns") == "")
        .select("file_id", "n_rows", "missing_columns", "passed", F.inline(scores))
        .withColumn(
            "n_unusable", F.col("n_rows") - F.array_size(F.array_compact("numbers"))
        )
        .selectExpr(
            "file_id",
            "signal_name",
            "n_rows",
            "missing_columns",
            "passed",
            "n_unusable",
            "array_min(numbers) AS min_value",
            "array_max(numbers) AS max_value",
            "n_unusable = 0 AND numbers IN (sort_array(numbers), sort_array(numbers, false))"
            " AS monotonic",
        )
    )
