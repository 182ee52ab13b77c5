"""Apply the gate to each scoring run's selection file, using that run's scores file.

Headers vary between files, so extra columns are passed through as an array of name-value pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.labels import missing_names, first_matching_label
from backlog_gate.functions.values import (
    ColumnOrName,
    null_if_missing,
    to_number_lenient,
)
from backlog_gate.operators.gate import Gate
from backlog_gate.operators.joins import balanced_join, balanced_left_join
from backlog_gate.operators.stage_files import column_index
from backlog_gate.schemas import SCORE_COLUMNS, SCORE_FILE_COLUMNS

SELECTION, SCORES = "scorer_input", "scores"

# Required columns for each kind of file. All other columns are passed through.
REQUIRED_COLUMNS = {SELECTION: ["issue_key"], SCORES: list(SCORE_FILE_COLUMNS)}


def describe_runs(run_ids: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each run's ``carried_names`` and the ``problem`` that prevents gating it, if any.

    ``parsed`` must have at most one file per run and kind. Column names present in both headers
    get the suffix ``_x`` for the selection and ``_y`` for the scores.
    """

    def get_for_kind(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("kind") == kind, value))

    problems = {}
    for kind, required in REQUIRED_COLUMNS.items():
        problems[f"no_{kind}_file"] = F.isnull(get_for_kind(kind, F.col("file_id")))
        problems[f"broken_{kind}_file"] = get_for_kind(kind, F.isnotnull("fault"))
        missing_cols = missing_names(required, "header")
        problems[f"{kind}_file_lacks_columns"] = get_for_kind(kind, missing_cols != "")

    def resolve_names(kind: str, other_kind: str, suffix: str) -> Column:
        other_header = get_for_kind(other_kind, F.col("header"))
        return F.transform(
            get_for_kind(kind, _extra_columns(kind)),
            lambda x: F.concat_ws(
                "", x, F.when(F.array_contains(other_header, x), suffix)
            ),
        )

    extra_names = F.concat(
        resolve_names(SELECTION, SCORES, "_x"), resolve_names(SCORES, SELECTION, "_y")
    )
    return (
        parsed.unionByName(run_ids, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            first_matching_label(problems).alias("problem"),
            extra_names.alias("carried_names"),
        )
    )


def selection_records(parsed: DataFrame) -> DataFrame:
    """Extract ``run_id, record_no, issue_key`` and extra ``values`` from each selection record."""
    return _records(parsed, SELECTION)


def score_records(parsed: DataFrame) -> DataFrame:
    """Extract ``run_id, score_record_no, issue_key``, extra ``score_values`` and ``c, s, v``."""
    return (
        _records(parsed, SCORES)
        .withColumns({x: to_number_lenient(x) for x in SCORE_COLUMNS})
        .withColumnsRenamed({"record_no": "score_record_no", "values": "score_values"})
    )


def compute_run_verdicts(
    selection: DataFrame, scores: DataFrame, runs: DataFrame, gate: Gate
) -> DataFrame:
    """Return one verdict per selection record and matching score record.

    ``runs`` holds the runs to evaluate and their thresholds. An unmatched selection record produces
    one verdict, with nulls for all fields from the scores file.
    """
    values = F.concat("values", F.coalesce("score_values", F.array()))
    joined = balanced_left_join(selection, scores, ["run_id", "issue_key"])
    return balanced_join(joined, runs, ["run_id"]).select(
        "run_id",
        "record_no",
        "score_record_no",
        "issue_key",
        *SCORE_COLUMNS,
        "s_q",
        "v_q",
        gate.reasons.alias("gate_reasons"),
        gate.is_ready.alias("is_ready"),
        F.arrays_zip(F.col("carried_names").alias("name"), values.alias("value")).alias(
            "carried"
        ),
    )


def _records(parsed: DataFrame, kind: str) -> DataFrame:
    """Explode files into records, resolving column names to indexes once per file."""
    indexes = {
        name.lower(): column_index(F.lit(name)) for name in REQUIRED_COLUMNS[kind]
    }
    indexed_files = parsed.filter(F.col("kind") == kind).select(
        "run_id",
        "records",
        *(index.alias(f"{name}_index") for name, index in indexes.items()),
        F.transform(_extra_columns(kind), column_index).alias("further_indexes"),
    )
    return indexed_files.select(
        "*", F.posexplode("records").alias("index", "record")
    ).select(
        "run_id",
        (F.col("index") + 1).cast("long").alias("record_no"),
        _field_at("issue_key_index").alias("issue_key"),
        F.transform("further_indexes", _field_at).alias("values"),
        *(_field_at(f"{x}_index").alias(x) for x in SCORE_COLUMNS if x in indexes),
    )


def _extra_columns(kind: str) -> Column:
    return F.array_except("header", F.lit(REQUIRED_COLUMNS[kind]))


def _field_at(index: ColumnOrName) -> Column:
    return null_if_missing(F.get("record", index))
