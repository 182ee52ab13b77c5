"""Prepare scorer inputs and validate their required columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.functions.issues import issue_class
from backlog_gate.functions.text import has_tokens, to_text
from backlog_gate.functions.values import fill_default
from backlog_gate.operators.columns import number_in
from backlog_gate.operators.ranking import top_n_by_column
from backlog_gate.operators.text import filter_min_length
from backlog_gate.schemas import DEFAULT_DEPTH, MIN_TEXT_LEN, RANK, SIGNALS
from backlog_gate.storage import materialize

DEFAULT_SYSTEM = "backlog"
DEFAULT_SOURCE = "tracker_backlog"

# Each issue is scored relative to its peers: the issues with the same values in these columns.
PEER_GROUP = ("system", "class")

# Maximum number of duplicate keys to broadcast as 64-bit hashes.
BROADCAST_KEYS = 2_000_000

# Takes a scorer input; returns ``req_id`` and the score under one of its signal's accepted names.
Scorer = Callable[[DataFrame], DataFrame]


def prepare_scoring_input(
    issues_df: DataFrame,
    system: str | Column = DEFAULT_SYSTEM,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Add the ID and grouping columns that scorers require, leaving other columns unchanged."""
    return issues_df.withColumns(_scoring_columns(system, source))


def complete_scoring_input(
    issues_df: DataFrame, system: str | Column = DEFAULT_SYSTEM
) -> DataFrame:
    """Add any missing `prepare_scoring_input` columns without overwriting existing ones."""
    columns = _scoring_columns(system, DEFAULT_SOURCE)
    return issues_df.select(
        "*", *(columns[n].alias(n) for n in columns if n not in issues_df.columns)
    )


def backlog_scoring_input(
    issues_df: DataFrame, per_project: bool = False, min_len: int = MIN_TEXT_LEN
) -> DataFrame:
    """Build a scorer input from all raw issues that meet the minimum text length.

    With ``per_project``, each project is its own system; otherwise all issues share one.
    The text is not cleaned, because the built-in scorers read only its tokens.
    """
    system = fill_default("project") if per_project else DEFAULT_SYSTEM
    filtered_df = filter_min_length(issues_df, min_len).withColumn(
        "text", to_text("summary")
    )
    return prepare_scoring_input(filtered_df, system)


def select_rows_to_score(
    baseline: DataFrame, depth: int | None = DEFAULT_DEPTH
) -> DataFrame:
    """Select each key's best-ranked row in the top ``depth`` (None for all), if it has tokens."""
    if depth is not None:
        return best_rows_with_tokens(top_n_by_column(baseline, RANK, depth), "position")

    # Most keys are unique, so deduplicate only the rest to avoid shuffling every row's text.
    keyed_df = baseline.withColumn("position", number_in(baseline, RANK)).filter(
        "issue_key IS NOT NULL"
    )
    key_hash = F.xxhash64("issue_key")
    counts_df = keyed_df.groupBy(key_hash.alias("_digest")).count()
    duplicate_hashes_df = materialize(counts_df.filter("count > 1").select("_digest"))
    if duplicate_hashes_df.count() > BROADCAST_KEYS:
        return best_rows_with_tokens(keyed_df, "position")
    unique_df = keyed_df.join(
        F.broadcast(duplicate_hashes_df), key_hash == F.col("_digest"), "anti"
    )
    duplicates_df = keyed_df.join(
        F.broadcast(duplicate_hashes_df), key_hash == F.col("_digest"), "semi"
    )
    return unique_df.filter(has_tokens("text")).union(
        best_rows_with_tokens(duplicates_df, "position")
    )


def best_rows_with_tokens(
    ranked: DataFrame, rank: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum-``rank`` row per key in each ``by`` group, then drop rows without tokens."""
    keyed_df = ranked.filter("issue_key IS NOT NULL")
    deduplicated_df = keyed_df.groupBy(*by, "issue_key").agg(
        F.min_by(F.struct("*"), rank).alias("row")
    )
    return deduplicated_df.select("row.*").filter(has_tokens("text"))


def missing_inputs(scorer_input: DataFrame) -> dict[str, list[str]]:
    """Return the missing required columns for each scorer."""
    return {
        s.name: sorted(set(s.required_inputs) - set(scorer_input.columns))
        for s in SIGNALS
    }


def preflight(scorer_input: DataFrame) -> None:
    """Raise `DataCheckError` before scoring starts if any required column is missing."""
    missing_columns = {
        scorer: names for scorer, names in missing_inputs(scorer_input).items() if names
    }
    if missing_columns:
        raise DataCheckError(f"The scorer input lacks columns: {missing_columns}")


def _scoring_columns(system: str | Column, source: str) -> dict[str, Column]:
    return {
        "system": F.lit(system),
        "class": issue_class(),
        "req_id": F.col("issue_key"),
        "source": F.lit(source),
    }
