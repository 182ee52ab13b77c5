"""Default lexical scorers, based only on issue text.

These are simple, explainable metrics, not validated predictors of readiness. Each takes a scorer
input with a ``text`` column and drops rows without tokens. ``row_id`` names a unique key column.

Set ``small_groups`` only if every peer group fits in a single task. The text is then shuffled once
and tokens are never shuffled. It affects performance only, not results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.functions.text import squared_count_sum, tokens
from backlog_gate.functions.values import fill_default
from backlog_gate.operators.columns import with_columns_evaluated_once
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.ordering import running_totals
from backlog_gate.scoring.inputs import PEER_GROUP
from backlog_gate.storage import materialize

# A token counts as concrete if it has at least this many characters or contains a digit.
MIN_CONCRETE_LENGTH = 8

# Limits on the broadcast vocabulary: number of terms and bytes per term.
MAX_COMMON_TERMS = 500_000
MAX_COMMON_TERM_BYTES = 100

# Target text size per task, small enough for its tokens to be sorted in memory.
_TEXT_BYTES_PER_TASK = 1 << 22

_TERM_KEYS = (*PEER_GROUP, "token")


def identity_columns(row_id: str) -> list[str]:
    """Return the columns that scorers pass through to identify each scored row."""
    return list(dict.fromkeys([row_id, "req_id", *PEER_GROUP]))


def tokenize(
    scorer_input: DataFrame, row_id: str, small_groups: bool = False
) -> DataFrame:
    """Return ID columns and ``tokens``, dropping rows with none. Null groups become Unknown."""
    input_df = scorer_input.withColumns(
        {column: fill_default(column) for column in PEER_GROUP}
    )
    if small_groups:
        text_bytes = scorer_input.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        cores = scorer_input.sparkSession.sparkContext.defaultParallelism
        input_df = input_df.repartition(
            max(cores, text_bytes // _TEXT_BYTES_PER_TASK), *PEER_GROUP
        )
    tokenized_df = with_columns_evaluated_once(input_df, tokens=tokens("text"))
    return tokenized_df.select(*identity_columns(row_id), "tokens").filter(
        "size(tokens) > 0"
    )


def score_criticality(
    scorer_input: DataFrame,
    row_id: str = "req_id",
    common_terms: int = MAX_COMMON_TERMS,
    small_groups: bool = False,
) -> DataFrame:
    """Compute ``c``, the similarity of each row's text to its peer group.

    The score is the cosine similarity between the row's token counts and the summed counts of its
    peer group. Frequent terms make up most of any text and would skew a shuffle join, so they use a
    broadcast join. Only unmatched tokens are shuffled to join with the rest of the vocabulary.
    """
    tokenized_df = tokenize(scorer_input, row_id, small_groups)
    if small_groups:
        dots_df = _dot_products_within_partitions(tokenized_df, row_id)
    else:
        dots_df = _dot_products_across_partitions(
            materialize(tokenized_df), row_id, common_terms
        )
    return dots_df.select(
        *identity_columns(row_id),
        F.expr("least(dot / sqrt(row_square * group_square), 1d) AS c"),
    )


def _dot_products_within_partitions(df: DataFrame, row_id: str) -> DataFrame:
    """Compute each row's ``dot`` with its group and both squared norms, for co-located groups."""
    id_cols = identity_columns(row_id)
    return (
        df.select(*id_cols, F.explode_outer("tokens").alias("token"))
        .groupBy(*id_cols, "token")
        .agg(F.count("*").cast("double").alias("in_row"))
        .withColumn(
            "in_group", F.sum("in_row").over(Window.partitionBy("token", *PEER_GROUP))
        )
        .groupBy(*id_cols)
        .agg(
            F.expr("sum(in_row * in_group) AS dot"),
            F.expr("sum(in_row * in_row) AS row_square"),
        )
        .withColumn("group_square", F.sum("dot").over(Window.partitionBy(*PEER_GROUP)))
    )


def _dot_products_across_partitions(
    df: DataFrame, row_id: str, common_terms: int
) -> DataFrame:
    """Compute ``dot`` and both squared norms for groups of any size, from a materialized ``df``."""
    exploded_token = F.explode_outer("tokens").alias("token")
    vocabulary_df = materialize(
        df.select(*PEER_GROUP, exploded_token)
        .groupBy(*_TERM_KEYS)
        .agg(F.count("*").cast("double").alias("in_group"))
    )
    groups_df = vocabulary_df.groupBy(*PEER_GROUP).agg(
        F.expr("sum(in_group * in_group) AS group_square")
    )

    row_cols = [*identity_columns(row_id), "row_square"]
    partial_dots_df = (
        df.withColumn("row_square", squared_count_sum("tokens"))
        .select(*row_cols, exploded_token)
        .join(
            F.broadcast(_common_terms(vocabulary_df, common_terms)),
            list(_TERM_KEYS),
            "left",
        )
        .groupBy(*row_cols, F.expr("if(in_group IS NULL, token, NULL) AS token"))
        .agg(F.sum("in_group").alias("common_dot"), F.count("*").alias("in_row"))
    )
    dots_df = (
        balanced_join(partial_dots_df, vocabulary_df, _TERM_KEYS, "left")
        .groupBy(*row_cols)
        .agg(F.expr("sum(coalesce(common_dot, in_row * in_group)) AS dot"))
    )
    return balanced_join(dots_df, groups_df, PEER_GROUP)


def _common_terms(vocabulary_df: DataFrame, limit: int) -> DataFrame:
    """Return short terms with a token share of at least ``1 / limit`` (at most ``limit`` terms)."""
    total_tokens = vocabulary_df.agg(F.sum("in_group")).scalar()
    is_short = F.octet_length(F.concat(*_TERM_KEYS)) <= MAX_COMMON_TERM_BYTES
    return vocabulary_df.filter((F.col("in_group") * limit >= total_tokens) & is_short)


def concrete_token_ratio(tokens_col: str = "tokens") -> Column:
    """Return the fraction of tokens, including duplicates, that are long or contain a digit."""
    concrete_tokens = F.filter(
        tokens_col, lambda t: (F.length(t) >= MIN_CONCRETE_LENGTH) | t.rlike("[0-9]")
    )
    return F.size(concrete_tokens) / F.size(tokens_col)


def with_percent_rank(
    df: DataFrame, value_col: str, rank_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the percent rank of ``value_col`` within each group; single-row groups get 0.

    One group may span the whole table, so ranks are computed from counts per distinct value rather
    than a window over all rows. ``df`` is read twice.
    """
    counts_df = df.groupBy(*by, value_col).agg(F.count("*").alias("n"))
    ranks_df = running_totals(counts_df, [value_col], ["n"], by).select(
        *by,
        value_col,
        F.expr("(running_n - n) / greatest(total_n - 1, 1)").alias(rank_col),
    )
    return balanced_join(df, ranks_df, [*by, value_col]).select(*df.columns, rank_col)


def score_specificity(scorer_input: DataFrame, row_id: str = "req_id") -> DataFrame:
    """Compute the concrete token ratio ``detail`` and its percent rank ``s`` within each system."""
    detail_df = (
        tokenize(scorer_input, row_id)
        .withColumn("detail", concrete_token_ratio())
        .drop("tokens")
    )
    return with_percent_rank(materialize(detail_df), "detail", "s", by=["system"])


def score_volatility(
    scorer_input: DataFrame, row_id: str = "req_id", small_groups: bool = False
) -> DataFrame:
    """Compute ``v``, the fraction of a row's distinct tokens that appear in none of its peers.

    The aggregation keeps the row ID of tokens found in a single row, so common tokens are never
    joined back to the rows. Each row also emits a null sentinel token, grouped separately, that
    carries its metadata through the same aggregation, so the text is read only once.
    """
    metadata = F.struct(
        *identity_columns(row_id), F.size("tokens").cast("long").alias("n_tokens")
    )
    return (
        tokenize(scorer_input, row_id, small_groups)
        .withColumn("tokens", F.array_distinct("tokens"))
        .withColumn("details", metadata)
        .withColumn("token", F.expr("explode(array_append(tokens, string(NULL)))"))
        .groupBy(*_TERM_KEYS, F.expr("if(token IS NULL, details, NULL) AS details"))
        .agg(F.count("*").alias("users"), F.min(row_id).alias("user"))
        .filter("users = 1")
        .groupBy(*(PEER_GROUP if small_groups else ()), "user")
        .agg(F.max("details").alias("details"), F.count("token").alias("n_own"))
        .selectExpr("details.*", "n_own", "n_own / details.n_tokens AS v")
    )


DEFAULT_SCORERS = {
    "criticality": score_criticality,
    "specificity": score_specificity,
    "volatility": score_volatility,
}
