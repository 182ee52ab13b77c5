"""A specificity scorer for trackers with many systems, whose teams write in different styles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.scoring.lexical import (
    concrete_token_ratio,
    tokenize,
    with_percent_rank,
)
from backlog_gate.storage import materialize

# English words that indicate ambiguity or hedging.
VAGUE_WORDS = (
    "anything",
    "bit",
    "etc",
    "feels",
    "maybe",
    "might",
    "perhaps",
    "possibly",
    "probably",
    "seems",
    "several",
    "some",
    "somehow",
    "something",
    "sometimes",
    "somewhere",
    "stuff",
    "thing",
    "things",
    "various",
)


def score_system_specificity(
    scorer_input: DataFrame, row_id: str = "req_id"
) -> DataFrame:
    """Compute ``s_raw``, each row's concrete token ratio minus its vague token ratio.

    ``s_final_sys`` is its percent rank within the row's system. This normalizes every system to the
    same 0 to 1 scale, so a terse team's issues are not all deferred as vague.
    """
    vague_ratio = F.size(
        F.filter("tokens", lambda token: token.isin(*VAGUE_WORDS))
    ) / F.size("tokens")
    # Round so that floating-point error does not break ties between equal scores.
    s_raw = F.round(concrete_token_ratio() - vague_ratio, 12)
    raw_scores_df = (
        tokenize(scorer_input, row_id).withColumn("s_raw", s_raw).drop("tokens")
    )
    return with_percent_rank(
        materialize(raw_scores_df), "s_raw", "s_final_sys", by=["system"]
    )
