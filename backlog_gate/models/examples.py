"""Feature extraction and train/test splitting for the text models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.functions.issues import issue_class, priority_ordinal
from backlog_gate.functions.text import to_text, tokens
from backlog_gate.operators.joins import balanced_join
from backlog_gate.operators.signals import latest_scores
from backlog_gate.operators.text import filter_min_length

# Hold out one in every N labelled rows for testing.
HOLD_OUT_EVERY = 5

# Regularization strength expressed in rows, so its effect decreases as the training set grows.
PENALTY_ROWS = 20.0

# Least squares needs memory quadratic in the feature count, so regression uses fewer buckets.
CLASSIFIER_BUCKETS = 4096
REGRESSION_BUCKETS = 1024


def _assign_split(has_label: Column) -> Column:
    is_test = F.col("row_no") % HOLD_OUT_EVERY == 0
    return (
        F.when(~has_label, "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
        .alias("split")
    )


def _with_tokens(issues: DataFrame) -> DataFrame:
    return filter_min_length(issues).withColumn("tokens", tokens(to_text("summary")))


def _with_features(tokenized_df: DataFrame, n_buckets: int) -> DataFrame:
    """Add hashed token features, which need no vocabulary and keep the model size fixed.

    Term frequencies are binary, so repeated tokens in a pasted log do not dominate.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_buckets, binary=True
    )
    return hashing_tf.transform(tokenized_df)


def type_examples(issues: DataFrame) -> DataFrame:
    """Build examples labelled by issue type from issues that meet the minimum text length."""
    return _with_features(_with_tokens(issues), CLASSIFIER_BUCKETS).select(
        "row_no", _assign_split(F.isnotnull("issue_type")), "issue_type", "features"
    )


def priority_examples(issues: DataFrame) -> DataFrame:
    """Build priority examples from issues that meet the minimum text length.

    The issue class is added as a token. Issues with an unknown priority are unlabelled.
    """
    tokens_with_type = F.array_append("tokens", F.concat(F.lit("type:"), issue_class()))
    tokenized_df = _with_tokens(issues).withColumn("tokens", tokens_with_type)
    return _with_features(tokenized_df, CLASSIFIER_BUCKETS).select(
        "row_no",
        "issue_key",
        _assign_split(F.isnotnull(priority_ordinal())),
        "priority",
        "features",
    )


def score_examples(issues: DataFrame, scores: DataFrame) -> DataFrame:
    """Build regression examples from issues that meet the minimum text length.

    Labels come from each issue's latest score row with both ``s`` and ``v`` in [0, 1].
    """
    features_df = _with_features(_with_tokens(issues), REGRESSION_BUCKETS)
    labels_df = latest_scores(scores.filter("s BETWEEN 0 AND 1 AND v BETWEEN 0 AND 1"))
    return balanced_join(features_df, labels_df, ["issue_key"], "left").select(
        "row_no", "issue_key", _assign_split(F.isnotnull("s")), "s", "v", "features"
    )
