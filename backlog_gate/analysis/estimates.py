"""Single-pass estimates using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import limit_fan_in
from backlog_gate.operators.gate import Gate, count_verdicts_by_group
from backlog_gate.operators.text import with_text
from backlog_gate.policy import DECILE_POLICY, QuantilePolicy
from backlog_gate.schemas import MIN_TEXT_LEN

# HyperLogLog sketches of 2 ** 15 buckets have a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15

# A quantile sketch has a rank error of at most n / accuracy.
QUARTILE_ACCURACY = 1_000
THRESHOLD_ACCURACY = 10_000


def approx_distinct_profile(issues: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct keys and texts, per project and in total.

    The total merges the per-project sketches, so the issues are read only once.
    """
    # Hashing keeps rows small and ensures empty text is counted; a sketch would otherwise skip it.
    hashes = with_text(issues).selectExpr(
        "project",
        "if(issue_key IS NULL, NULL, xxhash64(issue_key)) AS keys",
        "xxhash64(text) AS texts",
    )
    sketches = [
        F.hll_sketch_agg(x, HLL_LG_CONFIG_K).alias(x) for x in ("keys", "texts")
    ]
    projects = (
        limit_fan_in(hashes)
        .groupBy("project")
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    total = projects.selectExpr(
        "true AS is_total",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "hll_union_agg(keys) AS keys",
        "hll_union_agg(texts) AS texts",
    )
    return projects.unionByName(total, allowMissingColumns=True).selectExpr(
        "is_total IS NOT NULL AS is_total",
        "project",
        "n_rows",
        "hll_sketch_estimate(keys) AS approx_keys",
        "hll_sketch_estimate(texts) AS approx_texts",
    )


def approx_length_quartiles(
    issues: DataFrame, min_len: int = MIN_TEXT_LEN
) -> DataFrame:
    """Profile text length per project: exact counts, min and max, and approximate quartiles."""
    quartiles = F.percentile_approx("text_len", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return (
        limit_fan_in(with_text(issues))
        .groupBy("project")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("text_len") < min_len).alias("n_short"),
            F.min("text_len").alias("len_min"),
            *(
                quartiles[i].cast("double").alias(f"len_p{25 * (i + 1)}")
                for i in range(3)
            ),
            F.max("text_len").alias("len_max"),
        )
    )


def approx_gate(scores: DataFrame, policy: QuantilePolicy = DECILE_POLICY) -> Gate:
    """Build the policy's gate using approximate quantiles as thresholds."""
    thresholds = limit_fan_in(scores).agg(
        F.percentile_approx("s", policy.s_min_quantile, THRESHOLD_ACCURACY),
        F.percentile_approx("v", policy.v_max_quantile, THRESHOLD_ACCURACY),
    )
    return Gate(policy.rule, *thresholds.first())


def verdicts_by_priority(rows: DataFrame, scores: DataFrame, gate: Gate) -> DataFrame:
    """Count the verdicts on all rankable ``rows`` by priority; exact for the given thresholds."""
    return count_verdicts_by_group(rows, ["priority"], scores, gate).select(
        "priority",
        gate.limit("s").alias("s_q"),
        gate.limit("v").alias("v_q"),
        F.expr("ready_count + deferred_count AS n_verdicts"),
        "missing_scores",
        "ready_count",
        "deferred_count",
    )
