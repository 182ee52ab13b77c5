"""Streaming jobs that consume the scorers' signal feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.analysis.estimates import THRESHOLD_ACCURACY
from backlog_gate.execution import cached
from backlog_gate.operators.columns import empty_table, union_all
from backlog_gate.operators.signals import is_complete, latest_signals
from backlog_gate.policy import DECILE_POLICY, QuantilePolicy
from backlog_gate.sources.snapshots import KeyedTable, SnapshotTable
from backlog_gate.streaming.runner import run_stream


def merge_signal_feeds(
    signals: Sequence[DataFrame], out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert a key into ``scores`` once all three signals have arrived, and whenever one changes.

    Keys with a missing signal remain in the state store with no timeout.
    """
    complete_df = latest_signals(signals).filter(is_complete())
    # Spark partitions state by `hash` and doesn't rebalance the batches of a stateful stream.
    # With any other hash function, every task would write a file to every table partition.
    scores_table = KeyedTable(
        complete_df.sparkSession,
        f"{out_dir}/scores",
        schema=complete_df.schema,
        key_hash="hash",
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Upsert replayed batches too: it is idempotent, and consuming a batch commits its state.
        with cached(batch_df):
            scores_table.upsert(batch_df)

    run_stream(complete_df, upsert_batch, out_dir, every, "update")
    return scores_table.read()


def track_thresholds(
    specificity: DataFrame,
    volatility: DataFrame,
    out_dir: str,
    policy: QuantilePolicy = DECILE_POLICY,
    every: str | None = None,
) -> DataFrame:
    """Write estimates of both policy thresholds to ``thresholds``, and return the latest snapshot.

    The streaming state consists of only two counters and two quantile sketches.
    """
    quantiles = {"s": policy.s_min_quantile, "v": policy.v_max_quantile}
    agg_exprs = [
        F.struct(
            F.lit(signal_col).alias("signal_name"),
            F.count(signal_col).alias("n_values"),
            F.percentile_approx(signal_col, quantile, THRESHOLD_ACCURACY).alias(
                "threshold"
            ),
        )
        for signal_col, quantile in quantiles.items()
    ]

    def estimate_thresholds(df: DataFrame) -> DataFrame:
        return df.agg(F.array(*agg_exprs).alias("both")).select(F.inline_outer("both"))

    spark = specificity.sparkSession
    scores = union_all([specificity.select("s"), volatility.select("v")])
    thresholds_table = SnapshotTable(spark, f"{out_dir}/thresholds")
    run_stream(
        estimate_thresholds(scores),
        lambda batch_df, _: thresholds_table.commit(batch_df),
        out_dir,
        every,
        "complete",
    )
    if thresholds_table.version() is None:
        thresholds_table.commit(estimate_thresholds(empty_table(spark, scores.schema)))
    return thresholds_table.read()
