"""Streaming jobs that clean the change feed, track issue state and monitor data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import cached, run_concurrently
from backlog_gate.functions.dates import utc_day
from backlog_gate.functions.issues import priority_ordinal, ranking_violations
from backlog_gate.functions.labels import first_matching_label
from backlog_gate.functions.values import to_number_lenient
from backlog_gate.operators.text import with_text
from backlog_gate.schemas import ISSUE_FIELDS, MIN_TEXT_LEN
from backlog_gate.sources.snapshots import AppendTable, KeyedTable, SnapshotTable
from backlog_gate.streaming.runner import deduplicate_updates, run_stream

LATE_AFTER_SECONDS = 3600

# 2100-01-01 UTC. Larger values are not treated as valid epoch seconds.
END_OF_TIME = 4_102_444_800


def clean_updates(
    updates: DataFrame,
    out_dir: str,
    min_len: int = MIN_TEXT_LEN,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate, clean and validate updates, appending each to ``processed`` or ``quarantine``.

    Returns the union of both tables; ``outcome`` is ``accepted`` or the first failed check.
    """
    spark = updates.sparkSession
    validated_df = with_text(deduplicate_updates(updates)).withColumns(
        {
            "priority_ordinal": priority_ordinal(),
            "outcome": first_matching_label(
                ranking_violations(min_len), otherwise="accepted"
            ),
        }
    )
    processed_table = AppendTable(spark, f"{out_dir}/processed", validated_df.schema)
    quarantine_table = AppendTable(spark, f"{out_dir}/quarantine", validated_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            processed_table.append(batch_df.filter("outcome = 'accepted'"), batch_id)
            quarantine_table.append(batch_df.filter("outcome != 'accepted'"), batch_id)

    run_stream(validated_df, route_batch, out_dir, every)
    return processed_table.read().unionByName(quarantine_table.read())


def track_issue_states(
    updates: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain and return ``states``: each key's latest update and first and last arrival times.

    The table is the only state, so late updates are never dropped. Updates with a null key are
    deduplicated and appended to ``keyless``.
    """
    spark = updates.sparkSession
    messages = updates.withColumns(
        {
            "first_received_at": F.col("received_at"),
            "last_received_at": F.col("received_at"),
        }
    )
    schema = _get_latest_states(messages).schema
    states_table = KeyedTable(
        spark, f"{out_dir}/states", schema=schema, combine=_get_latest_states
    )
    null_key_table = AppendTable(spark, f"{out_dir}/keyless", updates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_key_df = (
            batch_df.filter("issue_key IS NULL").select(*updates.columns).distinct()
        )
        with cached(
            _get_latest_states(batch_df.filter("issue_key IS NOT NULL"))
        ) as changes:
            run_concurrently(
                spark,
                lambda: null_key_table.append_new(null_key_df, "update_id", batch_id),
                lambda: states_table.upsert(changes, batch_id),
            )

    run_stream(messages, upsert_batch, out_dir, every)
    return states_table.read()


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per key, given messages or previous results of this function."""
    fields = [field for field in ISSUE_FIELDS if field != "issue_key"]
    return (
        states.withColumn(
            "version", F.struct(to_number_lenient("updated_ts"), "update_id")
        )
        .groupBy("issue_key")
        .agg(
            F.max_by(F.struct("update_id", *fields), "version").alias("newest"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        .select("issue_key", "newest.*", "first_received_at", "last_received_at")
    )


def monitor_daily_quality(
    updates: DataFrame,
    out_dir: str,
    min_len: int = MIN_TEXT_LEN,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return ``daily``: total, late and invalid update counts per UTC event day.

    An update counts toward its event day no matter how late it arrives. The table has only one row
    per day, so it is rewritten in full.
    """
    violations = ranking_violations(min_len)
    changed_at = F.col("changed_at")
    flags = {
        "n_late": F.unix_micros("received_at")
        > (changed_at + LATE_AFTER_SECONDS) * 1e6,
        "n_short": violations["short_text"],
        "n_unknown_priority": violations["unknown_priority"],
        "n_bad_created_ts": violations["bad_created_ts"],
    }
    events = (
        updates.withColumn("changed_at", to_number_lenient("updated_ts"))
        .filter((changed_at >= 0) & (changed_at < END_OF_TIME))
        .select(
            "update_id",
            utc_day(changed_at).alias("event_day"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
    )
    daily_counts = (
        deduplicate_updates(events)
        .groupBy("event_day")
        .agg(
            F.count("*").alias("n_updates"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    daily_table = SnapshotTable(
        updates.sparkSession, f"{out_dir}/daily", daily_counts.schema
    )
    run_stream(
        daily_counts,
        lambda batch_df, _: daily_table.commit(batch_df),
        out_dir,
        every,
        "complete",
    )
    return daily_table.read()
