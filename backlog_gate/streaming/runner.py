"""Helpers for running streaming queries with ``foreachBatch``.

On restart, Spark replays the uncommitted micro-batch with the same batch ID and the same rows. Jobs
in this package key their output by batch ID, so no rows are lost or duplicated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available input and return, or run indefinitely if ``every`` is set.

    ``every`` is a trigger interval such as ``"1 minute"``. The checkpoint is stored in
    ``out_dir/checkpoint``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``update_id``.

    No watermark is set, since duplicates can arrive arbitrarily late. The state store holds only
    the IDs, and the recommended session config keeps it in RocksDB rather than on the heap.
    """
    return deduplicate_within_batches(updates).dropDuplicates(["update_id"])


def deduplicate_within_batches(updates: DataFrame) -> DataFrame:
    """Deduplicate by ``update_id`` within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step and would send all duplicates of an ID to one task.
    """

    def keep_first_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    return updates.mapInArrow(keep_first_per_id, updates.schema)
