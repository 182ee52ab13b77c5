"""Bin-pack pieces into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so one packing plan for the whole corpus is computed
from a histogram of piece lengths. The plan's size depends on the capacity, not the corpus size.
Spark then ranks the pieces within each length and joins each one to its slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.execution import shuffle_partitions
from backlog_gate.llm.tokens import SEQUENCE_TOKENS
from backlog_gate.storage import materialize

_GROUPS_PER_TASK = 8
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "ranks",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Existing columns with those two names are overwritten and all others are preserved. Duplicate
    rows each get a slot, pieces of equal length are assigned in arbitrary order, and empty input
    gives empty output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    indexed = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            "length",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in indexed.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"Every piece needs a length between 1 and {capacity}.")
        histogram[length] = count
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(histogram))

    # Salt each length in proportion to its piece count to avoid skewed window partitions.
    group_size = 1 + histogram.sum() // (
        _GROUPS_PER_TASK * shuffle_partitions(pieces.sparkSession)
    )
    salt_counts = F.from_json(
        F.lit(str((1 + histogram // group_size).tolist())), "array<int>"
    )
    salt = F.pmod(F.xxhash64("row"), F.get(salt_counts, F.col("length").cast("int")))
    salted = indexed.withColumn("salt", salt)
    group_counts = salted.groupBy("length", "salt").count()
    cum_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = group_counts.select(
        "length", "salt", (cum_count - F.col("count")).alias("before")
    )
    row_num = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    )
    ranked = salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + row_num
    )

    return (
        ranked.join(F.broadcast(slots), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter((F.col("nth") >= 0) & (F.col("nth") < F.col("ranks")))
        .select(
            F.col("piece")
            .withField("sequence_id", F.expr("first_sequence + nth div per_sequence"))
            .withField("offset", F.expr("first_offset + nth % per_sequence * length"))
            .alias("piece")
        )
        .select("piece.*")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Pack ``histogram[n]`` pieces of length n into sequences of ``len(histogram) - 1`` tokens.

    Yields each packing pattern (piece counts by length) and the number of sequences that use it.
    """
    histogram = histogram.copy()
    while histogram.any():
        pattern = Counter(_fill_sequence(histogram.copy()))
        repeats = min(
            int(histogram[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            histogram[length] -= repeats * count
        yield pattern, repeats


def _fill_sequence(histogram: np.ndarray) -> list[int]:
    """Fill greedily, longest first, then keep swapping the shortest piece for a tighter pair."""
    lengths, free_space = [], len(histogram) - 1
    while len(candidates := np.flatnonzero(histogram[: free_space + 1])):
        longest = int(candidates[-1])
        count = min(int(histogram[longest]), free_space // longest)
        lengths += [longest] * count
        histogram[longest] -= count
        free_space -= longest * count

    while free_space:
        shortest = min(lengths)
        pair = _best_fit_pair(histogram, shortest + free_space)
        if sum(pair) <= shortest:
            break
        lengths.remove(shortest)
        lengths += pair
        histogram[shortest] += 1
        np.subtract.at(histogram, pair, 1)
        free_space -= sum(pair) - shortest
    return lengths


def _best_fit_pair(histogram: np.ndarray, free_space: int) -> list[int]:
    """Return the two piece lengths that best fill ``free_space``, or ``[]`` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later gaps.
    """
    lengths = np.flatnonzero(histogram[: free_space + 1])
    shorter = lengths[lengths <= free_space // 2]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (histogram[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return []
    best_index = np.flatnonzero(totals == totals.max())[-1]
    return [int(longer[best_index]), int(shorter[best_index])]


def _build_slot_table(histogram: np.ndarray) -> pa.Table:
    """Build the packing plan: a table mapping each length's ranks to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in pattern.items():
            slots.append(
                (length, next_rank[length], count * repeats, count, sequence_id, offset)
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
