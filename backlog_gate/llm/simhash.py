"""Detect near-duplicate documents using SimHash fingerprints and multi-index hashing.

Fingerprints are deduplicated, then indexed in one hash table per segment. Each bucket probes the
buckets within a small Hamming radius, and the candidate pairs are verified on all 64 bits. The
search is exact. Each verification task emits only a spanning forest of the links it finds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.batches import (
    expand_runs,
    map_text_slices,
    split_words,
    utf8_bytes,
)
from backlog_gate.llm.components import LINK_SCHEMA, contract_links, label_components
from backlog_gate.llm.groups import block_pairs, salted_left_join
from backlog_gate.llm.hamming import plan_segments
from backlog_gate.llm.hashing import hash_spans
from backlog_gate.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
BLOCK_SIZE = 1024
BROADCAST_DUPLICATES = 500_000

_HASH_SEED = 42
# A bucket id stores the segment value below this bit and the table index in the remaining bits.
_TABLE_SHIFT = 32


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the shingles' XXH64 hashes, including duplicates. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts with no words hash to zero.
    """
    return map_text_slices(
        text, partial(_fingerprints, shingle_words=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster rows by ``text`` and return their ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts are linked like any other. Each row
    is fingerprinted independently, even if its id is duplicated or null; a group with only null ids
    has a null ``component_id``. Empty input gives empty output.
    """
    hashed = materialize(
        docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("node"))
    )
    components = _label_fingerprints(hashed, F.col("doc_id"), max_distance)
    return salted_left_join(hashed, components, "node", "doc_id").select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    broadcast_duplicates: int = BROADCAST_DUPLICATES,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest ``doc_id``, with nulls last and ties broken by a hash of the
    text. If there are at most ``broadcast_duplicates`` duplicate keys, they are broadcast and only
    rows with identical id and text are shuffled. Above that threshold, all texts are shuffled once.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("identity")
    hashed = materialize(
        docs.select(row_key, simhash(F.col("text"), shingle_words).alias("node"))
    )
    components = _label_fingerprints(hashed, F.col("identity"), max_distance)
    # A plain string key needs no further cast, so deduplication and the join share one shuffle.
    canonical_keys = components.select(
        F.col("component").cast("string").alias("key")
    ).distinct()
    keyed_docs = docs.select(
        row_key.cast("string").alias("key"), F.struct("*").alias("row")
    )
    duplicate_keys = materialize(
        hashed.groupBy(F.col("identity").cast("string").alias("key"))
        .agg(F.count("*").alias("copies"))
        .join(canonical_keys.withColumn("kept", F.lit(True)), "key", "left")
        .filter("kept IS NULL OR copies > 1")
    )
    if duplicate_keys.count() > broadcast_duplicates:
        return (
            keyed_docs.dropDuplicates(["key"])
            .join(canonical_keys, "key", "semi")
            .select("row.*")
        )
    unique_docs = keyed_docs.join(F.broadcast(duplicate_keys), "key", "anti")
    exact_duplicates = keyed_docs.join(
        F.broadcast(duplicate_keys.filter("kept")), "key", "semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["key"])).select("row.*")


def hamming_links(
    nodes: DataFrame,
    max_distance: int,
    segments: int = SEGMENTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return links connecting all distinct ``node`` fingerprints within ``max_distance`` bits.

    ``segments`` and ``block_size`` affect performance only. Fewer segments mean larger Hamming
    balls to enumerate but smaller buckets to compare.
    """
    segment_plan = plan_segments(max_distance, segments)
    bucket_ids = [
        F.shiftrightunsigned("node", segment.shift).bitwiseAND(segment.mask)
        + (table_index << _TABLE_SHIFT)
        for table_index, segment in enumerate(segment_plan)
    ]
    entries = nodes.select(
        F.explode(F.array(*bucket_ids)).alias("group"), F.col("node").alias("member")
    )
    sizes = entries.groupBy("group").agg(F.count("*").alias("size"))

    masks = F.array(
        *(F.lit(np.array(segment.ball(), np.int64)) for segment in segment_plan)
    )
    left, right = F.col("left"), F.col("right")
    bucket_pairs = (
        sizes.toDF("left", "left_size")
        .withColumn(
            "flips",
            F.explode(F.get(masks, F.shiftright(left, _TABLE_SHIFT).cast("int"))),
        )
        .withColumn("right", left.bitwiseXOR(F.col("flips")))
        .filter((right < left) | ((right == left) & (F.col("left_size") > 1)))
        .join(sizes.toDF("right", "right_size"), "right")
    )
    blocks = block_pairs(
        salted_left_join(entries, sizes, "group", "member"), bucket_pairs, block_size
    )
    return blocks.drop("same").mapInArrow(
        lambda batches: contract_links(_verify_pairs(batches, max_distance)),
        LINK_SCHEMA,
    )


def _label_fingerprints(
    fingerprints: DataFrame, label: Column, max_distance: int
) -> DataFrame:
    """Assign each distinct fingerprint the smallest label in its connected component."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(label).alias("label")))
    # A retried task may pick a different spanning forest, so materialize links before the shuffle.
    return label_components(nodes, materialize(hamming_links(nodes, max_distance)))


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """For each pair of blocks, yield the fingerprint pairs within ``max_distance`` bits."""
    for batch in batches:
        for left, right in zip(*map(_blocks, batch.columns)):
            rows, columns = np.nonzero(
                np.bitwise_count(left[:, None] ^ right) <= max_distance
            )
            if len(rows):
                yield np.stack([left[rows], right[columns]]).view(np.int64)


def _blocks(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.values.to_numpy().view(np.uint64)
    offsets = lists.offsets.to_numpy().tolist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_ids, positions = expand_runs(shingle_counts)
    start_word = words.bounds[row_ids] + positions
    end_word = np.minimum(start_word + shingle_words, words.bounds[row_ids + 1])

    # Append a space to every word so that each shingle is a contiguous span of one byte buffer.
    data, offsets = utf8_bytes(pc.binary_join_element_wise(words.values, "", " "))
    starts = offsets[start_word]
    hashes = hash_spans(data, starts, offsets[end_word] - 1 - starts, _HASH_SEED)

    # Building a histogram per byte is cheaper than summing 64 individual bits.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")
    )
