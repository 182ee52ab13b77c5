"""Scorers that compare issues by text embeddings instead of exact word matches.

An embedding is many times larger than its source tokens, so Spark stores and shuffles only the
token buckets. Peer groups are split into blocks, and each task computes the embeddings for its own
blocks. The UDFs are self-contained, so executors don't need to import this package.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backlog_gate.scoring.inputs import PEER_GROUP
from backlog_gate.scoring.lexical import tokenize
from backlog_gate.scoring.word_vectors import (
    DIMENSIONS,
    SLICE_ROWS,
    WordVectors,
    word_buckets,
)
from backlog_gate.storage import materialize

# The signs of these components partition a peer group into neighbourhoods. Component 0 is skipped
# because it captures what all texts have in common and would not separate them.
NEIGHBOURHOOD_COMPONENTS = range(1, 7)

# Components at or below this value are treated as non-positive, to ignore floating-point noise.
NOISE_TOLERANCE = 1e-5

# Target number of values (word buckets plus embedding components) per block of a peer group.
BLOCK_SIZE = 1 << 22
_BLOCKS_PER_TASK = 8

_BLOCK_KEYS = (*PEER_GROUP, "_block")
_VECTOR_COLUMNS = ("embedding", "buckets")

# Maps a block to its embeddings, their neighbourhood IDs, and each neighbourhood's sum and count.
_BlockSummarizer = Callable[
    [pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def embed_issues(
    scorer_input: DataFrame, model: WordVectors | None = None, row_id: str = "req_id"
) -> tuple[DataFrame, WordVectors]:
    """Return the IDs, ``embedding`` and word ``buckets`` of each row with tokens, plus the model.

    If no model is given, one is fitted on the input. The buckets are materialized, and the
    embeddings are recomputed from them on every read.
    """
    buckets_df = (
        tokenize(scorer_input, row_id)
        .withColumn("buckets", word_buckets())
        .drop("tokens")
    )
    buckets_df = materialize(buckets_df)
    model = model or WordVectors.fit(buckets_df)
    id_columns = buckets_df.drop("buckets").columns
    return (
        buckets_df.select(*id_columns, model.embed().alias("embedding"), "buckets"),
        model,
    )


def embedding_criticality(
    embedded_df: DataFrame,
    model: WordVectors | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute ``criticality``: cosine similarity to the peer group's centroid, clipped to [0, 1].

    Pass the ``model`` from `embed_issues` to shuffle word buckets instead of embeddings. Both
    ``model`` and ``block_size`` affect only performance.
    """
    similarity_df = _compare_with_peers(
        embedded_df, model, block_size, (), leave_out_own=False
    )
    return similarity_df.drop("_neighbours").withColumnRenamed(
        "_closeness", "criticality"
    )


def embedding_volatility(
    embedded_df: DataFrame,
    model: WordVectors | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute ``v_final``: cosine distance from a row's most similar peers, clipped to [0, 1].

    Each row is compared with the leave-one-out mean of its neighbourhood, never pairwise. If
    ``n_neighbours`` is 0, this falls back to the peer group, then to the rest of the system. The
    only row in a system scores 1. See `embedding_criticality` for the options.
    """
    similarity_df = _compare_with_peers(
        embedded_df, model, block_size, NEIGHBOURHOOD_COMPONENTS, leave_out_own=True
    )
    score_columns = {
        "n_neighbours": F.col("_neighbours"),
        "v_final": 1 - F.col("_closeness"),
    }
    return similarity_df.withColumns(score_columns).drop("_neighbours", "_closeness")


def score_embedding_criticality(
    scorer_input: DataFrame, row_id: str = "req_id"
) -> DataFrame:
    """Fit an embedding model on the input and score the rows with `embedding_criticality`."""
    return embedding_criticality(*embed_issues(scorer_input, row_id=row_id))


def score_embedding_volatility(
    scorer_input: DataFrame, row_id: str = "req_id"
) -> DataFrame:
    """Fit an embedding model on the input and score the rows with `embedding_volatility`."""
    return embedding_volatility(*embed_issues(scorer_input, row_id=row_id))


def _compare_with_peers(
    embedded_df: DataFrame,
    model: WordVectors | None,
    block_size: int,
    components: Sequence[int],
    leave_out_own: bool,
) -> DataFrame:
    """Compute each row's neighbour count (``_neighbours``) and similarity (``_closeness``).

    Similarity is the cosine with the neighbourhood's vector sum, or 0 if negative or undefined.
    A block containing a whole peer group is scored locally. Other blocks receive their group's
    sums, and a row without peers receives its system's sum.
    """
    id_schema = embedded_df.drop(*_VECTOR_COLUMNS).schema
    id_columns = id_schema.names
    summarize_block = _make_block_summarizer(model, components)
    rows = embedded_df.drop("embedding" if model else "buckets")
    value_count = F.sum(DIMENSIONS + (F.size("buckets") if model else F.lit(0)))
    group_stats_df = materialize(
        rows.groupBy(*PEER_GROUP).agg(
            (value_count / block_size).alias("load"),
            F.ceil(value_count / block_size).alias("_blocks"),
            ((F.count("*") == 1) & F.lit(leave_out_own)).alias("peerless"),
        )
    )

    def score_block(block: pa.Table, shared_sums: pa.Table) -> pa.Table:
        vectors, neighbourhood_ids, sums, counts = summarize_block(block)
        if shared_sums.num_rows:
            # The system-wide sum goes in an extra last slot (index -1) that no row maps to.
            sums, counts = np.zeros((len(sums) + 1, DIMENSIONS)), np.zeros(
                len(sums) + 1, np.int64
            )
            indices = shared_sums["place"].to_numpy()
            totals = shared_sums["sum"].combine_chunks().flatten()
            sums[indices] = totals.to_numpy().reshape(-1, DIMENSIONS)
            counts[indices] = shared_sums["size"].to_numpy()
        sums[counts < 2] = sums.sum(axis=0)
        cosines = np.empty(len(vectors))
        for start in range(0, len(vectors), SLICE_ROWS):
            batch = slice(start, start + SLICE_ROWS)
            batch_vectors = vectors[batch].astype(float)
            peer_sums = sums[neighbourhood_ids[batch]]
            if leave_out_own:
                peer_sums -= batch_vectors
            norm_products = np.sqrt(
                np.vecdot(batch_vectors, batch_vectors)
                * np.vecdot(peer_sums, peer_sums)
            )
            cosines[batch] = np.vecdot(batch_vectors, peer_sums) / norm_products.clip(
                min=1e-12
            )
        metrics = {
            "_neighbours": (counts[neighbourhood_ids] - 1).clip(min=0),
            "_closeness": cosines.clip(0, 1),
        }
        return pa.table({name: block[name] for name in id_columns} | metrics)

    blocks = _group_by_block(rows, group_stats_df)
    sums_df = _cross_block_sums(
        blocks, group_stats_df, summarize_block, with_systems=leave_out_own
    )
    schema = StructType(
        [*id_schema, *StructType.fromDDL("_neighbours long, _closeness double")]
    )
    return blocks.cogroup(sums_df.groupBy(*_BLOCK_KEYS)).applyInArrow(
        score_block, schema
    )


def _group_by_block(rows: DataFrame, group_stats_df: DataFrame) -> GroupedData:
    """Group rows by block, salting large peer groups. Both passes reuse this single shuffle."""
    total_load = group_stats_df.agg(F.sum("load")).first()[0] or 0
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    large_groups_df = group_stats_df.where("_blocks > 1").select(*PEER_GROUP, "_blocks")
    block_id = F.pmod(
        F.xxhash64(*rows.drop(*_VECTOR_COLUMNS).columns), F.col("_blocks")
    )
    return (
        rows.join(F.broadcast(large_groups_df), list(PEER_GROUP), "left")
        .fillna({"_blocks": 1})
        .withColumn("_block", block_id)
        .repartition(
            max(2 * parallelism, int(total_load / _BLOCKS_PER_TASK)), *_BLOCK_KEYS
        )
        .groupBy(*_BLOCK_KEYS)
    )


def _cross_block_sums(
    blocks: GroupedData,
    group_stats_df: DataFrame,
    summarize_block: _BlockSummarizer,
    with_systems: bool,
) -> DataFrame:
    """Aggregate ``sum`` and ``size`` per neighbourhood for blocks that depend on other blocks.

    ``place`` is the neighbourhood ID. System-wide totals use ``place`` -1 and a null ``source``
    class.
    """

    def compute_partial_sums(block: pa.Table) -> pa.Table:
        group, partials = (
            block.select([*PEER_GROUP, "_blocks"]).slice(0, 1).to_pylist()[0],
            [],
        )
        if with_systems or group["_blocks"] > 1:
            _, _, sums, counts = summarize_block(block)
            if with_systems:
                partials.append((None, -1, sums.sum(axis=0), counts.sum()))
            if group["_blocks"] > 1:
                partials += [
                    (group["class"], i, sums[i], counts[i])
                    for i in np.flatnonzero(counts)
                ]
        records = [
            dict(zip(arrow_schema.names, (group["system"], *row))) for row in partials
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    key_schema = group_stats_df.select("system", F.col("class").alias("source")).schema
    schema = StructType(
        [*key_schema, *StructType.fromDDL("place int, sum array<double>, size long")]
    )
    arrow_schema = to_arrow_schema(schema)
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sum"))))
    totals_df = (
        blocks.applyInArrow(compute_partial_sums, schema)
        .groupBy(F.struct("system", "source").alias("source"), "place")
        .agg(vector_sum.alias("sum"), F.sum("size").alias("size"))
    )
    join_key = F.struct(
        "system", F.when(~F.col("peerless"), F.col("class")).alias("source")
    )
    target_groups_df = group_stats_df.where("_blocks > 1 OR peerless").withColumn(
        "source", join_key
    )
    return totals_df.join(target_groups_df, "source").select(
        *(F.col(name).alias(name) for name in PEER_GROUP),
        F.expr("explode(sequence(0L, _blocks - 1)) AS _block"),
        "place",
        "sum",
        "size",
    )


def _make_block_summarizer(
    model: WordVectors | None, components: Sequence[int]
) -> _BlockSummarizer:
    """Build a `_BlockSummarizer` that assigns neighbourhoods by the signs of ``components``."""
    encode, components = model.encoder() if model else None, list(components)
    bit_weights = 1 << np.arange(len(components))

    def summarize_block(
        block: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        if encode:
            vectors = encode(block["buckets"].combine_chunks())
        else:
            vectors = block["embedding"].combine_chunks().flatten().to_numpy()
            vectors = vectors.reshape(-1, DIMENSIONS)
        neighbourhood_ids = (
            vectors[:, components].astype(float) > NOISE_TOLERANCE
        ) @ bit_weights
        counts = np.bincount(neighbourhood_ids, minlength=1 << len(bit_weights))
        sums = np.zeros((len(counts), DIMENSIONS))
        for i in np.flatnonzero(counts):
            sums[i] = vectors[neighbourhood_ids == i].sum(axis=0, dtype=float)
        return vectors, neighbourhood_ids, sums, counts

    return summarize_block
