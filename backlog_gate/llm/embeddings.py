"""Near-duplicate vector detection: retrieve candidates by binary code, verify by exact cosine.

Every vector is indexed in every Hamming table under the id of its *cell*: a cluster of vectors
close to their bucket's leader. A large group of duplicates thus collapses into a few cells, and
candidate pairs are generated between cells only. Using cell centres and radii, the triangle
inequality then marks a pair as fully linked or prunes it. The remaining cells are compared pairwise
in blocks, and each task emits only link counts and a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.components import label_components, link_to_roots
from backlog_gate.llm.fitting import bounded_sample
from backlog_gate.llm.groups import block_pairs, salted_left_join, matching_pairs
from backlog_gate.llm.itq import SKETCH_WORDS, Quantiser, fit_quantiser
from backlog_gate.storage import materialize

MIN_COSINE = 0.9

_MAX_SAMPLE_VALUES = 1 << 22
_KEY_BITS = (8, 32)
# Tolerance in radians. Bounds this close to the threshold fall back to the exact cosine.
_MARGIN = 1e-6
# Maximum radii of a leader's inner and outer cells, as multiples of the threshold angle.
_TIGHT, _LOOSE = 1 / 3, 5 / 4
# Only buckets with at most this many rows may leave outliers as singleton cells.
_SMALL_GROUP_ROWS = 16


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.99,
    sample_rows: int = 8192,
    block_size: int = 512,
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row. ``component_id`` is
    the smallest id in the component, and ``kept`` marks the rows with that id.

    Pairs below ``min_cosine`` are never linked. The index is fitted on at most ``sample_rows``
    vectors and sized for the target ``recall`` at the threshold; recall is higher for closer pairs.

    Null, empty and zero vectors, and those with a null or non-finite value, are never linked.
    Shorter vectors are zero-padded. Rows with duplicate or null ids are treated as separate
    vectors, and ``component_id`` is null only if every id in the component is null. Empty input
    returns an empty result.
    """
    vector = F.col("vector")
    rows = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (is_finite & F.exists(vector, lambda x: x != 0)).eqNullSafe(True)
    result = rows.filter(~is_valid).select(
        "vec_id",
        F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )

    valid_rows = rows.filter(is_valid)
    count, width = valid_rows.agg(F.count("*"), F.max(F.size(vector))).first()
    if count:
        sample = bounded_sample(
            valid_rows.select(vector), F.lit(width), sample_rows, _MAX_SAMPLE_VALUES
        )
        unit_vectors = normalize_vectors(sample["vector"].combine_chunks(), width)
        key_bits = int(np.clip(count.bit_length(), *_KEY_BITS))
        quantiser, calibration = fit_quantiser(
            unit_vectors, key_bits, min_cosine, recall
        )

        max_angle = acos(min_cosine)
        members, cells = _build_cells(valid_rows, quantiser, max_angle)
        candidates = _find_candidate_pairs(
            members, quantiser, calibration.sketch_distance, max_angle, block_size
        )
        pairs = _cell_pairs(candidates, cells, width, max_angle)
        result = _link(members, pairs, min_cosine, width, block_size).unionByName(
            result
        )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert finite, non-zero vectors to L2-normalized matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode_vectors(encode: Callable[[np.ndarray], np.ndarray], width: int) -> Column:
    """Apply ``encode`` to the normalized ``vector`` column, returning an array of longs per row."""

    @F.arrow_udf("array<long>")
    def encode_udf(vectors: pa.Array) -> pa.Array:
        codes = encode(normalize_vectors(vectors, width))
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )

    return encode_udf("vector")


def _angle(left: str, right: str, width: int) -> Column:
    @F.arrow_udf("double")
    def angle_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        cosines = np.vecdot(
            normalize_vectors(left_vectors, width),
            normalize_vectors(right_vectors, width),
        )
        return pa.array(np.arccos(np.clip(cosines, -1, 1)))

    return angle_udf.asNondeterministic()(left, right)


def _bucket(quantiser: Quantiser, table: int) -> Column:
    return _encode_vectors(
        lambda vectors: quantiser.keys(vectors)[:, [table]], len(quantiser.centre)
    )[0]


def _assign_to_leaders(rows: DataFrame, width: int, max_angle: float) -> DataFrame:
    """Pick a leader per ``home`` bucket and add each row's ``cell``, ``centre`` and ``angle``.

    A row far from its leader becomes a singleton cell, flagged as ``stray`` if its bucket is large.
    """
    leaders = rows.groupBy("home").agg(
        F.min_by(F.struct("row", "vector"), F.xxhash64("row")).alias("leader"),
        (F.count("*") > _SMALL_GROUP_ROWS).alias("crowded"),
    )
    angle = F.col("angle")
    inner_cell_id = -1 - 2 * F.col("leader.row")
    is_near = (angle <= _LOOSE * max_angle) | (F.col("row") == F.col("leader.row"))
    cell_id = F.when(angle <= _TIGHT * max_angle, inner_cell_id).when(
        is_near, inner_cell_id - 1
    )
    return (
        salted_left_join(rows, leaders, "home", "row")
        .withColumn("angle", _angle("vector", "leader.vector", width))
        .select(
            *rows.columns,
            cell_id.otherwise(F.col("row")).alias("cell"),
            F.when(is_near, F.col("leader.row"))
            .otherwise(F.col("row"))
            .alias("centre"),
            F.when(is_near, angle).otherwise(0.0).alias("angle"),
            (F.col("crowded") & ~is_near).alias("stray"),
        )
    )


def _place(rows: DataFrame, quantiser: Quantiser, max_angle: float) -> DataFrame:
    """Assign every row to a cell.

    Outliers may form another cluster, so their bucket is split by the next hash table and new
    leaders are picked. Duplicates stay in the same bucket, while unrelated rows quickly separate.
    """
    assignments = []
    while True:
        assigned = materialize(
            _assign_to_leaders(rows, len(quantiser.centre), max_angle)
        )
        assignments.append(assigned.filter(~F.col("stray")))
        if (outliers := assigned.filter("stray")).isEmpty():
            return reduce(DataFrame.union, assignments).drop("home", "stray")
        next_bucket = F.xxhash64(
            "home", _bucket(quantiser, len(assignments) % quantiser.tables)
        )
        rows = materialize(
            outliers.select(rows.columns).withColumn("home", next_bucket)
        )


def _build_cells(
    rows: DataFrame, quantiser: Quantiser, max_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their cell attributes, and the cells with their centre ``vector``.

    A ``whole`` cell is a clique: its members are all linked and share one graph ``node``.
    """
    encoded = materialize(
        rows.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "home": _bucket(quantiser, 0),
                "sketch": _encode_vectors(quantiser.sketches, len(quantiser.centre)),
            }
        )
    )
    assigned = _place(encoded.drop("sketch"), quantiser, max_angle)
    cells = materialize(
        assigned.groupBy("cell", F.col("centre").alias("row"))
        .agg(F.count("*").alias("size"), F.max("angle").alias("radius"))
        .join(encoded.select("row", "vector", "sketch"), "row")
        .withColumn(
            "whole", (F.col("size") == 1) | (2 * F.col("radius") <= max_angle - _MARGIN)
        )
    )
    members = salted_left_join(assigned, cells.drop("row", "vector"), "cell", "row")
    node = F.when(F.col("whole"), F.col("cell")).otherwise(F.col("row"))
    return materialize(members.withColumn("node", node)), cells


def _find_candidate_pairs(
    members: DataFrame,
    quantiser: Quantiser,
    sketch_distance: int,
    max_angle: float,
    block_size: int,
) -> DataFrame:
    """Return ``left``/``right`` cell pairs with similar sketches and a shared bucket in any table."""
    keys = F.explode_outer(
        _encode_vectors(quantiser.keys, len(quantiser.centre))
    ).alias("key")
    sketch_cols = [
        F.col("sketch")[word].alias(f"bits_{word}") for word in range(SKETCH_WORDS)
    ]
    singletons, clustered = (
        members.filter(size_filter).select(keys, "cell", "radius", *sketch_cols)
        for size_filter in (F.col("size") == 1, F.col("size") > 1)
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"left_bits_{word}").bitwiseXOR(F.col(f"right_bits_{word}")))
        for word in range(SKETCH_WORDS)
    )
    is_close = hamming_distance * max_angle <= sketch_distance * (
        max_angle + _radius_sum()
    )
    pairs = matching_pairs(
        singletons.union(clustered.distinct()), "key", "cell", is_close, block_size
    )
    return pairs.select("left_cell", "right_cell").toDF("left", "right").distinct()


def _radius_sum() -> Column:
    return F.col("left_radius") + F.col("right_radius")


def _cell_pairs(
    candidates: DataFrame, cells: DataFrame, width: int, max_angle: float
) -> DataFrame:
    """Return cell pairs that may contain links, flagging fully linked pairs as ``complete``."""

    def alias_columns(df: DataFrame, side: str, *attributes: str) -> list[Column]:
        return [
            df["cell"].alias(side),
            *(df[c].alias(f"{side}_{c}") for c in attributes),
        ]

    attributes = "size", "radius", "whole", "vector"
    is_complete = F.col("angle") + _radius_sum() <= max_angle - _MARGIN
    inter_cell_pairs = (
        candidates.join(
            cells.select(*alias_columns(cells, "left", *attributes)), "left"
        )
        .join(cells.select(*alias_columns(cells, "right", *attributes)), "right")
        .withColumn("angle", _angle("left_vector", "right_vector", width))
        .filter(F.col("angle") - _radius_sum() <= max_angle + _MARGIN)
        .withColumn(
            "complete", is_complete & F.col("left_whole") & F.col("right_whole")
        )
    )
    intra_cell_pairs = cells.filter(~F.col("whole")).select(
        *alias_columns(cells, "left", "size"),
        *alias_columns(cells, "right", "size"),
        F.lit(False).alias("complete"),
    )
    return materialize(
        intra_cell_pairs.union(inter_cell_pairs.select(intra_cell_pairs.columns))
    )


def _link(
    members: DataFrame, pairs: DataFrame, min_cosine: float, width: int, block_size: int
) -> DataFrame:
    """Count each row's links and find its connected component."""
    member = F.struct("row", "node", "vector").alias("member")
    grouped = members.select(F.col("cell").alias("group"), "size", member)
    block_results = materialize(
        block_pairs(grouped, pairs.filter(~F.col("complete")), block_size).mapInArrow(
            partial(_compare_blocks, min_cosine, width),
            "row long, n_links long, node long, parent long",
        )
    )
    complete_pairs = pairs.filter("complete")
    edges = block_results.filter("node != parent").select("node", "parent")
    edges = edges.union(complete_pairs.select("right", "left"))
    nodes = members.groupBy("node").agg(F.min("vec_id").alias("label"))

    row_link_counts = block_results.groupBy("row").agg(
        F.sum("n_links").alias("own_links")
    )
    node_stats = (
        complete_pairs.select(
            F.col("left").alias("node"), F.col("right_size").alias("size")
        )
        .union(complete_pairs.select("right", "left_size"))
        .groupBy("node")
        .agg(F.sum("size").alias("cell_links"))
        .join(label_components(nodes, edges), "node", "right")
    )
    clique_links = F.when(F.col("whole"), F.col("size") - 1).otherwise(0)
    return (
        salted_left_join(members, node_stats, "node", "row")
        .join(row_link_counts, "row", "left")
        .select(
            "vec_id",
            (
                clique_links + F.zeroifnull("cell_links") + F.zeroifnull("own_links")
            ).alias("n_links"),
            F.col("component").alias("component_id"),
        )
    )


def _compare_blocks(
    min_cosine: float, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield every linked row's link count and smallest reachable node."""
    for batch in batches:
        for left, right, is_same_block in zip(*batch.columns):
            members = pa.concat_arrays([left.values, right.values])
            row_ids, nodes = (
                members.field("row").to_numpy(),
                members.field("node").to_numpy(),
            )
            unit_vectors = normalize_vectors(members.field("vector"), width)
            linked = (
                unit_vectors[: len(left)] @ unit_vectors[len(left) :].T >= min_cosine
            )
            edges = np.stack(
                np.nonzero(np.triu(linked, 1) if is_same_block.as_py() else linked)
            )
            edges[1] += len(left)
            indices, n_links = np.unique(edges, return_counts=True)
            if len(indices):
                parent_by_node = dict(zip(*link_to_roots(nodes[edges])))
                parents = [parent_by_node.get(node, node) for node in nodes[indices]]
                columns = [row_ids[indices], n_links, nodes[indices], parents]
                yield pa.record_batch(columns, ["row", "n_links", "node", "parent"])
