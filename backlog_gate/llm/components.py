"""Connected components via edge contraction within partitions and pointer jumping across them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.groups import salted_left_join
from backlog_gate.storage import materialize

LINK_SCHEMA = "node long, parent long"

_LINK_BATCH_SIZE = 1 << 19


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the minimum ``label`` in its connected component, as ``component``.

    ``nodes`` has one row per node, and ``edges`` follows ``LINK_SCHEMA``. Null labels are ignored.
    """
    node_roots = materialize(
        nodes.join(_find_roots(edges), "node", "left").select(
            "node", "label", F.coalesce("parent", "node").alias("root")
        )
    )
    min_labels = node_roots.groupBy("root").agg(F.min("label").alias("component"))
    return salted_left_join(node_roots, min_labels, "root", "node").select(
        "node", "component"
    )


def contract_links(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of 2 x n edge arrays to fewer edges while preserving connectivity."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count >= _LINK_BATCH_SIZE:
            yield pa.record_batch(
                list(link_to_roots(np.hstack(buffer))), ["node", "parent"]
            )
            buffer, edge_count = [], 0
    if edge_count:
        yield pa.record_batch(
            list(link_to_roots(np.hstack(buffer))), ["node", "parent"]
        )


def link_to_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each non-root node in a 2 x n edge array to its root, the component's minimum node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parents != np.arange(len(nodes))
    return nodes[non_root], nodes[parents[non_root]]


def _find_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root node with its root, the component's minimum node, as ``parent``.

    An iteration never adds edges, and it at least halves the depth of every tree.
    """
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        forest = materialize(sorted_edges.mapInArrow(_contract_sorted, LINK_SCHEMA))
        parents = forest.groupBy("node").agg(
            F.min("parent").alias("parent"), F.max("parent").alias("rival")
        )
        if _has_converged(parents):
            return parents.drop("rival")
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("above")
        )
        edges = salted_left_join(
            forest.distinct(), grandparents, "parent", "node"
        ).select("node", F.coalesce("above", "parent").alias("parent"))


def _has_converged(parents: DataFrame) -> bool:
    """Return whether no node has multiple parents and every parent is a root."""
    parent_ids = parents.select(
        F.col("parent").alias("node"), F.lit(True).alias("is_hub")
    ).distinct()
    is_unresolved = F.col("is_hub") | (F.col("parent") != F.col("rival"))
    return parents.join(parent_ids, "node", "left").filter(is_unresolved).count() == 0


def _contract_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node, keeping each node's edges in the same batch."""

    def rebatch_by_node() -> Iterator[np.ndarray]:
        remainder = np.empty((2, 0), np.int64)
        for batch in batches:
            edges = np.hstack(
                [remainder, [column.to_numpy() for column in batch.columns]]
            )
            complete, remainder = np.hsplit(
                edges, np.searchsorted(edges[0], edges[0, -1:])
            )
            yield complete
        yield remainder

    return contract_links(rebatch_by_node())
