"""Entity resolution for issue keys.

A moved issue keeps its internal ID but gets a new key, while a re-imported issue keeps its key but
gets a new ID. Both can happen repeatedly, so an issue's keys form a connected component of the
graph whose edges link keys that share an ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import run_concurrently
from backlog_gate.operators.joins import balanced_join
from backlog_gate.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges with ``node > parent``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, long chains converge in a logarithmic
    number of iterations, and no step collects a node's full adjacency list in one task.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _with_smallest_parent(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("smallest")
    )
    return balanced_join(edges, min_parents, [join_key], how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    return _with_smallest_parent(edges, "parent", "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    return (
        _with_smallest_parent(edges, "node", "inner")
        .selectExpr("if(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "name")
    node_flags = endpoints.groupBy("name").agg(
        F.expr("count(*) > 1 AND any(role = 'node') AS crowded")
    )
    return node_flags.filter("crowded").isEmpty()


def identity_groups(key_id_pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Resolve each key in the ``issue_key, internal_id`` pairs to its group and score lookup key.

    ``group_key`` is the group's smallest key. ``scored_key`` is the key itself if it has a score
    row, otherwise the group's smallest key that has one. The graph includes only the small subset
    of keys that are linked to another key.
    """
    distinct_pairs = materialize(
        key_id_pairs.select("issue_key", "internal_id")
        .filter("issue_key IS NOT NULL")
        .distinct()
    )
    components, keys = run_concurrently(
        key_id_pairs.sparkSession,
        lambda: connected_components(_build_edges(distinct_pairs)),
        lambda: materialize(_keys_with_own_scores(distinct_pairs, scores)),
    )
    members = components.selectExpr(
        "explode(array(node, parent)) AS issue_key", "parent"
    ).distinct()
    groups = (
        members.join(keys, "issue_key")
        .groupBy("parent")
        .agg(F.count("*").alias("size"), F.min("own_scores").alias("group_scores"))
    )
    return keys.join(
        balanced_join(members, groups, ["parent"]), "issue_key", "left"
    ).selectExpr(
        "issue_key",
        "coalesce(parent, issue_key) AS group_key",
        "coalesce(size, 1) AS n_keys",
        "coalesce(own_scores, group_scores) AS scored_key",
    )


def _build_edges(key_id_pairs: DataFrame) -> DataFrame:
    """Connect keys that share an ID to the smallest of them, avoiding all-pairs edges."""
    shared_ids = (
        key_id_pairs.filter("internal_id IS NOT NULL")
        .groupBy("internal_id")
        .agg(F.min("issue_key").alias("parent"), F.count("*").alias("n_keys"))
        .filter("n_keys > 1")
    )
    edges = balanced_join(key_id_pairs, shared_ids, ["internal_id"]).filter(
        "issue_key > parent"
    )
    return edges.selectExpr("issue_key AS node", "parent").distinct()


def _keys_with_own_scores(key_id_pairs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return distinct keys, with ``own_scores`` set to the key if it has a score row, else null."""
    scored_keys = (
        scores.select("issue_key")
        .distinct()
        .withColumn("own_scores", F.col("issue_key"))
    )
    return (
        key_id_pairs.select("issue_key")
        .distinct()
        .join(scored_keys, "issue_key", "left")
    )
