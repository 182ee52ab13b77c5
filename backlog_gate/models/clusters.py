"""Readiness profiles: k-means on the three scores, initialized at the eight low/high combinations.

Spark ML's k-means chooses its own initial centroids, so its cluster IDs are not comparable across
runs. Here each ID has a fixed initial centroid: cluster 4, for example, always starts at high
criticality, low specificity and low volatility.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.schemas import SCORE_COLUMNS

Centre = tuple[float, ...]

INITIAL_CENTRES: tuple[Centre, ...] = tuple(
    product((0.25, 0.75), repeat=len(SCORE_COLUMNS))
)


def _literals(centre: Centre) -> list[str]:
    return [f"double('{coordinate}')" for coordinate in centre]


def assign_clusters(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add ``cluster_no``, the index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(centre: Centre) -> str:
        deltas = (
            f"({x} - {coordinate})"
            for x, coordinate in zip(SCORE_COLUMNS, _literals(centre))
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = F.expr(f"array({', '.join(map(squared_distance, centres))})")
    nearest_index = F.expr("int(array_position(distances, array_min(distances)) - 1)")
    distances_df = points.withColumn("distances", distances)
    return distances_df.withColumn("cluster_no", nearest_index).drop("distances")


def _means() -> list[Column]:
    return [F.expr(f"avg({x}) AS centre_{x}") for x in SCORE_COLUMNS]


def fit_centres(
    points: DataFrame, centres: Sequence[Centre], max_iterations: int
) -> list[Centre]:
    """Run Lloyd's algorithm until the centroids converge or ``max_iterations`` is reached.

    Each iteration is one aggregation that collects a row per cluster. Empty clusters keep their
    previous centroid.
    """
    centres = list(centres)
    for _ in range(max_iterations):
        means = (
            assign_clusters(points, centres)
            .groupBy("cluster_no")
            .agg(*_means())
            .collect()
        )
        updated = {row[0]: tuple(row[1:]) for row in means}
        previous, centres = centres, [
            updated.get(i, centre) for i, centre in enumerate(centres)
        ]
        if centres == previous:
            break
    return centres


def describe_clusters(assignments: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Return each cluster's size and mean, falling back to ``centres`` for empty clusters."""
    rows = ", ".join(
        f"({i}, {', '.join(_literals(centre))})" for i, centre in enumerate(centres)
    )
    centres_df = assignments.sparkSession.sql(
        f"SELECT * FROM VALUES {rows} AS start(cluster_no, c, s, v)"
    )
    stats_df = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("n_points"), *_means()
    )
    return centres_df.join(stats_df, "cluster_no", "left").selectExpr(
        "cluster_no",
        "coalesce(n_points, 0) AS n_points",
        *(f"coalesce(centre_{x}, {x}) AS centre_{x}" for x in SCORE_COLUMNS),
    )
