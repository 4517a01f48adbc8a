"""Connected components: union-find within a task, and large-star/small-star across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from shopstrata.sources.scratch import ObservedMetrics, materialize


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of indices in place. ``roots`` always maps each index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every connected node except each component's minimum.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps alternate until neither changes an edge (Kiveris et al., 2014). They never increase the
    edge count and need only a minimum per node, so no task collects a full adjacency list.
    """
    while True:
        edges, large_star_changes = _large_star(edges)
        edges, small_star_changes = _small_star(edges)
        if not large_star_changes and not small_star_changes:
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Redirect each edge to the minimum neighbour of its lower endpoint, if that is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    updated_edges = edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )
    return _materialize_edges(updated_edges)


def _small_star(edges: DataFrame) -> tuple[DataFrame, int]:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    is_moved = col("low") != col("least")
    updated_edges = edges.join(_find_min_neighbours(edges), "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_moved.alias("moved"),
    )
    return _materialize_edges(
        updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    metrics = ObservedMetrics(moved=count_if("moved"))
    return materialize(metrics.watch(edges).drop("moved")), metrics.values()["moved"]
