"""Assign points to centroids and compare cluster assignments using native Spark expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode,
    try_divide,
    var_pop,
    when,
)

from shopstrata.operators.kmeans import Centroids, Points
from shopstrata.sources.tables import create_local_dataframe


def squared_distances(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return an array column of squared Euclidean distances from a row to each centroid."""

    def build_distance_sql(centroid: Sequence[float]) -> str:
        pairs = zip(feature_cols, centroid, strict=True)
        return _sum_of_squares(f"{name} - ({float(coord)!r}D)" for name, coord in pairs)

    return array(*(expr(build_distance_sql(centroid)) for centroid in centroids))


def nearest_cluster(distances: Column) -> Column:
    """Return the nearest cluster id given ``squared_distances``, breaking ties by lowest id."""
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def assign_clusters_by_group(
    df: DataFrame,
    feature_cols: Sequence[str],
    group_col: str,
    centroids: Mapping[str, Centroids],
) -> DataFrame:
    """Add each row's nearest ``k_cluster`` and ``centroid``, using its group's centroids."""
    models = create_local_dataframe(
        df.sparkSession,
        centroids.items(),
        f"{group_col} string, centroids array<array<double>>",
    )
    distance_sql = _sum_of_squares(
        f"{name} - at[{i}]" for i, name in enumerate(feature_cols)
    )
    return (
        df.join(models, group_col)
        .withColumn("distances", expr(f"transform(centroids, at -> {distance_sql})"))
        .withColumn("k_cluster", nearest_cluster(col("distances")))
        .selectExpr(*df.columns, "k_cluster", "centroids[k_cluster] AS centroid")
    )


def with_silhouette(
    df: DataFrame, feature_cols: Sequence[str], cluster_col: str
) -> DataFrame:
    """Add each row's ``silhouette`` coefficient using squared Euclidean distance.

    The mean squared distance from a point to a cluster's members equals its squared distance to
    their mean plus their variance, so small per-cluster aggregates replace pairwise distances.
    """
    cluster_stats = (
        df.groupBy(col(cluster_col).alias("number"))
        .agg(
            F.count("*").alias("size"),
            array(*map(avg, feature_cols)).alias("mean"),
            sum(map(var_pop, feature_cols)).alias("variance"),
        )
        .collect()
    )
    distances = squared_distances(feature_cols, [stats.mean for stats in cluster_stats])
    mean_dists = [
        col("_distances")[i] + stats.variance for i, stats in enumerate(cluster_stats)
    ]
    silhouettes = []
    for i, stats in enumerate(cluster_stats):
        if stats.size > 1 and len(cluster_stats) > 1:
            intra_dist = mean_dists[i] * stats.size / (stats.size - 1)
            inter_dist = array_min(array(*mean_dists[:i], *mean_dists[i + 1 :]))
            silhouette = try_divide(
                inter_dist - intra_dist, greatest(intra_dist, inter_dist)
            )
            silhouettes.append(when(col(cluster_col) == stats.number, silhouette))
    return (
        df.withColumn("_distances", distances)
        .withColumn("silhouette", coalesce(*silhouettes, lit(0.0)))
        .drop("_distances")
    )


def count_cluster_overlaps(
    points: Points, baseline: Centroids, candidates: Sequence[Centroids]
) -> np.ndarray:
    """Return a contingency matrix of customer counts between ``baseline`` and each candidate."""

    def assign_cluster(centroids: Centroids) -> Column:
        return nearest_cluster(squared_distances(points.features, centroids))

    labelled_df = points.table.select(
        "weight",
        assign_cluster(baseline).alias("base"),
        array(*map(assign_cluster, candidates)).alias("others"),
    )
    cells = labelled_df.select("weight", "base", posexplode("others")).groupBy(
        "pos", "base", "col"
    )
    counts = np.zeros(
        (len(candidates), len(baseline), max(map(len, candidates))), dtype=np.int64
    )
    for model_index, baseline_cluster, candidate_cluster, count in cells.sum(
        "weight"
    ).collect():
        counts[model_index, baseline_cluster, candidate_cluster] = count
    return counts


def solve_linear_assignment(costs: np.ndarray) -> tuple[int, ...]:
    """Assign a distinct column to each row of a small square matrix, minimizing total cost."""

    @cache
    def solve(unassigned: frozenset[int]) -> tuple[float, tuple[int, ...]]:
        row = len(costs) - len(unassigned)
        options = ((column, *solve(unassigned - {column})) for column in unassigned)
        pairings = (
            (costs[row, column] + cost, (column, *rest))
            for column, cost, rest in options
        )
        return min(pairings, default=(0.0, ()))

    return solve(frozenset(range(len(costs))))[1]


def _sum_of_squares(terms: Iterable[str]) -> str:
    return " + ".join(f"({term}) * ({term})" for term in terms)
