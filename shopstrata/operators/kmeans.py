"""K-Means that shares each pass over the data across restarts, cluster counts and groups.

MLlib fits one restart of one model at a time and cannot warm-start from saved centroids, so ten
restarts for 24 states would take 240 separate fits. Here each pass sends the centroids of all
active models to the tasks, each task computes partial sums per model and cluster, and Spark
aggregates them. Points are not shuffled during a pass, so skewed groups add no extra cost.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shopstrata.errors import DataError
from shopstrata.operators import lloyd
from shopstrata.operators.seeding import sample_seed_points
from shopstrata.settings import KMeansSettings
from shopstrata.sources.scratch import materialize

# Pickle the lloyd module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lloyd)

Centroids = Sequence[Sequence[float]] | np.ndarray

UNGROUPED = ""

_INIT_ROUNDS = 3
_OVERSAMPLING_FACTOR = 4
# Any step shorter than twice the distance to the cluster mean still lowers the cost.
_OVERRELAXATION_FACTOR = 1.9


@dataclass(frozen=True, eq=False)
class Clustering:
    """Centroids and their cluster statistics from one assignment pass over all points.

    Attributes:
        centroids: One row per cluster.
        sizes: Number of customers assigned to each centroid. Ties go to the lower cluster index.
        costs: Sum of squared distances to the centroid, per cluster.
        means: Mean of each cluster, which is its centroid after a standard Lloyd update.
        iterations: Number of iterations run.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray
    iterations: int

    @property
    def cost(self) -> float:
        """The within-cluster sum of squares (inertia)."""
        return float(self.costs.sum())

    @property
    def size(self) -> int:
        """The number of customers."""
        return int(self.sizes.sum())

    @property
    def spread(self) -> float:
        """The total sum of squares around the overall mean."""
        overall_mean = np.average(self.means, axis=0, weights=self.sizes)
        corrections = (
            (self.means - overall_mean) ** 2 - (self.means - self.centroids) ** 2
        ).sum(axis=1)
        return self.cost + float(self.sizes @ corrections)


class Points:
    """Feature vectors materialized for repeated passes.

    Vectors are deduplicated and weighted by their count. RFM features have low cardinality, so
    this table grows far more slowly than the number of customers.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[str], group: str | None = None
    ) -> None:
        self.features = tuple(features)
        group_key = col(group) if group else lit(UNGROUPED)
        weighted_df = rows.groupBy(group_key.alias("group"), *features).agg(
            count("*").alias("weight")
        )
        self.table = materialize(weighted_df)
        self._is_grouped = bool(group)

    def in_batches(self, size: int) -> Iterator[tuple[list[str], "Points"]]:
        """Yield batches of up to ``size`` groups with their points."""
        if not self._is_grouped:
            yield [UNGROUPED], self
            return
        group_rows = (
            self.table.select("group").distinct().orderBy("group").toLocalIterator()
        )
        while groups := [row.group for row in islice(group_rows, size)]:
            batch = copy(self)
            batch.table = self.table.where(col("group").between(groups[0], groups[-1]))
            yield groups, batch


def fit(points: Points, settings: KMeansSettings) -> Clustering:
    """Fit K-Means on ungrouped points and return the best restart."""
    return best(fit_restarts(points, settings)[UNGROUPED, settings.clusters])


def best(starts: Sequence[Clustering]) -> Clustering:
    """Return the first lowest-cost restart, preferring those without empty clusters."""
    return min(starts, key=lambda result: (not result.sizes.all(), result.cost))


def fit_restarts(
    points: Points,
    settings: KMeansSettings,
    cluster_counts: Sequence[int] | None = None,
) -> dict[tuple[str, int], list[Clustering]]:
    """Fit all restarts and return their results, keyed by group and cluster count.

    Restarts are initialized with k-means|| over all points, and every iteration scans all points.
    Clusters are indexed in ascending order of their centroids. A group with fewer distinct points
    than clusters gets one cluster per point.

    Raises:
        DataError: If there are no points.
    """
    fitted = defaultdict(list)
    for groups, batch in points.in_batches(settings.groups_per_pass):
        starts = _choose_starts(
            batch, groups, settings, cluster_counts or [settings.clusters]
        )
        unique_starts = list(
            dict.fromkeys(
                (group, centroids) for (group, _, _), centroids in starts.items()
            )
        )
        results = _run_lloyd(batch, unique_starts, settings, is_fresh=True)
        results_by_start = dict(zip(unique_starts, results, strict=True))
        for (group, n_clusters, _), centroids in sorted(starts.items()):
            fitted[group, n_clusters].append(results_by_start[group, centroids])
    if not fitted:
        raise DataError("there are no points to cluster")
    return dict(fitted)


def warm_start(
    points: Points, centroids: Centroids, settings: KMeansSettings
) -> Clustering:
    """Fit ungrouped points starting from the given centroids, preserving cluster indices."""
    [result] = _run_lloyd(points, [(UNGROUPED, centroids)], settings, is_fresh=False)
    return replace(evaluate(points, result.means), iterations=result.iterations)


def evaluate(points: Points, centroids: Centroids) -> Clustering:
    """Compute cluster statistics on ungrouped points without updating the centroids."""
    return _run_assignment_pass(
        points, {0: (UNGROUPED, np.array(centroids, dtype=float))}, 0
    )[0]


def _choose_starts(
    points: Points,
    groups: Sequence[str],
    settings: KMeansSettings,
    cluster_counts: Sequence[int],
) -> dict[tuple[str, int, int], tuple[tuple[float, ...], ...]]:
    """Return initial centroids keyed by group, cluster count and restart index.

    Each restart samples candidates over a few rounds, favouring points far from its existing
    candidates. A final pass weights each candidate by the points assigned to it. All cluster
    counts select their centroids from the same candidates.
    """
    group_restarts = list(product(groups, range(settings.starts)))
    empty_centroids = np.empty((0, len(points.features)))
    models = {
        model_id: (group, empty_centroids)
        for model_id, (group, _) in enumerate(group_restarts)
    }
    for init_round in range(_INIT_ROUNDS):
        sample_size = _OVERSAMPLING_FACTOR * max(cluster_counts)
        seed = (settings.seed, init_round)
        samples = sample_seed_points(
            points.table, points.features, models, sample_size, seed
        )
        models = {
            i: (group, np.vstack([centroids, samples[i]]))
            for i, (group, centroids) in models.items()
        }

    starts = {}
    weighted_candidates = _run_assignment_pass(points, models, 0)
    for (model_id, candidates), n_clusters in product(
        weighted_candidates.items(), cluster_counts
    ):
        group, restart = group_restarts[model_id]
        rng = np.random.default_rng([settings.seed, n_clusters, restart])
        initial_centroids = lloyd.choose_initial_centroids(
            candidates.centroids.T, candidates.sizes, n_clusters, rng
        )
        starts[group, n_clusters, restart] = tuple(
            map(tuple, initial_centroids.tolist())
        )
    return starts


def _run_lloyd(
    points: Points,
    starts: Sequence[tuple[str, Centroids]],
    settings: KMeansSettings,
    is_fresh: bool,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all starts at once, stopping each when its centroids converge.

    With ``is_fresh``, centroids stay sorted in ascending order, empty clusters are reseeded from
    newly sampled points, and slow convergence triggers over-relaxation. Warm starts use standard
    updates and, because cluster indices are meaningful, preserve them and allow empty clusters.
    """
    active_models = {
        i: (group, np.array(centroids, dtype=float))
        for i, (group, centroids) in enumerate(starts)
    }
    results: dict[int, Clustering] = {}
    for iteration in range(1, settings.max_iterations + 1):
        previous_results = dict(results) if is_fresh else {}
        results |= _run_assignment_pass(points, active_models, iteration)
        reseed_ids = {
            model_id
            for model_id in active_models
            if is_fresh and not results[model_id].sizes.all()
        }
        active_models = {
            model_id: (
                group,
                _next_centroids(results[model_id], previous_results.get(model_id)),
            )
            for model_id, (group, centroids) in active_models.items()
            if model_id in reseed_ids
            or lloyd.squared_centroid_shift(centroids, results[model_id].means)
            > settings.tolerance
        }
        if reseed_ids:
            reseed_models = {i: active_models[i] for i in sorted(reseed_ids)}
            seed = (settings.seed, -iteration)
            for model_id, samples in sample_seed_points(
                points.table, points.features, reseed_models, 1, seed
            ).items():
                reseed_models[model_id][1][
                    np.flatnonzero(results[model_id].sizes == 0)[: len(samples)]
                ] = samples
        if is_fresh:
            active_models = {
                i: (group, centroids[lloyd.argsort_centroids(centroids)])
                for i, (group, centroids) in active_models.items()
            }
        if not active_models:
            break
    return [results[model_id] for model_id in range(len(starts))]


def _next_centroids(current: Clustering, before: Clustering | None) -> np.ndarray:
    """Return the cluster means, applying over-relaxation to save passes if convergence is slow."""
    squared_shift = lloyd.squared_centroid_shift(current.centroids, current.means)
    if before and 4 * squared_shift > lloyd.squared_centroid_shift(
        before.centroids, before.means
    ):
        return current.centroids + _OVERRELAXATION_FACTOR * (
            current.means - current.centroids
        )
    return current.means.copy()


def _run_assignment_pass(
    points: Points, models: Mapping[int, tuple[str, np.ndarray]], iteration: int
) -> dict[int, Clustering]:
    """Assign every point to its nearest centroid in each model of its group."""
    features = points.features
    sum_columns = ["size", "cost", *features]
    group_models = lloyd.models_by_group(models)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for group, batch in lloyd.split_batches_by_group(batches):
            coordinates = lloyd.extract_coordinates(batch, features)
            weights = batch["weight"].to_numpy()
            for model_id, centroids in group_models[group].items():
                sums[model_id] += lloyd.cluster_sums(coordinates, weights, centroids)
        rows = [
            {
                "model": model_id,
                "cluster": cluster_id,
                **dict(zip(sum_columns, values, strict=True)),
            }
            for model_id, cluster_sums in sums.items()
            for cluster_id, values in enumerate(cluster_sums.tolist())
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    schema = "model long, cluster long, " + ", ".join(
        f"{name} double" for name in sum_columns
    )
    partial_sums_df = points.table.mapInArrow(compute_partial_sums, schema)
    totals = defaultdict(list)
    for model_id, _, *values in sorted(
        partial_sums_df.groupBy("model", "cluster").sum(*sum_columns).collect()
    ):
        totals[model_id].append(values)

    def build_clustering(centroids: np.ndarray, sums: np.ndarray) -> Clustering:
        means = lloyd.cluster_means(sums, centroids)
        return Clustering(
            centroids, sums[:, 0].astype(np.int64), sums[:, 1], means, iteration
        )

    if not totals:
        raise DataError("there are no points to cluster")
    return {
        model_id: build_clustering(centroids, np.array(totals[model_id]))
        for model_id, (_, centroids) in models.items()
    }
