"""NumPy routines that K-Means runs inside Spark tasks on batches of weighted points.

Points are arrays of shape (features, points); centroids have shape (clusters, features).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa


def split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each batch by its ``group`` column and yield (group, rows) pairs."""
    for batch in batches:
        groups = batch["group"].dictionary_encode()
        codes = groups.indices.to_numpy()
        sorted_batch = batch.take(codes.argsort(kind="stable"))
        sizes = np.bincount(codes)
        for group, size, end in zip(
            groups.dictionary.to_pylist(), sizes, sizes.cumsum()
        ):
            yield group, sorted_batch.slice(end - size, size)


def models_by_group(
    models: Mapping[int, tuple[str, np.ndarray]],
) -> dict[str, dict[int, np.ndarray]]:
    """Index centroids by group and model ID. Unknown groups map to an empty dict."""
    group_models = defaultdict(dict)
    for model_id, (group, centroids) in models.items():
        group_models[group][model_id] = centroids
    return group_models


def extract_coordinates(rows: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    """Return the feature columns as a float array of shape (features, points)."""
    return np.array([rows[name].to_numpy() for name in features], float)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, one row per centroid."""
    return sum(
        (values - centroid_values[:, None]) ** 2
        for values, centroid_values in zip(points, centroids.T, strict=True)
    )


def cluster_sums(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the total weight, cost and weighted coordinate sums of each centroid's points."""
    distances = squared_distances(points, centroids)
    labels = np.zeros(len(weights), dtype=np.intp)
    min_distances = distances[0]
    for cluster_id in range(1, len(centroids)):
        np.putmask(labels, distances[cluster_id] < min_distances, cluster_id)
        min_distances = np.minimum(min_distances, distances[cluster_id])
    weighted_terms = (weights, weights * min_distances, *(weights * points))
    return np.column_stack(
        [np.bincount(labels, term, len(centroids)) for term in weighted_terms]
    )


def cluster_means(sums: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute cluster means from ``cluster_sums``. Empty clusters keep their centroid."""
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centroids.copy(), where=sums[:, :1] > 0
    )


def squared_centroid_shift(before: np.ndarray, after: np.ndarray) -> float:
    """Return the sum of squared distances between the old and new centroids."""
    return float(((after - before) ** 2).sum())


def min_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray | float:
    """Return each point's squared distance to its nearest centroid, or 1 if there are none."""
    return squared_distances(points, centroids).min(axis=0) if len(centroids) else 1.0


def draw_exponentials(hashes: np.ndarray, stream: int) -> np.ndarray:
    """Draw one standard exponential per 64-bit hash, independent across streams (SplitMix64)."""
    mixed = hashes.view(np.uint64) + np.uint64(stream * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return -np.log1p(-((mixed >> 11) / 2**53))


def choose_initial_centroids(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Select initial centroids from a small set of weighted candidates, in ascending order.

    Uses greedy k-means++ (Arthur and Vassilvitskii, 2007) to keep them well separated.
    """
    selected_indices = []
    min_distances = np.full(len(weights), np.inf)
    for _ in range(min(clusters, len(weights))):
        sampling_weights = weights * min_distances if selected_indices else weights
        n_trials = 2 + int(np.log(clusters)) if selected_indices else 1
        candidates = rng.choice(
            len(weights), n_trials, p=sampling_weights / sampling_weights.sum()
        )
        trial_distances = np.minimum(
            min_distances, squared_distances(points, points.T[candidates])
        )
        best_trial = np.argmin((trial_distances * weights).sum(axis=1))
        selected_indices.append(candidates[best_trial])
        min_distances = trial_distances[best_trial]

    centroids = points.T[selected_indices]
    return centroids[argsort_centroids(centroids)]


def argsort_centroids(centroids: np.ndarray) -> np.ndarray:
    """Return the indices that sort the centroids lexicographically."""
    return np.lexsort(centroids.T[::-1])
