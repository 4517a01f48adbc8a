"""Tests for K-Means and cluster assignment on synthetic points."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import lit

from shopstrata import DataError, KMeansSettings
from shopstrata.operators import assignment, kmeans
from shopstrata.operators.seeding import sample_seed_points
from tests.support import assert_converged, squared_distances, reference_lloyd

AXES = ("x", "y", "z")
BLOB_CENTERS = np.array([[-9.0, 0, 0], [-3, 9, 0], [3, 0, 9], [9, 9, 9]])


def make_points_df(spark, points, **columns):
    coordinates = dict(zip(AXES, np.asarray(points, dtype=float).T.copy(), strict=True))
    return spark.createDataFrame(pa.table(coordinates | columns))


def make_blobs(size, cluster_std, seed=0):
    return np.random.default_rng(seed).normal(
        BLOB_CENTERS[:, None], cluster_std, (4, size, 3)
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_fit_returns_sorted_means_of_well_separated_blobs(spark, seed):
    blobs = make_blobs(50, 0.3)
    points = kmeans.Points(make_points_df(spark, blobs.reshape(-1, 3)), AXES)
    fit = kmeans.fit(points, KMeansSettings(seed=seed))
    assert fit.centroids == pytest.approx(blobs.mean(axis=1))
    assert fit.sizes.tolist() == [50] * 4
    assert fit.spread == pytest.approx(blobs.reshape(-1, 3).var(axis=0).sum() * 200)


def test_fit_cost_is_no_worse_than_mllib_on_large_skewed_data(spark):
    blob_points = make_blobs(30_000, 4.0).reshape(-1, 3)
    points = np.vstack([blob_points, np.ones((60_000, 3))])
    df = make_points_df(spark, points)
    fit = kmeans.fit(kmeans.Points(df, AXES), KMeansSettings())

    assert fit.size == len(points)
    assert fit.cost == pytest.approx(
        squared_distances(points, fit.centroids).min(axis=1).sum()
    )
    assert_converged(points, fit.centroids)
    features_df = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
        df
    )
    assert fit.cost <= 1.001 * KMeans(k=4, seed=1).fit(features_df).summary.trainingCost


def test_every_restart_finds_small_outlier_cluster(spark):
    inliers = np.random.default_rng(0).normal(size=(200_000, 3))
    points = kmeans.Points(
        make_points_df(spark, [*inliers, [9000, 0, 0], [9001, 0, 0]]), AXES
    )
    [restarts] = kmeans.fit_restarts(points, KMeansSettings(max_iterations=3)).values()
    assert [fit.sizes[-1] for fit in restarts] == [2] * 10


def test_fit_respects_max_iterations(spark):
    points = kmeans.Points(
        make_points_df(spark, make_blobs(100, 2.0).reshape(-1, 3)), AXES
    )
    one_step_fit, converged_fit = (
        kmeans.fit(points, KMeansSettings(max_iterations=n)) for n in (1, 300)
    )
    assert one_step_fit.iterations == 1 < converged_fit.iterations
    assert one_step_fit.cost > 1.05 * converged_fit.cost


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    initial_centroids = {
        (kmeans.UNGROUPED, 4, 0): (*map(tuple, BLOB_CENTERS[:3]), (500, 500, 500))
    }
    monkeypatch.setattr(kmeans, "_choose_starts", lambda *_: initial_centroids)
    points = kmeans.Points(
        make_points_df(spark, make_blobs(20, 0.1).reshape(-1, 3)), AXES
    )
    assert kmeans.fit(points, KMeansSettings()).sizes.tolist() == [20] * 4


def test_seed_sampling_is_weighted_and_independent_of_partitioning(spark):
    df = make_points_df(spark, BLOB_CENTERS, group=[""] * 4, weight=[1, 1, 1, 7])
    models = dict.fromkeys(range(400), ("", np.empty((0, 3))))
    samples, repartitioned_samples = (
        sample_seed_points(df.repartition(n), AXES, models, 1, [0]) for n in (1, 3)
    )
    assert all(
        np.array_equal(samples[model], repartitioned_samples[model]) for model in models
    )
    assert sum(sample[0, 0] == 9 for sample in samples.values()) == pytest.approx(
        280, abs=35
    )


@pytest.mark.parametrize("groups_per_pass", [2, 1000])
def test_fits_one_model_per_group_with_k_capped_at_distinct_points(
    spark, groups_per_pass
):
    blobs = make_blobs(20, 0.3)
    points = [*blobs.reshape(-1, 3), [5, 5, 5], [1, 1, 1], [1, 1, 1], [2, 2, 2]]
    df = make_points_df(
        spark, points, state=["large"] * 80 + ["small"] * 3 + ["single"]
    )
    settings = KMeansSettings(groups_per_pass=groups_per_pass)
    fits = kmeans.fit_restarts(kmeans.Points(df, AXES, "state"), settings)
    best_fits = {group: kmeans.best(restarts) for (group, _), restarts in fits.items()}

    assert best_fits["large"].centroids == pytest.approx(blobs.mean(axis=1))
    assert best_fits["small"].centroids.tolist() == [[1, 1, 1], [5, 5, 5]]
    assert (best_fits["small"].sizes.tolist(), best_fits["single"].sizes.tolist()) == (
        [2, 1],
        [1],
    )


def test_warm_start_preserves_cluster_ids_and_empty_cluster_centroid(spark):
    points = make_blobs(40, 3.0).reshape(-1, 3)
    initial_centroids = np.array([[1.0, 1, 1], [500, 500, 500], [0, 0, 0], [-1, 0, 0]])
    fit = kmeans.warm_start(
        kmeans.Points(make_points_df(spark, points), AXES),
        initial_centroids,
        KMeansSettings(),
    )
    centroids, iterations = reference_lloyd(points, initial_centroids)
    assert fit.centroids == pytest.approx(centroids)
    assert (fit.iterations, fit.sizes[1]) == (iterations, 0)


def test_fit_raises_on_empty_input(spark):
    empty_points = kmeans.Points(make_points_df(spark, BLOB_CENTERS).limit(0), AXES)
    with pytest.raises(DataError, match="no points"):
        kmeans.fit(empty_points, KMeansSettings())


def test_distance_ties_resolve_to_lowest_cluster_id(spark):
    df = make_points_df(spark, [[0, 0, 0]])
    centroids = [[5, 0, 0], [1, 0, 0], [-1, 0, 0]]
    nearest = assignment.nearest_cluster(assignment.squared_distances(AXES, centroids))
    assert df.select(nearest).first()[0] == 1
    assert kmeans.evaluate(kmeans.Points(df, AXES), centroids).sizes.tolist() == [
        0,
        1,
        0,
    ]


def test_silhouette_scores_match_pairwise_reference(spark):
    points = np.vstack([make_blobs(10, 5.0).reshape(-1, 3), np.zeros((3, 3))])
    labels = np.array([*np.repeat(range(4), 10), 0, 0, 7])
    distances = squared_distances(points, points)

    def reference_silhouette(i):
        same_cluster = labels == labels[i]
        if same_cluster.sum() == 1:
            return 0
        intra_distance = distances[i, same_cluster].sum() / (same_cluster.sum() - 1)
        inter_distance = min(
            distances[i, labels == label].mean() for label in set(labels) - {labels[i]}
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    df = make_points_df(spark, points, label=labels, id=np.arange(len(points)))
    actual = assignment.with_silhouette(df, AXES, "label").orderBy("id").collect()
    assert [row.silhouette for row in actual] == pytest.approx(
        [*map(reference_silhouette, range(43))]
    )
    single_cluster_df = assignment.with_silhouette(
        df.withColumn("label", lit(0)), AXES, "label"
    )
    assert single_cluster_df.where("silhouette != 0").isEmpty()


@pytest.mark.parametrize("size", [1, 4, 6])
def test_linear_assignment_matches_brute_force_optimum(size):
    costs = np.random.default_rng(size).normal(size=(size, size))
    expected = min(
        permutations(range(size)), key=lambda pairing: costs[range(size), pairing].sum()
    )
    assert assignment.solve_linear_assignment(costs) == expected
