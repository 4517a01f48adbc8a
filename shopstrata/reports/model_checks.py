"""Evaluate segmentation models and compare alternative fitting strategies."""

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, expr, lit

from shopstrata.errors import ModelError
from shopstrata.model import (
    CENTROID_COLUMNS,
    CENTROID_DDL,
    CLUSTER_DDL,
    STARTER_MODEL,
    SegmentModel,
    save_group_models,
)
from shopstrata.operators import assignment, kmeans, lloyd, rfm
from shopstrata.operators.order_facts import cleaned_measures
from shopstrata.operators.purchases import latest_order_value
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.operators.scaling import Z_COLUMNS
from shopstrata.operators.selection import sample_exactly
from shopstrata.plans.segmentation import Segmentation
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.scratch import scratch_path
from shopstrata.sources.tables import read_tables, create_local_dataframe


def segment_silhouette(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Compute the mean silhouette coefficient for each cluster and overall.

    Distances are squared Euclidean. A mean near 1 indicates a well-separated cluster; customers
    with a negative coefficient are on average closer to another cluster than to their own.
    """
    assignments = Segmentation.read(spark, data_dir, settings, model).clusters
    cluster_stats = (
        assignment.with_silhouette(assignments, Z_COLUMNS, "k_cluster")
        .groupBy("k_cluster")
        .agg(
            count("*").alias("customers"),
            avg("silhouette").alias("mean_silhouette"),
            expr("count_if(silhouette < 0) AS negative_customers"),
        )
    )
    overall_silhouette = expr(
        "sum(mean_silhouette * customers) OVER () / sum(customers) OVER ()"
    )
    return cluster_stats.withColumn("overall_silhouette", overall_silhouette)


def cluster_atypical_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
    customers: int = 20,
) -> DataFrame:
    """Return the customers farthest from the centroid in each cluster.

    These customers fit their cluster least well. If they are similar to each other, the model may
    need an additional cluster.
    """
    assignments = Segmentation.read(spark, data_dir, settings, model).clusters
    sort_keys = [desc("distance"), CUSTOMER]
    farthest = top_n_per_group(
        assignments, ["k_cluster"], sort_keys, customers, "distance_rank"
    )
    return farthest.select(
        "k_cluster", "distance_rank", CUSTOMER, *rfm.MEASURES, "distance"
    )


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    counts: Sequence[int] = range(2, 9),
) -> DataFrame:
    """Fit each candidate k and select the best by variance ratio (Calinski and Harabasz, 1974).

    Cost always decreases as k grows. The variance ratio divides between-cluster by within-cluster
    dispersion, each normalized by its degrees of freedom, so it has a maximum to select.
    """
    points = Segmentation.read(spark, data_dir, settings).points
    fits = kmeans.fit_restarts(points, settings.kmeans, counts)
    best_fits = {k: kmeans.best(restarts) for (_, k), restarts in fits.items()}
    ratios = {
        k: (
            (fit.spread - fit.cost) / (k - 1) / (fit.cost / (fit.size - k))
            if fit.cost
            else None
        )
        for k, fit in best_fits.items()
    }
    best_k = max(
        sorted(best_fits), key=lambda k: math.inf if ratios[k] is None else ratios[k]
    )
    return create_local_dataframe(
        spark,
        [
            (
                k,
                fit.size,
                fit.spread,
                fit.cost,
                int(fit.sizes.min()),
                ratios[k],
                k == best_k,
            )
            for k, fit in best_fits.items()
        ],
        "k int, customers bigint, total_spread double, cost double, smallest_cluster bigint,"
        " variance_ratio double, chosen boolean",
    )


def fit_segments_on_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    one_in: int = 10,
    at_least: int = 1000,
) -> DataFrame:
    """Fit on a uniform sample to reduce training time, then evaluate on all customers.

    The sampling fraction is ``1 / one_in``, with a minimum sample size of ``at_least``. Scaling,
    cluster sizes and costs are computed over all customers.
    """
    segmentation = Segmentation.read(spark, data_dir, settings)
    sample = sample_exactly(
        segmentation.features,
        CUSTOMER,
        lambda total: max(math.ceil(total / one_in), at_least),
        settings.kmeans.seed,
    )
    sample_fit = kmeans.fit(kmeans.Points(sample, Z_COLUMNS), settings.kmeans)
    full_evaluation = kmeans.evaluate(segmentation.points, sample_fit.centroids)
    model = SegmentModel.fitted(full_evaluation, segmentation.scaling)
    return model.cluster_table(spark).withColumn(
        "sample_size", lit(sample_fit.size).cast("bigint")
    )


def fit_segments_per_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save one model per state, and assign customers to clusters with their state's model.

    A customer's state comes from their latest cleaned sale. All states share one feature scaling.
    """
    tables = read_tables(spark, data_dir)
    state_column = "customer_state"
    measures = cleaned_measures(
        tables, settings, {state_column: latest_order_value(state_column)}
    )
    segmentation = Segmentation(measures, settings)
    fits = kmeans.fit_restarts(
        kmeans.Points(segmentation.features, Z_COLUMNS, state_column), settings.kmeans
    )
    models = {
        state: SegmentModel.fitted(kmeans.best(restarts), segmentation.scaling)
        for (state, _), restarts in fits.items()
    }
    save_group_models(spark, model_dir or scratch_path(spark, "state-models"), models)

    centroids = {state: model.centroids for state, model in models.items()}
    assignments = assignment.assign_clusters_by_group(
        segmentation.features, Z_COLUMNS, state_column, centroids
    )
    coordinates = (
        col("centroid")[i].alias(name) for i, name in enumerate(CENTROID_COLUMNS)
    )
    return assignments.select(
        CUSTOMER, state_column, *Z_COLUMNS, "k_cluster", *coordinates
    )


def align_refit_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Refit, align the new cluster labels with ``model``, and count customer transitions.

    Cluster labels are arbitrary, so a refit can permute them. Matching centroids one-to-one by
    minimum total squared distance removes label switching and leaves only real reassignments.
    """
    segmentation = Segmentation.read(spark, data_dir, settings, model)
    old_centroids, new_centroids = (
        np.array(model.centroids),
        kmeans.fit(segmentation.points, settings.kmeans).centroids,
    )
    if len(old_centroids) != len(new_centroids):
        raise ModelError(
            f"cannot pair {len(new_centroids)} new clusters with {len(old_centroids)} saved ones"
        )
    new_centroids = new_centroids[
        list(
            assignment.solve_linear_assignment(
                lloyd.squared_distances(new_centroids.T, old_centroids)
            )
        )
    ]
    [transitions] = assignment.count_cluster_overlaps(
        segmentation.points, old_centroids, [new_centroids]
    ).tolist()
    return create_local_dataframe(
        spark,
        [
            (
                old_id,
                new_id,
                transitions[old_id][new_id],
                sum(transitions[old_id]),
                *new_centroids[new_id].tolist(),
            )
            for old_id, new_id in product(range(len(old_centroids)), repeat=2)
        ],
        f"old_cluster int, new_cluster int, customers bigint, old_customers bigint, {CENTROID_DDL}",
    )


def kmeans_start_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the clusters from each k-means restart and their agreement with the best fit.

    ``agreement`` is the fraction of customers assigned to the same cluster, up to a permutation of
    labels. If it is near 1 for all restarts, the segments are robust to random initialization.
    """
    segmentation = Segmentation.read(spark, data_dir, settings)
    [restarts] = kmeans.fit_restarts(segmentation.points, settings.kmeans).values()
    best_fit = kmeans.best(restarts)
    overlaps = assignment.count_cluster_overlaps(
        segmentation.points, best_fit.centroids, [r.centroids for r in restarts]
    )
    rows = []
    for start_number, (fit, overlap) in enumerate(
        zip(restarts, overlaps, strict=True), start=1
    ):
        matched_count = int(
            overlap[
                range(len(overlap)), assignment.solve_linear_assignment(-overlap)
            ].sum()
        )
        clusters = SegmentModel.fitted(fit, segmentation.scaling).cluster_rows()
        is_best = start_number == restarts.index(best_fit) + 1
        rows += [
            (start_number, *row, is_best, matched_count / best_fit.size, best_fit.size)
            for row in clusters
        ]
    return create_local_dataframe(
        spark,
        rows,
        f"start_number int, {CLUSTER_DDL}, is_best boolean, agreement double,"
        " total_customers bigint",
    )
