"""Standalone segmentation steps that read a directory of Parquet tables and write a result.

Each step overwrites ``output``, or writes to scratch space if no path is given. Steps that label
customers load the model from ``model_dir`` if given, and otherwise save and use the starter model.
"""

import logging
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, isnotnull, lit

from shopstrata.errors import ModelError
from shopstrata.functions.ids import pack_ids
from shopstrata.functions.missing import quoted
from shopstrata.model import (
    CENTROID_COLUMNS,
    STARTER_MODEL,
    STARTER_SCALING,
    SegmentModel,
    load_model,
    save_model,
)
from shopstrata.operators import kmeans
from shopstrata.operators.joins import wide_sales
from shopstrata.operators.sales import cleaned_sales, sales_of_accounts
from shopstrata.operators.scaling import Z_COLUMNS, can_be_scaled
from shopstrata.plans.segmentation import Segmentation, label_rows
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.csv_files import write_csv
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.scratch import (
    ObservedMetrics,
    materialize,
    scratch_path,
    scratch_scope,
)
from shopstrata.sources.storage import Folder
from shopstrata.sources.tables import read_tables

log = logging.getLogger(__name__)


def denormalize_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the eight source tables into the wide sales table and write it.

    Each order has one row per combination of its item, payment and review rows, including
    duplicates. No date or status filter is applied, and timestamps remain strings.
    """
    wide_df = wide_sales(read_tables(spark, data_dir))
    metrics = ObservedMetrics(rows=count("*"))
    materialized_df = materialize(metrics.watch(wide_df), output)
    log.info(
        "wide sales: %d rows, %d columns",
        metrics.values()["rows"],
        len(materialized_df.columns),
    )
    return materialized_df


def prepare_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Clean the wide sales table, add delivery, review and volume features, and write it.

    Keeps only rows that are within the purchase window and complete after missing milestones are
    imputed with median gaps. All scores and clusters are based on these rows.
    """
    output = output or scratch_path(spark, "cleaned-sales")
    with scratch_scope(spark):
        return materialize(
            cleaned_sales(read_tables(spark, data_dir), settings).rows, output
        )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Compute and write RFM tertile scores for every customer within the spend cap.

    Frequency and monetary are aggregated over sales rows, so a payment is counted once per
    combination of item and review in its order.
    """
    return materialize(Segmentation.read(spark, data_dir, settings).scores, output)


def scale_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Standardize scored customers' RFM measures so all three have equal weight in clustering.

    Writes two datasets under ``output``: ``features.parquet``, with the scaling parameters in its
    ``_scaling.json``, and ``set_aside.parquet``, for customers whose spend cannot be
    log-transformed.
    """
    segmentation = Segmentation.read(spark, data_dir, settings)
    output = output or scratch_path(spark, "scaling")
    materialize(
        segmentation.retained.where(~can_be_scaled()), f"{output}/set_aside.parquet"
    )
    features_dir = Folder(spark, f"{output}/features.parquet")
    features = materialize(
        segmentation.features.select(CUSTOMER, *Z_COLUMNS), features_dir.path
    )
    features_dir.create_json("_scaling.json", asdict(segmentation.scaling))
    return features


def fit_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save the K-Means model, then return the reloaded model's cluster table.

    Cluster IDs are assigned in ascending centroid order, so they are deterministic for the same
    data. ``cost`` is the within-cluster sum of squared distances to the centroid.
    """
    model = Segmentation.read(spark, data_dir, settings).fit()
    return _save_and_reload_model(spark, model, model_dir).cluster_table(spark)


def warm_start_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Refit and save the model, starting from the saved centroids to keep cluster IDs stable.

    ``moved`` is the distance a centroid shifted, and ``rounds`` is the number of iterations until
    convergence. A cluster that becomes empty keeps its previous centroid.
    """
    if model_dir is None:
        model_dir = scratch_path(spark, "model")
        save_model(spark, model_dir, STARTER_MODEL)
    saved_model = load_model(spark, model_dir)
    segmentation = Segmentation.read(spark, data_dir, settings)
    clustering = kmeans.warm_start(
        segmentation.points, saved_model.centroids, settings.kmeans
    )
    refitted_model = SegmentModel.fitted(clustering, segmentation.scaling)
    centroid_shifts = _save_and_reload_model(
        spark, refitted_model, model_dir
    ).moves_table(spark, saved_model)
    return centroid_shifts.withColumn("rounds", lit(clustering.iterations))


def assign_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Assign scored customers to a saved model's clusters, as in the daily job, and write CSV.

    Each customer is assigned to the nearest centroid. Customers above the spend cap or with no
    spend are excluded. Scaling is fitted on the current data if the model has no scaling parameters
    or ``refit_scaling`` is set.
    """
    model = _load_model_or_starter(spark, model_dir, STARTER_MODEL)
    labelled_customers = Segmentation.read(
        spark, data_dir, settings, model
    ).labelled_customers
    write_csv(labelled_customers, output or scratch_path(spark, "labelled-customers"))
    return labelled_customers


def assign_with_saved_scaling(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Label customers with a saved model and its scaling, so labels are comparable across days."""
    model = _load_model_or_starter(
        spark, model_dir, replace(STARTER_MODEL, scaling=STARTER_SCALING)
    )
    if model.scaling is None:
        raise ModelError(f"the model in {model_dir} was saved without its scaling")
    clusters = Segmentation.read(
        spark, data_dir, settings.with_saved_scaling(), model
    ).clusters
    return clusters.select(CUSTOMER, *Z_COLUMNS, "k_cluster", "distance")


def label_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
    output: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Join the cluster labels from ``assign_segments`` onto the cleaned sales and write CSV.

    This lets any sales metric be broken down by cluster. Sales of customers without a cluster are
    dropped. Uncompressed, the output is larger than all source tables combined, so the CSV part
    files are compressed unless ``compression`` is None.
    """
    model = _load_model_or_starter(spark, model_dir, STARTER_MODEL)
    tables = read_tables(spark, data_dir)
    sales = cleaned_sales(tables, settings)
    segmentation = Segmentation(sales.measures(), settings, model)
    accounts = label_rows(
        pack_ids(tables["shop_customers"]), pack_ids(segmentation.clusters)
    )
    df = sales_of_accounts(
        accounts, tables, settings, sales.report.median_gaps, ["k_cluster"]
    )
    df = df.selectExpr(*map(quoted, sales.rows.columns), "k_cluster")
    labelled_sales = materialize(df, scratch_path(spark, "sales"))
    write_csv(
        labelled_sales, output or scratch_path(spark, "labelled-sales"), compression
    )
    return labelled_sales


def train_then_score(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
    trained_at: datetime | None = None,
) -> DataFrame:
    """Backtest the model: train on purchases up to ``trained_at``, then label the full window.

    Nothing is refitted during scoring, so this shows how the saved model handles unseen customers.
    The training cutoff defaults to the start of the window's last month.
    """
    training = Segmentation.read(spark, data_dir, settings.until(trained_at))
    model = _save_and_reload_model(spark, training.fit(), model_dir)
    predictions = Segmentation.read(
        spark, data_dir, settings.with_saved_scaling(), model
    ).clusters

    training_customers = training.features.select(CUSTOMER, lit(True).alias("seen"))
    return (
        predictions.join(training_customers, CUSTOMER, "left")
        .join(broadcast(model.cluster_table(spark)), "k_cluster")
        .select(
            CUSTOMER,
            isnotnull("seen").alias("seen_in_training"),
            *Z_COLUMNS,
            "k_cluster",
            *CENTROID_COLUMNS,
        )
    )


def _load_model_or_starter(
    spark: SparkSession, model_dir: str | None, starter: SegmentModel
) -> SegmentModel:
    return (
        load_model(spark, model_dir)
        if model_dir
        else _save_and_reload_model(spark, starter, None)
    )


def _save_and_reload_model(
    spark: SparkSession, model: SegmentModel, model_dir: str | None
) -> SegmentModel:
    model_dir = model_dir or scratch_path(spark, "model")
    save_model(spark, model_dir, model)
    return load_model(spark, model_dir)
