"""Lazily computed RFM scores, scaled features and cluster assignments for customers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.missing import quoted
from shopstrata.model import STARTER_MODEL, SegmentModel
from shopstrata.operators import kmeans, rfm
from shopstrata.operators.order_facts import cleaned_measures, compute_rfm_from_orders
from shopstrata.operators.scaling import Z_COLUMNS, Scaling, fit_scaling
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.tables import read_tables


class Segmentation:
    """RFM scores, scaled features and cluster assignments for one set of customers.

    Each property is computed on first access and evaluates only its own dependencies: clustering
    does not require scoring, and scoring does not require scaling.

    Args:
        measures: Materialized recency, frequency and monetary values per customer, before the
            spend cap is applied.
        model: Provides the cluster centroids and, optionally, the scaling parameters.
    """

    def __init__(
        self,
        measures: DataFrame,
        settings: Settings = DEFAULTS,
        model: SegmentModel = STARTER_MODEL,
    ) -> None:
        self.measures = measures
        self.settings = settings
        self.model = model

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        model: SegmentModel = STARTER_MODEL,
    ) -> "Segmentation":
        """Read the tables in ``data_dir`` and build a segmentation from the cleaned sales."""
        return cls(
            cleaned_measures(read_tables(spark, data_dir), settings), settings, model
        )

    @cached_property
    def retained(self) -> DataFrame:
        """RFM measures for customers within the spend cap."""
        return rfm.filter_by_spend_cap(self.measures, self.settings.spend_cap)

    @cached_property
    def scores(self) -> DataFrame:
        """Retained customers with their RFM scores, segment and level."""
        return rfm.score(self.retained).require_distinct_edges().table

    @cached_property
    def scaling(self) -> Scaling:
        """Scaling parameters from the model if applicable, else fitted on retained customers."""
        saved_scaling = self.model.scaling_under(self.settings)
        return saved_scaling or fit_scaling(self.retained, self.settings.strict).scaling

    @cached_property
    def features(self) -> DataFrame:
        """Standardized features for retained customers whose measures can be scaled."""
        return self.scaling.apply(self.retained)

    @cached_property
    def points(self) -> kmeans.Points:
        """Features prepared as K-Means input."""
        return kmeans.Points(self.features, Z_COLUMNS)

    @cached_property
    def clusters(self) -> DataFrame:
        """Features with the model's predicted ``k_cluster`` and ``distance``."""
        return self.model.predict(self.features)

    @cached_property
    def labelled_customers(self) -> DataFrame:
        """RFM scores with ``k_cluster``, for customers whose measures can be scaled."""
        return label_customers(self.scores, self.scaling, self.model)

    def label(self, df: DataFrame) -> DataFrame:
        """Join each customer's cluster label onto ``df``."""
        return label_rows(df, self.clusters)

    def fit(self) -> SegmentModel:
        """Fit a new model on the features."""
        return SegmentModel.fitted(
            kmeans.fit(self.points, self.settings.kmeans), self.scaling
        )


def label_customers(
    scores: DataFrame, scaling: Scaling, model: SegmentModel
) -> DataFrame:
    """Predict ``k_cluster`` from each row's measures, without relying on a join or row order."""
    return model.predict(scaling.apply(scores)).select(*scores.columns, "k_cluster")


def label_orders(
    orders: DataFrame, settings: Settings, model: SegmentModel
) -> DataFrame:
    """Compute RFM from materialized, cleaned orders and add the customer's cluster to each one."""
    return Segmentation(compute_rfm_from_orders(orders), settings, model).label(orders)


def label_rows(df: DataFrame, labelled_customers: DataFrame) -> DataFrame:
    """Add ``k_cluster`` as the last column. The inner join drops rows of unlabelled customers."""
    labels = labelled_customers.select(CUSTOMER, "k_cluster")
    return df.join(labels, CUSTOMER).selectExpr(*map(quoted, df.columns), "k_cluster")
