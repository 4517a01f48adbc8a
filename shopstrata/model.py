"""Customer segmentation model: centroids, feature scaling parameters and persistence."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, sqrt

from shopstrata.errors import ModelError
from shopstrata.operators.assignment import nearest_cluster, squared_distances
from shopstrata.operators.kmeans import Clustering
from shopstrata.operators.scaling import FEATURES, Z_COLUMNS, Scaling
from shopstrata.settings import Settings
from shopstrata.sources.storage import Journal
from shopstrata.sources.tables import create_local_dataframe

CENTROID_COLUMNS = tuple(f"centroid_{name}" for name in FEATURES)
CENTROID_DDL = ", ".join(f"{name} double" for name in CENTROID_COLUMNS)
CLUSTER_DDL = f"k_cluster int, {CENTROID_DDL}, customers bigint, cost double"


@dataclass(frozen=True)
class SegmentModel:
    """Cluster centroids over the scaled ``FEATURES``.

    Attributes:
        centroids: One centroid per cluster, ordered by cluster id.
        scaling: Feature scaling used during training. If None, scaling is fitted on the current
            customers before the model is applied.
        customers: Number of training customers per cluster, if the model was fitted.
        costs: Within-cluster sum of squared distances for each cluster.
    """

    centroids: tuple[tuple[float, ...], ...]
    scaling: Scaling | None = None
    customers: tuple[int, ...] = ()
    costs: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        moments = (self.scaling.means, self.scaling.deviations) if self.scaling else ()
        vectors = (*self.centroids, *moments)
        if not self.centroids or any(
            len(vector) != len(FEATURES) for vector in vectors
        ):
            raise ModelError(
                f"a model needs centroids, and one value for each of {FEATURES}"
            )
        if not all(math.isfinite(value) for vector in vectors for value in vector):
            raise ModelError("a model's values must be finite")

    @classmethod
    def fitted(cls, clustering: Clustering, scaling: Scaling) -> "SegmentModel":
        """Build a model from a K-Means result."""
        return cls(
            tuple(map(tuple, clustering.centroids.tolist())),
            scaling,
            tuple(clustering.sizes.tolist()),
            tuple(clustering.costs.tolist()),
        )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "SegmentModel":
        """Deserialize a model from the output of ``to_dict``.

        Raises:
            ModelError: If a field is missing or the features differ in name or order.
        """
        if tuple(data.get("features") or ()) != FEATURES:
            raise ModelError(
                f"the model's features are {data.get('features')}, not {FEATURES}"
            )
        try:
            scaling = (
                None if data["scaling"] is None else Scaling.from_dict(data["scaling"])
            )
            centroids = tuple(map(tuple, data["centroids"]))
            return cls(
                centroids, scaling, tuple(data["customers"]), tuple(data["costs"])
            )
        except (KeyError, TypeError) as error:
            raise ModelError(f"the model is incomplete: {error}") from error

    def to_dict(self) -> dict[str, Any]:
        """Serialize the model and its feature order to a JSON-compatible dict."""
        return {"features": FEATURES, **asdict(self)}

    def scaling_under(self, settings: Settings) -> Scaling | None:
        """Return the scaling shared by jobs, steps and reports, or None if it must be refitted."""
        return None if settings.refit_scaling else self.scaling

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the nearest centroid as ``k_cluster``, and the Euclidean ``distance`` to it."""
        distances = squared_distances(Z_COLUMNS, self.centroids)
        return features.withColumns(
            {
                "k_cluster": nearest_cluster(distances),
                "distance": sqrt(array_min(distances)),
            }
        )

    def cluster_rows(self) -> list[tuple]:
        """Return one tuple per cluster of a fitted model, matching the ``CLUSTER_DDL`` schema."""
        clusters = zip(self.centroids, self.customers, self.costs, strict=True)
        return [
            (i, *centroid, size, cost)
            for i, (centroid, size, cost) in enumerate(clusters)
        ]

    def cluster_table(self, spark: SparkSession) -> DataFrame:
        """Return a fitted model as a DataFrame with one row per cluster."""
        return create_local_dataframe(spark, self.cluster_rows(), CLUSTER_DDL)

    def moves_table(
        self, spark: SparkSession, previous_model: "SegmentModel"
    ) -> DataFrame:
        """Return ``cluster_table`` plus centroid drift from ``previous_model`` as ``moved``."""
        drifts = map(math.dist, previous_model.centroids, self.centroids)
        rows = [
            (*row, drift)
            for row, drift in zip(self.cluster_rows(), drifts, strict=True)
        ]
        return create_local_dataframe(spark, rows, f"{CLUSTER_DDL}, moved double")

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted centroids and scaling parameters, one row per cluster and feature."""
        scaling = self.scaling
        total_customers = sum(self.customers)
        exponents = [
            scaling.boxcox_lambda if name == "frequency" else None for name in FEATURES
        ]
        scaling_params = list(
            zip(scaling.means, scaling.deviations, exponents, strict=True)
        )
        rows = [
            (cluster, name, centroid[i], size, *scaling_params[i], total_customers)
            for cluster, (centroid, size) in enumerate(
                zip(self.centroids, self.customers, strict=True)
            )
            for i, name in enumerate(FEATURES)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "k_cluster int, feature string, centroid double, customers bigint, feature_mean double,"
            " feature_deviation double, boxcox_lambda double, training_customers bigint",
        )


# Default clusters until a model has been trained: recent one-time buyers, recent repeat buyers,
# lapsed one-time buyers and lapsed repeat buyers.
STARTER_MODEL = SegmentModel(
    centroids=((-1.7, -0.3, -0.5), (-0.9, 1.2, 1.5), (0.4, -0.5, -0.7), (0.5, 0.8, 1.4))
)

# Fixed scaling for the default clusters, used when labels must be comparable across days.
STARTER_SCALING = Scaling(
    boxcox_lambda=-2.5, means=(5.0, 4.8, 0.11), deviations=(1.1, 0.95, 0.16)
)


def get_model_journal(spark: SparkSession, model_dir: str) -> Journal:
    """Return the journal of all model versions in ``model_dir``. The latest version is active."""
    return Journal(spark, f"{model_dir}/versions")


def save_model(spark: SparkSession, model_dir: str, model: SegmentModel) -> None:
    """Save a new model version. The previous version stays active until the write completes."""
    get_model_journal(spark, model_dir).append(model.to_dict())


def load_model(spark: SparkSession, model_dir: str) -> SegmentModel:
    """Load the active model from ``model_dir``, with all values exactly as saved.

    Raises:
        ModelError: If the model is missing, incomplete or was trained on different features.
    """
    data = get_model_journal(spark, model_dir).current()
    if data is None:
        raise ModelError(
            f"no model has been saved in {model_dir}; run the training job first"
        )
    return SegmentModel.from_dict(data)


def save_group_models(
    spark: SparkSession, model_dir: str, models: Mapping[str, SegmentModel]
) -> None:
    """Save per-group models (e.g. one per state) as a single version alongside the main model."""
    data_by_group = {group: model.to_dict() for group, model in models.items()}
    _get_group_model_journal(spark, model_dir).append(data_by_group)


def load_group_models(spark: SparkSession, model_dir: str) -> dict[str, SegmentModel]:
    """Load the latest per-group models written by ``save_group_models``."""
    data_by_group = _get_group_model_journal(spark, model_dir).current()
    if data_by_group is None:
        raise ModelError(f"no group models have been saved in {model_dir}")
    return {
        group: SegmentModel.from_dict(data) for group, data in data_by_group.items()
    }


def _get_group_model_journal(spark: SparkSession, model_dir: str) -> Journal:
    return Journal(spark, f"{model_dir}/group-versions")
