"""Streaming jobs that incrementally update customer RFM metrics and the segmentation model."""

from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shopstrata.errors import ModelError
from shopstrata.model import SegmentModel, load_model, get_model_journal
from shopstrata.operators import kmeans, rfm
from shopstrata.operators.purchases import get_purchases
from shopstrata.plans.segmentation import Segmentation
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize, scratch_scope
from shopstrata.streaming.job import StreamJob, deduplicate_stream


class CustomerMeasures(StreamJob):
    """Computes each customer's recency, paid order count and spend from the payment stream."""

    def start(
        self, payments: DataFrame, orders: DataFrame, customers: DataFrame
    ) -> Self:
        """Start the streaming query. Orders and customers are static and are joined only once."""
        lookup = materialize(
            get_purchases(orders, customers).select("order_id", CUSTOMER, PURCHASED)
        )
        # Expand each payment into an amount row and a paid-order marker row. The marker has a null
        # payment_sequential, so a single deduplication counts each payment and each order once.
        events = payments.selectExpr(
            "order_id",
            "stack(2, payment_sequential, payment_value, 0, NULL, NULL, 1)"
            " AS (payment_sequential, payment_value, orders)",
        )
        table = self._merged_table("customers", _combine_totals)

        def merge_batch(df: DataFrame, batch_id: int) -> None:
            table.merge(
                batch_id,
                rfm.aggregate_totals(df.join(lookup, "order_id"), weight="orders"),
            )

        self._each_batch("customers", deduplicate_stream(events), merge_batch, "update")
        return self

    def result(self) -> DataFrame:
        """Return the RFM metrics as of the last batch.

        Recency is computed on read because a new purchase can change it for every customer.
        """
        return _with_recency(self._merged_table("customers", _combine_totals).read())


class CentroidUpdates(StreamJob):
    """Updates a monthly model's centroids as new sales change customer features.

    New sales change the buyers' features and increase every other customer's recency, so centroids
    cannot be updated from a micro-batch alone. Each batch is therefore only merged into the
    customer totals. At a configured interval, and once the job has caught up, a few K-Means
    iterations run over all customers. Scaling and cluster IDs stay fixed. Each update is saved to
    ``model_dir``, which the daily job can load as its model.
    """

    @property
    def model_dir(self) -> str:
        """The directory of the updated model."""
        return f"{self.folder}/model"

    def start(
        self,
        sales: DataFrame,
        history: DataFrame,
        model: SegmentModel,
        settings: Settings = DEFAULTS,
        iterations: int = 1,
        batches_per_update: int = 24,
    ) -> Self:
        """Start the streaming query. ``history`` and ``model`` are used on the first start only.

        Args:
            sales: Stream of new cleaned sales.
            history: Cleaned sales that precede the stream.
            model: Model fitted on ``history``, including its scaling.
            iterations: Maximum number of K-Means iterations per update.
            batches_per_update: Number of batches to merge between centroid updates.
        """
        if model.scaling is None:
            raise ModelError(
                "centroids can only be adapted under the scaling of their fit"
            )
        journal = get_model_journal(self.spark, self.model_dir)
        table = self._merged_table("customers", _combine_totals)
        table.merge("history", rfm.aggregate_totals(history))
        if not journal.length():
            journal.append(model.to_dict() | {"batch": -1})
        kmeans_settings = replace(settings.kmeans, max_iterations=iterations)
        self._settings = replace(settings.with_saved_scaling(), kmeans=kmeans_settings)

        def merge_batch(df: DataFrame, batch_id: int) -> None:
            table.merge(batch_id, rfm.aggregate_totals(df))
            self._update(after_batches=batches_per_update)

        self._each_batch("customers", sales, merge_batch)
        return self

    def wait(self) -> Self:
        """Block until the job terminates, then apply any pending centroid update."""
        super().wait()
        with scratch_scope(self.spark):
            self._update(after_batches=1)
        return self

    def result(self) -> DataFrame:
        """Return the current clusters, their drift from the monthly model and the update count."""
        journal = get_model_journal(self.spark, self.model_dir)
        monthly_model = SegmentModel.from_dict(journal.read(1))
        clusters = load_model(self.spark, self.model_dir).moves_table(
            self.spark, monthly_model
        )
        return clusters.withColumn("updates", lit(journal.length() - 1))

    def _update(self, after_batches: int) -> None:
        """Update the centroids if the last update was at least ``after_batches`` batches ago."""
        journal = get_model_journal(self.spark, self.model_dir)
        table = self._merged_table("customers", _combine_totals)
        entry = journal.current()
        batch_id = table.position()
        if batch_id - entry["batch"] >= after_batches:
            model = SegmentModel.from_dict(entry)
            points = Segmentation(
                _with_recency(table.read()), self._settings, model
            ).points
            fit_result = kmeans.warm_start(
                points, model.centroids, self._settings.kmeans
            )
            updated_model = SegmentModel.fitted(fit_result, model.scaling)
            journal.append(updated_model.to_dict() | {"batch": batch_id})


def _combine_totals(totals: DataFrame) -> DataFrame:
    return rfm.aggregate_totals(
        totals, time="last_purchase", amount="monetary", weight="frequency"
    )


def _with_recency(totals: DataFrame) -> DataFrame:
    as_of = totals.agg(F.max("last_purchase")).scalar()
    return totals.select(
        CUSTOMER, rfm.recency_days(as_of), "frequency", "monetary", "last_purchase"
    )
