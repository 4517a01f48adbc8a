"""Streaming jobs that process orders."""

from datetime import timedelta
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from shopstrata.functions.times import parse_time
from shopstrata.operators.cleaning import parse_times
from shopstrata.operators.purchases import get_purchases
from shopstrata.operators.sequences import as_sessions, merge_sessions
from shopstrata.sources.schemas import CUSTOMER, DELIVERED, ESTIMATED, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.streaming.job import StreamJob


class DailyOrders(StreamJob):
    """Counts orders and late deliveries by purchase date and status, including late data."""

    def start(self, orders: DataFrame) -> Self:
        """Start the aggregation. Orders without a valid purchase time are quarantined unchanged."""
        counts = (
            parse_times(orders)
            .groupBy(
                col(PURCHASED).cast("date").alias("purchase_date"),
                coalesce("order_status", lit("unknown")).alias("order_status"),
            )
            .agg(
                count(PURCHASED).alias("orders"),
                count_if(col(DELIVERED) > col(ESTIMATED)).alias("late_deliveries"),
            )
            .where("orders > 0")
        )
        table = self._table("counts")
        self._each_batch(
            "counts",
            counts,
            lambda df, batch_id: table.update(batch_id, lambda _: df),
            "complete",
        )
        self._append("set_aside", orders.where(isnull(parse_time(PURCHASED))))
        return self

    def result(self) -> DataFrame:
        """Return the counts as of the latest micro-batch."""
        return self._table("counts").read()

    def set_aside(self) -> DataFrame:
        """Return the orders quarantined for a missing or invalid purchase timestamp."""
        return self._appended("set_aside")


class LabelledOrders(StreamJob):
    """Enriches each incoming order with its customer's published cluster and RFM level."""

    def start(self, orders: DataFrame, customers: DataFrame, labels: DataFrame) -> Self:
        """Start the enrichment. The static customer and label tables are joined once up front."""
        accounts = customers.join(labels, CUSTOMER, "left")
        accounts = materialize(
            accounts.select("customer_id", CUSTOMER, "k_cluster", "rfm_level")
        )
        outcome = (
            when(isnull(CUSTOMER), "unknown_customer")
            .when(isnull("k_cluster"), "unscored")
            .otherwise("labelled")
        )
        labelled_orders = orders.join(accounts, "customer_id", "left").select(
            "order_id", CUSTOMER, "k_cluster", "rfm_level", outcome.alias("outcome")
        )
        self._append("orders", labelled_orders)
        return self

    def result(self) -> DataFrame:
        """Return all orders processed so far, each written exactly once."""
        return self._appended("orders")


class PurchaseSessions(StreamJob):
    """Sessionizes each customer's orders so that a split basket counts as one purchase.

    Args:
        gap: Maximum inactivity gap within a session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, folder, interval)
        merge_fn = partial(merge_sessions, gap_seconds=int(gap.total_seconds()))
        self._sessions = self._merged_table("sessions", merge_fn)

    def start(self, orders: DataFrame, customers: DataFrame) -> Self:
        """Start sessionization. A late-arriving order may extend a session or merge two."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._sessions.merge(
                batch_id, as_sessions(get_purchases(batch_df, customers))
            )

        self._each_batch(
            "sessions", orders.select("customer_id", PURCHASED), merge_batch
        )
        return self

    def result(self) -> DataFrame:
        """Return the sessions as of the latest micro-batch, including open sessions."""
        return self._sessions.read()
