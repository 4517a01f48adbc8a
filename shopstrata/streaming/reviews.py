"""Streaming jobs that process reviews."""

from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit

from shopstrata.functions.times import (
    add_seconds,
    parse_time,
    seconds_between,
    time_literal,
)
from shopstrata.sources.schemas import DELIVERED, REVIEW_ANSWERED, REVIEW_SENT
from shopstrata.streaming.job import StreamJob


class CleanReviews(StreamJob):
    """Writes deduplicated review responses with parsed timestamps and no comment columns."""

    def start(self, reviews: DataFrame) -> Self:
        """Start ingestion. Rows missing a score or a valid timestamp are quarantined unchanged."""
        created_at = parse_time(REVIEW_SENT)
        answered_at = parse_time(REVIEW_ANSWERED)
        is_valid = (
            isnotnull("review_score") & created_at.isNotNull() & answered_at.isNotNull()
        )
        responses = reviews.where(is_valid).select(
            "review_id",
            "order_id",
            "review_score",
            created_at.alias("created_at"),
            answered_at.alias("answered_at"),
        )
        response_time = seconds_between("created_at", "answered_at").alias(
            "review_answer_time"
        )
        self._append_distinct("answers", responses.select("*", response_time))
        self._append("quarantine", reviews.where(~is_valid))
        return self

    def result(self) -> DataFrame:
        """Return the valid, deduplicated responses."""
        return self._appended("answers").drop("batch")

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation."""
        return self._appended("quarantine")


class UnreviewedDeliveries(StreamJob):
    """Tracks deliveries not reviewed by a deadline. Unreviewed orders are excluded from scoring."""

    def start(
        self,
        orders: DataFrame,
        reviews: DataFrame,
        grace_period: timedelta = timedelta(days=7),
    ) -> Self:
        """Start tracking. An on-time review withdraws its reminder, even if ingested late."""
        deliveries = orders.select(
            "order_id", parse_time(DELIVERED).alias("delivered_at")
        )
        responses = reviews.select(
            "order_id", parse_time(REVIEW_ANSWERED).alias("answered_at")
        )
        updates = (
            deliveries.unionByName(responses, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                F.max("delivered_at").alias("delivered_at"),
                F.min("answered_at").alias("first"),
            )
            .where("delivered_at IS NOT NULL")
            .withColumn(
                "deadline",
                add_seconds("delivered_at", lit(grace_period.total_seconds())),
            )
            .withColumn("withdrawn", expr("coalesce(first <= deadline, false)"))
            .drop("first")
        )
        table = self._merged_table("reminders", _apply_withdrawals)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.merge(batch_id, batch_df)

        self._each_batch("reminders", updates, upsert_batch, "update")
        return self

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return active reminders, optionally only those with a deadline before ``as_of``."""
        all_reminders = self._merged_table("reminders", _apply_withdrawals).read()
        reminders = all_reminders.where("NOT withdrawn").drop("withdrawn")
        return (
            reminders.where(col("deadline") < time_literal(as_of))
            if as_of
            else reminders
        )


def _apply_withdrawals(reminders: DataFrame) -> DataFrame:
    by_delivery = reminders.groupBy("order_id", "delivered_at", "deadline")
    return by_delivery.agg(bool_or("withdrawn").alias("withdrawn"))
