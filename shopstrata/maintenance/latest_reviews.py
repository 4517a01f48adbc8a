"""Deduplicate reviews to one per order to prevent fan-out when joining to sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shopstrata.functions.times import parse_time
from shopstrata.sources.schemas import REVIEW_ANSWERED
from shopstrata.sources.versioned import BatchId, MergedTable


class LatestReviews(MergedTable):
    """The most recently answered review for each order.

    Ties are broken by highest review id, then highest score. Nulls rank lowest.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _select_latest_reviews)

    def add_reviews(self, batch_id: BatchId, reviews: DataFrame) -> bool:
        """Merge a review batch, which may arrive out of order. Return False if already applied."""
        answered_at = parse_time(REVIEW_ANSWERED).alias("answered_at")
        return self.merge(
            batch_id,
            reviews.select("order_id", "review_id", "review_score", answered_at),
        )


def _select_latest_reviews(answers: DataFrame) -> DataFrame:
    latest_review = F.max(struct("answered_at", "review_id", "review_score")).alias(
        "best"
    )
    latest_df = answers.groupBy("order_id").agg(latest_review)
    return latest_df.select(
        "order_id", "best.review_id", "best.review_score", "best.answered_at"
    )
