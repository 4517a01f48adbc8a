"""Incrementally aggregate purchase totals per customer without rescanning purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from shopstrata.functions.numbers import money_sum
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.versioned import BatchId, MergedTable


class CustomerTotals(MergedTable):
    """Per-customer first and last purchase times, order count, total spend and batch count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _aggregate_totals)

    def add_purchases(self, batch_id: BatchId, purchases: DataFrame) -> bool:
        """Merge a batch of new or late-arriving paid purchases. Return False if already applied."""
        totals = purchases.groupBy(CUSTOMER).agg(
            F.min(PURCHASED).alias("first_purchase"),
            F.max(PURCHASED).alias("last_purchase"),
            count("*").alias("orders"),
            money_sum("amount").alias("spend"),
            lit(1).alias("batches"),
        )
        return self.merge(batch_id, totals)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(CUSTOMER).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("orders").alias("orders"),
        money_sum("spend").alias("spend"),
        F.sum("batches").alias("batches"),
    )
