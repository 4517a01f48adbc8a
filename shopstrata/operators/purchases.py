"""Order-level purchases across all dates and statuses, with deduplicated items and payments."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct

from shopstrata.functions.numbers import to_money, money_sum
from shopstrata.functions.times import month_label, parse_time
from shopstrata.operators import rfm
from shopstrata.operators.cleaning import parse_times
from shopstrata.settings import Settings
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import once_per_scope
from shopstrata.sources.tables import Tables


def get_purchases(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Inner join orders that have a valid purchase timestamp to customers with a non-null ID."""
    known_customers_df = customers_df.where(isnotnull(CUSTOMER))
    return (
        parse_times(orders_df)
        .where(isnotnull(PURCHASED))
        .join(known_customers_df, "customer_id")
    )


def get_purchases_with_amounts(tables: Tables) -> DataFrame:
    """Return ``get_purchases`` with the ``amount`` paid per order, or 0 if it has no payment."""
    orders_df = tables["shop_orders"].join(
        order_amounts(tables["order_payments"]), "order_id", "left"
    )
    return get_purchases(
        orders_df.withColumn("amount", to_money("amount")), tables["shop_customers"]
    )


@once_per_scope
def order_level_measures(
    tables: Tables, settings: Settings, details: Mapping[str, Column] | None = None
) -> DataFrame:
    """Materialize RFM measures from ``get_purchases_with_amounts`` and apply the spend cap."""
    totals_df = rfm.aggregate_totals(
        get_purchases_with_amounts(tables), amount="amount", details=details
    )
    return rfm.filter_by_spend_cap(rfm.measure(totals_df), settings.spend_cap)


def purchase_month() -> Column:
    """Return a raw order's ``month_order``, or ``unknown`` without a valid purchase timestamp."""
    return coalesce(month_label(parse_time(PURCHASED)), lit("unknown")).alias(
        "month_order"
    )


def order_amounts(payments_df: DataFrame) -> DataFrame:
    """Deduplicate payments and return the total ``amount`` paid per order."""
    deduplicated_df = payments_df.select(
        "order_id", "payment_sequential", "payment_value"
    ).distinct()
    return deduplicated_df.groupBy("order_id").agg(
        money_sum("payment_value").alias("amount")
    )


def deduplicate_items(items_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct item keys with ``columns``, assuming rows that share a key are identical."""
    return items_df.select("order_id", "order_item_id", *columns).distinct()


def min_review_scores(reviews_df: DataFrame) -> DataFrame:
    """Return the minimum review score per order as ``score``."""
    scored_df = reviews_df.where("review_score IS NOT NULL")
    return scored_df.groupBy("order_id").agg(F.min("review_score").alias("score"))


def latest_order_value(column: str | Column) -> Column:
    """Aggregate to the value from the latest purchase, breaking ties by the highest order ID."""
    return max_by(column, struct(PURCHASED, "order_id"))
