"""Point-in-time snapshots of customer measures and scores at the start of each month."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, lead, lit

from shopstrata.functions.numbers import to_money
from shopstrata.functions.times import month_number, month_start, whole_days_between
from shopstrata.operators import rfm
from shopstrata.operators.purchases import get_purchases_with_amounts
from shopstrata.settings import Settings
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize, once_per_scope
from shopstrata.sources.tables import Tables


def snapshot_months(settings: Settings) -> range:
    """Return each snapshot's ``month_number``: the month after each month of the window."""

    def next_month(timestamp: datetime) -> int:
        return timestamp.year * 12 + timestamp.month

    return range(next_month(settings.window_start), next_month(settings.window_end) + 1)


@once_per_scope
def monthly_measures(tables: Tables, settings: Settings) -> DataFrame:
    """Compute cumulative measures as of each snapshot ``month`` for customers within the spend cap.

    A customer's totals change only in months with a purchase. They are materialized once per such
    month and lazily forward-filled, which avoids joining each purchase to every snapshot.
    """
    months = snapshot_months(settings)
    effective_month = greatest(month_number(PURCHASED) + 1, lit(months.start))
    monthly_deltas = (
        get_purchases_with_amounts(tables)
        .where(effective_month < months.stop)
        .groupBy(CUSTOMER, effective_month.alias("since"))
        .agg(
            F.max(PURCHASED).alias("at"),
            count("*").alias("orders"),
            F.sum("amount").alias("paid"),
        )
    )
    customer_window = Window.partitionBy(CUSTOMER).orderBy("since")
    first_day = month_start("since")
    intervals = monthly_deltas.select(
        CUSTOMER,
        "since",
        lead("since", default=months.stop).over(customer_window).alias("until"),
        first_day.alias("first_day"),
        whole_days_between("at", first_day.cast("timestamp_ntz")).alias(
            "first_recency"
        ),
        F.sum("orders").over(customer_window).alias("frequency"),
        to_money(F.sum("paid").over(customer_window)).alias("monetary"),
    )
    intervals = materialize(rfm.filter_by_spend_cap(intervals, settings.spend_cap))
    recency = col("first_recency") + datediff(month_start("month"), "first_day")
    return intervals.withColumn(
        "month", expr("explode(sequence(since, until - 1))")
    ).select("month", CUSTOMER, recency.alias("recency"), "frequency", "monetary")


@once_per_scope
def monthly_scores(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``monthly_measures`` with RFM scores and levels computed within each snapshot."""
    scored = rfm.score_within_groups(monthly_measures(tables, settings), ["month"])
    return rfm.assign_levels_within_groups(scored, ["month"])
