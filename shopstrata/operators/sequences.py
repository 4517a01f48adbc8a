"""Gaps between each customer's consecutive purchases, and purchase sessionization.

Orders can be heavily skewed toward one customer, such as a guest account. Purchases are therefore
pre-aggregated by time bucket, so that the size of a customer's window partition depends on the
length of the history and not on the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lag, lead

from shopstrata.functions.times import SECONDS_PER_DAY, seconds_between
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize


def compute_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Materialize the gaps between each customer's consecutive purchases.

    Each row represents ``times`` gaps of ``seconds``, the last of which ended at the epoch second
    ``ended``. A row with null ``seconds`` is a customer's first purchase.
    """
    per_second = purchases.groupBy(
        CUSTOMER, _epoch_second(PURCHASED).alias("ended")
    ).count()
    per_second = per_second.withColumn("day", floor(col("ended") / SECONDS_PER_DAY))
    day_window = Window.partitionBy(CUSTOMER, "day").orderBy("ended")
    lagged = materialize(
        per_second.withColumns(
            {
                "before": lag("ended").over(day_window),
                "after": lead("ended").over(day_window),
            }
        )
    )

    customer_window = Window.partitionBy(CUSTOMER).orderBy("ended")
    first_of_day = (
        lagged.where("before IS NULL OR after IS NULL")
        .withColumn("previous", lag("ended").over(customer_window))
        .where("before IS NULL")
        .selectExpr(CUSTOMER, "ended", "ended - previous AS seconds", "1L AS times")
    )
    later_in_day = lagged.where("before IS NOT NULL")
    gaps = first_of_day.union(
        later_in_day.selectExpr(CUSTOMER, "ended", "ended - before", "1L")
    )
    gaps = gaps.union(
        lagged.where("count > 1").selectExpr(CUSTOMER, "ended", "0L", "count - 1")
    )
    grouped = gaps.groupBy(CUSTOMER, "seconds")
    return materialize(
        grouped.agg(F.sum("times").alias("times"), F.max("ended").alias("ended"))
    )


def as_sessions(purchases: DataFrame) -> DataFrame:
    """Convert each purchase to a single-order session for ``merge_sessions``."""
    return purchases.selectExpr(
        CUSTOMER,
        f"{PURCHASED} AS session_start",
        f"{PURCHASED} AS session_end",
        "1L AS orders",
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a customer's sessions that overlap or are at most ``gap_seconds`` apart."""
    aggregates = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"),
    )
    # Sessions that start in the same time bucket of width gap_seconds always merge.
    time_bucket = floor(_epoch_second("session_start") / gap_seconds).alias("slot")
    bucketed = sessions.groupBy(CUSTOMER, time_bucket).agg(*aggregates)

    window = Window.partitionBy(CUSTOMER).orderBy("slot")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between(max_previous_end, "session_start") > gap_seconds
    with_session_id = bucketed.withColumn("is_new", is_new_session).withColumn(
        "session", count_if("is_new").over(window)
    )
    return with_session_id.groupBy(CUSTOMER, "session").agg(*aggregates).drop("session")


def _epoch_second(timestamp_col: str) -> Column:
    return expr(
        f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
    )
