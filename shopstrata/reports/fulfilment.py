"""Delivery, review and product volume metrics by month, route, seller and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnull, when

from shopstrata.functions.numbers import to_money
from shopstrata.functions.times import SECONDS_PER_DAY, month_label, seconds_between
from shopstrata.operators import order_facts as facts
from shopstrata.operators.cleaning import (
    ORDER_DURATIONS,
    REVIEW_DURATIONS,
    parse_times,
    product_volume,
    with_durations,
)
from shopstrata.operators.purchases import deduplicate_items, min_review_scores
from shopstrata.operators.ranking import compute_quantiles
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import (
    CATEGORY,
    DELIVERED,
    ESTIMATED,
    HANDED_OFF,
    PURCHASED,
    SHIP_BY,
)
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import read_tables


def monthly_duration_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the six duration metrics of the cleaned sales by purchase month.

    Each duration is counted once per order or per review. The exact median and 90th percentile
    expose the long tail that the mean hides. ``negatives`` counts negative durations; for
    ``order_accuracy_time`` those are late deliveries.
    """
    tables = read_tables(spark, data_dir)
    orders = facts.cleaned_orders_with_durations(tables, settings).withColumn(
        "month_order", month_label(PURCHASED)
    )
    reviews = (
        facts.cleaned_reviews(tables)
        .drop("review_score")
        .distinct()
        .join(orders, "order_id")
    )
    order_durations, review_durations = (
        df.unpivot(
            "month_order",
            [duration.name for duration in durations],
            "duration",
            "seconds",
        )
        for df, durations in (
            (orders, ORDER_DURATIONS),
            (with_durations(reviews, REVIEW_DURATIONS), REVIEW_DURATIONS),
        )
    )
    observations = materialize(order_durations.union(review_durations))
    keys = ["month_order", "duration"]
    stats = observations.groupBy(*keys).agg(
        count("*").alias("observations"),
        expr("count_if(seconds < 0) AS negatives"),
        avg("seconds").alias("mean_seconds"),
    )
    quantiles = compute_quantiles(
        observations, keys, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}
    )
    return stats.join(quantiles, keys)


def route_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transit times and late deliveries per route (seller state to customer state).

    An order is counted once per origin state, provided its carrier hand-off, delivery and estimated
    delivery timestamps are all non-null. Accuracy is the estimated minus the actual delivery time,
    so negative values mean late delivery.
    """
    tables = read_tables(spark, data_dir)
    route_keys = ["seller_state", "customer_state"]
    origins = (
        tables["order_items"]
        .join(tables["sellers"].where("seller_state IS NOT NULL"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    deliveries = (
        parse_times(tables["shop_orders"])
        .select(
            "order_id",
            "customer_id",
            seconds_between(HANDED_OFF, DELIVERED).alias("transit"),
            seconds_between(DELIVERED, ESTIMATED).alias("accuracy"),
        )
        .join(tables["shop_customers"], "customer_id")
    )
    shipments = deliveries.join(origins, "order_id").select(
        *route_keys, "transit", "accuracy"
    )
    shipments = materialize(shipments).na.drop()
    stats = shipments.groupBy(*route_keys).agg(
        count("*").alias("orders"),
        expr("count_if(accuracy < 0) AS late_orders"),
        avg("accuracy").alias("mean_accuracy_seconds"),
    )
    medians = compute_quantiles(
        shipments, route_keys, "transit", {"median_transit_seconds": 0.5}
    )
    return stats.join(medians, route_keys).select(
        *route_keys,
        "orders",
        "late_orders",
        "median_transit_seconds",
        "mean_accuracy_seconds",
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, missed shipping deadlines and mean review score for each seller.

    A unit is late if it reached the carrier after its shipping deadline; ``timed_units`` counts
    units with both timestamps. An order's lowest review score is counted once for each of its
    sellers. Sellers without sales get zero counts and revenue.
    """
    tables = read_tables(spark, data_dir)
    orders = parse_times(tables["shop_orders"]).select("order_id", HANDED_OFF)
    # Materialize so both sides of the items join get a new shuffle and skewed orders can be split.
    orders = materialize(
        orders.join(min_review_scores(tables["order_reviews"]), "order_id", "left")
    )
    seller_orders = (
        deduplicate_items(
            parse_times(tables["order_items"]), "seller_id", "price", SHIP_BY
        )
        .join(orders, "order_id")
        .groupBy("seller_id", "order_id", "score")
        .agg(
            count("*").alias("units"),
            F.sum("price").alias("revenue"),
            expr(f"count({SHIP_BY}, {HANDED_OFF}) AS timed_units"),
            expr(f"count_if({HANDED_OFF} > {SHIP_BY}) AS late_units"),
        )
    )
    totals = seller_orders.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("timed_units").alias("timed_units"),
        F.sum("late_units").alias("late_units"),
        avg("score").alias("mean_review_score"),
    )
    sellers = tables["sellers"].select("seller_id").join(totals, "seller_id", "left")
    count_columns = ["units", "orders", "timed_units", "late_units"]
    return sellers.na.fill(0, count_columns).withColumn("revenue", to_money("revenue"))


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay against the estimate, in one-week bands.

    Each order uses its lowest review score, and ``low_share`` is the fraction of orders scoring 2
    or less. Orders with a null actual or estimated delivery time fall in the ``unknown`` band.
    """
    tables = read_tables(spark, data_dir)
    delays = parse_times(tables["shop_orders"]).select(
        "order_id",
        (seconds_between(ESTIMATED, DELIVERED) / SECONDS_PER_DAY).alias("delay"),
    )
    band = (
        when(isnull("delay"), "unknown")
        .when(expr("delay <= -7"), "very_early")
        .when(expr("delay <= 0"), "on_time")
        .when(expr("delay <= 7"), "late")
        .otherwise("very_late")
    )
    return (
        delays.join(min_review_scores(tables["order_reviews"]), "order_id")
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("orders"),
            avg("score").alias("mean_score"),
            expr("avg(int(score <= 2)) AS low_share"),
            avg("delay").alias("mean_delay_days"),
        )
    )


def category_product_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute package volume statistics and total ordered volume per product category.

    The median and maximum count each product with all three dimensions once, including unsold
    products. ``ordered_volume`` weights each product's volume by the number of units ordered.
    """
    tables = read_tables(spark, data_dir)
    unit_counts = (
        deduplicate_items(tables["order_items"], "product_id")
        .groupBy("product_id")
        .count()
    )
    products = materialize(
        tables["products"]
        .join(tables["category_translation"], "product_category_name")
        .join(unit_counts, "product_id", "left")
        .select(CATEGORY, product_volume().alias("volume"), "count")
    )
    totals = products.groupBy(CATEGORY).agg(
        count("*").alias("products"),
        count("volume").alias("measured_products"),
        F.max("volume").alias("max_volume"),
        expr("coalesce(sum(count), 0) AS units"),
        expr("coalesce(sum(count * volume), 0) AS ordered_volume"),
    )
    medians = compute_quantiles(products, [CATEGORY], "volume", {"median_volume": 0.5})
    return totals.join(medians, CATEGORY, "left").select(
        CATEGORY,
        "products",
        "measured_products",
        "median_volume",
        "max_volume",
        "units",
        "ordered_volume",
    )
