"""Approximate reports that use mergeable sketches to avoid the extra passes of exact results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    xxhash64,
)

from shopstrata.functions.times import month_label
from shopstrata.operators import rfm
from shopstrata.operators.binning import approximate_quantiles
from shopstrata.operators.cleaning import parse_times, with_durations
from shopstrata.operators.milestones import GAPS
from shopstrata.operators.purchases import (
    deduplicate_items,
    order_level_measures,
    get_purchases,
)
from shopstrata.plans.segmentation import Segmentation
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CATEGORY, CUSTOMER, PURCHASED
from shopstrata.sources.tables import read_tables

# 2^15 registers give a standard error of about 0.6%, at 32 KB per sketch or less.
_HLL_REGISTER_BITS = 15


def approx_tertile_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate recency and spend tertile edges for order-level scores, within 0.01% rank error."""
    measures = order_level_measures(read_tables(spark, data_dir), settings)
    unpivoted_df = measures.unpivot([], ["recency", "monetary"], "measure", "value")
    quantiles = unpivoted_df.groupBy("measure").agg(
        count("*").alias("customers"),
        approximate_quantiles(col("value").cast("double"), [1 / 3, 2 / 3]).alias(
            "edges"
        ),
    )
    edges = quantiles.select("measure", "customers", posexplode("edges"))
    return edges.selectExpr("measure", "pos + 1 AS cut", "customers", "col AS edge")


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute RFM scores from approximate tertiles; only values near an edge may be misbinned."""
    return rfm.score_approximately(
        Segmentation.read(spark, data_dir, settings).retained
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 approval, carrier hand-off and transit times per customer state.

    Uses only recorded timestamps. Runs in one pass with bounded memory, within 0.01% rank error.
    """
    tables = read_tables(spark, data_dir)
    percentiles = (50, 90, 99)
    orders = with_durations(parse_times(tables["shop_orders"]), GAPS)
    gaps = (
        orders.join(tables["shop_customers"], "customer_id", "left")
        .na.fill({"customer_state": "unknown"})
        .unpivot("customer_state", [gap.name for gap in GAPS], "gap", "seconds")
    )
    quantiles = gaps.groupBy("customer_state", "gap").agg(
        count("seconds").alias("orders"),
        approximate_quantiles("seconds", [p / 100 for p in percentiles]).alias("found"),
    )
    percentile_exprs = (
        f"found[{i}] AS p{p}_seconds" for i, p in enumerate(percentiles)
    )
    return quantiles.where("orders > 0").selectExpr(
        "customer_state", "gap", "orders", *percentile_exprs
    )


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, with ``*`` rows for the totals.

    One HyperLogLog sketch is built per category and month; totals merge those sketches.
    """
    tables = read_tables(spark, data_dir)
    catalogue = tables["products"].join(
        tables["category_translation"], "product_category_name"
    )
    monthly_sketches = (
        deduplicate_items(tables["order_items"], "product_id")
        .join(catalogue, "product_id")
        .join(
            get_purchases(tables["shop_orders"], tables["shop_customers"]), "order_id"
        )
        .groupBy(
            col(CATEGORY).alias("category"), month_label(PURCHASED).alias("month_order")
        )
        .agg(
            count("*").alias("units"),
            hll_sketch_agg(xxhash64(CUSTOMER), _HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    totals = monthly_sketches.cube("category", "month_order").agg(
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return totals.na.fill("*")
