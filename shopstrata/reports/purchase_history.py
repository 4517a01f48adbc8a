"""Customer behaviour reports on orders and actual payments, avoiding the wide table's data loss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from shopstrata.functions.numbers import MONEY_TYPE, money_sum, share_of_total
from shopstrata.functions.times import month_label, month_number, month_start
from shopstrata.operators import rfm
from shopstrata.operators.purchases import (
    deduplicate_items,
    latest_order_value,
    order_level_measures,
    get_purchases_with_amounts,
    get_purchases,
)
from shopstrata.operators.ranking import (
    magnitude_bucket,
    compute_quantiles,
    add_running_totals,
)
from shopstrata.operators.sequences import compute_purchase_gaps
from shopstrata.operators.snapshots import (
    monthly_measures,
    monthly_scores,
    snapshot_months,
)
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import read_tables


def order_level_rfm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute RFM scores using order count for frequency and actual payments for monetary value.

    Orders of any date and status are included, with or without a review, so this also scores
    customers dropped during cleaning. The spend cap still applies.
    """
    return rfm.score(order_level_measures(read_tables(spark, data_dir), settings)).table


def summarize_levels(
    rows: DataFrame, customer_column: str, time: str, amount: str, cap: int
) -> DataFrame:
    """Aggregate customer count, order count, spend and mean recency per RFM level.

    Accepts any DataFrame with customer, timestamp and amount columns. Amounts are rounded to cents.
    Rows with a null in any of these columns or a non-finite amount are dropped.
    """
    valid_rows = rows.select(
        customer_column,
        col(time).cast("timestamp_ntz"),
        col(amount).try_cast(MONEY_TYPE).alias(amount),
    ).na.drop()
    measures = rfm.filter_by_spend_cap(
        rfm.measure(rfm.aggregate_totals(valid_rows, [customer_column], time, amount)),
        cap,
    )
    return (
        rfm.score(measures, customer_column)
        .table.groupBy("rfm_level")
        .agg(
            count("*").alias("customers"),
            F.sum("frequency").alias("orders"),
            money_sum("monetary").alias("spend"),
            avg("recency").alias("mean_recency"),
        )
    )


def rfm_level_summary(
    spark: SparkSession, data_dir: str, cap: int = 4_000_000
) -> DataFrame:
    """Run ``summarize_levels`` on a wholesale ``orders`` table with the TPC-H schema."""
    orders = spark.read.parquet(f"{data_dir}/orders.parquet")
    return summarize_levels(orders, "o_custkey", "o_orderdate", "o_totalprice", cap)


def rfm_quintiles_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score customers by RFM quintile (1 to 5) within the state of their latest purchase.

    The largest state dominates the global bins; per-state bins also identify the top customers in
    small states. Uses the same measures as ``order_level_rfm``.
    """
    state_agg = {
        "customer_state": coalesce(latest_order_value("customer_state"), lit("unknown"))
    }
    measures = order_level_measures(read_tables(spark, data_dir), settings, state_agg)
    return rfm.score_within_groups(measures, ["customer_state"], bins=5)


def seller_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers on recency and spend within each seller's customer base.

    Frequency counts a customer's orders with that seller, and monetary sums the item prices. No
    spend cap is applied, and all sellers share one snapshot date.
    """
    tables = read_tables(spark, data_dir)
    items_with_seller = tables["order_items"].where("seller_id IS NOT NULL")
    items = deduplicate_items(items_with_seller, "seller_id", "price")
    seller_orders = items.groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("amount")
    )
    sales = seller_orders.join(
        get_purchases(tables["shop_orders"], tables["shop_customers"]), "order_id"
    )
    measures = rfm.measure(
        rfm.aggregate_totals(sales, ["seller_id", CUSTOMER], amount="amount")
    )
    return rfm.score_within_groups(measures, ["seller_id"], scores=("r", "m"))


def monthly_rfm_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time RFM scores for every customer as of the start of each month.

    Each snapshot uses only earlier orders and computes its own outliers and tertiles. One snapshot
    follows the end of each month in the purchase window.
    """
    scores = monthly_scores(read_tables(spark, data_dir), settings)
    snapshot_date = month_start("month").alias("snapshot_date")
    return scores.select(
        snapshot_date, CUSTOMER, *rfm.MEASURES, "r", "f", "m", "rfm_level"
    )


def level_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count month-over-month customer transitions between RFM levels, including entries and exits.

    ``absent`` marks a customer who is unscored because they are new or above the spend cap.
    ``share`` is the fraction of all customers who started that month at ``from_level``.
    """
    scores = monthly_scores(read_tables(spark, data_dir), settings)
    over_clause = f"OVER (PARTITION BY {CUSTOMER} ORDER BY month)"
    level_history = scores.selectExpr(
        "month",
        "rfm_level",
        f"IF(lag(month) {over_clause} = month - 1, lag(rfm_level) {over_clause}, 'absent') AS earlier",
        f"IF(lead(month) {over_clause} = month + 1, NULL, month + 1) AS gone",
    )
    transitions = level_history.selectExpr(
        "stack(2, month, earlier, rfm_level, gone, rfm_level, 'absent')"
        " AS (month, from_level, to_level)"
    )
    months = snapshot_months(settings)
    return (
        transitions.where(col("month").between(months[0] + 1, months[-1]))
        .groupBy("month", "from_level", "to_level")
        .agg(count("*").alias("customers"))
        .withColumn("share", share_of_total("customers", "month", "from_level"))
        .withColumn("month", month_start("month"))
        .withColumnRenamed("month", "snapshot_date")
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each RFM measure's drift between consecutive snapshots to indicate when to refit.

    ``mean_shift`` is in standard deviations of the earlier snapshot. ``max_share_gap`` is the exact
    two-sample Kolmogorov-Smirnov statistic.
    """
    measures = monthly_measures(read_tables(spark, data_dir), settings)
    numeric_measures = measures.select(
        "month", *(col(name).cast("double") for name in rfm.MEASURES)
    )
    unpivoted = numeric_measures.unpivot(
        "month", list(rfm.MEASURES), "measure", "value"
    )
    keys = ["month", "measure"]
    # Emit each snapshot twice: as the current sample for its month and the baseline for the next.
    stack_expr = "stack(2, month, 0L, count, month + 1, count, 0L) AS (month, old, new)"
    counts = materialize(
        unpivoted.groupBy(*keys, "value")
        .count()
        .selectExpr("measure", "value", stack_expr)
        .groupBy(*keys, "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    count_columns = {name: col(name) for name in ("old", "new")}
    running_totals = add_running_totals(
        counts, keys, ["value"], magnitude_bucket("value"), count_columns
    )
    cdf_difference = expr(
        "abs((old_before + old) / old_total - (new_before + new) / new_total)"
    )
    summary = (
        running_totals.where("old_total > 0 AND new_total > 0")
        .groupBy(*keys, "old_total", "new_total")
        .agg(
            expr("sum(value * old) / old_total AS old_mean"),
            expr("sum(value * new) / new_total AS new_mean"),
            expr("sum(value * value * old) / old_total AS old_square"),
            expr("count_if(old > 0) > 1 AS varies"),
            F.max(cdf_difference).alias("gap"),
        )
    )
    return summary.withColumn("snapshot_date", month_start("month")).selectExpr(
        "snapshot_date",
        "measure",
        "old_total AS customers_before",
        "new_total AS customers",
        "IF(varies, try_divide(new_mean - old_mean, sqrt(old_square - old_mean * old_mean)), NULL)"
        " AS mean_shift",
        "gap AS max_share_gap",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    ``retention`` is the fraction of a cohort that purchased ``months_since`` calendar months later.
    Months in which a cohort has no purchases are omitted.
    """
    monthly_activity = (
        get_purchases_with_amounts(read_tables(spark, data_dir))
        .groupBy(CUSTOMER, month_number(PURCHASED).alias("month"))
        .agg(count("*").alias("orders"), F.sum("amount").alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(CUSTOMER)))
    )
    cohort_stats = monthly_activity.groupBy(
        "cohort", expr("month - cohort AS months_since")
    ).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("orders"),
        money_sum("spend").alias("spend"),
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_stats.select(
        month_label(month_start("cohort")).alias("cohort_month"),
        *cohort_stats.drop("cohort").columns,
        cohort_size.alias("cohort_customers"),
        (col("active_customers") / cohort_size).alias("retention"),
    )


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between orders for each repeat customer and flag overdue customers.

    Recency alone cannot distinguish lapsed customers from infrequent ones. A customer is
    ``overdue`` when the time since their last order, as of the latest purchase in the dataset,
    exceeds their longest gap between orders.
    """
    tables = read_tables(spark, data_dir)
    gaps = compute_purchase_gaps(
        get_purchases(tables["shop_orders"], tables["shop_customers"])
    )
    as_of_time = gaps.agg(F.max("ended")).scalar()
    gaps = gaps.where("seconds IS NOT NULL")
    customer_stats = gaps.groupBy(CUSTOMER).agg(
        (F.sum("times") + 1).alias("orders"),
        F.min("seconds").alias("min_gap_seconds"),
        F.max("seconds").alias("max_gap_seconds"),
        F.max("ended").alias("last"),
    )
    medians = compute_quantiles(
        gaps, [CUSTOMER], "seconds", {"median_gap_seconds": 0.5}, weight="times"
    )
    return customer_stats.join(medians, CUSTOMER).select(
        CUSTOMER,
        "orders",
        "min_gap_seconds",
        "median_gap_seconds",
        "max_gap_seconds",
        (as_of_time - col("last") > col("max_gap_seconds")).alias("overdue"),
    )
