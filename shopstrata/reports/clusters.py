"""Business reports on a model's clusters: customer profiles, purchases and service quality."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    map_from_entries,
    sequence,
    struct,
)

from shopstrata.functions.numbers import to_money, money_sum, share_of_total
from shopstrata.functions.text import normalize_unaccented_name
from shopstrata.functions.times import (
    month_label,
    month_number,
    month_start,
    time_literal,
)
from shopstrata.model import STARTER_MODEL, SegmentModel
from shopstrata.operators import order_facts as facts
from shopstrata.operators import rfm
from shopstrata.operators.cleaning import ANSWER_TIME
from shopstrata.operators.ranking import compute_quantiles, top_n_per_group
from shopstrata.operators.rules import fit_decision_rules
from shopstrata.plans.segmentation import Segmentation, label_orders
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CATEGORY, CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import read_tables, create_local_dataframe

_MEASURE_UNITS = {"recency": 1, "frequency": 1, "monetary": 0.01}


def cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Summarize each cluster's size, spend, mean and median measures, and RFM level distribution.

    Centroids are in scaled units; this report uses days, counts and currency to help name clusters.
    """
    customers = Segmentation.read(spark, data_dir, settings, model).labelled_customers
    mean_columns = [f"mean_{name}" for name in rfm.MEASURES]
    profiles = customers.groupBy("k_cluster").agg(
        count("*").alias("customers"),
        money_sum("monetary").alias("spend"),
        *(expr(f"avg(double({name})) AS mean_{name}") for name in rfm.MEASURES),
        *(
            expr(f"count_if(rfm_level = '{level}') AS {level.lower()}")
            for level in rfm.LEVELS
        ),
    )
    unpivoted_df = customers.unpivot(
        "k_cluster", ["recency", "monetary"], "measure", "value"
    )
    medians = (
        compute_quantiles(
            unpivoted_df, ["k_cluster", "measure"], "value", {"median": 0.5}
        )
        .groupBy("k_cluster")
        .agg(
            expr("max(median) FILTER (WHERE measure = 'recency') AS median_recency"),
            expr("max(median) FILTER (WHERE measure = 'monetary') AS median_monetary"),
        )
    )
    return profiles.join(medians, "k_cluster").select(
        "k_cluster",
        "customers",
        share_of_total("customers").alias("customer_share"),
        "spend",
        share_of_total("spend").alias("spend_share"),
        *mean_columns,
        "median_recency",
        "median_monetary",
        *(level.lower() for level in rfm.LEVELS),
    )


def cluster_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Aggregate orders, customers and revenue by cluster and month, with running total and share.

    Each payment is counted once, even if duplicated across sales rows. Every month in the purchase
    window is included, even if it has no sales.
    """
    tables = read_tables(spark, data_dir)
    orders = label_orders(facts.cleaned_orders(tables, settings), settings, model)
    monthly_totals = (
        orders.join(facts.cleaned_amounts(tables), "order_id")
        .groupBy("k_cluster", month_number(PURCHASED).alias("month"))
        .agg(
            struct(
                count("*").alias("orders"),
                count_distinct(CUSTOMER).alias("customers"),
                F.sum("amount").alias("revenue"),
            ).alias("cell")
        )
    )
    month_bounds = (
        month_number(time_literal(ts))
        for ts in (settings.window_start, settings.window_end)
    )
    zero_filled_totals = (
        monthly_totals.groupBy("k_cluster")
        .agg(map_from_entries(collect_list(struct("month", "cell"))).alias("cells"))
        .withColumn("month", explode(sequence(*month_bounds)))
        .select(
            "k_cluster",
            month_label(month_start("month")).alias("month_order"),
            expr("coalesce(cells[month].orders, 0) AS orders"),
            expr("coalesce(cells[month].customers, 0) AS customers"),
            to_money(expr("cells[month].revenue")).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("k_cluster").orderBy("month_order")
    return zero_filled_totals.withColumns(
        {
            "running_revenue": to_money(F.sum("revenue").over(cumulative_window)),
            "month_share": share_of_total("revenue", "month_order"),
        }
    )


def cluster_top_categories(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
    categories: int = 5,
) -> DataFrame:
    """Return each cluster's top categories by revenue, with their ``lift``.

    Revenue is the sum of item prices, counting each item once. A lift of 2 means the category's
    share of units in the cluster is twice its overall share.
    """
    tables = read_tables(spark, data_dir)
    orders = label_orders(facts.cleaned_orders(tables, settings), settings, model)
    sales = materialize(
        facts.cleaned_items(tables)
        .join(orders, "order_id")
        .groupBy("k_cluster", CATEGORY)
        .agg(count("*").alias("units"), money_sum("price").alias("revenue"))
    )
    total_units = sales.agg(F.sum("units")).scalar()
    overall_share = F.sum("units").over(Window.partitionBy(CATEGORY)) / total_units
    sales_with_lift = sales.withColumn(
        "lift", share_of_total("units", "k_cluster") / overall_share
    )
    sort_order = [desc("revenue"), CATEGORY]
    top_categories = top_n_per_group(
        sales_with_lift, ["k_cluster"], sort_order, categories, "category_rank"
    )
    return top_categories.select(
        "k_cluster", "category_rank", CATEGORY, "units", "revenue", "lift"
    )


def cluster_geography(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Aggregate customers, orders and revenue by cluster, state and city; ``*`` marks subtotals.

    City names that differ only in case, accents or leading and trailing spaces are merged.
    """
    tables = read_tables(spark, data_dir)
    orders = facts.cleaned_orders(tables, settings, "customer_state", "customer_city")
    group_keys = ["k_cluster", "customer_state", "city"]
    totals = (
        label_orders(orders, settings, model)
        .join(facts.cleaned_amounts(tables), "order_id")
        .withColumn("city", normalize_unaccented_name("customer_city"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            expr(
                "element_at(map(0, 'city', 1, 'state', 3, 'all'), grouping_id()) AS area_level"
            ),
            count_distinct(CUSTOMER).alias("customers"),
            count("*").alias("orders"),
            money_sum("amount").alias("revenue"),
        )
    )
    return totals.select(
        "area_level", *group_keys, "customers", "orders", "revenue"
    ).na.fill("*")


def cluster_service_quality(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Summarize delivery time, late delivery rate and review scores per cluster.

    Reviews are averaged per order first, so every order has equal weight. An order is late if it
    arrived after its estimated delivery date. Imputed milestones are treated as recorded values.
    """
    tables = read_tables(spark, data_dir)
    reviews = (
        facts.cleaned_reviews(tables)
        .distinct()
        .groupBy("order_id")
        .agg(
            avg("review_score").alias("score"), avg(ANSWER_TIME.seconds).alias("answer")
        )
    )
    orders = materialize(
        label_orders(
            facts.cleaned_orders_with_durations(tables, settings), settings, model
        )
        .join(reviews, "order_id")
        .select(
            "k_cluster", "order_accuracy_time", "order_process_time", "score", "answer"
        )
    )
    means = orders.groupBy("k_cluster").agg(
        count("*").alias("orders"),
        expr("avg(int(order_accuracy_time < 0)) AS late_share"),
        avg("order_process_time").alias("mean_process_seconds"),
        avg("score").alias("mean_review_score"),
        avg("answer").alias("mean_answer_seconds"),
    )
    medians = compute_quantiles(
        orders, ["k_cluster"], "order_process_time", {"median_process_seconds": 0.5}
    )
    return means.join(medians, "k_cluster").select(
        "k_cluster",
        "orders",
        "late_share",
        "mean_process_seconds",
        "median_process_seconds",
        "mean_review_score",
        "mean_answer_seconds",
    )


def cluster_payment_mix(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
) -> DataFrame:
    """Aggregate payment count, revenue and mean instalments by cluster and payment type.

    Each payment is counted once. ``revenue_share`` is the payment type's share of cluster revenue.
    """
    tables = read_tables(spark, data_dir)
    orders = label_orders(facts.cleaned_orders(tables, settings), settings, model)
    payment_mix = (
        facts.cleaned_payments(tables)
        .join(orders, "order_id")
        .groupBy("k_cluster", "payment_type")
        .agg(
            count("*").alias("payments"),
            money_sum("payment_value").alias("revenue"),
            avg("payment_installments").alias("mean_installments"),
        )
    )
    return payment_mix.withColumn(
        "revenue_share", share_of_total("revenue", "k_cluster")
    )


def cluster_migration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
    since: datetime | None = None,
) -> DataFrame:
    """Count customer transitions between clusters from ``since`` to the end of the window.

    Both snapshots use the same centroids and scaling, so transitions reflect changes in the
    customer rather than the model. A null cluster means the customer is unlabelled, e.g. new or
    above the spend cap. ``since`` defaults to the start of the window's last month.
    """
    orders = facts.cleaned_orders(read_tables(spark, data_dir), settings)
    current = Segmentation(facts.compute_rfm_from_orders(orders), settings, model)
    baseline_orders = orders.where(
        col(PURCHASED) <= time_literal(settings.until(since).window_end)
    )
    frozen_model = replace(model, scaling=current.scaling)
    baseline = Segmentation(
        facts.compute_rfm_from_orders(baseline_orders),
        settings.with_saved_scaling(),
        frozen_model,
    )
    transitions = (
        baseline.clusters.selectExpr(CUSTOMER, "k_cluster AS from_cluster")
        .join(
            current.clusters.selectExpr(CUSTOMER, "k_cluster AS to_cluster"),
            CUSTOMER,
            "full",
        )
        .groupBy("from_cluster", "to_cluster")
        .agg(count("*").alias("customers"))
    )
    return transitions.withColumn("share", share_of_total("customers", "from_cluster"))


def cluster_rules(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
    depth: int = 3,
) -> DataFrame:
    """Approximate the clusters with RFM decision rules that can be applied without the model.

    Any combination of RFM values matches exactly one of at most ``2 ** depth`` rules. ``_above`` is
    an exclusive lower bound, ``_upto`` is an inclusive upper bound, and null means unbounded. Each
    rule predicts the most common cluster among its ``customers``, and ``agreeing`` counts those who
    belong to that cluster.
    """
    customers = Segmentation.read(spark, data_dir, settings, model).clusters
    rules = fit_decision_rules(customers, _MEASURE_UNITS, "k_cluster", depth)
    rows = [
        (
            rule_id,
            *(
                bounds.get(name)
                for name in rfm.MEASURES
                for bounds in (rule.above, rule.upto)
            ),
            rule.label,
            sum(rule.counts),
            max(rule.counts),
        )
        for rule_id, rule in enumerate(rules, start=1)
    ]
    bounds_schema = ", ".join(
        f"{name}_above double, {name}_upto double" for name in rfm.MEASURES
    )
    return create_local_dataframe(
        spark,
        rows,
        f"rule_id int, {bounds_schema}, k_cluster int, customers bigint, agreeing bigint",
    )
