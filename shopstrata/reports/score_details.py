"""Detailed reports and diagnostics for the RFM scores of the cleaned sales."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
)

from shopstrata.functions.numbers import to_money, money_sum, share_of_total
from shopstrata.functions.times import time_literal
from shopstrata.operators import order_facts as facts
from shopstrata.operators import rfm
from shopstrata.operators.binning import QuantilePosition
from shopstrata.operators.purchases import min_review_scores, latest_order_value
from shopstrata.operators.ranking import (
    magnitude_bucket,
    compute_quantiles,
    add_running_totals,
)
from shopstrata.operators.scaling import fit_scaling
from shopstrata.operators.selection import Histograms, Series
from shopstrata.plans.segmentation import Segmentation
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CATEGORY, CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import read_tables, create_local_dataframe


def preview_scored_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, rows: int = 5
) -> DataFrame:
    """Return the first ``rows`` scored customers in key order as a deterministic preview."""
    preview = (
        Segmentation.read(spark, data_dir, settings)
        .scores.orderBy(CUSTOMER)
        .limit(rows)
    )
    return preview.select(
        row_number().over(Window.orderBy(CUSTOMER)).alias("row_position"), "*"
    )


def monetary_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers above the spend cap with their spend rank and share of total spend.

    They are excluded from scoring and clustering, so they appear only in this report. Customers
    tied on spend share a rank.
    """
    measures = Segmentation.read(spark, data_dir, settings).measures
    outliers = measures.where(col("monetary") > lit(settings.spend_cap))
    spend_counts = (
        outliers.groupBy("monetary").count().withColumn("negated", -col("monetary"))
    )
    ranks = add_running_totals(
        spend_counts,
        [],
        ["negated"],
        magnitude_bucket("negated"),
        {"customers": col("count")},
    ).selectExpr("monetary", "customers_before + 1 AS spend_rank")
    total_spend = measures.agg(F.sum("monetary").cast("double")).scalar()
    return outliers.join(materialize(ranks), "monetary").select(
        *measures.columns,
        "spend_rank",
        try_divide("monetary", total_spend).alias("spend_share"),
    )


def frequency_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank scored customers by frequency, breaking ties by key, and report the resulting ``f``.

    Most customers buy once, so frequency alone cannot be split into tertiles. The rank explains
    why two customers with equal frequency can have different ``f`` scores.
    """
    return rfm.rank_by_frequency(Segmentation.read(spark, data_dir, settings).retained)


def rfm_tertile_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the edges and customer counts of the bins used for RFM scores and levels.

    Duplicate edges are reported rather than rejected, to help diagnose a failed scoring run.
    """
    scores = rfm.score(Segmentation.read(spark, data_dir, settings).retained)
    bin_exprs = {
        "recency": rfm.TERTILES + 1 - col("r"),
        "frequency": col("f"),
        "monetary": col("m"),
        "rfm_score": array_position(lit(list(rfm.LEVELS)), col("rfm_level")).cast(
            "int"
        ),
    }
    bins = scores.table.withColumns(bin_exprs).unpivot(
        [], list(bin_exprs), "measure", "bin"
    )
    bin_counts = bins.groupBy("measure", "bin").agg(count("*").alias("customers"))
    edges = create_local_dataframe(
        spark,
        [
            (measure, bin_number, *bounds)
            for measure, measure_bins in scores.bins.items()
            for bin_number, bounds in enumerate(pairwise(measure_bins.edges), start=1)
        ],
        "measure string, bin int, lower_edge double, upper_edge double",
    )
    report = edges.join(bin_counts, ["measure", "bin"], "left").na.fill(
        {"customers": 0}
    )
    return report.replace("frequency", "frequency_rank", "measure")


def fit_boxcox_exponent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the Box-Cox lambda for frequency and report its log-likelihood and effect on skewness.

    The fit uses scored customers with positive spend, exactly as for clustering.
    """
    fit = fit_scaling(
        Segmentation.read(spark, data_dir, settings).retained, settings.strict
    )
    exponent = fit.scaling.boxcox_lambda
    counts = fit.frequencies
    skewness_values = counts.skewness(), counts.skewness(exponent)
    return create_local_dataframe(
        spark,
        [(exponent, fit.customers, counts.log_likelihood(exponent), *skewness_values)],
        "boxcox_lambda double, customers bigint, log_likelihood double,"
        " skewness_before double, skewness_after double",
    )


def rfm_segment_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute customer count, spend and summary statistics for all 27 RFM segments.

    A segment code concatenates the ``r``, ``f`` and ``m`` scores. Empty segments are included with
    zero totals and null means, median and level.
    """
    scores = Segmentation.read(spark, data_dir, settings).scores
    segment_stats = scores.groupBy("rfm_segment", "rfm_level").agg(
        count("*").alias("customers"),
        F.sum("monetary").alias("spend"),
        avg("recency").alias("mean_recency"),
        avg("frequency").alias("mean_frequency"),
    )
    medians = compute_quantiles(
        scores, ["rfm_segment"], "monetary", {"median_monetary": 0.5}
    )
    segment_codes = [("".join(digits),) for digits in product("123", repeat=3)]
    grid = (
        create_local_dataframe(spark, segment_codes, "rfm_segment string")
        .join(segment_stats, "rfm_segment", "left")
        .join(medians, "rfm_segment", "left")
        .na.fill({"customers": 0})
    )
    return grid.select(
        "rfm_segment",
        "customers",
        to_money("spend").alias("spend"),
        share_of_total("customers").alias("customer_share"),
        "mean_recency",
        "mean_frequency",
        "median_monetary",
        "rfm_level",
    )


def spend_cap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    caps: Sequence[int] = (500, 1000, 1500, 3000, 10000),
) -> DataFrame:
    """Compare spend caps by retained customers, retained spend and monetary tertile edges.

    Each cap retains a prefix of the customers sorted by spend, so a single order-statistic lookup
    covers all caps.
    """
    measures = Segmentation.read(spark, data_dir, settings).measures
    totals_by_cap = measures.agg(
        *(
            struct(
                expr(f"count_if(monetary <= {cap}) AS kept"),
                expr(f"count_if(monetary > {cap})"),
                money_sum(expr(f"IF(monetary <= {cap}, monetary, 0)")),
            )
            for cap in caps
        )
    ).first()
    positions_by_cap = [
        [QuantilePosition(totals.kept, j, rfm.TERTILES) for j in (1, 2)]
        for totals in totals_by_cap
    ]
    ranks = [
        rank
        for positions in positions_by_cap
        for pos in positions
        if pos.rows
        for rank in pos.neighbours
    ]
    histograms = Histograms(measures, {"monetary": Series(col("monetary"))})
    values = histograms.values_at({"monetary": ranks})["monetary"]

    def interpolate_quantile(pos: QuantilePosition) -> float | None:
        return (
            pos.interpolate(*(values[rank].low for rank in pos.neighbours))
            if pos.rows
            else None
        )

    cap_results = zip(caps, totals_by_cap, positions_by_cap, strict=True)
    return create_local_dataframe(
        spark,
        [
            (cap, *totals, *map(interpolate_quantile, positions))
            for cap, totals, positions in cap_results
        ],
        "cap int, customers_kept bigint, customers_removed bigint, spend_kept decimal(18,2),"
        " lower_cut double, upper_cut double",
    )


def score_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    holdout: timedelta = timedelta(days=90),
) -> DataFrame:
    """Backtest how well RFM scores predict repeat purchases.

    Scoring excludes the final ``holdout`` period of the purchase window. For each value of ``r``,
    ``f``, ``m`` and ``rfm_level``, the result shows how many customers purchased during the holdout
    and what they actually paid. ``lift`` divides their ``return_rate`` by that of all scored
    customers.
    """
    tables = read_tables(spark, data_dir)
    orders = facts.cleaned_orders(tables, settings)
    is_held_out = col(PURCHASED) > time_literal(settings.window_end - holdout)
    scores = Segmentation(
        facts.compute_rfm_from_orders(orders.where(~is_held_out)), settings
    ).scores
    holdout_spend = (
        orders.where(is_held_out)
        .join(facts.cleaned_amounts(tables), "order_id")
        .groupBy(CUSTOMER)
        .agg(F.sum("amount").alias("paid"))
    )
    score_columns = ["r", "f", "m", "rfm_level"]
    outcomes = (
        scores.join(holdout_spend, CUSTOMER, "left")
        .withColumns({name: col(name).cast("string") for name in score_columns})
        .unpivot("paid", score_columns, "score", "grade")
        .groupBy("score", "grade")
        .agg(
            count("*").alias("customers"),
            count("paid").alias("returned"),
            money_sum("paid").alias("later_spend"),
        )
    )
    lift = share_of_total("returned", "score") / share_of_total("customers", "score")
    return outcomes.withColumns(
        {"return_rate": expr("returned / customers"), "lift": lift}
    )


def win_back_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lapsed high spenders with their favourite category and latest order details.

    These customers are in both the least recent tertile and the top monetary tertile. The favourite
    category is the one with the highest total item price. Each order uses its lowest review score.
    """
    tables = read_tables(spark, data_dir)
    orders = facts.cleaned_orders_with_durations(tables, settings)
    scores = Segmentation(facts.compute_rfm_from_orders(orders), settings).scores
    lapsed_customers = scores.where(f"r = 1 AND m = {rfm.TERTILES}").select(
        CUSTOMER, "recency", "monetary"
    )
    lapsed_customer_orders = materialize(orders.join(lapsed_customers, CUSTOMER))

    favourite_categories = (
        facts.cleaned_items(tables)
        .join(lapsed_customer_orders, "order_id")
        .groupBy(CUSTOMER, CATEGORY)
        .agg((-F.sum("price")).alias("negated"))
        .groupBy(CUSTOMER)
        .agg(F.min(struct("negated", CATEGORY))[CATEGORY].alias("favourite_category"))
    )
    last_orders = (
        lapsed_customer_orders.groupBy(*lapsed_customers.columns)
        .agg(
            latest_order_value(struct("order_id", "order_accuracy_time")).alias("last")
        )
        .select(*lapsed_customers.columns, "last.*")
    )
    return (
        last_orders.join(favourite_categories, CUSTOMER)
        .join(min_review_scores(facts.cleaned_reviews(tables)), "order_id")
        .selectExpr(
            *lapsed_customers.columns,
            "favourite_category",
            "order_id AS last_order_id",
            "score AS last_review_score",
            "order_accuracy_time < 0 AS last_order_late",
        )
    )
