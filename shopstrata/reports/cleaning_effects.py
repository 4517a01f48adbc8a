"""Reports on how joins, imputation and filters affect the sales data before scoring."""

from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from shopstrata.functions.numbers import to_money, money_sum
from shopstrata.operators import order_facts as facts
from shopstrata.operators.cleaning import in_window, is_present, parse_times
from shopstrata.operators.joins import join_tables
from shopstrata.operators.milestones import (
    GAPS,
    fill_milestones,
    fill_milestones_by,
    median_gaps,
)
from shopstrata.operators.scaling import can_be_scaled
from shopstrata.plans.segmentation import Segmentation
from shopstrata.session import map_concurrently
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import COMMENTS, CUSTOMER, MILESTONES, PURCHASED
from shopstrata.sources.scratch import ObservedMetrics, materialize
from shopstrata.sources.tables import (
    read_tables,
    create_local_dataframe,
    disambiguate_extra_columns,
)


def stage_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and orders left after each join and filter, for all ten stages in one pass.

    An increase in ``row_count`` indicates join fan-out, and ``orders_lost`` counts orders dropped
    entirely. An order with no items is kept as a single row until the products join.
    """
    has_rows_in_window = in_window(settings) & (col("wide_rows") > 0)
    stage_row_exprs = {
        "orders": lit(1),
        "items": F.expr("coalesce(item_rows, 1)"),
        "payments": F.expr("coalesce(item_rows, 1) * payment_rows"),
        "reviews": F.expr("coalesce(item_rows, 1) * payment_rows * review_rows"),
        "products": F.expr("with_product * payment_rows * review_rows"),
        "customers": F.expr(
            "int(known_customer) * with_product * payment_rows * review_rows"
        ),
        "sellers": F.expr(
            "int(known_customer) * with_seller * payment_rows * review_rows"
        ),
        "translation": col("wide_rows"),
        "window": when(has_rows_in_window, col("wide_rows")),
        "complete": when(
            has_rows_in_window & facts.has_sales(settings), col("sales_rows")
        ),
    }

    def aggregate_stage(stage: str, rows_per_order: Column) -> Column:
        counts = struct(
            F.sum(rows_per_order).alias("rows"),
            count_if(rows_per_order > 0).alias("orders"),
        )
        if stage == "complete":
            return when(facts.milestones_fillable(has_rows_in_window), counts)
        return counts

    orders = facts.build_order_facts(read_tables(spark, data_dir))
    summary = orders.agg(
        array(
            *(aggregate_stage(stage, expr) for stage, expr in stage_row_exprs.items())
        ).alias("steps")
    )
    return summary.select("steps", posexplode(lit(list(stage_row_exprs)))).selectExpr(
        "pos + 1 AS step",
        "col AS stage",
        "coalesce(steps[pos].rows, 0) AS row_count",
        "coalesce(steps[pos].orders, 0) AS orders",
        "steps[greatest(pos - 1, 0)].orders - coalesce(steps[pos].orders, 0) AS orders_lost",
    )


def missing_value_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values per wide-table column, before and after milestone imputation.

    Only rows in the purchase window are counted. ``sole_cause_rows`` counts rows dropped because of
    that column alone, which fixing the column would recover.

    Before joining, each source row is reduced to its join keys and its missing column names.
    """
    tables = disambiguate_extra_columns(
        facts.prefilter_to_window(read_tables(spark, data_dir), settings)
    )
    sources = {name: df.drop(*COMMENTS) for name, df in tables.items()}
    sources["shop_orders"] = parse_times(sources["shop_orders"]).where(
        in_window(settings)
    )
    columns = dict.fromkeys(column for df in sources.values() for column in df.columns)
    join_keys = {
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "product_category_name",
    }

    def select_keys_and_missing(name: str, df: DataFrame) -> DataFrame:
        missing_columns = array(
            *(when(~is_present(field), field.name) for field in df.schema)
        )
        table_keys = (column for column in df.columns if column in join_keys)
        return df.select(*table_keys, array_compact(missing_columns).alias(name))

    joined_df = join_tables(
        {name: select_keys_and_missing(name, df) for name, df in sources.items()}
    )
    pattern_counts = joined_df.groupBy(
        array_distinct(concat(*sources)).alias("before")
    ).count()
    metrics = ObservedMetrics(
        seen=collect_set(array_intersect(lit(list(MILESTONES)), "before"))
    )
    pattern_counts = materialize(metrics.watch(pattern_counts)).withColumn(
        "after", col("before")
    )

    milestone_patterns = [set(missing) for missing in metrics.values()["seen"]]
    for gap in GAPS:
        has_median = any(
            missing.isdisjoint((gap.start, gap.end)) for missing in milestone_patterns
        )
        if has_median and settings.fill_milestones:
            milestone_patterns = [
                missing if gap.start in missing else missing - {gap.end}
                for missing in milestone_patterns
            ]
            can_impute = ~array_contains("after", gap.start)
            missing_after = when(can_impute, array_remove("after", gap.end)).otherwise(
                col("after")
            )
            pattern_counts = pattern_counts.withColumn("after", missing_after)

    still_missing = array_contains("after", col("column_name"))
    missing_counts = (
        pattern_counts.withColumn("column_name", explode("before"))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("missing_before_fill"),
            F.sum(when(still_missing, col("count"))).alias("missing_after_fill"),
            F.expr(
                "sum(count) FILTER (WHERE after = array(column_name)) AS sole_cause_rows"
            ),
        )
    )
    column_names_df = create_local_dataframe(spark, zip(columns), "column_name string")
    return column_names_df.join(missing_counts, "column_name", "left").na.fill(0)


def dropped_order_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each order excluded from the labelled sales, with the reason its last row was dropped.

    Reasons are checked in pipeline order: the seven joins, the purchase window, the completeness
    filter, and finally the customer's spend.
    """
    is_in_window = coalesce(in_window(settings), lit(False))
    reason = (
        when(isnull("item_rows"), "no_items")
        .when(isnull("payment_rows"), "no_payment")
        .when(isnull("review_rows"), "no_review")
        .when(F.expr("with_product = 0"), "unknown_product")
        .when(isnull("known_customer"), "unknown_customer")
        .when(F.expr("with_seller = 0"), "unknown_seller")
        .when(F.expr("with_translation = 0"), "untranslated_category")
        .when(~is_in_window, "outside_window")
        .when(~facts.has_sales(settings), "incomplete")
    )
    metrics = ObservedMetrics(
        fillable=facts.milestones_fillable(is_in_window & (col("wide_rows") > 0))
    )
    orders = metrics.watch(facts.build_order_facts(read_tables(spark, data_dir)))
    orders = materialize(
        orders.select("order_id", CUSTOMER, "sales_value", reason.alias("reason"))
    )
    if not metrics.values()["fillable"]:
        orders = orders.na.fill({"reason": "incomplete"})

    valid_orders = orders.where("reason IS NULL").drop("reason")
    spend_reason = when(col("monetary") > lit(settings.spend_cap), "spend_above_cap")
    excluded_customers = (
        valid_orders.groupBy(CUSTOMER)
        .agg(money_sum("sales_value").alias("monetary"))
        .select(
            CUSTOMER, spend_reason.when(~can_be_scaled(), "no_spend").alias("reason")
        )
        .where("reason IS NOT NULL")
    )
    dropped_by_spend = valid_orders.join(
        materialize(excluded_customers), CUSTOMER
    ).select("order_id", "reason")
    return (
        orders.where("reason IS NOT NULL")
        .select("order_id", "reason")
        .union(dropped_by_spend)
    )


def join_fanout_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers whose frequency and spend are inflated by join fan-out.

    ``frequency`` and ``monetary`` are aggregated over sales rows, as in scoring. ``true_orders``
    and ``true_paid`` count each underlying order and payment once. ``wrongly_capped`` flags
    customers who exceed the spend cap only because of fan-out.
    """
    tables = read_tables(spark, data_dir)
    orders = facts.cleaned_orders(tables, settings).join(
        facts.cleaned_amounts(tables), "order_id"
    )
    customers = orders.groupBy(CUSTOMER).agg(
        F.sum("sales_rows").alias("frequency"),
        money_sum("sales_value").alias("monetary"),
        count("*").alias("true_orders"),
        money_sum("amount").alias("true_paid"),
    )
    monetary = col("monetary")
    paid = col("true_paid")
    cap = lit(settings.spend_cap)
    return customers.where("frequency > true_orders").withColumns(
        {
            "excess_spend": to_money(monetary - paid),
            "wrongly_capped": (monetary > cap) & (paid <= cap),
        }
    )


def milestone_median_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the three median gaps used for imputation and how many wide-table rows each fills.

    Each gap is measured after the previous one is imputed, so ``measured_rows`` may include rows
    with an imputed start timestamp.
    """
    orders = facts.windowed_orders(read_tables(spark, data_dir), settings)
    orders = materialize(orders.select(PURCHASED, *MILESTONES, "wide_rows"))
    medians = median_gaps(orders, "wide_rows")
    flagged_orders = orders.withColumns(
        {f"had_{gap.name}": isnotnull(gap.end) for gap in GAPS}
    )

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(wide_rows) FILTER (WHERE {condition}), 0)")

    gap_stats = (
        struct(
            lit(gap.name).alias("gap"),
            count_rows_where(f"had_{gap.name} AND {gap.start} IS NOT NULL").alias(
                "measured_rows"
            ),
            lit(medians[gap.name]).cast("double").alias("median_seconds"),
            count_rows_where(f"NOT had_{gap.name} AND {gap.end} IS NOT NULL").alias(
                "filled_rows"
            ),
            count_rows_where(f"{gap.end} IS NULL").alias("unfilled_rows"),
        )
        for gap in GAPS
    )
    summary = fill_milestones(flagged_orders, medians).agg(
        array(*gap_stats).alias("gaps")
    )
    return summary.select(inline("gaps"))


def impute_milestones_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each order's missing milestones using the median gaps for its customer's state.

    A global median would hide regional differences in delivery time. Every order with a purchase
    timestamp is counted once, and ``filled`` is how many of its three milestones were imputed.
    """
    tables = read_tables(spark, data_dir)
    non_null_count = F.expr(
        " + ".join(f"int({milestone} IS NOT NULL)" for milestone in MILESTONES)
    )
    orders = (
        parse_times(tables["shop_orders"])
        .where(isnotnull(PURCHASED))
        .join(tables["shop_customers"], "customer_id", "left")
        .select(
            "order_id",
            "customer_state",
            PURCHASED,
            *MILESTONES,
            non_null_count.alias("recorded"),
        )
    )
    imputed_orders = fill_milestones_by(materialize(orders), "customer_state")
    return imputed_orders.select(
        "order_id", *MILESTONES, non_null_count - col("recorded")
    ).toDF("order_id", "approved_at", "carrier_at", "delivered_at", "filled")


def imputation_effect(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers whose frequency, spend or RFM level differs with and without imputation.

    The run without imputation drops sales that are missing a milestone. Each run has its own
    snapshot, outliers and tertiles. A run's columns are null for customers it does not score.
    """
    imputation_settings = replace(settings, fill_milestones=True)
    orders = facts.cleaned_orders(
        read_tables(spark, data_dir), imputation_settings, *MILESTONES
    )
    aliases = {"frequency": "frequency", "monetary": "monetary", "rfm_level": "level"}
    orders_by_run = {"filled": orders, "unfilled": orders.na.drop(subset=MILESTONES)}

    def score_run(run: str) -> DataFrame:
        scores = Segmentation(
            facts.compute_rfm_from_orders(orders_by_run[run]), settings
        ).scores
        return scores.selectExpr(
            CUSTOMER, *(f"{old} AS {new}_{run}" for old, new in aliases.items())
        )

    imputed_scores, unimputed_scores = map_concurrently(spark, score_run, orders_by_run)
    joined_scores = imputed_scores.join(unimputed_scores, CUSTOMER, "full")
    column_pairs = [(f"{name}_filled", f"{name}_unfilled") for name in aliases.values()]
    diff_condition = " OR ".join(
        f"{filled} IS DISTINCT FROM {unfilled}" for filled, unfilled in column_pairs
    )
    return joined_scores.where(diff_condition).select(
        CUSTOMER, *chain.from_iterable(column_pairs)
    )
