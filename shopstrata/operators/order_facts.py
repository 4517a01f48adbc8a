"""Order-level aggregates of cleaned sales that avoid join fan-out.

An order's cleaned sales rows are the Cartesian product of its complete item, payment and review
rows. Pre-aggregating those three per order and multiplying gives the order's row count and payment
total, so most queries on cleaned sales do not need the wide table. Shuffles carry keys and counts
instead of 38 columns, and orders with many rows are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.operators import rfm
from shopstrata.operators.cleaning import (
    ORDER_DURATIONS,
    impute_sales_milestones,
    is_complete,
    parse_times,
    with_durations,
)
from shopstrata.operators.milestones import median_gaps
from shopstrata.operators.purchases import deduplicate_items, order_amounts
from shopstrata.settings import Settings
from shopstrata.sources.schemas import (
    CATEGORY,
    COMMENTS,
    CUSTOMER,
    ESTIMATED,
    MILESTONES,
    PURCHASED,
    REVIEW_ANSWERED,
    REVIEW_SENT,
    SCHEMAS,
    SHIP_BY,
)
from shopstrata.sources.scratch import ObservedMetrics, materialize, once_per_scope
from shopstrata.sources.tables import Tables

_BASE_COLUMNS = ("order_id", CUSTOMER, PURCHASED, "sales_rows", "sales_value")


class ImputedOrders(NamedTuple):
    """Cleaned orders, the median gaps used for imputation and the window's wide-table row count.

    ``invalid_times`` counts invalid item and review timestamps per column, across all orders.
    """

    rows: DataFrame
    medians: Mapping[str, float | None]
    wide_rows: int
    invalid_times: Mapping[str, int]


def build_order_facts(tables: Tables) -> DataFrame:
    """Build one row per order with parsed timestamps, customer columns and join match counts.

    ``item_rows`` counts the order's items; ``with_product``, ``with_seller`` and
    ``with_translation`` count those still matched after each successive join. ``payment_rows`` and
    ``review_rows`` count its payments and reviews. These counts and ``known_customer`` are null
    when the order has no matching row. ``wide_rows`` counts its rows in the wide table.
    ``sales_rows`` counts those that are complete apart from milestones, and ``sales_value`` sums
    their ``payment_value``.
    """
    orders_df = tables["shop_orders"]
    customers_df = tables["shop_customers"]
    orders_df = parse_times(
        orders_df.withColumn("order_ok", is_complete(orders_df, ignoring=MILESTONES))
    )
    customers_df = customers_df.withColumns(
        {"customer_ok": is_complete(customers_df), "known_customer": lit(True)}
    )
    facts_df = unpack_ids(
        pack_ids(orders_df)
        .join(_item_counts(tables), "order_id", "left")
        .join(_payment_counts(tables["order_payments"]), "order_id", "left")
        .join(_review_counts(tables["order_reviews"]), "order_id", "left")
        .join(pack_ids(customers_df), "customer_id", "left")
    )
    fanout_expr = "IF(order_ok AND customer_ok, items_ok * reviews_ok, 0)"
    return facts_df.selectExpr(
        "*",
        "int(known_customer) * with_translation * payment_rows * review_rows AS wide_rows",
        f"{fanout_expr} * payments_ok AS sales_rows",
        f"{fanout_expr} * value_ok AS sales_value",
    )


def prefilter_to_window(tables: Tables, settings: Settings) -> Tables:
    """Return the tables without orders whose raw purchase timestamp is outside the window."""
    # Valid timestamp strings sort chronologically, and a string filter is pushed down to the scan.
    bounds = (
        bound.isoformat(" ") for bound in (settings.window_start, settings.window_end)
    )
    return {
        **tables,
        "shop_orders": tables["shop_orders"].where(col(PURCHASED).between(*bounds)),
    }


def windowed_orders(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``build_order_facts`` for orders with wide-table rows in the purchase window."""
    facts_df = build_order_facts(prefilter_to_window(tables, settings))
    return facts_df.where(f"{PURCHASED} IS NOT NULL AND wide_rows > 0")


def has_sales(settings: Settings) -> Column:
    """Return whether an order in the window has cleaned sales, assuming ``milestones_fillable``."""
    required_columns = () if settings.fill_milestones else MILESTONES
    return expr(
        " AND ".join(
            ["sales_rows > 0", *(f"{name} IS NOT NULL" for name in required_columns)]
        )
    )


def milestones_fillable(is_in_window: Column) -> Column:
    """Return an aggregate checking that each milestone is non-null for some order in the window.

    If so, all three median gaps exist and every missing milestone can be imputed. Otherwise, one
    milestone stays null in every row and all sales are dropped. The median values are not needed.
    """
    return reduce(
        and_, (count(when(is_in_window, col(name))) > 0 for name in MILESTONES)
    )


@once_per_scope
def cleaned_measures(
    tables: Tables, settings: Settings, details: Mapping[str, Column] | None = None
) -> DataFrame:
    """Materialize each customer's RFM measures over the cleaned sales."""
    return _materialize_cleaned_orders(
        tables, settings, lambda orders_df: compute_rfm_from_orders(orders_df, details)
    )


@once_per_scope
def cleaned_orders(tables: Tables, settings: Settings, *columns: str) -> DataFrame:
    """Materialize the orders that appear in the cleaned sales.

    Includes the order ID, customer, purchase timestamp, ``sales_rows``, ``sales_value`` and any
    extra ``columns`` from ``build_order_facts``. For milestones and durations, use
    ``cleaned_orders_with_durations``.
    """
    return _materialize_cleaned_orders(
        tables,
        settings,
        lambda orders_df: materialize(orders_df.select(*_BASE_COLUMNS, *columns)),
    )


@once_per_scope
def filled_orders(tables: Tables, settings: Settings) -> ImputedOrders:
    """Impute milestones using median gaps weighted by each order's wide-table row count."""
    items_df, item_metrics = _parse_times_and_count_invalid(
        tables["order_items"], SHIP_BY
    )
    reviews_df, review_metrics = _parse_times_and_count_invalid(
        tables["order_reviews"], REVIEW_SENT, REVIEW_ANSWERED
    )
    parsed_tables = {**tables, "order_items": items_df, "order_reviews": reviews_df}
    order_metrics = ObservedMetrics(wide_rows=zeroifnull(F.sum("wide_rows")))
    orders_df = windowed_orders(parsed_tables, settings).select(
        *_BASE_COLUMNS, *MILESTONES, ESTIMATED, "wide_rows"
    )
    orders_df = materialize(order_metrics.watch(orders_df))
    medians = median_gaps(orders_df, "wide_rows") if settings.fill_milestones else {}
    complete_df = (
        impute_sales_milestones(orders_df, medians)
        .where("sales_rows > 0")
        .na.drop(subset=MILESTONES)
    )
    invalid_counts = item_metrics.values() | review_metrics.values()
    return ImputedOrders(
        complete_df, medians, order_metrics.values()["wide_rows"], invalid_counts
    )


def cleaned_orders_with_durations(tables: Tables, settings: Settings) -> DataFrame:
    """Return the cleaned orders with imputed milestones and the four order durations."""
    return with_durations(filled_orders(tables, settings).rows, ORDER_DURATIONS)


def compute_rfm_from_orders(
    orders_df: DataFrame, details: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute RFM measures from cleaned orders, equivalent to aggregating their sales rows."""
    totals_df = rfm.aggregate_totals(
        orders_df, amount="sales_value", weight="sales_rows", details=details
    )
    return rfm.measure(totals_df)


def cleaned_items(tables: Tables, *columns: str) -> DataFrame:
    """Return deduplicated items that are complete and reference only complete dimension rows.

    Includes the item key, price, English category and any extra ``columns``.
    """
    return unpack_ids(
        deduplicate_items(complete_items(tables), CATEGORY, "price", *columns)
    )


def complete_items(tables: Tables) -> DataFrame:
    """Return the rows of ``cleaned_items`` before deduplication, with packed IDs."""
    items_df, products_df, translation_df, sellers_df = (
        pack_ids(_filter_complete_rows(tables[name]))
        for name in ("order_items", "products", "category_translation", "sellers")
    )
    catalogue_df = products_df.join(translation_df, "product_category_name")
    return items_df.join(sellers_df, "seller_id", "left_semi").join(
        catalogue_df, "product_id"
    )


def cleaned_payments(tables: Tables) -> DataFrame:
    """Return complete, deduplicated payments."""
    complete_df = _filter_complete_rows(tables["order_payments"])
    return complete_df.select(*SCHEMAS["order_payments"].names).distinct()


def cleaned_amounts(tables: Tables) -> DataFrame:
    """Return the ``amount`` paid per order, summed over complete, deduplicated payments."""
    return order_amounts(_filter_complete_rows(tables["order_payments"]))


def cleaned_reviews(tables: Tables) -> DataFrame:
    """Return complete reviews with parsed timestamps and no comments, keeping duplicates."""
    review_columns = (
        name for name in SCHEMAS["order_reviews"].names if name not in COMMENTS
    )
    return parse_times(
        _filter_complete_rows(tables["order_reviews"].drop(*COMMENTS)).select(
            *review_columns
        )
    )


def _materialize_cleaned_orders(
    tables: Tables, settings: Settings, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``store`` to the cleaned orders in a single pass, without computing imputed values."""
    metrics = ObservedMetrics(fillable=milestones_fillable(lit(True)))
    materialized_df = store(
        metrics.watch(windowed_orders(tables, settings)).where(has_sales(settings))
    )
    return materialized_df if metrics.values()["fillable"] else materialized_df.limit(0)


def _parse_times_and_count_invalid(
    df: DataFrame, *time_columns: str
) -> tuple[DataFrame, ObservedMetrics]:
    """Return ``df`` with parsed timestamps, and metrics counting invalid ``time_columns`` values."""
    not_null_flags = {f"_had_{name}": isnotnull(name) for name in time_columns}
    metrics = ObservedMetrics(
        **{
            name: expr(f"count_if(_had_{name} AND {name} IS NULL)")
            for name in time_columns
        }
    )
    return (
        metrics.watch(parse_times(df.withColumns(not_null_flags))).drop(
            *not_null_flags
        ),
        metrics,
    )


def _filter_complete_rows(df: DataFrame) -> DataFrame:
    return df.where(is_complete(df))


def _item_counts(tables: Tables) -> DataFrame:
    def flag_complete_rows(
        table_name: str, flag_column: str, *join_keys: str
    ) -> DataFrame:
        return pack_ids(
            tables[table_name].select(
                *join_keys, is_complete(tables[table_name]).alias(flag_column)
            )
        )

    category_column = "product_category_name"
    catalogue_df = flag_complete_rows(
        "products", "product_ok", "product_id", category_column
    ).join(
        flag_complete_rows("category_translation", "name_ok", category_column),
        category_column,
        "left",
    )
    items_df = (
        flag_complete_rows(
            "order_items", "item_ok", "order_id", "product_id", "seller_id"
        )
        .join(
            flag_complete_rows("sellers", "seller_ok", "seller_id"), "seller_id", "left"
        )
        .join(catalogue_df, "product_id", "left")
    )
    return items_df.groupBy("order_id").agg(
        expr("count(*) AS item_rows"),
        expr("count(product_ok) AS with_product"),
        expr("count(product_ok, seller_ok) AS with_seller"),
        expr("count(name_ok, seller_ok) AS with_translation"),
        expr("count_if(item_ok AND product_ok AND seller_ok AND name_ok) AS items_ok"),
    )


def _payment_counts(payments_df: DataFrame) -> DataFrame:
    flagged_df = pack_ids(payments_df.withColumn("ok", is_complete(payments_df)))
    return flagged_df.groupBy("order_id").agg(
        expr("count(*) AS payment_rows"),
        expr("count_if(ok) AS payments_ok"),
        expr("sum(payment_value) FILTER (WHERE ok) AS value_ok"),
    )


def _review_counts(reviews_df: DataFrame) -> DataFrame:
    flagged_df = pack_ids(
        reviews_df.withColumn("ok", is_complete(reviews_df, ignoring=COMMENTS))
    )
    return flagged_df.groupBy("order_id").agg(
        count("*").alias("review_rows"), count_if("ok").alias("reviews_ok")
    )
