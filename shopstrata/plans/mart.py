"""A star schema for reporting, in which every payment is accounted for exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, min_by, struct

from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.functions.numbers import money_sum
from shopstrata.model import STARTER_MODEL, SegmentModel
from shopstrata.operators.allocation import allocate
from shopstrata.operators.purchases import (
    deduplicate_items,
    order_amounts,
    purchase_month,
)
from shopstrata.plans.segmentation import Segmentation
from shopstrata.session import map_concurrently
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER, SCHEMAS
from shopstrata.sources.scratch import materialize, scratch_path
from shopstrata.sources.tables import Tables, read_tables

log = logging.getLogger(__name__)

_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "month_order",
    CUSTOMER,
    "product_id",
    "seller_id",
    "k_cluster",
    "rfm_level",
    "price",
    "freight_value",
)


def build_sales_mart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model: SegmentModel = STARTER_MODEL,
    mart_dir: str | None = None,
) -> DataFrame:
    """Write the sales mart and return its fact table of labelled items with allocated payments.

    Unlike the cleaned sales, the mart keeps orders of every date and status, with no join fan-out.
    ``items``, ``customers``, ``products``, ``sellers`` and ``unallocated_payments`` each overwrite
    ``<mart_dir>/mart_<name>.parquet``. Items plus unallocated payments reconcile to total payments.
    """
    mart_dir = mart_dir or scratch_path(spark, "sales-mart")
    tables = read_tables(spark, data_dir)
    labels = materialize(
        Segmentation.read(spark, data_dir, settings, model).labelled_customers
    )
    items = materialize(
        build_item_facts(tables, labels), f"{mart_dir}/mart_items.parquet"
    )

    products = _select_declared_columns(tables, "products").join(
        _select_declared_columns(tables, "category_translation"),
        "product_category_name",
        "left",
    )
    outputs = {
        "customers": _build_customer_dimension(tables["shop_customers"], labels),
        "products": _add_inferred_members(products, items, "product_id"),
        "sellers": _add_inferred_members(
            _select_declared_columns(tables, "sellers"), items, "seller_id"
        ),
        "unallocated_payments": unallocated_payments(tables, items),
    }
    *_, unallocated = map_concurrently(
        spark,
        lambda name: materialize(outputs[name], f"{mart_dir}/mart_{name}.parquet"),
        outputs,
    )
    count, amount = unallocated.agg(F.count("*"), money_sum("payment_value")).first()
    log.info("sales mart: %d payments worth %s reach no item", count, amount)
    return items


def build_item_facts(tables: Tables, labels: DataFrame) -> DataFrame:
    """Build one row per item of a known order, with any customer labels and its ``paid`` amount.

    Payments are allocated pro rata by price plus freight, treating null and negative values as 0.
    """
    labels = pack_ids(labels.select(CUSTOMER, "k_cluster", "rfm_level"))
    accounts = pack_ids(
        tables["shop_customers"].select("customer_id", CUSTOMER).dropna()
    )
    orders = pack_ids(
        tables["shop_orders"].select("order_id", "customer_id", purchase_month())
    )
    orders = orders.join(accounts.join(labels, CUSTOMER, "left"), "customer_id", "left")
    items = deduplicate_items(
        pack_ids(tables["order_items"]),
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )
    weight = expr("greatest(price, 0) + greatest(freight_value, 0)")
    amounts = order_amounts(pack_ids(tables["order_payments"]))
    items = materialize(items)
    allocated = allocate(
        items, amounts, "order_id", "order_item_id", weight, "paid", orders
    )
    return unpack_ids(allocated.select(*_ITEM_COLUMNS, "paid"))


def unallocated_payments(tables: Tables, items: DataFrame) -> DataFrame:
    """Return payments matching no item, with a ``reason`` of ``unknown_order`` or ``no_items``."""
    orders = tables["shop_orders"].select("order_id", lit("no_items").alias("reason"))
    return unpack_ids(
        pack_ids(_select_declared_columns(tables, "order_payments"))
        .join(pack_ids(items.select("order_id")).distinct(), "order_id", "anti")
        .distinct()
        .join(pack_ids(orders), "order_id", "left")
        .fillna({"reason": "unknown_order"})
    )


def _build_customer_dimension(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one row per customer, using the address of their account with the lowest id."""
    address = struct("customer_zip_code_prefix", "customer_city", "customer_state")
    # The account id is used for ordering, so it stays an unpacked string.
    accounts = accounts.select(
        CUSTOMER, address.alias("address"), col("customer_id").alias("id")
    )
    return unpack_ids(
        pack_ids(accounts.where(isnotnull(CUSTOMER)))
        .groupBy(CUSTOMER)
        .agg(F.count("*").alias("accounts"), min_by("address", "id").alias("address"))
        .select(CUSTOMER, "accounts", "address.*")
        .join(pack_ids(labels), CUSTOMER, "left")
    )


def _add_inferred_members(
    dimension: DataFrame, items: DataFrame, key: str
) -> DataFrame:
    """Add a placeholder row with ``known`` set to false for each key found only in ``items``."""
    fact_keys = pack_ids(items.select(key).dropna()).distinct()
    known_members = pack_ids(dimension).withColumn("known", lit(True))
    return unpack_ids(
        known_members.join(fact_keys, key, "full").fillna({"known": False})
    )


def _select_declared_columns(tables: Tables, name: str) -> DataFrame:
    return tables[name].select(*SCHEMAS[name].names)
