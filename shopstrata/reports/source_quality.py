"""Data quality checks on the raw exports, before any joins or cleaning."""

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    stack,
    when,
)
from pyspark.sql.types import StringType, StructField

from shopstrata.errors import DataError
from shopstrata.functions.missing import quoted
from shopstrata.functions.numbers import to_money, money_sum, share_of_total
from shopstrata.functions.text import normalize_name
from shopstrata.functions.times import (
    is_malformed_time,
    month_label,
    month_number,
    month_start,
)
from shopstrata.operators.cleaning import in_window, parse_times
from shopstrata.operators.milestones import GAPS, Gap
from shopstrata.operators.purchases import deduplicate_items, order_amounts
from shopstrata.session import map_concurrently
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import (
    CATEGORY,
    DELIVERED,
    MILESTONES,
    PURCHASED,
    SCHEMAS,
    TIME_COLUMNS,
)
from shopstrata.sources.scratch import materialize, scratch_path
from shopstrata.sources.tables import Tables, read_tables, create_local_dataframe

# (child table, join key, parent table)
FOREIGN_KEYS = (
    ("order_items", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("products", "product_category_name", "category_translation"),
)

# The column that, together with order_id, forms each table's composite key.
ROW_KEYS = {
    "order_items": "order_item_id",
    "order_payments": "payment_sequential",
    "order_reviews": "review_id",
}


def profile_columns(tables: Tables) -> DataFrame:
    """Profile each column: row, null and distinct counts, and total string length or numeric sum.

    Compare profiles before and after a transfer to check that no data was lost or altered. Each
    table is scanned once.
    """

    def build_stack_args(field: StructField) -> tuple[Column, ...]:
        name = quoted(field.name)
        is_text = isinstance(field.dataType, StringType)
        numeric_value = expr("double(NULL)" if is_text else f"double({name})")
        return lit(field.name), expr(f"string({name})"), numeric_value

    def unpivot(table: str) -> DataFrame:
        fields = tables[table].schema
        stacked = stack(
            lit(len(fields)), *chain.from_iterable(map(build_stack_args, fields))
        )
        return tables[table].select(
            lit(table).alias("table_name"),
            stacked.alias("column_name", "text", "number"),
        )

    keys = ["table_name", "column_name"]
    counts = (
        reduce(DataFrame.union, map(unpivot, tables))
        .groupBy(*keys, "text", "number")
        .count()
    )
    stats = counts.groupBy(*keys).agg(
        expr("sum(count) AS rows"),
        expr("sum(count) FILTER (WHERE text IS NULL) AS nulls"),
        expr("count(text) AS different"),
        expr("sum(length(text) * count) AS chars"),
        expr("sum(number * count) AS number_sum"),
    )
    columns = create_local_dataframe(
        stats.sparkSession,
        [
            (t, f.name, isinstance(f.dataType, StringType))
            for t in tables
            for f in tables[t].schema
        ],
        "table_name string, column_name string, is_text boolean",
    )
    return columns.join(stats, keys, "left").selectExpr(
        *keys,
        "coalesce(rows, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(different, 0) AS distinct_count",
        "IF(is_text, coalesce(chars, 0), NULL) AS text_chars",
        "number_sum",
    )


def malformed_timestamps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """List malformed values in timestamp columns and quarantine their source rows.

    The full rows are written to ``<output>/<table>.parquet``.

    Raises:
        DataError: In strict mode, listing each table and column that has a malformed value.
    """
    tables, output = read_tables(spark, data_dir), output or scratch_path(
        spark, "quarantine"
    )
    ts_cols = {
        table: [c for c in SCHEMAS[table].names if c in TIME_COLUMNS]
        for table in SCHEMAS
    }

    def check(table: str) -> DataFrame:
        is_malformed = reduce(or_, map(is_malformed_time, ts_cols[table]))
        quarantined = materialize(
            tables[table].where(is_malformed), f"{output}/{table}.parquet"
        )
        values = quarantined.unpivot(
            "order_id", ts_cols[table], "column_name", "raw_text"
        )
        return values.where(is_malformed_time("raw_text")).withColumn(
            "table_name", lit(table)
        )

    invalid = reduce(
        DataFrame.union, map_concurrently(spark, check, filter(ts_cols.get, ts_cols))
    )
    if settings.strict:
        columns = invalid.select("table_name", "column_name").distinct()
        names = sorted(map(".".join, columns.collect()))
        if names:
            raise DataError(
                f"malformed times in {', '.join(names)}; the rows are in {output}"
            )
    return invalid.groupBy("table_name", "column_name", "order_id", "raw_text").agg(
        count("*").alias("occurrences")
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphan rows and unreferenced parent rows for each foreign key.

    An orphan row's key is missing from its parent table, so downstream joins silently drop it.

    Child and parent rows are counted per key in a single aggregation to avoid skewed joins.
    """
    tables = read_tables(spark, data_dir)
    key_dfs = []
    for fk_index, (child, key, parent) in enumerate(FOREIGN_KEYS):
        key_exprs = (f"{fk_index} AS number", f"{key} AS key")
        key_dfs.append(
            tables[child].selectExpr(*key_exprs, "1 AS children", "0 AS parents")
        )
        key_dfs.append(
            tables[parent].selectExpr(*key_exprs, "0 AS children", "1 AS parents")
        )
    by_key = reduce(DataFrame.union, key_dfs).groupBy("number", "key")
    by_key = by_key.agg(
        F.sum("children").alias("children"), F.sum("parents").alias("parents")
    )

    is_orphan = "key IS NOT NULL AND parents = 0"
    counts = by_key.groupBy("number").agg(
        expr("sum(children) AS child_rows"),
        expr("sum(children) FILTER (WHERE key IS NULL) AS null_rows"),
        expr(f"sum(children) FILTER (WHERE {is_orphan}) AS orphan_rows"),
        expr(f"count_if({is_orphan}) AS orphan_keys"),
        expr("sum(parents) FILTER (WHERE children = 0) AS unused_parents"),
    )
    fk_names = enumerate(f"{child}.{key}" for child, key, _ in FOREIGN_KEYS)
    foreign_keys = create_local_dataframe(spark, fk_names, "number int, link string")
    return foreign_keys.join(counts, "number", "left").drop("number").na.fill(0)


def repeated_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate item, payment and review keys, classified as resent or conflicting.

    Duplicates inflate frequency and spend after joins. ``versions`` is the number of distinct rows
    for a key: 1 means that the rows are exact duplicates.
    """
    tables = read_tables(spark, data_dir)

    def find_duplicates(table: str, key: str) -> DataFrame:
        versions = tables[table].groupBy(*tables[table].columns).count()
        key_counts = versions.groupBy("order_id", key).agg(
            F.sum("count").alias("row_count"), count("*").alias("versions")
        )
        return key_counts.where("row_count > 1").selectExpr(
            f"'{table}' AS table_name",
            "order_id",
            f"string({key}) AS row_key",
            "row_count",
            "versions",
            "IF(versions = 1, 'resent', 'conflicting') AS kind",
        )

    return reduce(
        DataFrame.union,
        (find_duplicates(table, key) for table, key in ROW_KEYS.items()),
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List untranslated categories with their dropped sales and a suggested translation.

    Downstream joins drop these products' sales, so the report shows which translations to add.
    Products without a category appear as ``(none)``. A translation is suggested when a translated
    category name differs only in case or in leading and trailing spaces.
    """
    tables = read_tables(spark, data_dir)
    key = "product_category_name"
    translation = tables["category_translation"]
    products = (
        tables["products"].join(translation, key, "left_anti").select("product_id", key)
    )
    sales = (
        deduplicate_items(
            tables["order_items"].join(products, "product_id"), key, "price"
        )
        .selectExpr(key, "0 AS products", "1 AS units", "price")
        .union(products.selectExpr(key, "1", "0", "NULL"))
    )
    categories = sales.groupBy(coalesce(key, lit("(none)")).alias("category")).agg(
        F.sum("products").alias("products"),
        F.sum("units").alias("units"),
        money_sum("price").alias("lost_revenue"),
        count(key).alias("named"),
    )
    suggestions = translation.groupBy(normalize_name(key).alias("loose")).agg(
        F.min(CATEGORY).alias("suggested_english")
    )
    join_condition = (col("named") > 0) & (normalize_name("category") == col("loose"))
    return categories.join(suggestions, join_condition, "left").drop("named", "loose")


def missing_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status and combination of missing milestones.

    Shows where imputation would give an undelivered order a delivery time. Malformed timestamps
    count as missing. ``status_share`` is relative to all orders with that status, including
    those with no missing milestones.
    """
    orders = parse_times(read_tables(spark, data_dir)["shop_orders"])
    flags = dict(
        zip(("no_approval", "no_carrier", "no_delivery"), MILESTONES, strict=True)
    )
    pattern_counts = orders.groupBy(
        coalesce("order_status", lit("unknown")).alias("order_status"),
        *(isnull(milestone).alias(flag) for flag, milestone in flags.items()),
    ).agg(count("*").alias("orders"))
    shares = pattern_counts.withColumn(
        "status_share", share_of_total("orders", "order_status")
    )
    return shares.where(" OR ".join(flags))


def negative_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order's milestone intervals that end before they start.

    These orders produce negative duration features. Only recorded timestamps are compared, and
    orders are not filtered by date or status.
    """
    orders = parse_times(read_tables(spark, data_dir)["shop_orders"])
    gaps = (*GAPS, Gap("process", PURCHASED, DELIVERED))
    exprs = ", ".join(f"'{gap.name}', {gap.start}, {gap.end}" for gap in gaps)
    return (
        orders.selectExpr(
            "order_id", f"stack({len(gaps)}, {exprs}) AS (gap, started_at, ended_at)"
        )
        .where("ended_at < started_at")
        .withColumn("gap_seconds", expr("CAST(ended_at - started_at AS BIGINT)"))
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose payments differ from item prices plus freight by more than a cent.

    The monetary metric is derived from payments, so a mismatch distorts a customer's score. Resent
    rows are deduplicated. Orders that have only items or only payments are also listed.
    """
    tables = read_tables(spark, data_dir)
    billed = (
        deduplicate_items(tables["order_items"], "price", "freight_value")
        .groupBy("order_id")
        .agg(money_sum(to_money("price") + to_money("freight_value")).alias("due"))
    )
    mismatch_type = (
        when(isnull("due"), "no_items")
        .when(isnull("amount"), "no_payment")
        .when(expr("amount - due > 0.01"), "overpaid")
        .when(expr("amount - due < -0.01"), "underpaid")
    )
    return (
        billed.join(order_amounts(tables["order_payments"]), "order_id", "full")
        .select(
            "order_id",
            to_money("due").alias("billed"),
            to_money("amount").alias("paid"),
            to_money(to_money("amount") - to_money("due")).alias("difference"),
            mismatch_type.alias("finding"),
        )
        .where("finding IS NOT NULL")
    )


def monthly_order_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count orders per purchase month, including empty months, to show what the window excludes.

    ``window_orders`` counts orders inside the purchase window. ``volume_ratio`` is a month's order
    count divided by the monthly mean, which highlights low-volume months at either end.
    """
    orders = parse_times(read_tables(spark, data_dir)["shop_orders"])
    counts = (
        orders.groupBy(month_number(PURCHASED).alias("busy"))
        .agg(
            count(PURCHASED).alias("orders"),
            count_if(in_window(settings)).alias("inside"),
        )
        .where("orders > 0")
    )
    next_active_month = coalesce(
        lead("busy").over(Window.orderBy("busy")), col("busy") + 1
    )
    months = (
        counts.withColumn("following", next_active_month)
        .withColumn("month", expr("explode(sequence(busy, following - 1))"))
        .select(
            month_label(month_start("month")).alias("month_order"),
            expr("IF(month = busy, orders, 0) AS orders"),
            expr("IF(month = busy, inside, 0) AS window_orders"),
        )
    )
    return months.withColumn("volume_ratio", expr("orders / avg(orders) OVER ()"))
