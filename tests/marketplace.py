"""Builders for small marketplace test datasets. All names, IDs and corrupt values are synthetic."""

import csv
import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopstrata.sources.schemas import MILESTONES, SCHEMAS, TIME_COLUMNS

INVALID_TIMES = ("", "soon", "0000-00-00 00:00:00", "2018-02-30 10:00:00", "2018-03-01")
EDGE_CASE_TEXTS = (
    'a, "b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "  spaced  ",
    " ",
    "ótimo 🙂",
)

_ROW_KEYS = {
    "shop_orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("order_id", "review_id"),
    "shop_customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}


class Marketplace:
    """Row-by-row builder for the eight tables, seeded with one seller, product and translation."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}
        self.add("category_translation", "brinquedos", "toys")
        self.add("sellers", "seller", "01001", "vila nova", "AA")
        self.product("product", "brinquedos")

    def add(self, table, *values, **overrides):
        self.rows[table].append(
            dict(zip(SCHEMAS[table].names, values, strict=True)) | overrides
        )

    def product(self, product_id, category, size=10.0):
        self.add(
            "products", product_id, category, 40.9, 200.0, 1.0, 500.0, size, 2.0, 3.0
        )

    def account(self, account_id, customer=None, city="vila nova", state="AA"):
        self.add(
            "shop_customers", account_id, customer or account_id, "01001", city, state
        )

    def order(
        self,
        order,
        account_id,
        purchased_at,
        items=(("product", "seller", 10),),
        payments=(10,),
        scores=(5,),
        hours=(1, 24, 72, 240),
        **overrides,
    ):
        """Add an order with its items, payments and reviews.

        ``hours`` gives the offsets from purchase to approval, hand-off, delivery and estimated
        delivery.
        """

        def add_hours(offset):
            return (
                datetime.fromisoformat(purchased_at) + timedelta(hours=offset)
            ).isoformat(" ", "seconds")

        self.add(
            "shop_orders",
            order,
            account_id,
            "delivered",
            purchased_at,
            *map(add_hours, hours),
            **overrides,
        )
        for i, (product_id, seller_id, price) in enumerate(items, start=1):
            amounts = Decimal(price), Decimal(0)
            self.add(
                "order_items", order, i, product_id, seller_id, add_hours(48), *amounts
            )
        for i, value in enumerate(payments, start=1):
            payment_type = "card" if i == 1 else "voucher"
            self.add("order_payments", order, i, payment_type, i, Decimal(value))
        for i, score in enumerate(scores):
            timestamps = add_hours(100), add_hours(hours[1] + 200 * (i + 1))
            self.add(
                "order_reviews", f"{order}-{i}", order, score, None, None, *timestamps
            )

    def table(self, name):
        return pa.Table.from_pylist(self.rows[name], to_arrow_schema(SCHEMAS[name]))

    def frames(self, spark):
        return {
            name: spark.createDataFrame(self.table(name), SCHEMAS[name])
            for name in SCHEMAS
        }

    def write(self, folder):
        for name in SCHEMAS:
            pq.write_table(self.table(name), Path(folder) / f"{name}.parquet")
        return str(folder)

    def export(self, folder):
        for name, rows in self.rows.items():
            with (Path(folder) / f"{name}.csv").open(
                "w", encoding="utf-8", newline=""
            ) as file:
                writer = csv.DictWriter(
                    file, list(rows[0] if rows else SCHEMAS[name].names)[::-1]
                )
                writer.writeheader()
                writer.writerows(rows)
        return str(folder)


def build_skewed_marketplace(num_orders=450, seed=3):
    """Build a dataset where one account, product, seller and state each cover about a third of rows."""
    rng, shop = random.Random(seed), Marketplace()
    _add_dimensions(shop, rng, accounts=num_orders * 2 // 3)
    for i in range(num_orders):
        _add_random_order(shop, rng, f"order{i}", accounts=num_orders * 2 // 3)
    for table, key_columns in _ROW_KEYS.items():
        for row in shop.rows[table][3:]:
            _corrupt_row(row, key_columns, rng)

    # Cover both purchase window boundaries and a local time that falls in a daylight saving gap.
    timestamps = ("2016-12-31 23:59:59", "2017-01-01 00:00:00", "2017-10-15 00:30:00")
    for purchased_at in (
        *timestamps,
        "2018-08-01 00:00:00",
        "2018-08-31 00:00:00",
        "2018-08-31 00:00:01",
    ):
        shop.account(f"at {purchased_at}")
        shop.order(f"order at {purchased_at}", f"at {purchased_at}", purchased_at)
    for spend in ("0", "1500.00", "1500.01"):
        shop.account(f"Spent {spend}")
        shop.order(
            f"paid {spend}", f"Spent {spend}", "2018-02-17 23:30:00", payments=[spend]
        )
    shop.account("wholesaler", "Ébano")
    shop.order(
        "bulk",
        "wholesaler",
        "2018-01-05 10:00:00",
        [("product", "seller", 1)] * 60,
        [1, 2],
    )
    for i, minute in enumerate((0, 0, 30)):
        shop.order(f"split basket {i}", "wholesaler", f"2018-04-02 10:{minute:02}:00")
    shop.add("order_payments", "unknown order", 1, "card", 1, Decimal(5))

    for table in ("order_items", "order_payments", "order_reviews"):
        shop.rows[table] += rng.sample(shop.rows[table], 15)
    shop.rows["order_reviews"] += [
        r | {"review_score": 1} for r in shop.rows["order_reviews"][:9]
    ]
    return shop


def _add_dimensions(shop, rng, accounts):
    cities = (
        "são tomé",
        " SÃO TOMÉ",
        unicodedata.normalize("NFD", "são tomé"),
        'porto, "sul"',
    )
    categories = ("brinquedos", "livros", "moda", "casa", "papel", "jardim", "bebês")
    for name in categories[1:]:
        shop.add("category_translation", name, f"{name} in english")
    for i, category in enumerate((*categories * 4, " Livros", "novidade")):
        shop.product(f"product{i}", category, float(rng.randint(5, 60)))
    for i in range(12):
        shop.add(
            "sellers", f"seller{i}", "00042", rng.choice(cities), rng.choice("AB") * 2
        )
    for i in range(accounts):
        customer = f"customer{rng.randrange(accounts) if rng.random() < 0.2 else i}"
        state = rng.choice(("AA", "AA", "BB", "CC", "aa")) if i != 7 else "ZZ"
        shop.account(f"account{i}", customer, rng.choice(cities), state)


def _add_random_order(shop, rng, order, accounts):
    def sample_foreign_key(prefix, num_known):
        """Return a random ID, heavily skewed to the first key and occasionally an orphan key."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(num_known + 1 + num_known // 50)}"

    def sample_row_count():
        return rng.choices((0, 1, 2, 3), (2, 85, 10, 3))[0]

    purchased_at = datetime(2016, 11, 1) + timedelta(
        seconds=rng.randrange(700 * 86_400)
    )
    prices = [
        Decimal(rng.randrange(500, 30_000)) / 100 for _ in range(sample_row_count())
    ]
    shop.order(
        order,
        sample_foreign_key("account", accounts),
        purchased_at.isoformat(" "),
        items=[
            (sample_foreign_key("product", 30), sample_foreign_key("seller", 12), price)
            for price in prices
        ],
        payments=[sum(prices), 5, 7][: sample_row_count()],
        scores=[rng.randint(1, 5) for _ in range(sample_row_count())],
        hours=(rng.uniform(0, 30), rng.uniform(20, 90), rng.uniform(80, 600), 360),
        order_status=rng.choice(("delivered", "delivered", "shipped", "canceled")),
    )


def _corrupt_row(row, key_columns, rng):
    for column in [column for column in row if column not in key_columns]:
        if column == "review_comment_message":
            row[column] = rng.choice((None, "", *EDGE_CASE_TEXTS))
        elif rng.random() < (0.08 if column in MILESTONES else 0.008):
            empty_values = {str: ("",), float: (float("nan"),)}.get(
                type(row[column]), ()
            )
            row[column] = rng.choice(
                (None, *(INVALID_TIMES if column in TIME_COLUMNS else empty_values))
            )
