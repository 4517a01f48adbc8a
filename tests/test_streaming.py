"""Tests for streaming jobs: late-arriving data and exactly-once results across restarts."""

from datetime import date, datetime
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopstrata.functions.ids import unpack_ids
from shopstrata.sources.schemas import CUSTOMER, DELIVERED, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import create_local_dataframe
from shopstrata.streaming.customers import CustomerMeasures
from shopstrata.streaming.job import read_stream
from shopstrata.streaming.orders import DailyOrders, LabelledOrders, PurchaseSessions
from shopstrata.streaming.reviews import CleanReviews, UnreviewedDeliveries
from shopstrata.streaming.sales import SalesRows
from tests.marketplace import Marketplace
from tests.support import to_sorted_tuples

NOON = "2018-01-10 12:00:00"


class StreamFeeder:
    """Writes selected marketplace rows to streaming file sources."""

    def __init__(self, spark, folder):
        self.shop = Marketplace()
        self.job = folder / "job"
        self.shop.account("buyer")
        self._spark = spark
        self._folder = folder
        self._numbers = count()

    def deliver(self, table_name, *row_indices):
        """Write any selected rows to a new Parquet file and return the table's streaming DataFrame."""
        (self._folder / table_name).mkdir(exist_ok=True)
        if row_indices:
            file_path = self._folder / table_name / f"{next(self._numbers)}.parquet"
            pq.write_table(
                self.shop.table(table_name).take(list(row_indices)), file_path
            )
        return read_stream(self._spark, str(self._folder / table_name), table_name)

    def static(self, table_name):
        return self._spark.createDataFrame(self.shop.table(table_name))

    def lose_last_commit(self):
        """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
        for commits_dir in self.job.glob("checkpoints/*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda file: int(file.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamFeeder(spark, tmp_path)


def test_daily_counts_include_orders_arriving_months_late(spark, feed):
    feed.shop.order("early", "buyer", NOON)
    feed.shop.order("summer", "buyer", "2018-07-01 00:00:00", order_status=None)
    feed.shop.order("undated", "buyer", NOON, **{PURCHASED: None})
    feed.shop.order("late", "buyer", NOON, hours=(1, 2, 241, 240))
    for row_indices in ((0, 1, 2), (3,)):
        feed.lose_last_commit()
        job = (
            DailyOrders(spark, str(feed.job))
            .start(feed.deliver("shop_orders", *row_indices))
            .wait()
        )

    assert to_sorted_tuples(job.result()) == [
        (date(2018, 1, 10), "delivered", 2, 1),
        (date(2018, 7, 1), "unknown", 1, 0),
    ]
    assert job.set_aside().toArrow().to_pylist() == [feed.shop.rows["shop_orders"][2]]


def test_each_order_is_labelled_exactly_once(spark, feed):
    feed.shop.account("newcomer")
    for account in ("buyer", "newcomer", "stranger"):
        feed.shop.order(f"of {account}", account, NOON)
    schema = f"{CUSTOMER} string, k_cluster int, rfm_level string"
    static_dfs = feed.static("shop_customers"), create_local_dataframe(
        spark, [("buyer", 2, "Gold")], schema
    )
    for row_indices in ((0, 1), (2,)):
        feed.lose_last_commit()
        job = LabelledOrders(spark, str(feed.job))
        job.start(feed.deliver("shop_orders", *row_indices), *static_dfs).wait()

    assert to_sorted_tuples(job.result()) == [
        ("of buyer", "buyer", 2, "Gold", "labelled"),
        ("of newcomer", "newcomer", None, None, "unscored"),
        ("of stranger", None, None, None, "unknown_customer"),
    ]


def test_late_arriving_order_merges_two_sessions(spark, feed):
    for i, purchase_time in enumerate(
        ("10:00:00", "11:00:00", "11:30:01", "11:00:00", "10:30:00")
    ):
        feed.shop.order(f"order {i}", "buyer", f"2018-01-10 {purchase_time}")
    session_counts = []
    for row_indices in ((0, 1), (2, 3), (4,)):
        feed.lose_last_commit()
        job = PurchaseSessions(spark, str(feed.job))
        job.start(
            feed.deliver("shop_orders", *row_indices), feed.static("shop_customers")
        ).wait()
        session_counts.append(job.result().count())

    assert session_counts == [2, 3, 2]
    assert to_sorted_tuples(job.result()) == [
        ("buyer", datetime(2018, 1, 10, 10), datetime(2018, 1, 10, 11), 4),
        (
            "buyer",
            datetime(2018, 1, 10, 11, 30, 1),
            datetime(2018, 1, 10, 11, 30, 1),
            1,
        ),
    ]


def test_payments_and_paid_orders_are_counted_exactly_once(spark, feed):
    feed.shop.account("other")
    feed.shop.order("split", "buyer", NOON, payments=[60, 40])
    feed.shop.order("later", "other", "2018-01-13 11:59:59", payments=[])
    feed.shop.add("order_payments", "later", 1, "card", 1, None)
    feed.shop.order("of nobody", "stranger", NOON)
    static_dfs = feed.static("shop_orders"), feed.static("shop_customers")
    for row_indices in ((0, 0, 3), (0, 1, 2)):
        feed.lose_last_commit()
        job = CustomerMeasures(spark, str(feed.job))
        job.start(feed.deliver("order_payments", *row_indices), *static_dfs).wait()

    actual = to_sorted_tuples(job.result().drop("last_purchase"))
    assert actual == [("buyer", 3, 1, 100), ("other", 1, 1, 0)]


def test_sale_is_emitted_once_after_order_item_and_payment_arrive(spark, feed):
    feed.shop.order(
        "order", "buyer", NOON, [("product", "seller", 50)] * 2, payments=[60, 40]
    )
    static_dfs = (feed.static("products"), feed.static("category_translation"))
    snapshots = []
    for order_indices, item_indices, payment_indices in (
        ((), (0, 0), (1,)),
        ((0,), (), ()),
        ((), (0, 1), (0, 1)),
    ):
        feed.lose_last_commit()
        job = SalesRows(spark, str(feed.job)).start(
            feed.deliver("shop_orders", *order_indices),
            feed.deliver("order_items", *item_indices),
            feed.deliver("order_payments", *payment_indices),
            *static_dfs,
        )
        snapshots.append(
            to_sorted_tuples(
                job.wait().result().select("order_item_id", "payment_sequential")
            )
        )
    assert snapshots == [[], [(1, 2)], [(1, 1), (1, 2), (2, 1), (2, 2)]]


def test_batch_of_new_orders_does_not_read_previous_batches(spark, feed):
    feed.shop.order("old", "buyer", NOON)
    feed.shop.order("new", "buyer", NOON)
    static_dfs = feed.static("products"), feed.static("category_translation")
    for row_index in (0, 1):
        # Deliberately corrupt files from previous batches so that reading one would fail this batch.
        for file in feed.job.glob("parts/batch=*/*.parquet"):
            file.write_bytes(b"not parquet")
        table_names = "shop_orders", "order_items", "order_payments"
        streams = (feed.deliver(table_name, row_index) for table_name in table_names)
        job = SalesRows(spark, str(feed.job)).start(*streams, *static_dfs).wait()
    assert to_sorted_tuples(job.result().select("order_id")) == [("new",), ("old",)]


def test_only_large_orders_are_materialized_and_updates_do_not_duplicate_sales(
    spark, feed, monkeypatch
):
    feed.shop.order(
        "large", "buyer", NOON, [("product", "seller", 1)] * 101, payments=[1] * 100
    )
    feed.shop.order("small", "buyer", NOON)
    feed.shop.order("unpaid", "buyer", NOON, payments=[])
    static_dfs = (feed.static("products"), feed.static("category_translation"))
    materialized_order_ids = set()

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "order_id" in materialized_df.columns:
            materialized_order_ids.update(
                to_sorted_tuples(unpack_ids(materialized_df.select("order_id")))
            )
        return materialized_df

    monkeypatch.setattr("shopstrata.streaming.sales.materialize", materialize_spy)
    for item_count, payment_count in ((2, 2), (103, 101)):
        job = SalesRows(spark, str(feed.job)).start(
            feed.deliver("shop_orders", 0, 1, 2),
            feed.deliver("order_items", *range(item_count)),
            feed.deliver("order_payments", *range(payment_count)),
            *static_dfs,
        )
        job.wait()

    large_order_rows = [
        ("large", item, payment) for item in range(1, 102) for payment in range(1, 101)
    ]
    actual = to_sorted_tuples(
        job.result().select("order_id", "order_item_id", "payment_sequential")
    )
    assert sorted(actual) == [*large_order_rows, ("small", 1, 1)]
    assert materialized_order_ids == {("large",)}


def test_duplicate_reviews_are_dropped_and_invalid_reviews_quarantined(spark, feed):
    feed.shop.order("order", "buyer", NOON)
    reviews = feed.shop.rows["order_reviews"]
    overrides = (
        {"review_comment_title": "again"},
        {"review_score": 1},
        {"review_score": None},
    )
    reviews += [reviews[0] | override for override in overrides]
    for row_indices in ((0, 0, 3), (1, 2), (0, 2)):
        feed.lose_last_commit()
        job = CleanReviews(spark, str(feed.job))
        job.start(feed.deliver("order_reviews", *row_indices)).wait()

    clean_reviews_df = job.result().select("review_score", "review_answer_time")
    assert to_sorted_tuples(clean_reviews_df) == [(1, 124 * 3600), (5, 124 * 3600)]
    assert job.quarantined().toArrow().to_pylist() == [reviews[3]]


def test_late_arriving_review_submitted_by_deadline_retracts_reminder(spark, feed):
    feed.shop.order("on the deadline", "buyer", NOON, hours=(1, 24, 56, 240))
    feed.shop.order("too late", "buyer", NOON, hours=(1, 24, 55, 240))
    feed.shop.order("answered first", "buyer", NOON, hours=(1, 24, 500, 240))
    feed.shop.order("undelivered", "buyer", NOON, scores=[], **{DELIVERED: None})
    reminders = []
    for order_indices, review_indices in (((0, 1, 3), (2,)), ((2,), (0, 1))):
        feed.lose_last_commit()
        streams = feed.deliver("shop_orders", *order_indices), feed.deliver(
            "order_reviews", *review_indices
        )
        job = UnreviewedDeliveries(spark, str(feed.job)).start(*streams).wait()
        reminders.append([order_id for order_id, *_ in to_sorted_tuples(job.result())])

    assert reminders == [["on the deadline", "too late"], ["too late"]]
    assert job.result(as_of=datetime(2018, 1, 15)).isEmpty()
