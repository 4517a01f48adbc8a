"""Tests for tables maintained by incremental merges."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shopstrata.maintenance.current_scores import merge_scores
from shopstrata.maintenance.customer_totals import CustomerTotals
from shopstrata.maintenance.latest_reviews import LatestReviews
from shopstrata.maintenance.level_history import merge_snapshot, initialize_history
from shopstrata.maintenance.order_store import MonthlyOrderStore
from shopstrata.sources.schemas import CUSTOMER, PURCHASED, REVIEW_ANSWERED
from shopstrata.sources.tables import create_local_dataframe
from shopstrata.sources.versioned import VersionedTable
from tests.marketplace import Marketplace
from tests.support import to_sorted_tuples


def test_late_load_rewrites_only_changed_month_partitions(spark, tmp_path):
    first_load = Marketplace()
    late_load = Marketplace()
    first_load.order("january", "buyer", "2018-01-31 23:59:59")
    first_load.order("february", "buyer", "2018-02-01 00:00:00")
    first_load.order(
        "on its way", "buyer", "2018-02-02 00:00:00", order_status="shipped"
    )
    late_load.order("on its way", "buyer", "2018-02-02 00:00:00")
    late_load.order("undated", "buyer", "2018-02-03 00:00:00", **{PURCHASED: None})

    store = MonthlyOrderStore(spark, str(tmp_path / "orders"))
    store.apply("first", first_load.frames(spark)["shop_orders"])
    january_files = list(tmp_path.glob("orders/month_order=2018-01/*"))
    assert store.apply("late", late_load.frames(spark)["shop_orders"]) == [
        "2018-02",
        "unknown",
    ]
    assert store.apply("again", late_load.frames(spark)["shop_orders"]) == []

    assert list(tmp_path.glob("orders/month_order=2018-01/*")) == january_files != []
    assert to_sorted_tuples(
        store.read().select("order_id", "order_status", "load", "month_order")
    ) == [
        ("february", "delivered", "first", "2018-02"),
        ("january", "delivered", "first", "2018-01"),
        ("on its way", "delivered", "late", "2018-02"),
        ("undated", "delivered", "late", "unknown"),
    ]


def test_interrupted_partition_rewrite_loses_no_orders(spark, tmp_path, monkeypatch):
    first_load = Marketplace()
    late_load = Marketplace()
    path = str(tmp_path / "orders")
    first_load.order("early", "buyer", "2018-02-01 00:00:00")
    late_load.order("late", "buyer", "2018-02-02 00:00:00")
    MonthlyOrderStore(spark, path).apply(
        "first", first_load.frames(spark)["shop_orders"]
    )

    def clear_partition_and_fail(*_):
        for file in tmp_path.glob("orders/month_order=2018-02/*"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyOrderStore, "_replace_months", clear_partition_and_fail)
        MonthlyOrderStore(spark, path).apply(
            "second", late_load.frames(spark)["shop_orders"]
        )

    store = MonthlyOrderStore(spark, path)
    expected = [("early", "first"), ("late", "second")]
    assert to_sorted_tuples(store.read().select("order_id", "load")) == expected
    store.apply("second", late_load.frames(spark)["shop_orders"])
    assert (
        to_sorted_tuples(spark.read.parquet(path).select("order_id", "load"))
        == expected
    )


def test_customer_totals_handle_out_of_order_batches(spark, tmp_path):
    def make_purchases_df(*rows):
        schema = f"{CUSTOMER} string, {PURCHASED} timestamp_ntz, amount decimal(18,2)"
        typed_rows = [
            (customer, datetime(2018, 1, day), Decimal(amount))
            for customer, day, amount in rows
        ]
        return create_local_dataframe(spark, typed_rows, schema)

    totals = CustomerTotals(spark, str(tmp_path))
    assert totals.add_purchases("newer", make_purchases_df(("a", 8, 1), ("a", 9, 2)))
    assert totals.add_purchases("older", make_purchases_df(("a", 1, 4), ("b", 2, 0)))
    assert not totals.add_purchases("newer", make_purchases_df(("a", 8, 1)))
    assert to_sorted_tuples(totals.read()) == [
        ("a", datetime(2018, 1, 1), datetime(2018, 1, 9), 3, 7, 2),
        ("b", datetime(2018, 1, 2), datetime(2018, 1, 2), 1, 0, 1),
    ]


@pytest.mark.parametrize("direction", [1, -1])
def test_keeps_latest_review_regardless_of_batch_order(spark, tmp_path, direction):
    early = "2018-01-01 00:00:00"
    late = "2018-01-02 00:00:00"
    batches = [
        [
            ("by time", "z", 5, early),
            ("by id", "a", 5, late),
            ("by score", "a", None, None),
        ],
        [
            ("by time", "a", 1, late),
            ("by id", "b", 1, late),
            ("by score", "a", 2, None),
        ],
        [("by time", "z", 5, None), ("by score", "a", 1, None)],
    ]
    schema = f"order_id string, review_id string, review_score long, {REVIEW_ANSWERED} string"
    latest_reviews = LatestReviews(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches[::direction]):
        latest_reviews.add_reviews(
            batch_id, create_local_dataframe(spark, batch, schema)
        )
    assert to_sorted_tuples(latest_reviews.read()) == [
        ("by id", "b", 1, datetime(2018, 1, 2)),
        ("by score", "a", 2, None),
        ("by time", "a", 1, datetime(2018, 1, 2)),
    ]


def test_merge_scores_upserts_and_deletes_idempotently(spark, tmp_path):
    def make_scores_df(**levels):
        df = create_local_dataframe(
            spark, levels.items(), f"{CUSTOMER} string, rfm_level string"
        )
        return df.selectExpr(
            "*", "1 AS frequency", "9.5 AS monetary", "'111' AS rfm_segment"
        )

    table = VersionedTable(spark, str(tmp_path))
    new_scores_df = make_scores_df(b="Gold", c="Gold", d="Gold")
    merge_scores(table, "july", make_scores_df(a="Gold", b="Gold", c="Bronze"))
    assert to_sorted_tuples(
        merge_scores(table, "august", new_scores_df).select(
            CUSTOMER, "action", "old_level"
        )
    ) == [
        ("a", "deleted", "Gold"),
        ("b", "unchanged", "Gold"),
        ("c", "updated", "Bronze"),
        ("d", "inserted", None),
    ]
    assert (
        to_sorted_tuples(merge_scores(table, "august", new_scores_df).select("action"))
        == [("unchanged",)] * 3
    )


def test_incremental_history_merge_matches_full_build(spark, tmp_path):
    january = 2018 * 12
    level_histories = {
        "steady": "GGG",
        "rising": "BBG",
        "returning": "B B",
        "capped": "GG ",
        "new": "  B",
    }
    rows = [
        (customer, january + month, level)
        for customer, history in level_histories.items()
        for month, level in enumerate(history)
        if level != " "
    ]
    levels_df = create_local_dataframe(
        spark, rows, f"{CUSTOMER} string, month int, rfm_level string"
    )
    full_table, incremental_table = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("once", "merged")
    )

    initialize_history(full_table, levels_df, january + 2)
    initialize_history(incremental_table, levels_df, january)
    with pytest.raises(ValueError, match="month before"):
        merge_snapshot(incremental_table, january + 2, levels_df)
    for month in (january + 1, january + 2):
        assert merge_snapshot(
            incremental_table, month, levels_df.where(f"month = {month}")
        )
        assert not merge_snapshot(
            incremental_table, month, levels_df.where(f"month = {month}")
        )

    assert to_sorted_tuples(incremental_table.read()) == to_sorted_tuples(
        full_table.read()
    )
    assert to_sorted_tuples(
        incremental_table.read().where(f"{CUSTOMER} = 'returning'")
    ) == [
        ("returning", date(2018, 1, 1), date(2018, 2, 1), "B", 1, False),
        ("returning", date(2018, 3, 1), None, "B", 1, True),
    ]
