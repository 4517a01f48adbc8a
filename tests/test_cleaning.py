"""Test joining and cleaning of the sales data."""

import random
import statistics

import pytest

from shopstrata import DataError, Settings
from shopstrata.operators.order_facts import windowed_orders
from shopstrata.reports.source_quality import malformed_timestamps
from shopstrata.sources.schemas import APPROVED, PURCHASED
from shopstrata.sources.tables import read_tables
from tests.marketplace import Marketplace

NOON = "2018-01-10 12:00:00"


@pytest.fixture
def shop():
    marketplace = Marketplace()
    marketplace.account("buyer")
    return marketplace


def test_malformed_rows_are_quarantined_intact_in_strict_mode(spark, shop, tmp_path):
    # Synthetic malformed timestamp.
    shop.order("bad", "buyer", NOON, **{APPROVED: "soon"})
    shop.order("missing", "buyer", NOON, **{APPROVED: None})
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(DataError, match=f"shop_orders.{APPROVED}"):
        malformed_timestamps(
            spark, shop.write(tmp_path), Settings(strict=True), quarantine_dir
        )
    quarantined = spark.read.parquet(f"{quarantine_dir}/shop_orders.parquet").toArrow()
    assert quarantined.to_pylist() == shop.rows["shop_orders"][:1]


def test_date_filter_is_pushed_down_and_comment_columns_are_pruned(
    spark, odd_dir, capsys
):
    windowed_orders(read_tables(spark, odd_dir), Settings()).explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual({PURCHASED},2017-01-01 00:00:00)" in plan
    assert "review_comment" not in plan
