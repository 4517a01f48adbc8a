"""Tests for cent-exact payment allocation and the sales mart's referential integrity."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from shopstrata.catalog import run_query
from shopstrata.operators.allocation import allocate
from shopstrata.plans.mart import build_item_facts
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.tables import read_tables, create_local_dataframe
from tests.support import run_sql, to_sorted_tuples, written_plans

MAX_AMOUNT = "9999999999999999.99"


def compute_shares(spark, *bills):
    """Allocate each (amount, weights) bill and return its shares as strings."""
    line_items = [
        (i, line, Decimal(w))
        for i, (_, weights) in enumerate(bills)
        for line, w in enumerate(weights)
    ]
    amounts = [
        (i, Decimal(amount))
        for i, (amount, _) in enumerate(bills)
        if amount is not None
    ]
    line_items = create_local_dataframe(
        spark, line_items, "bill int, line bigint, worth decimal(18,2)"
    )
    amounts = create_local_dataframe(spark, amounts, "bill int, amount decimal(18,2)")
    rows = to_sorted_tuples(
        allocate(line_items, amounts, "bill", "line", col("worth"), "share")
    )
    return [
        [str(row[-1]) for row in rows if row[0] == bill_id]
        for bill_id in range(len(bills))
    ]


def test_allocates_leftover_cents_by_largest_remainder_then_line_order(spark):
    cases = [
        (("1.00", [5, 5, 5]), ["0.34", "0.33", "0.33"]),
        (("0.10", [1, 2, 4]), ["0.01", "0.03", "0.06"]),
        (("0.05", [0, 0, 0]), ["0.02", "0.02", "0.01"]),
        (("0.05", [0, 3, 3]), ["0.00", "0.03", "0.02"]),
        (("-1.00", [1, 1, 1]), ["-0.33", "-0.33", "-0.34"]),
        ((None, [7, 1]), ["0.00", "0.00"]),
        (
            (MAX_AMOUNT, [MAX_AMOUNT] * 2),
            ["5000000000000000.00", "4999999999999999.99"],
        ),
    ]
    assert compute_shares(spark, *(bill for bill, _ in cases)) == [
        expected for _, expected in cases
    ]


def test_large_allocation_with_ties_matches_exact_reference(spark):
    rng, cents = random.Random(1), 1_234_567
    weights = [rng.choice((3, 3, 3, rng.randrange(900))) for _ in range(4000)]
    total_weight = sum(weights)
    exact_shares = [Fraction(cents * weight, total_weight) for weight in weights]
    expected = [math.floor(share) for share in exact_shares]
    for line in sorted(range(len(exact_shares)), key=lambda i: -(exact_shares[i] % 1))[
        : cents - sum(expected)
    ]:
        expected[line] += 1

    (actual,) = compute_shares(spark, (Decimal(cents) / 100, weights))
    assert [Decimal(share) * 100 for share in actual] == expected


def test_build_item_facts_materializes_labelled_items_once(spark, odd_dir):
    schema = f"{CUSTOMER} string, k_cluster int, rfm_level string"
    labels_df = create_local_dataframe(spark, [("buyer", 0, "Gold")], schema)
    with written_plans() as plans:
        build_item_facts(read_tables(spark, odd_dir), labels_df)
    assert sum("rfm_level" in plan for plan in plans) == 1


def test_rebuilt_mart_has_referential_integrity_and_reconciles_payments(
    spark, sample_dir, odd_dir, tmp_path
):
    def read_mart_table(name):
        return pq.read_table(tmp_path / f"mart_{name}.parquet").to_pydict()

    for input_dir in (sample_dir, odd_dir):
        run_query(spark, "build_sales_mart", input_dir, mart_dir=str(tmp_path))
    items = read_mart_table("items")
    unallocated = read_mart_table("unallocated_payments")

    for name, key in (
        ("customers", CUSTOMER),
        ("products", "product_id"),
        ("sellers", "seller_id"),
    ):
        dimension_keys = read_mart_table(name)[key]
        assert len(dimension_keys) == len(set(dimension_keys) - {None})
        assert set(items[key]) - {None} <= set(dimension_keys)
    assert set(read_mart_table("products")["known"]) == {True, False}
    assert set(unallocated["reason"]) == {"unknown_order", "no_items"}
    payments = run_sql(odd_dir, "SELECT DISTINCT * FROM order_payments").to_pydict()
    mart_amounts = items["paid"] + unallocated["payment_value"]
    assert sum(filter(None, mart_amounts)) == sum(
        filter(None, payments["payment_value"])
    )
