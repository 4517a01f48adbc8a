"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np

from shopstrata.definitions import load_sql_definition
from shopstrata.operators import rfm
from shopstrata.reports import estimates
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.scratch import materialize
from tests.support import run_sql_definition, run_sql, to_sorted_tuples


def assert_near_quantile(values, estimate, probability):
    sorted_values = sorted(map(float, values))
    rank_tolerance = 0.001 * len(values) + 1
    assert (
        bisect_left(sorted_values, estimate)
        <= probability * len(values) + rank_tolerance
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= probability * len(values) - rank_tolerance
    )


def assert_near_tertiles(customers):
    """Assert that each RFM score is the exact tertile of a rank within 0.5% of the true rank."""
    rows = customers.to_pylist()
    rank_tolerance = 0.005 * customers.num_rows + 1
    for pairs in (
        [(row["recency"], 4 - row["r"]) for row in rows],
        [((row["frequency"], row[CUSTOMER]), row["f"]) for row in rows],
        [(row["monetary"], row["m"]) for row in rows],
    ):
        values, tertiles = zip(*sorted(pairs), strict=True)
        ranks = np.array([bisect_left(values, value) for value in values])
        lower, upper = np.ceil(
            3 * (ranks + [[-rank_tolerance], [rank_tolerance]]) / (len(rows) - 1)
        ).clip(1, 3)
        assert ((lower <= tertiles) & (tertiles <= upper)).all()
        assert list(tertiles) == sorted(tertiles)
        assert len(set(pairs)) == len(set(values))


def test_approx_tertile_edges_within_tolerance(spark, odd_dir):
    customers = run_sql_definition(odd_dir, "order_level_rfm")
    edges = estimates.approx_tertile_edges(spark, odd_dir).collect()
    assert [edge.customers for edge in edges] == [customers.num_rows] * 4
    for edge in edges:
        assert_near_quantile(
            customers[edge.measure].to_pylist(), edge.edge, edge.cut / 3
        )


def test_approx_scores_within_tolerance_beyond_sketch_capacity(spark):
    customers_df = spark.range(60_000).selectExpr(
        f"concat('account-', id) AS {CUSTOMER}",
        "bigint(rand(1) * 600) AS recency",
        "bigint(1 / sqrt(1 - rand(2))) AS frequency",
        "CAST(exp(randn(3) + 4) AS DECIMAL(18, 2)) AS monetary",
    )
    assert_near_tertiles(rfm.score_approximately(materialize(customers_df)).toArrow())


def test_approx_gap_quantiles_within_tolerance(spark, odd_dir):
    parsed_sql = load_sql_definition("parsed_orders")
    orders_sql = (
        f"SELECT * FROM ({parsed_sql}) LEFT JOIN shop_customers USING (customer_id)"
    )
    gap_columns = {
        "approval": ("purchased", "approved"),
        "handoff": ("approved", "handed_off"),
        "transit": ("handed_off", "delivered"),
    }
    gaps = defaultdict(list)
    for order in run_sql(odd_dir, orders_sql).to_pylist():
        state = (
            "unknown" if order["customer_state"] is None else order["customer_state"]
        )
        for gap, (start, end) in gap_columns.items():
            if order[start] and order[end]:
                gaps[state, gap].append((order[end] - order[start]).total_seconds())

    actual = to_sorted_tuples(estimates.approx_gap_quantiles(spark, odd_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(durations)) for key, durations in gaps.items()
    )
    for state, gap, _, *quantiles in actual:
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(gaps[state, gap], estimate, probability)


def test_approx_category_buyers_within_tolerance(spark, odd_dir):
    expected = to_sorted_tuples(run_sql_definition(odd_dir, "exact_category_buyers"))
    actual = to_sorted_tuples(estimates.approx_category_buyers(spark, odd_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected, strict=True):
        assert abs(estimate - exact_count) <= max(0.02 * exact_count, 1)
