"""Test reports against hand-computed results on small synthetic marketplace datasets."""

from datetime import date, datetime, timedelta
from itertools import product
from statistics import pstdev

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstrata import Settings
from shopstrata.catalog import run_query
from shopstrata.model import SegmentModel, save_model
from shopstrata.operators.scaling import Scaling
from shopstrata.sources.schemas import APPROVED, COMMENTS, DELIVERED, SCHEMAS
from tests.marketplace import Marketplace
from tests.support import started_together, to_sorted_tuples

HOUR = 3600.0
DAY = 86_400.0
NOON = "2018-01-10 12:00:00"
JUNE, JULY, AUGUST, SEPTEMBER = (date(2018, month, 1) for month in (6, 7, 8, 9))

# Only log recency affects assignment: cluster 0 holds recent customers and cluster 1 lapsed ones.
RECENCY_MODEL = SegmentModel(
    ((1, 0, 0), (5, 0, 0)), Scaling(1.0, (0, 0, 0), (1, 1e12, 1e12))
)
WINDOWS = {
    "cluster_monthly_revenue": Settings(window_start=datetime(2018, 5, 1)),
    "monthly_duration_stats": Settings(window_end=datetime(2018, 6, 1)),
}


def five_customers():
    """Build a marketplace with five customers.

    Customers a and b are lapsed, c and d are recent, and join fan-out pushes e over the spend cap.
    """
    shop = Marketplace()
    shop.add("category_translation", "livros", "books")
    shop.product("book", "livros", size=20.0)
    shop.account("a", city="São Tomé")
    shop.account("b", city=" sao tome")
    shop.account("c", city="são tomé", state="BB")
    shop.account("d", state="BB")
    shop.account("e")

    def add_order(order_id, day, prices, payments, score, **overrides):
        items = [(product_id, "seller", price) for product_id, price in prices]
        shop.order(
            order_id,
            order_id[0],
            f"2018-{day} 12:00:00",
            items,
            payments,
            [score],
            **overrides,
        )

    add_order(
        "a1",
        "05-01",
        [("book", 300)],
        [300],
        2,
        hours=(1, 24, 264, 240),
        **{APPROVED: None},
    )
    add_order("b1", "05-11", [("product", 20)], [20], 5)
    add_order("c1", "05-21", [("product", 15)], [15], 4)
    add_order("c2", "08-20", [("product", 30), ("book", 20)], [30, 20], 5)
    add_order("d1", "08-10", [("product", 10)], [10], 3)
    add_order("e1", "07-01", [("book", 400)] * 2, [800], 5)
    return shop


def one_flaw_each():
    """Build a marketplace with one order named after each drop reason and three retained orders."""
    shop = Marketplace()
    shop.product("misspelt", " Brinquedos")
    for account in ("buyer", "rich", "gifted"):
        shop.account(account)
    shop.order("no_items", "buyer", NOON, items=[])
    shop.order("no_payment", "buyer", NOON, payments=[])
    shop.order("no_review", "buyer", NOON, scores=[])
    shop.order("unknown_product", "buyer", NOON, [(None, "seller", 10)])
    shop.order("unknown_customer", "stranger", NOON)
    shop.order("unknown_seller", "buyer", NOON, [("product", "stranger", 10)])
    shop.order("untranslated_category", "buyer", NOON, [("misspelt", "seller", 10)])
    shop.order("outside_window", "buyer", "2018-08-31 00:00:01")
    shop.order("incomplete", "buyer", NOON, order_status=None)
    shop.order("spend_above_cap", "rich", NOON, payments=["1500.01"])
    shop.order("no_spend", "gifted", NOON, payments=[0])
    shop.order("fine", "buyer", NOON)
    shop.order("backwards", "buyer", NOON, hours=(30, 24, 72, 240))
    shop.order("filled", "buyer", NOON, **{APPROVED: "soon"})
    shop.rows["order_payments"].append(shop.rows["order_payments"][-1])
    return shop


def on_the_edges():
    """Build a marketplace with orders of 10.00 at or just past lateness and payment thresholds."""
    shop = Marketplace()
    amounts = "9.98", "9.99", "10.00", "10.01", "10.02"
    for delay, paid, score in zip(
        (-168, -167, 0, 168, 169), amounts, (5, 5, 4, 2, 1), strict=True
    ):
        hours = 1, 24, 240 + delay, 240
        shop.order(paid, "buyer", NOON, payments=[paid], scores=[5, score], hours=hours)
    shop.order("unpaid", "buyer", NOON, payments=[], scores=[3], **{DELIVERED: None})
    shop.order("empty", "buyer", NOON, items=[], scores=[])
    return shop


def milestones(month, day, delivery_hours=72):
    return (
        datetime(2018, month, day, 12) + timedelta(hours=n)
        for n in (1, 24, delivery_hours)
    )


def silhouette(intra_distance, *inter_distances):
    cohesion = intra_distance**2
    separation = sum(distance**2 for distance in inter_distances) / 2
    return (separation - cohesion) / max(cohesion, separation)


# Log recencies are 0 and 2.398 in cluster 0, and 4.625 and 4.718 in cluster 1.
RECENT_SILHOUETTE = (
    silhouette(2.398, 4.625, 4.718) + silhouette(2.398, 2.227, 2.32)
) / 2
LAPSED_SILHOUETTE = (
    silhouette(0.093, 4.625, 2.227) + silhouette(0.093, 4.718, 2.32)
) / 2
SEGMENTS = {
    "113": (1, 300, 0.25, 112, 1, 300, "Bronze"),
    "211": (1, 20, 0.25, 102, 1, 20, "Bronze"),
    "321": (1, 10, 0.25, 11, 1, 10, "Silver"),
    "332": (1, 115, 0.25, 1, 5, 115, "Gold"),
}
STAYED_AWAY = (1, 0, 0, 0, 0)
CAME_BACK = (1, 1, 50, 1, 3.0)

EXPECTED_FIVE_CUSTOMERS = {
    "preview_scored_customers": [
        (1, "a", 112, 1, 300, 1, 1, 3, "113", 5, "Bronze"),
        (2, "b", 102, 1, 20, 2, 1, 1, "211", 4, "Bronze"),
        (3, "c", 1, 5, 115, 3, 3, 2, "332", 8, "Gold"),
        (4, "d", 11, 1, 10, 3, 2, 1, "321", 6, "Silver"),
    ],
    "monetary_outliers": [("e", 51, 2, 1600, 1, 1600 / 2045)],
    "frequency_rank": [("a", 1, 1, 1), ("b", 1, 2, 1), ("d", 1, 3, 2), ("c", 5, 4, 3)],
    "rfm_tertile_edges": [
        (measure, i + 1, edges[i], edges[i + 1], customer_count)
        for measure, edges in {
            "frequency_rank": (1, 2, 3, 4),
            "monetary": (10, 20, 115, 300),
            "recency": (1, 11, 102, 112),
            "rfm_score": (4, 5, 6, 8),
        }.items()
        for i, customer_count in enumerate((2, 1, 1))
    ],
    "rfm_segment_grid": [
        (segment, *SEGMENTS.get(segment, (0, 0, 0, None, None, None, None)))
        for segment in map("".join, product("123", repeat=3))
    ],
    "spend_cap_sensitivity": [
        *((cap, 4, 1, 445, 20.0, 115.0) for cap in (500, 1000, 1500)),
        *((cap, 5, 0, 2045, 155 / 3, 715 / 3) for cap in (3000, 10_000)),
    ],
    "win_back_customers": [("a", 112, 300, "books", "a1", 2, True)],
    "join_fanout_inflation": [
        ("c", 5, 115, 2, 65, 50, False),
        ("e", 2, 1600, 1, 800, 800, True),
    ],
    "imputation_effect": [("a", 1, None, 300, None, "Bronze", None)],
    "impute_milestones_by_state": [
        ("a1", *milestones(5, 1, 264), 1),
        ("b1", *milestones(5, 11), 0),
        ("c1", *milestones(5, 21), 0),
        ("c2", *milestones(8, 20), 0),
        ("d1", *milestones(8, 10), 0),
        ("e1", *milestones(7, 1), 0),
    ],
    "score_backtest": [
        *((*grade, *STAYED_AWAY) for grade in ("r1", "r2", "f1", "f2", "m2", "m3")),
        *((*grade, *CAME_BACK) for grade in ("r3", "f3", "m1")),
        ("rfm_level", "Bronze", *STAYED_AWAY),
        ("rfm_level", "Silver", *STAYED_AWAY),
        ("rfm_level", "Gold", *CAME_BACK),
    ],
    "order_level_rfm": [
        ("a", 112, 1, 300, 1, 1, 3, "113", 5, "Bronze"),
        ("b", 102, 1, 20, 1, 1, 1, "111", 3, "Bronze"),
        ("c", 1, 2, 65, 3, 3, 2, "332", 8, "Gold"),
        ("d", 11, 1, 10, 3, 2, 1, "321", 6, "Silver"),
        ("e", 51, 1, 800, 2, 3, 3, "233", 8, "Gold"),
    ],
    "rfm_level_summary": [
        ("Bronze", 1, 1, 10, 21),
        ("Silver", 1, 1, 20, 11),
        ("Gold", 1, 2, 70, 1),
    ],
    "rfm_quintiles_by_state": [
        ("a", "AA", 112, 1, 300, 1, 1, 3),
        ("b", "AA", 102, 1, 20, 3, 3, 1),
        ("e", "AA", 51, 1, 800, 5, 5, 5),
        ("c", "BB", 1, 2, 65, 5, 5, 5),
        ("d", "BB", 11, 1, 10, 1, 1, 1),
    ],
    "seller_customer_rfm": [
        ("seller", "a", 112, 1, 300, 1, 3),
        ("seller", "b", 102, 1, 20, 1, 1),
        ("seller", "c", 1, 2, 65, 3, 2),
        ("seller", "d", 11, 1, 10, 3, 1),
        ("seller", "e", 51, 1, 800, 2, 3),
    ],
    "cohort_retention": [
        ("2018-05", 0, 3, 3, 335, 3, 1),
        ("2018-05", 3, 1, 1, 50, 3, 1 / 3),
        ("2018-07", 0, 1, 1, 800, 1, 1),
        ("2018-08", 0, 1, 1, 10, 1, 1),
    ],
    "repurchase_gaps": [("c", 2, 91 * DAY, 91 * DAY, 91 * DAY, False)],
    "monthly_rfm_snapshots": [
        (JUNE, "a", 30, 1, 300, 1, 1, 3, "Bronze"),
        (JUNE, "b", 20, 1, 20, 2, 2, 2, "Silver"),
        (JUNE, "c", 10, 1, 15, 3, 3, 1, "Gold"),
        (JULY, "a", 60, 1, 300, 1, 1, 3, "Bronze"),
        (JULY, "b", 50, 1, 20, 2, 2, 2, "Silver"),
        (JULY, "c", 40, 1, 15, 3, 3, 1, "Gold"),
        (AUGUST, "a", 91, 1, 300, 1, 1, 2, "Bronze"),
        (AUGUST, "b", 81, 1, 20, 2, 1, 1, "Bronze"),
        (AUGUST, "c", 71, 1, 15, 3, 2, 1, "Silver"),
        (AUGUST, "e", 30, 1, 800, 3, 3, 3, "Gold"),
        (SEPTEMBER, "a", 122, 1, 300, 1, 1, 3, "Bronze"),
        (SEPTEMBER, "b", 112, 1, 20, 1, 1, 1, "Bronze"),
        (SEPTEMBER, "c", 11, 2, 65, 3, 3, 2, "Gold"),
        (SEPTEMBER, "d", 21, 1, 10, 3, 2, 1, "Silver"),
        (SEPTEMBER, "e", 61, 1, 800, 2, 3, 3, "Gold"),
    ],
    "level_migration": [
        *((JUNE, "absent", level, 1, 1 / 3) for level in ("Bronze", "Silver", "Gold")),
        *((JULY, level, level, 1, 1) for level in ("Bronze", "Silver", "Gold")),
        (AUGUST, "Bronze", "Bronze", 1, 1),
        (AUGUST, "Silver", "Bronze", 1, 1),
        (AUGUST, "Gold", "Silver", 1, 1),
        (AUGUST, "absent", "Gold", 1, 1),
        (SEPTEMBER, "Bronze", "Bronze", 2, 1),
        (SEPTEMBER, "Silver", "Gold", 1, 1),
        (SEPTEMBER, "Gold", "Gold", 1, 1),
        (SEPTEMBER, "absent", "Silver", 1, 1),
    ],
    "feature_drift": [
        (JULY, "recency", 3, 3, 30 / pstdev([10, 20, 30]), 1.0),
        (JULY, "frequency", 3, 3, None, 0.0),
        (JULY, "monetary", 3, 3, 0.0, 0.0),
        (AUGUST, "recency", 3, 4, 18.25 / pstdev([40, 50, 60]), 0.75),
        (AUGUST, "frequency", 3, 4, None, 0.0),
        (AUGUST, "monetary", 3, 4, (283.75 - 335 / 3) / pstdev([15, 20, 300]), 0.25),
        (SEPTEMBER, "recency", 4, 5, -2.85 / pstdev([30, 71, 81, 91]), 0.4),
        (SEPTEMBER, "frequency", 4, 5, None, 0.2),
        (SEPTEMBER, "monetary", 4, 5, -44.75 / pstdev([15, 20, 300, 800]), 0.2),
    ],
    "cluster_profiles": [
        (0, 2, 0.5, 125, 125 / 445, 6, 3, 62.5, 6, 62.5, 0, 1, 1),
        (1, 2, 0.5, 320, 320 / 445, 107, 1, 160, 107, 160, 2, 0, 0),
    ],
    "cluster_monthly_revenue": [
        (0, "2018-05", 1, 1, 15, 15, 15 / 335),
        (0, "2018-06", 0, 0, 0, 15, None),
        (0, "2018-07", 0, 0, 0, 15, None),
        (0, "2018-08", 2, 2, 60, 75, 1),
        (1, "2018-05", 2, 2, 320, 320, 320 / 335),
        (1, "2018-06", 0, 0, 0, 320, None),
        (1, "2018-07", 0, 0, 0, 320, None),
        (1, "2018-08", 0, 0, 0, 320, 0),
    ],
    "cluster_top_categories": [
        (0, 1, "toys", 3, 55, 1.125),
        (0, 2, "books", 1, 20, 0.75),
        (1, 1, "books", 1, 300, 1.5),
        (1, 2, "toys", 1, 20, 0.75),
    ],
    "cluster_geography": [
        ("city", 0, "BB", "sao tome", 1, 2, 65),
        ("city", 0, "BB", "vila nova", 1, 1, 10),
        ("state", 0, "BB", "*", 2, 3, 75),
        ("all", 0, "*", "*", 2, 3, 75),
        ("city", 1, "AA", "sao tome", 2, 2, 320),
        ("state", 1, "AA", "*", 2, 2, 320),
        ("all", 1, "*", "*", 2, 2, 320),
    ],
    "cluster_service_quality": [
        (0, 3, 0, 72 * HOUR, 72 * HOUR, 4, 124 * HOUR),
        (1, 2, 0.5, 168 * HOUR, 168 * HOUR, 3.5, 124 * HOUR),
    ],
    "cluster_payment_mix": [
        (0, "card", 3, 55, 1, 55 / 75),
        (0, "voucher", 1, 20, 2, 20 / 75),
        (1, "card", 2, 320, 1, 1),
    ],
    "cluster_migration": [(1, 0, 1, 1 / 3), (1, 1, 2, 2 / 3), (None, 0, 1, 1)],
    "cluster_atypical_customers": [
        (0, 1, "d", 11, 1, 10, 1.398),
        (0, 2, "c", 1, 5, 115, 1.0),
        (1, 1, "b", 102, 1, 20, 0.375),
        (1, 2, "a", 112, 1, 300, 0.282),
    ],
    "segment_silhouette": [
        (0, 2, RECENT_SILHOUETTE, 1, (RECENT_SILHOUETTE + LAPSED_SILHOUETTE) / 2),
        (1, 2, LAPSED_SILHOUETTE, 0, (RECENT_SILHOUETTE + LAPSED_SILHOUETTE) / 2),
    ],
    "route_delivery_times": [
        ("AA", "AA", 3, 1, 48 * HOUR, 104 * HOUR),
        ("AA", "BB", 3, 0, 48 * HOUR, 168 * HOUR),
    ],
    "seller_scorecard": [("seller", 8, 6, 1195, 8, 0, 4)],
    "category_product_volumes": [
        ("books", 1, 1, 120, 120, 4, 480),
        ("toys", 1, 1, 60, 60, 4, 240),
    ],
    "monthly_order_volume": [
        ("2018-05", 3, 3, 2),
        ("2018-06", 0, 0, 0),
        ("2018-07", 1, 1, 2 / 3),
        ("2018-08", 2, 2, 4 / 3),
    ],
    "monthly_duration_stats": [
        ("2018-05", "order_process_time", 3, 0, 136 * HOUR, 72 * HOUR, 225.6 * HOUR),
        ("2018-05", "order_delivery_time", 3, 0, 112 * HOUR, 48 * HOUR, 201.6 * HOUR),
        ("2018-05", "order_accuracy_time", 3, 1, 104 * HOUR, 168 * HOUR, 168 * HOUR),
        ("2018-05", "order_approved_time", 3, 0, HOUR, HOUR, HOUR),
        ("2018-05", "review_send_time", 3, 1, -36 * HOUR, 28 * HOUR, 28 * HOUR),
        ("2018-05", "review_answer_time", 3, 0, 124 * HOUR, 124 * HOUR, 124 * HOUR),
    ],
}

DROP_REASONS = (
    *("no_items", "no_payment", "no_review", "unknown_product", "unknown_customer"),
    *("unknown_seller", "untranslated_category", "outside_window", "incomplete"),
    *("spend_above_cap", "no_spend"),
)
EXPECTED_SINGLE_DEFECT_ORDERS = {
    "dropped_order_reasons": [(reason, reason) for reason in DROP_REASONS],
    "stage_row_counts": [
        (1, "orders", 14, 14, 0),
        (2, "items", 14, 14, 0),
        (3, "payments", 14, 13, 1),
        (4, "reviews", 13, 12, 1),
        (5, "products", 11, 10, 2),
        (6, "customers", 10, 9, 1),
        (7, "sellers", 9, 8, 1),
        (8, "translation", 8, 7, 1),
        (9, "window", 7, 6, 1),
        (10, "complete", 6, 5, 1),
    ],
    "missing_value_profile": [
        (name, *{"order_status": (1, 1, 1), APPROVED: (2, 0, 0)}.get(name, (0, 0, 0)))
        for name in {name for schema in SCHEMAS.values() for name in schema.names}
        - set(COMMENTS)
    ],
    "malformed_timestamps": [("shop_orders", APPROVED, "filled", "soon", 1)],
    "broken_references": [
        ("order_items.order_id", 13, 0, 0, 0, 1),
        ("order_payments.order_id", 14, 0, 0, 0, 1),
        ("order_reviews.order_id", 13, 0, 0, 0, 1),
        ("order_items.product_id", 13, 1, 0, 0, 0),
        ("order_items.seller_id", 13, 0, 1, 1, 0),
        ("shop_orders.customer_id", 14, 0, 1, 1, 0),
        ("products.product_category_name", 2, 0, 1, 1, 0),
    ],
    "repeated_source_keys": [("order_payments", "filled", "1", 2, 1, "resent")],
    "untranslated_categories": [(" Brinquedos", 1, 1, 10, "toys")],
    "missing_milestones": [("delivered", True, False, False, 1, 1 / 13)],
    "negative_durations": [
        (
            "backwards",
            "handoff",
            datetime(2018, 1, 11, 18),
            datetime(2018, 1, 11, 12),
            -6 * HOUR,
        )
    ],
    "milestone_median_gaps": [
        ("approval", 5, HOUR, 2, 0),
        ("handoff", 7, 23 * HOUR, 0, 0),
        ("transit", 7, 48 * HOUR, 0, 0),
    ],
}

EXPECTED_BOUNDARY_CASES = {
    "payment_reconciliation": [
        ("9.98", 10, 9.98, -0.02, "underpaid"),
        ("10.02", 10, 10.02, 0.02, "overpaid"),
        ("unpaid", 10, 0, -10, "no_payment"),
        ("empty", 0, 10, 10, "no_items"),
    ],
    "review_score_by_lateness": [
        ("very_early", 1, 5, 0, -7),
        ("on_time", 2, 4.5, 0, -167 / 48),
        ("late", 1, 2, 1, 7),
        ("very_late", 1, 1, 1, 169 / 24),
        ("unknown", 1, 3, 0, None),
    ],
}

EXPECTED = {
    five_customers: EXPECTED_FIVE_CUSTOMERS,
    one_flaw_each: EXPECTED_SINGLE_DEFECT_ORDERS,
    on_the_edges: EXPECTED_BOUNDARY_CASES,
}
WHOLESALE_ORDERS = {
    "o_custkey": [1, 2, 3, 3, 4],
    "o_orderdate": [datetime(1999, 1, day) for day in (1, 11, 2, 21, 5)],
    "o_totalprice": [10.0, 20.0, 30.0, 40.0, 4_000_000.01],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    data_dirs = {
        shop: shop().write(tmp_path_factory.mktemp(shop.__name__)) for shop in EXPECTED
    }
    pq.write_table(
        pa.table(WHOLESALE_ORDERS), f"{data_dirs[five_customers]}/orders.parquet"
    )
    model_dir = str(tmp_path_factory.mktemp("model"))
    save_model(spark, model_dir, RECENCY_MODEL)

    def run(shop, name):
        settings = WINDOWS.get(name, Settings())
        return to_sorted_tuples(
            run_query(spark, name, data_dirs[shop], settings, model_dir)
        )

    with started_together(
        request, test_report_gives_the_rows_worked_out_by_hand, run
    ) as futures:
        yield futures


def values_match(actual_row, expected_row):
    """Compare two rows value by value, allowing rounding error where a float is expected."""
    return all(
        (
            float(actual) == pytest.approx(expected)
            if actual and type(expected) is float
            else actual == expected
        )
        for actual, expected in zip(actual_row, expected_row, strict=True)
    )


@pytest.mark.parametrize(
    ("shop", "name"), [(s, name) for s in EXPECTED for name in EXPECTED[s]]
)
def test_report_gives_the_rows_worked_out_by_hand(request, outcomes, shop, name):
    actual = outcomes[request.node.name].result()
    expected = EXPECTED[shop][name]
    assert len(actual) == len(expected), actual
    assert [
        row for row in expected if not any(values_match(r, row) for r in actual)
    ] == [], actual
