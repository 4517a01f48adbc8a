"""Tests for RFM scoring and feature scaling."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata import DataError
from shopstrata.operators import rfm
from shopstrata.operators.boxcox import ValueCounts
from shopstrata.operators.scaling import Z_COLUMNS, fit_scaling
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.tables import create_local_dataframe
from tests.support import to_matrix, to_sorted_tuples

# (customer key, recency, frequency, monetary). Two customers tie on a recency bin edge; one is at the spend cap.
EIGHT_CUSTOMERS = [
    ("a", 1, 1, 50),
    ("b", 10, 1, 20),
    ("c", 30, 4, 400),
    ("d", 30, 1, 100),
    ("e", 90, 2, 1500),
    ("f", 200, 1, 10),
    ("g", 365, 1, 100),
    ("h", 500, 1, 75),
]


def measures(spark, customers):
    schema = f"{CUSTOMER} string, recency long, frequency long, monetary decimal(18,2)"
    return create_local_dataframe(
        spark, [(*row[:3], Decimal(row[3])) for row in customers], schema
    )


def test_score_assigns_rfm_segments_and_levels(spark):
    filtered_df = rfm.filter_by_spend_cap(
        measures(spark, [*EIGHT_CUSTOMERS, ("outlier", 5, 1, "1500.01")]), 1500
    )
    scores_df = rfm.score(filtered_df).require_distinct_edges().table
    assert to_sorted_tuples(
        scores_df.select(CUSTOMER, "rfm_segment", "rfm_score", "rfm_level")
    ) == [
        ("a", "311", 5, "Bronze"),
        ("b", "311", 5, "Bronze"),
        ("c", "333", 9, "Gold"),
        ("d", "312", 6, "Silver"),
        ("e", "233", 8, "Gold"),
        ("f", "121", 4, "Bronze"),
        ("g", "122", 5, "Bronze"),
        ("h", "132", 6, "Silver"),
    ]


def test_frequency_ties_are_broken_by_customer_key(spark):
    ranked = (
        rfm.rank_by_frequency(measures(spark, EIGHT_CUSTOMERS[::-1]))
        .orderBy("frequency_rank")
        .collect()
    )
    assert "".join(row[CUSTOMER] for row in ranked) == "abdfghec"
    assert [row.frequency_rank for row in ranked] == list(range(1, 9))
    assert [row.f for row in ranked] == [1, 1, 1, 2, 2, 3, 3, 3]


def test_one_time_buyers_are_binned_at_interpolated_ranks(spark):
    customers_df = spark.range(92_612).selectExpr(
        f"md5(string(id)) AS {CUSTOMER}",
        "id AS recency",
        "1L AS frequency",
        "id AS monetary",
    )
    scores = rfm.score(customers_df)
    assert scores.bins["frequency"].edges == pytest.approx(
        [1, 30_871.333, 61_741.667, 92_612]
    )
    assert to_sorted_tuples(scores.table.groupBy("f").count()) == [
        (1, 30_871),
        (2, 30_870),
        (3, 30_871),
    ]


@pytest.mark.parametrize("recencies", [(1, 1, 1, 2, 2, 3, 9), (4,)])
def test_duplicate_bin_edges_are_rejected(spark, recencies):
    customers_df = measures(
        spark, [(str(i), days, 1, i + 1) for i, days in enumerate(recencies)]
    )
    with pytest.raises(DataError, match="recency"):
        rfm.score(customers_df).require_distinct_edges()


def test_scaling_produces_standardized_features(spark):
    customers_df = measures(spark, [*EIGHT_CUSTOMERS, ("no spend", 3, 7, 0)])
    fit = fit_scaling(customers_df)
    features = to_matrix(
        fit.scaling.apply(customers_df).orderBy(CUSTOMER).toArrow(), Z_COLUMNS
    )

    assert (fit.scaling.boxcox_lambda, fit.customers, fit.set_aside) == (-3.3055, 8, 1)
    assert features[0] == pytest.approx([-2.005, -0.400, -0.576], abs=1e-3)
    assert features[4] == pytest.approx([0.322, 1.892, 1.618], abs=1e-3)
    assert features.mean(axis=0) == pytest.approx(0, abs=1e-12)
    assert features.std(axis=0) == pytest.approx(1)
    assert fit_scaling(customers_df.repartition(3)).scaling == fit.scaling
    with pytest.raises(DataError, match="monetary"):
        fit_scaling(customers_df, strict=True)


def test_constant_recency_scales_to_zero_but_constant_frequency_raises(spark):
    customers_df = measures(spark, [("a", 7, 1, 10), ("b", 7, 2, 20), ("c", 7, 1, 30)])
    features_df = fit_scaling(customers_df).scaling.apply(customers_df)
    assert to_sorted_tuples(features_df.select("z_recency")) == [(0.0,)] * 3
    with pytest.raises(DataError, match="frequency"):
        fit_scaling(customers_df.where("frequency = 1"))


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(2, 500), min_size=1, max_size=40), st.integers(1, 200))
def test_boxcox_exponent_locally_maximizes_log_likelihood(
    repeat_frequencies, one_time_buyer_count
):
    values = np.array(repeat_frequencies + [1] * one_time_buyer_count, dtype=float)

    def log_likelihood(exponent):
        transformed = (values**exponent - 1) / exponent if exponent else np.log(values)
        return (exponent - 1) * np.log(values).sum() - len(values) / 2 * np.log(
            transformed.var()
        )

    counts = ValueCounts.of(Counter(values))
    best_exponent = counts.best_exponent()
    assert counts.log_likelihood(best_exponent) == pytest.approx(
        log_likelihood(best_exponent)
    )
    assert log_likelihood(best_exponent) >= max(
        log_likelihood(best_exponent + step) for step in (-1, -0.001, 0.001, 1)
    )
