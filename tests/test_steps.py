"""Tests for the output written by individual pipeline steps."""

import json

import pytest

from shopstrata import DataError, Settings
from shopstrata.plans import steps
from shopstrata.sources.schemas import PURCHASED
from tests.support import get_physical_plan, written_plans


@pytest.mark.parametrize("step", [steps.prepare_sales, steps.label_sales])
def test_date_filter_is_pushed_down_and_wide_rows_are_joined_once(spark, odd_dir, step):
    with written_plans() as plans:
        plans.append(get_physical_plan(step(spark, odd_dir)))
    join_plans = [plan for plan in plans if "Join" in plan]
    assert (
        sum("seller_city" in plan and "product_volume" in plan for plan in join_plans)
        == 1
    )
    for plan in join_plans:
        assert f"GreaterThanOrEqual({PURCHASED},2017-01-01 00:00:00)" in plan
        assert f"LessThanOrEqual({PURCHASED},2018-08-31 00:00:00)" in plan


def test_filters_do_not_recompute_cluster_assignments(spark, odd_dir):
    with written_plans() as plans:
        steps.label_sales(spark, odd_dir)
    assignment_lines = [
        line for plan in plans for line in plan.splitlines() if "array_position" in line
    ]
    assert assignment_lines and not any(
        line.startswith("Condition") for line in assignment_lines
    )


def test_strict_mode_rejects_invalid_purchase_times_excluded_by_date_filter(
    spark, odd_dir
):
    with pytest.raises(DataError, match=PURCHASED):
        steps.prepare_sales(spark, odd_dir, Settings(strict=True))
