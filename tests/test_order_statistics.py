"""Tests for exact ranks, quantiles, bins and samples, using an in-memory sort as the reference."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shopstrata.operators.binning import bin_within_groups, compute_exact_bins
from shopstrata.operators.ranking import (
    KeyRanges,
    magnitude_bucket,
    compute_quantiles,
    add_running_totals,
    top_n_per_group,
)
from shopstrata.operators.selection import Histograms, Series, sample_exactly
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, reference_bins, to_sorted_tuples


@pytest.fixture(scope="module")
def rows():
    """Return rows with skewed group sizes, ties, near ties, extreme values and Unicode keys."""
    rng = random.Random(1)

    def generate_value():
        near_tie = 1000 + rng.random() / 1e6
        return rng.choice(
            (0.0, 7.5, rng.gauss(0, 100), near_tie, rng.uniform(-1e15, 1e15))
        )

    groups = ["hot"] * 900 + [
        f"size {size}" for size in (1, 2, 3, 4, 8, 50) for _ in range(size)
    ]
    return [
        (
            group,
            rng.choice("aBé🙂 ") + str(i),
            generate_value(),
            rng.choice((1, 1, 1, 4)),
        )
        for i, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return materialize(
        create_local_dataframe(
            spark, rows, "team string, id string, x double, times long"
        )
    )


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups.items()


def test_selection_returns_value_at_sorted_position(rows, table):
    series = {"plain": Series(col("x")), "keyed": Series(col("x"), col("id"))}
    sorted_pairs = sorted((x, key) for _, key, x, weight in rows for _ in range(weight))
    positions = [*range(0, len(sorted_pairs), 97), len(sorted_pairs) - 1]
    actual = Histograms(table, series, "times").values_at(
        dict.fromkeys(series, positions)
    )
    for position in positions:
        assert actual["plain"][position].low == sorted_pairs[position][0]
        assert (
            actual["keyed"][position].low,
            actual["keyed"][position].first_key,
        ) == sorted_pairs[position]


def test_selection_bounds_collected_buckets_with_many_ties(spark):
    tied_df = spark.range(200_000).selectExpr(
        "1 AS x", "concat('customer-', md5(string(id))) AS id"
    )
    histograms = Histograms(tied_df, {"x": Series(col("x"), col("id"))})
    cutoff = histograms.values_at({"x": [66_666]})["x"][66_666]
    assert tied_df.where(col("id") < cutoff.first_key).count() == 66_666
    assert len(histograms.buckets("x")) < 10_000


def test_grouped_quantiles_are_exact(rows, table):
    probabilities = {"least": 0.0, "median": 0.5, "tail": 0.9, "most": 1.0}
    actual = to_sorted_tuples(
        compute_quantiles(table, ["team"], "x", probabilities, "times")
    )
    for (team, *values), (group, team_rows) in zip(
        actual, sorted(group_rows(rows)), strict=True
    ):
        expanded_values = [x for *_, x, weight in team_rows for _ in range(weight)]
        assert team == group
        assert values == pytest.approx(
            np.quantile(expanded_values, list(probabilities.values())), rel=1e-12
        )


def test_running_totals_match_reference_cumulative_sum(table):
    counts_df = materialize(table.groupBy("team", "x").count())
    result_df = add_running_totals(
        counts_df, ["team"], ["x"], magnitude_bucket("x"), {"n": col("count")}
    )
    expected = [
        (group, x, running_total - count, sum(row[2] for row in team_rows))
        for group, team_rows in group_rows(sorted(counts_df.collect()))
        for (_, x, count), running_total in zip(
            team_rows, accumulate(row[2] for row in team_rows), strict=True
        )
    ]
    assert (
        sorted(result_df.select("team", "x", "n_before", "n_total").collect())
        == expected
    )


@pytest.mark.parametrize("bins", [3, 5])
def test_bins_match_rank_based_reference(rows, table, bins):
    series = {"by_x": Series(col("x")), "by_pair": Series(col("times"), col("id"))}

    def compute_expected_bins(input_rows):
        by_x = reference_bins([x for _, _, x, _ in input_rows], bins)
        by_pair = reference_bins(
            [(weight, key) for _, key, _, weight in input_rows], bins
        )
        return list(zip([row[1] for row in input_rows], by_x, by_pair, strict=True))

    exact_bins = compute_exact_bins(table, series, bins)
    global_bins_df = table.select(
        "id", *(exact_bins[name].number(spec) for name, spec in series.items())
    )
    assert to_sorted_tuples(global_bins_df) == sorted(compute_expected_bins(rows))
    edges = np.quantile([x for _, _, x, _ in rows], np.linspace(0, 1, bins + 1))
    assert exact_bins["by_x"].edges == pytest.approx(edges)

    group_bins_df = bin_within_groups(table, ["team"], series, bins).select(
        "id", *series
    )
    assert to_sorted_tuples(group_bins_df) == sorted(
        row
        for _, team_rows in group_rows(rows)
        for row in compute_expected_bins(team_rows)
    )


def test_key_ranges_split_tied_rows_into_balanced_blocks(spark):
    tied_df = spark.range(20_000).selectExpr("concat('same long prefix ', id) AS id")
    block = KeyRanges.sample(tied_df, col("id")).block(lit(1), col("id"))
    blocks = [block for _, block in to_sorted_tuples(tied_df.select("id", block))]
    assert blocks == sorted(blocks)
    assert np.bincount(blocks).max() < 3000


def test_sample_has_exact_size_and_is_independent_of_partitioning(table):
    sample_df = sample_exactly(table, "id", lambda total: total // 10, seed=1)
    repartitioned_sample_df = sample_exactly(
        table.repartition(5), "id", lambda total: total // 10, seed=1
    )
    assert sample_df.count() == table.count() // 10
    assert_same_rows(sample_df, repartitioned_sample_df)
    assert sample_exactly(table, "id", lambda _: 10**6, seed=1).count() == table.count()


def test_top_n_per_group_limits_rows_before_shuffle(table, capsys):
    top_n_per_group(table, ["team"], ["x", "id"], 3, "place").explain()
    limits = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "WindowGroupLimit" in line
    ]
    assert limits[-1].endswith("Partial")
