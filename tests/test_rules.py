"""Tests for decision rules, with a single-node Gini decision tree as the reference."""

from itertools import product

import numpy as np
import pytest

from shopstrata.operators.rfm import MEASURES
from shopstrata.operators.rules import Rule, fit_decision_rules
from shopstrata.reports.clusters import cluster_rules
from shopstrata.sources.tables import create_local_dataframe


def reference_tree_correct_count(points, labels, depth):
    def weighted_purity(mask):
        return (np.bincount(labels[mask]) ** 2).sum() / mask.sum()

    split_masks = [
        column <= threshold
        for column in points.T
        for threshold in np.unique(column)[:-1]
    ]
    if not depth or not split_masks:
        return np.bincount(labels).max()
    best_split = max(
        split_masks, key=lambda mask: weighted_purity(mask) + weighted_purity(~mask)
    )
    return sum(
        reference_tree_correct_count(points[mask], labels[mask], depth - 1)
        for mask in (best_split, ~best_split)
    )


def holds(rule, points):
    lower_bounds, upper_bounds = np.array(rule[1:7], float).reshape(-1, 2).T
    return ~((points <= lower_bounds) | (points > upper_bounds)).any(axis=1)


@pytest.mark.parametrize(
    ("rows", "rules"),
    [
        ([], []),
        ([(1, 1), (2, 1)], [Rule((0, 2))]),
        ([(1, 0), (1, 1)], [Rule((1, 1))]),
        ([(1, 0), (2, 0), (2, 0), (2, 1)], [Rule((3, 1))]),
        (
            [(1, 0), (7, 1)],
            [Rule((1, 0), upto={"days": 1.5}), Rule((0, 1), above={"days": 1.5})],
        ),
    ],
)
def test_keeps_only_splits_that_change_predicted_label(spark, rows, rules):
    assert (
        fit_decision_rules(
            create_local_dataframe(spark, rows, "days int, k int"), {"days": 1}, "k", 3
        )
        == rules
    )
