"""Threshold rules that approximate a label column: a shallow Gini decision tree with exact splits.

Each level counts the labels per rule, measure and value. Running totals of those counts score every
possible threshold without binning or sampling, and only each rule's best split is collected.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from shopstrata.operators.ranking import magnitude_bucket, add_running_totals
from shopstrata.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """Optional exclusive lower (``above``) and inclusive upper (``upto``) bounds on measures.

    Attributes:
        counts: The number of matching rows per label.
    """

    counts: tuple[int, ...]
    above: Mapping[str, float] = field(default_factory=dict)
    upto: Mapping[str, float] = field(default_factory=dict)

    @property
    def label(self) -> int:
        """The most frequent label, with ties broken by the lowest label."""
        return self.counts.index(max(self.counts))

    def holds(self) -> Column:
        """Return a predicate for the rows that satisfy the rule."""
        conditions = [col(name) > bound for name, bound in self.above.items()]
        conditions += [col(name) <= bound for name, bound in self.upto.items()]
        return reduce(and_, conditions, lit(True))

    def split(
        self, measure: str, threshold: float, left: tuple[int, ...]
    ) -> tuple["Rule", "Rule"]:
        """Split into two child rules at a threshold, given the ``left`` child's label counts."""
        right = tuple(
            total - count for total, count in zip(self.counts, left, strict=True)
        )
        return (
            replace(self, counts=left, upto={**self.upto, measure: threshold}),
            replace(self, counts=right, above={**self.above, measure: threshold}),
        )


def fit_decision_rules(
    df: DataFrame, steps: Mapping[str, float], label_col: str, depth: int
) -> list[Rule]:
    """Fit at most ``2 ** depth`` mutually exclusive, exhaustive rules, or none for empty input.

    Every rule matches at least one row, and sibling leaves that predict the same label are merged.

    Args:
        steps: The step size of each measure, whose values are multiples of it. Thresholds lie half
            a step above a value, so rounding cannot move a row across one.
        label_col: A low-cardinality column of zero-based integer labels.
    """
    measures = (col(name).cast("double") for name in steps)
    points = materialize(df.select(*measures, col(label_col).alias("label")))
    label_counts = dict(points.groupBy("label").count().collect())
    if not label_counts:
        return []

    # Node n has the children 2n and 2n + 1.
    tree = {
        1: Rule(
            tuple(label_counts.get(label, 0) for label in range(max(label_counts) + 1))
        )
    }
    for level in range(depth):
        impure = {
            n: r
            for n, r in tree.items()
            if n >= 2 ** level and max(r.counts) < sum(r.counts)
        }
        for node, measure, value, left in (
            _find_best_splits(points, impure) if impure else ()
        ):
            threshold = round(value + steps[measure] / 2, 9)
            tree[2 * node], tree[2 * node + 1] = tree[node].split(
                measure, threshold, tuple(left)
            )

    def get_leaves(node: int) -> list[Rule]:
        leaves = (
            get_leaves(2 * node) + get_leaves(2 * node + 1) if 2 * node in tree else []
        )
        return leaves if len({rule.label for rule in leaves}) > 1 else [tree[node]]

    return get_leaves(1)


def _find_best_splits(points: DataFrame, rules: Mapping[int, Rule]) -> list[Row]:
    """Return each splittable node's best measure and its left side's max value and label counts."""
    count_cols = [
        f"label{label}" for label in range(len(next(iter(rules.values())).counts))
    ]
    node = coalesce(*(when(rule.holds(), node_id) for node_id, rule in rules.items()))
    counts = (
        points.withColumn("node", node)
        .where(isnotnull("node"))
        .unpivot(["node", "label"], None, "measure", "value")
        .groupBy("node", "measure", "value")
        .agg(
            *(
                count_if(col("label") == n).alias(name)
                for n, name in enumerate(count_cols)
            )
        )
    )
    amounts = {name: col(name) for name in count_cols}
    splits = add_running_totals(
        counts, ["node", "measure"], ["value"], magnitude_bucket("value"), amounts
    )
    left = [col(f"{name}_before") + col(name) for name in count_cols]
    right = [
        col(f"{name}_total") - count
        for name, count in zip(count_cols, left, strict=True)
    ]

    def weighted_purity(label_counts: list[Column]) -> Column:
        return sum(F.pow(count, 2) for count in label_counts) / sum(label_counts)

    impurity = -(weighted_purity(left) + weighted_purity(right))
    best = F.min(struct(impurity, "measure", "value", array(*left).alias("lower")))
    best_splits = splits.where(sum(right) > 0).groupBy("node").agg(best.alias("best"))
    return best_splits.select(
        "node", "best.measure", "best.value", "best.lower"
    ).collect()
