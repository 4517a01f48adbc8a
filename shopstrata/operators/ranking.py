"""Exact per-group ranks and quantiles for any number and size of groups.

A window partitioned only by group would send a skewed group to a single task. Instead, each row is
assigned a *block*, a coarse integer bucket that is non-decreasing in the sort order. Block totals
use partial aggregation, a window over those totals gives each block's offset, and rows are only
sorted within a block. Group columns must not be null.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    expr,
    floor,
    from_json,
    get,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from shopstrata.functions.numbers import uniform_draw
from shopstrata.sources.scratch import materialize

_BLOCKS_PER_LOG_UNIT = 256
_MIN_KEY_RANGES, _MAX_KEY_RANGES = 64, 16_384


def magnitude_bucket(column: str | Column) -> Column:
    """Map a number to a log-scale block about 0.4% wide; 64-bit integers span under 23,000."""
    return floor(signum(column) * log1p(F.abs(column)) * _BLOCKS_PER_LOG_UNIT)


@dataclass(frozen=True)
class KeyRanges:
    """Partitions a string key into similarly sized ranges to distribute rows tied on a count."""

    pivots: tuple[str, ...]

    @classmethod
    def sample(
        cls, df: DataFrame, key: Column, n_ranges: int | None = None
    ) -> "KeyRanges":
        """Sample about ``n_ranges`` pivots, defaulting to a few per shuffle partition.

        Pivots only affect load balancing, never the resulting ranks.
        """
        if n_ranges is None:
            n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            n_ranges = min(max(4 * n_partitions, _MIN_KEY_RANGES), _MAX_KEY_RANGES)
        sampled_df = df.where(uniform_draw(*df.columns) * df.count() < n_ranges)
        pivots = sampled_df.select(key).limit(2 * n_ranges).collect()
        return cls(tuple(sorted({pivot for (pivot,) in pivots})))

    def block(self, count: Column, key: Column) -> Column:
        """Return the block for an (integer ``count``, ``key``) pair by binary search on pivots."""
        pivots = from_json(lit(json.dumps(self.pivots)), "array<string>")
        steps = [2**bit for bit in reversed(range(len(self.pivots).bit_length() or 1))]
        range_index = aggregate(
            lit(steps),
            lit(0),
            lambda acc, step: when(
                get(pivots, acc + step - 1) <= key, acc + step
            ).otherwise(acc),
        )
        return count.cast("bigint") * (len(self.pivots) + 1) + range_index


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each amount.

    These hold the sum over the group's preceding rows and over the whole group, respectively.
    ``order_by`` must be unique within a group, so aggregate ties first.
    """
    bucketed_df = df.withColumn("_block", block)
    block_keys = [*group_by, "_block"]
    block_window = _cumulative_window(block_keys, *order_by)
    preceding_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(amount).over(block_window)
        - amount
        for name, amount in amounts.items()
    }
    offsets_df = _compute_block_offsets(bucketed_df, group_by, amounts).drop(
        *(f"{name}_inside" for name in amounts)
    )
    return (
        bucketed_df.join(offsets_df, block_keys)
        .withColumns(preceding_sums)
        .drop("_block")
    )


def values_at(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    block: Column,
    positions: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with ``rows_total`` and the sorted value at each named position.

    Positions are zero-based expressions over ``rows_total``. Each row counts ``weight`` times.
    ``df`` is scanned twice, but only blocks containing a requested position are shuffled.
    """
    weighted_df = df.select(
        *group_by,
        value.alias("_value"),
        block.alias("_block"),
        (col(weight) if weight else lit(1)).alias("_weight"),
    )
    block_start = col("rows_before")
    block_end = expr("rows_before + rows_inside - 1")
    target_blocks_df = _compute_block_offsets(
        weighted_df, group_by, {"rows": col("_weight")}
    ).where(
        reduce(
            or_,
            (
                position.between(block_start, block_end)
                for position in positions.values()
            ),
        )
    )
    candidates_df = (
        weighted_df.join(materialize(target_blocks_df), [*group_by, "_block"])
        .groupBy(*group_by, "_block", "rows_before", "rows_total", "_value")
        .agg(F.sum("_weight").alias("_weight"))
        .repartition(*group_by)
    )
    cumulative_weight = block_start + F.sum("_weight").over(
        _cumulative_window([*group_by, "_block"], "_value")
    )
    agg_exprs = (
        F.min(when(col("_reached") > position, col("_value"))).alias(name)
        for name, position in positions.items()
    )
    return (
        candidates_df.withColumn("_reached", cumulative_weight)
        .groupBy(*group_by, "rows_total")
        .agg(*agg_exprs)
    )


def compute_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles, one row per group with a non-null value.

    Unlike ``percentile``, this never collects a group's values into one buffer. ``df`` is scanned
    twice, so it should be materialized.
    """
    exact_positions = {
        name: expr(f"{probability}D * (rows_total - 1)")
        for name, probability in probabilities.items()
    }
    positions = {
        f"{name}_below": floor(position) for name, position in exact_positions.items()
    }
    positions |= {
        f"{name}_above": ceil(position) for name, position in exact_positions.items()
    }
    bounds_df = values_at(
        df.where(isnotnull(value_column)),
        group_by,
        col(value_column).cast("double"),
        magnitude_bucket(value_column),
        positions,
        weight,
    )

    def interpolate(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (exact_positions[name] % 1)
        )

    return bounds_df.select(
        *group_by, *(interpolate(name).alias(name) for name in probabilities)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def _compute_block_offsets(
    df: DataFrame, group_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum each amount within each block, over its preceding blocks and over its whole group."""
    block_sums_df = df.groupBy(*group_by, "_block").agg(
        *(F.sum(amount).alias(f"{name}_inside") for name, amount in amounts.items())
    )
    running_window = _cumulative_window(group_by, "_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {}
    for name in amounts:
        block_sum = col(f"{name}_inside")
        offsets[f"{name}_before"] = F.sum(block_sum).over(running_window) - block_sum
        offsets[f"{name}_total"] = F.sum(block_sum).over(group_window)
    return block_sums_df.withColumns(offsets)


def _cumulative_window(partition_by: Sequence[str], *order_by: str) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
