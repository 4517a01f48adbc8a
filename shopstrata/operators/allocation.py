"""Pro rata allocation of monetary amounts, exact to the cent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, zeroifnull

from shopstrata.functions.numbers import to_money
from shopstrata.operators.ranking import magnitude_bucket, add_running_totals
from shopstrata.sources.scratch import materialize


def allocate(
    parts: DataFrame,
    amounts: DataFrame,
    group_col: str,
    part_col: str,
    weight: Column,
    output_col: str,
    group_attributes: DataFrame | None = None,
) -> DataFrame:
    """Allocate each group's ``amount`` across its parts using the largest remainder method.

    Shares are rounded down to whole cents. Leftover cents go one each to the parts with the largest
    remainders, with ties broken by lowest ``part_col``. A group's shares therefore sum to its
    amount, even if that amount is negative.

    Args:
        parts: Materialized DataFrame with one row per ``group_col`` and integer ``part_col``.
        amounts: At most one row per group. Groups without a row have nothing to allocate.
        weight: Non-null, non-negative monetary value. Groups with zero total weight split evenly.
        output_col: Name of the column to add with each part's share.
        group_attributes: One row per group to retain, with columns to add to its parts. Joining
            them here avoids an extra shuffle of the parts.
    """
    weighted_df = parts.withColumn("_weight", (weight * 100).cast("decimal(19,0)"))
    group_totals = (
        weighted_df.groupBy(group_col)
        .agg(F.sum("_weight").alias("_all"), count("*").alias("_parts"))
        .join(
            amounts.select(group_col, col("amount").alias("_amount")), group_col, "left"
        )
    )
    amount_cents = (to_money("_amount") * 100).cast("decimal(18,0)")
    joined_df = weighted_df.join(materialize(group_totals), group_col)
    columns = parts.columns
    if group_attributes is not None:
        joined_df = joined_df.join(group_attributes, group_col)
        columns = columns + group_attributes.drop(group_col).columns
    fractions = joined_df.withColumns(
        {
            "_dividend": amount_cents * expr("IF(_all > 0, _weight, 1)"),
            "_divisor": expr("IF(_all > 0, _all, _parts)"),
        }
    )
    floored_df = materialize(
        fractions.withColumn("_remainder", pmod("_dividend", "_divisor"))
        .withColumn("_cents", expr("(_dividend - _remainder) div _divisor"))
        .select(*columns, "_cents", "_remainder", "_divisor")
    )
    # Only parts with a remainder can be rounded up, so avoid shuffling the others again.
    is_exact = col("_remainder").eqNullSafe(0)
    adjustments = _select_parts_to_round_up(floored_df, group_col, part_col)
    adjusted_df = floored_df.where(~is_exact).join(
        adjustments, [group_col, part_col], "left"
    )
    share_cents = (col("_cents") + zeroifnull("_extra")).cast("decimal(18,0)")
    return adjusted_df.unionByName(
        floored_df.where(is_exact), allowMissingColumns=True
    ).select(*columns, to_money(share_cents / 100).alias(output_col))


def _select_parts_to_round_up(
    floored_df: DataFrame, group_col: str, part_col: str
) -> DataFrame:
    """Return the parts that receive an ``_extra`` cent.

    Ranks distinct remainders first, then the parts tied on each remainder. Both rankings are
    bucketed, so a skewed group is never sorted in a single task, even if all its weights are equal.
    """
    inexact_df = floored_df.where("_remainder > 0").withColumn(
        "_lack", expr("_divisor - _remainder")
    )
    remainder_groups = inexact_df.groupBy(group_col, "_lack", "_divisor").agg(
        count("*").alias("parts"), F.sum("_remainder").alias("rest")
    )
    sum_cols = {name: col(name) for name in ("parts", "rest")}
    eligible_remainders = (
        add_running_totals(
            remainder_groups,
            [group_col],
            ["_lack"],
            magnitude_bucket("_lack"),
            sum_cols,
        )
        .selectExpr(
            group_col, "_lack", "rest_total div _divisor - parts_before AS spare_cents"
        )
        .where("spare_cents > 0")
    )
    join_keys = [group_col, "_lack"]
    candidates = inexact_df.select(*join_keys, part_col).join(
        materialize(eligible_remainders), join_keys
    )
    ranked_df = add_running_totals(
        candidates, join_keys, [part_col], magnitude_bucket(part_col), {"ties": lit(1)}
    )
    return ranked_df.where("ties_before < spare_cents").selectExpr(
        group_col, part_col, "1 AS _extra"
    )
