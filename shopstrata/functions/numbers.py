"""Column expressions for monetary amounts, proportions and deterministic sampling."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: str | Column) -> Column:
    """Cast an amount to the decimal money type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def money_sum(amount: str | Column) -> Column:
    """Sum a money column, defaulting to 0. Decimals keep the sum independent of row order."""
    return to_money(F.sum(amount))


def uniform_draw(*columns: str, seed: int = 0) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2**53


def share_of_total(amount: str, *partition_by: str) -> Column:
    """Return each row's share of its ``partition_by`` group total, or null if the total is 0.

    Each window partition is processed by a single task, so use this on report tables that are
    already aggregated to a few rows per group.
    """
    total = F.sum(amount).over(Window.partitionBy(*partition_by))
    return try_divide(col(amount).cast("double"), total.cast("double"))
