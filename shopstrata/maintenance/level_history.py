"""Track each customer's RFM level as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from shopstrata.functions.times import month_number, month_start
from shopstrata.operators.snapshots import monthly_scores, snapshot_months
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.scratch import scratch_path
from shopstrata.sources.tables import read_tables
from shopstrata.sources.versioned import VersionedTable


def initialize_history(
    history: VersionedTable, levels: DataFrame, last_month: int
) -> bool:
    """Backfill the history from monthly ``levels`` through ``last_month`` (a ``month_number``)."""
    # Gaps and islands: month minus row number is constant for consecutive months at one level.
    row_number = F.row_number().over(
        Window.partitionBy(CUSTOMER, "rfm_level").orderBy("month")
    )
    islands = (
        levels.where(col("month") <= last_month)
        .withColumn("run", col("month") - row_number)
        .groupBy(CUSTOMER, "rfm_level", "run")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    periods = islands.select(
        *_period_columns(col("rfm_level"), col("first"), col("last"), last_month)
    )
    return history.update(last_month, lambda _: periods)


def merge_snapshot(history: VersionedTable, month: int, levels: DataFrame) -> bool:
    """Atomically merge the next monthly snapshot, extending, closing and opening validity periods.

    Returns:
        False if the history already includes that month.

    Raises:
        ValueError: If the history is not up to date through the previous month.
    """
    if history.position() < month - 1:
        raise ValueError("the history must first be brought up to the month before")

    def apply_snapshot(history_df: DataFrame) -> DataFrame:
        snapshot_df = levels.select(CUSTOMER, col("rfm_level").alias("new_level"))
        joined_df = history_df.where("is_current").join(snapshot_df, CUSTOMER, "full")
        is_unchanged = expr("rfm_level <=> new_level")
        current_month = lit(month)
        last_month = when(is_unchanged, current_month).otherwise(current_month - 1)
        updated_period = struct(
            *_period_columns(
                col("rfm_level"), month_number("valid_from"), last_month, month
            )
        )
        new_period = struct(
            *_period_columns(
                when(~is_unchanged, col("new_level")),
                current_month,
                current_month,
                month,
            )
        )
        updates_df = joined_df.select(inline(array(updated_period, new_period))).where(
            "rfm_level IS NOT NULL"
        )
        return history_df.where("NOT is_current").unionByName(updates_df)

    return history.update(month, apply_snapshot)


def customer_level_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Update the history at ``output`` through the window's last snapshot and return it.

    If it is missing or more than a month behind, it is first rebuilt through the previous month.
    """
    levels = monthly_scores(read_tables(spark, data_dir), settings)
    month = snapshot_months(settings)[-1]
    history = VersionedTable(spark, output or scratch_path(spark, "level-history"))
    initialize_history(history, levels, month - 1)
    merge_snapshot(history, month, levels.where(col("month") == month))
    return history.read()


def _period_columns(
    level: Column, first_month: Column, last_month: Column, current_month: int
) -> list[Column]:
    """Build the SCD2 columns for the period from ``first_month`` through ``last_month``."""
    return [
        col(CUSTOMER),
        month_start(first_month).alias("valid_from"),
        when(last_month < current_month, month_start(last_month + 1)).alias("valid_to"),
        level.alias("rfm_level"),
        (last_month - first_month + 1).cast("bigint").alias("snapshots"),
        (last_month == current_month).alias("is_current"),
    ]
