"""Maintain one current score row per customer instead of appending a full snapshot per run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from shopstrata.plans.segmentation import Segmentation
from shopstrata.session import map_concurrently
from shopstrata.settings import DEFAULTS, Settings
from shopstrata.sources.schemas import CUSTOMER
from shopstrata.sources.scratch import scratch_path
from shopstrata.sources.versioned import BatchId, VersionedTable

VALUE_COLUMNS = ("frequency", "monetary", "rfm_segment", "rfm_level")


def merge_scores(
    table: VersionedTable, batch_id: BatchId, scores: DataFrame
) -> DataFrame:
    """Atomically merge a run's scores into the table and return the change for each customer.

    Each run scores every customer, so writing its rows as the next version is equivalent to
    applying its inserts, updates and deletes. ``action`` is inserted, updated, deleted or unchanged.
    """
    source_df = scores.select(CUSTOMER, *VALUE_COLUMNS)
    previous_df = table.read() if table.exists() else source_df.limit(0)
    table.update(batch_id, lambda _: source_df)

    old_df = previous_df.select(CUSTOMER, struct(*VALUE_COLUMNS).alias("old"))
    new_df = table.read().select(CUSTOMER, struct(*VALUE_COLUMNS).alias("new"))
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(expr("old <=> new"), "unchanged")
        .otherwise("updated")
    )
    return old_df.join(new_df, CUSTOMER, "full").select(
        CUSTOMER,
        action.alias("action"),
        col("old.rfm_level").alias("old_level"),
        "new.*",
    )


def upsert_customer_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    since: datetime | None = None,
) -> DataFrame:
    """Merge the current scores into the scores as of ``since`` and return the changes.

    ``since`` defaults to the start of the window's last month.
    """
    previous_scores, current_scores = map_concurrently(
        spark,
        lambda run_settings: Segmentation.read(spark, data_dir, run_settings).scores,
        [settings.until(since), settings],
    )
    table = VersionedTable(spark, scratch_path(spark, "current-scores"))
    merge_scores(table, "earlier", previous_scores)
    return merge_scores(table, "current", current_scores)
