"""Store orders by purchase month so late-arriving data rewrites only the affected partitions."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from shopstrata.operators.purchases import purchase_month
from shopstrata.sources.schemas import SCHEMAS
from shopstrata.sources.scratch import materialize
from shopstrata.sources.storage import Folder, Journal, OwnedFolder

_ORDER_COLUMNS = SCHEMAS["shop_orders"].names
_ADDED_FIELDS = (
    StructField("load", StringType()),
    StructField("month_order", StringType()),
)
_SCHEMA = StructType([*SCHEMAS["shop_orders"], *_ADDED_FIELDS])


class MonthlyOrderStore:
    """A Parquet table of full order records, partitioned by ``month_order``.

    Orders without a valid purchase time go to the ``unknown`` partition. Purchase times are assumed
    to be immutable, so each order is looked up only in its own partition.

    Partition overwrites are not atomic, so new partitions are staged and journaled first. If an
    overwrite is interrupted, ``read`` uses the staged data and the next load completes it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rewrites = Journal(spark, self._folder.child("_rewrites"))

    def read(self) -> DataFrame:
        """Return the stored orders, each with the ``load`` that last modified it."""
        if not self._folder.exists("."):
            return self._spark.createDataFrame([], _SCHEMA).limit(0)
        stored_df = self._spark.read.schema(_SCHEMA).parquet(self._folder.path)
        if pending_rewrite := self._rewrites.current():
            unaffected_df = stored_df.where(
                ~col("month_order").isin(pending_rewrite["months"])
            )
            return unaffected_df.unionByName(self._staged(pending_rewrite))
        return stored_df

    def apply(self, load_id: str, orders: DataFrame) -> list[str]:
        """Upsert orders and return the months whose partitions were rewritten."""
        self._finish_rewrite()
        source_df = orders.select(*_ORDER_COLUMNS, purchase_month())
        target_df = self.read().where(
            col("month_order").isin(_collect_months(source_df))
        )
        changed_df = materialize(source_df.subtract(target_df.drop("load")))
        months = _collect_months(changed_df)
        if months:
            unchanged_df = target_df.where(col("month_order").isin(months)).join(
                changed_df, "order_id", "anti"
            )
            merged_df = unchanged_df.unionByName(
                changed_df.withColumn("load", lit(load_id))
            )
            staging_dir = OwnedFolder(
                self._spark, self._folder.child("_staged"), "months"
            )
            merged_df.write.parquet(staging_dir.path, mode="append")
            self._rewrites.append({"folder": staging_dir.name, "months": months})
            self._finish_rewrite()
            staging_dir.remove()
        return months

    def _staged(self, rewrite: dict[str, Any]) -> DataFrame:
        path = self._folder.child(f"_staged/{rewrite['folder']}")
        return self._spark.read.schema(_SCHEMA).parquet(path)

    def _finish_rewrite(self) -> None:
        """Commit any pending partition rewrite and mark it complete with an empty journal entry."""
        if pending_rewrite := self._rewrites.current():
            self._replace_months(self._staged(pending_rewrite))
            self._rewrites.append({})

    def _replace_months(self, df: DataFrame) -> None:
        # Rebalance to avoid small files while still splitting oversized partitions.
        writer = df.hint("rebalance", "month_order").write.partitionBy("month_order")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder.path, mode="overwrite")


def _collect_months(orders: DataFrame) -> list[str]:
    return sorted(
        row.month_order for row in orders.select("month_order").distinct().collect()
    )
