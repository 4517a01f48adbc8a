"""Build sales rows by incrementally joining the order, item and payment streams."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce
from math import prod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    unix_millis,
)

from shopstrata.functions.ids import pack_ids, unpack_ids
from shopstrata.functions.times import parse_time
from shopstrata.sources.schemas import CATEGORY, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.sources.storage import Folder
from shopstrata.streaming.job import StreamJob

_PART_COLUMNS = {
    "order": ("order_id", "customer_id", "purchased_at"),
    "item": ("order_id", "order_item_id", "product_id", "price"),
    "payment": ("order_id", "payment_sequential", "payment_value"),
}
_SALES_COLUMNS = (
    "order_id",
    "order_item_id",
    "payment_sequential",
    "customer_id",
    "purchased_at",
    "product_id",
    CATEGORY,
    "price",
    "payment_value",
)
# Maximum joined rows, counting duplicates, that a single task may produce for one order.
_SMALL_ORDER_THRESHOLD = 10_000


class SalesRows(StreamJob):
    """Emits each (order, item, payment) combination once, when all three records have arrived.

    A matching record can arrive at any time, so no record can be evicted. A stream-stream join
    would keep them all in the state store, where a skewed order cannot be split across tasks.
    Records are persisted as narrow Parquet files instead, and the state holds only each order's
    first-seen time and its count per record type. A micro-batch therefore joins only those of its
    orders that have all three types, and skips the batches before any of them first appeared.
    """

    def start(
        self,
        orders: DataFrame,
        items: DataFrame,
        payments: DataFrame,
        products: DataFrame,
        translation: DataFrame,
    ) -> Self:
        """Start the join. Duplicates are ignored; ``products`` and ``translation`` are static."""
        catalogue = products.join(translation, "product_category_name")
        catalogue = materialize(pack_ids(catalogue.select("product_id", CATEGORY)))
        streams = (
            orders.withColumn("purchased_at", parse_time(PURCHASED)),
            items,
            payments,
        )
        tagged = (
            pack_ids(df.select(lit(kind).alias("kind"), *columns))
            for df, (kind, columns) in zip(streams, _PART_COLUMNS.items(), strict=True)
        )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        records = reduce(union, tagged).withColumn(
            "seen", unix_millis(current_timestamp())
        )
        counts = (
            count_if(col("kind") == kind).cast("double") for kind in _PART_COLUMNS
        )
        order_state = records.groupBy("order_id").agg(
            F.min("seen").alias("first_seen"), prod(counts).alias("combinations")
        )
        joinable_orders = order_state.where(col("combinations") > 0)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_matches = self._completed(batch_df, batch_id)
            sales = unpack_ids(
                new_matches.join(catalogue, "product_id").select(*_SALES_COLUMNS)
            )
            sales.write.parquet(self._batch_path("sales", batch_id), mode="overwrite")

        self._each_batch(
            "parts", union(records, joinable_orders), write_batch, "update", keep=True
        )
        return self

    def result(self) -> DataFrame:
        """Return one row per (order, item, payment) combination processed so far."""
        return self._appended("sales").drop("batch")

    def _first_needed(self, batch_df: DataFrame, batch_id: int) -> int:
        """Record this batch's timestamp and return the earliest batch ID that its join needs."""
        batch_time, since = batch_df.agg(F.max("seen"), F.min("first_seen")).first()
        batch_log = Folder(self.spark, f"{self.folder}/batch-times")

        def read_time(past_batch_id: int) -> int:
            return (
                batch_log.read_json(f"{past_batch_id}.json")
                if past_batch_id >= 0
                else 0
            )

        if not batch_log.exists(f"{batch_id}.json"):
            # Keep timestamps monotonic for binary search, even if the clock moves backwards.
            batch_log.create_json(
                f"{batch_id}.json", max(batch_time or 0, read_time(batch_id - 1))
            )
        return (
            batch_id
            if since is None
            else bisect_left(range(batch_id), since, key=read_time)
        )

    def _completed(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the joined rows whose last record first arrived in this batch, with packed IDs."""
        batch_ids = range(self._first_needed(batch_df, batch_id), batch_id + 1)
        reader = self.spark.read.schema(batch_df.schema).option(
            "basePath", f"{self.folder}/parts"
        )
        records = reader.parquet(*(self._batch_path("parts", i) for i in batch_ids))
        is_small = col("combinations") <= _SMALL_ORDER_THRESHOLD
        small_df = batch_df.where(is_small)
        skewed_df = batch_df.where(~is_small)

        # The semi join, deduplication and final join share a single shuffle on order_id.
        joined = _combine(*_deduplicate_parts(records, small_df))
        if not skewed_df.isEmpty():
            # Materializing forces a new shuffle, which lets AQE split a skewed order across tasks.
            joined = joined.union(
                _combine(*map(materialize, _deduplicate_parts(records, skewed_df)))
            )
        return joined.where(greatest(*_PART_COLUMNS) == batch_id)


def _deduplicate_parts(records: DataFrame, orders: DataFrame) -> Iterator[DataFrame]:
    """Yield the deduplicated records of the given orders, one DataFrame per record type.

    Each record's earliest batch ID is stored in a column named after its type.
    """
    for kind, columns in _PART_COLUMNS.items():
        df = records.where(col("kind") == kind).select(*columns, "batch")
        matched = df.join(orders.select("order_id"), "order_id", "left_semi")
        yield matched.groupBy(*columns).agg(F.min("batch").alias(kind))


def _combine(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    # Items or payments can be skewed on order_id. Joining them first lets AQE split the partition.
    return items.join(payments, "order_id").join(orders, "order_id")
