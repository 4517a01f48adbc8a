"""Launch a streaming job by name from directories of streaming and static inputs."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from shopstrata.sources.schemas import SCHEMAS
from shopstrata.sources.tables import read_tables
from shopstrata.streaming.customers import CustomerMeasures
from shopstrata.streaming.job import StreamJob, read_stream
from shopstrata.streaming.orders import DailyOrders, LabelledOrders, PurchaseSessions
from shopstrata.streaming.reviews import CleanReviews, UnreviewedDeliveries
from shopstrata.streaming.sales import SalesRows


class StreamSpec(NamedTuple):
    """A job class and the inputs to its ``start`` method: streaming tables, then static tables."""

    job: type[StreamJob]
    streams: tuple[str, ...]
    static: tuple[str, ...] = ()


STREAMS = {
    "daily_orders": StreamSpec(DailyOrders, ("shop_orders",)),
    "labelled_orders": StreamSpec(
        LabelledOrders, ("shop_orders",), ("shop_customers", "labels")
    ),
    "purchase_sessions": StreamSpec(
        PurchaseSessions, ("shop_orders",), ("shop_customers",)
    ),
    "customer_measures": StreamSpec(
        CustomerMeasures, ("order_payments",), ("shop_orders", "shop_customers")
    ),
    "sales_rows": StreamSpec(
        SalesRows,
        ("shop_orders", "order_items", "order_payments"),
        ("products", "category_translation"),
    ),
    "clean_reviews": StreamSpec(CleanReviews, ("order_reviews",)),
    "unreviewed_deliveries": StreamSpec(
        UnreviewedDeliveries, ("shop_orders", "order_reviews")
    ),
}


def start_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    landing_dir: str,
    job_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Start a job registered in ``STREAMS``, or resume it from its checkpoints in ``job_dir``.

    Args:
        data_dir: Directory containing each static table as ``<table>.parquet``. The ``labels``
            table is the output of ``assign_segments``.
        landing_dir: Directory with one subdirectory of incoming Parquet files per streaming table.
    """
    spec = STREAMS[name]
    tables = read_tables(spark, data_dir)
    stream_dfs = (
        read_stream(spark, f"{landing_dir}/{table}", table) for table in spec.streams
    )
    static_dfs = (
        (
            tables[table]
            if table in SCHEMAS
            else spark.read.parquet(f"{data_dir}/{table}.parquet")
        )
        for table in spec.static
    )
    return spec.job(spark, job_dir, interval).start(*stream_dfs, *static_dfs)
