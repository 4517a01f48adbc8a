"""Shared streaming infrastructure: sources with explicit schemas, checkpoints, exactly-once sinks.

Source records can arrive months late and must still be processed, so no job sets a watermark. State
is therefore unbounded; it is kept in RocksDB or in persisted tables, never on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstrata.session import COMPRESSION_CONF, SKEW_HANDLING_CONF, set_defaults
from shopstrata.sources.schemas import SCHEMAS
from shopstrata.sources.scratch import scratch_path, scratch_scope
from shopstrata.sources.versioned import MergedTable, VersionedTable

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream, using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. In a streaming query, ``current_timestamp`` is the batch
    timestamp, which stays the same when the batch is replayed.
    """
    timestamped = df.withColumn("_arrived", current_timestamp())
    flagged = timestamped.groupBy(*df.columns).agg(
        expr("min(_arrived) = max(_arrived) AS _is_new")
    )
    return flagged.where("_is_new").drop("_is_new")


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store checkpoints and tables under ``folder``.

    Args:
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the job
            processes all available data and terminates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        set_defaults(spark, SKEW_HANDLING_CONF | COMPRESSION_CONF | _STATE_STORE_CONF)
        self.spark, self.folder = spark, folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    @abstractmethod
    def start(self, *tables: DataFrame) -> Self:
        """Start the job's queries on its streaming and static inputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def wait(self) -> Self:
        """Block until the job terminates. If any query fails, stop the others and raise."""
        try:
            running = self._queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job. Any in-progress micro-batch is replayed on restart."""
        for query in self._queries:
            query.stop()
        self._queries = []

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def _merged_table(
        self, name: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/{name}", merge_fn)

    def _append(self, name: str, df: DataFrame) -> None:
        """Append a stream to a Parquet sink with exactly-once semantics."""
        writer = df.writeStream.format("parquet")
        self._start(name, writer.option("path", f"{self.folder}/{name}"))

    def _append_distinct(self, name: str, df: DataFrame) -> None:
        """Append a stream to Parquet, deduplicating rows across all micro-batches."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.write.parquet(self._batch_path(name, batch_id), mode="overwrite")

        self._start(
            name,
            deduplicate_stream(df)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch),
        )

    def _appended(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        keep: bool = False,
    ) -> None:
        """Pass each micro-batch to ``handler``, which must be idempotent for a given batch ID.

        Each batch is staged as Parquet and read back through the job's own session. Spark disables
        adaptive query execution (AQE) in stateful streaming queries; outside them, AQE can split
        skewed partitions and broadcast a small batch in joins with large tables. If ``keep`` is
        set, staged batches are retained in the ``name`` subdirectory.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                path = (
                    self._batch_path(name, batch_id)
                    if keep
                    else scratch_path(self.spark, "batch")
                )
                batch_df.write.parquet(path, mode="overwrite")
                handler(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)

        self._start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _batch_path(self, name: str, batch_id: int) -> str:
        """Return a batch's partition path. Replays overwrite it, which makes writes idempotent."""
        return f"{self.folder}/{name}/batch={batch_id}"

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        self._queries.append(writer.trigger(**self._trigger).start())
