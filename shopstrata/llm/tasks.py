"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.llm.columns import AliasedTable, column, exclude_columns
from shopstrata.llm.ragged import split_by_budget
from shopstrata.session import SKEW_HANDLING_CONF, set_defaults

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 16
# Both the JVM and the Python worker hold each batch off-heap. Buffers grow by doubling and a batch
# is flushed only after exceeding the limit, so the limit is set well below a power of two.
_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20)}


def configure_session(spark: SparkSession) -> None:
    """Set skew handling and small batch defaults, and add this repo to the workers' PYTHONPATH."""
    set_defaults(spark, SKEW_HANDLING_CONF | _SMALL_BATCH_CONFIG)
    environment = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield sequences of columns in schema order."""
    configure_session(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    input_cols = df.columns

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch.rename_columns(input_cols) for batch in batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain freed buffers in later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # mapInArrow does not support column names that contain dots.
    return AliasedTable(df).rows.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Batches,
    col_name: str,
    slice_bytes: int = SLICE_BYTES,
    ordered: bool = False,
) -> Batches:
    """Split batches into slices with about ``slice_bytes`` of ``col_name``, keeping values whole.

    Unless ``ordered`` is set, rows in each batch are sorted by value length, so that a few long
    values do not add recursion steps to every slice.
    """
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[col_name]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        order = (
            np.arange(len(row_sizes))
            if ordered
            else np.argsort(row_sizes, kind="stable")
        )
        for row_slice in split_by_budget(row_sizes[order], slice_bytes):
            yield batch.take(order[row_slice])


def compute_columns(
    df: DataFrame,
    input_col: str,
    passthrough_cols: Sequence[str],
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the columns computed from ``input_col`` for each row.

    Other columns are not read. A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = exclude_columns(passthrough_cols, computed_schema.names)
    input_df = df.select(*map(column, dict.fromkeys([*passthrough_cols, input_col])))

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, input_col, slice_bytes):
            yield *batch.columns[: len(passthrough_cols)], *func(batch[input_col])

    return map_batches(
        input_df,
        process_partition,
        StructType(
            input_df.schema.fields[: len(passthrough_cols)] + computed_schema.fields
        ),
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())
