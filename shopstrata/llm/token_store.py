"""Store a corpus as a single stream of token ids, bit-packed at the minimum width.

A store is a directory with two entries:

``blocks``
    Parquet rows, each with the packed ``payload`` of consecutive documents, their ``doc_ids`` and
    ``lengths``, and the block's token ``offset`` and ``stop`` within its ``shard``. Parquet is only
    the container: it provides atomic task commits and statistics for data skipping.
``manifest.json``
    The bit width and each shard's offset in the stream. It is written last and marks the store as
    complete.

Token ``n`` of a block starts at bit ``n * bits``, so any range can be unpacked independently.
"""

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from shopstrata.llm.bit_packing import required_bit_width, pack, unpack
from shopstrata.llm.columns import column
from shopstrata.llm.ragged import from_bytes, lists, lengths_to_offsets, split_by_budget
from shopstrata.llm.tasks import (
    Batches,
    map_batches,
    broadcast_tokenizer,
    slice_batches,
)
from shopstrata.llm.token_ids import text_encoder
from shopstrata.sources.storage import Folder

_MANIFEST, _BLOCKS = "manifest.json", "blocks"
_BLOCK_SCHEMA = (
    "shard int, offset long, stop long, first_id long, last_id long, "
    "doc_ids array<long>, lengths array<long>, payload binary"
)
# Packed payloads are written uncompressed. Small row groups limit random-read I/O and memory use.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "8",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 16,
    doc_id: str = "doc_id",
    text: str = "text",
) -> "TokenStore":
    """Tokenize each text, append ``end_id``, and write the tokens in ascending document id order.

    A null or empty text produces only ``end_id``. Null ids sort last; rows with duplicate ids are
    all written, ordered by text hash. A block holds whole documents up to ``block_tokens`` tokens,
    and a longer document gets its own block. Empty input produces an empty store. Other columns
    are not read, and an existing store is never overwritten.
    """
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_file)
    bit_width = required_bit_width(
        max(text_encoder(tokenizer_bc.value).vocabulary_size, end_id + 1)
    )

    def encode_partition(batches: Batches) -> Iterator[Sequence]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = text_encoder(tokenizer_bc.value)
        token_offset = 0
        for batch in slice_batches(batches, "text", ordered=True):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            shard, doc_ids = batch["shard"][0].as_py(), batch["doc_id"].to_pylist()
            blocks = _blocks(
                ids, lengths, doc_ids, token_offset, bit_width, block_tokens
            )
            yield map(list, zip(*((shard, *block) for block in blocks), strict=True))
            token_offset += len(ids)

    sort_keys = col("doc_id").asc_nulls_last(), col("tie")
    sorted_df = (
        docs.select(
            column(doc_id).cast("long").alias("doc_id"), column(text).alias("text")
        )
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("shard"))
    )
    folder = Folder(spark, path)
    blocks_df = map_batches(sorted_df, encode_partition, _BLOCK_SCHEMA)
    blocks_df.write.options(**_PARQUET_OPTIONS).parquet(folder.child(_BLOCKS))

    # Collects only one token count per write task.
    shard_sizes = dict(
        _read_blocks(folder).groupBy("shard").agg(F.max("stop")).collect()
    )
    shards = range(max(shard_sizes, default=-1) + 1)
    shard_starts = list(
        accumulate((shard_sizes.get(shard, 0) for shard in shards), initial=0)
    )
    folder.create_json(
        _MANIFEST, {"bits": bit_width, "end_id": end_id, "shard_starts": shard_starts}
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a store created by ``write_token_store``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        manifest = folder.read_json(_MANIFEST)
        self.bits: int = manifest["bits"]
        self.n_tokens: int = manifest["shard_starts"][-1]
        self._shard_starts: list[int] = manifest["shard_starts"]
        self._blocks = _read_blocks(folder)

    def documents(
        self, id_range: tuple[int, int] | None = None, raw: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` for each document.

        Args:
            id_range: Inclusive bounds on ``doc_id``; blocks outside them are skipped.
            raw: Return ``ids`` as little-endian uint32 bytes instead of an array.
        """
        bit_width = self.bits
        shard_starts = self._shard_starts
        to_column = from_bytes if raw else lambda ids, offsets: lists(offsets, ids)

        def decode_documents(batches: Batches) -> Iterator[Sequence]:
            for block in _rows(batches):
                offsets = lengths_to_offsets(block["lengths"])
                ids = unpack(block["payload"], bit_width, 0, int(offsets[-1]))
                doc_starts = (
                    shard_starts[block["shard"]] + block["offset"] + offsets[:-1]
                )
                yield block["doc_ids"], doc_starts, block["lengths"], to_column(
                    ids, offsets
                )

        ids_type = "binary" if raw else "array<long>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        if id_range is None:
            return map_batches(self._blocks, decode_documents, schema)
        min_id, max_id = id_range
        blocks_df = self._blocks.where(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )
        return map_batches(blocks_df, decode_documents, schema).where(
            col("doc_id").between(min_id, max_id)
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per block."""
        bit_width = self.bits
        shard_starts = self._shard_starts
        first_shard = max(0, bisect_right(shard_starts, start) - 1)
        last_shard = max(0, bisect_left(shard_starts, stop) - 1)
        shard = col("shard")
        blocks_df = self._blocks.where(
            shard.between(first_shard, last_shard)
            & (
                (shard > first_shard)
                | (col("stop") > start - shard_starts[first_shard])
            )
            & ((shard < last_shard) | (col("offset") < stop - shard_starts[last_shard]))
            & lit(start < stop)
        )

        def decode_range(batches: Batches) -> Iterator[Sequence]:
            for block in _rows(batches):
                block_start = shard_starts[block["shard"]] + block["offset"]
                low = max(start - block_start, 0)
                high = min(stop - block_start, block["stop"] - block["offset"])
                yield [block_start + low], [
                    unpack(block["payload"], bit_width, low, high).astype(np.int64)
                ]

        payloads_df = blocks_df.select("shard", "offset", "stop", "payload")
        return map_batches(payloads_df, decode_range, "start long, ids array<long>")


def _blocks(
    ids: np.ndarray,
    lengths: np.ndarray,
    doc_ids: list,
    token_offset: int,
    bit_width: int,
    block_tokens: int,
) -> Iterator[tuple]:
    """Pack documents into block rows starting at ``token_offset``, omitting the shard column."""
    offsets = lengths_to_offsets(lengths).tolist()
    for doc_slice in split_by_budget(lengths, block_tokens):
        low = offsets[doc_slice.start]
        high = offsets[doc_slice.stop]
        non_null_ids = [
            doc_id for doc_id in doc_ids[doc_slice] if doc_id is not None
        ] or [None]
        payload = pack(ids[low:high], bit_width)
        yield token_offset + low, token_offset + high, non_null_ids[0], non_null_ids[
            -1
        ], doc_ids[doc_slice], lengths[doc_slice], payload


def _read_blocks(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_BLOCK_SCHEMA).parquet(folder.child(_BLOCKS))


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches, "payload", ordered=True):
        yield from batch.to_pylist()
