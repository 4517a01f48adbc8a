"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Hash each text to a 64-bit fingerprint and deduplicate the fingerprints, so any number of exact
   duplicates becomes a single node.
2. Split the bits into blocks. Two fingerprints within the Hamming radius match on all but at most
   ``radius`` blocks, so bucketing by every combination of matching blocks misses no edge (Manku et
   al., 2007). Build a BK-tree per bucket, and hash-partition the buckets into bounded-size shards.
3. Join each shard's trees to their probes. Each task reduces its matches to a spanning forest, so
   the edge count of a dense group is linear in its size rather than quadratic.
4. Run connected components on the edges to get the duplicate groups.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shopstrata.llm.bk_forest import BITS, NODE_BYTES, Forest
from shopstrata.llm.columns import column
from shopstrata.llm.components import find_component_roots, union_pairs
from shopstrata.llm.tasks import Batches, compute_columns, map_batches
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.sources.scratch import materialize

_TARGET_BUCKET_SIZE = 128


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. The last two affect performance only.

    Attributes:
        shingle_words: Words per shingle; a shorter text forms a single shingle.
        radius: Maximum Hamming distance at which two fingerprints match.
        seed: XXH64 seed for hashing shingles.
        shard_nodes: A shard with more nodes than this is split into pieces of about this size.
        broadcast_bytes: Broadcast threshold for the total size of the trees. Above it, the trees
            are shuffled to the tasks that probe them.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    shard_nodes: int = 4096
    broadcast_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.shard_nodes < 2
            or not 0 <= self.radius < BITS
        ):
            raise ValueError(
                "need shingle_words >= 1, shard_nodes >= 2 and a radius from 0 to 63"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed long) and ``component_id`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, or null if all its ids are
    null. Texts that are null or have no words get fingerprint zero and are matched as usual.
    Duplicate rows are preserved, and rows with null ids still connect other rows. Other columns
    are not read.
    """
    texts_df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    fingerprints_df = _compute_fingerprints(texts_df, "doc_id", settings)
    groups_df = _find_group_representatives(fingerprints_df, "doc_id", settings)
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by text hash and then row hash. Exactly one row is kept
    per group, even among identical rows. Empty input returns an empty DataFrame.
    """
    dedup_key = struct(
        column(doc_id).isNull().alias("unnamed"),
        column(doc_id).alias("doc_id"),
        xxhash64(column(text)).alias("text_hash"),
    )
    texts_df = docs.select(dedup_key.alias("key"), column(text).alias("text"))
    fingerprints_df = _compute_fingerprints(texts_df, "key", settings)
    groups_df = _find_group_representatives(fingerprints_df, "key", settings)
    canonical_df = groups_df.where("fingerprint = root").selectExpr(
        "least AS key", "true AS stays"
    )
    # Only a minority of keys have rows to drop. If Spark can broadcast them, no text is shuffled.
    counts_df = (
        fingerprints_df.groupBy("key")
        .agg(count("*").alias("copies"))
        .join(canonical_df, "key", "left")
    )
    duplicates_df = materialize(counts_df.where("stays IS NULL OR copies > 1"))

    other_columns = struct(*(column(name) for name in docs.columns if name != text))
    keyed_df = docs.select(
        # Match the materialized key's type exactly so the join reuses the window's text shuffle.
        dedup_key.cast(duplicates_df.schema["key"].dataType).alias("key"),
        xxhash64(to_json(other_columns)).alias("tie"),
        struct("*").alias("row"),
    )
    # The window sort is only needed when rows share both id and text.
    if not duplicates_df.where("copies > 1").isEmpty():
        keyed_df = top_n_per_group(keyed_df, ["key"], ["tie"], 1, "copy")
    return keyed_df.join(duplicates_df.where("stays IS NULL"), "key", "anti").select(
        "row.*"
    )


def compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def build_fingerprint_edges(
    distinct_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build edges (``high``, ``low``) from a materialized table of distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within the Hamming radius.
    """
    num_fingerprints = distinct_df.count()
    masks = build_bucket_masks(num_fingerprints, settings.radius)
    num_nodes = num_fingerprints * len(masks)
    forests_df = materialize(
        _build_shard_forests(distinct_df, masks, num_nodes, settings.shard_nodes)
    )

    # Edges are undirected, so a piece probes only its own trees and those of earlier pieces.
    probes_df = forests_df.select(
        "shard",
        explode(sequence(lit(0), "piece")).alias("piece"),
        col("forest").alias("probes"),
    ).repartition("shard", "piece")
    if num_nodes * NODE_BYTES <= settings.broadcast_bytes:
        forests_df = broadcast(forests_df)

    def search_forests(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for pair in zip(batch["probes"], batch["forest"], strict=True):
                forests = (Forest.from_bytes(forest.as_py()) for forest in pair)
                yield _find_spanning_edges(*forests, settings.radius)

    joined_df = probes_df.join(forests_df, ["shard", "piece"]).select(
        "probes", "forest"
    )
    return materialize(
        map_batches(joined_df, search_forests, "high long, low long").distinct()
    )


def build_bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two values within the radius match under at least one.

    Larger inputs get more and wider masks, which keeps buckets of unrelated texts small.
    """
    num_blocks, required_bits = (
        radius + 1,
        (num_fingerprints // _TARGET_BUCKET_SIZE).bit_length(),
    )
    while (
        num_blocks < BITS and BITS * (num_blocks - radius) // num_blocks < required_bits
    ):
        num_blocks += 1
    block_masks = [
        (1 << BITS * (n + 1) // num_blocks) - (1 << BITS * n // num_blocks)
        for n in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(
    df: DataFrame, key_col: str, settings: SimHashSettings
) -> DataFrame:
    def hash_texts(texts: pa.Array) -> Sequence:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return (
            [
                compute_simhash(text, settings.shingle_words, settings.seed)
                for text in encoded
            ],
        )

    return materialize(
        compute_columns(df, "text", [key_col], hash_texts, "fingerprint long")
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, key_col: str, settings: SimHashSettings
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's ``root`` and minimum key (``least``)."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    )
    roots_df = find_component_roots(build_fingerprint_edges(distinct_df, settings))
    components_df = distinct_df.join(
        roots_df, col("fingerprint") == col("node"), "left"
    )
    components_df = materialize(
        components_df.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    return components_df.join(
        components_df.groupBy("root").agg(F.min("first").alias("least")), "root"
    )


def _build_shard_forests(
    distinct_df: DataFrame, masks: list[int], num_nodes: int, shard_nodes: int
) -> DataFrame:
    """Build one serialized ``forest`` per ``shard`` and ``piece``."""

    def hash_to_bucket(mask: Column) -> Column:
        return xxhash64(mask, col("fingerprint").bitwiseAND(mask))

    # Target half-full shards, so only those with a skewed bucket need to be split into pieces.
    num_shards = max(1, math.ceil(2 * num_nodes / shard_nodes))
    buckets = array(*(hash_to_bucket(lit(mask).cast("long")) for mask in masks))
    bucketed_df = distinct_df.select("fingerprint", explode(buckets).alias("bucket"))
    bucketed_df = bucketed_df.withColumn("shard", pmod("bucket", lit(num_shards)))
    sizes_df = bucketed_df.groupBy("shard").agg(
        ceil(count("*") / shard_nodes).alias("pieces")
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("pieces", lit(1)))
    members_df = (
        bucketed_df.join(materialize(sizes_df.where("pieces > 1")), "shard", "left")
        .groupBy("shard", salt.alias("piece"))
        .agg(collect_list(struct("bucket", "fingerprint")).alias("members"))
    )

    def build_forests(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            columns = (row.values.flatten() for row in batch["members"])
            forests = [
                Forest.grow(*map(np.asarray, arrays)).to_bytes() for arrays in columns
            ]
            yield batch["shard"], batch["piece"], forests

    return map_batches(
        members_df, build_forests, "shard long, piece long, forest binary"
    )


def _find_spanning_edges(
    probes: Forest, forest: Forest, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from matched fingerprints to the minimum of their local connected component."""
    values, inverse = np.unique(
        np.concatenate([probes.values, forest.values]), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe_idx, node_idx in forest.search(probes.keys, probes.values, radius):
        union_pairs(roots, inverse[probe_idx], inverse[len(probes.values) + node_idx])
    has_parent = roots != np.arange(len(values))
    return values[has_parent], values[roots[has_parent]]
