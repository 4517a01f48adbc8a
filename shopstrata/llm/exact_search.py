"""Exact top-k search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair is a tile. A tile keeps only the top ``k`` per query, and those lists are merged
by tree aggregation, so no task holds more than ``fan_in`` lists for one query. Nothing is
broadcast, so the query set can scale with the corpus.
"""

import math
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from shopstrata.errors import DataError
from shopstrata.llm.ragged import lists, lengths_to_offsets, to_struct_array
from shopstrata.llm.tasks import configure_session
from shopstrata.llm.vectors import Vectors, to_matrix, squared_distances

_MAX_PRODUCT_ELEMENTS = 1 << 21
_MAX_EXACT_DOUBLE_INT = 1 << 53
_LONG_MAX = (1 << 63) - 1


class Metric(Enum):
    """The ranking metric: largest inner product or smallest Euclidean distance."""

    INNER_PRODUCT = "inner product"
    EUCLIDEAN = "euclidean"


def exact_top_k(
    candidates: Vectors,
    queries: Vectors,
    k: int,
    metric: Metric = Metric.INNER_PRODUCT,
    tile_values: int = 1 << 20,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    A candidate with the query's own id is skipped, ties go to the smaller id, and a query with
    fewer than ``k`` candidates returns them all. The result is empty if either input is empty.
    Inner products of integer vectors are exact longs and saturate on overflow.

    Args:
        tile_values: Approximate number of vector components per block or shard.
        fan_in: Maximum number of lists combined in one merge.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("need k >= 1 and fan_in >= 2")
    if candidates.count and queries.count and candidates.dimension != queries.dimension:
        raise DataError("queries and candidates differ in length")
    configure_session(candidates.rows.sparkSession)
    num_blocks, num_shards = (
        max(1, math.ceil(vectors.count * vectors.dimension / tile_values))
        for vectors in (queries, candidates)
    )
    is_integral = metric is Metric.INNER_PRODUCT and all(
        isinstance(vectors.rows.schema["vector"].dataType.elementType, IntegralType)
        for vectors in (queries, candidates)
    )
    cost_type = np.int64 if is_integral else np.float64

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _compute_tile_top_k(block, shard.sort_by("vec_id"), k, metric, cost_type)

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def group_by_tile(vectors: Vectors, block: Column, shard: Column) -> GroupedData:
        return vectors.rows.select(
            *(col(name).alias(name) for name in ("vec_id", "vector")),
            block.alias("block"),
            shard.alias("shard"),
        ).groupBy("block", "shard")

    hit_type = f"struct<cost: {'long' if is_integral else 'double'}, vec_id: long>"
    partial_top_k = (
        group_by_tile(queries, hash_to_bucket(num_blocks), explode_buckets(num_shards))
        .cogroup(
            group_by_tile(
                candidates, explode_buckets(num_blocks), hash_to_bucket(num_shards)
            )
        )
        .applyInArrow(search_tile, f"query_id long, shard int, hits array<{hit_type}>")
    )
    ranked_hits = _tree_merge_top_k(partial_top_k, num_shards, k, fan_in).select(
        "query_id", posexplode("hits")
    )
    cost = col("col.cost")
    return ranked_hits.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        "col.vec_id",
        (sqrt(cost) if metric is Metric.EUCLIDEAN else -cost).alias("score"),
    )


def _tree_merge_top_k(
    partial_top_k: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's per-shard top-k lists into a single sorted list."""
    merged_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while True:
        partial_top_k = partial_top_k.groupBy(
            "query_id", floor(col("shard") / fan_in).alias("shard")
        ).agg(merged_hits)
        num_shards = math.ceil(num_shards / fan_in)
        if num_shards == 1:
            return partial_top_k


def _compute_tile_top_k(
    block: pa.Table, shard: pa.Table, k: int, metric: Metric, cost_type: type
) -> pa.Table:
    """Return the top hits in ``shard`` for each query in ``block``. The shard must be id-sorted."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    # Select k + 1 candidates, since one of them may be the query itself.
    top_idx = np.zeros((len(block), min(k + 1, len(shard))), np.int64)
    costs = np.zeros(top_idx.shape, cost_type)
    if top_idx.size:
        queries = to_matrix(block["vector"], cost_type)
        candidates = to_matrix(shard["vector"], cost_type)
        batch_size = max(1, _MAX_PRODUCT_ELEMENTS // len(shard))
        for start in range(0, len(block), batch_size):
            rows = slice(start, start + batch_size)
            top_idx[rows], costs[rows] = _select_top_k(
                queries[rows], candidates, top_idx.shape[1], metric
            )

    non_self_mask = candidate_ids[top_idx] != query_ids[:, None]
    hits = to_struct_array(
        cost=costs[non_self_mask], vec_id=candidate_ids[top_idx][non_self_mask]
    )
    hits = lists(lengths_to_offsets(non_self_mask.sum(axis=1)), hits)
    return pa.table(
        {"query_id": block["vec_id"], "shard": block["shard"], "hits": hits}
    )


def _select_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and costs of each query's ``k`` lowest-cost candidates.

    Ties go to the lower index.
    """
    if metric is Metric.EUCLIDEAN:
        centre = np.median(queries, axis=0)
        costs = squared_distances(queries - centre, candidates - centre)
    else:
        costs = -_inner_products(queries, candidates)
    kth_cost = np.partition(costs, k - 1, axis=1)[:, k - 1 : k]
    is_below = costs < kth_cost
    is_tied = costs == kth_cost
    remaining_slots = k - is_below.sum(axis=1, keepdims=True)
    is_selected = is_below | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    top_idx = np.nonzero(is_selected)[1].reshape(len(queries), k)
    if metric is Metric.EUCLIDEAN:
        return top_idx, np.square(candidates[top_idx] - queries[:, None]).sum(axis=2)
    return top_idx, np.take_along_axis(costs, top_idx, axis=1)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using the fastest exact arithmetic for integer inputs."""
    if queries.dtype == np.float64:
        return queries @ candidates.T
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    upper_bound = np.abs(left).max() * np.abs(right).max() * queries.shape[1]
    if upper_bound < _MAX_EXACT_DOUBLE_INT:
        return (left @ right.T).astype(np.int64)
    if upper_bound < _LONG_MAX / 2:
        return queries @ candidates.T
    products = queries.astype(object) @ candidates.T.astype(object)
    return products.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
