"""Approximate nearest neighbours by an adaptive dimension scan of the probed lists.

A search has two waves. The first scans each query's few nearest lists, which gives a radius. The
second scans its other probed lists, in parallel, and tests candidates against that radius.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shopstrata.errors import DataError
from shopstrata.llm.dimension_scan import Cell, scan_cell
from shopstrata.llm.exact_search import Metric, exact_top_k
from shopstrata.llm.ragged import lists, lengths_to_offsets, concat_ranges
from shopstrata.llm.tasks import Batches, map_batches
from shopstrata.llm.vector_index import VectorIndex, read_cell
from shopstrata.llm.vectors import Vectors, to_matrix
from shopstrata.operators.ranking import top_n_per_group
from shopstrata.sources.scratch import materialize

_DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class SearchSettings:
    """The trade between work and recall.

    Attributes:
        probes: Lists scanned per query; by default as many as ``target_recall`` needs.
        target_recall: The share of true neighbours that the probed lists should hold.
        sample_queries: At most this many queries are answered by brute force, to choose the
            number of probes or to measure recall.
        confidence: How far beyond the radius a partial distance must point before a candidate is
            abandoned. Higher values abandon later and miss less.
        group_queries: About how many queries scan a cell together; a popular cell is replicated.
    """

    probes: int | None = None
    target_recall: float = 0.98
    sample_queries: int = 256
    confidence: float = 2.1
    group_queries: int = 256


def search(
    index: VectorIndex,
    queries: Vectors,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance of the original vectors in double precision. A vector with
    the query's own id is skipped, and ties go to the smaller id. Lists are probed until they hold
    ``k`` candidates, so a query gets fewer only if the index has fewer. Without queries or vectors
    the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not (index.members.count and queries.count):
        columns = "query_id long, rank int, vec_id long, score double"
        return queries.rows.sparkSession.createDataFrame([], columns)
    if queries.dimension != index.members.dimension:
        raise DataError("queries and indexed vectors differ in length")

    def best(hits: DataFrame) -> DataFrame:
        return top_n_per_group(hits, ["query_id"], ["score", "vec_id"], k, "rank")

    routes = _route_queries(
        index, queries, k, settings.probes or choose_probes(index, k, settings)
    )
    unbounded = routes.withColumn("radius", lit(math.inf))
    near = materialize(best(_scan_cells(index, unbounded, "near", k, settings)))
    radii = near.where(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    far = _scan_cells(index, routes.join(radii, "query_id"), "far", k, settings)
    found = best(near.drop("rank").unionByName(far))
    return materialize(found.select("query_id", "rank", "vec_id", "score"))


def choose_probes(
    index: VectorIndex, k: int, settings: SearchSettings = SearchSettings()
) -> int:
    """The fewest probes whose lists hold the target share of sampled rows' true neighbours."""
    # The default seed would pick the rows that the centroids started from, which need fewer probes.
    sample = index.members.sample(settings.sample_queries, seed=1)
    geometry = sample.rows.sparkSession.sparkContext.broadcast(index.geometry)

    def depths(batches: Batches) -> Iterator[Sequence]:
        for part, orders in geometry.value.list_orders(batches):
            yield (1 + (orders == part["list"].to_numpy()[:, None]).argmax(axis=1),)

    # Both broadcast sides, and what is collected, have at most sample_queries * k rows.
    truth = exact_top_k(index.members, sample, k, Metric.EUCLIDEAN)
    askers = sample.rows.select(col("vec_id").alias("query_id"), "vector")
    wanted = index.members.rows.select("vec_id", "list").join(
        broadcast(truth), "vec_id"
    )
    needed = map_batches(
        wanted.join(broadcast(askers), "query_id"), depths, "depth long"
    )
    needed = [row.depth for row in needed.collect()] or [1]
    return int(np.quantile(needed, settings.target_recall, method="inverted_cdf"))


def measure_recall(
    index: VectorIndex,
    queries: Vectors,
    found: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> float:
    """The share of a sample of queries' true neighbours that was found; 1 if there are none.

    A vector as near as the last true neighbour is as good as that neighbour.
    """
    sample = queries.sample(settings.sample_queries)
    truth = exact_top_k(index.members, sample, k, Metric.EUCLIDEAN)
    reach = truth.groupBy("query_id").agg(
        F.max("score").alias("reach"), count("*").alias("due")
    )
    near_enough = col("score") <= col("reach") * _DISTANCE_TOLERANCE_FACTOR
    per_query = (
        reach.join(found, "query_id", "left")
        .groupBy("query_id", "due")
        .agg(count_if(near_enough).alias("met"))
    )
    met, due = per_query.agg(F.sum("met"), F.sum("due")).first()
    return met / due if due else 1.0


def _route_queries(
    index: VectorIndex, queries: Vectors, k: int, probes: int
) -> DataFrame:
    """Each query with the cells of its first wave (``near``) and of its second (``far``)."""
    context = queries.rows.sparkSession.sparkContext
    shared = context.broadcast((index.geometry, index.list_sizes, index.cell_offsets))

    def route(batches: Batches) -> Iterator[Sequence]:
        geometry, sizes, offsets = shared.value

        def cells(orders: np.ndarray, chosen: np.ndarray) -> Sequence:
            counts = np.diff(offsets)[orders] * chosen
            numbers = concat_ranges(offsets[orders].ravel(), counts.ravel())
            return lists(lengths_to_offsets(counts.sum(axis=1)), numbers)

        depth = np.arange(len(sizes))
        for part, orders in geometry.list_orders(batches):
            rows_before = sizes[orders].cumsum(axis=1) - sizes[orders]
            near = (depth < math.sqrt(probes)) | (rows_before <= k)
            far = ~near & (depth < probes)
            yield part["vec_id"], part["vector"], cells(orders, near), cells(
                orders, far
            )

    vector_type = queries.rows.schema["vector"].dataType.simpleString()
    columns = f"query_id long, vector {vector_type}, near array<long>, far array<long>"
    return materialize(map_batches(queries.rows, route, columns))


def _scan_cells(
    index: VectorIndex, routes: DataFrame, wave: str, k: int, settings: SearchSettings
) -> DataFrame:
    """The hits within each query's ``radius`` in the cells of one wave."""
    geometry = routes.sparkSession.sparkContext.broadcast(index.geometry)

    def work(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for row, group in enumerate(batch["askers"]):
                ids, vectors, radii = group.values.flatten()
                originals = to_matrix(vectors)
                askers = Cell(
                    np.asarray(ids), originals, geometry.value.blocks(originals)
                )
                yield scan_cell(
                    askers,
                    np.asarray(radii),
                    read_cell(batch, row),
                    k,
                    settings.confidence,
                )

    visits = routes.select("query_id", "vector", "radius", explode(wave).alias("cell"))
    groups = ceil(count("*") / settings.group_queries).alias("groups")
    grouped = (
        visits.join(materialize(visits.groupBy("cell").agg(groups)), "cell")
        .groupBy("cell", pmod(xxhash64("query_id"), "groups").alias("group"))
        .agg(collect_list(struct("query_id", "vector", "radius")).alias("askers"))
    )
    met = grouped.join(index.cells, "cell")
    return map_batches(met, work, "query_id long, vec_id long, score double")
