"""An inverted file (IVF) index of randomly rotated vectors stored in column blocks."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shopstrata.llm.dimension_scan import Cell
from shopstrata.llm.ragged import lengths_to_offsets
from shopstrata.llm.saved import ModelDirectory
from shopstrata.llm.tasks import Batches, map_batches
from shopstrata.llm.vectors import Vectors, to_matrix, squared_distances
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import create_local_dataframe

_MODEL_KIND = "vector_index"
_FIT_ITERATIONS = 10
_MIN_FIT_ROWS_PER_LIST = 8
_MAX_DISTANCE_ELEMENTS = 1 << 21
_FLOAT_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an IVF index.

    Attributes:
        lists: Number of inverted lists, limited by the sample size. Defaults to the square root of
            the row count.
        fit_rows: Maximum sample size for fitting the centroids. All rows are indexed regardless.
        block_columns: Rotated dimensions per block, which sets the interval between pruning tests.
        cell_values: A list with more vector components than this is split into cells that are
            stored and scanned separately. This reduces skew even for a list of duplicate vectors.
        seed: Random seed for the rotation matrix.
    """

    lists: int | None = None
    fit_rows: int = 32_768
    block_columns: int = 16
    cell_values: int = 1 << 15
    seed: int = 0


@dataclass(frozen=True)
class IndexGeometry:
    """Fixed-size index parameters that are broadcast to every task."""

    centroids: np.ndarray
    centre: np.ndarray
    rotation: np.ndarray
    block_columns: int

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Centre and rotate the vectors, then split them into column blocks."""
        rotated = ((vectors - self.centre) @ self.rotation).clip(
            -_FLOAT_MAX, _FLOAT_MAX
        )
        return np.hsplit(
            rotated, range(self.block_columns, len(self.centre), self.block_columns)
        )

    def list_orders(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices with all list ids ranked for each ``vector``, nearest first."""
        chunk_size = max(1, _MAX_DISTANCE_ELEMENTS // len(self.centroids))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                distances = squared_distances(
                    to_matrix(chunk["vector"]) - self.centre, self.centroids
                )
                yield chunk, np.argsort(distances, axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index that assigns each vector to its nearest centroid.

    Attributes:
        members: ``vec_id``, ``vector`` and assigned ``list`` of each row.
        cells: One row per ``cell``, with its ``ids``, ``originals`` and rotated ``blocks``.
        list_sizes: Number of rows per inverted list.
        cell_offsets: List ``n`` contains the cells in ``[cell_offsets[n], cell_offsets[n + 1])``.
    """

    geometry: IndexGeometry
    members: Vectors
    cells: DataFrame
    list_sizes: np.ndarray
    cell_offsets: np.ndarray

    def save(self, path: str) -> None:
        """Copy the index from scratch storage to ``path``, which must not already contain one."""
        layout = {"list_sizes": self.list_sizes, "cell_offsets": self.cell_offsets}
        model_dir = ModelDirectory(self.cells.sparkSession, path, _MODEL_KIND)
        model_dir.write(
            vars(self.geometry) | layout, members=self.members.rows, cells=self.cells
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by ``save``, without collecting its vector tables."""
        model_dir = ModelDirectory(spark, path, _MODEL_KIND)
        arrays = model_dir.arrays()
        geometry = IndexGeometry(
            arrays["centroids"],
            arrays["centre"],
            arrays["rotation"],
            int(arrays["block_columns"]),
        )
        list_sizes = arrays["list_sizes"]
        members = Vectors(
            model_dir.table("members"), int(list_sizes.sum()), len(geometry.centre)
        )
        return cls(
            geometry,
            members,
            model_dir.table("cells"),
            list_sizes,
            arrays["cell_offsets"],
        )


def build_index(
    vectors: Vectors, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Fit centroids on a bounded sample and index all vectors. Empty input produces no cells."""
    spark = vectors.rows.sparkSession
    geometry = _fit_geometry(vectors, settings)
    geometry_bc = spark.sparkContext.broadcast(geometry)
    vector_type = vectors.rows.schema["vector"].dataType.simpleString()

    def assign_lists(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            centred = to_matrix(batch["vector"]) - geometry_bc.value.centre
            yield batch["vec_id"], batch["vector"], _find_nearest_centroids(
                centred, geometry_bc.value.centroids
            )

    def build_cells(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for cell, members in zip(batch["cell"], batch["members"], strict=True):
                ids, originals = members.values.flatten()
                blocks = [
                    b.astype("<f4").tobytes()
                    for b in geometry_bc.value.blocks(to_matrix(originals))
                ]
                yield [cell.as_py()], [np.asarray(ids)], [
                    np.asarray(originals.flatten())
                ], [blocks]

    assigned_df = map_batches(
        vectors.rows, assign_lists, f"vec_id long, vector {vector_type}, list long"
    )
    members, list_sizes = materialize(assigned_df), np.zeros(
        len(geometry.centroids), np.int64
    )
    for list_id, size in members.groupBy("list").count().collect():
        list_sizes[list_id] = size
    cell_counts = -(-list_sizes * vectors.dimension // settings.cell_values)
    cell_offsets = lengths_to_offsets(cell_counts)
    layout = zip(
        range(len(list_sizes)),
        cell_offsets[:-1].tolist(),
        cell_counts.tolist(),
        strict=True,
    )
    layout = create_local_dataframe(spark, layout, "list long, first long, cells long")
    grouped_df = (
        members.join(broadcast(layout), "list")
        .groupBy((col("first") + pmod(xxhash64("vec_id"), "cells")).alias("cell"))
        .agg(sort_array(collect_list(struct("vec_id", "vector"))).alias("members"))
    )
    schema = (
        f"cell long, ids array<long>, originals {vector_type}, blocks array<binary>"
    )
    cells_df = materialize(map_batches(grouped_df, build_cells, schema))
    members = Vectors(members, vectors.count, vectors.dimension)
    return VectorIndex(geometry, members, cells_df, list_sizes, cell_offsets)


def read_cell(batch: pa.RecordBatch, row_idx: int) -> Cell:
    """Read one row of ``VectorIndex.cells`` as zero-copy arrays."""
    ids, originals = (
        np.asarray(batch[name][row_idx].values) for name in ("ids", "originals")
    )
    blocks = (
        np.frombuffer(block.as_buffer(), "<f4") for block in batch["blocks"][row_idx]
    )
    return Cell(
        ids, originals.reshape(len(ids), -1), [b.reshape(len(ids), -1) for b in blocks]
    )


def _fit_geometry(vectors: Vectors, settings: IndexSettings) -> IndexGeometry:
    sample = vectors.sample(settings.fit_rows).rows.toArrow()["vector"]
    points = to_matrix(sample) if len(sample) else np.zeros((1, vectors.dimension))
    centre = np.median(points, axis=0)
    points = points - centre

    target_lists = settings.lists or math.isqrt(vectors.count)
    # The sample is in hash order, so its first rows give a random k-means initialization.
    centroids = points[
        : max(1, min(target_lists, len(points) // _MIN_FIT_ROWS_PER_LIST))
    ].copy()
    for _ in range(_FIT_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)

    gaussian = np.random.default_rng(settings.seed).normal(
        size=(vectors.dimension,) * 2
    )
    return IndexGeometry(
        centroids, centre, np.linalg.qr(gaussian).Q, settings.block_columns
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunk_size = max(1, _MAX_DISTANCE_ELEMENTS // len(centroids))
    chunks = np.split(points, range(chunk_size, len(points), chunk_size))
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )
