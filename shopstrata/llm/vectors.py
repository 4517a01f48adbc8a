"""Shared vector search utilities: input validation, sampling and Arrow-to-NumPy conversion."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, forall, isnotnull

from shopstrata.functions.numbers import uniform_draw
from shopstrata.llm.columns import column
from shopstrata.sources.scratch import materialize


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of unique ``vec_id`` and finite ``vector``, with its row count and dimension."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def clean(
        cls, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> "Vectors":
        """Validate, deduplicate and materialize vectors, reading only the id and vector columns.

        Drops rows with a null id, and vectors that are null, empty, contain a null or non-finite
        component, or differ from the most common dimension. Duplicate ids keep the
        lexicographically smallest vector.
        """
        rows = rows.select(column(id_col).cast("long"), column(vector_col)).toDF(
            "vec_id", "vector"
        )
        is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
        rows = rows.where(isnotnull("vec_id") & (F.size("vector") > 0) & is_finite)
        deduped_df = materialize(
            rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        length_counts = deduped_df.groupBy(F.size("vector").alias("length")).count()
        dimension, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        return cls(deduped_df.where(F.size("vector") == dimension), count, dimension)

    def where(self, condition: Column | str) -> "Vectors":
        """Return the vectors that satisfy ``condition``."""
        filtered_df = self.rows.where(condition)
        return Vectors(filtered_df, filtered_df.count(), self.dimension)

    def sample(self, size: int, seed: int = 0) -> "Vectors":
        """Sample approximately ``size`` vectors by id hash, never exceeding ``size``."""
        draw = uniform_draw("vec_id", seed=seed)
        df = (
            self.rows.where(draw * self.count < 1.1 * size)
            .orderBy(draw, "vec_id")
            .limit(size)
        )
        return Vectors(df, min(size, self.count), self.dimension)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype).reshape(len(vectors), -1)


def squared_norms(rows: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", rows, rows)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, subject to cancellation error."""
    return squared_norms(left)[:, None] + squared_norms(right) - 2 * (left @ right.T)
