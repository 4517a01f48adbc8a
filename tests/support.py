"""Helpers for comparing results with DuckDB SQL and single-machine reference implementations."""

import math
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shopstrata.definitions import load_sql_definition
from shopstrata.model import CENTROID_COLUMNS
from shopstrata.sources.storage import java_class

_written_plans: ContextVar[list[str] | None] = ContextVar("written_plans", default=None)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = java_class(df.sparkSession, "PythonSQLUtils")
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def with_plan_recording(write_method: Callable) -> Callable:
    """Wrap a ``DataFrameWriter`` method so that ``written_plans`` captures each write's plan."""

    def wrapper(writer: DataFrameWriter, *args, **kwargs):
        if (plans := _written_plans.get()) is not None:
            plans.append(get_physical_plan(writer._df))
        return write_method(writer, *args, **kwargs)

    return wrapper


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every table written in the block, including intermediates."""
    token = _written_plans.set(plans := [])
    try:
        yield plans
    finally:
        _written_plans.reset(token)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB."""
    return run_sql(data_dir, load_sql_definition(name))


def to_sorted_tuples(data) -> list[tuple]:
    """Convert a DataFrame or Arrow table to sorted tuples, comparing float columns last."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*table.to_pydict().values(), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        approx_row = (
            pytest.approx(v, rel=1e-8, abs=1e-8) if type(v) is float else v
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(approx_row)


@contextmanager
def started_together(
    request, test: Callable, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``work(**parameters)`` to a thread pool for each selected case of ``test``.

    Spark planning dominates the runtime of queries on tiny tables, so running them concurrently
    saves most of that time.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(5)
    try:
        yield {item.name: pool.submit(work, **item.callspec.params) for item in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def reference_bins(values: list, num_bins: int) -> list[int]:
    """Assign each value an equal-frequency bin based on the count of strictly smaller values."""
    sorted_values = sorted(values)
    max_rank = max(len(values) - 1, 1)
    return [
        max(1, math.ceil(num_bins * bisect_left(sorted_values, value) / max_rank))
        for value in values
    ]


def to_matrix(table: pa.Table, columns) -> np.ndarray:
    """Stack numeric columns into a matrix with one row per point."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm locally and return the final centroids and iteration count."""
    iterations, shift = 0, math.inf
    while shift > 1e-4 and iterations < 300:
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = centroids.copy()
        for cluster in np.unique(labels):
            updated[cluster] = points[labels == cluster].mean(axis=0)
        centroids, shift, iterations = (
            updated,
            ((updated - centroids) ** 2).sum(),
            iterations + 1,
        )
    return centroids, iterations


def reference_cost(points: np.ndarray, num_clusters: int, num_inits: int = 10) -> float:
    """Return the lowest cost that ``reference_lloyd`` reaches across random initializations."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    fits = (
        reference_lloyd(points, rng.choice(unique_points, num_clusters, False))[0]
        for _ in range(num_inits)
    )
    return min(
        squared_distances(points, centroids).min(axis=1).sum() for centroids in fits
    )


def assert_converged(points: np.ndarray, centroids: np.ndarray) -> None:
    """Assert that no cluster is empty and each centroid is close to the mean of its points."""
    labels = squared_distances(points, centroids).argmin(axis=1)
    assert set(labels) == set(range(len(centroids)))
    for cluster, centroid in enumerate(centroids):
        assert centroid == pytest.approx(
            points[labels == cluster].mean(axis=0), abs=0.02
        )


def assert_good_fit(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 0.05
) -> None:
    """Assert that the fit converged and its cost exceeds the reference by at most ``tolerance``."""
    assert_converged(points, centroids)
    cost = squared_distances(points, centroids).min(axis=1).sum()
    assert cost <= (1 + tolerance) * reference_cost(points, len(centroids)) + 1e-9


def validate_centroids(points: np.ndarray, clusters: pa.Table) -> np.ndarray:
    """Check a cluster table's sizes and costs against the points, and return its centroids."""
    clusters = clusters.sort_by("k_cluster")
    centroids = to_matrix(clusters, CENTROID_COLUMNS)
    sq_distances = squared_distances(points, centroids)
    labels = sq_distances.argmin(axis=1)
    num_clusters = len(centroids)
    assert clusters["k_cluster"].to_pylist() == list(range(num_clusters))
    assert (
        clusters["customers"].to_pylist()
        == np.bincount(labels, minlength=num_clusters).tolist()
    )
    costs = np.bincount(labels, sq_distances.min(axis=1), num_clusters)
    assert clusters["cost"].to_numpy() == pytest.approx(costs)
    return centroids
