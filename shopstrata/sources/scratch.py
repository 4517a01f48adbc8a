"""Intermediate tables in the cluster's shared checkpoint directory.

Exact statistics need several passes over the same data, so it is materialized once as Parquet.
The table survives executor loss, later passes benefit from column pruning, and the planner sees
its actual size when choosing between a broadcast join and a shuffle join.
"""

import re
import tempfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, ParamSpec, TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shopstrata.errors import RunError
from shopstrata.sources.storage import OwnedFolder

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


class _Scope(NamedTuple):
    path: str
    results: dict[Hashable, Any]


_session_folders: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()
_scope: ContextVar[_Scope | None] = ContextVar("scope", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    scope = _scope.get()
    return f"{scope.path if scope else _session_folder(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope that caches ``once_per_scope`` results and deletes its scratch tables on exit.

    Source tables must not change within the scope, and its DataFrames must not be used afterwards.
    """
    folder = OwnedFolder(spark, _session_folder(spark), "scope")
    token = _scope.set(_Scope(folder.path, {}))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def once_per_scope(step: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Memoize ``step`` within a ``scratch_scope``. Unhashable arguments bypass the cache."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        scope = _scope.get()
        arg_values = (*args, *kwargs.values())
        if scope is None or not all(
            isinstance(value, Hashable) for value in arg_values
        ):
            return step(*args, **kwargs)
        cache_key = step, arg_values, tuple(kwargs)
        if cache_key not in scope.results:
            scope.results[cache_key] = step(*args, **kwargs)
        return scope.results[cache_key]

    return wrapper


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage.

    Any existing table at ``path`` is overwritten. The path defaults to scratch space.
    """
    spark, writer = rows.sparkSession, rows.write
    if not path:
        # Dictionary encoding takes a third of the write time, too much for a temporary table.
        writer = writer.option("parquet.enable.dictionary", False)
        path = scratch_path(spark, "table")
    writer.parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


class ObservedMetrics:
    """Aggregate metrics collected with ``DataFrame.observe`` to avoid an extra pass."""

    def __init__(self, **metrics: Column) -> None:
        self._metrics = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self._rows: DataFrame | None = None

    def watch(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with an observation that computes the metrics on the first action."""
        self._rows = rows
        return rows.observe(self._observation, *self._metrics)

    def values(self) -> dict[str, Any]:
        """Return the metrics by name. An action must have run on the observed DataFrame."""
        with suppress(Py4JJavaError):
            if observed := self._observation.get:
                return observed
        # Spark prunes empty plan branches along with their metrics, so aggregate directly.
        return self._rows.agg(*self._metrics).first().asDict()


def _session_folder(spark: SparkSession) -> str:
    if spark not in _session_folders:
        folder = OwnedFolder(spark, _shared_root(spark), "shopstrata")
        folder.remove_at_exit()
        _session_folders[spark] = folder.path
    return _session_folders[spark]


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RunError("set spark.checkpoint.dir to a folder that every executor can reach")
