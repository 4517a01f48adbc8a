"""Persistence for models and indexes on any file system that Spark supports.

Parts that grow with the data are stored as Parquet tables, and bounded-size parts in one NumPy
archive. The archive is written last and acts as the commit marker. Nothing is pickled.
"""

from collections.abc import Mapping
from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from shopstrata.errors import ModelError
from shopstrata.sources.storage import Folder


class ModelDirectory:
    """The storage directory for one model of the given ``kind``."""

    def __init__(self, spark: SparkSession, path: str, kind: str) -> None:
        self._folder = Folder(spark, path)
        self._archive = f"{kind}.npz"

    def write(self, arrays: Mapping[str, ArrayLike], **tables: DataFrame) -> None:
        """Save a model's arrays and tables.

        Raises:
            FileExistsError: If a model of this kind already exists here. It is never overwritten.
        """
        if self._folder.exists(self._archive):
            raise FileExistsError(f"{self._folder.child(self._archive)} already exists")
        for name, df in tables.items():
            df.write.parquet(self._folder.child(name))
        np.savez_compressed(buffer := BytesIO(), **arrays)
        self._folder.create(self._archive, buffer.getvalue())

    def arrays(self) -> dict[str, np.ndarray]:
        """Load the saved arrays, keyed by name.

        Raises:
            ModelError: If no model of this kind was saved here, or the write did not complete.
        """
        if not self._folder.exists(self._archive):
            raise ModelError(f"there is no {self._archive} in {self._folder.path}")
        with np.load(BytesIO(self._folder.read(self._archive))) as archive:
            return dict(archive)

    def table(self, name: str) -> DataFrame:
        """Read a saved table by name."""
        return self._folder.spark.read.parquet(self._folder.child(name))
