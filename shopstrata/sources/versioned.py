"""Parquet tables with atomic, idempotent batch commits.

Each update is written to a new folder and then committed with a single journal entry. Partial
writes are therefore never visible, and replayed batches are skipped. String batch IDs may arrive
in any order. Integer IDs, such as streaming batch IDs, must be strictly increasing.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstrata.errors import RunError
from shopstrata.sources.storage import Journal, OwnedFolder

BatchId = str | int
Change = Callable[[DataFrame | None], DataFrame]

_EMPTY_JOURNAL_ENTRY = {"batches": (), "position": -1, "folders": ()}
_RETAINED_VERSIONS = 3


class _BatchTable:
    """Base class that manages a table's journal and data folders.

    The last few versions are retained for in-flight queries. Older folders are deleted only if
    this instance wrote them; folders from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._journal = Journal(spark, f"{path}/journal")
        self._written: dict[str, OwnedFolder] = {}
        self._readable: deque[Sequence[str]] = deque(maxlen=_RETAINED_VERSIONS)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._journal.length() > 0

    def position(self) -> int:
        """Return the last committed integer batch ID, or -1 if there is none."""
        return (self._journal.current() or _EMPTY_JOURNAL_ENTRY)["position"]

    def _current(self) -> dict[str, Any]:
        entry = self._journal.current()
        if entry is None:
            raise RunError(f"nothing has been stored in {self._path} yet")
        return entry

    def _rows(self, entry: dict[str, Any], folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders))

    def _commit(
        self, batch_id: BatchId, transform: Change, num_kept: Callable[[int], int]
    ) -> bool:
        """Rewrite all but the first ``num_kept(new_version)`` folders using ``transform``."""
        version = self._journal.length()
        entry = self._journal.read(version) if version else _EMPTY_JOURNAL_ENTRY
        progress = _next_batch_progress(entry, batch_id)
        if progress is None:
            return False

        retained_folders = entry["folders"][: num_kept(version + 1)]
        replaced_folders = entry["folders"][len(retained_folders) :]
        df = transform(
            self._rows(entry, replaced_folders) if replaced_folders else None
        )
        folder = OwnedFolder(self._spark, self._path, f"version-{version + 1}")
        df.write.parquet(folder.path, mode="append")
        manifest = {
            "folders": [*retained_folders, folder.name],
            "schema": df.schema.jsonValue(),
        }
        self._journal.append(entry | progress | manifest, after=version)

        self._written[folder.name] = folder
        self._readable.append(manifest["folders"])
        for name in set(self._written).difference(*self._readable):
            self._written.pop(name).remove()
        return True


class VersionedTable(_BatchTable):
    """A table that is fully rewritten by each batch. Suited to updates that affect most rows."""

    def read(self) -> DataFrame:
        """Read the current version. Raises ``RunError`` if no batch has been committed yet."""
        entry = self._current()
        return self._rows(entry, entry["folders"])

    def update(self, batch_id: BatchId, transform: Change) -> bool:
        """Apply ``transform`` to the current data (None for the first batch) and commit the result.

        Returns False if the batch was already committed.
        """
        return self._commit(batch_id, transform, lambda _: 0)


class MergedTable(_BatchTable):
    """A large table that merges small batches incrementally, avoiding a full rewrite for each.

    A batch is compacted with only the most recent folders, following a binary counter: after n
    batches no row has been rewritten more than log2(n) times, and a read merges at most about
    log2(n) folders.

    Args:
        combine: An aggregation that preserves the columns, such as totals per key. Its result
            must not depend on how the rows were split into batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(spark, path)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the merged result of all batches. Raises ``RunError`` if none has been committed."""
        entry = self._current()
        df = self._rows(entry, entry["folders"])
        return self._combine(df) if len(entry["folders"]) > 1 else df

    def merge(self, batch_id: BatchId, df: DataFrame) -> bool:
        """Merge a batch that has the table's columns. Returns False if it was already committed."""

        def compact(recent_df: DataFrame | None) -> DataFrame:
            return self._combine(df if recent_df is None else recent_df.unionByName(df))

        return self._commit(batch_id, compact, lambda version: version.bit_count() - 1)


def _next_batch_progress(
    entry: dict[str, Any], batch_id: BatchId
) -> dict[str, Any] | None:
    """Return the next journal entry's progress fields, or None for an already committed batch."""
    if isinstance(batch_id, int):
        return {"position": batch_id} if batch_id > entry["position"] else None
    return (
        None
        if batch_id in entry["batches"]
        else {"batches": [*entry["batches"], batch_id]}
    )
