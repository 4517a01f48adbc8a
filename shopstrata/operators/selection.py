"""Exact order statistics of a whole table, without sorting or shuffling its rows.

The first scan counts the rows in coarse buckets. The counts identify the buckets that contain the
requested positions, and each further scan splits only those into thousands of sub-buckets. Two or
three scans are typical at any table size. Only bucket counts are collected, and their number does
not depend on the row count.
"""

import os
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, stack, xxhash64

from shopstrata.operators.ranking import magnitude_bucket
from shopstrata.sources.tables import create_local_dataframe

_FAN_OUT = 8192
_KEY_BYTES_PER_SPLIT = 2
_FULL_KEY_BYTES = 2**30


class Series(NamedTuple):
    """A finite numeric sort column, with an optional string key as a tiebreaker."""

    number: Column
    key: Column | None = None

    def as_pair(self) -> tuple[Column, Column]:
        """Return the number and key as double and string, so that series can be stacked."""
        return self.number.cast("double"), lit("") if self.key is None else self.key


class Bucket(NamedTuple):
    """A contiguous range of one series. ``last_key`` is None until its keys have been scanned."""

    series: str
    low: float
    high: float
    first_key: str
    last_key: str | None
    rows: int

    @property
    def is_exact(self) -> bool:
        """Whether all rows in the bucket have the same number and key."""
        return self.low == self.high and self.first_key == self.last_key


class Histograms:
    """Bucket counts of several series over one materialized table, refined on demand.

    All series share each scan. Null numbers are skipped, and rows are weighted by ``weight``.
    """

    def __init__(
        self, rows: DataFrame, series: Mapping[str, Series], weight: str | None = None
    ) -> None:
        self._names = list(series)
        stack_args = chain.from_iterable(
            (lit(index), *s.as_pair()) for index, s in enumerate(series.values())
        )
        self._values = rows.select(
            stack(lit(len(series)), *stack_args).alias("series", "number", "key"),
            expr(f"{weight or 1} AS weight"),
        ).where("number IS NOT NULL")

        self._buckets: dict[str, list[Bucket]] = {name: [] for name in series}
        grouped = self._values.groupBy("series", magnitude_bucket("number"))
        bucket_stats = grouped.agg(
            F.min("number"), F.max("number"), F.sum("weight")
        ).collect()
        for index, _, low, high, total in sorted(bucket_stats):
            name = self._names[index]
            last_key = "" if series[name].key is None else None
            self._buckets[name].append(Bucket(name, low, high, "", last_key, total))

    def buckets(self, series: str) -> Sequence[Bucket]:
        """Return the series' current buckets in ascending order."""
        return self._buckets[series]

    def total(self, series: str) -> int:
        """Return the number of non-null rows in the series."""
        return sum(bucket.rows for bucket in self._buckets[series])

    def values_at(
        self, positions: Mapping[str, Sequence[int]]
    ) -> dict[str, dict[int, Bucket]]:
        """Return the exact bucket at each zero-based position of each named series."""
        while True:
            located = {
                name: self._locate(name, targets) for name, targets in positions.items()
            }
            inexact = {
                b
                for buckets in located.values()
                for b in buckets.values()
                if not b.is_exact
            }
            if not inexact:
                return located
            self.split(inexact)

    def split(self, buckets: Iterable[Bucket]) -> None:
        """Split a small number of inexact buckets into sub-buckets in one scan."""
        to_split = set(buckets)
        ranges = create_local_dataframe(
            self._values.sparkSession,
            [
                (
                    self._names.index(b.series),
                    b.low,
                    b.high,
                    b.first_key,
                    b.last_key,
                    _key_prefix_length(b),
                )
                for b in to_split
            ],
            "series int, low double, high double, first_key string, last_key string, bytes int",
        )
        in_range = self._values.join(broadcast(ranges), "series").where(
            "number BETWEEN low AND high AND key BETWEEN first_key AND coalesce(last_key, key)"
        )
        bucket_stats = in_range.groupBy(
            "series",
            "low",
            "first_key",
            expr(f"width_bucket(number, low, high, {_FAN_OUT})"),
            expr("substring(CAST(key AS BINARY), 1, bytes)"),
        ).agg(
            F.min("number"),
            F.max("number"),
            F.min("key"),
            F.max("key"),
            F.sum("weight"),
        )

        sub_buckets = [
            Bucket(self._names[row.series], *row[-5:]) for row in bucket_stats.collect()
        ]
        for name in {bucket.series for bucket in to_split}:
            unchanged = [
                bucket for bucket in self._buckets[name] if bucket not in to_split
            ]
            added = [bucket for bucket in sub_buckets if bucket.series == name]
            self._buckets[name] = sorted(
                unchanged + added, key=lambda b: (b.low, b.first_key)
            )

    def _locate(self, series: str, positions: Sequence[int]) -> dict[int, Bucket]:
        buckets = self._buckets[series]
        end_offsets = list(accumulate(bucket.rows for bucket in buckets))
        return {
            position: buckets[bisect_right(end_offsets, position)]
            for position in positions
        }


def sample_exactly(
    rows: DataFrame, key: str, size: Callable[[int], int], seed: int
) -> DataFrame:
    """Return a uniform sample of exactly ``size(row count)`` rows, or all if there are fewer.

    Rows are selected in hash order of their unique string ``key``. The sample is then a plain
    filter, so it is deterministic across task retries.
    """
    hashed = xxhash64(lit(seed), key).cast("double")
    histograms = Histograms(rows, {"draw": Series(hashed, col(key))})
    total = histograms.total("draw")
    last_position = min(size(total), total) - 1
    if last_position < 0:
        return rows.limit(0)
    edge = histograms.values_at({"draw": [last_position]})["draw"][last_position]
    return rows.where(
        (hashed < edge.low) | ((hashed == edge.low) & (col(key) <= edge.first_key))
    )


def _key_prefix_length(bucket: Bucket) -> int:
    """Return how many key bytes to split a bucket on: enough to go past its common key prefix."""
    if bucket.low < bucket.high:
        return 0
    if bucket.rows <= _FAN_OUT:
        return _FULL_KEY_BYTES
    prefix = os.path.commonprefix(
        [bucket.first_key.encode(), (bucket.last_key or "").encode()]
    )
    return len(prefix) + _KEY_BYTES_PER_SPLIT
