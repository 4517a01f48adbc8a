"""Equal-frequency (quantile) binning.

Given N rows, a row with b strictly smaller values falls in bin ``ceil(bins * b / (N - 1))``, with a
minimum of 1. Equal values therefore share a bin, and bins are right-closed. Equivalently, the bin
is one plus the number of cut points below the value, where cut point j is the value at zero-based
position ``floor(j * (N - 1) / bins)``. Binning thus needs only a few order statistics rather than a
rank for every row.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx, stack, struct

from shopstrata.operators.ranking import KeyRanges, magnitude_bucket, values_at
from shopstrata.operators.selection import Histograms, Series
from shopstrata.sources.scratch import materialize

_SKETCH_ACCURACY = 10_000
_SKETCH_KEY_RANGES = 4096


@dataclass(frozen=True)
class Bins:
    """Bin boundaries for one series, computed over an entire table.

    Attributes:
        cuts: Inclusive (number, key) upper bound of every bin except the last.
        edges: Interpolated quantiles from minimum to maximum. For a keyed series, these are
            quantiles of the ranks 1 to N. Empty if the table is empty.
    """

    cuts: tuple[tuple[float, str], ...] = ()
    edges: tuple[float, ...] = ()

    @property
    def has_equal_edges(self) -> bool:
        """Whether ties produce duplicate edges, making the bins degenerate."""
        return len(set(self.edges)) < len(self.edges)

    def number(self, series: Series) -> Column:
        """Return the one-based bin number of each row."""
        cuts = (
            Series(lit(value), None if series.key is None else lit(key))
            for value, key in self.cuts
        )
        return _bin_number(series, cuts)


@dataclass(frozen=True)
class QuantilePosition:
    """The position of quantile ``part / parts`` in a sorted sequence of ``rows`` values."""

    rows: int
    part: int
    parts: int

    @property
    def neighbours(self) -> tuple[int, int]:
        """The zero-based positions bracketing the quantile; equal if no interpolation is needed."""
        lower, remainder = divmod(self.part * (self.rows - 1), self.parts)
        return lower, lower + (remainder > 0)

    def interpolate(self, lower: float, upper: float) -> float:
        """Linearly interpolate the quantile from the values at its two neighbouring positions."""
        return (
            lower
            + (upper - lower) * (self.part * (self.rows - 1) % self.parts) / self.parts
        )


def compute_exact_bins(
    df: DataFrame, series: Mapping[str, Series], num_bins: int
) -> dict[str, Bins]:
    """Compute exact bin boundaries for each series over an entire materialized DataFrame."""
    histograms = Histograms(df, series)
    edges = {
        name: [
            QuantilePosition(histograms.total(name), j, num_bins)
            for j in range(num_bins + 1)
        ]
        for name in series
        if histograms.total(name)
    }
    cut_positions = {
        name: [edge.neighbours[0] for edge in quantiles[1:-1]]
        for name, quantiles in edges.items()
    }
    edge_neighbours = {
        name: [position for edge in quantiles for position in edge.neighbours]
        for name, quantiles in edges.items()
        if series[name].key is None
    }
    values = histograms.values_at(cut_positions | edge_neighbours)

    def build_bins(name: str) -> Bins:
        def get_value(position: int) -> float:
            return (
                values[name][position].low if name in edge_neighbours else position + 1
            )

        return Bins(
            tuple(
                (values[name][pos].low, values[name][pos].first_key)
                for pos in cut_positions[name]
            ),
            tuple(
                edge.interpolate(*map(get_value, edge.neighbours))
                for edge in edges[name]
            ),
        )

    return {name: build_bins(name) if name in edges else Bins() for name in series}


def bin_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    series: Mapping[str, Series],
    num_bins: int,
) -> DataFrame:
    """Add a column per series with each row's exact bin number within its group.

    Supports any number of groups of any size. ``df`` should be materialized, and keyed series must
    have integer values.
    """
    bucket_cols = {
        f"_{name}_block": (
            magnitude_bucket(spec.number) if spec.key is None else _key_block(df, spec)
        )
        for name, spec in series.items()
    }
    stack_args = chain.from_iterable(
        (lit(index), *spec.as_pair(), F.col(f"_{name}_block"))
        for index, (name, spec) in enumerate(series.items())
    )
    stacked_df = df.withColumns(bucket_cols).select(
        *group_cols,
        stack(lit(len(series)), *stack_args).alias("series", "number", "key", "block"),
    )
    positions = {
        f"cut{j}": expr(f"{j} * (rows_total - 1) DIV {num_bins}")
        for j in range(1, num_bins)
    }
    sort_key = struct("number", "key")
    cuts_by_series = values_at(
        stacked_df, [*group_cols, "series"], sort_key, F.col("block"), positions
    )
    cuts_by_group = cuts_by_series.groupBy(*group_cols).agg(
        *(
            expr(f"max(IF(series = {index}, {cut}, NULL)) AS _{name}_{cut}")
            for index, name in enumerate(series)
            for cut in positions
        )
    )

    def get_cuts(name: str) -> list[Series]:
        columns = (F.col(f"_{name}_{cut}") for cut in positions)
        return [Series(column["number"], column["key"]) for column in columns]

    bin_cols = {
        name: _bin_number(spec, get_cuts(name)) for name, spec in series.items()
    }
    binned_df = df.join(materialize(cuts_by_group), list(group_cols)).withColumns(
        bin_cols
    )
    return binned_df.select(*df.columns, *series)


def bin_approximately(
    df: DataFrame, series: Mapping[str, Series], num_bins: int
) -> DataFrame:
    """Add a bin number column per series, estimating cut points with a one-pass quantile sketch.

    Only rows within about 0.01% of a cut point's rank can be assigned to an adjacent bin. Keyed
    series are sketched by key range, which raises the worst-case error to a few tenths of a percent.
    """
    sketch_cols = {
        name: (
            spec.number
            if spec.key is None
            else _key_block(df, spec, _SKETCH_KEY_RANGES)
        )
        for name, spec in series.items()
    }
    probabilities = [j / num_bins for j in range(1, num_bins)]
    double_cols = (value.cast("double") for value in sketch_cols.values())
    cuts_by_series = df.agg(
        *(approximate_quantiles(col, probabilities) for col in double_cols)
    ).first()
    return df.withColumns(
        {
            name: _bin_number(Series(value), (Series(lit(cut)) for cut in cuts or ()))
            for (name, value), cuts in zip(
                sketch_cols.items(), cuts_by_series, strict=True
            )
        }
    )


def approximate_quantiles(col: str | Column, probabilities: Sequence[float]) -> Column:
    """Aggregate to an array of approximate quantiles in bounded memory, with 0.01% rank error."""
    return percentile_approx(col, list(probabilities), _SKETCH_ACCURACY)


def _key_block(df: DataFrame, series: Series, num_ranges: int | None = None) -> Column:
    return KeyRanges.sample(df, series.key, num_ranges).block(*series)


def _bin_number(series: Series, cuts: Iterable[Series]) -> Column:
    value = series.number.cast("double")

    def is_above(cut: Series) -> Column:
        if series.key is None:
            return value > cut.number
        return (value > cut.number) | ((value == cut.number) & (series.key > cut.key))

    return sum((is_above(cut).cast("int") for cut in cuts), lit(1))
