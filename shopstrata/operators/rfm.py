"""Recency, frequency and monetary value (RFM): measures, scores, segments and levels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, expr, lit

from shopstrata.errors import DataError
from shopstrata.functions.numbers import money_sum
from shopstrata.functions.text import to_sortable_string
from shopstrata.functions.times import whole_days_between
from shopstrata.operators.binning import (
    Bins,
    bin_approximately,
    bin_within_groups,
    compute_exact_bins,
)
from shopstrata.operators.ranking import KeyRanges, add_running_totals
from shopstrata.operators.selection import Series
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import ObservedMetrics, materialize

MEASURES = ("recency", "frequency", "monetary")
LEVELS = ("Bronze", "Silver", "Gold")
TERTILES = 3

_MEASURE_OF_SCORE = dict(zip("rfm", MEASURES, strict=True))


@dataclass(frozen=True)
class Scores:
    """Scored customers and the bins used for recency, frequency, monetary and rfm_score."""

    table: DataFrame
    bins: Mapping[str, Bins]

    def require_distinct_edges(self) -> "Scores":
        """Validate that bin edges are distinct. Duplicates occur when most customers tie.

        Raises:
            DataError: For the first measure with duplicate bin edges.
        """
        for name, bins in self.bins.items():
            if bins.has_equal_edges:
                raise DataError(
                    f"cannot score {name}: its bin edges {list(bins.edges)} coincide"
                )
        return self


def aggregate_totals(
    df: DataFrame,
    keys: Sequence[str] = (CUSTOMER,),
    time: str = PURCHASED,
    amount: str = "payment_value",
    weight: str | None = None,
    details: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` and ``monetary`` per key.

    Accepts any table with key, timestamp and amount columns. Frequency is the row count, optionally
    weighted by ``weight``, and monetary sums ``amount``. ``details`` are extra aggregates per key.
    """
    return df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in (details or {}).items()),
        F.max(time).alias("last_purchase"),
        (F.sum(weight) if weight else count("*")).alias("frequency"),
        money_sum(amount).alias("monetary"),
    )


def measure(totals: DataFrame) -> DataFrame:
    """Materialize ``totals`` and replace ``last_purchase`` with ``recency``."""
    metrics = ObservedMetrics(latest=F.max("last_purchase").cast("string"))
    df = materialize(metrics.watch(totals))
    latest = lit(metrics.values()["latest"]).cast("timestamp_ntz")
    return df.select(
        *(recency_days(latest) if c == "last_purchase" else c for c in df.columns)
    )


def recency_days(latest_purchase: Column) -> Column:
    """Return whole days from ``last_purchase`` to the snapshot, a day after the latest purchase."""
    return (whole_days_between("last_purchase", latest_purchase) + 1).alias("recency")


def filter_by_spend_cap(measures: DataFrame, cap: Decimal | int) -> DataFrame:
    """Keep customers whose spend is less than or equal to the cap."""
    return measures.where(col("monetary") <= lit(cap))


def score(
    measures: DataFrame,
    key: str = CUSTOMER,
    bins: int = TERTILES,
    levels: Sequence[str] = LEVELS,
) -> Scores:
    """Add ``r``, ``f``, ``m``, ``rfm_segment``, ``rfm_score`` and ``rfm_level`` to the measures.

    Higher is better, so ``r`` is highest for the most recent buyers. Most customers buy once, so
    ties in frequency are broken by key and equal frequencies may get different ``f``. The levels
    are quantile bins of the summed score. ``measures`` should already be materialized.
    """
    series = _build_score_series(measures, key)
    score_bins = compute_exact_bins(measures, series, bins)
    binned = measures.withColumns(
        {name: score_bins[name].number(s) for name, s in series.items()}
    )
    scored = _with_rfm_score(
        _invert_recency_score(binned, bins).withColumn("rfm_segment", _segment_code())
    )

    total_score = Series(col("rfm_score"))
    level_bins = compute_exact_bins(scored, {"rfm_score": total_score}, len(levels))
    level = _level_name(level_bins["rfm_score"].number(total_score), levels)
    measure_bins = {_MEASURE_OF_SCORE[name]: b for name, b in score_bins.items()}
    return Scores(scored.withColumn("rfm_level", level), measure_bins | level_bins)


def score_within_groups(
    measures: DataFrame,
    by: Sequence[str],
    key: str = CUSTOMER,
    bins: int = TERTILES,
    scores: Sequence[str] = ("r", "f", "m"),
) -> DataFrame:
    """Add the requested scores, ranking each customer within their ``by`` group."""
    series = {
        name: s
        for name, s in _build_score_series(measures, key).items()
        if name in scores
    }
    return _invert_recency_score(bin_within_groups(measures, by, series, bins), bins)


def assign_levels_within_groups(
    scored: DataFrame, by: Sequence[str], levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Add ``rfm_score`` and assign ``rfm_level`` within each ``by`` group.

    Each group has few distinct scores, so a window over the per-score counts is enough.
    """
    summed = _with_rfm_score(scored)
    group_window = Window.partitionBy(*by)
    rows_before = F.sum("count").over(group_window.orderBy("rfm_score")) - col("count")
    bin_number = _bin_of_rank(
        rows_before, F.sum("count").over(group_window), len(levels)
    )
    counts = summed.groupBy(*by, "rfm_score").count()
    lookup = counts.select(
        *by, "rfm_score", _level_name(bin_number, levels).alias("rfm_level")
    )
    return summed.join(materialize(lookup), [*by, "rfm_score"]).select(
        *summed.columns, "rfm_level"
    )


def score_approximately(
    measures: DataFrame, key: str = CUSTOMER, bins: int = TERTILES
) -> DataFrame:
    """Add ``r``, ``f``, ``m`` and ``rfm_score`` using approximate quantiles as bin edges."""
    binned = bin_approximately(measures, _build_score_series(measures, key), bins)
    return _with_rfm_score(_invert_recency_score(binned, bins))


def rank_by_frequency(
    measures: DataFrame, key: str = CUSTOMER, bins: int = TERTILES
) -> DataFrame:
    """Rank customers 1 to N by frequency and then key, and bin the ranks into ``f``."""
    sort_key = to_sortable_string(measures.schema[key])
    block = KeyRanges.sample(measures, sort_key).block(col("frequency"), sort_key)
    ranked = add_running_totals(
        measures.select(key, "frequency"),
        [],
        ["frequency", key],
        block,
        {"customers": lit(1)},
    )
    rows_before = col("customers_before")
    return ranked.select(
        key,
        "frequency",
        (rows_before + 1).alias("frequency_rank"),
        _bin_of_rank(rows_before, col("customers_total"), bins).alias("f"),
    )


def _build_score_series(measures: DataFrame, key: str) -> dict[str, Series]:
    return {
        "r": Series(col("recency")),
        "f": Series(col("frequency"), to_sortable_string(measures.schema[key])),
        "m": Series(col("monetary")),
    }


def _bin_of_rank(rank: Column, total: Column, bins: int) -> Column:
    """Bin a zero-based rank as ``max(1, ceil(bins * rank / (total - 1)))``, using only integers."""
    return sum(
        ((rank * bins > (total - 1) * j).cast("int") for j in range(1, bins)), lit(1)
    )


def _invert_recency_score(binned: DataFrame, bins: int) -> DataFrame:
    return (
        binned.withColumn("r", expr(f"{bins + 1} - r"))
        if "r" in binned.columns
        else binned
    )


def _segment_code() -> Column:
    return expr("concat(string(r), string(f), string(m))")


def _with_rfm_score(scored: DataFrame) -> DataFrame:
    return scored.withColumn("rfm_score", expr("r + f + m"))


def _level_name(bin_number: Column, levels: Sequence[str]) -> Column:
    return element_at(lit(list(levels)), bin_number)
