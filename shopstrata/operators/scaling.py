"""Transform skewed RFM measures into standardized features for clustering."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from shopstrata.errors import DataError
from shopstrata.operators import boxcox

log = logging.getLogger(__name__)

FEATURES = ("recency", "monetary", "frequency")
Z_COLUMNS = tuple(f"z_{name}" for name in FEATURES)

_LOG_FEATURES = ("recency", "monetary")
_LOG_SCALE = 1000


@dataclass(frozen=True)
class Scaling:
    """Fitted scaling parameters, in the order of ``FEATURES``.

    Recency and monetary become natural logarithms rounded to three decimals, and frequency is
    Box-Cox transformed. ``means`` and ``deviations`` describe those transformed values.
    """

    boxcox_lambda: float
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> "Scaling":
        """Deserialize scaling parameters from a parsed JSON object."""
        return cls(
            float(data["boxcox_lambda"]),
            tuple(data["means"]),
            tuple(data["deviations"]),
        )

    def apply(self, measures: DataFrame) -> DataFrame:
        """Keep customers with positive spend and add ``Z_COLUMNS``. Constant features map to 0."""
        transformed = {
            name: _fixed_point_log(name) / _LOG_SCALE for name in _LOG_FEATURES
        }
        transformed["frequency"] = boxcox.transform("frequency", self.boxcox_lambda)
        features = {
            f"z_{name}": (transformed[name] - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(
                FEATURES, self.means, self.deviations, strict=True
            )
        }
        return measures.where(can_be_scaled()).withColumns(features)


@dataclass(frozen=True)
class ScalingFit:
    """A fitted scaling, with counts of the customers included in and excluded from the fit."""

    scaling: Scaling
    customers: int
    set_aside: int
    frequencies: boxcox.ValueCounts


def can_be_scaled() -> Column:
    """Return a predicate for positive spend, which the log transform requires."""
    return expr("monetary > 0")


def fit_scaling(measures: DataFrame, strict: bool = False) -> ScalingFit:
    """Fit the Box-Cox exponent, means and population standard deviations in one pass.

    One row is collected per distinct frequency. Frequencies sum to the number of sales rows, so
    R rows yield at most sqrt(2R) distinct values. The rounded logarithms are summed as exact
    integers, which makes the result independent of partitioning.

    Raises:
        DataError: If frequency is constant, or in strict mode if a customer has no spend.
    """
    log_measures = measures.select(
        when(can_be_scaled(), col("frequency")).alias("frequency"),
        *(_fixed_point_log(name).cast("bigint").alias(name) for name in _LOG_FEATURES),
    )
    sums = log_measures.groupBy("frequency").agg(
        F.count("*").alias("customers"),
        *(F.sum(name).alias(name) for name in _LOG_FEATURES),
        *(
            expr(f"sum(CAST({n} * {n} AS DECIMAL(18))) AS {n}_squares")
            for n in _LOG_FEATURES
        ),
    )
    groups = {row.frequency: row for row in sums.collect()}
    num_excluded = groups.pop(None).customers if None in groups else 0
    if num_excluded and strict:
        raise DataError(
            f"{num_excluded} customer(s) cannot be scaled: monetary is not above 0"
        )
    if num_excluded:
        log.warning("%d customer(s) set aside: monetary is not above 0", num_excluded)
    if not groups:
        raise DataError(
            "there is no customer to scale; check the exports and the purchase window"
        )
    if len(groups) == 1:
        raise DataError(
            "cannot fit a Box-Cox exponent: frequency does not vary among customers"
        )

    frequencies = boxcox.ValueCounts.of(
        {value: row.customers for value, row in groups.items()}
    )
    exponent = frequencies.best_exponent()
    moments = {
        name: _log_moments(list(groups.values()), name) for name in _LOG_FEATURES
    }
    moments["frequency"] = frequencies.mean_and_deviation(exponent)
    means, stddevs = zip(*(moments[name] for name in FEATURES), strict=True)
    num_customers = sum(row.customers for row in groups.values())
    return ScalingFit(
        Scaling(exponent, means, stddevs), num_customers, num_excluded, frequencies
    )


def _fixed_point_log(measure: str) -> Column:
    """Return the natural logarithm as a whole number of thousandths."""
    return expr(f"rint(ln({measure}) * {_LOG_SCALE})")


def _log_moments(groups: Sequence[Row], measure: str) -> tuple[float, float]:
    count = sum(row.customers for row in groups)
    total = sum(row[measure] for row in groups)
    sum_squares = sum(int(row[f"{measure}_squares"]) for row in groups)
    scale = count * _LOG_SCALE
    return total / scale, math.sqrt(count * sum_squares - total**2) / scale
