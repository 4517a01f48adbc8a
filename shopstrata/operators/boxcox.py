"""The Box-Cox power transform (Box and Cox, "An Analysis of Transformations", 1964).

The likelihood depends on the data only through the count of each distinct value, so Spark computes
the counts and the exponent is optimized locally on the resulting small histogram.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expm1, log

_DECIMALS = 4
_PRECISION = 1e-9


def transform(col: str, exponent: float) -> Column:
    """Return ``(col^exponent - 1) / exponent``, or ``log(col)`` if the exponent is 0."""
    return expm1(log(col) * exponent) / exponent if exponent else log(col)


@dataclass(frozen=True)
class ValueCounts:
    """Distinct positive values and their frequencies."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: Mapping[int, int]) -> "ValueCounts":
        """Build from a mapping of value to count."""
        return cls(*np.array(sorted(counts.items()), dtype=float).T)

    def best_exponent(self) -> float:
        """Return the maximum-likelihood exponent, rounded to four decimals.

        Requires at least two distinct values. The log-likelihood is concave, so bisection on its
        derivative finds the maximum. The bracket expands as needed: when nearly all customers buy
        only once, the exponent is far below the conventional lower bound of -2.
        """
        low, high = -1.0, 2.0
        while self._slope(low) < 0:
            low, high = 2 * low, low
        while self._slope(high) > 0:
            low, high = high, 2 * high
        while high - low > _PRECISION * max(1.0, abs(low)):
            mid = (low + high) / 2
            low, high = (mid, high) if self._slope(mid) > 0 else (low, mid)
        return round((low + high) / 2, _DECIMALS) + 0.0

    def log_likelihood(self, exponent: float) -> float:
        """Return the profile log-likelihood of an exponent, omitting the constant term."""
        _, stddev = self.mean_and_deviation(exponent)
        log_sum = self.counts @ np.log(self.values)
        return float((exponent - 1) * log_sum - self.counts.sum() * np.log(stddev))

    def mean_and_deviation(self, exponent: float) -> tuple[float, float]:
        """Return the mean and population standard deviation of the transformed values."""
        transformed = _boxcox_from_logs(np.log(self.values), exponent)
        variance = self._mean(self._centred(transformed) ** 2)
        return self._mean(transformed), float(np.sqrt(variance))

    def skewness(self, exponent: float = 1.0) -> float:
        """Return the population skewness of the transformed values (by default, the raw values)."""
        centred = self._centred(
            _boxcox_from_logs(self._centred(np.log(self.values)), exponent)
        )
        return self._mean(centred**3) / self._mean(centred**2) ** 1.5

    def _slope(self, exponent: float) -> float:
        """Return a value with the same sign as the derivative of the log-likelihood.

        After normalizing by the geometric mean, the likelihood increases exactly where the variance
        of the transformed values decreases, and exponentiation does not overflow near the optimum.
        """
        log_values = self._centred(np.log(self.values))
        transformed = _boxcox_from_logs(log_values, exponent)
        scaled = exponent * log_values
        if np.abs(scaled).max() < 1e-4:
            derivative = log_values**2 * (1 / 2 + scaled / 3 + scaled**2 / 8)
        else:
            derivative = (log_values * np.exp(scaled) - transformed) / exponent
        return -self._mean(self._centred(transformed) * self._centred(derivative))

    def _mean(self, values: np.ndarray) -> float:
        return float(np.average(values, weights=self.counts))

    def _centred(self, values: np.ndarray) -> np.ndarray:
        return values - self._mean(values)


def _boxcox_from_logs(log_values: np.ndarray, exponent: float) -> np.ndarray:
    return np.expm1(exponent * log_values) / exponent if exponent else log_values
