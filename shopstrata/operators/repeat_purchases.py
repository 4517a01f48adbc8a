"""The BG/NBD model of repeat purchases (Fader, Hardie and Lee, 2005).

An active customer visits at a daily rate drawn from Gamma(r, alpha), and after each repeat visit
drops out permanently with a probability drawn from Beta(a, b). Identical histories are aggregated
into one weighted row, so the purchase window's length bounds the size of each fitting pass.
"""

import json
from dataclasses import asdict, astuple, dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    datediff,
    exp,
    from_json,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
)

from shopstrata.errors import DataError, ModelError
from shopstrata.operators.newton import maximize
from shopstrata.sources.schemas import CUSTOMER, PURCHASED
from shopstrata.sources.scratch import materialize
from shopstrata.sources.storage import Journal

HISTORY_COLUMNS = ("repeat_visits", "span_days", "age_days")

# Initial (r, a, b) for heterogeneous and homogeneous visit rates, each at two dropout settings.
_INITIAL_PARAMS = ((0.3, 0.5, 5.0), (0.3, 2.0, 1.0), (3.0, 0.3, 0.3), (3.0, 4.0, 4.0))


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """BG/NBD model: Gamma(shape ``r``, rate ``alpha``) visit rates, Beta(``a``, ``b``) dropout."""

    r: float
    alpha: float
    a: float
    b: float

    def __post_init__(self) -> None:
        if not all(0 < value < np.inf for value in astuple(self)):
            raise ModelError(f"parameters must be positive and finite: {self}")

    def forecast(self, histories: DataFrame, days: int) -> DataFrame:
        """Add ``p_active`` and ``expected_visits`` over ``days`` to materialized histories."""
        if days < 1:
            raise ValueError("a forecast must cover at least one day")
        keys = ["repeat_visits", "age_days"]
        forecasts = (
            histories.select(*keys)
            .distinct()
            .withColumn("visits", self._if_active(days))
        )
        p_active = exp(-_dropout_term(*map(lit, astuple(self))))
        return histories.join(materialize(forecasts), keys).select(
            *histories.columns,
            p_active.alias("p_active"),
            (p_active * col("visits")).alias("expected_visits"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save as the current repeat-purchase model, leaving the cluster model unchanged."""
        _open_version_journal(spark, model_dir).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RepeatPurchaseModel":
        """Load the most recently saved model."""
        params = _open_version_journal(spark, model_dir).current()
        if params is None:
            raise ModelError(f"no repeat-purchase model has been saved in {model_dir}")
        return cls(**params)

    def _if_active(self, days: int) -> Column:
        """Return the expected visits in the next ``days``, given that the customer is active.

        Without dropout the visit count is negative binomial. This sums, far into the tail, the
        probability of ``n`` visits times the expected number of them before dropout. All terms are
        positive, avoiding the hypergeometric form's catastrophic cancellation near ``a = 1``.
        """
        shape = self.r + col("repeat_visits")
        post_b = self.b + col("repeat_visits")
        scale = days / (self.alpha + col("age_days"))
        max_n = ceil(
            shape * scale + 12 * sqrt(shape * scale * (1 + scale)) + 40 * (1 + scale)
        )

        def make_state(*values: Column) -> Column:
            names = "log_chance", "survival", "visits", "total"
            return struct(
                *(value.alias(name) for value, name in zip(values, names, strict=True))
            )

        def add_term(acc: Column, n: Column) -> Column:
            log_prob = acc["log_chance"] + log(
                (shape + (n - 1)) / n * scale / (1 + scale)
            )
            survival = acc["survival"] / (1 + self.a / (post_b + (n - 1)))
            visits = acc["visits"] + acc["survival"]
            return make_state(
                log_prob, survival, visits, acc["total"] + exp(log_prob) * visits
            )

        initial_state = make_state(-shape * log1p(scale), lit(1.0), lit(0.0), lit(0.0))
        return aggregate(sequence(lit(1), max_n), initial_state, add_term)["total"]


def build_visit_histories(
    orders: DataFrame, as_of_date: date, *extra_cols: str
) -> DataFrame:
    """Materialize each customer's ``extra_cols``, ``HISTORY_COLUMNS`` and mean ``visit_value``.

    A visit is a date with a purchase, and its value is the total ``amount`` of that date's orders.
    """
    day = col(PURCHASED).cast("date").alias("day")
    visits = orders.groupBy(CUSTOMER, *extra_cols, day).agg(
        F.sum("amount").alias("amount")
    )
    return materialize(
        visits.groupBy(CUSTOMER, *extra_cols).agg(
            (count("*") - 1).alias("repeat_visits"),
            datediff(F.max("day"), F.min("day")).cast("bigint").alias("span_days"),
            datediff(lit(as_of_date), F.min("day")).cast("bigint").alias("age_days"),
            (F.sum("amount").cast("double") / count("*")).alias("visit_value"),
        )
    )


def fit_repeat_purchases(histories: DataFrame) -> RepeatPurchaseModel:
    """Fit the model to all histories by unpenalized maximum likelihood.

    If the likelihood only plateaus as a parameter approaches 0 or infinity, the fit stops at
    finite values, once a step improves it by less than 1e-7 per customer.

    Raises:
        DataError: If no customer has a repeat visit.
    """
    weighted = materialize(
        histories.groupBy(*HISTORY_COLUMNS).agg(count("*").alias("customers"))
    )
    # At most one row per day of the purchase window, since a customer has at most one visit a day.
    totals = weighted.groupBy("repeat_visits").agg(
        F.sum("customers"), F.sum(col("customers") * col("age_days"))
    )
    repeats, customers, days = (
        np.array(sorted(totals.collect()), np.int64).reshape(-1, 3).T
    )
    if not repeats.any():
        raise DataError("cannot fit repeat purchases: no customer has a repeat visit")

    def mean_log_likelihood(log_params: np.ndarray) -> np.ndarray:
        candidates = np.exp(log_params)
        total = _count_terms(candidates, repeats) @ customers + _timing_terms(
            candidates, weighted
        )
        return total / customers.sum()

    days_per_visit = days.sum() / (repeats @ customers)
    initial_log_params = np.log(
        [(r, r * days_per_visit, a, b) for r, a, b in _INITIAL_PARAMS]
    )
    return RepeatPurchaseModel(
        *np.exp(maximize(mean_log_likelihood, initial_log_params)).tolist()
    )


def _count_terms(candidates: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood's gamma and beta terms per candidate and repeat visit count."""
    r, _, a, b = candidates.T[:, :, None]
    prior_repeats = np.arange(repeats.max())
    log_factors = np.log(r + prior_repeats) - np.log1p(a / (b + prior_repeats))
    return np.pad(log_factors.cumsum(axis=1), ((0, 0), (1, 0)))[:, repeats]


def _timing_terms(candidates: np.ndarray, weighted_histories: DataFrame) -> np.ndarray:
    """Sum the remaining log-likelihood terms over all customers, for all candidates in one pass."""
    param_sets = from_json(lit(json.dumps(candidates.tolist())), "array<array<double>>")
    r, alpha, a, b = (col("parameters")[i] for i in range(4))
    age_term = r * log1p(col("age_days") / alpha)
    visit_term = col("repeat_visits") * log(alpha + col("age_days"))
    sums = (
        weighted_histories.select(
            "*", posexplode(param_sets).alias("trial", "parameters")
        )
        .groupBy("trial")
        .agg(
            F.sum(
                col("customers")
                * (_dropout_term(r, alpha, a, b) - age_term - visit_term)
            )
        )
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _dropout_term(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Return ``log(1 + odds)`` of dropout at the last visit, or 0 if there is no repeat visit."""
    repeats, span, age = map(col, HISTORY_COLUMNS)
    inactivity_term = (r + repeats) * log1p((age - span) / (alpha + span))
    log_odds = log(a) - log(b + (repeats - 1)) + inactivity_term
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return when(repeats > 0, softplus).otherwise(0.0)


def _open_version_journal(spark: SparkSession, model_dir: str) -> Journal:
    return Journal(spark, f"{model_dir}/repeat-purchase-versions")
