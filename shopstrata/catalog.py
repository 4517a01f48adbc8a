"""Registry of named pipeline steps and reports that run on a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopstrata.maintenance import current_scores, level_history
from shopstrata.model import load_model
from shopstrata.plans import campaigns, mart, steps
from shopstrata.reports import (
    cleaning_effects,
    clusters,
    estimates,
    fulfilment,
    model_checks,
    purchase_history,
    score_details,
    source_quality,
)
from shopstrata.settings import DEFAULTS, Settings

_MODULES = (
    steps,
    mart,
    campaigns,
    source_quality,
    cleaning_effects,
    score_details,
    purchase_history,
    clusters,
    model_checks,
    fulfilment,
    estimates,
    current_scores,
    level_history,
)

# Register every function defined in these modules whose first parameters are (spark, data_dir).
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Run a query, passing the settings, model and directories if its signature accepts them."""
    query_params = inspect.signature(QUERIES[name]).parameters
    kwargs = {"settings": settings, "model_dir": model_dir, "mart_dir": mart_dir}
    if model_dir and "model" in query_params:
        kwargs["model"] = load_model(spark, model_dir)
    return QUERIES[name](
        spark, data_dir, **{k: v for k, v in kwargs.items() if k in query_params}
    )
