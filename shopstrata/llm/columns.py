"""Helpers for handling input columns with arbitrary names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def exclude_columns(names: Iterable[str], excluded_names: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``excluded_names``, ignoring case."""
    excluded = {name.lower() for name in excluded_names}
    return [name for name in names if name.lower() not in excluded]


class AliasedTable:
    """A DataFrame with positional column aliases that prevent collisions with result columns."""

    def __init__(self, rows: DataFrame) -> None:
        self._original = rows.columns
        self.rows = rows.toDF(
            *(f"column_{index}" for index in range(len(rows.columns)))
        )

    def name(self, original_name: str) -> str:
        """Return the alias of a column in ``rows``."""
        return self.rows.columns[self._original.index(original_name)]

    def restore(self, result_df: DataFrame) -> DataFrame:
        """Select only the input columns from ``result_df`` and restore their original names."""
        return result_df.select(*self.rows.columns).toDF(*self._original)
