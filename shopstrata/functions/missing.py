"""Consistent handling of missing values: null, NaN and empty strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def quoted(name: str) -> str:
    """Quote a column name so that any export header is safe to use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def blank_as_null(field: StructField) -> Column:
    """Replace NaN and empty strings with null. Whitespace-only strings are preserved."""
    name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return expr(f"IF({name} = '', NULL, {name})")
    if isinstance(field.dataType, DoubleType | FloatType):
        return expr(f"IF(isnan({name}), NULL, {name})")
    return expr(name)


def blanks_as_nulls(df: DataFrame) -> DataFrame:
    """Apply ``blank_as_null`` to every column."""
    return df.withColumns({field.name: blank_as_null(field) for field in df.schema})
