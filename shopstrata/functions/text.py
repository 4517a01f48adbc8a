"""String normalization for match keys and sort keys."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, lower, lpad, trim
from pyspark.sql.types import IntegralType, StructField


def normalize_name(column_name: str) -> Column:
    """Lowercase a name column and trim leading and trailing spaces."""
    return trim(lower(column_name))


def normalize_unaccented_name(column_name: str) -> Column:
    """Lowercase, trim and strip accents from a name column in any Unicode normalization form.

    Spark has no Unicode normalization, so a Python UDF applies it once per distinct name per batch.
    """

    def fold_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).strip(" ")

    @arrow_udf("string")
    def fold_names(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        folded = pa.array(map(fold_text, encoded.dictionary.to_pylist()), pa.string())
        return folded.take(encoded.indices)

    return fold_names(column_name)


def to_sortable_string(key: StructField) -> Column:
    """Encode a string or integer key as a string whose code-point order matches the key's order."""
    if isinstance(key.dataType, IntegralType):
        unsigned = col(key.name).cast("bigint").bitwiseXOR(lit(-(2**63)))
        return lpad(F.hex(unsigned), 16, "0")
    return col(key.name).cast("string")
