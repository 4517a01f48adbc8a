"""Compact binary encoding of ID columns for use during joins.

IDs make up most of the join shuffle data, and shuffle compression is ineffective on hex strings.
IDs of 32 lowercase hex digits are therefore packed into 16 bytes, while other IDs use their raw
bytes. Packing preserves equality without collisions, but does not preserve sort order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "review_id",
)

_HEX_ID_PATTERN = r"\A[0-9a-f]{32}\z"


def pack_ids(df: DataFrame) -> DataFrame:
    """Encode string ID columns as binary. Both sides of a join must be packed."""

    def build_pack_expr(name: str) -> str:
        # Pad other IDs of 16 or more bytes by one byte to distinguish them from packed hex IDs.
        return (
            f"CASE WHEN {name} RLIKE r'{_HEX_ID_PATTERN}' THEN unhex({name}) "
            f"ELSE binary(concat(IF(octet_length({name}) < 16, '', ' '), {name})) END"
        )

    return _convert_id_columns(df, "string", build_pack_expr)


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode packed ID columns back to their original strings."""

    def build_unpack_expr(name: str) -> str:
        return (
            f"CASE WHEN length({name}) = 16 THEN lower(hex({name})) "
            f"ELSE string(substring({name}, IF(length({name}) < 16, 1, 2))) END"
        )

    return _convert_id_columns(df, "binary", build_unpack_expr)


def _convert_id_columns(
    df: DataFrame, source_type: str, build_expr: Callable[[str], str]
) -> DataFrame:
    id_columns = [
        name for name, dtype in df.dtypes if name in ID_COLUMNS and dtype == source_type
    ]
    return df.withColumns({name: expr(build_expr(name)) for name in id_columns})
