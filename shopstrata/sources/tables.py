"""Load the marketplace's eight tables from Parquet or CSV exports."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.functions.missing import quoted
from shopstrata.session import (
    COMPRESSION_CONF,
    SKEW_HANDLING_CONF,
    map_concurrently,
    set_defaults,
)
from shopstrata.sources.csv_files import read_csv
from shopstrata.sources.schemas import SCHEMAS
from shopstrata.sources.scratch import once_per_scope

Tables = Mapping[str, DataFrame]

_DECLARED_COLUMNS = {name for schema in SCHEMAS.values() for name in schema.names}


@once_per_scope
def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read tables from ``<data_dir>/<table>.parquet``, preserving extra columns as for exports."""

    def read(name: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        schema = SCHEMAS[name]
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return df.selectExpr(*cast_exprs, *map(quoted, _extra_columns(name, df)))

    return _LazyTables(spark, read)


def write_tables(spark: SparkSession, tables: Tables, data_dir: str) -> None:
    """Write the tables as Parquet for ``read_tables``, so reports do not have to reparse CSV."""

    def write(table: tuple[str, DataFrame]) -> None:
        name, df = table
        df.write.parquet(f"{data_dir}/{name}.parquet", mode="overwrite")

    # Load all tables first so that a missing export fails before any table is overwritten.
    map_concurrently(spark, write, list(tables.items()))


def read_exports(
    spark: SparkSession,
    export_dir: str,
    file_names: Mapping[str, str] | None = None,
    single_line: Collection[str] = (),
) -> Tables:
    """Read tables from ``<export_dir>/<table>.csv``, each a file or a folder of part files.

    Args:
        file_names: File names or glob patterns that override the defaults, keyed by table.
        single_line: Tables with no multiline values, whose files are therefore splittable.
    """
    paths = export_paths(export_dir, file_names)
    return _LazyTables(
        spark,
        lambda name: read_csv(spark, paths[name], SCHEMAS[name], name in single_line),
    )


def export_paths(
    export_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the export path for each table."""
    files = {table: f"{table}.csv" for table in SCHEMAS} | dict(file_names or {})
    if len(files) > len(SCHEMAS):
        raise ValueError(
            f"unknown table(s): {', '.join(sorted(files.keys() - SCHEMAS.keys()))}"
        )
    return {table: f"{export_dir}/{file}" for table, file in files.items()}


def disambiguate_extra_columns(tables: Tables) -> Tables:
    """Rename undeclared columns that appear in multiple tables to ``<table>_<column>``."""
    name_counts = Counter(name.lower() for df in tables.values() for name in df.columns)
    duplicates = {name for name, count in name_counts.items() if count > 1}
    return {
        table: _prefix_extra_columns(table, df, duplicates)
        for table, df in tables.items()
    }


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame of parameters or statistics from rows and a DDL schema string.

    Using Arrow yields a local relation, so the planner knows its size and it needs no Python
    worker.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _extra_columns(table: str, df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.lower() not in SCHEMAS[table].names]


def _prefix_extra_columns(
    table: str, df: DataFrame, reserved: Collection[str]
) -> DataFrame:
    conflicts = [name for name in _extra_columns(table, df) if name.lower() in reserved]
    return (
        df.withColumnsRenamed({c: f"{table}_{c}" for c in conflicts})
        if conflicts
        else df
    )


class _LazyTables(Mapping[str, DataFrame]):
    """Loads each table on first access, so a report requires only the tables that it reads."""

    # Compare and hash by identity so that memoizing a step does not load every table.
    __eq__, __hash__ = object.__eq__, object.__hash__

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]) -> None:
        set_defaults(spark, SKEW_HANDLING_CONF | COMPRESSION_CONF)
        self._read = cache(
            lambda name: _prefix_extra_columns(name, read(name), _DECLARED_COLUMNS)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
