"""Test CSV reading and writing. All test data, including malformed input, is synthetic."""

import gzip

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopstrata import DataError
from shopstrata.sources.tables import read_exports
from tests.support import to_sorted_tuples

SCHEMA = StructType([StructField("id", LongType()), StructField("text", StringType())])


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(DataError, match=r"sellers\.csv"):
        read_exports(spark, str(tmp_path))["sellers"]


def test_read_exports_supports_custom_file_patterns(spark, tmp_path):
    header = "product_category_name,product_category_name_english\n"
    (tmp_path / "names-1.csv").write_text(f"{header}livros,books\n")
    (tmp_path / "names-2.csv").write_text(f"{header}moda,fashion\n")
    tables = read_exports(spark, str(tmp_path), {"category_translation": "names-*.csv"})
    assert to_sorted_tuples(tables["category_translation"]) == [
        ("livros", "books"),
        ("moda", "fashion"),
    ]
    with pytest.raises(ValueError, match="unknown table"):
        read_exports(spark, str(tmp_path), {"translations": "names-1.csv"})
