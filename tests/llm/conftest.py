"""Shared fixtures for the LLM training data tests."""

import pytest

from shopstrata.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.corpus import DOCUMENT_COLUMNS, odd_documents, write_table


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions for small tables, since every task starts a Python worker."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="package")
def corpus_dir(spark, tmp_path_factory):
    """Write ``odd_documents`` to a directory, with extra columns to test for name collisions."""
    return write_table(
        tmp_path_factory.mktemp("corpus"), odd_documents(), DOCUMENT_COLUMNS
    )


@pytest.fixture(scope="package")
def empty_dir(spark, tmp_path_factory):
    """Create a directory with empty documents and embeddings tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_table(data_dir, [], "vec_id long, embedding array<float>", "embeddings")
    return write_table(data_dir, [], DOCUMENT_COLUMNS)


@pytest.fixture(scope="package")
def model_file():
    """Return the path to the public SentencePiece model."""
    return tokenizer_file(PIECE_MODEL)
