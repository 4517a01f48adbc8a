"""Queries that run each operator with production settings on a directory of Parquet tables."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    exists,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shopstrata.llm.approximate_search import measure_recall, search
from shopstrata.llm.credentials import RULES, scan_secrets
from shopstrata.llm.exact_search import exact_top_k
from shopstrata.llm.language import fit_language_model, identify_languages
from shopstrata.llm.mixing import mix_sources
from shopstrata.llm.pieces import encode_pieces
from shopstrata.llm.simhash import find_near_duplicate_groups
from shopstrata.llm.text_likelihood import score_texts
from shopstrata.llm.token_store import write_token_store
from shopstrata.llm.vector_index import build_index
from shopstrata.llm.vectors import Vectors
from shopstrata.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB SQL equivalent of top_inner_products.
TOP_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT asker.vec_id AS query_id, other.vec_id,
           list_inner_product(asker.vector, other.vector)::BIGINT AS score
    FROM quantized asker JOIN quantized other ON asker.vec_id <> other.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbors of every 100th embedding, with recall on a sample.

    Zero vectors represent missing embeddings and are excluded.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = Vectors.clean(embeddings.where(exists("embedding", lambda x: x != 0)))
    index = build_index(vectors)
    queries = vectors.where("vec_id % 100 = 0")
    neighbors = search(index, queries, k=10)
    return neighbors.withColumn(
        "measured_recall", lit(measure_recall(index, queries, neighbors, k=10))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and find the top 5 inner products for every 50th."""
    vectors = Vectors.clean(read_table(spark, data_dir, "embeddings"))
    quantized_col = transform("vector", lambda x: floor(256 * x.cast("double")))
    quantized = replace(vectors, rows=vectors.rows.withColumn("vector", quantized_col))
    return exact_top_k(quantized, quantized.where("vec_id % 50 = 0"), k=5)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into a token store and read back their locations, lengths and CRC-32s."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        scratch_path(spark, "tokens"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    return store.documents(raw=True).withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and spans, with 25% held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with 20% held out from training."""
    scores = score_texts(
        read_table(spark, data_dir, "documents"), train=~_in_fold(1, of=5)
    )
    result_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scores.select("doc_id", (~col("trained_on")).alias("held_out"), *result_cols)


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a checksum of each document's high-confidence findings, plus all spans.

    A high-confidence finding spans its whole match, so an assignment starts at its keyword.
    """

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    strong_kinds = [rule.kind for rule in RULES if rule.strong]
    rules = [replace(rule, whole_match=rule.strong) for rule in RULES]
    return scan_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources as uniformly as the repetition limit allows, with one row per document copy."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    columns = "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    return mixture.rows.select(*columns, lit(mixture.exponent).alias("exponent"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
