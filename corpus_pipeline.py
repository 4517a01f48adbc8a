"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output and the table directory. All stages
except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from shopstrata.llm.credentials import redact_secrets
from shopstrata.llm.language import fit_language_model, filter_identified_documents
from shopstrata.llm.mixing import resample_sources
from shopstrata.llm.pieces import encode_pieces
from shopstrata.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from shopstrata.llm.simhash import drop_near_duplicates
from shopstrata.sources.scratch import materialize, scratch_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on labelled documents and drop documents it cannot identify."""
    return filter_identified_documents(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distance <= 4."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated parts, updating ``n_chars`` where the text changes."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    return resample_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best SentencePiece segmentations, validated by decoding."""
    passthrough_columns = [name for name in docs.columns if name != "text"]
    encoded_df = encode_pieces(
        docs, tokenizer_file(PIECE_MODEL), keep=passthrough_columns
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), scratch_path(spark, name))
    return docs
