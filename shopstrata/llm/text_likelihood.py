"""A hidden Markov language model for training on and scoring whole documents.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The vocabulary
grows with the corpus, so it is kept in a DataFrame. States emit from a bounded set of *symbols*:
each frequent word has its own, and all other words are hashed into classes by their prefix. So

    P(word | state) = P(symbol | state) * P(word | symbol).

The second factor is independent of the state, so it is factored out of the forward recursion and
applied exactly through a vocabulary join. Each class reserves a 0.5 pseudocount for unseen words.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from shopstrata.llm.columns import column
from shopstrata.llm.hmm import HiddenMarkovModel
from shopstrata.llm.ragged import (
    from_bytes,
    lists,
    lengths_to_offsets,
    sequence_indices,
    to_bytes,
)
from shopstrata.llm.saved import ModelDirectory
from shopstrata.llm.tasks import Batches, compute_columns, map_batches, slice_batches
from shopstrata.llm.words import Words
from shopstrata.sources.scratch import materialize

_MODEL_KIND = "text_model"

# Symbol ids are ordered: rare word classes, then the end token, then frequent words.
_CLASS_BITS = 10
_END_SYMBOL = 1 << _CLASS_BITS
_END_WORD = b""
_CLASS_PREFIX_BYTES = 3
_FREQUENT_WORD_BYTES = 64
_PSEUDOCOUNT = 0.5
_SYMBOL_SLICE_BYTES = 10 << 20
_TOKENS_PER_TASK = 1 << 25


@dataclass(frozen=True)
class HmmSettings:
    """Model size and training hyperparameters.

    Attributes:
        states: Number of hidden states.
        iterations: Number of Baum-Welch iterations, each over all training texts.
        max_words: Bounds the model size: a word needs a relative frequency of at least
            ``1 / max_words`` to get its own symbol. Other words keep exact counts within a class.
        min_count: Minimum count for a word to get its own symbol, so that its emission
            probabilities can be estimated.
        smoothing: Pseudocounts per symbol that smooth each state towards the overall frequencies.
        seed: Random seed for parameter initialization.
    """

    states: int = 8
    iterations: int = 5
    max_words: int = 1 << 19
    min_count: int = 5
    smoothing: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Exact counts of all training tokens.

    Attributes:
        table: Materialized DataFrame of ``word``, ``word_class`` and count ``n``.
        frequent: Words with their own symbol, in symbol order after the end token.
        tokens: Number of training tokens per symbol.
        types: Number of distinct training words per symbol.
    """

    table: DataFrame
    frequent: pa.Array
    tokens: np.ndarray
    types: np.ndarray


@dataclass(frozen=True)
class TextModel:
    """A fitted language model, consisting of vocabulary counts and HMM parameters."""

    vocabulary: Vocabulary
    hmm: HiddenMarkovModel

    def save(self, path: str) -> None:
        """Copy the model from scratch storage to ``path``, which must not already contain one."""
        vocab = self.vocabulary
        data, offsets = to_bytes(vocab.frequent)
        arrays = {
            "words": data,
            "offsets": offsets,
            "tokens": vocab.tokens,
            "types": vocab.types,
        }
        model_dir = ModelDirectory(vocab.table.sparkSession, path, _MODEL_KIND)
        model_dir.write(vars(self.hmm) | arrays, vocabulary=vocab.table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextModel":
        """Load a model written by ``save``, without collecting its word count table."""
        model_dir = ModelDirectory(spark, path, _MODEL_KIND)
        arrays = model_dir.arrays()
        frequent_words = from_bytes(arrays["words"], arrays["offsets"])
        return cls(
            Vocabulary(
                model_dir.table("vocabulary"),
                frequent_words,
                arrays["tokens"],
                arrays["types"],
            ),
            HiddenMarkovModel(
                arrays["initial"], arrays["transitions"], arrays["emissions"]
            ),
        )


def fit_text_model(
    docs: DataFrame, settings: HmmSettings = HmmSettings(), text: str = "text"
) -> TextModel:
    """Fit a model on all rows, for example on a reference corpus used to score other corpora.

    A null or empty text contributes only the end token, and duplicate rows are counted each time.
    Empty input gives an empty vocabulary. Other columns are not read.
    """
    texts_df = docs.select(column(text).alias("text"))
    vocab = count_vocabulary(texts_df, settings)
    return TextModel(
        vocab, baum_welch(encode_symbols(texts_df, vocab), vocab, settings)
    )


def score_with_model(
    docs: DataFrame, model: TextModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score texts with a fitted model. Output is as in ``score_texts``, without ``trained_on``."""
    texts_df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    return _score_encoded(encode_symbols(texts_df, model.vocabulary), model, ["doc_id"])


def score_texts(
    docs: DataFrame,
    train: Column,
    settings: HmmSettings = HmmSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Fit a model on the rows where ``train`` is true, then score every row.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``trained_on``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (unigram
    log10 probability with add-half smoothing) and ``score`` (HMM log10 probability).

    A null or empty text has only the end token, and a null ``train`` is treated as false. With no
    training rows, all tokens are unknown and ``base_score`` is 0. Other columns are not read.
    """
    texts_df = docs.select(
        column(doc_id).alias("doc_id"),
        coalesce(train, lit(False)).alias("trained_on"),
        column(text).alias("text"),
    )
    vocab = count_vocabulary(texts_df.where("trained_on"), settings)
    encoded_df = encode_symbols(texts_df, vocab)
    hmm = baum_welch(encoded_df.where("trained_on"), vocab, settings)
    return _score_encoded(encoded_df, TextModel(vocab, hmm), ["doc_id", "trained_on"])


def count_vocabulary(df: DataFrame, settings: HmmSettings) -> Vocabulary:
    """Build a vocabulary by counting the tokens in the ``text`` column."""

    def count_words(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "text"):
            words = Words.split(pc.ascii_lower(batch["text"]))
            yield words.distinct, word_classes(words.distinct), words.counts
            yield [_END_WORD], [_END_SYMBOL], [len(batch)]

    partial_df = map_batches(
        df.select("text"), count_words, "word binary, word_class int, n long"
    )
    counts_df = materialize(
        partial_df.groupBy("word", "word_class").agg(F.sum("n").alias("n"))
    )
    token_counts, type_counts = np.zeros((2, _END_SYMBOL + 1), np.int64)
    for row in counts_df.groupBy("word_class").agg(F.sum("n"), count("*")).collect():
        token_counts[row.word_class], type_counts[row.word_class] = row[1:]

    min_count = max(settings.min_count, int(token_counts.sum()) / settings.max_words)
    is_frequent = (col("n") >= min_count) & length("word").between(
        1, _FREQUENT_WORD_BYTES
    )
    frequent_words = counts_df.where(is_frequent).toArrow().sort_by("word")
    classes = frequent_words["word_class"].to_numpy()
    counts = frequent_words["n"].to_numpy()
    np.subtract.at(token_counts, classes, counts)
    np.subtract.at(type_counts, classes, 1)
    return Vocabulary(
        counts_df,
        frequent_words["word"].cast(pa.large_binary()).combine_chunks(),
        np.concatenate([token_counts, counts]),
        np.concatenate([type_counts, np.ones_like(counts)]),
    )


def encode_symbols(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Encode ``text`` as int32 ``symbols`` and ``rare`` words; add a ``row`` id and materialize."""
    frequent_words_bc = df.sparkSession.sparkContext.broadcast(vocab.frequent)

    def encode(texts: pa.Array) -> Sequence:
        words = Words.split(pc.ascii_lower(texts))
        word_idx = (
            pc.index_in(words.distinct, frequent_words_bc.value)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.where(
            word_idx < 0, word_classes(words.distinct), _END_SYMBOL + 1 + word_idx
        )[words.codes]
        rare_idx = np.flatnonzero(symbols < _END_SYMBOL)
        symbols_with_end = np.insert(symbols, words.offsets[1:], _END_SYMBOL).astype(
            "<i4"
        )
        return (
            from_bytes(symbols_with_end, lengths_to_offsets(words.lengths + 1)),
            lists(
                np.searchsorted(rare_idx, words.offsets),
                words.distinct.take(words.codes[rare_idx]),
            ),
        )

    passthrough_cols = [name for name in df.columns if name != "text"]
    encoded_df = compute_columns(
        df, "text", passthrough_cols, encode, "symbols binary, rare array<binary>"
    )
    return materialize(encoded_df.withColumn("row", monotonically_increasing_id()))


def baum_welch(
    encoded_df: DataFrame, vocab: Vocabulary, settings: HmmSettings
) -> HiddenMarkovModel:
    """Fit the HMM, aggregating expected counts within each task and then across tasks."""
    frequencies = (vocab.tokens + _PSEUDOCOUNT) / (vocab.tokens + _PSEUDOCOUNT).sum()
    prior = settings.smoothing * len(frequencies) * frequencies
    model = HiddenMarkovModel.start(frequencies, settings.states, settings.seed)
    # Each task emits counts for nearly every symbol regardless of its input size, so coalesce small
    # partitions into as few full waves of tasks as the data volume allows.
    num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    num_waves = max(1, math.ceil(vocab.tokens.sum() / (num_cores * _TOKENS_PER_TASK)))
    sequences_df = encoded_df.select("symbols").coalesce(num_waves * num_cores)
    for _ in range(settings.iterations):
        model = HiddenMarkovModel.from_counts(
            _expected_counts(sequences_df, model), prior
        )
    return model


def word_classes(words: pa.Array) -> np.ndarray:
    """Assign each non-empty word to a class by hashing its prefix bytes."""
    data, offsets = to_bytes(words)
    hashes = np.zeros(len(words), np.uint32)
    for byte_idx in range(_CLASS_PREFIX_BYTES):
        hashes = (hashes << 8) | data[
            np.minimum(offsets[:-1] + byte_idx, offsets[1:] - 1)
        ]
    return ((hashes * np.uint32(0x9E3779B1)) >> (32 - _CLASS_BITS)).astype(np.int32)


def _expected_counts(sequences_df: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    model_bc = sequences_df.sparkSession.sparkContext.broadcast(model)
    state_cols = [f"state_{state}" for state in range(len(model.initial))]

    def run_e_step(batches: Batches) -> Iterator[Sequence]:
        counts = model_bc.value.zero_counts()
        for batch in slice_batches(
            batches, "symbols", _SYMBOL_SLICE_BYTES // len(state_cols)
        ):
            model_bc.value.add_counts(*_unpack_sequences(batch["symbols"]), counts)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield nonzero_rows, *counts[nonzero_rows].T.astype(np.float32)

    schema = ", ".join(["line int", *(f"{name} float" for name in state_cols)])
    partial_df = map_batches(sequences_df, run_e_step, schema)
    row_idx, *sums = partial_df.groupBy("line").sum(*state_cols).toArrow().columns
    model_bc.destroy()
    counts = model.zero_counts()
    counts[row_idx.to_numpy()] = np.column_stack(sums)
    return counts


def _score_encoded(
    encoded_df: DataFrame, model: TextModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    sc = encoded_df.sparkSession.sparkContext
    vocab = model.vocabulary
    model_bc = sc.broadcast((model.hmm, vocab.tokens, vocab.types))
    total_tokens = int(vocab.tokens.sum())
    vocab_size = int(vocab.types.sum())

    def score_as_unseen(packed_symbols: pa.Array) -> Sequence:
        """Score sequences, treating every rare word as out of vocabulary."""
        hmm, token_counts, type_counts = model_bc.value
        is_class = np.arange(len(token_counts)) < _END_SYMBOL
        word_counts = np.where(is_class, 0, token_counts)
        unigram_logp = np.log10(
            (word_counts + _PSEUDOCOUNT)
            / (total_tokens + _PSEUDOCOUNT * (vocab_size + 1))
        )
        in_class_logp = is_class * np.log10(
            _PSEUDOCOUNT / (token_counts + _PSEUDOCOUNT * (type_counts + 1))
        )
        symbols, lengths = _unpack_sequences(packed_symbols)
        doc_idx = sequence_indices(lengths)
        num_known, base_scores, in_class_scores = (
            np.bincount(doc_idx, values[symbols])
            for values in (word_counts > 0, unigram_logp, in_class_logp)
        )
        return (
            lengths,
            num_known,
            base_scores,
            in_class_scores + hmm.log10_likelihoods(symbols, lengths),
        )

    scored_df = compute_columns(
        encoded_df,
        "symbols",
        ["row", *passthrough_cols],
        score_as_unseen,
        "n_tokens long, n_known long, base_score double, score double",
        _SYMBOL_SLICE_BYTES // len(model.hmm.initial),
    )
    # In both models, a rare word with count n is (n + 0.5) / 0.5 times as likely as an unseen one.
    corrections_df = (
        encoded_df.select("row", explode("rare").alias("word"))
        .join(vocab.table, "word")
        .groupBy("row")
        .agg(
            count("*").alias("seen"),
            F.sum(log10(col("n") / _PSEUDOCOUNT + 1)).alias("gain"),
        )
    )
    correction = zeroifnull("gain")
    return scored_df.join(corrections_df, "row", "left").select(
        *passthrough_cols,
        "n_tokens",
        (col("n_known") + zeroifnull("seen")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + correction).alias("base_score"),
        (col("score") + correction).alias("score"),
    )


def _unpack_sequences(packed_symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes(packed_symbols)
    return data.view("<i4"), np.diff(offsets) // 4
