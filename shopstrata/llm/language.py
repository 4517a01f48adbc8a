"""Language identification with support for mixed-language texts.

Each word's script determines its candidate languages, which are scored with naive Bayes over
hashed character n-grams. Viterbi decoding then finds the best label sequence for the words of a
text, with a fixed penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopstrata.errors import DataError
from shopstrata.llm.columns import AliasedTable, column
from shopstrata.llm.ragged import (
    TimeMajorLayout,
    lists,
    lengths_to_offsets,
    sequence_indices,
    to_struct_array,
    to_bytes,
)
from shopstrata.llm.saved import ModelDirectory
from shopstrata.llm.scripts import NO_LETTER, SCRIPTS, script_table
from shopstrata.llm.tasks import (
    SLICE_BYTES,
    Batches,
    compute_columns,
    map_batches,
    slice_batches,
)
from shopstrata.llm.words import Words
from shopstrata.sources.scratch import materialize

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

_MODEL_KIND = "language_model"
_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_UNIFORM_SMOOTHING_WEIGHT = 0.02
_MIN_SCRIPT_SHARE = 0.01
_MAX_WORD_EVIDENCE = 10.0
_EXCLUDED_SCORE = -1e4
_MODEL_BYTES = 256 << 20
_SCORE_BYTES = 32 << 20
_SPAN_TYPE = "struct<start: long, end: long, lang: string>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans array<{_SPAN_TYPE}>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. Uses 256 KiB per language, regardless of corpus size.

    Attributes:
        languages: Sorted language labels.
        weights: Log probability per n-gram bucket and language, plus a final row of zeros.
        written_in: Boolean mask of candidate languages, indexed by script and language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory that does not already contain one."""
        ModelDirectory(spark, path, _MODEL_KIND).write(vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        arrays = ModelDirectory(spark, path, _MODEL_KIND).arrays()
        return cls(
            tuple(arrays["languages"].tolist()), arrays["weights"], arrays["written_in"]
        )


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of all labelled texts.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages
    and labels every text as undetermined.

    Raises:
        DataError: If there are so many labels (over 1,024) that the model cannot be broadcast.
    """
    labelled_docs = docs.select(
        column(lang).cast("string").alias("lang"), column(text).alias("text")
    )
    partial_counts = map_batches(
        labelled_docs.dropna(), _count_features, "lang string, feature int, n double"
    )
    total_counts = materialize(
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    )
    num_labels = total_counts.select("lang").distinct().count()
    if num_labels * _BUCKETS * 4 > _MODEL_BYTES:
        raise DataError(
            f"column {lang} has {num_labels} values, too many to be languages"
        )

    table = total_counts.toArrow()
    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((_BUCKETS + len(SCRIPTS), num_labels))
    counts[table["feature"], pc.index_in(table["lang"], languages)] = table["n"]
    ngram_probs, script_probs = (
        part / part.sum(axis=0) for part in np.split(counts, [_BUCKETS])
    )

    # Use the same smoothing floor for all languages so unseen n-grams do not favour the smallest.
    # N-grams of all orders cover the same letters, so their log probabilities are averaged.
    weights = (
        np.log(
            (1 - _UNIFORM_SMOOTHING_WEIGHT) * ngram_probs
            + _UNIFORM_SMOOTHING_WEIGHT / _BUCKETS
        )
        / _MAX_NGRAM_ORDER
    )
    script_mask = script_probs >= np.minimum(
        _MIN_SCRIPT_SHARE, script_probs.max(1, keepdims=True, initial=0)
    )
    weights = np.vstack([weights, np.zeros(num_labels)]).astype(np.float32)
    return LanguageModel(tuple(languages.to_pylist()), weights, script_mask)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``lang_pred``, ``score`` and ``spans`` for each input row.

    ``spans`` label runs of words, with end-exclusive code point offsets. ``lang_pred`` is the
    language whose spans contain the most letters; ties go to the first label in sort order.
    ``score`` is that language's fraction of the letters times its posterior on those spans.

    Null texts and texts without letters get ``und``, score 0 and no spans. A script not seen in
    training excludes no language. Results depend only on the text, so duplicate rows get the same
    prediction. Result columns replace ``keep`` columns of the same name.

    Args:
        switch_penalty: Cost of a language switch, in nats.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = min(SLICE_BYTES, _SCORE_BYTES // max(1, len(model.languages)))

    def predict_batch(texts: pa.Array) -> Sequence:
        return _identify_batch(texts, broadcast_model.value, switch_penalty)

    return compute_columns(docs, text, keep, predict_batch, _RESULT_SCHEMA, slice_bytes)


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    All languages are allowed by default, but undetermined texts are always dropped. Rows are
    returned unchanged, without a shuffle.
    """
    aliased = AliasedTable(docs)
    predictions = identify_languages(
        aliased.rows, model, text=aliased.name(text), keep=aliased.rows.columns
    )
    is_allowed = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    is_accepted = (
        is_allowed & (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    return aliased.restore(predictions.where(is_accepted))


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode the language of each word in a batch of texts, given ``scores[language, code]``."""
    layout = TimeMajorLayout(lengths)
    # Each column becomes the best path score ending in each language, relative to the column max.
    path_scores = scores.take(layout.arrange(codes), axis=1)
    path_scores[:, : layout.width] -= path_scores[:, : layout.width].max(axis=0)
    for prev, curr in layout.moves():
        step_scores = path_scores[:, curr]
        step_scores += np.maximum(path_scores[:, prev], -penalty)
        step_scores -= step_scores.max(axis=0)

    path = path_scores.argmax(axis=0)
    is_self_transition = path_scores >= -penalty
    positions = np.arange(len(codes))
    for prev, curr in layout.moves(backward=True):
        np.copyto(
            path[prev],
            path[curr],
            where=is_self_transition[path[curr], positions[prev]],
        )
    return path[layout.places]


class _NormalizedWords:
    """Distinct words as lower-case, space-padded code points. Non-letters become spaces."""

    def __init__(self, words: pa.Array) -> None:
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(words.cast(pa.string())), " ", ""
        )
        code_points = np.frombuffer(
            to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        scripts = script_table()[code_points]
        self.lengths = pc.utf8_length(padded).to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._is_letter = scripts != NO_LETTER
        self._points = np.where(self._is_letter, code_points, ord(" "))
        self.letters = np.add.reduceat(self._is_letter, self.starts, dtype=np.int64)
        # Latin is listed first, so a word that mixes it with another script counts as the other.
        self.scripts = np.maximum.reduceat(scripts, self.starts)

    def grams(self) -> Iterator[np.ndarray]:
        """Yield, for each order, the hash bucket of the n-gram ending at each position.

        Positions without an n-gram get the sentinel ``_BUCKETS``.
        """
        hashes = np.zeros(len(self._points), np.uint32)
        in_word = np.ones(len(hashes), bool)
        has_letter = np.zeros(len(hashes), bool)
        for _ in range(_MAX_NGRAM_ORDER):
            hashes = (
                np.roll(hashes ^ (hashes >> 15), 1) + self._points
            ) * _GOLDEN_RATIO
            has_letter = np.roll(has_letter, 1) | self._is_letter
            yield np.where(
                in_word & has_letter, hashes >> (32 - _BUCKET_BITS), _BUCKETS
            )
            in_word = np.roll(in_word, 1)
            in_word[self.starts] = False

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return the relative log likelihood of each word (column) in each language (row)."""
        position_scores = sum(
            model.weights.take(buckets, axis=0) for buckets in self.grams()
        )
        word_scores = np.add.reduceat(position_scores, self.starts)
        # Names and loanwords occur in every language, so cap the penalty from any single word.
        word_scores = (word_scores - word_scores.max(axis=1, keepdims=True)).clip(
            min=-_MAX_WORD_EVIDENCE
        )
        word_scores[~model.written_in[self.scripts]] += _EXCLUDED_SCORE
        return np.ascontiguousarray(word_scores.T)


def _count_features(batches: Batches) -> Iterator[Sequence]:
    """Yield a partition's feature counts per language: n-gram buckets, then words per script."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + len(SCRIPTS)))
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for batch_slice in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text"
            ):
                words = Words.split(batch_slice["text"])
                vocab = _NormalizedWords(words.distinct)
                counts = words.counts.astype(np.float64)
                position_weights = np.repeat(counts, vocab.lengths)
                for buckets in vocab.grams():
                    totals[lang][:_BUCKETS] += np.bincount(
                        buckets, position_weights, _BUCKETS + 1
                    )[:-1]
                word_weights = counts * (vocab.letters > 0)
                totals[lang][_BUCKETS:] += np.bincount(
                    vocab.scripts, word_weights, len(SCRIPTS)
                )
    for lang, counts in totals.items():
        feature_idx = np.flatnonzero(counts)
        yield pa.repeat(lang, len(feature_idx)), feature_idx, counts[feature_idx]


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> Sequence:
    words = Words.split(texts)
    num_texts = len(texts)
    num_labels = len(model.languages)
    if not num_labels or not len(words.codes):
        return [UNDETERMINED] * num_texts, np.zeros(num_texts), [[]] * num_texts
    vocab = _NormalizedWords(words.distinct)
    scores = vocab.scores(model)
    path = viterbi_decode(scores, words.codes, words.lengths, penalty)
    text_idx = sequence_indices(words.lengths)

    letter_counts = np.bincount(
        text_idx * num_labels + path, vocab.letters[words.codes], num_texts * num_labels
    )
    letter_counts = letter_counts.reshape(num_texts, num_labels)
    main_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_main_lang = path == main_lang[text_idx]
    main_text_idx = text_idx[is_main_lang]
    main_codes = words.codes[is_main_lang]
    log_likelihoods = np.stack(
        [np.bincount(main_text_idx, row[main_codes], num_texts) for row in scores]
    )
    likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    posterior = likelihood_ratios[
        main_lang, np.arange(num_texts)
    ] / likelihood_ratios.sum(axis=0)

    labels = pa.array([*model.languages, UNDETERMINED])
    return (
        labels.take(np.where(total_letters > 0, main_lang, num_labels)),
        posterior * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        _build_language_spans(texts, words, text_idx, path, labels, total_letters > 0),
    )


def _build_language_spans(
    texts: pa.Array,
    words: Words,
    text_idx: np.ndarray,
    path: np.ndarray,
    labels: pa.Array,
    is_identified: np.ndarray,
) -> pa.Array:
    """Build spans of consecutive same-language words for each text with an identified language."""
    first_word = np.flatnonzero(np.diff(text_idx * len(labels) + path, prepend=-1))
    last_word = np.append(first_word[1:], len(path)) - 1
    first_word, last_word = (
        first_word[is_identified[text_idx[first_word]]],
        last_word[is_identified[text_idx[first_word]]],
    )
    utf8_bytes, text_offsets = to_bytes(texts)
    continuation_offsets = np.flatnonzero((utf8_bytes & 0xC0) == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = to_code_point_offsets(text_offsets[text_idx[first_word]])
    spans = to_struct_array(
        start=to_code_point_offsets(words.starts[first_word]) - text_starts,
        end=to_code_point_offsets(words.ends[last_word]) - text_starts,
        lang=labels.take(path[first_word]),
    )
    return lists(np.searchsorted(first_word, words.offsets), spans)
