"""Test the hidden Markov language model against state path enumeration and direct token counts."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shopstrata.llm.hmm import HiddenMarkovModel
from shopstrata.llm.queries import document_likelihoods
from shopstrata.llm.text_likelihood import HmmSettings, score_texts, word_classes
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import odd_documents, generate_text
from tests.support import assert_same_rows

SEQUENCES = [[0, 3, 1, 1, 2], [2], [1, 0, 3], [3, 3, 0, 1, 2]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def random_model():
    counts = np.random.default_rng(3).random((1 + 3 + 4, 3))
    return HiddenMarkovModel.from_counts(counts, np.zeros(4))


def test_forward_backward_matches_sum_over_all_state_paths():
    model, likelihoods = random_model(), []
    expected = model.zero_counts()
    actual = model.zero_counts()
    for symbols in SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        transition_probs = model.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        joint = (
            model.initial[paths[:, 0]]
            * transition_probs
            * model.emissions[symbols, paths].prod(axis=1)
        )
        likelihoods.append(math.log10(joint.sum()))
        for path, weight in zip(paths, joint / joint.sum()):
            np.add.at(expected, ([0, *(path[:-1] + 1)], path), weight)
            np.add.at(expected, (np.array(symbols) + 4, path), weight)
    model.add_counts(*FLAT_SEQUENCES, actual)
    assert model.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(likelihoods)
    assert actual == pytest.approx(expected)


def test_training_increases_likelihood_without_underflow_on_long_sequences():
    rng = np.random.default_rng(0)
    lengths = np.array([3000, 3000])
    symbols = np.concatenate([rng.integers(0, 2, 3000), rng.integers(2, 4, 3000)])
    model = HiddenMarkovModel.start(np.full(4, 0.25), 2, seed=0)
    log_likelihoods = []
    for _ in range(6):
        log_likelihoods.append(model.log10_likelihoods(symbols, lengths).sum())
        model.add_counts(symbols, lengths, counts := model.zero_counts())
        model = HiddenMarkovModel.from_counts(counts, np.full(4, 0.01))
    assert (np.diff(log_likelihoods) > -1e-6).all()
    assert log_likelihoods[-1] == pytest.approx(6000 * math.log10(0.5), rel=0.01)


def test_token_counts_and_base_scores_match_reference(spark, corpus_dir):
    def is_held_out(doc):
        return doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 5 == 1

    counts = Counter(
        t for doc in odd_documents() if not is_held_out(doc) for t in tokens(doc.text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc in odd_documents():
        token_counts = [counts[token] for token in tokens(doc.text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        num_known = np.count_nonzero(token_counts)
        expected.append(
            (
                doc.doc_id,
                is_held_out(doc),
                len(token_counts),
                num_known,
                counts.total(),
                base_score,
            )
        )

    actual = document_likelihoods(spark, corpus_dir).toArrow()
    without_score = actual.drop_columns("score")
    assert_same_rows(
        without_score,
        pa.table(list(map(list, zip(*expected))), without_score.column_names),
    )
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())


def test_single_state_hmm_matches_class_unigram_model(spark):
    texts = [generate_text("north", 200, 1), "sk ra unseen sk", None]
    docs = create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")
    hmm_settings = HmmSettings(states=1, iterations=1, min_count=4, smoothing=0.25)
    actual = (
        score_texts(docs, col("doc_id") == 0, hmm_settings).orderBy("doc_id").collect()
    )

    counts = Counter(tokens(texts[0]))

    def to_symbol(word):
        return (
            word if not word or counts[word] >= 4 else word_classes(pa.array([word]))[0]
        )

    totals = Counter(map(to_symbol, counts.elements()))
    type_counts = Counter(map(to_symbol, counts))
    num_symbols = 1024 + sum(isinstance(symbol, bytes) for symbol in totals)

    def compute_probability(word):
        symbol = to_symbol(word)
        in_class_prob = (counts[word] + 0.5) / (
            totals[symbol] + 0.5 * (type_counts[symbol] + 1)
        )
        prior = (
            0.25
            * num_symbols
            * (totals[symbol] + 0.5)
            / (counts.total() + 0.5 * num_symbols)
        )
        symbol_prob = (totals[symbol] + prior) / (counts.total() + 0.25 * num_symbols)
        return symbol_prob * (1 if isinstance(symbol, bytes) else in_class_prob)

    expected = [
        sum(math.log10(compute_probability(word)) for word in tokens(text))
        for text in texts
    ]
    assert [row.score for row in actual] == pytest.approx(expected)


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = document_likelihoods(spark, sample_dir).where("held_out")
    hmm_score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert hmm_score > 0.95 * base_score


def test_handles_empty_training_set(spark, empty_dir):
    assert document_likelihoods(spark, empty_dir).collect() == []
    docs = create_local_dataframe(spark, [(1, "two words")], "doc_id long, text string")
    (row,) = score_texts(docs, lit(None), HmmSettings(iterations=1)).collect()
    assert row[:-1] == (1, False, 3, 0, 0, 0.0) and row.score < 0
