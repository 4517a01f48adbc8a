"""Test language identification: held-out accuracy, spans, and Viterbi against brute force."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from shopstrata.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from shopstrata.llm.queries import document_languages, read_table
from shopstrata.llm.scripts import SCRIPTS
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import DOCUMENT_COLUMNS, odd_documents, generate_text, write_table


@pytest.fixture(scope="module")
def docs(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out = (
        document_languages(spark, sample_dir).where("held_out").join(labels, "doc_id")
    )
    assert held_out.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.95


def test_edge_case_documents_get_valid_predictions(spark, corpus_dir):
    rows = document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(odd_documents())
    undetermined = [
        (row.doc_id, row.score, row.spans) for row in rows if row.lang_pred == "und"
    ]
    assert sorted(undetermined) == [(n, 0, []) for n in (100, 101, 102, 103)]
    for row in rows:
        assert 0 <= row.score <= 1
        expected_held_out = (
            row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        )
        assert row.held_out == expected_held_out
    assert len({(row.lang_pred, row.score) for row in rows if row.doc_id == 8}) == 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else "seen" for n in range(20)
    ]
    lang_map = {"hidden": "east", "seen": "north"}
    rows = [
        (n, generate_text(lang_map[lang], 30, n), lang, None, None)
        for n, lang in enumerate(labels)
    ]
    predictions = document_languages(
        spark, write_table(tmp_path, rows, DOCUMENT_COLUMNS)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"seen"}


def test_splits_mixed_language_text_but_ignores_isolated_foreign_word(spark, model):
    parts = [
        (lang, generate_text(lang, n, 9))
        for lang, n in (("south", 30), ("north", 80), ("east", 1))
    ]
    mixed = "😀 " + "  ".join(text for _, text in parts)
    noisy = f"{generate_text('north', 20, 1)} lami {generate_text('north', 20, 2)}"
    df = create_local_dataframe(
        spark, [(1, mixed), (2, noisy)], "doc_id long, text string"
    )
    mixed_row, noisy_row = identify_languages(df, model).orderBy("doc_id").collect()

    assert [
        (s.lang, mixed[s.start : s.end].removeprefix("😀 ")) for s in mixed_row.spans
    ] == parts
    assert mixed_row.lang_pred == "north" and 0.6 < mixed_row.score < 0.8
    assert [tuple(span) for span in noisy_row.spans] == [(0, len(noisy), "north")]


def test_script_restricts_candidate_languages(model):
    assert model.languages == ("east", "north", "south")
    candidates = {
        name: model.written_in[SCRIPTS.index(name)].tolist() for name in SCRIPTS
    }
    assert candidates["Cyrillic"] == [True, False, False]
    assert candidates["Latin"] == [False, True, True]
    assert candidates["Thai"] == [True, True, True]


def test_language_filter_keeps_clean_rows_unchanged(docs, model):
    filtered_rows = filter_identified_documents(
        docs, model, languages=["north", "south"]
    ).collect()
    ids = {row.doc_id for row in filtered_rows}
    assert {n for n in range(90) if n % 3 != 2} <= ids
    assert not ids & {2, 8, 100, 101, 102, 103}
    assert set(filtered_rows) <= set(docs.collect())


def test_predicts_undetermined_without_training_labels(spark, docs, empty_dir):
    assert document_languages(spark, empty_dir).collect() == []
    predictions = identify_languages(
        docs, fit_language_model(docs.where("lang IS NULL"))
    )
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {("und", 0)}


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_matches_exhaustive_search(penalty):
    lengths = np.array([4, 0, 6, 1, 6, 3])
    scores = np.random.default_rng(5).normal(size=(3, lengths.sum()))
    word_ids = np.arange(lengths.sum())
    actual = viterbi_decode(scores, word_ids, lengths, penalty)
    for words in np.split(word_ids, lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(words))]
        totals = [
            scores[p, words].sum() - penalty * np.count_nonzero(np.diff(p))
            for p in paths
        ]
        assert actual[words].tolist() == paths[np.argmax(totals)]
