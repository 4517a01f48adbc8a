"""Saved models and indexes give the same results once reloaded, without their scratch tables."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shopstrata.errors import ModelError
from shopstrata.llm.approximate_search import SearchSettings, search
from shopstrata.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from shopstrata.llm.queries import read_table
from shopstrata.llm.saved import ModelDirectory
from shopstrata.llm.text_likelihood import (
    HmmSettings,
    TextModel,
    fit_text_model,
    score_texts,
    score_with_model,
)
from shopstrata.llm.vector_index import IndexSettings, VectorIndex, build_index
from shopstrata.llm.vectors import Vectors
from shopstrata.sources.scratch import scratch_scope
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, to_sorted_tuples

FAST_HMM_SETTINGS = HmmSettings(states=2, iterations=1)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, generate_text(lang, 150, i), lang)
        for i, lang in enumerate(["north", "east"] * 2)
    ]
    rows += [(4, None, None), (5, "", None), (None, "never seen", None), rows[3]]
    return create_local_dataframe(spark, rows, "doc_id long, text string, lang string")


def test_reloaded_text_model_matches_direct_scoring(spark, docs, tmp_path):
    train_filter = col("doc_id") < 2
    with scratch_scope(spark):
        fit_text_model(docs.where(train_filter), FAST_HMM_SETTINGS).save(str(tmp_path))
    actual_df = score_with_model(docs, TextModel.load(spark, str(tmp_path)))
    assert_same_rows(
        actual_df, score_texts(docs, train_filter, FAST_HMM_SETTINGS).drop("trained_on")
    )


def test_reloaded_language_model_labels_same_spans(spark, docs, tmp_path):
    model = fit_language_model(docs)
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert loaded.languages == ("east", "north")
    assert (
        identify_languages(docs, loaded).collect()
        == identify_languages(docs, model).collect()
    )


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    points = np.random.default_rng(0).normal(size=(200, 6)).tolist()
    df = create_local_dataframe(
        spark, enumerate(points), "vec_id long, embedding array<double>"
    )

    def find_neighbours(index):
        queries = index.members.where("vec_id % 20 = 0")
        return to_sorted_tuples(search(index, queries, 3, SearchSettings(probes=4)))

    with scratch_scope(spark):
        index = build_index(Vectors.clean(df), IndexSettings(block_columns=4))
        index.save(str(tmp_path))
        expected = find_neighbours(index)
    assert len(expected) == 30
    assert find_neighbours(VectorIndex.load(spark, str(tmp_path))) == expected


def test_models_fitted_on_empty_input_round_trip(spark, docs, empty_dir, tmp_path):
    empty_df = read_table(spark, empty_dir, "documents")
    path = str(tmp_path)
    fit_language_model(empty_df).save(spark, path)
    fit_text_model(empty_df, FAST_HMM_SETTINGS).save(path)
    build_index(Vectors.clean(read_table(spark, empty_dir, "embeddings"))).save(path)
    assert LanguageModel.load(spark, path).languages == ()
    assert VectorIndex.load(spark, path).members.count == 0
    scores = score_with_model(docs, TextModel.load(spark, path)).collect()
    assert [row.n_known for row in scores] == [0] * 8


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    model_dir = ModelDirectory(spark, str(tmp_path), "counts")
    model_dir.write({"n": [1, 2]})
    with pytest.raises(FileExistsError):
        model_dir.write({"n": [3]})
    assert model_dir.arrays()["n"].tolist() == [1, 2]
    with pytest.raises(ModelError, match="text_model"):
        TextModel.load(spark, str(tmp_path))
