"""Test exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from shopstrata.llm.approximate_search import SearchSettings, measure_recall, search
from shopstrata.llm.dimension_scan import Cell, prune_candidates
from shopstrata.llm.exact_search import Metric, exact_top_k
from shopstrata.llm.queries import (
    TOP_INNER_PRODUCTS_SQL,
    nearest_embeddings,
    top_inner_products,
)
from shopstrata.llm.vector_index import IndexSettings, build_index
from shopstrata.llm.vectors import Vectors
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import write_table
from tests.support import assert_same_rows, run_sql, to_sorted_tuples

COLUMNS = "vec_id long, embedding array<float>"
DIMENSION = 40
INVALID_VECTORS = [
    (5000, None),
    (5100, [None] + [1.0] * (DIMENSION - 1)),
    (5200, [math.nan] * DIMENSION),
    (5300, [-math.inf] + [1.0] * (DIMENSION - 1)),
    (5400, []),
    (5500, [1.0]),
    (None, [1.0] * DIMENSION),
]


@pytest.fixture(scope="module")
def points():
    """Return random vectors, a third of which are duplicates of the first."""
    vectors = np.random.default_rng(0).normal(size=(1500, DIMENSION)).astype(np.float32)
    vectors[::3] = vectors[0]
    return vectors.astype(np.float64)


@pytest.fixture(scope="module")
def vector_dir(spark, points, tmp_path_factory):
    rows = [
        *enumerate(points.tolist()),
        (1500, [0.0] * DIMENSION),
        (100, points[100].tolist()),
    ]
    return write_table(
        tmp_path_factory.mktemp("vectors"),
        rows + INVALID_VECTORS,
        COLUMNS,
        "embeddings",
    )


def make_clean_vectors(spark, vectors, element_type="float"):
    schema = f"vec_id long, embedding array<{element_type}>"
    return Vectors.clean(create_local_dataframe(spark, enumerate(vectors), schema))


def brute_force_search(vectors, query_stride, k, metric):
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        if metric is Metric.EUCLIDEAN:
            costs = scores = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        else:
            costs = -(scores := vectors @ vectors[query_id])
        top_k_ids = [
            i for i in np.argsort(costs, kind="stable").tolist() if i != query_id
        ][:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k_ids, 1)]
    return rows


def test_top_inner_products_match_sql_definition(spark, sample_dir):
    expected = run_sql(sample_dir, TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(top_inner_products(spark, sample_dir), expected)


def test_top_inner_products_with_ties_and_invalid_rows(spark, points, vector_dir):
    quantized = np.floor(256 * np.vstack([points, np.zeros(DIMENSION)])).astype(
        np.int64
    )
    actual_df = top_inner_products(spark, vector_dir)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_sorted_tuples(actual_df) == brute_force_search(
        quantized, 50, 5, Metric.INNER_PRODUCT
    )


@pytest.mark.parametrize("metric", Metric)
def test_tiled_search_with_multilevel_merge_matches_brute_force(spark, metric):
    grid = np.random.default_rng(1).integers(-2, 3, (300, 3))
    vectors = make_clean_vectors(spark, grid.tolist(), "int")
    queries = vectors.where("vec_id % 4 = 0")
    actual_df = exact_top_k(vectors, queries, 7, metric, tile_values=90, fan_in=3)
    assert to_sorted_tuples(actual_df) == brute_force_search(grid, 4, 7, metric)


@pytest.mark.parametrize("size", [2**28 + 1, 2**31 + 1, 2**40])
def test_integer_scores_stay_exact_or_saturate(spark, size):
    vectors = make_clean_vectors(spark, [[size, 1], [size, 2], [-size, 0]], "long")
    scores = [
        row[3]
        for row in to_sorted_tuples(
            exact_top_k(vectors, vectors.where("vec_id = 0"), 5)
        )
    ]
    assert scores == [min(size**2 + 2, 2**63 - 1), -min(size**2, 2**63 - 1)]


def test_nearest_embeddings_meet_recall_target_with_exact_scores(
    spark, points, vector_dir
):
    actual = to_sorted_tuples(nearest_embeddings(spark, vector_dir))
    expected = brute_force_search(points, 100, 10, Metric.EUCLIDEAN)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    recall = len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}
    ) / len(expected)
    assert recall >= 0.9 and actual[0][4] == pytest.approx(recall)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score, _ in actual:
        assert score == pytest.approx(
            math.dist(points[query_id], points[neighbour_id]), abs=1e-12
        )


def test_skewed_inverted_list_is_split_and_more_probes_improve_recall(spark, points):
    vectors = make_clean_vectors(spark, points.tolist())
    index = build_index(
        vectors, IndexSettings(fit_rows=300, cell_values=50 * DIMENSION)
    )
    cells = [row.ids for row in index.cells.select("ids").collect()]
    assert sorted(vec_id for ids in cells for vec_id in ids) == list(range(len(points)))
    assert index.list_sizes.max() >= 500 and max(map(len, cells)) < 100

    queries = vectors.where("vec_id % 10 = 0")
    exhaustive_settings = SearchSettings(
        probes=len(index.list_sizes), confidence=10, group_queries=40
    )
    expected = brute_force_search(points, 10, 5, Metric.EUCLIDEAN)
    assert to_sorted_tuples(search(index, queries, 5, exhaustive_settings)) == expected
    single_probe_df = search(index, queries, 5, SearchSettings(probes=1))
    assert single_probe_df.count() == 5 * queries.count
    assert measure_recall(index, queries, single_probe_df, 5) < 0.9


def test_pruning_drops_most_distant_candidates_after_one_block_and_keeps_neighbours():
    rng = np.random.default_rng(2)
    vectors = np.vstack([0.3 * rng.normal(size=(200, 64)), rng.normal(size=(2000, 64))])
    within_radius = np.linalg.norm(vectors, axis=1) <= 2.8

    def get_remaining_candidates(num_blocks):
        query = Cell(
            np.array([-1]), np.zeros((1, 64)), [np.zeros((1, 16))] * num_blocks
        )
        cell = Cell(
            np.arange(len(vectors)), vectors, np.hsplit(vectors, 4)[:num_blocks]
        )
        return prune_candidates(query, np.array([2.8]), cell, confidence=2.1)[1]

    assert len(get_remaining_candidates(1)) < 250
    assert set(np.flatnonzero(within_radius)) <= set(get_remaining_candidates(4))


def test_handles_empty_and_small_inputs(spark, empty_dir, tmp_path):
    assert nearest_embeddings(spark, empty_dir).collect() == []
    assert top_inner_products(spark, empty_dir).collect() == []
    rows = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (2, [1.0, 1.0])]
    actual_df = nearest_embeddings(
        spark, write_table(tmp_path, rows, COLUMNS, "embeddings")
    )
    assert to_sorted_tuples(actual_df) == [(0, 1, 2, 1.0, 1.0), (0, 2, 1, 5.0, 1.0)]
