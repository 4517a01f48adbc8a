"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from shopstrata.llm.bk_forest import Forest, hamming_distance
from shopstrata.llm.components import find_component_roots
from shopstrata.llm.queries import document_groups, read_table
from shopstrata.llm.simhash import (
    SimHashSettings,
    build_bucket_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
)
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import odd_documents
from tests.support import get_physical_plan, to_sorted_tuples


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(values, radius=4):
    """Label each value with the smallest index in its connected component."""
    adjacency = hamming_distance(values[:, None], values[None]) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def make_clustered_values(seed):
    """Generate distinct fingerprints: a dense cluster, a long chain and random outliers."""
    rng = random.Random(seed)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    while len(chain) < 40:
        chain.append(flip_bits(chain[-1], rng.choice([4, 4, 4, 4, 5])))
    cluster = [flip_bits(centre, rng.randint(0, 6)) for _ in range(400)]
    values = [*cluster, *chain, *(rng.getrandbits(64) for _ in range(100))]
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.fixture(scope="module")
def expected():
    docs = odd_documents()
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    groups = reference_components(np.array(fingerprints, np.uint64).view(np.int64))
    doc_groups = [
        (doc.doc_id, group)
        for doc, group in zip(docs, groups)
        if doc.doc_id is not None
    ]
    min_ids = {group: doc_id for doc_id, group in sorted(doc_groups, reverse=True)}
    return [
        (d.doc_id, f"{fp:016x}", min_ids.get(g))
        for d, fp, g in zip(docs, fingerprints, groups)
    ]


def test_groups_match_all_pairs_comparison(spark, corpus_dir, expected):
    actual = to_sorted_tuples(document_groups(spark, corpus_dir))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    component_by_doc = {doc_id: min_id for doc_id, _, min_id in actual}
    assert [component_by_doc[i] for i in (101, 102, 107, 109, 31)] == [
        100,
        100,
        106,
        30,
        31,
    ]


def test_deduplication_skips_window_without_repeated_rows(spark):
    rows = [
        (3, "a b"),
        (None, "a b"),
        (2, "A  b"),
        (2, "other words"),
        (4, None),
        (5, ""),
    ]
    deduped_df = drop_near_duplicates(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    assert "Window" not in get_physical_plan(deduped_df)
    assert to_sorted_tuples(deduped_df) == [(2, "A  b"), (2, "other words"), (4, None)]


def test_deduplication_keeps_one_row_per_group(spark, corpus_dir, expected):
    docs = read_table(spark, corpus_dir, "documents")
    deduped_df = drop_near_duplicates(docs)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = get_physical_plan(deduped_df)
        actual = deduped_df.toArrow()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\) Exchange\nInput.*\brow#", plan)) == 1
    assert actual.column_names == docs.columns
    representatives = {
        (doc_id, fp) for doc_id, fp, min_id in expected if doc_id == min_id
    }
    assert sorted(actual["doc_id"].to_pylist(), key=str) == sorted(
        (i for i, _ in representatives), key=str
    )
    assert {row[:5] for row in to_sorted_tuples(actual)} <= set(odd_documents())


def test_empty_table_has_no_groups(spark, empty_dir):
    assert document_groups(spark, empty_dir).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_sharding_preserves_connected_components(spark, broadcast_bytes):
    values = make_clustered_values(1)
    df = create_local_dataframe(
        spark, [(value,) for value in values.tolist()], "fingerprint long"
    )
    simhash_settings = SimHashSettings(shard_nodes=64, broadcast_bytes=broadcast_bytes)
    roots = dict(
        find_component_roots(build_fingerprint_edges(df, simhash_settings)).collect()
    )
    assert [roots.get(v, v) for v in values.tolist()] == values[
        reference_components(values)
    ].tolist()


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_forest_search_returns_same_key_pairs_within_radius(radius):
    values = make_clustered_values(radius)
    keys = np.arange(len(values)) % 3
    forest = Forest.from_bytes(Forest.grow(keys[keys < 2], values[keys < 2]).to_bytes())
    actual = [
        pair for batch in forest.search(keys, values, radius) for pair in zip(*batch)
    ]
    is_match = (hamming_distance(values[:, None], forest.values) <= radius) & (
        keys[:, None] == forest.keys
    )
    assert sorted(actual) == sorted(zip(*np.nonzero(is_match)))


def test_children_are_keyed_by_distance_to_parent():
    values = make_clustered_values(2)
    forest = Forest.grow(np.zeros(len(values), np.int64), values)
    parents, distances = np.divmod(forest.edges[1:], 65)
    assert len(set(forest.edges)) == len(values)
    assert np.array_equal(
        hamming_distance(forest.values[1:], forest.values[parents]), distances
    )


@settings(deadline=None)
@given(st.integers(0, 10**11), st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicates_share_bucket_at_any_corpus_size(corpus_size, differing_bits):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(not mask & diff_mask for mask in build_bucket_masks(corpus_size, 4))
