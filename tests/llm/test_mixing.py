"""Test temperature-based mixing: weights against formulas, token budgets against output rows."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from shopstrata.errors import DataError
from shopstrata.llm.mixing import MixSettings, mix_sources
from shopstrata.llm.queries import source_mixture
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import odd_documents

SIZES = {"web": 3000, "books": 600, None: 300, "code": 60, "blank": 5}
ROWS = [
    (10_000 * source_index + n, None, source, 0 if source == "blank" else 1 + n % 19)
    for source_index, (source, size) in enumerate(SIZES.items())
    for n in range(size)
]


@pytest.fixture(scope="module")
def docs(spark):
    return create_local_dataframe(
        spark, ROWS, "doc_id long, text string, source string, size long"
    )


def run_mix(docs, **options):
    return mix_sources(
        docs, MixSettings(block_tokens=200, **options), tokens=col("size")
    )


def entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


@pytest.fixture(scope="module")
def limited(docs):
    mixture = run_mix(docs, max_epochs=2.5)
    return mixture.exponent, mixture.sources.collect(), mixture.rows.collect()


def test_exponent_achieves_target_entropy(docs):
    mixture = run_mix(docs, target_entropy=0.8, max_epochs=100, budget=10_000)
    _, tokens, weights, budgets = map(np.array, zip(*mixture.sources.collect()))
    assert weights == pytest.approx(
        tokens**mixture.exponent / (tokens**mixture.exponent).sum()
    )
    assert entropy(weights) == pytest.approx(0.8, abs=1e-7)
    assert budgets.sum() == pytest.approx(10_000, abs=2)


def test_exponent_is_bounded_by_max_epochs(limited):
    exponent, sources, _ = limited
    total_tokens = sum(source.tokens for source in sources)
    assert 0 < exponent < 1
    assert max(s.weight * total_tokens / s.tokens for s in sources) == pytest.approx(
        2.5, abs=1e-6
    )


def test_source_budgets_are_filled_with_full_epochs_first(limited):
    _, sources, rows = limited
    assert {source.source for source in sources} == SIZES.keys() - {"blank"}
    for source in sources:
        source_rows = [row for row in rows if row.source == source.source]
        assert abs(sum(row.n_tokens for row in source_rows) - source.budget) <= 19 / 2
        counts, epochs = (
            Counter(row.doc_id for row in source_rows),
            source.budget // source.tokens,
        )
        assert {counts[row[0]] for row in ROWS if row[2] == source.source} == {
            epochs,
            epochs + 1,
        }
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)


def test_blocks_are_reshuffled_each_epoch(limited):
    rows = sorted(
        (row for row in limited[2] if row.source is None), key=lambda row: row.position
    )
    blocks = defaultdict(list)
    for (epoch, block), _ in groupby(rows, lambda row: (row.epoch, row.block)):
        blocks[epoch].append(block)
    assert list(blocks) == [0, 1] and 0 <= rows[0].position <= rows[-1].position <= 1
    assert sorted(blocks[0]) == list(range(15))
    assert (
        len(set(blocks[1])) == len(blocks[1])
        and blocks[1] != blocks[0][: len(blocks[1])]
    )


def test_mixture_is_independent_of_partitioning(docs, limited):
    assert Counter(
        run_mix(docs.repartition(5), max_epochs=2.5).rows.collect()
    ) == Counter(limited[2])


def test_infeasible_budget_raises_data_error(docs):
    with pytest.raises(DataError, match="cannot fill"):
        run_mix(docs, max_epochs=2, budget=10**6)


def test_mixes_edge_case_documents_by_word_count(spark, corpus_dir, empty_dir):
    rows = source_mixture(spark, corpus_dir).collect()
    sizes = {
        (d.doc_id, d.source, len((d.text or "").encode().split()))
        for d in odd_documents()
    }
    assert {row[:3] for row in rows} <= sizes
    assert {row.source for row in rows} == {doc.source for doc in odd_documents()}
    assert sum({row.source: row.weight for row in rows}.values()) == pytest.approx(1)
    assert source_mixture(spark, empty_dir).collect() == []
