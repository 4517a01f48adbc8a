"""End-to-end tests for the corpus pipeline on synthetic edge-case documents."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shopstrata.llm.queries import read_table
from shopstrata.sources.scratch import materialize


@pytest.fixture(scope="module")
def results(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return {row.doc_id for row in rows}


def test_filters_drop_unidentified_and_duplicate_documents_and_keep_clean_ones(results):
    identified_ids = ids(results["language_id"])
    deduplicated_ids = ids(results["simhash_dedup"])
    assert not identified_ids & {100, 101, 102, 103}
    assert identified_ids - deduplicated_ids == {107, 109}
    assert set(range(90)) <= deduplicated_ids
    assert sum(row.doc_id == 8 for row in results["simhash_dedup"]) == 1


def test_secret_scan_modifies_only_documents_with_secrets(results):
    (redacted,) = set(results["secret_scan"]) - set(results["simhash_dedup"])
    assert len(results["secret_scan"]) == len(results["simhash_dedup"])
    assert redacted.text.endswith(' user=[REDACTED] token = "[REDACTED]"')
    assert redacted.n_chars == len(redacted.text)


def test_mixture_upsamples_small_sources_and_is_tokenized(results, model_file):
    mixed = results["source_mixing"]
    processor = SentencePieceProcessor(model_file=model_file)
    assert set(mixed) <= set(results["secret_scan"]) and len(set(mixed)) < len(mixed)
    decoded = [
        (row.doc_id, processor.decode(row.ids)) for row in results["sentencepiece"]
    ]
    assert sorted(decoded, key=str) == sorted((row[:2] for row in mixed), key=str)


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
