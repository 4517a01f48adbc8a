"""Test n-best segmentation against exhaustive search, and decoding against SentencePiece."""

from functools import cache
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shopstrata.llm.piece_lattice import Lattices
from shopstrata.llm.piece_model import SCORE_SCALE, piece_model
from shopstrata.llm.pieces import decode_pieces, explode_segmentations
from shopstrata.llm.queries import document_pieces
from shopstrata.sources.tables import create_local_dataframe
from tests.llm.corpus import odd_documents

FRAGMENTS = [
    "the",
    "in",
    "tion",
    "a",
    " ",
    "  ",
    ".",
    "\n",
    "é",
    "ст",
    "漢",
    "\U0010fffd",
    "\x00",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def processor(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return piece_model(Path(model_file).read_bytes())


def path_score(model, ids):
    return sum(model.endings[piece_id][0][2] for piece_id in ids) / SCORE_SCALE


def best_scores(model, processor, text, n_best):
    """Return the top scores over all segmentations, without using a lattice or heuristic."""

    @cache
    def search(suffix):
        if not suffix:
            return [0.0]
        pieces = {
            n: processor.piece_to_id(suffix[:n]) for n in range(1, len(suffix) + 1)
        }
        prefixes = {
            n: [piece] for n, piece in pieces.items() if piece != processor.unk_id()
        }
        prefixes.setdefault(
            1, [processor.piece_to_id(f"<0x{b:02X}>") for b in suffix[0].encode()]
        )
        scores = [
            path_score(model, ids) + s
            for n, ids in prefixes.items()
            for s in search(suffix[n:])
        ]
        return sorted(scores, reverse=True)[:n_best]

    return search(processor.normalize(text))


@settings(deadline=None, max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=3), st.integers(1, 12))
@example(["the " * 30, "", "a"], 8)
def test_n_best_paths_match_exhaustive_search(model, processor, texts, count):
    lattices = Lattices(texts, model)
    for index, text in enumerate(texts):
        best_ids = lattices.ids[
            lattices.offsets[index] : lattices.offsets[index + 1]
        ].tolist()
        paths = [(lattices.scores[index], best_ids)]
        for score, edits in lattices.runners_up(index, count - 1):
            ids = list(best_ids)
            for start, length, replacement in reversed(edits):
                ids[start : start + length] = replacement
            paths.append((score, ids))

        assert [score for score, _ in paths] == best_scores(
            model, processor, text, count
        )
        assert len({tuple(ids) for _, ids in paths}) == len(paths)
        for score, ids in paths:
            assert (path_score(model, ids), processor.decode(ids)) == (score, text)


def test_edge_case_segmentations_round_trip(spark, corpus_dir, model_file):
    paths = explode_segmentations(document_pieces(spark, corpus_dir))
    rows = decode_pieces(paths, model_file, keep=paths.columns).collect()
    expected = [(doc.doc_id, doc.text or "") for doc in odd_documents()]

    assert all(row.lossless for row in rows)
    assert {(row.doc_id, row.text) for row in rows} == set(expected)
    assert sum(row.rank == 1 for row in rows) == len(expected)
    assert [(row.ids, row.score) for row in rows if row.doc_id in (100, 101)] == [
        ([], 0)
    ] * 2
    ranked = sorted(
        (row for row in rows if row.doc_id == 106), key=lambda row: row.rank
    )
    assert len({tuple(row.ids) for row in ranked}) == 4
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert len({(row.rank, *row.ids) for row in rows if row.doc_id == 8}) == 4


def test_best_path_scores_at_least_as_high_as_greedy_encoding(model, processor):
    texts = [doc.text for doc in odd_documents()[:30]]
    greedy_scores = [path_score(model, processor.encode(text)) for text in texts]
    assert (Lattices(texts, model).scores >= greedy_scores).all()


def test_decoding_handles_special_null_and_invalid_ids(spark, model_file, processor):
    ids = [
        [1, *processor.encode("  two\nlines 😀"), 2],
        None,
        [],
        [None, 99_999, -3],
        [3 + 0xC3],
    ]
    df = create_local_dataframe(spark, enumerate(ids), "doc_id long, ids array<int>")
    texts = [
        row.text for row in decode_pieces(df, model_file).orderBy("doc_id").collect()
    ]
    assert texts[:3] == ["  two\nlines 😀", "", ""]
    assert texts[3].split() == ["⁇"] * 3 and texts[4] == "�"


def test_empty_input_returns_no_segmentations(spark, empty_dir):
    assert document_pieces(spark, empty_dir).collect() == []
