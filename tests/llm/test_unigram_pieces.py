"""Test n-best segmentation against SentencePiece, using synthetic unigram vocabularies."""

import random
import struct
from functools import cache
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shopstrata.llm.piece_lattice import Lattices
from shopstrata.llm.piece_model import PieceModel

NORMAL, UNKNOWN, CONTROL = 1, 2, 3
LETTERS = "abé漢"


def piece_record(piece, score, piece_type):
    """Serialize a piece's text, score and type as one protobuf field of a model file."""
    text = piece.encode()
    body = b"\x0a%c%b\x15%b\x18%c" % (
        len(text),
        text,
        struct.pack("<f", score),
        piece_type,
    )
    return b"\x0a%c%b" % (len(body), body)


@cache
def unigram(decimals):
    """Build a model without byte pieces and its reference processor, rounding scores to ``decimals``."""
    rng = random.Random(decimals)
    stems = [
        "".join(letters) for size in (2, 3) for letters in product(LETTERS, repeat=size)
    ]
    pieces = [
        "▁",
        *LETTERS,
        *rng.sample(stems, 40),
        *(f"▁{s}" for s in rng.sample(stems, 20)),
    ]
    records = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    records += [
        (piece, round(rng.uniform(-9, -2), decimals), NORMAL) for piece in pieces
    ]
    model_proto = b"".join(piece_record(*record) for record in records)
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize("decimals", [0, 3])
@settings(deadline=None, max_examples=150)
@given(
    text=st.text(f"{LETTERS} ", max_size=30).filter(str.strip), count=st.integers(2, 12)
)
def test_nbest_scores_match_sentencepiece(decimals, text, count):
    model, processor = unigram(decimals)
    lattices = Lattices([text], model)
    actual = [
        lattices.scores[0],
        *(score for score, _ in lattices.runners_up(0, count - 1)),
    ]
    paths = processor.nbest_encode_as_ids(text, count)

    assert actual == pytest.approx(
        [sum(map(processor.get_score, ids)) for ids in paths], abs=1e-4
    )
    assert model.decode(lattices.ids, lattices.offsets) == [processor.decode(paths[0])]


def test_each_unknown_character_becomes_one_unknown_piece():
    model, processor = unigram(3)
    text = "abxß😀 é語"
    unk_id = processor.unk_id()
    ids = Lattices([text], model).ids.tolist()

    assert ids.count(unk_id) == 4
    assert [piece_id for piece_id, _ in groupby(ids)] == processor.encode(text)
