"""An array-backed SentencePiece vocabulary for piece matching and decoding."""

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shopstrata.llm.ragged import from_bytes, to_bytes

# Scores are fixed-point integers with this many units per nat, so that sums and ties are exact.
SCORE_SCALE = 1 << 20
IMPOSSIBLE_SCORE = -(1 << 60)
NO_PIECE = -1

_SPACE_MARK = "\u2581"
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A model's pieces as UTF-8 bytes, with the whitespace marker replaced by a plain space.

    A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so the piece
    of rank ``r`` gets a probability proportional to ``1 / r``. An out-of-vocabulary character falls
    back to byte pieces, or to the unknown piece if the model has no byte fallback.

    Attributes:
        endings: Per piece, the (id, byte length, score) of itself and of every piece that is its
            suffix. The longest piece ending at a position thus determines all incoming edges.
        ending_table: ``endings`` as three (ending, piece) arrays, padded with impossible edges.
        bonds: Whether two bytes can be adjacent in a piece; if not, every path splits between them.
    """

    def __init__(self, definition: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=definition)
        self._unknown = processor.unk_id()
        self._adds_space = self.normalize("a").startswith(" ")
        ids = range(processor.get_piece_size())
        surfaces = [self._surface(piece) for piece in ids]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = np.array([n for n in ids if processor.is_byte(n)], np.int32)
        self._byte_ids = self._byte_ids[
            np.argsort([surfaces[n][0] for n in self._byte_ids])
        ]

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            surfaces[n]: n for n in ids if not any(check(n) for check in special_checks)
        }
        scores = self._scores(list(vocab.values())).tolist()
        self.endings = [[(piece, 1, scores[piece])] for piece in ids]
        for surface, piece in vocab.items():
            suffixes = (surface[start:] for start in range(len(surface)))
            self.endings[piece] = [
                (vocab[s], len(s), scores[vocab[s]]) for s in suffixes if s in vocab
            ]
        # Four extra entries represent unknown characters of one to four bytes.
        self.endings += [
            [(self._unknown, size, scores[self._unknown])] for size in range(1, 5)
        ]

        table = np.empty((len(self.endings), max(map(len, self.endings)), 3), np.int64)
        table[:] = NO_PIECE, 1, IMPOSSIBLE_SCORE
        for piece, edges in enumerate(self.endings):
            table[piece, : len(edges)] = edges
        self.ending_table = table.T.copy()
        self._index(vocab)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization and replace whitespace markers with plain spaces."""
        return self._processor.normalize(text).replace(_SPACE_MARK, " ")

    def longest_endings(self, data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte, or ``NO_PIECE`` at boundary bytes."""
        longest = np.full(len(data), NO_PIECE, np.int32)
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(char_starts, append=len(data))[~is_boundary[char_starts]]
        char_starts = char_starts[~is_boundary[char_starts]]

        # Traverse the trie from all characters at once; longer matches overwrite shorter ones.
        in_vocab = np.zeros(len(char_starts), bool)
        active = np.arange(len(char_starts))
        nodes = np.zeros(len(char_starts), np.int64)
        depth = 0
        while len(active):
            nodes = 1 + self._trie.get_indexer(
                nodes << 8 | data[char_starts[active] + depth]
            )
            active = active[nodes > 0]
            nodes = nodes[nodes > 0]
            pieces = self._node_pieces[nodes]
            matched = active[pieces != NO_PIECE]
            longest[char_starts[matched] + depth] = pieces[pieces != NO_PIECE]
            depth += 1
            in_vocab[matched[sizes[matched] == depth]] = True

        char_starts = char_starts[~in_vocab]
        sizes = sizes[~in_vocab]
        if len(self._byte_ids):
            for offset in range(sizes.max(initial=0)):
                positions = char_starts[sizes > offset] + offset
                longest[positions] = self._byte_ids[data[positions]]
        else:
            longest[char_starts + sizes - 1] = len(self._surfaces) + sizes - 1
        return longest

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, treating out-of-range ids as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, bounds = to_bytes(self._surfaces.take(ids))
        prefix = b" " if self._adds_space else b""
        raw_texts = from_bytes(data, bounds[offsets]).to_pylist()
        return [
            text.removeprefix(prefix).decode(errors="replace") for text in raw_texts
        ]

    def _surface(self, piece: int) -> bytes:
        name = self._processor.id_to_piece(piece)
        if self._processor.is_byte(piece):
            return bytes([int(name.strip("<>"), 16)])
        if self._processor.is_control(piece) or self._processor.is_unknown(piece):
            return self._processor.decode([piece]).encode()
        return name.replace(_SPACE_MARK, " ").encode()

    def _is_unigram(self) -> bool:
        """Probe for unigram-only N-best support, as SentencePiece doesn't expose the model type."""
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 1))
        except RuntimeError:
            return False

    def _scores(self, vocab_ids: list[int]) -> np.ndarray:
        log_probs = np.array([self._processor.get_score(piece) for piece in vocab_ids])
        if not self._is_unigram():
            weights = 1 / np.arange(1, len(log_probs) + 1)
            log_probs = np.log(weights / weights.sum())
        scores = np.full(len(self._surfaces), log_probs.min() - _UNKNOWN_PENALTY)
        scores[vocab_ids] = log_probs
        return (scores * SCORE_SCALE).round().astype(np.int64)

    def _index(self, vocab: dict[bytes, int]) -> None:
        """Build the trie. Entry ``n``, keyed by parent * 256 + byte, leads to node ``n + 1``."""
        children: dict[int, int] = {}
        terminals = {}
        self.bonds = np.zeros((256, 256), bool)
        self.bonds[:, 0x80:0xC0] = True
        for surface, piece in vocab.items():
            node = 0
            for position, byte in enumerate(surface):
                node = children.setdefault(node << 8 | byte, len(children) + 1)
                if position:
                    self.bonds[surface[position - 1], byte] = True
            terminals[node] = piece
        self._trie = pd.Index(list(children), np.int64)
        self._node_pieces = np.full(len(children) + 1, NO_PIECE, np.int32)
        self._node_pieces[list(terminals)] = list(terminals.values())


@lru_cache(maxsize=1)
def piece_model(definition: bytes) -> PieceModel:
    """Return the model, cached per worker and reused across its tasks."""
    return PieceModel(definition)
