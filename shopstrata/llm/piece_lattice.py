"""N-best paths through the lattice of pieces: forward Viterbi, then backward A* (Nagata, 1994).

Every path splits a text at positions no piece can span, so its lattice is a chain of small
*segments*, mostly words. The forward pass is vectorized and runs once per distinct segment.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa

from shopstrata.llm.piece_model import (
    IMPOSSIBLE_SCORE,
    NO_PIECE,
    SCORE_SCALE,
    PieceModel,
)
from shopstrata.llm.ragged import from_bytes, lengths_to_offsets, to_bytes
from shopstrata.llm.words import Words

# This byte never occurs in UTF-8. It precedes each segment and is the segment's start node.
_BOUNDARY = 0xFF


class Lattices:
    """Lattices for a batch of texts. Node ``n`` is the state after byte ``n`` of a segment.

    Attributes:
        ids: The piece ids of each text's best path, concatenated.
        offsets: The start offset of each text's path in ``ids``.
        scores: The score of each best path, in nats.
    """

    def __init__(self, texts: Sequence[str], model: PieceModel) -> None:
        data, bounds = to_bytes(
            pa.array(map(model.normalize, texts), pa.large_string())
        )
        joinable = model.bonds.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        self._segments = segments = Words.cut(
            data, bounds, np.ones(len(data), bool), joinable
        )
        self._model = model

        data, bounds = to_bytes(segments.distinct)
        data = np.insert(data, bounds, _BOUNDARY)
        self._starts = bounds[:-1] + np.arange(len(bounds) - 1)
        self._lengths = np.diff(bounds)
        self._longest = model.longest_endings(data, data == _BOUNDARY)
        paths, self._margins = self._best_paths(*self._viterbi())

        ids, id_bounds = to_bytes(paths.take(segments.codes))
        self.ids = ids.view(np.int32)
        self._id_offsets = id_bounds // 4
        self.offsets = self._id_offsets[segments.offsets]
        cum_scores = lengths_to_offsets(
            self._forward[self._starts + self._lengths][segments.codes]
        )
        self.scores = np.diff(cum_scores[segments.offsets]) / SCORE_SCALE

    def runners_up(
        self, text_index: int, n_paths: int
    ) -> list[tuple[float, list[tuple]]]:
        """Return a text's next-best paths, each as a score and its (start, length, ids) edits.

        Deviating from the best path within a segment costs at least that segment's margin, so only
        the ``n_paths`` segments with the smallest margins can differ and need to be searched.
        """
        first, last = self._segments.offsets[text_index : text_index + 2]
        margins = self._margins[self._segments.codes[first:last]]
        candidates = first + np.sort(np.argsort(margins, kind="stable")[:n_paths])

        forward, longest, node_segments, best_paths = [0], [NO_PIECE], [None], []
        for segment in candidates.tolist():
            code = self._segments.codes[segment]
            nodes = slice(
                self._starts[code] + 1, self._starts[code] + 1 + self._lengths[code]
            )
            forward += (self._forward[nodes] + forward[-1]).tolist()
            longest += self._longest[nodes].tolist()
            node_segments += [len(best_paths)] * (len(forward) - len(node_segments))
            start, stop = self._id_offsets[segment : segment + 2].tolist()
            best_paths.append(
                (start - int(self.offsets[text_index]), self.ids[start:stop].tolist())
            )

        def iter_alternatives() -> Iterator[tuple[float, list[tuple]]]:
            for score, path in iter_paths_by_score(
                forward, longest, self._model.endings
            ):
                segment_paths = [[] for _ in best_paths]
                while path:
                    piece, node, path = path
                    segment_paths[node_segments[node]].append(piece)
                pairs = zip(best_paths, segment_paths, strict=True)
                if edits := [
                    (start, len(old), new) for (start, old), new in pairs if old != new
                ]:
                    yield self.scores[text_index] + (
                        score - forward[-1]
                    ) / SCORE_SCALE, edits

        return list(islice(iter_alternatives(), n_paths))

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward scores; return each node's best edge and margin over the second best."""
        ids, sizes, scores = self._model.ending_table
        self._forward, margins = np.zeros((2, len(self._longest)), np.int64)
        edges = np.zeros(len(self._longest), np.int16)
        fan_in = (ids != NO_PIECE).sum(axis=0)
        order = np.argsort(self._lengths, kind="stable")
        starts = self._starts[order]
        lengths = self._lengths[order]
        for step in range(1, self._lengths.max(initial=0) + 1):
            nodes = starts[np.searchsorted(lengths, step) :] + step
            pieces = self._longest[nodes]
            indices = np.arange(len(nodes))
            edge_slice = slice(fan_in[pieces].max())
            path_scores = self._forward[nodes - sizes[edge_slice].take(pieces, axis=1)]
            path_scores += scores[edge_slice].take(pieces, axis=1)
            edges[nodes] = best_edge = path_scores.argmax(axis=0)
            self._forward[nodes] = best_score = path_scores[best_edge, indices]
            path_scores[best_edge, indices] = IMPOSSIBLE_SCORE
            margins[nodes] = best_score - path_scores.max(axis=0)
        return edges, margins

    def _best_paths(
        self, edges: np.ndarray, margins: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Backtrack to get each distinct segment's best path and margin over the second best."""
        ids, sizes, _ = self._model.ending_table
        on_path = np.zeros(len(edges), bool)
        nodes = self._starts + self._lengths
        starts = self._starts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - sizes[edges[nodes], self._longest[nodes]]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        nodes = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(nodes, self._starts), len(nodes))
        pieces = ids[edges[nodes], self._longest[nodes]].astype(np.int32)
        return from_bytes(pieces, offsets), np.minimum.reduceat(
            margins[nodes], offsets[:-1]
        )


def iter_paths_by_score(
    forward: list[int], longest: list[int], endings: list[list[tuple]]
) -> Iterator[tuple[int, tuple | None]]:
    """Yield all paths, best first, as (piece, end node, rest) linked lists, using backward A*.

    A node's forward score is an exact heuristic for completing a partial path, so paths finish in
    score order. Ties go to the path nearest the start, which keeps the search from fanning out.
    """
    end_node, counter = len(forward) - 1, count(1)
    heap = [(-forward[end_node], end_node, 0, 0, None)]
    while heap:
        _, node, _, backward_score, path = heapq.heappop(heap)
        if not node:
            yield backward_score, path
            continue
        for piece, size, score in endings[longest[node]]:
            source = node - size
            total = backward_score + score
            entry = (
                -total - forward[source],
                source,
                next(counter),
                total,
                (piece, node, path),
            )
            heapq.heappush(heap, entry)
