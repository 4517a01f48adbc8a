"""Adaptive dimension sampling over one index cell (Gao and Long, "ADSampling", 2023).

After a random rotation, the first ``d`` of ``D`` coordinates account for about ``d / D`` of a
squared distance. After each column block, a hypothesis test on the partial distance can therefore
prune a candidate as outside the query's radius, skipping its remaining columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shopstrata.llm.vectors import squared_distances, squared_norms

_MAX_PAIR_VALUES = 1 << 21
_INITIAL_CHUNK_SIZE = 32
_NO_ID = np.iinfo(np.int64).max
# Rotated vectors are stored as float32, so partial distances have this error relative to the norms.
_ROUNDING_TOLERANCE = 1e-6


class Cell(NamedTuple):
    """One inverted list: ids, original coordinates, and rotated coordinates in column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]

    def part(self, rows: slice) -> "Cell":
        """Return a cell containing the given slice of rows."""
        return Cell(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )


def scan_cell(
    queries: Cell, radii: np.ndarray, cell: Cell, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and exact distances of up to ``k`` hits in each query's radius.

    The cell is scanned in chunks of increasing size, and each chunk's hits tighten the radii for
    the next.
    """
    shape = len(queries.ids), k
    distances = np.full(shape, np.inf)
    ids = np.full(shape, _NO_ID)
    start = 0
    chunk_size = _INITIAL_CHUNK_SIZE
    max_chunk_size = max(1, _MAX_PAIR_VALUES // queries.originals.size)
    while start < len(cell.ids):
        chunk = cell.part(slice(start, start + min(chunk_size, max_chunk_size)))
        start = start + len(chunk.ids)
        chunk_size = 2 * chunk_size
        query_idx, candidate_idx = prune_candidates(queries, radii, chunk, confidence)
        exact_distances = np.sqrt(
            np.square(
                queries.originals[query_idx] - chunk.originals[candidate_idx]
            ).sum(axis=1)
        )
        is_hit = (exact_distances <= radii[query_idx]) & (
            queries.ids[query_idx] != chunk.ids[candidate_idx]
        )
        _merge_hits(
            distances,
            ids,
            query_idx[is_hit],
            exact_distances[is_hit],
            chunk.ids[candidate_idx[is_hit]],
        )
        radii = np.minimum(radii, distances[:, -1])
    query_idx, rank = np.nonzero(np.isfinite(distances))
    return queries.ids[query_idx], ids[query_idx, rank], distances[query_idx, rank]


def prune_candidates(
    queries: Cell, radii: np.ndarray, chunk: Cell, confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that remain after pruning.

    A pair is pruned once ``partial * D / d > (radius * (1 + confidence / sqrt(d))) ** 2``. The
    probability of pruning a pair within the radius decays exponentially in ``confidence ** 2``.
    """
    dimension = queries.originals.shape[1]
    scanned_dims = 0
    tolerance = _ROUNDING_TOLERANCE * sum(map(squared_norms, queries.blocks))
    for query_block, candidate_block in zip(queries.blocks, chunk.blocks, strict=True):
        is_first_block = not scanned_dims
        scanned_dims = scanned_dims + query_block.shape[1]
        thresholds = (
            scanned_dims
            / dimension
            * np.square(radii * (1 + confidence / np.sqrt(scanned_dims)))
            + tolerance
        )
        if is_first_block:
            partial = squared_distances(query_block, candidate_block.astype(np.float64))
            query_idx, candidate_idx = np.nonzero(partial <= thresholds[:, None])
            partial = partial[query_idx, candidate_idx]
        else:
            partial += squared_norms(
                query_block[query_idx] - candidate_block[candidate_idx]
            )
            keep_mask = partial <= thresholds[query_idx]
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            partial = partial[keep_mask]
    return query_idx, candidate_idx


def _merge_hits(
    distances: np.ndarray,
    ids: np.ndarray,
    query_idx: np.ndarray,
    hit_distances: np.ndarray,
    hit_ids: np.ndarray,
) -> None:
    """Merge new hits into the sorted top-k lists of the affected queries, in place."""
    affected_queries = np.unique(query_idx)
    k = distances.shape[1]
    merged_query_idx = np.concatenate([np.repeat(affected_queries, k), query_idx])
    hit_distances = np.concatenate([distances[affected_queries].ravel(), hit_distances])
    hit_ids = np.concatenate([ids[affected_queries].ravel(), hit_ids])
    order = np.lexsort((hit_ids, hit_distances, merged_query_idx))
    top_idx = order[
        np.searchsorted(merged_query_idx[order], affected_queries)[:, None]
        + np.arange(k)
    ]
    distances[affected_queries], ids[affected_queries] = (
        hit_distances[top_idx],
        hit_ids[top_idx],
    )
