"""BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973).

A forest stores one tree per key in flat arrays and is built and searched level by level.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shopstrata.llm.ragged import concat_ranges

BITS = 64
NODE_BYTES = 24

_SLOTS_PER_NODE = BITS + 1
_MAX_FRONTIER_PAIRS = 1 << 20


class Forest(NamedTuple):
    """BK-tree nodes sorted by key; the first node for each key is the root of its tree.

    Attributes:
        edges: For each node, ``parent * 65 + distance to the parent``, or -1 for a root. A parent
            has at most one child per distance.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Build a forest by inserting each value into the tree for its key."""
        order = np.lexsort((values, keys))
        keys, values, edges = keys[order], values[order], np.full(len(keys), -1)
        nodes = np.arange(len(keys))
        parents = np.searchsorted(keys, keys)
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            target_slots = parents * _SLOTS_PER_NODE + hamming_distance(
                values[nodes], values[parents]
            )
            slots, first_indices, inverse = np.unique(
                target_slots, return_index=True, return_inverse=True
            )
            # The first node for each slot becomes the child; the rest are inserted in its subtree.
            edges[nodes[first_indices]] = slots
            parents = nodes[first_indices][inverse]
        return cls(keys, values, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        """Deserialize a forest from the output of ``to_bytes``."""
        return cls(*np.frombuffer(data, "<i8").reshape(3, -1))

    def to_bytes(self) -> bytes:
        """Serialize the forest using ``NODE_BYTES`` bytes per node."""
        return np.stack(self).astype("<i8").tobytes()

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, node indices) for same-key matches within ``radius``.

        By the triangle inequality, a probe at distance ``d`` from a node can only match in subtrees
        with edge distances from ``d - radius`` to ``d + radius``; all other subtrees are pruned.
        """
        children = np.argsort(self.edges)
        edges = self.edges[children]
        roots = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        probes_with_tree = np.flatnonzero(self.keys[roots] == keys)
        batch_size = max(
            1, _MAX_FRONTIER_PAIRS // np.unique_counts(self.keys).counts.max()
        )
        for start in range(0, len(probes_with_tree), batch_size):
            probes = probes_with_tree[start : start + batch_size]
            nodes = roots[probes]
            while len(probes):
                distance = hamming_distance(values[probes], self.values[nodes])
                yield probes[distance <= radius], nodes[distance <= radius]
                min_edge = nodes * _SLOTS_PER_NODE + (distance - radius).clip(min=0)
                max_edge = nodes * _SLOTS_PER_NODE + (distance + radius).clip(max=BITS)
                offsets = np.searchsorted(edges, min_edge)
                counts = np.searchsorted(edges, max_edge, "right") - offsets
                probes = np.repeat(probes, counts)
                nodes = children[concat_ranges(offsets, counts)]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
