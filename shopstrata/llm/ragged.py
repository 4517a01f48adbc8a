"""Ragged arrays: variable-length sequences stored as one flat array with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each item belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size fits ``budget``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert a flat array to one binary value per sequence. Offsets count items, not bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TimeMajorLayout:
    """A time-major layout for vectorizing a recurrence across all sequences.

    Items are grouped by time step. Within a step, sequences are sorted by descending length, so
    those that continue to the next step always form a prefix of the current one.

    Attributes:
        places: For each item of the flat array, its index in this layout.
        width: The number of items in the first step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        bounds = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        self.places = bounds[concat_ranges(0, lengths)] + np.repeat(rank, lengths)
        self.width = int(np.count_nonzero(lengths))
        self._bounds = bounds.tolist()

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder flat values into this layout. Indexing by ``places`` restores the input order."""
        reordered = np.empty_like(values)
        reordered[self.places] = values
        return reordered

    def moves(self, backward: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) item slices for each step after the first."""
        bounds = self._bounds
        steps = range(1, len(self._bounds) - 1)
        for step in reversed(steps) if backward else steps:
            prev_start, start, stop = bounds[step - 1 : step + 2]
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)
