"""Fixed-width bit packing of unsigned integers (1 to 32 bits), least significant bit first."""

import math

import numpy as np

_WORD_BITS = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every ID in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack IDs into ``ceil(len(ids) * bits / 8)`` bytes; ``ids[n]`` starts at bit ``n * bits``."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"an id does not fit in {bits} bits")
    # The layout realigns to a word boundary after this many IDs, so each lane has a fixed shift.
    lane_count = _WORD_BITS // math.gcd(bits, _WORD_BITS)
    blocks = np.zeros((math.ceil(len(ids) / lane_count), lane_count), np.uint64)
    blocks.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(blocks), lane_count * bits // _WORD_BITS), "<u8")
    for lane in range(lane_count):
        word_index, shift = divmod(lane * bits, _WORD_BITS)
        words[:, word_index] |= blocks[:, lane] << shift
        if shift + bits > _WORD_BITS:
            words[:, word_index + 1] |= blocks[:, lane] >> (_WORD_BITS - shift)
    return words.tobytes()[: math.ceil(len(ids) * bits / 8)]


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the IDs at ``[start, stop)`` as little-endian uint32, reading only their bytes."""
    first_byte, first_bit = divmod(start * bits, 8)
    data = bytes(payload[first_byte : math.ceil(stop * bits / 8)]) + bytes(8)
    word_at_byte = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    bit_offsets = first_bit + bits * np.arange(stop - start)
    return (
        (word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bits) - 1)
    ).astype("<u4")
