"""Tokenize texts into dictionary-encoded words so expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopstrata.llm.ragged import from_bytes, lengths_to_offsets, to_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        distinct: Vocabulary of distinct words, encoded as UTF-8.
        codes: Index into ``distinct`` for each word, in text order.
        offsets: Start offset of each text in ``codes``.
        starts: Start byte offset of each word in the concatenated texts.
        ends: Exclusive end byte offset of each word.
    """

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into matches of ``WORD_PATTERN``. Null texts produce no words."""
        data, text_offsets = to_bytes(texts)
        return cls.cut(data, text_offsets, ~is_space(data))

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        join_mask: np.ndarray | None = None,
    ) -> "Words":
        """Extract runs of ``word_mask`` bytes, splitting after any where ``join_mask`` is False."""
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = word_mask[:-1] & word_mask[1:]
        if join_mask is not None:
            joined[1:-1] &= join_mask
        joined[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~joined[:-1])
        ends = np.flatnonzero(word_mask & ~joined[1:]) + 1
        encoded = from_bytes(
            data[word_mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
