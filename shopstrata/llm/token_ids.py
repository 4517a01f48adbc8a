"""Encode text to token ids within a Python worker, using a ``tokenizers`` file."""

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shopstrata.llm.ragged import split_by_budget, to_bytes
from shopstrata.llm.words import Words, is_space

_ID_BYTES = 4
_CALL_BYTES = 1 << 16
_CACHE_BYTES = 128 << 20
_CACHE_ENTRY_BYTES = 120
_PROBE_TEXT = " The Cat's  HAT, née Müller.\n\tIt costs 3.50, or.. so,'t is\r\nsaid. "


class TextEncoder:
    """Encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Many tokenizers ignore case and whitespace and never merge a letter with a following period
    or comma. For these, a text's ids are the concatenation of its words' ids, so each distinct word
    is encoded once and stored in a bounded cache. Other tokenizers fall back to whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, *(f" {token} {token.capitalize()}" for token in added_tokens)]
        )
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._call(texts.cast(pa.large_binary()).fill_null(b"").to_pylist())
        data, offsets = to_bytes(pa.array(encoded, pa.large_binary()))
        return data.view(np.uint32), offsets // _ID_BYTES

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        data, is_whitespace = data.copy(), is_space(data)
        is_lower = (data >= ord("a")) & (data <= ord("z"))
        is_punct = (data == ord(".")) | (data == ord(","))
        # Only lowercase a word-initial A-Z followed by a-z. Elsewhere, case can affect whether an
        # accent composes or an added token matches.
        upper_idx = 1 + np.flatnonzero(
            (data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))
        )
        data[upper_idx[is_whitespace[upper_idx - 1] & is_lower[upper_idx + 1]]] += ord(
            "a"
        ) - ord("A")
        words = Words.cut(
            data, text_offsets, ~is_whitespace, ~(is_lower[:-1] & is_punct[1:])
        )
        ids, offsets = to_bytes(
            self._look_up(words.distinct.to_pylist()).take(words.codes)
        )
        return ids.view(np.uint32), offsets[words.offsets] // _ID_BYTES

    def _look_up(self, words: list[bytes]) -> pa.Array:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        encoded = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._call([words[i] for i in cache_misses]), strict=True
        ):
            encoded[i] = self._cache[words[i]] = ids
            self._cached_bytes += len(words[i]) + len(ids) + _CACHE_ENTRY_BYTES
        return pa.array(encoded, pa.large_binary())

    def _call(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's ids as uint32 bytes. Small batches limit the memory encodings use."""
        encoded = []
        for batch_slice in split_by_budget(
            np.fromiter(map(len, texts), np.int64), _CALL_BYTES
        ):
            batch = [text.decode(errors="replace") for text in texts[batch_slice]]
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [array("I", result.ids).tobytes() for result in results]
        return encoded


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return this worker's memoized encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)
