"""Split texts at guaranteed byte-level tokenizer boundaries, so that each distinct word is encoded only once.

A space followed by a visible character always starts a pre-token, and the preceding text is tokenized as if it
ended there. A *word* is the span between two such boundaries: one or a few whole pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from footfall.llm.batches import to_binary_array, flatten_to_bytes, concat_lists

# Bytes that cannot start UTF-8 whitespace. Excludes control bytes, the space, and lead bytes of multi-byte whitespace.
_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORD_CACHE_SIZE = 400_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into a flat array of words, and return it with the text boundaries as word offsets."""
    data, offsets = flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordEncoder:
    """Text encoder with a bounded word cache that calls ``encode_fn`` only for cache misses."""

    def __init__(self, encode_fn: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode_new = encode_fn
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_new(dict_encoded.dictionary[num_cached:].to_pylist()),
            ]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:_WORD_CACHE_SIZE],
            ids[:_WORD_CACHE_SIZE],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, bounds = split_words(texts)
        return concat_lists(self.encode_words(words), bounds)
