"""Shared tokenizer utilities: vocabulary file resolution and a per-word encoding cache."""

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfgap.llm.arrays import Ragged

_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder` (default: TOKENIZER_DIR). Only the driver opens the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class WordCache(dict):
    """A per-task cache of token ids by word, cleared whenever it exceeds its memory limit."""

    def __init__(self, encode_word: Callable[[str], Iterable[int]]):
        super().__init__()
        self._encode_word = encode_word
        self._bytes = 0

    def __missing__(self, word: str) -> bytes:
        if self._bytes > _CACHE_BYTES:
            self.clear()
            self._bytes = 0
        self[word] = token_ids = array("i", self._encode_word(word)).tobytes()
        self._bytes += _ENTRY_BYTES + len(word) + len(token_ids)
        return token_ids

    def encode(self, texts: Ragged, word_starts: np.ndarray) -> Ragged:
        """Encode UTF-8 `texts` as token ids. `word_starts` is a byte mask of the boundaries that no token spans."""
        word_starts = word_starts.copy()
        word_starts[texts.offsets[:-1][texts.sizes > 0]] = True
        word_offsets = np.append(np.flatnonzero(word_starts), len(word_starts))
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1,
            pa.py_buffer(word_offsets),
            pa.py_buffer(texts.values),
        )
        words = words.dictionary_encode()
        distinct_encodings = [
            self[word] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        encoded = Ragged.of_bytes(
            pa.array(distinct_encodings, pa.large_binary()).take(words.indices)
        )
        token_ids = encoded.values.view(np.int32)
        return Ragged(
            token_ids,
            encoded.offsets[np.searchsorted(word_offsets, texts.offsets)]
            // token_ids.itemsize,
        )
