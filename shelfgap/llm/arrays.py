"""Executor-side text processing on flat NumPy arrays of bytes, token hashes and n-gram hashes.

Tokens and n-grams are identified by 64-bit hashes, so any two distinct values collide with a
probability of 2^-64.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size to keep temporary arrays within tens of megabytes.
SLICE_BYTES = 1 << 20

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_NOT_PUNCTUATION = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in an Arrow string or binary array."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert a numeric Arrow list column. Null lists become empty rows and null elements become -1."""
        sizes = pc.list_value_length(lists).fill_null(0)
        return cls.of_sizes(
            pc.list_flatten(lists).fill_null(-1).to_numpy(), sizes.to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row. `weights` must have one entry per value."""
        return np.bincount(self.owners, weights, len(self)).astype(np.float64)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts in that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = sorted_rows.values != np.roll(sorted_rows.values, 1)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each totaling less than `target_size` plus the size of its last row."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into contiguous slices of about `target_bytes` bytes, without splitting any text."""
    return slice_by_size(Ragged.of_bytes(texts).sizes, target_bytes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size, giving each element's position within its segment."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, tokenize each text on ASCII whitespace and hash the tokens."""
    return _hash_tokens(Ragged.of_bytes(pc.ascii_lower(texts)), _NOT_SPACE, None)


def normalize_texts(texts: pa.Array) -> Ragged:
    """Case-fold texts and replace non-ASCII punctuation with spaces. Return bytes for `hash_alphanumeric_tokens`."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return Ragged.of_bytes(
        pc.replace_substring_regex(lowercased, _OTHER_PUNCTUATION, " ")
    )


def hash_alphanumeric_tokens(
    normalized_texts: Ragged, stem_bytes: int | None = None
) -> Ragged:
    """Hash each text's alphanumeric tokens, optionally truncated to their first `stem_bytes` bytes."""
    return _hash_tokens(normalized_texts, _NOT_PUNCTUATION, stem_bytes)


def _hash_tokens(
    texts: Ragged, is_token_byte: np.ndarray, stem_bytes: int | None
) -> Ragged:
    # Prepend a space to each text so tokens cannot span texts, and pad the end to keep 8-byte reads in bounds.
    data = np.insert(
        texts.values, np.append(texts.offsets, np.full(8, texts.offsets[-1])), ord(" ")
    )
    in_token = is_token_byte[data]
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2]
    sizes = (boundaries[1::2] - boundaries[::2]).clip(max=stem_bytes)

    n_chunks = (sizes + 7) // 8
    chunk_offsets = 8 * segment_positions(n_chunks)
    remaining = np.repeat(sizes, n_chunks) - chunk_offsets
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = (
        uint64_view[np.repeat(starts, n_chunks) + chunk_offsets]
        & _LOW_BYTE_MASKS[remaining.clip(max=8)]
    )
    hashes = np.add.reduceat(
        splitmix64(splitmix64(chunks) + remaining.view(np.uint64)),
        np.cumsum(n_chunks) - n_chunks,
    )
    return Ragged(
        hashes, np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    )


def hash_ngrams(tokens: Ragged, n: int) -> np.ndarray:
    """Hash the n-gram ending at each token, left-padding each row with start-of-sequence markers."""
    row_starts = tokens.offsets[:-1][tokens.sizes > 0]
    hashes = tokens.values
    for _ in range(n - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[row_starts] = 0
        hashes = splitmix64(prefix_hashes) + tokens.values
    return hashes


def shingles(tokens: Ragged, n: int) -> Ragged:
    """Return each row's `n`-token shingle hashes in order. A shorter row has one shingle; an empty row has none."""
    is_complete = segment_positions(tokens.sizes) >= np.repeat(
        tokens.sizes.clip(max=n) - 1, tokens.sizes
    )
    return Ragged(hash_ngrams(tokens, n), tokens.offsets).where(is_complete)
