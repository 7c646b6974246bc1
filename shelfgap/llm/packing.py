"""Pack token ids into fixed-length training rows using best-fit decreasing (Ding et al., 2024).

Only documents longer than a row are split, and no tokens are dropped. Each task tokenizes its own partition
and packs it into shards of bounded size, so there is no shuffle and memory does not grow with the corpus.
Use `to_shard_matrices` to convert a shard's rows into matrices for training.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfgap.llm.arrays import (
    Ragged,
    segment_positions,
    concat_ranges,
    slice_by_size,
    slice_texts,
)
from shelfgap.llm.columns import sanitize_text
from shelfgap.llm.vocabularies import WordCache

# Pre-tokenization pattern for byte-level BPE. Merges never cross the boundaries between matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PACKED_COLUMNS = {
    "shard": "string",
    "row": "int",
    "n_tokens": "int",
    "doc_ids": "array<bigint>",
    "doc_offsets": "array<bigint>",
    "cu_seqlens": "array<int>",
    "dtype": "string",
    "input_ids": "binary",
    "position_ids": "binary",
}

_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class ByteVocabulary:
    """The merge ranks of a byte-level BPE vocabulary. `end_id`, the next unused id, is the EOS and padding token."""

    ranks: dict[bytes, int]
    end_id: int


def load_byte_vocabulary(path: Path | str) -> ByteVocabulary:
    """Read a `.tiktoken` rank file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return ByteVocabulary(ranks, max(ranks.values()) + 1)


def pack_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    row_length: int = 2048,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize and pack each document's full `text`, followed by EOS. Return one row per packed sequence:

    - `shard`, `row`: the shard id and the row index within it. `n_tokens`: the row length excluding padding.
    - `doc_ids`, `doc_offsets`: each segment's source document and its starting token offset in that document.
    - `cu_seqlens`: cumulative segment lengths starting at 0, as expected by variable-length attention.
    - `input_ids`, `position_ids`: `row_length` values of numpy type `dtype`. Positions restart with each
      segment; padding uses the EOS token at position 0.

    A null or empty text yields only the EOS token. Duplicate rows are each packed, and a null `doc_id` stays
    null. Segments of equal length are placed in input order. Other columns are ignored, and empty input gives
    empty output. Which documents share a row depends on the input partitioning.
    """
    if row_length < 1 or shard_tokens < 1:
        raise ValueError("row_length and shard_tokens must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, (doc_ids, tokens) in enumerate(
            _group_into_shards(_tokenize_batches(batches, vocabulary), shard_tokens)
        ):
            shard_id = f"{TaskContext.get().partitionId():07d}-{shard_index:04d}"
            yield from _pack_shard(
                shard_id, doc_ids, tokens, row_length, vocabulary.end_id
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        pack_partition,
        ", ".join(f"{name} {data_type}" for name, data_type in PACKED_COLUMNS.items()),
    )


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new Parquet directory and return a DataFrame that reads them back.

    Each shard is stored in a single file, in row order. Spark commits the files, so task retries leave no duplicates.
    """
    packed.write.options(
        compression="zstd", **{"parquet.compression.codec.zstd.level": "1"}
    ).parquet(path)
    return packed.sparkSession.read.schema(packed.schema).parquet(path)


def to_shard_matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the `input_ids` and `position_ids` matrices for one or more packed rows, such as one output file."""
    dtype = rows["dtype"][0].as_py()
    input_ids, position_ids = (
        Ragged.of_bytes(rows[name].combine_chunks()).values
        for name in ("input_ids", "position_ids")
    )
    return input_ids.view(dtype).reshape(len(rows), -1), position_ids.view(
        dtype
    ).reshape(len(rows), -1)


class _CapacitySegmentTree:
    """A segment tree that indexes open rows by remaining capacity for best-fit lookups."""

    def __init__(self, row_length: int):
        self._leaves = 1 << row_length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, row: int, capacity: int) -> None:
        self._rows.setdefault(capacity, []).append(row)
        self._update(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the row with the smallest capacity that fits `size`. Return (row, capacity), or None if no row fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        self._update(capacity)
        return row, capacity

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = capacity if self._rows[capacity] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, row_length: int) -> list[list[int]]:
    """Pack segments, longest first, into the row with the tightest fit. Return each row's indices into `sizes`."""
    rows = []
    open_rows = _CapacitySegmentTree(row_length)
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        row, capacity = open_rows.take_tightest(size) or (len(rows), row_length)
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        if capacity > size:
            open_rows.add(row, capacity - size)
    return rows


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: ByteVocabulary
) -> Iterator[tuple[pa.Array, Ragged]]:
    # Pre-tokenize here because tiktoken's regex engine overflows on very long runs of whitespace.
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    encoder = tiktoken.Encoding(
        "parts", pat_str="(?s).+", mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    word_cache = WordCache(
        lambda word: [
            token
            for piece in pretokenize(word)
            for token in encoder.encode_ordinary(piece)
        ]
    )
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            text_bytes = Ragged.of_bytes(batch["text"][row_slice])
            token_ids = word_cache.encode(
                text_bytes, _find_safe_split_points(text_bytes.values)
            )
            ids_with_eos = np.insert(
                token_ids.values, token_ids.offsets[1:], vocabulary.end_id
            )
            yield batch["doc_id"].take(np.r_[row_slice]), Ragged.of_sizes(
                ids_with_eos, token_ids.sizes + 1
            )


def _find_safe_split_points(text_bytes: np.ndarray) -> np.ndarray:
    """Flag spaces after a visible ASCII character or one in U+00C0 to U+07FF, where `SPLIT_PATTERN` always splits."""
    prev_byte = np.roll(text_bytes, 1)
    second_prev_byte = np.roll(text_bytes, 2)
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    return (text_bytes == ord(" ")) & follows_visible


def _group_into_shards(
    chunks: Iterator[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Buffer tokenized chunks and yield a shard whenever they reach `shard_tokens` tokens or the input ends."""
    for first_chunk in chunks:
        buffered = [first_chunk]
        num_tokens = len(first_chunk[1].values)
        while num_tokens < shard_tokens and (chunk := next(chunks, None)):
            buffered.append(chunk)
            num_tokens += len(chunk[1].values)
        doc_ids, tokens = zip(*buffered)
        values = np.concatenate([t.values for t in tokens])
        sizes = np.concatenate([t.sizes for t in tokens])
        yield pa.concat_arrays(doc_ids), Ragged.of_sizes(values, sizes)


def _pack_shard(
    shard_id: str, doc_ids: pa.Array, tokens: Ragged, row_length: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    dtype = "<u2" if max(pad_id, row_length - 1) < 1 << 16 else "<u4"
    segment_counts = -(-tokens.sizes // row_length)
    doc_indices = np.repeat(np.arange(len(tokens)), segment_counts)
    offsets = segment_positions(segment_counts) * row_length
    sizes = (tokens.sizes[doc_indices] - offsets).clip(max=row_length)
    layout = best_fit_decreasing(sizes, row_length)

    for row_slice in slice_by_size(np.full(len(layout), row_length), _BATCH_TOKENS):
        rows = Ragged.of_sizes(
            np.concatenate(layout[row_slice]), [len(row) for row in layout[row_slice]]
        )
        segments = rows.values
        token_counts = rows.sums(sizes[segments]).astype(np.int32)
        token_mask = np.arange(row_length) < token_counts[:, None]
        input_ids, position_ids = np.full(token_mask.shape, pad_id, dtype), np.zeros(
            token_mask.shape, dtype
        )
        input_ids[token_mask] = tokens.values[
            concat_ranges(
                tokens.offsets[doc_indices[segments]] + offsets[segments],
                sizes[segments],
            )
        ]
        position_ids[token_mask] = segment_positions(sizes[segments])
        columns = [
            pa.repeat(shard_id, len(rows)),
            np.r_[row_slice].astype(np.int32),
            token_counts,
            pa.ListArray.from_arrays(rows.offsets, doc_ids.take(doc_indices[segments])),
            Ragged(offsets[segments], rows.offsets).to_arrow(),
            pa.array(
                [[0, *np.cumsum(sizes[row]).tolist()] for row in rows],
                pa.list_(pa.int32()),
            ),
            pa.repeat(dtype, len(rows)),
            pa.array([row.tobytes() for row in input_ids]),
            pa.array([row.tobytes() for row in position_ids]),
        ]
        yield pa.record_batch(dict(zip(PACKED_COLUMNS, columns)))
