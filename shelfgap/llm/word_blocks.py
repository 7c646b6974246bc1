"""Corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

One row per occurrence would shuffle several times the corpus size and skew tasks on frequent n-grams.
Instead, documents are stored in blocks of bounded size. Each block pre-aggregates its n-grams and sends them
as packed requests to the shards that own their hash ranges. Each shard sums the counts and responds in request
order, so responses need no keys. However frequent an n-gram is, it reaches its shard at most once per block.

The plan is the same at any scale: one shuffle for requests and one for responses, with more shards and tasks
for a larger corpus. A block's requests shrink as the shard count grows, down to one row per distinct n-gram.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from shelfgap.llm.arrays import (
    Ragged,
    slice_by_size,
    hash_whitespace_tokens,
    slice_texts,
)
from shelfgap.llm.columns import sanitize_text
from shelfgap.llm.memory import iter_with_memory_release
from shelfgap.llm.varints import pack, unpack
from shelfgap.operators.reshape import union_all
from shelfgap.scratch import materialize

BLOCK_BYTES = 6 << 20
SHARD_WORDS = 1 << 20
GROUPS_PER_TASK = 8

_ROW_BYTES = 16
_COUNT_REQUEST_SCHEMA = "role bigint, block int, shard int, steps binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "role bigint, block int, shard int, shard_keys bigint, totals binary"
)


@dataclass(frozen=True)
class WordBlock:
    """A block of documents with the same role, stored as word hashes (see `hash_whitespace_tokens`)."""

    role: int
    doc_ids: pa.Array
    words: Ragged


@dataclass(frozen=True)
class CorpusCounts:
    """The materialised responses for all blocks, and the number of keys with a positive total in the first count row."""

    answers: DataFrame
    distinct_keys: int


# Returns a block's distinct keys in ascending order, and one or more rows of counts with a column per key.
BlockCounter = Callable[[WordBlock], tuple[np.ndarray, np.ndarray]]


def build_word_blocks(docs: DataFrame, role: Column) -> DataFrame:
    """Tokenize the documents and materialise them in blocks, each with its `role`, `n_docs` and `n_words`."""
    texts = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        role.cast("bigint").alias("role"),
    )
    blocks = texts.mapInArrow(
        lambda batches: iter_with_memory_release(_serialize_blocks(batches)),
        "role bigint, n_docs bigint, n_words bigint, doc_ids array<bigint>, sizes binary, hashes binary, words binary",
    )
    materialized = materialize(
        blocks.withColumn("block", monotonically_increasing_id())
    )

    # The id holds the partition id above its low 33 bits. Compact the ids so blocks can be assigned to tasks round-robin.
    partition_id = shiftright("block", 33)
    row_index = col("block") % (1 << 33)
    num_partitions = materialized.agg(F.max(partition_id) + 1).first()[0] or 1
    return materialized.withColumn(
        "block", (row_index * num_partitions + partition_id).cast("int")
    )


def aggregate_corpus_counts(blocks: DataFrame, count_fn: BlockCounter) -> CorpusCounts:
    """Sum the per-block counts from `count_fn` by key, for use with `map_blocks_with_counts`."""
    num_words = blocks.agg(F.sum(col("n_words") + col("n_docs"))).first()[0] or 0
    num_shards = max(
        -(-num_words // SHARD_WORDS),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, counts = count_fn(_deserialize_block(batch, row))
                if len(keys):
                    yield _build_count_requests(
                        batch.slice(row, 1), keys, counts.T, num_shards
                    )

    requests = _group_round_robin(
        blocks.mapInArrow(
            lambda batches: iter_with_memory_release(generate_requests(batches)),
            _COUNT_REQUEST_SCHEMA,
        ),
        "shard",
        num_shards,
    )
    responses = materialize(
        requests.applyInArrow(_aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA)
    )
    shard_sizes = responses.select("shard", "shard_keys").distinct()
    return CorpusCounts(responses, shard_sizes.agg(F.sum("shard_keys")).first()[0] or 0)


def map_blocks_with_counts(
    blocks: DataFrame,
    counts: Sequence[CorpusCounts],
    func: Callable[[WordBlock, list[np.ndarray]], pa.Table],
    schema: str,
    role: int | None = None,
) -> DataFrame:
    """Apply `func` to each block, optionally filtered by `role`, and its keys' corpus totals from each of `counts`.

    The totals are flattened in key order, with one value per count row for each of the block's keys.
    """
    count_ids = range(len(counts))

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return func(
            _deserialize_block(block, 0),
            [
                _unpack_totals(responses.filter(pc.equal(responses["tally"], count_id)))
                for count_id in count_ids
            ],
        )

    responses = union_all(
        counts[count_id].answers.withColumn("tally", lit(count_id))
        for count_id in count_ids
    )
    if role is not None:
        blocks, responses = (
            df.where(col("role") == role) for df in (blocks, responses)
        )
    num_blocks = blocks.count()
    return (
        _group_round_robin(blocks, "block", num_blocks)
        .cogroup(_group_round_robin(responses, "block", num_blocks))
        .applyInArrow(process_block, schema)
    )


def _group_round_robin(rows: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by `id_col` and assign groups to tasks round-robin, since hash partitioning would spread them unevenly."""
    num_partitions = max(
        -(-num_groups // GROUPS_PER_TASK),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartitionById(num_partitions, col(id_col)).groupBy(id_col)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role in pc.unique(batch["role"]).to_pylist():
            row_indices = np.flatnonzero(batch["role"].to_numpy() == role)
            sizes = Ragged.of_bytes(batch["text"]).sizes[row_indices] + _ROW_BYTES
            for rows in slice_by_size(sizes, BLOCK_BYTES):
                yield _serialize_block(role, batch.take(row_indices[rows]))


def _serialize_block(role: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    chunks = [
        hash_whitespace_tokens(docs["text"][rows]) for rows in slice_texts(docs["text"])
    ]
    words = pa.array(
        np.concatenate([chunk.values for chunk in chunks])
    ).dictionary_encode()
    return pa.record_batch(
        {
            "role": [role],
            "n_docs": [len(docs)],
            "n_words": [len(words)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "sizes": [_compress(np.concatenate([chunk.sizes for chunk in chunks]))],
            "hashes": [words.dictionary.to_numpy().tobytes()],
            "words": [_compress(words.indices.to_numpy())],
        }
    )


def _deserialize_block(blocks: pa.RecordBatch | pa.Table, row: int) -> WordBlock:
    role, sizes, hashes, words = (
        blocks[name][row].as_py() for name in ("role", "sizes", "hashes", "words")
    )
    words = Ragged.of_sizes(
        np.frombuffer(hashes, np.uint64)[_decompress(words)], _decompress(sizes)
    )
    return WordBlock(role, blocks["doc_ids"][row].values, words)


def _build_count_requests(
    block: pa.RecordBatch, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build one request per shard that owns any of the sorted keys. Keys are delta-encoded so they pack smaller."""
    shard_ids = (((keys >> 32) * np.uint64(num_shards)) >> 32).astype(np.int32)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    deltas = np.diff(keys, prepend=np.uint64(0))
    offsets = np.append(shard_starts, len(keys))
    deltas[shard_starts] = keys[shard_starts]
    return pa.record_batch(
        {
            "role": pa.repeat(block["role"][0], len(shard_starts)),
            "block": pa.repeat(block["block"][0], len(shard_starts)),
            "shard": shard_ids[shard_starts],
            "steps": pack(Ragged(deltas, offsets), np.uint16),
            "counts": pack(Ragged(counts.ravel(), offsets * counts.shape[1])),
        }
    )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and return a response per request with the totals for its keys."""
    deltas = unpack(questions["steps"].combine_chunks(), np.uint16)
    # Unsigned sums wrap around, so subtracting the prefix sum of earlier requests is exact even on overflow.
    prefix_sums = np.cumsum(deltas.values)
    keys = prefix_sums - np.repeat(
        (prefix_sums - deltas.values)[deltas.offsets[:-1]], deltas.sizes
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    counts = unpack(questions["counts"].combine_chunks()).values.reshape(len(keys), -1)
    totals = np.column_stack(
        [np.bincount(key_indices, row) for row in counts.T]
    ).astype(np.uint64)
    return pa.table(
        {
            "role": questions["role"],
            "block": questions["block"],
            "shard": questions["shard"],
            "shard_keys": np.full(len(questions), np.count_nonzero(totals[:, 0])),
            "totals": pack(
                Ragged(
                    totals.take(key_indices, axis=0).ravel(),
                    deltas.offsets * totals.shape[1],
                )
            ),
        }
    )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    return unpack(responses.sort_by("shard")["totals"].combine_chunks()).values.view(
        np.int64
    )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that their unused high bytes take almost no space."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _decompress(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<u8").ravel()
