"""Test that sequence packing preserves all tokens, uses best fit, and writes matrices a trainer can load."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm import packing, queries
from shelfgap.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)


@pytest.fixture(scope="module")
def vocabulary():
    return packing.load_byte_vocabulary(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


def unpack_documents(table, pad_id: int) -> dict[int, list[int]]:
    """Reassemble each document's tokens from its segments, validating position IDs and padding."""
    segments = defaultdict(list)
    for row, ids, position_ids in zip(
        table.to_pylist(), *packing.to_shard_matrices(table)
    ):
        boundaries = row["cu_seqlens"]
        assert boundaries[0] == 0 and boundaries[-1] == row["n_tokens"]
        assert (ids[boundaries[-1] :] == pad_id).all() and not position_ids[
            boundaries[-1] :
        ].any()
        for doc_id, offset, start, end in zip(
            row["doc_ids"],
            row["doc_offsets"],
            boundaries[:-1],
            boundaries[1:],
            strict=True,
        ):
            assert position_ids[start:end].tolist() == list(range(end - start))
            segments[doc_id].append((offset, ids[start:end].tolist()))
    return {
        doc_id: [token for _, part in sorted(parts) for token in part]
        for doc_id, parts in segments.items()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_tree_search_matches_naive_best_fit(sizes):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        candidates = [capacity for capacity in remaining_capacities if capacity >= size]
        if candidates:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= size
        else:
            remaining_capacities.append(16 - size)
    rows = packing.best_fit_decreasing(np.array(sizes, int), 16)
    assert sorted(segment for row in rows for segment in row) == list(range(len(sizes)))
    assert sorted(
        16 - sum(sizes[segment] for segment in row) for row in rows
    ) == sorted(remaining_capacities)


def test_written_matrices_round_trip_all_documents(spark, vocabulary, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  é   x\n  y \n z",
        *(generate_text(20 * seed, seed) for seed in range(250)),
    ]
    packed = packing.pack_documents(
        documents(spark, texts), vocabulary, row_length=256, shard_tokens=1_000
    )
    packing.write_packed(packed, str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")

    reference_tokenizer = tiktoken.Encoding(
        "",
        pat_str=packing.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    expected = {
        doc_id: [*reference_tokenizer.encode_ordinary(text or ""), vocabulary.end_id]
        for doc_id, text in enumerate(texts)
    }
    assert unpack_documents(table, vocabulary.end_id) == expected
    assert sum(map(len, table["doc_ids"].to_pylist())) == sum(
        -(-len(ids) // 256) for ids in expected.values()
    )
    assert len(set(zip(table["shard"].to_pylist(), table["row"].to_pylist()))) == len(
        table
    )
    assert len(table["shard"].unique()) > 3
    assert table["n_tokens"].to_numpy().mean() > 0.99 * 256


def test_handles_duplicates_null_ids_and_column_collisions(spark, vocabulary):
    docs = make_dirty_documents(
        documents(spark, ["hello"]), "shard", "row", "input_ids"
    )
    (row,) = packing.pack_documents(
        docs.coalesce(1), vocabulary, row_length=8
    ).collect()
    assert (row.doc_ids, row.cu_seqlens) == ([0, 0, None], [0, 2, 4, 6])


def test_handles_long_whitespace_run_and_empty_input(spark, vocabulary):
    packed = packing.pack_documents(
        documents(spark, [" " * 1_100_000 + "a"]), vocabulary
    )
    assert packed.groupBy().sum("n_tokens").first()[0] == 1_100_001
    assert packing.pack_documents(documents(spark, []), vocabulary).count() == 0


def test_query_packs_every_document(spark, sample_folder, vocabulary):
    ids_by_doc = unpack_documents(
        queries.packed_sequences(spark, sample_folder).toArrow(), vocabulary.end_id
    )
    id_to_bytes = {rank: token for token, rank in vocabulary.ranks.items()}
    texts = {
        doc_id: b"".join(id_to_bytes[token] for token in ids[:-1]).decode()
        for doc_id, ids in ids_by_doc.items()
    }
    assert texts == dict(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
