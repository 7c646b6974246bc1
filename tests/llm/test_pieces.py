"""Test SentencePiece encoding and decoding against the reference library."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from shelfgap.llm import pieces, queries
from shelfgap.llm.vocabularies import resolve_tokenizer_path
from shelfgap.operators.reshape import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_dirty_documents,
)


@pytest.fixture(scope="module")
def model():
    return pieces.load_piece_model(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )


def test_round_trip_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    vocab_pieces = list(model.ids)
    concatenated = [
        "".join(rng.choices(vocab_pieces, k=rng.randint(1, 12))) for _ in range(4_000)
    ]
    # Runs of spaces merge with tied scores, and runs of one letter force long backtracking.
    runs = [
        char * size + suffix
        for char in " a-=*.0\r"
        for size in range(70)
        for suffix in ("", "the", " x")
    ]
    noise = ["".join(rng.choices(" ▁\n\tetinasé漢🦊͸", k=30)) for _ in range(2_000)]
    texts = [*EDGE_CASE_TEXTS, *concatenated, *runs, *noise, " " * 50_000]

    rows = collect_sorted_by_id(
        documents(spark, texts).select(
            "doc_id", pieces.encode_and_decode("text", model).alias("coded")
        )
    )
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "")
        assert row["coded"] == {"ids": ids, "decoded": library.decode(ids)}


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    id_pool = [*range(3), *(model.ids[piece] for piece in (" ", "  ", " a", "in"))]
    id_pool += [model.byte_ids[byte] for byte in " é▁🦊".encode() + b"\xff"]
    sequences = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3_000)]
    df = create_small_dataframe(
        spark,
        enumerate([*sequences, None, [], [-1, None, 10**6]]),
        "doc_id bigint, ids array<int>",
    )
    texts = [
        row["text"]
        for row in collect_sorted_by_id(
            df.withColumn("text", pieces.decode("ids", model))
        )
    ]
    assert texts == [*library.decode(sequences), "", "", library.decode([0, 0, 0])]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, model, library
):
    ids_col = pieces.encode("text", model)
    rows = (
        make_dirty_documents(documents(spark, ["Hello"]), "ids")
        .withColumn("ids", ids_col)
        .collect()
    )
    assert [row.ids for row in rows] == [library.encode("Hello")] * 3
    assert documents(spark, []).select(ids_col).collect() == []


def test_rejects_model_with_unsupported_normalization(tmp_path):
    proto = ModelProto.FromString(
        resolve_tokenizer_path(queries.PIECE_MODEL).read_bytes()
    )
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="all spaces kept"):
        pieces.load_piece_model(tmp_path / "other.model")


def test_query_digests_match_sentencepiece(spark, sample_folder, library):
    docs = collect_sorted_by_id(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.piece_round_trip(spark, sample_folder)),
        strict=True,
    ):
        ids = library.encode(doc["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert list(row.values()) == [doc["doc_id"], len(ids), *digests]
