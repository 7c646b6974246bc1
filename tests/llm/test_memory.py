"""Test that Python workers receive small batches and release per-task state when a task ends."""

import gc
import weakref

import pyarrow as pa

import corpus_pipeline
from shelfgap.llm import columns, memory, pieces, queries
from shelfgap.llm.vocabularies import resolve_tokenizer_path


def test_encoder_and_word_cache_are_released_when_task_ends(spark, monkeypatch):
    model = pieces.load_piece_model(resolve_tokenizer_path(queries.PIECE_MODEL))
    encoder_refs = []

    def create_encoder():
        encoder = pieces._Encoder(model)
        encoder_refs.append(weakref.ref(encoder))
        return encoder

    monkeypatch.setattr(
        columns.F, "arrow_udf", lambda func, result_type: lambda text: func
    )
    udf_func = columns.map_texts("text", create_encoder, "array<int>")
    # A worker may run many tasks without a full garbage collection.
    gc.disable()
    try:
        assert [
            len(ids) for ids in udf_func(iter([pa.array(["some words", "more words"])]))
        ] == [2]
        assert [ref() for ref in encoder_refs] == [None]
    finally:
        gc.enable()


def test_pipeline_sends_long_texts_to_python_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(2_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) || id AS text"
    )
    corpus_pipeline.tokenize(session, docs, "")
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(size for (size,) in batch_sizes_df.collect()) < 1.1 * memory.BATCH_BYTES
