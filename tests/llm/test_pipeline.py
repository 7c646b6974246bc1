"""Test that each pipeline stage takes effect and retains clean documents. The credential here is fake."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shelfgap.llm.queries import PIECE_MODEL
from shelfgap.llm.vocabularies import resolve_tokenizer_path
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)

BENCHMARK_ITEM = generate_text(30, 99)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_full_documents(spark, texts):
    columns = (
        "nullif('xx', if(doc_id = 1, 'xx', '')) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) n_chars",
    )
    return documents(spark, texts).selectExpr("*", *columns)


def test_stages_filter_redact_and_tokenize_in_sequence(spark, folder):
    texts = [
        generate_text(200, 0),
        generate_text(200, 1),
        "12 34",
        replace_random_words(generate_text(200, 0), 2, 0),
        f"{generate_text(99, 4)} {BENCHMARK_ITEM}",
    ]
    texts.append(
        f"{generate_text(50, 5)} password: hunter2hunter2 {generate_text(50, 6)}"
    )
    docs = make_dirty_documents(
        make_full_documents(spark, texts),
        "score",
        "matches",
        "spans",
        "coded",
        "component_id",
    )
    schema, ids_after_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == schema
        ids_after_stage.append([row["doc_id"] for row in collect_sorted_by_id(docs)])
    assert ids_after_stage == [
        [0, 0, 1, 3, 4, 5, None],
        [0, 1, 4, 5, None],
        [0, 1, 5, None],
        [0, 1, 5, None],
    ]

    expected = [
        texts[0],
        texts[1],
        f"{generate_text(50, 5)} [SECRET] {generate_text(50, 6)}",
        texts[0],
    ]
    assert [(row["text"], row["n_chars"]) for row in collect_sorted_by_id(docs)] == [
        (text, len(text)) for text in expected
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL))
    )
    rows = collect_sorted_by_id(corpus_pipeline.tokenize(spark, docs, folder))
    assert [row["ids"] for row in rows] == reference_tokenizer.encode(expected) and all(
        row["lossless"] for row in rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_retain_edge_case_texts(spark, folder, stage):
    assert len(
        stage(spark, make_full_documents(spark, EDGE_CASE_TEXTS), folder).collect()
    ) == len(EDGE_CASE_TEXTS)


def test_language_filter_drops_texts_without_letters_unless_corpus_is_unlabelled(
    spark, folder
):
    docs = make_full_documents(spark, EDGE_CASE_TEXTS)
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()
    }
    assert retained_ids and not retained_ids & {0, 1, 2, 8}
    unlabelled_df = docs.selectExpr("doc_id", "text", "string(NULL) AS lang")
    assert corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, folder
    ).count() == len(EDGE_CASE_TEXTS)


def test_run_handles_empty_input(spark, folder):
    make_full_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.collect()) == (
        ["doc_id", "ids", "n_tokens", "lossless"],
        [],
    )
