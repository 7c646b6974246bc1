"""Test language identification: held-out accuracy, and scores against exact trigram cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfgap.llm import queries
from shelfgap.llm.arrays import splitmix64
from shelfgap.llm.language import (
    identify_language,
    keep_known_languages,
    train_language_model,
)
from shelfgap.operators.reshape import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)


def train_model(spark, *examples: tuple[str | None, str | None]):
    return train_language_model(
        create_small_dataframe(spark, examples, "lang string, text string")
    )


def test_predicts_language_of_held_out_documents(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_predictions(spark, sample_folder)
        .join(labels_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 40 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.95 * len(rows)


def test_score_approximates_trigram_cosine_similarity(spark):
    def count_trigrams(text: str) -> Counter:
        return Counter(f" {text} "[start : start + 3] for start in range(len(text)))

    corpus = generate_text(40_000, 1)
    texts = [generate_text(size, size) for size in (2, 20, 200, 30_000)]
    rows = collect_sorted_by_id(
        identify_language(documents(spark, texts), train_model(spark, ("xx", corpus)))
    )
    prototype = count_trigrams(corpus)
    for profile, row in zip(map(count_trigrams, texts), rows, strict=True):
        dot_product = sum(
            count * prototype[trigram] for trigram, count in profile.items()
        )
        cosine = (
            dot_product
            / math.hypot(*profile.values())
            / math.hypot(*prototype.values())
        )
        assert row["score"] == pytest.approx(cosine, abs=0.08)


def test_scores_match_bipolar_hypervector_reference(spark):
    def encode_character(character: str, position: int) -> np.ndarray:
        bits = np.unpackbits(
            splitmix64(
                np.arange(32, dtype=np.uint64) + np.uint64(32 * ord(character))
            ).view(np.uint8)
        )
        return np.roll(1.0 - 2 * bits, 64 * position)

    def encode_text(text: str) -> np.ndarray:
        trigram_vectors = (
            math.prod(map(encode_character, f" {text} "[start : start + 3], range(3)))
            for start in range(len(text))
        )
        return (text_vector := sum(trigram_vectors)) / np.linalg.norm(text_vector)

    corpus = generate_text(300, 1)
    texts = ["é", generate_text(3, 2), generate_text(150, 3)]
    rows = collect_sorted_by_id(
        identify_language(documents(spark, texts), train_model(spark, ("xx", corpus)))
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [max(encode_text(text) @ encode_text(corpus), 0) for text in texts]
    )


def test_uses_letter_order_and_ignores_case_and_punctuation(spark):
    model = train_model(spark, ("up", "abcdéf ghij"), ("down", "jihg fédcba"))
    rows = collect_sorted_by_id(
        identify_language(documents(spark, ["ABCDÉF, 12 GHIJ!", "jihg\nfédcba"]), model)
    )
    assert [(row["lang_pred"], row["score"]) for row in rows] == [
        ("up", pytest.approx(1)),
        ("down", pytest.approx(1)),
    ]


def test_handles_edge_case_rows_and_ties(spark):
    model = train_model(
        spark,
        ("b", "one text"),
        ("a", "one text"),
        ("c", "123"),
        ("d", None),
        (None, "other"),
    )
    assert model.languages == ["a", "b"]
    rows = collect_sorted_by_id(
        identify_language(
            make_dirty_documents(
                documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
            ),
            model,
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] == ("a" if has_letter else "und")
            and 0 <= row["score"] <= has_letter
        )


def test_filters_out_unknown_languages_and_texts_without_letters(spark):
    docs = documents(
        spark,
        [generate_text(30, 2), "это совсем другой язык и другие буквы", "1 2 3", None],
    )
    filtered_df = keep_known_languages(
        docs.withColumn("score", lit("extra")),
        train_model(spark, ("xx", generate_text(5_000, 1))),
    )
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [(0, "extra")]


def test_handles_empty_training_set_and_empty_input(spark):
    model = train_model(spark)
    assert identify_language(documents(spark, ["text"]), model).first()[2:] == (
        "und",
        0,
    )
    assert identify_language(documents(spark, []), model).collect() == []
