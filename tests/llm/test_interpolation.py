"""Test the interpolated n-gram model against an in-memory reference, and its unigram statistics against SQL."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfgap.llm import queries, word_blocks
from shelfgap.llm.columns import in_fold
from shelfgap.llm.interpolation import score_documents
from shelfgap.sqltext import render_statement
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    connect_duckdb_with_tables,
    generate_text,
    make_dirty_documents,
    tokenize,
)


def extract_token_contexts(text: str | None) -> list[tuple[list[tuple], str]]:
    """Pair each token with its contexts of length 0, 1 and 2. Boundary markers contain a space, so no word collides."""
    tokens = ["<start >", "<start >", *tokenize(text), "<end >"]
    return [
        ([(), (b,), (a, b)], token)
        for a, b, token in zip(tokens, tokens[1:], tokens[2:])
    ]


def compute_ngram_estimates(
    texts: list, train_texts: list, vocab_size: int
) -> list[list[tuple[tuple, np.ndarray]]]:
    """Return each token's bucket and its probability estimates for the orders whose context was seen, per text."""
    ngrams = [
        (context, token)
        for text in train_texts
        for contexts, token in extract_token_contexts(text)
        for context in contexts
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(context for context, _ in ngrams)

    def estimate_token(contexts: list[tuple], token: str) -> tuple[tuple, np.ndarray]:
        seen_contexts = [context for context in contexts if context_counts[context]]
        probs = [
            1 / (vocab_size + 1),
            *(
                ngram_counts[context, token] / context_counts[context]
                for context in seen_contexts
            ),
        ]
        return (
            len(seen_contexts),
            context_counts[seen_contexts[-1]].bit_length(),
        ), np.array(probs)

    return [
        [estimate_token(*event) for event in extract_token_contexts(text)]
        for text in texts
    ]


def reference_scores(
    texts: list,
    train_texts: list,
    tuning_texts: list,
    steps: int,
    count_texts: list | None = None,
) -> list[float]:
    """Fit weights on `tuning_texts` with `train_texts` counts, then score with `count_texts` counts (default: both)."""
    vocab_size = len(
        {
            token
            for text in train_texts + tuning_texts
            for _, token in extract_token_contexts(text)
        }
    )
    expected_counts = {}

    def apply_weights(bucket: tuple, probs: np.ndarray) -> np.ndarray:
        weights = np.ones(len(probs)) + expected_counts.get(bucket, 0)
        return probs * weights / weights.sum()

    tuning_estimates = [
        token
        for text in compute_ngram_estimates(tuning_texts, train_texts, vocab_size)
        for token in text
    ]
    for _ in range(steps):
        updated_counts = defaultdict(float)
        for bucket, probs in tuning_estimates:
            updated_counts[bucket] += (
                apply_weights(bucket, probs) / apply_weights(bucket, probs).sum()
            )
        expected_counts = updated_counts
    estimates = compute_ngram_estimates(
        texts, count_texts or train_texts + tuning_texts, vocab_size
    )
    return [
        sum(math.log10(apply_weights(*token).sum()) for token in text)
        for text in estimates
    ]


def test_scores_match_reference_implementation(spark):
    rng = random.Random(1)
    phrases = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(3)) for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(phrases, k=rng.randint(1, 12))) for _ in range(150)),
    ]
    docs = documents(spark, texts)
    train_rows = (
        docs.where("doc_id % 4 != 0")
        .selectExpr("text", "pmod(xxhash64(doc_id), 3) = 0")
        .collect()
    )
    train_texts, tuning_texts = (
        [text for text, is_tuning in train_rows if is_tuning == flag]
        for flag in (False, True)
    )

    # No finite improvement reaches this tolerance, so weight fitting stops after exactly two EM steps.
    rows = collect_sorted_by_id(
        score_documents(docs, col("doc_id") % 4 != 0, tuning_folds=3, tolerance=1e9)
    )
    assert [row["score"] for row in rows] == pytest.approx(
        reference_scores(texts, train_texts, tuning_texts, steps=2)
    )


def test_query_matches_sql_and_outperforms_unigrams_on_held_out_text(
    spark, sample_folder
):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    connection = connect_duckdb_with_tables(
        documents=docs, held_out_ids=docs.where(in_fold(1, 5)).select("doc_id")
    )
    result = queries.interpolated_scores(spark, sample_folder).toArrow()
    unchecked_columns = assert_matches_sql(
        result, connection, render_statement("unigram_scores")
    )
    assert unchecked_columns == ["score", "left_out_score", "perplexity"]
    held_out = [row for row in result.to_pylist() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_leave_one_out_scores_match_model_without_the_row(spark):
    rng = random.Random(2)
    texts = [
        None,
        "a a a a b",
        "a a a a b",
        *(" ".join(rng.choices("abcdefg", k=size)) for size in range(25)),
    ]
    docs = documents(spark, texts)
    is_tuning = dict(
        docs.selectExpr("doc_id", "pmod(xxhash64(doc_id), 3) = 0").collect()
    )
    train_texts, tuning_texts = (
        [texts[n] for n in range(22) if is_tuning[n] == flag] for flag in (False, True)
    )

    rows = collect_sorted_by_id(
        score_documents(docs, col("doc_id") < 22, tuning_folds=3, tolerance=1e9)
    )
    for n, row in enumerate(rows):
        other_texts = [texts[other] for other in range(22) if other != n]
        assert [row["left_out_score"]] == pytest.approx(
            reference_scores([texts[n]], train_texts, tuning_texts, 2, other_texts)
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["left_out_score"] / row["n_tokens"])
        )


def test_counts_are_unchanged_with_single_key_shuffle_messages(spark, monkeypatch):
    docs = documents(
        spark, [generate_text(30, seed % 20) for seed in range(30)]
    ).repartition(6)
    baseline = (
        score_documents(docs, col("doc_id") > 9, order=1, tolerance=1e9)
        .toArrow()
        .to_pylist()
    )
    monkeypatch.setattr(word_blocks, "SHARD_WORDS", 2)
    monkeypatch.setattr(word_blocks, "GROUPS_PER_TASK", 32)
    assert_same_rows(
        score_documents(docs, col("doc_id") > 9, order=1, tolerance=1e9), baseline
    )


def test_handles_duplicates_null_ids_and_column_conflicts(spark):
    docs = make_dirty_documents(
        documents(spark, ["a b", None]), "role", "block", "score"
    )
    rows = collect_sorted_by_id(score_documents(docs, col("doc_id") == 0, order=2))
    actual = [
        (
            row["doc_id"],
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        )
        for row in rows
    ]
    assert actual == [
        (0, False, 3, 3, 6),
        (0, False, 3, 3, 6),
        (1, True, 1, 1, 6),
        (None, True, 3, 3, 6),
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    row = score_documents(documents(spark, ["a b"]), lit(False), order=2).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)
    assert score_documents(documents(spark, []), lit(True), order=1).collect() == []
