"""Test spelling variant groups against a SQL reference that enumerates every deletion. All words are synthetic."""

import random
import re

import numpy as np
import pytest

from shelfgap.llm.arrays import Ragged
from shelfgap.llm.spelling import (
    TILE_LETTERS,
    find_candidate_pairs,
    group_spelling_variants,
    extract_words,
)
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.sqltext import render_statement
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connect_duckdb_with_tables,
    make_dirty_documents,
)


def make_word_occurrences(spark, counts: dict):
    return create_small_dataframe(
        spark, [[word] for word, n in counts.items() for _ in range(n)], "word string"
    )


def test_gram_matrix_filter_returns_exactly_the_pairs_within_squared_distance_two():
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 7, 600)
    block_ids = np.sort(rng.integers(0, 4, 600))
    words = Ragged.of_sizes(rng.integers(ord("a"), ord("f"), sizes.sum()), sizes)
    counts = np.array([np.bincount(word, minlength=128) for word in words])[
        :, ord("a") : ord("f")
    ]
    expected_mask = (((counts[:, None] - counts) ** 2).sum(axis=2) <= 2) & (
        block_ids[:, None] == block_ids
    )
    actual_pairs = np.hstack(
        list(find_candidate_pairs(words, block_ids, np.arange(600)))
    )
    assert sorted(map(tuple, actual_pairs.T)) == sorted(
        map(tuple, np.argwhere(expected_mask))
    )


@pytest.mark.parametrize("tile_letters", [TILE_LETTERS, 2_000])
def test_groups_match_brute_force_with_skewed_prefix(spark, tile_letters):
    rng = random.Random(0)
    # A, a and á map to the same column of the count vectors.
    words = ["".join(rng.choices("Aaábc", k=rng.randint(4, 7))) for _ in range(2_000)]
    words += ["http" + "".join(rng.choices("abcdefÿ", k=4)) for _ in range(1_000)]
    occurrences_df = make_word_occurrences(
        spark, {word: rng.choice([2, 3, 3, 5, 6, 12, 12, 30]) for word in words}
    )
    result = group_spelling_variants(
        occurrences_df, tile_letters=tile_letters
    ).toArrow()
    assert (
        assert_matches_sql(
            result,
            connect_duckdb_with_tables(occurrences=occurrences_df),
            render_statement("spelling_groups"),
        )
        == []
    )


def test_resolves_canonical_forms_ties_and_chains(spark):
    long_word = "x" * 70_000
    counts = {
        "colou": 3,
        "colour": 6,
        "colours": 12,
        "dolours": 24,
        "cloour": 3,
        "rare": 9,
        "color": 2,
        None: 5,
    }
    counts |= {"table": 3, "cable": 6, "fable": 6, long_word: 3, long_word + "y": 6}
    occurrences_df = make_word_occurrences(spark, counts).selectExpr(
        "word", "'extra' AS n", "'extra' AS form"
    )
    assert values(group_spelling_variants(occurrences_df)) == [
        ("cable", None, "cable", 6, 2, None),
        ("cloour", None, "cloour", 3, 0, None),
        ("colou", "colour", "dolours", 3, 1, 6),
        ("colour", "colours", "dolours", 6, 2, 12),
        ("colours", "dolours", "dolours", 12, 2, 24),
        ("dolours", None, "dolours", 24, 1, None),
        ("fable", None, "fable", 6, 2, None),
        ("table", "cable", "cable", 3, 2, 6),
        (long_word, long_word + "y", long_word + "y", 3, 1, 6),
        (long_word + "y", None, long_word + "y", 6, 1, None),
    ]


def test_extracts_words_from_edge_case_texts_and_duplicate_rows(spark):
    texts = ["Hello WORLD, it's ÉCOLE×école9straße", *EDGE_CASE_TEXTS]
    words_df = extract_words(
        make_dirty_documents(documents(spark, texts), "word", "run")
    )
    expected = [
        word
        for text in [*texts, texts[0], texts[0]]
        for word in re.findall("[A-Za-zÀ-ÿ]{5,}", text or "")
    ]
    assert values(words_df, "word") == sorted(
        (word.encode().lower().decode(),) for word in expected
    )


def test_handles_empty_input(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).collect() == []
