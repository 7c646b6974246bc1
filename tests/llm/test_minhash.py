"""Test min-max hash statistics and compare duplicate groups with a brute-force SQL reference."""

import numpy as np
import pytest

from shelfgap.llm import queries
from shelfgap.llm.arrays import Ragged
from shelfgap.llm.minhash import (
    MinMaxHashConfig,
    hash_bands,
    find_duplicate_groups,
    compute_signatures,
)
from shelfgap.sqltext import render_statement
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    connect_duckdb_with_tables,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)

RULE = MinMaxHashConfig(shingle_words=2, percent=80)


def make_signature_pairs(
    pairs: int, union: int, shared: int, permutations: int
) -> list[np.ndarray]:
    elements = (
        np.random.default_rng(0).integers(0, 1 << 63, (pairs, union)).astype(np.uint64)
    )
    unique_per_side = (union - shared) // 2
    sides = (elements[:, : unique_per_side + shared], elements[:, unique_per_side:])
    return [
        compute_signatures(
            Ragged.of_sizes(side.ravel(), [side.shape[1]] * pairs), permutations
        )
        for side in sides
    ]


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_signature_pairs(pairs=20_000, union=6, shared=4, permutations=32)
    estimates = (left == right).mean(axis=1)
    assert left.shape[1] == 64 and estimates.mean() == pytest.approx(2 / 3, abs=0.002)
    assert estimates.var() < 0.9 * (2 / 3) * (1 / 3) / 64


@pytest.mark.parametrize("union", [5, 100])
def test_pairs_exactly_at_the_threshold_share_a_band(union):
    signatures = make_signature_pairs(20_000, union, union * 4 // 5, RULE.permutations)
    left, right = (hash_bands(side, RULE.band_values) for side in signatures)
    assert (left == right).any(axis=1).all()
    assert (left == right).mean() == pytest.approx(0.8**RULE.band_values, abs=0.003)


def make_edge_case_corpus() -> list[str | None]:
    original = generate_text(90, 1)
    passage = generate_text(60, 2)
    long_text = generate_text(400, 3).split()
    near_duplicates = [
        replace_random_words(original, seed % 8, seed) for seed in range(150)
    ]
    shared_passage = [
        f"{passage} {generate_text(seed % 25, 100 + seed)}" for seed in range(60)
    ]
    chain = [" ".join(long_text[start : start + 80]) for start in range(0, 300, 8)]
    # 32 of 40 shingles is exactly at the threshold; 31 of 39 is just below it.
    at_threshold = [
        generate_text(41, 4),
        generate_text(33, 4),
        generate_text(40, 5),
        generate_text(32, 5),
    ]
    short_texts = ["a b", "A\n b", "a b c", "b a", "É", "é", "a", "a a", "a a a a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *shared_passage,
        *chain,
        *at_threshold,
        *short_texts,
    ]
    return [texts[i] for i in np.random.default_rng(0).permutation(len(texts))]


@pytest.mark.parametrize(
    "rule",
    [
        RULE,
        MinMaxHashConfig(
            shingle_words=2, percent=80, tile_entries=1_500, row_entries=1
        ),
    ],
)
def test_duplicate_groups_match_brute_force(spark, rule):
    docs = documents(spark, make_edge_case_corpus())
    result = find_duplicate_groups(docs, rule).toArrow()
    assert (
        assert_matches_sql(
            result,
            connect_duckdb_with_tables(documents=docs),
            render_statement("minhash_duplicates"),
        )
        == []
    )


def test_query_matches_sql(spark, sample_folder):
    connection = connect_duckdb_with_tables(
        documents=spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    result = queries.minhash_duplicates(spark, sample_folder).toArrow()
    assert (
        assert_matches_sql(result, connection, render_statement("minhash_duplicates"))
        == []
    )


def test_handles_duplicates_null_ids_and_column_collisions(spark):
    docs = make_dirty_documents(
        documents(spark, ["same text", "other", "SAME text", None]),
        "node",
        "digest",
        "size",
        "kept",
    )
    rows = [
        tuple(row.values()) for row in collect_sorted_by_id(find_duplicate_groups(docs))
    ]
    first_row = (0, 1, 0, True)
    assert rows == [
        first_row,
        first_row,
        (1, 1, 1, True),
        (2, 1, 0, False),
        (3, 0, 3, True),
        (None, 1, 0, False),
    ]


def test_handles_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
