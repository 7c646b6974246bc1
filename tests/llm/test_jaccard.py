"""Test the Jaccard similarity join against a SQL reference that compares all pairs."""

import numpy as np
import pytest

from shelfgap.llm import queries, word_blocks
from shelfgap.llm.arrays import Ragged
from shelfgap.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from shelfgap.llm.overlaps import label_connected_components, count_overlaps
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


def make_edge_case_corpus() -> list[str | None]:
    original = generate_text(90, 1)
    passage = generate_text(60, 2)
    long_text = generate_text(400, 3).split()
    near_duplicates = [
        replace_random_words(original, seed % 5, seed) for seed in range(150)
    ]
    shared_passage = [
        f"{passage} {generate_text(seed % 25, 100 + seed)}" for seed in range(60)
    ]
    chain = [" ".join(long_text[start : start + 80]) for start in range(0, 300, 9)]
    # Sharing 30 of 40 shingles is exactly at the threshold; 29 of 39 is just below it.
    at_threshold = [
        generate_text(44, 4),
        generate_text(34, 4),
        generate_text(43, 5),
        generate_text(33, 5),
    ]
    short_texts = [
        "a b",
        "A\n b",
        "a b c",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *shared_passage,
        *chain,
        *at_threshold,
        *short_texts,
    ]
    return [texts[index] for index in np.random.default_rng(0).permutation(len(texts))]


def test_overlap_counts_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 3_000)) < np.geomspace(0.001, 1, 3_000)
        for num_rows in (120, 90)
    )
    sparse = [
        Ragged.of_sizes(np.nonzero(matrix)[1], matrix.sum(axis=1))
        for matrix in (left, right)
    ]
    assert (count_overlaps(*sparse) == left.astype(int) @ right.T).all()


def test_component_labels_propagate_along_long_paths():
    path = np.random.default_rng(0).permutation(np.arange(1, 200))
    assert label_connected_components(201, path[:-1], path[1:]).tolist() == [
        0,
        *[1] * 199,
        200,
    ]


@pytest.mark.parametrize(
    ("rule", "count_links"),
    [
        (JaccardConfig(), True),
        (JaccardConfig(block_entries=1_500, row_entries=1), True),
        (JaccardConfig(block_entries=1_500, row_entries=1), False),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, rule, count_links):
    docs = documents(spark, make_edge_case_corpus())
    result = find_similarity_groups(docs, rule, count_links).toArrow()
    sql = f"SELECT {', '.join(result.column_names)} FROM ({render_statement('near_duplicate_groups')})"
    assert_matches_sql(result, connect_duckdb_with_tables(documents=docs), sql)
    assert ("n_links" in result.column_names) == count_links


@pytest.mark.parametrize(
    "shard_words", [word_blocks.SHARD_WORDS, 500], ids=["few shards", "many shards"]
)
def test_query_matches_sql(spark, sample_folder, monkeypatch, shard_words):
    monkeypatch.setattr(word_blocks, "SHARD_WORDS", shard_words)
    connection = connect_duckdb_with_tables(
        documents=spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    result = queries.near_duplicate_groups(spark, sample_folder).toArrow()
    assert (
        assert_matches_sql(
            result, connection, render_statement("near_duplicate_groups")
        )
        == []
    )


def test_handles_duplicates_null_ids_and_column_conflicts(spark):
    docs = make_dirty_documents(
        documents(spark, ["same text", "other", "SAME text", None]),
        "row",
        "size",
        "component_id",
    )
    rows = [
        tuple(row.values())
        for row in collect_sorted_by_id(find_similarity_groups(docs, count_links=True))
    ]
    assert rows == [
        (0, 1, 0, 3),
        (0, 1, 0, 3),
        (1, 1, 1, 0),
        (2, 1, 0, 3),
        (3, 0, 3, 0),
        (None, 1, 0, 3),
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row["doc_id"], row["component_id"])
        for row in collect_sorted_by_id(deduplicated_df)
    ] == [(n, "extra") for n in (0, 1, 3, None)]


@pytest.mark.parametrize("count_links", [False, True])
def test_handles_empty_input(spark, count_links):
    assert (
        find_similarity_groups(documents(spark, []), count_links=count_links).collect()
        == []
    )
