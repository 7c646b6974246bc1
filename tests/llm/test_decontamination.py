"""Test SimHash and the Hamming index against brute force, and the detection of injected benchmark items."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shelfgap.llm import queries
from shelfgap.llm.decontamination import (
    HammingIndex,
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    compute_hamming_radius,
    iter_window_simhashes,
)
from shelfgap.operators.reshape import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_documents,
)


def make_benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def reference_matches(text: str, items: list[str], threshold: float) -> list[tuple]:
    """Return (item id, similarity, first word index) for each matching item's best window, trying every offset."""
    doc_shingles = list(pairwise(text.split()))
    item_bags = [Counter(pairwise(item.split())) for item in items]
    item_freq = Counter(shingle for bag in item_bags for shingle in bag)

    def total_weight(counts: Counter, bag: Counter) -> float:
        return math.fsum(
            n / (1 + math.log(item_freq[shingle])) if shingle in bag else n
            for shingle, n in counts.items()
        )

    def score_window(bag: Counter, start: int) -> tuple[float, int]:
        window = Counter(doc_shingles[max(start, 0) : start + bag.total()])
        return round(
            total_weight(window & bag, bag) / total_weight(window | bag, bag), 12
        ), -max(start, 0)

    best = [
        max(
            score_window(bag, start)
            for start in range(1 - bag.total(), len(doc_shingles))
        )
        for bag in item_bags
    ]
    return [
        (item_id, pytest.approx(score), -neg_start)
        for item_id, (score, neg_start) in enumerate(best)
        if score >= threshold
    ]


def collect_matches(spark, texts, items, config) -> list[list[tuple]]:
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark(spark, enumerate(items)), config
        )
    )
    return [[tuple(match.values()) for match in row["matches"]] for row in rows]


@pytest.mark.parametrize("widest", [1, 2, 4, 31, 32, 63])
def test_simhash_is_bitwise_majority_of_each_window(widest):
    hashes = np.random.default_rng(0).integers(0, 2**64, 70, np.uint64) & np.uint64(
        2**64 - 2
    ) | np.uint64(2)
    for width, simhashes in iter_window_simhashes(hashes, widest):
        windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
        for bit in np.arange(64, dtype=np.uint64):
            assert ((simhashes >> bit) & 1).tolist() == (
                2 * ((windows >> bit) & 1).sum(axis=1) >= width
            ).tolist()


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_index_finds_exactly_the_fingerprints_within_the_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(15), replace=False))
        for _ in range(4_000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    ).tolist()
    assert set(HammingIndex(fingerprints, radius).near(probes)) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 1_500])
def test_finds_verbatim_items_at_any_offset(spark, index_bytes):
    items = [generate_text(size, size) for size in (5, 14, 37, 64, 65, 300)] + [
        "Große Straße, “quoted” été — one two three"
    ]
    texts = [
        items[0],
        f"{items[1]} {generate_text(50, 1)}",
        f"{generate_text(32_750, 2)} {items[2]}",
        f"{items[3]} | {generate_text(9, 3)} {items[4].replace(' ', ' | ')} {items[3]}",
        f"{generate_text(40, 4)} {items[5]} {generate_text(40, 6)}",
        'GROSSE STRASSE "QUOTED" ÉTÉ - ONE\nTWO THREE!',
    ]
    config = ContaminationConfig(index_bytes=index_bytes)
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark(spark, enumerate(items)), config
        )
    )
    assert [row["item_ids"] for row in rows] == [[0], [1], [2], [3, 4], [5], [6]]
    assert [row["matches"][0]["first_word"] for row in rows] == [0, 0, 32_750, 0, 40, 0]
    assert {row["similarity"] for row in rows} == {1.0}


def test_finds_items_across_text_chunks_and_table_shards(spark):
    items = [generate_text(30, seed) for seed in range(4)]
    starts = [(1 << 18) - 64 + shift for shift in (-50, -15, 15, 50)]
    words = ["filler"] * (starts[-1] + 40)
    for start, item in zip(starts, items):
        words[start : start + 30] = item.split()
    actual = collect_matches(
        spark, [" ".join(words)], items, ContaminationConfig(table_bytes=50_000)
    )
    assert actual == [[(item_id, 1.0, start) for item_id, start in enumerate(starts)]]


def test_finds_edited_items_but_not_fragments(spark):
    items = [generate_text(50, seed) for seed in range(100)]
    edited = [
        f"{generate_text(30, 500 + k)} {replace_random_words(item, 1, k)} {generate_text(30, 700 + k)}"
        for k, item in enumerate(items)
    ]
    # Split each item in half across two adjacent documents.
    halves = [
        " ".join(item.split()[half])
        for item in items
        for half in (slice(25), slice(25, None))
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, edited + halves), make_benchmark(spark, enumerate(items))
        )
    )
    matched = [row for row in rows[:100] if row["item_ids"] == [row["doc_id"]]]
    assert len(matched) >= 95 and all(0.9 < row["similarity"] < 1 for row in matched)
    assert not any(row["contaminated"] for row in rows[100:])


@pytest.mark.parametrize("exhaustive", [False, True])
def test_finds_edited_and_truncated_items_down_to_threshold(spark, exhaustive):
    # The items and their perturbed copies are synthetic.
    items = [generate_text(size, size) for size in (6, 15, 21, 30, 44, 90)]
    copies = [
        replace_random_words(item, num_edits, num_edits)
        for item in items
        for num_edits in range(1, 6)
    ]
    for words in map(str.split, items):
        copies += [
            " ".join(part)
            for part in (words[: len(words) * 4 // 5], words[len(words) // 3 :])
        ]
    texts = copies + [
        f"{generate_text(9, 500 + k)} {copy} {generate_text(9, 700 + k)}"
        for k, copy in enumerate(copies)
    ]
    expected = [reference_matches(text, items, 0.6) for text in texts]
    assert (
        sum(score.expected < 0.7 for matches in expected for _, score, _ in matches)
        >= 10
    )
    assert (
        collect_matches(spark, texts, items, ContaminationConfig(exhaustive=exhaustive))
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6])
@pytest.mark.parametrize("exhaustive", [False, True])
def test_scores_for_repeated_and_common_shingles_match_brute_force(
    spark, threshold, exhaustive
):
    rng = random.Random(3)
    words = ["red", "green", "blue", "grey"]
    items = [" ".join(rng.choices(words, k=size)) for size in (5, 6, 9, 14, 25)]
    texts = [" ".join(rng.choices(words, k=size)) for size in range(60)]
    expected = [reference_matches(text, items, threshold) for text in texts]
    assert any(expected)
    assert (
        collect_matches(
            spark, texts, items, ContaminationConfig(threshold, exhaustive=exhaustive)
        )
        == expected
    )


def test_hamming_radius_increases_as_threshold_decreases():
    assert (
        compute_hamming_radius(1.0)
        == 0
        < compute_hamming_radius(0.9)
        < compute_hamming_radius(0.6)
        == 23
        < compute_hamming_radius(0.6, confidence=0.999)
    )


def test_simhash_search_has_high_recall_against_exhaustive_search(spark):
    # The items and their perturbed copies are synthetic.
    items = [generate_text(14 + k % 40 + 100 * (k % 10 == 0), k) for k in range(200)]
    copies = [
        replace_random_words(item, num_edits, k)
        for k, item in enumerate(items)
        for num_edits in (2, 3, 4, 5)
    ]
    texts = [
        f"{generate_text(k % 7, 500 + k)} {copy} {generate_text(k % 5, 2_000 + k)}"
        for k, copy in enumerate(copies)
    ]
    actual, expected = (
        collect_matches(spark, texts, items, ContaminationConfig(exhaustive=exhaustive))
        for exhaustive in (False, True)
    )
    assert all(
        approx_matches in ([], exact_matches)
        for approx_matches, exact_matches in zip(actual, expected)
    )
    assert sum(map(len, actual)) >= 0.99 * sum(map(len, expected)) > 400
    assert (
        collect_matches(spark, texts[::-1], items, ContaminationConfig())
        == actual[::-1]
    )


def test_finds_short_cjk_and_symbol_only_items(spark):
    # A synthetic exam question.
    question = "下列哪一种动物既能在水中生活又能在陆地上生活"
    items = ["Name the largest moon", "zugzwang", "two words", question, " +-*/ "]
    cases = {
        "Quiz: NAME the largest moon! Name the largest moon.": [(0, 1.0, 1)],
        "name the largest planet, the moon, words two, zugzwangs": [],
        "in zugzwang after two": [(1, 1.0, 1)],
        "words, or two words": [(2, 1.0, 2)],
        question: [(3, 1.0, 0)],
        f"请问{question.replace('水', '海')}呢": [(3, pytest.approx(19 / 23), 2)],
        "signs are +-*/": [(4, 1.0, 2)],
    }
    assert collect_matches(spark, cases, items, ContaminationConfig()) == list(
        cases.values()
    )
    assert (
        drop_contaminated(
            documents(spark, cases), make_benchmark(spark, enumerate(items))
        ).count()
        == 1
    )


def test_zero_radius_matches_only_close_copies(spark):
    items = [generate_text(40, 1), generate_text(150, 2)]
    texts = [
        f"{generate_text(7, 3)} {items[0]}",
        items[1],
        replace_random_words(items[0], 4, 1),
    ]
    assert collect_matches(spark, texts, items, ContaminationConfig(radius=0)) == [
        [(0, 1.0, 7)],
        [(1, 1.0, 0)],
        [],
    ]


def test_shared_template_alone_does_not_match(spark):
    template = generate_text(40, 1)
    items = [f"{template} {generate_text(8, 10 + k)}" for k in range(50)]
    docs = documents(spark, [f"{template} {generate_text(8, 99)}", items[7]])
    rows = collect_sorted_by_id(
        find_contamination(docs, make_benchmark(spark, enumerate(items)))
    )
    assert [row["item_ids"] for row in rows] == [[], [7]]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item = generate_text(20, 1)
    benchmark = make_benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, " "),
            (4, "long very text"),
        ],
    )
    docs = make_dirty_documents(
        documents(spark, [item, *EDGE_CASE_TEXTS]), "matches", "similarity", "item_id"
    )
    rows = collect_sorted_by_id(find_contamination(docs, benchmark))
    assert [row["doc_id"] for row in rows if row["contaminated"]] == [0, 0, None]
    assert (rows[0]["item_ids"], rows[0]["item_id"], len(rows)) == (
        [None, 1],
        "extra",
        len(EDGE_CASE_TEXTS) + 3,
    )
    assert (
        find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    )
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def test_query_matches_substring_search(spark, sample_folder):
    docs = collect_sorted_by_id(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    items = (
        spark.read.parquet(f"{sample_folder}/benchmark.parquet")
        .orderBy("item_id")
        .collect()
    )
    expected = [
        [
            item.item_id
            for item in items
            if item.text.casefold() in doc["text"].casefold()
        ]
        for doc in docs
    ]
    assert any(expected)
    assert [
        row["item_ids"]
        for row in collect_sorted_by_id(
            queries.benchmark_contamination(spark, sample_folder)
        )
    ] == expected
