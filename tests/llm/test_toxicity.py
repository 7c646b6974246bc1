"""Test the positive-unlabelled (PU) toxicity classifier, including on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfgap.llm import queries
from shelfgap.llm.arrays import Ragged
from shelfgap.llm.columns import in_fold
from shelfgap.llm.toxicity import (
    fit_positive_unlabelled,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    make_dirty_documents,
)


def text_of(number: int) -> str:
    """Generate a text. Every fifth one contains synthetic insults with a shared stem and varying suffixes."""
    insults = (
        [f"Wxqyh{suffix}," for suffix in generate_text(3, -number).split()]
        if number % 5 == 0
        else []
    )
    return " ".join([generate_text(100, number), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs = make_dirty_documents(
        documents(spark, [*map(text_of, range(1_000)), *EDGE_CASE_TEXTS]),
        "toxic",
        "row",
    )
    # Only a quarter of the toxic documents are labelled positive.
    return train_toxicity_model(
        docs,
        docs.where("doc_id % 20 = 0 OR doc_id IS NULL"),
        prior=0.2,
        max_unlabelled=600,
    )


def test_classifies_held_out_documents(spark, model):
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, map(text_of, range(2_000, 2_500))), model)
    )
    assert [row["predicted"] for row in rows] == [1, 0, 0, 0, 0] * 100


def reference_scores(
    toxic: list[str], unlabelled: list[str], prior: float
) -> tuple[int, np.ndarray]:
    """Return the selected feature count and the unlabelled texts' scores, using string features and a dense matrix."""
    doc_words = [re.findall("[a-z0-9]+", text.lower()) for text in toxic + unlabelled]
    bags = [
        Counter(
            (prefix_length, word[:prefix_length])
            for word in words
            for prefix_length in (None, 4, 5, 6)
        )
        for words in doc_words
    ]
    feature_rates = [Counter(), Counter()]
    for row, bag in enumerate(bags):
        class_size = len(toxic if row < len(toxic) else unlabelled)
        feature_rates[row >= len(toxic)].update(
            {
                feature: min(count, 4) / (4 * class_size)
                for feature, count in bag.items()
            }
        )

    def is_discriminative(positive_rate: float, unlabelled_rate: float) -> bool:
        standard_error = math.sqrt(1 / len(toxic) + 1 / len(unlabelled)) / 4
        return (
            positive_rate >= 3 * unlabelled_rate
            and math.asin(positive_rate**0.5) - math.asin(unlabelled_rate**0.5)
            >= 2.5 * standard_error
        )

    features = [
        feature
        for feature, rate in feature_rates[0].items()
        if is_discriminative(rate, feature_rates[1][feature])
    ]
    counts = np.array([[bag[feature] for feature in features] for bag in bags])
    feature_matrix = np.sqrt(
        np.minimum(100 * counts / (np.array([*map(len, doc_words)])[:, None] + 50), 1)
    )
    x_positive, x_unlabelled = np.split(
        np.column_stack([feature_matrix, np.ones(len(feature_matrix))]), [len(toxic)]
    )

    weights, first_moment, second_moment = (
        np.append(np.zeros(len(features)), math.log(prior / (1 - prior))),
        0,
        0,
    )
    for step in range(1, 301):
        p, u = (1 / (1 + np.exp(-x @ weights)) for x in (x_positive, x_unlabelled))
        positive_grad = prior * (p * (1 - p)) @ x_positive / len(p)
        negative_grad = (u * (1 - u)) @ x_unlabelled / len(u) - positive_grad
        grad = (
            -negative_grad
            if u.mean() < prior * p.mean()
            else negative_grad - positive_grad
        )
        grad += np.append(1e-5 * weights[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        weights -= (
            0.1
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return len(features), 1 / (1 + np.exp(-x_unlabelled @ weights))


def test_scores_match_dense_reference_with_thousands_of_features(spark):
    # Each toxic text repeats its own set of synthetic insults.
    insults = ["".join(f"{n}x{k} " for k in range(100 * (n < 8))) for n in range(128)]
    texts = [
        f"{generate_text(30, n)} {doc_insults}" * 4
        for n, doc_insults in enumerate(insults)
    ]
    docs = documents(spark, texts)
    model = train_toxicity_model(docs, docs.where("doc_id < 8"), prior=0.06)
    num_features, expected_scores = reference_scores(texts[:8], texts, 0.06)
    assert len(model.features) == num_features > 3_000
    assert [
        row["score"] for row in collect_sorted_by_id(score_toxicity(docs, model))
    ] == pytest.approx(expected_scores, abs=1e-6)


def test_edge_case_rows_are_retained_with_low_scores(spark, model):
    rows = collect_sorted_by_id(
        score_toxicity(
            make_dirty_documents(
                documents(spark, EDGE_CASE_TEXTS), "score", "predicted"
            ),
            model,
        )
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(0 < row["score"] < 0.3 and row["predicted"] == 0 for row in rows)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("size", [0, 5])
def test_score_equals_prior_without_positive_examples(spark, size):
    docs = documents(spark, map(text_of, range(size)))
    model = train_toxicity_model(docs, docs.limit(0), prior=0.1)
    assert score_toxicity(
        documents(spark, ["any text"]), model
    ).first().score == pytest.approx(0.1)


def test_negative_class_risk_is_clamped_at_zero_when_model_can_overfit():
    is_positive = np.arange(220) < 20
    weights, intercept = fit_positive_unlabelled(
        Ragged(np.arange(220), np.arange(221)), np.ones(220), is_positive, 0.4
    )
    scores = 1 / (1 + np.exp(-weights - intercept))
    # Without the non-negative correction, the risk estimate would fall to -prior.
    assert scores[~is_positive].mean() - 0.4 * scores[is_positive].mean() > -0.05


def test_query_does_not_leak_held_out_labels(spark, sample_folder, tmp_path):
    spark.read.parquet(f"{sample_folder}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.read.parquet(f"{sample_folder}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + in_fold(2, 4).cast("int")) % 2
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_by_id(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(queries.toxicity_scores(spark, sample_folder))
