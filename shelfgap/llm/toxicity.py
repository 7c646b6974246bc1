"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled negatives.

The unlabelled data is a mixture in which a fraction `prior` is toxic. The negative-class risk is therefore
estimated as the unlabelled risk minus `prior` times the same risk on the toxic examples. A flexible model
overfits and drives that estimate below zero, so training takes a gradient ascent step whenever it is
negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in the words and word stems that are overrepresented in toxic texts. Spark draws the
bounded training sample, selects the features and scores all documents; numpy fits the weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, broadcast, col, expr, lit, sqrt

from shelfgap.llm.arrays import (
    Ragged,
    normalize_texts,
    hash_alphanumeric_tokens,
    slice_texts,
)
from shelfgap.llm.columns import map_texts, sanitize_text
from shelfgap.llm.frames import bounded_sample
from shelfgap.scratch import materialize, short_lived_scratch

# Stem lengths in bytes (None is the whole word). Stems also match unseen forms of a word.
STEM_BYTES = (None, 4, 5, 6)

# Feature selection thresholds: the toxic-to-unlabelled frequency ratio, and the z-score of the difference.
_MIN_RATIO, _MIN_EVIDENCE = 3, 2.5

# Repeats within a document count up to this cap, so one long text cannot get a feature selected on its own.
_MIN_FEATURE_OCCURRENCES = 4

_COUNT_BATCH_BYTES = 4 << 20
_STEPS, _RATE, _RIDGE = 300, 0.1, 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: feature hashes in ascending order, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_toxic: int = 10_000,
    max_unlabelled: int = 40_000,
) -> ToxicityModel:
    """Train on `docs` as unlabelled examples, with those whose `doc_id` is in `confirmed_toxic` as positives.

    `prior` is the toxic fraction of `docs`. Training uses at most `max_toxic` and `max_unlabelled` documents,
    sampled by a hash of their deduplicated, non-null ids. Every feature that passes selection on the sample
    is used. If there are no toxic examples, the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    with short_lived_scratch(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, confirmed_toxic, max_toxic, max_unlabelled)
        )
        features = _select_features(examples, prior)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), _logit(prior))

        def vectorize(texts: pa.Array) -> pa.Array:
            columns, values = _build_feature_matrix(texts, features)
            list_arrays = [
                columns.to_arrow(),
                Ragged(values, columns.offsets).to_arrow(),
            ]
            return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

        sparse_vector = map_texts(
            "text", lambda: vectorize, "columns array<bigint>, values array<double>"
        )
        sample = (
            examples.select("doc_id", "toxic", sparse_vector.alias("row"))
            .select("doc_id", "toxic", "row.*")
            .toArrow()
        )

    sample = sample.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    columns = Ragged.of_lists(sample["columns"])
    values = Ragged.of_lists(sample["values"]).values
    return ToxicityModel(
        features,
        *fit_positive_unlabelled(columns, values, sample["toxic"].to_numpy(), prior),
    )


def compute_toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score the full text from 0 to 1, higher if more likely toxic. Null and empty texts get the minimum score."""

    def score_batch(texts: pa.Array) -> pa.Array:
        columns, values = _build_feature_matrix(texts, model.features)
        return pa.array(
            _sigmoid(
                model.intercept + columns.sums(values * model.weights[columns.values])
            )
        )

    return map_texts(text, lambda: score_batch, "double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace the `score` and `predicted` (1 if `score` is at least `threshold`) columns.

    Each row is scored independently from `text` alone, so duplicates score the same and other columns may be null.
    """
    scored = docs.withColumn("score", compute_toxicity_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_positive_unlabelled(
    columns: Ragged, values: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit a sparse linear model with Adam, minimising the non-negative PU risk under the sigmoid loss.

    Returns the weights and the intercept. Weights are clipped at zero, so benign words cannot offset toxic ones.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    row_indices = columns.owners
    parameters = np.append(np.zeros(columns.values.max() + 1), _logit(prior))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        scores = _sigmoid(
            parameters[-1]
            + np.bincount(
                row_indices, values * parameters[columns.values], len(columns)
            )
        )
        is_overfitting = negative_weights @ scores < 0
        margin_grads = (
            (
                -negative_weights
                if is_overfitting
                else negative_weights - positive_weights
            )
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(columns.values, values * margin_grads[row_indices]),
            margin_grads.sum(),
        )
        gradient[:-1] += _RIDGE * parameters[:-1]

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        parameters -= (
            _RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], parameters[-1]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _logit(probability: float) -> float:
    return np.log(probability / (1 - probability))


def _sample_training_examples(
    docs: DataFrame, confirmed_toxic: DataFrame, max_toxic: int, max_unlabelled: int
) -> DataFrame:
    """Sample toxic and unlabelled documents. Ids are sampled first, so only the sampled texts are shuffled."""

    def sample_ids(df: DataFrame, limit: int, is_toxic: bool) -> DataFrame:
        return bounded_sample(
            df.select("doc_id").dropna().distinct(), limit
        ).withColumn("toxic", lit(is_toxic))

    ids = sample_ids(confirmed_toxic, max_toxic, True).union(
        sample_ids(docs, max_unlabelled, False)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(ids), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _extract_word_features(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes, their occurrence counts and its word count."""
    normalized = normalize_texts(texts)
    hashes_by_stem = [
        hash_alphanumeric_tokens(normalized, stem_bytes) for stem_bytes in STEM_BYTES
    ]
    keys = np.column_stack(
        [
            hashes.values.view(np.int64) + stem_index
            for stem_index, hashes in enumerate(hashes_by_stem)
        ]
    )
    features, counts = Ragged(
        keys.ravel(), hashes_by_stem[0].offsets * len(hashes_by_stem)
    ).counted()
    return features, counts, hashes_by_stem[0].sizes


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Build a sparse matrix over `features`. A value is the square root of the smoothed count per 100 words, capped at 1."""
    text_features, counts, word_counts = _extract_word_features(texts)
    indices = (
        pc.index_in(text_features.values, pa.array(features))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    columns = Ragged(indices, text_features.offsets).where(indices >= 0)
    return columns, np.sqrt(
        (100 * counts[indices >= 0] / (word_counts[columns.owners] + 50)).clip(max=1)
    )


def _select_features(examples: DataFrame, prior: float) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_toxic in (True, False):
                texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                for rows in slice_texts(texts, _COUNT_BATCH_BYTES):
                    chunks = (
                        _extract_word_features(texts[rows][chunk])
                        for chunk in slice_texts(texts[rows])
                    )
                    occurrences = [
                        keys.values.repeat(freqs.clip(max=_MIN_FEATURE_OCCURRENCES))
                        for keys, freqs, _ in chunks
                    ]
                    feature, count = np.unique(
                        np.concatenate(occurrences), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "feature": feature,
                            "toxic": count * is_toxic,
                            "other": count * (not is_toxic),
                        }
                    )

    class_sizes = examples.agg(
        expr("count_if(toxic)"), expr("count_if(NOT toxic)")
    ).first()
    toxic_trials, other_trials = (
        size * _MIN_FEATURE_OCCURRENCES for size in class_sizes
    )
    counts = examples.mapInArrow(
        count_features, "feature bigint, toxic bigint, other bigint"
    )
    proportions = counts.groupBy("feature").agg(
        (F.sum("toxic") / max(toxic_trials, 1)).alias("toxic"),
        (F.sum("other") / max(other_trials, 1)).alias("other"),
    )
    # After the arcsine transform, a proportion's standard error depends only on the sample size.
    inverse_std_error = (
        2 * (toxic_trials * other_trials / max(toxic_trials + other_trials, 1)) ** 0.5
    )
    z_score = inverse_std_error * (asin(sqrt("toxic")) - asin(sqrt("other")))
    # Even a feature exclusive to toxic texts has a frequency ratio of at most 1 / prior.
    min_ratio = min(_MIN_RATIO, (1 + 1 / prior) / 2)
    selected = proportions.where(
        (z_score >= _MIN_EVIDENCE) & (col("toxic") >= min_ratio * col("other"))
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())
