"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the maximum-likelihood estimates of all orders and a uniform distribution.
The mixture weights depend on the frequency of the token's context. They are fitted by expectation-maximisation (EM)
on a tuning fold of the training documents, whose counts are excluded during fitting and included again for scoring.

All n-grams in the training documents are counted, with no pruning. The counts and the vocabulary stay distributed;
only the weights are collected to the driver.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from shelfgap.llm.arrays import Ragged, splitmix64, hash_ngrams
from shelfgap.llm.columns import double_array_literal
from shelfgap.llm.frames import materialize_with_cleanup
from shelfgap.llm.word_blocks import (
    WordBlock,
    aggregate_corpus_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from shelfgap.scratch import materialize

SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, left_out_score double"
)

MAX_STEPS = 100

# Document roles: training only, training and weight tuning (the deleted fold), and not used for training.
_KEPT, _DELETED, _HELD_OUT = range(3)

_EOS_TOKEN = np.uint64(1)
_BUCKETS_PER_ORDER = 64

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _CorpusStats:
    """Size statistics for the counted documents.

    `tokens` is a scalar or a per-token array. `vocabulary` is always the vocabulary size of the full training set.
    """

    documents: int
    tokens: int | np.ndarray
    vocabulary: int


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    tuning_folds: int = 10,
    tolerance: float = 1e-3,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Train a model on the rows where `training` is true and score the full `text` of every row.

    Returns one row per input row, with `doc_id` and:

    - `held_out`: whether the row was excluded from training.
    - `n_tokens`: the number of words (with A-Z lowercased) plus one end-of-sequence (EOS) token.
    - `n_known`: the number of those tokens seen in training.
    - `train_tokens`: the number of tokens in the training set.
    - `base_score`: the log10 probability under a baseline unigram model with add-0.5 smoothing.
    - `score`: the log10 probability under the model. For training rows this is inflated by memorisation.
    - `left_out_score`: the leave-one-out score, which excludes the row's own counts but uses the same weights
      and vocabulary size.
    - `perplexity`: the per-token perplexity from `left_out_score`, comparable across training and held-out rows.

    One in `tuning_folds` training documents is used to tune the weights. Tuning stops when a step gains less than
    `tolerance` nats per token, or with a warning after `max_steps`. A null or empty text is scored as just the EOS
    token. Duplicate rows are counted separately, a null `doc_id` is preserved and other columns are ignored. With
    no training rows all scores are 0, since the vocabulary then contains only the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    in_tuning_fold = pmod(xxhash64("doc_id"), lit(tuning_folds)) == 0
    role = (
        when(training & in_tuning_fold, _DELETED)
        .when(training, _KEPT)
        .otherwise(_HELD_OUT)
    )

    def job() -> DataFrame:
        blocks = build_word_blocks(docs, role)
        counts = [
            aggregate_corpus_counts(blocks, partial(_count_ngrams, n))
            for n in range(1, order + 1)
        ]
        sizes_by_role = np.zeros((3, 2), np.int64)
        for block_role, num_docs, num_words in (
            blocks.groupBy("role").sum("n_docs", "n_words").collect()
        ):
            sizes_by_role[block_role] = num_docs, num_docs + num_words
        vocab_size = counts[0].distinct_keys

        prob_schema = ", ".join(f"p{n} double" for n in range(order + 1))
        tuning_stats = map_blocks_with_counts(
            blocks,
            counts,
            partial(
                _compute_held_out_stats, _CorpusStats(*sizes_by_role[_KEPT], vocab_size)
            ),
            f"bucket bigint, {prob_schema}, tokens bigint",
            role=_DELETED,
        )
        weights = fit_mixture_weights(
            materialize(tuning_stats), order, tolerance, max_steps
        )
        full_corpus = _CorpusStats(
            *(sizes_by_role[_KEPT] + sizes_by_role[_DELETED]), vocab_size
        )
        return map_blocks_with_counts(
            blocks, counts, partial(_scores, full_corpus, weights), SCORE_SCHEMA
        )

    scored_df = materialize_with_cleanup(docs.sparkSession, job)
    return scored_df.withColumn(
        "perplexity", expr("pow(10, -left_out_score / n_tokens)")
    )


def fit_mixture_weights(
    tuning_stats: DataFrame, order: int, tolerance: float, max_steps: int = MAX_STEPS
) -> np.ndarray:
    """Fit mixture weights per bucket and order with EM, maximising the likelihood of the tuning tokens.

    `tuning_stats` holds the `tokens` count for each `bucket` and set of estimates `p0`, `p1`, ...

    Every order available to a bucket gets a pseudocount of one token at each step. A bucket with no observations
    therefore has uniform weights, and no token ever gets probability 0.
    """
    max_order = np.arange((order + 1) * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    pseudocounts = (np.arange(order + 1) <= max_order[:, None]).astype(np.float64)
    weights, log_likelihood = (
        pseudocounts / pseudocounts.sum(axis=1, keepdims=True),
        -np.inf,
    )
    orders = range(order + 1)
    for _ in range(max_steps):
        weighted_probs = {
            f"p{n}": col(f"p{n}") * double_array_literal(weights[:, n])[col("bucket")]
            for n in orders
        }
        mixture_df = tuning_stats.withColumns(weighted_probs).withColumn(
            "p", expr(" + ".join(weighted_probs))
        )
        agg_exprs = [
            expr(f"sum(tokens * {term})")
            for term in ("1", "ln(p)", *(f"p{n} / p" for n in orders))
        ]
        bucket_stats = np.array(
            mixture_df.groupBy("bucket").agg(*agg_exprs).collect()
        ).reshape(-1, 1 + len(agg_exprs))

        expected_counts = pseudocounts.copy()
        expected_counts[bucket_stats[:, 0].astype(int)] += bucket_stats[:, 3:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = bucket_stats[:, 2].sum() / max(bucket_stats[:, 1].sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance:
            return weights
    log.warning("the mixture weights were still improving after %d steps", max_steps)
    return weights


def _tokenize(block: WordBlock) -> Ragged:
    words = block.words
    return Ragged.of_sizes(
        np.insert(words.values, words.offsets[1:], _EOS_TOKEN), words.sizes + 1
    )


def _count_ngrams(n: int, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-gram keys with their counts in the training set and in the tuning fold."""
    keys, counts = np.unique(hash_ngrams(_tokenize(block), n), return_counts=True)
    return keys, np.outer([block.role != _HELD_OUT, block.role == _DELETED], counts)


def _lookup_ngram_counts(
    tokens: Ragged, totals: list[np.ndarray], deleting: bool
) -> list[np.ndarray]:
    """Return, for each order, the corpus count of the n-gram ending at each token.

    If `deleting` is true, counts from the tuning fold are excluded.
    """
    counts = []
    for n, interleaved in enumerate(totals, 1):
        train_counts = interleaved[::2]
        tuning_counts = interleaved[1::2]
        _, inverse = np.unique(hash_ngrams(tokens, n), return_inverse=True)
        counts.append(
            (train_counts - tuning_counts if deleting else train_counts)[inverse]
        )
    return counts


def _estimate_probabilities(
    corpus: _CorpusStats, tokens: Ragged, counts: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimates, from uniform up to the highest order.

    The bucket encodes the highest order whose context was seen and the bit length of that context's count.
    """
    buckets = np.zeros(len(tokens.values), np.int64)
    estimates = [np.full(len(buckets), 1 / (corpus.vocabulary + 1))]
    context_counts = np.full(len(buckets), corpus.tokens)
    for n, count in enumerate(counts, 1):
        buckets = np.where(
            context_counts > 0,
            n * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        estimates.append(count / context_counts.clip(min=1))
        # Every n-gram that does not end a document is followed by a token, so its count equals its context count.
        context_counts = np.roll(count, 1)
        context_counts[tokens.offsets[:-1]] = corpus.documents
    return buckets, estimates


def _compute_held_out_stats(
    kept: _CorpusStats, block: WordBlock, totals: list[np.ndarray]
) -> pa.Table:
    tokens = _tokenize(block)
    buckets, estimates = _estimate_probabilities(
        kept, tokens, _lookup_ngram_counts(tokens, totals, deleting=True)
    )
    table = pa.table(
        {"bucket": buckets}
        | {f"p{n}": estimate for n, estimate in enumerate(estimates)}
    )
    aggregated = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return aggregated.rename_columns({"count_all": "tokens"})


def _count_in_document_ngrams(tokens: Ragged, n: int) -> np.ndarray:
    """Return the within-document count of the n-gram ending at each token."""
    keys = hash_ngrams(tokens, n) ^ np.repeat(
        splitmix64(np.arange(len(tokens), dtype=np.uint64)), tokens.sizes
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _compute_log_probabilities(
    corpus: _CorpusStats, weights: np.ndarray, tokens: Ragged, counts: list[np.ndarray]
) -> np.ndarray:
    buckets, estimates = _estimate_probabilities(corpus, tokens, counts)
    return tokens.sums(
        np.log10(
            sum(
                weight[buckets] * estimate
                for weight, estimate in zip(weights.T, estimates)
            )
        )
    )


def _scores(
    corpus: _CorpusStats,
    weights: np.ndarray,
    block: WordBlock,
    totals: list[np.ndarray],
) -> pa.Table:
    tokens = _tokenize(block)
    counts = _lookup_ngram_counts(tokens, totals, deleting=False)
    score = left_out_score = _compute_log_probabilities(corpus, weights, tokens, counts)
    if block.role != _HELD_OUT:
        left_out_corpus = _CorpusStats(
            corpus.documents - 1,
            np.repeat(corpus.tokens - tokens.sizes, tokens.sizes),
            corpus.vocabulary,
        )
        left_out_counts = [
            count - _count_in_document_ngrams(tokens, n)
            for n, count in enumerate(counts, 1)
        ]
        left_out_score = _compute_log_probabilities(
            left_out_corpus, weights, tokens, left_out_counts
        )
    unigram_probs = (counts[0] + 0.5) / (corpus.tokens + 0.5 * (corpus.vocabulary + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(tokens), block.role == _HELD_OUT),
            "n_tokens": tokens.sizes,
            "n_known": tokens.where(counts[0] > 0).sizes,
            "train_tokens": np.full(len(tokens), corpus.tokens),
            "base_score": tokens.sums(np.log10(unigram_probs)),
            "score": score,
            "left_out_score": left_out_score,
        }
    )
