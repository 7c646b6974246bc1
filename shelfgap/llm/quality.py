"""Document quality rules, evaluated as a short-circuit cascade of Spark expressions.

Evaluation stops at the first rule that rejects a document. Ordering the rules by rejection rate per unit of
cost minimizes the expected work (Hellerstein and Stonebraker, 1993); both are estimated from a sample.
The order affects the cost and the rejection reason, but never which documents are kept. No shuffle is needed.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfgap.llm.columns import integer_sequence, let, sanitize_text
from shelfgap.llm.frames import bounded_sample
from shelfgap.scratch import materialize, short_lived_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(pattern: str, text: Column) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(
        values, lambda entries: size(entries) - size(array_distinct(entries))
    ).cast("bigint")


def repeated_words(words: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by any n-gram that occurs more than once, including its first occurrence.

    Sorting makes equal n-grams adjacent, so the cost is O(n log n) rather than O(n^2).
    """

    def sorted_ngrams(words: Column) -> Column:
        def ngram_at(start: Column) -> Column:
            return struct(
                concat_ws(" ", *(words[start + k] for k in range(ngram_size))).alias(
                    "key"
                ),
                start.alias("at"),
            )

        return sort_array(
            transform(integer_sequence(0, size(words) - (ngram_size - 1)), ngram_at)
        )

    def count_covered_words(ngrams: Column) -> Column:
        def pair_word_positions(i: Column) -> Column:
            return array(
                *(
                    ngrams[i - lag]["at"] + k
                    for lag in (0, 1)
                    for k in range(ngram_size)
                )
            )

        dup_indices = F.filter(
            integer_sequence(1, size(ngrams) - 1),
            lambda i: ngrams[i]["key"] == ngrams[i - 1]["key"],
        )
        return size(
            array_distinct(flatten(transform(dup_indices, pair_word_positions)))
        )

    return let(let(words, sorted_ngrams), count_covered_words).cast("bigint")


@dataclass(frozen=True)
class QualityRule:
    """A named predicate on non-null text that is true when the text should be rejected."""

    name: str
    rejects: Callable[[Column], Column]


def _has_abnormal_word_lengths(text: Column) -> Column:
    def is_mean_length_out_of_range(words: Column) -> Column:
        return ~length(array_join(words, "")).between(
            2.0 * size(words), 12.0 * size(words)
        )

    return let(split_words(text), is_mean_length_out_of_range)


def _make_match_ratio_check(
    max_ratio: float, pattern: str
) -> Callable[[Column], Column]:
    return lambda text: let(
        count_matches(pattern, text),
        lambda n: (n > 0) & (n > max_ratio * count_matches(WORD_PATTERN, text)),
    )


def _has_excess_duplicate_lines(text: Column) -> Column:
    return let(
        non_blank_lines(text),
        lambda lines: count_duplicates(lines) > greatest(0.3 * size(lines), lit(1)),
    )


def too_short(n_words: Column) -> Column:
    """Return whether there are fewer than 50 words."""
    return n_words < 50


def is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Return whether more than half of the words are in repeated n-grams."""
    return 2 * n_repeat_words > n_words


# Rules that can be derived from the `text_measures` metrics.
MEASURED_RULES = (
    QualityRule("too_short", lambda text: too_short(count_matches(WORD_PATTERN, text))),
    QualityRule(
        "repeated_words",
        lambda text: let(
            split_words(text), lambda w: is_too_repetitive(repeated_words(w), size(w))
        ),
    ),
)

# Heuristics for non-prose text, based on Rae et al., 2021, with thresholds loose enough for non-English text.
PROSE_RULES = (
    QualityRule("word_lengths", _has_abnormal_word_lengths),
    QualityRule("symbols", _make_match_ratio_check(0.1, SYMBOL_PATTERN)),
    QualityRule("repeated_lines", _has_excess_duplicate_lines),
    QualityRule(
        "words_without_letters",
        _make_match_ratio_check(0.2, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
    ),
    QualityRule("capitals", _make_match_ratio_check(0.5, r"\p{Lu}{2,}")),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its rejection rate (`selectivity`) and runtime in seconds (`cost`) on the sample."""

    rule: QualityRule
    selectivity: float
    cost: float


def text_measures(text: Column | str = "text") -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` (all 0 for null)."""

    def build_metrics(text: Column, words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            length(array_join(words, "")).cast("bigint").alias("word_chars"),
            count_matches(SYMBOL_PATTERN, text).alias("n_symbols"),
            count_duplicates(non_blank_lines(text)).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return let(
        sanitize_text(text),
        lambda text: let(split_words(text), lambda words: build_metrics(text, words)),
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = MEASURED_RULES + PROSE_RULES,
    sample_size: int = 2_000,
) -> list[CascadeStep]:
    """Profile each rule on at most `sample_size` documents and sort by rejections per second, descending.

    The sort is stable, so tied rules (all of them, if `docs` is empty) keep their input order.
    """
    with short_lived_scratch(docs.sparkSession):
        texts_df = docs.select("doc_id", sanitize_text().alias("text"))
        sample_df = materialize(bounded_sample(texts_df, sample_size))

        def profile(predicate: Column) -> tuple[float, float]:
            start_time = time.perf_counter()
            rejection_rate = sample_df.agg(avg(predicate.cast("double"))).first()[0]
            return rejection_rate or 0.0, time.perf_counter() - start_time

        # Measure the baseline scan time to exclude it from each rule's cost. The first run doubles as a warm-up.
        scan_seconds = min(profile(octet_length("text") == 0)[1] for _ in range(2))
        profiles = [(rule, *profile(rule.rejects(col("text")))) for rule in rules]
    steps = [
        CascadeStep(rule, rate, max(seconds - scan_seconds, scan_seconds / 10))
        for rule, rate, seconds in profiles
    ]
    return sorted(steps, key=lambda step: -step.selectivity / step.cost)


def first_rejecting_rule(
    cascade: Sequence[CascadeStep], text: Column | str = "text"
) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated.

    The `let` binding also stops Spark from eagerly evaluating subexpressions that the rules share.
    """

    def evaluate_cascade(text: Column) -> Column:
        rejection_reasons = [
            when(step.rule.rejects(text), step.rule.name) for step in cascade
        ]
        return coalesce(*rejection_reasons, lit(None).cast("string"))

    return let(sanitize_text(text), evaluate_cascade)


def apply_quality_rules(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Add `rejected_by` and `kept` columns, replacing any existing columns with those names.

    Rows are evaluated independently, so duplicate rows get identical results and other columns may be null.
    Null text is treated as empty.
    """
    return docs.withColumn("rejected_by", first_rejecting_rule(cascade)).withColumn(
        "kept", isnull("rejected_by")
    )
