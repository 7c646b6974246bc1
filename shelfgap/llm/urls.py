"""URL filtering with Spark expressions: explicit rules first, then a trained classifier.

The classifier is a logistic regression on the hashed character n-grams of host and path. Spark computes
each gradient as an aggregate over the labelled table; the driver holds only the fixed-size weight vector.
The weights are embedded in the scoring expression as a literal, so filtering needs no join and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    from_csv,
    greatest,
    lit,
    pmod,
    regexp_extract,
    split,
    sqrt,
    transform,
    when,
)

from shelfgap.llm.columns import (
    ascii_lower,
    integer_sequence,
    let,
    double_array_literal,
    sanitize_text,
)
from shelfgap.scratch import materialize, short_lived_scratch

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Every example contributes to the intercept's gradient, so it uses a smaller step size than the weights.
_INTERCEPT_STEP_SCALE = 0.25


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket and an intercept."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, buckets: Column) -> Column:
        """Predict the block probability from a URL's n-gram buckets, normalised for URL length."""

        def compute_margin(weights: Column, buckets: Column) -> Column:
            weight_sum = aggregate(
                buckets, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.intercept + weight_sum * _normalization_factor(buckets)

        log_odds = let(
            double_array_literal(self.weights),
            lambda weights: let(
                buckets, lambda buckets: compute_margin(weights, buckets)
            ),
        )
        return 1 / (1 + exp(-log_odds))


def parse_host_and_path(url: Column | str = "url") -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`. Both are empty if there is no match."""
    host, path = (
        regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return the hash bucket of every character n-gram of the host and the path, each padded with boundary markers."""

    def hash_component(component_id: int, text: Column) -> Column:
        def hash_ngrams_of_size(chars: Column, size: int) -> Column:
            def bucket_at(start: Column) -> Column:
                return pmod(
                    F.hash(lit(component_id), *(chars[start + k] for k in range(size))),
                    buckets,
                )

            return transform(integer_sequence(0, F.size(chars) - (size - 1)), bucket_at)

        padded_chars = split(concat(lit("^"), text, lit("$")), "")
        return let(
            padded_chars,
            lambda chars: concat(
                *(hash_ngrams_of_size(chars, size) for size in NGRAM_SIZES)
            ),
        )

    return concat(hash_component(0, host), hash_component(1, path))


def create_seed_labels(spark: SparkSession) -> DataFrame:
    """Load a small seed dataset of `url` and `blocked` with synthetic benign, gambling, adult and spam sites."""
    _, *lines = (
        Path(__file__)
        .with_name("labelled_urls.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    lines_df = spark.range(1, numPartitions=1).select(explode(lit(lines)).alias("line"))
    return lines_df.select(
        from_csv("line", "url string, blocked boolean").alias("row")
    ).select("row.*")


def train_url_model(
    labelled: DataFrame, buckets: int = 1 << 14, steps: int = 20, ridge: float = 1e-4
) -> UrlModel:
    """Fit the classifier to a table of `url` and boolean `blocked` by full-batch accelerated gradient descent.

    Class weights are balanced. Rows with a null label are dropped, and duplicates are not removed.
    If there are no labels, the model predicts 0.5 and so blocks nothing.
    """
    with short_lived_scratch(labelled.sparkSession):
        ngrams = hash_ngrams(*parse_host_and_path(), buckets).alias("grams")
        examples = materialize(
            labelled.where("blocked IS NOT NULL").select(
                col("blocked").cast("int"), ngrams
            )
        )
        num_blocked, num_allowed = examples.agg(
            expr("count_if(blocked = 1)"), expr("count_if(blocked = 0)")
        ).first()
        sample_weight = when(col("blocked") == 1, 0.5 / max(num_blocked, 1)).otherwise(
            0.5 / max(num_allowed, 1)
        )

        # The last entry is the intercept. With unit-norm features, the loss is smooth enough for this learning rate.
        learning_rate = 4.0
        previous = lookahead = [0.0] * (buckets + 1)
        for step in range(steps):
            gradient = _compute_gradient(
                examples, sample_weight, UrlModel(lookahead[:-1], lookahead[-1])
            )
            updated = [
                (1 - learning_rate * ridge) * weight
                - learning_rate * gradient.get(k, 0.0)
                for k, weight in enumerate(lookahead)
            ]
            lookahead = [
                round(new + step / (step + 3) * (new - old), 5)
                for new, old in zip(updated, previous)
            ]
            previous = updated
    return UrlModel(lookahead[:-1], lookahead[-1])


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_probability` and `verdict` columns.

    The longest matching rule applies, with ties going to the first. If none matches, `rule` is null and a
    probability above `threshold` blocks. A null or malformed `url` has no n-grams and is scored by the intercept
    alone. Each row is classified independently, so duplicates get the same verdict and other columns may be null.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    no_rule = lit(None).cast("string")
    scored = pages.withColumns(
        dict(zip(("host", "path"), parse_host_and_path()))
    ).withColumns(
        {
            "rule": coalesce(
                *(when(rule.fits(host, path), rule.name) for rule in sorted_rules),
                no_rule,
            ),
            "block_probability": model.block_probability(
                hash_ngrams(host, path, len(model.weights))
            ),
        }
    )
    rule_verdicts = [
        when(col("rule") == rule.name, rule.verdict) for rule in sorted_rules
    ]
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce(*rule_verdicts, model_verdict))


def _normalization_factor(buckets: Column) -> Column:
    return 1 / sqrt(greatest(F.size(buckets), lit(1)))


def _compute_gradient(
    examples: DataFrame, sample_weight: Column, model: UrlModel
) -> dict[int, float]:
    """Compute the sparse log-loss gradient by bucket. The index after the last bucket holds the intercept's entry."""
    error = sample_weight * (model.block_probability(col("grams")) - col("blocked"))
    errors = examples.select(
        "grams",
        error.alias("error"),
        _normalization_factor(col("grams")).alias("scale"),
    )
    terms = errors.select(
        "error",
        "scale",
        explode(array_append("grams", len(model.weights))).alias("bucket"),
    )
    gradient_term = col("error") * when(
        col("bucket") < len(model.weights), col("scale")
    ).otherwise(_INTERCEPT_STEP_SCALE)
    return dict(terms.groupBy("bucket").agg(F.sum(gradient_term)).collect())
