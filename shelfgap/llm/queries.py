"""Queries that apply each corpus operator, with its standard settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, col, concat_ws, sha2, size, transform

from shelfgap.llm import (
    decontamination,
    interpolation,
    jaccard,
    language,
    minhash,
    packing,
    pieces,
    quality,
    toxicity,
)
from shelfgap.llm.columns import in_fold
from shelfgap.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from shelfgap.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    create_seed_labels,
    train_url_model,
)
from shelfgap.llm.vocabularies import resolve_tokenizer_path
from shelfgap.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_BASE_KINDS = [pattern.kind for pattern in SECRET_PATTERNS]


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, write them to shared storage and read them back."""
    vocabulary = packing.load_byte_vocabulary(resolve_tokenizer_path(BYTE_VOCABULARY))
    packed_df = packing.pack_documents(_table(spark, sf_dir, "documents"), vocabulary)
    return packing.write_packed(packed_df, new_scratch_path(spark, "packed"))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its ids and decoded text."""
    model = pieces.load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = _table(spark, sf_dir, "documents").select(
        "doc_id", pieces.encode_and_decode("text", model).alias("coded")
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    docs = _table(spark, sf_dir, "documents")
    benchmark = _table(spark, sf_dir, "benchmark")
    contamination_df = decontamination.find_contamination(docs, benchmark)
    return contamination_df.select("doc_id", "contaminated", "item_ids", "similarity")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter. Non-toxic training labels only inform the class prior."""
    docs = _table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    labels = _table(spark, sf_dir, "labels").where(~held_out)
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = toxicity.train_toxicity_model(
        docs.where(~held_out), labels.where("toxic = 1"), prior
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base checks, and whether it passes all rules."""
    docs = _table(spark, sf_dir, "documents")
    cascade = quality.plan_cascade(docs, quality.PROSE_RULES)
    metrics_df = docs.select(
        "doc_id", "text", quality.text_measures().alias("measures")
    )
    n_words = col("measures.n_words")
    base_failed = quality.too_short(n_words) | quality.is_too_repetitive(
        col("measures.n_repeat_words"), n_words
    )
    is_kept = ~base_failed & quality.first_rejecting_rule(cascade).isNull()
    return metrics_df.select(
        "doc_id", "measures.*", base_failed.alias("base_failed"), is_kept.alias("kept")
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained with a third of the documents held out."""
    docs = _table(spark, sf_dir, "documents")
    held_out = in_fold(1, 3)
    predictions_df = language.identify_language(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def interpolated_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with a fifth of the documents held out."""
    return interpolation.score_documents(
        _table(spark, sf_dir, "documents"), training=~in_fold(1, 5)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the longest matching rule, falling back to a classifier trained on the seed labels."""
    classified_df = classify_urls(
        _table(spark, sf_dir, "pages"),
        train_url_model(create_seed_labels(spark)),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard threshold 0.75, five-word shingles)."""
    return jaccard.find_similarity_groups(
        _table(spark, sf_dir, "documents"), count_links=True
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's known-pattern secrets, plus all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def minhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's duplicate group and whether to keep it (similarity threshold 0.8, two-word shingles)."""
    config = minhash.MinMaxHashConfig(shingle_words=2, percent=80)
    return minhash.find_duplicate_groups(_table(spark, sf_dir, "documents"), config)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
