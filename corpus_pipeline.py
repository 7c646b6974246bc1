"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output, which is materialized to shared storage so that losing an
executor recomputes at most part of one stage. All document columns are preserved until the last stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfgap.llm import decontamination, jaccard, language, pieces, secret_scan
from shelfgap.llm.frames import temp_column_name
from shelfgap.llm.memory import limit_arrow_batch_size
from shelfgap.llm.queries import PIECE_MODEL
from shelfgap.llm.vocabularies import resolve_tokenizer_path
from shelfgap.scratch import materialize

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the `lang` column.

    Texts that are null, empty or have no letters are dropped. Documents with a null `lang` are classified by
    their text like any other. If there is no labeled training data, log a warning and keep all documents.
    """
    limit_arrow_batch_size(spark)
    model = language.train_language_model(docs)
    if not model.languages:
        log.warning("no document has both a language and a letter, so none is rejected")
        return docs
    return language.keep_known_languages(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest `doc_id` per group of exact and near duplicates.

    Texts that are null or have no words are not considered duplicates. Rows with a null id are kept.
    """
    limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and update `n_chars`. No rows are dropped, and rows without secrets are unchanged."""
    original_text_col = temp_column_name()
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_text_col, col("text"))
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and `lossless`.

    `lossless` is true if the ids decode back to the text. A null or empty text has no ids and is `lossless`.
    """
    limit_arrow_batch_size(spark)
    model = pieces.load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    encoded = docs.select(
        "doc_id", "text", pieces.encode_and_decode("text", model).alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_redaction", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
