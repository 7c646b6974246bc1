"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfgap.operators.reshape import create_small_dataframe

# Covers null and empty text, unusual whitespace and casing, rare characters, and very long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "no break space\x1fhere \x00 nul",
    "École ÉCOLE école İstanbul STRASSE straße",
    "𝒳 😀 漢字かな ▁mark � <s> <|endoftext|>",
    "12345 !!! 67.8",
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "x" * 70_000,
    "very long text " * 8_000,
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of random pronounceable words."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with `doc_id` starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def make_dirty_documents(docs: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Append two duplicates of document 0, one with a null id, and add placeholder columns with the given names."""
    duplicate_df = docs.where("doc_id = 0")
    dirty_df = docs.union(duplicate_df).union(
        duplicate_df.withColumn("doc_id", lit(None).cast("bigint"))
    )
    return dirty_df.withColumns({name: lit("extra") for name in conflicting_columns})


def collect_sorted_by_id(result: DataFrame) -> list[dict]:
    """Collect the rows sorted by `doc_id`, with nulls last."""
    return sorted(
        result.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is None, row["doc_id"]),
    )


def connect_duckdb_with_tables(**tables: DataFrame) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the given DataFrames loaded as tables."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.from_arrow(df.toArrow()).create(name)
    return connection
