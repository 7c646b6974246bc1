"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector. An n-gram's vector is the elementwise product of its letters' vectors,
each rotated according to its position. A text's profile is the sum over its n-grams, and a language's
prototype is the sum over its training texts. The predicted language has the highest cosine similarity.

Training scans all texts and shuffles one vector per task and language; prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfgap.llm.arrays import Ragged, splitmix64, slice_texts
from shelfgap.llm.columns import map_texts, sanitize_text
from shelfgap.llm.frames import with_struct_fields
from shelfgap.llm.memory import iter_with_memory_release

UNDETERMINED = "und"

# Unrelated profiles have a cosine similarity of about 1 / sqrt(dimensions); this threshold is over four times that.
MIN_SCORE = 0.1

_NGRAM_SIZE = 3
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in ascending order, with a unit-length prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2_000
) -> LanguageModel:
    """Train one prototype per `lang` on the full `text` of all rows, including duplicates.

    Rows with a null `lang` or no letters are ignored, and empty input gives a model with no languages. Prototypes
    are sent to every task, so more than `max_languages` distinct `lang` values raise a ValueError.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError(f"dimensions must be a multiple of 64 from {64 * _NGRAM_SIZE}")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in slice_texts(texts):
                    ngrams = _CharNgrams(texts[row_slice], dimensions)
                    sums[lang] += ngrams.bundle(ngrams.codes.values)
        for lang, vector in sums.items():
            if vector.any():
                yield pa.record_batch(
                    {
                        "lang": [lang] * dimensions,
                        "axis": np.arange(dimensions),
                        "total": vector,
                    }
                )

    labeled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    if labeled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    partial_sums = labeled.mapInArrow(
        lambda batches: iter_with_memory_release(compute_partial_sums(batches)),
        "lang string, axis bigint, total bigint",
    )
    totals = (
        partial_sums.groupBy("lang", "axis")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = totals.sort_by([("lang", "ascending"), ("axis", "ascending")])
    prototypes = totals["total"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    languages = totals["lang"].to_pylist()[::dimensions]
    return LanguageModel(
        languages, prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct column with the predicted language (`lang_pred`) and `score` for the full text.

    `score` is the cosine similarity to that language's prototype, floored at 0. Ties go to the first language.
    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        ngrams = _CharNgrams(texts, model.prototypes.shape[1])
        results = [(UNDETERMINED, 0.0)] * len(texts)
        for row, codes in enumerate(ngrams.codes):
            if len(codes) and model.languages:
                profile = ngrams.bundle(codes).astype(np.float64)
                similarities = model.prototypes @ profile / np.linalg.norm(profile)
                results[row] = model.languages[
                    similarities.argmax()
                ], similarities.max().clip(0, 1)
        return pa.array(
            results, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return map_texts(text, lambda: predict, "lang_pred string, score double")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (see `predict_language`), replacing any existing columns with those names.

    Each row is scored independently from `text`, so duplicates get the same result. Empty input gives empty output.
    """
    return with_struct_fields(docs, predict_language("text", model))


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose text scores above `min_score` for a trained language.

    Null texts and texts without letters are dropped. Cosine similarity grows with text length, so texts of only
    a few words may be dropped too.
    """
    return docs.where(predict_language("text", model)["score"] > min_score)


class _CharNgrams:
    """Character n-grams for a batch of texts, lowercased and with words delimited by single spaces."""

    def __init__(self, texts: pa.Array, dimensions: int):
        letters = _normalize_letters(texts)
        is_present = np.bincount(letters.values) > 0
        alphabet = np.flatnonzero(is_present)
        letter_ids = (np.cumsum(is_present) - 1)[letters.values]

        # Encode each n-gram as an integer with one digit per letter. Drop n-grams that cross a text boundary.
        self._shape = (len(alphabet),) * _NGRAM_SIZE
        codes = np.ravel_multi_index(
            [np.roll(letter_ids, -position) for position in range(_NGRAM_SIZE)],
            self._shape,
        )
        in_bounds = np.ones(len(codes), bool)
        for offset_from_end in range(1, _NGRAM_SIZE):
            in_bounds[
                letters.offsets[1:][letters.sizes >= offset_from_end] - offset_from_end
            ] = False
        self.codes = Ragged(codes, letters.offsets).where(in_bounds)

        # Vectors depend only on the code point, so they are identical across tasks. A set bit represents -1.
        words_per_vector = dimensions // 64
        vectors = splitmix64(
            (alphabet[:, None] * words_per_vector + np.arange(words_per_vector)).astype(
                np.uint64
            )
        )
        self._rotated = [
            np.roll(vectors, position, axis=1) for position in range(_NGRAM_SIZE)
        ]

    def bundle(self, codes: np.ndarray) -> np.ndarray:
        """Return the sum of the vectors of the given n-grams."""
        unique_codes, counts = np.unique(codes, return_counts=True)
        counts = counts.astype(np.min_scalar_type(len(codes)))
        negative_counts = np.zeros(64 * self._rotated[0].shape[1], np.int64)
        for start in range(0, len(unique_codes), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            ngram_vectors = 0
            for vectors, letter_ids in zip(
                self._rotated, np.unravel_index(unique_codes[batch], self._shape)
            ):
                ngram_vectors ^= vectors.take(letter_ids, axis=0)
            negative_counts += np.einsum(
                "g,gd->d",
                counts[batch],
                np.unpackbits(ngram_vectors.view(np.uint8), axis=1),
            )
        return len(codes) - 2 * negative_counts


def _normalize_letters(texts: pa.Array) -> Ragged:
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = Ragged.of_sizes(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
        list(map(len, padded)),
    )
    is_letter = np.strings.isalpha(
        np.arange(code_points.values.max() + 1, dtype="<u4").view("<U1")
    )[code_points.values]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[code_points.offsets[:-1]] = True
    return Ragged(
        np.where(is_letter, code_points.values, ord(" ")), code_points.offsets
    ).where(keep_mask)
