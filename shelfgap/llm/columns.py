"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from shelfgap.llm.arrays import slice_texts
from shelfgap.llm.memory import iter_with_memory_release


def sanitize_text(column: Column | str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(column: Column | str = "text") -> Column:
    """Compute a 16-byte content hash to identify a text when IDs may be null or duplicated."""
    return unhex(substring(sha2(sanitize_text(column), 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it for each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def integer_sequence(start: int, count: Column) -> Column:
    """Return `count` consecutive integers from `start`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(start), count + (start - 1))).otherwise(
        array().cast("array<int>")
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of doubles, passed to Spark as a single string instead of one literal per element."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def map_texts(
    text: Column | str,
    fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply an Arrow function to size-bounded slices of whole texts. Each task calls `fn_factory` once to build it."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform_fn = fn_factory()
        for texts in batches:
            for row_slice in slice_texts(texts):
                yield transform_fn(texts[row_slice])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_with_memory_release(transform_batches(batches))

    return arrow_udf(run, result_type)(sanitize_text(text))
