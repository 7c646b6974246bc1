"""Group rare spelling variants under more frequent words at edit distance one.

An insertion or deletion changes one of a word's letter counts by one, and a substitution changes two. The
count vectors of neighbouring words are therefore within a squared distance of two, and one matrix product
computes those distances for a whole block. Candidate pairs are then verified character by character.

A block contains words of two consecutive lengths. A single edit leaves either the first or the second half of
the shorter word intact, so adding that half to the blocking key loses no pairs. Small blocks are hashed
together into bands, and a band that is too large for one task is split into tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from shelfgap.llm.arrays import Ragged, segment_positions
from shelfgap.llm.columns import ascii_lower, sanitize_text
from shelfgap.llm.frames import materialize_with_cleanup
from shelfgap.operators.joins import lookup
from shelfgap.scratch import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
TILE_LETTERS = 1 << 19

# Letters are hashed into this many count-vector columns. Collisions only add candidates and never drop a true pair.
_COUNT_COLUMNS = 32
_STRIP_WORDS, _PANEL_WORDS = 128, 4096


def extract_words(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `LETTER_PATTERN` characters.

    Only A-Z are lowercased. Null or empty text yields no words, duplicate rows yield duplicate words, and
    other columns are ignored.
    """
    tokens = regexp_extract_all(
        sanitize_text(), lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    token = col("run")
    # The built-in `lower` is much faster but also changes non-ASCII letters, so use it only for ASCII tokens.
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        ascii_lower(token)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    ratio: float = 2,
    tile_letters: int = TILE_LETTERS,
) -> DataFrame:
    """Return one row per `word` that has at least `min_length` code points and occurs at least `min_count` times.

    - `n`: the word's frequency. `n_near`: the number of neighbours (one code point inserted, deleted or substituted).
    - `form` and `form_n`: the most frequent neighbour (ties broken by code point order) and its frequency. Both
      are null unless that frequency is at least `ratio` times `n`.
    - `root`: the end of the chain of `form` links, or the word itself if it has no `form`.

    Null words are dropped, duplicate rows are all counted and other columns are ignored. Empty input yields
    empty output. `tile_letters` bounds per-task memory and does not affect the result.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError("ratio must be above 1 and min_length positive")

    def build_groups() -> DataFrame:
        words_df = occurrences.select("word").where(F.length("word") >= min_length)
        vocabulary = materialize(
            words_df.groupBy("word")
            .agg(count("*").alias("n"))
            .where(col("n") >= min_count)
        )
        neighbours_df = (
            _neighbours(vocabulary, tile_letters)
            .groupBy("word", "n")
            .agg(
                F.sum("n_near").alias("n_near"),
                expr("min(struct(-best_n, best, best_n)) AS top"),
            )
        )
        has_form = col("top.best_n") >= ratio * col("n")
        form_cols = {
            "form": when(has_form, col("top.best")),
            "form_n": when(has_form, col("top.best_n")),
        }
        forms_df = materialize(neighbours_df.withColumns(form_cols).drop("top"))
        with_roots_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
        return with_roots_df.selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )

    return materialize_with_cleanup(occurrences.sparkSession, build_groups)


def _neighbours(vocabulary: DataFrame, tile_letters: int) -> DataFrame:
    """Return each word's neighbour count per tile, with its `best` neighbour and that word's frequency (0 if none)."""
    blocks_df = (
        vocabulary.withColumn(
            "size", expr("explode(array(length(word), length(word) - 1))")
        )
        .withColumn("by_tail", expr("explode(array(false, true))"))
        .withColumn(
            "half",
            expr("if(by_tail, right(word, size - size div 2), left(word, size div 2))"),
        )
        .select(
            "word",
            "n",
            "size",
            "by_tail",
            xxhash64("size", "by_tail", "half").alias("block"),
        )
    )
    total_letters = F.sum(F.length("word"))
    # Bands average a quarter of a tile, so only those with a skewed block need splitting.
    n_bands = 1 + 4 * (blocks_df.agg(total_letters).first()[0] or 0) // tile_letters
    blocks_df = blocks_df.withColumn("band", pmod("block", lit(n_bands)))
    skewed_bands_df = materialize(
        blocks_df.groupBy("band")
        .agg(ceil(total_letters / tile_letters).alias("parts"))
        .where("parts > 1")
    )
    tiles_df = (
        lookup(blocks_df, skewed_bands_df, "band")
        .withColumn("parts", expr("coalesce(parts, 1)"))
        .withColumn("part", expr("pmod(xxhash64(word), parts)"))
        .withColumn("other", expr("explode(sequence(0, parts - 1))"))
        .selectExpr(
            *blocks_df.columns,
            "part",
            "least(part, other) AS first_part",
            "greatest(part, other) AS last_part",
        )
    )
    return tiles_df.groupBy("band", "first_part", "last_part").applyInArrow(
        _find_tile_neighbours,
        "word string, n bigint, n_near bigint, best string, best_n bigint",
    )


def _find_tile_neighbours(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    size, block, by_tail, part = (
        tile[name].to_numpy() for name in ("size", "block", "by_tail", "part")
    )
    words = tile["word"].combine_chunks()
    # Word ids follow the sort order, so the best neighbour is the one with the lowest id.
    word_ids = words.dictionary_encode().indices.to_numpy()
    unique_words = tile.select(["word", "n"]).take(
        np.unique(word_ids, return_index=True)[1]
    )
    n_near = np.zeros(len(unique_words), np.int64)
    best_ids = np.full(len(unique_words), len(unique_words))

    is_cross_part = tile["first_part"][0] != tile["last_part"][0]
    for length in np.unique(size).tolist():
        rows = np.flatnonzero(size == length)
        rows = rows[np.argsort(block[rows])]
        for a, b in _find_one_edit_pairs(
            _to_code_points(words.take(rows)), length, block[rows], by_tail[rows]
        ):
            belongs_to_tile = (part[rows[a]] != part[rows[b]]) == is_cross_part
            pair_ids = word_ids[
                rows[np.stack([a[belongs_to_tile], b[belongs_to_tile]])]
            ]
            np.add.at(n_near, pair_ids.ravel(), 1)
            np.minimum.at(best_ids, pair_ids.ravel(), pair_ids[::-1].ravel())

    best_neighbours = unique_words.take(pa.array(best_ids, mask=n_near == 0))
    columns = [
        *unique_words.columns,
        n_near,
        best_neighbours["word"],
        best_neighbours["n"].fill_null(0),
    ]
    return pa.table(columns, ["word", "n", "n_near", "best", "best_n"])


def _find_one_edit_pairs(
    words: Ragged, size: int, block: np.ndarray, by_tail: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs at edit distance one among words of length `size` or `size + 1`, which must be sorted by block.

    To avoid duplicates, a pair that shares both halves is emitted only from the block of its first half.
    """
    forward_chars, reversed_chars = np.full((2, len(words), size + 1), -1, np.int32)
    word_idx = words.owners
    char_idx = segment_positions(words.sizes)
    forward_chars[word_idx, char_idx] = reversed_chars[
        word_idx, words.sizes[word_idx] - 1 - char_idx
    ] = words.values
    is_longer = words.sizes > size

    for a, b in find_candidate_pairs(words, block, np.flatnonzero(~is_longer)):
        dedup_mask = is_longer[b] | (a < b)
        a, b = a[dedup_mask], b[dedup_mask]
        prefix_len, suffix_len = (
            (chars[a] != chars[b]).argmax(axis=1)
            for chars in (forward_chars, reversed_chars)
        )
        is_one_edit = prefix_len + suffix_len >= size + is_longer[b] - 1
        yield np.stack([a, b])[
            :, is_one_edit & ~(by_tail[a] & (prefix_len >= size // 2))
        ]


def find_candidate_pairs(
    words: Ragged, block: np.ndarray, probes: np.ndarray
) -> Iterator[np.ndarray]:
    """Pair each probe with the words in its block whose letter-count vectors are within a squared distance of two.

    `block` must be sorted, so that each strip of probes is only multiplied with one contiguous range of words.
    """
    flat_indices = words.owners * _COUNT_COLUMNS + words.values % _COUNT_COLUMNS
    counts = np.bincount(flat_indices, minlength=len(words) * _COUNT_COLUMNS).reshape(
        -1, _COUNT_COLUMNS
    )
    # float32 is exact as long as the squared norms stay below 2^24.
    counts = counts.astype(np.float32 if words.sizes.max() < 2048 else np.float64)
    half_sq_norms = (counts * counts).sum(axis=1) / 2

    for strip_start in range(0, len(probes), _STRIP_WORDS):
        strip = probes[strip_start : strip_start + _STRIP_WORDS]
        start = np.searchsorted(block, block[strip[0]])
        end = np.searchsorted(block, block[strip[-1]], "right")
        for panel_start in range(start, end, _PANEL_WORDS):
            panel = slice(panel_start, min(panel_start + _PANEL_WORDS, end))
            gram = counts[strip] @ counts[panel].T
            a, b = np.divmod(
                np.flatnonzero(
                    gram - half_sq_norms[panel] >= half_sq_norms[strip, None] - 1
                ),
                gram.shape[1],
            )
            yield np.stack([strip[a], panel_start + b])[
                :, block[strip[a]] == block[panel_start + b]
            ]


def _to_code_points(words: pa.Array) -> Ragged:
    utf32 = "".join(words.to_pylist()).encode("utf-32-le")
    return Ragged.of_sizes(
        np.frombuffer(utf32, "<i4"), pc.utf8_length(words).to_numpy()
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a `form`, using pointer jumping.

    Frequencies increase along a chain, so there are no cycles. Each iteration halves the remaining chain length.
    """
    links_df = forms_df.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = materialize(
            links_df.join(
                links_df.selectExpr("word AS root", "root AS further"), "root", "left"
            )
        )
        links_df = next_hop_df.selectExpr("word", "coalesce(further, root) AS root")
        if next_hop_df.where("further IS NOT NULL").isEmpty():
            return links_df
