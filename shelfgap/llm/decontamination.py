"""Detect benchmark items in documents, so that a model is not trained on its own test data.

Each item is compared with document windows of the same length, truncated at document boundaries. Windows and items
get 64-bit SimHash fingerprints, a multi-index finds all pairs within a Hamming radius, and each candidate pair is
verified by computing the exact weighted Jaccard similarity of its word shingles.
Case and punctuation are ignored. In scripts written without spaces, each character is treated as a word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from shelfgap.llm.arrays import (
    Ragged,
    normalize_texts,
    splitmix64,
    hash_ngrams,
    hash_alphanumeric_tokens,
    concat_ranges,
    shingles,
    slice_by_size,
)
from shelfgap.llm.columns import map_texts, text_digest, sanitize_text
from shelfgap.llm.frames import temp_column_name
from shelfgap.operators.joins import lookup
from shelfgap.operators.reshape import union_all
from shelfgap.scratch import materialize

SHINGLE_WORDS = 2

# Longer items are fingerprinted in equal segments of at most this many shingles, then verified at full length.
MAX_WINDOW_WIDTH = 63

# Padding between documents. Its SimHash votes cancel in pairs, so a window that crosses a boundary acts as truncated.
_PADDING_HASHES = np.tile(
    np.array([0x5555555555555555, 0xAAAAAAAAAAAAAAAA], np.uint64),
    (MAX_WINDOW_WIDTH + 1) // 2,
)

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

# Weights are fixed-point integers, so prefix sums are exact and identical windows get identical scores.
_WEIGHT_SCALE = 1 << 36

_FLAG_MASK = (1 << 20) - 1
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_BATCH_SIZE = 1 << 18
_CANDIDATE_BATCH_SIZE = 1 << 20
_MATCHES_TYPE = "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
    )
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for contamination detection.

    An item matches a window if their similarity is at least `threshold`, which must be greater than 0.

    Candidates are windows whose SimHash is within `radius` bits of the item's. The default radius is derived from
    the threshold by `compute_hamming_radius`. This finds every verbatim copy, but can miss an edited copy whose
    similarity is near the threshold. With `exhaustive`, candidates come from an inverted index of the items'
    shingles instead, which has no false negatives.

    No item is skipped, but items with fewer than `exact_below_words` words must match word for word, and
    symbol-only items must match character for character.

    The driver and each task hold at most about `index_bytes` of the benchmark, and each task about `table_bytes` of
    Hamming tables. Larger benchmarks are split into shards. Each additional shard requires another pass over the
    corpus, which materializes only its matches.
    """

    threshold: float = 0.6
    radius: int | None = None
    exact_below_words: int = 5
    index_bytes: int = 8 << 20
    table_bytes: int = 32 << 20
    exhaustive: bool = False

    @property
    def hamming_radius(self) -> int:
        """The effective radius: `radius` if set, otherwise derived from `threshold`."""
        return (
            compute_hamming_radius(self.threshold)
            if self.radius is None
            else self.radius
        )


def compute_hamming_radius(threshold: float, confidence: float = 0.99) -> int:
    """Return the Hamming radius that contains a window of similarity `threshold` with probability `confidence`.

    Each bit differs with probability theta / pi, where theta is the angle between the two shingle vectors
    (Charikar, 2002). Recall per item is higher than `confidence`, since neighbouring windows can also match.
    """
    flip_prob = math.acos(min(2 * threshold / (1 + threshold), 1)) / math.pi
    cdf = accumulate(
        math.comb(64, bits) * flip_prob**bits * (1 - flip_prob) ** (64 - bits)
        for bits in range(64)
    )
    return sum(prob < confidence for prob in cdf)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Search the full `text` of each row for the items in `benchmark` (`item_id`, `text`).

    Adds four columns, replacing any existing columns with the same names:

    - `matches`: sorted (item_id, similarity, first_word) for each item's best window; ties go to the earliest.
    - `contaminated`: whether any item matched.
    - `item_ids`: the matched item IDs in ascending order.
    - `similarity`: the highest similarity, or 0 if nothing matched.

    Shingles that occur in many items are down-weighted, so a shared question template is only weak evidence.
    Null or blank texts and items never match, an empty benchmark yields no matches, and duplicate items count once.
    All input rows are preserved, including duplicates and rows with nulls. Empty input returns an empty result.
    """
    return _with_matches(docs, "matches", benchmark, config).withColumns(
        {
            "contaminated": F.size("matches") > 0,
            "item_ids": array_distinct("matches.item_id"),
            "similarity": coalesce(array_max("matches.similarity"), lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    matches_col = temp_column_name()
    return (
        _with_matches(docs, matches_col, benchmark, config)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes = _hash_shingles(_words(texts))
        return Ragged(hashes.values.view(np.int64), hashes.offsets).to_arrow()

    items = benchmark.select(
        col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    items = materialize(
        items.withColumn(
            "shingles", map_texts("text", lambda: hash_texts, "array<bigint>")
        )
    )
    num_shards = _count_passes(items, config)
    shingle_col = explode(array_distinct("shingles")).alias("shingle")
    shared_shingles = (
        items.select(shingle_col).groupBy("shingle").count().where("count > 1")
    )

    def match_shard(shard_id: int) -> Column:
        shard = items.where(
            pmod(xxhash64("item_id", "shingles"), lit(num_shards)) == shard_id
        )
        shard_items = shard.toArrow()
        shingle_counts = shared_shingles.join(
            shard.select(shingle_col), "shingle", "left_semi"
        ).toArrow()
        return map_texts(
            "text",
            lambda: _ContaminationScanner(shard_items, shingle_counts, config),
            _MATCHES_TYPE,
        )

    docs = docs.withColumn(output_col, match_shard(0))
    if num_shards > 1:
        digest_col = temp_column_name()
        extra_col = temp_column_name()
        docs = docs.withColumn(digest_col, text_digest())
        extra_matches = union_all(
            materialize(docs.select(digest_col, explode(match_shard(n))))
            for n in range(1, num_shards)
        )
        docs = lookup(
            docs,
            extra_matches.groupBy(digest_col).agg(collect_set("col").alias(extra_col)),
            digest_col,
        )
        docs = docs.withColumn(
            output_col, coalesce(concat(output_col, extra_col), output_col)
        ).drop(digest_col, extra_col)
    return docs.withColumn(output_col, sort_array(array_distinct(output_col)))


def _count_passes(items: DataFrame, config: ContaminationConfig) -> int:
    index_bytes, num_fingerprints = items.selectExpr(
        "coalesce(sum(8L * (size(shingles) + 1) + octet_length(text)), 0)",
        f"coalesce(sum(ceil(size(shingles) / {MAX_WINDOW_WIDTH})), 0)",
    ).first()
    table_bytes = (
        0 if config.exhaustive else num_fingerprints * _BLOCKS * _BLOCK_VALUES // 8
    )
    return 1 + max(index_bytes // config.index_bytes, table_bytes // config.table_bytes)


def iter_window_simhashes(
    hashes: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width up to `max_width` with the SimHash of every window of that width. Tied bits are set to 1.

    Each of the 64 bits has a counter holding its number of zeros minus half the width. The counters are bit-sliced
    across `planes`, one binary digit per plane, so widening all windows by one takes a few bitwise operations and
    the sign plane is the fingerprint. The yielded array is overwritten on the next iteration.
    """
    ones = np.append(hashes, np.zeros(max_width, np.uint64))
    zeros, buffer = ~ones, np.empty_like(hashes)
    planes = [np.full(len(hashes), ~np.uint64(0))]
    for width in range(1, max_width + 1):
        if len(planes) < width.bit_length():
            planes.append(planes[-1].copy())
        # Odd widths add the new shingle's zero bits; even widths subtract its one bits.
        carry = (zeros if width % 2 else ones)[width - 1 :][: len(hashes)].copy()
        for plane in planes[:-1]:
            if width % 2:
                np.bitwise_and(plane, carry, out=buffer)
                plane ^= carry
                carry, buffer = buffer, carry
            else:
                plane ^= carry
                carry &= plane
        planes[-1] ^= carry
        yield width, planes[-1][: max(len(hashes) - width + 1, 0)]


class HammingIndex:
    """Index for finding all stored fingerprints within `radius` bits of a query.

    Two fingerprints within the radius differ by at most `radius // 4` bits in at least one of their four 16-bit
    blocks. Each block has a table that maps a value to the bitset of fingerprints whose block is within that
    distance of it. This takes 32 KB per fingerprint, regardless of the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        self._tables = np.zeros(
            (_BLOCKS, _BLOCK_VALUES, math.ceil(len(fingerprints) / 8)), np.uint8
        )
        for entry_idx, values in enumerate(_split_into_blocks(fingerprints)):
            for table, value in zip(self._tables, values):
                table[value ^ flip_masks, entry_idx // 8] |= 0x80 >> entry_idx % 8

    def near(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, stored fingerprint index) for each pair within the radius."""
        batch_size = max(_CANDIDATE_BATCH_SIZE // len(self._fingerprints), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            bitsets = np.bitwise_or.reduce(
                [
                    table[values]
                    for table, values in zip(self._tables, _split_into_blocks(batch).T)
                ]
            )
            query_idx, entry_idx = np.unpackbits(bitsets, axis=1).nonzero()
            in_radius = (
                np.bitwise_count(batch[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            yield from zip(
                (start + query_idx[in_radius]).tolist(), entry_idx[in_radius].tolist()
            )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS)


def _simhash(hashes: np.ndarray) -> np.uint64:
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return np.packbits(2 * bit_counts >= len(hashes)).view(np.uint64)[0]


def _min_overlap_weight(weights: np.ndarray, threshold: float) -> int:
    """Return a lower bound on the weight that a matching window shares with an item.

    The bound holds because their union weighs at least as much as the item.
    """
    return int(threshold * weights.sum() * (1 - 1e-12))


def _words(texts: pa.Array) -> Ragged:
    return hash_alphanumeric_tokens(
        normalize_texts(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    )


def _hash_shingles(words: Ragged) -> Ragged:
    raw_shingles = shingles(words, SHINGLE_WORDS)
    return Ragged(splitmix64(raw_shingles.values), raw_shingles.offsets)


class _ExactMatchIndex:
    """Exact-match index for items that are too short for fuzzy matching."""

    def __init__(self, items: pa.Table):
        self._symbols: list[tuple[int | None, str]] = []
        # Word count -> phrase hash -> item IDs.
        self._phrases: dict[int, dict[int, list[int | None]]] = {}
        texts = items["text"].combine_chunks()
        for item_id, text, words in zip(
            items["item_id"].to_pylist(), texts.to_pylist(), _words(texts)
        ):
            if num_words := len(words):
                key = hash_ngrams(Ragged.of_sizes(words, [num_words]), num_words)[-1]
                self._phrases.setdefault(num_words, {}).setdefault(int(key), []).append(
                    item_id
                )
            elif text.strip():
                self._symbols.append((item_id, text.strip()))

    def found_in(
        self, texts: pa.Array, words: Ragged
    ) -> Iterator[tuple[int, int | None, int]]:
        """Yield (document index, item ID, word offset) for the first occurrence of each item in each document."""
        for num_words, phrases in self._phrases.items():
            keys = hash_ngrams(words, num_words)
            ends = np.flatnonzero(np.isin(keys, np.fromiter(phrases, np.uint64)))[::-1]
            first_occurrences = dict(
                zip(
                    zip(words.owners[ends].tolist(), keys[ends].tolist()), ends.tolist()
                )
            )
            for (doc_idx, key), end in first_occurrences.items():
                yield from (
                    (doc_idx, item_id, end - num_words + 1 - words.offsets[doc_idx])
                    for item_id in phrases[key]
                )
        for item_id, symbols in self._symbols:
            for doc_idx in pc.indices_nonzero(
                pc.match_substring(texts, symbols)
            ).to_pylist():
                yield doc_idx, item_id, len(
                    _words(
                        pa.array([texts[doc_idx].as_py().partition(symbols)[0]])
                    ).values
                )


class _ShingleIndex:
    """Inverted shingle index that finds every window able to reach the threshold.

    An item's most frequent shingles, up to half of `_min_overlap_weight`, are assumed to match and are not indexed.
    Otherwise a template's shingles would make every item that uses it a candidate. The remaining overlap must be
    found within a span of the item's length.
    """

    def __init__(self, items: Ragged, weights: Ragged, threshold: float):
        self._sizes = items.sizes
        self._needed = np.empty(len(items), np.int64)
        is_indexed = np.zeros(len(items.values), bool)
        for item_idx, (hashes, item_weights) in enumerate(zip(items, weights)):
            _, positions, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            order = np.argsort(item_weights[positions])
            positions, total_weights = (
                positions[order],
                (item_weights[positions] * counts)[order],
            )
            min_overlap = _min_overlap_weight(item_weights, threshold)
            assumed_shared = (np.cumsum(total_weights) <= min_overlap // 2) & (
                item_weights[positions] < _WEIGHT_SCALE
            )
            self._needed[item_idx] = min_overlap - total_weights[assumed_shared].sum()
            is_indexed[items.offsets[item_idx] + positions[~assumed_shared]] = True
        self._keys = items.where(is_indexed)
        self._owners = items.owners[is_indexed]
        self._weights = weights.values[is_indexed]
        self._flags = np.zeros(_FLAG_MASK + 1, bool)
        self._flags[self._keys.values & _FLAG_MASK] = True

    def candidates(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield ranges of windows to score as (document index, item index, first start, last start).

        Start offsets are relative to the document.
        """
        positions = np.flatnonzero(self._flags[docs.values & _FLAG_MASK])
        positions = positions[np.argsort(docs.values[positions])]
        starts, ends = (
            np.searchsorted(docs.values[positions], self._keys.values, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        for batch in slice_by_size(self._keys.sums(counts), _CANDIDATE_BATCH_SIZE):
            key_idx = np.arange(
                self._keys.offsets[batch.start], self._keys.offsets[batch.stop]
            )
            yield from self._dense_runs(
                docs,
                key_idx.repeat(counts[key_idx]),
                positions[concat_ranges(starts[key_idx], counts[key_idx])],
            )

    def _dense_runs(
        self, docs: Ragged, key_idx: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the ranges of windows that cover a dense hit.

        A hit is dense if the item's hits within one item length, starting from that hit, reach the required weight.
        """
        sort_keys = self._owners[key_idx] * len(docs.values) + positions
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        key_idx = key_idx[order]
        positions = positions[order]
        item_idx = self._owners[key_idx]
        doc_idx = docs.owners[positions]
        span_lengths = np.minimum(
            self._sizes[item_idx], docs.offsets[doc_idx + 1] - positions
        )
        prefix_sums = np.append(0, np.cumsum(self._weights[key_idx]))
        is_dense = (
            prefix_sums[np.searchsorted(sort_keys, sort_keys + span_lengths)]
            - prefix_sums[:-1]
            >= self._needed[item_idx]
        )

        item_idx, doc_idx, offsets = (
            item_idx[is_dense],
            doc_idx[is_dense],
            positions[is_dense] - docs.offsets[doc_idx[is_dense]],
        )
        is_run_start = (np.diff(item_idx, prepend=-1) != 0) | (
            np.diff(doc_idx, prepend=-1) != 0
        )
        is_run_start |= np.diff(offsets, prepend=0) > self._sizes[item_idx]
        for start, end in pairwise([*np.flatnonzero(is_run_start), len(offsets)]):
            yield doc_idx[start], item_idx[start], offsets[start] - self._sizes[
                item_idx[start]
            ] + 1, offsets[end - 1]


class _SimHashIndex:
    """Find windows whose SimHash is near an item's, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    A radius large enough for edited items also admits about one in sixty unrelated windows. Windows are therefore
    prefiltered: one is looked up only if enough of its shingles occur anywhere in the benchmark, which holds for
    every true match.
    """

    def __init__(self, items: Ragged, weights: Ragged, config: ContaminationConfig):
        # Keyed by width: the (item index, offset) of each segment, and the minimum shared shingles needed for a match.
        self._parts: dict[int, list[tuple[int, int]]] = {}
        self._fewest: dict[int, int] = {}
        for item_idx, item_weights in enumerate(weights):
            bounds = np.linspace(
                0,
                len(item_weights),
                math.ceil(len(item_weights) / MAX_WINDOW_WIDTH) + 1,
            ).astype(int)
            for start, end in pairwise(bounds.tolist()):
                width, top_weight_sums = end - start, np.cumsum(
                    np.sort(item_weights[start:end])[::-1]
                )
                min_shingles = 1 + int(
                    np.searchsorted(
                        top_weight_sums,
                        _min_overlap_weight(item_weights[start:end], config.threshold),
                    )
                )
                self._parts.setdefault(width, []).append((item_idx, start))
                self._fewest[width] = min(
                    self._fewest.get(width, min_shingles), min_shingles
                )
        radius = config.hamming_radius
        self._indexes = {
            width: HammingIndex(
                np.array(
                    [_simhash(items[i][start : start + width]) for i, start in segments]
                ),
                radius,
            )
            for width, segments in self._parts.items()
        }
        self._in_benchmark = np.zeros(_FLAG_MASK + 1, np.uint8)
        self._in_benchmark[items.values & _FLAG_MASK] = 1

    def candidates(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield ranges of windows to score, in the same format as `_ShingleIndex.candidates`.

        Each range includes a margin, because a fingerprint changes little as its window slides.
        """
        hashes = np.concatenate(
            [
                _PADDING_HASHES,
                *(chunk for doc in docs for chunk in (doc, _PADDING_HASHES)),
            ]
        )
        doc_starts = docs.offsets + len(_PADDING_HASHES) * np.arange(1, len(docs) + 2)
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            spans = []
            for position, width, item_idx, offset in self._near_windows(
                hashes[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + MAX_WINDOW_WIDTH
                ]
            ):
                doc_idx = (
                    int(np.searchsorted(doc_starts, batch_start + position + width)) - 1
                )
                if doc_idx >= 0:
                    start = batch_start + position - offset - int(doc_starts[doc_idx])
                    spans.append((doc_idx, item_idx, start - width, start + width))
            yield from _merge_overlapping_spans(spans)

    def _near_windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, width, item index, segment offset) for each window within the radius of an item segment."""
        # The uint8 prefix sums overflow, but their differences over a window are still correct.
        prefix_sums = np.cumsum(
            np.append(np.uint8(0), self._in_benchmark[hashes & _FLAG_MASK]),
            dtype=np.uint8,
        )
        starts = {
            width: np.flatnonzero(prefix_sums[width:] - prefix_sums[:-width] >= n)
            for width, n in self._fewest.items()
        }
        window_ends = np.zeros(len(hashes), np.int32)
        for width in sorted(starts):
            window_ends[starts[width]] = starts[width] + width
        covered = np.flatnonzero(
            np.maximum.accumulate(window_ends) > np.arange(len(hashes), dtype=np.int32)
        )
        max_width = max(
            (width for width, positions in starts.items() if len(positions)), default=0
        )
        for width, fingerprints in iter_window_simhashes(hashes[covered], max_width):
            if len(starts.get(width, ())):
                queries = fingerprints[np.searchsorted(covered, starts[width])]
                for query_idx, entry_idx in self._indexes[width].near(queries):
                    yield int(starts[width][query_idx]), width, *self._parts[width][
                        entry_idx
                    ]


def _merge_overlapping_spans(
    spans: list[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping (document index, item index, first, last) spans for the same document and item."""
    merged: list[tuple[int, int, int, int]] = []
    for doc_idx, item_idx, first, last in sorted(spans):
        if merged and merged[-1][:2] == (doc_idx, item_idx) and first <= merged[-1][3]:
            _, _, first, prev_last = merged.pop()
            last = max(last, prev_last)
        merged.append((doc_idx, item_idx, first, last))
    return merged


class _ContaminationScanner:
    def __init__(
        self, items: pa.Table, shingle_counts: pa.Table, config: ContaminationConfig
    ):
        sizes = Ragged.of_lists(items["shingles"]).sizes
        is_short = (sizes <= 1) | (sizes + SHINGLE_WORDS - 1 < config.exact_below_words)
        self._short_items = _ExactMatchIndex(items.filter(is_short))
        items = items.filter(~is_short)
        self._threshold = config.threshold
        self._item_ids = items["item_id"].to_pylist()
        signed_hashes = Ragged.of_lists(items["shingles"])
        self._items = Ragged(
            signed_hashes.values.view(np.uint64), signed_hashes.offsets
        )
        counts = dict(
            zip(
                shingle_counts["shingle"].to_pylist(),
                shingle_counts["count"].to_pylist(),
            )
        )
        weights = _WEIGHT_SCALE / (
            1
            + np.log(
                [counts.get(shingle, 1) for shingle in signed_hashes.values.tolist()]
            )
        )
        self._weights = Ragged(weights.round().astype(np.int64), signed_hashes.offsets)
        if config.exhaustive:
            self._index = _ShingleIndex(self._items, self._weights, config.threshold)
        else:
            self._index = _SimHashIndex(self._items, self._weights, config)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        docs = _hash_shingles(words)
        best_matches: list[dict[int, tuple[float, int]]] = [
            {} for _ in range(len(docs))
        ]
        for doc_idx, item_idx, first, last in self._index.candidates(docs):
            candidate = self._best_window(docs[doc_idx], item_idx, first, last)
            if candidate[0] >= self._threshold:
                best_matches[doc_idx][item_idx] = max(
                    best_matches[doc_idx].get(item_idx, candidate), candidate
                )
        rows = [
            [
                (self._item_ids[item_idx], score, -neg_start)
                for item_idx, (score, neg_start) in matches.items()
            ]
            for matches in best_matches
        ]
        for doc_idx, item_id, first_word in self._short_items.found_in(texts, words):
            rows[doc_idx].append((item_id, 1.0, first_word))
        return pa.array(rows, _MATCHES_ARROW_TYPE)

    def _best_window(
        self, doc: np.ndarray, item_idx: int, first: int, last: int
    ) -> tuple[float, int]:
        """Return (similarity, negated start) for the best window that starts between `first` and `last`, inclusive."""
        hashes = self._items[item_idx]
        weights = self._weights[item_idx]
        size, span_start = len(hashes), max(first, 0)
        span = doc[span_start : last + size]
        starts = np.arange(first, last + 1)
        unique_hashes, positions, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        codes = np.searchsorted(unique_hashes, span) % len(unique_hashes)
        in_item = unique_hashes[codes] == span
        span_weights = np.where(in_item, weights[positions[codes]], _WEIGHT_SCALE)

        # If the item contains a shingle n times, a hit only counts in windows that start after its n-th previous occurrence.
        hits = np.flatnonzero(in_item)
        hits = hits[np.argsort(codes[hits], kind="stable")]
        prev_idx = np.arange(len(hits)) - counts[codes[hits]]
        prev_hits = hits[np.maximum(prev_idx, 0)]
        is_repeat = (
            (prev_idx >= 0)
            & (codes[prev_hits] == codes[hits])
            & (prev_hits > hits - size)
        )
        deltas = np.zeros(len(starts) + 1, np.int64)
        for bounds, sign in (
            (np.where(is_repeat, prev_hits, hits - size), 1),
            (hits, -1),
        ):
            np.add.at(
                deltas,
                np.searchsorted(starts, span_start + bounds, "right"),
                sign * span_weights[hits],
            )
        overlap = np.cumsum(deltas[:-1])

        prefix_sums = np.append(0, np.cumsum(span_weights))
        window_weights = prefix_sums.take(
            starts - span_start + size, mode="clip"
        ) - prefix_sums.take(starts - span_start, mode="clip")
        similarities = overlap / (weights.sum() + window_weights - overlap)
        return float(similarities.max()), -max(int(starts[similarities.argmax()]), 0)
