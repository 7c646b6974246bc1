"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given an incidence matrix with one row per document and one column per shingle, the product with its
transpose holds all intersection sizes. Most of that product can be pruned:

1. Columns with a single entry are dropped, as are rows left with too few entries to meet the threshold.
2. Identical rows are deduplicated before the multiplication.
3. The remaining rows are partitioned into blocks of bounded size. A row probes a block only if they share one
   of their rarest shingles and pass the size bounds (prefix and positional filtering; Xiao, Wang, Lin and Yu, 2008).
4. Each task multiplies one block with a bounded batch of its probe rows. It emits a spanning forest and link
   counts instead of pairs, so a large near-duplicate group is spread over many tasks and produces few rows.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from shelfgap.functions.columns import quoted
from shelfgap.llm.arrays import Ragged, shingles
from shelfgap.llm.frames import materialize_with_cleanup, temp_column_name
from shelfgap.llm.overlaps import label_connected_components, count_overlaps
from shelfgap.llm.word_blocks import (
    WordBlock,
    aggregate_corpus_counts,
    map_blocks_with_counts,
    build_word_blocks,
)
from shelfgap.operators.components import connected_components
from shelfgap.operators.joins import lookup
from shelfgap.scratch import materialize

_ROW_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "anchor": pa.int64(),
    }
    | {"prefix": pa.list_(pa.int64()), "shared": pa.binary()}
)
_ROW_SCHEMA = "doc_id bigint, size bigint, digest binary, anchor bigint, prefix array<bigint>, shared binary"


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for the exact Jaccard self-join.

    Two documents are linked when the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `percent` percent. A block holds up to roughly `block_entries` entries, with each row counted as at least
    `row_entries`. These last two settings bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    block_entries: int = 1 << 18
    row_entries: int = 1 << 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")


def find_similarity_groups(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig(), count_links: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and, with `count_links`, `n_links` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component, and `n_links` is the number of other
    directly linked rows. Counting links requires comparing all pairs of distinct texts in a near-duplicate group.
    Otherwise, rows already known to be connected are skipped, and the cost is linear in the group size.

    Texts are tokenized by `hash_whitespace_tokens`, and a text shorter than a shingle yields one shingle. A null
    or wordless text has no shingles and no links. Duplicate rows link to each other. Rows with a null `doc_id`
    are matched too, but `component_id` is null only if every id in the component is null. Other columns are
    ignored, and empty input gives empty output.
    """

    def build_groups() -> DataFrame:
        rows = _build_incidence_rows(docs, rule)
        candidates = rows.where("digest IS NOT NULL")
        matrix = _build_block_matrix(candidates, rule)
        links = (
            _find_all_links(matrix, rule)
            if count_links
            else _find_spanning_links(matrix, rule)
        )

        distinct_sets = _with_component(
            matrix.select("row", "digest", "copies", "first_id"), links
        )
        distinct_sets = distinct_sets.join(
            links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
        distinct_sets = materialize(
            distinct_sets.withColumn("n_links", expr("coalesce(links, 0) + copies - 1"))
        )
        component_ids = distinct_sets.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labeled = lookup(
            candidates,
            lookup(distinct_sets.drop("row"), component_ids, "component"),
            "digest",
        )
        singletons = rows.where("digest IS NULL").selectExpr(
            "doc_id", "size", "doc_id AS component_id", "0L AS n_links"
        )
        return singletons.union(labeled.select(singletons.columns)).withColumnRenamed(
            "size", "n_shingles"
        )

    groups = materialize_with_cleanup(docs.sparkSession, build_groups)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept, with a hash of the other columns as
    the tiebreaker. Rows with a null id are always kept.
    """
    groups = find_similarity_groups(docs, rule).where("doc_id IS NOT NULL")
    id_flags = groups.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) AS stays"), expr("count(*) > 1 AS repeats")
    )
    # Only these ids need deduplication, so the remaining texts are never sorted.
    affected_ids = materialize(id_flags.where("repeats OR NOT stays"))
    window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), xxhash64(to_json(struct("*")))
    )
    rank_col = temp_column_name()
    duplicates = docs.join(
        materialize(affected_ids.where("stays")), "doc_id", "left_semi"
    )
    deduplicated = (
        duplicates.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    return (
        docs.join(affected_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .select(*map(quoted, docs.columns))
    )


def _build_incidence_rows(docs: DataFrame, rule: JaccardConfig) -> DataFrame:
    blocks = build_word_blocks(docs, lit(0))
    frequencies = aggregate_corpus_counts(
        blocks, partial(_count_document_frequencies, rule)
    )
    rows = map_blocks_with_counts(
        blocks, [frequencies], partial(_build_prefix_filtered_rows, rule), _ROW_SCHEMA
    )
    return materialize(rows.withColumn("row", monotonically_increasing_id()))


def _build_shingle_sets(rule: JaccardConfig, block: WordBlock) -> Ragged:
    return shingles(block.words, rule.shingle_words).counted()[0]


def _count_document_frequencies(
    rule: JaccardConfig, block: WordBlock
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        _build_shingle_sets(rule, block).values, return_counts=True
    )
    return keys, counts[None, :]


def _build_prefix_filtered_rows(
    rule: JaccardConfig, block: WordBlock, totals: list[np.ndarray]
) -> pa.Table:
    """Return each document's `size` and, if it could match another document, its incidence matrix row.

    `shared` lists the shingles that also occur in other documents, rarest first. Any match must contain a shingle
    from `prefix`. Near-duplicates are likely to have the same `anchor`, and identical sets have the same `digest`.
    """
    sets = _build_shingle_sets(rule, block)
    frequencies = Ragged(
        totals[0][np.unique(sets.values, return_inverse=True)[1]], sets.offsets
    )
    shared_sizes = frequencies.where(frequencies.values > 1).sizes
    prefix_sizes = shared_sizes - (-(-sets.sizes * rule.percent // 100)).clip(min=1) + 1

    rows = [
        {"doc_id": doc_id, "size": size}
        for doc_id, size in zip(block.doc_ids.to_pylist(), sets.sizes.tolist())
    ]
    for doc_idx in np.flatnonzero(prefix_sizes > 0):
        shared = sets[doc_idx][
            np.argsort(frequencies[doc_idx], kind="stable")[-shared_sizes[doc_idx] :]
        ].view(np.int64)
        rows[doc_idx] |= {
            "digest": hashlib.blake2b(sets[doc_idx].tobytes(), digest_size=16).digest(),
            "anchor": shared.min(),
            "prefix": shared[: prefix_sizes[doc_idx]],
            "shared": shared.tobytes(),
        }
    return pa.Table.from_pylist(rows, _ROW_ARROW_SCHEMA)


def _build_block_matrix(candidates: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return one row per distinct shingle set, with its number of `copies` and its assigned `block`.

    Rows with the same anchor hash to the same band, and a band too large for one block is salted across several.
    """
    distinct_sets = candidates.groupBy("digest", "size", "anchor").agg(
        F.min("row").alias("row"),
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("weight", greatest("size", lit(rule.row_entries)))
    )
    num_bands = (
        1
        + 4 * (distinct_sets.agg(F.sum("weight")).first()[0] or 0) // rule.block_entries
    )
    banded = distinct_sets.withColumn("band", pmod(xxhash64("anchor"), lit(num_bands)))
    salted = lookup(banded, _count_salt_buckets(banded, "band", rule), "band")
    blocked = salted.withColumn("block", col("band") + num_bands * _salt("band"))
    return materialize(
        blocked.join(candidates.select("row", "prefix", "shared"), "row")
    )


def _count_salt_buckets(df: DataFrame, key: str, rule: JaccardConfig) -> DataFrame:
    return df.groupBy(key).agg(
        ceil(F.sum("weight") / rule.block_entries).alias("parts")
    )


def _salt(key: str) -> Column:
    return pmod(xxhash64("row", key), "parts")


def _find_all_links(matrix: DataFrame, rule: JaccardConfig) -> DataFrame:
    return _compare_blocks(
        matrix,
        _find_candidate_blocks(matrix.withColumn("rank", struct("block", "row")), rule),
        rule,
    )


def _find_spanning_links(matrix: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Find enough links to span every connected component.

    In the first pass, only the first row of each prefix shingle probes the blocks containing that shingle, which
    connects most of a group. In the second, a row probes only blocks where it may match a row of a larger component.
    """
    shingle_blocks = (
        _build_prefix_postings(matrix, rule)
        .groupBy("shingle", col("block").alias("host"))
        .agg(F.min("row").alias("first"))
    )
    seed_probes = lookup(
        shingle_blocks,
        shingle_blocks.groupBy("shingle").agg(F.min("first").alias("row")),
        "shingle",
    )
    seed_links = _compare_blocks(
        matrix, seed_probes.select("row", "host").distinct(), rule
    )

    components = materialize(_with_component(matrix.select("row"), seed_links))
    component_sizes = lookup(
        components, components.groupBy("component").count(), "component"
    )
    ranked = matrix.join(
        component_sizes.select("row", struct("count", "component").alias("rank")), "row"
    )
    return seed_links.union(
        _compare_blocks(matrix, _find_candidate_blocks(ranked, rule), rule)
    )


def _build_prefix_postings(matrix: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Explode each row's prefix into one posting per shingle.

    `reach` is the largest set size that can still match if this is the first shingle the two sets share.
    """
    postings = matrix.drop("shared").selectExpr(
        "*", "size(prefix) AS places", "posexplode(prefix) AS (place, shingle)"
    )
    max_overlap_sql = f"(size * {rule.percent} + 99) div 100 + places - place - 1"
    max_match_size_sql = (
        f"({100 + rule.percent} * ({max_overlap_sql})) div {rule.percent} - size"
    )
    return postings.drop("prefix").withColumn("reach", expr(max_match_size_sql))


def _find_candidate_blocks(ranked: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Return the blocks (`host`) in which each `row` may have a match of higher `rank`."""
    postings = _build_prefix_postings(ranked, rule)
    block_bounds = postings.groupBy("shingle", col("block").alias("host")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max("rank").alias("top_rank"),
    )
    candidates = postings.join(block_bounds, "shingle").where(
        "rank < top_rank AND reach >= least_size AND most_reach >= size"
    )
    return candidates.select("row", "host").distinct()


def _compare_blocks(
    matrix: DataFrame, probes: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Compare probe rows with their target blocks, returning each linked `row`'s `root` and `links` count per tile."""
    probes = materialize(probes.join(matrix.select("row", "weight"), "row"))
    batch_counts = _count_salt_buckets(probes, "host", rule)
    entries = matrix.select("row", "block", "size", "copies", "shared")
    probe_rows = (
        lookup(probes, batch_counts, "host")
        .select("row", "host", _salt("host").alias("batch"))
        .join(entries, "row")
    )
    block_rows = entries.join(batch_counts, col("block") == col("host")).selectExpr(
        *entries.columns, "host", "explode(sequence(0L, parts - 1)) AS batch"
    )
    tiles = probe_rows.withColumn("visits", lit(True)).unionByName(
        block_rows.withColumn("visits", lit(False))
    )

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(rule, tile)

    return materialize(
        tiles.groupBy("host", "batch").applyInArrow(
            compute_links, "row bigint, root bigint, links bigint"
        )
    )


def _compute_tile_links(rule: JaccardConfig, tile: pa.Table) -> pa.Table:
    row, block, size, copies, is_probe = (
        tile[name].to_numpy() for name in ("row", "block", "size", "copies", "visits")
    )
    probe_idx = np.flatnonzero(is_probe)
    block_idx = np.flatnonzero(~is_probe)
    overlaps = count_overlaps(
        _decode_shingles(tile["shared"].take(probe_idx)),
        _decode_shingles(tile["shared"].take(block_idx)),
    )
    src, dst = np.nonzero(
        (100 + rule.percent) * overlaps
        >= rule.percent * np.add.outer(size[probe_idx], size[block_idx])
    )
    src, dst = probe_idx[src], block_idx[dst]

    # Within a block, each pair appears twice and each row matches itself. Count pairs once and skip self-matches.
    is_counted = (block[src] != block[dst]) | (row[src] < row[dst])
    row_ids, node = np.unique(row, return_inverse=True)
    link_counts = np.bincount(
        node[src], copies[dst] * is_counted, len(row_ids)
    ) + np.bincount(node[dst], copies[src] * is_counted, len(row_ids))
    roots = row_ids[label_connected_components(len(row_ids), node[src], node[dst])]
    return pa.table(
        {"row": row_ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter((roots != row_ids) | (link_counts > 0))


def _decode_shingles(encoded: pa.ChunkedArray) -> Ragged:
    raw = Ragged.of_bytes(encoded.combine_chunks())
    return Ragged(raw.values.view(np.int64), raw.offsets // 8)


def _with_component(df: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(
        links.selectExpr("row AS a", "root AS b")
    ).withColumnRenamed("node", "row")
    return df.join(components, "row", "left").withColumn(
        "component", coalesce("component", "row")
    )
