"""Near-duplicate detection with min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation of the shingles yields two signature values, the minimum and the maximum. Two sets agree on each
with a probability equal to their Jaccard similarity, so a signature needs half as many permutations as MinHash.
Texts that agree on a whole band share an LSH bucket, and only these candidates are verified on their full sets:

1. Exact duplicates are collapsed into one node.
2. Each candidate is compared with the most central text it shares a bucket with. This resolves a group of
   near-duplicates in time linear in its size.
3. In buckets that still span several groups, texts outside the largest group are compared with all the others.

Comparisons run in tiles of bounded size, which emit a spanning forest instead of pairs. Bucket sizes are not capped.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
)

from shelfgap.llm.arrays import Ragged, splitmix64, shingles, hash_whitespace_tokens
from shelfgap.llm.columns import map_texts, text_digest, sanitize_text
from shelfgap.llm.frames import materialize_with_cleanup
from shelfgap.llm.overlaps import label_connected_components, count_overlaps
from shelfgap.operators.components import connected_components
from shelfgap.operators.joins import lookup
from shelfgap.scratch import materialize


@dataclass(frozen=True)
class MinMaxHashConfig:
    """Settings for min-max hash near-duplicate detection.

    Two documents are linked when the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `percent` percent. Signatures have enough bands of `band_values` values to keep the false negative rate at or
    below `miss_rate` at the threshold; it is far lower for more similar pairs. Each side of a tile holds about
    `tile_entries` shingles, with each text counted as at least `row_entries`; these two only bound task memory.
    """

    shingle_words: int = 5
    percent: int = 75
    band_values: int = 6
    miss_rate: float = 1e-6
    tile_entries: int = 1 << 18
    row_entries: int = 1 << 8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_values) < 1 or not (
            0 < self.percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "sizes must be positive, percent from 1 to 100 and miss_rate between 0 and 1"
            )

    @property
    def permutations(self) -> int:
        """The number of permutations needed. Every `band_values` of them give one band of minima and one of maxima."""
        band_miss_rate = max(
            1 - (self.percent / 100) ** self.band_values, self.miss_rate
        )
        return self.band_values * math.ceil(
            math.log(self.miss_rate, band_miss_rate) / 2
        )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the hashes of each text's distinct shingles."""
        return shingles(hash_whitespace_tokens(texts), self.shingle_words).counted()[0]


def compute_signatures(sets: Ragged, num_permutations: int) -> np.ndarray:
    """Return one signature per set: its minimum under each permutation, then its maxima. Empty sets get zeros."""
    # Multiplying by an odd number is a permutation of the 32-bit integers.
    multipliers = splitmix64(np.arange(num_permutations, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    hashes = splitmix64(sets.values).astype(np.uint32)
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.offsets[non_empty]
    permuted = np.empty_like(hashes)
    min_max = np.zeros((2, num_permutations, len(sets)), np.uint32)
    for i, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        min_max[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        min_max[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return min_max.reshape(2 * num_permutations, -1).T


def hash_bands(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Return a 64-bit bucket key for each band of each signature, hashed from the band's index and values."""
    keys = np.arange(signatures.shape[1] // band_size, dtype=np.uint64)
    for position in range(band_size):
        keys = splitmix64(keys) + signatures[:, position::band_size]
    return keys.astype(np.int64)


def find_duplicate_groups(
    docs: DataFrame, config: MinMaxHashConfig = MinMaxHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component, and `kept` is true if that is the row's id.

    Texts are tokenized by `hash_whitespace_tokens`, and a text shorter than a shingle yields one shingle. A null
    or wordless text has no shingles and no links. Duplicate rows get the same result. Rows with a null `doc_id`
    are matched too, but are kept only if every id in their component is null. Other columns are ignored, and
    empty input gives empty output.
    """

    def compute_buckets(texts: pa.Array) -> pa.Array:
        sets = config.sets(texts)
        keys = hash_bands(
            compute_signatures(sets, config.permutations), config.band_values
        )
        buckets = Ragged.of_sizes(
            keys.ravel(), np.full(len(sets), keys.shape[1])
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [pa.array(sets.sizes), buckets], ["size", "buckets"]
        )

    def build_groups() -> DataFrame:
        signature = map_texts(
            "text", lambda: compute_buckets, "size bigint, buckets array<bigint>"
        )
        rows = docs.select(
            col("doc_id").cast("bigint"),
            text_digest().alias("digest"),
            signature.alias("signed"),
        )
        rows = materialize(rows.select("doc_id", "digest", "signed.*"))
        distinct_texts = (
            rows.where("size > 0")
            .groupBy("digest", "size", "buckets")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        )
        distinct_texts = materialize(
            distinct_texts.withColumn("node", monotonically_increasing_id())
        )

        components = connected_components(
            _find_duplicate_edges(docs, distinct_texts, config)
        )
        duplicates = distinct_texts.join(components, "node", "left").where(
            "copies > 1 OR component IS NOT NULL"
        )
        duplicates = materialize(
            duplicates.selectExpr(
                "digest", "first_id", "coalesce(component, node) AS component"
            )
        )
        component_ids = duplicates.groupBy("component").agg(
            F.min("first_id").alias("name")
        )
        labeled = lookup(
            rows,
            lookup(duplicates, component_ids, "component").select("digest", "name"),
            "digest",
        )
        return labeled.withColumn(
            "component_id", coalesce("name", "doc_id")
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "component_id",
            "doc_id <=> component_id AS kept",
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def _find_duplicate_edges(
    docs: DataFrame, distinct_texts: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Return enough edges (`a`, `b`) between the nodes of `distinct_texts` to connect all matching candidates."""
    bucket_entries = distinct_texts.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        bucket_entries.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .where("crowd > 1")
    )
    members = materialize(bucket_entries.join(bucket_sizes, "bucket"))
    candidates = (
        members.groupBy("node")
        .agg(F.sum("crowd").alias("centrality"))
        .join(distinct_texts, "node")
    )
    candidates = materialize(
        candidates.select("node", "digest", "first_id", "centrality")
    )
    sets = _compute_candidate_shingles(docs, candidates, config)

    ranked = members.join(
        candidates.selectExpr("node", "struct(centrality, node) AS rank"), "node"
    )
    bucket_centers = lookup(
        members, ranked.groupBy("bucket").agg(F.max("rank").alias("rank")), "bucket"
    )
    assignments = materialize(
        bucket_centers.groupBy("node")
        .agg(expr("max(rank).node AS circle"))
        .where("node != circle")
    )
    star_edges = _verify_candidates(
        assignments.selectExpr("circle AS node", "circle").distinct(),
        assignments,
        sets,
        config,
    )

    unresolved = _find_unresolved_members(members, star_edges)
    return star_edges.union(
        _verify_candidates(unresolved.where("star != circle"), unresolved, sets, config)
    )


def _compute_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Recompute `shingles` for the candidates, which is cheaper than storing every document's shingle set."""

    def encode_shingles(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in config.sets(texts)], pa.binary())

    texts = docs.select(
        col("doc_id").cast("bigint"),
        text_digest().alias("digest"),
        sanitize_text().alias("text"),
    )
    # The candidate set grows with the corpus, so never broadcast it.
    candidate_texts = (
        texts.join(candidates.hint("shuffle_hash"), "digest")
        .where("doc_id <=> first_id")
        .select("node", "text")
    )
    sets = candidate_texts.dropDuplicates(["node"]).withColumn(
        "shingles", map_texts("text", lambda: encode_shingles, "binary")
    )
    weight = greatest(expr("length(shingles) div 8"), lit(config.row_entries))
    return materialize(sets.select("node", "shingles", weight.alias("weight")))


def _find_unresolved_members(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Return `node`, its cluster (`star`) and its comparison group (`circle`) for buckets that span several clusters.

    Buckets with the same largest cluster form one comparison group, so texts sharing many buckets are compared once.
    """
    labeled = members.join(star_edges.selectExpr("a AS node", "b"), "node", "left")
    labeled = labeled.selectExpr("bucket", "node", "coalesce(b, node) AS star")
    by_bucket = labeled.groupBy("bucket", "star").count().groupBy("bucket")
    bucket_stats = by_bucket.agg(
        count("*").alias("stars"), expr("max(struct(count, star)).star AS circle")
    )
    unresolved = lookup(labeled, bucket_stats.where("stars > 1"), "bucket", "inner")
    return materialize(unresolved.select("node", "star", "circle").distinct())


def _verify_candidates(
    probes: DataFrame, targets: DataFrame, sets: DataFrame, config: MinMaxHashConfig
) -> DataFrame:
    """Compare `probes` with `targets` within each `circle`, returning edges from a node `a` to a connected probe `b`."""
    members = probes.selectExpr("circle", "node", "true AS is_probe").union(
        targets.selectExpr("circle", "node", "false")
    )
    grid_shapes = (
        members.join(sets.select("node", "weight"), "node")
        .groupBy("circle")
        .agg(
            expr(
                f"ceil(sum(if(is_probe, weight, 0)) / {config.tile_entries}) AS height"
            ),
            expr(
                f"ceil(sum(if(is_probe, 0, weight)) / {config.tile_entries}) AS width"
            ),
        )
    )
    salt = expr("pmod(xxhash64(node), if(is_probe, height, width))")
    replica_index = expr("explode(sequence(0, if(is_probe, width, height) - 1))")
    replicated = (
        lookup(members, grid_shapes, "circle")
        .join(sets, "node")
        .withColumn("own", salt)
        .withColumn("across", replica_index)
    )
    tiles = replicated.selectExpr(
        "circle",
        "if(is_probe, own * width + across, across * width + own) AS tile",
        "node",
        "is_probe",
        "shingles",
    )

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        return _build_tile_spanning_forest(tile, config.percent)

    return materialize(
        tiles.groupBy("circle", "tile").applyInArrow(
            build_spanning_forest, "a bigint, b bigint"
        )
    )


def _build_tile_spanning_forest(tile: pa.Table, threshold_percent: int) -> pa.Table:
    # Sort probes first so that the root (lowest row index) of each linked component is a probe.
    tile = tile.sort_by([("is_probe", "descending")])
    nodes = tile["node"].to_numpy()
    num_probes = tile["is_probe"].to_numpy().sum()
    encoded = tile["shingles"].combine_chunks()
    left = _decode_shingles(encoded[:num_probes])
    right = _decode_shingles(encoded[num_probes:])
    src, dst = np.nonzero(
        (100 + threshold_percent) * count_overlaps(left, right)
        >= threshold_percent * np.add.outer(left.sizes, right.sizes)
    )
    roots = nodes[label_connected_components(len(nodes), src, num_probes + dst)]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _decode_shingles(encoded: pa.Array) -> Ragged:
    raw = Ragged.of_bytes(encoded)
    return Ragged(raw.values.view(np.int64), raw.offsets // 8)
