"""Mine hard negatives: rows with a different label that score slightly below one of an anchor's positives.

Each positive defines a score window, and the windows of one anchor overlap. Their upper bounds split the scores into
disjoint slots, so a row is assigned to one slot however many windows contain it. Each task, and each subsequent
merge, keeps the top-k rows per slot. A window's top rows are then those of its own slot followed by those of the
lower slots, down to the window's lower bound.

Anchors are scored against all rows in tiles of bounded size, using exact integer dot products. No rows are broadcast
or collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number, transform

from shelfgap.llm.arrays import Ragged, segment_positions
from shelfgap.llm.frames import materialize_with_cleanup
from shelfgap.scratch import materialize

_HITS_SCHEMA = "anchor_id bigint, slot bigint, score bigint, id bigint"
_SCORE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets up to `positives` positives, and each positive up to `negatives` negatives. A negative must
    score between `low_percent` and `high_percent` of its positive's score. Each vector component x is quantized to
    floor(`scale` * x). A tile holds about `tile_anchors` anchors and `tile_rows` rows; tile size does not affect
    the results.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    tile_anchors: int = 4096
    tile_rows: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "counts must be positive, and the percentages in order from 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build (anchor, positive, negative) triplets for the rows where `is_anchor` is true.

    Reads `vec_id`, `embedding` and `label`, ignoring other columns. Returns `anchor_id`, `positive_id`, `rank`
    (1-based), `negative_id`, `positive_score` and `negative_score`. A score is the dot product with the anchor.
    Candidates are ranked by descending score, with ties broken by ascending ID. Positives are the top-ranked other
    rows with the anchor's label. A positive with no negative in its score window produces no output.

    A row is excluded if its ID, label, vector or any component is null, if a component is not finite, or if the
    vector's norm is so large that a score could overflow 64 bits. Shorter vectors are zero-padded. Rows are
    deduplicated by ID, keeping the one with the smallest label and vector. Empty input returns an empty result.
    """

    def job() -> DataFrame:
        rows = materialize(_prepare_embeddings(embeddings, is_anchor, config.scale))
        grid = _Grid.over(rows, config)
        anchors = rows.where("is_anchor")

        positives = _collect_top_k_per_slot(
            grid.hits(anchors, _select_positives, config.positives), config.positives
        )
        bounds = {
            "lows": expr(
                f"transform(best, hit -> {_percent_of_sql('hit.score', config.low_percent, 'ceil')})"
            ),
            "highs": expr(
                f"transform(best, hit -> {_percent_of_sql('hit.score', config.high_percent, 'floor')})"
            ),
        }
        windows = materialize(
            positives.withColumns(bounds).selectExpr(
                "anchor_id", "best AS positives", *bounds
            )
        )
        anchors_with_bounds = anchors.join(
            windows.selectExpr("anchor_id AS id", *bounds), "id"
        )
        slots = _collect_top_k_per_slot(
            grid.hits(anchors_with_bounds, _select_negatives, config.negatives),
            config.negatives,
        )
        return _merge_slot_hits(windows, slots, config.negatives)

    return materialize_with_cleanup(embeddings.sparkSession, job)


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    rows = embeddings.select(
        col("vec_id").cast("bigint").alias("id"),
        "label",
        scaled.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    # The squared norm check also rejects vectors with a null, infinite or NaN component.
    valid_df = rows.dropna(subset=["id", "label"]).where(
        "aggregate(vector, 0D, (sum, x) -> sum + x * x) <= pow(2, 62)"
    )
    quantized_df = valid_df.withColumn(
        "vector", expr("transform(vector, x -> floor(x))")
    )
    return (
        quantized_df.groupBy("id")
        .agg(expr("min(struct(label, vector, is_anchor)) AS row"))
        .select("id", "row.*")
    )


def _percent_of_sql(score: str, percent: int, rounding: str) -> str:
    return f"bigint({rounding}(CAST({score} AS DECIMAL(19)) * {percent} / 100))"


# Takes a batch of anchors, their scores, a same-label mask and the number of hits to keep.
# Returns (anchor index, row index, slot) arrays for the selected candidates.
_CandidateSelector = Callable[
    [pa.Table, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class _Grid:
    """A tiled cross join of `height` anchor blocks with `width` row blocks."""

    rows: DataFrame
    height: int
    width: int

    @classmethod
    def over(cls, rows: DataFrame, config: MiningConfig) -> "_Grid":
        num_anchors, num_rows = rows.agg(
            expr("count_if(is_anchor)"), count("*")
        ).first()
        height = 1 + num_anchors // config.tile_anchors
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows,
            height,
            1 + max(num_rows // config.tile_rows, min(parallelism // height, num_rows)),
        )

    def hits(
        self, anchors: DataFrame, selector: _CandidateSelector, keep: int
    ) -> DataFrame:
        """Return the top `keep` rows chosen by `selector` for each anchor and slot in every tile."""

        def replicate_to_tiles(
            df: DataFrame, num_blocks: int, num_replicas: int, tile_expr: str
        ) -> DataFrame:
            assigned_df = df.withColumn(
                "own", expr(f"pmod(xxhash64(id), {num_blocks})")
            )
            assigned_df = assigned_df.withColumn(
                "across", expr(f"explode(sequence(0L, {num_replicas - 1}))")
            )
            # Both sides come from the same table, so re-alias the columns to avoid ambiguous references.
            return assigned_df.selectExpr(
                *(f"{name} AS {name}" for name in df.columns), f"{tile_expr} AS tile"
            )

        def score_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            tile_hits = np.hstack(
                [
                    np.empty((4, 0), np.int64),
                    *_iter_tile_hits(tile_anchors, tile_rows, selector, keep),
                ]
            )
            return pa.table(list(tile_hits), ["anchor_id", "slot", "score", "id"])

        tiled_anchors = replicate_to_tiles(
            anchors, self.height, self.width, f"own * {self.width} + across"
        )
        tiled_rows = replicate_to_tiles(
            self.rows, self.width, self.height, f"across * {self.width} + own"
        )
        return (
            tiled_anchors.groupBy("tile")
            .cogroup(tiled_rows.groupBy("tile"))
            .applyInArrow(score_tile, _HITS_SCHEMA)
        )


def _iter_tile_hits(
    anchors: pa.Table, rows: pa.Table, selector: _CandidateSelector, keep: int
) -> Iterator[np.ndarray]:
    if not len(anchors) or not len(rows):
        return
    combined = pa.concat_tables(
        [table.select(["id", "label", "vector"]) for table in (anchors, rows)]
    )
    labels = combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids = combined["id"].to_numpy()
    vectors = _to_matrix(Ragged.of_lists(combined["vector"]))
    row_slice = slice(len(anchors), None)

    batch_size = max(_SCORE_BATCH_SIZE // len(rows), 1)
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, min(start + batch_size, len(anchors)))
        scores = (vectors[batch] @ vectors[row_slice].T).astype(np.int64)
        # Request one extra hit, since the anchor may match itself and is filtered out below.
        anchor_idx, row_idx, slots = selector(
            anchors[batch], scores, labels[batch, None] == labels[row_slice], keep + 1
        )
        hits = np.stack(
            [
                ids[batch][anchor_idx],
                slots,
                scores[anchor_idx, row_idx],
                ids[row_slice][row_idx],
            ]
        )
        yield _top_k_hits(hits[:, hits[0] != hits[3]], keep)


def _to_matrix(vectors: Ragged) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, one per row.

    Uses float64 when no sum can reach 2^53, since it is exact in that range and multiplies much faster than int64.
    """
    matrix = np.zeros((len(vectors), vectors.sizes.max()), np.int64)
    matrix[vectors.owners, segment_positions(vectors.sizes)] = vectors.values
    return (
        matrix.astype(np.float64)
        if (matrix * matrix).sum(axis=1).max() < 1 << 53
        else matrix
    )


def _select_positives(
    anchors: pa.Table, scores: np.ndarray, same: np.ndarray, keep: int
) -> tuple[np.ndarray, ...]:
    masked_scores = np.where(same, scores, np.iinfo(np.int64).min)
    kth = max(masked_scores.shape[1] - keep, 0)
    anchor_idx, row_idx = np.nonzero(
        same & (masked_scores >= np.partition(masked_scores, kth, axis=1)[:, kth, None])
    )
    return anchor_idx, row_idx, np.zeros_like(row_idx)


def _select_negatives(
    anchors: pa.Table, scores: np.ndarray, same: np.ndarray, keep: int
) -> tuple[np.ndarray, ...]:
    """Assign candidate negatives to slots. Slot `i` holds scores at or below upper bound `i` and above the next one."""
    lows = Ragged.of_lists(anchors["lows"])
    highs = Ragged.of_lists(anchors["highs"])
    upper_bounds = np.full((len(highs), highs.sizes.max()), np.iinfo(np.int64).min)
    upper_bounds[highs.owners, segment_positions(highs.sizes)] = highs.values
    min_scores = lows.values[lows.offsets[1:] - 1]
    anchor_idx, row_idx = np.nonzero(
        ~same & (scores >= min_scores[:, None]) & (scores <= upper_bounds[:, :1])
    )
    return (
        anchor_idx,
        row_idx,
        (upper_bounds[anchor_idx] >= scores[anchor_idx, row_idx, None]).sum(axis=1) - 1,
    )


def _top_k_hits(hits: np.ndarray, keep: int) -> np.ndarray:
    anchor_ids, slots, scores, row_ids = hits
    hits = hits[:, np.lexsort((row_ids, -scores, slots, anchor_ids))]
    in_top_k = np.ones(hits.shape[1], bool)
    in_top_k[keep:] = (hits[:2, keep:] != hits[:2, :-keep]).any(axis=0)
    return hits[:, in_top_k]


def _collect_top_k_per_slot(hits: DataFrame, keep: int) -> DataFrame:
    """Collect the top `keep` hits per anchor and slot into a sorted `best` array.

    Spark also applies the limit before the shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
    )
    top_hits = hits.withColumn("place", rank).where(col("place") <= keep)
    return top_hits.groupBy("anchor_id", "slot").agg(
        expr("sort_array(collect_list(struct(place, score, id))) AS best")
    )


def _merge_slot_hits(windows: DataFrame, slots: DataFrame, keep: int) -> DataFrame:
    """Build triplets by merging each window's own slot with the lower slots.

    Slots are disjoint and in descending score order, so concatenating them preserves the ranking.
    """
    slots_by_anchor = slots.groupBy("anchor_id").agg(
        expr("sort_array(collect_list(struct(slot, best))) AS slots")
    )
    top_hits_sql = (
        f"slice(flatten(filter(slots, each -> each.slot >= number).best), 1, {keep})"
    )
    return (
        windows.join(slots_by_anchor, "anchor_id")
        .selectExpr("*", "posexplode(positives) AS (number, positive)")
        .selectExpr(
            "*",
            f"posexplode(filter({top_hits_sql}, hit -> hit.score >= lows[number])) AS (place, negative)",
        )
        .selectExpr(
            "anchor_id",
            "positive.id AS positive_id",
            "place + 1 AS rank",
            "negative.id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )
