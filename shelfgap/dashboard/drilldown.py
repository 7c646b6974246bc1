"""Drill-down of required versus allocated units, from session level to the source rows of an alert."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    lit,
    row_number,
)

from shelfgap.domain import DIMENSIONS
from shelfgap.functions.columns import (
    alias_columns,
    all_not_null,
    totals,
    zero_fill_columns,
)
from shelfgap.functions.time import in_trailing_days
from shelfgap.operators.joins import semi_join_filter, lookup_matching_nulls
from shelfgap.operators.reshape import rollup_level_name, union_all, unpivot_dimensions
from shelfgap.scratch import materialize

LEAF_KEYS = ["session_id", "werks", "gen_art_number"]
DRILL_PATH_KEYS = ["session_id", "maj_cat", "grid_attr", "combo", "sz"]
LEVELS = ("session", "majcat", "grid", "combo", "size")
SUM_COLUMNS = ("req", "allocated", "shipped", "hold")

# Drill levels below the session, mapped to the grouping keys that each adds to the path.
LEVEL_KEYS = {
    "majcat": ["maj_cat"],
    "grid": ["grid_attr"],
    "combo": ["combo"],
    "size": ["sz"],
    "store_article": ["store", "gen_art_number"],
}

# Inclusive gap percentage thresholds for the amber and red bands.
AMBER_FROM, RED_FROM = 20, 50

_GAP_PERCENT_SQL = "least(greatest(100 * (req - allocated) / req, 0), 100)"


def join_lines_with_sizes(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Return one row per listing line and allocated size; a line without allocations gets one row with a null size.

    A line is keyed by session, store, category and article. Its requirement is split evenly across its rows as `req`.
    """
    lines = (
        listing.where(all_not_null(*LEAF_KEYS, "maj_cat"))
        .groupBy(*LEAF_KEYS, "maj_cat")
        .agg(
            *alias_columns(
                line_req="coalesce(max(opt_req), 0)",
                **{dim: f"min({dim})" for dim in DIMENSIONS},
            )
        )
    )
    sizes = (
        alloc.where(all_not_null(*LEAF_KEYS))
        .groupBy(*LEAF_KEYS, "sz")
        .agg(
            *alias_columns(
                allocated="sum(alloc_qty)",
                shipped="sum(ship_qty)",
                hold="sum(hold_qty)",
            )
        )
        .withColumn("size_count", count("*").over(Window.partitionBy(*LEAF_KEYS)))
    )
    return lines.join(sizes, LEAF_KEYS, "left").withColumns(
        {
            "req": expr("line_req / coalesce(size_count, 1)"),
            **zero_fill_columns("allocated", "shipped", "hold"),
        }
    )


def compute_store_article_gaps(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Compute the lowest drill level: required, allocated, shipped and held units per size, store and article."""
    return join_lines_with_sizes(listing, alloc).selectExpr(
        "session_id",
        "maj_cat",
        "sz",
        "werks AS store",
        "gen_art_number",
        "req",
        "allocated",
        "shipped",
        "hold",
        "req - allocated AS gap",
        f"if(req > 0, {_GAP_PERCENT_SQL}, 0) AS gap_pct",
    )


def by_dimension(line_sizes: DataFrame) -> DataFrame:
    """Unpivot the output of `join_lines_with_sizes` into dimension names (`grid_attr`) and values (`combo`)."""
    id_columns = [
        "session_id",
        "maj_cat",
        "sz",
        "werks AS store",
        "gen_art_number",
        *SUM_COLUMNS,
    ]
    unpivoted = unpivot_dimensions(line_sizes, id_columns, DIMENSIONS)
    return unpivoted.withColumnsRenamed({"attr_dim": "grid_attr", "attr_val": "combo"})


def compute_gap_breakdown(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Compute the gap at every node of the session > category > dimension > value > size hierarchy.

    Each dimension covers its whole category, so session and category totals use only one to avoid double counting.
    """
    size_totals = (
        by_dimension(join_lines_with_sizes(listing, alloc))
        .groupBy(*DRILL_PATH_KEYS)
        .agg(*totals("req", "allocated"))
        .withColumn("counts_above", col("grid_attr") == DIMENSIONS[0].upper())
    )
    sum_exprs = {
        name: f"if(grouping(grid_attr) = 1, sum({name}) FILTER (WHERE counts_above), sum({name}))"
        for name in ("req", "allocated")
    }
    grouping_sets = [
        DRILL_PATH_KEYS[:depth] for depth in range(1, len(DRILL_PATH_KEYS) + 1)
    ]
    nodes = size_totals.groupingSets(grouping_sets, *DRILL_PATH_KEYS).agg(
        rollup_level_name(*LEVELS), *alias_columns(**sum_exprs)
    )
    return _with_gap_metrics(nodes).select(
        "level", *DRILL_PATH_KEYS, "req", "allocated", "gap", "gap_pct", "band"
    )


def children(line_sizes: DataFrame, path: Sequence[str | None] = ()) -> DataFrame:
    """Aggregate the output of `join_lines_with_sizes` into the child nodes of `path`; see `aggregate_drill_level`.

    `path` is a prefix of (category, dimension, dimension value, size). None matches null.
    """
    if len(path) >= len(LEVEL_KEYS):
        raise ValueError(f"a drill path ends at a size, unlike {path}")
    if len(path) > 1 and path[1] not in map(str.upper, DIMENSIONS):
        raise ValueError(
            f"unknown dimension {path[1]!r}; choose from {[*map(str.upper, DIMENSIONS)]}"
        )
    lines = by_dimension(line_sizes) if path else line_sizes
    for key, value in zip(DRILL_PATH_KEYS[1:], path):
        lines = lines.where(col(key).eqNullSafe(value))
    return aggregate_drill_level(lines, list(LEVEL_KEYS)[len(path)])


def get_parent_keys(level: str) -> list[str]:
    """Return the key columns that identify the parent of a node at `level`."""
    return DRILL_PATH_KEYS[: 1 + list(LEVEL_KEYS).index(level)]


def aggregate_drill_level(lines: DataFrame, level: str) -> DataFrame:
    """Aggregate lines into the nodes of `level`, with their metrics, parent totals and sibling `position` by gap.

    One parent may hold a large share of all lines. To limit window skew at the store-article level, each parent
    ranks only one row per gap and store, and articles are then numbered within those groups.
    """
    parent_keys, (first_key, *extra_keys) = get_parent_keys(level), LEVEL_KEYS[level]
    nodes = lines.groupBy(*parent_keys, first_key, *extra_keys).agg(
        *totals(*SUM_COLUMNS)
    )
    nodes = _with_gap_metrics(
        nodes.withColumns({"exact_req": col("req"), "nodes": lit(1)})
    )
    tie_keys = [*parent_keys, "gap", first_key]
    tie_groups = (
        nodes.groupBy(*tie_keys).agg(*totals("nodes", "exact_req", "allocated"))
        if extra_keys
        else nodes
    )

    rank_window = Window.partitionBy(*parent_keys).orderBy(
        desc("gap"), asc_nulls_last(first_key)
    )
    parent_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each dimension covers its whole category, so any one of them gives the category totals.
    parent_agg = first if level == "grid" else F.sum
    window_columns = {
        "ahead": F.sum("nodes").over(rank_window) - col("nodes"),
        "whole_req": parent_agg("exact_req").over(parent_window),
        "parent_allocated": parent_agg("allocated").over(parent_window),
    }
    ranked = tie_groups.withColumns(window_columns)
    rank_in_group = lit(1)
    if extra_keys:
        ranked = lookup_matching_nulls(
            nodes, ranked.select(*tie_keys, *window_columns), tie_keys
        )
        rank_in_group = row_number().over(
            Window.partitionBy(*tie_keys).orderBy(*extra_keys)
        )
    return ranked.select(
        "session_id",
        *alias_columns(
            level=lit(level), position=(col("ahead") + rank_in_group).cast("int")
        ),
        *(
            *parent_keys[1:],
            first_key,
            *extra_keys,
            "req",
            "allocated",
            "gap",
            "shipped",
            "hold",
        ),
        *alias_columns(parent_req="round(whole_req, 6)"),
        "parent_allocated",
        *alias_columns(parent_gap="round(whole_req - parent_allocated, 6)"),
        *("gap_pct", "band"),
    )


def _with_gap_metrics(nodes: DataFrame) -> DataFrame:
    """Add `gap`, `gap_pct` and `band`. Rounding to six decimals hides floating-point error from split requirements."""
    rounded_columns = {
        "req": F.round("req", 6),
        "gap": expr("round(req - allocated, 6)"),
        # Round to nine decimals first so floating-point error cannot decide which way a halfway value rounds.
        "gap_pct": expr(
            f"if(round(req, 6) > 0, round(round({_GAP_PERCENT_SQL}, 9), 6), 0)"
        ),
    }
    band_sql = f"CASE WHEN gap_pct >= {RED_FROM} THEN 'red' WHEN gap_pct >= {AMBER_FROM} THEN 'amber' ELSE 'green' END"
    return nodes.withColumns(rounded_columns).withColumn("band", expr(band_sql))


def get_top_alert_source_rows(
    alerts: DataFrame,
    listing: DataFrame,
    alloc: DataFrame,
    as_of: date,
    days: int = 7,
    limit: int = 100,
) -> DataFrame:
    """Return the raw listing and allocation rows, as JSON, for the `limit` most severe recent article alerts.

    An alert with no match in either table gets one row with `side` set to 'none'. The alerts (at most `limit`
    rows) are broadcast, so the wide raw rows are never shuffled, however many of them match one alert.
    """
    top_alerts = materialize(
        alerts.where(in_trailing_days("run_date", as_of, days))
        .where(all_not_null("session_id", "store", "gen_art_number", "severity"))
        .orderBy(desc("severity"), "alert_id")
        .limit(limit)
        .selectExpr("alert_id", "session_id", "store AS werks", "gen_art_number")
    )
    key_filter = semi_join_filter(top_alerts.select("session_id")) & semi_join_filter(
        top_alerts.select("gen_art_number")
    )
    listing = listing.where(key_filter)
    alloc = alloc.where(key_filter)

    def join_to_alerts(df: DataFrame, **columns: str) -> DataFrame:
        row_json_sql = f"to_json(struct({', '.join(df.columns)}))"
        return df.join(broadcast(top_alerts), LEAF_KEYS).select(
            "alert_id", *LEAF_KEYS, *alias_columns(**columns, row_json=row_json_sql)
        )

    source_keys = listing.select(*LEAF_KEYS).union(alloc.select(*LEAF_KEYS)).distinct()
    results = [
        join_to_alerts(alloc, side="'alloc'", var_art="var_art", qty="alloc_qty"),
        join_to_alerts(listing, side="'listing'", qty="opt_req"),
        top_alerts.join(source_keys, LEAF_KEYS, "left_anti").withColumn(
            "side", lit("none")
        ),
    ]
    return union_all(results).withColumnRenamed("werks", "store")
