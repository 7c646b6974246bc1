"""Drill-down requests for any session: the children of a node and the source rows of a leaf.

Request parameters are only ever used as literal values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfgap.dashboard.drilldown import (
    LEAF_KEYS,
    LEVEL_KEYS,
    by_dimension,
    children,
    get_parent_keys,
    aggregate_drill_level,
    join_lines_with_sizes,
)
from shelfgap.functions.columns import (
    alias_columns,
    all_not_null,
    quoted,
    total,
    zero_fill_columns,
)
from shelfgap.marts.serving import matching
from shelfgap.operators.joins import lookup_matching_nulls, bloom_prefilter
from shelfgap.operators.reshape import create_small_dataframe, union_all
from shelfgap.operators.sizing import estimate_task_count
from shelfgap.scratch import materialize
from shelfgap.silver.views import conformed_view
from shelfgap.sources.tables import Tables

_LEAF_TABLES = ("listing_history", "alloc_history")


def drill_request(
    tables: Tables,
    session_id: str | None,
    level: str,
    path: Sequence[str | None] = (),
    store: str | None = None,
) -> DataFrame:
    """Return the nodes of `level` below `path` for one session of any status or age, optionally for one store.

    `path` is the prefix of (category, dimension, dimension value, size) that the level requires. None matches
    null. See `aggregate_drill_level` for the output columns. Nothing is written to storage.
    """
    if not session_id:
        raise ValueError("a drill request needs a session_id")
    if level not in LEVEL_KEYS:
        raise ValueError(f"unknown level {level!r}; choose from {list(LEVEL_KEYS)}")
    path_keys = get_parent_keys(level)[1:]
    if len(path) != len(path_keys):
        raise ValueError(
            f"the path to level {level} gives {path_keys}, unlike {list(path)}"
        )
    filtered_tables = (
        matching(tables[name], session_id=session_id, werks=store)
        for name in _LEAF_TABLES
    )
    return children(join_lines_with_sizes(*filtered_tables), path)


def trace_worst_gaps(tables: Tables) -> DataFrame:
    """For each session, return the drill nodes along its largest-gap category and each dimension's largest-gap value.

    All dimensions and sizes on that path are expanded. Each level is computed for all sessions at once.
    Dimension columns are shuffled only for lines in the largest-gap categories.
    """
    listing = tables["listing_history"].join(
        tables["listing_sessions"], "session_id", "left_semi"
    )
    alloc = tables["alloc_history"]

    def build_line_sizes(listing_rows: DataFrame) -> DataFrame:
        num_partitions = estimate_task_count(listing_rows, alloc)
        return join_lines_with_sizes(
            listing_rows.repartition(num_partitions, *LEAF_KEYS),
            alloc.repartition(num_partitions, *LEAF_KEYS),
        )

    # Once materialized, the aggregates are known to be small, so filtering lines by them needs no shuffle.
    category_nodes = materialize(
        aggregate_drill_level(build_line_sizes(listing), "majcat")
    )
    lines = materialize(
        by_dimension(
            build_line_sizes(_filter_to_top_node(listing, category_nodes, "grid"))
        )
    )
    value_nodes = materialize(aggregate_drill_level(lines, "combo"))
    top_value_lines = materialize(_filter_to_top_node(lines, value_nodes, "size"))
    levels = [
        aggregate_drill_level(top_value_lines, "store_article"),
        aggregate_drill_level(top_value_lines, "size"),
        value_nodes,
        aggregate_drill_level(lines, "grid"),
    ]
    return union_all([*levels, category_nodes]).drop("gap_pct", "band")


def leaf_request(
    tables: Tables, session_id: str | None, store: str | None, article: int | str | None
) -> DataFrame:
    """Return the single `get_leaf_rows` row for a session, store and article, whether or not it has an alert."""
    if not session_id or not store or article in (None, ""):
        raise ValueError("a leaf request needs a session_id, a store and an article")
    leaf_key = (session_id, store, int(article))

    def filter_to_leaf(name: str) -> DataFrame:
        return matching(tables[name], session_id=session_id, werks=store).where(
            col("gen_art_number") == leaf_key[2]
        )

    request = create_small_dataframe(
        tables.spark,
        [leaf_key],
        "session_id string, store string, gen_art_number bigint",
    )
    return get_leaf_rows(
        tables.replacing(**{name: filter_to_leaf(name) for name in _LEAF_TABLES}),
        request,
    )


def get_leaf_rows(tables: Tables, requests: DataFrame) -> DataFrame:
    """Look up conformed listing and allocation rows per distinct, non-null (`session_id`, `store`, `gen_art_number`).

    `found` indicates which tables matched. Each table contributes a row count, a quantity and its rows as JSON.
    A Bloom filter drops most of the unrequested wide rows before the shuffle.
    """
    requested_keys = (
        requests.withColumnRenamed("store", "werks")
        .select(LEAF_KEYS)
        .where(all_not_null(*LEAF_KEYS))
    )
    requested_keys = materialize(requested_keys.distinct())
    # Sorting is fastest with the highest-cardinality key first.
    num_partitions = estimate_task_count(requested_keys)
    join_keys = LEAF_KEYS[::-1]

    def aggregate_view(name: str, **metrics: str) -> DataFrame:
        df = bloom_prefilter(conformed_view(f"silver_{name}", tables), requested_keys)
        df = df.select(
            *LEAF_KEYS, *map(quoted, df.drop(*LEAF_KEYS).columns)
        ).repartition(num_partitions, *join_keys)
        return df.groupBy(*join_keys).agg(
            *alias_columns(
                **metrics,
                **{
                    f"{name}_rows": "count(*)",
                    f"{name}_list": "collect_list(struct(*))",
                },
            )
        )

    joined = requested_keys.repartition(num_partitions, *join_keys).join(
        aggregate_view("listing", req="max(opt_req)"), join_keys, "left"
    )
    joined = joined.join(
        aggregate_view("alloc", allocated=total("alloc_qty")), join_keys, "left"
    )
    found_sql = """CASE WHEN listing_rows > 0 THEN if(alloc_rows > 0, 'both', 'listing_only')
                    ELSE if(alloc_rows > 0, 'alloc_only', 'none') END"""
    return joined.withColumns(zero_fill_columns("listing_rows", "alloc_rows")).select(
        *alias_columns(
            session_id="session_id",
            store="werks",
            gen_art_number="gen_art_number",
            found=found_sql,
        ),
        *("listing_rows", "alloc_rows", "req", "allocated"),
        *alias_columns(
            listing_json="to_json(listing_list)", alloc_json="to_json(alloc_list)"
        ),
    )


def _filter_to_top_node(
    lines: DataFrame, nodes: DataFrame, next_level: str
) -> DataFrame:
    join_keys = get_parent_keys(next_level)
    top_nodes = nodes.where("position = 1").select(*join_keys, "position")
    return (
        lookup_matching_nulls(lines, top_nodes, join_keys)
        .where("position = 1")
        .drop("position")
    )
