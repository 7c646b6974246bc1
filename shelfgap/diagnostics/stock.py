"""Distribution centre stock coverage for one session's demand, and transfer plans to resolve shortfalls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, row_number

from shelfgap.functions.columns import alias_columns, all_not_null
from shelfgap.operators.reshape import union_all
from shelfgap.silver.views import CENTRE_ARTICLE_KEYS, aggregate_latest_stock

# Greedy matching as a fold over an article's centres. Both arrays hold (negated remaining quantity, centre)
# in ascending order, so their first elements are the largest surplus and the largest shortfall. Each transfer
# reduces at least one of the two to zero, so there are fewer iterations than centres.
_GREEDY_TRANSFERS_SQL = """
    aggregate(
        sequence(2, size(senders) + size(receivers)),
        struct(senders, receivers,
               CAST(array() AS ARRAY<STRUCT<from_rdc: STRING, to_rdc: STRING, qty: DOUBLE>>) AS moves),
        (plan, step) -> if(size(plan.senders) = 0 OR size(plan.receivers) = 0, plan, struct(
            {senders} AS senders,
            {receivers} AS receivers,
            array_append(plan.moves, struct(
                plan.senders[0].rdc AS from_rdc, plan.receivers[0].rdc AS to_rdc, {qty} AS qty)) AS moves)),
        plan -> plan.moves)"""
_TRANSFER_QTY_SQL = "-greatest(plan.senders[0].open, plan.receivers[0].open)"
_UPDATE_BALANCES_SQL = """
    sort_array(filter(
        transform(plan.{side}, (c, i) -> struct(if(i = 0, c.open + {qty}, c.open) AS open, c.rdc AS rdc)),
        c -> c.open < 0))"""


def network_stock(stock_df: DataFrame) -> DataFrame:
    """Aggregate each article's current stock across all centres, using each centre's latest snapshot."""
    stock_by_article = aggregate_latest_stock(stock_df).groupBy("gen_art_number")
    return stock_by_article.agg(
        *alias_columns(
            network_qty="sum(stk_qty)",
            dc_count="count(*)",
            dcs_with_stock="count_if(stk_qty > 0)",
            top_rdc="min(struct(-stk_qty, rdc)).rdc",
            top_rdc_qty="max(stk_qty)",
            oldest_snapshot="min(snapshot_date)",
            all_dates_qty="sum(all_dates_qty)",
        )
    )


def compute_store_demand(listing_df: DataFrame) -> DataFrame:
    """Return the required quantity and store rank per centre, article and store from one session's listing."""
    demand_df = listing_df.where("opt_req > 0").where(
        all_not_null(*CENTRE_ARTICLE_KEYS, "werks")
    )
    return demand_df.groupBy(*CENTRE_ARTICLE_KEYS, *alias_columns(store="werks")).agg(
        *alias_columns(st_rank="max(st_rank)", need="max(opt_req)")
    )


def _get_available_stock(stock_df: DataFrame) -> DataFrame:
    return aggregate_latest_stock(stock_df).selectExpr(
        *CENTRE_ARTICLE_KEYS, "greatest(stk_qty, 0) AS dc_qty"
    )


def compute_stock_cover_by_rank(
    listing_df: DataFrame, stock_df: DataFrame
) -> DataFrame:
    """Allocate each centre's stock to stores in rank order and return each store's covered and short quantities.

    Each (centre, article) window partition has one row per store.
    """
    rank_window = Window.partitionBy(*CENTRE_ARTICLE_KEYS).orderBy(
        asc_nulls_last("st_rank"), "store"
    )
    ranked_df = compute_store_demand(listing_df).withColumns(
        {
            "queue_position": row_number().over(rank_window).cast("bigint"),
            "ahead": F.sum("need").over(
                rank_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    joined_df = ranked_df.join(
        _get_available_stock(stock_df), CENTRE_ARTICLE_KEYS, "left"
    ).fillna(0.0, ["dc_qty", "ahead"])
    return joined_df.select(
        *CENTRE_ARTICLE_KEYS,
        "store",
        "st_rank",
        "need",
        "dc_qty",
        "queue_position",
        *alias_columns(
            covered_qty="least(greatest(dc_qty - ahead, 0), need)",
            short_qty="need - covered_qty",
        ),
    )


def plan_stock_transfers(listing_df: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Plan transfers per article by greedily matching the largest surplus to the largest shortfall.

    Matching stops when no surplus or no shortfall remains. Demand and stock are first aggregated to a net
    balance per centre, so the iterative step works on arrays with at most one element per centre.
    """
    signed_qty_dfs = [
        _get_available_stock(stock_df).selectExpr(
            *CENTRE_ARTICLE_KEYS, "dc_qty AS units"
        ),
        compute_store_demand(listing_df).selectExpr(
            *CENTRE_ARTICLE_KEYS, "-need AS units"
        ),
    ]
    balances_df = (
        union_all(signed_qty_dfs)
        .groupBy(*CENTRE_ARTICLE_KEYS)
        .agg(*alias_columns(balance="sum(units)"))
    )
    centres_template = (
        "sort_array(collect_list(struct(-abs(balance) AS open, rdc)) FILTER (WHERE {}))"
    )
    articles_df = (
        balances_df.groupBy("gen_art_number")
        .agg(
            *alias_columns(
                senders=centres_template.format("balance > 0"),
                receivers=centres_template.format("balance < 0"),
            )
        )
        .where("size(senders) > 0 AND size(receivers) > 0")
    )
    update_exprs = {
        side: _UPDATE_BALANCES_SQL.format(side=side, qty=_TRANSFER_QTY_SQL)
        for side in ("senders", "receivers")
    }
    transfers_sql = _GREEDY_TRANSFERS_SQL.format(qty=_TRANSFER_QTY_SQL, **update_exprs)
    transfers_df = articles_df.selectExpr(
        "gen_art_number", f"posexplode({transfers_sql}) AS (place, move)"
    )
    return transfers_df.selectExpr("gen_art_number", "place + 1 AS step", "move.*")
