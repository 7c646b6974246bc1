"""R5: the distribution centre that serves a store is short of an article that another centre holds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null, total, totals
from shelfgap.functions.scoring import reciprocal_priority
from shelfgap.functions.text import render_template
from shelfgap.operators.joins import lookup
from shelfgap.operators.sizing import estimate_task_count
from shelfgap.silver.kept import MaterializationSpec
from shelfgap.silver.views import CENTRE_ARTICLE_KEYS, get_latest_snapshots
from shelfgap.sources.tables import Tables

GRAIN = ["session_id", "werks", "rdc", "maj_cat", "gen_art_number"]


@dataclass(frozen=True, kw_only=True)
class DcStockGap(Detector):
    """Flag each session, store, centre and article with a shortfall of more than `threshold` units.

    Demand is the category-level requirement, and each store is compared with the centre's total stock.
    Stock is summed over all snapshots unless `latest_only` is set.
    """

    rule_id = "R5"
    evidence = (
        "run_date",
        "store",
        "rdc",
        "maj_cat",
        "gen_art_number",
        "gen_art_desc",
        "req_qty",
        "st_rank",
        "rdc_stk_qty",
        "rdc_hold_qty",
        "var_count_at_rdc",
        "net_stk_qty",
        "rdc_with_stk",
        "lost_qty",
        "inferred_reason",
    )

    weight: float = RULE_WEIGHTS["R5"]
    threshold: float = 0.0
    latest_only: bool = False

    def gaps(self, audit: Audit) -> DataFrame:
        demand_spec = MaterializationSpec("article_needs", ("listing_history",))
        demand = audit.per_session(
            demand_spec,
            self.scope(audit),
            lambda scope: _aggregate_article_demand(audit.listing(scope)),
        )
        stock_spec = MaterializationSpec(
            "network_stock", ("dc_stock",), recipe=repr(self.latest_only)
        )
        network_stock = audit.until_changed(
            stock_spec,
            lambda: _aggregate_article_stock(self._centre_stock(audit.tables)),
        )
        demand_with_stock = lookup(
            demand, network_stock, "gen_art_number", "inner"
        ).select(
            "*",
            *alias_columns(
                rdc_stk_qty="coalesce(centres[rdc].stk_qty, 0)",
                rdc_hold_qty="coalesce(centres[rdc].hold_qty, 0)",
                var_count_at_rdc="coalesce(centres[rdc].var_art_count, 0)",
                lost_qty="req_qty - rdc_stk_qty",
            ),
        )
        shortfalls = demand_with_stock.where(col("lost_qty") > self.threshold).where(
            "net_stk_qty > rdc_stk_qty"
        )
        gaps = shortfalls.drop("centres").select(
            "*",
            *alias_columns(
                attr_dim="'RDC'",
                attr_val="rdc",
                fix_action="'dc_redistribute'",
                inferred_reason="if(rdc_stk_qty = 0, 'RDC_ZERO_STOCK', 'RDC_PARTIAL_STOCK')",
                store_priority=reciprocal_priority("st_rank"),
                root_cause=render_template(
                    "Centre {rdc} is {lost_qty:n} units short of the {req_qty:n} that store {werks} needs"
                    " of article {gen_art_number}, while the network holds {net_stk_qty:n}."
                    " Centres with stock: {rdc_with_stk}."
                ),
            ),
        )
        return self.dated_and_weighted(gaps, audit)

    def _centre_stock(self, tables: Tables) -> DataFrame:
        if read_view := tables.replaced_views.get("silver_dc_stock"):
            quantities = alias_columns(
                stk_qty=total("stk_qty_total"), hold_qty=total("hold_qty_total")
            )
            return (
                read_view()
                .groupBy(*CENTRE_ARTICLE_KEYS)
                .agg(*quantities, *totals("var_art_count"))
            )
        stock = (
            get_latest_snapshots(tables["dc_stock"])
            if self.latest_only
            else tables["dc_stock"]
        )
        return stock.groupBy(*CENTRE_ARTICLE_KEYS).agg(
            *totals("stk_qty", "hold_qty"),
            *alias_columns(var_art_count="count(DISTINCT article_number)"),
        )


def _aggregate_article_demand(listing: DataFrame) -> DataFrame:
    """Aggregate demand to `GRAIN`.

    The key is nearly unique, so repartitioning first means rows are sorted only once, in tasks of bounded size.
    """
    return (
        listing.withColumn("need", coalesce("mj_req_no_exc", "mj_req"))
        .where("need > 0")
        .where(all_not_null("rdc", "gen_art_number"))
        .repartition(estimate_task_count(listing), *GRAIN)
        .groupBy(*GRAIN)
        .agg(
            *alias_columns(
                req_qty="max(need)",
                st_rank="max(st_rank)",
                gen_art_desc="max(gen_art_desc)",
            )
        )
    )


def _aggregate_article_stock(centre_stock: DataFrame) -> DataFrame:
    """Return the network total and a per-centre stock map for each article in stock at any centre.

    Keeping both on one row means the much larger demand table is joined only once.
    """
    article_stock = centre_stock.groupBy("gen_art_number").agg(
        *alias_columns(
            net_stk_qty="sum(stk_qty)",
            rdc_with_stk="count(rdc) FILTER (WHERE stk_qty > 0)",
            centres="""map_from_entries(
                collect_list(struct(rdc, struct(stk_qty, hold_qty, var_art_count)))
                FILTER (WHERE rdc IS NOT NULL))""",
        )
    )
    return article_stock.where("rdc_with_stk > 0")
