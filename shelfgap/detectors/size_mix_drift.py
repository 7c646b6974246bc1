"""R2: an article was shipped to a store in a size mix that does not match the store's sales."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfgap.audit import Audit
from shelfgap.detectors.base import Detector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.text import render_template
from shelfgap.operators.joins import lookup
from shelfgap.operators.sizing import estimate_task_count
from shelfgap.silver.kept import MaterializationSpec
from shelfgap.silver.masters import enrich_sales_with_size

GRAIN = ["session_id", "werks", "maj_cat", "gen_art_number"]


@dataclass(frozen=True, kw_only=True)
class SizeMixDrift(Detector):
    """Flag each session, store and article whose chi-square distance exceeds `threshold`.

    `lost_qty` is the units shipped in excess of each size's expected share. By default only shipped sizes
    contribute to the distance; `include_unsent` also counts sizes that were expected but not shipped.
    """

    rule_id = "R2"
    evidence = (
        "chi_sq",
        "threshold",
        "sent_total",
        "lost_qty",
        "demand_source",
        "size_mix",
    )

    weight: float = RULE_WEIGHTS["R2"]
    threshold: float = 0.20
    include_unsent: bool = False

    def shared_steps(self, audit: Audit) -> list[Callable[[], DataFrame]]:
        return [*super().shared_steps(audit), audit.store_history]

    def gaps(self, audit: Audit) -> DataFrame:
        # Round to nine decimals to remove floating-point error, so exact ties compare consistently.
        drifted = (
            compare_size_mixes(audit, self.days, self.include_unsent)
            .withColumns(
                {name: F.round(name, 9) for name in ("chi_sq", "misplaced_qty")}
            )
            .withColumn("threshold", lit(self.threshold))
            .where("chi_sq > threshold AND misplaced_qty > 0")
            .withColumn("lost_qty", F.round("misplaced_qty", 2))
        )
        priorities = audit.global_store_priority().selectExpr(
            "store AS werks", "r2_priority AS store_priority"
        )
        gaps = lookup(drifted, priorities, "werks").select(
            "*",
            *alias_columns(
                attr_dim="'SZ'",
                fix_action="'dc_redistribute'",
                root_cause=render_template(
                    "Article {gen_art_number} reached store {werks} with {lost_qty:n} of {sent_total:n}"
                    " units in the wrong sizes: distance {rint(chi_sq * 1000) / 1000:n} from {demand_source}."
                ),
            ),
        )
        return self.dated_and_weighted(gaps, audit)


def get_recent_sized_shipments(audit: Audit, days: int) -> DataFrame:
    """Return recent allocation rows with shipped units and a non-null store, category and size."""
    return _filter_sized_shipments(audit.alloc(audit.scope(days)))


def with_expected_mix(df: DataFrame, audit: Audit, days: int) -> DataFrame:
    """Add the size-to-share map `expected` and its `demand_source`, joining on `werks` and `maj_cat`.

    Shares come from the store's own sales over the last `days` days; the units sold are added as the map
    `sold`. Zero net sales fall back to the size plan; negative net sales leave all three columns null.
    """
    spec = MaterializationSpec(
        "sold_sizes",
        ("daily_sales", "product_master"),
        recipe=repr((audit.as_of, days)),
    )
    sold = audit.until_changed(spec, lambda: _aggregate_sold_sizes(audit, days))
    planned = (
        audit.tables["size_plan"]
        .where(all_not_null("sz"))
        .groupBy("maj_cat", "sz")
        .agg(*alias_columns(share="avg(cont) / 100"))
        .groupBy("maj_cat")
        .agg(*alias_columns(planned_share=_size_map_sql("share")))
    )
    return (
        lookup(df.join(sold, ["werks", "maj_cat"], "left"), planned, "maj_cat")
        .withColumn("net_sales", expr("sign(coalesce(sold_total, 0))"))
        .select(
            *df.columns,
            *alias_columns(
                demand_source="CASE net_sales WHEN 1 THEN 'SALES_L7D' WHEN 0 THEN 'BASELINE_CONT_SZ' END",
                expected="CASE net_sales WHEN 1 THEN sold_share WHEN 0 THEN planned_share END",
                sold="CASE net_sales WHEN 1 THEN sold END",
            ),
        )
    )


def compare_size_mixes(audit: Audit, days: int, include_unsent: bool) -> DataFrame:
    """Return the `size_mix` map of shipped vs. expected shares and their chi-square distance per shipped article."""
    spec = MaterializationSpec("sent_sizes", ("alloc_history",))
    shipped = audit.per_session(
        spec,
        audit.scope(days),
        lambda scope: _aggregate_shipped_sizes(audit.alloc(scope)),
    )
    mixes = with_expected_mix(shipped, audit, days)
    if include_unsent:
        expected_sizes_sql = "map_filter(expected, (sz, share) -> share > 0)"
        zero_filled_sql = f"map_zip_with(sent, {expected_sizes_sql}, (sz, units, share) -> coalesce(units, 0))"
        sorted_map_sql = f"map_from_entries(sort_array(map_entries({zero_filled_sql})))"
        mixes = mixes.withColumn("sent", expr(f"coalesce({sorted_map_sql}, sent)"))
    compared = mixes.select(
        *GRAIN,
        "sent_total",
        "demand_source",
        *alias_columns(
            size_mix="""transform_values(sent, (sz, units) -> struct(
                units AS sent_qty, units / sent_total AS sent_pct, coalesce(expected[sz], 0) AS demand_pct))"""
        ),
    )
    chi_sq = _sum_over_sizes_sql(
        "if(s.demand_pct > 0, pow(s.sent_pct - s.demand_pct, 2) / s.demand_pct, 0)"
    )
    misplaced = _sum_over_sizes_sql(
        "greatest(s.sent_pct - s.demand_pct, 0) * sent_total"
    )
    # The `inline` generator makes Spark evaluate both sums once instead of recomputing them in every filter.
    return compared.selectExpr(
        "*", f"inline(array(struct({chi_sq} AS chi_sq, {misplaced} AS misplaced_qty)))"
    )


def _filter_sized_shipments(alloc: DataFrame) -> DataFrame:
    return alloc.where("ship_qty > 0").where(all_not_null("werks", "maj_cat", "sz"))


def _aggregate_shipped_sizes(alloc: DataFrame) -> DataFrame:
    return (
        _filter_sized_shipments(alloc)
        .where(all_not_null("gen_art_number"))
        .repartition(estimate_task_count(alloc), *GRAIN)
        .groupBy(*GRAIN, "sz")
        .agg(*alias_columns(units="sum(ship_qty)"))
        .groupBy(*GRAIN)
        .agg(*alias_columns(sent_total="sum(units)", sent=_size_map_sql("units")))
    )


def _aggregate_sold_sizes(audit: Audit, days: int) -> DataFrame:
    # Force a sort-merge join: the product master compresses so well that Spark would broadcast millions of variants.
    sales = audit.tables.recent("daily_sales", audit.as_of, days).hint("merge")
    return (
        enrich_sales_with_size(sales, audit.tables["product_master"])
        .groupBy(*alias_columns(werks="store_code"), "maj_cat", "sz")
        .agg(*alias_columns(units=total("sale_qty")))
        .groupBy("werks", "maj_cat")
        .agg(*alias_columns(sold_total="sum(units)", sold=_size_map_sql("units")))
        .selectExpr(
            "*",
            "transform_values(sold, (sz, units) -> try_divide(units, sold_total)) AS sold_share",
        )
    )


def _size_map_sql(value_column: str) -> str:
    """Return SQL that collects one row per size into a map. The map is bounded by the number of sizes."""
    return f"map_from_entries(sort_array(collect_list(struct(sz, {value_column}))))"


def _sum_over_sizes_sql(term: str) -> str:
    return f"aggregate(map_values(size_mix), 0D, (so_far, s) -> so_far + {term})"
