"""R4: a planned attribute share capped a store's demand in a category."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfgap.audit import Audit
from shelfgap.detectors.base import SessionDetector
from shelfgap.domain import DIMENSIONS, RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null
from shelfgap.functions.text import render_template
from shelfgap.operators.reshape import unpivot_dimensions
from shelfgap.silver.scope import Scope

GRAIN = ["session_id", "werks", "maj_cat"]


@dataclass(frozen=True, kw_only=True)
class BindingCap(SessionDetector):
    """Flag the dimension whose cap binds most often per session, store and category.

    A cap is binding on a listing row when it clips more than `threshold` units. The finding reports the value
    and the article with the most clipped units in that dimension. Fit is capped only when `use_fit` is set.
    """

    rule_id = "R4"
    reads = ("listing_history",)
    evidence = (
        "binding_attr",
        "binding_attr_value",
        "binding_art_count",
        "binding_val_count",
        "lost_qty",
        "val_clipped_qty",
        "rep_gen_art",
        "fix_hint",
    )

    weight: float = RULE_WEIGHTS["R4"]
    threshold: float = 0.0
    use_fit: bool = False

    def shared_steps(self, audit: Audit) -> list[Callable[[], DataFrame]]:
        return [
            *super().shared_steps(audit),
            partial(audit.session_rank_figures, self.days),
        ]

    def session_gaps(self, audit: Audit, scope: Scope) -> DataFrame:
        dimensions = [dim for dim in DIMENSIONS if self.use_fit or dim != "fit"]
        caps = compute_capped_demand(
            audit.listing(scope).where(all_not_null("werks")), dimensions
        )
        return _select_top_binding_caps(
            caps.where(caps.clipped > self.threshold)
        ).select(
            "*",
            *alias_columns(
                binding_attr="attr_dim",
                binding_attr_value="attr_val",
                rep_gen_art="gen_art_number",
                fix_action="'lift_cap'",
                fix_hint=render_template(
                    "Raise the planned share of {attr_dim} {attr_val} in {maj_cat}."
                ),
                root_cause=render_template(
                    "The {attr_dim} cap clipped {lost_qty:n} units on {binding_art_count} listing rows"
                    " of {maj_cat} at store {werks}, most of all for the value {attr_val}."
                ),
            ),
        )

    def with_store_priority(self, gaps: DataFrame, audit: Audit) -> DataFrame:
        priorities = audit.session_rank_figures(self.days).withColumnRenamed(
            "r4_priority", "store_priority"
        )
        return gaps.join(priorities, ["session_id", "werks"], "left")


def compute_capped_demand(listing: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Return the units `clipped` by the planned share and the `needed_share` to lift the cap, per row and dimension.

    Skips listing rows without a category or a positive base quantity. `clipped` is <= 0 if the cap is not binding.
    """
    return unpivot_dimensions(
        listing.where("mj_mbq > 0 AND maj_cat IS NOT NULL"),
        [*GRAIN, "gen_art_number"],
        dimensions,
        clipped="{dim}_req - {dim}_cont * mj_mbq",
        needed_share="{dim}_req / mj_mbq",
    )


def _select_top_binding_caps(binding_caps: DataFrame) -> DataFrame:
    """Return the top-ranked dimension per group, with its top value and top article, in a single scan.

    Each top row is selected with `min` over a struct whose leading fields are the sort keys, so every
    step benefits from partial aggregation before its shuffle.
    """
    dimension_keys = [*GRAIN, "attr_dim"]
    subtotals = binding_caps.groupingSets(
        [[*dimension_keys, "attr_val"], [*dimension_keys, "gen_art_number"]],
        *dimension_keys,
        "attr_val",
        "gen_art_number",
    ).agg(
        *alias_columns(
            is_value="grouping(attr_val) = 0", hits="count(*)", units="sum(clipped)"
        )
    )
    dimension_totals = subtotals.groupBy(*dimension_keys).agg(
        *alias_columns(
            all_hits="sum(hits) FILTER (WHERE is_value)",
            all_units="sum(units) FILTER (WHERE is_value)",
            value="""min(struct(-units, -hits, attr_val IS NULL, attr_val, hits, units))
                     FILTER (WHERE is_value)""",
            article="""min(struct(-units, gen_art_number IS NULL, gen_art_number))
                       FILTER (WHERE NOT is_value)""",
        )
    )
    top_caps = dimension_totals.groupBy(*GRAIN).agg(
        *alias_columns(
            cap="min(struct(-all_hits, -all_units, attr_dim, all_hits, all_units, value, article))"
        )
    )
    return top_caps.select(
        *GRAIN,
        *alias_columns(
            attr_dim="cap.attr_dim",
            attr_val="cap.value.attr_val",
            gen_art_number="cap.article.gen_art_number",
            lost_qty="cap.all_units",
            binding_art_count="cap.all_hits",
            binding_val_count="cap.value.hits",
            val_clipped_qty="cap.value.units",
        ),
    )
