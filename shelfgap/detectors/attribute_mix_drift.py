"""R3: a category shipped an attribute value, such as a colour, far above or below its planned share."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from shelfgap.audit import Audit
from shelfgap.detectors.base import SessionDetector
from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.text import render_template
from shelfgap.operators.reshape import union_all, unpivot_dimensions
from shelfgap.silver.scope import Scope

GRAIN = ["session_id", "maj_cat", "attr_dim"]

# Dimensions checked by this rule, mapped to their display labels.
DIMENSION_LABELS = {
    "rng_seg": "Price range",
    "m_yarn_02": "Yarn",
    "weave_2": "Weave",
    "fab": "Fabric",
    "clr": "Colour",
    "m_vnd_cd": "Vendor",
    "fit": "Fit",
}

# Likely cause -> (SQL predicate that identifies it, explanation shown to planners).
CAUSES = {
    "vendor_skew": (
        "attr_dim = 'M_VND_CD' AND drift_signed > 0",
        "supply leans on this one vendor",
    ),
    "vendor_stock_out": (
        "attr_dim = 'M_VND_CD'",
        "the centres have probably run out of this vendor's goods",
    ),
    "colour_surplus": (
        "attr_dim = 'CLR' AND drift_signed > 0",
        "spare stock in this colour is being pushed out",
    ),
    "colour_stock_gap": (
        "attr_dim = 'CLR'",
        "the centres probably hold too little of this colour",
    ),
    "fabric_pool": (
        "attr_dim = 'FAB'",
        "the fabrics in stock are not the mix that was planned",
    ),
    "segment_mismatch": (
        "attr_dim = 'RNG_SEG'",
        "stores get other price ranges than they were planned for",
    ),
    "fit_ignored": ("attr_dim = 'FIT'", "the allocator does not steer by fit"),
    "yarn_off_plan": (
        "attr_dim = 'M_YARN_02'",
        "the yarns bought do not follow the yarn plan",
    ),
    "weave_off_plan": (
        "attr_dim = 'WEAVE_2'",
        "the weaves available do not match the weave plan",
    ),
}


@dataclass(frozen=True, kw_only=True)
class AttributeMixDrift(SessionDetector):
    """Flag the value with the largest absolute drift above `threshold` per session, category and dimension.

    The allocator does not plan by fit, so fit is compared with a planned share of 0 unless `use_fit` is set.
    """

    rule_id = "R3"
    evidence = (
        "attr_dim",
        "attr_val",
        "baseline_pct",
        "actual_pct",
        "drift_signed",
        "drift_abs",
        "drift_threshold",
        "mj_total_ship",
        "lost_qty",
    )
    payload_decimals = {"lost_qty": 2} | dict.fromkeys(
        ("baseline_pct", "actual_pct", "drift_signed", "drift_abs", "majcat_priority"),
        4,
    )

    weight: float = RULE_WEIGHTS["R3"]
    threshold: float = 0.15
    escalate_above: float = 0.30
    use_fit: bool = False

    def session_gaps(self, audit: Audit, scope: Scope) -> DataFrame:
        listing = audit.listing(scope)
        if not self.use_fit:
            listing = listing.withColumn("fit_cont", lit(0.0))
        drifts = compare_attribute_shares(
            listing, audit.alloc(scope), list(DIMENSION_LABELS)
        ).select(
            *GRAIN,
            "attr_val",
            *alias_columns(
                baseline_pct="plan_share",
                actual_pct="actual_share",
                drift_signed="round(actual_share - plan_share, 9)",
                drift_abs="abs(drift_signed)",
                drift_threshold=lit(self.threshold),
                mj_total_ship="category_units",
                lost_qty="drift_abs * category_units",
            ),
        )
        drift_window = Window.partitionBy(*GRAIN).orderBy(desc("drift_abs"), "attr_val")
        top_drifts = (
            drifts.where("drift_abs > drift_threshold AND mj_total_ship > 0")
            .withColumn("place", row_number().over(drift_window))
            .where("place = 1")
        )
        cause = coalesce(
            *(when(expr(predicate), name) for name, (predicate, _) in CAUSES.items())
        )
        return top_drifts.withColumn("likely_cause", cause).withColumns(
            {"root_cause": _format_root_cause(), "fix_action": self._fix_action()}
        )

    def _fix_action(self) -> Column:
        return (
            when(
                expr("drift_signed < 0 AND attr_dim IN ('CLR', 'M_VND_CD')"),
                "dc_redistribute",
            )
            .when(col("drift_abs") > self.escalate_above, "escalate")
            .when(expr("attr_dim IN ('FAB', 'RNG_SEG', 'FIT')"), "manual_force")
            .otherwise("investigate")
        )


def compare_attribute_shares(
    listing: DataFrame, alloc: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return planned and shipped shares per session, category, dimension and value present in either input.

    `category_units`, the denominator of `actual_share`, includes units whose attribute value is null.
    """
    category_keys = ["session_id", "maj_cat"]
    planned = unpivot_dimensions(
        listing, category_keys, dimensions, share="{dim}_cont", is_listing="true"
    )
    shipped = unpivot_dimensions(
        alloc.where("ship_qty > 0"), category_keys, dimensions, units="ship_qty"
    )
    value_stats = (
        union_all([planned, shipped])
        .where(all_not_null("maj_cat"))
        .groupBy(*GRAIN, "attr_val")
        .agg(
            *alias_columns(
                plan_share="coalesce(avg(share), 0)",
                ship_qty=total("units"),
                presence="""CASE WHEN count(units) = 0 THEN 'listed_only'
                                 WHEN count(is_listing) = 0 THEN 'shipped_only' ELSE 'both' END""",
            )
        )
    )
    return (
        value_stats.withColumn(
            "category_units", F.sum("ship_qty").over(Window.partitionBy(*GRAIN))
        )
        .where(all_not_null("attr_val"))
        .withColumn(
            "actual_share", expr("coalesce(try_divide(ship_qty, category_units), 0)")
        )
    )


def _format_root_cause() -> Column:
    labels = create_map(
        *(
            lit(text)
            for dim, label in DIMENSION_LABELS.items()
            for text in (dim.upper(), label)
        )
    )
    drift_summary = render_template(
        " {attr_val} ({attr_dim}) made up {actual_pct:%} of {maj_cat} against a plan of {baseline_pct:%},"
        " a drift of {drift_signed:%}; "
    )
    reasons = create_map(
        *(
            lit(text)
            for name, (_, reason) in CAUSES.items()
            for text in (name, f"{reason}.")
        )
    )
    return concat(labels[col("attr_dim")], drift_summary, reasons[col("likely_cause")])
