"""Find rules that fire on the same key and so may share a root cause or double-count a loss."""

from pyspark.sql import DataFrame

from shelfgap.functions.columns import alias_columns, all_not_null, total

OVERLAP_KEYS = ["session_id", "store", "maj_cat"]


def find_overlapping_rules(alerts: DataFrame) -> DataFrame:
    """Return overlap metrics for each pair of rules that fire on the same session, store and category.

    Alerts are pre-aggregated to one row per key and rule, so with nine rules each key yields at most
    36 pairs regardless of how many alerts it has.
    """
    rule_losses = (
        alerts.where(all_not_null(*OVERLAP_KEYS))
        .groupBy(*OVERLAP_KEYS, "rule_id")
        .agg(*alias_columns(lost=total("lost_qty")))
    )
    key_counts = rule_losses.groupBy("rule_id").count()
    rule_pairs = (
        rule_losses.groupBy(*OVERLAP_KEYS)
        .agg(*alias_columns(rules="sort_array(collect_list(struct(rule_id, lost)))"))
        .selectExpr("rules", "posexplode(rules) AS (place, a)")
        .selectExpr("a", "explode(slice(rules, place + 2, size(rules))) AS b")
        .groupBy(*alias_columns(rule_a="a.rule_id", rule_b="b.rule_id"))
        .agg(
            *alias_columns(
                shared_spots="count(*)", shared_lost_qty="sum(least(a.lost, b.lost))"
            )
        )
    )
    return (
        rule_pairs.join(key_counts.toDF("rule_a", "spots_a"), "rule_a")
        .join(key_counts.toDF("rule_b", "spots_b"), "rule_b")
        .selectExpr(
            "rule_a",
            "rule_b",
            "spots_a",
            "spots_b",
            "shared_spots",
            "shared_spots / (spots_a + spots_b - shared_spots) AS jaccard",
            "shared_lost_qty",
        )
    )
