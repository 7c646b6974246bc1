"""Deterministic finding ids that, unlike alert ids, are stable across refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, to_json

from shelfgap.functions.columns import alias_columns
from shelfgap.operators.joins import lookup

# The natural key of a finding.
FINDING_KEYS = (
    "rule_id",
    "session_id",
    "run_date",
    "store",
    "maj_cat",
    "gen_art_number",
    "var_art",
    "attr_dim",
    "attr_val",
)


def finding_id() -> Column:
    """Return a SHA-256 hash of the finding's natural key, stable across refreshes.

    The JSON encoding includes field names and omits nulls, so null and the empty string hash
    differently, as does the same value in different columns.
    """
    return sha2(to_json(struct(*FINDING_KEYS), {"ignoreNullFields": "true"}), 256)


def identify_duplicate_findings(alerts: DataFrame) -> DataFrame:
    """Return each alert's `finding_id`, with that finding's row count (`copies`) and lowest alert id."""
    finding_id_col = finding_id().alias("finding_id")
    duplicates = (
        alerts.groupBy(*FINDING_KEYS)
        .agg(*alias_columns(copies="count(*)", first_alert_id="min(alert_id)"))
        .where("copies > 1")
        .select(finding_id_col, "copies", "first_alert_id")
    )
    return lookup(
        alerts.select("alert_id", finding_id_col), duplicates, "finding_id"
    ).select(
        "alert_id",
        "finding_id",
        *alias_columns(
            copies="coalesce(copies, 1)",
            first_alert_id="coalesce(first_alert_id, alert_id)",
        ),
    )
