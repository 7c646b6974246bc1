"""Apply recency decay to stored alerts without rerunning the detectors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, expr, from_json, lit

from shelfgap.domain import RULE_WEIGHTS
from shelfgap.functions.columns import alias_columns
from shelfgap.functions.scoring import (
    coalesce_priority,
    recency_decay,
    severity,
    severity_bucket,
)

_PAYLOAD_SCHEMA = (
    "array<struct<store_priority: variant, majcat_priority: variant, end: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def rescore(alerts: DataFrame, as_of: date) -> DataFrame:
    """Recompute each alert's severity as of the audit day, with its old and new severity buckets.

    Priorities are read from the alert's JSON payload and default to neutral if it is malformed or lacks them.
    """
    weights = create_map(*(lit(item) for pair in RULE_WEIGHTS.items() for item in pair))
    # The parser ignores anything after the first value, so wrap the payload in an array and append a sentinel it cannot
    # contain: its own MD5 hash. The sentinel is the second element only if the payload is exactly one complete object.
    wrapped_json = expr(
        """'[' || detail_json || ',{"end":"' || md5(detail_json) || '"}]'"""
    )
    parsed = alerts.where(col("run_date") <= as_of).withColumn(
        "payload", from_json(wrapped_json, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    factors = {
        "store_priority": _extract_payload_priority("store_priority"),
        "majcat_priority": _extract_payload_priority("majcat_priority"),
        "recency_decay": recency_decay("run_date", as_of),
        "rule_weight": coalesce(weights[col("rule_id")], lit(1.0)),
    }
    return (
        parsed.withColumns(factors)
        .withColumn("new_severity", severity())
        .select(
            "alert_id",
            "rule_id",
            *factors,
            "new_severity",
            *alias_columns(
                old_bucket=severity_bucket("round(severity, 6)"),
                new_bucket=severity_bucket("round(new_severity, 6)"),
            ),
        )
    )


def _extract_payload_priority(field: str) -> Column:
    # Non-numeric values serialize to JSON with quotes, braces or letters, so they fail the cast.
    return coalesce_priority(
        f"if(get(payload, 1).end = md5(detail_json), try_cast(to_json(payload[0].{field}) AS DOUBLE), NULL)"
    )
