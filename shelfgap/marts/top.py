"""Top-alerts mart: the latest alerts, ranked by severity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, datediff, desc, desc_nulls_last, expr, lit

from shelfgap.functions.scoring import severity_bucket
from shelfgap.operators.joins import lookup
from shelfgap.operators.ranking import with_global_row_number
from shelfgap.silver.masters import get_article_details, get_store_details


def get_latest_alerts(alerts: DataFrame, as_of: date) -> DataFrame:
    """Return the alerts from the latest run date on or before `as_of`, and from the day before that date."""
    alerts_to_date = alerts.where(col("run_date") <= as_of)
    start_date = alerts_to_date.agg(expr("date_sub(max(run_date), 1)"))
    return alerts_to_date.where(col("run_date") >= start_date.scalar())


def ranked_alerts(
    alerts: DataFrame, stores: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Enrich the latest alerts with store and product details, age, a gapless severity rank and a severity bucket."""
    order = [desc_nulls_last("severity"), desc("run_date"), asc("alert_id")]
    ranked = with_global_row_number(
        get_latest_alerts(alerts, as_of), order, "severity_rank"
    )
    article_details = get_article_details(
        products, "gen_art_desc", "maj_cat", "mrp", "ssn"
    ).withColumnsRenamed(
        {"maj_cat": "prod_maj_cat", "mrp": "prod_mrp", "ssn": "prod_ssn"}
    )
    store_details = get_store_details(stores)
    return lookup(
        lookup(ranked, article_details, "gen_art_number"), store_details, "store"
    ).select(
        *alerts.columns,
        *store_details.columns[1:],
        *article_details.columns[1:],
        datediff(lit(as_of), "run_date").alias("days_since"),
        "severity_rank",
        severity_bucket("severity").alias("severity_bucket"),
    )
