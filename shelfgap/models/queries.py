"""Entry points that run the models on the tables in a data folder."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfgap.audit import Audit
from shelfgap.domain import DEFAULT_AUDIT_DAY
from shelfgap.models import skip_risk
from shelfgap.models.size_forecast import forecast_week
from shelfgap.models.size_profiles import cluster_stores, compute_size_shares
from shelfgap.scratch import new_scratch_path
from shelfgap.sources.tables import Tables


def learn_skip_risk(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AUDIT_DAY,
    days: int = 7,
    model_path: str | None = None,
) -> DataFrame:
    """Train on all sessions before the last `days` days, save the model, and score the held-out days' lines."""
    audit = Audit.of_folder(spark, folder, as_of)
    train_scope = audit.on(as_of - timedelta(days=days + 1)).scope(days=None)
    holdout_scope = audit.scope(days)
    model_path = model_path or new_scratch_path(spark, "skip-risk")
    skip_risk.train(
        skip_risk.build_labelled_examples(
            audit.listing(train_scope), audit.alloc(train_scope)
        ),
        model_path,
    )
    return skip_risk.score(
        skip_risk.build_labelled_examples(
            audit.listing(holdout_scope), audit.alloc(holdout_scope)
        ),
        model_path,
    )


def cluster_store_size_profiles(
    spark: SparkSession, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster stores by each letter size's share of their sales."""
    tables = Tables.in_folder(spark, folder)
    return cluster_stores(
        compute_size_shares(tables["daily_sales"], tables["product_master"]),
        num_clusters,
    )


def forecast_size_demand(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AUDIT_DAY
) -> DataFrame:
    """Forecast demand for the week ending on the audit day, holding out that week's sales."""
    tables = Tables.in_folder(spark, folder)
    return forecast_week(
        tables["daily_sales"], tables["product_master"], as_of - timedelta(days=6)
    )
