"""Tests for the models on held-out data and degenerate input."""

from datetime import date, timedelta

import numpy as np
import pytest

from shelfgap.models import queries, skip_risk
from shelfgap.models.size_forecast import forecast_week
from shelfgap.models.size_profiles import cluster_stores, compute_size_shares
from tests.builders import (
    allocated,
    make_dataframe,
    make_listing_row,
    to_epoch_nanos,
    values,
)

FIRST_DAY = date(2024, 1, 24)
PRODUCTS = [
    {"article_number": size, "maj_cat": "TEE", "sz": size}
    for size in ("S", "M", "M", "xl ")
]


def make_sale_row(qty, days_before: int = 1, store="W", size: str = "M") -> dict:
    sale_date = FIRST_DAY - timedelta(days_before)
    return {
        "store_code": store,
        "article_number": size,
        "sales_date": to_epoch_nanos(str(sale_date)),
        "sale_qty": qty,
    }


def test_skip_risk_meets_auc_and_calibration_targets_on_held_out_sessions(
    spark, dirty_folder
):
    scored_pdf = queries.learn_skip_risk(spark, dirty_folder).toArrow().to_pandas()
    positives = scored_pdf.risk[scored_pdf.skipped == 1]
    negatives = scored_pdf.risk[scored_pdf.skipped == 0]
    auc = (
        scored_pdf.risk.rank()[positives.index].mean() - (len(positives) + 1) / 2
    ) / len(negatives)
    assert min(len(positives), len(negatives)) >= 200
    assert auc >= 0.75
    assert scored_pdf.risk.between(0, 1).all()
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.skipped.mean(), abs=0.05)


@pytest.mark.parametrize(
    "history", ["false", "true"], ids=["no history", "one outcome"]
)
def test_skip_risk_is_valid_probability_with_empty_or_single_class_training_data(
    spark, tmp_path, history
):
    listing_rows = [
        make_listing_row(),
        make_listing_row(),
        make_listing_row(
            gen_art_number=2, msa_fnl_q=-5.0, var_count=0, var_fnl_count=3
        ),
    ]
    alloc_rows = [
        allocated(),
        allocated(gen_art_number=2, alloc_status=None),
        allocated(werks=None),
    ]
    examples_df = skip_risk.build_labelled_examples(
        make_dataframe(spark, "listing_history", listing_rows),
        make_dataframe(spark, "alloc_history", alloc_rows),
    )
    skip_risk.train(examples_df.where(history), str(tmp_path / "model"))
    risks = values(skip_risk.score(examples_df, str(tmp_path / "model")), "risk")
    assert len(risks) == 2 and all(0 <= risk <= 1 for (risk,) in risks)


def test_store_clusters_are_compact_and_consistent_with_centroids(spark, dirty_folder):
    stores_pdf = (
        queries.cluster_store_size_profiles(spark, dirty_folder).toArrow().to_pandas()
    )
    shares = np.stack(stores_pdf.shares)
    assigned_centroids = np.stack(stores_pdf.centre)
    centroids = {
        cluster: shares[stores_pdf.cluster_id == cluster].mean(axis=0)
        for cluster in set(stores_pdf.cluster_id)
    }
    min_sq_distances = np.min(
        [((shares - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert set(centroids) <= {0, 1, 2, 3}
    assert np.allclose(
        assigned_centroids, [centroids[cluster] for cluster in stores_pdf.cluster_id]
    )
    assert np.allclose(
        stores_pdf.sq_distance, ((shares - assigned_centroids) ** 2).sum(axis=1)
    )
    assert np.isclose(stores_pdf.sq_distance, min_sq_distances).mean() >= 0.95
    assert (
        stores_pdf.sq_distance.sum()
        <= 0.75 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("stores", [0, 1, 3])
def test_clustering_handles_fewer_distinct_stores_than_clusters(spark, stores):
    excluded_rows = [
        make_sale_row(-1.0, store="returns"),
        make_sale_row(1.0, store=None),
        make_sale_row(1.0, store="odd size", size="xl "),
    ]
    sales_df = make_dataframe(
        spark,
        "daily_sales",
        [*excluded_rows, *(make_sale_row(2.0, store=f"W{i}") for i in range(stores))],
    )
    clustered_df = cluster_stores(
        compute_size_shares(sales_df, make_dataframe(spark, "product_master", PRODUCTS))
    )
    assert values(clustered_df, "units", "sq_distance") == [(2.0, 0.0)] * stores


def test_forecast_beats_naive_last_week_baseline(spark, dirty_folder):
    forecast_pdf = (
        queries.forecast_size_demand(spark, dirty_folder).toArrow().to_pandas()
    )
    assert len(forecast_pdf) >= 500 and (forecast_pdf.forecast_qty >= 0).all()
    forecast_error, naive_error = (
        (forecast_pdf[column] - forecast_pdf.actual_qty).abs().sum()
        for column in ("forecast_qty", "last_week_qty")
    )
    assert forecast_error < 0.95 * naive_error


def test_forecast_does_not_leak_future_data(spark):
    products_df = make_dataframe(spark, "product_master", PRODUCTS)
    past_sales = [
        *(make_sale_row(4.0, days) for days in (7, 14, 21)),
        make_sale_row(None),
        make_sale_row(-2.0),
        make_sale_row(1.0, 2, store="new"),
    ]
    future_sales = [
        make_sale_row(50.0, 0),
        make_sale_row(9.0, -7),
        make_sale_row(5.0, 0, store="only later"),
    ]
    past_only_df, with_future_df = (
        forecast_week(
            make_dataframe(spark, "daily_sales", sales), products_df, FIRST_DAY
        )
        for sales in (past_sales, past_sales + future_sales)
    )
    assert values(past_only_df, "store_code", "forecast_qty") == values(
        with_future_df, "store_code", "forecast_qty"
    )
    assert values(
        with_future_df.where("store_code = 'W'"),
        "last_week_qty",
        "actual_qty",
        "forecast_qty",
    ) == [(4, 50, 4)]


def test_forecast_uses_full_sales_history(spark):
    sales = [
        make_sale_row(5.0 if weeks_ago <= 8 else 5_000.0, 7 * weeks_ago)
        for weeks_ago in range(1, 53)
    ]
    forecast_df = forecast_week(
        make_dataframe(spark, "daily_sales", sales),
        make_dataframe(spark, "product_master", PRODUCTS),
        FIRST_DAY,
    )
    assert forecast_df.first().forecast_qty > 1_000
