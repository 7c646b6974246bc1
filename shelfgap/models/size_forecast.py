"""Weekly demand forecast per store, category and size, for use when the sales feed is stale."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, datediff, expr, lit, struct

from shelfgap.functions.columns import alias_columns, all_not_null, total
from shelfgap.functions.time import nanos_to_date
from shelfgap.scratch import materialize
from shelfgap.silver.masters import enrich_sales_with_size

# Grid search candidates: (weight of the median versus the mean, damping factor).
BLEND_GRID = tuple(product((1.0, 0.5, 0.0), (1.0, 0.95, 0.9, 0.85)))


def forecast_week(sales: DataFrame, products: DataFrame, start_date: date) -> DataFrame:
    """Forecast the seven days from `start_date`, alongside the previous week's sales and the actuals.

    Weekly sales of one size are sparse and spiky, so each series is forecast as a damped blend of its
    median and mean over all earlier weeks. A grid search picks the blend with the lowest absolute error
    across all series, backtested on the last known week. No data from `start_date` onward affects the forecast.
    """
    history = materialize(_build_weekly_series(sales, products, start_date))

    backtest = _with_demand_levels(
        history, "if(size(weeks) > 1, slice(weeks, 2, size(weeks)), weeks)"
    )
    # Round the errors so that floating-point summation order cannot break ties between equally good blends.
    errors = [
        struct(
            F.round(
                F.sum(
                    F.abs(
                        _blend_forecast(f"{weight}D", f"{damping}D") - expr("weeks[0]")
                    )
                ),
                6,
            ).alias("error"),
            *alias_columns(weight=f"{weight}D", damping=f"{damping}D"),
        )
        for weight, damping in BLEND_GRID
    ]
    best_params = backtest.agg(array_min(array(*errors))).scalar()

    fitted = _with_demand_levels(history, "weeks").withColumn("best", best_params)
    return fitted.select(
        "store_code",
        "maj_cat",
        "sz",
        *alias_columns(last_week_qty="weeks[0]"),
        "actual_qty",
        _blend_forecast("best.weight", "best.damping").alias("forecast_qty"),
    )


def _build_weekly_series(
    sales: DataFrame, products: DataFrame, start_date: date
) -> DataFrame:
    """Return weekly units (`weeks`, latest first) and the forecast week's actuals for each series with prior sales."""
    valid_sales = sales.where("sale_qty > 0").where(
        all_not_null("store_code", "sales_date")
    )
    sales_with_age = enrich_sales_with_size(valid_sales, products).withColumn(
        "age", datediff(lit(start_date), nanos_to_date("sales_date"))
    )
    weekly = materialize(
        sales_with_age.groupBy(
            "store_code", "maj_cat", "sz", *alias_columns(weeks_back="ceil(age / 7)")
        ).agg(*alias_columns(units=total("sale_qty"), oldest="max(age)"))
    )

    # Weeks with no feed data and the feed's partial first week are missing data, not zero sales.
    feed_weeks = "filter(collect_set(weeks_back), back -> back > 1 AND back <= max(oldest) div 7)"
    known_weeks = weekly.agg(
        expr(f"sort_array(array_append({feed_weeks}, 1L))")
    ).scalar()
    series = weekly.groupBy("store_code", "maj_cat", "sz").agg(
        *alias_columns(
            units="map_from_entries(collect_list(struct(weeks_back, units)))",
            oldest="max(oldest)",
        )
    )
    return (
        series.where("oldest > 0")
        .withColumn("known", known_weeks)
        .select(
            "store_code",
            "maj_cat",
            "sz",
            *alias_columns(
                weeks="transform(known, back -> coalesce(units[back], 0))",
                actual_qty="coalesce(units[0], 0)",
            ),
        )
    )


def _with_demand_levels(series: DataFrame, weeks_expr: str) -> DataFrame:
    return series.select(
        "*",
        *alias_columns(
            ordered=f"sort_array({weeks_expr})",
            median_week="(ordered[int((size(ordered) - 1) div 2)] + ordered[int(size(ordered) div 2)]) / 2",
            mean_week="aggregate(ordered, 0D, (sum, units) -> sum + units) / size(ordered)",
        ),
    )


def _blend_forecast(weight: str, damping: str) -> Column:
    return expr(f"{damping} * ({weight} * median_week + (1 - {weight}) * mean_week)")
