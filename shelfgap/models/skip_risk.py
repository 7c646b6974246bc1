"""Predict which store and article lines the allocator will skip, using only listing features."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfgap.functions.columns import alias_columns
from shelfgap.operators.reshape import create_small_dataframe
from shelfgap.scratch import materialize

CASE = ["session_id", "werks", "gen_art_number"]

_QUANTITY_COLUMNS = (
    "msa_fnl_q",
    "opt_req",
    "mj_req",
    "stk_ttl",
    "st_rank",
    "age",
    "var_count",
    "var_fnl_count",
)
_FLAG_COLUMNS = ("listing", "is_new", "focus_w_cap", "focus_wo_cap", "i_rod")

# One skipped size labels the whole line as skipped, so take the minimum supply when its listing rows disagree.
_SUPPLY_COLUMNS = ("msa_fnl_q", "var_fnl_count", "listing")

# Quantities are log-transformed so that outliers do not dominate the fit. Null features are imputed as 0.
FEATURES = (
    *(f"log1p(greatest({name}, 0))" for name in _QUANTITY_COLUMNS),
    *(f"{name} != 0" for name in _FLAG_COLUMNS),
    "msa_fnl_q <= 0",
    "msa_fnl_q IS NULL",
    "st_rank IS NULL",
    "pow(log1p(greatest(msa_fnl_q, 0)), 2)",
    "pow(log1p(greatest(st_rank, 0)), 2)",
    "msa_fnl_q < opt_req",
    "var_fnl_count < var_count",
    "least(greatest(try_divide(var_fnl_count, var_count), 0), 1)",
)


def build_labelled_examples(listing: DataFrame, alloc: DataFrame) -> DataFrame:
    """Return the features (`signals`) and label (whether any size was `skipped`) for each line in both inputs."""
    agg_exprs = {
        name: f"min({name})" if name in _SUPPLY_COLUMNS else f"max({name})"
        for name in (*_QUANTITY_COLUMNS, *_FLAG_COLUMNS)
    }
    lines = listing.groupBy(*CASE).agg(*alias_columns(**agg_exprs))
    labels = alloc.groupBy(*CASE).agg(
        *alias_columns(skipped="max(if(alloc_status = 'SKIPPED', 1, 0))")
    )
    feature_exprs = ", ".join(f"coalesce(double({feature}), 0)" for feature in FEATURES)
    return lines.join(labels, CASE).selectExpr(
        *CASE, "skipped", f"array({feature_exprs}) AS signals"
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to labelled examples and save it to `model_path`, which must not exist yet.

    Iteratively reweighted least squares needs only a few passes over the data. One all-zero example per
    class acts as a prior, so that single-class or empty training data still gives finite coefficients.
    """
    zero_features = [0.0] * len(FEATURES)
    prior = create_small_dataframe(
        examples.sparkSession,
        [(0, zero_features), (1, zero_features)],
        "skipped int, signals array<double>",
    )
    training_data = _with_features(
        materialize(examples.select(*prior.columns).unionByName(prior))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", labelCol="skipped", regParam=1e-3, tol=1e-2
    )
    regression.fit(training_data).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's probability of being skipped (`risk`) with the saved model."""
    model = GeneralizedLinearRegressionModel.load(model_path).setPredictionCol("risk")
    return model.transform(_with_features(examples)).select(*CASE, "skipped", "risk")


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(col("signals")))
