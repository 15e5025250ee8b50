"""Scoring with the registry of trained direction models.

Each registry row carries the feature names, the scaling (means and
positive scales) and the coefficients, so a feature row is scored natively
as ``intercept + sum_i coef_i * (x_i - mean_i) / scale_i``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import finite
from marketlens.operators.logistic import FEATURES
from marketlens.plans.features import feature_rows, latest_per_series, load_clean_bars
from marketlens.sources.bars import SERIES
from marketlens.sources.tables import read_table

MODEL_KEY = ["symbol", "currency", "horizon"]


def latest_models(models: DataFrame) -> DataFrame:
    """The current model of every series and horizon (latest ``trained_at``, then larger id)."""
    return models.groupBy(*MODEL_KEY).agg(
        F.max_by(F.struct(*[c for c in models.columns if c not in MODEL_KEY]),
                 F.struct("trained_at", "model_id")).alias("_m"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select(*MODEL_KEY, "_m.*", "n_versions")


def latest_model_per_series(spark: SparkSession, base: str) -> DataFrame:
    """Current registry model per series and horizon with its version count."""
    models = latest_models(read_table(spark, base, "direction_models"))
    return models.select(*MODEL_KEY, "model_id", "trained_at", "n_versions")


def registry_score(model: str | None = None) -> Column:
    """Score of a feature row under a registry model, features looked up by name.

    With ``model`` the registry fields are read from that struct column.
    """
    def m(name: str) -> Column:
        return F.col(f"{model}.{name}") if model else F.col(name)

    total = m("intercept")
    for f in FEATURES:
        # 0-based position of the feature; -1 (absent) reads as NULL.
        idx = F.array_position(m("feature_names"), F.lit(f)).cast("int") - 1
        z = (F.col(f) - F.get(m("feature_means"), idx)) / F.get(m("feature_scales"), idx)
        total = total + F.get(m("coefficients"), idx) * z
    return total


def scorable(feats: DataFrame) -> DataFrame:
    """Feature rows whose nine model features are all present and finite."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & finite(F.col(f))
    return feats.where(cond)


def in_feature_order(models: DataFrame) -> DataFrame:
    """Registry rows with means, scales and coefficients reordered to ``FEATURES``.

    The lookup by feature name runs once per model on the small registry, so
    scoring a feature row needs only fixed array positions.
    """
    def ordered(col: str):
        return F.array(*[
            F.get(F.col(col), F.array_position(F.col("feature_names"), F.lit(f)).cast("int") - 1)
            for f in FEATURES
        ])

    return models.withColumns({
        "feature_means": ordered("feature_means"),
        "feature_scales": ordered("feature_scales"),
        "coefficients": ordered("coefficients"),
        "feature_names": F.array(*[F.lit(f) for f in FEATURES]),
    })


def ordered_score() -> Column:
    """Score of a feature row under a registry row already in ``FEATURES`` order."""
    total = F.col("intercept")
    for i, f in enumerate(FEATURES, start=1):
        z = (F.col(f) - F.element_at("feature_means", i)) / F.element_at("feature_scales", i)
        total = total + F.element_at("coefficients", i) * z
    return total


def predictions(feats: DataFrame, models: DataFrame) -> DataFrame:
    joined = scorable(feats).join(in_feature_order(models), SERIES)
    score = ordered_score()
    return joined.select(
        *SERIES, "ts", "horizon", "model_id", score.alias("score"),
    ).select(
        "*",
        F.when(F.col("score") > 0, 1).otherwise(0).cast("int").alias("prediction"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score")))).alias("probability"),
    )


def predict_with_registry(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Every complete feature row scored by its series' current model per horizon."""
    feats = feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows)
    models = latest_models(read_table(spark, base, "direction_models"))
    return predictions(feats, models)


def registry_scoring_latest(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Current call per series and horizon from the newest complete feature row."""
    preds = predict_with_registry(spark, base, chunk_rows)
    latest = latest_per_series(preds.select(*MODEL_KEY, "ts", "model_id", "score", "probability"), MODEL_KEY)
    return latest.select(*MODEL_KEY, F.col("ts").alias("basis_ts"), "model_id", "score",
                         (F.col("score") > 0).alias("prediction"), "probability")


# Reference SQL (DuckDB, tables registered as views under their names).
LATEST_MODEL_PER_SERIES_SQL = """
SELECT symbol, currency, horizon, model_id, trained_at, n_versions FROM (
  SELECT symbol, currency, horizon, model_id, trained_at,
         row_number() OVER (PARTITION BY symbol, currency, horizon ORDER BY trained_at DESC, model_id DESC) AS r,
         count(*) OVER (PARTITION BY symbol, currency, horizon) AS n_versions
  FROM direction_models
) WHERE r = 1"""


def registry_backtest(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Hit rate of every registry model on the feature rows after it was trained.

    Each model scores every complete feature row of its series stamped after
    its ``trained_at`` whose future price at the model's horizon is known;
    the row's realised direction is the up/down label of that horizon.  This
    measures a stored model on all later bars, where the served-forecast
    accuracy only sees the bars forecasts were issued for.  The join pairs a
    series' rows with that series' few model versions only.
    """
    from marketlens.operators.indicators import HORIZONS
    from marketlens.plans.training import features_with_future

    feats = scorable(features_with_future(load_clean_bars(spark, base), chunk_rows=chunk_rows))
    label = F.lit(None).cast("int")
    known = F.lit(False)
    for h in HORIZONS:
        label = F.when(F.col("horizon") == h, F.col(f"target_{h}")).otherwise(label)
        known = F.when(F.col("horizon") == h, F.col(f"price_{h}").isNotNull()).otherwise(known)
    models = read_table(spark, base, "direction_models")
    scored = feats.join(models, SERIES).where((F.col("ts") > F.col("trained_at")) & known)
    scored = scored.select("model_id", *MODEL_KEY, "trained_at", "ts", label.alias("label"),
                           F.when(registry_score() > 0, 1).otherwise(0).alias("prediction"))
    return scored.groupBy("model_id", *MODEL_KEY, "trained_at").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("label") == F.col("prediction")).alias("n_hits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).withColumn("accuracy", F.col("n_hits") / F.col("n_scored"))
