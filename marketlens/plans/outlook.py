"""Index and up/down calls beyond the daily bar loads: from raw ticks, for new listings, and from single responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import finite, from_epoch_ms, iso_text, round_half_even
from marketlens.operators.indicators import HORIZONS
from marketlens.operators.logistic import FEATURES, Z_FEATURES, score_expr
from marketlens.plans.features import load_clean_bars
from marketlens.plans.points import hourly_bars_from_ticks
from marketlens.plans.registry import registry_score
from marketlens.plans.training import (
    TARGETS, features_with_future, fit_models, kept_rows, model_table, pooled_models, standardise_in_place, with_folds, z_columns)
from marketlens.session import write_and_read
from marketlens.sources.bars import MEASURES, SERIES
from marketlens.sources.payloads import SERIES_KEYS, pairs, parse
from marketlens.sources.tables import read_table


def _complete() -> Column:
    """Whether all model features of a row are present and finite."""
    found = F.lit(True)
    for f in FEATURES:
        found = found & finite(F.col(f))
    return found


def run_on_bars(bars: DataFrame) -> DataFrame:
    """Features, models and the present outlook of every series of ``bars``; writes the feature and model tables.

    A call comes from each horizon's own model and the newest row that has all features.
    """
    spark = bars.sparkSession
    feats = write_and_read(spark, features_with_future(bars), "feature_table")
    models = write_and_read(spark, model_table(with_folds(standardise_in_place(kept_rows(feats)))), "model_table")

    # A constant feature has coefficient 0, so any scale but 0 gives the same score.
    scales = F.transform("feature_scales", lambda s: F.when(s == 0, 1.0).otherwise(s)).alias("feature_scales")
    fields = F.struct(F.array(*map(F.lit, FEATURES)).alias("feature_names"), "feature_means", scales, "coefficients", "intercept")
    own = [F.first(F.when((F.col("horizon") == h) & (F.col("status") == "ok"), fields), ignorenulls=True).alias(f"model_{h}") for h in HORIZONS]
    per_series = models.groupBy(*SERIES).agg(F.max("n_rows").alias("n_training_rows"), *own)
    newest = feats.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_bars"), F.max_by(F.struct("ts", "fg_index"), F.col("ts")).alias("last"),
        F.max_by(F.struct("ts", *FEATURES), F.when(_complete(), F.col("ts"))).alias("basis"))
    return newest.join(per_series, SERIES, "left").select("*", "basis.*").select(
        *SERIES, "n_bars", F.coalesce("n_training_rows", F.lit(0)).cast("long").alias("n_training_rows"),
        F.col("last.ts").alias("last_hour"), F.col("last.fg_index").alias("current_fg_index"), F.col("basis.ts").alias("basis_hour"),
        *[(registry_score(f"model_{h}") > 0).alias(f"up_{h}") for h in HORIZONS])


def market_run_from_points(spark: SparkSession, base: str) -> DataFrame:
    """The whole run on the raw point stream: hourly bars, indicators, new models, and each series' index and calls."""
    bars = write_and_read(spark, hourly_bars_from_ticks(spark, base), "hourly_bars")
    return run_on_bars(bars.select(*SERIES, F.col("hour").alias("ts"), *MEASURES))


def forecast_new_listings(spark: SparkSession, base: str) -> DataFrame:
    """Calls for the series and horizons without a model of their own, by the model pooled over all series.

    A series is standardised with the mean and deviation of its own complete
    rows.  One with a single such row scores the pooled intercept.
    """
    feats = write_and_read(spark, features_with_future(load_clean_bars(spark, base)), "listing_features")
    kept = kept_rows(feats)
    pooled = pooled_models(write_and_read(spark, standardise_in_place(kept).select(*Z_FEATURES, *TARGETS), "pooled_training_rows"))

    complete = _complete()
    usable = feats.groupBy(*SERIES).agg(
        F.count_if(complete).alias("n_rows"), F.max_by(F.struct("ts", *FEATURES), F.when(complete, F.col("ts"))).alias("basis"),
        *[F.avg(F.when(complete, F.col(f))).alias(f"_mean_{f}") for f in FEATURES],
        *[F.stddev_pop(F.when(complete, F.col(f))).alias(f"_scale_{f}") for f in FEATURES])
    # A model can be trained where both labels occur.
    trained = kept.groupBy(*SERIES).agg(F.array_compact(F.array(*[
        F.when(F.min(f"target_{h}") != F.max(f"target_{h}"), F.lit(h)) for h in HORIZONS])).alias("trained"))
    without = usable.join(trained, SERIES, "left").withColumn("horizon", F.explode(F.array_except(
        F.array(*map(F.lit, HORIZONS)), F.coalesce("trained", F.array().cast("array<string>")))))
    scored = z_columns(without.select("*", "basis.*")).join(F.broadcast(pooled.drop("n_rows")), "horizon", "left").withColumn("score", score_expr())
    return scored.select(
        *SERIES, "horizon", "n_rows", F.col("basis.ts").alias("basis_ts"),
        (1 / (1 + F.exp(-F.col("score")))).alias("probability"), (F.col("score") > 0).alias("prediction"))


RESPONSE = ["payload_id"]


def response_bars(responses: DataFrame) -> DataFrame:
    """The stamps that all three lists of a response hold, with their measures; of a repeated stamp the last pair counts."""
    each = pairs(responses, RESPONSE).where("epoch_ms IS NOT NULL")
    place = {m: F.when(F.col("metric") == m, F.col("pos")) for m in SERIES_KEYS.values()}
    stamps = each.groupBy(*RESPONSE, "epoch_ms").agg(
        *[F.max_by("value", at).alias(m) for m, at in place.items()], F.count_distinct("metric").alias("_lists"))
    return stamps.where(F.col("_lists") == len(SERIES_KEYS)).select(*RESPONSE, from_epoch_ms("epoch_ms").alias("ts"), *MEASURES)


def replay_market_responses(spark: SparkSession, base: str) -> DataFrame:
    """What the index and forecast entry points would have answered from each landed response alone.

    The prediction is the 7d model's call on the last training row; a
    confidence is the cross-validated accuracy of its horizon.
    """
    landed = parse(read_table(spark, base, "market_payloads")).where("status = 'ok'")
    responses = write_and_read(spark, landed.drop("payload", "status", "asset_id"), "valid_responses")
    feats = write_and_read(spark, features_with_future(response_bars(responses), RESPONSE), "response_features")
    rows = write_and_read(spark, with_folds(standardise_in_place(kept_rows(feats), RESPONSE), RESPONSE), "response_training_rows")

    newest = feats.groupBy(*RESPONSE).agg(F.count(F.lit(1)).alias("n_rows"), F.max_by(F.struct("ts", "fg_index"), F.col("ts")).alias("last"))
    basis = rows.groupBy(*RESPONSE).agg(F.count(F.lit(1)).alias("n_training_rows"), F.max_by(F.struct("ts", *Z_FEATURES), F.col("ts")).alias("basis"))
    model = F.when((F.col("horizon") == "7d") & (F.col("status") == "ok"), F.struct("coefficients", "intercept"))
    models = fit_models(rows, RESPONSE, cross_validate=True).groupBy(*RESPONSE).agg(
        F.first(model, ignorenulls=True).alias("model"),
        *[round_half_even(F.max(F.when(F.col("horizon") == h, F.col("cv_score"))), 4).alias(f"confidence_{h}") for h in HORIZONS])
    answered = responses.drop("_p").join(newest, RESPONSE, "left").join(basis, RESPONSE, "left").join(models, RESPONSE, "left")
    return answered.select("*", *[F.col(f"basis.{z}").alias(z) for z in Z_FEATURES], "model.*").select(
        "payload_id", "symbol", F.lower(F.trim("currency")).alias("currency"), "days", "fetched_at",
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_rows", "n_training_rows")],
        F.col("last.fg_index").alias("current_fg_index"), iso_text("last.ts").alias("fg_timestamp"), (score_expr() > 0).alias("prediction"),
        F.when(F.col("model").isNotNull(), iso_text("basis.ts")).alias("forecast_timestamp"), *[f"confidence_{h}" for h in HORIZONS])
