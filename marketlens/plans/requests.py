"""The service's request log: validation and point-in-time answers.

Requests are checked in the entry points' order: the route must be exactly
``chart``, ``predict`` or ``fgindex``; a ``predict`` period must be exactly
``1h``, ``1d`` or ``7d``; the symbol must be a listed asset.  A NULL currency
means ``usd``.  Answers use only what was known at the request time, found
with the bucketed as-of lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import day_of, iso_text
from marketlens.operators.asof import asof_latest
from marketlens.operators.logistic import FEATURES
from marketlens.plans.features import feature_rows, load_clean_bars
from marketlens.session import write_and_read
from marketlens.plans.registry import registry_score, scorable
from marketlens.sources.bars import SERIES
from marketlens.sources.tables import read_table

# Exact spellings the entry points accept.
ROUTES = ["chart", "predict", "fgindex"]
PERIODS = ["1h", "1d", "7d"]
DEFAULT_CURRENCY = "usd"
HEAVY_SHARE = 0.01


def validate(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """One row per distinct request with ``valid`` and the first failing check."""
    req = requests.dropDuplicates(["request_id"])
    listed = assets.select(F.col("symbol").alias("_listed")).distinct()
    joined = req.join(listed, req["symbol"] == listed["_listed"], "left")
    reason = (
        F.when(~F.col("route").isin(ROUTES) | F.col("route").isNull(), "bad_route")
        .when((F.col("route") == "predict") & (~F.col("period").isin(PERIODS) | F.col("period").isNull()), "bad_period")
        .when(F.col("_listed").isNull(), "unknown_symbol")
    )
    return joined.select(
        "request_id", "route", "period", "symbol",
        F.coalesce(F.col("currency"), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "requested_at", reason.isNull().alias("valid"), reason.alias("reason"),
    )


def validate_forecast_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct logged request, valid or with its rejection reason."""
    return validate(read_table(spark, base, "forecast_requests"), read_table(spark, base, "assets"))


def _valid(spark: SparkSession, base: str, route: str) -> DataFrame:
    v = validate_forecast_requests(spark, base)
    return v.where(F.col("valid") & (F.col("route") == route))


def answer_fgindex_requests(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Each index request answered with the newest feature row at or before it."""
    req = _valid(spark, base, "fgindex").select("request_id", *SERIES, "requested_at")
    # The as-of lookup reads the feature rows twice; writing them once keeps
    # the feature pass from running twice.
    feats = write_and_read(
        spark, feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows, with_ema=False).select(*SERIES, "ts", "fg_index"),
        "fgindex_features",
    )
    m = asof_latest(req, feats, SERIES, "requested_at", "ts", ["fg_index"])
    return m.select("request_id", *SERIES, "requested_at", F.col("match.fg_index").alias("current_fg_index"),
                    iso_text(F.col("match.ts")).alias("timestamp"))


def answer_forecast_requests(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Each forecast request answered with the model and feature row known at its time."""
    req = _valid(spark, base, "predict").select("request_id", *SERIES, "period", "requested_at")
    models = read_table(spark, base, "direction_models").withColumnRenamed("horizon", "period")
    with_model = asof_latest(
        req, models, [*SERIES, "period"], "requested_at", "trained_at",
        ["feature_names", "feature_means", "feature_scales", "coefficients", "intercept"],
        tiebreak=["model_id"], out="model",
    )
    feats = write_and_read(
        spark, scorable(feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows)).select(*SERIES, "ts", *FEATURES),
        "forecast_request_features",
    )
    with_basis = asof_latest(with_model, feats, SERIES, "requested_at", "ts", FEATURES, out="basis")
    flat = with_basis.select("*", *[F.col(f"basis.{f}").alias(f) for f in FEATURES])
    score = F.when(F.col("model").isNotNull() & F.col("basis").isNotNull(), registry_score("model"))
    return flat.select(
        "request_id", *SERIES, "period",
        F.when(F.col("basis").isNotNull(), F.col("model.model_id")).alias("model_id"),
        F.when(F.col("model").isNotNull(), F.col("basis.ts")).alias("basis_ts"),
        score.alias("score"), (score > 0).alias("prediction"),
    )


CHART_DAYS = 60
TREND_HORIZON = "7d"


def answer_chart_requests(spark: SparkSession, base: str, days: int = CHART_DAYS,
                          chunk_rows: int | None = None) -> DataFrame:
    """Each chart request answered with the daily chart as known at its time.

    Per valid chart request and each of the ``days`` days before it plus its
    own day: mean price and fear/greed index, summed volume, the last market
    cap, and the predicted 7d trend, over feature rows stamped at or before
    the request.  The trend is the call of the registry's 7d model that was
    current at the request time (latest ``trained_at`` at or before it) on
    each complete feature row, the day's last call.

    Past whole days come from daily tables joined on ``(series, day)``; the
    request's own day is aggregated from its rows up to the request time.
    Each ``(series, model)`` pair in use scores the feature rows once, so the
    scoring work follows the number of models, not of requests.
    """
    req = _valid(spark, base, "chart").select("request_id", *SERIES, "requested_at")
    feats = write_and_read(spark, feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows).select(
        *SERIES, "ts", *FEATURES, day_of("ts").alias("day")
    ), "chart_request_features")
    registry = read_table(spark, base, "direction_models").where(F.col("horizon") == TREND_HORIZON)
    with_model = asof_latest(req, registry.select(*SERIES, "trained_at", "model_id"), SERIES, "requested_at",
                             "trained_at", [], tiebreak=["model_id"], out="_m").select(
        "request_id", *SERIES, "requested_at", F.col("_m.model_id").alias("model_id"),
        day_of("requested_at").alias("_today"),
    )
    pairs = with_model.where(F.col("model_id").isNotNull()).select(*SERIES, "model_id").distinct()
    calls = scorable(feats).join(pairs, SERIES).join(registry.drop(*SERIES, "horizon", "trained_at"), "model_id")
    calls = calls.select(*SERIES, "model_id", "day", "ts",
                         F.when(registry_score() > 0, 1).otherwise(0).cast("int").alias("trend"))

    def measures():
        return [
            F.avg("price").alias("price"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            F.max_by(F.col("market_cap"), F.when(F.col("market_cap").isNotNull(), F.col("ts"))).alias("market_cap"),
            F.avg("fg_index").alias("fg_index"),
            F.count(F.lit(1)).alias("n_bars"),
        ]

    past_days = with_model.select(
        "request_id", *SERIES, "model_id",
        F.explode(F.sequence(F.date_sub("_today", days), F.date_sub("_today", 1))).alias("day"),
    )
    daily = feats.groupBy(*SERIES, "day").agg(*measures())
    daily_trend = calls.groupBy(*SERIES, "model_id", "day").agg(F.max_by("trend", "ts").alias("predicted_trend"))
    past = past_days.join(daily, [*SERIES, "day"]).join(daily_trend, [*SERIES, "model_id", "day"], "left")

    today_req = with_model.select("request_id", *SERIES, "model_id", "requested_at", F.col("_today").alias("day"))
    today = today_req.join(feats, [*SERIES, "day"]).where(F.col("ts") <= F.col("requested_at")).groupBy(
        "request_id", *SERIES, "model_id", "day"
    ).agg(*measures())
    today_trend = today_req.join(calls, [*SERIES, "model_id", "day"]).where(
        F.col("ts") <= F.col("requested_at")
    ).groupBy("request_id").agg(F.max_by("trend", "ts").alias("predicted_trend"))
    today = today.join(today_trend, "request_id", "left")
    cols = ["request_id", *SERIES, "day", "price", "volume", "market_cap", "fg_index", "predicted_trend", "n_bars"]
    return past.select(*cols).unionByName(today.select(*cols))


def approx_top_requested_symbols(spark: SparkSession, base: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Symbols drawing at least 1% of valid requests, with their request counts.

    The counts are exact: a grouped count combines map-side, so a hot symbol
    costs one partial row per task, and the per-symbol table is small.
    """
    valid = validate_forecast_requests(spark, base).where("valid")
    counts = valid.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_requests"))
    total = counts.select(F.sum("est_requests")).scalar()
    return counts.where(F.col("est_requests") >= total * share).select("symbol", "est_requests")


# Reference SQL (DuckDB, tables registered as views under their names).
VALIDATE_FORECAST_REQUESTS_SQL = """
WITH req AS (SELECT DISTINCT * FROM forecast_requests),
listed AS (SELECT DISTINCT symbol FROM assets)
SELECT request_id, route, period, r.symbol, coalesce(currency, 'usd') AS currency, requested_at,
       reason IS NULL AS valid, reason
FROM (
  SELECT r.*, CASE
      WHEN route IS NULL OR route NOT IN ('chart', 'predict', 'fgindex') THEN 'bad_route'
      WHEN route = 'predict' AND (period IS NULL OR period NOT IN ('1h', '1d', '7d')) THEN 'bad_period'
      WHEN l.symbol IS NULL THEN 'unknown_symbol'
    END AS reason
  FROM req r LEFT JOIN listed l ON l.symbol = r.symbol
) r"""
