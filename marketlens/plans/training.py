"""Training set, direction classifiers and their evaluation.

Training rows are feature rows with their price 1, 24 and 168 rows ahead
and the up/down label per horizon, kept only when every measure, indicator
and future price is finite.  The nine model features are standardised per
series (population deviation; a constant feature scores 0).

All horizons of a series are fitted in one group, from one matrix; the folds for
cross-validation come from a repeatable hash shuffle that depends only on
the row's identity and the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import finite, round_half_even
from marketlens.operators.imputation import uniform_draw
from marketlens.operators.indicators import HORIZONS, add_future_prices, add_targets
from marketlens.operators.logistic import (
    FEATURES,
    MODEL_SCHEMA_FIELDS,
    N_FOLDS,
    Z_FEATURES,
    fit_pooled,
    score_expr,
    series_model_fitter,
)
from marketlens.operators.series import POS
from marketlens.plans.features import FEATURE_COLUMNS, feature_rows, load_clean_bars, positioned
from marketlens.session import write_and_read
from marketlens.sources.bars import CLEAN_BARS_SQL, MEASURES, SERIES

INDICATORS = ["ema_14", "rsi_14", "pct_price", "pct_volume", "volatility", "volatility_pct", "fg_index"]
FUTURE = [f"price_{h}" for h in HORIZONS]
TARGETS = [f"target_{h}" for h in HORIZONS]
FOLD_SEED = 42


def features_with_future(bars: DataFrame, keys=SERIES, chunk_rows: int | None = None) -> DataFrame:
    """Feature rows with future prices and labels (one pass over the windows)."""
    return add_targets(feature_rows(bars, keys, chunk_rows=chunk_rows, horizons=HORIZONS))


def kept_rows(feats: DataFrame) -> DataFrame:
    """Rows whose measures, seven indicators and three future prices are all finite."""
    cond = F.lit(True)
    for c in MEASURES + INDICATORS + FUTURE:
        cond = cond & finite(F.col(c))
    return feats.where(cond)


def scaling(kept: DataFrame, keys=SERIES) -> DataFrame:
    """Per-series row count, mean and population deviation of each feature."""
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(f).alias(f"_mean_{f}") for f in FEATURES],
        *[F.stddev_pop(f).alias(f"_scale_{f}") for f in FEATURES],
    )


def z_columns(df: DataFrame) -> DataFrame:
    """Add ``z_<feature>`` from the columns ``_mean_<feature>`` and ``_scale_<feature>``."""
    return df.withColumns({
        f"z_{f}": F.when(F.col(f"_scale_{f}") == 0, F.lit(0.0)).otherwise(
            (F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_scale_{f}")
        )
        for f in FEATURES
    })


def standardise(kept: DataFrame, stats: DataFrame, keys=SERIES) -> DataFrame:
    """Add ``z_<feature>`` columns from a per-series scaling table; a zero deviation gives 0.

    The scaling table is small (one row per series), so the join is a cheap
    broadcast or a shuffle of that table only.
    """
    return z_columns(kept.join(stats, list(keys)))


def standardise_in_place(kept: DataFrame, keys=SERIES) -> DataFrame:
    """Scaling columns and ``z_`` features as whole-series window aggregates.

    For series held whole in one partition this needs no join, so the
    feature pipeline upstream is computed once.
    """
    whole = Window.partitionBy(*keys)
    scaled = kept.select(
        "*",
        F.count(F.lit(1)).over(whole).alias("n_rows"),
        *[F.avg(f).over(whole).alias(f"_mean_{f}") for f in FEATURES],
        *[F.stddev_pop(f).over(whole).alias(f"_scale_{f}") for f in FEATURES],
    )
    return z_columns(scaled)


def scaling_of(rows: DataFrame, keys=SERIES) -> DataFrame:
    """The per-series scaling table carried by standardised rows."""
    cols = ["n_rows", *[f"_mean_{f}" for f in FEATURES], *[f"_scale_{f}" for f in FEATURES]]
    return rows.groupBy(*keys).agg(*[F.first(c).alias(c) for c in cols])


def training_rows(bars: DataFrame, keys=SERIES, chunk_rows: int | None = None) -> DataFrame:
    """Kept rows with future prices, labels, ``z_`` features and the scaling columns."""
    kept = kept_rows(features_with_future(bars, keys, chunk_rows))
    if chunk_rows is None:
        return standardise_in_place(kept, keys)
    return standardise(kept, scaling(kept, keys), keys)


TRAINING_COLUMNS = ["symbol", "currency", "ts", *FUTURE, *TARGETS, *Z_FEATURES]


def build_training_set(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Write and return the standardised training table."""
    rows = training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows).select(*TRAINING_COLUMNS)
    return write_and_read(spark, rows, "training_set", sort_by=[*SERIES, "ts"])


def future_prices_labels(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Every clean bar with the raw price 1, 24 and 168 rows ahead and the labels."""
    bars = positioned(load_clean_bars(spark, base).select(*SERIES, "ts", "price"), chunk_rows=chunk_rows)
    out = add_future_prices(bars, SERIES, chunk_rows=chunk_rows)
    return out.select(*SERIES, "ts", "price", *FUTURE, *TARGETS)


def standardize_features(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Long table of the per-series mean and scale of each model feature."""
    kept = kept_rows(features_with_future(load_clean_bars(spark, base), chunk_rows=chunk_rows))
    stats = scaling(kept)
    return stats.select(
        *SERIES, "n_rows",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f"_mean_{f}").alias("mean"), F.col(f"_scale_{f}").alias("scale"))
            for f in FEATURES
        ])).alias("_f"),
    ).select(*SERIES, "_f.feature", "n_rows", "_f.mean", "_f.scale")


def with_folds(rows: DataFrame, keys=SERIES, seed: int = FOLD_SEED, k: int = N_FOLDS) -> DataFrame:
    """Assign each training row a fold 0..k-1 of prescribed sizes.

    Rows are ranked within their series by a repeatable hash draw; fold ``f``
    takes the next ``m // k + 1`` ranks while ``f < m % k``, else ``m // k``.
    ``_rank`` stays; it is 0 on one row of every series.
    """
    u = uniform_draw(seed, keys, "ts", "fold")
    w = Window.partitionBy(*keys).orderBy(u, F.col("ts"))
    rank = F.row_number().over(w) - 1
    m = F.col("n_rows")
    q = F.floor(m / k)
    r = m - q * k
    big = (q + 1) * r
    fold = F.when(F.col("_rank") < big, F.floor(F.col("_rank") / (q + 1))).otherwise(
        r + F.floor((F.col("_rank") - big) / F.greatest(q, F.lit(1)))
    )
    return rows.withColumn("_rank", rank).withColumn("fold", fold.cast("int"))


def assign_folds(spark: SparkSession, base: str, seed: int = FOLD_SEED, chunk_rows: int | None = None) -> DataFrame:
    """The fold of every training row (shared by all horizons)."""
    rows = training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows)
    return with_folds(rows, seed=seed).select(*SERIES, "ts", "fold")


def fit_models(rows: DataFrame, keys=SERIES, horizons=tuple(HORIZONS), carried=(), fit: bool = True,
               cross_validate: bool = False) -> DataFrame:
    """One model row per series and horizon.

    A series is one group for all its horizons, so each training row is sent
    once, and not shuffled again where the rows are still partitioned by series.
    """
    cols = [*keys, *Z_FEATURES, *[f"target_{h}" for h in horizons], *carried, *(["fold"] if cross_validate else [])]
    known = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys, *carried).schema.fields)
    fitter = series_model_fitter(keys, horizons, carried, fit=fit, cross_validate=cross_validate)
    return rows.select(*cols).groupBy(*keys).applyInPandas(fitter, f"{known}, {MODEL_SCHEMA_FIELDS}")


def fit_direction_model(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Per series and horizon: coefficients, intercept, status and row count."""
    models = fit_models(training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows))
    return models.select(*SERIES, "horizon", "n_rows", "status", "coefficients", "intercept")


def pooled_models(rows: DataFrame) -> DataFrame:
    """One classifier per horizon over all ``rows``, which are read once per horizon and pass of the solver."""
    out = []
    for h in HORIZONS:
        n, status, w, b = fit_pooled(rows, f"target_{h}")
        out.append((h, n, status, w, b))
    return rows.sparkSession.createDataFrame(
        out, "horizon string, n_rows bigint, status string, coefficients array<double>, intercept double"
    )


def pooled_direction_model(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """One classifier per horizon over the training rows of every series."""
    rows = training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows).select(*Z_FEATURES, *TARGETS)
    return pooled_models(write_and_read(spark, rows, "pooled_training_rows"))


def cv_scores(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    rows = with_folds(training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows))
    return fit_models(rows, fit=False, cross_validate=True)


def cross_validate_horizons(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Five-fold held-out accuracy per series and horizon with both classes."""
    cv = cv_scores(spark, base, chunk_rows).where(F.col("status") == "ok")
    return cv.select(*SERIES, "horizon", "n_rows", "cv_score", "cv_std",
                     round_half_even("cv_score", 4).alias("confidence"))


def model_table(rows: DataFrame) -> DataFrame:
    """Fitted coefficients, CV scores and the scaling arrays per series and horizon.

    ``rows`` are training rows with folds.  The scaling travels on one row of
    each series, so models and scaling come from the same pass.
    """
    scaling_arrays = {f"feature_{name}s": F.when(F.col("_rank") == 0, F.array(*[F.col(f"_{name}_{f}") for f in FEATURES]))
                      for name in ("mean", "scale")}
    models = fit_models(rows.withColumns(scaling_arrays), carried=tuple(scaling_arrays), cross_validate=True)
    return models.select(
        *SERIES, "horizon", "n_rows", "status", "cv_score", "cv_std", "feature_means", "feature_scales",
        "coefficients", "intercept",
    )


def train_horizons(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Cross-validate and fit every horizon's classifier; write the model table."""
    rows = with_folds(training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows))
    return write_and_read(spark, model_table(rows), "model_table", sort_by=[*SERIES, "horizon"])


def in_sample(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score every training row with its own series' models (status ok only)."""
    ok = models.where(F.col("status") == "ok").groupBy(*SERIES).agg(
        F.collect_list(F.struct("horizon", "coefficients", "intercept")).alias("_models"))
    each = rows.select(*SERIES, "ts", *Z_FEATURES, *TARGETS).join(ok, SERIES).select("*", F.inline("_models"))
    label = F.coalesce(*[F.when(F.col("horizon") == h, F.col(f"target_{h}")) for h in HORIZONS])
    return each.select(*SERIES, "ts", "horizon", label.alias("label"), score_expr().alias("score")).select(
        *SERIES, "ts", "horizon", "label", F.when(F.col("score") > 0, 1).otherwise(0).cast("int").alias("prediction"), "score")


def in_sample_predictions(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Every training row scored by its series' fitted model, per horizon."""
    rows = training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows).select(*TRAINING_COLUMNS)
    rows = write_and_read(spark, rows, "training_rows")
    return in_sample(rows, fit_models(rows))


ACCURACY_WINDOW = 24


def rolling_hits(preds: DataFrame, window: int = ACCURACY_WINDOW) -> DataFrame:
    """Trailing mean hit over the current and ``window - 1`` previous rows."""
    w = Window.partitionBy(*SERIES, "horizon").orderBy("ts")
    frame = w.rowsBetween(-(window - 1), 0)
    hit = F.when(F.col("prediction") == F.col("label"), 1).otherwise(0).cast("int")
    out = preds.withColumn("hit", hit)
    return out.select(
        *SERIES, "horizon", "ts", "hit",
        F.when(F.count(F.lit(1)).over(frame) == window, F.avg("hit").over(frame)).alias("rolling_accuracy"),
    )


def in_sample_rolling_accuracy(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Trailing 24-row hit rate of the in-sample predictions."""
    return rolling_hits(in_sample_predictions(spark, base, chunk_rows))


PANEL_INDICATORS = ["price", "fg_index", "rsi_14", "volatility_pct"]


def zone_of(indicator: Column, value: Column) -> Column:
    """The zone between the charted guide lines that a value falls in; NULL for indicators without lines."""
    return (
        F.when(indicator == "fg_index", F.when(value > 50, "greed").when(value < 50, "fear").when(value == 50, "neutral"))
        .when(indicator == "rsi_14", F.when(value > 70, "overbought").when(value < 30, "oversold").when(value.isNotNull(), "neutral"))
    )


def panels_from(rows: DataFrame) -> DataFrame:
    """Long table of the charted indicators with their guide-line zone."""
    long = rows.select(
        *SERIES, "ts",
        F.explode(F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).alias("value"))
                            for i in PANEL_INDICATORS])).alias("_p"),
    ).select(*SERIES, "ts", "_p.indicator", "_p.value")
    return long.withColumn("zone", zone_of(F.col("indicator"), F.col("value")))


def indicator_panels(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Price, fear/greed, RSI and relative volatility over the training rows, with zones."""
    kept = kept_rows(features_with_future(load_clean_bars(spark, base), chunk_rows=chunk_rows))
    return panels_from(kept)


def evaluation_report(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Per series and horizon: CV accuracy, its spread and in-sample confusion counts.

    Side outputs written under the shared root: the in-sample rolling
    accuracy and the indicator panels.
    """
    rows = write_and_read(spark, with_folds(training_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows)),
                          "evaluation_rows")
    models = write_and_read(spark, fit_models(rows, cross_validate=True), "evaluation_models")
    preds = write_and_read(spark, in_sample(rows, models), "in_sample_predictions")
    write_and_read(spark, rolling_hits(preds), "in_sample_rolling_accuracy")
    write_and_read(spark, panels_from(rows), "indicator_panels")
    counts = preds.groupBy(*SERIES, "horizon").agg(
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
    )
    ok = models.where(F.col("status") == "ok")
    return ok.join(counts, [*SERIES, "horizon"], "left").select(
        *SERIES, "horizon", "n_rows", "cv_score", "cv_std", (F.col("cv_std") * 2).alias("cv_band"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")],
    )


FORECAST_MODEL = "7d"


def _latest_complete_rows(feats: DataFrame, rows: DataFrame) -> DataFrame:
    """Each series' newest feature row with all nine features finite, standardised
    with the series' training scaling (rows that are not training rows included)."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & finite(F.col(f))
    newest = feats.where(cond).groupBy(*SERIES).agg(
        F.max_by(F.struct("ts", *FEATURES), F.col("ts")).alias("_r")
    ).select(*SERIES, *[F.col(f"_r.{c}").alias(c) for c in ["ts", *FEATURES]])
    return z_columns(newest.join(scaling_of(rows), SERIES))


def forecast_direction(spark: SparkSession, base: str, chunk_rows: int | None = None,
                       model_horizon: str | None = FORECAST_MODEL, score_at: str = "last_training_row") -> DataFrame:
    """The forecast entry point for every series and period.

    By default every period's call comes from the series' 7d model applied to
    its last training row, and the confidence is that period's rounded CV
    accuracy (mean fold accuracy, not a probability).  ``model_horizon=None``
    answers each period with its own model.  ``score_at="latest_complete"``
    scores the newest feature row whose nine features are present instead of
    the last training row, which is 168 rows older than the newest bar.
    """
    from marketlens.functions import iso_text

    feats = write_and_read(
        spark, features_with_future(load_clean_bars(spark, base), chunk_rows=chunk_rows), "forecast_features"
    )
    kept = kept_rows(feats)
    rows = with_folds(standardise_in_place(kept) if chunk_rows is None else standardise(kept, scaling(kept)))
    rows = write_and_read(spark, rows, "forecast_rows")
    models = write_and_read(spark, fit_models(rows, cross_validate=True), "forecast_models")
    if score_at == "last_training_row":
        basis = rows.groupBy(*SERIES).agg(F.max_by(F.struct("ts", *Z_FEATURES), F.col("ts")).alias("_r")).select(
            *SERIES, *[F.col(f"_r.{c}").alias(c) for c in ["ts", *Z_FEATURES]]
        )
    elif score_at == "latest_complete":
        basis = _latest_complete_rows(feats, rows)
    else:
        raise ValueError(f"unknown score_at: {score_at}")
    ok = models.where(F.col("status") == "ok")
    periods = models.select(*SERIES, F.col("horizon").alias("period"),
                            round_half_even("cv_score", 4).alias("confidence"))
    if model_horizon is None:
        chosen = ok.select(*SERIES, F.col("horizon").alias("period"), "coefficients", "intercept")
        calls = basis.join(chosen, SERIES)
        calls = calls.select(*SERIES, "period", "ts", (score_expr() > 0).alias("prediction"))
        out = calls.join(periods, [*SERIES, "period"])
    else:
        chosen = ok.where(F.col("horizon") == model_horizon).select(*SERIES, "coefficients", "intercept")
        calls = basis.join(chosen, SERIES).select(*SERIES, "ts", (score_expr() > 0).alias("prediction"))
        out = calls.join(periods, SERIES)
    return out.select(*SERIES, "period", "prediction", "confidence", iso_text("ts").alias("timestamp"))


def chart_rows(spark: SparkSession, base: str, chunk_rows: int | None = None, align: str = "tail") -> DataFrame:
    """Feature rows carrying the 7d model's in-sample calls as ``predicted_trend``.

    With ``align="tail"`` the ``m`` calls, in time order, go onto the series'
    last ``m`` feature rows whatever their timestamps (a positional join on
    ``n - m + rank``), which stamps a call at the time its horizon ends.
    With ``align="origin"`` each call stays on the row it was made from.
    """
    feats = write_and_read(
        spark, features_with_future(load_clean_bars(spark, base), chunk_rows=chunk_rows), "chart_features"
    )
    kept = kept_rows(feats)
    rows = standardise_in_place(kept) if chunk_rows is None else standardise(kept, scaling(kept))
    preds = in_sample(rows, fit_models(rows, horizons=(FORECAST_MODEL,)))
    if align == "origin":
        placed = feats.select(*FEATURE_COLUMNS).join(preds.select(*SERIES, "ts", "prediction"), [*SERIES, "ts"])
        return placed.select(*FEATURE_COLUMNS, F.col("prediction").alias("predicted_trend"))
    if align != "tail":
        raise ValueError(f"unknown align: {align}")
    ranked = positioned(preds.select(*SERIES, "ts", "prediction")).select(
        *SERIES, F.col(POS).alias("_j"), F.col("n").alias("_m"), "prediction"
    )
    lengths = feats.groupBy(*SERIES).agg(F.max("n").alias("_n"))
    targets = ranked.join(lengths, SERIES).select(
        *SERIES, (F.col("_n") - F.col("_m") + F.col("_j")).alias(POS), "prediction"
    )
    placed = feats.select(*FEATURE_COLUMNS, POS).join(targets, [*SERIES, POS])
    return placed.select(*FEATURE_COLUMNS, F.col("prediction").alias("predicted_trend"))


# Reference SQL (DuckDB, tables registered as views under their names).
FUTURE_PRICES_LABELS_SQL = f"""WITH clean AS ({CLEAN_BARS_SQL}),
f AS (
  SELECT symbol, currency, ts, price,
         lead(price, 1) OVER w AS price_1h, lead(price, 24) OVER w AS price_1d, lead(price, 168) OVER w AS price_7d
  FROM clean WINDOW w AS (PARTITION BY symbol, currency ORDER BY ts)
)
SELECT *, CAST(coalesce(price_1h > price, false) AS INTEGER) AS target_1h,
       CAST(coalesce(price_1d > price, false) AS INTEGER) AS target_1d,
       CAST(coalesce(price_7d > price, false) AS INTEGER) AS target_7d
FROM f"""
