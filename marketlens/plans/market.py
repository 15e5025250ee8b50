"""The market as a whole: its present state, drifted model inputs, and what following the calls would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import finite
from marketlens.operators.indicators import HORIZONS
from marketlens.operators.logistic import FEATURES
from marketlens.plans.features import feature_rows, load_clean_bars
from marketlens.plans.registry import latest_models, registry_score
from marketlens.plans.served import horizon_rows
from marketlens.sources.bars import SERIES
from marketlens.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def overview(features: DataFrame, assets: DataFrame, models: DataFrame) -> DataFrame:
    """One line per series of ``features``: its newest row, price changes, and the calls of its current ``models``.

    A call comes from the newest row in which all model features are present,
    which may be older than the newest row.  Both rows are found in one
    aggregate, so the features are computed once.
    """
    by_time = Window.partitionBy(*SERIES).orderBy("ts")

    def change(rows: int):
        before = F.lag("price", rows).over(by_time)
        return F.when(before != 0, 100 * (F.col("price") / before - 1))

    shown = ["ts", "price", "change_1d", "change_7d", "rsi_14", "volatility_pct", "fg_index"]
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & finite(F.col(f))
    newest = features.withColumns({"change_1d": change(24), "change_7d": change(168)}).groupBy(*SERIES).agg(
        F.max_by(F.struct(*shown), F.col("ts")).alias("now"),
        F.max_by(F.struct(*FEATURES), F.when(complete, F.col("ts"))).alias("inputs"))

    fields = F.struct("intercept", "feature_names", "feature_means", "feature_scales", "coefficients")
    per_series = latest_models(models).groupBy(*SERIES).agg(
        *[F.first(F.when(F.col("horizon") == h, fields), ignorenulls=True).alias(f"model_{h}") for h in HORIZONS])
    called = newest.join(per_series, SERIES, "left").select(*SERIES, "now", "inputs.*", *[f"model_{h}" for h in HORIZONS])
    calls = [(registry_score(f"model_{h}") > 0).alias(f"up_{h}") for h in HORIZONS]
    named = assets.groupBy("symbol").agg(F.min_by(F.struct("name", "category"), F.col("asset_id")).alias("asset"))
    return called.select(*SERIES, "now", *calls).join(named, "symbol", "left").select(
        *SERIES, "asset.name", "asset.category", "now.*", *[f"up_{h}" for h in HORIZONS]).select(
        *SERIES, "name", "category", *shown, "up_1h", "up_1d", "up_7d")


def market_overview(spark: SparkSession, base: str) -> DataFrame:
    """The state of every series now: indicators, price changes over 24 and 168 bars, and current up/down calls."""
    return overview(feature_rows(load_clean_bars(spark, base)), read_table(spark, base, "assets"), read_table(spark, base, "direction_models"))


def input_drift(features: DataFrame, models: DataFrame) -> DataFrame:
    """Mean and spread of every model input since its model was trained, in units of the trained scale.

    Data like the training data has a ``shift`` near 0 and a ``spread`` near 1.
    A model without later rows stays, with ``n_values`` 0.
    """
    current = latest_models(models)
    since = features.join(current.select(*SERIES, "model_id", "trained_at"), SERIES).where("ts > trained_at")
    seen = []
    for f in FEATURES:
        value = F.when(finite(F.col(f)), F.col(f))
        seen += [F.lit(f), F.struct(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("deviation"))]
    stats = since.groupBy("model_id").agg(F.create_map(*seen).alias("seen"))
    inputs = current.select(*SERIES, "horizon", "model_id", "feature_means", "feature_scales", F.posexplode("feature_names").alias("at", "feature"))
    scale = F.get("feature_scales", F.col("at"))
    return inputs.join(stats, "model_id", "left").withColumn("now", F.col("seen")[F.col("feature")]).select(
        *SERIES, "horizon", "model_id", "feature", F.coalesce("now.n", F.lit(0)).cast("long").alias("n_values"),
        ((F.col("now.mean") - F.get("feature_means", F.col("at"))) / scale).alias("shift"), (F.col("now.deviation") / scale).alias("spread"))


def model_input_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the inputs of every current registry model have moved since its training, to decide what to retrain."""
    return input_drift(feature_rows(load_clean_bars(spark, base)), read_table(spark, base, "direction_models"))


def strategy_returns(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return of holding each series only while its newest forecast says up, against holding it throughout.

    A forecast enters at the first bar at or after its issue and rules until a
    newer one enters or its horizon has passed.  Forecasts are unbounded in
    number, so they are first reduced to the newest of each hour, or of each
    bar within it; the windows over a series then hold a few rows per bar.
    """
    bars = bars.where(finite(F.col("price")) & (F.col("price") > 0)).select(*SERIES, "ts", F.unix_micros("ts").alias("at"), "price")
    hour = F.floor(F.col("at") / HOUR_MICROS)
    in_hour = bars.groupBy(*SERIES, hour.alias("hour")).agg(F.collect_list("at").alias("bar_times"))
    issued = F.struct("at", "forecast_id", "predicted_up")
    entered = (
        forecasts.where(F.col("horizon").isin(*HORIZONS)).dropDuplicates(["forecast_id"])
        .withColumn("at", F.unix_micros("issued_at")).withColumn("hour", hour)
        .join(in_hour, [*SERIES, "hour"], "left")
        # Without a bar later in its hour, a forecast enters at the first bar of a later hour.
        .withColumn("entry", F.coalesce(
            F.array_min(F.filter("bar_times", lambda t: t >= F.col("at"))), (F.col("hour") + 1) * HOUR_MICROS))
        .groupBy(*SERIES, "horizon", "entry").agg(F.max(issued).alias("issued")))

    keys = [*SERIES, "horizon"]
    timeline = entered.select(*keys, F.col("entry").alias("at"), "issued").unionByName(
        bars.withColumn("horizon", F.explode(F.array(*map(F.lit, HORIZONS)))), allowMissingColumns=True)
    # Forecasts stand before the bar at which they enter.
    in_order = Window.partitionBy(*keys).orderBy("at", F.col("price").isNotNull(), "issued")
    rule = F.when(F.col("issued").isNotNull(), F.struct((F.col("bar") + 1).alias("entered"), F.col("issued.predicted_up").alias("up")))
    ruled = (
        timeline.withColumn("bar", F.count("price").over(in_order))
        .withColumn("rule", F.last(rule, ignorenulls=True).over(in_order))
        .where("price IS NOT NULL AND rule IS NOT NULL"))

    by_time = Window.partitionBy(*keys).orderBy("at")
    following = F.lead("price").over(by_time)
    long = F.col("rule.up") & (F.col("bar") - F.col("rule.entered") < horizon_rows(F.col("horizon"))) & following.isNotNull()
    steps = (
        ruled.withColumn("long", long).withColumn("gain", F.when(F.col("long"), F.log(following / F.col("price"))).otherwise(0.0))
        .withColumn("equity", F.coalesce(F.sum("gain").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("below", F.col("equity") - F.max("equity").over(by_time)))
    return steps.groupBy(*keys).agg(
        F.min("ts").alias("from_ts"), (F.count(F.lit(1)) - 1).alias("n_steps"), F.count_if("long").alias("n_long"),
        (100 * (F.exp(F.max_by("equity", "at")) - 1)).alias("strategy_return"),
        (100 * (F.max_by("price", "at") / F.min_by("price", "at") - 1)).alias("hold_return"),
        (100 * (1 - F.exp(F.min("below")))).alias("max_drawdown"))


def forecast_strategy_returns(spark: SparkSession, base: str) -> DataFrame:
    """What following the served forecasts would have earned per series and horizon, and what holding the asset earned."""
    return strategy_returns(read_table(spark, base, "issued_forecasts"), load_clean_bars(spark, base))
