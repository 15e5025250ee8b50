"""Feature table and the indicator jobs built on it.

A series is one ``(symbol, currency)`` of clean bars ordered by ``ts``.  The
feature table repairs missing measures by local means and adds the seven
indicators; the index entry point answers with each series' newest
fear/greed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import day_of, finite, iso_text
from marketlens.operators.folds import fold_series
from marketlens.operators.imputation import impute_local_mean, local_mean_fills, mask_values
from marketlens.operators.indicators import VOL_WINDOW, add_ema, add_indicators
from marketlens.operators.series import POS, locate, number_rows
from marketlens.session import write_and_read
from marketlens.sources.bars import CLEAN_BARS_SQL, MEASURES, SERIES, clean_bars
from marketlens.sources.tables import read_table

FEATURE_COLUMNS = [
    "symbol", "currency", "ts", "price", "volume", "market_cap", "ema_14", "rsi_14",
    "pct_price", "pct_volume", "volatility", "volatility_pct", "fg_index",
]


def positioned(bars: DataFrame, keys=SERIES, chunk_rows: int | None = None) -> DataFrame:
    """Clean bars with ``pos`` and ``n`` per series (ordered by ``ts``).

    Bar series are bounded by their calendar (one bar per hour of a fixed
    window), so by default a series is numbered within its own partition.
    With ``chunk_rows`` positions come from range partitions instead, the
    layout for series too long for one task.
    """
    if chunk_rows is None:
        return number_rows(bars, keys, ["ts"])
    return locate(bars, keys, ["ts"])


def feature_rows(bars: DataFrame, keys=SERIES, chunk_rows: int | None = None,
                 horizons: dict[str, int] | None = None, with_ema: bool = True) -> DataFrame:
    """Repair the three measures and add the indicators; keeps ``pos`` and ``n``.

    Only the keys, the time and the measures are read, so columns such as the
    count of a bar's versions are neither computed nor sent to Python.  Jobs
    that don't need ``ema_14`` leave it out.
    """
    bars = bars.select(*keys, "ts", *MEASURES)
    if chunk_rows is None:
        repaired = fold_series(bars, keys, ["ts"], repair=MEASURES, ema_of="price" if with_ema else None)
        return add_indicators(repaired, keys, horizons=horizons, with_ema=False)
    filled = impute_local_mean(positioned(bars, keys, chunk_rows), keys, MEASURES)
    return add_indicators(filled, keys, chunk_rows=chunk_rows, horizons=horizons, with_ema=with_ema)


def load_clean_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars: the latest load of every bar.

    The merge aggregates by bar key with a map-side partial aggregate, so
    repeated and restated rows collapse before any shuffle, however many
    versions one series carries.  The series windows then shuffle the clean
    rows once by ``(symbol, currency)``, and every later window, grouped
    pandas step and per-series aggregate reuses that partitioning.
    """
    return clean_bars(read_table(spark, base, "hourly_bars"))


def build_feature_table(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Write and return the feature table of every clean bar."""
    feats = feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows).select(*FEATURE_COLUMNS)
    return write_and_read(spark, feats, "feature_table", sort_by=[*SERIES, "ts"])


def latest_per_series(df: DataFrame, keys=SERIES, order: str = "ts") -> DataFrame:
    """The row with the largest ``order`` value of every series.

    ``max_by`` over a struct is a plain aggregate with map-side partial
    aggregation, so a hot series costs one small row per task.
    """
    cols = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def current_fear_greed_from(features: DataFrame, keys=SERIES) -> DataFrame:
    latest = latest_per_series(features.select(*keys, "ts", "fg_index"), keys)
    return latest.select(*keys, F.col("fg_index").alias("current_fg_index"), iso_text("ts").alias("timestamp"))


def newest_fear_greed(bars: DataFrame, keys=SERIES, chunk_rows: int | None = None) -> DataFrame:
    """Each series' newest fear/greed index (unrounded) and its ISO time.

    The newest index depends on the last 24 rows and on what repairs their
    gaps, so only the end of each series is repaired and goes through the
    windows.
    """
    if chunk_rows is not None:
        return current_fear_greed_from(feature_rows(bars, keys, chunk_rows=chunk_rows, with_ema=False), keys)
    tail = fold_series(bars.select(*keys, "ts", "price", "volume"), keys, ["ts"], repair=["price", "volume"], last_rows=VOL_WINDOW)
    return current_fear_greed_from(add_indicators(tail, keys, with_ema=False), keys)


def current_fear_greed(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """The newest fear/greed index of every bar series."""
    return newest_fear_greed(load_clean_bars(spark, base), chunk_rows=chunk_rows)


def impute_measures(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Clean bars with every missing measure repaired by chained local means."""
    bars = load_clean_bars(spark, base)
    flagged = bars.select(*SERIES, "ts", *MEASURES, *[F.col(m).isNull().alias(f"{m}_was_missing") for m in MEASURES])
    if chunk_rows is None:
        out = fold_series(flagged, SERIES, ["ts"], repair=MEASURES)
    else:
        out = impute_local_mean(positioned(flagged, chunk_rows=chunk_rows), SERIES, MEASURES)
    return out.select("symbol", "currency", "ts", *MEASURES, *[f"{m}_was_missing" for m in MEASURES])


def mask_measures(spark: SparkSession, base: str, prob: float = 0.005, seed: int = 0) -> DataFrame:
    """Clean bars with a repeatable random share of measure cells blanked."""
    bars = load_clean_bars(spark, base)
    out = mask_values(bars, SERIES, MEASURES, prob=prob, seed=seed)
    return out.select("symbol", "currency", "ts", *MEASURES, *[f"masked_{m}" for m in MEASURES])


def ema_14(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """EMA (span 14) of the raw clean price, NULL prices keeping the last value."""
    bars = positioned(load_clean_bars(spark, base).select(*SERIES, "ts", "price"), chunk_rows=chunk_rows)
    return add_ema(bars, SERIES, chunk_rows=chunk_rows).select(*SERIES, "ts", "price", "ema_14")


def _raw_indicators(spark: SparkSession, base: str, chunk_rows: int | None) -> DataFrame:
    bars = positioned(load_clean_bars(spark, base), chunk_rows=chunk_rows)
    return add_indicators(bars, SERIES, chunk_rows=chunk_rows, with_ema=False)


def rsi_14(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Fourteen-row RSI of the raw clean price."""
    return _raw_indicators(spark, base, chunk_rows).select(*SERIES, "ts", "price", "rsi_14")


def pct_change(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """One-row percentage change of the forward-filled price and volume."""
    return _raw_indicators(spark, base, chunk_rows).select(*SERIES, "ts", "pct_price", "pct_volume")


def rolling_volatility(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Trailing 24-row sample deviation of the price and it as a share of price."""
    return _raw_indicators(spark, base, chunk_rows).select(*SERIES, "ts", "price", "volatility", "volatility_pct")


def rsi_zone_episodes(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Maximal runs of overbought (RSI > 70) or oversold (RSI < 30) rows."""
    feats = feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows, with_ema=False)
    zone = F.when(F.col("rsi_14") > 70, "overbought").when(F.col("rsi_14") < 30, "oversold")
    return runs_of(feats.select(*SERIES, "ts", POS, "rsi_14", zone.alias("zone")), SERIES, "zone").groupBy(
        *SERIES, "_run", "zone"
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("rsi_14").alias("_hi"),
        F.min("rsi_14").alias("_lo"),
    ).select(
        *SERIES, "start_ts", "end_ts", "zone", "n_rows",
        F.when(F.col("zone") == "overbought", F.col("_hi")).otherwise(F.col("_lo")).alias("extreme"),
    )


def runs_of(df: DataFrame, keys, label: str) -> DataFrame:
    """Number maximal runs of consecutive positions sharing a non-NULL ``label``.

    Gaps-and-islands: within a run ``pos - rank`` is constant, where the rank
    counts rows of the same label.  Rows with a NULL label are dropped.  The
    result carries ``_run`` (the position of the run's first row is not
    needed; the constant identifies the run within series and label).
    """
    labelled = df.where(F.col(label).isNotNull())
    rank = F.row_number().over(Window.partitionBy(*keys, label).orderBy(POS))
    return labelled.withColumn("_run", F.col(POS) - rank)


def daily_fear_greed_by_category(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Daily mood per asset category and quote currency."""
    feats = feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows, with_ema=False).where(F.col("fg_index").isNotNull())
    assets = read_table(spark, base, "assets").select("symbol", "category").dropDuplicates(["symbol"])
    rows = feats.select("symbol", "currency", day_of("ts").alias("day"), "fg_index").join(assets, "symbol", "left")
    return rows.groupBy("category", "currency", "day").agg(
        F.count_distinct("symbol").alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("fg_index").alias("mean_fg"),
        F.avg(F.when(F.col("fg_index") > 50, 1.0).otherwise(0.0)).alias("greed_share"),
    )


def approx_volatility_median_by_day(spark: SparkSession, base: str, accuracy: int = 10_000,
                                    chunk_rows: int | None = None) -> DataFrame:
    """Approximate daily cross-market median of relative volatility.

    ``percentile_approx`` keeps a mergeable quantile sketch per day, so one
    busy day does not gather its values into one task; with ``accuracy``
    10,000 the rank error is at most n/10,000.
    """
    feats = feature_rows(load_clean_bars(spark, base), chunk_rows=chunk_rows, with_ema=False)
    vals = feats.where(finite(F.col("volatility_pct"))).select(day_of("ts").alias("day"), "volatility_pct")
    return vals.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volatility_pct", 0.5, accuracy).alias("median_vol"),
    )


HOLDOUT_EVERY = 97
HOLDOUT_AT = 50


def imputation_error_check(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Hide observed prices at positions ``p % 97 == 50``, refill them, measure the error.

    The series' own gaps are refilled in the same ascending pass.
    """
    bars = positioned(load_clean_bars(spark, base).select(*SERIES, "ts", "price"), chunk_rows=chunk_rows)
    held = (F.col(POS) % HOLDOUT_EVERY == HOLDOUT_AT) & F.col("price").isNotNull()
    hidden = bars.withColumns({"_held": held, "_true": F.when(held, F.col("price"))}).withColumn(
        "price", F.when(~F.col("_held"), F.col("price"))
    )
    if chunk_rows is None:
        refilled = fold_series(hidden, SERIES, [POS], repair=["price"])
        scored = refilled.where("_held").withColumnRenamed("price", "fill")
    else:
        fills = local_mean_fills(hidden, SERIES, ["price"])
        scored = hidden.where("_held").join(fills.select(*SERIES, POS, "fill"), [*SERIES, POS], "left")
    err = F.abs(F.col("fill") - F.col("_true"))
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_held"),
        F.count(F.when(F.col("fill").isNull(), 1)).alias("n_unfilled"),
        F.avg(err).alias("mae"),
        F.avg(F.when(F.col("_true") != 0, err * 100.0 / F.abs(F.col("_true")))).alias("mape"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the
# window indicators over raw clean bars.
_SERIES_ROWS = f"""WITH clean AS ({CLEAN_BARS_SQL}),
s AS (
  SELECT symbol, currency, ts, price, volume,
         row_number() OVER (PARTITION BY symbol, currency ORDER BY ts) - 1 AS p
  FROM clean
)"""

RSI_14_SQL = f"""{_SERIES_ROWS},
m AS (SELECT *, price - lag(price) OVER (PARTITION BY symbol, currency ORDER BY ts) AS d FROM s),
g AS (SELECT *, CASE WHEN d > 0 THEN d ELSE 0 END AS gain, CASE WHEN d < 0 THEN -d ELSE 0 END AS loss FROM m),
a AS (
  SELECT *, avg(gain) OVER f AS ag, avg(loss) OVER f AS al FROM g
  WINDOW f AS (PARTITION BY symbol, currency ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, currency, ts, price, CASE WHEN p >= 13 AND ag + al <> 0 THEN 100.0 * (ag / (ag + al)) END AS rsi_14 FROM a"""

PCT_CHANGE_SQL = f"""{_SERIES_ROWS},
f AS (
  SELECT *, last_value(price IGNORE NULLS) OVER w AS fp, last_value(volume IGNORE NULLS) OVER w AS fv FROM s
  WINDOW w AS (PARTITION BY symbol, currency ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
l AS (
  SELECT *, lag(fp) OVER w AS lp, lag(fv) OVER w AS lv FROM f
  WINDOW w AS (PARTITION BY symbol, currency ORDER BY ts)
)
SELECT symbol, currency, ts,
  CASE WHEN fp IS NULL OR lp IS NULL THEN NULL
       WHEN lp = 0 THEN CASE WHEN fp > 0 THEN 'inf'::DOUBLE WHEN fp < 0 THEN '-inf'::DOUBLE END
       ELSE (fp / lp - 1.0) * 100.0 END AS pct_price,
  CASE WHEN fv IS NULL OR lv IS NULL THEN NULL
       WHEN lv = 0 THEN CASE WHEN fv > 0 THEN 'inf'::DOUBLE WHEN fv < 0 THEN '-inf'::DOUBLE END
       ELSE (fv / lv - 1.0) * 100.0 END AS pct_volume
FROM l"""

ROLLING_VOLATILITY_SQL = f"""{_SERIES_ROWS},
v AS (
  SELECT *, CASE WHEN count(price) OVER w = 24 THEN stddev_samp(price) OVER w END AS volatility FROM s
  WINDOW w AS (PARTITION BY symbol, currency ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT symbol, currency, ts, price, volatility,
  CASE WHEN volatility IS NULL OR price IS NULL THEN NULL
       WHEN price = 0 THEN CASE WHEN volatility > 0 THEN 'inf'::DOUBLE END
       ELSE volatility * 100.0 / price END AS volatility_pct
FROM v"""
