"""Stand-in market series built from a generic event table.

The event table ``(event_id, ts, user_id, event_type, value)`` is not market
data; it gives the indicator and training pipeline a second, independent
input.  Hourly bars come per event type and for all events together; ticks
are one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import hour_of, nan_to_null
from marketlens.operators.indicators import add_indicators
from marketlens.operators.series import DEFAULT_CHUNK_ROWS, locate
from marketlens.plans.features import newest_fear_greed
from marketlens.plans.training import features_with_future, kept_rows
from marketlens.sources.tables import read_table

KEYS = ["symbol"]
ALL = "all"


def hourly_event_bars(events: DataFrame) -> DataFrame:
    """Bars per (event type, hour) and per hour over all events ('all').

    Values are summed as whole cents (half away from zero), so the result
    does not depend on row order.
    """
    ev = events.where(F.col("value").isNotNull() & F.col("ts").isNotNull()).select(
        "event_type", hour_of(F.col("ts").cast("timestamp")).alias("h"),
        F.round(F.col("value") * 100).cast("long").alias("cents"),
    )
    grouped = ev.groupingSets([["event_type", "h"], ["h"]], "event_type", "h").agg(
        F.sum("cents").alias("_c"), F.count(F.lit(1)).alias("_n"), F.grouping("event_type").alias("_all")
    )
    grouped = grouped.where((F.col("_all") == 1) | F.col("event_type").isNotNull())
    return grouped.select(
        F.when(F.col("_all") == 1, F.lit(ALL)).otherwise(F.col("event_type")).alias("symbol"),
        F.col("h").alias("ts"),
        (F.col("_c").cast("double") / (F.col("_n") * 100)).alias("price"),
        F.col("_n").cast("double").alias("volume"),
        (F.col("_c").cast("double") / 100).alias("market_cap"),
    )


def events_hourly_bars(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in hourly bars per event type and for all events."""
    return hourly_event_bars(read_table(spark, base, "events"))


def events_current_fear_greed(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Current fear/greed index of each stand-in series."""
    bars = hourly_event_bars(read_table(spark, base, "events"))
    return newest_fear_greed(bars, KEYS, chunk_rows)


def event_ticks(events: DataFrame) -> DataFrame:
    """One tick per event with a type: price = value (NaN is NULL), volume = user_id % 100 + 1."""
    price, vol = nan_to_null("value"), (F.col("user_id") % 100 + 1).cast("double")
    return events.where(F.col("event_type").isNotNull()).select(
        "event_id", F.col("event_type").alias("symbol"), F.col("ts").cast("timestamp").alias("ts"),
        price.alias("price"), vol.alias("volume"), (price * vol).alias("market_cap"),
    )


def events_tick_indicators(spark: SparkSession, base: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The seven indicators over stand-in ticks (ties in time broken by event id)."""
    ticks = event_ticks(read_table(spark, base, "events"))
    # Time, then event id; the remaining columns only order repeated ids.
    located = locate(ticks, KEYS, ["ts", "event_id", "price", "volume"])
    out = add_indicators(located, KEYS, chunk_rows=chunk_rows)
    return out.select("event_id", "symbol", "ts", "ema_14", "rsi_14", "pct_price", "pct_volume", "volatility",
                      "volatility_pct", "fg_index")


def events_training_summary(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Training rows and label balance each stand-in series yields."""
    bars = hourly_event_bars(read_table(spark, base, "events"))
    kept = kept_rows(features_with_future(bars, KEYS, chunk_rows))
    sizes = bars.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_bars"))
    summary = kept.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_training_rows"),
        *[F.avg(F.col(f"target_{h}").cast("double")).alias(f"up_{h}") for h in ("1h", "1d", "7d")],
    )
    return sizes.join(summary, KEYS, "left").select(
        *KEYS, "n_bars", F.coalesce(F.col("n_training_rows"), F.lit(0)).alias("n_training_rows"),
        "up_1h", "up_1d", "up_7d",
    )


# Reference SQL (DuckDB, tables registered as views under their names).
EVENTS_HOURLY_BARS_SQL = """
SELECT CASE WHEN GROUPING(event_type) = 1 THEN 'all' ELSE event_type END AS symbol,
       CAST(h AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts,
       CAST(sum(cents) AS DOUBLE) / (100 * count(*)) AS price,
       CAST(count(*) AS DOUBLE) AS volume,
       CAST(sum(cents) AS DOUBLE) / 100 AS market_cap
FROM (SELECT event_type, date_trunc('hour', ts) AS h, CAST(round(value * 100) AS BIGINT) AS cents
      FROM events WHERE value IS NOT NULL AND ts IS NOT NULL) e
GROUP BY GROUPING SETS ((event_type, h), (h))
HAVING GROUPING(event_type) = 1 OR event_type IS NOT NULL"""
