"""Jobs over the clean bar table: merge, positions, look-ups and quality.

Clean bars are the latest load of every ``(symbol, currency, ts)``; a series
is one ``(symbol, currency)`` ordered by ``ts`` and positions count rows, not
hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import day_of, hour_of, round_half_even, week_of
from marketlens.operators.resample import fill_empty_days, last_non_null
from marketlens.operators.series import POS
from marketlens.plans.features import latest_per_series, load_clean_bars, positioned, runs_of
from marketlens.session import output_path
from marketlens.sources.bars import CLEAN_BARS_SQL, MEASURES, SERIES, clean_bars, load_as_state, merge_states, state_to_bars
from marketlens.sources.keyed import read_keyed, upsert
from marketlens.sources.tables import read_table

# Minimum series length that yields a training row: 23 warm-up rows, one
# row, and 168 rows of look-ahead.
MIN_TRAINABLE_ROWS = 192
WEEK_ROWS = 168
STALE_RUN_ROWS = 15


def merge_bar_loads(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Upsert every bar load into the clean bar table and return its rows.

    ``target`` is the clean bar table, partitioned by week; a load rewrites only
    the weeks it has bars for.  By default a new table is written under the
    shared root.  The table keeps the distinct load times of each bar, so
    reapplying a load already merged changes nothing.
    """
    path = target or output_path(spark, "clean_bars")
    load = load_as_state(read_table(spark, base, "hourly_bars")).withColumn("week", week_of("ts"))
    upsert(path, load, "week", lambda rows: merge_states(rows).withColumn("week", week_of("ts")))
    return state_to_bars(read_keyed(spark, path, load.schema))


def index_series(spark: SparkSession, base: str) -> DataFrame:
    """Every clean bar with its 0-based position and its series length."""
    return positioned(load_clean_bars(spark, base).select(*SERIES, "ts")).select(*SERIES, "ts", POS, "n")


def latest_bar(spark: SparkSession, base: str) -> DataFrame:
    """The newest clean bar of every series, missing values included."""
    bars = load_clean_bars(spark, base).select(*SERIES, "ts", *MEASURES, "loaded_at")
    return latest_per_series(bars)


def missing_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per NULL (or NaN) measure cell of the clean bars."""
    bars = load_clean_bars(spark, base)
    cells = bars.select(*SERIES, "ts", F.explode(F.array(*[
        F.when(F.col(m).isNull(), F.lit(m)) for m in MEASURES
    ])).alias("measure"))
    return cells.where(F.col("measure").isNotNull())


def last_week_bars(spark: SparkSession, base: str, rows: int = WEEK_ROWS) -> DataFrame:
    """The last 168 clean bars of every series (fewer when it is shorter)."""
    bars = positioned(load_clean_bars(spark, base))
    from_end = (F.col("n") - 1 - F.col(POS)).cast("int")
    return bars.where(from_end < rows).select(*SERIES, "ts", from_end.alias("pos_from_end"), *MEASURES)


def select_lookback(spark: SparkSession, base: str, symbols: list[str] | None = None, currency: str = "usd",
                    days: int = 60, as_of=None) -> DataFrame:
    """Clean bars of the chosen series within ``days`` before ``as_of``.

    ``as_of`` defaults to each series' latest bar.  The symbol and currency
    filters are applied before the merge, so they reach the Parquet scan.
    """
    raw = read_table(spark, base, "hourly_bars").where(F.col("currency") == currency)
    if symbols is not None:
        raw = raw.where(F.col("symbol").isin(list(symbols)))
    bars = clean_bars(raw).drop("versions")
    window = F.expr(f"make_dt_interval({int(days)})")
    if as_of is None:
        bars = bars.withColumn("_as_of", F.max("ts").over(Window.partitionBy(*SERIES)))
        upper = F.col("_as_of")
    else:
        upper = F.lit(as_of).cast("timestamp")
    return bars.where((F.col("ts") >= upper - window) & (F.col("ts") <= upper)).select(
        *SERIES, "ts", *MEASURES, "loaded_at"
    )


def daily_rows(bars: DataFrame, keys=SERIES, extra_means: tuple[str, ...] = (),
               extra_last: tuple[str, ...] = ()) -> DataFrame:
    """Per series and UTC day: mean price, summed volume, last market cap.

    Days without bars between a series' first and last day are included with
    volume 0 and NULL elsewhere.
    """
    aggs = [
        F.avg("price").alias("price"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        last_non_null("market_cap", "ts").alias("market_cap"),
        *[F.avg(c).alias(c) for c in extra_means],
        *[last_non_null(c, "ts").alias(c) for c in extra_last],
        F.count(F.lit(1)).alias("n_bars"),
    ]
    daily = bars.withColumn("day", day_of("ts")).groupBy(*keys, "day").agg(*aggs)
    return fill_empty_days(daily, keys, "day", zero_cols=("volume",), count_cols=("n_bars",))


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Clean bars resampled to calendar days, empty days included."""
    return daily_rows(load_clean_bars(spark, base)).select(*SERIES, "day", *MEASURES, "n_bars")


def pack_lists(daily: DataFrame, keys, cols: list[str], places: int = 2) -> DataFrame:
    """Aligned per-series lists in day order, values rounded half-even.

    ``sort_array`` over structs led by the day keeps every list aligned and
    keeps NULL elements in place.
    """
    packed = daily.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("day", *[round_half_even(c, places).alias(c) for c in cols]))).alias("_d")
    )
    return packed.select(*keys, F.col("_d.day").alias("days"), *[F.col(f"_d.{c}").alias(c) for c in cols],
                         F.size("_d").cast("int").alias("n_days"))


def pack_series(spark: SparkSession, base: str) -> DataFrame:
    """Each series' daily price, volume and market cap as aligned lists."""
    daily = daily_rows(load_clean_bars(spark, base))
    packed = pack_lists(daily, SERIES, MEASURES)
    return packed.select(*SERIES, "days", F.col("price").alias("prices"), F.col("volume").alias("volumes"),
                         F.col("market_cap").alias("market_caps"), "n_days")


def hourly_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Every hole of more than one hour between consecutive bars of a series."""
    following = F.lead("ts").over(Window.partitionBy(*SERIES).orderBy("ts"))
    pairs = load_clean_bars(spark, base).select(*SERIES, F.col("ts").alias("gap_after"), following.alias("gap_before"))
    hours = (F.unix_micros(hour_of("gap_before")) - F.unix_micros(hour_of("gap_after"))) / F.lit(3_600_000_000)
    return pairs.select(*SERIES, "gap_after", "gap_before", (hours.cast("long") - 1).alias("missing_hours")).where(
        F.col("missing_hours") > 0
    )


def stale_price_runs(spark: SparkSession, base: str, min_rows: int = STALE_RUN_ROWS) -> DataFrame:
    """Runs of at least 15 consecutive bars repeating one non-NULL price."""
    bars = positioned(load_clean_bars(spark, base).select(*SERIES, "ts", "price"))
    tagged = runs_of(bars.select(*SERIES, "ts", POS, "price"), SERIES, "price")
    return tagged.groupBy(*SERIES, "price", "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_rows"),
    ).where(F.col("n_rows") >= min_rows).select(*SERIES, "start_ts", "end_ts", "n_rows", "price")


def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Span, size, repeats, restatements and missing prices of every series."""
    raw = read_table(spark, base, "hourly_bars")
    clean = clean_bars(raw)
    per_clean = clean.groupBy(*SERIES).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_bars"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("n_restated"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("n_null_price"),
    )
    per_raw = raw.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_raw_rows"))
    return per_clean.join(per_raw, SERIES).select(
        *SERIES, "first_ts", "last_ts", "n_bars", "n_raw_rows", "n_restated", "n_null_price",
        (F.col("n_bars") >= MIN_TRAINABLE_ROWS).alias("trainable"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
_CLEAN = f"WITH clean AS ({CLEAN_BARS_SQL})"

MERGE_BAR_LOADS_SQL = f"{_CLEAN} SELECT * FROM clean"

INDEX_SERIES_SQL = f"""{_CLEAN}
SELECT symbol, currency, ts,
       row_number() OVER (PARTITION BY symbol, currency ORDER BY ts) - 1 AS pos,
       count(*) OVER (PARTITION BY symbol, currency) AS n
FROM clean"""

LATEST_BAR_SQL = f"""{_CLEAN}
SELECT symbol, currency, ts, price, volume, market_cap, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, currency ORDER BY ts DESC) AS r FROM clean
) WHERE r = 1"""

MISSING_CELLS_SQL = f"""{_CLEAN}
SELECT symbol, currency, ts, 'price' AS measure FROM clean WHERE price IS NULL
UNION ALL SELECT symbol, currency, ts, 'volume' FROM clean WHERE volume IS NULL
UNION ALL SELECT symbol, currency, ts, 'market_cap' FROM clean WHERE market_cap IS NULL"""

LAST_WEEK_BARS_SQL = f"""{_CLEAN}
SELECT symbol, currency, ts, pos_from_end, price, volume, market_cap FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, currency ORDER BY ts DESC) - 1 AS INTEGER) AS pos_from_end
  FROM clean
) WHERE pos_from_end < 168"""

SELECT_LOOKBACK_SQL = f"""{_CLEAN}
SELECT symbol, currency, ts, price, volume, market_cap, loaded_at FROM (
  SELECT *, max(ts) OVER (PARTITION BY symbol, currency) AS as_of FROM clean WHERE currency = 'usd'
) WHERE ts >= as_of - INTERVAL 60 DAY AND ts <= as_of"""

DAILY_BARS_SQL = f"""{_CLEAN},
d AS (
  SELECT symbol, currency, CAST(timezone('UTC', ts) AS DATE) AS day, avg(price) AS price, coalesce(sum(volume), 0) AS volume,
         arg_max(market_cap, ts) FILTER (WHERE market_cap IS NOT NULL) AS market_cap, count(*) AS n_bars
  FROM clean GROUP BY ALL
),
span AS (SELECT symbol, currency, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
cal AS (SELECT symbol, currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT cal.symbol, cal.currency, cal.day, d.price, coalesce(d.volume, 0) AS volume, d.market_cap,
       coalesce(d.n_bars, 0) AS n_bars
FROM cal LEFT JOIN d USING (symbol, currency, day)"""

HOURLY_GAP_REPORT_SQL = f"""{_CLEAN}
SELECT symbol, currency, ts AS gap_after, nxt AS gap_before,
       CAST(epoch(date_trunc('hour', timezone('UTC', nxt))) - epoch(date_trunc('hour', timezone('UTC', ts))) AS BIGINT) // 3600 - 1 AS missing_hours
FROM (SELECT symbol, currency, ts, lead(ts) OVER (PARTITION BY symbol, currency ORDER BY ts) AS nxt FROM clean)
WHERE nxt IS NOT NULL
  AND CAST(epoch(date_trunc('hour', timezone('UTC', nxt))) - epoch(date_trunc('hour', timezone('UTC', ts))) AS BIGINT) // 3600 - 1 > 0"""

STALE_PRICE_RUNS_SQL = f"""{_CLEAN},
pos AS (SELECT *, row_number() OVER (PARTITION BY symbol, currency ORDER BY ts) AS p FROM clean),
isl AS (
  SELECT *, p - row_number() OVER (PARTITION BY symbol, currency, price ORDER BY p) AS g
  FROM pos WHERE price IS NOT NULL
)
SELECT symbol, currency, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows, price
FROM isl GROUP BY symbol, currency, price, g HAVING count(*) >= 15"""

SERIES_COVERAGE_SQL = f"""{_CLEAN},
c AS (
  SELECT symbol, currency, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_bars,
         count(*) FILTER (WHERE versions > 1) AS n_restated, count(*) FILTER (WHERE price IS NULL) AS n_null_price
  FROM clean GROUP BY ALL
),
r AS (SELECT symbol, currency, count(*) AS n_raw_rows FROM hourly_bars GROUP BY ALL)
SELECT c.symbol, c.currency, first_ts, last_ts, n_bars, n_raw_rows, n_restated, n_null_price,
       n_bars >= 192 AS trainable
FROM c JOIN r USING (symbol, currency)"""
