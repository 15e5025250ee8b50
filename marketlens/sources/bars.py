"""Clean bars from the daily bar loads.

A bar load may repeat a row verbatim, and a later load may restate a bar
with corrected values.  The clean bar table keeps, per ``(symbol, currency,
ts)``, the version with the latest ``loaded_at`` and counts the distinct load
times seen for that key.

The merge is kept as a small state table that carries the set of load times
per key, so applying a load is an upsert: it is associative, commutative and
idempotent, and reapplying a load that is already merged changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import nan_to_null

BAR_KEY = ["symbol", "currency", "ts"]
SERIES = ["symbol", "currency"]
MEASURES = ["price", "volume", "market_cap"]


def load_as_state(load: DataFrame) -> DataFrame:
    """Rows of a load in the columns of the clean-bar state."""
    return load.select(
        *BAR_KEY,
        *[nan_to_null(m).alias(m) for m in MEASURES],
        "loaded_at",
        F.array("loaded_at").alias("load_times"),
    )


def upsert_bar_load(state: DataFrame | None, load: DataFrame) -> DataFrame:
    """Merge one or more bar loads into the clean-bar state table.

    The winner of a key is its version with the latest ``loaded_at``; rows
    equal in key and ``loaded_at`` are copies, so any of them may win.
    """
    rows = load_as_state(load)
    return merge_states(rows if state is None else state.select(*rows.columns).unionByName(rows))


def merge_states(rows: DataFrame) -> DataFrame:
    """One state row per bar, whatever rows of earlier states and loads there are."""
    return rows.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*MEASURES, "loaded_at"), F.col("loaded_at")).alias("_w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("load_times")))).alias("load_times"),
    ).select(*BAR_KEY, *[F.col(f"_w.{m}").alias(m) for m in MEASURES],
             F.col("_w.loaded_at").alias("loaded_at"), "load_times")


def state_to_bars(state: DataFrame) -> DataFrame:
    """Clean bars with the number of distinct versions of each bar."""
    return state.select(
        *BAR_KEY, *MEASURES, "loaded_at", F.size("load_times").cast("int").alias("versions")
    )


def clean_bars(hourly_bars: DataFrame) -> DataFrame:
    """One row per bar: the latest load of every ``(symbol, currency, ts)``.

    NaN measures become NULL; nothing is filled.  When a job needs only the
    winning version, a single ``max_by`` aggregate is enough and the set of
    load times is not kept.
    """
    return hourly_bars.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*MEASURES, "loaded_at"), F.col("loaded_at")).alias("_w"),
        F.count_distinct("loaded_at").cast("int").alias("versions"),
    ).select(
        *BAR_KEY,
        *[nan_to_null(F.col(f"_w.{m}")).alias(m) for m in MEASURES],
        F.col("_w.loaded_at").alias("loaded_at"),
        "versions",
    )


# Reference SQL (DuckDB) for the clean bars, used to check the merge.
CLEAN_BARS_SQL = """
SELECT symbol, currency, ts,
       CASE WHEN isnan(w.price) THEN NULL ELSE w.price END AS price,
       CASE WHEN isnan(w.volume) THEN NULL ELSE w.volume END AS volume,
       CASE WHEN isnan(w.market_cap) THEN NULL ELSE w.market_cap END AS market_cap,
       w.loaded_at AS loaded_at, versions
FROM (
  SELECT symbol, currency, ts,
         arg_max({'price': price, 'volume': volume, 'market_cap': market_cap, 'loaded_at': loaded_at},
                 loaded_at) AS w,
         CAST(count(DISTINCT loaded_at) AS INTEGER) AS versions
  FROM hourly_bars GROUP BY symbol, currency, ts
)
"""
