"""Technical indicators over row-ordered series.

All indicators are evaluated in one pass, in one of two layouts
(:mod:`marketlens.operators.series`): whole series per partition for bounded
series such as bars, or chunks with halos for unbounded tick series.  The
rolling means, deviations, lags and leads are native window functions.  The
EMA is recursive: whole series are folded as arrays
(:mod:`marketlens.operators.folds`), chunks go through a pandas function.

Definitions (``t`` counts rows from 0 within the series):

* ``ema_14``: ``a = 2/15``; seeded with the first non-NULL price; a later
  price after ``k`` rows gives ``((1-a)^k e + a x) / ((1-a)^k + a)``; NULL
  prices keep the last value.  This is the adjust=False recursion.
* ``rsi_14``: ``100 * G / (G + L)`` with ``G`` and ``L`` the plain means of
  gains and losses over rows ``t-13..t``; NULL before row 13 and when the
  frame is flat.  A move involving a NULL price counts as 0.
* ``pct_price`` / ``pct_volume``: one-row percentage change of the
  forward-filled value.
* ``volatility``: sample standard deviation of the price level over rows
  ``t-23..t``, NULL unless all 24 prices are present; ``volatility_pct`` is
  it as a percentage of the price.
* ``fg_index``: ``50 + 0.4 pct_price + 0.3 pct_volume - 0.1 volatility_pct``
  clipped to 0..100.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.functions import fear_greed, pct_change_expr, volatility_pct
from marketlens.operators.folds import EMA_SPAN, fold_series
from marketlens.operators.series import (
    CHUNK,
    CORE,
    POS,
    chunk_of,
    chunk_window,
    forward_fill,
    series_window,
    with_halo,
)

RSI_WINDOW = 14
VOL_WINDOW = 24

# Forecast horizons in rows: one hour, one day and one week of hourly bars.
HORIZONS = {"1h": 1, "1d": 24, "7d": 168}


def _ema_schema(df: DataFrame, out: str) -> StructType:
    fields = [f for f in df.schema.fields if f.name not in (CHUNK, CORE)]
    return StructType(fields + [StructField(out, DoubleType(), True)])


def _step(before: float, x: float, rows: int, alpha: float) -> float:
    """The EMA after price ``x``, ``rows`` rows after the EMA was ``before``."""
    weight = (1.0 - alpha) ** rows
    return (weight * before + alpha * x) / (weight + alpha)


def ema_starts(df: DataFrame, keys: Sequence[str], col: str, chunk_rows: int, span: int = EMA_SPAN) -> DataFrame:
    """For each chunk the EMA before it (``_ema``) and the rows since the last price (``_quiet``).

    A chunk changes the EMA by a linear function.  Each chunk is reduced to
    that function, and the small chunk table is then gone through in order.
    """
    alpha = 2.0 / (span + 1.0)
    rows = df.select(*keys, POS, F.col(col).cast("double").alias("_x")).withColumn(CHUNK, chunk_of(chunk_rows))
    ids = [f for f in rows.schema.fields if f.name in (*keys, CHUNK)]
    names = [f.name for f in ids]
    summary = StructType(ids + [StructField(c, DoubleType()) for c in ("_rows", "_lead", "_first", "_end", "_factor", "_tail")])

    def reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(POS, kind="stable")["_x"].reset_index(drop=True)
        out = pdf[names].head(1).copy()
        out["_rows"] = float(len(x))
        at = np.flatnonzero(x.notna())
        found = [None] * 5
        if len(at):
            weights = (1.0 - alpha) ** np.diff(at)
            found = [at[0], x[at[0]], x.ewm(alpha=alpha, adjust=False).mean().iloc[-1], np.prod(weights / (weights + alpha)), len(x) - 1 - at[-1]]
        for name, value in zip(("_lead", "_first", "_end", "_factor", "_tail"), found):
            out[name] = np.nan if value is None else float(value)
        return out

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        ema, quiet, starts = np.nan, 0.0, []
        for r in pdf[["_rows", "_lead", "_first", "_end", "_factor", "_tail"]].to_numpy():
            starts.append((ema, quiet))
            n, lead, first, end, factor, tail = r
            if np.isnan(first):
                quiet += n
                continue
            begin = first if np.isnan(ema) else _step(ema, first, quiet + lead + 1, alpha)
            ema, quiet = end + factor * (begin - first), tail
        pdf["_ema"], pdf["_quiet"] = zip(*starts)
        return pdf[[*names, "_ema", "_quiet"]]

    starts = StructType(ids + [StructField("_ema", DoubleType()), StructField("_quiet", DoubleType())])
    return rows.groupBy(*keys, CHUNK).applyInPandas(reduce, summary).groupBy(*keys).applyInPandas(carry, starts)


def ema_by_chunk(ext: DataFrame, starts: DataFrame, keys: Sequence[str], col: str, out: str, span: int = EMA_SPAN) -> DataFrame:
    """Recursive EMA per (series, chunk) from the state in :func:`ema_starts`; keeps only each chunk's own rows."""
    alpha = 2.0 / (span + 1.0)
    schema = _ema_schema(ext, out)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS, kind="stable")
        x = pdf[col].astype("float64").to_numpy(copy=True)
        before, quiet = pdf["_ema"].iloc[0], pdf["_quiet"].iloc[0]
        at = np.flatnonzero(~np.isnan(x))
        lead = at[0] if len(at) else len(x)
        if len(at) and not pd.isna(before):
            x[lead] = _step(before, x[lead], quiet + lead + 1, alpha)
        ema = pd.Series(x).ewm(alpha=alpha, adjust=False).mean().to_numpy(copy=True)
        ema[:lead] = before
        pdf[out] = ema
        return pdf[names]

    return ext.where(F.col(CORE)).join(starts, [*keys, CHUNK]).groupBy(*keys, CHUNK).applyInPandas(run, schema)


def _window_columns(w, price: str, horizons: dict[str, int]) -> list:
    """RSI, percentage changes, volatility and future prices over window ``w``.

    Expects ``_gain``/``_loss`` and the forward-filled ``_f_price``/``_f_volume``.
    """
    x = F.col(price)
    rsi_frame = w.rowsBetween(-(RSI_WINDOW - 1), 0)
    vol_frame = w.rowsBetween(-(VOL_WINDOW - 1), 0)
    g = F.avg("_gain").over(rsi_frame)
    lo = F.avg("_loss").over(rsi_frame)
    return [
        # G / (G + L) is at most 1 in floating point, so the index stays
        # within 0..100 exactly.
        F.when((F.col(POS) >= RSI_WINDOW - 1) & (g + lo != 0), F.lit(100.0) * (g / (g + lo))).alias("rsi_14"),
        pct_change_expr(F.col("_f_price"), F.lag("_f_price", 1).over(w)).alias("pct_price"),
        pct_change_expr(F.col("_f_volume"), F.lag("_f_volume", 1).over(w)).alias("pct_volume"),
        F.when(F.count(x).over(vol_frame) == VOL_WINDOW, F.stddev_samp(x).over(vol_frame)).alias("volatility"),
        *[F.lead(x, k).over(w).alias(f"price_{h}") for h, k in horizons.items()],
    ]


def _gains(df: DataFrame, w, price: str) -> DataFrame:
    x = F.col(price)
    move = x - F.lag(x, 1).over(w)
    return df.withColumns({
        "_gain": F.when(move > 0, move).otherwise(F.lit(0.0)),
        "_loss": F.when(move < 0, -move).otherwise(F.lit(0.0)),
    })


def _finish(df: DataFrame, price: str) -> DataFrame:
    vp = volatility_pct("volatility", price)
    return df.withColumns({
        "volatility_pct": vp, "fg_index": fear_greed("pct_price", "pct_volume", vp),
    }).drop("_gain", "_loss", "_f_price", "_f_volume")


def add_indicators(
    df: DataFrame,
    keys: Sequence[str],
    price: str = "price",
    volume: str = "volume",
    chunk_rows: int | None = None,
    horizons: dict[str, int] | None = None,
    with_ema: bool = True,
) -> DataFrame:
    """Add the seven indicators (and optionally future prices) to positioned rows.

    ``df`` must carry ``pos``; missing values are repaired before.  With
    ``chunk_rows`` None a series is one partition (bounded series); otherwise
    series are cut into chunks with halos.  With ``horizons`` the price that
    many rows ahead is added as ``price_<name>``.
    """
    keys = list(keys)
    horizons = horizons or {}
    if chunk_rows is None:
        d = fold_series(df, keys, [POS], ema_of=price) if with_ema else df
        w = series_window(keys)
        running = w.rowsBetween(Window.unboundedPreceding, 0)
        d = _gains(d, w, price).select(
            "*",
            F.last(price, ignorenulls=True).over(running).alias("_f_price"),
            F.last(volume, ignorenulls=True).over(running).alias("_f_volume"),
        )
        return _finish(d.select("*", *_window_columns(w, price, horizons)), price)
    filled = forward_fill(df, keys, {price: "_f_price", volume: "_f_volume"}, chunk_rows)
    ahead = max(horizons.values(), default=0)
    ext = with_halo(filled, back=VOL_WINDOW, ahead=ahead, chunk_rows=chunk_rows)
    w = chunk_window(keys)
    ext = _gains(ext, w, price)
    ext = _finish(ext.select("*", *_window_columns(w, price, horizons)), price)
    if with_ema:
        return ema_by_chunk(ext, ema_starts(df, keys, price, chunk_rows), keys, price, "ema_14")
    return ext.where(F.col(CORE)).drop(CHUNK, CORE)


def add_ema(df: DataFrame, keys: Sequence[str], col: str = "price", out: str = "ema_14",
            span: int = EMA_SPAN, chunk_rows: int | None = None) -> DataFrame:
    """Only the recursive EMA of ``col`` on positioned rows."""
    if chunk_rows is None:
        return fold_series(df, keys, [POS], ema_of=col, span=span).withColumnRenamed("ema_14", out)
    ext = with_halo(df, back=0, ahead=0, chunk_rows=chunk_rows)
    return ema_by_chunk(ext, ema_starts(df, keys, col, chunk_rows, span), keys, col, out, span)


def add_future_prices(df: DataFrame, keys: Sequence[str], price: str = "price",
                      horizons: dict[str, int] | None = None,
                      chunk_rows: int | None = None) -> DataFrame:
    """Price ``k`` rows ahead for each horizon and the strict up/down label.

    ``target_<h>`` is 1 when the future price is strictly above the current
    one, else 0 (a tie or a NULL on either side gives 0).
    """
    horizons = horizons or HORIZONS
    if chunk_rows is None:
        w = series_window(keys)
        return add_targets(df.select("*", *[F.lead(price, k).over(w).alias(f"price_{h}")
                                            for h, k in horizons.items()]), price, horizons)
    ext = with_halo(df, back=0, ahead=max(horizons.values()), chunk_rows=chunk_rows)
    w = chunk_window(keys)
    ext = ext.select("*", *[F.lead(price, k).over(w).alias(f"price_{h}") for h, k in horizons.items()])
    return add_targets(ext.where(F.col(CORE)).drop(CHUNK, CORE), price, horizons)


def add_targets(df: DataFrame, price: str = "price", horizons: dict[str, int] | None = None) -> DataFrame:
    horizons = horizons or HORIZONS
    return df.select(
        "*",
        *[
            F.when(F.col(f"price_{h}") > F.col(price), 1).otherwise(0).cast("int").alias(f"target_{h}")
            for h in horizons
        ],
    )
