"""Straightforward single-machine versions of the series rules, for tests.

Each function follows the written rule row by row in plain Python/NumPy so
that the distributed jobs can be compared with an independent version.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

A = 2.0 / 15.0


def clean_bars(raw: pd.DataFrame) -> pd.DataFrame:
    raw = raw.copy()
    raw["_lt"] = raw["loaded_at"]
    raw = raw.sort_values(["symbol", "currency", "ts", "_lt"])
    versions = raw.groupby(["symbol", "currency", "ts"])["loaded_at"].nunique().rename("versions")
    last = raw.groupby(["symbol", "currency", "ts"]).tail(1).set_index(["symbol", "currency", "ts"])
    out = last.join(versions).reset_index()
    for m in ("price", "volume", "market_cap"):
        out[m] = out[m].astype("float64")
    return out.drop(columns=["_lt"]).sort_values(["symbol", "currency", "ts"]).reset_index(drop=True)


def impute(x: list[float | None], width: int = 20) -> list[float | None]:
    vals = [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in x]
    n = len(vals)
    missing = [i for i, v in enumerate(vals) if v is None]
    for p in missing:
        lo = min(max(p - width // 2, 0), max(n - width, 0))
        hi = min(lo + width - 1, n - 1)
        present = [vals[i] for i in range(lo, hi + 1) if vals[i] is not None]
        if present:
            vals[p] = sum(present) / len(present)
    return vals


def ema(x: list[float | None]) -> list[float | None]:
    out, e, last = [], None, None
    for t, v in enumerate(x):
        if v is not None and not math.isnan(v):
            if e is None:
                e = v
            else:
                k = t - last
                w = (1 - A) ** k
                e = (w * e + A * v) / (w + A)
            last = t
        out.append(e)
    return out


def rsi(x: list[float | None]) -> list[float | None]:
    n = len(x)
    gain, loss = [0.0] * n, [0.0] * n
    for t in range(1, n):
        if x[t] is not None and x[t - 1] is not None:
            d = x[t] - x[t - 1]
            gain[t] = d if d > 0 else 0.0
            loss[t] = -d if d < 0 else 0.0
    out = []
    for t in range(n):
        if t < 13:
            out.append(None)
            continue
        g = sum(gain[t - 13 : t + 1]) / 14
        lo = sum(loss[t - 13 : t + 1]) / 14
        out.append(None if g + lo == 0 else 100 * (g / (g + lo)))
    return out


def pct(x: list[float | None]) -> list[float | None]:
    f, cur = [], None
    for v in x:
        if v is not None:
            cur = v
        f.append(cur)
    out = [None]
    for t in range(1, len(x)):
        a, b = f[t], f[t - 1]
        if a is None or b is None:
            out.append(None)
        elif b == 0:
            out.append(math.inf if a > 0 else (-math.inf if a < 0 else None))
        else:
            out.append(100 * (a / b - 1))
    return out[: len(x)]


def volatility(x: list[float | None]) -> list[float | None]:
    out = []
    for t in range(len(x)):
        if t < 23 or any(v is None for v in x[t - 23 : t + 1]):
            out.append(None)
        else:
            out.append(float(np.std(np.array(x[t - 23 : t + 1], dtype=float), ddof=1)))
    return out


def vol_pct(v, p):
    if v is None or p is None:
        return None
    if p == 0:
        return math.inf if v > 0 else None
    return 100 * v / p


def fg(pp, pv, vp):
    if pp is None or pv is None or vp is None:
        return None
    raw = 50 + 0.4 * pp + 0.3 * pv - 0.1 * vp
    if math.isnan(raw):
        return None
    return min(max(raw, 0.0), 100.0)


def features(series: pd.DataFrame, fill: bool = True) -> pd.DataFrame:
    """Features of one series (rows already in time order)."""
    s = series.reset_index(drop=True).copy()

    def col(name):
        return [None if pd.isna(v) else float(v) for v in s[name]]

    price, volume, cap = col("price"), col("volume"), col("market_cap")
    if fill:
        price, volume, cap = impute(price), impute(volume), impute(cap)
    s["price"], s["volume"], s["market_cap"] = price, volume, cap
    s["ema_14"] = ema(price)
    s["rsi_14"] = rsi(price)
    s["pct_price"] = pct(price)
    s["pct_volume"] = pct(volume)
    s["volatility"] = volatility(price)
    s["volatility_pct"] = [vol_pct(v, p) for v, p in zip(s["volatility"], price)]
    s["fg_index"] = [fg(a, b, c) for a, b, c in zip(s["pct_price"], s["pct_volume"], s["volatility_pct"])]
    for k, h in ((1, "1h"), (24, "1d"), (168, "7d")):
        fut = price[k:] + [None] * min(k, len(price))
        s[f"price_{h}"] = fut[: len(price)]
        s[f"target_{h}"] = [1 if (f is not None and p is not None and f > p) else 0 for f, p in zip(s[f"price_{h}"], price)]
    return s


def all_features(bars: pd.DataFrame, keys=("symbol", "currency"), fill: bool = True) -> pd.DataFrame:
    parts = [features(g.sort_values("ts"), fill) for _, g in bars.groupby(list(keys), sort=True)]
    return pd.concat(parts, ignore_index=True) if parts else bars.iloc[:0]
