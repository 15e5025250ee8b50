"""Market jobs against plain row-by-row versions of their rules."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from folders import data_dir
from marketlens.plans import features, market, registry
from marketlens.sources.tables import read_table

KEYS = ["symbol", "currency"]
ROWS = {"1h": 1, "1d": 24, "7d": 168}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def feats(spark, base):
    return features.feature_rows(features.load_clean_bars(spark, base)).toPandas().sort_values([*KEYS, "ts"])


def same(a, b):
    return (pd.isna(a) and pd.isna(b)) or a == b or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)


def test_overview_shows_newest_rows_and_calls(spark, base, feats):
    got = {(r.symbol, r.currency): r for r in market.market_overview(spark, base).collect()}
    calls = {(r.symbol, r.currency, r.horizon): r.prediction for r in registry.registry_scoring_latest(spark, base).collect()}
    names = {r.symbol: (r.name, r.category) for r in read_table(spark, base, "assets").orderBy("asset_id", ascending=False).collect()}
    groups = dict(list(feats.groupby(KEYS)))
    assert got.keys() == groups.keys() and calls
    for key, g in groups.items():
        row, last = got[key], g.iloc[-1]
        assert (row.name, row.category) == names.get(key[0], (None, None))
        assert row.ts == last.ts and all(same(row[c], last[c]) for c in ("price", "rsi_14", "volatility_pct", "fg_index"))
        for name, back in (("change_1d", 24), ("change_7d", 168)):
            p = g.price.iloc[-1 - back] if len(g) > back else None
            assert same(row[name], None if pd.isna(p) or p == 0 else 100 * (last.price / p - 1))
        assert [row[f"up_{h}"] for h in ROWS] == [calls.get((*key, h)) for h in ROWS]


def test_drift_of_model_inputs(spark, base, feats):
    got = {(r.model_id, r.feature): r for r in market.model_input_drift(spark, base).collect()}
    models = registry.latest_models(read_table(spark, base, "direction_models")).collect()
    assert len(got) == sum(len(m.feature_names) for m in models)
    groups = dict(list(feats.groupby(KEYS)))
    for m in models:
        g = groups.get((m.symbol, m.currency), feats.iloc[:0])
        for f, mean, scale in zip(m.feature_names, m.feature_means, m.feature_scales):
            x = g[g.ts > m.trained_at][f].to_numpy(dtype=float)
            x = x[np.isfinite(x)]
            row = got[m.model_id, f]
            assert row.n_values == len(x)
            assert same(row["shift"], (x.mean() - mean) / scale if len(x) else None)
            assert same(row.spread, x.std() / scale if len(x) else None)


def followed(forecasts, bars, horizon):
    """The result of one series and horizon, bar by bar."""
    start = None
    for i, (ts, price) in enumerate(bars):
        entered = [f for f in forecasts if f[0] <= ts]
        if not entered:
            continue
        if start is None:
            start, equity, peak, drawdown, n_long = i, 1.0, 1.0, 0.0, 0
        issued, _, up = max(entered)
        entry = next(k for k, (t, _) in enumerate(bars) if t >= issued)
        if i + 1 < len(bars) and up and i - entry < ROWS[horizon]:
            equity *= bars[i + 1][1] / price
            n_long += 1
        peak = max(peak, equity)
        drawdown = max(drawdown, 100 * (1 - equity / peak))
    if start is None:
        return None
    return bars[start][0], len(bars) - 1 - start, n_long, 100 * (equity - 1), 100 * (bars[-1][1] / bars[start][1] - 1), drawdown


def test_returns_of_following_forecasts(spark):
    """Invented prices and forecasts: off-hour bars, gaps, bad prices, ties and copies."""
    rng = np.random.default_rng(3)
    first = datetime(2024, 1, 1)
    bars, forecasts = [], []
    for s in ("a", "b", "c"):
        for h in range(300):
            if rng.random() < 0.8:
                minutes = h * 60 + int(rng.choice([0, 0, 0, 20, 45]))
                price = float(rng.choice([rng.uniform(1, 2)] * 12 + [0.0, np.nan, np.inf]))
                bars.append((s, "usd", first + timedelta(minutes=minutes), price))
                if h % 9 == 0 and minutes % 60 == 0:
                    bars.append((s, "usd", first + timedelta(minutes=minutes + 30), 1.5))
        for _ in range(120):
            at = first + timedelta(minutes=int(rng.integers(30, 310)) * 60 + int(rng.choice([0, 0, 10, 25, 50])))
            forecasts.append((len(forecasts), s, "usd", str(rng.choice(list(ROWS))), at, bool(rng.random() < 0.6)))
    forecasts += forecasts[:20] + [(9999, "unknown", "usd", "1d", first, True)]
    got = market.strategy_returns(
        spark.createDataFrame(forecasts, "forecast_id long, symbol string, currency string, horizon string, issued_at timestamp, predicted_up boolean"),
        spark.createDataFrame(bars, "symbol string, currency string, ts timestamp, price double")).collect()
    assert len(got) == 9
    for r in got:
        good = sorted((t, p) for s, _, t, p in bars if s == r.symbol and np.isfinite(p) and p > 0)
        calls = [(at, i, up) for i, s, _, h, at, up in forecasts if (s, h) == (r.symbol, r.horizon)]
        wanted = followed(calls, good, r.horizon)
        assert r.from_ts == wanted[0] and all(same(a, b) for a, b in zip(r[4:], wanted[1:]))


def test_returns_cover_every_series_with_an_entry(spark, base):
    got = market.forecast_strategy_returns(spark, base)
    assert got.count() == got.dropDuplicates([*KEYS, "horizon"]).count() > 0
    assert got.where("n_long > n_steps OR max_drawdown < 0 OR max_drawdown > 100 OR strategy_return < -100").isEmpty()
