"""Runs from ticks, new listings and single responses, against plain versions over row-by-row features."""

from __future__ import annotations

import json
import math

import brute
import numpy as np
import pandas as pd
import pytest

from folders import data_dir
from marketlens.operators.logistic import FEATURES
from marketlens.plans import outlook, training
from test_model_values import minimise

SERIES = ["symbol", "currency"]
HORIZONS = ["1h", "1d", "7d"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def same(a, b):
    return (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)


def complete(feats):
    return feats[np.isfinite(feats[FEATURES].astype(float)).all(axis=1)]


def training_rows(feats):
    needed = [*FEATURES, "volatility_pct", "price_1h", "price_1d", "price_7d"]
    return feats[np.isfinite(feats[needed].astype(float)).all(axis=1)]


def scaled(x, rows):
    """``x`` in units of the deviation of ``rows``; 0 for constant features."""
    rows = rows[FEATURES].to_numpy(float)
    constant = rows.min(axis=0) == rows.max(axis=0)
    return np.where(constant, 0, (x[FEATURES].to_numpy(float) - rows.mean(axis=0)) / np.where(constant, 1, rows.std(axis=0)))


def score(kept, row, horizon):
    """Score of ``row`` by the model of the rows ``kept``; None where they lack a label."""
    y = kept[f"target_{horizon}"].to_numpy()
    if not len(y) or y.min() == y.max():
        return None
    w, b = minimise(scaled(kept, kept), y)
    return float(scaled(row, kept) @ w + b)


def agrees(call, value, slack):
    return call is None if value is None else abs(value) < slack or call == (value > 0)


def test_new_listings_use_the_pooled_model(spark, base):
    feats = brute.all_features(brute.clean_bars(spark.read.parquet(f"{base}/hourly_bars.parquet").toPandas()))
    own = {(m.symbol, m.currency, m.horizon) for m in training.fit_direction_model(spark, base).where("status = 'ok'").collect()}
    pooled = {m.horizon: m for m in training.pooled_direction_model(spark, base).collect()}
    groups = dict(list(feats.sort_values([*SERIES, "ts"]).groupby(SERIES)))
    got = {(r.symbol, r.currency, r.horizon): r for r in outlook.forecast_new_listings(spark, base).collect()}
    assert got.keys() == {(*s, h) for s in groups for h in HORIZONS} - own and got
    for (symbol, currency, h), r in got.items():
        usable, m = complete(groups[symbol, currency]), pooled[h]
        assert r.n_rows == len(usable) and r.basis_ts == (usable.ts.iloc[-1] if len(usable) else None)
        value = float(scaled(usable.iloc[-1], usable) @ m.coefficients + m.intercept) if len(usable) and m.status == "ok" else None
        assert agrees(r.prediction, value, 0.01)
        assert r.probability is None if value is None else math.isclose(r.probability, 1 / (1 + math.exp(-value)), abs_tol=1e-4)


def test_replayed_responses(spark, base):
    landed = {}
    for r in spark.read.parquet(f"{base}/market_payloads.parquet").collect():
        try:
            lists = [{int(t): v for t, v in json.loads(r.payload)[k]} for k in ("prices", "total_volumes", "market_caps")]
        except (TypeError, ValueError, KeyError):
            continue
        landed[r.payload_id] = r, lists
    got = {r.payload_id: r for r in outlook.replay_market_responses(spark, base).collect()}
    assert got.keys() == landed.keys() and got
    for i, (raw, lists) in landed.items():
        r, stamps = got[i], sorted(set.intersection(*map(set, lists)))
        assert (r.symbol, r.currency, r.days, r.n_rows) == (raw.symbol, raw.currency.strip().lower(), raw.days, len(stamps))
        if not stamps:
            continue
        g = brute.features(pd.DataFrame({
            "symbol": "s", "currency": "c", "ts": pd.to_datetime(stamps, unit="ms"),
            **{m: [values[t] for t in stamps] for m, values in zip(("price", "volume", "market_cap"), lists)}}))
        kept = training_rows(g)
        assert r.n_training_rows == len(kept) and same(r.current_fg_index, g.fg_index.iloc[-1])
        assert pd.Timestamp(r.fg_timestamp).tz_localize(None) == g.ts.iloc[-1]
        value = score(kept, kept.iloc[-1], "7d") if len(kept) else None
        assert agrees(r.prediction, value, 1e-4)
        assert r.forecast_timestamp is None if value is None else pd.Timestamp(r.forecast_timestamp).tz_localize(None) == kept.ts.iloc[-1]
        for h in HORIZONS:
            share = r[f"confidence_{h}"]
            assert (share is None) == (kept[f"target_{h}"].nunique() < 2) and (share is None or 0 <= share <= 1)


def test_the_last_pair_of_a_repeated_stamp_counts(spark):
    """An invented response with a repeated stamp, a null stamp and one that a list lacks."""
    pair = "array<array<double>>"
    lists = ([[1.0, 5.0], [2.0, 6.0], [1.0, 3.0], [None, 9.0]], [[1.0, 7.0], [2.0, None]], [[2.0, 8.0], [1.0, 9.0], [3.0, 1.0]])
    rows = spark.createDataFrame([(1, lists)], f"payload_id long, _p struct<prices:{pair},total_volumes:{pair},market_caps:{pair}>")
    got = sorted((r.ts.microsecond, r.price, r.volume, r.market_cap) for r in outlook.response_bars(rows).collect())
    assert got == [(1000, 3.0, 7.0, 9.0), (2000, 6.0, None, 8.0)]
