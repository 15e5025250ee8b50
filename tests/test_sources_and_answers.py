"""Payload ingest, tick series, request answers and approximate summaries."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

import brute
from folders import data_dir
from marketlens.plans import events, features, payloads, requests
from marketlens.sources.tables import read_table
from test_features import compare

KEYS = ["symbol", "currency"]


def parse_json(text):
    if text is None:
        return "null", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "missing_series", None
    if not all(isinstance(obj.get(k), list) for k in ("prices", "total_volumes", "market_caps")):
        return "missing_series", obj
    return "ok", obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_report_and_ingest(spark, folder):
    base = data_dir(folder)
    raw = read_table(spark, base, "market_payloads").toPandas()
    rep = payloads.payload_validation_report(spark, base).toPandas().set_index("payload_id")
    assert len(rep) == raw.payload_id.nunique()
    bars = {}
    for pid, g in raw.groupby("payload_id"):
        row = g.iloc[0]
        status, obj = parse_json(row.payload)
        assert rep.loc[pid, "status"] == status
        assert rep.loc[pid, "duplicate_rows"] == len(g) - 1
        if status != "ok":
            continue
        series = {k: {int(p[0]): p[1] for p in obj[k]} for k in ("prices", "total_volumes", "market_caps")}
        common = set(series["prices"]) & set(series["total_volumes"]) & set(series["market_caps"])
        assert rep.loc[pid, "n_aligned"] == len(common)
        cur = row.currency.strip().lower()
        for t in common:
            key = (row.symbol, cur, t)
            cand = (row.fetched_at, pid, series["prices"][t], series["total_volumes"][t], series["market_caps"][t])
            if key not in bars or cand[:2] > bars[key][:2]:
                bars[key] = cand
    got = payloads.ingest_market_payloads(spark, base).toPandas()
    assert len(got) == len(bars)
    for r in got.itertuples():
        want = bars[(r.symbol, r.currency, int(r.ts.timestamp() * 1000 + 0.5))]
        assert r.payload_id == want[1]
        for a, b in ((r.price, want[2]), (r.volume, want[3]), (r.market_cap, want[4])):
            assert (b is None and pd.isna(a)) or a == b


@pytest.mark.parametrize("chunk_rows", [400, 1 << 20])
def test_event_tick_indicators(spark, chunk_rows):
    base = data_dir("sf0.01")
    got = events.events_tick_indicators(spark, base, chunk_rows=chunk_rows).toPandas()
    ticks = events.event_ticks(read_table(spark, base, "events")).toPandas()
    parts = [brute.features(g.sort_values(["ts", "event_id"]).reset_index(drop=True), fill=False)
             for _, g in ticks.groupby("symbol", sort=True)]
    want = pd.concat(parts, ignore_index=True)
    compare(got, want, ["event_id"], ["ema_14", "rsi_14", "pct_price", "pct_volume", "volatility",
                                      "volatility_pct", "fg_index"])


def test_event_bars_and_current_index(spark):
    base = data_dir("sf0.001")
    bars = events.events_hourly_bars(spark, base).toPandas()
    got = events.events_current_fear_greed(spark, base).toPandas().set_index("symbol")
    for sym, g in bars.groupby("symbol"):
        f = brute.features(g.sort_values("ts"))
        last = f.iloc[-1]
        a, b = got.loc[sym, "current_fg_index"], last.fg_index
        assert (b is None and pd.isna(a)) or abs(a - b) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fgindex_answers_are_point_in_time(spark, folder):
    base = data_dir(folder)
    got = requests.answer_fgindex_requests(spark, base).toPandas()
    feats = features.feature_rows(features.load_clean_bars(spark, base)).select(
        "symbol", "currency", "ts", "fg_index").toPandas()
    valid = requests.validate_forecast_requests(spark, base).toPandas()
    valid = valid[valid.valid & (valid.route == "fgindex")]
    assert len(got) == len(valid)
    by_series = {k: g.sort_values("ts") for k, g in feats.groupby(KEYS)}
    for r in got.itertuples():
        g = by_series.get((r.symbol, r.currency))
        prior = None if g is None else g[g.ts <= r.requested_at]
        if prior is None or prior.empty:
            assert r.timestamp is None and pd.isna(r.current_fg_index)
        else:
            last = prior.iloc[-1]
            assert r.timestamp.startswith(last.ts.strftime("%Y-%m-%dT%H:%M:%S"))
            assert (pd.isna(last.fg_index) and pd.isna(r.current_fg_index)) or abs(
                last.fg_index - r.current_fg_index) < 1e-9


def test_forecast_answers_use_model_known_at_request(spark):
    base = data_dir("sf0.01")
    got = requests.answer_forecast_requests(spark, base).toPandas()
    models = read_table(spark, base, "direction_models").toPandas()
    for r in got.itertuples():
        if pd.isna(r.model_id):
            continue
        m = models[models.model_id == r.model_id].iloc[0]
        assert (m.symbol, m.currency, m.horizon) == (r.symbol, r.currency, r.period)
        assert r.prediction == (r.score > 0)


def test_chart_answers_are_point_in_time(spark):
    from marketlens.operators.logistic import FEATURES

    base = data_dir("sf0.01")
    got = requests.answer_chart_requests(spark, base).toPandas()
    feats = features.feature_rows(features.load_clean_bars(spark, base)).toPandas()
    feats["day"] = feats.ts.dt.date
    models = read_table(spark, base, "direction_models").toPandas()
    models = models[models.horizon == "7d"]
    valid = requests.validate_forecast_requests(spark, base).toPandas()
    valid = valid[valid.valid & (valid.route == "chart")]
    by_series = {k: g for k, g in feats.groupby(KEYS)}
    checked = 0
    for r in valid.head(40).itertuples():
        mine = got[got.request_id == r.request_id].set_index("day")
        g = by_series.get((r.symbol, r.currency))
        if g is None:
            assert mine.empty
            continue
        seen = g[(g.ts <= r.requested_at) & (g.day >= (r.requested_at - pd.Timedelta(days=60)).date())]
        cand = models[(models.symbol == r.symbol) & (models.currency == r.currency) & (models.trained_at <= r.requested_at)]
        model = cand.sort_values(["trained_at", "model_id"]).iloc[-1] if len(cand) else None
        assert sorted(mine.index) == sorted(seen.day.unique())
        for day, d in seen.groupby("day"):
            row = mine.loc[day]
            assert row.n_bars == len(d)
            assert abs(row.price - d.price.mean()) < 1e-9 * max(1, abs(row.price))
            ok = d[FEATURES].apply(lambda x: np.isfinite(x.astype(float)).all(), axis=1)
            if model is None or not ok.any():
                assert pd.isna(row.predicted_trend)
                continue
            last = d[ok].sort_values("ts").iloc[-1]
            idx = {f: i for i, f in enumerate(model.feature_names)}
            z = [(last[f] - model.feature_means[idx[f]]) / model.feature_scales[idx[f]] for f in FEATURES]
            score = model.intercept + sum(model.coefficients[idx[f]] * z[k] for k, f in enumerate(FEATURES))
            assert row.predicted_trend == int(score > 0)
            checked += 1
    assert checked > 0


def test_short_pairs_do_not_fail_parsing(spark):
    from marketlens.sources.payloads import pairs, parse

    # Made-up payloads for the test: one pair lacks its value, one is empty.
    rows = [(1, 1, "abc", "usd", 60, None,
             '{"prices": [[1000], [2000, 2.5], []], "total_volumes": [[2000, 1.0]], "market_caps": [[2000, 9.0]]}')]
    raw = spark.createDataFrame(rows, "payload_id bigint, asset_id bigint, symbol string, currency string, days int, "
                                      "fetched_at timestamp, payload string")
    got = sorted((r.metric, r.pos, r.epoch_ms, r.value) for r in pairs(parse(raw), ["payload_id"]).collect())
    assert ("price", 0, 1000, None) in got and ("price", 1, 2000, 2.5) in got and ("price", 2, None, None) in got


def test_forecast_answers_match_point_in_time_scan(spark):
    from marketlens.operators.logistic import FEATURES

    base = data_dir("sf0.01")
    got = requests.answer_forecast_requests(spark, base).toPandas().set_index("request_id")
    feats = features.feature_rows(features.load_clean_bars(spark, base)).toPandas()
    ok = feats[FEATURES].apply(lambda x: np.isfinite(x.astype(float)).all(), axis=1)
    feats = feats[ok]
    models = read_table(spark, base, "direction_models").toPandas()
    valid = requests.validate_forecast_requests(spark, base).toPandas()
    valid = valid[valid.valid & (valid.route == "predict")]
    assert len(got) == len(valid)
    answered = 0
    for r in valid.itertuples():
        row = got.loc[r.request_id]
        cand = models[(models.symbol == r.symbol) & (models.currency == r.currency) & (models.horizon == r.period)
                      & (models.trained_at <= r.requested_at)]
        rows = feats[(feats.symbol == r.symbol) & (feats.currency == r.currency) & (feats.ts <= r.requested_at)]
        if cand.empty or rows.empty:
            assert pd.isna(row.model_id) and pd.isna(row.basis_ts) and pd.isna(row.score)
            continue
        m = cand.sort_values(["trained_at", "model_id"]).iloc[-1]
        b = rows.sort_values("ts").iloc[-1]
        idx = {f: i for i, f in enumerate(m.feature_names)}
        score = m.intercept + sum(m.coefficients[idx[f]] * (b[f] - m.feature_means[idx[f]]) / m.feature_scales[idx[f]]
                                  for f in FEATURES)
        assert row.model_id == m.model_id and row.basis_ts == b.ts
        assert abs(row.score - score) <= 1e-9 * max(1.0, abs(score)) and row.prediction == (score > 0)
        answered += 1
    assert answered > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsed_pairs_match_json(spark, folder):
    base = data_dir(folder)
    raw = read_table(spark, base, "market_payloads").toPandas().drop_duplicates("payload_id")
    got = payloads.parse_market_payloads(spark, base).toPandas()
    want = []
    names = {"prices": "price", "total_volumes": "volume", "market_caps": "market_cap"}
    for r in raw.itertuples():
        try:
            obj = json.loads(r.payload) if r.payload is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            continue
        for k, metric in names.items():
            if isinstance(obj.get(k), list):
                for i, p in enumerate(obj[k]):
                    want.append((r.payload_id, metric, i, int(p[0]), None if p[1] is None else float(p[1])))
    mine = sorted((r.payload_id, r.metric, r.pos, r.epoch_ms, None if pd.isna(r.value) else r.value)
                  for r in got.itertuples())
    assert mine == sorted(want)


def test_event_training_summary(spark):
    base = data_dir("sf0.01")
    got = events.events_training_summary(spark, base).toPandas().set_index("symbol")
    bars = events.events_hourly_bars(spark, base).toPandas()
    cols = ["price", "volume", "market_cap", "ema_14", "rsi_14", "pct_price", "pct_volume", "volatility",
            "volatility_pct", "fg_index", "price_1h", "price_1d", "price_7d"]
    for sym, g in bars.groupby("symbol"):
        f = brute.features(g.sort_values("ts"))
        keep = f[cols].apply(lambda x: all(v is not None and np.isfinite(float(v)) for v in x), axis=1)
        kept = f[keep]
        row = got.loc[sym]
        assert row.n_bars == len(g) and row.n_training_rows == len(kept)
        if len(kept):
            assert abs(row.up_7d - kept.target_7d.mean()) < 1e-12
        else:
            assert pd.isna(row.up_7d)
