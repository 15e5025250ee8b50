"""Report jobs against straightforward pandas versions of their rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from folders import data_dir
from marketlens.operators.logistic import FEATURES
from marketlens.plans import charts, features, registry, training
from marketlens.sources.tables import read_table

KEYS = ["symbol", "currency"]


@pytest.fixture(scope="module")
def feats(spark):
    out = features.feature_rows(features.load_clean_bars(spark, data_dir("sf0.01"))).toPandas()
    out["day"] = out.ts.dt.date
    return out


def round2(x):
    return None if x is None or pd.isna(x) else float(np.rint(x * 100.0) / 100.0)


def test_daily_chart_from_exported_rows(spark):
    base = data_dir("sf0.01")
    hourly = charts.export_feature_csv(spark, base).toPandas()
    got = charts.daily_chart(spark, base).toPandas().set_index(["symbol", "currency", "day"])
    hourly["day"] = hourly.timestamp.dt.date
    count = 0
    for (sym, cur), g in hourly.groupby(KEYS):
        days = pd.date_range(g.day.min(), g.day.max(), freq="D").date
        for day in days:
            d = g[g.day == day].sort_values("timestamp")
            row = got.loc[(sym, cur, day)]
            if d.empty:
                assert row.volume == 0 and pd.isna(row.price) and pd.isna(row.predicted_trend)
                continue
            assert row.price == round2(d.price.mean())
            assert row.volume == round2(d.volume.sum())
            caps = d.market_cap.dropna()
            assert (caps.empty and pd.isna(row.market_cap)) or row.market_cap == round2(caps.iloc[-1])
            assert row.predicted_trend == d.predicted_trend.dropna().iloc[-1]
            count += 1
    assert count > 0 and len(got) == sum(
        len(pd.date_range(g.day.min(), g.day.max(), freq="D")) for _, g in hourly.groupby(KEYS))


def test_in_sample_rolling_accuracy(spark):
    base = data_dir("sf0.01")
    preds = training.in_sample_predictions(spark, base).toPandas()
    got = training.in_sample_rolling_accuracy(spark, base).toPandas().set_index(["symbol", "currency", "horizon", "ts"])
    for key, g in preds.groupby(["symbol", "currency", "horizon"]):
        g = g.sort_values("ts")
        hit = (g.prediction == g.label).astype(int).to_numpy()
        roll = pd.Series(hit).rolling(24).mean().to_numpy()
        for ts, h, r in zip(g.ts, hit, roll):
            row = got.loc[(*key, ts)]
            assert row.hit == h
            assert (np.isnan(r) and pd.isna(row.rolling_accuracy)) or abs(row.rolling_accuracy - r) < 1e-12


def test_indicator_panels_and_zones(spark):
    base = data_dir("sf0.01")
    got = training.indicator_panels(spark, base).toPandas()
    rows = training.build_training_set(spark, base).toPandas()
    assert len(got) == 4 * len(rows)
    fg = got[got.indicator == "fg_index"]
    assert ((fg.value > 50) == (fg.zone == "greed")).all() and ((fg.value < 50) == (fg.zone == "fear")).all()
    rsi = got[got.indicator == "rsi_14"]
    assert ((rsi.value > 70) == (rsi.zone == "overbought")).all()
    assert ((rsi.value < 30) == (rsi.zone == "oversold")).all()
    assert got[got.indicator.isin(["price", "volatility_pct"])].zone.isna().all()


def test_rsi_zone_episodes(spark, feats):
    got = features.rsi_zone_episodes(spark, data_dir("sf0.01")).toPandas()
    want = []
    for (sym, cur), g in feats.groupby(KEYS):
        g = g.sort_values("ts")
        zone = np.where(g.rsi_14 > 70, "overbought", np.where(g.rsi_14 < 30, "oversold", None))
        run = None
        for ts, z, v in zip(g.ts, zone, g.rsi_14):
            if z is not None and run is not None and run["zone"] == z:
                run["end"], run["n"] = ts, run["n"] + 1
                run["vals"].append(v)
                continue
            if run is not None:
                want.append(run)
            run = {"sym": sym, "cur": cur, "start": ts, "end": ts, "zone": z, "n": 1, "vals": [v]} if z else None
        if run is not None:
            want.append(run)
    assert len(got) == len(want)
    idx = got.set_index(["symbol", "currency", "start_ts"])
    for w in want:
        row = idx.loc[(w["sym"], w["cur"], w["start"])]
        assert row.end_ts == w["end"] and row.n_rows == w["n"] and row.zone == w["zone"]
        ext = max(w["vals"]) if w["zone"] == "overbought" else min(w["vals"])
        assert abs(row.extreme - ext) < 1e-12


def test_daily_fear_greed_by_category(spark, feats):
    base = data_dir("sf0.01")
    got = features.daily_fear_greed_by_category(spark, base).toPandas()
    assets = read_table(spark, base, "assets").toPandas()[["symbol", "category"]]
    rows = feats[feats.fg_index.notna()].merge(assets, on="symbol", how="left")
    rows["category"] = rows.category.fillna("<none>")
    want = rows.groupby(["category", "currency", "day"]).agg(
        n_series=("symbol", "nunique"), n_rows=("fg_index", "size"), mean_fg=("fg_index", "mean"),
        greed_share=("fg_index", lambda s: (s > 50).mean()))
    assert len(got) == len(want)
    for r in got.itertuples():
        w = want.loc[(r.category if r.category is not None else "<none>", r.currency, r.day)]
        assert r.n_series == w.n_series and r.n_rows == w.n_rows
        assert abs(r.mean_fg - w.mean_fg) < 1e-9 and abs(r.greed_share - w.greed_share) < 1e-12


def test_registry_scoring(spark, feats):
    base = data_dir("sf0.01")
    got = registry.predict_with_registry(spark, base).toPandas()
    latest = registry.registry_scoring_latest(spark, base).toPandas()
    models = read_table(spark, base, "direction_models").toPandas()
    current = models.sort_values(["trained_at", "model_id"]).groupby(["symbol", "currency", "horizon"]).tail(1)
    ok = feats[FEATURES].apply(lambda x: np.isfinite(x.astype(float)).all(), axis=1)
    complete = feats[ok]
    n_expected = 0
    for m in current.itertuples():
        g = complete[(complete.symbol == m.symbol) & (complete.currency == m.currency)].sort_values("ts")
        if g.empty:
            continue
        idx = {f: i for i, f in enumerate(m.feature_names)}
        z = np.column_stack([(g[f].to_numpy(float) - m.feature_means[idx[f]]) / m.feature_scales[idx[f]]
                             for f in FEATURES])
        score = z @ np.array([m.coefficients[idx[f]] for f in FEATURES]) + m.intercept
        mine = got[(got.symbol == m.symbol) & (got.currency == m.currency) & (got.horizon == m.horizon)].sort_values("ts")
        assert (mine.model_id == m.model_id).all() and len(mine) == len(g)
        assert np.allclose(mine.score.to_numpy(), score, rtol=1e-9, atol=1e-9)
        n_expected += len(g)
        last = latest[(latest.symbol == m.symbol) & (latest.currency == m.currency) & (latest.horizon == m.horizon)]
        assert last.basis_ts.iloc[0] == g.ts.iloc[-1] and bool(last.prediction.iloc[0]) == bool(score[-1] > 0)
    assert len(got) == n_expected > 0


def test_pack_series_lists_daily_values(spark):
    from marketlens.plans import bars

    base = data_dir("odd")
    daily = bars.daily_bars(spark, base).toPandas()
    got = bars.pack_series(spark, base).toPandas().set_index(KEYS)
    assert len(got) == daily.groupby(KEYS).ngroups
    for key, g in daily.groupby(KEYS):
        g = g.sort_values("day")
        row = got.loc[key]
        assert list(row.days) == list(g.day) and row.n_days == len(g)
        for col, src in (("prices", "price"), ("volumes", "volume"), ("market_caps", "market_cap")):
            assert [None if pd.isna(v) else v for v in row[col]] == [round2(v) for v in g[src]]


def test_volatility_median_within_rank_tolerance(spark, feats):
    import math

    got = features.approx_volatility_median_by_day(spark, data_dir("sf0.01")).toPandas()
    vals = feats[np.isfinite(feats.volatility_pct.astype(float))]
    groups = {d: np.sort(g.volatility_pct.to_numpy(float)) for d, g in vals.groupby("day")}
    assert len(got) == len(groups)
    for r in got.itertuples():
        v = groups[r.day]
        assert r.n == len(v)
        ranks = np.flatnonzero(v == r.median_vol) + 1
        assert ranks.size and np.min(np.abs(ranks - math.ceil(0.5 * len(v)))) <= 0.01 * len(v) + 1e-9
