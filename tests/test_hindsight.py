"""Outcomes of indicator zones and revisions of the index, against plain versions."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import brute
import numpy as np
import pandas as pd
import pytest

from folders import data_dir
from marketlens.plans import hindsight, training
from marketlens.plans.features import feature_rows
from marketlens.sources.bars import clean_bars

SERIES = ["symbol", "currency"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def same(a, b):
    return (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_zone_outcomes(spark):
    rows = training.kept_rows(training.features_with_future(training.load_clean_bars(spark, data_dir("sf0.01")))).toPandas()
    rows = rows[rows.price != 0]
    got = {(r.indicator, r.zone, r.horizon): r for r in hindsight.indicator_zone_outcomes(spark, data_dir("sf0.01")).collect()}
    zones = {"fg_index": np.select([rows.fg_index > 50, rows.fg_index < 50], ["greed", "fear"], "neutral"),
             "rsi_14": np.select([rows.rsi_14 > 70, rows.rsi_14 < 30], ["overbought", "oversold"], "neutral")}
    wanted = {(i, zone, h): rows[z == zone] for i, z in zones.items() for zone in set(z) for h in ("1h", "1d", "7d")}
    assert got.keys() == wanted.keys() and len(got) > 12
    for key, g in wanted.items():
        r, h = got[key], key[2]
        change = 100 * (g[f"price_{h}"] / g.price - 1)
        assert (r.n_rows, r.n_series) == (len(g), len(g.drop_duplicates(SERIES)))
        assert same(r.up_share, g[f"target_{h}"].mean()) and same(r.mean_change, change.mean()) and same(r.median_change, change.median())


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1001, 30_000])
def test_medians_are_exact(spark, n):
    """Invented values with many ties, in a large and a small group."""
    rng = np.random.default_rng(n)
    rows = pd.DataFrame({"g": ["a"] * n + ["b"] * 3, "i": range(n + 3), "v": np.append(rng.choice([0.0, *rng.normal(size=max(n // 2, 1))], n), [1.0, 5.0, 2.0])})
    got = {r.g: r["median"] for r in hindsight.exact_medians(spark.createDataFrame(rows), ["g"], "v", ["i"]).collect()}
    assert got == pytest.approx(rows.groupby("g").v.median().to_dict())


def newest_index(raw):
    """The bars known from the loads ``raw`` of one series: their number, newest time and newest index."""
    g = brute.features(brute.clean_bars(raw).sort_values("ts").reset_index(drop=True))
    return len(g), g.ts.iloc[-1], g.fg_index.iloc[-1]


def check_revisions(got, raw):
    expected = 0
    for key, loads in raw.groupby(SERIES):
        final = brute.features(brute.clean_bars(loads).sort_values("ts").reset_index(drop=True)).set_index("ts").fg_index
        for at in sorted(loads.loaded_at.unique()):
            r = got[(*key, pd.Timestamp(at))]
            n, ts, index = newest_index(loads[loads.loaded_at <= at])
            assert (r.n_bars, r.ts) == (n, ts) and same(r.published_fg_index, index) and same(r.final_fg_index, final[ts])
            assert same(r.revision, None if pd.isna(final[ts]) or pd.isna(index) else final[ts] - index)
            expected += 1
        assert r.revision in (0, None)
    assert len(got) == expected > 0


def test_revisions_of_the_index(spark, base):
    raw = spark.read.parquet(f"{base}/hourly_bars.parquet").toPandas()
    got = {(r.symbol, r.currency, pd.Timestamp(r.loaded_at)): r for r in hindsight.fear_greed_revisions(spark, base).collect()}
    assert len(got) == len(raw.drop_duplicates([*SERIES, "loaded_at"]))
    # The plain version is slow, so it covers the series with the fewest loads.
    few = raw.groupby(SERIES).loaded_at.nunique().nsmallest(4).index
    check_revisions({k: r for k, r in got.items() if k[:2] in few}, raw[[k in few for k in zip(raw.symbol, raw.currency)]])


def test_revisions_with_long_gaps(spark):
    """Invented loads with long stretches of missing values, restatements and late bars."""
    rng, rows = np.random.default_rng(5), []
    start = datetime(2024, 1, 1)
    for s, missing in (("a", 0.02), ("b", 0.3), ("c", 0.9)):
        for h in range(130):
            late = int(rng.choice([0, 0, 0, 1, 2]))
            for load in {h // 24 + late, h // 24 + late + int(rng.choice([0, 0, 0, 1]))}:
                values = [float(rng.uniform(1, 9)) if rng.random() > missing else None for _ in range(3)]
                rows.append((s, "usd", start + timedelta(hours=h), *values, start + timedelta(days=load + 1)))
    loads = spark.createDataFrame(rows, "symbol string, currency string, ts timestamp, price double, volume double, market_cap double, loaded_at timestamp")
    feats = feature_rows(clean_bars(loads), with_ema=False)
    got = {(r.symbol, r.currency, pd.Timestamp(r.loaded_at)): r for r in hindsight.index_revisions(loads, feats).collect()}
    check_revisions(got, loads.toPandas())
