"""Models judged on later rows, against plain versions over row-by-row features."""

from __future__ import annotations

import os
import tempfile

import brute
import numpy as np
import pytest

from folders import data_dir
from marketlens.operators.logistic import FEATURES
from marketlens.plans import retraining
from test_model_values import minimise

SERIES = ["symbol", "currency"]
AHEAD = {"1h": 1, "1d": 24, "7d": 168}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def kept(base, spark):
    """Complete rows of each series in time order, with the time at which each outcome is known."""
    feats = brute.all_features(brute.clean_bars(spark.read.parquet(f"{base}/hourly_bars.parquet").toPandas())).sort_values([*SERIES, "ts"])
    for h, rows in AHEAD.items():
        feats[f"known_{h}"] = feats.groupby(SERIES)["ts"].shift(-rows)
    needed = [*FEATURES, "volatility_pct", "price_1h", "price_1d", "price_7d"]
    return dict(list(feats[np.isfinite(feats[needed].astype(float)).all(axis=1)].groupby(SERIES)))


def scores(train, test, horizon):
    """Scores of the rows ``test`` by a model of the rows ``train``."""
    x = train[FEATURES].to_numpy(float)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale < 1e-12 * np.maximum(1, abs(mean)), 1, scale)
    w, b = minimise((x - mean) / scale, train[f"target_{horizon}"].to_numpy())
    return (test[FEATURES].to_numpy(float) - mean) / scale @ w + b


def hit_range(score, labels):
    """The fewest and most hits, as rows with a score near 0 may go either way."""
    sure = np.abs(score) >= 1e-3
    hits = int(((score > 0) == labels)[sure].sum())
    return hits, hits + int((~sure).sum())


def test_walk_forward_trains_on_known_outcomes_only(spark, base, kept):
    got = {(r.symbol, r.currency, r.horizon, r.fold): r for r in retraining.walk_forward_evaluation(spark, base).collect()}
    assert len(got) == 15 * sum(len(g) >= 6 for g in kept.values()) > 0
    for (symbol, currency, h, fold), r in got.items():
        g = kept[symbol, currency]
        test = g.iloc[fold * len(g) // 6 : (fold + 1) * len(g) // 6]
        train = g[g[f"known_{h}"] <= test.ts.iloc[0]]
        labels = test[f"target_{h}"].to_numpy()
        assert (r.test_from, r.n_train, r.n_test, r.n_up) == (test.ts.iloc[0], len(train), len(test), labels.sum())
        if not len(train):
            assert r.n_hits is None and r.accuracy is None
            continue
        seen = train[f"target_{h}"].unique()
        score = scores(train, test, h) if len(seen) == 2 else np.full(len(test), seen[0] - 0.5)
        low, high = hit_range(score, labels)
        assert low <= r.n_hits <= high and r.accuracy == r.n_hits / r.n_test
