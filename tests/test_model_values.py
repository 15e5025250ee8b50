"""Scaling, cross-validation, models, predictions and reports, recomputed from plain feature rows."""

from __future__ import annotations

import brute
import numpy as np
import pytest

from folders import data_dir
from marketlens.operators.logistic import FEATURES
from marketlens.plans import training as T

FOLDER = "sf0.1"
HORIZONS = ["1h", "1d", "7d"]
SERIES = ["symbol", "currency"]


def minimise(x, y):
    """Weights and intercept of the penalised log loss, by plain Newton steps."""
    xa = np.column_stack([x, np.ones(len(x))])
    pen, beta = np.diag([1.0] * x.shape[1] + [0.0]), np.zeros(x.shape[1] + 1)

    def loss(b):
        z = xa @ b
        return 0.5 * b @ pen @ b + np.sum(np.logaddexp(0, z) - y * z)

    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(xa @ beta, -500, 500)))
        step = np.linalg.solve(pen + xa.T @ (xa * (p * (1 - p))[:, None]), pen @ beta + xa.T @ (p - y))
        size = 1.0
        while loss(beta - size * step) > loss(beta) and size > 1e-9:
            size /= 2
        beta = beta - size * step
        if np.max(np.abs(step)) < 1e-11:
            break
    return beta[:-1], beta[-1]


@pytest.fixture(scope="module")
def expected(spark):
    """Per series its rows, scaling, folds and, for each horizon, the model, fold accuracies and calls."""
    raw = spark.read.parquet(data_dir(FOLDER) + "/hourly_bars.parquet").toPandas()
    feats = brute.all_features(brute.clean_bars(raw))
    needed = [*FEATURES, "volatility_pct", "price_1h", "price_1d", "price_7d"]
    kept = feats[np.isfinite(feats[needed].astype(float)).all(axis=1)]
    folds = T.assign_folds(spark, data_dir(FOLDER)).toPandas()
    found = {}
    for key, g in kept.merge(folds, on=[*SERIES, "ts"]).sort_values("ts").groupby(SERIES):
        x = g[FEATURES].to_numpy(float)
        mean, scale = x.mean(axis=0), x.std(axis=0)
        z = (x - mean) / np.where(scale == 0, 1, scale)
        models = {}
        for h in HORIZONS:
            y = g[f"target_{h}"].to_numpy()
            if y.min() == y.max():
                continue
            w, b = minimise(z, y)
            accs = []
            for f in range(5):
                test = (g.fold == f).to_numpy()
                if test.any():
                    one = set(y[~test])
                    fw, fb = ([0.0] * 9, 2.0 * one.pop() - 1) if len(one) == 1 else minimise(z[~test], y[~test])
                    accs.append(np.mean((z[test] @ fw + fb > 0) == (y[test] == 1)))
            models[h] = (w, b, accs, z @ w + b, y)
        found[key] = (g, mean, scale, models)
    assert len(found) > 10
    return found


def test_scaling_of_every_feature(spark, expected):
    got = T.standardize_features(spark, data_dir(FOLDER)).toPandas()
    assert len(got) == 9 * len(expected)
    for r in got.itertuples():
        g, mean, scale, _ = expected[r.symbol, r.currency]
        i = FEATURES.index(r.feature)
        assert r.n_rows == len(g)
        assert r.mean == pytest.approx(mean[i], rel=1e-9, abs=1e-9) and r.scale == pytest.approx(scale[i], rel=1e-7, abs=1e-7)


def test_model_table_holds_what_each_series_yields(spark, expected):
    got = T.train_horizons(spark, data_dir(FOLDER)).toPandas()
    assert len(got) == 3 * len(expected)
    for r in got.itertuples():
        g, mean, scale, models = expected[r.symbol, r.currency]
        assert r.n_rows == len(g)
        assert r.feature_means == pytest.approx(mean, rel=1e-9, abs=1e-9) and r.feature_scales == pytest.approx(scale, rel=1e-7, abs=1e-7)
        if r.horizon not in models:
            assert r.status == "one_class" and r.coefficients is None and np.isnan(r.cv_score)
            continue
        w, b, accs, _, _ = models[r.horizon]
        assert r.status == "ok"
        assert r.coefficients == pytest.approx(w, rel=1e-4, abs=1e-4) and r.intercept == pytest.approx(b, rel=1e-4, abs=1e-4)
        assert (r.cv_score, r.cv_std) == pytest.approx((np.mean(accs), np.std(accs)), abs=1e-12)


def test_cross_validated_accuracy(spark, expected):
    got = {(r.symbol, r.currency, r.horizon): r for r in T.cross_validate_horizons(spark, data_dir(FOLDER)).collect()}
    want = {(*key, h): m[2] for key, (_, _, _, models) in expected.items() for h, m in models.items()}
    assert got.keys() == want.keys()
    for key, accs in want.items():
        assert (got[key].cv_score, got[key].cv_std) == pytest.approx((np.mean(accs), np.std(accs)), abs=1e-12)


def test_predictions_and_confusion_counts(spark, expected):
    preds = T.in_sample_predictions(spark, data_dir(FOLDER)).toPandas()
    report = {(r.symbol, r.currency, r.horizon): r for r in T.evaluation_report(spark, data_dir(FOLDER)).collect()}
    assert len(report) == sum(len(models) for *_, models in expected.values())
    for key, g in preds.sort_values("ts").groupby([*SERIES, "horizon"]):
        *_, score, y = expected[key[:2]][3][key[2]]
        assert g.score.to_numpy() == pytest.approx(score, rel=1e-4, abs=1e-4)
        assert (g.label.to_numpy() == y).all()
        counts = [int(np.sum((y == label) & (g.prediction == call))) for label in (0, 1) for call in (0, 1)]
        r = report[key]
        assert [r.tn, r.fp, r.fn, r.tp] == counts
        assert g.prediction.to_numpy()[np.abs(score) > 1e-3].tolist() == (score > 0)[np.abs(score) > 1e-3].astype(int).tolist()


def test_forecast_call_and_confidence(spark, expected):
    got = T.forecast_direction(spark, data_dir(FOLDER)).collect()
    assert len(got) == 3 * sum("7d" in models for *_, models in expected.values())
    for r in got:
        models = expected[r.symbol, r.currency][3]
        assert r.prediction == (models["7d"][3][-1] > 0)
        if r.period in models:
            assert r.confidence == pytest.approx(np.mean(models[r.period][2]), abs=5.1e-5)


def test_training_rows_are_shuffled_once(spark):
    plan = T.model_table(T.with_folds(T.training_rows(T.load_clean_bars(spark, data_dir(FOLDER)))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # by bar for the merge, then by series
    assert "Generate explode" not in plan.split("FlatMapGroupsInPandas")[0]
