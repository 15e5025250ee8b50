"""Worked examples for the individual operators on small frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from marketlens.functions import clip, fear_greed, iso_text, round_half_even
from marketlens.operators.imputation import impute_local_mean, mask_values
from marketlens.operators.indicators import add_ema, add_future_prices, add_indicators
from marketlens.operators.logistic import fit_logistic
from marketlens.operators.series import locate, number_rows
from marketlens.plans.bars import daily_rows

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
KEYS = ["symbol", "currency"]


def series(spark, values, symbol="abc", step_hours=1, cols=("price",)):
    rows = [(symbol, "usd", T0 + dt.timedelta(hours=i * step_hours), *([v] * len(cols))) for i, v in enumerate(values)]
    schema = "symbol string, currency string, ts timestamp, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def located(df):
    return locate(df, KEYS, ["ts"])


def ordered(df, col):
    return [r[col] for r in df.orderBy("ts").collect()]


def approx(a, b, tol=1e-6):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < tol)
               for x, y in zip(a, b)) and len(a) == len(b)


@pytest.mark.parametrize(
    "missing, expected",
    [
        ([15], {15: 14.473684}),
        ([0], {0: 10.0}),
        ([29], {29: 19.0}),
        ([15, 16], {15: 14.388889, 16: 15.441520}),
        (list(range(20)), {**{i: None for i in range(11)}, 11: 20.0, 12: 20.333333}),
        (list(range(30)), {i: None for i in range(30)}),
    ],
)
def test_imputation_examples(spark, missing, expected):
    vals = [None if i in missing else float(i) for i in range(30)]
    df = located(series(spark, vals))
    out = ordered(impute_local_mean(df, KEYS, ["price"]), "price")
    for p, v in expected.items():
        if v is None:
            assert out[p] is None
        else:
            assert abs(out[p] - v) < 1e-6, (p, out[p], v)
    for i in range(30):
        if i not in missing:
            assert out[i] == float(i)


def test_chained_imputation_matches_loop(spark):
    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.normal(100, 5, 300)]
    holes = sorted(set(rng.choice(300, 60, replace=False).tolist()) | set(range(100, 130)))
    masked = [None if i in holes else v for i, v in enumerate(vals)]
    import brute

    want = brute.impute(masked)
    got = ordered(impute_local_mean(located(series(spark, masked)), KEYS, ["price"]), "price")
    assert approx(got, want, 1e-9)


@pytest.mark.parametrize("chunk_rows", [None, 320])
def test_chain_frame_holding_a_later_chain(spark, chunk_rows):
    # Gaps 2-4 form a chain whose frame (rows 0..19) also holds gaps 17-18,
    # which start a second chain running to the tail.
    holes = {2, 3, 4, 17, 18, 20, 21, 22, 23, 28, 31}
    vals = [None if i in holes else float((i * 37) % 11 + 1) for i in range(33)]
    import brute
    from marketlens.operators.imputation import local_mean_fills

    df = series(spark, vals)
    located_df = located(df) if chunk_rows else number_rows(df, KEYS, ["ts"])
    fills = local_mean_fills(located_df, KEYS, ["price"]).collect()
    assert sorted(r.pos for r in fills) == sorted(holes)
    want = brute.impute(vals)
    assert approx([r.fill for r in sorted(fills, key=lambda r: r.pos)], [want[p] for p in sorted(holes)], 1e-9)


def test_ema_rsi_pct_volatility_examples(spark):
    assert approx(ordered(add_ema(located(series(spark, [10.0, 25.0, 10.0])), KEYS), "ema_14"), [10, 12, 11.733333])
    alt = [100.0]
    for i in range(20):
        alt.append(alt[-1] + (2 if i % 2 == 0 else -1))
    rsi = ordered(add_indicators(located(series(spark, alt, cols=("price", "volume"))), KEYS), "rsi_14")
    assert rsi[:13] == [None] * 13 and abs(rsi[13] - 70) < 1e-9 and abs(rsi[14] - 66.666667) < 1e-6
    up = ordered(add_indicators(located(series(spark, [float(i) for i in range(20)], cols=("price", "volume"))), KEYS), "rsi_14")
    flat = ordered(add_indicators(located(series(spark, [5.0] * 20, cols=("price", "volume"))), KEYS), "rsi_14")
    assert up[15] == 100 and flat[15] is None
    pct = ordered(add_indicators(located(series(spark, [100.0, 110.0, 0.0, 5.0], cols=("price", "volume"))), KEYS),
                  "pct_price")
    assert pct[0] is None and abs(pct[1] - 10) < 1e-9 and pct[2] == -100 and pct[3] == math.inf
    vol = ordered(add_indicators(located(series(spark, [float(i) for i in range(1, 25)], cols=("price", "volume"))), KEYS),
                  "volatility")
    assert vol[:23] == [None] * 23 and abs(vol[23] - 7.071068) < 1e-6


def test_future_labels_example(spark):
    out = add_future_prices(located(series(spark, [5.0, 6.0, 6.0, 4.0])), KEYS, horizons={"1h": 1})
    assert ordered(out, "target_1h") == [1, 0, 0, 0]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(1.0, 10.0, 2.0), (0.0, 200.0, 0.0), (-90.0, -90.0, 0.0), (1.0, 10.0, None)], "a double, b double, c double"
    )
    got = [r[0] for r in df.select(fear_greed("a", "b", "c")).collect()]
    assert abs(got[0] - 53.2) < 1e-9 and got[1] == 100 and got[2] == 0 and got[3] is None
    r = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double").select(round_half_even("x", 2)).collect()
    assert [v[0] for v in r] == [0.12, 1.01, 0.55]
    c = spark.createDataFrame([(None,), (-1.0,), (float("inf"),)], "x double").select(clip("x")).collect()
    assert [v[0] for v in c] == [None, 0.0, 100.0]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 123000, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert [v[0] for v in ts.select(iso_text("t")).collect()] == ["2024-01-01T00:00:00.123000", "2024-01-01T01:00:00"]


def test_daily_resample_with_empty_days(spark):
    rows = [
        ("abc", "usd", T0, 10.0, 1.0, 100.0),
        ("abc", "usd", T0 + dt.timedelta(hours=1), 20.0, 2.0, None),
        ("abc", "usd", T0 + dt.timedelta(days=2), 30.0, 4.0, 300.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, currency string, ts timestamp, price double, volume double, "
                                     "market_cap double")
    out = daily_rows(df).orderBy("day").collect()
    assert [(r.price, r.volume, r.market_cap, r.n_bars) for r in out] == [
        (15.0, 3.0, 100.0, 2), (None, 0.0, None, 0), (30.0, 4.0, 300.0, 1)
    ]


def test_mask_is_repeatable_and_near_rate(spark):
    vals = [float(i) for i in range(5000)]
    df = series(spark, vals)
    a = mask_values(df, KEYS, ["price"], prob=0.05, seed=3).orderBy("ts").collect()
    b = mask_values(df.repartition(7), KEYS, ["price"], prob=0.05, seed=3).orderBy("ts").collect()
    assert [r.masked_price for r in a] == [r.masked_price for r in b]
    share = sum(r.masked_price for r in a) / len(a)
    assert abs(share - 0.05) < 4 * math.sqrt(0.05 * 0.95 / 5000)


def test_logistic_fit_example_and_gradient():
    w, b = fit_logistic(np.array([[-1.0], [1.0]]), np.array([0, 1]))
    assert abs(w[0] - 0.674832) < 1e-6 and abs(b) < 1e-9
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 9))
    y = (x @ rng.normal(size=9) + rng.normal(size=400) > 0).astype(int)
    w, b = fit_logistic(x, y)
    z = x @ w + b
    p = 1 / (1 + np.exp(-z))
    grad = np.concatenate([w + x.T @ (p - y), [np.sum(p - y)]])
    assert np.max(np.abs(grad)) < 1e-6
