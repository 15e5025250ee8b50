"""Property tests: random small series through the feature pipeline.

Series are generated here with gaps (single, chained and leading runs),
zero prices and flat stretches.  The distributed result must equal the
row-by-row rules in both layouts, keep observed values, keep RSI and the
fear/greed index within 0..100, and not depend on the other series.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from marketlens.plans.features import feature_rows
from test_features import compare

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
COLS = ["price", "volume", "market_cap", "ema_14", "rsi_14", "pct_price", "pct_volume", "volatility",
        "volatility_pct", "fg_index"]

value = st.one_of(
    st.none(),
    st.just(0.0),
    st.floats(min_value=0.5, max_value=2.0),
    st.sampled_from([1.0, 1.0, 1.0]),
)


@st.composite
def series(draw):
    n = draw(st.integers(min_value=1, max_value=70))
    lead = draw(st.integers(min_value=0, max_value=min(n, 25)))
    rows = []
    for i in range(n):
        if i < lead:
            p = None
        else:
            p = draw(value)
        v = draw(st.one_of(st.none(), st.floats(min_value=0.0, max_value=100.0)))
        c = draw(st.one_of(st.none(), st.floats(min_value=1.0, max_value=1e9)))
        rows.append((p, v, c))
    return rows


def frame(spark, data):
    rows = []
    for k, ser in enumerate(data):
        for i, (p, v, c) in enumerate(ser):
            rows.append((f"s{k}", "usd", T0 + dt.timedelta(hours=i), p, v, c))
    schema = "symbol string, currency string, ts timestamp, price double, volume double, market_cap double"
    return spark.createDataFrame(rows, schema), pd.DataFrame(
        rows, columns=["symbol", "currency", "ts", "price", "volume", "market_cap"]
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                  HealthCheck.too_slow])
@given(data=st.lists(series(), min_size=1, max_size=3))
def test_random_series_match_rules(spark, data):
    df, pdf = frame(spark, data)
    pdf["ts"] = pd.to_datetime(pdf["ts"], utc=True)
    want = brute.all_features(pdf)
    for chunk_rows in (None, 320):
        got = feature_rows(df, chunk_rows=chunk_rows).select("symbol", "currency", "ts", *COLS).toPandas()
        got["ts"] = pd.to_datetime(got["ts"], utc=True)
        compare(got, want, ["symbol", "currency", "ts"], COLS)
        for col in ("rsi_14", "fg_index"):
            vals = got[col].dropna()
            assert ((vals >= 0) & (vals <= 100)).all()
        merged = got.merge(pdf, on=["symbol", "currency", "ts"], suffixes=("", "_in"))
        for m in ("price", "volume", "market_cap"):
            observed = merged[f"{m}_in"].notna()
            assert (merged.loc[observed, m] == merged.loc[observed, f"{m}_in"]).all()
    if len(data) > 1:
        alone, _ = frame(spark, data[:1])
        solo = feature_rows(alone).select("symbol", "currency", "ts", *COLS).toPandas()
        both = feature_rows(df).where("symbol = 's0'").select("symbol", "currency", "ts", *COLS).toPandas()
        compare(solo, both, ["symbol", "currency", "ts"], COLS)
