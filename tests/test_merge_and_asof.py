"""Bar-load upserts and the bucketed as-of lookup."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from marketlens.operators.asof import asof_latest
from marketlens.sources.bars import clean_bars

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


@st.composite
def events(draw):
    n_left = draw(st.integers(1, 25))
    n_right = draw(st.integers(0, 25))
    keys = st.sampled_from(["a", "b"])
    hours = st.integers(0, 24 * 5)
    left = [(i, draw(keys), T0 + dt.timedelta(hours=draw(hours))) for i in range(n_left)]
    right = [(draw(keys), T0 + dt.timedelta(hours=draw(hours)), draw(st.integers(0, 3)), float(j))
             for j in range(n_right)]
    return left, right


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                  HealthCheck.too_slow])
@given(data=events())
def test_asof_matches_scan(spark, data):
    left, right = data
    ldf = spark.createDataFrame(left, "id int, k string, t timestamp")
    rdf = spark.createDataFrame(right, "k string, rt timestamp, tie int, v double")
    got = {r.id: (r.m.v if r.m is not None else None)
           for r in asof_latest(ldf, rdf, ["k"], "t", "rt", ["v"], tiebreak=["tie"], out="m").collect()}
    rp = pd.DataFrame(right, columns=["k", "rt", "tie", "v"])
    for i, k, t in left:
        cand = rp[(rp.k == k) & (rp.rt <= t)]
        if cand.empty:
            assert got[i] is None
            continue
        best = cand.sort_values(["rt", "tie"]).iloc[-1]
        top = cand[(cand.rt == best.rt) & (cand.tie == best.tie)]
        assert got[i] in set(top.v)
    assert len(got) == len(left)
