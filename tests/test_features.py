"""Feature pipeline against the row-by-row rules, on real and odd tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import brute
from folders import data_dir
from marketlens.plans import features as P
from marketlens.plans import training as T
from marketlens.sources.tables import read_table

COLS = ["price", "volume", "market_cap", "ema_14", "rsi_14", "pct_price", "pct_volume", "volatility",
        "volatility_pct", "fg_index"]


def same(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def compare(spark_pdf: pd.DataFrame, brute_pdf: pd.DataFrame, keys, cols):
    left = spark_pdf.set_index(keys).sort_index()
    right = brute_pdf.set_index(keys).sort_index()
    assert len(left) == len(right)
    assert list(left.index) == list(right.index)
    bad = []
    for c in cols:
        for k, a, b in zip(left.index, left[c].tolist(), right[c].tolist()):
            a = None if a is None or (isinstance(a, float) and math.isnan(a)) else a
            b = None if b is None or (isinstance(b, float) and math.isnan(b)) else b
            if not same(a, b):
                bad.append((c, k, a, b))
    assert not bad, bad[:10]


def raw_bars(spark, base):
    pdf = read_table(spark, base, "hourly_bars").toPandas()
    return brute.clean_bars(pdf)


@pytest.mark.parametrize("chunk_rows", [None, 1 << 20])
@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_feature_table_matches_rules(spark, name, chunk_rows):
    base = data_dir(name)
    got = P.feature_rows(P.load_clean_bars(spark, base), chunk_rows=chunk_rows).select(*P.FEATURE_COLUMNS).toPandas()
    want = brute.all_features(raw_bars(spark, base))
    compare(got, want, ["symbol", "currency", "ts"], COLS)


@pytest.mark.parametrize("chunk_rows", [400, 731])
def test_chunked_features_equal_whole_series(spark, chunk_rows):
    base = data_dir("sf0.01")
    got = T.features_with_future(P.load_clean_bars(spark, base), chunk_rows=chunk_rows).toPandas()
    want = brute.all_features(raw_bars(spark, base))
    compare(got, want, ["symbol", "currency", "ts"], COLS + ["price_1h", "price_1d", "price_7d", "target_1d"])


@pytest.mark.parametrize("chunk_rows", [None, 400])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_raw_indicators_match_rules(spark, name, chunk_rows):
    base = data_dir(name)
    bars = raw_bars(spark, base)
    want = brute.all_features(bars, fill=False)
    got_rsi = P.rsi_14(spark, base, chunk_rows).toPandas()
    got_pct = P.pct_change(spark, base, chunk_rows).toPandas()
    got_vol = P.rolling_volatility(spark, base, chunk_rows).toPandas()
    got_ema = P.ema_14(spark, base, chunk_rows).toPandas()
    keys = ["symbol", "currency", "ts"]
    compare(got_rsi, want[keys + ["price", "rsi_14"]], keys, ["rsi_14"])
    compare(got_pct, want[keys + ["pct_price", "pct_volume"]], keys, ["pct_price", "pct_volume"])
    compare(got_vol, want[keys + ["volatility", "volatility_pct"]], keys, ["volatility", "volatility_pct"])
    compare(got_ema, want[keys + ["ema_14"]], keys, ["ema_14"])


@pytest.mark.parametrize("chunk_rows", [None, 500])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_imputation_job_matches_rules(spark, name, chunk_rows):
    base = data_dir(name)
    bars = raw_bars(spark, base)
    got = P.impute_measures(spark, base, chunk_rows).toPandas()
    parts = []
    for _, g in bars.groupby(["symbol", "currency"], sort=True):
        g = g.sort_values("ts").copy()
        for m in ("price", "volume", "market_cap"):
            g[f"{m}_was_missing"] = g[m].isna()
            g[m] = brute.impute([None if pd.isna(v) else float(v) for v in g[m]])
        parts.append(g)
    want = pd.concat(parts, ignore_index=True)
    keys = ["symbol", "currency", "ts"]
    compare(got, want, keys, ["price", "volume", "market_cap"])
    merged = got.merge(want, on=keys)
    for m in ("price", "volume", "market_cap"):
        assert (merged[f"{m}_was_missing_x"] == merged[f"{m}_was_missing_y"]).all()


def test_training_rows_keep_complete_rows(spark):
    base = data_dir("sf0.01")
    got = T.build_training_set(spark, base).toPandas()
    feats = brute.all_features(raw_bars(spark, base))
    cols = ["price", "volume", "market_cap", "ema_14", "rsi_14", "pct_price", "pct_volume", "volatility",
            "volatility_pct", "fg_index", "price_1h", "price_1d", "price_7d"]
    ok = feats[cols].apply(lambda r: all(v is not None and not pd.isna(v) and not math.isinf(v) for v in r), axis=1)
    kept = feats[ok]
    assert len(got) == len(kept)
    for (sym, cur), g in kept.groupby(["symbol", "currency"]):
        mine = got[(got.symbol == sym) & (got.currency == cur)].sort_values("ts")
        for f in ["price", "rsi_14", "fg_index"]:
            x = g.sort_values("ts")[f].astype(float)
            sd = x.std(ddof=0)
            z = (x - x.mean()) / sd if sd > 0 else x * 0
            assert max(abs(a - b) for a, b in zip(z, mine[f"z_{f}"])) < 1e-9
        assert list(mine["target_7d"]) == list(g.sort_values("ts")["target_7d"])


@pytest.mark.parametrize("chunk_rows", [None, 400])
def test_imputation_error_check_matches_rules(spark, chunk_rows):
    base = data_dir("sf0.01")
    got = P.imputation_error_check(spark, base, chunk_rows).toPandas().set_index(["symbol", "currency"])
    bars = raw_bars(spark, base)
    for (sym, cur), g in bars.groupby(["symbol", "currency"]):
        g = g.sort_values("ts").reset_index(drop=True)
        price = [None if pd.isna(v) else float(v) for v in g.price]
        held = [p for p in range(len(price)) if p % 97 == 50 and price[p] is not None]
        if not held:
            assert (sym, cur) not in got.index
            continue
        hidden = [None if p in held else v for p, v in enumerate(price)]
        filled = brute.impute(hidden)
        errs = [abs(filled[p] - price[p]) for p in held if filled[p] is not None]
        row = got.loc[(sym, cur)]
        assert row.n_held == len(held)
        assert row.n_unfilled == len(held) - len(errs)
        assert abs(row.mae - sum(errs) / len(errs)) < 1e-9 * max(1.0, row.mae)


def test_features_do_not_depend_on_partitioning_or_order(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    bars = P.load_clean_bars(spark, base)
    a = P.feature_rows(bars).select(*P.FEATURE_COLUMNS).toPandas()
    shuffled = bars.repartition(13).orderBy(F.rand(5))
    b = P.feature_rows(shuffled).select(*P.FEATURE_COLUMNS).toPandas()
    compare(a, b, ["symbol", "currency", "ts"], COLS)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_mask_share_within_tolerance(spark, name):
    import math

    got = P.mask_measures(spark, data_dir(name), prob=0.005, seed=11).toPandas()
    bars = raw_bars(spark, data_dir(name))
    merged = got.merge(bars, on=["symbol", "currency", "ts"], suffixes=("", "_in"))
    for m in ("price", "volume", "market_cap"):
        present = merged[f"{m}_in"].notna()
        n = int(present.sum())
        share = merged.loc[present, f"masked_{m}"].mean()
        assert abs(share - 0.005) <= 4 * math.sqrt(0.005 * 0.995 / n)
        assert not merged.loc[~present, f"masked_{m}"].any()
        assert merged.loc[merged[f"masked_{m}"], m].isna().all()
        kept = present & ~merged[f"masked_{m}"]
        assert (merged.loc[kept, m] == merged.loc[kept, f"{m}_in"]).all()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_newest_index_equals_the_full_pass(spark, folder):
    """The end of each series is enough for its newest index, whatever is missing there."""
    full = P.feature_rows(P.load_clean_bars(spark, data_dir(folder)), with_ema=False)
    want = {(r.symbol, r.currency): (r.current_fg_index, r.timestamp) for r in P.current_fear_greed_from(full).collect()}
    got = {(r.symbol, r.currency): (r.current_fg_index, r.timestamp) for r in P.current_fear_greed(spark, data_dir(folder)).collect()}
    assert got == want


def test_newest_index_with_gaps_at_the_end(spark):
    """Invented series whose last rows are missing, alone and in chains that reach far back."""
    rows = []
    for s in range(60):
        n = 5 + s * 3
        for i in range(n):
            gone = (s % 4 == 1 and i >= n - s // 2) or (s % 4 == 2 and i % 3) or (s % 4 == 3 and i > 2)
            rows.append((f"s{s}", "usd", i, None if gone else float((i * 37 + s) % 11 + 5), None if gone and s % 8 > 3 else float(i % 5 + 1), 1.0))
    bars = spark.createDataFrame(rows, "symbol string, currency string, i long, price double, volume double, market_cap double").selectExpr(
        "symbol", "currency", "timestamp_seconds(i * 3600) ts", "price", "volume", "market_cap")
    want = P.current_fear_greed_from(P.feature_rows(bars, with_ema=False)).collect()
    got = {r.symbol: r for r in P.newest_fear_greed(bars).collect()}
    assert len(got) == 60 and sum(r.current_fg_index is not None for r in want) > 20
    for r in want:
        assert got[r.symbol].timestamp == r.timestamp
        assert got[r.symbol].current_fg_index == (None if r.current_fg_index is None else pytest.approx(r.current_fg_index, rel=1e-12))
