"""Positions of rows in a series."""

from __future__ import annotations

import pytest

from folders import data_dir
from marketlens.operators.indicators import add_ema
from marketlens.operators.series import locate
from marketlens.plans import events


def test_rows_without_a_time_keep_a_place(spark):
    rows = spark.sql("""
        select * from values ('a', timestamp'2025-06-02 01:00:00', 3), ('a', null, 1), ('a', null, 2),
                             ('a', timestamp'2025-06-02 00:30:00', 4), (null, null, 5) as t(series, ts, id)""")
    found = locate(rows, ["series"], ["ts", "id"])
    assert {r.id: (r.pos, r.n) for r in found.collect()} == {1: (0, 4), 2: (1, 4), 4: (2, 4), 3: (3, 4), 5: (0, 1)}


def test_tick_indicators_keep_every_event(spark):
    table = spark.read.parquet(data_dir("odd") + "/events.parquet").filter("event_type is not null")
    assert events.events_tick_indicators(spark, data_dir("odd")).count() == table.count()


def test_chunked_ema_survives_long_runs_of_missing_prices(spark):
    rows = [("a", i, None if i < 3 or 350 <= i < 1300 or i % 7 == 0 else float(i * 37 % 101)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, pos long, price double")
    whole, chunked = ({r.pos: r.ema_14 for r in add_ema(df, ["k"], chunk_rows=n).collect()} for n in (None, 400))
    assert len(chunked) == 2000 and chunked[900] is not None
    assert [i for i in range(2000) if chunked[i] is None] == [i for i in range(2000) if whole[i] is None] == [0, 1, 2]
    assert [chunked[i] for i in range(3, 2000)] == pytest.approx([whole[i] for i in range(3, 2000)], rel=1e-12)
