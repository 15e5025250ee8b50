"""Physical plans: every batch job stays native apart from grouped pandas steps.

No job may evaluate a row-at-a-time Python UDF, pair every row with every
other (Cartesian or nested-loop joins), or funnel rows into one partition.
"""

from __future__ import annotations

import pytest

from folders import data_dir
from marketlens.operators.series import PART, in_order, locate
from marketlens.plans import bars, features
FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def single_partition_rows(plan: str) -> list[str]:
    """Single-partition exchanges that do not just merge partial aggregates.

    A global total legitimately gathers one partial row per task.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child:
                bad.append(line.strip())
    return bad


def test_index_reads_only_what_it_needs(spark):
    plan = features.current_fear_greed(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    optimized = plan.split("== Optimized Logical Plan ==")[1]
    assert "ema_14" not in optimized and "count(distinct" not in optimized.lower() and "versions" not in optimized


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("with_ema", [True, False])
def test_feature_pass_stays_native_and_shuffles_a_series_once(spark, with_ema):
    bars = features.load_clean_bars(spark, data_dir("sf0.001"))
    plan = executed(features.feature_rows(bars, with_ema=with_ema))
    assert "InPandas" not in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 2  # by bar for the merge, then by series


def test_a_busy_hour_spreads_over_several_tasks(spark):
    """Positions of one series whose ticks all fall into one hour."""
    ticks = spark.range(20_000).selectExpr("'busy' as series", "timestamp_millis((id * 7919) % 3600000) as ts", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the made-up hour is small
    try:
        parts = [r["count"] for r in in_order(ticks, ["series"], ["ts", "id"]).groupBy(PART).count().collect()]
        found = locate(ticks, ["series"], ["ts", "id"])
        assert len(parts) > 4 and max(parts) < 10_000
        assert "FileScan" in executed(found) and "Range" not in executed(found)
        ordered = [r.pos for r in found.orderBy("ts", "id").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ordered == list(range(20_000))
