"""Jobs over landed market-chart payloads: parse, validate and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import week_of
from marketlens.session import output_path
from marketlens.sources.keyed import ARRIVED, latest_of, read_keyed, upsert
from marketlens.sources.payloads import SERIES_KEYS, aligned, pairs, parse
from marketlens.sources.tables import read_table

BAR_KEY = ["symbol", "currency", "ts"]


def parse_market_payloads(spark: SparkSession, base: str) -> DataFrame:
    """One row per ``[epoch_ms, value]`` pair of every readable payload."""
    parsed = parse(read_table(spark, base, "market_payloads"))
    p = pairs(parsed.where(F.col("_p").isNotNull()), ["payload_id", "symbol"])
    return p.select("payload_id", "symbol", "metric", "pos", "epoch_ms",
                    F.timestamp_millis("epoch_ms").alias("ts"), "value")


def payload_validation_report(spark: SparkSession, base: str) -> DataFrame:
    """Usability and point counts of every distinct payload."""
    raw = read_table(spark, base, "market_payloads")
    copies = raw.groupBy("payload_id").agg((F.count(F.lit(1)) - 1).cast("int").alias("duplicate_rows"))
    parsed = parse(raw)
    ok = F.col("status") == "ok"

    def count_of(c):
        return F.when(F.col("status").isin("ok", "missing_series") & F.col(c).isNotNull(), F.size(c)).cast("int")

    nulls = sum(
        (F.size(F.filter(F.col(f"_p.{k}"), lambda p: F.get(p, 1).isNull())) for k in SERIES_KEYS), F.lit(0)
    )
    stamp_sets = [F.array_distinct(F.transform(F.col(f"_p.{k}"), lambda p: F.get(p, 0))) for k in SERIES_KEYS]
    common = F.size(F.array_intersect(F.array_intersect(stamp_sets[0], stamp_sets[1]), stamp_sets[2]))
    report = parsed.select(
        "payload_id", "symbol", "status",
        count_of("_p.prices").alias("n_prices"),
        count_of("_p.total_volumes").alias("n_volumes"),
        count_of("_p.market_caps").alias("n_caps"),
        F.when(ok, common).cast("int").alias("n_aligned"),
        F.when(ok, nulls).cast("int").alias("n_null_values"),
    )
    return report.join(copies, "payload_id")


newest_fetch = latest_of(BAR_KEY, "fetched_at", "payload_id")


def ingest(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bars from every valid payload and the quarantine of unreadable ones.

    A stamp's measures come from the payload with the latest ``fetched_at``
    that holds it (ties: larger ``payload_id``).
    """
    parsed = parse(payloads).withColumn("currency", F.lower(F.trim(F.col("currency"))))
    quarantine = parsed.where(F.col("status") != "ok").select(
        "payload_id", "symbol", "currency", "fetched_at", F.col("status").alias("reason"), "payload"
    )
    rows = aligned(parsed.where(F.col("status") == "ok"), ["payload_id", "symbol", "currency", "fetched_at"])
    return newest_fetch(rows.select(*BAR_KEY, "price", "volume", "market_cap", "fetched_at", "payload_id")), quarantine


def ingest_market_payloads(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge all payloads into one aligned bar table and return it; unreadable ones go to quarantine.

    ``target`` holds the tables ``bars`` and ``quarantine``; by default new ones
    are written under the shared root.  A payload that was merged before
    changes neither.
    """
    root = target or output_path(spark, "market_payloads")
    bars, quarantine = ingest(read_table(spark, base, "market_payloads"))
    upsert(f"{root}/quarantine", quarantine.withColumn("week", week_of("fetched_at")), "week", latest_of(["payload_id"], ARRIVED))
    bars = bars.withColumn("week", week_of("ts"))
    upsert(f"{root}/bars", bars, "week", newest_fetch)
    return read_keyed(spark, f"{root}/bars", bars.schema).select(*BAR_KEY, "price", "volume", "market_cap", "payload_id")
