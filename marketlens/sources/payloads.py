"""Landed market-chart payloads.

A payload is JSON text ``{"prices": [[epoch_ms, value], ...], "total_volumes":
[...], "market_caps": [...]}``.  It is parsed once per row against a
declared schema with ``from_json`` (JVM-side, no Python), then exploded into
one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import from_epoch_ms

# Payload keys and the metric each one carries.
SERIES_KEYS = {"prices": "price", "total_volumes": "volume", "market_caps": "market_cap"}
PAYLOAD_SCHEMA = "struct<" + ",".join(f"{k}:array<array<double>>" for k in SERIES_KEYS) + ">"


def status_expr(payload: Column, parsed: Column) -> Column:
    """``null``, ``malformed``, ``missing_series`` or ``ok``."""
    keys = F.json_object_keys(payload)
    is_json = keys.isNotNull() | F.get_json_object(payload, "$").isNotNull()
    lists_ok = F.lit(True)
    for k in SERIES_KEYS:
        lists_ok = lists_ok & parsed[k].isNotNull()
    return (
        F.when(payload.isNull(), "null")
        .when(~is_json, "malformed")
        .when(~lists_ok, "missing_series")
        .otherwise("ok")
    )


def parse(payloads: DataFrame) -> DataFrame:
    """Distinct payload rows with the parsed struct ``_p`` and ``status``."""
    rows = payloads.dropDuplicates(["payload_id"])
    parsed = rows.select("*", F.from_json("payload", PAYLOAD_SCHEMA).alias("_p"))
    return parsed.select("*", status_expr(F.col("payload"), F.col("_p")).alias("status"))


def _pair_struct(metric: str):
    def build(p: Column, i: Column) -> Column:
        # get() returns NULL for a pair shorter than two elements instead of
        # failing the job under ANSI mode.
        return F.struct(F.lit(metric).alias("metric"), i.alias("pos"), F.get(p, 0).alias("t"),
                        F.get(p, 1).alias("value"))

    return build


def pairs(parsed: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``[epoch_ms, value]`` pair of every present list.

    Columns: ``cols``, ``metric``, ``pos``, ``epoch_ms``, ``value``.
    """
    tagged = F.flatten(F.array(*[
        F.coalesce(
            F.transform(F.col(f"_p.{k}"), _pair_struct(m)),
            F.array().cast(f"array<struct<metric:string,pos:int,t:double,value:double>>"),
        )
        for k, m in SERIES_KEYS.items()
    ]))
    return parsed.select(*cols, F.explode(tagged).alias("_e")).select(
        *cols, "_e.metric", "_e.pos", F.col("_e.t").try_cast("long").alias("epoch_ms"), "_e.value"
    )


def aligned(parsed_ok: DataFrame, cols: list[str]) -> DataFrame:
    """Per payload, the stamps present in all three lists with their measures.

    One grouped pass keyed by ``(payload, epoch_ms)`` replaces two joins; a
    JSON null value gives a NULL measure without dropping the stamp.
    """
    p = pairs(parsed_ok, cols)
    return p.groupBy(*cols, "epoch_ms").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in SERIES_KEYS.values()],
        *[F.max((F.col("metric") == m).cast("int")).alias(f"_has_{m}") for m in SERIES_KEYS.values()],
    ).where(" AND ".join(f"_has_{m} = 1" for m in SERIES_KEYS.values())).select(
        *cols, "epoch_ms", from_epoch_ms(F.col("epoch_ms")).alias("ts"), *SERIES_KEYS.values()
    )
