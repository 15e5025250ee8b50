"""Readers for the landed tables.

Each table is one Parquet dataset named after the table under a base folder.
Schemas are declared so that a drifting file fails loudly instead of
silently changing types, and only the columns a job selects are read
(Parquet column pruning and filter pushdown stay available).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import use_utc

SCHEMAS = {
    "quote_currencies": "code string, name string, minor_units int",
    "assets": (
        "asset_id bigint, symbol string, name string, category string, "
        "listed_at timestamp, delisted_at timestamp"
    ),
    "market_payloads": (
        "payload_id bigint, asset_id bigint, symbol string, currency string, days int, "
        "fetched_at timestamp, payload string"
    ),
    "metric_points": (
        "point_id bigint, symbol string, currency string, metric string, epoch_ms bigint, "
        "value double, received_at timestamp"
    ),
    "hourly_bars": (
        "symbol string, currency string, ts timestamp, price double, volume double, "
        "market_cap double, loaded_at timestamp"
    ),
    "direction_models": (
        "model_id bigint, symbol string, currency string, horizon string, trained_at timestamp, "
        "feature_names array<string>, feature_means array<double>, "
        "feature_scales array<double>, coefficients array<double>, intercept double"
    ),
    "issued_forecasts": (
        "forecast_id bigint, model_id bigint, symbol string, currency string, horizon string, "
        "basis_ts timestamp, issued_at timestamp, predicted_up boolean, confidence double"
    ),
    "forecast_requests": (
        "request_id bigint, route string, period string, symbol string, currency string, "
        "requested_at timestamp"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
