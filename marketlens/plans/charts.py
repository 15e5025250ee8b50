"""The chart entry point and the hourly feature export.

The chart answers, per series and day, the mean price and fear/greed
index, the summed volume and the last market cap, with the trend predicted
by the series' 7d model.  The hourly rows behind it are exported as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import round_half_even
from marketlens.plans.bars import daily_rows
from marketlens.plans.training import chart_rows
from marketlens.session import output_path
from marketlens.sources.bars import SERIES

CSV_COLUMNS = [
    "symbol", "currency", "timestamp", "price", "volume", "market_cap", "ema_14", "rsi_14", "pct_price",
    "pct_volume", "volatility", "volatility_pct", "fg_index", "predicted_trend",
]
CSV_SCHEMA = (
    "symbol string, currency string, timestamp timestamp, price double, volume double, market_cap double, "
    "ema_14 double, rsi_14 double, pct_price double, pct_volume double, volatility double, "
    "volatility_pct double, fg_index double, predicted_trend int"
)
# Microsecond ISO stamps in UTC, so timestamps survive the round trip.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_feature_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a headed CSV of the rows and read it back."""
    rows.select(*[F.col("ts").alias("timestamp") if c == "timestamp" else F.col(c) for c in CSV_COLUMNS]).write.mode(
        "overwrite"
    ).option("header", True).option("timestampFormat", CSV_TIME_FORMAT).csv(path)
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )


def export_feature_csv(spark: SparkSession, base: str, path: str | None = None,
                       chunk_rows: int | None = None, align: str = "tail") -> DataFrame:
    """Export the recent hourly feature rows with their predicted 7d trend.

    ``align`` chooses where each call is placed (see ``chart_rows``).
    """
    target = path or output_path(spark, "feature_csv")
    return write_feature_csv(spark, chart_rows(spark, base, chunk_rows, align), target)


def daily_chart(spark: SparkSession, base: str, csv_path: str | None = None,
                chunk_rows: int | None = None, align: str = "tail") -> DataFrame:
    """Daily chart per series; also writes the hourly rows behind it as CSV."""
    hourly = export_feature_csv(spark, base, csv_path, chunk_rows, align).withColumnRenamed("timestamp", "ts")
    daily = daily_rows(hourly, SERIES, extra_means=("fg_index",), extra_last=("predicted_trend",))
    return daily.select(
        *SERIES, "day",
        *[round_half_even(c, 2).alias(c) for c in ("price", "volume", "market_cap", "fg_index")],
        F.col("predicted_trend").cast("int").alias("predicted_trend"),
    )
