"""Looking back: what prices did after each indicator zone, and how the index has been revised since it was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import nan_to_null
from marketlens.operators.folds import FRAME_WIDTH, fold_series
from marketlens.operators.indicators import HORIZONS, VOL_WINDOW, add_indicators
from marketlens.operators.series import locate
from marketlens.plans.features import feature_rows, latest_per_series, load_clean_bars
from marketlens.plans.training import features_with_future, kept_rows, zone_of
from marketlens.session import write_and_read
from marketlens.sources.bars import SERIES
from marketlens.sources.tables import read_table

ZONE = ["indicator", "zone", "horizon"]


def exact_medians(rows: DataFrame, keys: list[str], value: str, ties: list[str]) -> DataFrame:
    """The exact median of ``value`` for a few large groups, none of which has to fit one task.

    Quantile sketches give a narrow range around each median.  Only its rows are
    sorted, over as many tasks as they need; ``ties`` spread equal values.
    """
    ranges = write_and_read(rows.sparkSession, rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, [0.49, 0.51], 10_000).alias("_range")), "median_ranges")
    # One row per group: small whatever the number of rows.
    near = rows.join(F.broadcast(ranges), keys)
    below = near.groupBy(*keys).agg(F.count_if(F.col(value) < F.col("_range")[0]).alias("_below"))
    inside = near.where(F.col(value).between(F.col("_range")[0], F.col("_range")[1])).select(*keys, value, *ties, "_n")
    ranked = locate(inside, keys, [value, *ties]).join(F.broadcast(below), keys)
    place = F.col("pos") + F.col("_below")
    return ranked.where(place.between(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))).groupBy(*keys).agg(F.avg(value).alias("median"))


def zone_outcomes(rows: DataFrame) -> DataFrame:
    """Price changes after each fear/greed and RSI zone, over all series of the training ``rows``."""
    zones = F.array(*[F.struct(F.lit(i).alias("indicator"), zone_of(F.lit(i), F.col(i)).alias("zone")) for i in ("fg_index", "rsi_14")])
    changes = F.array(*[F.struct(
        F.lit(h).alias("horizon"), F.col(f"target_{h}").alias("up"), (100 * (F.col(f"price_{h}") / F.col("price") - 1)).alias("change")) for h in HORIZONS])
    slim = write_and_read(rows.sparkSession, rows.where("price <> 0").select(*SERIES, "ts", zones.alias("zones"), changes.alias("changes")), "zone_changes")
    each = slim.select(*SERIES, "ts", F.inline("zones"), "changes").select(*SERIES, "ts", "indicator", "zone", F.inline("changes"))
    # First by series, so that counting them needs no set of all names.
    by_series = each.groupBy(*ZONE, *SERIES).agg(F.count(F.lit(1)).alias("n"), F.sum("up").alias("up"), F.sum("change").alias("change"))
    n = F.sum("n")
    totals = by_series.groupBy(*ZONE).agg(
        n.alias("n_rows"), F.count(F.lit(1)).alias("n_series"), (F.sum("up") / n).alias("up_share"), (F.sum("change") / n).alias("mean_change"))
    return totals.join(exact_medians(each, ZONE, "change", [*SERIES, "ts"]), ZONE).withColumnRenamed("median", "median_change")


def indicator_zone_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """What prices did after each fear/greed and RSI zone: whether the charted guide lines foretell anything."""
    return zone_outcomes(kept_rows(features_with_future(load_clean_bars(spark, base))))


def _as_published(loads: DataFrame) -> DataFrame:
    """For each series and load, ``n_bars`` known then and the newest of them, as far back as the index depends on.

    The index needs the last 24 rows, and gap repair looks 10 rows back from a
    gap.  So the rows from the last ten complete ones before those 24 suffice.
    """
    version = F.struct("ts", "loaded_at", nan_to_null("price").alias("price"), nan_to_null("volume").alias("volume"))
    series = loads.groupBy(*SERIES).agg(F.array_sort(F.collect_set(version)).alias("versions"))
    each = series.select(*SERIES, "versions", F.explode(F.array_distinct(F.col("versions.loaded_at"))).alias("loaded_at"))
    known = each.select(*SERIES, "loaded_at", F.filter("versions", lambda v: v["loaded_at"] <= F.col("loaded_at")).alias("known"))
    # Versions of a bar stand together, the latest one last.
    bars = known.select(*SERIES, "loaded_at", F.filter(
        "known", lambda v, i: ~F.get(F.col("known"), i + 1)["ts"].eqNullSafe(v["ts"])).alias("bars"))
    half = FRAME_WIDTH // 2
    nothing = F.struct(F.lit(0).alias("run"), F.lit(0).alias("start"), F.lit(0).alias("at"))

    def step(state, v):
        run = F.when(v["price"].isNotNull() & v["volume"].isNotNull(), state["run"] + 1).otherwise(0)
        early = state["at"] < F.size("bars") - VOL_WINDOW - 1
        start = F.when((run >= half) & early, state["at"] + 1 - half).otherwise(state["start"])
        return F.struct(run.alias("run"), start.alias("start"), (state["at"] + 1).alias("at"))

    cut = bars.withColumn("start", F.aggregate("bars", nothing, step, lambda s: s["start"]))
    return cut.select(*SERIES, "loaded_at", F.size("bars").cast("long").alias("n_bars"),
                      F.inline(F.transform(F.slice("bars", F.col("start") + 1, F.size("bars")), lambda v: F.struct(
                          v["ts"].alias("ts"), v["price"].alias("price"), v["volume"].alias("volume")))))


def index_revisions(loads: DataFrame, features: DataFrame) -> DataFrame:
    """The index after each load of a series, and its value for the same bar in today's ``features``."""
    published = write_and_read(loads.sparkSession, _as_published(loads), "published_bars")
    state = [*SERIES, "loaded_at"]
    tail = fold_series(published, state, ["ts"], repair=["price", "volume"], last_rows=VOL_WINDOW)
    newest = latest_per_series(add_indicators(tail, state, with_ema=False).select(*state, "n_bars", "ts", "fg_index"), state)
    final = features.select(*SERIES, "ts", F.col("fg_index").alias("final_fg_index"))
    return newest.withColumnRenamed("fg_index", "published_fg_index").join(final, [*SERIES, "ts"], "left").select(
        *state, "n_bars", "ts", "published_fg_index", "final_fg_index",
        F.round(F.col("final_fg_index") - F.col("published_fg_index"), 6).alias("revision"))


def fear_greed_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How far the index known after each bar load differs from today's value for the same bar."""
    return index_revisions(read_table(spark, base, "hourly_bars"), feature_rows(load_clean_bars(spark, base), with_ema=False))
