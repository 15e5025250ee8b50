"""Models trained only on what was known at a time, and judged on the rows that follow.

A training row can be used from the time its outcome is known, which is the time
of the bar 1, 24 or 168 rows later.  A series is one group: its length is
bounded by the bar window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import HORIZONS
from marketlens.operators.logistic import FEATURES, fit_unscaled, predict_class
from marketlens.operators.series import series_window
from marketlens.plans.features import load_clean_bars
from marketlens.plans.registry import MODEL_KEY, latest_models, registry_score
from marketlens.plans.training import TARGETS, features_with_future, kept_rows
from marketlens.session import output_path, write_and_read
from marketlens.sources.bars import SERIES
from marketlens.sources.keyed import read_keyed
from marketlens.sources.tables import SCHEMAS, read_table

WALK_FOLDS = 5
HOLDOUT_ROWS = 168
KNOWN = [f"known_{h}" for h in HORIZONS]


def dated_rows(bars: DataFrame) -> DataFrame:
    """Training rows before scaling, with the time ``known_<horizon>`` at which each outcome is known."""
    known = {f"known_{h}": F.lead("ts", rows).over(series_window(SERIES)) for h, rows in HORIZONS.items()}
    return kept_rows(features_with_future(bars).withColumns(known)).select(*SERIES, "ts", *FEATURES, *TARGETS, *KNOWN)


def _calls(x: np.ndarray, y: np.ndarray, later: np.ndarray) -> np.ndarray | None:
    """Classes of the ``later`` rows by a model of ``x`` and ``y``; with one class that class, without rows none."""
    if not len(y):
        return None
    if y.min() == y.max():
        return np.full(len(later), y[0])
    means, scales, w, b = fit_unscaled(x, y)
    return predict_class((later - means) / scales, w, b)


def _walk_forward(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = pdf.sort_values("ts")
    x, m, found = rows[FEATURES].to_numpy(dtype="float64"), len(rows), []
    for fold in range(1, WALK_FOLDS + 1):
        low, high = fold * m // (WALK_FOLDS + 1), (fold + 1) * m // (WALK_FOLDS + 1)
        start = rows["ts"].iloc[low]
        for h in HORIZONS:
            y = rows[f"target_{h}"].to_numpy()
            usable = (rows[f"known_{h}"] <= start).to_numpy()
            calls = _calls(x[usable], y[usable], x[low:high])
            found.append({
                "symbol": rows["symbol"].iloc[0], "currency": rows["currency"].iloc[0], "horizon": h, "fold": fold, "test_from": start,
                "n_train": usable.sum(), "n_test": high - low, "n_up": y[low:high].sum(),
                "n_hits": pd.NA if calls is None else int((calls == y[low:high]).sum())})
    return pd.DataFrame(found).astype({"n_hits": "Int64"})


def walk_forward(rows: DataFrame) -> DataFrame:
    """Hits of five models per series and horizon, each on the stretch of rows after its training.

    The rows of a series are cut into six equal stretches; each but the first is
    tested once.  Series with fewer than six rows are left out.
    """
    long_enough = rows.withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(*SERIES))).where(F.col("_m") > WALK_FOLDS).drop("_m")
    tested = long_enough.groupBy(*SERIES).applyInPandas(
        _walk_forward, "symbol string, currency string, horizon string, fold int, test_from timestamp, "
                       "n_train bigint, n_test bigint, n_up bigint, n_hits bigint")
    return tested.withColumn("accuracy", F.col("n_hits") / F.col("n_test"))


def walk_forward_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-time accuracy of the classifier per series and horizon, five times over."""
    return walk_forward(dated_rows(load_clean_bars(spark, base)))


def _candidates(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = pdf.sort_values("ts")
    start = rows.loc[rows["held"], "ts"].iloc[0]
    found = []
    for h in HORIZONS:
        train = rows[rows[f"known_{h}"] <= start]
        if train[f"target_{h}"].nunique() == 2:
            means, scales, w, b = fit_unscaled(train[FEATURES].to_numpy(dtype="float64"), train[f"target_{h}"].to_numpy())
            found.append((rows["symbol"].iloc[0], rows["currency"].iloc[0], h, len(train), means, scales, w, b))
    return pd.DataFrame(found, columns=[*MODEL_KEY, "n_train", "feature_means", "feature_scales", "coefficients", "intercept"])


def retrained(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """A new model per series and horizon, compared with the current one of ``registry`` on the newest labelled week.

    The last 168 rows of a series are held out.  A model is ``published`` where it
    has more hits on them than the current one, or where there is none.
    ``decided_at`` is the time of the last outcome that the decision used.
    """
    spark = rows.sparkSession
    newest_first = Window.partitionBy(*SERIES).orderBy(F.desc("ts"))
    rows = write_and_read(spark, rows.withColumn("held", F.row_number().over(newest_first) <= HOLDOUT_ROWS), "retraining_rows")
    models = write_and_read(spark, rows.groupBy(*SERIES).applyInPandas(
        _candidates, "symbol string, currency string, horizon string, n_train bigint, feature_means array<double>, "
                     "feature_scales array<double>, coefficients array<double>, intercept double"), "candidate_models")
    current = latest_models(registry)

    fields = ["feature_names", "feature_means", "feature_scales", "coefficients", "intercept"]
    names = F.array(*map(F.lit, FEATURES)).alias("feature_names")
    both = models.select(*MODEL_KEY, F.struct(names, *fields[1:]).alias("new")).join(
        current.select(*MODEL_KEY, F.struct(*fields).alias("current")), MODEL_KEY, "left")
    label = F.coalesce(*[F.when(F.col("horizon") == h, F.col(f"target_{h}")) for h in HORIZONS])

    def hits(model: str):
        return F.count_if(F.when(registry_score(model) > 0, 1).otherwise(0) == label)

    compared = rows.where("held").join(both, SERIES).groupBy(*MODEL_KEY).agg(
        hits("new").alias("new_hits"), hits("current").alias("_current_hits"), F.max(F.greatest(*KNOWN)).alias("decided_at"))
    known = current.select(*MODEL_KEY, F.col("model_id").alias("current_model_id"), F.col("trained_at").alias("current_trained_at"))
    return models.join(compared, MODEL_KEY).join(known, MODEL_KEY, "left").withColumn(
        "current_hits", F.when(F.col("current_model_id").isNotNull(), F.col("_current_hits"))).withColumn(
        "published", F.col("current_hits").isNull() | (F.col("new_hits") > F.col("current_hits"))).drop("_current_hits")


def new_versions(decisions: DataFrame) -> DataFrame:
    """The published models as registry rows, each newer than the version it replaces.

    The id is a hash of what the version is, so a task that runs again gives the same one.
    """
    after_current = F.col("current_trained_at") + F.expr("INTERVAL 1 MILLISECOND")
    dated = decisions.where("published").withColumn("trained_at", F.greatest("decided_at", after_current))
    return dated.withColumns({
        "model_id": F.shiftrightunsigned(F.xxhash64(*MODEL_KEY, "trained_at"), 1),
        "feature_names": F.array(*map(F.lit, FEATURES))})


def refresh_model_registry(spark: SparkSession, base: str, registry: str | None = None) -> DataFrame:
    """Retrain every series and horizon and publish the models that beat the current ones on the newest labelled week.

    ``registry`` is the folder of the kept registry; by default a new one under the
    shared root.  It takes over landed models that it lacks.  Versions are only ever
    appended.  A run that was stopped can start again: what it published
    is then the current model, which the same candidate doesn't beat.
    """
    path = registry or output_path(spark, "direction_models")
    landed = read_table(spark, base, "direction_models")
    held = read_keyed(spark, path, SCHEMAS["direction_models"]).select("model_id")
    landed.join(held, "model_id", "left_anti").select(*landed.columns).write.mode("append").parquet(path)
    models = read_keyed(spark, path, SCHEMAS["direction_models"])
    decisions = write_and_read(spark, retrained(dated_rows(load_clean_bars(spark, base)), models), "registry_decisions")
    new_versions(decisions).select(*landed.columns).write.mode("append").parquet(path)
    return decisions.select(*MODEL_KEY, "n_train", "current_model_id", "current_hits", "new_hits", "published",
                            "feature_means", "feature_scales", "coefficients", "intercept")
