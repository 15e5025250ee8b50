"""L2-penalised logistic up/down classifiers.

The objective for coefficients ``w`` and an unpenalised intercept ``b`` is::

    0.5 * |w|^2 + C * sum_i log(1 + exp(-s_i * (b + w . x_i)))

with ``s_i = +1`` for label 1 and ``-1`` for label 0.

Two routes, which agree because the objective is strictly convex whenever
both classes occur:

* many small models (one per series and horizon): ``applyInPandas`` grouped
  by series, solving with a damped Newton iteration in NumPy.  A group holds
  one series' training rows, whose length is bounded by the bar window, and
  fits all horizons from them.
* one pooled model over every series: MLlib's ``LogisticRegression`` with
  ``regParam = 1 / (C * rows)`` and no internal standardisation, which is
  the same objective scaled by ``1 / (C * rows)``.

Scoring (``b + w . x > 0``) stays a native column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["price", "volume", "market_cap", "ema_14", "rsi_14", "pct_price", "pct_volume", "volatility", "fg_index"]
Z_FEATURES = [f"z_{f}" for f in FEATURES]
N_FOLDS = 5


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0, tol: float = 1e-10,
                 max_iter: int = 200) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss by Newton steps with backtracking."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    s = np.where(y > 0, 1.0, -1.0)
    pen = np.ones(d + 1)
    pen[-1] = 0.0
    beta = np.zeros(d + 1)

    def objective(b: np.ndarray) -> float:
        return 0.5 * float(np.sum(pen * b * b)) + c * float(np.sum(np.logaddexp(0.0, -s * (xa @ b))))

    f = objective(beta)
    with np.errstate(over="ignore", under="ignore"):
        for _ in range(max_iter):
            z = xa @ beta
            p = 0.5 * (1.0 + np.tanh(0.5 * z))
            g = pen * beta + c * (xa.T @ (p - (y > 0)))
            if np.max(np.abs(g)) < tol:
                break
            h = np.diag(pen) + c * (xa.T * (p * (1.0 - p))) @ xa
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                step = np.linalg.lstsq(h, g, rcond=None)[0]
            t = 1.0
            while True:
                cand = beta - t * step
                fc = objective(cand)
                if fc <= f or t < 1e-12:
                    break
                t *= 0.5
            if np.array_equal(cand, beta):
                break
            beta, f = cand, fc
    return beta[:d], float(beta[d])


def predict_class(x: np.ndarray, w: np.ndarray, b: float) -> np.ndarray:
    return (x @ w + b > 0).astype(np.int64)


def fit_unscaled(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Means, scales, coefficients and intercept of a model that standardises ``x`` itself; a constant feature has scale 1."""
    # The mean of equal values may be off by rounding, which would leave a tiny deviation.
    constant = x.min(axis=0) == x.max(axis=0)
    means = np.where(constant, x[0], x.mean(axis=0))
    scales = np.where(constant, 1.0, x.std(axis=0))
    w, b = fit_logistic((x - means) / scales, y, c)
    return means, scales, w, b


def fold_accuracies(x: np.ndarray, y: np.ndarray, folds: np.ndarray, c: float = 1.0,
                    k: int = N_FOLDS) -> list[float]:
    """Held-out accuracy of a fresh fit on each fold's complement.

    A complement holding one class predicts that class.  Empty folds are
    skipped.
    """
    accs = []
    for f in range(k):
        test = folds == f
        if not test.any():
            continue
        train = ~test
        ytr = y[train]
        if ytr.size == 0:
            continue
        if ytr.min() == ytr.max():
            pred = np.full(int(test.sum()), int(ytr[0]))
        else:
            w, b = fit_logistic(x[train], ytr, c)
            pred = predict_class(x[test], w, b)
        accs.append(float(np.mean(pred == y[test])))
    return accs


MODEL_SCHEMA_FIELDS = (
    "horizon string, n_rows bigint, status string, coefficients array<double>, intercept double, "
    "cv_score double, cv_std double"
)


def series_model_fitter(keys: Sequence[str], horizons: Sequence[str], carried: Sequence[str] = (), c: float = 1.0,
                        fit: bool = True, cross_validate: bool = False):
    """A pandas function that fits one model per horizon (and optionally its CV) to one series.

    Input columns: ``keys``, the nine ``z_`` features, ``target_<horizon>`` for
    each horizon and, for cross-validation, ``fold``.  All horizons share one
    matrix.  ``carried`` columns are set on one row of a series and returned
    with each of its models.
    """
    keys, carried = list(keys), list(carried)

    def model(x: np.ndarray, y: np.ndarray, folds: np.ndarray | None) -> dict:
        row = {"n_rows": len(y), "status": "ok", "coefficients": None, "intercept": None, "cv_score": None, "cv_std": None}
        if y.min() == y.max():
            return row | {"status": "one_class"}
        if fit:
            w, b = fit_logistic(x, y, c)
            row |= {"coefficients": [float(v) for v in w], "intercept": b}
        accs = [] if folds is None else fold_accuracies(x, y, folds, c)
        if accs:
            row |= {"cv_score": float(np.mean(accs)), "cv_std": float(np.std(accs))}
        return row

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[Z_FEATURES].to_numpy(dtype="float64")
        folds = pdf["fold"].to_numpy(dtype=np.int64) if cross_validate else None
        known = {k: pdf[k].iloc[0] for k in keys} | {k: pdf[k].dropna().iloc[0] for k in carried}
        return pd.DataFrame([known | {"horizon": h} | model(x, pdf[f"target_{h}"].to_numpy(dtype=np.int64), folds) for h in horizons])

    return run


def score_expr(coefficients: str = "coefficients", intercept: str = "intercept",
               features: Sequence[str] = Z_FEATURES) -> Column:
    """``intercept + sum_i coefficients[i] * features[i]`` as a native expression."""
    total = F.col(intercept)
    for i, f in enumerate(features):
        total = total + F.element_at(F.col(coefficients), i + 1) * F.col(f)
    return total


def fit_pooled(df: DataFrame, label: str, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-12):
    """Fit one model over all rows with MLlib; returns ``(n, status, w, b)``."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(label).alias("lo"), F.max(label).alias("hi")).first()
    n = int(stats["n"])
    if n == 0 or stats["lo"] == stats["hi"]:
        return n, "one_class", None, None
    data = VectorAssembler(inputCols=Z_FEATURES, outputCol="_x").transform(
        df.select(*Z_FEATURES, F.col(label).cast("double").alias("_y"))
    )
    lr = LogisticRegression(
        featuresCol="_x", labelCol="_y", regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial",
    )
    model = lr.fit(data)
    return n, "ok", [float(v) for v in model.coefficients.toArray()], float(model.intercept)
