"""Gap repair by local means, and repeatable masking to exercise it.

Local-mean imputation visits the missing positions ``p`` of a series of
``n`` rows in ascending order and fills each with the mean of the present
values at positions ``lo..hi``::

    lo = min(max(p - 10, 0), max(n - 20, 0))
    hi = min(lo + 19, n - 1)

Cells filled earlier in the pass count as present, so a gap whose frame
holds an earlier gap depends on that gap's fill.  Because ``lo`` never
decreases, gaps split into independent *chains*: a new chain starts when the
previous gap lies before the current gap's ``lo``.

Bounded series are repaired by a fold over arrays (:mod:`marketlens.operators.folds`).

Execution, chunked layout (:func:`local_mean_fills`, series too long for one
task):

* gaps of all measures are stacked into one long table and numbered into
  chains per ``(series, measure)``;
* each chain's frame ``lo(first gap)..hi(last gap)`` is joined to the rows
  by position (an equi-join, so no series lands in one task);
* one-gap chains are averaged over their frame; longer chains are replayed
  by a small pandas function grouped by chain, so group size follows the
  chain, not the series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.folds import FRAME_WIDTH, frame_start
from marketlens.operators.series import POS


def frame_bounds(pos: Column, n: Column, width: int = FRAME_WIDTH) -> tuple[Column, Column]:
    """``lo`` and ``hi`` of a gap's averaging frame."""
    lo = frame_start(pos, n, width)
    return lo, F.least(lo + (width - 1), n - 1)


def _replay_chain(width: int):
    half = width // 2

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS, kind="stable")
        pos = pdf[POS].to_numpy(dtype=np.int64)
        vals = pdf["value"].to_numpy(dtype="float64", na_value=np.nan).copy()
        n = int(pdf["n"].iloc[0])
        start = int(pos[0])
        gaps = pos[pdf["is_gap"].to_numpy(dtype=bool)]
        fills = np.empty(len(gaps))
        for i, p in enumerate(gaps):
            lo = min(max(p - half, 0), max(n - width, 0))
            hi = min(lo + width - 1, n - 1)
            seg = vals[lo - start : hi - start + 1]
            present = seg[~np.isnan(seg)]
            fills[i] = present.mean() if present.size else np.nan
            vals[p - start] = fills[i]
        head = pdf.iloc[:1]
        out = pd.DataFrame({c: np.repeat(head[c].to_numpy(), len(gaps)) for c in pdf.columns
                            if c not in (POS, "value", "n", "is_gap", "chain")})
        out[POS] = gaps
        out["fill"] = fills
        return out

    return run


def local_mean_fills(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                     width: int = FRAME_WIDTH) -> DataFrame:
    """Fill values for every missing cell: ``(keys..., measure, pos, fill)``.

    ``df`` must carry ``pos`` and ``n``; missing means NULL (convert NaN
    before).  A fill is NULL when its frame holds no present value.
    """
    keys = list(keys)
    stacked = df.select(
        *keys, POS, "n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                            for c in cols])).alias("_m"),
    ).select(*keys, POS, "n", "_m.measure", "_m.value")

    gaps = stacked.where(F.col("value").isNull())
    lo, hi = frame_bounds(F.col(POS), F.col("n"), width)
    gaps = gaps.select(*keys, "measure", POS, "n", lo.alias("lo"), hi.alias("hi"))
    by_gap = Window.partitionBy(*keys, "measure").orderBy(POS)
    prev = F.lag(POS, 1).over(by_gap)
    gaps = gaps.withColumn("_start", prev.isNull() | (prev < F.col("lo")))
    gaps = gaps.withColumn(
        "chain",
        F.max(F.when(F.col("_start"), F.col(POS))).over(by_gap.rowsBetween(Window.unboundedPreceding, 0)),
    )
    chains = gaps.groupBy(*keys, "measure", "chain").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("n_gaps"),
        F.first("n").alias("n"),
    )
    frames = chains.select(
        *keys, "measure", "chain", "n_gaps", "n", F.explode(F.sequence("lo", "hi")).alias(POS)
    ).join(stacked.select(*keys, "measure", POS, "value"), [*keys, "measure", POS])

    single = (
        frames.where(F.col("n_gaps") == 1)
        .groupBy(*keys, "measure", "chain")
        .agg(F.avg("value").alias("fill"))
        .withColumnRenamed("chain", POS)
    )

    # Only the chain's own gaps are replayed; gaps of a later chain that fall
    # inside this chain's frame stay missing here and are filled by their own
    # chain.
    multi = frames.where(F.col("n_gaps") > 1).join(
        gaps.select(*keys, "measure", "chain", POS, F.lit(True).alias("is_gap")),
        [*keys, "measure", "chain", POS], "left",
    ).select(*keys, "measure", "chain", POS, "n", "value",
             F.coalesce(F.col("is_gap"), F.lit(False)).alias("is_gap"))
    out_schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields]
        + ["measure string", f"{POS} bigint", "fill double"]
    )
    replayed = multi.groupBy(*keys, "measure", "chain").applyInPandas(_replay_chain(width), out_schema)
    return single.select(*keys, "measure", POS, "fill").unionByName(replayed.select(*keys, "measure", POS, "fill"))


def impute_local_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("price", "volume", "market_cap"),
                      width: int = FRAME_WIDTH, flags: bool = False) -> DataFrame:
    """Fill missing cells of ``cols`` by chained local means.

    Observed values never change.  With ``flags`` a ``<col>_was_missing``
    boolean is added for every column.
    """
    keys = list(keys)
    cols = list(cols)
    fills = local_mean_fills(df, keys, cols, width)
    wide = fills.groupBy(*keys, POS).agg(
        *[F.max(F.when(F.col("measure") == c, F.col("fill"))).alias(f"_fill_{c}") for c in cols]
    )
    out = df.join(wide, [*keys, POS], "left")
    if flags:
        out = out.withColumns({f"{c}_was_missing": F.col(c).isNull() for c in cols})
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in cols})
    return out.drop(*[f"_fill_{c}" for c in cols])


def uniform_draw(seed: int, keys: Sequence[str], ts: str, salt: str) -> Column:
    """A repeatable uniform number in [0, 1) from the row's identity.

    The first 8 hex digits of ``md5(seed|keys|unix_micros(ts)|salt)`` over
    2^32: it depends only on the inputs, not on partitioning or row order.
    """
    text = F.concat_ws(
        "|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys],
        F.unix_micros(F.col(ts)).cast("string"), F.lit(salt)
    )
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def mask_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("price", "volume", "market_cap"),
                prob: float = 0.005, seed: int = 0, ts: str = "ts") -> DataFrame:
    """Blank each non-NULL cell independently with probability ``prob``.

    ``masked_<col>`` marks the blanked cells.  The draw for a cell depends
    only on ``seed``, the row key, ``ts`` and the column name.
    """
    hits = {c: F.col(c).isNotNull() & (uniform_draw(seed, keys, ts, c) < F.lit(prob)) for c in cols}
    out = df.withColumns({f"masked_{c}": hit for c, hit in hits.items()})
    return out.withColumns({c: F.when(~F.col(f"masked_{c}"), F.col(c)) for c in cols})
