"""Steps that go through a series row by row, as folds over arrays.

Gap repair and the EMA depend on their own earlier results, which windows can't
express.  A bounded series (bars on a fixed calendar) fits one array, so both
are folds that stay inside the JVM.  One shuffle by series builds the arrays;
the windows after them reuse its partitioning.

Local-mean repair visits the missing positions ``p`` of a series of ``n`` rows in
ascending order and fills each with the mean of the present values at
``lo..lo + 19``, ``lo = min(max(p - 10, 0), max(n - 20, 0))``.  Cells filled
earlier count as present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import nan_to_null
from marketlens.operators.series import POS

FRAME_WIDTH = 20
EMA_SPAN = 14
# The EMA is collected in pieces of so many rows, so that appending stays cheap.
_PIECE = 64


def frame_start(pos: Column, n: Column, width: int = FRAME_WIDTH) -> Column:
    """First position of the frame that a gap's mean is taken over."""
    return F.least(F.greatest(pos - width // 2, F.lit(0)), F.greatest(n - width, F.lit(0)))


def _fills(values: str, gaps: str, width: int) -> Column:
    """``(at, fill)`` for each position in ``gaps``; a fill is NULL where its frame holds no value."""
    nothing = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("count"))

    def fill(done: Column, gap: Column) -> Column:
        low = frame_start(gap, F.col("n"), width)
        earlier = F.transform(F.filter(done, lambda d: d["at"] >= low), lambda d: d["fill"])
        present = F.filter(F.concat(F.slice(F.col(values), low + 1, width), earlier), lambda v: v.isNotNull())
        mean = F.aggregate(
            present, nothing, lambda t, v: F.struct((t["sum"] + v).alias("sum"), (t["count"] + 1).alias("count")),
            lambda t: F.when(t["count"] > 0, t["sum"] / t["count"]))
        return F.concat(done, F.array(F.struct(gap.alias("at"), mean.alias("fill"))))

    return F.aggregate(gaps, F.array().cast("array<struct<at:int,fill:double>>"), fill)


def _ema(values: str, span: int) -> Column:
    """The EMA at each row: seeded with the first value, weights by rows since the last one, NULLs keep it."""
    alpha = 2.0 / (span + 1.0)

    def step(state: Column, x: Column) -> Column:
        before, weight = F.element_at(state["out"], -1), F.pow(F.lit(1.0 - alpha), state["quiet"] + 1)
        ema = F.when(x.isNull(), before).when(before.isNull(), x).otherwise((weight * before + alpha * x) / (weight + alpha))
        return F.struct(F.when(x.isNull(), state["quiet"] + 1).otherwise(0).alias("quiet"), F.concat(state["out"], F.array(ema)).alias("out"))

    def piece(done: Column, i: Column) -> Column:
        last = F.element_at(done, -1)
        start = F.struct(last["quiet"].alias("quiet"), F.array(F.element_at(last["out"], -1)).alias("out"))
        return F.concat(done, F.array(F.aggregate(F.slice(F.col(values), i * _PIECE + 1, _PIECE), start, step)))

    first = F.array(F.struct(F.lit(0).alias("quiet"), F.array(F.lit(None).cast("double")).alias("out")))
    pieces = F.aggregate(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / _PIECE).cast("int")), first, piece)
    # Each piece begins with the last value of the one before it.
    return F.flatten(F.transform(F.slice(pieces, 2, F.size(F.col(values))), lambda p: F.slice(p["out"], 2, _PIECE)))


def _needed_from(last_rows: int, carried: Sequence[str]) -> Column:
    """First of the ``last_rows`` rows, or the row whose value is carried forward to them."""
    start = F.greatest(F.col("n") - last_rows, F.lit(0))
    for c in carried:
        known = F.filter(F.sequence(F.lit(0), F.greatest(F.col("n") - 2, F.lit(0))), lambda i: F.get(F.col(f"_v_{c}"), i).isNotNull())
        start = F.least(start, F.coalesce(F.array_max(known), F.lit(0)))
    return start


def fold_series(df: DataFrame, keys: Sequence[str], order: Sequence[str], repair: Sequence[str] = (), ema_of: str | None = None,
                last_rows: int | None = None, span: int = EMA_SPAN, width: int = FRAME_WIDTH) -> DataFrame:
    """Rows of whole series with ``pos`` and ``n``, missing cells of ``repair`` filled, and ``ema_14`` of ``ema_of``.

    The EMA sees repaired values.  With ``last_rows`` only the end of each series comes back: so many
    rows, and those before them that a forward fill of a ``repair`` column reaches.  Only gaps
    that these rows depend on are filled then, and there is no EMA.
    """
    if last_rows and ema_of:
        raise ValueError("the EMA depends on the whole series")
    keys, order, repair = list(keys), list(order), list(repair)
    rest = [c for c in df.columns if c not in {*keys, *order, POS, "n"}]
    measures = list(dict.fromkeys([*repair, *([ema_of] if ema_of else [])]))
    rows = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*order, *rest))).alias("_rows"))
    # A lambda may read an array for each element.  Spark keeps such an array in a projection of its own
    # because later steps use it as well; otherwise it would be built again each time.
    rows = rows.select("*", F.size("_rows").alias("n"), *[
        F.transform(F.col("_rows")[c].cast("array<double>"), nan_to_null).alias(f"_v_{c}") for c in measures])
    rows = rows.withColumn("_from", _needed_from(last_rows, repair) if last_rows else F.lit(0))

    def gaps(c: str) -> Column:
        return F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.get(F.col(f"_v_{c}"), i).isNull())

    rows = rows.withColumns({f"_gaps_{c}": gaps(c) for c in repair})
    if last_rows:
        def reach(c: str) -> Column:
            return F.aggregate(F.reverse(f"_gaps_{c}"), F.col("_from"), lambda start, gap: F.when(
                gap >= start, F.least(start, frame_start(gap, F.col("n"), width))).otherwise(start))

        def reached(c: str) -> Column:
            return F.filter(f"_gaps_{c}", lambda gap: gap >= F.col(f"_reach_{c}"))

        rows = rows.withColumns({f"_reach_{c}": reach(c) for c in repair})
        rows = rows.withColumns({f"_gaps_{c}": reached(c) for c in repair})
    rows = rows.withColumns({f"_fills_{c}": _fills(f"_v_{c}", f"_gaps_{c}", width) for c in repair})

    def repaired(c: str) -> Column:
        def value(v: Column, i: Column) -> Column:
            return F.coalesce(v, F.get(F.filter(f"_fills_{c}", lambda f: f["at"] == i), F.lit(0))["fill"])

        return F.when(F.size(f"_fills_{c}") > 0, F.transform(f"_v_{c}", value)).otherwise(F.col(f"_v_{c}"))

    rows = rows.withColumns({f"_v_{c}": repaired(c) for c in repair})
    arrays = {c: F.col(f"_v_{c}") for c in repair}
    if ema_of:
        rows = rows.withColumn("ema_14", _ema(f"_v_{ema_of}", span))
        arrays["ema_14"] = F.col("ema_14")
    parts = {"_rows": F.col("_rows"), **arrays}
    zipped = F.arrays_zip(*(F.slice(a, F.col("_from") + 1, F.col("n")).alias(name) if last_rows else a.alias(name) for name, a in parts.items()))
    out = rows.select(*keys, F.col("n").cast("long").alias("n"), "_from", F.posexplode(zipped).alias("_at", "_r"))
    kept = [c for c in (*order, *rest) if c != POS and c not in arrays]
    return out.select(
        *keys, *[F.col(f"_r._rows.{c}").alias(c) for c in kept], *[F.col(f"_r.{c}").alias(c) for c in arrays],
        (F.col("_from") + F.col("_at")).cast("long").alias(POS), "n")
