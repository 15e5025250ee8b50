"""Positions and row-count windows, in two layouts.

Every indicator in this package counts rows, not time: "the last 24 rows",
"168 rows ahead".

*Whole-series layout* (:func:`number_rows`, :func:`series_window`): for
series whose length is bounded, such as bars on a fixed hourly calendar, a
series is one window partition; hashing once by the series key serves every
later window, aggregate and grouped step.

*Chunked layout* (:func:`locate`, :func:`with_halo`, :func:`chunk_window`,
:func:`forward_fill`): a plain ``Window.partitionBy(series)`` puts a whole
series into one task, which does not survive one very busy tick series.
Positions come from one range-partitioned, sorted copy of the rows: a running
sum over the sizes of the parts gives each part's offset; the series is then cut into chunks of ``chunk_rows`` rows, and a halo
of neighbouring rows is copied into each chunk, so a window that looks
``back`` rows behind and ``ahead`` rows in front can be evaluated per
``(series, chunk)`` and filtered to the chunk's own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import write_and_read

# Rows per (series, chunk) window group.  Small enough that one long series
# spreads over many tasks, large enough that the halo (at most 320 rows of
# history) adds only a few percent; shorter series are one chunk.
DEFAULT_CHUNK_ROWS = 1 << 13

POS = "pos"
PART = "_part"
ROW = "_row"
CHUNK = "_chunk"
CORE = "_core"


def in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` written once in the order of ``keys`` and ``order``, with the place of each row.

    Rows are range-partitioned, so one busy hour of one series spreads over as
    many tasks as its rows need.  ``_part`` numbers the parts in order and
    ``_row`` the rows within a part.  Later steps read the written table, not ``df``.
    """
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    place = F.monotonically_increasing_id()
    placed = ranged.withColumn("_place", place).withColumns(
        {PART: F.shiftright("_place", 33), ROW: F.col("_place").bitwiseAND((1 << 33) - 1)}).drop("_place")
    return write_and_read(df.sparkSession, placed, "ordered_rows")


def locate(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``pos`` (0-based rank by ``order`` within the series) and ``n``.

    NULLs come first.  Only a small table, with a row for each series and part
    of the ordered rows, is windowed by series.
    """
    keys = list(keys)
    rows = in_order(df, keys, order)
    parts = rows.groupBy(*keys, PART).agg(F.count(F.lit(1)).alias("_count"), F.min(ROW).alias("_first"))
    series = Window.partitionBy(*keys)
    before = F.sum("_count").over(series.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(
        F.struct(*keys).alias("_of"), F.col(PART).alias("_of_part"),
        (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_offset"), F.sum("_count").over(series).cast("long").alias("n"))
    same = (F.struct(*keys).eqNullSafe(F.col("_of"))) & (F.col(PART) == F.col("_of_part"))
    return rows.join(offsets, same).withColumn(POS, (F.col(ROW) + F.col("_offset")).cast("long")).drop(
        PART, ROW, "_of", "_of_part", "_offset")


def chunk_of(chunk_rows: int) -> Column:
    return F.floor(F.col(POS) / F.lit(chunk_rows)).cast("long")


def with_halo(df: DataFrame, back: int, ahead: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign rows to chunks and copy halo rows into neighbouring chunks.

    Each row appears once in its own chunk with ``_core`` true.  The last
    ``back`` rows of a chunk are also copied into the next chunk, and the
    first ``ahead`` rows into the previous one, with ``_core`` false.
    """
    if back > chunk_rows or ahead > chunk_rows:
        raise ValueError("halo wider than a chunk")
    c = chunk_of(chunk_rows)
    off = F.col(POS) - c * chunk_rows
    copies = F.array_compact(
        F.array(
            F.struct(c.alias("c"), F.lit(True).alias("k")),
            F.when(off >= chunk_rows - back, F.struct((c + 1).alias("c"), F.lit(False).alias("k"))),
            F.when((off < ahead) & (c > 0), F.struct((c - 1).alias("c"), F.lit(False).alias("k"))),
        )
    )
    exploded = df.select("*", F.explode(copies).alias("_copy"))
    return exploded.withColumns({CHUNK: F.col("_copy.c"), CORE: F.col("_copy.k")}).drop("_copy")


def chunk_window(keys: Sequence[str]) -> Window:
    """Window over one chunk (with its halo) of one series, in row order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(POS)


def forward_fill(df: DataFrame, keys: Sequence[str], cols: dict[str, str],
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``cols[src]`` holding the latest non-NULL ``src`` at or before each row.

    The fill is exact over the whole series: within a chunk a running
    ``last(ignorenulls)`` does the work, and the value carried in from
    earlier chunks comes from a small per-chunk table scanned per series.
    """
    keys = list(keys)
    d = df.withColumn(CHUNK, chunk_of(chunk_rows))
    last_in_chunk = d.groupBy(*keys, CHUNK).agg(
        *[F.max_by(F.col(s), F.when(F.col(s).isNotNull(), F.col(POS))).alias(f"_last_{s}") for s in cols]
    )
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_chunk.select(
        *keys, CHUNK, *[F.last(f"_last_{s}", ignorenulls=True).over(earlier).alias(f"_carry_{s}") for s in cols]
    )
    running = Window.partitionBy(*keys, CHUNK).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    out = d.join(carry, [*keys, CHUNK]).withColumns({
        target: F.coalesce(F.last(s, ignorenulls=True).over(running), F.col(f"_carry_{s}"))
        for s, target in cols.items()
    })
    return out.drop(CHUNK, *[f"_carry_{s}" for s in cols])


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add ``pos`` and ``n`` with one window per series (the series layout).

    For series whose length is bounded (bars on a fixed calendar), the whole
    series fits one task; hash-partitioning once by the series key lets every
    later window, aggregate and grouped step reuse that partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({
        POS: (F.row_number().over(w) - 1).cast("long"),
        "n": F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("long"),
    })


def series_window(keys: Sequence[str]) -> Window:
    """Window over one whole series in row order (the series layout)."""
    return Window.partitionBy(*keys).orderBy(POS)
