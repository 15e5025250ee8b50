"""As-of lookup: for each left row, the latest right row at or before its time.

Spark has no as-of join, and a series-keyed window over the union of both
sides puts a busy key into one task.  This operator splits the time axis
into buckets (days by default):

1. per ``(key, bucket)`` the right side's last row is kept (a small table);
2. a window over that small table, interleaved with the buckets the left
   side needs, carries the latest right row of all *earlier* buckets;
3. within ``(key, bucket)`` the two sides are unioned and a running
   ``last(ignorenulls)`` picks the latest right row at or before each left
   row, falling back to the carried row.

Every shuffle is keyed by ``(key, bucket)`` except the one over the
bucket-level table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import day_of


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    out: str = "match",
    bucket=day_of,
) -> DataFrame:
    """Add struct column ``out`` holding the matched right row (or NULL).

    The match is the right row with equal ``keys`` and the largest
    ``(right_time, *tiebreak)`` such that ``right_time <= left_time``.  The
    struct has ``right_time``, the ``tiebreak`` columns and ``right_cols``.

    ``right`` is read twice (bucket tails and the per-bucket scan); pass a
    table or a cheap plan rather than an expensive derived one.
    """
    keys = list(keys)
    fields = [right_time, *tiebreak, *[c for c in right_cols if c != right_time and c not in tiebreak]]
    order_r = [F.col(right_time), *[F.col(t) for t in tiebreak]]
    rstruct = F.struct(*[F.col(c) for c in fields])

    r = right.select(*keys, *fields).where(F.col(right_time).isNotNull()).withColumn("_b", bucket(F.col(right_time)))
    left_cols = left.columns
    lb = left.withColumn("_b", bucket(F.col(left_time)))

    # 1-2: latest right row of every earlier bucket, per left bucket.
    tails = r.groupBy(*keys, "_b").agg(F.max_by(rstruct, F.struct(*order_r)).alias("_tail"))
    needed = lb.select(*keys, "_b").distinct()
    marks = tails.select(*keys, "_b", "_tail", F.lit(1).alias("_side")).unionByName(
        needed.select(*keys, "_b", F.lit(None).cast(tails.schema["_tail"].dataType).alias("_tail"),
                      F.lit(0).alias("_side"))
    )
    earlier = Window.partitionBy(*keys).orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.select(*keys, "_b", "_side", F.last("_tail", ignorenulls=True).over(earlier).alias("_carry")).where(
        F.col("_side") == 0
    ).drop("_side")

    # 3: within a bucket, right rows sort before left rows at equal time.
    lrows = lb.select(
        *keys, "_b", F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_left"),
        F.lit(None).cast(tails.schema["_tail"].dataType).alias("_right"),
    )
    rrows = r.select(
        *keys, "_b", F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(lrows.schema["_left"].dataType).alias("_left"), rstruct.alias("_right"),
    )
    w = Window.partitionBy(*keys, "_b").orderBy("_t", "_side", *[F.col(f"_right.{t}") for t in tiebreak]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    both = lrows.unionByName(rrows).withColumn("_in_bucket", F.last("_right", ignorenulls=True).over(w))
    matched = both.where(F.col("_side") == 1).join(carry, [*keys, "_b"], "left")
    return matched.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        F.coalesce(F.col("_in_bucket"), F.col("_carry")).alias(out),
    )


def field(struct_col: str, name: str) -> Column:
    return F.col(f"{struct_col}.{name}")
