"""Scalar column functions.

All of them are built from Spark's native expressions so they stay inside
whole-stage code generation.  Divisions are guarded explicitly because ANSI
mode raises on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fear/greed weights: 50 + 0.4 * pct_price + 0.3 * pct_volume - 0.1 * volatility_pct.
FG_BASE = 50.0
FG_WEIGHTS = (0.4, 0.3, 0.1)

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite(c) -> Column:
    """True when the value is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def from_epoch_ms(c) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(c).cast("long"))


def hour_of(ts) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * 3_600_000_000)


def day_of(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def week_of(ts) -> Column:
    """Monday of the UTC week of a timestamp."""
    day = day_of(ts)
    return F.date_sub(day, F.weekday(day))


def iso_text(ts) -> Column:
    """ISO-8601 text in UTC with no offset.

    ``yyyy-MM-ddTHH:mm:ss``, followed by ``.`` and six fraction digits only
    when the fraction is not zero.
    """
    ts = _col(ts)
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * 1_000_000
    base = F.date_format(F.timestamp_seconds(secs), "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def round_half_even(c, places: int) -> Column:
    """Scale by 10**places, round to the nearest integer with ties to even, scale back.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion; this rounds the binary double ``x * 10**places`` as NumPy
    does, so ``0.125, 1.015, 0.545`` become ``0.12, 1.01, 0.55``.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip(c, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Bound a value to ``[lo, hi]``; NULL stays NULL and NaN becomes NULL.

    ``least(greatest(...))`` is avoided because it turns NULL into a bound.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
        .when(c < lo, F.lit(lo))
        .when(c > hi, F.lit(hi))
        .otherwise(c)
    )


def pct_change_expr(cur, prev) -> Column:
    """``100 * (cur / prev - 1)`` with the zero-divisor rules of the indicators.

    NULL when either side is NULL; with ``prev = 0`` it is +Infinity for a
    rise, -Infinity for a fall and NULL when ``cur`` is also 0.
    """
    cur, prev = _col(cur), _col(prev)
    return (
        F.when(cur.isNull() | prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(cur > 0, F.lit(INF)).when(cur < 0, F.lit(-INF)))
        .otherwise((cur / prev - 1.0) * 100.0)
    )


def volatility_pct(vol, price) -> Column:
    """Volatility as a percentage of the current price.

    NULL when either is NULL; a zero price gives +Infinity, or NULL when the
    volatility is also 0.
    """
    vol, price = _col(vol), _col(price)
    return (
        F.when(vol.isNull() | price.isNull(), F.lit(None).cast("double"))
        .when(price == 0, F.when(vol > 0, F.lit(INF)))
        .otherwise(vol * 100.0 / price)
    )


def fear_greed(pct_price, pct_volume, vol_pct) -> Column:
    """Fear/greed index clipped to 0..100; NULL when any input is NULL."""
    a, b, c = FG_WEIGHTS
    raw = F.lit(FG_BASE) + a * _col(pct_price) + b * _col(pct_volume) - c * _col(vol_pct)
    return clip(raw, 0.0, 100.0)
