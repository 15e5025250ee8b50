"""Column expressions shared by all jobs."""

from marketlens.functions.scalars import (
    clip,
    day_of,
    fear_greed,
    finite,
    from_epoch_ms,
    hour_of,
    iso_text,
    nan_to_null,
    pct_change_expr,
    round_half_even,
    volatility_pct,
    week_of,
)

__all__ = [
    "clip",
    "day_of",
    "fear_greed",
    "finite",
    "from_epoch_ms",
    "hour_of",
    "iso_text",
    "nan_to_null",
    "pct_change_expr",
    "round_half_even",
    "volatility_pct",
    "week_of",
]
