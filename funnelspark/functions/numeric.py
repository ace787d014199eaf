"""Numeric helpers for rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, and 0.0 on a zero or null denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def truncate_rate(col: Column, digits: int = 4) -> Column:
    """Truncate toward zero to ``digits`` decimals, computed in decimal.

    The value is first rounded half-up to 12 decimals (the precision a rate is
    stored with), then cut: 2/3 -> 0.6666, 0.57 -> 0.57, 3e-06 -> 0.0. Working in
    decimal avoids the binary error of ``floor(x * 10**digits)``, which would
    turn 0.57 into 0.5699.
    """
    r12 = F.round(col.cast("decimal(30,15)"), 12)
    scale = F.lit(10 ** digits).cast("decimal(30,15)")
    truncated = F.when(r12 >= 0, F.floor(r12 * scale)).otherwise(F.ceil(r12 * scale))
    return (truncated.cast("decimal(30,0)") / scale).cast("double")
