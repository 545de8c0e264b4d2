"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int) -> Column:
    """Round a double half up to `places` decimals as floor(x * 10^p + 0.5) / 10^p.

    This is the dashboard's rounding on doubles; it differs from Spark's
    round() on values such as 1.005, whose binary value lies just below the tie.
    """
    m = float(10**places)
    return F.floor(x * F.lit(m) + F.lit(0.5)).cast("double") / F.lit(m)
